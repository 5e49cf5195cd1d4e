"""Hand-computed test cases for attendance, revenue, readers and movement. Lunch costs 30, 25 or 15."""

from datetime import date

from tests.builders import (
    ANNEX,
    FEBRUARY,
    GATE,
    JANUARY,
    MARCH,
    parse_timestamp,
    log,
    member,
    number_sheet_rows,
    offer,
)
from trayledger.functions.cells import YES

HALL = ("Hall", "Counter")
TEA = offer(meal="tea", hours="16.00-17.00", price="8", p2=YES)
DINER_TABLES = {
    "members": [
        member(1, pager="1"),
        member(2, name="First1", lastname="Last1", city="1"),
    ],
    "swipe_log": 2 * log((1, "12:00"), (1, "16:00"), (2, "13:00"), (9, "12:00")),
    "tariff_sheet": number_sheet_rows(
        offer(), offer(), TEA, offer("2024-02-01"), offer(day="2")
    ),
}


def test_attendance_distinguishes_same_name_members_and_overlapping_meals(ask):
    assert ask("meal_attendance", **DINER_TABLES) == [
        (1, JANUARY, "lunch", 2, parse_timestamp("12:00")),
        (1, JANUARY, "tea", 1, parse_timestamp("16:00")),
        (2, JANUARY, "lunch", 1, parse_timestamp("13:00")),
    ]


def test_headcounts_include_meals_without_diners(ask):
    assert ask("meal_headcounts", **DINER_TABLES) == [
        (JANUARY, "lunch", 2, 1, 1, 1),
        (JANUARY, "tea", 1, 1, 0, 0),
        (FEBRUARY, "lunch", 0, 0, 0, 0),
    ]


def test_member_statements(ask):
    line_items = ((JANUARY, "lunch", 1, 30), (JANUARY, "tea", 2, 16))
    assert ask(
        "member_statements",
        members=[member(1, ophone=None)],
        swipe_log=log((1, "16:30"), (1, "16:00")),
        tariff_sheet=number_sheet_rows(TEA, offer()),
    ) == [(JANUARY, None, "First1", "Last1", 46, line_items)]


YEAR_BOUNDARY_TABLES = {
    "members": [member(1, ophone=None), member(2, ophone="")],
    "swipe_log": log((1, "2023-12-01 12:00"), (1, "2024-02-01 12:00"), (2, "12:00")),
    "tariff_sheet": number_sheet_rows(
        offer("2023-12-01"), offer(), offer("2024-02-01")
    ),
}
DECEMBER = date(2023, 12, 1)


def test_monthly_trend_fills_gaps_and_resets_ytd_total_in_january(ask):
    assert ask("account_monthly_trend", **YEAR_BOUNDARY_TABLES) == [
        (None, DECEMBER, 30, None, 30),
        (None, JANUARY, 0, -30, 0),
        (None, FEBRUARY, 30, 30, 30),
        ("", JANUARY, 30, None, 30),
        ("", FEBRUARY, 0, -30, 30),
    ]


def test_retention_counts_diners_who_skip_a_month(ask):
    assert ask("diner_retention", **YEAR_BOUNDARY_TABLES) == [
        (DECEMBER, 0, 1, 1, 1),
        (DECEMBER, 1, 1, 0, 0),
        (DECEMBER, 2, 1, 1, 1),
        (JANUARY, 0, 1, 1, 1),
        (JANUARY, 1, 1, 0, 0),
    ]


def test_top_accounts_break_ties_lexicographically_and_include_unranked_in_total(ask):
    assert ask(
        "top_accounts",
        members=[
            member(1, pager="1"),
            *map(member, range(2, 12)),
            member(12, ophone="", city="2"),
        ],
        swipe_log=log(*((userid, "12:00") for userid in range(1, 13))),
        tariff_sheet=number_sheet_rows(offer(kli="75")),
    ) == [
        (JANUARY, "daily", rank, f"a{userid}", 30, 30 / 400)
        for rank, userid in enumerate([10, 11, *range(2, 10)], 1)
    ]


def test_revenue_cube_account_counts_are_non_additive(ask):
    cube = ask(
        "revenue_cube",
        members=[
            member(1, pager="1", city="2"),
            member(2, ophone="a1"),
            member(3, ophone=""),
        ],
        swipe_log=log((1, "12:00"), (2, "12:00"), (3, "12:00")),
        tariff_sheet=number_sheet_rows(offer()),
    )
    tiers = [(None, 3, 85, 1), ("standard", 2, 60, 1), ("vegetarian", 1, 25, 1)]
    assert cube == [
        (period, income, device, *tier)
        for period in (None, JANUARY)
        for income in (None, "daily")
        for device in (None, "Hall")
        for tier in tiers
    ]


def test_reverted_price_starts_new_validity_interval(ask):
    daily_prices = [
        ("2024-01-01", "30"),
        ("2024-01-20", "30"),
        ("2024-02-01", "30"),
        ("2024-02-01", "35"),
    ]
    sheet = number_sheet_rows(
        *(offer(day, price=price) for day, price in daily_prices), offer("2024-03-01")
    )
    assert ask("price_history", tariff_sheet=sheet) == [
        ("lunch", *HALL, JANUARY, date(2024, 1, 31), 30, 2),
        ("lunch", *HALL, FEBRUARY, date(2024, 2, 29), 35, 1),
        ("lunch", *HALL, MARCH, None, 30, 1),
    ]


def test_peak_load_window_end_is_exclusive(ask):
    times = ["12:00", "12:15", "12:15", "12:29:59", "13:00", "13:00", "13:00"]
    actual = ask("reader_peak_load", swipe_log=2 * log(*((1, time) for time in times)))
    assert actual == [(JANUARY, *HALL, 7, 3, parse_timestamp("12:15"))]


def test_inactive_reader_requires_ten_swipes_at_other_readers(ask):
    assert ask(
        "silent_readers",
        swipe_log=2
        * log(*[(9, "12:00")] * 10, *[(9, "16:30")] * 9, (9, "11:00", ANNEX)),
        tariff_sheet=number_sheet_rows(
            offer(reader_list="hall;annex"), TEA | {"reader_list": "hall;annex"}
        ),
    ) == [(JANUARY, 1, "lunch", "Annex ", "Hatch", 10, 1)]


def test_visit_ends_after_gap_longer_than_one_hour(ask):
    rows = log(
        (1, "2023-12-31 23:30", {"device_name": None}),
        (1, "00:30"),
        (1, "01:30:01", GATE),
    )
    assert ask("card_visits", swipe_log=rows * 2) == [
        (
            "c1",
            parse_timestamp("2023-12-31 23:30"),
            parse_timestamp("00:30"),
            2,
            1,
            None,
            "Hall",
        ),
        (
            "c1",
            parse_timestamp("01:30:01"),
            parse_timestamp("01:30:01"),
            1,
            0,
            "Gate",
            "Gate",
        ),
    ]


def test_door_flows_exclude_transitions_over_thirty_minutes(ask):
    rows = log(
        (1, "09:00", GATE),
        (1, "09:00:10", GATE),
        (1, "09:30:10"),
        (1, "10:00:11", GATE),
    )
    assert ask("door_flows", swipe_log=rows * 2) == [
        ("Gate", "In", "Gate", "In", 1, 10, 0.5),
        ("Gate", "In", *HALL, 1, 1_800, 0.5),
    ]


def test_occupancy_counts_diners_arriving_within_ten_minutes_as_concurrent(ask):
    arrivals = [
        (userid, f"12:{40 + userid // 10}:{userid % 10 * 6:02d}")
        for userid in range(100)
    ]
    assert ask("site_occupancy", swipe_log=log(*arrivals, (100, "12:30", GATE))) == [
        (parse_timestamp("12:00"), 101, 100, parse_timestamp("12:49:54")),
        (parse_timestamp("13:00"), 100, 100, parse_timestamp("13:00")),
    ]
