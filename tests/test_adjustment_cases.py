"""Hand-computed test cases for the adjustment and valuation queries. Lunch costs 30, 25 or 15."""

from datetime import date

from tests.builders import (
    ANNEX,
    FEBRUARY,
    GATE,
    JANUARY,
    make_export_rows,
    log,
    member,
    number_sheet_rows,
    offer,
)
from trayledger.functions.cells import NO, YES
from trayledger.schemas import MEMBERS

DUPLICATE_NAME = {"name": "First1", "lastname": "Last1"}
LUNCH = number_sheet_rows(offer())


def test_revision_adjustments(ask):
    assert ask(
        "revision_adjustments",
        members=[member(1, ophone=None), member(2, ophone=""), member(3, pager="1")],
        swipe_log=log(
            (1, "12:00"),
            (2, "15:00"),
            (3, "12:00"),
            (3, "2024-02-01 12:00"),
            (3, "2024-03-01 12:00"),
        ),
        tariff_sheet=number_sheet_rows(
            offer(), offer("2024-02-01", p2="?"), offer("2024-03-01")
        ),
        tariff_revisions=number_sheet_rows(
            offer(price="34", hours="11.30-14.59"),
            offer("2024-02-01"),
            offer("2024-03-01", p2="?"),
        ),
    ) == [
        (JANUARY, None, 1, 1, 30, 34, 4),
        (JANUARY, "", 1, 0, 30, 0, -30),
        (FEBRUARY, "a3", 0, 1, 0, 25, 25),
    ]


def test_member_changes_affect_unchanged_members_with_same_name(ask):
    unchanged = [member(2, **DUPLICATE_NAME), member(4, lastname=None), member(5)]
    assert ask(
        "member_change_adjustments",
        members=[member(1), member(3, name=None), *unchanged],
        member_dump=make_export_rows(
            "a.csv", MEMBERS, [member(1, name="Renamed"), *unchanged]
        ),
        swipe_log=log(*((userid, f"12:0{userid}") for userid in range(1, 6))),
        tariff_sheet=LUNCH,
    ) == [
        (JANUARY, "a2", 0, 1, 0, 30, 30),
        (JANUARY, "a3", 1, 0, 30, 0, -30),
        (JANUARY, "a4", 0, 1, 0, 30, 30),
    ]


def test_rebilling_replaced_card_reassigns_charge(ask):
    replacements = [("old", "newer"), ("newer", "c1"), ("loop", "loop"), ("c3", "c4")]
    assert ask(
        "rebill_replaced_cards",
        members=[
            member(1, pager="1"),
            member(2, **DUPLICATE_NAME),
            member(3),
            member(4),
        ],
        card_register=number_sheet_rows(
            *({"card_no": old, "replaced_by": new} for old, new in replacements)
        ),
        swipe_log=log(
            (9, "11:45", {"card_no": "old"}),
            (2, "12:00"),
            (3, "12:00"),
            (9, "12:00", {"card_no": "loop"}),
        ),
        tariff_sheet=LUNCH,
    ) == [(JANUARY, "a1", 0, 1, 0, 25, 25), (JANUARY, "a2", 1, 0, 30, 0, -30)]


def test_same_name_underbilling_prices_first_swipe_per_account(ask):
    assert ask(
        "namesake_underbilling",
        members=[
            member(1),
            member(2, **DUPLICATE_NAME, ophone=None),
            member(3, **DUPLICATE_NAME, ophone="a1"),
            member(4, name=None),
            member(5, lastname=None, city="2"),
        ],
        swipe_log=log(
            *((userid, f"12:0{userid}") for userid in (1, 1, 3, 4, 5)),
            (2, "12:10", ANNEX),
            (2, "12:20"),
        ),
        tariff_sheet=number_sheet_rows(offer(), offer(reader_list="annex", price="41")),
    ) == [
        (JANUARY, "First1", "Last1", None, 1, 41),
        (JANUARY, "First5", None, "a5", 1, 15),
    ]


ALL_OUTCOMES_TABLES = {
    "members": [
        member(1, ophone=""),
        member(2),
        member(3, name="", lastname=None),
        member(4),
    ],
    "exempt_people": [{"name": "First2", "lastname": "Last2"}],
    "tariff_sheet": LUNCH,
    "swipe_log": 2
    * log(
        (1, None, GATE),
        (1, "12:00", GATE | {"device_sn": None}),
        (1, "12:00", {"device_sn": None}),
        (3, "12:00"),
        (2, "16:01"),
        (2, "12:00"),
        (1, "12:01"),
        (1, "12:00", {"card_no": "c4"}),
    ),
}


def test_swipe_outcomes(ask):
    uncharged_outcomes = [
        "other_door",
        "no_serial",
        "unknown",
        "no_tariff",
        "exempt",
        "repeat",
    ]
    assert ask("swipe_outcomes", **ALL_OUTCOMES_TABLES) == [
        (1, None, "no_time", 0, 0),
        *(
            (swipe_id, JANUARY, outcome, 0, 0)
            for swipe_id, outcome in enumerate(uncharged_outcomes, 2)
        ),
        (8, JANUARY, "charged", 2, 60),
    ]


def test_billing_control_totals(ask):
    assert ask("billing_control_totals", **ALL_OUTCOMES_TABLES) == [
        (None, 2, 1, 0, 0, 0, 0, 0, 0),
        (JANUARY, 14, 7, 5, 1, 3, 2, 60, 30),
    ]


def test_exemption_cost_uses_first_matching_rule_and_standard_price(ask):
    saturday = "2024-01-06"
    assert ask(
        "exemption_cost",
        members=[
            member(1, city="1", fphone="2"),
            member(2, city="2"),
            member(3, fphone="2", pager="1"),
        ],
        swipe_log=log(*((userid, f"{saturday} 12:00") for userid in (1, 1, 2, 3))),
        tariff_sheet=number_sheet_rows(offer(saturday, youth=NO, kli="")),
    ) == [
        (JANUARY, rule, "daily", 1, 30) for rule in ("group", "standing_order", "youth")
    ]


def test_report_reconciliation(ask):
    assert ask(
        "report_reconciliation",
        members=[member(1, city="2"), member(2, city="2", pager="1"), member(3)],
        swipe_log=log((1, "12:00"), (2, "12:00"), (3, "12:00")),
        tariff_sheet=LUNCH,
    ) == [(JANUARY, "lunch", 3, 70, 85, 15, 1)]


def test_multi_charge_swipes(ask):
    assert ask(
        "multiply_charged_swipes",
        members=[member(1), member(2, pager="1"), member(3), member(4)],
        swipe_log=log((1, "12:00", {"card_no": "c2"}), (3, "16:00"), (4, "12:00")),
        tariff_sheet=number_sheet_rows(
            offer(), offer(meal="tea", hours="16.00-17.00", price="8")
        ),
    ) == [(1, JANUARY, 2, 2, 1, 55, 25), (2, JANUARY, 2, 1, 2, 38, 8)]


def test_double_tap_requires_same_reader_within_sixty_seconds(ask):
    assert ask(
        "double_tap_charges",
        members=[member(1, ophone=None)],
        swipe_log=log(
            (1, "12:00:00"),
            (1, "12:01:00"),
            (1, "12:02:01"),
            (1, "12:02:01"),
            (1, "12:02:02", ANNEX),
        ),
        tariff_sheet=number_sheet_rows(offer(p2=YES, reader_list="hall;annex")),
    ) == [
        (2, JANUARY, "lunch", "First1", "Last1", None, 1, 60, 30),
        (4, JANUARY, "lunch", "First1", "Last1", None, 3, 0, 30),
    ]


def test_standing_order_starts_after_3pm_on_friday(ask):
    friday, saturday = "2024-01-05", "2024-01-06"
    assert ask(
        "standing_order_usage",
        members=[member(1, fphone="2"), member(2, fphone="2"), member(3)],
        swipe_log=log(
            (1, f"{friday} 15:01"),
            *[(1, f"{saturday} 12:00")] * 2,
            (2, f"{friday} 15:00:59"),
        ),
        tariff_sheet=number_sheet_rows(
            offer(friday), offer(saturday, p2=YES), offer(saturday, price="45")
        ),
    ) == [(JANUARY, 1, "a1", 2, 75), (JANUARY, 2, "a2", 0, 0)]


def test_outlier_day_must_exceed_threshold_and_requires_ten_days_of_data(ask):
    days = [f"2024-01-{day:02d}" for day in range(1, 11)]
    prices = [30] * 8 + [130, 131]
    assert ask(
        "unusual_account_days",
        members=[member(1), member(2), member(3, ophone="")],
        swipe_log=log(
            *((userid, f"{day} 12:00") for day in days for userid in (2, 1, 3))
        )[1:],
        tariff_sheet=number_sheet_rows(
            *(offer(day, price=str(price)) for day, price in zip(days, prices))
        ),
    ) == [("a1", date(2024, 1, 10), 131, 30, 0)]


def test_recoverable_revenue_by_fault_type(ask):
    assert ask(
        "recoverable_revenue",
        members=[
            member(1),
            member(2, pager="1"),
            member(3, city="2"),
            *map(member, (4, 5, 6)),
        ],
        swipe_log=log(
            (1, "07:30"),
            (1, "12:00"),
            (1, "12:01", {"device_sn": None}),
            (2, "12:02", {"device_name": " hall"}),
            (3, "12:03", {"device_sn": None}),
            (4, None),
            (5, "2037-01-01 00:00"),
            (6, "2000-01-01 00:00"),
        ),
        tariff_sheet=number_sheet_rows(
            offer(), offer(meal="breakfast", hours="7.00-9.00", price="12")
        ),
    ) == [
        (JANUARY, "lost_time", 3, 90),
        (JANUARY, "misspelt_reader", 1, 25),
        (JANUARY, "no_serial", 1, 15),
        (JANUARY, "sheet_mistake", 1, 12),
    ]


def test_unknown_card_worklist(ask):
    assert ask(
        "unknown_card_worklist",
        members=[member(1)],
        card_register=number_sheet_rows(
            {"card_no": "c8"},
            {"card_no": "c8", "holder": "later"},
            {"card_no": "c9", "holder": "guest"},
        ),
        swipe_log=log(
            (1, "12:00", {"card_no": "c9"}),
            (9, "12:00"),
            (9, "12:05"),
            (9, "2024-02-01 12:00"),
            (8, "03:00"),
        ),
        tariff_sheet=number_sheet_rows(offer(p2=YES), offer(price="33")),
    ) == [
        ("c8", 1, JANUARY, JANUARY, 0, 0, None),
        ("c9", 3, JANUARY, FEBRUARY, 1, 33, "guest"),
    ]


def test_account_suggestion_requires_swipes_within_fifteen_seconds_on_three_days(ask):
    arrivals = [
        (1, "00:15"),
        (2, "00:30"),
        (3, "00:00"),
        (4, "10:00"),
        (5, "10:16"),
        (7, "20:00"),
    ]
    days = ["2024-01-01", "2024-01-02", "2024-01-03"]
    swipes = [(userid, f"{day} 12:{time}") for day in days for userid, time in arrivals]
    swipes += [(6, f"{day} 12:20:00", {"card_no": "c3"}) for day in days]
    assert ask(
        "unbooked_account_suggestions",
        members=[
            member(1, ophone=None),
            member(4, ophone=""),
            member(6, ophone=""),
            *map(member, (2, 3, 5, 7)),
        ],
        swipe_log=2 * log(*swipes),
    ) == [(1, 2, "a2", 3, 0.5)]
