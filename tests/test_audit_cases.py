"""Hand-computed test cases for the tariff sheet, member, card and swipe log audits."""

from datetime import timedelta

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

HALL = ("Hall", "Counter")


def test_off_hours_swipes_report_nearest_meal(ask):
    assert ask(
        "off_hours_swipes",
        members=[member(1)],
        swipe_log=log(
            (1, "11:29"),
            (1, "16:00:59"),
            (1, "17:00"),
            (1, "12:00", ANNEX),
            (9, "03:00"),
        ),
        tariff_sheet=number_sheet_rows(
            offer(meal="supper", hours="18.00-19.00", price="20"), offer()
        ),
    ) == [
        (JANUARY, 1, 1, "11:29", *HALL, "lunch", 30, -1),
        (JANUARY, 3, 1, "17:00", *HALL, "supper", 20, -60),
        (JANUARY, 4, 1, "12:00", "Annex ", "Hatch", None, None, None),
    ]


def test_tariff_warnings(ask):
    sheet = number_sheet_rows(
        offer(day="32"),
        offer(day="2"),
        offer(hours="7.00-9.00"),
        offer(hours="23.00-01.00"),
        offer(reader_list=";"),
        offer(price="12.5", kli=""),
        offer(day="1st"),
        offer(day="title", day_name=""),
    )
    assert [row[1:] for row in ask("tariff_warnings", tariff_sheet=sheet)] == [
        (1, "day", "no_such_day", "32"),
        (2, "day_name", "wrong_weekday", offer()["day_name"]),
        (3, "hours", "bad_hours", "7.00-9.00"),
        (4, "hours", "reversed_hours", "23.00-01.00"),
        (5, "reader_list", "no_readers", ";"),
        (6, "price", "read_as_zero", "12.5"),
        (7, "day", "skipped_row", "1st"),
    ]


def test_tariffs_sharing_one_minute_overlap(ask):
    assert ask(
        "tariff_overlaps",
        swipe_log=2 * log((9, "16:00:59"), (9, "16:01")),
        tariff_sheet=number_sheet_rows(
            offer(), offer(meal="tea", hours="16.00-17.00"), offer(hours="15.00-12.00")
        ),
    ) == [(JANUARY, 1, *HALL, 1, 2, "lunch", "tea", "16:00", "16:00", 1)]


def test_revision_diff_compares_normalized_values(ask):
    common_fields = (1, 1, False, True, "daily", "tea", "11:30", "16:00", *HALL)
    assert ask(
        "tariff_revision_diff",
        tariff_sheet=number_sheet_rows(offer(), offer(meal="tea")),
        tariff_revisions=number_sheet_rows(
            offer(meal="tea", price="9"), offer(hours="11:30-16:00"), offer()
        ),
    ) == [
        (JANUARY, "added", *common_fields, 9, 25, 15),
        (JANUARY, "removed", *common_fields, 30, 25, 15),
    ]


def test_member_quality_audit(ask):
    members = [
        member(1, cardno="", name="A B", lastname="C"),
        member(2, cardno="", name="A", lastname="B C"),
        member(3, badgenumber="p4", cardno=None, name="", lastname=None),
        member(4, cardno=None, lastname=None, ophone=""),
        member(5, city=" 1", pager="0"),
    ]
    assert ask("member_quality_audit", members=members) == [
        (1, "namesake", 2),
        (1, "shared_card", 2),
        (2, "namesake", 2),
        (2, "shared_card", 2),
        (3, "nameless", None),
        (3, "shared_badge", 2),
        (4, "half_name", None),
        (4, "no_account", None),
        (4, "shared_badge", 2),
        (5, "odd_flag", None),
    ]


def test_duplicate_members_require_same_account_and_edit_distance_at_most_one(ask):
    people = [
        ("Émil", "x"),
        ("éMIL", "x"),
        ("Émile", "x"),
        ("Émli", "x"),
        ("Émil", "y"),
    ]
    people += [("Émil", "")] * 2
    members = [
        member(userid, name=name, lastname="Z", ophone=account)
        for userid, (name, account) in enumerate(people, 1)
    ]
    actual = ask("duplicate_member_candidates", members=members)
    assert actual == [(1, 2, "x", 0), (1, 3, "x", 1), (2, 3, "x", 1)]


def test_log_quality_profile(ask):
    rows = log(
        (1, "09:00"),
        (1, "10:00", {"device_sn": None}),
        (2, "11:00", {"pin": None, "card_no": ""}),
        (3, None, {"device_name": None}),
    )
    assert ask("log_quality_profile", swipe_log=rows + rows[1:2]) == [
        (None, None, 1, 0, 0, 0, 1, None, None),
        (
            JANUARY,
            "Hall",
            4,
            1,
            1,
            1,
            1,
            parse_timestamp("09:00"),
            parse_timestamp("11:00"),
        ),
    ]


def test_upload_is_late_when_lag_exceeds_one_day(ask):
    rows = log(
        (1, "2024-02-01 12:00"),
        (1, "2024-01-31 12:00"),
        (1, "2024-01-31 11:59:59"),
        (1, None),
    )
    assert ask("late_uploads", swipe_log=rows[::-1]) == [
        (JANUARY, "Hall", 2, 1, 86_401, 2),
        (FEBRUARY, "Hall", 1, 0, 0, 0),
    ]


def test_forward_clock_jump_does_not_affect_other_imputed_times(ask):
    def get_imputed_times(times: list) -> list[tuple]:
        rows = log(*((1, time and str(time)) for time in times))
        return [(row[0], row[-1]) for row in ask("estimate_lost_times", swipe_log=rows)]

    times = [
        parse_timestamp("00:00") + timedelta(minutes=minute) for minute in range(3_000)
    ]
    times[500], times[2_500] = None, parse_timestamp("2000-01-01 00:00")
    expected = [(501, times[499]), (2_501, times[2_499])]
    assert get_imputed_times(times) == expected
    times[10], times[20] = parse_timestamp("2037-01-01 00:00"), parse_timestamp(
        "2024-06-01 00:00"
    )
    assert get_imputed_times(times) == [(11, times[9]), *expected]


def test_unregistered_readers(ask):
    misspelt_reader = {
        "device_name": "ANNEX",
        "event_point_name": "Hatch",
    }
    side_door = {"event_point_name": "Side"}
    rows = log(
        (1, "09:00", misspelt_reader),
        (1, None, misspelt_reader),
        (1, None, side_door),
        (1, "09:00"),
        (1, "09:00", {"device_name": None}),
    )
    assert ask("unregistered_readers", swipe_log=rows * 2) == [
        (
            "ANNEX",
            "Hatch",
            2,
            parse_timestamp("09:00"),
            parse_timestamp("09:00"),
            False,
            "annex",
        ),
        ("Hall", "Side", 1, None, None, True, None),
    ]


def test_misread_cards_differ_in_exactly_one_character(ask):
    assert ask(
        "misread_card_suggestions",
        members=[
            member(1, cardno="0123"),
            member(2, cardno="9124"),
            member(3, cardno="124"),
        ],
        swipe_log=log(
            *(
                (1, "12:00", {"card_no": card})
                for card in ("0124", "0124", "0123", "0214")
            )
        ),
    ) == [("0124", 1, "0123", 4, 2), ("0124", 2, "9124", 1, 2)]


def test_card_owner_suggestions_break_ties_by_lowest_id(ask):
    unknown_card = GATE | {"card_no": "lost"}
    assert ask(
        "card_owner_suggestions",
        members=[member(1), member(2), member(3, badgenumber="")],
        swipe_log=2
        * log(
            (2, None, unknown_card),
            (1, "09:00", unknown_card),
            (3, "09:00", unknown_card | {"pin": ""}),
            (9, "09:00"),
        ),
    ) == [("lost", 1, 1, 2, 3)]


def test_access_review(ask):
    grants = [(39, 1), (39, 1), (39, 2), (7, 3), (39, 4), (39, 99)]
    assert ask(
        "access_review",
        members=list(map(member, range(1, 6))),
        access_grants=[
            {"id": grant_id, "acclevelset_id": level, "employee_id": userid}
            for grant_id, (level, userid) in enumerate(grants)
        ],
        swipe_log=log(
            (1, "2024-02-01 12:00"), (3, "2024-03-01 00:00"), (4, "2024-04-30 23:59:59")
        ),
    ) == [
        (1, "unused", 0, FEBRUARY),
        (2, "unused", 0, None),
        (3, "ungranted", 1, MARCH),
    ]


def test_card_sharing_alerts_flag_device_change_within_two_minutes(ask):
    rows = log(
        (1, "2023-12-31 23:59"), (1, "00:01", ANNEX), (1, "00:03:01"), (1, "00:03:02")
    )
    assert ask("card_sharing_alerts", swipe_log=rows) == [
        ("c1", JANUARY, 1, 120, parse_timestamp("00:01"))
    ]


def test_identity_clusters_link_members_by_credentials_and_swipes(ask):
    assert ask(
        "identity_clusters",
        members=[
            member(1),
            member(2, badgenumber="p1", ophone=""),
            member(3),
            member(4, cardno="", badgenumber="c1"),
            member(5, cardno=""),
        ],
        swipe_log=log(
            (3, "12:00", {"card_no": "c2"}), (5, "12:00", GATE | {"card_no": "c2"})
        ),
    ) == [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 1), (5, 5, 1, 1)]


def test_replacement_chains_use_first_entry_and_detect_cycles(ask):
    replacements = [
        ("a", "b"),
        ("b", "c"),
        ("b", "a"),
        ("d", ""),
        ("x", "y"),
        ("y", "y"),
        ("", "a"),
    ]
    register = number_sheet_rows(
        *({"card_no": old, "replaced_by": new} for old, new in replacements)
    )
    assert ask("card_replacement_chains", card_register=register) == [
        ("a", "c", 2, False),
        ("b", "c", 1, False),
        ("d", "d", 0, False),
        ("x", None, None, True),
        ("y", None, None, True),
    ]
