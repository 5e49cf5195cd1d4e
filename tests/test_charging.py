"""Hand-computed test cases for the billing rules."""

from datetime import date

import pytest

from tests.builders import (
    ANNEX,
    GATE,
    JANUARY,
    member,
    number_sheet_rows,
    offer,
    make_swipe,
    write_tables,
)
from tests.comparison import to_multiset, values
from trayledger.audit.completeness import swipe_outcomes
from trayledger.billing import reports
from trayledger.billing.tariffs import find_sheet_violations
from trayledger.functions.cells import NO, YES
from trayledger.site import Site

FRIDAY = "2024-01-05"
SATURDAY = "2024-01-06"
TUESDAY = "2024-01-02"
SHEET = number_sheet_rows(
    *(
        row
        for day in ("2024-01-01", FRIDAY, SATURDAY)
        for row in (
            offer(
                day, meal="breakfast", hours="05.00-10.30", youth=NO, price="12", kli=""
            ),
            offer(day, p2=YES),
            offer(day, meal="dinner", hours="15:30-22:30", price="40"),
        )
    ),
    offer(p2=YES),
    offer(TUESDAY, hours="7.00-09.00"),
    offer(TUESDAY, hours="22.00-01.00"),
    offer("2024-01-03", hours="06.30-9.00"),
    offer("2024-01-04", day="8"),
    offer("2024-03-10", hours="02.00-02.59"),
)

# Maps each case name to (member field overrides, swipe times, expected charge amounts).
CASES = {
    "once per meal": ({}, ["07:00", "07:05"], [12]),
    "every swipe, though the tariff is listed twice": (
        {},
        ["12:00", "12:00"],
        [30, 30],
    ),
    "first minute counts": ({}, ["05:00:00"], [12]),
    "a second early": ({}, ["04:59:59"], []),
    "last minute counts to its end": ({}, ["10:30:59"], [12]),
    "a minute late": ({}, ["10:31"], []),
    "overlapping meals": ({}, ["15:45"], [30, 40]),
    "youth pay only where marked": ({"city": "1"}, ["07:00", "12:00"], [30]),
    "a blank group price exempts": ({"city": "2"}, ["07:00", "12:00"], [15]),
    "vegetarian beats group": ({"city": "2", "pager": "1"}, ["07:00", "12:00"], [25]),
    "padded flags mean nothing": ({"city": " 2", "pager": "1 "}, ["12:00"], [30]),
    "standing order": (
        {"fphone": "2"},
        [f"{FRIDAY} 15:00:59", f"{FRIDAY} 15:01", f"{SATURDAY} 07:00"],
        [30],
    ),
    "null flags exempt nobody": ({}, [f"{SATURDAY} 07:00"], [12]),
    "exempt by name": ({"name": "House", "lastname": "Guest"}, ["12:00"], []),
    "exempt names keep their case": (
        {"name": "house", "lastname": "Guest"},
        ["12:00"],
        [30],
    ),
    "nameless": ({"name": "", "lastname": None}, ["12:00"], []),
    "a space is a name": ({"name": " ", "lastname": ""}, ["12:00"], [30]),
    "unpadded start matches nothing": ({}, [f"{TUESDAY} 08:00"], []),
    "hours across midnight match nothing": ({}, [f"{TUESDAY} 23:00"], []),
    "unpadded finish runs to midnight": ({}, ["2024-01-03 23:00"], [30]),
    "wrong weekday": ({}, ["2024-01-08 12:00", "2024-01-04 12:00"], []),
    "same day and weekday in another month": ({}, ["2024-04-01 12:00"], []),
    "an hour that the session's zone skips": ({}, ["2024-03-10 02:30"], [30]),
}


@pytest.fixture(scope="module")
def charged(spark, tmp_path_factory) -> list[tuple[str, int]]:
    """Return (account, amount) for every charge. Each case uses its name as the account."""
    members, swipes = [], []
    for userid, (case, (overrides, times, _)) in enumerate(CASES.items()):
        members.append(member(userid, ophone=case, **overrides))
        swipes += [
            make_swipe(userid * 10 + n, userid, time) for n, time in enumerate(times)
        ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("cases"),
        members=members,
        swipe_log=swipes * 2,
        tariff_sheet=SHEET,
        exempt_people=[{"name": "House", "lastname": "Guest"}],
    )
    return values(Site(spark, data_dir).charges, "ophone", "amount")


@pytest.mark.parametrize("case", CASES)
def test_charge_amounts(charged, case):
    assert [amount for account, amount in charged if account == case] == CASES[case][2]


def test_charges_are_deduplicated_across_identical_and_incomplete_names(make_site):
    site = make_site(
        tariff_sheet=SHEET,
        members=[
            member(1, name="Ann Lee", lastname="Li"),
            member(2, name="Ann", lastname="Lee Li"),
            member(3, lastname=None),
            member(4, name=None),
        ],
        swipe_log=[
            make_swipe(1, 1, "07:01"),
            make_swipe(2, 2, "07:00"),
            make_swipe(3, 3, "07:00:59"),
            make_swipe(4, 4, "07:00:00"),
        ],
    )
    assert values(site.charges, "ophone") == ["a2", "a3"]


def test_conflicting_and_empty_credentials(make_site):
    site = make_site(
        tariff_sheet=SHEET,
        members=[
            member(1),
            member(2),
            member(3, name=None, lastname=""),
            member(4, cardno="", badgenumber=None),
        ],
        swipe_log=[
            make_swipe(1, 1, "12:01", card_no="c2"),
            make_swipe(2, 1, "12:02", card_no="c3"),
            make_swipe(3, 9, "12:03", card_no=""),
            make_swipe(4, 9, "12:04", pin=None, card_no=None),
            make_swipe(5, 9, "12:05", pin="c1", card_no="p1"),
        ],
    )
    assert values(site.charges, "id", "ophone") == [
        (1, "a1"),
        (1, "a2"),
        (2, "a1"),
        (3, "a4"),
    ]
    unknown_swipes = reports.find_unknown_swipes(site.swipes, site.members)
    assert values(unknown_swipes, "hm") == ["12:02", "12:04", "12:05"]


def test_every_record_has_one_outcome(make_site):
    expected = {
        "no_time": make_swipe(1, 1, None, **GATE),
        "other_door": make_swipe(2, 1, "07:00", device_sn=None, device_name="hall"),
        "no_serial": make_swipe(3, 1, "07:00", device_sn=None),
        "unknown": make_swipe(4, 9, "07:00"),
        "no_tariff": make_swipe(5, 2, "03:00"),
        "exempt": make_swipe(6, 2, "07:00"),
        "charged": make_swipe(7, 1, "07:00", device_sn=""),
        "repeat": make_swipe(8, 1, "07:00"),
    }
    site = make_site(
        tariff_sheet=SHEET,
        members=[member(1), member(2, city="2")],
        swipe_log=expected.values(),
    )
    outcomes = swipe_outcomes(site)
    assert values(outcomes, "id", "outcome") == list(enumerate(expected, 1))


def test_cells_are_normalized_and_reader_mirroring_is_not_transitive(make_site):
    row = offer(
        meal=" cook's\n",
        income="\xa0",
        hours=" 7.00-09:15-late",
        reader_list=";\thall ;",
        price="+7",
        vegetarian=" 12",
        kli="2147483648",
    )
    site = make_site(
        tariff_sheet=number_sheet_rows(offer(day="date", p2="every swipe"), row),
        reader_mirrors=[
            {"from_device": "Hall", "to_device": "Annex ", "to_point": "Hatch"},
            {"from_device": "Annex ", "to_device": "Far", "to_point": "Away"},
        ],
    )
    common_fields = (
        JANUARY,
        2,
        1,
        1,
        False,
        True,
        "cook׳s",
        "cook׳s",
        " 7:00",
        "09:15",
    )
    assert to_multiset(site.tariffs) == {
        (*common_fields, "Hall", "Counter", 7, 0, 0): 1,
        (*common_fields, "Annex ", "Hatch", 7, 0, 0): 1,
    }


def test_sheet_violation_rejects_only_affected_month(make_site):
    site = make_site(
        tariff_sheet=number_sheet_rows(
            offer(), offer(hours=None, reader_list="hall;; ;Hall"), offer("2024-02-01")
        )
    )
    violations = find_sheet_violations(site.tariff_sheet, site.readers)
    assert values(violations, "row_no", "field", "item_no", "value") == [
        (2, "hours", 0, ""),
        (2, "reader_list", 3, " "),
        (2, "reader_list", 4, "Hall"),
    ]
    assert values(site.tariffs, "period") == [date(2024, 2, 1)]


def test_totals_distinguish_null_and_empty_accounts_from_total_row(make_site):
    site = make_site(
        tariff_sheet=SHEET,
        members=[member(1, ophone=None), member(2, ophone="", city="2")],
        swipe_log=[make_swipe(1, 1, "12:00"), make_swipe(2, 2, "12:00")],
    )
    assert values(
        reports.compute_account_totals(site.charges),
        "total_marker",
        "account",
        "amount",
    ) == [
        ("", None, 30),
        ("", "", 15),
        (reports.ACCOUNT_TOTAL_LABEL, "", 45),
    ]
    assert values(reports.compute_meal_totals(site.charges), "day", "count", "sum") == [
        ("1", 2, 60),
        (reports.MEAL_TOTAL_LABEL, 2, 60),
    ]


def test_reader_usage_counts_raw_rows_by_label_or_fallback(make_site):
    site = make_site(
        swipe_log=[
            *[make_swipe(1, 9, "03:00", device_sn=None)] * 2,
            make_swipe(2, 9, "03:00", **ANNEX),
            make_swipe(3, 9, "03:00", event_point_name="Hatch"),
            make_swipe(4, 9, "03:00", **GATE),
            make_swipe(5, 9, None),
        ]
    )
    usage = reports.compute_reader_usage(
        site.swipe_log, site.readers, no_fallback=["Hall"]
    )
    assert values(usage, "device", "count") == [
        (None, 0),
        ("Annex --Hatch", 1),
        ("Main hall", 2),
    ]
