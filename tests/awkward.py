"""Synthetic site data with frequent edge cases. Some text is intentionally corrupted."""

from datetime import datetime, timedelta
from random import Random

from tests.builders import (
    make_export_rows,
    member,
    number_sheet_rows,
    offer,
    make_reader,
    make_swipe,
)
from trayledger import schemas
from trayledger.functions.cells import NO, WEEKDAYS, YES

_EDGE_CASE_READERS = [
    make_reader("hall", "Hall", "Counter", "Main hall"),
    make_reader("hall again", "Hall", "Counter", "Main hall"),
    make_reader("salad", "Hall", 'Bar, "cold"', None),
    make_reader("annex", "Annex ", "Counter", "Main hall"),
    make_reader("kiosk", "Orchard Kiosk", "Window", " "),
    make_reader("unused", "Cellar", "Tap", "Cellar"),
]
_OTHER_DOORS = [
    ("Gate", "In"),
    ("Gate", "Out"),
    ("", ""),
    ("annex", "COUNTER "),
    ("Hall", "Window"),
    ("Orchard Kiosk", "Counter"),
    ("Hall", None),
    (None, "Counter"),
]
_DOORS = [
    (row["device_name"], row["event_point_name"]) for row in _EDGE_CASE_READERS[:5]
] * 3 + _OTHER_DOORS

# Covers year and month ends, a leap day, a Friday, a Saturday, and a spring DST transition.
_DAYS = [
    "2023-11-05",
    "2023-12-31",
    *(f"2024-01-{day:02d}" for day in (1, 2, 3, 4, 5, 6, 8, 9, 31)),
    "2024-02-01",
    "2024-02-29",
    "2024-03-10",
    "2024-04-01",
    "2024-06-03",
]
_INVALID_CLOCK_DAYS = ["2000-01-01", "1969-12-31", "0001-01-02"]
_BASE_TIMES = ["00:00:00", "01:59:00", "10:30:00", "12:00:00", "15:00:00", "23:40:00"]
_OFFSET_SECONDS = [
    0,
    0,
    1,
    59,
    60,
    61,
    120,
    121,
    899,
    900,
    1200,
    1201,
    1800,
    1801,
    3600,
    3601,
]
_HOURS = [
    "00.00-03.00",
    "10.30-12.00",
    "12:00-15:30",
    "11.00-23.59",
    "12.00-12.00-late",
]
_MALFORMED_HOURS = [
    "7.00-9.00",
    "06.30-9.15",
    "22.00-01.00",
    "11.45 - 15.40",
    "-",
    "-12.01",
]
_EDGE_CASE_PRICES = [
    "",
    None,
    "0",
    "-4",
    "+7",
    " 12",
    "12.5",
    "2147483647",
    "2147483648",
    "٣",
]
_PINS = [f"p{number}" for number in range(45)] + ["", None, "c1"]
_CARDS = [f"c{number}" for number in range(45)] + ["", None, "p1", "c1 ", "C2", "c😀"]
_NAMES = ["Ann", "ann", "Anne", "Ann Lee", "Zoë", "Zo😀", "<&>", "", " ", None]
_LAST_NAMES = ["Lee", "Lee", "Li", "Lee Li", 'O"Hare, \\', "לי", "x" * 300, "", None]
_FLAGS = [None, None, "", "0", "1", "2", " 1", "yes"]


def _random_member(rng: Random, userid: int) -> dict:
    return {
        "userid": userid,
        "badgenumber": rng.choice(_PINS[12:]),
        "cardno": rng.choice(_CARDS[12:]),
        "name": rng.choice(_NAMES),
        "lastname": rng.choice(_LAST_NAMES),
        "ophone": rng.choice(["900", "900", "900", "10", "9", " ", "", None]),
    } | {flag: rng.choice(_FLAGS) for flag in ("fphone", "pager", "city")}


def _random_log_record(rng: Random, record_id: int) -> dict:
    base_time = f"{rng.choice(_DAYS + _INVALID_CLOCK_DAYS)} {rng.choice(_BASE_TIMES)}"
    event_time = datetime.fromisoformat(base_time) + timedelta(
        seconds=rng.choice(_OFFSET_SECONDS)
    )
    device, event_point = rng.choice(_DOORS)
    is_hot_key = rng.random() < 1 / 3
    return {
        "id": record_id,
        "time": None if rng.random() < 0.02 else event_time,
        "pin": "p20" if is_hot_key else rng.choice(_PINS),
        "card_no": "c20" if is_hot_key else rng.choice(_CARDS),
        "device_sn": rng.choice(["S1"] * 10 + ["", None]),
        "device_name": device,
        "event_point_name": event_point,
    }


def _random_sheet_row(rng: Random, day: str) -> dict:
    aliases = rng.choices(
        [row["reader_alias"] for row in _EDGE_CASE_READERS] + ["", " hall\t"], k=4
    )
    row = offer(
        day,
        p2=rng.choice([YES, NO]),
        youth=rng.choice([YES, NO]),
        income=rng.choice(["daily", "cook's", " ", None]),
        meal=rng.choice(["lunch", " lunch\n", "cook's table", "Tea", None]),
        hours=rng.choice(_HOURS * 4 + _MALFORMED_HOURS),
        reader_list=";".join(aliases),
    )
    for price_column in ("price", "vegetarian", "kli"):
        row[price_column] = rng.choice([row[price_column]] * 20 + _EDGE_CASE_PRICES)
    corruptions = [
        {"day": rng.choice(["0", "31", "-2147483648", "+1", "1.0", " 1", None])},
        {"day_name": rng.choice(WEEKDAYS)},
        {"reader_list": rng.choice([";", None])},
    ]
    return row | rng.choice([{}] * 20 + corruptions)


def _random_sheet(rng: Random, days: list[str], spoilt_day: str) -> list[dict]:
    rows = [_random_sheet_row(rng, day) for day in days for _ in range(6)]
    invalid_row = offer(
        spoilt_day, day_name="?", p2="", youth=None, hours="12", reader_list=";Hall; "
    )
    return number_sheet_rows(*rows, *rows[::9], invalid_row)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table except the workbooks."""
    rng = Random(seed)
    record_ids = [
        -(2**63),
        -5,
        2**63 - 1,
        *(rng.randrange(2**50) for _ in range(40)),
        *range(1500),
    ]
    swipes = [_random_log_record(rng, record_id) for record_id in record_ids]
    swipes += rng.choices(swipes, k=150) + [swipes[50]] * 200
    rng.shuffle(swipes)
    members = [_random_member(rng, userid) for userid in range(-3, 47)]
    swipe_updates = [
        _random_log_record(rng, record_id) for record_id in range(1480, 1600)
    ]
    member_updates = [_random_member(rng, userid) for userid in (1, 2, 2, 3, 90)]
    malformed_lines = [
        "",
        "id,time",
        '1,"cut',
        "x,,,,,,",
        '1,"30-02-2024 10:00:00",,,,,',
        '1,"",,,,,',
    ]
    member_pair = [member(70, ophone=None), member(71)]
    paired_swipes = [
        (userid, f"{day} 12:00:{15 * (userid % 2):02d}")
        for day in _DAYS[2:5]
        for userid in (70, 71)
    ]
    return {
        "swipe_log": swipes
        + [make_swipe(n, *swipe) for n, swipe in enumerate(paired_swipes, 2_000)],
        "members": members + member_pair,
        "readers": _EDGE_CASE_READERS,
        "tariff_sheet": _random_sheet(rng, _DAYS[:-1], spoilt_day="2023-12-31"),
        "tariff_revisions": _random_sheet(
            rng, _DAYS[1:12] + _DAYS[-1:], spoilt_day="2024-02-01"
        ),
        "reader_mirrors": [
            {"from_device": "Hall", "to_device": "Annex ", "to_point": "Counter"},
            {"from_device": "Hall", "to_device": "Annex ", "to_point": "Counter"},
            {"from_device": "Annex ", "to_device": "Nowhere", "to_point": "Counter"},
        ],
        "exempt_people": [
            {"name": "Anne", "lastname": name} for name in ("Lee", "Lee", "Li", "")
        ],
        "access_grants": [
            {
                "id": grant_id,
                "acclevelset_id": rng.choice([39, 39, 7, None]),
                "employee_id": rng.choice([*range(60), None]),
            }
            for grant_id in range(80)
        ],
        "card_register": number_sheet_rows(
            *(
                {
                    "card_no": rng.choice(_CARDS[:14] + _CARDS[-8:]),
                    "holder": rng.choice(["visitor", "", None]),
                    "replaced_by": rng.choice(_CARDS[:25] + ["", None] * 3),
                }
                for _ in range(50)
            )
        ),
        "log_dump": make_export_rows(
            "a.csv", schemas.SWIPE_LOG, swipes[:40] + swipe_updates
        )
        + make_export_rows(
            "b.csv",
            schemas.SWIPE_LOG,
            [_random_log_record(rng, n) for n in (1590, 1590, 1700)],
        )
        + make_export_rows(
            "c.csv", schemas.SWIPE_LOG, [_random_log_record(rng, 3), *malformed_lines]
        ),
        "member_dump": make_export_rows("a.csv", schemas.MEMBERS, members[2:])
        + make_export_rows("b.csv", schemas.MEMBERS, member_updates)
        + make_export_rows(
            "c.csv",
            schemas.MEMBERS,
            [_random_member(rng, 5), "9223372036854775808,,,,,,,,"],
        ),
    }
