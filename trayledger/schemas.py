"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_LONG = LongType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SWIPE_LOG = _schema(
    id=_LONG,
    time=TimestampNTZType(),
    pin=_STRING,
    card_no=_STRING,
    device_sn=_STRING,
    device_name=_STRING,
    event_point_name=_STRING,
)

MEMBERS = _schema(
    userid=_LONG,
    badgenumber=_STRING,
    cardno=_STRING,
    name=_STRING,
    lastname=_STRING,
    ophone=_STRING,
    fphone=_STRING,
    pager=_STRING,
    city=_STRING,
)

TARIFF_SHEET = _schema(
    period=DateType(),
    row_no=_LONG,
    day=_STRING,
    day_name=_STRING,
    p2=_STRING,
    youth=_STRING,
    income=_STRING,
    meal=_STRING,
    hours=_STRING,
    reader_list=_STRING,
    price=_STRING,
    vegetarian=_STRING,
    kli=_STRING,
)

DUMP_LINES = _schema(dump_file=_STRING, line_no=_LONG, line=_STRING)

TABLES = {
    "swipe_log": SWIPE_LOG,
    "members": MEMBERS,
    "tariff_sheet": TARIFF_SHEET,
    "tariff_revisions": TARIFF_SHEET,
    "tariff_workbooks": _schema(file_name=_STRING, content=BinaryType()),
    "log_dump": DUMP_LINES,
    "member_dump": DUMP_LINES,
    "readers": _schema(
        reader_alias=_STRING,
        device_name=_STRING,
        event_point_name=_STRING,
        label=_STRING,
    ),
    "reader_mirrors": _schema(from_device=_STRING, to_device=_STRING, to_point=_STRING),
    "exempt_people": _schema(name=_STRING, lastname=_STRING),
    "access_grants": _schema(id=_LONG, acclevelset_id=_LONG, employee_id=_LONG),
    "card_register": _schema(
        row_no=_LONG, card_no=_STRING, holder=_STRING, replaced_by=_STRING
    ),
}

# Composite key of a card reader: a single door or counter on a device.
READER_COLUMNS = ["device_name", "event_point_name"]
