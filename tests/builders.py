"""Builders for test input data. All names, PINs and card numbers are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trayledger import schemas
from trayledger.functions.cells import NO, WEEKDAYS, YES
from trayledger.sources.workbooks import SHEET_COLUMNS

MONDAY = "2024-01-01"
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))


def make_reader(
    alias: str, device: str, event_point: str, label: str | None = None
) -> dict:
    return {
        "reader_alias": alias,
        "device_name": device,
        "event_point_name": event_point,
        "label": label,
    }


READERS = [
    make_reader("hall", "Hall", "Counter", "Main hall"),
    make_reader("annex", "Annex ", "Hatch"),
]
ANNEX = {"device_name": "Annex ", "event_point_name": "Hatch"}
GATE = {"device_name": "Gate", "event_point_name": "In"}


def member(userid: int, **fields: object) -> dict:
    """Build a member row with a PIN, card, name and account derived from ``userid``."""
    prefixes = {
        "badgenumber": "p",
        "cardno": "c",
        "name": "First",
        "lastname": "Last",
        "ophone": "a",
    }
    return (
        {"userid": userid}
        | {column: f"{prefix}{userid}" for column, prefix in prefixes.items()}
        | fields
    )


def make_swipe(
    record_id: int, member_id: int | str, timestamp: str | None, **fields: object
) -> dict:
    """Build a member's swipe at the hall reader. The date defaults to the first Monday of 2024."""
    return {
        "id": record_id,
        "time": timestamp and parse_timestamp(timestamp),
        "pin": f"p{member_id}",
        "card_no": f"c{member_id}",
        "device_sn": "S1",
        "device_name": "Hall",
        "event_point_name": "Counter",
    } | fields


def offer(offer_date: str = MONDAY, **cells: str | None) -> dict:
    """Build a tariff sheet row for a lunch in the hall, charged once per meal."""
    day = date.fromisoformat(offer_date)
    return {
        "period": day.replace(day=1),
        "day": str(day.day),
        "day_name": WEEKDAYS[day.isoweekday() % 7],
        "p2": NO,
        "youth": YES,
        "income": "daily",
        "meal": "lunch",
        "hours": "11.30-16.00",
        "reader_list": "hall",
        "price": "30",
        "vegetarian": "25",
        "kli": "15",
    } | cells


def number_sheet_rows(*rows: dict) -> list[dict]:
    """Add a 1-based ``row_no`` to each sheet row."""
    return [row | {"row_no": row_no} for row_no, row in enumerate(rows, 1)]


def format_csv_line(record: dict, schema: StructType) -> str:
    def format_field(value: object) -> str:
        if isinstance(value, datetime):
            value = f"{value:%d-%m}-{value.year:04d} {value:%H:%M:%S}"
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(format_field(record.get(name)) for name in schema.names)


def format_export_lines(records: Iterable[dict | str], schema: StructType) -> list[str]:
    """Format records as CSV lines, passing strings through unchanged."""
    return [
        record if isinstance(record, str) else format_csv_line(record, schema)
        for record in records
    ]


def make_export_rows(
    file_name: str, schema: StructType, records: Iterable[dict | str]
) -> list[dict]:
    """Build dump table rows for an export file, one row per line."""
    numbered_lines = enumerate(format_export_lines(records, schema), 1)
    return [
        {"dump_file": file_name, "line_no": line_no, "line": line}
        for line_no, line in numbered_lines
    ]


def write_export(path: Path, schema: StructType, records: Iterable[dict | str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(f"{line}\n" for line in format_export_lines(records, schema)).encode()
    )


def write_table(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[table_name])),
        path,
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are empty, except for two default readers."""
    for name, rows in (
        dict.fromkeys(schemas.TABLES, ()) | {"readers": READERS} | tables
    ).items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a JVM-backed DataFrame, so that evaluating it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def workbook(first_sheet_xml: str, shared_strings: str = "") -> bytes:
    """Build an XLSX file with the given XML rows on its first sheet, stored after a draft sheet."""
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    draft_sheet_xml = '<row r="1"><c r="B1"><v>99</v></c></row>'
    parts = {
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets><sheet sheetId="2" r:id="b"/>'
            '<sheet sheetId="1" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            "<Relationships>"
            f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="strings.xml"/>'
            "</Relationships>"
        ),
        "xl/strings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    for sheet_no, rows_xml in enumerate([draft_sheet_xml, first_sheet_xml], 1):
        sheet = f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        parts[f"xl/worksheets/sheet{sheet_no}.xml"] = sheet
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_price_workbook(*rows: dict) -> bytes:
    """Build an XLSX file containing the given tariff sheet rows."""

    def format_cells(row_no: int, row: dict) -> str:
        return "".join(
            f'<c r="{letter}{row_no}" t="inlineStr"><is><t>{escape(row[name])}</t></is></c>'
            for letter, name in SHEET_COLUMNS.items()
        )

    return workbook(
        "".join(
            f"<row>{format_cells(*numbered_row)}</row>"
            for numbered_row in enumerate(rows, 1)
        )
    )


def log(*swipes: tuple) -> list[dict]:
    """Build swipe rows from ``(member_id, timestamp[, fields])`` tuples, with ids starting at 1."""
    return [
        make_swipe(record_id, member_id, timestamp, **(fields[0] if fields else {}))
        for record_id, (member_id, timestamp, *fields) in enumerate(swipes, 1)
    ]


def parse_timestamp(timestamp: str) -> datetime:
    """Parse an ISO timestamp. The date defaults to the first Monday of 2024."""
    return datetime.fromisoformat(
        timestamp if "-" in timestamp else f"{MONDAY} {timestamp}"
    )
