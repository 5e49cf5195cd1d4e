"""Export stored reports as workbooks. Each file is a size-limited group written by one task."""

import json
import logging
from collections.abc import Collection, Iterable
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayledger.session import get_shuffle_partitions
from trayledger.storage import xlsx
from trayledger.storage.files import Folder, read_file, save_file
from trayledger.storage.reports import ReportLayout, ReportTable

logger = logging.getLogger(__name__)

EXPORT_INDEX = "_export.json"
SHEET_ROW_LIMIT = 1_048_576
ROWS_PER_FILE = 100_000

_CONTROL_TOTAL_COLUMNS = ["data_rows", "space_cells", "integer_sum"]
_MANIFEST_SCHEMA = pa.schema(
    {
        "period": pa.date32(),
        "report": pa.string(),
        "file_name": pa.string(),
        "files": pa.int32(),
    }
    | dict.fromkeys(_CONTROL_TOTAL_COLUMNS, pa.int64())
)


def format_workbook_name(report_name: str, period: date, part: int = 1) -> str:
    """Like ``meals1-2024.xlsx``. Continuation files sort after it, in order."""
    part_suffix = f"_part{part:07d}" if part > 1 else ""
    return f"{report_name}{period.month}-{period.year}{part_suffix}.xlsx"


def export_report(
    report: ReportTable,
    periods: Collection[date],
    output_dir: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> list[dict]:
    """Write a report's workbooks for the given months and return one manifest entry per month.

    Control totals are computed from the saved files. A month with no rows gets a header-only
    workbook. Raises if any file cannot be saved.
    """
    if not 0 < rows_per_file < SHEET_ROW_LIMIT:
        raise ValueError(f"rows_per_file must be from 1 to {SHEET_ROW_LIMIT - 1}")
    numbered_df = report.read_numbered(periods)
    report_name = report.layout.name
    folder = Folder(numbered_df.sparkSession, output_dir)
    folder.create()
    save_workbook = partial(_save_workbook, folder.uri, report.layout.headings)
    existing_files = folder.names()

    def save_part(table: pa.Table) -> pa.Table:
        period = table["period"][0].as_py()
        part = table["part"][0].as_py()
        cells = table.sort_by("line").drop_columns(["task", "period", "part", "line"])
        control_totals = save_workbook(
            format_workbook_name(report_name, period, part), cells
        )
        return pa.Table.from_pylist([{"period": period} | control_totals])

    # Assign a month's files to consecutive partitions. Hashing so few groups would cause skew.
    num_partitions = get_shuffle_partitions(numbered_df.sparkSession)
    totals_df = (
        numbered_df.withColumn("part", F.floor(F.col("line") / rows_per_file) + 1)
        .withColumn(
            "task", ((F.hash("period") + F.col("part")) % num_partitions).cast("int")
        )
        .repartitionById(num_partitions, "task")
        .groupBy("task", "period", "part")
        .applyInArrow(
            save_part,
            ", ".join(
                ["period date", *(f"{name} bigint" for name in _CONTROL_TOTAL_COLUMNS)]
            ),
        )
        .groupBy("period")
        .agg(
            F.count("*").alias("files"),
            *(F.sum(name).alias(name) for name in _CONTROL_TOTAL_COLUMNS),
        )
    )
    totals_by_period = {row.period: row.asDict() for row in totals_df.collect()}

    entries = []
    for period in periods:
        first_file = format_workbook_name(report_name, period)
        entry = totals_by_period.get(period) or {
            "period": period,
            "files": 1,
        } | save_workbook(first_file)
        for stale_file in _find_stale_part_files(
            existing_files, report_name, period, entry["files"]
        ):
            save_workbook(stale_file)
        entries.append(entry | {"report": report_name, "file_name": first_file})
    return entries


def supersede_earlier_export(
    spark: SparkSession,
    output_dir: str,
    entries: list[dict],
    layouts: Iterable[ReportLayout],
) -> None:
    """After a full export, truncate stale workbooks left by the previous full export.

    `EXPORT_INDEX` lists the ``current`` and ``superseded`` files. A file written by the previous
    export but not by this one is overwritten with a header-only workbook, unless it has since been
    modified. The caller owns the directory and is responsible for deleting these files.
    """
    folder = Folder(spark, output_dir)
    folder.create()
    empty_workbooks = {
        layout.name: xlsx.encode(layout.headings, pa.table({})) for layout in layouts
    }
    index = (
        json.loads(read_file(folder.uri, EXPORT_INDEX))
        if folder.holds(EXPORT_INDEX)
        else {}
    )

    def build_index_entry(name: str, report_name: str) -> dict:
        return {"report": report_name, "modified": folder.modified(name)}

    current = {}
    for entry in entries:
        for part in range(1, entry["files"] + 1):
            name = format_workbook_name(entry["report"], entry["period"], part)
            current[name] = build_index_entry(name, entry["report"])
    superseded = {}
    for name, previous_entry in (
        index.get("superseded", {}) | index.get("current", {})
    ).items():
        if name in current or not folder.holds(name):
            continue
        empty_workbook = empty_workbooks[previous_entry["report"]]
        if build_index_entry(
            name, previous_entry["report"]
        ) == previous_entry or folder.starts_with(name, empty_workbook):
            save_file(folder.uri, name, empty_workbook)
            superseded[name] = build_index_entry(name, previous_entry["report"])
            logger.warning("%s is superseded and now empty; it can be deleted", name)
    index_json = json.dumps({"current": current, "superseded": superseded}, indent=1)
    save_file(folder.uri, EXPORT_INDEX, index_json.encode())


def build_manifest(spark: SparkSession, entries: list[dict]) -> DataFrame:
    """Build a manifest DataFrame from the entries returned by `export_report`."""
    return spark.createDataFrame(pa.Table.from_pylist(entries, _MANIFEST_SCHEMA))


def _save_workbook(
    folder_uri: str, headings: list[str], file_name: str, cells: pa.Table | None = None
) -> dict[str, int]:
    save_file(folder_uri, file_name, xlsx.encode(headings, cells or pa.table({})))
    return xlsx.compute_control_totals(read_file(folder_uri, file_name))


def _find_stale_part_files(
    file_names: list[str], report_name: str, period: date, num_files: int
) -> list[str]:
    """Return stale part files left by a previous, larger export.

    The caller owns the output directory, so these are overwritten with empty workbooks, not deleted.
    """
    prefix = format_workbook_name(report_name, period).removesuffix(".xlsx") + "_part"
    last_file = format_workbook_name(report_name, period, num_files)
    return [name for name in file_names if name.startswith(prefix) and name > last_file]
