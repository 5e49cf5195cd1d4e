"""Load prices, swipes and CSV exports into the warehouse."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from trayledger import schemas
from trayledger.billing.reports import compute_reader_usage
from trayledger.billing.swipes import (
    deduplicate_swipes,
    extract_meal_swipes,
    filter_by_month,
)
from trayledger.billing.tariffs import (
    SheetValidationResult,
    validate_sheets,
    decode_tariffs,
)
from trayledger.functions.clock import period_of
from trayledger.session import run_concurrently
from trayledger.site import Site
from trayledger.sources.dumps import ValidatedDumps, read_dump_folder, read_dump_table
from trayledger.sources.workbooks import read_workbooks
from trayledger.storage.tables import UnpartitionedTable, period_in
from trayledger.storage.warehouse import Warehouse


def load_prices(
    site: Site, warehouse: Warehouse, sheet: DataFrame
) -> SheetValidationResult:
    """Overwrite the stored tariffs of every month whose sheet is valid.

    Rejected months keep their existing tariffs.
    """
    validation = validate_sheets(sheet, site.readers)
    store_tariffs(site, warehouse, sheet, validation.accepted)
    return validation


def store_tariffs(
    site: Site, warehouse: Warehouse, sheet: DataFrame, valid_periods: Collection[date]
) -> None:
    """Overwrite the stored tariffs of months whose sheets have already passed validation."""
    tariffs = decode_tariffs(
        sheet.filter(period_in(valid_periods)), site.readers, site.reader_mirrors
    )
    warehouse.tariffs.replace(tariffs, valid_periods)


def load_swipes(
    warehouse: Warehouse,
    log: DataFrame,
    readers: DataFrame,
    periods: Collection[date] = (),
) -> None:
    """Overwrite the stored swipes for ``periods`` and for every month with swipes in the log."""
    warehouse.swipes.replace(
        deduplicate_swipes(extract_meal_swipes(log, readers)), periods
    )


def import_workbooks(warehouse: Warehouse, folder: str) -> DataFrame:
    """Return the sheet rows of the readable workbooks in a folder, and record skipped files."""
    workbooks = read_workbooks(warehouse.spark, folder)
    warehouse.skipped_workbooks.replace(workbooks.skipped_files)
    return workbooks.rows


def validate_log_exports(
    warehouse: Warehouse, exports: str | DataFrame
) -> ValidatedDumps:
    """Validate log exports from a folder or a DataFrame of lines, and record rejected files."""
    return _validate_exports(exports, schemas.SWIPE_LOG, warehouse.rejected_log_files)


def validate_member_exports(
    warehouse: Warehouse, exports: str | DataFrame
) -> ValidatedDumps:
    """Validate member exports from a folder or a DataFrame of lines, and record rejected files."""
    return _validate_exports(exports, schemas.MEMBERS, warehouse.rejected_member_files)


def _validate_exports(
    exports: str | DataFrame, schema: StructType, rejects_table: UnpartitionedTable
) -> ValidatedDumps:
    if isinstance(exports, str):
        validated_dumps = read_dump_folder(rejects_table.spark, exports, schema)
    else:
        validated_dumps = read_dump_table(exports, schema)
    rejects_table.replace(validated_dumps.rejected_files)
    return validated_dumps


def import_log(warehouse: Warehouse, folder: str) -> None:
    """Store all rows of a folder's valid log exports by month, and record rejected files."""
    records = validate_log_exports(warehouse, folder).records
    warehouse.imported_log.replace(
        records.select(
            "dump_file", period_of("time").alias("period"), *schemas.SWIPE_LOG.names
        )
    )


def import_members(warehouse: Warehouse, folder: str) -> None:
    """Overwrite the stored members with a folder's valid exports, and record rejected files."""
    warehouse.members.replace(
        validate_member_exports(warehouse, folder).latest().drop("dump_file")
    )


def load_log_stages(
    site: Site, warehouse: Warehouse, log: DataFrame, periods: Collection[date] = ()
) -> None:
    """Rebuild the staged meal swipes and reader counts for the log's months and ``periods``."""
    reader_counts = compute_reader_usage(log, site.readers, site.no_fallback_devices)
    jobs = [
        partial(load_swipes, warehouse, log, site.readers, periods),
        partial(warehouse.reader_counts.replace, reader_counts, periods),
    ]
    run_concurrently(site.spark, jobs)


def load_exports(
    site: Site, warehouse: Warehouse, period: date, log_folder: str, member_folder: str
) -> None:
    """Load members and one month's log and swipes from CSV exports, and record rejected files.

    The log is deduplicated to the latest exported record per id before filtering by month. Other
    months are unchanged, and the loaded month can then be billed without the exports.
    """

    def load_month() -> None:
        records = validate_log_exports(warehouse, log_folder).latest().drop("dump_file")
        month_records = filter_by_month(records, [period]).withColumn(
            "period", period_of("time")
        )
        warehouse.log.replace(month_records, [period])
        load_log_stages(site, warehouse, read_stored_log(warehouse, [period]), [period])
        for table in (warehouse.log, warehouse.swipes):
            table.mark_stored([period])

    run_concurrently(
        site.spark, [load_month, partial(import_members, warehouse, member_folder)]
    )


def read_stored_log(warehouse: Warehouse, periods: Collection[date]) -> DataFrame:
    """Read the stored log records for the given months, with the raw log's columns."""
    return warehouse.log.read_periods(periods).drop("period")
