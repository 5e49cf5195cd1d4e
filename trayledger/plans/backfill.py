"""Resumable, batched backfill of the full billing history."""

from datetime import date
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayledger.billing import reports
from trayledger.operators.totals import sum_by_key
from trayledger.plans.billing_run import RunResult, bill_from_log
from trayledger.site import Site
from trayledger.storage.tables import period_in, collect_periods
from trayledger.storage.warehouse import Warehouse

_ROW_COUNTS = {
    "billing_rows": reports.BILLING,
    "meal_rows": reports.MEAL_TOTALS,
    "account_rows": reports.ACCOUNT_TOTALS,
    "usage_rows": reports.READER_USAGE,
    "unknown_rows": reports.UNKNOWN_SWIPES,
}
_METRIC_COLUMNS = [*_ROW_COUNTS, "amount"]


def pending_periods(site: Site, warehouse: Warehouse) -> list[date]:
    """Return the months that have a tariff sheet but are not marked as billed in the ledger.

    Rejected months come last. They are retried because their sheets may have been corrected.
    """
    ledger = warehouse.backfill_ledger
    statuses = (
        dict(ledger.read().select("period", "status").collect())
        if ledger.exists()
        else {}
    )
    pending = [
        period
        for period in collect_periods(site.tariff_sheet)
        if statuses.get(period) != "billed"
    ]
    return sorted(pending, key=lambda period: period in statuses)


def backfill(
    site: Site,
    warehouse: Warehouse,
    months_per_step: int = 6,
    stop_after: int | None = None,
    output_dir: str | None = None,
) -> None:
    """Bill every pending month, or only the next ``stop_after`` months.

    A month is recorded in the ledger only after all its reports are written, with metrics read
    back from them. After a failure, a rerun repeats the last batch and skips completed months.
    """
    batches = list(
        batched(pending_periods(site, warehouse)[:stop_after], months_per_step)
    )
    for periods in batches or [()]:
        result = bill_from_log(site, warehouse, periods, output_dir)
        warehouse.backfill_ledger.replace(_ledger_rows(warehouse, result))


def _ledger_rows(warehouse: Warehouse, result: RunResult) -> DataFrame:
    months = pa.table(
        {"period": pa.array([*result.periods, *result.rejected], pa.date32())}
    )
    zero_metrics = dict.fromkeys(_METRIC_COLUMNS, F.lit(0))
    metric_dfs = [warehouse.spark.createDataFrame(months).withColumns(zero_metrics)]
    if result.periods:
        for metric, layout in _ROW_COUNTS.items():
            report = warehouse.report(layout).read().filter(period_in(result.periods))
            amount_cols = ["amount"] if layout is reports.BILLING else []
            metric_dfs.append(
                report.select("period", F.lit(1).alias(metric), *amount_cols)
            )
    is_billed = period_in(result.periods)
    return sum_by_key(["period"], *metric_dfs).select(
        "period",
        F.when(is_billed, "billed").otherwise("rejected").alias("status"),
        *(F.when(is_billed, F.col(metric)).alias(metric) for metric in _METRIC_COLUMNS),
    )
