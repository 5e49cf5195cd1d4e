"""Data quality checks for the raw swipe log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayledger.functions.clock import (
    SECONDS_PER_DAY,
    from_wall_seconds,
    period_of,
    wall_seconds,
)
from trayledger.functions.text import is_filled
from trayledger.operators.joins import broadcast_if_small, join_lookup
from trayledger.operators.ranking import number_rows
from trayledger.operators.sequences import with_running_max
from trayledger.operators.sizes import repartition_if_large
from trayledger.operators.totals import count_by_key
from trayledger.schemas import READER_COLUMNS
from trayledger.storage.scratch import materialize

_RUN_RECORDS = 1_024
_NEIGHBOURS = 3


def profile_log_quality(log: DataFrame) -> DataFrame:
    """Count duplicates, missing serials or credentials, and distinct cards per month and device."""
    flagged_rows = log.select(
        "id",
        "time",
        "device_name",
        F.when(is_filled("card_no"), F.col("card_no")).alias("card"),
        F.col("device_sn").isNull().alias("no_serial"),
        (~is_filled("pin") & ~is_filled("card_no")).alias("no_credentials"),
    )
    return (
        count_by_key(flagged_rows, flagged_rows.columns, "rows")
        .groupBy(period_of("time").alias("period"), "device_name")
        .agg(
            F.sum("rows").alias("log_rows"),
            F.sum(F.col("rows") - 1).alias("copies"),
            F.count_if("no_serial").alias("no_serial"),
            F.count_if("no_credentials").alias("no_credentials"),
            F.count_distinct("card").alias("cards"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def late_uploads(log: DataFrame, late_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Measure lag behind the event-time high-water mark in upload order, per month and device."""
    records = log.dropna(subset="time").select("id", "time", "device_name").distinct()
    lag_seconds = wall_seconds("high_mark") - wall_seconds("time")
    return (
        with_running_max(records, "id", "time", "high_mark")
        .groupBy(period_of("time").alias("period"), "device_name")
        .agg(
            F.count("*").alias("records"),
            F.count_if(lag_seconds > late_seconds).alias("late_records"),
            F.max(lag_seconds).alias("max_lag_seconds"),
            F.count_if(period_of("high_mark") > period_of("time")).alias(
                "after_month_end"
            ),
        )
    )


def estimate_lost_times(log: DataFrame, tolerance_days: int = 365) -> DataFrame:
    """Return records with a null or implausible timestamp, adding an ``estimated_time``."""
    return join_lookup(
        log, build_time_estimates(log, tolerance_days), ["id"]
    ).distinct()


def build_time_estimates(log: DataFrame, tolerance_days: int = 365) -> DataFrame:
    """Materialize the ``id`` and ``estimated_time`` of each record with an invalid timestamp.

    Most records are uploaded immediately, so neighbours in upload order have similar timestamps. A
    timestamp is valid if it is within ``tolerance_days`` of the median of its run of about a
    thousand consecutive records. The estimate is the median of the valid timestamps among the three
    records on each side, falling back to the run's last preceding valid timestamp, then to the
    run's median. A faulty clock therefore only affects neighbouring records. A run with no
    timestamps yields nulls.
    """
    records, record_count = number_rows(log.select("id", "time"), ["id"], distinct=True)
    last_run = max(record_count // _RUN_RECORDS - 1, 0)
    run_window = Window.partitionBy("run")
    ordered_window = run_window.orderBy("id")
    event_seconds = F.col("second")
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY second)")
    valid_seconds = F.when(
        F.abs(event_seconds - F.col("usual")) <= tolerance_days * SECONDS_PER_DAY,
        event_seconds,
    )
    offsets = (offset for offset in range(-_NEIGHBOURS, _NEIGHBOURS + 1) if offset)
    neighbour_times = F.array_sort(F.array_compact("nearby"))
    estimate = F.coalesce(
        F.get(neighbour_times, F.shiftright(F.size(neighbour_times) - 1, 1)),
        "earlier",
        "usual",
    )
    run_no = F.least(F.floor(F.col("row_no") / _RUN_RECORDS), F.lit(last_run))
    return materialize(
        repartition_if_large(records.withColumn("run", run_no), "run")
        .withColumn("second", wall_seconds("time"))
        .withColumn("usual", median.over(run_window))
        .withColumn("trusted", valid_seconds)
        .withColumn(
            "nearby",
            F.array(
                *(F.lag("trusted", offset).over(ordered_window) for offset in offsets)
            ),
        )
        .withColumn("earlier", F.last("trusted", ignorenulls=True).over(ordered_window))
        .filter(F.col("trusted").isNull())
        .select(
            "id", from_wall_seconds(estimate.cast("bigint")).alias("estimated_time")
        )
    )


def normalized_reader_name() -> Column:
    """Return a ``spelling`` struct of the reader's device and point, lowercased without spaces."""
    parts = (
        F.replace(F.lower(name), F.lit(" ")).alias(name) for name in READER_COLUMNS
    )
    return F.struct(*parts).alias("spelling")


def unregistered_readers(log: DataFrame, readers: DataFrame) -> DataFrame:
    """Find readers that billing ignores, with any meal reader differing only in case or spaces."""
    unregistered = (
        log.dropna(subset=READER_COLUMNS)
        .join(broadcast_if_small(readers), READER_COLUMNS, "left_anti")
        .groupBy(*READER_COLUMNS)
        .agg(
            F.count_distinct("id").alias("records"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    known_devices = readers.select(
        "device_name", F.lit(True).alias("known_device")
    ).distinct()
    aliases = readers.groupBy(normalized_reader_name()).agg(
        F.min("reader_alias").alias("suggested_alias")
    )
    return (
        unregistered.select("*", normalized_reader_name())
        .join(broadcast_if_small(known_devices), "device_name", "left")
        .join(broadcast_if_small(aliases), "spelling", "left")
        .fillna({"known_device": False})
        .select(*unregistered.columns, "known_device", "suggested_alias")
    )
