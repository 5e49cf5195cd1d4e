"""Skew-resistant window operators for rows in time or upload order.

A window partitioned by key alone would send all rows of a heavily used card to one task. Here
every window covers either a small slice or rows that were pre-aggregated per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayledger.functions.clock import wall_seconds
from trayledger.operators.skew import estimate_key_counts, hot_key_predicate
from trayledger.operators.totals import union_by_name

_LOOKBACKS_PER_SLICE = 8
_CROWDED_SLICE_ROWS = 50_000
_BLOCK_BITS = (18, 23, 23)
_SIGN_BIT = -(1 << 63)


def skewed_key_predicate(df: DataFrame, keys: Sequence[str], lookback: int) -> Column:
    """Build a predicate for keys with too many rows in a single time slice of `with_previous`."""
    slice_counts = estimate_key_counts(
        df, [*keys, time_slot(lookback * _LOOKBACKS_PER_SLICE).alias("slot")]
    )
    max_counts = slice_counts.groupBy(*keys).agg(F.max("count").alias("count"))
    return hot_key_predicate(max_counts, keys, _CROWDED_SLICE_ROWS)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    lookback: int,
    tiebreakers: Sequence[str] = (),
    crowded: Column | None = None,
) -> DataFrame:
    """Add the latest non-null ``value`` from the preceding rows with the same key.

    Rows are ordered by ``time``, ``tiebreakers`` and ``id``. Adds the value as ``previous`` and the
    elapsed time as ``gap_seconds``; both are null if there is no such row within ``lookback``
    seconds. This is a lag if every row has a value, and an as-of join if only some do.

    Each key is partitioned into time slices. Rows within ``lookback`` of a slice's end are
    replicated into the next slice, so one shuffle is enough. For skewed keys, selected by the
    ``crowded`` predicate, slices are subpartitioned by second and ID block, and only the last
    preceding value is carried into each subpartition.
    """
    crowded = F.lit(False) if crowded is None else crowded
    width = lookback * _LOOKBACKS_PER_SLICE
    second = F.col("_second")
    row_slice = F.floor(second / width)
    last_slice = F.floor(
        (second + F.when(F.col("_offer").isNull(), 0).otherwise(lookback)) / width
    )
    subpartition = F.struct(second, *tiebreakers, F.shiftright("id", _BLOCK_BITS[0]))
    sliced = (
        df.withColumns({"_second": wall_seconds("time"), "_value": value})
        .withColumn(
            "_offer", F.when(F.col("_value").isNotNull(), F.struct("_second", "_value"))
        )
        .withColumn("_slice", F.explode(F.sequence(row_slice, last_slice)))
        .withColumn("_part", F.when(crowded, subpartition))
    )
    slice_keys = ["_slice", *keys]
    last_value = F.max_by("_offer", F.when(F.col("_offer").isNotNull(), F.col("id")))
    carryover_rows = (
        sliced.filter(crowded)
        .groupBy(*slice_keys, "_part")
        .agg(last_value.alias("_offer"))
        .withColumn("_offer", _previous_non_null(slice_keys, ["_part"]))
    )
    # Carryover rows have a null _second, so they sort first and are filtered out afterwards.
    gap = second - F.col("_found._second")
    return (
        union_by_name(sliced, carryover_rows)
        .withColumn(
            "_found",
            _previous_non_null([*slice_keys, "_part"], ["_second", *tiebreakers, "id"]),
        )
        .filter(F.col("_slice") == row_slice)
        .select(
            *df.columns,
            F.when(gap <= lookback, F.col("_found._value")).alias("previous"),
            F.when(gap <= lookback, gap.cast("int")).alias("gap_seconds"),
        )
    )


def _previous_non_null(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last("_offer", ignorenulls=True).over(window)


def time_slot(seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the row's ``time``."""
    return F.floor(wall_seconds("time") / seconds)


def with_session(intervals: DataFrame, key: str, gap: int) -> DataFrame:
    """Sessionize intervals per key, starting a new ``session`` after more than ``gap`` idle seconds.

    Intervals run from ``first_time`` to ``last_time`` and may overlap. Pre-aggregate raw rows by
    ``time_slot(gap)``: rows in the same bucket always share a session, and each key's window is
    then bounded by the time range rather than by its row count.
    """
    window = Window.partitionBy(key).orderBy("first_time", "last_time")
    max_previous_end = F.max(wall_seconds("last_time")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_id = F.count_if("_opens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        intervals.withColumn(
            "_opens", wall_seconds("first_time") - max_previous_end > gap
        )
        .withColumn("session", session_id)
        .drop("_opens")
    )


def with_running_max(
    df: DataFrame, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the global running maximum of ``value_col``, ordered by a unique 64-bit key.

    This is a hierarchical prefix scan over the key's bits. Rows are scanned within blocks of
    adjacent keys, then combined with the maximum of all preceding blocks. Each window's size is
    bounded by its bit width, regardless of the key distribution.
    """
    unsigned_key = F.col(order_col).bitwiseXOR(F.lit(_SIGN_BIT))
    with_blocks = df.withColumn(
        "_block", F.shiftrightunsigned(unsigned_key, _BLOCK_BITS[0])
    )
    block_maxima = with_blocks.groupBy("_block").agg(F.max(value_col).alias("_peak"))
    window = (
        Window.partitionBy("_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_blocks.withColumn("_peak", F.max(value_col).over(window))
        .join(_max_of_preceding_blocks(block_maxima, _BLOCK_BITS[1:]), "_block")
        .select(*df.columns, F.greatest("_peak", "_before").alias(output_col))
    )


def _max_of_preceding_blocks(
    block_maxima: DataFrame, level_bits: Sequence[int]
) -> DataFrame:
    """Return each ``_block`` with the maximum ``_peak`` of all preceding blocks as ``_before``."""
    sibling_window = (
        Window.partitionBy("_parent")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_parents = block_maxima.withColumn(
        "_parent", F.shiftrightunsigned("_block", level_bits[0])
    )
    local_scan = with_parents.withColumn("_before", F.max("_peak").over(sibling_window))
    if len(level_bits) == 1:
        return local_scan.select("_block", "_before")
    parent_maxima = (
        with_parents.groupBy("_parent").agg(F.max("_peak")).toDF("_block", "_peak")
    )
    parent_scan = _max_of_preceding_blocks(parent_maxima, level_bits[1:]).toDF(
        "_parent", "_inherited"
    )
    return local_scan.join(parent_scan, "_parent").select(
        "_block", F.greatest("_before", "_inherited").alias("_before")
    )
