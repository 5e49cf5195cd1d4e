"""Top-N per key and consecutive row numbering, without sending a whole group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayledger.operators.sizes import estimate_task_count
from trayledger.storage.scratch import materialize

Columns = Sequence[Column | str]

# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
ROW_NUMBER_BITS = 33


def top_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in a ``place`` column.

    Spark rewrites this filter as a window group limit that also runs before the shuffle, so each
    task emits at most ``limit`` rows per key, regardless of skew. This applies up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the first row per key. Null is treated as a regular key value."""
    return top_per_key(df, keys, order_by, 1).drop("place")


def run_row_offset(keys: Columns, run_col: str, size: str) -> Column:
    """Return each run's row offset: the total ``size`` of the preceding runs for its key.

    Expects one row per run of consecutive rows. Adding a row's position within its run to the
    offset gives its row number within the key.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(run_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(size).over(window), F.lit(0))


def number_rows(
    df: DataFrame, order_by: Columns, distinct: bool = False
) -> tuple[DataFrame, int]:
    """Add a consecutive, zero-based ``row_no`` in the given order, and also return the row count.

    The rows are range-partitioned, sorted and materialized. Only per-partition row counts are
    collected. ``distinct`` deduplicates the rows first, with no extra shuffle for a large table.
    """
    if (num_tasks := estimate_task_count(df)) > 1:
        df = df.repartitionByRange(num_tasks, *order_by)
    if distinct:
        df = df.distinct()
    sorted_df = (
        df.sortWithinPartitions(*order_by) if num_tasks > 1 else df.orderBy(*order_by)
    )
    with_ids = materialize(
        sorted_df.withColumn("row_no", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("row_no", ROW_NUMBER_BITS).cast("int")
    counts = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate((counts.get(i, 0) for i in range(max(counts, default=0))), initial=0)
    )
    offset = F.lit(offsets).cast("array<bigint>")[partition_id]
    numbered = with_ids.withColumn(
        "row_no", offset + F.col("row_no") % 2**ROW_NUMBER_BITS
    )
    return numbered, sum(counts.values())
