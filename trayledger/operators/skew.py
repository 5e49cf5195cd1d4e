"""Hot key detection for skew handling. It only affects partition balance, never results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayledger.session import get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_HOT_SHARE_OF_PARTITION = 0.25


def estimate_key_counts(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Estimate the row ``count`` per key from a sample."""
    sample = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    return sample.groupBy(*sample.columns).agg(
        (F.count("*") / _SAMPLE_FRACTION).alias("count")
    )


def hot_key_predicate(counts: DataFrame, keys: Sequence[str], min_rows: int) -> Column:
    """Build a predicate for keys whose ``count`` is at least a quarter of an average partition.

    Keys below ``min_rows`` are not worth splitting. At most four keys per shuffle partition can
    reach the threshold, so the collected list stays small for any input.
    """
    key_hash = F.xxhash64(*keys)
    min_share = _HOT_SHARE_OF_PARTITION / get_shuffle_partitions(counts.sparkSession)
    threshold = counts.agg(
        F.greatest(F.sum("count") * min_share, F.lit(min_rows))
    ).scalar()
    hot_key_hashes = counts.filter(F.col("count") >= threshold).select(key_hash)
    return key_hash.isin([row[0] for row in hot_key_hashes.collect()])
