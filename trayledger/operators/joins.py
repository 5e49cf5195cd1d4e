"""Joins between a large fact table and a lookup table. Nothing is broadcast without a size check.

The check measures the uncompressed rows to be broadcast. A file-backed table that fails it gets
a sort-merge join hint, since Spark's planner would rely on its compressed file size.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayledger.operators.sizes import fits_in_bytes
from trayledger.operators.skew import estimate_key_counts, hot_key_predicate
from trayledger.operators.totals import union_by_name
from trayledger.session import get_shuffle_partitions
from trayledger.storage.files import iter_input_files

_SMALL_TABLE_BYTES = 32 << 20
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")
_HOT_KEY_MIN_ROWS = 1_000
_SALTS_PER_TASK = 4
_BLOOM_FILTER_WORDS = _SMALL_TABLE_BYTES // 16


def broadcast_if_small(df: DataFrame, otherwise: str = "merge") -> DataFrame:
    """Add a broadcast hint to a typically small table, such as readers or tariffs, if it fits.

    A larger table gets the shuffle join hint named by ``otherwise``, and adaptive query execution
    splits its skewed partitions. A table that is not file-backed is left to Spark's planner.
    """
    if fits_in_bytes(df, _SMALL_TABLE_BYTES):
        return F.broadcast(df)
    return df.hint(otherwise) if any(iter_input_files(df)) else df


def can_broadcast(lookup: DataFrame, copies: int = 1) -> bool:
    """Whether so many copies of a table are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = lookup.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return fits_in_bytes(
        lookup, int(number) * 1024 ** _SIZE_UNITS.index(unit) // copies
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Equi-join a potentially skewed fact table to a lookup table that grows with the site.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup is broadcast if
    `can_broadcast` allows. Otherwise both sides are shuffled with salting: each hot key's facts
    are spread across all tasks, and its lookup rows are replicated for every salt. Hot keys are
    detected by sampling, unless ``key_counts`` supplies the facts' ``count`` per key. Sampling
    scans the facts a second time, so materialize them first if they are expensive to compute.
    """
    if can_broadcast(lookup):
        return facts.join(F.broadcast(lookup), on, how)
    counts = estimate_key_counts(facts, on) if key_counts is None else key_counts
    is_hot = hot_key_predicate(counts, on, _HOT_KEY_MIN_ROWS)
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    # Salt by input partition ID rather than by row hash, so exact duplicates are spread too.
    salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        facts.withColumn("_salt", salt)
        .join(
            lookup.withColumn("_salt", exploded_salts).hint("merge"),
            [*on, "_salt"],
            how,
        )
        .drop("_salt")
    )


def split_by_bloom_filter(
    facts: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split the facts into possible matches and definite non-matches, without shuffling them.

    Each lookup key sets two bits in one word of a Bloom filter. The filter has a bounded size, so
    it can always be broadcast; high key cardinality only raises the false positive rate.
    """
    key_hash = F.xxhash64(F.col(key).try_cast(facts.schema[key].dataType))
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    positions = (
        F.pmod(F.shiftright(key_hash, shift), F.lit(64)).cast("int")
        for shift in (40, 48)
    )
    bit_a, bit_b = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos) for pos in positions
    )
    mask = bit_a.bitwiseOR(bit_b)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = facts.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined.filter(cond).select(*facts.columns) for cond in (may_match, ~may_match)
    )


def join_sparse(facts: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Run a ``left`` or ``left_anti`` join with a low match rate, shuffling only possible matches.

    The facts are scanned twice if the lookup is too large to broadcast.
    """
    if can_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    candidates, unmatched = split_by_bloom_filter(facts, lookup, key)
    return union_by_name(candidates.join(lookup.hint("merge"), key, how), unmatched)
