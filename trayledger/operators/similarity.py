"""Fuzzy joins on strings with an edit distance of one.

Join keys are built from each string's single-character deletions. Distinct strings share such a
key only if they are one edit apart, so the cost scales with the output size and is never
quadratic in the group size. The exploded keys are many times larger than the strings, which
Spark's size estimate misses, so the joins use a sort-merge hint to prevent a broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_character(text: Column, position: Column) -> Column:
    return F.concat(
        F.substr(text, F.lit(1), position - 1), F.substr(text, position + 1)
    )


def _deletion_hashes(df: DataFrame, text_col: str) -> DataFrame:
    """Explode non-empty strings by character ``position``, hashing the remainder as ``rest``."""
    deletion_hash = F.xxhash64(_without_character(F.col(text_col), F.col("position")))
    positions = F.explode(F.sequence(F.lit(1), F.length(text_col)))
    return df.withColumn("position", positions).withColumn("rest", deletion_hash)


def substitution_join(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Join non-empty strings that differ in exactly one character, and add its ``position``."""
    a = F.col(left_col)
    b = F.col(right_col)
    position = F.col("position")
    return (
        _deletion_hashes(left, left_col)
        .join(_deletion_hashes(right, right_col).hint("merge"), ["rest", "position"])
        .filter(
            (a != b)
            & (_without_character(a, position) == _without_character(b, position))
        )
        .drop("rest")
    )


def one_edit_pairs(df: DataFrame, block_key: str) -> DataFrame:
    """Find pairs of non-empty ``text`` values at edit distance one that share a blocking key.

    Returns the blocking key, ``text_a`` and ``text_b``, with one row per pair. Only hashes are
    shuffled per character; the strings are then joined back to verify the candidate pairs.
    """
    hashed = df.withColumn("whole", F.xxhash64("text"))
    left_variants = _deletion_hashes(hashed, "text").select(
        block_key, "position", "rest", F.col("whole").alias("a")
    )
    right_variants = left_variants.withColumnRenamed("a", "b").hint("merge")
    substitutions = left_variants.join(
        right_variants, ["rest", "position", block_key]
    ).filter(F.col("a") <= F.col("b"))
    full_hashes = hashed.select(
        block_key, F.col("whole").alias("rest"), F.col("whole").alias("b")
    )
    deletions = left_variants.join(full_hashes.hint("merge"), ["rest", block_key])
    candidates = (
        substitutions.unionByName(deletions).select(block_key, "a", "b").distinct()
    )
    for side in ("a", "b"):
        lookup = hashed.select(
            block_key, F.col("whole").alias(side), F.col("text").alias(f"text_{side}")
        )
        candidates = candidates.join(lookup, [side, block_key])
    return (
        candidates.filter(F.levenshtein("text_a", "text_b", 1) == 1)
        .select(
            block_key,
            F.least("text_a", "text_b").alias("text_a"),
            F.greatest("text_a", "text_b").alias("text_b"),
        )
        .distinct()
    )
