"""Union and aggregation helpers for combining metrics from multiple tables."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum each non-key column per key, defaulting to 0.

    This replaces a chain of outer joins. It needs only one shuffle and also matches null keys.
    """
    combined = union_by_name(*dfs)
    metric_cols = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols)
    )


def count_by_key(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Return the row count per key as ``output_col``."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))
