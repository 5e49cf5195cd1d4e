"""Approximate aggregations using fixed-size, mergeable sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayledger.billing.tariffs import match_tariffs
from trayledger.functions.clock import explode_dates, period_of, second_of_day
from trayledger.functions.text import is_filled
from trayledger.storage.scratch import materialize_with_metric

# Sketches of 2**14 slots have a standard error of 0.8%, so 5% is six standard errors.
_LOG2_SLOTS = 14
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2_000
_COUNTERS_PER_REPORTED_CARD = 16
_MERGE_GROUPS = 512


def _merge_salt() -> Column:
    """Return a salt key so that no single task merges the sketches of all input partitions."""
    return F.spark_partition_id() % _MERGE_GROUPS


def build_daily_card_sketches(swipes: DataFrame) -> DataFrame:
    """Build an exact card swipe count and a HyperLogLog sketch of cards per date and device."""
    return (
        swipes.filter(is_filled("card_no"))
        .select("id", "date", "device_name", "card_no")
        .distinct()
        .groupBy("date", "device_name")
        .agg(
            F.count("*").alias("swipes"),
            F.hll_sketch_agg("card_no", _LOG2_SLOTS).alias("sketch"),
        )
        .withColumn("period", period_of("date"))
    )


def estimate_distinct_cards(daily_sketches: DataFrame) -> DataFrame:
    """Sum swipes and estimate distinct cards by month and device, with subtotals and a total."""
    return daily_sketches.cube("period", "device_name").agg(
        F.sum("swipes").alias("swipes"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("cards"),
    )


def estimate_returning_cards(swipes: DataFrame) -> DataFrame:
    """For each pair of months, estimate the cards seen in either, both and only the earlier one.

    Theta sketches support intersection, so the log is scanned once and only sketches are joined.
    """
    monthly_sketches, periods = materialize_with_metric(
        swipes.filter(is_filled("card_no"))
        .groupBy("period", _merge_salt())
        .agg(F.theta_sketch_agg("card_no", _LOG2_SLOTS).alias("sketch"))
        .groupBy("period")
        .agg(F.theta_union_agg("sketch", _LOG2_SLOTS).alias("sketch")),
        F.collect_list("period"),
    )
    return (
        monthly_sketches.toDF("period_a", "a")
        .withColumn("period_b", explode_dates(periods))
        .filter(F.col("period_a") < F.col("period_b"))
        .join(monthly_sketches.toDF("period_b", "b"), "period_b")
        .select(
            "period_a",
            "period_b",
            F.theta_sketch_estimate(F.theta_union("a", "b", _LOG2_SLOTS)).alias(
                "all_cards"
            ),
            F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias(
                "returning_cards"
            ),
            F.theta_sketch_estimate(F.theta_difference("a", "b")).alias("lost_cards"),
        )
    )


def estimate_arrival_quantiles(swipes: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Estimate arrival time quantiles per meal and weekday, in seconds since midnight."""
    quantiles = F.percentile_approx(
        "arrival", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        match_tariffs(swipes, tariffs)
        .select("id", "meal", "dow", second_of_day("time").alias("arrival"))
        .distinct()
        .groupBy("meal", "dow")
        .agg(
            F.count("*").alias("swipes"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_cards(log: DataFrame, share: float = 0.002) -> DataFrame:
    """Find all cards with at least ``share`` of the log's card rows, and none below half of that.

    Uses a single-pass frequent-items sketch whose error stays well below ``share / 4``.
    The cutoff is the midpoint of the tolerance band.
    """
    cutoff = share * 0.75
    top_k = math.ceil(1 / cutoff)
    num_counters = top_k * _COUNTERS_PER_REPORTED_CARD
    sketch = F.expr(f"approx_top_k_accumulate(card_no, {num_counters})")
    top_cards = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        log.filter(is_filled("card_no"))
        .groupBy(_merge_salt())
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Spark cannot combine zero sketches. Group by a constant so an empty log yields no rows.
        .groupBy(F.lit("all"))
        .agg(top_cards.alias("top"), F.sum("rows").alias("total"))
        .select(F.inline("top").alias("card_no", "estimate"), "total")
        .filter(F.col("estimate") >= cutoff * F.col("total"))
    )
