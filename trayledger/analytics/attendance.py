"""Meal attendance and retention metrics, covering both charged and uncharged meals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayledger.billing.members import filter_anonymous_swipes, join_named_members
from trayledger.billing.tariffs import resolve_tariff_dates, match_tariffs
from trayledger.functions import flags
from trayledger.functions.clock import calendar_months_between, period_of
from trayledger.operators.totals import count_by_key, sum_by_key
from trayledger.storage.scratch import materialize_with_metric


def meal_attendance(
    swipes_df: DataFrame, members_df: DataFrame, tariffs_df: DataFrame
) -> DataFrame:
    """Return the swipe count and first swipe time per named member, date and meal."""
    return (
        join_named_members(match_tariffs(swipes_df, tariffs_df), members_df)
        .groupBy("userid", "date", "meal")
        .agg(F.count_distinct("id").alias("swipes"), F.min("time").alias("first_time"))
    )


def meal_headcounts(
    swipes_df: DataFrame, members_df: DataFrame, tariffs_df: DataFrame
) -> DataFrame:
    """Count diners, vegetarians, youths and unknown swipes per meal, including unattended meals."""
    meal_keys = ["date", "meal"]
    diners_df = (
        join_named_members(match_tariffs(swipes_df, tariffs_df), members_df)
        .select(
            *meal_keys,
            "userid",
            F.lit(1).alias("diners"),
            flags.is_vegetarian().cast("int").alias("vegetarians"),
            flags.is_youth().cast("int").alias("youths"),
        )
        .distinct()
    )
    unknown_swipes_df = match_tariffs(
        filter_anonymous_swipes(swipes_df, members_df), tariffs_df
    ).select(*meal_keys, "id")
    return sum_by_key(
        meal_keys,
        diners_df.drop("userid"),
        count_by_key(unknown_swipes_df.distinct(), meal_keys, "unknown_swipes"),
        resolve_tariff_dates(tariffs_df).select(*meal_keys),
    )


def diner_retention(attendance_df: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, grouping diners by their first month of attendance."""
    active_months_df = (
        attendance_df.select("userid", period_of("date").alias("period"))
        .distinct()
        .withColumn("cohort", F.min("period").over(Window.partitionBy("userid")))
    )
    counts_df, latest_period = materialize_with_metric(
        count_by_key(active_months_df, ["cohort", "period"], "active"), F.max("period")
    )
    cohort = F.col("cohort")
    month_offsets = F.sequence(
        F.lit(0), calendar_months_between(cohort, F.lit(latest_period).cast("date"))
    )
    month_spine_df = counts_df.filter(F.col("period") == cohort).select(
        "cohort",
        F.explode(month_offsets).alias("months_after"),
        F.col("active").alias("cohort_size"),
    )
    observed_df = counts_df.select(
        "cohort",
        calendar_months_between(cohort, F.col("period")).alias("months_after"),
        "active",
    )
    cohort_counts_df = sum_by_key(
        ["cohort", "months_after"], month_spine_df, observed_df
    )
    return cohort_counts_df.withColumn(
        "retention", F.col("active") / F.col("cohort_size")
    )
