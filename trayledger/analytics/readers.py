"""Load and inactivity metrics for meal readers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayledger.billing.swipes import count_swipes_per_minute
from trayledger.billing.tariffs import match_tariffs
from trayledger.functions.clock import second_of_day
from trayledger.operators.sizes import repartition_if_large
from trayledger.operators.totals import count_by_key, sum_by_key
from trayledger.schemas import READER_COLUMNS


def compute_peak_load(swipes_df: DataFrame, window_seconds: int = 900) -> DataFrame:
    """Return the swipe count and busiest time window per reader and date (earliest on ties).

    Swipes are pre-aggregated per second, which limits each window partition to 86,400 rows.
    Load is the difference of two running sums, which is cheaper than a sliding frame.
    """
    reader_day_keys = ["date", *READER_COLUMNS]
    reader_day_window = Window.partitionBy(*reader_day_keys).orderBy(
        second_of_day("time")
    )
    sum_through_end = F.sum("swipes").over(
        reader_day_window.rangeBetween(Window.unboundedPreceding, window_seconds - 1)
    )
    sum_before_start = F.sum("swipes").over(
        reader_day_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    deduplicated_df = repartition_if_large(
        swipes_df.select("id", "time", *READER_COLUMNS), "time", *READER_COLUMNS
    ).distinct()
    per_second_df = count_by_key(deduplicated_df, ["time", *READER_COLUMNS], "swipes")
    return (
        repartition_if_large(
            per_second_df.withColumn("date", F.col("time").cast("date")),
            *reader_day_keys
        )
        .withColumn("load", sum_through_end - F.coalesce(sum_before_start, F.lit(0)))
        .groupBy(*reader_day_keys)
        .agg(
            F.sum("swipes").alias("swipes"),
            F.max("load").alias("peak_swipes"),
            F.min(F.struct(-F.col("load"), "time"))["time"].alias("peak_start"),
        )
    )


def silent_readers(
    swipes_df: DataFrame, tariffs_df: DataFrame, min_swipes_elsewhere: int = 10
) -> DataFrame:
    """Find readers with no matched swipes during a meal that was busy at other readers."""
    meal_keys = ["period", "day", "meal"]
    meal_reader_keys = [*meal_keys, *READER_COLUMNS]
    matched_df = match_tariffs(count_swipes_per_minute(swipes_df), tariffs_df).select(
        *meal_reader_keys, "hm", "swipes"
    )
    meal_window = Window.partitionBy(*meal_keys)
    return (
        sum_by_key(
            meal_reader_keys,
            matched_df.distinct().drop("hm"),
            tariffs_df.select(*meal_reader_keys),
        )
        .withColumn("swipes_elsewhere", F.sum("swipes").over(meal_window))
        .withColumn("readers_active", F.count_if(F.col("swipes") > 0).over(meal_window))
        .filter(
            (F.col("swipes") == 0) & (F.col("swipes_elsewhere") >= min_swipes_elsewhere)
        )
        .drop("swipes")
    )
