"""Forecast the number of diners at each meal on an upcoming price sheet.

A meal's ``reach`` is the average swipe volume at its readers during its hours on its weekday.
The diner count is modeled as proportional to that volume. The rate is estimated globally, per
meal, and per meal and weekday, with each level shrunk towards its parent when it has few
sittings. A new meal therefore still gets a forecast from its readers and hours. If its readers
have no history at those hours, the forecast falls back to the meal's mean diner count, then to
the global mean. Meals with hours that no swipe can match get a forecast of zero.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayledger.analytics.attendance import meal_headcounts
from trayledger.billing.swipes import count_swipes_per_minute
from trayledger.billing.tariffs import resolve_tariff_dates
from trayledger.functions.clock import midnight, next_period
from trayledger.operators.joins import broadcast_if_small
from trayledger.schemas import READER_COLUMNS
from trayledger.storage.scratch import materialize, materialize_with_metric

_SITTING_KEYS = ["date", "meal"]
_PRIOR_SITTINGS = 1


def forecast_demand(
    swipes: DataFrame, members: DataFrame, tariffs: DataFrame, cutoff: date
) -> DataFrame:
    """Return actual and ``predicted`` diners for each meal from ``cutoff`` to the end of its month.

    Swipes on or after the cutoff never leak into the prediction.
    """
    headcounts = meal_headcounts(swipes, members, tariffs).select(
        *_SITTING_KEYS, "diners"
    )
    swipe_volume = _weekly_swipe_volume(
        swipes.filter(F.col("time") < midnight(cutoff)), tariffs
    )
    is_training_row = (F.col("date") < cutoff) & (F.col("reach") > 0)
    sittings, (global_rate, mean_diners) = materialize_with_metric(
        headcounts.join(swipe_volume, _SITTING_KEYS).withColumns(
            {
                f"past_{name}": F.when(is_training_row, F.col(name))
                for name in ("diners", "reach")
            }
        ),
        F.struct(
            F.sum("past_diners") / F.sum("past_reach").cast("double"),
            F.avg("past_diners"),
        ),
    )
    meal_rate = _smoothed_diners_per_swipe(["meal"], F.lit(global_rate or 0.0))
    meal_weekday_rate = _smoothed_diners_per_swipe(
        ["meal", F.dayofweek("date")], meal_rate
    )
    expected_diners = F.coalesce(
        F.col("reach") * meal_weekday_rate,
        F.avg("past_diners").over(Window.partitionBy("meal")),
        F.lit(mean_diners or 0.0),
    )
    predicted = F.when(F.col("is_open"), F.round(expected_diners, 2)).otherwise(0.0)
    return sittings.select(
        *_SITTING_KEYS, "diners", predicted.alias("predicted")
    ).filter((F.col("date") >= cutoff) & (F.col("date") < next_period(cutoff)))


def _weekly_swipe_volume(past_swipes: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Return the average weekly swipes matching each sitting's readers, hours and weekday.

    Each reader's swipes are averaged over its active days only, so seasonal readers are not
    underestimated. Decimals keep the sums deterministic regardless of summation order.
    """
    reader_weekday_keys = [*READER_COLUMNS, "dow"]
    minute_counts = materialize(count_swipes_per_minute(past_swipes))
    active_days = minute_counts.groupBy(*reader_weekday_keys).agg(
        F.count_distinct("date").alias("days")
    )
    schedule = (
        resolve_tariff_dates(tariffs)
        .groupBy(*_SITTING_KEYS, *reader_weekday_keys)
        .agg(F.sort_array(F.collect_set(F.struct("start", "finish"))).alias("hours"))
    )
    reader_hours = schedule.select(*reader_weekday_keys, "hours").distinct()
    avg_swipes = (
        minute_counts.join(broadcast_if_small(reader_hours), reader_weekday_keys)
        .filter(
            F.exists("hours", lambda span: F.col("hm").between(span.start, span.finish))
        )
        .groupBy(*reader_hours.columns)
        .agg(F.sum("swipes").alias("swipes"))
        .join(active_days, reader_weekday_keys)
        .withColumn("usual", (F.col("swipes") / F.col("days")).cast("decimal(18, 6)"))
    )
    is_open = F.exists(
        "hours", lambda span: span.start <= F.least(span.finish, F.lit("23:59"))
    )
    return (
        schedule.join(avg_swipes, reader_hours.columns, "left")
        .groupBy(*_SITTING_KEYS)
        .agg(F.sum("usual").alias("reach"), F.bool_or(is_open).alias("is_open"))
    )


def _smoothed_diners_per_swipe(keys: list[Column | str], prior: Column) -> Column:
    """Return each group's diners per swipe, shrunk towards a prior weighted as one extra sitting."""
    window = Window.partitionBy(*keys)
    n_sittings = F.count("past_reach").over(window)
    observed_rate = F.sum("past_diners").over(window) / F.sum("past_reach").over(
        window
    ).cast("double")
    weighted_sum = (
        F.coalesce(observed_rate * n_sittings, F.lit(0.0)) + prior * _PRIOR_SITTINGS
    )
    return weighted_sum / (n_sittings + _PRIOR_SITTINGS)
