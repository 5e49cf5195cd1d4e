"""Churn prediction: which of a month's diners will have no attendance in the next month."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayledger.functions.clock import next_period, period_of
from trayledger.operators.totals import count_by_key
from trayledger.storage.scratch import materialize_with_metric
from trayledger.storage.tables import period_in

_REGULARISATION = 0.001
_WEIGHT_DECIMALS = 6


def member_months(attendance: DataFrame) -> DataFrame:
    """Return the meal count, trailing idle days and lapse label per member and active month."""
    next_active_period = F.lead("period").over(
        Window.partitionBy("userid").orderBy("period")
    )
    return (
        attendance.groupBy("userid", period_of("date").alias("period"))
        .agg(
            F.count("*").alias("meals"),
            F.datediff(F.last_day(F.max("date")), F.max("date")).alias("idle_days"),
        )
        .withColumn("lapsed", ~next_active_period.eqNullSafe(F.add_months("period", 1)))
    )


def predict_lapses(attendance: DataFrame, cutoff: date) -> DataFrame:
    """Return the lapse ``risk`` and actual outcome for diners in the month before the cut-off.

    Training uses only months whose following month ended before the cut-off and had any
    attendance. A month without valid prices has no attendance, which must not count as a lapse.
    """
    if cutoff.day != 1:
        raise ValueError(f"the cut-off must be the first of a month, not {cutoff}")
    monthly, periods = materialize_with_metric(
        member_months(attendance), F.collect_set("period")
    )
    past_periods = {period for period in periods if period < cutoff}
    training_periods = [
        period for period in past_periods if next_period(period) in past_periods
    ]
    risk = _fit_risk(monthly.filter(period_in(training_periods)))
    scoring_df = monthly.filter(F.add_months("period", 1) == cutoff)
    return scoring_df.select("userid", "meals", "lapsed", risk.alias("risk"))


def _features() -> list[Column]:
    return [F.log("meals"), F.col("idle_days") / 30]


def _fit_risk(history: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Identical examples are aggregated into one weighted row, so training cost barely grows with
    the member count. Coefficients are rounded to remove noise from floating-point summation order.
    """
    examples, labels = materialize_with_metric(
        count_by_key(history, ["meals", "idle_days", "lapsed"], "members"),
        F.collect_set("lapsed"),
    )
    if len(labels) < 2:
        return 1 / (F.col("meals") + 2)
    training_df = examples.select(
        array_to_vector(F.array(*_features())).alias("features"),
        F.col("lapsed").cast("double").alias("label"),
        "members",
    )
    model = LogisticRegression(weightCol="members", regParam=_REGULARISATION).fit(
        training_df
    )
    log_odds = F.lit(round(model.intercept, _WEIGHT_DECIMALS))
    for feature, weight in zip(
        _features(), model.coefficients.toArray().tolist(), strict=True
    ):
        log_odds += feature * round(weight, _WEIGHT_DECIMALS)
    return 1 / (1 + F.exp(-log_odds))
