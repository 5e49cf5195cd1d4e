"""Model entry points. Each takes a SparkSession and a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trayledger.analytics.queries import meal_attendance
from trayledger.audit.cards import resolve_replacement_chains
from trayledger.models import affinity, demand, hours, lapse, misuse, segments
from trayledger.site import Site

DEFAULT_CUTOFF = date(2024, 4, 1)


def meal_affinity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for meals a member takes in the same week, to inform meal plans."""
    return affinity.affinity_rules(meal_attendance(spark, data_dir))


def meal_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast the number of diners at each meal in the month starting at the cut-off."""
    site = Site(spark, data_dir)
    return demand.forecast_demand(site.swipes, site.members, site.tariffs, cutoff)


def diner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular diners into four segments by meal time."""
    return segments.diner_segments(meal_attendance(spark, data_dir))


def diner_lapse_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each prior-month diner's risk of lapsing in the month starting at the cut-off."""
    return lapse.predict_lapses(meal_attendance(spark, data_dir), cutoff)


def infer_meal_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each reader's serving hours and propose tariff sheet rows for unbilled swipes."""
    site = Site(spark, data_dir)
    return hours.infer_meal_hours(site.swipes, site.tariffs, site.readers)


def card_misuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card's daily usage against its holder's time, place and frequency baseline."""
    site = Site(spark, data_dir)
    return misuse.misuse_scores(
        site.swipes, site.members, resolve_replacement_chains(site.card_register)
    )
