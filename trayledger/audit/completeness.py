"""Completeness checks that trace every log record through the billing pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayledger.billing.charging import (
    RATED_COLUMNS,
    charge_key,
    select_charges,
    filter_payable,
    with_exemption,
)
from trayledger.billing.members import identify_members, join_named_members
from trayledger.billing.swipes import SWIPE_COLUMNS, with_reader
from trayledger.billing.tariffs import READER_DAY_KEYS, match_tariffs
from trayledger.functions.clock import minute_of_day, period_of
from trayledger.functions.text import is_filled
from trayledger.operators.joins import broadcast_if_small
from trayledger.operators.ranking import first_per_key
from trayledger.operators.sizes import repartition_if_large
from trayledger.operators.totals import count_by_key, union_by_name, sum_by_key
from trayledger.schemas import READER_COLUMNS
from trayledger.site import Site
from trayledger.storage.scratch import materialize

# Listed in pipeline order. A record's outcome is the last stage it reaches.
OUTCOMES = (
    "no_time",
    "other_door",
    "no_serial",
    "unknown",
    "no_tariff",
    "exempt",
    "repeat",
    "charged",
)
# Columns that identify a rated row, omitting those functionally dependent on the swipe id.
_RATED_KEY_COLUMNS = [
    "period",
    "id",
    *(name for name in RATED_COLUMNS if name not in SWIPE_COLUMNS),
]


def _stage_index(outcome: str) -> Column:
    return F.lit(OUTCOMES.index(outcome))


def _classify_log_stages(log: DataFrame, readers: DataFrame) -> DataFrame:
    """Assign each log row its stage before member matching. Meal swipes start as ``unknown``."""
    stage = (
        F.when(F.col("time").isNull(), _stage_index("no_time"))
        .when(~F.col("registered"), _stage_index("other_door"))
        .when(F.col("device_sn").isNull(), _stage_index("no_serial"))
        .otherwise(_stage_index("unknown"))
    )
    return with_reader(log, readers).select(
        "id", period_of("time").alias("period"), stage.alias("stage")
    )


def _enrich_swipes(site: Site) -> DataFrame:
    """Join meal swipes to members (named or not), tariffs and exemptions, then materialize."""
    matched_swipes = match_tariffs(
        identify_members(site.swipes, site.members), site.tariffs, "left"
    )
    enriched = with_exemption(matched_swipes, site.exempt_people)
    return materialize(
        enriched.select(
            *_RATED_KEY_COLUMNS, "date", "hm", "userid", "named", "exemption"
        )
    )


def swipe_outcomes(site: Site) -> DataFrame:
    """Return the outcome, charge count and charged amount for each log record."""
    assessed = _enrich_swipes(site).filter("named")
    stage = (
        F.when(F.col("p2").isNull(), _stage_index("no_tariff"))
        .when(F.col("exemption").isNotNull(), _stage_index("exempt"))
        .otherwise(_stage_index("repeat"))
    )
    charges = select_charges(
        repartition_if_large(filter_payable(assessed), *charge_key())
    )
    record_stages = union_by_name(
        _classify_log_stages(site.swipe_log, site.readers),
        assessed.select("id", "period", stage.alias("stage")),
        charges.select(
            "id", "period", _stage_index("charged").alias("stage"), "amount"
        ),
    )
    return (
        repartition_if_large(record_stages, "id")
        .groupBy("id", "period")
        .agg(
            F.get(F.lit(list(OUTCOMES)), F.max("stage")).alias("outcome"),
            F.count("amount").alias("charges"),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"),
        )
    )


def compute_control_totals(site: Site) -> DataFrame:
    """Compute monthly row counts for each stage from raw log to charges, and the amount charged."""
    enriched = _enrich_swipes(site)
    log_stages = _classify_log_stages(site.swipe_log, site.readers)
    rated = filter_payable(enriched.filter("named"))
    unknown_swipes = repartition_if_large(
        enriched.filter("NOT named").select("period", "id", "userid"), "id"
    ).distinct()
    log_totals = (
        count_by_key(
            repartition_if_large(log_stages, "id"), ["id", "period", "stage"], "copies"
        )
        .groupBy("period")
        .agg(
            F.sum("copies").alias("log_rows"),
            F.count("*").alias("records"),
            F.count_if(F.col("stage") == _stage_index("unknown")).alias("meal_swipes"),
        )
    )
    charge_metrics = select_charges(repartition_if_large(rated, *charge_key())).select(
        "period",
        F.lit(1).alias("charges"),
        "amount",
        F.when(~is_filled("ophone"), F.col("amount")).alias("unbooked_amount"),
    )
    return sum_by_key(
        ["period"],
        log_totals,
        count_by_key(unknown_swipes, ["period"], "unknown_rows"),
        count_by_key(
            repartition_if_large(rated.select(*_RATED_KEY_COLUMNS), "id").distinct(),
            ["period"],
            "rated_rows",
        ),
        charge_metrics,
    )


def off_hours_swipes(
    swipes: DataFrame, members: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Find named members' swipes with no tariff, and the nearest meal for that reader and day.

    ``minutes_off`` is negative for early swipes. Only well-formed meal hours are considered.
    """
    meal_hours = tariffs.select(
        *READER_DAY_KEYS,
        "row_no",
        "meal",
        "price",
        minute_of_day("start").alias("opens"),
        minute_of_day("finish").alias("closes"),
    ).filter(F.col("opens") <= F.col("closes"))
    swipe_minute = minute_of_day("hm")
    nearest_boundary = F.when(swipe_minute < F.col("opens"), F.col("opens")).otherwise(
        F.col("closes")
    )
    candidates = (
        join_named_members(match_tariffs(swipes, tariffs, "left_anti"), members)
        .join(broadcast_if_small(meal_hours), READER_DAY_KEYS, "left")
        .withColumn("minutes_off", swipe_minute - nearest_boundary)
    )
    nearest_meals = first_per_key(candidates, ["id"], [F.abs("minutes_off"), "row_no"])
    return nearest_meals.select(
        "period", "id", "day", "hm", *READER_COLUMNS, "meal", "price", "minutes_off"
    )
