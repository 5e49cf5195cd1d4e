"""Card movement metrics across all doors: visits, occupancy, door flows and queue waits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayledger.billing.swipes import with_reader
from trayledger.functions.clock import from_wall_seconds, add_seconds, wall_seconds
from trayledger.functions.text import is_filled
from trayledger.operators.sequences import (
    skewed_key_predicate,
    time_slot,
    with_previous,
    with_session,
)
from trayledger.operators.sizes import repartition_if_large
from trayledger.operators.totals import union_by_name
from trayledger.schemas import READER_COLUMNS

VISIT_GAP_SECONDS = 3_600
MAX_TRANSITION_SECONDS = 1_800
MAX_QUEUE_WAIT_SECONDS = 1_200
MEAL_STAY_SECONDS = 1_800

_SECONDS_PER_HOUR = 3_600


def filter_card_records(log_df: DataFrame) -> DataFrame:
    """Return the log records that have both a timestamp and a card number."""
    return log_df.filter(F.col("time").isNotNull() & is_filled("card_no"))


def card_visits(
    log_df: DataFrame, readers_df: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Sessionize each card's records into visits, splitting on gaps longer than ``gap_seconds``."""
    return _sessionize_visits(log_df, readers_df, gap_seconds).drop("last_meal")


def sessionize_site_stays(
    log_df: DataFrame, readers_df: DataFrame, meal_stay_seconds: int = MEAL_STAY_SECONDS
) -> DataFrame:
    """Sessionize visits, extending each to at least ``meal_stay_seconds`` after its last meal swipe.

    Many diners pass no other door, so `card_visits` would give them a one-second visit.
    The extension must not exceed the session gap, or a card's visits could overlap.
    """
    if not 0 <= meal_stay_seconds <= VISIT_GAP_SECONDS:
        raise ValueError(f"meal_stay must be from 0 to {VISIT_GAP_SECONDS} seconds")
    departure_time = F.greatest(
        "last_time", add_seconds(F.col("last_meal"), meal_stay_seconds)
    )
    visits_df = _sessionize_visits(log_df, readers_df, VISIT_GAP_SECONDS)
    return visits_df.withColumn("last_time", departure_time).drop("last_meal")


def _sessionize_visits(
    log_df: DataFrame, readers_df: DataFrame, gap_seconds: int
) -> DataFrame:
    is_meal = F.col("registered") & F.col("device_sn").isNotNull()
    event = F.struct("time", "id", "device_name")
    records_df = with_reader(filter_card_records(log_df), readers_df).select(
        "id", "time", "card_no", "device_name", is_meal.alias("is_meal")
    )
    slots_df = (
        repartition_if_large(
            records_df.withColumn("slot", time_slot(gap_seconds)), "card_no", "slot"
        )
        .distinct()
        .groupBy("card_no", "slot")
        .agg(
            F.min(event).alias("first"),
            F.max(event).alias("last"),
            F.count("*").alias("records"),
            F.count_if("is_meal").alias("meal_swipes"),
            F.max(F.when(F.col("is_meal"), F.col("time"))).alias("last_meal"),
        )
        .withColumns(
            {"first_time": F.col("first.time"), "last_time": F.col("last.time")}
        )
    )
    return (
        with_session(repartition_if_large(slots_df, "card_no"), "card_no", gap_seconds)
        .groupBy("card_no", "session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("records").alias("records"),
            F.sum("meal_swipes").alias("meal_swipes"),
            F.min_by("first.device_name", "first_time").alias("first_device"),
            F.max_by("last.device_name", "last_time").alias("last_device"),
            F.max("last_meal").alias("last_meal"),
        )
        .drop("session")
    )


def compute_hourly_occupancy(visits_df: DataFrame) -> DataFrame:
    """Return the active visit count, peak occupancy and earliest peak time for each clock hour.

    A card is on site from ``first_time`` to ``last_time`` inclusive. Visits are split at hour
    boundaries and aggregated into arrivals and departures per second, so each hour's running
    count covers at most 3,601 rows and is independent of other hours.
    """
    visit_start = wall_seconds("first_time")
    visit_end = wall_seconds("last_time")
    hours = F.sequence(
        F.floor(visit_start / _SECONDS_PER_HOUR), F.floor(visit_end / _SECONDS_PER_HOUR)
    )
    hour_start = F.col("hour_no") * _SECONDS_PER_HOUR
    occupancy_deltas = F.array(
        F.struct(
            F.greatest(visit_start, hour_start).alias("second"), F.lit(1).alias("step")
        ),
        F.struct(
            F.least(visit_end + 1, hour_start + _SECONDS_PER_HOUR).alias("second"),
            F.lit(-1).alias("step"),
        ),
    )
    peak_time = from_wall_seconds(F.min(F.struct(-F.col("cards"), "second"))["second"])
    return (
        visits_df.withColumn("hour_no", F.explode(hours))
        .select("hour_no", F.inline(occupancy_deltas))
        .groupBy("hour_no", "second")
        .agg(
            F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias("arrivals")
        )
        .withColumn(
            "cards", F.sum("net").over(Window.partitionBy("hour_no").orderBy("second"))
        )
        .groupBy("hour_no")
        .agg(
            from_wall_seconds(hour_start).alias("hour_start"),
            F.sum("arrivals").alias("visits"),
            F.max("cards").alias("peak_cards"),
            peak_time.alias("peak_time"),
        )
        .drop("hour_no")
    )


def door_flows(
    log_df: DataFrame, within_seconds: int = MAX_TRANSITION_SECONDS
) -> DataFrame:
    """Count door-to-door transitions, with their mean duration and share of the origin's total."""
    records_df = (
        filter_card_records(log_df)
        .dropna(subset=READER_COLUMNS)
        .select("id", "time", "card_no", *READER_COLUMNS)
    )
    door = F.struct(*READER_COLUMNS)
    is_skewed = skewed_key_predicate(records_df, ["card_no"], within_seconds)
    origin_window = Window.partitionBy("from_device", "from_point")
    return (
        with_previous(
            records_df.distinct(), ["card_no"], door, within_seconds, crowded=is_skewed
        )
        .dropna(subset="previous")
        .groupBy(
            F.col("previous.device_name").alias("from_device"),
            F.col("previous.event_point_name").alias("from_point"),
            F.col("device_name").alias("to_device"),
            F.col("event_point_name").alias("to_point"),
        )
        .agg(F.count("*").alias("moves"), F.avg("gap_seconds").alias("mean_seconds"))
        .withColumn("share", F.col("moves") / F.sum("moves").over(origin_window))
    )


def with_queue_waits(
    swipes_df: DataFrame,
    passages_df: DataFrame,
    within_seconds: int = MAX_QUEUE_WAIT_SECONDS,
) -> DataFrame:
    """As-of join each swipe to its card's latest door passage within ``within_seconds``.

    Adds ``passage_id`` and ``wait_seconds``. A passage in the same second as the swipe also
    matches. Duplicate records are removed.
    """
    events_df = union_by_name(
        swipes_df.withColumn("is_swipe", F.lit(True)),
        passages_df.select("id", "time", "card_no", F.lit(False).alias("is_swipe")),
    )
    passage_id = F.when(~F.col("is_swipe"), F.col("id"))
    is_skewed = skewed_key_predicate(events_df, ["card_no"], within_seconds)
    return (
        with_previous(
            events_df.distinct(),
            ["card_no"],
            passage_id,
            within_seconds,
            ["is_swipe"],
            is_skewed,
        )
        .filter("is_swipe")
        .drop("is_swipe")
        .withColumnsRenamed({"previous": "passage_id", "gap_seconds": "wait_seconds"})
    )
