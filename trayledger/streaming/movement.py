"""Streaming jobs that maintain card visits and queue wait times from the swipe log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayledger.analytics.movement import (
    MAX_QUEUE_WAIT_SECONDS,
    VISIT_GAP_SECONDS,
    filter_card_records,
    with_queue_waits,
)
from trayledger.billing.swipes import extract_meal_swipes
from trayledger.functions.clock import from_wall_seconds, period_of, add_seconds
from trayledger.operators.joins import broadcast_if_small
from trayledger.operators.sequences import time_slot, with_session
from trayledger.schemas import READER_COLUMNS
from trayledger.site import Site
from trayledger.streaming.job import StreamJob
from trayledger.streaming.tables import DeduplicatedLog, UpsertTable, build_range_filter

_CARD_EVENT_SCHEMA = "period date, id bigint, time timestamp_ntz, card_no string"


class CardVisits(StreamJob):
    """Sessionizes each card's records into visits. A late record can extend a visit or merge two."""

    def __init__(self, site: Site, folder: str) -> None:
        super().__init__(site, folder)
        self.seen = DeduplicatedLog(site.spark, f"{folder}/seen", _CARD_EVENT_SCHEMA)
        self.visits = UpsertTable(
            site.spark,
            f"{folder}/visits",
            "period date, card_no string, first_time timestamp_ntz, last_time timestamp_ntz, "
            "records bigint",
            ["card_no", "first_time"],
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        records = filter_card_records(stream_df).select("id", "time", "card_no")
        return records.withColumn("period", period_of("time"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_records_df = self.seen.add_new(batch_id, batch_df)
        existing_df = self.visits.held(
            batch_id, new_records_df, ["card_no"], _build_candidate_visit_filter
        )
        slots_df = new_records_df.groupBy("card_no", time_slot(VISIT_GAP_SECONDS)).agg(
            F.min("period").alias("period"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count("*").alias("records"),
        )
        updated_df = (
            with_session(
                existing_df.unionByName(slots_df.select(*existing_df.columns)),
                "card_no",
                VISIT_GAP_SECONDS,
            )
            .groupBy("card_no", "session")
            .agg(
                F.min("period").alias("period"),
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("records").alias("records"),
            )
        )
        self.visits.update(batch_id, existing_df, updated_df)

    def read(self) -> DataFrame:
        return self.visits.read().drop("period")


def _build_candidate_visit_filter(records: DataFrame) -> Column:
    """Build a filter for visits that ``records`` could merge into, with one time range per month.

    A visit only ever grows, so its latest version matches whenever an older one does.
    """
    ranges_df = records.groupBy("period").agg(
        add_seconds(F.min("time"), -VISIT_GAP_SECONDS).cast("string"),
        add_seconds(F.max("time"), VISIT_GAP_SECONDS).cast("string"),
    )
    overlaps = F.lit(False)
    for _, *bounds in ranges_df.collect():
        lower, upper = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
        overlaps |= (F.col("last_time") >= lower) & (F.col("first_time") <= upper)
    return overlaps


class QueueWaits(StreamJob):
    """Matches each meal swipe to its card's preceding door event, regardless of arrival order.

    Each batch matches its own swipes and rematches stored swipes shortly after its door events.
    """

    def __init__(self, site: Site, folder: str) -> None:
        super().__init__(site, folder)
        self.passages = DeduplicatedLog(
            site.spark, f"{folder}/passages", _CARD_EVENT_SCHEMA
        )
        self.waits = UpsertTable(
            site.spark,
            f"{folder}/waits",
            f"{_CARD_EVENT_SCHEMA}, device_name string, event_point_name string, "
            "passage_id bigint, wait_seconds int",
            ["id"],
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        records = filter_card_records(stream_df).dropna(subset="device_name")
        return records.withColumn("period", period_of("time"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        readers_df = self.site.readers
        columns = ["period", "id", "time", "card_no", *READER_COLUMNS]
        join_keys = ["card_no", time_slot(MAX_QUEUE_WAIT_SECONDS)]
        time_filter = build_range_filter("time")
        batch_swipes_df = extract_meal_swipes(batch_df, readers_df).select(*columns)
        new_passages_df = self.passages.add_new(
            batch_id,
            batch_df.join(broadcast_if_small(readers_df), "device_name", "left_anti"),
        )
        existing_df = self.waits.held(
            batch_id,
            _get_slot_bounds(new_passages_df, MAX_QUEUE_WAIT_SECONDS),
            join_keys,
            time_filter,
        )
        swipes_df = batch_swipes_df.unionByName(existing_df.select(*columns))
        lookback_df = _get_slot_bounds(swipes_df, -MAX_QUEUE_WAIT_SECONDS)
        existing_passages_df = self.passages.held(
            batch_id, lookback_df, join_keys, time_filter
        )
        updated_df = with_queue_waits(
            swipes_df, new_passages_df.unionByName(existing_passages_df)
        )
        self.waits.update(batch_id, existing_df, updated_df)

    def read(self) -> DataFrame:
        return self.waits.read().drop("period")


def _get_slot_bounds(records: DataFrame, offset_seconds: int) -> DataFrame:
    """Return each record's card at the start and end of its time slot and of the offset slot."""
    slot_start = time_slot(MAX_QUEUE_WAIT_SECONDS) * MAX_QUEUE_WAIT_SECONDS
    bounds = [
        slot_start + shift + bound
        for shift in (0, offset_seconds)
        for bound in (0, MAX_QUEUE_WAIT_SECONDS - 1)
    ]
    time_col = F.explode(F.array(*map(from_wall_seconds, bounds))).alias("time")
    return records.select("card_no", time_col).withColumn("period", period_of("time"))
