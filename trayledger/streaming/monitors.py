"""Streaming monitors for the kitchen and office: reader load, unknown cards and inactive devices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayledger.billing.members import filter_anonymous_swipes
from trayledger.billing.swipes import extract_meal_swipes
from trayledger.functions.clock import SECONDS_PER_DAY, period_of, wall_seconds
from trayledger.functions.text import is_filled
from trayledger.operators.joins import broadcast_if_small
from trayledger.operators.ranking import top_per_key
from trayledger.operators.totals import count_by_key, sum_by_key
from trayledger.schemas import READER_COLUMNS
from trayledger.site import Site
from trayledger.storage.tables import UnpartitionedTable
from trayledger.streaming.job import StreamJob
from trayledger.streaming.tables import DeduplicatedLog, UpsertTable, build_range_filter

_READER_SCHEMA = "device_name string, event_point_name string"
_CARD_MONTH_KEY = ["period", "card_no"]


class ReaderLoadMonitor(StreamJob):
    """Counts each meal reader's swipes in sliding windows, however late they arrive."""

    length = "15 minutes"
    slide = "5 minutes"

    def __init__(self, site: Site, folder: str) -> None:
        super().__init__(site, folder)
        self.seen = DeduplicatedLog(
            site.spark,
            f"{folder}/seen",
            f"period date, id bigint, time timestamp_ntz, {_READER_SCHEMA}",
        )
        self.windows = UpsertTable(
            site.spark,
            f"{folder}/windows",
            "period date, window_start timestamp_ntz, window_end timestamp_ntz, "
            f"{_READER_SCHEMA}, swipes bigint",
            ["period", "window_start", "window_end", *READER_COLUMNS],
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return extract_meal_swipes(stream_df, self.site.readers).select(
            "period", "id", "time", *READER_COLUMNS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = (
            self.seen.add_new(batch_id, batch_df)
            .groupBy(F.window("time", self.length, self.slide), *READER_COLUMNS)
            .agg(
                period_of("window.start").alias("period"),
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                F.count("*").alias("swipes"),
            )
            .drop("window")
        )
        existing_df = self.windows.held(
            batch_id,
            batch_counts_df,
            self.windows.key,
            build_range_filter("window_start"),
        )
        self.windows.update(
            batch_id,
            existing_df,
            sum_by_key(self.windows.key, batch_counts_df, existing_df),
        )

    def read(self) -> DataFrame:
        return self.windows.read().drop("period")


class UnknownCardAlerts(StreamJob):
    """Raises an alert on the third meal swipe in a month by a card without a named member.

    The state per card and month is only a count and the earliest three swipes, which late-arriving
    records can still change.
    """

    alert_at = 3

    def __init__(self, site: Site, folder: str) -> None:
        super().__init__(site, folder)
        self.seen = DeduplicatedLog(
            site.spark,
            f"{folder}/seen",
            "period date, card_no string, time timestamp_ntz, id bigint, device_name string",
        )
        self.cards = UpsertTable(
            site.spark,
            f"{folder}/cards",
            "period date, card_no string, swipes bigint, "
            "earliest array<struct<time: timestamp_ntz, id: bigint, device_name: string>>",
            _CARD_MONTH_KEY,
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return extract_meal_swipes(
            stream_df.filter(is_filled("card_no")), self.site.readers
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_swipes_df = self.seen.add_new(
            batch_id, filter_anonymous_swipes(batch_df, self.site.members)
        )
        existing_df = self.cards.held(batch_id, new_swipes_df, _CARD_MONTH_KEY)
        counts_df = sum_by_key(
            _CARD_MONTH_KEY,
            count_by_key(new_swipes_df, _CARD_MONTH_KEY, "swipes"),
            existing_df.drop("earliest"),
        )
        candidates_df = new_swipes_df.unionByName(
            existing_df.select(*_CARD_MONTH_KEY, F.inline("earliest"))
        )
        sorted_swipes = F.sort_array(
            F.collect_list(F.struct("time", "id", "device_name"))
        )
        earliest_df = (
            top_per_key(candidates_df, _CARD_MONTH_KEY, ["time", "id"], self.alert_at)
            .groupBy(*_CARD_MONTH_KEY)
            .agg(sorted_swipes.alias("earliest"))
        )
        self.cards.update(
            batch_id, existing_df, counts_df.join(earliest_df, _CARD_MONTH_KEY)
        )

    def read(self) -> DataFrame:
        alert_swipe = F.get("earliest", self.alert_at - 1)
        return (
            self.cards.read()
            .filter(F.col("swipes") >= self.alert_at)
            .select(
                *_CARD_MONTH_KEY,
                alert_swipe["id"].alias("alert_id"),
                alert_swipe["time"].alias("alert_time"),
                alert_swipe["device_name"].alias("device_name"),
                "swipes",
            )
        )


class DeviceInactivityMonitor(StreamJob):
    """Detects gaps of more than a day in which a meal device recorded nothing.

    Such a gap always spans multiple dates, so the streaming state is just the min and max time
    per device and date. Duplicates cannot change those, so no deduplication is needed.
    """

    output_mode = "complete"

    def __init__(self, site: Site, folder: str) -> None:
        super().__init__(site, folder)
        self.active_days = UnpartitionedTable(site.spark, f"{folder}/active_days")
        self.silences = UpsertTable(
            site.spark,
            f"{folder}/silences",
            "device_name string, silent_from timestamp_ntz, silent_until timestamp_ntz, "
            "seconds bigint",
            ["device_name", "silent_from"],
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.dropna(subset="time")
            .join(broadcast_if_small(self.site.readers), "device_name", "left_semi")
            .groupBy("device_name", F.col("time").cast("date").alias("date"))
            .agg(F.min("time").alias("first_time"), F.max("time").alias("silent_from"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.active_days.replace(batch_df)
        active_days_df = self.active_days.read()
        (max_event_seconds,) = active_days_df.agg(
            F.max(wall_seconds("silent_from"))
        ).first()
        next_event_time = F.lead("first_time").over(
            Window.partitionBy("device_name").orderBy("date")
        )
        gap_end_seconds = F.coalesce(
            wall_seconds("silent_until"), F.lit(max_event_seconds)
        )
        gaps_df = (
            active_days_df.withColumn("silent_until", next_event_time)
            .withColumn("seconds", gap_end_seconds - wall_seconds("silent_from"))
            .filter(F.col("seconds") > SECONDS_PER_DAY)
        )
        self.silences.update(batch_id, self.silences.read(batch_id), gaps_df)

    def read(self) -> DataFrame:
        return self.silences.read()
