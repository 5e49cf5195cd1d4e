"""Streaming ingestion of meal swipes from the log and of records from CSV exports."""

import posixpath
from urllib.parse import unquote

from pyspark.sql import DataFrame

from trayledger import schemas
from trayledger.billing.swipes import extract_meal_swipes
from trayledger.functions.clock import period_of
from trayledger.site import Site
from trayledger.sources import dumps
from trayledger.streaming.job import StreamJob
from trayledger.streaming.tables import (
    MicroBatchTable,
    DeduplicatedLog,
    UpsertTable,
    same_id_range,
)

_SWIPE_SCHEMA = (
    "period date, id bigint, pin string, card_no string, device_name string, "
    "event_point_name string, dow int, day int, hm string"
)
_RECORD_SCHEMA = (
    "id bigint, time timestamp_ntz, pin string, card_no string, device_sn string, "
    "device_name string, event_point_name string, dump_file string, period date"
)


class SwipeIngest(StreamJob):
    """Ingests meal swipes from the log stream, deduplicated and partitioned by event month."""

    def __init__(self, site: Site, folder: str) -> None:
        super().__init__(site, folder)
        self.swipes = DeduplicatedLog(site.spark, f"{folder}/swipes", _SWIPE_SCHEMA)

    def select(self, stream_df: DataFrame) -> DataFrame:
        return extract_meal_swipes(stream_df, self.site.readers)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.swipes.add_new(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.swipes.read()


class DumpIngest(StreamJob):
    """Upserts records by id from a text stream of log exports, which may arrive in any order.

    The export whose file name sorts last takes precedence. Invalid files are recorded in
    ``rejected_files`` and do not stop the stream. Records are partitioned by month, so compaction
    skips closed months. A record whose time is corrected moves to its new month's partition.
    """

    def __init__(self, site: Site, folder: str) -> None:
        super().__init__(site, folder)
        self.records = UpsertTable(
            site.spark, f"{folder}/records", _RECORD_SCHEMA, ["period", "id"]
        )
        self.rejected_files = MicroBatchTable(
            site.spark, f"{folder}/rejected_files", dumps.REJECTION_SCHEMA
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return dumps.with_file_metadata(stream_df)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return dumps.with_line_position(batch_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        rejections = self._refused(batch_df, batch_id)
        validated = dumps.validate_lines(
            batch_df.drop("uri"), schemas.SWIPE_LOG, rejections
        )
        self.rejected_files.append(batch_id, validated.rejected_files)
        existing_df = self.records.held(
            batch_id, validated.records, ["id"], same_id_range
        )
        updated_df = validated.latest(earlier=existing_df.drop("period")).withColumn(
            "period", period_of("time")
        )
        self.records.update(batch_id, existing_df, updated_df)

    def read(self) -> DataFrame:
        return self.records.read().drop("period")

    def _refused(self, batch_df: DataFrame, batch_id: int) -> list[tuple]:
        """Return rejections for batch files with a BOM and ignored sibling files not yet recorded."""
        spark = self.site.spark
        uris = [row.uri for row in batch_df.select("uri").distinct().collect()]
        parent_dirs = {posixpath.dirname(unquote(uri)) for uri in uris}
        ignored_files = {
            file
            for path in parent_dirs
            for file in dumps.find_ignored_files(spark, path)
        }
        if ignored_files:
            already_rejected_df = self.rejected_files.read(batch_id).filter(
                "reason = 'name'"
            )
            ignored_files -= set(map(tuple, already_rejected_df.collect()))
        return [*dumps.find_files_with_bom(spark, uris), *ignored_files]
