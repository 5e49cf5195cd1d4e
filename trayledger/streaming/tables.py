"""Parquet tables written one micro-batch at a time, with exactly-once semantics.

A batch writes only its own directory and reads only those of earlier batches. When Spark replays
a batch after a failure, it reads the same prior state and overwrites its previous attempt.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayledger.operators.joins import join_lookup
from trayledger.operators.ranking import Columns, first_per_key
from trayledger.operators.sizes import repartition_if_large
from trayledger.storage.files import Folder
from trayledger.storage.scratch import materialize
from trayledger.storage.tables import (
    UnpartitionedTable,
    partition_name,
    period_in,
    collect_periods,
)

SNAPSHOT_EVERY = 500

PruningFilter = Callable[[DataFrame], Column]


def same_periods(rows: DataFrame) -> Column:
    """Build a partition pruning filter for the months in ``rows``."""
    return period_in(collect_periods(rows))


def same_id_range(rows: DataFrame) -> Column:
    """Build a filter on the id range of ``rows``, which skips the files of older uploads."""
    return F.col("id").between(*rows.agg(F.min("id"), F.max("id")).first())


def build_range_filter(column: str) -> PruningFilter:
    """Build a pruning filter on the input's months and each month's min/max range of ``column``.

    A batch's files cover a narrow range, so Parquet statistics let Spark skip most of a month.
    """

    def build_predicate(rows: DataFrame) -> Column:
        bound_exprs = (agg_func(column).cast("string") for agg_func in (F.min, F.max))
        period_ranges = rows.groupBy("period").agg(*bound_exprs).collect()
        in_range = F.lit(False)
        for _, *bounds in period_ranges:
            lower, upper = (
                F.lit(bound).cast(rows.schema[column].dataType) for bound in bounds
            )
            in_range |= F.col(column).between(lower, upper)
        return period_in([row.period for row in period_ranges]) & in_range

    return build_predicate


class MicroBatchTable:
    """An append-only table with a directory per micro-batch, partitioned by ``period`` if present.

    Every `SNAPSHOT_EVERY` batches, a snapshot compacts the partitions changed since the previous
    one and records the locations of the rest. Readers scan only those partitions and later batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self._nothing = spark.createDataFrame([], f"{schema}, batch bigint").limit(0)
        self._stored_columns = self._nothing.columns[:-1]
        self._snapshot_notes = Folder(spark, f"{path}/_snapshots")

    def read(self, before_batch_id: int | None = None) -> DataFrame:
        """Read the table as of the last completed batch, or as it was before the given batch."""
        paths = self._folders(before_batch_id)
        return self._current(self._scan(paths), len(paths))

    def held(
        self,
        batch_id: int,
        lookup_df: DataFrame,
        join_keys: Columns,
        scope: PruningFilter = same_periods,
    ) -> DataFrame:
        """Return the rows stored before ``batch_id`` that match ``lookup_df`` on ``join_keys``.

        The join is null-safe. ``scope`` derives a filter from ``lookup_df`` that prunes most
        files. The result is saved in a staging table that the next call overwrites.
        """
        paths = self._folders(batch_id)
        if not paths:
            return self.read(batch_id)
        keys_table, matches_table = (
            UnpartitionedTable(self.spark, f"{self.path}/{name}")
            for name in ("_keys", "_held")
        )
        key = F.struct(*join_keys).alias("_key")
        keys_table.replace(lookup_df.select(key).distinct())
        candidates_df = self._scan(paths).filter(scope(lookup_df)).select("*", key)
        matched_df = join_lookup(
            candidates_df, keys_table.read(), ["_key"], "left_semi"
        ).drop("_key")
        matches_table.replace(self._current(matched_df, len(paths)))
        return matches_table.read()

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch's rows and return them as read back from storage."""
        rows = rows.select(*self._stored_columns)
        batch_table = UnpartitionedTable(self.spark, self._folder(batch_id))
        partition_cols = ["period"] if "period" in rows.columns else []
        if batch_id == 0 or batch_id % SNAPSHOT_EVERY:
            batch_table.replace(rows, partition_cols)
            return batch_table.read()
        staging_table = UnpartitionedTable(self.spark, f"{self.path}/_added")
        staging_table.replace(rows)
        appended_df = staging_table.read()
        prior_paths = self._folders(batch_id)
        versions_df = self._scan(prior_paths).unionByName(
            appended_df.withColumn("batch", F.lit(batch_id))
        )
        unchanged_partitions = {}
        if partition_cols:
            prev_snapshot_id = batch_id - SNAPSHOT_EVERY
            changed_periods = collect_periods(
                versions_df.filter(F.col("batch") > prev_snapshot_id)
            )
            versions_df = versions_df.filter(period_in(changed_periods))
            rewritten = set(map(partition_name, changed_periods))
            unchanged_partitions = {
                name: batch
                for name, batch in self._months(prev_snapshot_id).items()
                if name not in rewritten
            }
        self._snapshot_notes.write_text(str(batch_id), json.dumps(unchanged_partitions))
        batch_table.replace(
            self._current(versions_df, len(prior_paths) + 1), partition_cols
        )
        return appended_df

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _untouched(self, snapshot_id: int) -> dict[str, int]:
        """Map each partition that a snapshot did not rewrite to the batch that stores it."""
        manifests = self._snapshot_notes
        return (
            json.loads(manifests.read_text(str(snapshot_id)))
            if manifests.holds(str(snapshot_id))
            else {}
        )

    def _months(self, snapshot_id: int) -> dict[str, int]:
        names = Folder(self.spark, self._folder(snapshot_id)).names()
        return self._untouched(snapshot_id) | {
            name: snapshot_id for name in names if "=" in name
        }

    def _folders(self, before_batch_id: int | None) -> list[str]:
        """Return the paths of the latest snapshot, its unchanged partitions and later batches."""
        last_batch_id = (
            self._last_finished() if before_batch_id is None else before_batch_id - 1
        )
        snapshot_id = max(last_batch_id, 0) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
        unchanged_paths = [
            f"{self._folder(batch)}/{name}"
            for name, batch in self._untouched(snapshot_id).items()
        ]
        return [
            *unchanged_paths,
            *map(self._folder, range(snapshot_id, last_batch_id + 1)),
        ]

    def _last_finished(self) -> int:
        """Find the last completed batch, probing from the latest snapshot to avoid listing batches."""
        last_batch_id = max(map(int, self._snapshot_notes.names()), default=0) - 1
        stride = 1
        while stride:
            if UnpartitionedTable(
                self.spark, self._folder(last_batch_id + stride)
            ).exists():
                last_batch_id = last_batch_id + stride
                stride = stride * 2
            else:
                stride //= 2
        return last_batch_id

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._nothing
        reader = self.spark.read.schema(self._nothing.schema).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(*self._nothing.columns)

    def _current(self, versions_df: DataFrame, batch_count: int) -> DataFrame:
        """Return the current rows from the versions written by ``batch_count`` batches."""
        return versions_df.drop("batch")


class DeduplicatedLog(MicroBatchTable):
    """Stores each log record once, however late a duplicate arrives."""

    def add_new(self, batch_id: int, records_df: DataFrame) -> DataFrame:
        """Append and return the records whose ``id`` was not stored by an earlier batch."""
        records_df = records_df.select(*self._stored_columns)
        existing_df = self.held(batch_id, records_df, ["id"], build_range_filter("id"))
        deduplicated_df = repartition_if_large(records_df, "id").distinct()
        return self.append(
            batch_id, deduplicated_df.join(existing_df, "id", "left_anti")
        )


class UpsertTable(MicroBatchTable):
    """A merge-on-read table. Batches write only changes, and reads return the latest row per key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Columns
    ) -> None:
        super().__init__(spark, path, f"{schema}, deleted boolean")
        self.key = key
        self.columns = self._stored_columns[:-1]

    def update(
        self, batch_id: int, existing_df: DataFrame, updated_df: DataFrame
    ) -> DataFrame:
        """Replace ``existing_df`` with ``updated_df`` and return the inserted or changed rows.

        Keys that appear only in ``existing_df`` are deleted.
        """
        existing_df = existing_df.select(*self.columns)
        updated_df = updated_df.select(*self.columns)
        if batch_id:
            updated_df = materialize(updated_df)
        upserts_df = _anti_join(existing_df, updated_df, self.columns).withColumn(
            "deleted", F.lit(False)
        )
        tombstones_df = _anti_join(updated_df, existing_df, self.key).withColumn(
            "deleted", F.lit(True)
        )
        return self._current(
            self.append(batch_id, upserts_df.unionByName(tombstones_df)), 1
        )

    def _current(self, versions_df: DataFrame, batch_count: int) -> DataFrame:
        if batch_count > 1:
            versions_df = first_per_key(versions_df, self.key, [F.desc("batch")])
        return versions_df.filter("deleted IS NOT TRUE").select(*self.columns)


def _anti_join(exclude_df: DataFrame, rows: DataFrame, join_keys: Columns) -> DataFrame:
    exclude_keys_df = exclude_df.select(F.struct(*join_keys).alias("_taken"))
    return rows.join(
        exclude_keys_df, F.struct(*join_keys) == F.col("_taken"), "left_anti"
    )
