"""Merge new exports into the stored log and member list."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayledger import schemas
from trayledger.functions.clock import period_of
from trayledger.operators.joins import join_sparse, split_by_bloom_filter
from trayledger.operators.sizes import estimate_task_count
from trayledger.session import session_settings
from trayledger.storage.scratch import materialize, materialize_with_metric
from trayledger.storage.tables import period_in, collect_periods
from trayledger.storage.warehouse import Warehouse

_LOG_COLUMNS = schemas.SWIPE_LOG.names
_MEMBER_VALUES = schemas.MEMBERS.names[1:]
# Lets a task write month partitions concurrently instead of first sorting its file split by month.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class LogMergePlan:
    """A pending upsert of incoming records into the stored log.

    ``changes`` holds the inserted and updated records, ``periods`` the months in which a record is
    added, removed or updated, and ``merged`` the new contents of those months. ``merged`` reads
    the existing files, so it is valid only until the merge is committed.
    """

    changes: DataFrame
    periods: list[date | None]
    merged: DataFrame

    def commit(self, warehouse: Warehouse) -> None:
        """Overwrite only the affected month partitions of the stored log."""
        if self.periods:
            with session_settings(warehouse.spark, _CONCURRENT_WRITERS_CONF):
                warehouse.log.replace(self.merged, self.periods)


def store_log(warehouse: Warehouse, log: DataFrame) -> None:
    """Deduplicate a raw log and store it partitioned by month, keeping records with a null time."""
    records = _deduplicate_records(log).withColumn("period", period_of("time"))
    with session_settings(warehouse.spark, _CONCURRENT_WRITERS_CONF):
        warehouse.log.replace(records)


def _deduplicate_records(log: DataFrame) -> DataFrame:
    """Drop exact duplicates. They are rare, so for large logs count ids and shuffle only candidates."""
    if estimate_task_count(log) == 1:
        return log.distinct()
    duplicate_ids = materialize(
        log.groupBy("id").count().filter("count > 1").select("id")
    )
    candidate_duplicates, unique_records = split_by_bloom_filter(
        log, duplicate_ids, "id"
    )
    return unique_records.unionByName(candidate_duplicates.distinct())


def store_missing_months(warehouse: Warehouse, log: DataFrame) -> None:
    """Store a raw log like `store_log`, skipping months that are already stored."""
    is_stored = period_in(warehouse.log.stored_periods())
    if not warehouse.log.never_stored([None]):
        is_stored |= F.col("period").isNull()
    with_period = log.withColumn("period", period_of("time"))
    store_log(
        warehouse,
        with_period.filter(~F.coalesce(is_stored, F.lit(False))).drop("period"),
    )


def plan_log_merge(warehouse: Warehouse, incoming: DataFrame) -> LogMergePlan:
    """Plan an upsert of records, one per id, into the stored log.

    An updated record can move to another month, so ids are looked up across all partitions. The
    incoming id range is pushed down to that scan, which skips files from older uploads.
    """
    id_range = F.struct(F.min("id"), F.max("id"))
    incoming, (min_id, max_id) = materialize_with_metric(
        incoming.select(*_LOG_COLUMNS), id_range
    )
    record = F.struct(*_LOG_COLUMNS)
    candidates = warehouse.log.read().filter(F.col("id").between(min_id, max_id))
    if estimate_task_count(candidates) > 1:
        candidates, _ = split_by_bloom_filter(candidates, incoming, "id")
    existing = candidates.select(
        "id", record.alias("old"), F.col("period").alias("old_period")
    )
    is_new = F.col("old").isNull()
    changes = materialize(
        incoming.join(existing, "id", "left")
        .filter(~record.eqNullSafe(F.col("old")))
        .withColumn("period", period_of("time"))
        .withColumn(
            "old_period", F.when(is_new, F.col("period")).otherwise(F.col("old_period"))
        )
        .withColumn("change", F.when(is_new, "inserted").otherwise("updated"))
        .drop("old")
    )
    periods = collect_periods(
        changes.select(F.explode(F.array("period", "old_period")).alias("period"))
    )
    unchanged = join_sparse(
        warehouse.log.read_periods(periods), changes.select("id"), "id", "left_anti"
    )
    return LogMergePlan(
        changes, periods, unchanged.unionByName(changes.select(*unchanged.columns))
    )


def member_changes(old_members: DataFrame, new_members: DataFrame) -> DataFrame:
    """Return one row per inserted, updated or deleted member, with its ``changed_columns``.

    The member columns hold the new values, or the old values for a deletion.
    """
    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_columns = [
        F.when((change_type == "updated") & ~before[name].eqNullSafe(after[name]), name)
        for name in _MEMBER_VALUES
    ]
    values = F.struct(*_MEMBER_VALUES)
    return (
        old_members.select("userid", values.alias("before"))
        .join(new_members.select("userid", values.alias("after")), "userid", "full")
        .filter(~before.eqNullSafe(after))
        .select(
            "userid",
            *(F.coalesce(after, before)[name].alias(name) for name in _MEMBER_VALUES),
            change_type.alias("change"),
            F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
        )
    )


def merge_members(warehouse: Warehouse, export: DataFrame) -> DataFrame:
    """Sync the stored members with a full export, and return the changes.

    The change set is written before the members, so a retry cannot lose it. An export with no
    changes leaves both the members and any previous change set intact.
    """
    export = materialize(export.select(*schemas.MEMBERS.names))
    changes, change_count = materialize_with_metric(
        member_changes(warehouse.members.read(), export), F.count("*")
    )
    if change_count or not warehouse.member_changes.exists():
        warehouse.member_changes.replace(changes)
    if change_count:
        warehouse.members.replace(export)
    return changes
