"""Parquet tables that are overwritten either in full or by monthly partition."""

import json
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trayledger.functions.clock import date_literals
from trayledger.storage.files import Folder

_SCHEMA_FILE = "_schema.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MONTHLY_COMPRESSION = "zstd"


class MissingTableError(LookupError):
    """Raised when a job requires a table that no upstream job has written."""


def collect_periods(df: DataFrame) -> list[date | None]:
    """Collect the distinct ``period`` values (at most one per month), sorted with null first."""
    periods = [row.period for row in df.select("period").distinct().collect()]
    return sorted(periods, key=lambda period: (period is not None, period))


def period_in(periods: Collection[date | None]) -> Column:
    """Build a partition-pruning predicate on ``period``. ``None`` matches the null period."""
    predicate = F.col("period").isin(date_literals(filter(None, periods)))
    return predicate | F.col("period").isNull() if None in periods else predicate


class StoredTable:
    """A Parquet table stored in a directory.

    The schema is saved in a sidecar file after a successful write. It serves as a success marker
    and allows an empty table to be read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether a write to this table has ever completed."""
        return self._folder.holds(_SCHEMA_FILE)

    def read(self) -> DataFrame:
        """Read the table, preserving the column order it was written with."""
        schema = self._schema()
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def _schema(self) -> StructType:
        if not self.exists():
            raise MissingTableError(
                f"{self.path} was never stored; run the job that loads it"
            )
        return StructType.fromJson(json.loads(self._folder.read_text(_SCHEMA_FILE)))

    def _save_schema(self, schema: StructType) -> None:
        if not self.exists():
            self._folder.write_text(_SCHEMA_FILE, schema.json())


class UnpartitionedTable(StoredTable):
    """A table that is always overwritten in full."""

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with ``df``."""
        df.write.parquet(self.path, mode="overwrite", partitionBy=list(partition_by))
        self._save_schema(df.schema)


class PeriodPartitionedTable(StoredTable):
    """A table partitioned by ``period``, where each month is overwritten independently."""

    def periods(self) -> list[date | None]:
        """Return the months that contain rows."""
        return collect_periods(self.read())

    def never_stored(self, periods: Collection[date | None]) -> list[date | None]:
        """Return the given months that have no partition, using only a directory listing."""
        existing_names = set(self._folder.names())
        return [
            period for period in periods if partition_name(period) not in existing_names
        ]

    def stored_periods(self) -> list[date]:
        """Return the non-null months that have a partition, including empty partitions."""
        values = (
            name.removeprefix("period=") for name in self._folder.names() if "=" in name
        )
        return [
            date.fromisoformat(value) for value in values if value != _NULL_PARTITION
        ]

    def mark_stored(self, periods: Collection[date]) -> None:
        """Create empty partitions to distinguish months with no rows from months never loaded."""
        for period in self.never_stored(periods):
            self._write_empty(period)

    def read_periods(self, periods: Collection[date | None]) -> DataFrame:
        """Read the given months, pruning all other partitions."""
        return self.read().filter(period_in(periods))

    def replace(self, df: DataFrame, periods: Collection[date | None] = ()) -> None:
        """Overwrite the partitions present in ``df`` and leave all others untouched.

        Months listed in ``periods`` are also overwritten, and end up empty if absent from ``df``.
        A dynamic partition overwrite alone would keep their stale rows.
        """
        periods_to_overwrite = set(periods) - set(self.never_stored(periods))
        observation = Observation()
        if periods_to_overwrite:
            df = df.observe(
                observation, F.collect_set(F.struct("period")).alias("periods")
            )
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("period").parquet(
            self.path, compression=_MONTHLY_COMPRESSION
        )
        self._save_schema(df.schema)
        if periods_to_overwrite:
            for period in periods_to_overwrite - {
                row.period for row in observation.get["periods"]
            }:
                self._write_empty(period)

    def _write_empty(self, period: date | None) -> None:
        empty_df = (
            self.spark.createDataFrame([], self._schema()).drop("period").limit(0)
        )
        empty_df.write.mode("overwrite").parquet(
            f"{self.path}/{partition_name(period)}"
        )


def partition_name(period: date | None) -> str:
    """Return the partition directory name for a month."""
    return f"period={period or _NULL_PARTITION}"
