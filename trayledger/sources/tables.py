"""Batch and streaming access to the Parquet input tables in a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trayledger import schemas
from trayledger.sources.streams import create_file_stream_reader, path_to_glob


def _table(name: str) -> cached_property:
    return cached_property(lambda tables: tables.read(name))


class InputTables:
    """The tables declared in `schemas.TABLES`, loaded lazily.

    Each table is read from ``<data_dir>/<name>.parquet`` (a file or a directory), unless it is
    overridden by a DataFrame passed as a keyword argument of the same name.
    """

    swipe_log = _table("swipe_log")
    members = _table("members")
    tariff_sheet = _table("tariff_sheet")
    tariff_revisions = _table("tariff_revisions")
    tariff_workbooks = _table("tariff_workbooks")
    log_dump = _table("log_dump")
    member_dump = _table("member_dump")
    readers = _table("readers")
    reader_mirrors = _table("reader_mirrors")
    exempt_people = _table("exempt_people")
    access_grants = _table("access_grants")
    card_register = _table("card_register")

    def __init__(
        self, spark: SparkSession, data_dir: str, **overrides: DataFrame
    ) -> None:
        if unknown_tables := overrides.keys() - schemas.TABLES.keys():
            raise TypeError(f"unknown tables: {sorted(unknown_tables)}")
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.given = overrides

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or return its override."""
        if name in self.given:
            return self.given[name]
        reader = self.spark.read.schema(schemas.TABLES[name])
        return reader.parquet(f"{self.data_dir}/{name}.parquet")

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = create_file_stream_reader(self.spark, files_per_batch).schema(
            schemas.TABLES[name]
        )
        return reader.parquet(path_to_glob(f"{self.data_dir}/{name}.parquet"))
