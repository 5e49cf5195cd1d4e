"""Structured Streaming helpers for reading existing and newly arriving files in a directory."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark ignores files more than seven days older than the newest one it has seen, and
# files moved or synced into a directory keep their original modification times.
_UNLIMITED_FILE_AGE = "365000d"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = 10_000
) -> DataStreamReader:
    """Create a stream reader that ingests every file once, regardless of modification time."""
    return spark.readStream.options(
        maxFileAge=_UNLIMITED_FILE_AGE, maxFilesPerTrigger=files_per_batch
    )


def path_to_glob(path: str) -> str:
    """Return a glob matching only this path, since file streams reject a plain single-file path."""
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent_dir}{separator}{{{name}}}"
