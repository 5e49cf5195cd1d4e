"""Directory listing and marker file utilities for any file system Spark is configured to use."""

from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


def _to_hadoop_path(spark: SparkSession, *parts: str | JavaObject) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(*parts)


def _get_file_system(spark: SparkSession, path: JavaObject) -> JavaObject:
    return path.getFileSystem(spark._jsc.hadoopConfiguration())


class Folder:
    """A directory resolved through the session's Hadoop configuration. Driver-side only."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = partial(_to_hadoop_path, spark)
        self._path = self._new_path(path)
        self._fs = _get_file_system(spark, self._path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves identically on every executor."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a directory exists at this path."""
        return self._fs.isDirectory(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if self._fs.isFile(self._path) or not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create the folder {self._path}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._fs.exists(self._new_path(self._path, name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._fs.getContentSummary(self._new_path(self._path, name)).getLength()

    def modified(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(
            self._new_path(self._path, name)
        ).getModificationTime()

    def starts_with(self, name: str, prefix: bytes) -> bool:
        """Return whether a file's content starts with ``prefix``."""
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readNBytes(len(prefix))) == prefix
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small file."""
        stream = self._fs.create(self._new_path(self._path, name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file. The file must not already exist."""
        temp_name = f".draft-{uuid4().hex}"
        self.write_text(temp_name, text)
        source, target = (
            self._new_path(self._path, part) for part in (temp_name, name)
        )
        if self.holds(name) or not self._fs.rename(source, target):
            raise FileExistsError(f"cannot publish {target}")


class TemporaryFolder(Folder):
    """A new, randomly named directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        self.path = f"{parent_dir}/temporary-{uuid4().hex}"
        super().__init__(spark, self.path)
        self.create()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def iter_input_files(df: DataFrame) -> Iterator[tuple[str, int, int]]:
    """Yield the URI, size and modification time of each of a DataFrame's input files.

    URIs are fetched lazily, so stopping early is cheap regardless of table size.
    """
    spark = df.sparkSession
    for uri in df._jdf.inputFiles():
        path = _to_hadoop_path(spark, getattr(spark._jvm, "java.net.URI")(uri))
        status = _get_file_system(spark, path).getFileStatus(path)
        yield uri, status.getLen(), status.getModificationTime()


def _resolve_arrow_path(folder_uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder_uri.replace("s3a://", "s3://", 1))


def save_file(folder_uri: str, name: str, content: bytes) -> None:
    """Write a file with an exact name, from either the driver or an executor.

    The content is written to a hidden temporary file and then renamed, so a failed or retried task
    never leaves a partial file at the target path.
    """
    fs, folder_path = _resolve_arrow_path(folder_uri)
    temp_path = f"{folder_path}/.draft-{uuid4().hex}"
    try:
        with fs.open_output_stream(temp_path) as stream:
            stream.write(content)
        fs.move(temp_path, f"{folder_path}/{name}")
    except OSError:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise


def read_file(folder_uri: str, name: str) -> bytes:
    """Read a file's bytes, from either the driver or an executor."""
    fs, folder_path = _resolve_arrow_path(folder_uri)
    with fs.open_input_file(f"{folder_path}/{name}") as stream:
        return stream.read()
