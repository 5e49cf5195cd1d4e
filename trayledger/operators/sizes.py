"""Estimation of a table's in-memory size, which can far exceed its compressed file size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from trayledger.storage.files import iter_input_files

_SLOT_BYTES = 8
_SIZE_CACHE_MAX_ENTRIES = 1_000
_STORED_BYTES_PER_TASK = 8 << 20
_size_cache: dict[tuple, int] = {}


def fits_in_bytes(df: DataFrame, max_bytes: int) -> bool:
    """Check whether a DataFrame is file-backed and its uncompressed rows fit in ``max_bytes``.

    Returns False without running a job if the files alone exceed the limit. Otherwise one small
    job measures the size, which is cached for as long as the plan and input files are unchanged.
    """
    files, file_bytes = [], 0
    for uri, size, mtime in iter_input_files(df):
        files.append((uri, size, mtime))
        file_bytes += size
        if file_bytes > max_bytes:
            return False
    if not files:
        return False
    cache_key = (df.semanticHash(), frozenset(files))
    size = _size_cache.get(cache_key)
    if size is None:
        if len(_size_cache) >= _SIZE_CACHE_MAX_ENTRIES:
            _size_cache.clear()
        size = _size_cache[cache_key] = _total_row_bytes(df)
    return size <= max_bytes


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the number of tasks from the total input file size. Small inputs get one task."""
    num_tasks = (
        sum(size for _, size, _ in iter_input_files(rows)) // _STORED_BYTES_PER_TASK + 1
    )
    return (
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        if num_tasks > 1
        else 1
    )


def repartition_if_large(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a large table by ``keys`` ahead of a high-cardinality aggregation.

    Spark sizes tasks by compressed bytes, and would otherwise buffer a whole file split in a hash
    table or sorter. Scaling the task count with the table keeps per-task memory bounded. All rows
    of a key go to one task, so the keys must be fine-grained. A small table is returned unchanged.
    """
    num_tasks = estimate_task_count(rows)
    return rows.repartition(num_tasks, *keys) if num_tasks > 1 else rows


def _total_row_bytes(df: DataFrame) -> int:
    row_bytes = sum(
        (_value_bytes(df[field.name], field.dataType) for field in df.schema), F.lit(0)
    )
    return (
        df.select(row_bytes.alias("width")).coalesce(1).agg(F.sum("width")).first()[0]
        or 0
    )


def _value_bytes(value: Column, kind: DataType) -> Column:
    slot_size = F.lit(_SLOT_BYTES).cast("bigint")
    match kind:
        case StringType() | BinaryType():
            size = slot_size + F.octet_length(value)
        case StructType():
            size = sum(
                (_value_bytes(value[field.name], field.dataType) for field in kind),
                slot_size,
            )
        case ArrayType():
            size = F.aggregate(
                value, slot_size, lambda acc, x: acc + _value_bytes(x, kind.elementType)
            )
        case MapType():
            keys_type = ArrayType(kind.keyType)
            values_type = ArrayType(kind.valueType)
            size = _value_bytes(F.map_keys(value), keys_type) + _value_bytes(
                F.map_values(value), values_type
            )
        case _:
            size = slot_size
    return F.coalesce(size, slot_size)
