"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same files."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from trayledger import schemas
from trayledger.definitions import expand_includes


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Expand a statement's named includes and run it in DuckDB on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(expand_includes(statement)))


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def to_multiset(table: pa.Table | DataFrame) -> Counter:
    """Return a multiset of row tuples, ignoring order but preserving duplicate counts."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return Counter(map(_normalize_value, table.to_pylist()))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, non-nested column types and rows match."""
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected.column_names
    for left, right in zip(actual_table.schema, expected.schema, strict=True):
        assert pa.types.is_nested(left.type) or left.type == right.type, (left, right)
    left = to_multiset(actual_table)
    right = to_multiset(expected)
    unexpected = list(left - right)
    missing = list(right - left)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def file_states(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, for detecting rewrites."""
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
    assert mtimes, f"no files in {folder}"
    return mtimes
