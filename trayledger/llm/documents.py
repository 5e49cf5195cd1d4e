"""Corpus table readers and row-level helpers shared by all operators.

A document is a row with an integer ``doc_id`` and a ``text``. Both are nullable, and ids may be
duplicated. Null text is treated as empty.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayledger.llm.words import slice_by_bytes
from trayledger.operators.joins import broadcast_if_small

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents_path(data_dir: str) -> str:
    """Return the path of the documents Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/documents.parquet"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(documents_path(data_dir))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one label column, ``quality`` or ``toxic``, as ``doc_id`` and ``label``."""
    labels_df = spark.read.parquet(f"{str(data_dir).rstrip('/')}/labels.parquet")
    return labels_df.select("doc_id", F.col(label_col).alias("label"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("bigint")


def row_key() -> Column:
    """Build a composite key that identifies documents even when ids are null or duplicated.

    The key sorts by id, nulls last. Rows with the same id and text share a key and are treated as
    duplicates of one document.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("anonymous"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def join_by_row_key(
    docs_df: DataFrame, stored_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to a materialized table on ``row_key``, broadcasting the table if it is small.

    Larger tables use a shuffle hash join, since sorting would spill a second copy of the texts to
    disk.
    """
    lookup_df = broadcast_if_small(stored_df, otherwise="shuffle_hash")
    return docs_df.join(lookup_df, row_key() == stored_df["row_key"], how)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, text_col: Column
) -> Column:
    """Apply ``kernel`` to small slices of each Arrow batch of non-null texts, made valid UTF-8."""

    @F.arrow_udf(result_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in slice_by_bytes(texts)]
        )

    # Mark the UDF nondeterministic, or a filter on the result would make Spark evaluate it twice.
    return apply_to_slices.asNondeterministic()(F.make_valid_utf8(text_col))


def struct_of(**fields: object) -> pa.StructArray:
    """Build an Arrow struct array from arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def with_struct_fields(
    df: DataFrame, struct_col: Column, docs_df: DataFrame | None = None
) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    If ``df`` is ``docs_df`` joined to another table, that table's columns are dropped.
    """
    docs_df = df if docs_df is None else docs_df
    nested_df = df.select(
        F.struct(docs_df["*"]).alias("row"), struct_col.alias("added")
    )
    added_cols = nested_df.schema["added"].dataType.names
    retained_cols = [name for name in docs_df.columns if name.lower() not in added_cols]
    return nested_df.select(
        *(F.col("row")[name].alias(name) for name in retained_cols), "added.*"
    )
