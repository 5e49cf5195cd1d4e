"""Separate the first occurrence of each line from its exact duplicates in a single shuffle.

An occurrence consists of an ``origin`` (``row_key`` and ``line_no``) and the line's ``id``,
``length`` and ``signatures``. Per-row overhead dominates when passing small rows to Python, so
rows exchanged between tasks pack several occurrences: the first three fields as arrays, and the
signatures concatenated.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayledger.llm.bands import flatten_sketches
from trayledger.llm.words import as_lists, run_starts
from trayledger.operators.sizes import estimate_task_count
from trayledger.session import get_shuffle_partitions
from trayledger.storage.scratch import materialize_with_metric

_LINES_PER_ROW = 32
_Batches = Iterator[pa.RecordBatch]


def split_exact_duplicates(
    texts: DataFrame, extract_occurrences: Callable[[_Batches], _Batches], percent: int
) -> tuple[DataFrame, int, DataFrame]:
    """Return the first occurrences, their count, and the ``origin`` of each duplicate.

    First occurrences are materialized and packed several to a row. ``extract_occurrences`` runs on
    a task's batches of ``row_key`` and ``text``, and may omit signatures it has already emitted.
    Each batch is also deduplicated before the shuffle, so very frequent lines do not cause skew.
    An origin that appears twice is not counted as a duplicate of itself.
    """
    origin_type = f"struct<row_key: {texts.schema['row_key'].dataType.simpleString()}, line_no: int>"
    schema = f"origin array<{origin_type}>, id array<bigint>, length array<int>, signatures binary"
    schema += ", is_first boolean"
    num_shards = max(
        estimate_task_count(texts), get_shuffle_partitions(texts.sparkSession)
    )
    occurrences, distinct_count = materialize_with_metric(
        texts.mapInArrow(
            lambda batches: _partition_by_shard(
                num_shards, extract_occurrences(batches)
            ),
            f"{schema}, shard bigint",
        )
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(lambda rows: _deduplicate_shard(percent, rows), schema),
        F.sum(F.when(F.col("is_first"), F.size("id"))),
    )
    duplicates = occurrences.filter("NOT is_first").select(
        F.explode("origin").alias("origin")
    )
    return (
        occurrences.filter("is_first").drop("is_first"),
        distinct_count or 0,
        duplicates,
    )


def _partition_by_shard(num_shards: int, batches: _Batches) -> _Batches:
    """Shard each batch's first occurrences by id, and assign its duplicates a shard round-robin."""
    task_context = TaskContext.get()
    for batch_idx, batch in enumerate(
        filter(len, batches), task_context.partitionId() if task_context else 0
    ):
        first_occurrences, duplicates = _split_first_occurrences(batch)
        shard_ids = first_occurrences["id"].to_numpy() % num_shards
        order = np.argsort(shard_ids)
        starts = np.flatnonzero(run_starts(shard_ids[order]))
        rows = _pack_occurrences(first_occurrences.take(order), starts, is_first=True)
        yield rows.append_column("shard", pa.array(shard_ids[order[starts]]))
        if len(duplicates):
            rows = _pack_occurrences(duplicates, np.array([0]), is_first=False)
            yield rows.append_column("shard", pa.array([batch_idx % num_shards]))


def _deduplicate_shard(percent: int, rows: pa.Table) -> pa.Table:
    rows = rows.drop_columns("shard")
    output_batches = rows.filter(pc.invert(rows["is_first"])).to_batches()
    for batch in filter(
        len, rows.filter(rows["is_first"]).combine_chunks().to_batches()
    ):
        lines = flatten_sketches(batch, percent).add_column(
            0, "origin", batch["origin"].flatten()
        )
        for occurrences, is_first in zip(
            _split_first_occurrences(lines), (True, False)
        ):
            starts = np.arange(0, len(occurrences), _LINES_PER_ROW)
            output_batches.append(
                _pack_occurrences(occurrences, starts, is_first).cast(rows.schema)
            )
    return pa.Table.from_batches(output_batches, rows.schema)


def _split_first_occurrences(
    lines: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split lines into the first occurrence of each id and its duplicates.

    A first occurrence takes its signatures from any occurrence that has them. Duplicates get none.
    """
    key, line_no = lines["origin"].flatten()
    sort_keys = [
        column.cast(pa.int64()).fill_null(0).to_numpy()
        for column in (lines["id"], *key.flatten(), line_no)
    ]
    order = np.lexsort(sort_keys[::-1])
    is_first = run_starts(sort_keys[0][order])
    is_distinct = np.any(
        [run_starts(sort_key[order]) for sort_key in sort_keys], axis=0
    )
    length_and_index = lines["length"].to_numpy()[order].astype(np.int64) << 32 | order
    signature_indices = (
        np.maximum.reduceat(length_and_index, np.flatnonzero(is_first)) & 0xFFFF_FFFF
    )
    first_occurrences = lines.drop_columns("origin").take(signature_indices)
    duplicates = lines.select(["origin", "id"]).take(order[is_distinct & ~is_first])
    constant_column = partial(pa.repeat, size=len(duplicates))
    duplicates = duplicates.append_column(
        "length", constant_column(pa.scalar(0, pa.int32()))
    )
    return (
        first_occurrences.add_column(
            0, "origin", lines["origin"].take(order[is_first])
        ),
        duplicates.append_column("signatures", constant_column(b"")),
    )


def _pack_occurrences(
    lines: pa.RecordBatch, starts: np.ndarray, is_first: bool
) -> pa.RecordBatch:
    """Pack the occurrences into one row per range, with ranges beginning at ``starts``."""
    bounds = np.append(starts, len(lines))
    *arrays, signatures = (as_lists(column, bounds) for column in lines.columns)
    packed_signatures = pc.binary_join(signatures, pa.scalar(b""))
    return pa.record_batch(
        [*arrays, packed_signatures, pa.repeat(is_first, len(starts))],
        [*lines.column_names, "is_first"],
    )
