"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayledger.storage.scratch import materialize_with_metric

_COPIES_PER_CHUNK = 4_096
_PLACEMENT_SCHEMA = (
    "doc_id bigint, copy bigint, start bigint, length bigint,"
    " sequence_id bigint, offset bigint, capacity bigint"
)


def sequence_costs(
    lengths: Iterable[int], overhead: float = 64, attention_scale: float = 65_536
) -> dict[int, float]:
    """Return the compute cost of each sequence length, in token equivalents.

    Each sequence has a fixed overhead, and attention doubles the per-token cost at a length of
    ``attention_scale``.
    """
    return {
        length: overhead + length * (1 + length / attention_scale) for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    size: Column,
    costs: Mapping[int, float],
    pieces_per_shard: int = 8_192,
) -> DataFrame:
    """Pack all tokens of every row into sequences whose lengths are keys of ``costs``.

    Only documents that exceed the maximum sequence length are split, into full-length pieces and
    a remainder. Pieces are hash-partitioned into shards of about ``pieces_per_shard``, and each
    shard is packed by `pack_best_fit`. Returns one row per piece: ``doc_id``, ``copy``, ``start``
    and ``length`` within the document, ``sequence_id``, ``offset`` within the sequence, and the
    sequence's ``capacity``.

    Rows with a null, zero or negative size produce no pieces. Rows with the same id (including
    null) and size are all packed, numbered from 0 in ``copy``. Ties are broken by id, so the result
    does not depend on partitioning. Other columns are ignored, and empty input returns no rows.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "give the cost of at least one sequence length, all lengths positive"
        )
    costs, max_length = dict(costs), max(costs)
    doc_sizes = docs.select(
        F.col("doc_id").cast("bigint"), size.cast("bigint").alias("size")
    )
    doc_counts, piece_count = materialize_with_metric(
        doc_sizes.groupBy("doc_id", "size").count(),
        F.sum(F.col("count") * F.ceil(F.greatest("size", F.lit(0)) / max_length)),
    )
    num_shards = max(-(-(piece_count or 0) // pieces_per_shard), 1)
    start = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(max_length)))
    pieces = (
        _explode_copies(doc_counts.filter("size > 0"))
        .withColumn("start", start)
        .select(
            "doc_id",
            "copy",
            "start",
            F.least(F.col("size") - F.col("start"), F.lit(max_length)).alias("length"),
            F.pmod(
                F.xxhash64("doc_id", "size", "copy", "start"), F.lit(num_shards)
            ).alias("shard"),
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        tiebreakers = [(name, "ascending") for name in ("copy", "doc_id", "start")]
        shard = shard.sort_by([("length", "descending"), *tiebreakers])
        sequence_ids, offsets, capacities = pack_best_fit(
            shard["length"].to_pylist(), costs
        )
        placement_cols = {
            "sequence_id": (shard["shard"].to_numpy() << 32) + sequence_ids,
            "offset": offsets,
            "capacity": np.take(capacities, sequence_ids),
        }
        return pa.table(
            dict(zip(shard.column_names[:-1], shard.columns)) | placement_cols
        )

    return pieces.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def _explode_copies(doc_counts: DataFrame) -> DataFrame:
    """Explode each row into ``count`` copies, in two steps to limit array size for large counts."""
    last_copy = F.col("count") - 1
    chunks = doc_counts.withColumn(
        "run", F.explode(F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_CHUNK)))
    )
    chunk_end = F.least(F.col("run") + _COPIES_PER_CHUNK - 1, last_copy)
    return chunks.withColumn("copy", F.explode(F.sequence("run", chunk_end)))


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces in order, returning their sequence ids and offsets, and the sequence capacities.

    Each piece goes into the open sequence, of any length, with the tightest fit. If none has
    space, a new sequence is opened at the length with the lowest per-token cost that fits the
    piece. Finally, each sequence is resized to the cheapest length that fits its contents.
    """
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    open_sequences: list[tuple[int, int]] = []
    loads: list[int] = []
    sequence_ids, offsets = [], []
    for length in lengths:
        best_fit_idx = bisect_left(open_sequences, (length, 0))
        if best_fit_idx < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_fit_idx)
        else:
            free_space = _first_fitting_capacity(by_unit_cost, length)
            sequence_id = len(loads)
            loads.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(loads[sequence_id])
        loads[sequence_id] += length
        if free_space > length:
            insort(open_sequences, (free_space - length, sequence_id))
    return (
        sequence_ids,
        offsets,
        [_first_fitting_capacity(by_cost, load) for load in loads],
    )


def _first_fitting_capacity(capacities: Sequence[int], load: int) -> int:
    return next(capacity for capacity in capacities if capacity >= load)
