"""Tests for sequence packing: hand-computed placements and an exact round trip of every token."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparison import to_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, split_words
from trayledger.llm.documents import word_count
from trayledger.llm.packing import pack_best_fit, pack_documents, sequence_costs

# Sequence length 8 has the lowest cost per token.
COSTS = {4: 6, 8: 9, 16: 20}


def test_best_fit_minimizes_remaining_capacity():
    assert pack_best_fit([5, 7, 1], COSTS) == ([0, 1, 1], [0, 0, 7], [8, 8])


def test_sequences_start_at_cheapest_length_and_shrink_after_packing():
    assert pack_best_fit([4, 4, 3], COSTS) == ([0, 0, 1], [0, 4, 0], [8, 4])
    assert pack_best_fit([10, 7, 6, 1], COSTS) == ([0, 1, 0, 1], [0, 0, 10, 7], [16, 8])
    assert pack_best_fit([3], {4: 10, 8: 9}) == ([0], [0], [8])


def check_packing_and_get_sizes(packed_df, costs) -> Counter:
    """Assert that chunks are contiguous in each document and sequence, and return document sizes."""
    chunks = packed_df.collect()
    sequence_sizes, doc_sizes = Counter(), Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_sizes[chunk.sequence_id]
        sequence_sizes[chunk.sequence_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.capacity == min(
            size for size in costs if size >= sequence_sizes[chunk.sequence_id]
        )
        assert chunk.start == doc_sizes[chunk.doc_id, chunk["copy"]]
        assert chunk.start % max(costs) == 0
        doc_sizes[chunk.doc_id, chunk["copy"]] += chunk.length
    return Counter((doc_id, size) for (doc_id, _), size in doc_sizes.items())


def test_packs_each_token_once_with_low_padding_regardless_of_partitioning(spark):
    rng = Random(6)
    rows = [(n, 1 + int(rng.lognormvariate(5, 1.3))) for n in range(10_000)] + [
        (-1, 100)
    ] * 5_000
    docs_df = make_df(spark, "doc_id bigint, size bigint", rows)
    costs = sequence_costs([512, 2048, 4096])
    packed_df = pack_documents(docs_df, F.col("size"), costs, pieces_per_shard=2_000)
    assert check_packing_and_get_sizes(packed_df, costs) == Counter(rows)
    total_capacity = (
        packed_df.select("sequence_id", "capacity")
        .distinct()
        .agg(F.sum("capacity"))
        .first()[0]
    )
    assert sum(size for _, size in rows) > 0.995 * total_capacity
    shard_counts_df = packed_df.groupBy(F.shiftright("sequence_id", 32)).count()
    assert shard_counts_df.agg(F.max("count")).first()[0] < 2_200
    repacked_df = pack_documents(
        docs_df.repartition(5), F.col("size"), costs, pieces_per_shard=2_000
    )
    assert to_multiset(repacked_df) == to_multiset(packed_df)


def test_edge_case_rows(spark):
    costs = sequence_costs([64, 1024])
    size_col = F.when(F.col("text").isNotNull(), word_count())
    packed_df = pack_documents(
        make_documents_df(spark, EDGE_CASE_ROWS, clashing=True), size_col, costs
    )
    doc_sizes = [
        (row["doc_id"], len(split_words(row["text"]))) for row in EDGE_CASE_ROWS
    ]
    assert check_packing_and_get_sizes(packed_df, costs) == Counter(
        row for row in doc_sizes if row[1]
    )
    with pytest.raises(ValueError, match="at least one"):
        pack_documents(make_documents_df(spark, []), size_col, {})
