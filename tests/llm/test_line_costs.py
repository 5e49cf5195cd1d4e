"""Test that line deduplication optimizations reduce work without changing results."""

from collections import Counter
from functools import partial
from random import Random

import pyarrow as pa
import pytest

from tests.comparison import values
from tests.llm.corpus import (
    make_doc,
    make_documents_df,
    replace_words,
    reference_connected_components,
    make_docs,
    generate_text,
)
from tests.llm.test_lines import brute_force_similar_pairs, add_typos
from trayledger.llm import edits, lines, linking, repeats
from trayledger.llm.edits import EditTests, Line, are_alike


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(a) + 1))
    for char_b in b:
        prev_row, row = row, [row[0] + 1]
        for i, char_a in enumerate(a):
            row.append(
                min(row[i] + 1, prev_row[i + 1] + 1, prev_row[i] + (char_a != char_b))
            )
    return row[-1]


def find_single_tile_links(texts: list[str]) -> list[tuple[int, int]]:
    tile_entries = [
        linking._TileEntry(0, streamed, n, n, 0, text)._asdict()
        for streamed in (False, True)
        for n, text in enumerate(texts)
    ]
    matcher_factory = partial(lines._LineMatcher, 90, tests=EditTests(90))
    return list(
        linking._find_spanning_links(
            pa.Table.from_pylist(tile_entries).to_batches(90), matcher_factory, 0
        )
    )


def test_lines_are_deduplicated_and_batched_before_lsh_banding(spark, monkeypatch):
    recorded_counts = []
    original_shared_buckets = lines.shared_buckets

    def shared_buckets_spy(sketches, count, percent):
        recorded_counts.extend([sketches.count(), count])
        return original_shared_buckets(sketches, count, percent)

    monkeypatch.setattr(lines, "shared_buckets", shared_buckets_spy)
    text = "\n".join(generate_text(n, 12) for n in range(1_000))
    actual = lines.remove_repeated_lines(
        make_documents_df(spark, make_docs([text] * 8)).repartition(4)
    )
    assert values(actual, "doc_id", "text") == [
        (0, text),
        *((n, "") for n in range(1, 8)),
    ]
    row_count, line_count = recorded_counts
    assert line_count == 1_000 and row_count < 50


def test_keeps_first_occurrence_when_signature_comes_from_later_duplicate(spark):
    line = generate_text("signed later", 40)
    rows = [
        make_doc(None, line),
        make_doc(9, line),
        *[make_doc(-3, f"\n{line}\n{line}")] * 2,
    ]
    docs = make_documents_df(
        spark, [*rows, make_doc(4, replace_words(line, 7))]
    ).coalesce(1)
    actual = lines.remove_repeated_lines(docs).collect()
    assert len(actual) == 5
    assert {row.doc_id: row.removed_lines for row in actual} == {
        None: [0],
        9: [0],
        -3: [2],
        4: [0],
    }


def test_high_frequency_line_is_distributed_across_shards():
    rows = [
        {"row_key": {"doc_id": n}, "text": "all rights reserved"} for n in range(8_000)
    ]
    occurrences = lines._extract_line_occurrences(
        90, pa.Table.from_pylist(rows).to_batches(250)
    )
    shard_sizes = Counter()
    for row in pa.Table.from_batches(
        repeats._partition_by_shard(8, occurrences)
    ).to_pylist():
        shard_sizes[row["shard"]] += len(row["id"])
    assert shard_sizes.total() == 8_000 and max(shard_sizes.values()) < 1_100


@pytest.mark.parametrize("least_together", [1, 6])
@pytest.mark.parametrize("percent", [1, 50, 90, 100])
def test_batched_comparisons_match_reference_edit_distance(
    monkeypatch, percent, least_together
):
    monkeypatch.setattr(edits, "_CHARS_TOGETHER", 2_000)
    monkeypatch.setattr(edits, "_LONGEST_LINE_TOGETHER", 150)
    monkeypatch.setattr(edits, "_LEAST_PAIRS_TOGETHER", least_together)
    # Synthetic lines, some highly repetitive, and copies with typos on both sides of the threshold.
    rng = Random(percent)
    pairs = [("", ""), ("", "a")]
    for _ in range(300):
        alphabet = rng.choice(["a", "ab", "abcdef", "aö𝔞ש"])
        line, other = (
            "".join(rng.choices(alphabet, k=rng.randint(1, 170))) for _ in range(2)
        )
        pairs.append((line, add_typos(line, rng.randint(0, len(line) // 5), rng)))
        pairs.append((line[:20], other[:20]))
    expected = [
        edit_distance(a, b) <= max(len(a), len(b)) * (100 - percent) // 100
        for a, b in pairs
    ]
    assert are_alike([(Line(a), Line(b)) for a, b in pairs], percent) == expected


def test_tile_comparisons_are_batched_and_preserve_connected_components(monkeypatch):
    # Synthetic copies with enough typos that most pairs fall just below the similarity threshold.
    rng = Random(1)
    original = generate_text("doubtful", 60)[:200].strip()
    texts = [add_typos(original, rng.randint(9, 16), rng) for _ in range(100)]
    expected = reference_connected_components(
        range(100), brute_force_similar_pairs(texts)
    )
    assert 10 < len(set(expected.values())) < 90
    unbatched_calls = []
    original_is_like = Line.is_like
    monkeypatch.setattr(
        Line,
        "is_like",
        lambda *args: unbatched_calls.append(args) or original_is_like(*args),
    )
    assert (
        reference_connected_components(range(100), find_single_tile_links(texts))
        == expected
    )
    assert len(unbatched_calls) < 100


def test_tile_of_near_duplicates_needs_one_comparison_per_line(monkeypatch):
    compared_pairs = []

    def are_alike_spy(pairs, percent):
        compared_pairs.extend(pairs)
        return are_alike(pairs, percent)

    monkeypatch.setattr(edits, "are_alike", are_alike_spy)
    texts = [
        replace_words(generate_text("family", 60), n % 60, tag=n) for n in range(200)
    ]
    assert len(find_single_tile_links(texts)) == len(compared_pairs) == 199
