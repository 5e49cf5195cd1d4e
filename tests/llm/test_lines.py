"""Tests for line deduplication, checked against brute-force pairwise comparison."""

from itertools import combinations
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparison import to_multiset, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_doc,
    make_documents_df,
    replace_words,
    reference_connected_components,
    make_docs,
    generate_text,
)
from trayledger.llm import bands
from trayledger.llm.bands import BANDS, PROBE_DISTANCE, build_band_entries
from trayledger.llm.edits import Line, _count_lcs_unmatched, within_edit_distance
from trayledger.llm.lines import (
    _LineMatcher,
    drop_repeated_lines,
    normalize_lines,
    remove_repeated_lines,
    sketch_lines,
)
from trayledger.llm.linking import TaskSizes
from trayledger.operators import joins
from trayledger.storage.scratch import materialize


def probes_by_bucket(lines: list[str]) -> list[dict[int, int]]:
    sketches = pa.RecordBatch.from_struct_array(sketch_lines(90, pa.array(lines)))
    sketches = sketches.append_column("id", pa.array(range(len(lines))))
    entries = build_band_entries(sketches, 90, range(BANDS))
    probes = [{} for _ in lines]
    for line_id, bucket, probe in zip(
        *(entries[name].tolist() for name in ("id", "bucket", "probe"))
    ):
        probes[line_id][bucket] = probe
    return probes


def are_candidates(a: dict, b: dict) -> bool:
    return any(
        (a[key] ^ b[key]).bit_count() <= PROBE_DISTANCE for key in a.keys() & b.keys()
    )


def add_typos(line: str, num_edits: int, rng: Random) -> str:
    """Substitute, insert or delete a character at `num_edits` random positions in the line."""
    chars = list(line)
    for pos in rng.sample(range(len(line)), num_edits):
        letter = rng.choice(ascii_lowercase)
        chars[pos] = rng.choice([letter, chars[pos] + letter, ""])
    return " ".join("".join(chars).split())


def brute_force_similar_pairs(lines: list[str]) -> list[tuple[int, int]]:
    """Return the indices of all pairs with at least 90% edit similarity, without prefiltering."""
    pairs = combinations(enumerate(lines), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if within_edit_distance(a, b, max(len(a), len(b)) // 10)
    ]


def compute_shared_buckets(spark, lines: list[str]):
    sketches = pa.Table.from_struct_array(
        sketch_lines(90, pa.array(lines))
    ).drop_columns("digest")
    sketches = spark.createDataFrame(
        sketches.append_column("id", pa.array(range(len(lines))))
    )
    return bands.shared_buckets(materialize(sketches), len(lines), 90)


def test_false_positive_band_collisions_are_pruned_from_candidates(spark, monkeypatch):
    monkeypatch.setattr(bands, "_SMALL_PASS_ENTRIES", 100_000, raising=False)
    monkeypatch.setattr(bands, "_WAITING_MEMBERS_PER_LINE", 1e-6, raising=False)
    # Synthetic lines that share only a few words, always at the same positions.
    rng = Random(8)

    def make_filler() -> str:
        return "".join(rng.choices(ascii_lowercase, k=50))

    common_words = (
        "another because between through without against however several".split()
    )
    lines = [
        " ".join(f"{word} of {make_filler()}" for word in common_words)
        for _ in range(2_000)
    ]
    probes = probes_by_bucket(lines)
    assert any(are_candidates(a, b) for a, b in combinations(probes[:200], 2))
    lines.append(add_typos(lines[0], 20, rng))
    candidate_ids = set(values(compute_shared_buckets(spark, lines), "id"))
    assert {0, 2_000} <= candidate_ids
    assert len(candidate_ids) < 1_500


def test_false_positive_band_collisions_are_not_materialized(spark, monkeypatch):
    written_ids = set()
    write_parquet = DataFrameWriter.parquet

    def spy_write_parquet(writer, path):
        write_parquet(writer, path)
        written_df = spark.read.parquet(path)
        if {"bucket", "id"} <= set(written_df.columns):
            written_ids.update(values(written_df, "id"))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write_parquet)
    # Synthetic lines that share only a few words, always at the same positions.
    rng = Random(10)
    common_words = "another because between through without against".split()
    lines = [
        " ".join(
            f"{word} {''.join(rng.choices(ascii_lowercase, k=60))}"
            for word in common_words
        )
        for _ in range(1_000)
    ]
    lines.append(add_typos(lines[0], 20, rng))
    candidate_ids = set(values(compute_shared_buckets(spark, lines), "id"))
    assert {0, 1_000} <= candidate_ids
    assert written_ids == candidate_ids


def test_hot_anchor_is_split_across_shards_without_changing_candidates(monkeypatch):
    # Synthetic lines that share their first quarter, plus copies of some with typos.
    rng = Random(11)
    lines = [
        f"{generate_text('start', 40)[:100]} {generate_text(n, 80)[:300]}"
        for n in range(2_000)
    ]
    lines += [add_typos(line, 5, rng) for line in lines[:200]]
    sketches = pa.RecordBatch.from_struct_array(sketch_lines(90, pa.array(lines)))
    sketches = sketches.append_column("id", pa.array(range(len(lines))))

    def get_candidates_and_max_shard_size() -> tuple[set, int]:
        routes = bands._plan_shard_routes(sketches, 1.0, 90, np.array([0, 4]))
        partitioned = pa.Table.from_batches(
            bands._partition_by_shard(90, routes, [sketches, sketches[:50]])
        )
        shard_ids = partitioned["shard"].to_numpy()
        shards = [
            partitioned.filter(shard_ids == shard_id) for shard_id in set(shard_ids)
        ]
        candidates = pa.concat_tables(
            bands._find_candidate_groups(shard, 90, routes.hot) for shard in shards
        )
        max_shard_size = max(
            len(b"".join(shard["id"].to_pylist())) // 8 for shard in shards
        )
        return set(zip(*candidates.to_pydict().values())), max_shard_size

    baseline, _ = get_candidates_and_max_shard_size()
    monkeypatch.setattr(bands, "_SHARD_ENTRIES", 1_000)
    sharded, max_shard_size = get_candidates_and_max_shard_size()
    assert sharded == baseline and len(baseline) > 380
    assert max_shard_size < len(lines) / 2


def test_close_entry_groups_match_brute_force_within_each_bucket(monkeypatch):
    monkeypatch.setattr(bands, "_PAIRS_AT_ONCE", 50)
    rng = Random(12)
    rows = [(rng.randrange(4), rng.randrange(50, 90)) for _ in range(600)]
    bucket, length = np.array(sorted(rows)).T
    value = np.array([rng.randrange(100) for _ in rows])

    def are_close(a, b):
        return abs(value[a] - value[b]) <= 2

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if bucket[a] == bucket[b]
        and length[a] * 100 >= length[b] * 90
        and are_close(a, b)
    ]
    components = reference_connected_components(range(len(rows)), edges)
    actual = dict(zip(*bands._group_close_entries(bucket, length, 90, are_close)))
    assert actual == {row: components[row] for edge in edges for row in edge}


def test_near_duplicate_cluster_is_compared_in_one_bucket(spark):
    original = generate_text("family", 60)
    lines = [
        original,
        *(replace_words(original, n % 60, n * 7 % 60, tag=n) for n in range(200)),
    ]
    candidates_df = compute_shared_buckets(spark, lines)
    bucket_counts_df = (
        candidates_df.select(F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    assert values(bucket_counts_df, "count") == [len(lines)]
    assert dict(values(candidates_df, "id", "centrality"))[0] == max(
        values(candidates_df, "centrality")
    )


def test_duplicate_line_signature_is_computed_once_per_task():
    line = generate_text("again", 20)
    seen_digests = set()
    first_batch = sketch_lines(
        90, pa.array([line, line.upper()]), seen_digests
    ).to_pylist()
    second_batch = sketch_lines(90, pa.array([line]), seen_digests).to_pylist()
    assert [bool(sketch["signatures"]) for sketch in first_batch + second_batch] == [
        True,
        False,
        False,
    ]
    assert {
        sketch["digest"] for sketch in first_batch + second_batch
    } == seen_digests and len(seen_digests) == 1


def test_signature_uses_one_byte_per_minhash():
    (sketch,) = sketch_lines(
        90, pa.array([generate_text("signed", 80)[:300]])
    ).to_pylist()
    assert len(sketch["signatures"]) == 128


@pytest.mark.usefixtures("no_broadcast")
def test_large_corpus_uses_shuffled_hash_join_without_sorting(spark, monkeypatch):
    monkeypatch.setattr(joins, "_SMALL_TABLE_BYTES", 0)
    line = generate_text("large", 40)
    other = generate_text("other", 40)
    result_df = remove_repeated_lines(
        make_documents_df(
            spark, make_docs([line, f"{replace_words(line, 7)}\n{other}"])
        )
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert values(result_df, "doc_id", "text") == [(0, line), (1, other)]


def test_dedup_ignores_case_punctuation_whitespace_and_digit_values(spark):
    texts = [
        "Intro one\n© 2021 Öl & Co. — All rights reserved\n\n}\n12 34",
        "\n2024  ÖL co all RIGHTS reserved!\r\n}\nIntro two\nIntro two\n12 34",
        "intro ONE",
        "one intro",
    ]
    docs_df = make_documents_df(spark, make_docs(texts))
    assert values(
        remove_repeated_lines(docs_df), "doc_id", "text", "removed_lines"
    ) == [
        (0, texts[0], []),
        (1, "\n}\nIntro two\n12 34", [1, 4]),
        (2, "", [0]),
        (3, "one intro", []),
    ]


def test_groups_match_brute_force(spark):
    rng = Random(4)
    lines = [generate_text(n, rng.randint(3, 40)) for n in range(100)]
    for cluster_id, size in enumerate((30, 60, 120, 400)):
        original = generate_text(("family", cluster_id), size)
        lines += [original] * 3
        lines += [
            replace_words(original, *rng.sample(range(size), 2), tag=n)
            for n in range(20)
        ]
        lines += [replace_words(original, *range(step)) for step in range(1, 25)]
        lines += [" ".join(rng.sample(original.split(), size)) for _ in range(5)]
    lines += [
        replace_words(generate_text("template", 12), 3, 8, tag=n) for n in range(300)
    ]
    rng.shuffle(lines)
    components = reference_connected_components(
        range(len(lines)), brute_force_similar_pairs(lines)
    )
    assert len(set(lines)) - len(set(components.values())) > 100
    starts = range(0, len(lines), 4)
    docs_df = make_documents_df(
        spark, make_docs("\n".join(lines[start : start + 4]) for start in starts)
    )
    result_df = remove_repeated_lines(docs_df, sizes=TaskSizes(tile_rows=4))
    assert values(result_df, "doc_id", "text") == [
        (
            start // 4,
            "\n".join(lines[i] for i in range(start, start + 4) if components[i] == i),
        )
        for start in starts
    ]


def test_recall_at_threshold_by_line_length(spark):
    rng = Random(6)
    lengths = (10, 20, 39, 42, 80, 165, 320, 660)
    pairs_per_length = 100
    originals = [
        generate_text((size, n), size)[:size].strip()
        for size in lengths
        for n in range(pairs_per_length)
    ]
    lines = originals + [add_typos(line, len(line) // 10, rng) for line in originals]
    components = reference_connected_components(
        range(len(lines)), brute_force_similar_pairs(lines)
    )
    duplicate_ids = {n for n, root in components.items() if n != root}
    results = remove_repeated_lines(
        make_documents_df(spark, make_docs(lines))
    ).collect()
    removed_ids = {row.doc_id for row in results if row.removed_lines}
    assert removed_ids <= duplicate_ids
    for length_index, size in enumerate(lengths):
        expected_ids = {
            n
            for n in duplicate_ids
            if n % len(originals) // pairs_per_length == length_index
        }
        assert len(expected_ids) > 0.9 * pairs_per_length
        assert len(expected_ids & removed_ids) >= 0.95 * len(expected_ids), size


@pytest.mark.parametrize("screened_rows", [2_048, 2])
def test_removes_near_duplicates_of_short_and_repetitive_lines(
    spark, monkeypatch, screened_rows
):
    monkeypatch.setattr(bands, "_SCREENED_BUCKET_ROWS", screened_rows)
    monkeypatch.setattr(bands, "_SHARD_ENTRIES", 100)
    rng = Random(7)
    cookie_notice = "this website uses cookies to improve your experience"
    offer = (
        "subscribe to our weekly newsletter for the latest updates and special offers"
    )
    repetitive_line = " ".join(["buy now"] * 40)
    lines = [
        cookie_notice,
        offer,
        repetitive_line,
        cookie_notice.replace("cookies", "cookie"),
    ]
    lines += [offer.replace("subscribe", "subscrive").replace("updates", "udates")]
    lines += [
        offer.replace("our", "oru").replace("the", "teh"),
        add_typos(repetitive_line, 25, rng),
    ]
    lines += [add_typos(cookie_notice, 1, rng) for _ in range(60)]
    deduped_df = drop_repeated_lines(make_documents_df(spark, make_docs(lines)))
    assert values(deduped_df, "doc_id", "text") == [
        (0, cookie_notice),
        (1, offer),
        (2, repetitive_line),
    ]


def test_one_word_edits_are_candidates_and_unrelated_lines_are_not():
    lines = [generate_text(n, 60) for n in range(300)]
    probes = probes_by_bucket(lines)
    variant_probes = probes_by_bucket([replace_words(line, 7) for line in lines])
    assert all(map(are_candidates, probes, variant_probes))
    assert not any(map(are_candidates, probes, probes[1:]))


@pytest.mark.parametrize(
    ("words", "edits", "recall"), [(16, 1, 0.9), (40, 2, 0.8), (200, 4, 0.8)]
)
def test_candidate_recall_for_small_edits(words, edits, recall):
    lines = [generate_text(n, words) for n in range(500)]
    variants = [
        replace_words(line, *range(edits), tag=n) for n, line in enumerate(lines)
    ]
    probes = probes_by_bucket(lines)
    variant_probes = probes_by_bucket(variants)
    assert sum(map(are_candidates, probes, variant_probes)) > recall * len(lines)


def test_similarity_depends_on_edit_distance_not_changed_word_count():
    line = (
        "subscribe to our weekly newsletter for the latest updates and special offers"
    )
    typos = line.replace("subscribe", "subscrive").replace("updates", "udates")
    transposed = line.replace("our", "oru").replace("the", "teh")
    short_words = line.replace("our", "my").replace("and", "or")
    reworded = line.replace("weekly", "daily")
    dissimilar = reworded.replace("latest", "big").replace("daily", "own")
    variants = typos, transposed, short_words, reworded, dissimilar
    matches = [Line(line).is_like(Line(variant), 90) for variant in variants]
    assert matches == [True, True, True, True, False]


def test_edit_distance_prefilters_have_no_false_negatives():
    rng = Random(5)
    originals = [
        generate_text(num_words, num_words) for num_words in (1, 2, 4, 8, 16, 32)
    ]
    lines = [
        add_typos(line, n * len(line) // 150, rng)
        for line in originals
        for n in range(25)
    ]
    pairs = combinations(enumerate(map(Line, lines)), 2)
    assert {(i, j) for (i, a), (j, b) in pairs if a.is_like(b, 90)} == set(
        brute_force_similar_pairs(lines)
    )


def test_line_matcher_prunes_pairs_before_edit_distance_check(monkeypatch):
    rng = Random(9)
    compared_pairs = []
    is_like = Line.is_like
    monkeypatch.setattr(
        Line, "is_like", lambda *args: compared_pairs.append(args) or is_like(*args)
    )
    originals = [
        generate_text(num_words, num_words) for num_words in (1, 2, 4, 8, 16, 32)
    ] + ["שלום עולם 𝔞𝔟 " * 4]
    lines = [
        add_typos(line, n * len(line) // 150, rng)
        for line in originals
        for n in range(25)
    ]
    matcher = _LineMatcher(90, pa.array(lines))
    predicates = list(map(matcher.similar_to, pa.array(lines)))
    pairs = list(combinations(range(len(lines)), 2))
    assert [(i, j) for i, j in pairs if predicates[i](j)] == brute_force_similar_pairs(
        lines
    )
    assert len(compared_pairs) < len(pairs) / 5


def test_unmatched_count_agrees_with_reference_lcs():
    rng = Random(13)
    for _ in range(200):
        a, b = ("".join(rng.choices("abc ", k=rng.randrange(40))) for _ in range(2))
        lcs_row = [0] * (len(a) + 1)
        for char_b in b:
            prev_row = lcs_row.copy()
            for i, char_a in enumerate(a):
                lcs_row[i + 1] = max(
                    lcs_row[i], prev_row[i + 1], prev_row[i] + (char_a == char_b)
                )
        match_masks = (
            sum(1 << i for i, char_a in enumerate(a) if char_a == char_b)
            for char_b in b
        )
        assert (
            _count_lcs_unmatched(match_masks, 2 ** len(a) - 1) == len(a) - lcs_row[-1]
        )


def test_sketches_are_independent_of_batching():
    lines = [generate_text(size, size)[:size] for size in range(1, 900, 7)]
    lines += ["", " , ", "  Öl  &  Co. ", " ", "a" * 300, "buy now " * 40, "!"]
    unbatched = [sketch_lines(90, pa.array([line]))[0].as_py() for line in lines]
    assert sketch_lines(90, pa.array(lines)).to_pylist() == unbatched


def test_normalize_lines():
    assert normalize_lines(pa.array(["  Äb-c’s 19,5 "])).to_pylist() == ["äb c s 00 0"]


def test_edge_case_rows(spark):
    duplicates = [
        make_doc(5, generate_text("anonymous", 30)),
        make_doc(6, generate_text("repeated", 30) + "\nown line"),
    ]
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS + duplicates, clashing=True)
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    retained_rows = [
        row for row in EDGE_CASE_ROWS if row["text"] != generate_text("anonymous", 30)
    ]
    expected = [*retained_rows, duplicates[0], duplicates[1] | {"text": "own line"}]
    assert to_multiset(deduped_df) == to_multiset(
        make_documents_df(spark, expected, clashing=True)
    )
