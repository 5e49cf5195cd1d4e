"""Tests for MinHash near-duplicate grouping, checked against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, to_multiset, values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    run_sql_definition,
    make_doc,
    make_documents_df,
    replace_words,
    reference_connected_components,
    make_docs,
    generate_text,
    split_words,
)
from trayledger.llm.linking import TaskSizes
from trayledger.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    min_max_signatures,
    near_duplicate_groups,
    shingle_sets,
)
from trayledger.llm.queries import near_duplicates


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def test_sample_corpus_matches_sql_definition(spark, sample_data):
    folder = sample_data / "sf0.001"
    assert_same_rows(
        near_duplicates(spark, str(folder)),
        run_sql_definition(folder, "near_duplicates"),
    )


@pytest.mark.usefixtures("no_broadcast")
def test_chains_sparse_clusters_and_boilerplate_match_brute_force(spark):
    rng = Random(3)
    chain_base = generate_text("chain", 150)
    cluster_base = generate_text("family", 150)
    boilerplate = generate_text("passage", 100)
    texts = [replace_words(chain_base, *range(0, 14 * step, 7)) for step in range(10)]
    texts += [
        replace_words(cluster_base, *rng.sample(range(0, 150, 12), 3))
        for _ in range(60)
    ]
    texts += [
        f"{boilerplate} {generate_text(n, rng.randint(5, 40))}" for n in range(80)
    ]
    for n in range(40):
        words = generate_text(("boundary", n), 104).split()
        texts += [" ".join(words), " ".join(words[: 84 - n % 2])]
    texts += ["Two words", "two\tWORDS", "two words more", "É", "é"]
    rng.shuffle(texts)
    doc_shingles = list(map(shingles, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(doc_shingles), 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    components = reference_connected_components(range(len(texts)), edges)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, make_docs(texts)), sizes=TaskSizes(tile_rows=8)
    )
    assert to_multiset(groups_df) == {
        (i, len(doc_shingles[i]), root, i == root): 1 for i, root in components.items()
    }


def test_min_max_jaccard_estimate_is_unbiased_with_lower_variance():
    pairs = [
        (generate_text(n, 9), " ".join(generate_text(n, 12).split()[3:]))
        for n in range(3_000)
    ]
    left_signatures, right_signatures = (
        min_max_signatures(shingle_sets(pa.array(texts), 1), 32)
        for texts in zip(*pairs)
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert left_signatures.shape == (3_000, 64)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert np.var(estimates) < 0.5 * 0.5 / 64


def test_band_count_is_sufficient_for_threshold():
    config = MinHashConfig()
    assert (1 - 0.8**4) ** (2 * config.permutations // 4) <= config.miss_chance
    assert MinHashConfig(percent=100).permutations == 4
    with pytest.raises(ValueError, match="impossible"):
        MinHashConfig(percent=0)


def test_edge_case_rows(spark):
    duplicates = [
        make_doc(5, generate_text("anonymous", 30)),
        make_doc(6, replace_words(LONG_TEXT, 3, 150_000)),
        make_doc(7, None),
    ]
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS + duplicates, clashing=True)
    assert to_multiset(near_duplicate_groups(docs_df)) == {
        **{(doc_id, 0, doc_id, True): 1 for doc_id in (-1, -2, -3, 7)},
        (None, 26, 5, False): 1,
        (5, 26, 5, True): 1,
        (None, 26, None, True): 1,
        (-4, 26, -4, True): 2,
        (-5, 26, -5, True): 2,
        (-6, 1, -6, True): 1,
        (-7, 199_996, -7, True): 1,
        (6, 199_996, -7, False): 1,
        (2**62, 1, 2**62, True): 1,
    }
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id") == [
        None,
        -7,
        -6,
        -5,
        -5,
        -4,
        -3,
        -2,
        -1,
        5,
        7,
        2**62,
    ]
