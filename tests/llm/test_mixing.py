"""Tests for histogram-based mixing, using a sort-based reference and hand-computed targets."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparison import to_multiset, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_data_folder,
    make_doc,
    make_documents_df,
    split_words,
)
from trayledger.llm.documents import word_count
from trayledger.llm.mixing import cyclic_weights, plan_mix, take_mix, with_copies
from trayledger.llm.queries import source_mix

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def test_cyclic_weights_follow_code_point_order_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sorted_sources = ["", "Z", *(f"s{n:02}" for n in range(40)), "é", "￿", "🙂", None]
    weights_df = cyclic_weights(
        make_df(spark, "source string", zip(reversed(sorted_sources * 2))), (3, 1, 2)
    )
    assert dict(weights_df.collect()) == {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)
    }


def test_excess_budget_of_capped_sources_is_redistributed(spark, tmp_path):
    sizes = {"a": 10, "b": 150, "c": 70, None: 170}
    sources = [source for source, size in sizes.items() for _ in range(size // 2)]
    rows = [
        make_doc(doc_id, "two words", source) for doc_id, source in enumerate(sources)
    ]
    mix_df = source_mix(spark, write_data_folder(tmp_path, rows))
    # Of the 600-word budget, a is capped at 20 and then c at 140. The remaining 440 are split 1:3.
    assert to_multiset(
        mix_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    ) == {
        ("a", 10, 20.0, 20): 1,
        ("b", 150, 110.0, 110): 1,
        ("c", 70, 140.0, 140): 1,
        (None, 170, 330.0, 330): 1,
    }


@pytest.mark.usefixtures("no_broadcast")
def test_thresholds_match_sorted_reference_and_mixes_are_nested(spark):
    rng = Random(5)
    rows = [(n, rng.choice("hhhhab"), rng.randrange(300)) for n in range(30_000)]
    docs_df = make_df(spark, DOC_SIZE_SCHEMA, rows)
    weights_df = make_df(
        spark, WEIGHTS_SCHEMA, [("h", 1.0), ("a", 1.0), ("b", 0.5), ("absent", 9.0)]
    )
    plan = plan_mix(
        docs_df, F.col("size"), weights_df, [0.0, 0.1, 0.6, 1.4], max_epochs=2.5, seed=7
    )
    sample_hash = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(7)), 4)
    mixed_pdf = (
        with_copies(docs_df, plan)
        .withColumn("draw", sample_hash)
        .filter("size > 0")
        .toPandas()
    )

    for _, group in mixed_pdf.sort_values("draw").groupby(["budget", "source"]):
        epochs, remainder = divmod(int(group.target.iloc[0] + 0.5), group["size"].sum())
        in_partial_epoch = (
            2 * (remainder - group["size"].cumsum() + group["size"]) >= group["size"]
        )
        assert group.copies.tolist() == (epochs + in_partial_epoch).tolist()
    targets = (
        mixed_pdf.groupby(["budget", "source"]).target.first().groupby("budget").sum()
    )
    assert (targets / sum(size for *_, size in rows)).tolist() == pytest.approx(
        [0, 0.1, 0.6, 1.4]
    )
    copies_by_budget = mixed_pdf.pivot(
        index="doc_id", columns="budget", values="copies"
    )
    assert copies_by_budget.diff(axis=1).min(axis=None) >= 0


def test_edge_case_rows(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    weights_df = make_df(
        spark, WEIGHTS_SCHEMA, [("web", 1.0), (None, 0.5), (None, 0.5), ("", None)]
    )
    plan = plan_mix(docs_df, word_count(), weights_df, [5], max_epochs=2)
    web_word_count = sum(
        len(split_words(row["text"]))
        for row in EDGE_CASE_ROWS
        if row["source"] == "web"
    )
    assert values(plan, "source", "target") == [
        (None, 60),
        ("", 0),
        ("web", 2 * web_word_count),
    ]
    weighted_rows = [row for row in EDGE_CASE_ROWS if row["source"] != ""]
    assert to_multiset(take_mix(docs_df, plan, 5)) == to_multiset(
        make_documents_df(spark, weighted_rows * 2, clashing=True)
    )
    assert values(with_copies(docs_df, plan), "copies", "draw") == [
        (0, "own"),
        *[(2, "own")] * 11,
    ]
