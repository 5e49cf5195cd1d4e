"""End-to-end pipeline tests on synthetic documents, plus empty-corpus tests for every query.

The insult in these texts is made up for the tests.
"""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import to_multiset, values
from tests.llm.corpus import EDGE_CASE_ROWS, write_data_folder, make_doc, generate_text
from trayledger.llm import queries
from trayledger.llm.documents import read_documents, word_count
from trayledger.operators import joins
from trayledger.storage.scratch import materialize


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, monkeypatch):
    """Run a test with broadcast joins, then with the shuffle joins used for large lookup tables."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")
        monkeypatch.setattr(joins, "_SMALL_TABLE_BYTES", 0)


@pytest.mark.usefixtures("either_plan")
def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    footer = "All rights reserved, 2024."
    original = generate_text("original", 200)
    rows = [
        make_doc(n, f"{generate_text(n, 40)}\n{footer}", f"s{n % 4}")
        for n in range(200)
    ]
    rows += [
        make_doc(n, f"{generate_text(n, 20)} grubnik {generate_text(-n, 20)}")
        for n in range(200, 260)
    ]
    rows += [
        make_doc(300, original),
        make_doc(301, original.replace(" ", "\n", 30)),
        make_doc(302, original),
    ]
    labels = [{"doc_id": n, "toxic": int(n >= 200)} for n in range(0, 260, 2)]
    folder = write_data_folder(tmp_path, rows + EDGE_CASE_ROWS, labels)

    docs_df = read_documents(spark, folder)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = outputs[name] = materialize(stage(spark, docs_df, folder))

    def get_seeded_doc_ids(stage_name: str) -> list[int]:
        return values(
            outputs[stage_name].filter(F.col("doc_id").between(0, 999)), "doc_id"
        )

    assert get_seeded_doc_ids("toxicity") == [*range(200), 300, 301, 302]
    assert get_seeded_doc_ids("line_dedup") == [*range(200), 300, 301]
    assert get_seeded_doc_ids("near_dedup") == [*range(200), 300]
    assert values(
        outputs["line_dedup"].filter(F.col("text").contains(footer)), "doc_id"
    ) == [0]
    assert outputs["line_dedup"].filter(F.col("n_chars") != F.length("text")).isEmpty()
    assert outputs["near_dedup"].count() == 201 + len(EDGE_CASE_ROWS) - 1
    assert get_seeded_doc_ids("mixing") != get_seeded_doc_ids("near_dedup")
    assert set(to_multiset(outputs["mixing"])) <= set(
        to_multiset(outputs["near_dedup"])
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name].columns == read_documents(spark, folder).columns
    non_empty_df = outputs["mixing"].filter(F.length("text") > 0)
    assert values(outputs["packing"].filter("start = 0"), "doc_id") == values(
        non_empty_df, "doc_id"
    )


def test_arrow_batch_size_is_capped_for_long_texts(spark, configure, monkeypatch):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def get_max_batch_bytes() -> int:
        docs_df = spark.range(1_000, numPartitions=1).select(
            F.repeat(F.lit("word "), 2_000)
        )
        return max(
            values(
                corpus_pipeline.filter_toxicity(spark, docs_df.toDF("text"), ""), "size"
            )
        )

    monkeypatch.setattr(corpus_pipeline, "severity_model", lambda *_: None)
    monkeypatch.setattr(
        corpus_pipeline,
        "drop_toxic",
        lambda docs_df, _: docs_df.mapInArrow(get_batch_sizes, "size bigint"),
    )
    max_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure(max_bytes_key, "6m")
    assert 5 << 20 < get_max_batch_bytes() < 7 << 20
    spark.conf.unset(max_bytes_key)
    assert get_max_batch_bytes() < 3 << 20


def test_sample_corpus_mix_matches_budget(spark, sample_data):
    folder = str(sample_data / "sf0.01")
    docs_df = read_documents(spark, folder)
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, folder)
    words_before, words_after = (
        df.agg(F.sum(word_count())).first()[0] for df in (docs_df, mixed_df)
    )
    assert words_after / words_before == pytest.approx(queries.MIX_BUDGET, rel=0.02)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.exact_duplicates,
        queries.deduplicated_lines,
        queries.token_totals,
        queries.quality_verdicts,
        queries.toxicity_grades,
        queries.secret_spans,
        queries.license_labels,
        queries.source_mix,
        queries.packed_sequences,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_data_folder(tmp_path, [])).collect() == []
