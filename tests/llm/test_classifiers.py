"""Test the quality and toxicity models on holdout data, and their metrics against a Python reference.

The insults in these texts are made up for the tests.
"""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparison import to_multiset, values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    write_data_folder,
    make_doc,
    make_documents_df,
    make_docs,
    generate_text,
    read_document_rows,
    split_words,
)
from trayledger.llm.documents import read_documents, read_labels
from trayledger.llm.learning import SampleLimits, draw_labelled_sample
from trayledger.llm.quality import score_quality, train_quality_model
from trayledger.llm.queries import quality_verdicts
from trayledger.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    train_from_flags,
    train_severity_model,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def score_holdout(spark, data_dir, label_column, train_fn, score_fn):
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir, label_column)
    is_holdout = F.col("doc_id") % 4 == 0
    model = train_fn(docs, labels.filter(~is_holdout))
    return (
        score_fn(docs.join(labels.filter(is_holdout), "doc_id"), model)
        .drop("text")
        .toPandas()
    )


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_sample_respects_limits_and_weights_restore_class_proportions(spark):
    docs = make_documents_df(spark, make_docs(["0123456789"] * 1_000) * 2)
    invalid_labels = [(1, None), (2, 7), (None, 1), (5_000, 1)]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [*((n, int(n < 100)) for n in range(1_000)), *invalid_labels],
    )
    sample = draw_labelled_sample(
        docs, labels, 2, SampleLimits(rows=120, text_bytes=10**6)
    )
    assert len(sample.texts) == 120
    assert 40 < sample.labels.sum() < 80
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.1)
    assert (
        len(
            draw_labelled_sample(
                docs, labels, 2, SampleLimits(120, text_bytes=505)
            ).texts
        )
        == 50
    )


def test_quality_metrics_match_reference_on_sample_and_edge_cases(
    spark, sample_data, tmp_path
):
    repeated_span = generate_text("twice", 9)
    boundary_texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        "a " * 8,
        "a " * 9,
        "A\na\n \n \na\r\na <#>",
    ]
    boundary_texts += [
        f"{repeated_span} {generate_text(2, num_words)} {repeated_span}"
        for num_words in (41, 42)
    ]
    rows = (
        read_document_rows(sample_data / "sf0.001")
        + make_docs(boundary_texts, 10_000)
        + EDGE_CASE_ROWS
    )
    actual = quality_verdicts(spark, write_data_folder(tmp_path, rows))
    expected = (
        (row["doc_id"], *reference_quality_metrics(row["text"])) for row in rows
    )
    # Without labels the predicted probability is 0.5, so only the base rules reject documents.
    assert to_multiset(actual) == Counter((*row, not row[-1], 0.5) for row in expected)


def test_quality_model_is_accurate_and_calibrated_on_holdout(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    scored = score_holdout(
        spark, data_dir, "quality", train_quality_model, score_quality
    )
    assert ((scored.p_quality >= 0.5) == scored.label).mean() > 0.95
    assert scored[(scored.label == 1) & ~scored.base_failed].kept.mean() > 0.98
    assert scored[scored.label == 0].kept.mean() < 0.1
    assert scored.p_quality.mean() == pytest.approx(scored.label.mean(), abs=0.02)
    assert scored[scored.p_quality > 0.9].label.mean() > 0.9


def test_quality_scoring_overwrites_conflicting_columns_and_preserves_others(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS[:2], clashing=True)
    scored = score_quality(
        docs, train_quality_model(docs, make_df(spark, LABELS_SCHEMA, [(-1, 1)]))
    )
    assert (
        values(scored, "n_words", "kept", "row", "added")
        == [(0, False, "own", "own")] * 2
    )


def test_toxicity_model_is_accurate_on_holdout(spark, sample_data):
    scored = score_holdout(
        spark, sample_data / "sf0.1", "toxic", train_from_flags, score_toxicity
    )
    assert scored[scored.label == 0].kept.mean() > 0.98
    assert scored[scored.label == 1].kept.mean() < 0.2


def test_severity_model_is_ordinal_and_detects_insults_at_any_position(spark):
    rng = Random(8)
    insults = ["", "grubnik", "grubnik vorlish", "grubnik vorlish zantrop"]
    grades = [rng.randrange(4) for _ in range(600)]
    train_df = make_documents_df(
        spark,
        make_docs(f"{generate_text(n, 30)} {insults[g]}" for n, g in enumerate(grades)),
    )
    model = train_severity_model(
        train_df, make_df(spark, LABELS_SCHEMA, enumerate(grades)), grades=4
    )
    assert (np.diff(model.thresholds) > 0).all()

    unseen = make_docs(
        f"{insult.upper()}! {generate_text('unseen', 50)}" for insult in insults
    )
    docs = make_documents_df(
        spark,
        [*unseen, make_doc(4, f"{LONG_TEXT} grubnik"), *EDGE_CASE_ROWS],
        clashing=True,
    )
    scored = (
        score_toxicity(docs, model)
        .filter(F.col("doc_id").between(0, 4))
        .orderBy("doc_id")
    )
    assert [row.grade for row in scored.collect()] == [0, 1, 2, 3, 1]
    severities = [row.expected_severity for row in scored.collect()]
    assert severities == pytest.approx([0, 1, 2, 3, 1], abs=0.1)
    assert to_multiset(drop_toxic(docs, model)) == to_multiset(
        make_documents_df(spark, [unseen[0], *EDGE_CASE_ROWS], True)
    )
