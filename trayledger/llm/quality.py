"""Text quality scoring with fixed rules and a calibrated logistic regression on hashed n-grams."""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayledger.llm.documents import (
    map_texts,
    struct_of,
    text_or_empty,
    with_struct_fields,
)
from trayledger.llm.learning import (
    Sample,
    SampleLimits,
    SparseRows,
    draw_labelled_sample,
    minimize,
    sigmoid,
)
from trayledger.llm.words import (
    CASE_SENSITIVE,
    Hashes,
    Words,
    code_points,
    find,
    run_starts,
    run_sums,
    slice_by_bytes,
)

TRAINING_SAMPLE = SampleLimits(rows=3_000, text_bytes=12 << 20)
_FEATURE_BITS = 18
_L2_PENALTY = 0.02
_HOLDOUT_INTERVAL = 4
_REPEAT_WINDOW = 8
_SYMBOLS = b"#*$%&|<>"
_UNCOUNTED_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, p_quality double"
)


@dataclass(frozen=True)
class QualityRules:
    """The fixed thresholds that a document must meet."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True, eq=False)
class QualityModel:
    """One weight per hashed feature and an intercept, with calibration already applied."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds that each text is high quality."""
        batch_scores = (
            _linear_scores(_extract_features(texts[batch]), self.weights)
            for batch in slice_by_bytes(texts)
        )
        return np.concatenate(list(batch_scores)) + self.intercept


def train_quality_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = TRAINING_SAMPLE
) -> QualityModel:
    """Train on a bounded sample of documents whose ``label`` is 1 (high quality) or 0 (low).

    A quarter of the sample is held out to calibrate the probabilities (Platt, 1999). If either
    class has fewer than four examples, training is skipped and the model always predicts 0.5.
    """
    sample = draw_labelled_sample(docs, labels, 2, limits)
    if np.bincount(sample.labels, minlength=2).min() < _HOLDOUT_INTERVAL:
        return QualityModel(np.zeros(2**_FEATURE_BITS, np.float32), 0.0)
    is_holdout = np.zeros(len(sample.labels), bool)
    is_holdout[np.argsort(sample.labels, kind="stable")[::_HOLDOUT_INTERVAL]] = True
    raw_model = _fit(_filter_sample(sample, ~is_holdout))
    holdout = _filter_sample(sample, is_holdout)
    slope, intercept = _fit_platt_scaling(raw_model.scores(holdout.texts), holdout)
    return QualityModel(
        (slope * raw_model.weights).astype(np.float32),
        slope * raw_model.intercept + intercept,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics over each full text, plus ``p_quality``, ``base_failed`` and ``kept``.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a repeated 8-gram). A text fails the base rules if it has
    too few words or too many repeated words. Otherwise it is kept if its probability meets the
    threshold.

    Null or empty texts have zero counts and fail. Rows are scored independently, so null ids and
    duplicate rows have no effect, and empty input returns no rows. Other columns pass through
    unless they share a name with an added column.
    """
    metrics = map_texts(
        partial(_compute_metrics, model), _METRICS_SCHEMA, text_or_empty()
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (F.col("p_quality") >= rules.min_probability)
    return with_struct_fields(docs, metrics).withColumns(
        {"base_failed": base_failed, "kept": is_kept}
    )


def _compute_metrics(model: QualityModel, texts: pa.Array) -> pa.Array:
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    words = Words(texts, CASE_SENSITIVE).hashes()
    return struct_of(
        n_words=words.sizes,
        word_chars=[
            len(text.translate(None, _UNCOUNTED_BYTES)) for text in encoded_texts
        ],
        n_symbols=[
            len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded_texts
        ],
        n_dup_lines=[_count_duplicate_lines(text) for text in encoded_texts],
        n_repeat_words=_count_repeated_words(words),
        p_quality=sigmoid(model.scores(texts).astype(float)),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Hashes) -> np.ndarray:
    ngrams = words.ngrams(_REPEAT_WINDOW)
    text_indices = ngrams.owners
    per_text_hashes = ngrams.values + text_indices.view(np.uint64)
    sorted_hashes = np.sort(per_text_hashes)
    repeat_indices, _ = find(per_text_hashes, sorted_hashes[~run_starts(sorted_hashes)])
    starts = (
        repeat_indices + (words.bounds - ngrams.bounds)[text_indices[repeat_indices]]
    )
    covered = np.zeros(len(words.values), np.int64)
    for offset in range(_REPEAT_WINDOW):
        covered[starts + offset] = 1
    return run_sums(covered, words.bounds)


def _extract_features(texts: pa.Array) -> list[SparseRows]:
    """Return square-root relative frequencies of hashed words, bigrams and character trigrams."""
    words = Words(texts, CASE_SENSITIVE).hashes()
    feature_groups = []
    for ngrams in (words, words.ngrams(2), code_points(texts).ngrams(3)):
        distinct, counts = ngrams.counted(_FEATURE_BITS)
        sqrt_freqs = np.sqrt(
            counts / np.repeat(ngrams.sizes, distinct.sizes), dtype=np.float32
        )
        feature_groups.append(
            SparseRows(distinct.values.astype(np.int32), sqrt_freqs, distinct.bounds)
        )
    return feature_groups


def _linear_scores(feature_groups: list[SparseRows], weights: np.ndarray) -> np.ndarray:
    return sum(features.times(weights) for features in feature_groups)


def _filter_sample(sample: Sample, mask: np.ndarray) -> Sample:
    return Sample(sample.texts.filter(mask), sample.labels[mask], sample.weights[mask])


def _fit(sample: Sample) -> QualityModel:
    """Fit an L2-regularized logistic regression.

    The sample is left class-balanced here; calibration restores the class priors.
    """
    batches = [
        (_extract_features(sample.texts[batch]), sample.labels[batch])
        for batch in slice_by_bytes(sample.texts)
    ]

    def gradient(params: np.ndarray) -> np.ndarray:
        grad = _L2_PENALTY * params
        for feature_groups, labels in batches:
            errors = (
                sigmoid(_linear_scores(feature_groups, params) + params[-1]) - labels
            )
            grad[-1] += errors.sum()
            for features in feature_groups:
                features.add_gradient(errors, grad)
        return grad

    fitted = minimize(gradient, np.zeros(2**_FEATURE_BITS + 1), steps=60, rate=0.3)
    return QualityModel(fitted[:-1], float(fitted[-1]))


def _fit_platt_scaling(scores: np.ndarray, sample: Sample) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to log odds, using Platt's smoothed labels."""
    n_negative, n_positive = np.bincount(sample.labels)
    targets = np.where(
        sample.labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def gradient(params: np.ndarray) -> np.ndarray:
        errors = sample.weights * (sigmoid(params[0] * scores + params[1]) - targets)
        return np.array([errors @ scores, errors.sum()])

    slope, intercept = minimize(
        gradient, np.array([1, 0]), 500, 0.1, lowest=np.array([0, -np.inf])
    )
    return float(slope), float(intercept)
