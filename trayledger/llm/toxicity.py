"""Grade toxicity with cumulative-link ordinal regression (McCullagh, 1980).

A text's score is the sum of the weights of its words and word stems. All grades share those
weights and have increasing thresholds: ``P(grade >= k) = sigmoid(score - threshold[k])``.
Weights are non-negative, so surrounding an insult with non-toxic text cannot lower the score.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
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
    ALPHANUMERIC,
    Hashes,
    Words,
    sizes_to_bounds,
    find,
    slice_by_bytes,
)

TRAINING_SAMPLE = SampleLimits(rows=12_000, text_bytes=48 << 20)
_STEM_BYTES = (4, 6)
_FEATURE_BITS = 40
_STEM_FLAG = np.uint64(1 << 63)
_WORD_PENALTY, _STEM_PENALTY = 0.2, 0.3
_MIN_THRESHOLD_GAP = 0.05
_UNREACHABLE_THRESHOLD = 30.0
_SEVERITY_SCHEMA = "p_toxic double, expected_severity double, grade int"


@dataclass(frozen=True, eq=False)
class SeverityModel:
    """Sorted feature hashes with their weights, and one threshold for each grade above 0."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade >= k)`` for each text and each grade ``k >= 1``."""
        scores = _presence_matrix(_extract_features(texts), self.features).times(
            self.weights
        )
        return sigmoid(scores[:, None] - self.thresholds)


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grades: int,
    sample_limits: SampleLimits = TRAINING_SAMPLE,
    max_features: int = 20_000,
) -> SeverityModel:
    """Train on a size-limited sample of documents whose ``label`` is a grade (0 is non-toxic).

    The ``max_features`` features most associated with toxic texts are fitted with an L1 penalty,
    which zeroes most weights. Unless the sample has both toxic and non-toxic examples, the model
    always predicts non-toxic.
    """
    sample = draw_labelled_sample(docs, labels, grades, sample_limits)
    return _fit(*_build_design_matrix(sample, max_features), sample, grades)


def train_from_flags(
    docs: DataFrame,
    binary_labels: DataFrame,
    grade_cutoffs: tuple[int, ...] = (3, 6),
    sample_limits: SampleLimits = TRAINING_SAMPLE,
    max_features: int = 20_000,
) -> SeverityModel:
    """Train on grades derived from a binary ``label``: non-toxic (0) or toxic (1).

    An initial binary fit selects the offensive terms. Each toxic example gets grade 1, plus one
    for each value in ``grade_cutoffs`` that its count of distinct offensive terms reaches.
    """
    sample = draw_labelled_sample(docs, binary_labels, 2, sample_limits)
    features, matrix = _build_design_matrix(sample, max_features)
    is_offensive = np.isin(features, _fit(features, matrix, sample, 2).features)
    grade_increments = np.searchsorted(
        grade_cutoffs, matrix.times(is_offensive), side="right"
    )
    graded_sample = sample._replace(labels=sample.labels * (1 + grade_increments))
    return _fit(
        features, matrix, graded_sample, len(grade_cutoffs) + 2, allowed=is_offensive
    )


def score_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``p_toxic``, ``expected_severity``, the median ``grade`` and ``kept``.

    ``p_toxic`` is the probability of a grade above 0, and ``kept`` is ``p_toxic < threshold``.
    Texts are scored in full, and null or empty texts get the lowest possible score. Rows are scored
    independently, so null ids and duplicates have no effect and empty input returns no rows. Other
    columns pass through unless their names collide with the added columns.
    """
    return with_struct_fields(docs, _severity_column(model)).withColumn(
        "kept", F.col("p_toxic") < threshold
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `score_toxicity` marks as ``kept``, without adding columns."""
    return docs.filter(_severity_column(model).p_toxic < threshold)


def _severity_column(model: SeverityModel) -> Column:
    return map_texts(
        partial(_predict_severity, model), _SEVERITY_SCHEMA, text_or_empty()
    )


def _predict_severity(model: SeverityModel, texts: pa.Array) -> pa.Array:
    p_at_least = model.at_least(texts)
    return struct_of(
        p_toxic=p_at_least[:, 0],
        expected_severity=p_at_least.sum(axis=1),
        grade=(p_at_least >= 0.5).sum(axis=1, dtype=np.int32),
    )


def _extract_features(texts: pa.Array) -> Hashes:
    """Return each text's distinct word and stem hashes. A feature's highest bit marks a stem."""
    words = Words(pc.utf8_lower(texts), ALPHANUMERIC)
    word_hashes = words.hashes()
    stem_hashes = (words.hashes(size).values | _STEM_FLAG for size in _STEM_BYTES)
    features = np.stack([word_hashes.values & ~_STEM_FLAG, *stem_hashes], axis=1)
    return Hashes(features.ravel(), word_hashes.bounds * features.shape[1]).counted(
        _FEATURE_BITS
    )[0]


def _presence_matrix(features: Hashes, vocabulary: np.ndarray) -> SparseRows:
    match_indices, columns = find(features.values, vocabulary)
    return SparseRows(
        columns,
        np.ones(len(match_indices)),
        np.searchsorted(match_indices, features.bounds),
    )


def _build_design_matrix(
    sample: Sample, max_features: int
) -> tuple[np.ndarray, SparseRows]:
    """Select features and return the vocabulary with its binary document-term matrix."""
    is_toxic = sample.labels > 0
    chunks = [
        (_extract_features(sample.texts[s]), is_toxic[s])
        for s in slice_by_bytes(sample.texts)
    ]
    toxic_features = np.concatenate(
        [
            features.values[toxic_mask[features.owners]]
            for features, toxic_mask in chunks
        ]
    )
    candidates, toxic_counts = np.unique(toxic_features, return_counts=True)
    candidates = candidates[toxic_counts > 1]
    toxic_counts = toxic_counts[toxic_counts > 1]
    counts = np.zeros(len(candidates))
    for features, _ in chunks:
        np.add.at(counts, find(features.values, candidates)[1], 1.0)
    scores = _toxic_association_scores(
        toxic_counts, counts - toxic_counts, is_toxic.sum(), (~is_toxic).sum()
    )
    top_indices = np.argsort(-scores, kind="stable")[:max_features]
    vocabulary = np.sort(candidates[top_indices[scores[top_indices] > 0]])
    matrices = [_presence_matrix(features, vocabulary) for features, _ in chunks]
    columns = np.concatenate([matrix.columns for matrix in matrices])
    sizes = np.concatenate([np.diff(matrix.bounds) for matrix in matrices])
    return vocabulary, SparseRows(
        columns, np.ones(len(columns)), sizes_to_bounds(sizes)
    )


def _toxic_association_scores(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, n_toxic: int, n_clean: int
) -> np.ndarray:
    """Return support-weighted scores, positive for features over 8x as frequent in toxic texts."""
    lift = (toxic_counts / max(n_toxic, 1)) / ((clean_counts + 1) / (n_clean + 1))
    return toxic_counts * np.log(lift / 8)


def _fit(
    features: np.ndarray,
    matrix: SparseRows,
    sample: Sample,
    grades: int,
    allowed: np.ndarray | bool = True,
) -> SeverityModel:
    """Maximize the penalized likelihood over the weights, first threshold and threshold gaps."""
    if not sample.labels.any() or sample.labels.all():
        return SeverityModel(
            features[:0], np.zeros(0), _UNREACHABLE_THRESHOLD + np.arange(grades - 1)
        )
    n_features, labels = len(features), sample.labels
    penalties = np.where(features >> (_FEATURE_BITS - 1), _STEM_PENALTY, _WORD_PENALTY)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        thresholds = np.concatenate(
            [[-np.inf], np.cumsum(params[n_features:]), [np.inf]]
        )
        scores = matrix.times(params)
        p_at_least_label = sigmoid(scores - thresholds[labels])
        p_above_label = sigmoid(scores - thresholds[labels + 1])
        gap_term = 1 / np.expm1(np.minimum(np.diff(thresholds), 50))[labels]
        grad_lower = sample.weights * (1 - p_at_least_label + gap_term)
        grad_upper = sample.weights * (-p_above_label - gap_term)
        grad_weights = penalties.copy()
        matrix.add_gradient(-grad_lower - grad_upper, grad_weights)
        grad_thresholds = np.bincount(labels, grad_lower, grades)[1:]
        grad_thresholds += np.bincount(labels, grad_upper, grades)[:-1]
        return np.concatenate(
            [grad_weights * allowed, np.cumsum(grad_thresholds[::-1])[::-1]]
        )

    initial_params = np.concatenate([np.zeros(n_features), np.ones(grades - 1)])
    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(grades - 2, _MIN_THRESHOLD_GAP)]
    )
    weights, gaps = np.split(
        minimize(compute_gradient, initial_params, 400, 0.3, lower_bounds), [n_features]
    )
    is_selected = weights > _MIN_THRESHOLD_GAP
    return SeverityModel(features[is_selected], weights[is_selected], np.cumsum(gaps))
