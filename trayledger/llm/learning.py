"""Utilities for training sparse linear models on a bounded sample of labelled documents."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayledger.llm.documents import text_or_empty
from trayledger.llm.words import run_sums
from trayledger.storage.scratch import materialize, short_lived_tables


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes of a training sample."""

    rows: int
    text_bytes: int


class Sample(NamedTuple):
    """Labelled texts in random order. Weights restore the class distribution and have mean 1."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def draw_labelled_sample(
    docs: DataFrame, labels: DataFrame, num_classes: int, limits: SampleLimits
) -> Sample:
    """Sample full texts by id hash, roughly balanced by ``label`` where class sizes allow.

    Labels that are null, outside 0 to ``num_classes`` - 1 or without a document are ignored. An id
    with multiple labels uses the highest, and one with multiple texts uses the first in byte order.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int"))
    valid_labels = valid_labels.filter(F.col("label").between(0, num_classes - 1))
    with short_lived_tables():
        labelled_df = materialize(
            valid_labels.groupBy("doc_id")
            .agg(F.max("label").alias("label"))
            .join(docs.select("doc_id").distinct(), "doc_id")
        )
        counts_by_label = dict(labelled_df.groupBy("label").count().collect())
        class_sizes = [counts_by_label.get(label, 0) for label in range(num_classes)]
        # Scaling a row's hash by its class size approximates its rank within that class.
        rank = (
            F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
            / 2.0**63
            * F.lit(class_sizes)[labelled_df.label]
        )
        sampled_df = (
            labelled_df.withColumn("rank", rank)
            .orderBy("rank", "doc_id")
            .limit(limits.rows)
        )
        texts = materialize(
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_df), "doc_id")
            .groupBy("doc_id", "label", "rank")
            .agg(F.min(F.make_valid_utf8(text_or_empty())).alias("text"))
        )
        sample = (
            _limit_to_byte_budget(texts, limits.text_bytes).toArrow().sort_by("rank")
        )
    sample_labels = sample["label"].to_numpy()
    weights = (
        np.take(class_sizes, sample_labels)
        / np.bincount(sample_labels, minlength=num_classes)[sample_labels]
    )
    scale = len(sample_labels) / max(weights.sum(), 1)
    return Sample(sample["text"].combine_chunks(), sample_labels, weights * scale)


def _limit_to_byte_budget(texts: DataFrame, budget: int) -> DataFrame:
    """Take rows in rank order up to the byte budget, skipping texts over a tenth of the budget."""
    size = F.octet_length("text")
    eligible_df = texts.filter(size <= budget // 10)
    for rank, text_bytes in sorted(eligible_df.select("rank", size).collect()):
        budget -= text_bytes
        if budget < 0:
            return eligible_df.filter(F.col("rank") < rank)
    return eligible_df


class SparseRows(NamedTuple):
    """Sparse matrix in CSR format: row i spans entries ``bounds[i]`` to ``bounds[i + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return run_sums(weights[self.columns] * self.values, self.bounds)

    def add_gradient(self, row_grads: np.ndarray, gradient: np.ndarray) -> None:
        """Add each row, scaled by its entry in ``row_grads``, to ``gradient`` in place."""
        np.add.at(
            gradient,
            self.columns,
            np.repeat(row_grads, np.diff(self.bounds)) * self.values,
        )


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -scores))


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay, using ``lowest`` as the lower bound."""
    params = initial_params.astype(float)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.05 * (grad * grad - second_moment)
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-6)
        )
        params = np.maximum(
            params - rate * (1 - (step - 1) / steps) * direction, lowest
        )
    return params
