"""Near-duplicate document detection using min-max hashing (Ji et al., 2013).

Under a random permutation, the probability that two sets share the same maximum equals their
Jaccard similarity, just as it does for the minimum. Using both halves the permutations needed for
a given signature length, and their negative correlation reduces the variance.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayledger.llm.documents import (
    join_by_row_key,
    map_texts,
    row_key,
    struct_of,
    text_or_empty,
)
from trayledger.llm.linking import HOT_BUCKET_ROWS, Comparison, TaskSizes, cluster_items
from trayledger.llm.words import (
    LOWER_CASE,
    Hashes,
    Words,
    as_lists,
    sizes_to_bounds,
    find,
    run_starts,
    run_sums,
    splitmix64,
)
from trayledger.operators.joins import broadcast_if_small, join_lookup
from trayledger.operators.skew import estimate_key_counts, hot_key_predicate
from trayledger.storage.scratch import (
    materialize,
    materialize_with_metric,
    short_lived_tables,
)

_SHINGLES_PER_CHUNK = 2_048
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SKETCH_SCHEMA = (
    "n_shingles bigint, digest_high bigint, digest_low bigint, buckets array<bigint>"
)


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least ``percent``.

    The number of LSH bands is chosen so that a pair at the threshold is missed with probability
    at most ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 4
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.band_rows < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"impossible likeness: {self}")

    @property
    def permutations(self) -> int:
        """Number of permutations. Each contributes one row to a min band and one to a max band."""
        band_miss_prob = max(
            1 - (self.percent / 100) ** self.band_rows, self.miss_chance
        )
        return self.band_rows * math.ceil(
            math.log(self.miss_chance, band_miss_prob) / 2
        )


def near_duplicate_groups(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    becomes a single shingle. Every match is verified against the full shingle sets of the
    untruncated texts. Each connected component is identified by its lowest id, and that document
    is kept.

    Null or blank texts have no shingles and never match. Null ids sort last, and ties are broken
    by text hash. Duplicate rows all get the same result. Other columns are ignored, and empty
    input returns no rows.
    """
    return _assign_groups(docs, config, sizes).select(
        "row_key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return one copy of each row that `near_duplicate_groups` keeps, with all columns."""
    kept_keys = (
        _assign_groups(docs, config, sizes)
        .filter("row_key = first")
        .groupBy("row_key")
        .count()
    )
    kept_keys, duplicate_key_count = materialize_with_metric(
        kept_keys, F.count_if(F.col("count") > 1)
    )
    kept_docs = join_by_row_key(docs, kept_keys.select("row_key"), "left_semi")
    if not duplicate_key_count:
        return kept_docs
    return (
        kept_docs.groupBy(row_key())
        .agg(F.first(F.struct("*")).alias("row"))
        .select("row.*")
    )


def _assign_groups(
    docs: DataFrame, config: MinHashConfig, sizes: TaskSizes
) -> DataFrame:
    """Return each row's ``row_key`` and ``n_shingles``, and its group's lowest key as ``first``."""
    comparison = Comparison(
        contents=partial(_fetch_shingle_sets, docs, config.shingle_words),
        hold=partial(_ShingleSetMatcher, config.percent),
        narrow=partial(_prune_by_shingle_overlap, config.percent),
    )
    sketch = map_texts(
        partial(_compute_sketches, config), _SKETCH_SCHEMA, text_or_empty()
    )
    with short_lived_tables() as persist_result:
        sketched = docs.select(row_key().alias("row_key"), sketch.alias("sketch"))
        rows = materialize(sketched.select("row_key", "sketch.*"))
        distinct_sets = materialize(
            rows.filter("n_shingles > 0")
            .groupBy(*_DIGEST_COLUMNS)
            .agg(F.min("row_key"), F.count("*"), F.first("buckets"))
            .toDF(*_DIGEST_COLUMNS, "origin", "count", "buckets")
            .withColumns(
                {
                    "id": F.monotonically_increasing_id(),
                    "probe": F.lit(0).cast("bigint"),
                }
            )
        )
        cluster_assignments = broadcast_if_small(
            cluster_items(distinct_sets, comparison, sizes)
        )
        representatives = materialize(
            distinct_sets.join(cluster_assignments, "id", "left")
            .filter("count > 1 OR first IS NOT NULL")
            .select(
                *_DIGEST_COLUMNS, "count", F.coalesce("first", "origin").alias("first")
            )
        )
        joined = join_lookup(
            rows.drop("buckets"),
            representatives,
            _DIGEST_COLUMNS,
            "left",
            key_counts=representatives,
        )
        representative_key = F.coalesce("first", "row_key").alias("first")
        return persist_result(
            joined.select("row_key", "n_shingles", representative_key)
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Hashes:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    words = Words(texts, LOWER_CASE).hashes()
    shingles = words.ngrams(shingle_words)

    def iter_shingle_sets() -> Iterator[np.ndarray]:
        for text_idx, n_words in enumerate(words.sizes.tolist()):
            if 0 < n_words < shingle_words:
                yield Hashes(words.of(text_idx), np.array([0, n_words])).digests()
            else:
                sorted_hashes = np.sort(shingles.of(text_idx))
                yield sorted_hashes[run_starts(sorted_hashes)]

    sets = list(iter_shingle_sets())
    return Hashes(
        np.concatenate(sets),
        sizes_to_bounds(np.array([len(hashes) for hashes in sets])),
    )


def min_max_signatures(sets: Hashes, permutations: int) -> np.ndarray:
    """Compute each set's signature: its minimum under every permutation, followed by the maxima."""
    multipliers = (
        splitmix64(np.arange(permutations, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = np.zeros((len(sets.sizes), 2, permutations), np.uint32)
    signatures[:, 0] = np.iinfo(np.uint32).max
    for text_idx, (minima, maxima) in enumerate(signatures):
        shingles = sets.of(text_idx).astype(np.uint32)
        for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
            permuted = np.outer(
                multipliers, shingles[start : start + _SHINGLES_PER_CHUNK]
            )
            np.minimum(minima, permuted.min(axis=1), out=minima)
            np.maximum(maxima, permuted.max(axis=1), out=maxima)
    return signatures.reshape(-1, 2 * permutations)


def _compute_sketches(config: MinHashConfig, texts: pa.Array) -> pa.Array:
    """Compute each text's shingle count, set digest and LSH buckets.

    No band contains both the min and max of one permutation, so its rows match independently.
    """
    sets = shingle_sets(texts, config.shingle_words)
    values = min_max_signatures(sets, config.permutations).ravel().astype(np.uint64)
    bands = Hashes(values, np.arange(0, len(values) + 1, config.band_rows)).digests()
    bands_per_text = len(bands) // len(texts)
    return struct_of(
        n_shingles=sets.sizes,
        digest_high=run_sums(sets.values, sets.bounds).view(np.int64),
        digest_low=run_sums(splitmix64(sets.values), sets.bounds).view(np.int64),
        buckets=as_lists(
            bands.view(np.int64), np.arange(len(texts) + 1) * bands_per_text
        ),
    )


def _fetch_shingle_sets(
    docs: DataFrame, shingle_words: int, wanted: DataFrame
) -> DataFrame:
    def to_shingle_lists(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        return as_lists(sets.values.view(np.int64), sets.bounds)

    keys = wanted.withColumnRenamed("origin", "row_key")
    content = map_texts(to_shingle_lists, "array<bigint>", text_or_empty()).alias(
        "content"
    )
    return join_by_row_key(docs.select("doc_id", "text"), keys).select("id", content)


class _ShingleSetMatcher:
    """Checks one set's Jaccard similarity against all indexed sets in a single vectorized pass."""

    def __init__(self, percent: int, contents: Sequence[pa.Scalar]) -> None:
        sets = [content.values.to_numpy() for content in contents]
        self._percent = percent
        self._sizes = np.array([len(hashes) for hashes in sets])
        self._starts = sizes_to_bounds(self._sizes)[:-1]
        self._shingles, self._entries = np.unique(
            np.concatenate(sets), return_inverse=True
        )

    def similar_to(self, content: pa.Scalar) -> Callable[[int], bool]:
        present = np.zeros(len(self._shingles), np.int32)
        present[find(content.values.to_numpy(), self._shingles)[1]] = 1
        intersection = np.add.reduceat(present[self._entries], self._starts).astype(
            np.int64
        )
        union = self._sizes + len(content) - intersection
        return (100 * intersection >= self._percent * union).tolist().__getitem__


def _prune_by_shingle_overlap(
    percent: int, members: DataFrame, contents: DataFrame
) -> DataFrame:
    """Drop bucket members that share too few shingles with other components to match any of them.

    Documents that merely quote the same passage collide in the same buckets. A shingle unique to
    one component cannot be in a cross-component intersection, so counting the remaining shingles
    gives an upper bound on those intersections in linear time. Hot shingles are salted and
    counted as shared.
    """
    components = materialize(members.select("id", "component").distinct())
    shingles = contents.join(broadcast_if_small(components), "id").select(
        "id", "component", F.explode("content").alias("shingle")
    )
    is_hot = hot_key_predicate(
        estimate_key_counts(shingles, ["shingle"]), ["shingle"], HOT_BUCKET_ROWS
    )
    window = Window.partitionBy("shingle", "salt")
    is_shared = is_hot | (
        F.min("component").over(window) < F.max("component").over(window)
    )
    candidates = materialize(
        shingles.withColumn("salt", F.when(is_hot, F.col("id")))
        .select("id", is_shared.alias("in_several"))
        .groupBy("id")
        .agg(F.count("*").alias("size"), F.count_if("in_several").alias("shared"))
        .filter(100 * F.col("shared") >= percent * F.col("size"))
    )
    candidate_members = materialize(
        members.drop("count").join(broadcast_if_small(candidates), "id")
    )
    bucket_stats = materialize(
        candidate_members.groupBy("bucket").agg(
            F.min("size").alias("smallest"), F.count("*").alias("count")
        )
    )
    min_union_size = F.col("size") + F.col("smallest") - F.col("shared")
    joined = join_lookup(
        candidate_members, bucket_stats, ["bucket"], key_counts=bucket_stats
    )
    return joined.filter(100 * F.col("shared") >= percent * min_union_size)
