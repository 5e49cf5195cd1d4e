"""Clustering of similar items from hash buckets, without enumerating every pair in a bucket.

Two items have an edge if they share a bucket, their probes are close in Hamming distance and their
contents are similar. Only the connected components are needed, so most pairs are never compared:

1. Members of singleton buckets are dropped in one shuffle.
2. Every member is compared with its bucket's pivot, the most central member. This resolves a
   cluster of duplicates in linear time, regardless of its size.
3. If a bucket still spans multiple components, members outside the largest one are compared with
   all others, in bounded-size tiles that only emit edges which merge two components.

Bucket sizes are not capped, so the result is the same as an all-pairs comparison in every bucket.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, count, islice
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayledger.llm.components import EDGES_PER_TASK, find_components
from trayledger.llm.words import run_starts
from trayledger.operators.joins import broadcast_if_small, join_lookup
from trayledger.operators.skew import estimate_key_counts, hot_key_predicate
from trayledger.session import get_shuffle_partitions
from trayledger.storage.scratch import materialize, materialize_with_metric

HOT_BUCKET_ROWS = 1_000
_SCREENED_BUCKET_ROWS = 512
_MAX_PENDING_PAIRS = 65_536
_MIN_RANK = -(2**63)
_MAX_RANK = 2**63 - 1


class Matcher(Protocol):
    """Buffers the contents of a few items, preprocessed for comparison with many others."""

    def similar_to(self, content: pa.Scalar) -> Callable[[int], object]:
        """Return a predicate testing whether the buffered item at an index matches ``content``.

        Callers request many results before testing their truth values, so evaluation may be lazy.
        """


@dataclass(frozen=True)
class TaskSizes:
    """Limits on how much a task buffers. They affect the execution plan, never the result."""

    tile_rows: int = 256
    links: int = EDGES_PER_TASK


@dataclass(frozen=True)
class Comparison:
    """Similarity criteria for two members of a bucket.

    ``contents`` maps materialized ``id`` and ``origin`` rows to ``id`` and ``content``. ``hold``
    builds a `Matcher` from contents inside a task. ``narrow`` takes the members of unresolved
    buckets, with their ``component``, and the contents; it may prune members that provably have no
    edge to another component.
    """

    contents: Callable[[DataFrame], DataFrame]
    hold: Callable[[Sequence[pa.Scalar]], Matcher]
    probe_distance: int = 0
    narrow: Callable[[DataFrame, DataFrame], DataFrame] | None = None


def cluster_items(
    items: DataFrame, comparison: Comparison, sizes: TaskSizes
) -> DataFrame:
    """Cluster materialized items by similarity.

    Each item needs a unique ``id``, a sortable ``origin``, ``buckets`` and a ``probe``. If there is
    a ``centrality`` column, isolated members are assumed to have been dropped already.
    Returns the ``id`` of each item that is not the first in its cluster, with the ``first`` origin.
    """
    member_cols = F.explode("buckets").alias("bucket"), "id", "probe"
    if "centrality" in items.columns:
        members = items.select(*member_cols, "centrality")
    else:
        members = materialize(
            _drop_isolated_members(
                items.select(*member_cols), comparison.probe_distance
            )
        )
    candidates = materialize(
        items.select("id", "origin").join(members, "id", "left_semi")
    )
    contents = materialize(comparison.contents(candidates).dropDuplicates(["id"]))

    def find_edges(entries: DataFrame) -> tuple[DataFrame, int]:
        return materialize_with_metric(
            _compare(entries, contents, comparison), F.count("*")
        )

    non_pivots = _with_pivots(members)
    edges, edge_count = find_edges(_build_pivot_entries(non_pivots))
    components = find_components(edges, edge_count, sizes.links)
    unresolved, unresolved_count = _find_unresolved_buckets(
        materialize(_with_component(non_pivots, components))
    )
    if unresolved_count and comparison.narrow:
        unresolved, unresolved_count = _find_unresolved_buckets(
            materialize(comparison.narrow(unresolved, contents))
        )
    if unresolved_count:
        new_edges, new_edge_count = find_edges(
            _build_grid_entries(unresolved, sizes.tile_rows)
        )
        if new_edge_count:
            components = find_components(
                edges.union(new_edges), edge_count + new_edge_count, sizes.links
            )
    return _map_duplicates_to_first(candidates, components)


def _drop_isolated_members(members: DataFrame, probe_distance: int) -> DataFrame:
    """Keep at least the members with a nearby probe in their bucket, and score their centrality.

    An original falls in the largest buckets of its near-duplicates, so centrality is the sum of an
    item's bucket sizes. Hot buckets are salted across all partitions and left unfiltered. Buckets
    that may span a batch boundary are also left unfiltered.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bucket = batch["bucket"].to_numpy()
            probe = batch["probe"].to_numpy().view(np.uint64)
            run_lengths = np.diff(
                np.flatnonzero(run_starts(bucket)), append=len(bucket)
            )
            bucket_size = np.repeat(
                run_lengths, run_lengths
            ) + HOT_BUCKET_ROWS * np.asarray(batch["hot"])
            keep = (
                (bucket_size > _SCREENED_BUCKET_ROWS)
                | (bucket == bucket[0])
                | (bucket == bucket[-1])
            )
            rows = np.flatnonzero(~keep & (bucket_size > 1))
            for offset in count(1):
                rows = rows[bucket[rows] == bucket[rows + offset]]
                if not len(rows):
                    break
                matched_rows = rows[
                    np.bitwise_count(probe[rows] ^ probe[rows + offset])
                    <= probe_distance
                ]
                keep[matched_rows] = keep[matched_rows + offset] = True
            yield batch.drop_columns("hot").append_column(
                "crowd", pa.array(bucket_size)
            ).filter(keep)

    is_hot = hot_key_predicate(
        estimate_key_counts(members, ["bucket"]), ["bucket"], HOT_BUCKET_ROWS
    )
    return (
        members.withColumn("hot", is_hot)
        .repartition("bucket", F.when(F.col("hot"), F.col("id")))
        .sortWithinPartitions("bucket")
        .mapInArrow(
            filter_batches, "bucket bigint, id bigint, probe bigint, crowd bigint"
        )
        .withColumn("centrality", F.sum("crowd").over(Window.partitionBy("id")))
        .drop("crowd")
    )


def _with_pivots(members: DataFrame) -> DataFrame:
    """Return the non-pivot members, each with its bucket's most central member as ``pivot``."""
    pivot = F.max(F.struct("centrality", "id", "probe")).alias("pivot")
    bucket_stats = members.groupBy("bucket").agg(F.count("*").alias("count"), pivot)
    pivots = materialize(bucket_stats.filter("count > 1"))
    joined_df = join_lookup(members, pivots, ["bucket"], key_counts=pivots)
    return materialize(
        joined_df.filter("id != pivot.id").select("bucket", "id", "probe", "pivot")
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled_df = rows.drop("pivot").join(broadcast_if_small(components), "id", "left")
    return labelled_df.withColumn("component", F.coalesce("component", "id"))


def _find_unresolved_buckets(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of buckets spanning multiple components, and the count of such buckets."""
    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("count"),
            F.max(F.struct("count", "component")).alias("largest"),
        )
    )
    unresolved, unresolved_count = materialize_with_metric(
        bucket_stats.filter("count > largest.count"), F.count("*")
    )
    projected_df = members.select("bucket", "id", "probe", "component")
    return (
        join_lookup(projected_df, unresolved, ["bucket"], key_counts=unresolved),
        unresolved_count,
    )


def _map_duplicates_to_first(candidates: DataFrame, components: DataFrame) -> DataFrame:
    labelled_df = _with_component(candidates, components)
    component_stats = labelled_df.groupBy("component").agg(
        F.min("origin").alias("first"), F.count("*").alias("count")
    )
    first_origins = materialize(component_stats.filter("count > 1"))
    joined_df = join_lookup(
        labelled_df, first_origins, ["component"], key_counts=first_origins
    )
    return materialize(joined_df.filter("origin != first").select("id", "first"))


class _TileEntry(NamedTuple):
    """An item in a tile. Each streamed item is compared with the buffered items of lower rank."""

    tile: int
    streamed: bool
    rank: int
    id: int
    probe: int
    content: pa.Scalar


def _tile_entry(tile: Column, streamed: bool, rank: Column, prefix: str = "") -> Column:
    values = tile, F.lit(streamed), rank, F.col(f"{prefix}id"), F.col(f"{prefix}probe")
    return F.struct(
        *(value.alias(name) for value, name in zip(values, _TileEntry._fields))
    )


def _build_pivot_entries(non_pivots: DataFrame) -> DataFrame:
    """Build tile entries that compare each member-pivot pair once, salted across partitions."""
    salt = F.pmod(
        F.xxhash64("id"), F.lit(get_shuffle_partitions(non_pivots.sparkSession))
    )
    tile = F.xxhash64("pivot.id", salt)
    pivot = _tile_entry(tile, False, F.lit(_MIN_RANK), "pivot.")
    return non_pivots.select(
        F.inline(F.array(pivot, _tile_entry(tile, True, F.col("id"))))
    ).distinct()


def _build_grid_entries(members: DataFrame, tile_rows: int) -> DataFrame:
    """Build the entries for a grid of comparison tiles per bucket.

    Members outside the largest component are buffered in every tile of one grid row, and each
    member is streamed through every tile of one grid column. Members of a component share a rank,
    so they are not compared with each other. The streamed side needs no buffering, so the number
    of grid columns is capped at the number of shuffle partitions.
    """
    is_outside_largest = F.col("component") != F.col("largest.component")
    rank = F.when(is_outside_largest, F.col("component")).otherwise(_MAX_RANK)
    num_rows = F.ceil((F.col("count") - F.col("largest.count")) / tile_rows)
    num_partitions = F.lit(get_shuffle_partitions(members.sparkSession))
    num_cols = F.least(F.ceil(F.col("count") / tile_rows), num_partitions)

    def hash_to_index(axis_size: Column) -> Column:
        return F.pmod(F.xxhash64("id"), axis_size)

    def explode_indices(axis_size: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), axis_size - 1))

    buffered = members.filter(is_outside_largest).select(
        "*",
        hash_to_index(num_rows).alias("row"),
        explode_indices(num_cols).alias("col"),
    )
    streamed = members.select(
        "*",
        explode_indices(num_rows).alias("row"),
        hash_to_index(num_cols).alias("col"),
    )
    tile = F.xxhash64("bucket", "row", "col")
    entries = buffered.select(_tile_entry(tile, False, rank)).union(
        streamed.select(_tile_entry(tile, True, rank))
    )
    return entries.toDF("seat").select("seat.*")


def _compare(
    entries: DataFrame, contents: DataFrame, comparison: Comparison
) -> DataFrame:
    matcher_factory = comparison.hold
    probe_distance = comparison.probe_distance

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in batched(
            _find_spanning_links(batches, matcher_factory, probe_distance), 10_000
        ):
            yield pa.record_batch(list(np.array(edges).T), names=["a", "b"])

    return (
        entries.join(contents.hint("merge"), "id")
        .select(*_TileEntry._fields)
        .repartition(get_shuffle_partitions(entries.sparkSession), "tile")
        .sortWithinPartitions("tile", "streamed")
        .mapInArrow(compare_partition, "a bigint, b bigint")
    )


class _Tile:
    """A tile's buffered entries, and a union-find structure tracking which ranks are connected."""

    def __init__(
        self, tile_id: int, hold: Callable[[Sequence[pa.Scalar]], Matcher]
    ) -> None:
        self.number = tile_id
        self.held: list[_TileEntry] = []
        self._hold = hold
        self._merged_into: dict[int, int] = {}

    @cached_property
    def _prepared(self) -> Matcher:
        return self._hold([entry.content for entry in self.held])

    def _group_of(self, rank: int) -> int:
        parents = self._merged_into
        while (parent := parents.get(rank)) is not None:
            parents[rank] = parents.get(parent, parent)
            rank = parent
        return rank

    def questions(self, streamed: _TileEntry, probe_distance: int) -> "_Questions":
        """Lazily yield candidate matches, skipping buffered entries that are already connected."""
        is_similar = self._prepared.similar_to(streamed.content)
        for index, buffered in enumerate(self.held):
            if (
                buffered.rank < streamed.rank
                and ((buffered.probe ^ streamed.probe) % 2**64).bit_count()
                <= probe_distance
                and self._group_of(buffered.rank) != self._group_of(streamed.rank)
                and (result := is_similar(index)) is not False
            ):
                yield self, buffered, streamed, result

    def join(self, buffered: _TileEntry, streamed: _TileEntry) -> bool:
        """Merge the components of two entries, returning True if they were separate."""
        buffered_root = self._group_of(buffered.rank)
        streamed_root = self._group_of(streamed.rank)
        if buffered_root != streamed_root:
            self._merged_into[streamed_root] = buffered_root
        return buffered_root != streamed_root


_Questions = Iterator[tuple[_Tile, _TileEntry, _TileEntry, object]]


def _find_spanning_links(
    batches: Iterator[pa.RecordBatch],
    hold: Callable[[Sequence[pa.Scalar]], Matcher],
    probe_distance: int,
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest per tile. A tile's buffered entries must come first."""
    tile = None
    for batch in batches:
        *metadata_cols, contents = batch.columns
        pending, pair_count = [], 0
        for entry in map(
            _TileEntry,
            *(column.to_numpy(False).tolist() for column in metadata_cols),
            contents,
        ):
            if tile is None or tile.number != entry.tile:
                tile = _Tile(entry.tile, hold)
            if not entry.streamed:
                tile.held.append(entry)
            elif tile.held:
                pending.append(tile.questions(entry, probe_distance))
                pair_count += len(tile.held)
            if pair_count >= _MAX_PENDING_PAIRS:
                yield from _resolve_pending_pairs(pending)
                pending, pair_count = [], 0
        yield from _resolve_pending_pairs(pending)


def _resolve_pending_pairs(pending: list[_Questions]) -> Iterator[tuple[int, int]]:
    """Evaluate pairs in growing batches, since a first match usually makes the rest redundant."""
    batch_size = 1
    while pending:
        pair_batches, pending = [
            (pair_iter, list(islice(pair_iter, batch_size))) for pair_iter in pending
        ], []
        for pair_iter, pairs in pair_batches:
            for tile, buffered, streamed, result in pairs:
                if result and tile.join(buffered, streamed):
                    yield buffered.id, streamed.id
            if len(pairs) == batch_size:
                pending.append(pair_iter)
        batch_size *= 16
