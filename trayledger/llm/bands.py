"""MinHash LSH over character n-grams, to find candidate lines within a small edit distance.

An edit changes at most n of a line's n-grams and shifts the rest by at most one position, so
similar lines share many n-grams at similar offsets. Each line is split into equal-length zones,
and its signature holds 128 MinHashes, each computed over one zone with one hash function. MinHashes
are reduced to one byte, which keeps signatures smaller than the texts and preserves every match.

A band is a small subset of the MinHashes, and its probe takes one bit from each of 64 MinHashes.
Two lines are a candidate pair if they match on any of the 128 bands, that band's probes are within
Hamming distance 25, their lengths are compatible, and a quarter of their full signatures match.
Without the last check, false positives would soon outnumber the lines. The parameters are tuned
for 90% edit similarity, where a pair is missed only by chance.

Every fourth MinHash is an anchor, and each band contains exactly one. Lines that match on a band
also match on its anchor, so one entry per anchor routes a line to its buckets in four bands. The
entry carries everything the checks need, so chance collisions are filtered out in the same task.
"""

import gc
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayledger.llm.components import find_components, union_components
from trayledger.llm.words import (
    as_lists,
    sizes_to_bounds,
    positions_within_runs,
    rolling_hash,
    run_starts,
    run_sums,
    splitmix64,
    text_bytes,
)
from trayledger.operators.joins import join_lookup
from trayledger.session import session_settings, get_shuffle_partitions
from trayledger.storage.scratch import materialize

BANDS = 128
PROBE_DISTANCE = 25
_NUM_MINHASHES = 128
_MIN_MATCHING_HASHES = _NUM_MINHASHES // 4
_MIN_BANDS_PER_PASS = 8
_SMALL_PASS_ENTRIES = 7_000_000
_SHARD_ENTRIES = 500_000
_SCREENED_BUCKET_ROWS = 2_048
_NEIGHBOURS = 4
_PAIRS_AT_ONCE = 32_768
_CHARS_PER_BATCH = 1 << 17
_SHARDING_BATCH_BYTES = 8 << 20
_LINES_PER_SHARDING_TASK = 250_000
_SAMPLED_LINES = 10_000
_MIN_HOT_SAMPLE_COUNT = 30
_MULTIPLIERS = (
    splitmix64(np.arange(_NUM_MINHASHES, dtype=np.uint64)).astype(np.uint32) | 1
)
# All pairwise differences of these steps are distinct, so two bands share at most one MinHash.
_BAND_STEPS = np.array([0, 1, 6, 19, 44])
# The first four steps are distinct modulo four.
_BANDS_PER_ANCHOR = 4
_ANCHORS = np.arange(0, _NUM_MINHASHES, _BANDS_PER_ANCHOR)
_BYTE_LOW_BITS_MASK = 0x0101_0101_0101_0101
_BUCKET_MEMBERS_SCHEMA = "bucket bigint, ids array<bigint>"
_ENTRY_DTYPES = {
    "buckets": "4u4",
    "anchor": "u1",
    "id": "i8",
    "length": "u2",
    "fingerprint": "8u8",
}
_Entries = dict[str, np.ndarray]


class _SignatureConfig(NamedTuple):
    """MinHash parameters for pairs whose longer line has at most ``longest`` characters."""

    longest: int
    gram_chars: int
    zones: int
    band_minima: int


# Longer lines share more short n-grams by chance, so they get longer n-grams and more zones.
_SIGNATURE_CONFIGS = (
    _SignatureConfig(39, 3, 2, 5),
    _SignatureConfig(159, 4, 4, 4),
    _SignatureConfig(639, 4, 8, 4),
    _SignatureConfig(2**62, 5, 8, 4),
)


def compute_line_signatures(lines: pa.Array, percent: int) -> pa.Array:
    """Compute each normalised line's signature for every config a similar pair could use."""
    lengths = pc.utf8_length(lines).to_numpy()
    line_idx, config_idx = _select_signature_configs(lengths, percent)
    signatures = np.zeros((len(line_idx), _NUM_MINHASHES), np.uint8)
    margin = max(config.gram_chars for config in _SIGNATURE_CONFIGS) - 1
    prefix, suffix = (pa.scalar(text, lines.type) for text in (" " * margin, ""))
    joined, _ = text_bytes(pc.binary_join_element_wise(prefix, suffix, lines))
    # Pad the end so that a window sized for the longest line stays in bounds for every line.
    text = joined.decode() + " " * (lengths.max(initial=0) + margin)
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    starts = sizes_to_bounds(lengths + margin)[line_idx] + margin
    sizes = lengths[line_idx].astype(np.int64)
    order = np.lexsort((sizes, config_idx))
    batch_keys = (
        np.log2(sizes[order]).astype(np.int64) * len(_SIGNATURE_CONFIGS)
        + config_idx[order]
    )
    is_batch_start = run_starts(batch_keys) | run_starts(
        np.cumsum(sizes[order]) // _CHARS_PER_BATCH
    )
    for rows in np.split(order, np.flatnonzero(is_batch_start))[1:]:
        signatures[rows] = _compute_minhashes(
            code_points,
            starts[rows],
            sizes[rows],
            _SIGNATURE_CONFIGS[config_idx[rows[0]]],
        )
    return _pack_binary(
        signatures.ravel(),
        np.searchsorted(line_idx, range(len(lines) + 1)) * _NUM_MINHASHES,
    )


def _select_signature_configs(
    lengths: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each signature's line and config index, skipping lines too short to allow an edit."""
    max_match_lengths = lengths.astype(np.int64) * 100 // percent
    limits = [config.longest for config in _SIGNATURE_CONFIGS]
    first = np.searchsorted(limits, lengths)
    last = np.searchsorted(limits, max_match_lengths)
    counts = np.where(max_match_lengths > lengths, last - first + 1, 0)
    line_idx = np.repeat(np.arange(len(lengths)), counts)
    return line_idx, first[line_idx] + positions_within_runs(counts)


def _extract_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return one row of ``width`` consecutive values for each start offset."""
    shape = len(values) - width + 1, width
    return np.ndarray(shape, values.dtype, values, strides=values.strides * 2)[starts]


def _hash_ngrams(code_points: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 32-bit hash of the n-gram starting at each character."""
    hashes = splitmix64(
        rolling_hash(code_points.astype(np.uint64), ngram_size), ngram_size
    )
    hashes >>= 32
    return hashes.astype(np.uint32)


def _compute_minhashes(
    code_points: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    config: _SignatureConfig,
) -> np.ndarray:
    """Compute one MinHash signature per line.

    Repeated n-grams in a zone are salted with their occurrence number, so a repetitive line has as
    many distinct n-grams as any other. Each zone is padded to the longest and sorted separately,
    so the lines should be of similar length.
    """
    margin = config.gram_chars - 1
    lines = _extract_windows(code_points, starts - margin, lengths.max() + 2 * margin)
    zone_bounds = (
        np.arange(config.zones + 1)[:, None] * (lengths + margin) // config.zones
    )
    zone_starts = (zone_bounds[:-1] + np.arange(0, lines.size, lines.shape[1])).ravel()
    sizes = (zone_bounds[1:] - zone_bounds[:-1]).ravel()
    min_size, width = sizes.min(), sizes.max()
    zones = _extract_windows(
        _hash_ngrams(lines.ravel(), config.gram_chars), zone_starts, width
    )
    is_padding = np.arange(min_size, width) >= sizes[:, None]
    np.copyto(zones[:, min_size:], 0xFFFF_FFFF, where=is_padding)
    zones.sort()
    flat = zones.ravel()
    repeats = np.flatnonzero(flat[1:] == flat[:-1]) + 1
    zone, position = np.divmod(repeats, width)
    repeats = repeats[(position > 0) & (position < sizes[zone])]
    salts = positions_within_runs(_run_lengths(repeats - np.arange(len(repeats)))).view(
        np.uint64
    )
    flat[repeats] = splitmix64(flat[repeats].astype(np.uint64) << 32 | salts)
    np.copyto(zones[:, min_size:], zones[:, :1].copy(), where=is_padding)
    minhashes = np.empty((_NUM_MINHASHES, len(lines)), np.uint32)
    for zone, ngrams in enumerate(zones.reshape(config.zones, len(lines), width)):
        hashed = _MULTIPLIERS[zone :: config.zones, None] * ngrams.T.ravel()
        hashed.reshape(-1, width, len(lines)).min(
            axis=1, out=minhashes[zone :: config.zones]
        )
    return (minhashes * _MULTIPLIERS[0] >> 16).astype(np.uint8).T


class _Signatures(NamedTuple):
    """A columnar batch with one row per signature.

    ``shapes`` holds indices into ``_SIGNATURE_CONFIGS`` and ``minima`` holds the MinHash values.
    """

    ids: np.ndarray
    lengths: np.ndarray
    shapes: np.ndarray
    minima: np.ndarray

    @classmethod
    def of(cls, sketches: pa.RecordBatch, percent: int) -> "_Signatures":
        ids = _flatten_to_numpy(sketches["id"])
        lengths = _flatten_to_numpy(sketches["length"])
        line_idx, config_idx = _select_signature_configs(lengths, percent)
        minhashes = _unpack_binary(sketches["signatures"])
        return cls(
            ids[line_idx],
            lengths[line_idx],
            config_idx,
            minhashes.reshape(-1, _NUM_MINHASHES),
        )

    def buckets(self, bands: np.ndarray) -> np.ndarray:
        """Return the bucket hashes, with one column per band."""
        band_masks = np.array(
            [256**config.band_minima - 1 for config in _SIGNATURE_CONFIGS], np.uint64
        )
        positions = (bands[:, None] + np.resize(_BAND_STEPS, 8)) % _NUM_MINHASHES
        buckets = (
            self.minima.take(positions.ravel(), axis=1).view("<u8")
            & band_masks[self.shapes, None]
        )
        buckets |= bands.astype(np.uint64) << 8 * len(_BAND_STEPS)
        buckets |= self.shapes[:, None].astype(np.uint64) << 56
        return splitmix64(buckets)

    def anchor_keys(self, anchors: np.ndarray) -> np.ndarray:
        """Return compact keys encoding the anchor, config and MinHash, one column per anchor."""
        prefixes = (
            np.arange(len(anchors)) * len(_SIGNATURE_CONFIGS) + self.shapes[:, None]
        )
        return prefixes * 256 + self.minima[:, anchors]

    def fingerprints(self) -> np.ndarray:
        """Pack the low four bits of each MinHash. Values half a signature apart share a byte."""
        low, high = np.split(
            self.minima.view("<u8") & 15 * _BYTE_LOW_BITS_MASK, 2, axis=1
        )
        return low | high << 4


def _compute_probes(fingerprints: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """Pack the lowest bit of 64 consecutive MinHashes. The window advances by eight per band."""
    word_idx = np.arange(8, dtype=np.uint64)
    nibble_shifts = (word_idx - np.arange(16, dtype=np.uint64)[:, None]) % 16 // 8 * 4
    return (
        fingerprints >> nibble_shifts.take(bands % 16, axis=0) & _BYTE_LOW_BITS_MASK
    ) @ (1 << word_idx)


def build_band_entries(
    sketches: pa.RecordBatch, percent: int, bands: Sequence[int]
) -> _Entries:
    """Return the ``bucket``, ``id``, ``probe`` and ``length`` for each signature and band."""
    signatures = _Signatures.of(sketches, percent)
    band_idx = np.array(bands)
    return {
        "bucket": signatures.buckets(band_idx).ravel(),
        "id": np.repeat(signatures.ids, len(bands)),
        "probe": _compute_probes(signatures.fingerprints()[:, None], band_idx).ravel(),
        "length": np.repeat(signatures.lengths, len(bands)),
    }


def _get_anchor_bands(anchors: np.ndarray) -> np.ndarray:
    return (anchors[:, None] - _BAND_STEPS[:_BANDS_PER_ANCHOR]).ravel() % BANDS


class _ShardRoutes(NamedTuple):
    """Routing table that maps each anchor key to ``spans`` shards starting at ``firsts``.

    ``hot`` buckets are spread across all shards.
    """

    anchors: np.ndarray
    firsts: np.ndarray
    spans: np.ndarray
    hot: np.ndarray

    @property
    def shards(self) -> int:
        return int((self.firsts + self.spans).max())


def _plan_shard_routes(
    sample: pa.RecordBatch, fraction: float, percent: int, anchors: np.ndarray
) -> _ShardRoutes:
    """Balance anchor keys across shards. Keys too large for one shard are split by bucket."""
    keys = _Signatures.of(sample, percent).anchor_keys(anchors).ravel()
    key_counts = np.bincount(
        keys, minlength=len(anchors) * len(_SIGNATURE_CONFIGS) * 256
    )
    # A key missing from the sample may still have many lines.
    loads = (
        np.maximum(key_counts, (1 - fraction) / 2)
        / fraction
        * _BANDS_PER_ANCHOR
        / _SHARD_ENTRIES
    )
    loads[loads > 1] *= _BANDS_PER_ANCHOR
    first_shards = np.cumsum(loads) - loads
    spans = np.ceil(loads).clip(min=1)
    sampled_buckets, counts = np.unique_counts(
        build_band_entries(sample, percent, _get_anchor_bands(anchors))["bucket"]
    )
    hot_buckets = sampled_buckets[
        counts >= max(4 * _SCREENED_BUCKET_ROWS * fraction, _MIN_HOT_SAMPLE_COUNT)
    ]
    return _ShardRoutes(
        anchors,
        first_shards.astype(np.uint32),
        spans.astype(np.uint32),
        _truncate_bucket_hashes(hot_buckets),
    )


def _truncate_bucket_hashes(buckets: np.ndarray) -> np.ndarray:
    """Keep the high 32 bits of each hash for the shuffle, reserving 0 to mean "no bucket"."""
    return np.maximum((buckets >> 32).astype(np.uint32), 1)


def shared_buckets(sketches_df: DataFrame, count: int, percent: int) -> DataFrame:
    """Return the ``id``, ``buckets`` and ``centrality`` of each line with a candidate match.

    Takes the materialized ``id``, ``length`` and ``signatures`` of ``count`` distinct lines.
    The input is scanned many times, which is cheaper if each row packs several lines: arrays of
    ids and lengths, plus concatenated signatures. Nearly all entries have no match, so they are
    shuffled in packed form, in small shards and a few bands at a time.
    """
    spark = sketches_df.sparkSession
    bands_per_pass = min(
        max(_SMALL_PASS_ENTRIES // max(count, 1), _MIN_BANDS_PER_PASS), BANDS
    )
    anchors_per_pass = bands_per_pass // _BANDS_PER_ANCHOR
    fraction = _SAMPLED_LINES / max(count, _SAMPLED_LINES)
    cores = spark.sparkContext.defaultParallelism
    sketches_df = sketches_df.coalesce(
        cores * (count // (cores * _LINES_PER_SHARDING_TASK) + 1)
    )
    packed_schema = ", ".join(
        ["shard bigint", *(f"{name} binary" for name in _ENTRY_DTYPES)]
    )

    def run_pass(routes: _ShardRoutes) -> DataFrame:
        return materialize(
            sketches_df.mapInArrow(
                partial(_partition_by_shard, percent, routes), packed_schema
            )
            .repartition(min(4 * routes.shards, get_shuffle_partitions(spark)), "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _bucket_member_lists(
                    _find_candidate_groups(shard, percent, routes.hot)
                ),
                _BUCKET_MEMBERS_SCHEMA,
            )
        )

    batch_settings = {
        "spark.sql.parquet.columnarReaderBatchSize": "64",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(
            _SHARDING_BATCH_BYTES // anchors_per_pass
        ),
    }
    with session_settings(spark, batch_settings):
        rows = sketches_df.sample(fraction, seed=0).toArrow()
        sample = pa.record_batch(
            [column.combine_chunks() for column in rows.columns], rows.schema
        )
        pass_dfs = [
            run_pass(
                _plan_shard_routes(
                    sample, fraction, percent, _ANCHORS[i : i + anchors_per_pass]
                )
            )
            for i in range(0, len(_ANCHORS), anchors_per_pass)
        ]
    return _merge_overlapping_buckets(reduce(DataFrame.unionByName, pass_dfs))


def flatten_sketches(sketches: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Unpack sketches into one row of ``id``, ``length`` and ``signatures`` per line."""
    ids = _flatten_to_numpy(sketches["id"])
    lengths = _flatten_to_numpy(sketches["length"])
    counts = np.bincount(
        _select_signature_configs(lengths, percent)[0], minlength=len(ids)
    )
    signatures = _pack_binary(
        _unpack_binary(sketches["signatures"]), sizes_to_bounds(counts * _NUM_MINHASHES)
    )
    return pa.record_batch({"id": ids, "length": lengths, "signatures": signatures})


def _bucket_member_lists(members: pa.Table) -> pa.Table:
    """Collect each run of a bucket's members into one row, so groups are cheap to deduplicate."""
    buckets = members["bucket"].to_numpy()
    bounds = sizes_to_bounds(_run_lengths(buckets))
    ids = as_lists(members["id"].to_numpy(), bounds)
    return pa.table({"bucket": buckets[bounds[:-1]], "ids": ids})


def _merge_overlapping_buckets(groups_df: DataFrame) -> DataFrame:
    """List each line's buckets, merging a connected component if the pair count does not grow.

    Near-duplicates collide in most bands, each time with slightly different bucket members.
    Without merging, a pair that fails verification would be compared again in every bucket.
    """
    groups_df = materialize(groups_df.distinct())
    count_col = F.count("*").alias("count")
    # A hot bucket spans several rows, each with different lines.
    buckets_df = materialize(
        groups_df.groupBy("bucket")
        .agg(F.sum(F.size("ids")), F.min(F.array_min("ids")))
        .toDF("bucket", "count", "leader")
    )
    members_df = materialize(
        join_lookup(groups_df, buckets_df, ["bucket"], key_counts=buckets_df).select(
            "bucket", "count", "leader", F.explode("ids").alias("id")
        )
    )
    lines_df = materialize(
        members_df.groupBy("id")
        .agg(F.collect_set("bucket"), F.collect_set("leader"), F.sum("count"))
        .toDF("id", "buckets", "leaders", "centrality")
    )
    edges_df = (
        lines_df.select("id", F.explode("leaders")).toDF("a", "b").filter("a != b")
    )
    labelled_df = lines_df.join(
        find_components(edges_df, edges_df.count()), "id", "left"
    ).withColumn("component", F.coalesce("component", "id"))
    components_df = materialize(
        labelled_df.groupBy("component").agg(
            count_col, F.sum("centrality").alias("pairs")
        )
    )
    merged_buckets = F.when(F.col("pairs") >= F.col("count") ** 2, F.array("component"))
    return join_lookup(
        labelled_df, components_df, ["component"], key_counts=components_df
    ).select("id", F.coalesce(merged_buckets, "buckets").alias("buckets"), "centrality")


@cache
def _freeze_gc_once() -> None:
    """Exclude all currently live objects from garbage collection, once per process.

    A Python worker runs a collection after every task, which can take as long as a short task.
    """
    gc.collect()
    gc.freeze()


def _partition_by_shard(
    percent: int, routes: _ShardRoutes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's entries into one row per shard.

    An entry whose buckets may map to different shards is emitted once per bucket. Bucket hashes
    are truncated to 32 bits and lengths saturate at 16 bits. Both can only add false positives.
    """
    if TaskContext.get():
        _freeze_gc_once()
    slots = np.arange(_BANDS_PER_ANCHOR)
    num_shards = routes.shards
    for batch in batches:
        signatures = _Signatures.of(batch, percent)
        keys = signatures.anchor_keys(routes.anchors).ravel()
        full_hashes = signatures.buckets(_get_anchor_bands(routes.anchors)).reshape(
            -1, len(slots)
        )
        buckets = _truncate_bucket_hashes(full_hashes)
        is_hot = np.isin(buckets, routes.hot)
        is_split = routes.spans[keys] > 1
        is_split[np.flatnonzero(is_hot) // len(slots)] = True
        unsplit = np.flatnonzero(~is_split)
        split = np.flatnonzero(is_split)
        split_shards = np.where(
            is_hot[split],
            signatures.ids[split // len(routes.anchors), None].view(np.uint64)
            % num_shards,
            routes.firsts[keys[split, None]]
            + full_hashes[split] % routes.spans[keys[split, None]],
        )
        shard = np.concatenate(
            [routes.firsts[keys[unsplit]], split_shards.ravel()]
        ).astype(np.int64)
        order = np.argsort(shard.astype(np.min_scalar_type(num_shards)), kind="stable")
        rows = np.concatenate([unsplit, np.repeat(split, len(slots))])[order]
        split_buckets = (buckets[split, None] * (slots[:, None] == slots)).reshape(
            -1, len(slots)
        )
        signature_idx, anchor_idx = np.divmod(rows, len(routes.anchors))
        entries = {
            "buckets": np.concatenate(
                [buckets.take(unsplit, axis=0), split_buckets]
            ).take(order, axis=0),
            "anchor": routes.anchors.astype(np.uint8)[anchor_idx],
            "id": signatures.ids[signature_idx],
            "length": signatures.lengths.clip(max=0xFFFF).astype(np.uint16)[
                signature_idx
            ],
            "fingerprint": signatures.fingerprints().take(signature_idx, axis=0),
        }
        bounds = sizes_to_bounds(_run_lengths(shard[order]))
        columns = {
            name: _pack_binary(values, bounds) for name, values in entries.items()
        }
        yield pa.record_batch({"shard": shard[order[bounds[:-1]]], **columns})


def _find_candidate_groups(
    shard: pa.Table, percent: int, hot_buckets: np.ndarray
) -> pa.Table:
    """Split each bucket into connected components of candidate pairs. Hot buckets are not split."""
    entries = {
        name: np.frombuffer(b"".join(map(_unpack_binary, shard[name].chunks)), dtype)
        for name, dtype in _ENTRY_DTYPES.items()
    }
    groups = []
    for slot, bucket in enumerate(np.ascontiguousarray(entries["buckets"].T)):
        is_hot = np.isin(bucket, hot_buckets)
        groups.append((bucket[is_hot].astype(np.int64), entries["id"][is_hot]))
        rows = _filter_shared_bucket_rows(
            bucket, np.flatnonzero((bucket > 0) & ~is_hot)
        )
        groups.append(_group_by_band(entries, slot, rows, percent))
    group_keys, ids = map(np.concatenate, zip(*groups))
    order = np.lexsort((ids, group_keys))
    order = order[run_starts(group_keys[order]) | run_starts(ids[order])]
    return pa.table({"bucket": group_keys[order], "id": ids[order]})


def _filter_shared_bucket_rows(bucket: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Find rows that share a bucket, without sorting. Hash collisions may let extra rows pass."""
    table_size = 4 << len(rows).bit_length()
    slots = (bucket.take(rows) & table_size - 1).astype(np.intp)
    last_row = np.empty(table_size, np.int32)
    is_shared = np.zeros(table_size, bool)
    last_row[slots] = rows = rows.astype(np.int32)
    is_shared[slots.take(np.flatnonzero(last_row.take(slots) != rows))] = True
    return rows.take(np.flatnonzero(is_shared.take(slots))).astype(np.int64)


def _group_by_band(
    entries: _Entries, slot: int, rows: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group key and id of rows with a candidate match in one of their anchor's bands.

    Bucket, length and row are packed into one sort key, keeping as many bucket bits as fit.
    """
    row_bits = len(entries["id"]).bit_length()
    sort_keys = (
        entries["buckets"][:, slot][rows].astype(np.int64) << 16
        | entries["length"][rows]
    )
    sort_keys = np.sort(sort_keys << row_bits | rows)
    successors = np.flatnonzero(~run_starts(sort_keys >> row_bits + 16))
    shorter, longer = (
        sort_keys[idx] >> row_bits & 0xFFFF for idx in (successors - 1, successors)
    )
    successors = successors[shorter * 100 >= longer * percent]
    has_neighbour = np.zeros(len(sort_keys), bool)
    has_neighbour[successors - 1] = has_neighbour[successors] = True
    sort_keys = sort_keys[has_neighbour]
    bucket = sort_keys >> row_bits + 16
    length = sort_keys >> row_bits & 0xFFFF
    rows = sort_keys & 2**row_bits - 1
    fingerprints = entries["fingerprint"].take(rows, axis=0)
    probe = _compute_probes(fingerprints, entries["anchor"][rows] - _BAND_STEPS[slot])
    is_oversized = _run_length_per_element(bucket) > _SCREENED_BUCKET_ROWS

    def probes_are_close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (np.bitwise_count(probe[a] ^ probe[b]) <= PROBE_DISTANCE) | is_oversized[
            a
        ]

    candidates, groups = _group_close_entries(bucket, length, percent, probes_are_close)

    def fingerprints_are_close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        diff = fingerprints.take(candidates[a], axis=0) ^ fingerprints.take(
            candidates[b], axis=0
        )
        diff |= diff >> 1
        mismatches = np.bitwise_count(
            (diff | diff >> 2) & 0x11 * _BYTE_LOW_BITS_MASK
        ).sum(axis=1)
        return mismatches <= _NUM_MINHASHES - _MIN_MATCHING_HASHES

    matched, groups = _group_close_entries(
        groups, length[candidates], percent, fingerprints_are_close
    )
    ids = entries["id"][rows[candidates[matched]]]
    sizes = _run_lengths(groups)
    # Derive the key from the member ids, so the same group gets the same key in every band.
    group_keys = run_sums(splitmix64(ids.view(np.uint64)), sizes_to_bounds(sizes))
    return np.repeat(group_keys.view(np.int64), sizes), ids


def _group_close_entries(
    bucket: np.ndarray,
    length: np.ndarray,
    percent: int,
    are_close: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and component root of each entry with a close match, ordered by component.

    Entries must be sorted by bucket and length, so each scans only the compatible lengths.
    Neighbours are compared first. Only entries left outside a bucket's largest component are then
    compared exhaustively. The root is the lowest index in the component.
    """
    indices = np.arange(len(bucket))
    sizes = _run_lengths(bucket)
    run_offset = np.repeat(np.arange(len(sizes)) << 32, sizes)
    window_end = np.searchsorted(
        run_offset + length, run_offset + length * 100 // percent, side="right"
    )
    neighbour_end = np.minimum(indices + 1 + _NEIGHBOURS, window_end)

    def union_close_pairs(
        root: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        for a, b in pairs:
            is_close = are_close(a, b)
            root = union_components(root, np.stack([a[is_close], b[is_close]]))
        return root

    root = union_close_pairs(
        indices.copy(), _iter_pair_batches(indices, indices + 1, neighbour_end)
    )
    weight = np.bincount(root)[root] << 32 | root
    is_outlier = weight < np.repeat(
        np.maximum.reduceat(weight, sizes_to_bounds(sizes)[:-1]), sizes
    )
    root = union_close_pairs(
        root,
        _iter_pair_batches(
            indices, neighbour_end, np.where(is_outlier, window_end, neighbour_end)
        ),
    )
    outliers_before = sizes_to_bounds(is_outlier)
    stops = outliers_before[np.where(is_outlier, neighbour_end, window_end)]
    root = union_close_pairs(
        root,
        _iter_pair_batches(indices[is_outlier], outliers_before[neighbour_end], stops),
    )
    sort_keys = np.sort((root << 32 | indices)[np.bincount(root)[root] > 1])
    return sort_keys & 0xFFFF_FFFF, sort_keys >> 32


def _iter_pair_batches(
    candidates: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each index i with all of ``candidates[starts[i]:stops[i]]``, in bounded batches."""
    rows = np.flatnonzero(stops > starts)
    batch_ids = sizes_to_bounds(stops[rows] - starts[rows])[:-1] // _PAIRS_AT_ONCE
    for batch_rows in np.split(rows, np.flatnonzero(run_starts(batch_ids)))[1:]:
        counts = stops[batch_rows] - starts[batch_rows]
        positions = np.repeat(starts[batch_rows], counts) + positions_within_runs(
            counts
        )
        yield np.repeat(batch_rows, counts), candidates[positions]


def _run_length_per_element(values: np.ndarray) -> np.ndarray:
    sizes = _run_lengths(values)
    return np.repeat(sizes, sizes)


def _run_lengths(values: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(run_starts(values)), append=len(values))


def _pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each range of rows delimited by ``bounds`` into one Arrow binary value."""
    offsets = (bounds * values[:1].nbytes).astype(np.int32)
    buffers = pa.py_buffer(offsets), pa.py_buffer(values.ravel())
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, *buffers])


def _unpack_binary(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the bytes in an Arrow binary array."""
    if not len(values):
        return np.zeros(0, np.uint8)
    _, offsets, data = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    bounds = np.frombuffer(offsets, offset_dtype, values.offset + len(values) + 1)
    return np.frombuffer(data or b"", np.uint8)[bounds[values.offset] : bounds[-1]]


def _flatten_to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a column of numbers, or of arrays of numbers, to a flat NumPy array."""
    return (column.flatten() if pa.types.is_nested(column.type) else column).to_numpy()
