"""Removal of duplicate and near-duplicate lines from a corpus.

Each line is normalized to lowercase words, with every digit replaced by 0. Identical lines are
deduplicated by digest. Two distinct lines are linked if their character n-grams make them a
candidate pair (see `bands`) and they pass the edit distance check `Line.is_like`.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayledger.llm.bands import shared_buckets, compute_line_signatures
from trayledger.llm.documents import (
    join_by_row_key,
    map_texts,
    row_key,
    struct_of,
    text_or_empty,
    with_struct_fields,
)
from trayledger.llm.edits import EditTests, Line, BigramCounts, LazyMatch
from trayledger.llm.linking import Comparison, TaskSizes, cluster_items
from trayledger.llm.repeats import split_exact_duplicates
from trayledger.llm.words import (
    DIGITS_NORMALIZED,
    positions_within_runs,
    run_starts,
    slice_by_bytes,
    text_bytes,
)
from trayledger.operators.joins import broadcast_if_small, split_by_bloom_filter
from trayledger.session import session_settings
from trayledger.storage.scratch import materialize, short_lived_tables

_OCCURRENCE_COLUMNS = ["origin", "id", "length", "signatures"]
_SPARK_CONF = {
    # Safe for materialized queries, since their shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    # Intermediate tables are mostly hashes, so dictionary encoding and compression do not help.
    "parquet.enable.dictionary": "false",
    "spark.sql.parquet.compression.codec": "uncompressed",
}
_MAX_CACHED_LINES = 500_000
_SLICE_BYTES = 4 << 20
_LETTER_PATTERN = r"\p{L}"
_NON_ASCII_SEPARATOR_PATTERN = r"[^\pL\pM\pN\x00-\x7F]"


def remove_repeated_lines(
    docs: DataFrame, percent: int = 90, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Deduplicate lines, keeping the first by id and position in each cluster of similar lines.

    Lines are split on ``\\n``. Two normalized lines are similar if their edit similarity, relative
    to the longer line, is at least ``percent`` percent. Clusters are connected components.
    Returns every row with the deduplicated ``text`` and ``removed_lines``, the zero-based positions
    of the removed lines. Retained lines are unchanged, regardless of length.

    Lines without a letter are always retained, so null and empty texts are unchanged. Null ids sort
    last. Duplicate rows count as one document and all get the same text. Other columns pass
    through, unless named ``removed_lines``. Empty input returns no rows.
    """
    removals_df = _find_lines_to_remove(docs, percent, sizes)
    line_nos = removals_df["line_nos"]
    cleaned = F.struct(
        _text_excluding_lines(line_nos).alias("text"),
        F.coalesce(line_nos, F.array()).alias("removed_lines"),
    )
    return with_struct_fields(join_by_row_key(docs, removals_df, "left"), cleaned, docs)


def drop_repeated_lines(
    docs: DataFrame, percent: int = 90, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Like `remove_repeated_lines`, but adds no column, and drops rows that lose all letters."""
    removals_df = _find_lines_to_remove(docs, percent, sizes)
    line_nos = removals_df["line_nos"]
    return (
        join_by_row_key(docs, removals_df, "left")
        .filter(
            line_nos.isNull()
            | F.exists(
                _lines_excluding(line_nos), lambda line: line.rlike(_LETTER_PATTERN)
            )
        )
        .withColumn("text", _text_excluding_lines(line_nos))
        .drop(*removals_df)
    )


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _with_lines(function: Callable[[Column], Column]) -> Column:
    """Bind the lines to a lambda argument so Spark splits the text once, not on every use."""
    return F.transform(F.array(_lines()), function)[0]


def _lines_excluding(line_nos: Column) -> Column:
    """Return the text's lines, excluding the positions in ``line_nos``."""

    def filter_lines(lines: Column) -> Column:
        positions = F.sequence(F.lit(0), F.size(lines) - 1)
        return F.transform(
            F.array_except(positions, line_nos), lambda index: lines[index]
        )

    return _with_lines(filter_lines)


def _text_excluding_lines(line_nos: Column) -> Column:
    return F.when(line_nos.isNull(), F.col("text")).otherwise(
        F.array_join(_lines_excluding(line_nos), "\n")
    )


def _find_lines_to_remove(docs: DataFrame, percent: int, sizes: TaskSizes) -> DataFrame:
    """Return the ``line_nos`` to remove for each ``row_key`` with exact or near-duplicate lines."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    docs = docs.select("doc_id", "text")
    matcher_factory = partial(_LineMatcher, percent, tests=EditTests(percent))
    comparison = Comparison(partial(_fetch_lines, docs), matcher_factory)
    with short_lived_tables() as retain, session_settings(
        docs.sparkSession, _SPARK_CONF
    ):
        exact_duplicates, candidates = _find_candidates(docs, percent)
        near_duplicate_ids = broadcast_if_small(
            cluster_items(candidates, comparison, sizes).select("id")
        )
        return retain(
            exact_duplicates.union(
                candidates.join(near_duplicate_ids, "id", "left_semi").select("origin")
            )
            .groupBy("origin.row_key")
            .agg(
                F.sort_array(F.array_distinct(F.collect_list("origin.line_no"))).alias(
                    "line_nos"
                )
            )
        )


def _find_candidates(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Return the ``origin`` of each exact duplicate, and the distinct lines that share a bucket.

    Signatures use nearly as much storage as the texts, so they are deleted as soon as the buckets
    have been computed.
    """
    texts = docs.select(row_key(), F.make_valid_utf8(text_or_empty())).toDF(
        "row_key", "text"
    )
    with short_lived_tables() as retain:
        distinct_lines, count, exact_duplicates = split_exact_duplicates(
            texts, partial(_extract_line_occurrences, percent), percent
        )
        buckets = materialize(
            shared_buckets(distinct_lines.drop("origin"), count, percent)
        )
        origins = distinct_lines.select(F.inline_outer(F.arrays_zip("id", "origin")))
        prefiltered_df, _ = split_by_bloom_filter(origins, buckets, "id")
        candidates = prefiltered_df.join(buckets, "id").withColumn(
            "probe", F.lit(0).cast("bigint")
        )
        return retain(exact_duplicates), retain(candidates)


def _extract_line_occurrences(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``origin`` and sketch of each line with a letter, from (row key, text) batches."""
    seen_digests: set[int] = set()
    for batch in filter(len, batches):
        lines_per_doc = pc.split_pattern(batch["text"], "\n")
        origins = struct_of(
            row_key=batch["row_key"].take(lines_per_doc.value_parent_indices()),
            line_no=positions_within_runs(
                lines_per_doc.value_lengths().to_numpy()
            ).astype(np.int32),
        )
        has_letter = pc.match_substring_regex(lines_per_doc.flatten(), _LETTER_PATTERN)
        origins = origins.filter(has_letter)
        lines = lines_per_doc.flatten().filter(has_letter)
        if len(seen_digests) > _MAX_CACHED_LINES:
            seen_digests.clear()
        for chunk in slice_by_bytes(lines, _SLICE_BYTES) if len(lines) else ():
            sketches = sketch_lines(percent, lines[chunk], seen_digests).flatten()
            yield pa.record_batch([origins[chunk], *sketches], _OCCURRENCE_COLUMNS)


def _normalize_non_ascii(lines: pa.Array) -> pa.Array:
    """Lowercase lines with non-ASCII characters and replace non-ASCII separators with spaces."""
    has_non_ascii = pc.invert(pc.string_is_ascii(lines))
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(lines.filter(has_non_ascii)), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return pc.replace_with_mask(lines, has_non_ascii, normalized)


def normalize_lines(lines: pa.Array) -> pa.Array:
    """Return each line's normalized words, joined by single spaces."""
    raw_bytes, offsets = text_bytes(_normalize_non_ascii(lines))
    data = np.frombuffer(raw_bytes.translate(DIGITS_NORMALIZED), np.uint8)
    is_extra_space = ~run_starts(data) & (data == ord(" "))
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
        data[~is_extra_space]
    )
    return pc.ascii_trim(pa.StringArray.from_buffers(len(lines), *buffers), " ")


def sketch_lines(
    percent: int, lines: pa.Array, seen_digests: set[int] | None = None
) -> pa.Array:
    """Compute the ``digest``, ``length`` and ``signatures`` of each normalized line.

    ``seen_digests`` is updated in place. Previously seen lines get length 0 and no signatures.
    """
    normalized = normalize_lines(lines)
    raw_bytes, offsets = text_bytes(normalized)
    hashes = (
        blake2b(raw_bytes[start:end], digest_size=8).digest()
        for start, end in pairwise(offsets.tolist())
    )
    digests = np.frombuffer(b"".join(hashes), "<i8")
    if seen_digests is not None:
        is_duplicate = []
        for digest in digests.tolist():
            is_duplicate.append(digest in seen_digests)
            seen_digests.add(digest)
        normalized = pc.if_else(pa.array(is_duplicate, pa.bool_()), "", normalized)
    return struct_of(
        digest=digests,
        length=pc.utf8_length(normalized),
        signatures=compute_line_signatures(normalized, percent),
    )


def _fetch_lines(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    line_refs = F.collect_list(F.struct("id", "origin.line_no")).alias("places")
    refs_by_doc = materialize(wanted.groupBy("origin.row_key").agg(line_refs))
    hashed_df = docs.withColumn("text_hash", row_key().text_hash)
    prefiltered_df, _ = split_by_bloom_filter(
        hashed_df, refs_by_doc.select("row_key.text_hash"), "text_hash"
    )

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "places", lambda ref: ref.withField("line", lines[ref.line_no])
        )

    return (
        join_by_row_key(prefiltered_df, refs_by_doc)
        .select(F.inline_outer(_with_lines(select_lines)))
        .select(
            "id", map_texts(normalize_lines, "string", F.col("line")).alias("content")
        )
    )


class _LineMatcher:
    """Matches a line against buffered lines using a vectorized bigram filter, then pairwise checks.

    Pairwise checks are batched across all matchers that share the same ``tests``.
    """

    def __init__(
        self,
        percent: int,
        contents: Sequence[pa.Scalar],
        tests: EditTests | None = None,
    ) -> None:
        self._percent = percent
        self._tests = tests or EditTests(percent)
        self._lines = [Line(content.as_py()) for content in contents]
        self._counts = BigramCounts(self._lines) if len(self._lines) > 1 else None

    def similar_to(self, content: pa.Scalar) -> Callable[[int], bool | LazyMatch]:
        line = Line(content.as_py())
        is_candidate = (
            self._counts.may_be_like(line, self._percent) if self._counts else [True]
        )
        return lambda index: is_candidate[index] and self._tests.ask(
            line, self._lines[index]
        )
