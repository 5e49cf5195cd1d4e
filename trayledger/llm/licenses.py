"""License notice detection using an exact set-similarity join of text blocks and templates.

Applies the PPJoin filters (Xiao et al., 2008) to containment. They only prune pairs that cannot
reach the threshold, so the result is the same as comparing every block with every template.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayledger.llm.documents import map_texts, struct_of, text_or_empty
from trayledger.llm.notices import PHRASES, TEMPLATES
from trayledger.llm.words import ALPHANUMERIC, Hashes, Words, as_lists, find
from trayledger.storage.scratch import materialize

TOKEN_WORDS = 3
_MAX_TEMPLATE_WORDS = 2_000_000
_MATCHES_TYPE = "array<struct<word: bigint, entry: bigint>>"
_SCAN_SCHEMA = f"n_words bigint, phrases {_MATCHES_TYPE}, tokens {_MATCHES_TYPE}"


class _Templates:
    """Templates encoded as sets of token ids, which index into a sorted vocabulary."""

    def __init__(self, texts_by_label: Mapping[str, Sequence[str]]) -> None:
        self.labels = [label for label, texts in texts_by_label.items() for _ in texts]
        words = _hash_words(
            [text for texts in texts_by_label.values() for text in texts]
        )
        if not self.labels or words.sizes.min() < TOKEN_WORDS:
            raise ValueError(
                f"give at least one template, each of {TOKEN_WORDS} words or more"
            )
        if len(words.values) > _MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"templates are broadcast, and may have {_MAX_TEMPLATE_WORDS} words"
            )
        tokens = words.ngrams(TOKEN_WORDS)
        self.vocabulary, token_ids = np.unique(tokens.values, return_inverse=True)
        self.sets = [np.unique(ids) for ids in np.split(token_ids, tokens.bounds[1:-1])]
        self.longest = int(words.sizes.max())


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    percent: int = 80,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``phrases`` and ``notices`` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A token
    is a word trigram. ``phrases`` lists the ``word`` position and ``label`` of every phrase match.
    Blocks are twice as long as the longest template and overlap by half, so every notice fits
    entirely within a block. ``notices`` lists the starting ``word``, ``label`` and ``containment``
    of every block that contains at least ``percent`` percent of a template's tokens.

    Texts are scanned in full, and null or empty texts have no words. Duplicate rows and rows with
    null ids each get their own output row. Other columns are ignored. Empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    template_index = _Templates(templates)
    scan_fn = partial(_scan, _hash_words(list(phrases)), template_index.vocabulary)
    scan_result = map_texts(scan_fn, _SCAN_SCHEMA, text_or_empty()).alias("scanned")
    indexed_df = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", scan_result
    )
    scanned_df = materialize(indexed_df.select("row", "doc_id", "scanned.*"))
    notice = F.struct(
        (F.col("block") * template_index.longest).alias("word"), "label", "containment"
    )
    notices = (
        _match_blocks_to_templates(
            scanned_df.select("row", F.inline("tokens")), template_index, percent
        )
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(notice)).alias("notices"))
    )
    phrase_labels = F.lit(list(phrases.values())).cast("array<string>")

    def label_match(match: Column) -> Column:
        return F.struct(
            match.word.alias("word"), phrase_labels[match.entry].alias("label")
        )

    return scanned_df.join(notices, "row", "left").select(
        "doc_id",
        "n_words",
        F.transform("phrases", label_match).alias("phrases"),
        F.coalesce("notices", F.array()).alias("notices"),
    )


def _match_blocks_to_templates(
    tokens: DataFrame, templates: _Templates, percent: int
) -> DataFrame:
    """Join blocks to templates on the templates' rarest tokens, then verify on the full sets."""
    spark = tokens.sparkSession
    ranks = _rank_tokens_by_frequency(tokens, len(templates.vocabulary))
    ranks_df = spark.createDataFrame(
        pa.table({"entry": np.arange(len(ranks)), "rank": ranks})
    )
    ranked_sets = [np.sort(ranks[token_ids]) for token_ids in templates.sets]
    templates_df = spark.createDataFrame(
        pa.table(
            {
                "template": range(len(ranked_sets)),
                "label": templates.labels,
                "set": ranked_sets,
            }
        )
    ).withColumn("needed", F.ceil(F.size("set") * percent / 100).cast("int"))
    # Prefix filter: a block with none of a template's prefix tokens cannot reach the threshold.
    prefix = F.slice("set", 1, F.size("set") - F.col("needed") + 1)
    prefixes = templates_df.select(
        "template", "needed", F.explode(prefix).alias("rank")
    )

    start_block, end_block = (
        F.floor((F.col("word") + offset) / templates.longest)
        for offset in (0, TOKEN_WORDS - 1)
    )
    containing_blocks = F.sequence(F.greatest(end_block - 1, F.lit(0)), start_block)
    blocks = (
        tokens.join(F.broadcast(ranks_df), "entry")
        .withColumn("block", F.explode(containing_blocks))
        .groupBy("row", "block")
        .agg(F.array_sort(F.collect_set("rank")).alias("ranks"))
    )
    length_filter = F.size("ranks") >= F.col("needed")
    positional_filter = F.size("ranks") - F.col("position") >= F.col("needed")
    return (
        blocks.select("*", F.posexplode("ranks").alias("position", "rank"))
        .join(F.broadcast(prefixes), "rank")
        .filter(length_filter & positional_filter)
        .dropDuplicates(["row", "block", "template"])
        .join(F.broadcast(templates_df.drop("needed")), "template")
        .withColumn("common", F.size(F.array_intersect("ranks", "set")))
        .filter("common >= needed")
        .select(
            "row",
            "block",
            "label",
            (F.col("common") / F.size("set")).alias("containment"),
        )
    )


def _rank_tokens_by_frequency(tokens: DataFrame, size: int) -> np.ndarray:
    """Rank template tokens by corpus frequency, rarest first."""
    counts_table = tokens.groupBy("entry").count().toArrow()
    counts = np.zeros(size, np.int64)
    counts[counts_table["entry"].to_numpy()] = counts_table["count"].to_numpy()
    return np.argsort(np.argsort(counts, kind="stable"))


def _hash_words(texts: Sequence[str]) -> Hashes:
    return Words(pa.array(texts, pa.string()), ALPHANUMERIC).hashes()


def _scan(phrases: Hashes, vocabulary: np.ndarray, texts: pa.Array) -> pa.Array:
    """Locate phrases and template tokens in each text. Other tokens cannot affect containment."""
    words = Words(texts, ALPHANUMERIC).hashes()
    tokens = words.ngrams(TOKEN_WORDS)
    return struct_of(
        n_words=words.sizes,
        phrases=_build_match_lists(words.bounds, *_find_phrases(words, phrases)),
        tokens=_build_match_lists(tokens.bounds, *find(tokens.values, vocabulary)),
    )


def _find_phrases(words: Hashes, phrases: Hashes) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted start positions of phrase matches in the batch, and their phrase ids."""
    matches = [np.zeros((2, 0), np.int64)]
    for phrase_id in np.flatnonzero(phrases.sizes):
        phrase = phrases.of(phrase_id)
        starts = np.flatnonzero(words.values == phrase[0])
        text_ends = words.bounds[np.searchsorted(words.bounds, starts, side="right")]
        starts = starts[starts + len(phrase) <= text_ends]
        starts = starts[
            (words.values[starts[:, None] + np.arange(len(phrase))] == phrase).all(1)
        ]
        matches.append(np.stack([starts, np.full(len(starts), phrase_id)]))
    positions, phrase_ids = np.hstack(matches)
    order = np.argsort(positions, kind="stable")
    return positions[order], phrase_ids[order]


def _build_match_lists(
    text_offsets: np.ndarray, positions: np.ndarray, entries: np.ndarray
) -> pa.Array:
    match_offsets = np.searchsorted(positions, text_offsets)
    relative_positions = positions - np.repeat(
        text_offsets[:-1], np.diff(match_offsets)
    )
    return as_lists(struct_of(word=relative_positions, entry=entries), match_offsets)
