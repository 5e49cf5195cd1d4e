"""Count tokens with a public byte-level BPE vocabulary."""

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from trayledger.llm.documents import text_or_empty
from trayledger.llm.words import run_starts, run_sums, slice_by_bytes, text_bytes

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_RUN_LENGTH = 10_000
_SLICE_BYTES = 2 << 20
# Match the tokenizer's definition of whitespace: Python's also includes four ASCII separators.
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_RUN = re.compile(
    rf"(?<!{_WHITESPACE_PATTERN})({_WHITESPACE_PATTERN}{{{MAX_RUN_LENGTH},}})(?={_WHITESPACE_PATTERN}|\Z)"
)
_SELF_CONTAINED_PATTERN = r"(?s)^ .*[!-~]$"


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary in tiktoken format, serialized with the job so executors don't need the file."""

    version: str
    ranks: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load ``<name>.tiktoken`` from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        The version combines the name with a digest of the file, so it changes with the vocabulary.
        """
        ranks = (
            Path(folder or os.environ["TOKENIZER_DIR"]) / f"{name}.tiktoken"
        ).read_bytes()
        return cls(f"{name}@{hashlib.sha256(ranks).hexdigest()[:8]}", ranks)


def token_count(tokenizer: Tokenizer) -> Column:
    """Return the full text's token count, or 0 if null. Special tokens are encoded as plain text.

    The count is exact regardless of the length of the text or of any unbroken run in it.
    """

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(tokenizer)
        for texts in batches:
            counts = [
                counter.count(texts[chunk])
                for chunk in slice_by_bytes(texts, _SLICE_BYTES)
            ]
            pa.default_memory_pool().release_unused()
            yield pa.array(np.concatenate(counts))
        # Python workers are reused across jobs, so release the vocabulary's memory explicitly.
        del counter
        pa.system_memory_pool().release_unused()

    return count_tokens(F.make_valid_utf8(text_or_empty()))


class TokenCounter:
    """Count tokens within a task, encoding each distinct word in a batch only once.

    No token spans a visible character and a following space, so texts can safely be split there.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        entries = map(bytes.split, tokenizer.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        make_encoding = partial(
            tiktoken.Encoding,
            tokenizer.version,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._encode = make_encoding(pat_str=SPLIT_PATTERN).encode_ordinary
        self._unsplit = cache(partial(make_encoding, pat_str=r"(?s).+"))
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pieces, offsets = _split_before_spaces(texts)
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary
        is_batchable = np.asarray(
            pc.match_substring_regex(distinct, _SELF_CONTAINED_PATTERN)
        )
        is_batchable &= pc.binary_length(distinct).to_numpy() <= MAX_RUN_LENGTH
        batch = distinct.filter(is_batchable)
        counts = np.zeros(len(distinct), np.int64)
        counts[is_batchable] = np.concatenate(
            [self._count_joined(batch[s]) for s in slice_by_bytes(batch)]
        )
        counts[~is_batchable] = [
            self._count_alone(piece)
            for piece in distinct.filter(~is_batchable).to_pylist()
        ]
        return run_sums(counts[dict_encoded.indices.to_numpy()], offsets)

    def _count_joined(self, pieces: pa.Array) -> np.ndarray:
        raw_bytes, offsets = text_bytes(pieces)
        token_ends = np.cumsum(self._token_bytes[self._encode(raw_bytes.decode())])
        return np.diff(np.searchsorted(token_ends, offsets, side="right"))

    def _count_alone(self, piece: str) -> int:
        """Count a piece's tokens. Long whitespace runs skip the split regex to avoid a stack overflow."""
        parts = (
            _LONG_WHITESPACE_RUN.split(piece)
            if len(piece) > MAX_RUN_LENGTH
            else [piece]
        )
        n_whitespace_tokens = sum(
            len(self._unsplit().encode_ordinary(run)) for run in parts[1::2]
        )
        return n_whitespace_tokens + sum(len(self._encode(part)) for part in parts[::2])


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    raw_bytes, offsets = text_bytes(texts)
    data = np.frombuffer(raw_bytes, np.uint8)
    spaces = np.flatnonzero(data[1:] == ord(" ")) + 1
    word_ends = spaces[(data[spaces - 1] >= ord("!")) & (data[spaces - 1] <= ord("~"))]
    splits = np.insert(word_ends, np.searchsorted(word_ends, offsets), offsets)
    splits = splits[run_starts(splits)]
    buffers = pa.py_buffer(splits), pa.py_buffer(raw_bytes)
    return pa.LargeStringArray.from_buffers(len(splits) - 1, *buffers), np.searchsorted(
        splits, offsets
    )
