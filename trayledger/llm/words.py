"""Splitting batches of texts into hashed words and n-grams, inside tasks.

Everything works on the UTF-8 bytes of an Arrow array, so no Python object is made per word.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 19
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _make_translation_table(
    separators: str, source: str = "", target: str = ""
) -> bytes:
    return bytes.maketrans(
        (separators + source).encode(), (" " * len(separators) + target).encode()
    )


# Byte translations that say where words end and which characters count as the same.
_NOT_ALPHANUMERIC = "".join(c for c in map(chr, range(128)) if not c.isalnum())
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
CASE_SENSITIVE = _make_translation_table(string.whitespace)
LOWER_CASE = _make_translation_table(string.whitespace, _UPPER, _LOWER)
ALPHANUMERIC = _make_translation_table(_NOT_ALPHANUMERIC, _UPPER, _LOWER)
DIGITS_NORMALIZED = _make_translation_table(
    _NOT_ALPHANUMERIC, _UPPER + string.digits, _LOWER + "0" * 10
)


class Hashes(NamedTuple):
    """A run of 64-bit hashes per text: those of text i are ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text's run."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text of each hash."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def of(self, text: int) -> np.ndarray:
        """The run of one text."""
        return self.values[self.bounds[text] : self.bounds[text + 1]]

    def ngrams(self, n: int) -> "Hashes":
        """One hash for every ``n`` consecutive ones. A shorter run has none."""
        windows = rolling_hash(self.values, n)
        count = len(windows)
        inside = np.ones(count, bool)
        straddling = (self.bounds[:, None] - np.arange(1, n)).ravel()
        inside[straddling[(straddling >= 0) & (straddling < count)]] = False
        sizes = np.maximum(self.sizes - n + 1, 0)
        return Hashes(splitmix64(windows[inside], n), sizes_to_bounds(sizes))

    def counted(self, bits: int) -> tuple["Hashes", np.ndarray]:
        """Each text's distinct hashes, cut to at most 40 bits and sorted, and their counts."""
        keyed = np.sort(
            self.owners.view(np.uint64) << bits | self.values >> (64 - bits)
        )
        firsts = np.flatnonzero(run_starts(keyed))
        distinct = Hashes(
            keyed[firsts] & (2**bits - 1), np.searchsorted(firsts, self.bounds)
        )
        return distinct, np.diff(firsts, append=len(keyed))

    def digests(self, seed: int = 0) -> np.ndarray:
        """One hash of each text's whole run, in which order counts."""
        places = positions_within_runs(self.sizes).astype(np.uint64)
        return run_sums(
            splitmix64(self.values ^ (places * _HASH_MULTIPLIER), seed), self.bounds
        )


def rolling_hash(values: np.ndarray, n: int) -> np.ndarray:
    """One number for every ``n`` consecutive 64-bit values, in which their order counts."""
    count = max(len(values) - n + 1, 0)
    windows = values[:count].copy()
    for step in range(1, n):
        windows *= _HASH_MULTIPLIER
        windows += values[step : step + count]
    return windows


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Mix the bits of 64-bit values, one to one, with the finalizer of SplitMix64."""
    mixed = values + np.uint64(int(_HASH_MULTIPLIER) * (seed + 1) % 2**64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """For consecutive runs of these sizes, the position of each element within its run."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before them."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run, 0 for an empty one."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = bounds[1:] > bounds[:-1]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return sums


def slice_by_bytes(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about so many bytes, to keep work arrays small."""
    starts = sizes_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = [0, *(np.flatnonzero(np.diff(starts // size)) + 1).tolist(), len(texts)]
    return map(slice, cuts[:-1], cuts[1:])


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts joined, and their bounds. A null text is empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(filled):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]


class Words:
    """Where the words of some texts lie, once their bytes are translated by an alphabet."""

    def __init__(self, texts: pa.Array, alphabet: bytes) -> None:
        joined, text_bounds = text_bytes(texts)
        data = np.frombuffer(joined.translate(alphabet) + b" " * 8, np.uint8)
        in_word = data != _SPACE
        after_word = np.concatenate([[False], in_word[:-1]])
        continues = in_word & after_word
        continues[text_bounds] = False
        self._starts = np.flatnonzero(in_word ^ continues)
        self._ends = np.flatnonzero(after_word ^ continues)
        self._bounds = np.searchsorted(self._starts, text_bounds)
        self._eight_bytes_at = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def byte_lengths(self) -> np.ndarray:
        """The length of each word."""
        return self._ends - self._starts

    def hashes(self, stem_bytes: int | None = None) -> Hashes:
        """The hash of each word, or of its stem of so many bytes, taken eight bytes at a time."""
        starts = self._starts
        ends = np.minimum(self._ends, starts + stem_bytes) if stem_bytes else self._ends
        hashes = self._hash_pieces(starts, ends)
        long = np.flatnonzero(ends - starts > 8)
        more = (ends[long] - starts[long] - 1) // 8
        at = np.repeat(starts[long], more) + 8 * (positions_within_runs(more) + 1)
        later_pieces = splitmix64(self._hash_pieces(at, np.repeat(ends[long], more)))
        hashes[long] += run_sums(later_pieces, sizes_to_bounds(more))
        return Hashes(splitmix64(hashes, stem_bytes or 0), self._bounds)

    def _hash_pieces(self, starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        left = word_ends - starts
        pieces = self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        return splitmix64(pieces) ^ left.view(np.uint64)


def code_points(texts: pa.Array) -> Hashes:
    """The characters of each text, as numbers from which n-grams can be hashed."""
    wide = text_bytes(texts)[0].decode().encode("utf-32-le")
    sizes = pc.utf8_length(texts).fill_null(0).to_numpy()
    return Hashes(
        np.frombuffer(wide, np.uint32).astype(np.uint64), sizes_to_bounds(sizes)
    )


def find(values: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the values that are in a sorted vocabulary, and their places in it."""
    if not len(vocabulary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = np.searchsorted(vocabulary, values) % len(vocabulary)
    found = np.flatnonzero(vocabulary[places] == values)
    return found, places[found]


def as_lists(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """One Arrow list per run."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
