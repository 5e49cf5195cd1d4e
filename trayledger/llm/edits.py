"""Exact edit-distance similarity checks for pairs of lines, run inside Spark tasks.

Spark's ``levenshtein`` is quadratic in the line length, even for near-duplicates. This module
accepts those in roughly linear time and computes the distance only when cheaper bounds are
inconclusive. Pairs of typical length are cheaper still when batched through `are_alike`.
"""

from collections.abc import Iterable, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trayledger.llm.words import sizes_to_bounds, run_starts

_PIECE_CHARS = 5
_COLUMNS_BETWEEN_CHECKS = 64
_BIGRAM_BUCKETS = 1_024
_LEAST_PAIRS_TOGETHER = 6
_LONGEST_LINE_TOGETHER = 4_000
_CHARS_TOGETHER = 1 << 19
_STRETCH_CHARS = 64


class Line(NamedTuple):
    """A normalised line: words joined by single spaces."""

    text: str

    def is_like(self, other: "Line", percent: int) -> bool:
        """Return whether edit similarity, relative to the longer line, is at least ``percent``."""
        a, b = self.text, other.text
        budget = max(len(a), len(b)) * (100 - percent) // 100
        return _passes_piece_filter(a, b, budget) and within_edit_distance(a, b, budget)


class LazyMatch:
    """A deferred result that is truthy if two lines are similar. First use runs pending checks."""

    __slots__ = ("_tests", "alike", "pair")

    def __init__(self, tests: "EditTests", pair: tuple[Line, Line]) -> None:
        self._tests, self.pair = tests, pair
        self.alike: bool | None = None

    def __bool__(self) -> bool:
        if self.alike is None:
            self._tests.settle()
        return self.alike


class EditTests:
    """A queue of edit-distance checks, evaluated as a batch once any result is needed."""

    def __init__(self, percent: int) -> None:
        self._percent = percent
        self._waiting: list[LazyMatch] = []

    def ask(self, a: Line, b: Line) -> LazyMatch:
        """Queue a pair for comparison and return its deferred result."""
        self._waiting.append(lazy_match := LazyMatch(self, (a, b)))
        return lazy_match

    def settle(self) -> None:
        """Evaluate all pending pairs."""
        pending, self._waiting = self._waiting, []
        results = are_alike([lazy_match.pair for lazy_match in pending], self._percent)
        for lazy_match, is_similar in zip(pending, results):
            lazy_match.alike = is_similar


def are_alike(pairs: Sequence[tuple[Line, Line]], percent: int) -> list[bool]:
    """Return the `Line.is_like` result for each pair, batching pairs of similar length."""
    lengths = np.array(
        [(len(a.text), len(b.text)) for a, b in pairs], np.int64
    ).reshape(-1, 2)
    shorter, longer = np.sort(lengths).T
    budgets = longer * (100 - percent) // 100
    is_similar = np.zeros(len(pairs), bool)
    is_pending = longer - shorter <= budgets
    rows = np.flatnonzero(is_pending & (longer <= _LONGEST_LINE_TOGETHER))
    rows = rows[np.argsort(longer[rows])]
    batch_starts = np.flatnonzero(
        run_starts(np.cumsum(longer[rows]) // _CHARS_TOGETHER)
    )
    for batch in np.split(rows, batch_starts):
        if len(batch) >= _LEAST_PAIRS_TOGETHER:
            texts = (
                sorted((pairs[i][0].text, pairs[i][1].text), key=len) for i in batch
            )
            is_similar[batch], is_pending[batch] = _ukkonen_within_budget(
                *zip(*texts), budgets[batch]
            )
    for i in np.flatnonzero(is_pending):
        is_similar[i] = Line.is_like(*pairs[i], percent)
    return is_similar.tolist()


def _ukkonen_within_budget(
    shorter: Sequence[str], longer: Sequence[str], budgets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the pairs within their edit budgets and of the few left undecided.

    Uses Ukkonen's algorithm (1985): for each edit count, track the furthest position in the
    shorter text reachable on every diagonal. Distances never decrease along a diagonal, so it is
    safe to extend one past the end of a text.
    """
    pad_size = budgets.max() + _STRETCH_CHARS + 1
    chars_a, bounds_a = _concat_code_points(
        shorter, "\n", np.full(pad_size, -1, np.int32)
    )
    chars_b, bounds_b = _concat_code_points(
        longer, "\t", np.full(pad_size, -2, np.int32)
    )
    windows = [
        sliding_window_view(chars, _STRETCH_CHARS) for chars in (chars_a, chars_b)
    ]
    ends = bounds_a[1:] - 1
    shifts = bounds_b - bounds_a
    target_diags = np.diff(shifts)

    def extend_matches(pos_a: np.ndarray, pos_b: np.ndarray) -> None:
        active = np.flatnonzero(chars_a.take(pos_a) == chars_b.take(pos_b))
        i, j = pos_a[active], pos_b[active]
        # Most matches are coincidental and end quickly, so try single characters before windows.
        for _ in range(4):
            i, j = i + 1, j + 1
            pos_a[active] = i
            matching = np.flatnonzero(chars_a.take(i) == chars_b.take(j))
            active = active[matching]
            i = i[matching]
            j = j[matching]
        while len(active):
            is_mismatch = windows[0][i] != windows[1][j]
            is_mismatch[:, -1] = True
            steps = is_mismatch.argmax(axis=1)
            i, j = i + steps, j + steps
            pos_a[active] = i
            matching = steps == _STRETCH_CHARS - 1
            active = active[matching]
            i = i[matching]
            j = j[matching]

    within_budget = np.zeros(len(budgets), bool)
    pending = np.arange(len(budgets))
    frontier = bounds_a[:-1, None].copy()
    min_diag = 0
    edits = 0
    while len(pending) >= _LEAST_PAIRS_TOGETHER:
        # Prune diagonals that cannot reach the target diagonal with the remaining edits.
        target = target_diags[pending]
        remaining = budgets[pending] - edits
        first_diag = max((target - remaining).min(), min_diag)
        frontier = np.ascontiguousarray(
            frontier[
                :, first_diag - min_diag : (target + remaining).max() - min_diag + 1
            ]
        )
        pos_b = frontier + shifts[pending, None]
        pos_b += np.arange(first_diag, first_diag + frontier.shape[1])
        extend_matches(frontier.ravel(), pos_b.ravel())
        target_pos = frontier[
            np.arange(len(pending)), np.minimum(target, edits) - first_diag
        ]
        within_budget[pending] = reached_end = (target <= edits) & (
            target_pos >= ends[pending]
        )
        if not (is_pending := ~reached_end & (remaining > 0)).all():
            pending = pending[is_pending]
            frontier = frontier[is_pending]
        frontier = _advance_diagonals(frontier)
        min_diag = first_diag - 1
        edits = edits + 1
    return within_budget, np.isin(np.arange(len(budgets)), pending)


def _concat_code_points(
    texts: Sequence[str], terminator: str, padding: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to each text and return the padded code points and the text bounds."""
    code_points = np.frombuffer(
        terminator.join([*texts, ""]).encode("utf-32-le"), np.int32
    )
    return np.concatenate([code_points, padding]), sizes_to_bounds(
        np.array([len(text) + 1 for text in texts])
    )


def _advance_diagonals(frontier: np.ndarray) -> np.ndarray:
    """Return each diagonal's furthest position after one insertion, substitution or deletion."""
    expanded = np.zeros((len(frontier), frontier.shape[1] + 2), frontier.dtype)
    advanced = frontier + 1
    expanded[:, 2:] = frontier
    np.maximum(expanded[:, 1:-1], advanced, out=expanded[:, 1:-1])
    np.maximum(expanded[:, :-2], advanced, out=expanded[:, :-2])
    return expanded


class BigramCounts:
    """Per-line character bigram counts, used to prefilter pairs.

    An edit removes at most two bigrams from a line, so lines that share too few cannot be similar.
    Bigrams are hashed into buckets, and collisions can only cause false positives.
    """

    def __init__(self, lines: Sequence[Line]) -> None:
        self._lengths = np.array([len(line.text) for line in lines])
        self._counts = np.stack([_count_bigrams(line.text) for line in lines])

    def may_be_like(self, line: Line, percent: int) -> list[bool]:
        """Return one flag per counted line, false only if `Line.is_like` would be false."""
        longer = np.maximum(self._lengths, len(line.text))
        shared = np.minimum(self._counts, _count_bigrams(line.text)).sum(
            axis=1, dtype=np.int32
        )
        return (longer - 1 - shared <= 2 * (longer * (100 - percent) // 100)).tolist()


def _count_bigrams(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
    buckets = (code_points[:-1] * 37 + code_points[1:]) & (_BIGRAM_BUCKETS - 1)
    return np.bincount(buckets, minlength=_BIGRAM_BUCKETS).astype(np.int32)


def _passes_piece_filter(a: str, b: str, budget: int) -> bool:
    """Check that at most ``budget`` fixed-size pieces of ``a`` have no nearby match in ``b``.

    There are no false negatives: an edit changes at most one piece and shifts the others by at
    most one position.
    """
    if abs(len(a) - len(b)) > budget:
        return False
    mismatches = 0
    for start in range(0, len(a), _PIECE_CHARS):
        end = start + _PIECE_CHARS
        if (
            b.find(a[start:end], start - budget if start > budget else 0, end + budget)
            < 0
        ):
            mismatches += 1
            if mismatches > budget:
                return False
    return True


def within_edit_distance(a: str, b: str, budget: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``budget``."""
    if abs(len(a) - len(b)) > budget:
        return False
    return _edit_distance_upper_bound(a, b) <= budget or _myers_within_budget(
        *_strip_common_affixes(a, b), budget
    )


def _edit_distance_upper_bound(a: str, b: str) -> int:
    """Compute an upper bound by greedily aligning words and replacing each span that differs."""
    words_a, words_b = a.split(" "), b.split(" ")
    edits = i = j = 0
    while i < len(words_a) or j < len(words_b):
        if i < len(words_a) and j < len(words_b) and words_a[i] == words_b[j]:
            i, j = i + 1, j + 1
            continue
        next_i, next_j = _find_resync_positions(words_a, words_b, i, j)
        replace_cost = max(
            len(" ".join(words_a[i:next_i])), len(" ".join(words_b[j:next_j]))
        )
        edits += replace_cost + (next_i == i or next_j == j)
        i, j = next_i, next_j
    return edits


def _find_resync_positions(
    words_a: list[str], words_b: list[str], i: int, j: int
) -> tuple[int, int]:
    """Return the positions of the nearest shared word bigram, or the list ends if there is none."""
    seen_a: dict[tuple, int] = {}
    seen_b: dict[tuple, int] = {}
    for step in count():
        bigrams = tuple(words_a[i + step : i + step + 2]), tuple(
            words_b[j + step : j + step + 2]
        )
        seen_a.setdefault(bigrams[0], i + step)
        seen_b.setdefault(bigrams[1], j + step)
        for bigram in bigrams:
            if bigram in seen_a and bigram in seen_b:
                return seen_a[bigram], seen_b[bigram]


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    prefix_len = _common_prefix_length(a, b)
    suffix_len = _common_prefix_length(a[prefix_len:][::-1], b[prefix_len:][::-1])
    return a[prefix_len : len(a) - suffix_len], b[prefix_len : len(b) - suffix_len]


def _common_prefix_length(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
        )
    return low


def _myers_within_budget(a: str, b: str, budget: int) -> bool:
    """Check the edit distance against ``budget`` with Myers' bit-parallel algorithm (1999).

    Python integers serve as bit vectors spanning a whole matrix column. Distances never decrease
    along a diagonal, so the scan exits early once the final cell's diagonal exceeds the budget.
    """
    rows, columns = sorted((a, b), key=len, reverse=True)
    code_points = np.frombuffer(rows.encode("utf-32-le"), np.uint32)
    match_masks = {
        char: int.from_bytes(
            np.packbits(code_points == ord(char), bitorder="little"), "little"
        )
        for char in set(columns)
    }
    full_mask = (1 << len(rows)) - 1
    if _count_lcs_unmatched(map(match_masks.get, columns), full_mask) > budget:
        return False
    vert_pos, vert_neg = full_mask, 0

    def get_diagonal_distance(column: int) -> int:
        prefix_mask = (1 << (column + len(rows) - len(columns))) - 1
        return (
            column
            + (vert_pos & prefix_mask).bit_count()
            - (vert_neg & prefix_mask).bit_count()
        )

    for column, char in enumerate(columns):
        if (
            column % _COLUMNS_BETWEEN_CHECKS == 0
            and get_diagonal_distance(column) > budget
        ):
            return False
        match_mask = match_masks[char]
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | (diag_zero | vert_pos) ^ full_mask) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | (diag_zero | horiz_pos) ^ full_mask) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return get_diagonal_distance(len(columns)) <= budget


def _count_lcs_unmatched(columns: Iterable[int], full_mask: int) -> int:
    """Count the rows outside a longest common subsequence, given each column's match bitmask.

    Each such row needs an edit, so this is a lower bound on the edit distance. It takes a quarter
    of the operations needed for the exact distance.
    """
    unmatched = full_mask
    for match_mask in columns:
        matched = unmatched & match_mask
        unmatched = (unmatched + matched) | (unmatched ^ matched)
    return (unmatched & full_mask).bit_count()
