"""Tests for word and n-gram hashing and edit distance, checked against pure-Python references."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import ascii_lower, replace_words, generate_text, split_words
from trayledger.llm.edits import within_edit_distance
from trayledger.llm.words import LOWER_CASE, Words, slice_by_bytes

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "é", "É", " ", "\n", "\x00", " ", "abcdefgh", "12345678"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=12).map("".join),
    min_size=1,
    max_size=8,
)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    hashed = (
        Words(pa.array(["skipped", *texts], pa.string())[1:], LOWER_CASE)
        .hashes()
        .ngrams(n)
    )
    tokenized = [split_words(ascii_lower(text)) for text in texts]
    expected_ngrams = [
        [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        for words in tokenized
    ]
    assert hashed.sizes.tolist() == list(map(len, expected_ngrams))
    pairs = set(zip(sum(expected_ngrams, []), hashed.values.tolist(), strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_slices_cover_batch_in_order():
    texts = pa.array(["a" * size for size in (0, 7, 30, 0, 0, 4, 4, 4)])
    chunks = [texts[row_slice].to_pylist() for row_slice in slice_by_bytes(texts, 10)]
    assert sum(chunks, []) == texts.to_pylist()
    assert len(chunks) == 3


@settings(deadline=None, max_examples=1_000)
@given(st.text("ab é🙂", max_size=150), st.text("ab é🙂", max_size=150))
def test_within_edit_distance_is_exact_at_threshold(a, b):
    distance = edit_distance(a, b)
    assert within_edit_distance(a, b, distance)
    assert not within_edit_distance(a, b, distance - 1)


def test_within_edit_distance_is_exact_for_replaced_words():
    for seed in range(10):
        text = generate_text(seed, 60)
        variant = replace_words(text, 2, 20 + seed, 57, tag=seed)
        distance = edit_distance(text, variant)
        assert within_edit_distance(text, variant, distance)
        assert not within_edit_distance(text, variant, distance - 1)


def test_within_edit_distance_avoids_quadratic_time_on_long_near_duplicates():
    text = generate_text("long", 300_000)
    assert within_edit_distance(
        text, replace_words(text, *range(5, 300_000, 1_000)), len(text) // 10
    )
