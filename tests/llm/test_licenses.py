"""Test the license scan against a brute-force comparison of every block with every template."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparison import to_multiset, values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    write_data_folder,
    make_documents_df,
    replace_words,
    make_docs,
    generate_text,
    read_document_rows,
)
from trayledger.llm.licenses import scan_licenses
from trayledger.llm.notices import PHRASES, TEMPLATES
from trayledger.llm.queries import license_labels


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def word_trigrams(words: list[str]) -> set[tuple]:
    return set(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize("percent", [35, 80, 100])
def test_candidate_filters_keep_all_matching_blocks(spark, percent):
    rng = Random(10)

    def random_text(num_words: int) -> str:
        return " ".join(rng.choices("abc", weights=(5, 2, 1), k=num_words))

    templates = {f"t{n}": [random_text(rng.randint(3, 20))] for n in range(12)}
    texts = [random_text(rng.randrange(120)) for _ in range(150)]
    stride = max(len(split(text)) for (text,) in templates.values())
    expected = Counter()
    for doc_id, words in enumerate(map(split, texts)):
        for start in range(0, len(words), stride):
            block_ngrams = word_trigrams(words[start : start + 2 * stride])
            for label, (template,) in templates.items():
                template_ngrams = word_trigrams(split(template))
                if 100 * len(template_ngrams & block_ngrams) >= percent * len(
                    template_ngrams
                ):
                    expected[
                        doc_id,
                        start,
                        label,
                        round(
                            len(template_ngrams & block_ngrams) / len(template_ngrams),
                            9,
                        ),
                    ] += 1
    actual = scan_licenses(
        make_documents_df(spark, make_docs(texts)), templates, {}, percent
    )
    assert len(expected) > 100
    assert to_multiset(actual.select("doc_id", F.inline("notices"))) == expected


def test_phrase_detection_matches_reference_on_sample_and_edge_cases(
    spark, sample_data, tmp_path
):
    texts = [
        "CC-BY cc_by\ncc",
        "by écc by",
        "all rights",
        "reserved",
        f"{LONG_TEXT} (cc) by",
    ]
    rows = (
        read_document_rows(sample_data / "sf0.01")
        + make_docs(texts, 10_000)
        + EDGE_CASE_ROWS
    )

    def build_expected_row(row: dict) -> tuple:
        words = split(row["text"])
        matches = [
            (offset, label)
            for phrase, label in (
                (phrase.split(), label) for phrase, label in PHRASES.items()
            )
            for offset in range(len(words))
            if words[offset : offset + len(phrase)] == phrase
        ]
        offsets = [offset for offset, _ in matches]
        labels = sorted({label for _, label in matches})
        offset_bounds = min(offsets, default=None), max(offsets, default=None)
        return row["doc_id"], len(words), len(matches), *offset_bounds, ",".join(labels)

    actual = license_labels(spark, write_data_folder(tmp_path, rows))
    assert to_multiset(actual.drop("labels", "score")) == Counter(
        map(build_expected_row, rows)
    )


def test_reworded_and_wrapped_notices_are_labelled(spark, tmp_path):
    wrapped_notice = replace_words(TEMPLATES["mit"][1], 20).replace(", ", ",\n * ")
    texts = [
        f"{generate_text(1, 70)}\n/* {wrapped_notice} */\n{generate_text(2, 70)}",
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under CC BY-NC 4.0. All rights reserved.",
        generate_text(3, 200),
    ]
    actual = license_labels(spark, write_data_folder(tmp_path, make_docs(texts)))
    assert values(actual, "doc_id", "labels", "score") == [
        (0, "mit", pytest.approx(0.93, abs=0.01)),
        (1, "gpl,gpl-3.0", 1.0),
        (2, "cc-by,cc-by-nc,reserved", 1.0),
        (3, "", 0.0),
    ]
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(make_documents_df(spark, []), {"short": ["two words"]})
