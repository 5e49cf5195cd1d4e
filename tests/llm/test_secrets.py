"""Tests for secret scanning, checked against reference regexes. All credentials are fake."""

import hashlib
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparison import to_multiset, values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    write_data_folder,
    make_doc,
    make_documents_df,
    make_docs,
    read_document_rows,
)
from trayledger.llm.queries import secret_spans
from trayledger.llm.secrets import scan_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def make_fake_secret(seed: object, length: int) -> str:
    return hashlib.sha256(str(seed).encode()).hexdigest()[:length]


def find_base_rule_spans(text: str | None) -> list[str]:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in spans]


def test_base_spans_match_reference_on_sample_random_and_edge_case_rows(
    spark, sample_data, tmp_path
):
    rng = Random(9)
    fragments = [
        "token",
        "ToKeN",
        "api_key",
        "APIKEY",
        "paſſword",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
    ]
    fragments += [
        "AKIA",
        "ZZZZZZ",
        make_fake_secret(1, 16),
        make_fake_secret(2, 7),
        "x",
        " ",
        "\n",
        "🙂",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(2_000)]
    texts.append(f"{LONG_TEXT} passwd={make_fake_secret(3, 32)}")
    rows = (
        read_document_rows(sample_data / "sf0.01")
        + make_docs(texts, 10_000)
        + EDGE_CASE_ROWS
    )
    results = secret_spans(spark, write_data_folder(tmp_path, rows)).collect()

    def build_expected_row(row: dict) -> tuple:
        spans = find_base_rule_spans(row["text"])
        counts = (
            sum(span.startswith(kind) for span in spans) for kind, *_ in BASE_RULES
        )
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )

    assert Counter(row[:5] for row in results) == Counter(map(build_expected_row, rows))
    for row in results:
        base_spans = ",".join(re.findall(r"\b(?:assign|access|hex):\d+:\d+", row.spans))
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256
    assert all(
        sum(row[column] for row in results) > 5 for column in (1, 2, 3, "n_live")
    )


@pytest.mark.usefixtures("no_broadcast")
def test_ownership_distinguishes_examples_from_live_secrets(spark):
    example_secret = make_fake_secret("copied", 20)
    live_secret = make_fake_secret("own", 20)
    rows = [
        make_doc(n, f"token={example_secret}", f"owner{n % 3}") for n in range(3_000)
    ]
    rows += [
        make_doc(n, f"Use secret: '{live_secret}'. secret={live_secret}.", "one")
        for n in range(3_000, 3_010)
    ] * 2
    rows += [make_doc(None, "password = your_password_here", None)]
    scanned_df = scan_secrets(
        make_documents_df(spark, rows, clashing=True), F.col("doc_id"), F.col("source")
    )
    findings_df = scanned_df.select(F.inline("findings"))
    assert to_multiset(findings_df.select("repositories", "owners", "verdict")) == {
        (3_000, 3, "example"): 3_000,
        (10, 1, "live"): 40,
        (1, 1, "placeholder"): 1,
    }


def test_reports_url_service_private_key_and_live_spans(spark, tmp_path):
    body = "Zm9" + make_fake_secret(4, 20).upper()
    texts = [
        f"🙂 db://admin:{make_fake_secret(5, 12)}@host",
        f"ghp_{body}",
        f"PRIVATE KEY-----\n{body}\n{body}\n-----END",
    ]
    spans_df = secret_spans(spark, write_data_folder(tmp_path, make_docs(texts)))
    assert values(spans_df, "doc_id", "spans") == [
        (0, "url:4:26,live:13:25"),
        (1, "service:0:27,live:0:27"),
        (2, "private_key:0:73,live:17:65"),
    ]


def test_detects_url_credentials_of_any_length(spark, tmp_path):
    # These usernames and tokens are fake.
    token = "".join(Random(6).choices("GHJKLMNPQRSTUVWZghjkmnpq", k=900))
    texts = [f"https://aws:{token}@host", f"https://{'u' * 300}:{token[:20]}@host"]
    texts.append(f"https://{'u' * 500_000}:{'v' * 500_000} db://me:{token[:20]}@host")
    spans_df = secret_spans(spark, write_data_folder(tmp_path, make_docs(texts)))
    assert values(spans_df, "doc_id", "spans") == [
        (0, "url:5:913,live:12:912"),
        (1, "url:5:330,live:309:329"),
        (2, "url:1000012:1000039,live:1000018:1000038"),
    ]
