"""Tests that token counts match the reference tokenizer and ledger totals match a full recount."""

import base64
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.comparison import to_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, write_data_folder, read_document_rows
from trayledger.llm import token_ledger
from trayledger.llm.queries import TOKENIZERS, token_totals
from trayledger.llm.token_ledger import TokenLedger
from trayledger.llm.tokens import MAX_RUN_LENGTH, SPLIT_PATTERN, TokenCounter, Tokenizer
from trayledger.storage.files import Folder

CHANGE_SCHEMA = "action string, doc_id bigint, source string, lang string, tokenizer string, n_tokens int"
TEXT_FRAGMENTS = st.sampled_from(
    ["the", "é", " ", "  ", "\n", "'s", "'", "12", ".", "🙂", " ", "\x1f"]
)


def make_reference_encoder(tokenizer: Tokenizer):
    entries = map(bytes.split, tokenizer.ranks.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def counters():
    tokenizer = Tokenizer.load(TOKENIZERS[0])
    return TokenCounter(tokenizer), make_reference_encoder(tokenizer)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=15).map("".join), min_size=1, max_size=5)
)
def test_counting_by_distinct_word_matches_full_text_encoding(counters, texts):
    counter, encode = counters
    assert counter.count(pa.array(texts)).tolist() == [
        len(encode(text)) for text in texts
    ]


def test_counts_runs_far_exceeding_max_run_length(counters):
    counter, encode = counters
    expected = [100 * len(encode(char * MAX_RUN_LENGTH)) for char in "x "]
    assert (
        counter.count(pa.array([char * 100 * MAX_RUN_LENGTH for char in "x "])).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "unit", ['{"the":12,"thing":[3,4]},', "thetion", ".", "日本語。", "\n", " \n"]
)
def test_long_runs_are_counted_exactly(counters, unit):
    counter, encode = counters
    run = unit * (5 * MAX_RUN_LENGTH // len(unit) + 1)
    affixes = ["", "the", " the", "\t", "\x1f", "\u3000's"]
    texts = [f"{affix}{run}{affix}" for affix in affixes] + [f"{run}a{run}"]
    assert counter.count(pa.array(texts)).tolist() == [
        len(encode(text)) for text in texts
    ]


def test_totals_match_reference_on_sample_and_edge_case_rows(
    spark, sample_data, tmp_path
):
    rows = read_document_rows(sample_data / "sf0.001") + EDGE_CASE_ROWS[:-1]
    doc_counts, token_counts = Counter(), Counter()
    for tokenizer in map(Tokenizer.load, TOKENIZERS):
        encode = make_reference_encoder(tokenizer)
        for row in rows:
            doc_counts[row["source"], row["lang"], tokenizer.version] += 1
            token_counts[row["source"], row["lang"], tokenizer.version] += len(
                encode(row["text"] or "")
            )
    totals_df = token_totals(spark, write_data_folder(tmp_path, rows))
    assert to_multiset(totals_df) == {
        (*group, count, token_counts[group]): 1 for group, count in doc_counts.items()
    }


def test_deltas_update_totals_and_commits_are_idempotent(spark, tmp_path, monkeypatch):
    def commit(batch_id, *changes) -> bool:
        return TokenLedger(spark, str(tmp_path)).commit(
            batch_id, make_df(spark, CHANGE_SCHEMA, changes)
        )

    def read_totals() -> set:
        return set(to_multiset(TokenLedger(spark, str(tmp_path)).totals()))

    assert read_totals() == set()
    initial_batch = [
        ("insert", 1, "web", "en", "v1", 10),
        ("insert", 1, "web", "en", "v2", 12),
        ("insert", 2, "web", "en", "v1", 20),
        ("insert", 3, "books", "fr", "v1", 30),
        ("insert", None, None, None, "v1", None),
    ]
    assert commit(1, *initial_batch)
    assert not commit(1, *initial_batch)
    initial_totals = read_totals()
    assert ("web", "en", "v1", 2, 30) in initial_totals and (
        None,
        None,
        "v1",
        1,
        0,
    ) in initial_totals

    incremental_batch = [
        ("revise", 1, "web", "de", "v1", 11),
        *[("delete", 3, None, None, "v1", None)] * 2,
        ("delete", None, None, None, "v1", None),
        ("delete", 99, "web", "en", "v1", 5),
    ]

    def fail_publish(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "publish_text", fail_publish)
        commit(2, *incremental_batch)
    with pytest.raises(ValueError, match="action"):
        commit(2, ("upsert", 1, "web", "en", "v1", 1))
    assert read_totals() == initial_totals

    assert (
        commit(2, *incremental_batch)
        and commit(3)
        and commit(4, ("revise", 1, "web", "de", "v1", 7))
    )
    assert not commit(2, *incremental_batch)
    assert read_totals() == {
        ("web", "en", "v1", 1, 20),
        ("web", "de", "v1", 1, 7),
        ("web", "en", "v2", 1, 12),
    }


def test_commit_prunes_journal_to_batch_id_range(spark, tmp_path, monkeypatch):
    def make_changes_df(action: str, *doc_ids: int | None):
        return make_df(
            spark,
            CHANGE_SCHEMA,
            [(action, doc_id, "web", "en", "v1", 10) for doc_id in doc_ids],
        )

    journal_row_counts = []
    original_join = token_ledger.join_lookup

    def spy_join_lookup(journal_df, *args):
        journal_row_counts.append(journal_df.count())
        return original_join(journal_df, *args)

    monkeypatch.setattr(token_ledger, "join_lookup", spy_join_lookup)
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit(1, make_changes_df("insert", None, *range(1_000)))
    ledger.commit(
        2,
        make_changes_df("delete", 500, 509).union(make_changes_df("insert", -1, 1_000)),
    )
    ledger.commit(3, make_changes_df("delete", None))
    assert journal_row_counts == [11, 1]
    assert to_multiset(ledger.totals()) == {("web", "en", "v1", 1_000, 10_000): 1}
