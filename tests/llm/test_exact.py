"""Test streaming exact deduplication across micro-batches, restarts and hash collisions."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, to_multiset, values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    run_sql_definition,
    make_doc,
    generate_text,
    write_documents,
)
from trayledger.llm.exact import ExactDeduplicator
from trayledger.llm.queries import exact_duplicates

GROUP_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


class LengthDigest(ExactDeduplicator):
    """Deduplicator that uses text length as its digest to force hash collisions."""

    def digest(self, text):
        return F.length(text).cast("string").cast("binary")


class CrashingDedupJob(LengthDigest):
    def _store_verdicts(self, batch, batch_id):
        super()._store_verdicts(batch, batch_id)
        raise OSError("power cut")


def test_matches_sql_definition_on_sample_corpus(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    assert_same_rows(
        exact_duplicates(spark, str(data_dir)),
        run_sql_definition(data_dir, "exact_duplicates"),
    )


def test_state_survives_restarts_and_full_text_resolves_hash_collisions(
    spark, tmp_path
):
    source_dir = tmp_path / "in box"
    state_dir = str(tmp_path / "state")
    write_documents(
        source_dir / "b.parquet",
        [make_doc(5, "a b"), make_doc(6, "c d"), make_doc(7, " a b")],
    )
    LengthDigest(spark, str(source_dir), state_dir).catch_up()

    write_documents(
        source_dir / "a.parquet",
        [make_doc(1, "a\t\n b"), make_doc(2, "c\rd"), make_doc(3, "e f")],
    )
    os.utime(source_dir / "a.parquet", (0, 1))
    with pytest.raises(StreamingQueryException, match="power cut"):
        CrashingDedupJob(spark, str(source_dir), state_dir).catch_up()
    deduplicator = LengthDigest(spark, str(source_dir), state_dir)
    deduplicator.catch_up()

    assert values(deduplicator.verdicts(), "doc_id", "first_id", "colliding_text") == [
        (1, 5, None),
        (2, 5, "c d"),
        (3, 5, "e f"),
        (5, 5, None),
        (6, 5, "c d"),
        (7, 7, None),
    ]
    assert values(deduplicator.groups(), *GROUP_COLUMNS) == [
        (1, 1, 2, True),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (5, 1, 2, False),
        (6, 2, 2, False),
        (7, 7, 1, True),
    ]
    offsets = (tmp_path / "state/checkpoints/state/offsets/1").read_text()
    assert "RocksDBStateStoreProvider" in offsets
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


@pytest.mark.usefixtures("no_broadcast")
def test_handles_edge_cases_and_hot_key(spark, tmp_path):
    copies = [
        make_doc(5, generate_text("anonymous", 30)),
        make_doc(6, LONG_TEXT),
        make_doc(7, LONG_TEXT + "."),
    ]
    hot_key_rows = [make_doc(doc_id, "the same") for doc_id in range(100, 5_100)]
    write_documents(
        tmp_path / "docs.parquet", EDGE_CASE_ROWS + copies + hot_key_rows, clashing=True
    )
    deduplicator = ExactDeduplicator(
        spark, str(tmp_path / "docs.parquet"), str(tmp_path / "state")
    )
    deduplicator.catch_up()
    assert to_multiset(deduplicator.groups().select(*GROUP_COLUMNS)) == {
        **{(doc_id, 100, 5_000, doc_id == 100): 1 for doc_id in range(100, 5_100)},
        **{(doc_id, doc_id, 1, True): 1 for doc_id in (None, -3, -6, 7, 2**62)},
        **{(doc_id, doc_id, 2, True): 1 for doc_id in (-2, -4, -7, 5)},
        **{
            (doc_id, keep_id, 2, False): 1
            for doc_id, keep_id in [(-1, -2), (-4, -4), (6, -7), (None, 5)]
        },
        (-5, -5, 1, True): 2,
    }
    retained_ids = values(deduplicator.kept_documents(), "doc_id")
    assert retained_ids == [None, -7, -6, -5, -5, -4, -3, -2, 5, 7, 100, 2**62]
