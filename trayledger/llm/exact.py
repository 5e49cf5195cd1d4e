"""Incremental exact deduplication of a corpus using stateful Structured Streaming."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayledger.llm.documents import text_or_empty
from trayledger.operators.joins import broadcast_if_small, join_lookup
from trayledger.session import session_settings
from trayledger.sources.streams import create_file_stream_reader, path_to_glob
from trayledger.storage.files import Folder
from trayledger.storage.scratch import materialize, short_lived_tables

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_INPUT_SCHEMA = (
    "doc_id bigint, digest binary, locator struct<file: string, row: bigint>"
)
_RESULT_SCHEMA = (
    f"{_INPUT_SCHEMA}, first_id bigint, first_locator struct<file: string, row: bigint>,"
    " colliding_text string"
)
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # RocksDB would otherwise preallocate megabytes of disk for every partition, however small.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalized_text() -> Column:
    """Return the text with each run of ASCII whitespace collapsed to a single space."""
    return F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")


class ExactDeduplicator:
    """Deduplicates Parquet files streamed from ``source``, with state and results in ``folder``.

    RocksDB stores one entry per digest, with no expiry: the id and locator (file and row) of the
    first document with that digest. Text is excluded from the state and its shuffle. When a later
    document matches an entry, both texts are fetched by locator and compared in full, so a hash
    collision never merges different texts. Source files must not change once read.

    A new instance on the same folder resumes from the checkpoints, and a retried micro-batch
    overwrites its own results.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        files_per_batch: int = 10_000,
    ) -> None:
        self._spark = spark
        self._source = source
        self._folder = folder
        self._files_per_batch = files_per_batch
        self._schema = spark.read.parquet(source).select("doc_id", "text").schema
        for table in ("arrivals", "verdicts"):
            Folder(spark, f"{folder}/{table}").create()

    def digest(self, text: Column) -> Column:
        """Return the state key: the SHA-256 of the normalized text."""
        return F.unhex(F.sha2(text, 256))

    def catch_up(self) -> None:
        """Process all files added since the last call, regardless of file age."""
        self._record_arrivals()
        self._judge_arrivals()

    def verdicts(self) -> DataFrame:
        """Return each processed row with the ``first_id`` and ``first_locator`` of its digest.

        ``colliding_text`` is the normalized text if it differs from the first document's text
        (a hash collision), and null otherwise.
        """
        return (
            self._spark.read.schema(_RESULT_SCHEMA)
            .parquet(f"{self._folder}/verdicts")
            .drop("batch")
        )

    def groups(self) -> DataFrame:
        """Assign each processed row to a duplicate group, independent of arrival order.

        Returns ``doc_id``, ``keep_id`` (the lowest id with the same text), ``group_size``,
        ``kept``, ``digest`` and ``locator``. Texts are compared in full, with null treated as
        empty. Null ids sort last. Among duplicate rows, only the first by locator is kept. Other
        columns are never read, and an empty source returns no rows.
        """
        results_df = self.verdicts().select(
            "doc_id",
            "digest",
            "locator",
            F.struct("first_locator", "colliding_text").alias("text_class"),
            F.struct(
                F.col("doc_id").isNull().alias("anonymous"), "doc_id", "locator"
            ).alias("rank"),
        )
        group_stats = results_df.groupBy("text_class").agg(
            F.min("rank").alias("lowest"), F.count("*").alias("count")
        )
        duplicate_groups = materialize(group_stats.filter("count > 1"))
        min_rank = F.coalesce("lowest", "rank")
        return join_lookup(
            results_df,
            duplicate_groups,
            ["text_class"],
            "left",
            key_counts=duplicate_groups,
        ).select(
            "doc_id",
            min_rank.doc_id.alias("keep_id"),
            F.coalesce("count", F.lit(1)).alias("group_size"),
            (min_rank == F.col("rank")).alias("kept"),
            "digest",
            "locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the source rows that `groups` marks as kept, with all their columns."""
        kept_locators = materialize(self.groups().filter("kept").select("locator"))
        docs = self._spark.read.parquet(self._source)
        return docs.join(
            broadcast_if_small(kept_locators),
            _locator(docs) == kept_locators["locator"],
            "left_semi",
        )

    def _record_arrivals(self) -> None:
        """Hash each text once and write a narrow staging table that feeds the stateful stream."""
        reader = create_file_stream_reader(self._spark, self._files_per_batch).schema(
            self._schema
        )
        docs = reader.parquet(path_to_glob(self._source))
        hashed_df = docs.select(
            F.col("doc_id").cast("bigint"),
            self.digest(normalized_text()).alias("digest"),
            _locator(docs).alias("locator"),
        )
        hashed_df.writeStream.trigger(availableNow=True).start(
            f"{self._folder}/arrivals",
            format="parquet",
            checkpointLocation=f"{self._folder}/checkpoints/arrivals",
        ).awaitTermination()

    def _judge_arrivals(self) -> None:
        reader = create_file_stream_reader(self._spark, self._files_per_batch).schema(
            _INPUT_SCHEMA
        )
        incoming_df = reader.parquet(f"{self._folder}/arrivals")
        # The batch timestamp is stable across retries and stops later batches replacing an entry.
        entry = F.struct(F.current_timestamp().alias("arrived"), "doc_id", "locator")
        state_df = (
            incoming_df.withColumn("entry", entry).groupBy("digest").agg(F.min("entry"))
        )
        combined_df = incoming_df.unionByName(
            state_df.toDF("digest", "entry"), allowMissingColumns=True
        )
        with session_settings(self._spark, _ROCKSDB_STATE_CONF):
            query = (
                combined_df.writeStream.outputMode("update")
                .foreachBatch(self._store_verdicts)
                .trigger(availableNow=True)
                .start(checkpointLocation=f"{self._folder}/checkpoints/state")
            )
        query.awaitTermination()

    def _store_verdicts(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write results for a micro-batch of new rows and the state entries for their digests."""
        with short_lived_tables():
            batch_df = materialize(batch_df)
            state_df = batch_df.filter("entry IS NOT NULL").selectExpr(
                "digest", "entry.doc_id AS first_id", "entry.locator AS first_locator"
            )
            incoming_df = batch_df.filter("entry IS NULL").drop("entry")
            joined_df = materialize(join_lookup(incoming_df, state_df, ["digest"]))
            matches_df = self._compare_bytes(
                joined_df.filter("locator != first_locator")
            )
            first_seen_df = joined_df.filter("locator = first_locator")
            results_df = first_seen_df.unionByName(matches_df, allowMissingColumns=True)
            results_df.write.parquet(
                f"{self._folder}/verdicts/batch={batch_id}", mode="overwrite"
            )

    def _compare_bytes(self, matches_df: DataFrame) -> DataFrame:
        pair_locators = F.explode(F.array("locator", "first_locator")).alias("locator")
        texts = materialize(
            self._texts_at(materialize(matches_df.select(pair_locators).distinct()))
        )
        first_texts = texts.toDF("first_locator", "first_text")
        pairs_df = join_lookup(
            matches_df.join(texts.hint("merge"), "locator", "left"),
            first_texts,
            ["first_locator"],
            "left",
            key_counts=matches_df.groupBy("first_locator").count(),
        )
        is_missing = F.col("text").isNull() | F.col("first_text").isNull()
        colliding_text = F.when(
            is_missing, F.raise_error("a source file was removed or shortened")
        ).when(F.col("text") != F.col("first_text"), F.col("text"))
        return pairs_df.select(
            *matches_df.columns, colliding_text.alias("colliding_text")
        )

    def _texts_at(self, locators: DataFrame) -> DataFrame:
        """Fetch normalized texts by locator, opening only the referenced files."""
        files = [
            row.file for row in locators.select("locator.file").distinct().collect()
        ]
        docs = locators.sparkSession.read.schema(self._schema).parquet(self._source)
        return (
            docs.filter(docs.metadataColumn("_metadata").file_path.isin(files))
            .select(_locator(docs).alias("locator"), "text")
            .join(broadcast_if_small(locators), "locator", "left_semi")
            .select("locator", normalized_text().alias("text"))
        )


def _locator(docs: DataFrame) -> Column:
    metadata = docs.metadataColumn("_metadata")
    return F.struct(metadata.file_path.alias("file"), metadata.row_index.alias("row"))
