"""Token totals by source, language and tokenizer version, updated incrementally with signed deltas."""

import json
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayledger.operators.joins import join_lookup
from trayledger.storage.files import Folder
from trayledger.storage.scratch import materialize_with_metric, short_lived_tables

_ACTIONS = ("insert", "revise", "delete")
_GROUP_KEYS = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)
_ENTRIES_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


def build_token_changes(
    docs: DataFrame, action: str, count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Build one change record per document and tokenizer version, using its count expression."""
    per_tokenizer = (
        F.struct(
            F.lit(version).alias("tokenizer"), count.cast("bigint").alias("n_tokens")
        )
        for version, count in count_exprs.items()
    )
    token_counts = docs.select(
        "doc_id", "source", "lang", F.array(*per_tokenizer).alias("counts")
    )
    return token_counts.select(
        F.lit(action).alias("action"),
        "doc_id",
        "source",
        "lang",
        F.inline_outer("counts"),
    )


class TokenLedger:
    """File-based ledger of signed entries and their totals. Supports only one writer at a time.

    Each batch writes its entries and the updated totals to its own folder. It becomes visible only
    once a small commit file references that folder, so a batch that fails midway has no effect.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._commits = Folder(spark, f"{path}/commits")

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per non-empty (source, language, tokenizer) group."""
        return self._read("totals", _TOTALS_SCHEMA, list(self.batches().values())[-1:])

    def batches(self) -> dict[str, str]:
        """Return a mapping of committed batch ids to their folders, in commit order."""
        commits = [name for name in self._commits.names() if name.isdigit()]
        return json.loads(self._commits.read_text(commits[-1])) if commits else {}

    def commit(self, batch_id: str | int, changes: DataFrame) -> bool:
        """Apply a batch idempotently. Return True if applied, False if its id was already committed.

        A change has an ``action``, ``doc_id``, ``source``, ``lang``, ``tokenizer`` and
        ``n_tokens``. An ``insert`` adds a document. A ``delete`` retracts any counts from earlier
        batches for that id and tokenizer. A ``revise`` does both (an upsert), so it can also move a
        document to another source or language. Any other action fails the batch.

        Null is a valid id, source, language or tokenizer, and a null count is treated as 0.
        Duplicate rows each add a document, but retractions are deduplicated. Other columns are
        ignored. An empty batch is committed and leaves the totals unchanged.
        """
        batches = self.batches()
        if str(batch_id) in batches:
            return False
        folder = f"batch-{uuid4().hex}"
        with short_lived_tables():
            entries = self._signed_entries(changes, list(batches.values()))
            entries.write.parquet(f"{self._path}/{folder}/entries")
        deltas = self._read("entries", _ENTRIES_SCHEMA, [folder]).drop("doc_id")
        _sum_entries(self.totals().union(deltas), _GROUP_KEYS).write.parquet(
            f"{self._path}/{folder}/totals"
        )
        batches[str(batch_id)] = folder
        self._commits.publish_text(f"{len(batches):012}", json.dumps(batches))
        return True

    def _signed_entries(self, changes: DataFrame, folders: list[str]) -> DataFrame:
        action, doc_id = F.col("action"), F.col("doc_id")
        is_retraction = action != "insert"
        changes, stats = materialize_with_metric(
            changes.select(
                action,
                doc_id.cast("bigint"),
                *(F.col(name).cast("string") for name in _GROUP_KEYS),
                F.lit(1).cast("bigint").alias("n_documents"),
                F.coalesce(F.col("n_tokens").cast("bigint"), F.lit(0)).alias(
                    "n_tokens"
                ),
            ),
            F.struct(
                F.count_if(action.isNull() | ~action.isin(*_ACTIONS)).alias("unknown"),
                F.count_if(is_retraction).alias("retracting"),
                F.min(F.when(is_retraction, doc_id)).alias("lowest"),
                F.max(F.when(is_retraction, doc_id)).alias("highest"),
            ),
        )
        if stats.unknown:
            raise ValueError(
                f"{stats.unknown} changes have an action other than {_ACTIONS}"
            )
        additions = changes.filter(action != "delete").drop("action")
        if not stats.retracting:
            return additions
        join_key = F.struct("doc_id", "tokenizer").alias("key")
        # The id range filter is pushed down to Parquet, skipping entries from unrelated loads.
        in_id_range = doc_id.between(stats.lowest, stats.highest) | doc_id.isNull()
        history = (
            self._read("entries", _ENTRIES_SCHEMA, folders)
            .filter(in_id_range)
            .select("*", join_key)
        )
        retracted_keys = changes.filter(is_retraction).select(join_key).distinct()
        balances = _sum_entries(
            join_lookup(history, retracted_keys, ["key"], "left_semi"),
            ["doc_id", *_GROUP_KEYS],
        )
        negated_counts = {name: -F.col(name) for name in ("n_documents", "n_tokens")}
        return additions.unionByName(balances.withColumns(negated_counts))

    def _read(self, table: str, schema: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], schema).limit(0)
        paths = [f"{self._path}/{folder}/{table}" for folder in folders]
        return self._spark.read.schema(schema).parquet(*paths)


def _sum_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
    return entries.groupBy(*keys).agg(*sums).filter("n_documents != 0")
