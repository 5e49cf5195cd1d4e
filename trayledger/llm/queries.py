"""Run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayledger.llm.documents import (
    documents_path,
    read_documents,
    read_labels,
    text_or_empty,
    word_count,
)
from trayledger.llm.exact import ExactDeduplicator
from trayledger.llm.licenses import scan_licenses
from trayledger.llm.lines import remove_repeated_lines
from trayledger.llm.minhash import MinHashConfig, near_duplicate_groups
from trayledger.llm.mixing import cyclic_weights, plan_mix, with_copies
from trayledger.llm.packing import pack_documents, sequence_costs
from trayledger.llm.quality import score_quality, train_quality_model
from trayledger.llm.secrets import SECRET_KINDS, scan_secrets
from trayledger.llm.token_ledger import TokenLedger, build_token_changes
from trayledger.llm.tokens import Tokenizer, token_count
from trayledger.llm.toxicity import SeverityModel, score_toxicity, train_from_flags
from trayledger.storage.scratch import materialize, create_shared_folder

TOKENIZERS = ("byte_bpe_50k", "byte_bpe_multi_50k")
SEQUENCE_LENGTHS = (512, 1_024, 2_048, 4_096, 8_192)
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2
_BYTES_PER_TOKEN = 4
_BASE_SECRET_KINDS = SECRET_KINDS[:3]


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 80% similarity of four-word shingles and flag which to keep."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), MinHashConfig(shingle_words=4)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical apart from whitespace and flag which to keep."""
    deduplicator = ExactDeduplicator(
        spark, documents_path(data_dir), create_shared_folder(spark, "exact-dedup")
    )
    deduplicator.catch_up()
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return deduplicator.groups().select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    cleaned = remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select("doc_id", "text", "removed_lines")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and tokens by source, language and tokenizer version.

    The first batch inserts a size-based estimate for every document, so totals are available long
    before the corpus is tokenized. The second batch updates them with exact counts.
    """
    docs = read_documents(spark, data_dir)
    counts = {
        tokenizer.version: token_count(tokenizer)
        for tokenizer in map(Tokenizer.load, TOKENIZERS)
    }
    estimate = F.ceil(F.octet_length(text_or_empty()) / _BYTES_PER_TOKEN)
    ledger = TokenLedger(spark, create_shared_folder(spark, "token-ledger"))
    ledger.commit(
        "estimated",
        build_token_changes(docs, "insert", dict.fromkeys(counts, estimate)),
    )
    ledger.commit("counted", build_token_changes(docs, "revise", counts))
    return ledger.totals()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and the classifier."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored = score_quality(
        docs, train_quality_model(docs, read_labels(spark, data_dir, "quality"))
    )
    return scored.select(*scored.drop("text", "p_quality").columns, "p_quality")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected toxicity severity (0 to 3) and whether it is kept."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return score_toxicity(docs, severity_model(spark, data_dir)).drop("text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts by kind and verdict.

    ``base_sha256`` is a hash of the spans of the first three kinds. ``spans`` covers all kinds,
    plus a ``live`` span for each value that looks random and is not widely duplicated.
    """
    docs = read_documents(spark, data_dir)
    scanned = scan_secrets(docs, repository=F.col("doc_id"), owner=F.col("source"))

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("bigint").alias(f"n_{value}")

    def to_spans(findings: Column) -> Column:
        return F.transform(
            findings, lambda finding: _span(finding.kind, finding.start, finding.end)
        )

    live_spans = F.transform(
        filter_findings("verdict", "live"),
        lambda finding: _span(F.lit("live"), finding.value_start, finding.value_end),
    )
    return scanned.select(
        "doc_id",
        *(count_findings("kind", kind) for kind in _BASE_SECRET_KINDS),
        F.sha2(
            _format_spans(to_spans(filter_findings("kind", *_BASE_SECRET_KINDS))), 256
        ).alias("base_sha256"),
        _format_spans(F.concat(to_spans(F.col("findings")), live_spans)).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ),
    )


def _span(kind: Column, start: Column, end: Column) -> Column:
    order = F.array_position(F.lit([*SECRET_KINDS, "live"]), kind)
    formatted = F.concat_ws(":", kind, start, end)
    return F.struct(
        start.alias("start"), order.alias("order"), formatted.alias("written")
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(F.array_distinct(F.array_sort(spans).written), ",")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase matches, labels and top notice containment score."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.containment"), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_documents(spark, data_dir)
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    return with_copies(doc_sizes, mix_plan(doc_sizes, F.col("size"))).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in the training sequences."""
    return pack_for_training(read_documents(spark, data_dir))


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train the toxicity model on the labelled documents in a data directory."""
    return train_from_flags(
        read_documents(spark, data_dir), read_labels(spark, data_dir, "toxic")
    )


def mix_plan(docs: DataFrame, size: Column) -> DataFrame:
    """Plan the production mix: source weights cycle through 3, 1 and 2, with at most two epochs."""
    return plan_mix(
        docs, size, cyclic_weights(docs, MIX_WEIGHTS), [MIX_BUDGET], MIX_MAX_EPOCHS
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into the production sequence lengths using the first tokenizer's counts."""
    size = token_count(Tokenizer.load(TOKENIZERS[0]))
    return pack_documents(docs, size, sequence_costs(SEQUENCE_LENGTHS))
