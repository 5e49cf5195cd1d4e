"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. Null and empty texts pass through the first four stages
and produce no output in the last. A null id or source is treated as a regular value, duplicate
rows are deduplicated by the third stage, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayledger.llm.documents import read_documents, word_count
from trayledger.llm.lines import drop_repeated_lines
from trayledger.llm.minhash import drop_near_duplicates
from trayledger.llm.mixing import take_mix
from trayledger.llm.queries import (
    MIX_BUDGET,
    mix_plan,
    pack_for_training,
    severity_model,
)
from trayledger.llm.toxicity import drop_toxic
from trayledger.session import limit_arrow_batches
from trayledger.storage.scratch import short_lived_tables


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    limit_arrow_batches(spark)
    return drop_toxic(docs, severity_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents emptied as a result, and update ``n_chars``."""
    limit_arrow_batches(spark)
    deduplicated_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target word count."""
    return take_mix(docs, mix_plan(docs, word_count()), MIX_BUDGET)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into training sequences."""
    limit_arrow_batches(spark)
    return pack_for_training(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each as shared Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with short_lived_tables() as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
