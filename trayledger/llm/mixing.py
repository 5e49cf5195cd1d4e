"""Mix sources to target weights with hash-based sampling, using only DataFrame functions.

Each document has a deterministic sample hash (``draw``). A source contributes all its documents
for each full epoch of its target, and fills the remainder with those whose hash is below a
threshold. Thresholds come from histograms of size by source and hash. Only the bucket containing
the target is refined, so documents are never sorted. All budgets use the same hashes, so a
smaller mix is a subset of a larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayledger.operators.joins import broadcast_if_small, join_lookup
from trayledger.operators.ranking import number_rows, run_row_offset
from trayledger.operators.skew import estimate_key_counts
from trayledger.storage.scratch import (
    materialize,
    materialize_with_metric,
    short_lived_tables,
)

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10
_QUOTA_KEYS = ["source_key", "budget"]


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    sources, _ = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("row_no") % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Build a per-source sampling plan for each budget, given as a multiple of the corpus size.

    A budget is split across sources by ``weight``. Each target is capped at ``max_epochs`` times
    the source size, and the excess is redistributed to the other sources. Returns ``source``,
    ``budget``, ``source_size``, ``target``, ``epochs``, ``threshold`` and ``seed``. Documents are
    sampled whole, and their total size is within half a document of the rounded target.

    Null is treated as a regular source. A source without a positive weight contributes nothing,
    and weights listed for the same source are summed. Null or negative sizes count as 0. Rows of a
    source with the same id, including null, share a sample hash and count as one document. Empty
    input returns an empty plan.
    """
    if not budgets or min(budgets) < 0 or max_epochs <= 0:
        raise ValueError(
            "give at least one budget, none negative, and a positive max_epochs"
        )
    size = F.greatest(size.cast("bigint"), F.lit(0)).alias("size")
    with short_lived_tables() as persist_result:
        rows = materialize(
            docs.select(_source_key(), _sample_hash(F.lit(seed)).alias("draw"), size)
        )
        source_weights = weights.groupBy(_source_key()).agg(
            F.sum("weight").alias("weight")
        )
        sources, corpus_size = materialize_with_metric(
            rows.groupBy("source_key")
            .agg(F.sum("size").alias("source_size"))
            .join(source_weights, "source_key", "left")
            .withColumn(
                "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
            ),
            F.coalesce(F.sum("source_size"), F.lit(0)),
        )
        quotas = reduce(
            DataFrame.union,
            (
                _compute_quotas(sources, budget, corpus_size, max_epochs)
                for budget in set(budgets)
            ),
        )
        return persist_result(
            quotas.join(
                _find_sampling_thresholds(rows, quotas), _QUOTA_KEYS, "left"
            ).select(
                "source_key.source",
                "budget",
                "source_size",
                "target",
                "epochs",
                F.coalesce("threshold", F.lit(0)).alias("threshold"),
                F.lit(seed).alias("seed"),
            )
        )


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per document and ``budget``, with ``source_size``, ``target`` and ``copies``.

    Existing columns with those four names are replaced, and all others pass through.
    """
    added_cols = ["budget", "source_size", "target", "copies"]
    other_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return _apply_plan(docs, plan).select(*other_cols, *added_cols)


def take_mix(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Return the mix for one budget, emitting each input row unchanged once per sampled copy."""
    planned = _apply_plan(docs, plan.filter(F.col("budget") == budget))
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _apply_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    rows = docs.select(_source_key(), "doc_id", F.struct("*").alias("row"))
    counts = estimate_key_counts(docs, [_source_key()])
    joined = join_lookup(
        rows, plan.select("*", _source_key()), ["source_key"], key_counts=counts
    )
    is_sampled = _sample_hash(F.col("seed")) < F.col("threshold")
    return joined.withColumn(
        "copies", (F.col("epochs") + is_sampled.cast("int")).cast("int")
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("source_key")


def _sample_hash(seed: Column) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("bigint"), seed), 64 - _SAMPLE_HASH_BITS
    )


def _compute_quotas(
    sources: DataFrame, budget: float, corpus_size: int, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remainder (``missing``).

    Uses water-filling: the size per unit of weight increases until no more sources hit their cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    rate = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * rate)
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget * corpus_size - capped_size) / uncapped_weight <= rate
        ):
            break
        rate = (budget * corpus_size - capped_size) / uncapped_weight
    target = F.least(cap, weight * rate)
    return sources.withColumns(
        {
            "budget": F.lit(float(budget)),
            "target": target,
            "wanted": F.round(target).cast("bigint"),
        }
    ).selectExpr(
        "*",
        "wanted div greatest(source_size, 1) AS epochs",
        "wanted % greatest(source_size, 1) AS missing",
    )


def _find_sampling_thresholds(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find each quota's threshold by refining its histogram bucket until a single hash remains."""
    pending = quotas.filter("missing > 0").select(
        *_QUOTA_KEYS, F.lit(0).alias("prefix"), "missing"
    )
    rows = rows.filter("size > 0").withColumn("prefix", F.lit(0))
    is_resolved = F.col("lowest") == F.col("highest")
    round_up = (2 * F.col("missing") >= F.col("size")).cast("int")
    threshold_dfs = []
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucket = F.shiftright("draw", shift)
        histogram = rows.groupBy("source_key", "prefix", bucket.alias("bucket")).agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        boundaries, unresolved_count = materialize_with_metric(
            histogram.join(broadcast_if_small(pending), ["source_key", "prefix"])
            .withColumn(
                "missing",
                F.col("missing") - run_row_offset(_QUOTA_KEYS, "bucket", "size"),
            )
            .filter("missing >= 0 AND missing < size"),
            F.count_if(~is_resolved),
        )
        threshold = (F.col("lowest") + round_up).alias("threshold")
        threshold_dfs.append(
            boundaries.filter(is_resolved).select(*_QUOTA_KEYS, threshold)
        )
        if not unresolved_count:
            break
        pending = boundaries.filter(~is_resolved).selectExpr(
            *_QUOTA_KEYS, "bucket AS prefix", "missing"
        )
        pending_prefixes = broadcast_if_small(pending.select("source_key", "prefix"))
        rows = materialize(
            rows.withColumn("prefix", bucket).join(
                pending_prefixes, ["source_key", "prefix"], "left_semi"
            )
        )
    return reduce(DataFrame.union, threshold_dfs)
