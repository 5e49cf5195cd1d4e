"""Anomaly detection on daily card usage, to flag cards that may have been lost or lent.

A holder's baseline covers the hours, readers and daily count of their meal swipes, made with any
of their cards or by PIN alone. Each day is scored against all the holder's *other* days
(leave-one-out), so it cannot bias its own baseline. Swipes are pre-aggregated by hour and reader,
so a holder's row count is bounded by the date range rather than by swipe volume.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayledger.functions.text import is_filled
from trayledger.operators.joins import broadcast_if_small, join_lookup
from trayledger.operators.sizes import repartition_if_large, estimate_task_count
from trayledger.operators.totals import count_by_key, union_by_name
from trayledger.schemas import READER_COLUMNS
from trayledger.storage.scratch import materialize, materialize_with_metric

# Weight, in swipes, of the site-wide prior. A holder with no history falls back to this prior.
_PRIOR_SWIPES = 5
_MIN_DAYS_FOR_FREQUENCY = 3
_SUSPICIOUS_SCORE = math.log(1_000)
_HABIT_KEYS_BY_SCORE = {"time_score": ["hour"], "place_score": READER_COLUMNS}
_OBSERVATION_KEYS = ["card_no", "pin", "date", "hour", *READER_COLUMNS]


def misuse_scores(
    swipes: DataFrame, members: DataFrame, replacements: DataFrame | None = None
) -> DataFrame:
    """Score each card and date with meal swipes. A higher ``score`` is more anomalous.

    ``time_score`` and ``place_score`` are the log-odds that someone other than the holder swiped
    at those hours and readers; they are negative on a typical day. ``frequency_score`` measures,
    on the same scale, how far the swipe count exceeds the baseline. ``score`` is their sum, and a
    day is flagged ``suspicious`` at odds of 1,000 to 1 or higher.

    ``userid`` is the card's holder, matched in priority order on the card number, its
    ``final_card`` in ``replacements``, then the PIN on the majority of its swipes. Ties resolve to
    the lowest ``userid``. A card without a holder is scored against its own history.
    """
    records = swipes.withColumn("hour", F.hour("time")).select("id", *_OBSERVATION_KEYS)
    observations = materialize(
        count_by_key(
            repartition_if_large(records, *_OBSERVATION_KEYS).distinct(),
            _OBSERVATION_KEYS,
            "swipes",
        )
    )
    card_counts = materialize(_with_holder(observations, members, replacements))
    group_keys = ["holder", "date", "hour", *READER_COLUMNS]
    num_tasks = estimate_task_count(swipes)

    def repartition_by_holder(df: DataFrame) -> DataFrame:
        return (
            df.repartition(num_tasks, "holder")
            if num_tasks > 1
            else df.repartition("holder")
        )

    hourly_counts = (
        repartition_by_holder(card_counts).groupBy(*group_keys).agg(_total("swipes"))
    )
    hourly_scores = materialize(
        _with_habit_scores(hourly_counts, repartition_by_holder)
    )
    daily_scores = _with_frequency_score(
        repartition_by_holder(hourly_scores)
        .groupBy("holder", "date")
        .agg(_total("swipes"))
    )
    score_cols = [*_HABIT_KEYS_BY_SCORE, "frequency_score"]
    return (
        repartition_by_holder(card_counts.filter(is_filled("card_no")))
        .groupBy("card_no", *group_keys)
        .agg(_total("swipes"))
        .join(hourly_scores.drop("swipes"), group_keys)
        .groupBy("card_no", "holder", "date")
        .agg(*map(_total, ["swipes", *_HABIT_KEYS_BY_SCORE]))
        .join(daily_scores.drop("swipes"), ["holder", "date"])
        .withColumn("score", sum(map(F.col, score_cols)))
        .select(
            "card_no",
            "holder.userid",
            "date",
            "swipes",
            "other_days",
            *(
                F.round(name, 3).alias(name)
                for name in ["usual_swipes", *score_cols, "score"]
            ),
        )
        .withColumn("suspicious", F.col("score") >= _SUSPICIOUS_SCORE)
    )


def _total(name: str) -> Column:
    return F.sum(name).alias(name)


def _with_holder(
    observations: DataFrame, members: DataFrame, replacements: DataFrame | None
) -> DataFrame:
    """Add ``holder``: the matched member, falling back to the card. Drop rows with neither."""

    def build_owner_lookup(member_col: str, join_key: str) -> DataFrame:
        grouped = members.filter(is_filled(member_col)).groupBy(
            F.col(member_col).alias(join_key)
        )
        return grouped.agg(F.min("userid").alias("userid"))

    card_owners = build_owner_lookup("cardno", "card_no")
    pin_owners = build_owner_lookup("badgenumber", "pin")
    card_observations = observations.filter(is_filled("card_no"))
    majority_pins = materialize(
        card_observations.groupBy("card_no", "pin")
        .agg(_total("swipes"))
        .groupBy("card_no")
        .agg(
            F.max_by("pin", "swipes").alias("pin"),
            F.max("swipes").alias("top"),
            _total("swipes"),
        )
        .filter("2 * top > swipes")
    )
    candidates = [card_owners, join_lookup(majority_pins, pin_owners, ["pin"])]
    if replacements is not None:
        final_card_owners = card_owners.toDF("final_card", "userid")
        candidates.insert(
            1, join_lookup(replacements, final_card_owners, ["final_card"])
        )
    ranked = (df.withColumn("rank", F.lit(rank)) for rank, df in enumerate(candidates))
    holders = materialize(
        union_by_name(*ranked)
        .groupBy("card_no")
        .agg(F.min_by("userid", "rank").alias("userid"))
    )
    enriched = union_by_name(
        join_lookup(card_observations, holders, ["card_no"], "left"),
        join_lookup(observations.filter(~is_filled("card_no")), pin_owners, ["pin"]),
    )
    fallback_card = F.when(F.col("userid").isNull(), F.col("card_no")).alias("card_no")
    return enriched.withColumn("holder", F.struct("userid", fallback_card)).drop(
        "userid", "pin"
    )


def _with_habit_scores(
    counts: DataFrame, repartition_by_holder: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add the time and place scores to swipe counts per holder, date, hour and reader."""
    counts, total = materialize_with_metric(counts, F.sum("swipes"))
    with_shares, scores = counts, {}
    for score_col, keys in _HABIT_KEYS_BY_SCORE.items():
        share_col = f"site_share_for_{score_col}"
        shares = materialize(
            counts.groupBy(*keys).agg((F.sum("swipes") / total).alias(share_col))
        )
        with_shares = with_shares.join(broadcast_if_small(shares), keys)
        scores[score_col] = _impostor_log_odds(keys, F.col(share_col))
    return (
        repartition_by_holder(with_shares)
        .withColumns(scores)
        .select(*counts.columns, *scores)
    )


def _count_swipes_on_other_days(habit_keys: list[str]) -> Column:
    """Count the holder's swipes that match this row on ``habit_keys``, excluding its own date."""
    keys = ["holder", *habit_keys]
    swipes = F.sum("swipes")
    return swipes.over(Window.partitionBy(*keys)) - swipes.over(
        Window.partitionBy(*keys, "date")
    )


def _impostor_log_odds(habit_keys: list[str], site_share: Column) -> Column:
    holder_share = (
        _count_swipes_on_other_days(habit_keys) + _PRIOR_SWIPES * site_share
    ) / (_count_swipes_on_other_days([]) + _PRIOR_SWIPES)
    return F.log(site_share / holder_share)


def _with_frequency_score(daily_counts: DataFrame) -> DataFrame:
    """Score above-average days as half the Poisson deviance, divided by the holder's dispersion."""
    window = Window.partitionBy("holder")
    swipes = F.col("swipes").cast("double")
    other_days = F.col("other_days")
    baseline = F.col("usual_swipes")
    variance = (
        F.try_divide(F.sum(swipes**2).over(window) - swipes**2, other_days)
        - baseline**2
    )
    half_deviance = swipes * F.log(swipes / baseline) - (swipes - baseline)
    is_elevated = (other_days >= _MIN_DAYS_FOR_FREQUENCY) & (swipes > baseline)
    return (
        daily_counts.withColumn("other_days", F.count("*").over(window) - 1)
        .withColumn(
            "usual_swipes",
            F.try_divide(F.sum(swipes).over(window) - swipes, other_days),
        )
        .withColumn("dispersion", F.greatest(variance / baseline, F.lit(1.0)))
        .withColumn(
            "frequency_score",
            F.when(is_elevated, half_deviance / F.col("dispersion")).otherwise(0.0),
        )
    )
