"""Suggest missing accounts from swipe co-occurrence, since households tend to queue together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayledger.billing.members import with_members
from trayledger.functions.clock import wall_seconds
from trayledger.functions.text import is_filled
from trayledger.operators.joins import join_lookup
from trayledger.operators.ranking import first_per_key
from trayledger.operators.sequences import time_slot
from trayledger.operators.sizes import repartition_if_large
from trayledger.schemas import READER_COLUMNS
from trayledger.storage.scratch import materialize

_READER_SLOT_KEYS = [*READER_COLUMNS, "date", "slot"]


def suggest_accounts(
    swipes: DataFrame,
    members: DataFrame,
    within_seconds: int = 15,
    min_days: int = 3,
    min_closeness: float = 0.01,
) -> DataFrame:
    """Match each member with a null or empty account to the top-scoring member who has one.

    Two members co-occur on a date if both swipe at the same reader within ``within_seconds``. Their
    ``closeness`` score is the number of such dates divided by their combined swipe count, so busy
    shared cards score low. Ties go to the lowest id. Swipes matching several members are excluded.
    """
    slot_activity = materialize(
        _aggregate_swipes_by_slot(swipes, members, within_seconds + 1)
    )
    # Safe to prune early: a pair cannot have more days, or fewer swipes, than either member.
    eligible_members = materialize(
        slot_activity.groupBy("userid")
        .agg(F.sum("swipes").alias("count"), F.count_distinct("date").alias("days"))
        .filter(
            (F.col("days") >= min_days)
            & (F.col("days") / F.col("count") >= min_closeness)
        )
        .join(members.select("userid", "ophone"), "userid")
    )
    account_flags = eligible_members.select(
        "userid", is_filled("ophone").alias("booked")
    )
    eligible_slots = materialize(
        join_lookup(slot_activity.drop("swipes"), account_flags, ["userid"])
    )
    nearby_slots = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
    unbooked_slots = materialize(
        eligible_slots.filter("NOT booked").withColumn("slot", nearby_slots)
    )
    companion_renames = {
        "userid": "companion_id",
        "first": "other_first",
        "last": "other_last",
    }
    booked_slots = (
        eligible_slots.filter("booked")
        .drop("booked")
        .withColumnsRenamed(companion_renames)
    )
    gap_seconds = F.greatest(
        F.col("first") - F.col("other_last"), F.col("other_first") - F.col("last")
    )
    # Most pairs co-occur only once, by chance, so use a single shuffle of just the ids and date.
    frequent_pairs = (
        join_lookup(booked_slots, unbooked_slots.drop("booked"), _READER_SLOT_KEYS)
        .filter(gap_seconds <= within_seconds)
        .select("userid", "companion_id", "date")
        .repartition("userid", "companion_id")
        .groupBy("userid", "companion_id")
        .agg(F.count_distinct("date").alias("days_together"))
        .filter(F.col("days_together") >= min_days)
    )
    companions = eligible_members.selectExpr(
        "userid AS companion_id", "ophone AS account", "count AS more"
    )
    scored_pairs = (
        frequent_pairs.join(companions, "companion_id")
        .join(eligible_members.select("userid", "count"), "userid")
        .withColumn(
            "closeness", F.col("days_together") / (F.col("count") + F.col("more"))
        )
        .filter(F.col("closeness") >= min_closeness)
        .select("userid", "companion_id", "account", "days_together", "closeness")
    )
    return first_per_key(
        scored_pairs, ["userid"], [F.desc("closeness"), "companion_id"]
    )


def _aggregate_swipes_by_slot(
    swipes: DataFrame, members: DataFrame, slot_seconds: int
) -> DataFrame:
    """Count unambiguous swipes per member, reader and slot, with the first and last swipe time."""
    swipe_seconds = wall_seconds("time")
    matched_swipes = with_members(
        swipes, members.select("userid", "badgenumber", "cardno")
    )
    return (
        repartition_if_large(
            matched_swipes.withColumn("slot", time_slot(slot_seconds)),
            *_READER_SLOT_KEYS
        )
        .groupBy("id", "time", *_READER_SLOT_KEYS)
        .agg(F.min("userid").alias("userid"), F.max("userid").alias("highest"))
        .filter("userid = highest")
        .groupBy("userid", *_READER_SLOT_KEYS)
        .agg(
            F.count("*").alias("swipes"),
            F.min(swipe_seconds).alias("first"),
            F.max(swipe_seconds).alias("last"),
        )
    )
