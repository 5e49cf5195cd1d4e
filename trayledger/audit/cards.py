"""Audits for unknown, misread, replaced and shared cards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayledger.billing.members import (
    filter_anonymous_swipes,
    first_match_lookup,
    get_first_register_entries,
    filter_unlisted_cards,
)
from trayledger.billing.swipes import deduplicate_swipes
from trayledger.billing.tariffs import match_tariffs
from trayledger.functions.text import is_filled
from trayledger.operators.graphs import resolve_chains
from trayledger.operators.joins import join_lookup
from trayledger.operators.sequences import skewed_key_predicate, with_previous
from trayledger.operators.similarity import substitution_join
from trayledger.operators.totals import union_by_name
from trayledger.storage.scratch import materialize


def unknown_card_worklist(
    swipes: DataFrame, members: DataFrame, tariffs: DataFrame, register: DataFrame
) -> DataFrame:
    """List cards whose swipes match no named member, with lost revenue and the register entry."""
    anonymous_swipes = filter_anonymous_swipes(
        swipes.filter(is_filled("card_no")), members
    )
    deduplicated_swipes = materialize(deduplicate_swipes(anonymous_swipes))
    meals = (
        match_tariffs(deduplicated_swipes, tariffs)
        .groupBy("card_no", "date", "meal")
        .agg(F.max("price").alias("price"))
    )
    card_totals = (
        union_by_name(deduplicated_swipes.select("card_no", "date", "id"), meals)
        .groupBy("card_no")
        .agg(
            F.count("id").alias("swipes"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("meal").alias("meals"),
            F.coalesce(F.sum("price"), F.lit(0)).alias("lost_amount"),
        )
    )
    return first_match_lookup(card_totals, register).drop("register_row")


def find_misread_cards(swipes: DataFrame, members: DataFrame) -> DataFrame:
    """Match each unlisted card to every member whose card number differs in one position."""
    unlisted_cards = (
        filter_unlisted_cards(swipes.filter(is_filled("card_no")), members)
        .groupBy("card_no")
        .agg(F.count_distinct("id").alias("swipes"))
    )
    member_cards = members.filter(is_filled("cardno")).select("userid", "cardno")
    return substitution_join(unlisted_cards, "card_no", member_cards, "cardno").select(
        "card_no", "userid", "cardno", "position", "swipes"
    )


def infer_card_owners(log: DataFrame, members: DataFrame) -> DataFrame:
    """For each unlisted card, return the member whose PIN was most often logged with it.

    Members sharing a badge get the same vote count, so votes are counted once per badge.
    """
    badges = (
        members.filter(is_filled("badgenumber"))
        .groupBy(F.col("badgenumber").alias("pin"))
        .agg(F.min("userid").alias("userid"), F.count("*").alias("holders"))
    )
    card_pin_counts = materialize(
        filter_unlisted_cards(log.filter(is_filled("card_no")), members)
        .groupBy("card_no", "pin")
        .agg(F.count_distinct("id").alias("records"))
    )
    votes = F.when(F.col("userid").isNotNull(), F.col("records"))
    return (
        join_lookup(card_pin_counts, badges, ["pin"], "left")
        .groupBy("card_no")
        .agg(
            F.min_by("userid", F.when(votes > 0, F.struct(-votes, "userid"))).alias(
                "userid"
            ),
            F.max(votes).alias("votes"),
            F.sum("holders").alias("candidates"),
            F.sum("records").alias("records"),
        )
        .dropna(subset="votes")
    )


def resolve_replacement_chains(register: DataFrame) -> DataFrame:
    """Resolve each registered card to its ``final_card``, or null if its chain has a cycle."""
    entries = materialize(
        get_first_register_entries(register.filter(is_filled("card_no"))).drop(
            "row_no", "holder"
        )
    )
    edges = entries.filter(is_filled("replaced_by")).select("card_no", "replaced_by")
    current_cards = entries.filter(~is_filled("replaced_by")).select(
        "card_no", "card_no", F.lit(0)
    )
    return (
        resolve_chains(edges.toDF("node", "successor"))
        .union(current_cards)
        .select(
            F.col("node").alias("card_no"),
            F.col("target").alias("final_card"),
            F.col("hops").cast("int"),
            F.col("target").isNull().alias("looped"),
        )
    )


def detect_card_sharing(swipes: DataFrame, within_seconds: int = 120) -> DataFrame:
    """Count meal device changes that are too fast for one person, per card and day."""
    card_swipes = swipes.filter(is_filled("card_no")).select(
        "id", "time", "card_no", "device_name"
    )
    device = F.col("device_name")
    is_skewed = skewed_key_predicate(card_swipes, ["card_no"], within_seconds)
    return (
        with_previous(
            card_swipes.distinct(),
            ["card_no"],
            device,
            within_seconds,
            crowded=is_skewed,
        )
        .filter(F.col("previous") != device)
        .groupBy("card_no", F.col("time").cast("date").alias("date"))
        .agg(
            F.count("*").alias("jumps"),
            F.min("gap_seconds").alias("min_gap_seconds"),
            F.min("time").alias("first_time"),
        )
    )
