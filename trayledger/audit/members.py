"""Audits for invalid, duplicate or linked member records that cause billing errors."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayledger.billing.members import get_access_level_holders, with_members
from trayledger.functions import flags
from trayledger.functions.text import is_filled
from trayledger.operators.graphs import connected_components
from trayledger.operators.joins import join_lookup
from trayledger.operators.similarity import one_edit_pairs
from trayledger.operators.totals import count_by_key, union_by_name
from trayledger.session import get_shuffle_partitions
from trayledger.storage.scratch import materialize
from trayledger.storage.tables import period_in

_KNOWN_FLAG_VALUES = ["", "0", "1", "2"]


def find_member_issues(members: DataFrame) -> DataFrame:
    """Return one row per member and issue. ``group_size`` counts the members sharing the value."""
    identifiers = members.select(
        "userid",
        F.col("badgenumber").alias("shared_badge"),
        F.col("cardno").alias("shared_card"),
        F.when(flags.is_named(), flags.full_name()).alias("namesake"),
    )
    identifier_values = identifiers.unpivot("userid", None, "issue", "value").dropna()
    duplicate_values = count_by_key(
        identifier_values, ["issue", "value"], "group_size"
    ).filter("group_size > 1")
    duplicate_issues = join_lookup(
        identifier_values, materialize(duplicate_values), ["issue", "value"]
    )

    has_invalid_flag = F.exists(
        F.array(*flags.FLAG_COLUMNS), lambda flag: ~flag.isin(_KNOWN_FLAG_VALUES)
    )
    row_checks = F.array(
        F.when(~flags.is_named(), "nameless").when(
            flags.full_name().isNull(), "half_name"
        ),
        F.when(~is_filled("ophone"), "no_account"),
        F.when(has_invalid_flag, "odd_flag"),
    )
    row_issues = members.select("userid", F.explode(row_checks).alias("issue")).dropna()
    return union_by_name(row_issues, duplicate_issues.drop("value"))


def find_duplicate_candidates(members: DataFrame) -> DataFrame:
    """Find member pairs on one account whose names are within edit distance 1, ignoring case.

    Only distinct names are compared, however many members share them. Matches are repartitioned by
    member so that pair generation for a very common name is spread across tasks.
    """
    member_names = members.filter(
        is_filled("name") & is_filled("lastname") & is_filled("ophone")
    ).select(
        "userid",
        F.col("ophone").alias("account"),
        F.lower(flags.full_name()).alias("text"),
    )
    name_counts = materialize(
        count_by_key(member_names, ["account", "text"], "bearers")
    )
    exact_matches = name_counts.filter("bearers > 1").select(
        "account", "text", "text", F.lit(0)
    )
    left_candidates = materialize(
        one_edit_pairs(name_counts.drop("bearers"), "account")
        .withColumn("distance", F.lit(1))
        .union(exact_matches)
        .join(member_names.toDF("a", "account", "text_a"), ["account", "text_a"])
        .repartition(get_shuffle_partitions(members.sparkSession), "a")
    )
    pairs = join_lookup(
        left_candidates,
        member_names.toDF("b", "account", "text_b"),
        ["account", "text_b"],
    )
    return pairs.filter((F.col("distance") == 1) | (F.col("a") < F.col("b"))).select(
        F.least("a", "b").alias("userid_a"),
        F.greatest("a", "b").alias("userid_b"),
        "account",
        "distance",
    )


def _credential_keys(badge_column: str, card_column: str) -> list[Column]:
    """Return badge and card keys, prefixed to avoid collisions. Missing credentials yield null."""
    return [
        F.when(is_filled(column), F.concat(F.lit(prefix), column))
        for prefix, column in (("badge:", badge_column), ("card:", card_column))
    ]


def _build_member_edges(members: DataFrame, swipes: DataFrame) -> DataFrame:
    """Build edges between members who share a credential or match the same swipe.

    The lowest user id represents all holders of a credential, so a widely shared credential
    produces one edge per member instead of one per pair.
    """
    credentials = members.select(
        "userid",
        F.explode(F.array(*_credential_keys("badgenumber", "cardno"))).alias("held"),
    ).dropna()
    representatives = materialize(
        credentials.groupBy("held").agg(F.min("userid").alias("lowest"))
    )
    credential_edges = join_lookup(credentials, representatives, ["held"]).select(
        "userid", "lowest"
    )
    credential_pairs = materialize(
        swipes.select("pin", "card_no")
        .distinct()
        .select(*_credential_keys("pin", "card_no"))
        .toDF("badge", "card")
    )
    badge_matches = join_lookup(
        credential_pairs, representatives.toDF("badge", "a"), ["badge"]
    )
    swipe_edges = join_lookup(
        badge_matches, representatives.toDF("card", "b"), ["card"]
    )
    return swipe_edges.select("a", "b").union(credential_edges)


def identity_clusters(members: DataFrame, swipes: DataFrame) -> DataFrame:
    """Cluster members into connected components linked by shared credentials or swipes."""
    components = connected_components(_build_member_edges(members, swipes)).toDF(
        "userid", "component"
    )
    clustered_members = members.join(components, "userid", "left").select(
        "userid",
        F.coalesce("component", "userid").alias("cluster_id"),
        F.when(is_filled("ophone"), F.col("ophone")).alias("account"),
    )
    cluster_stats = clustered_members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.count_distinct("account").alias("accounts"),
    )
    return join_lookup(
        clustered_members, materialize(cluster_stats), ["cluster_id"]
    ).select("userid", "cluster_id", "cluster_size", "accounts")


def access_review(
    swipes: DataFrame,
    members: DataFrame,
    grants: DataFrame,
    level: int,
    periods: Collection[date],
) -> DataFrame:
    """Find members with the access level but no swipes in ``periods``, or swipes but no grant."""
    credential_activity = materialize(
        swipes.select("id", "pin", "card_no", "period", "date")
        .distinct()
        .groupBy("pin", "card_no")
        .agg(
            F.count_if(period_in(periods)).alias("swipes"),
            F.max("date").alias("last_date"),
        )
    )
    member_activity = with_members(credential_activity, members).select(
        "userid", "swipes", "last_date"
    )
    granted_members = members.join(
        get_access_level_holders(grants, level), "userid", "left_semi"
    ).select("userid", F.lit(0).alias("swipes"), F.lit(True).alias("granted"))
    has_grant = F.count("granted") > 0
    has_swipes = F.sum("swipes") > 0
    finding = F.when(has_grant & ~has_swipes, "unused").when(
        has_swipes & ~has_grant, "ungranted"
    )
    return (
        union_by_name(member_activity, granted_members)
        .groupBy("userid")
        .agg(
            finding.alias("finding"),
            F.sum("swipes").alias("swipes"),
            F.max("last_date").alias("last_date"),
        )
        .dropna(subset="finding")
    )
