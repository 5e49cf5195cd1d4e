"""Market basket analysis of the meals that members attend in the same week."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayledger.session import get_shuffle_partitions
from trayledger.storage.scratch import materialize, materialize_with_metric

_RULES_SCHEMA = (
    "antecedent array<string>, consequent string, baskets bigint, "
    "support double, confidence double, lift double"
)


def weekly_baskets(attendance: DataFrame) -> DataFrame:
    """Collect each member's distinct meals per week (Monday to Sunday) into ``items``."""
    member_weeks = attendance.groupBy("userid", F.trunc("date", "week"))
    return member_weeks.agg(F.collect_set("meal").alias("items")).select("items")


def affinity_rules(
    attendance: DataFrame,
    min_support: Fraction = Fraction(1, 100),
    min_confidence: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Mine single-consequent association rules from weekly meal baskets with FP-growth.

    The thresholds are exact fractions applied to integer counts, so a rule that falls exactly on
    a threshold is not lost to rounding.
    """
    baskets, n_baskets = materialize_with_metric(
        weekly_baskets(attendance), F.count("*")
    )
    if not n_baskets:
        return attendance.sparkSession.createDataFrame([], _RULES_SCHEMA)
    fp_growth = FPGrowth(
        minSupport=(math.ceil(min_support * n_baskets) - 0.5) / n_baskets,
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    frequent_itemsets = fp_growth.fit(baskets).freqItemsets
    itemsets = materialize(
        frequent_itemsets.select(F.sort_array("items").alias("items"), "freq")
    )
    item_counts = itemsets.filter(F.size("items") == 1).select(
        F.explode("items"), "freq"
    )
    joint_freq = F.col("freq")
    antecedent_freq = F.col("antecedents")
    return (
        itemsets.withColumn("consequent", F.explode("items"))
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
        .join(itemsets.toDF("antecedent", "antecedents"), "antecedent")
        .join(item_counts.toDF("consequent", "consequents"), "consequent")
        .filter(
            joint_freq * min_confidence.denominator
            >= antecedent_freq * min_confidence.numerator
        )
        .select(
            "antecedent",
            "consequent",
            joint_freq.alias("baskets"),
            (joint_freq / n_baskets).alias("support"),
            (joint_freq / antecedent_freq).alias("confidence"),
            (joint_freq / antecedent_freq / (F.col("consequents") / n_baskets)).alias(
                "lift"
            ),
        )
    )
