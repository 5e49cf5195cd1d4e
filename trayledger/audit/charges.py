"""Audits for waived, missed and duplicate meal charges."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayledger.billing.charging import PAYER_COLUMNS, select_charges, filter_payable
from trayledger.billing.members import join_named_members
from trayledger.billing.tariffs import match_tariffs
from trayledger.functions import flags
from trayledger.functions.clock import explode_dates
from trayledger.functions.text import is_filled
from trayledger.operators.sequences import skewed_key_predicate, with_previous
from trayledger.operators.totals import sum_by_key
from trayledger.schemas import READER_COLUMNS
from trayledger.storage.scratch import materialize


def exemption_cost(assessed: DataFrame) -> DataFrame:
    """Sum waived charges at the standard price per month, exemption and income category."""
    exempt_swipes = assessed.filter(F.col("exemption").isNotNull())
    return (
        select_charges(exempt_swipes, within=["exemption"])
        .groupBy("period", F.col("exemption").alias("rule"), "income")
        .agg(F.count("*").alias("waived_meals"), F.sum("price").alias("waived_amount"))
    )


def report_reconciliation(charges: DataFrame) -> DataFrame:
    """Compare bills per month and meal with the meal totals, which ignore the group price."""
    billed = F.sum("amount")
    reported = F.sum(flags.two_tier_price())
    return charges.groupBy("period", "meal").agg(
        F.count("*").alias("charges"),
        billed.alias("billed"),
        reported.alias("reported"),
        (reported - billed).alias("difference"),
        F.count_if(flags.price_tier() == "group").alias("group_charges"),
    )


def namesake_underbilling(assessed: DataFrame) -> DataFrame:
    """Sum once-per-meal charges missed because payers share a name, per month and payer.

    Computed as what each payer would be charged independently, minus their actual charges. This
    avoids ranking all payers with an incomplete name, who form one skewed group at every meal.
    """
    expected_charges = select_charges(
        filter_payable(assessed).filter(~F.col("p2")), within=PAYER_COLUMNS
    )

    def to_signed_deltas(charges: DataFrame, sign: int) -> DataFrame:
        return charges.select(
            "period",
            *PAYER_COLUMNS,
            F.lit(sign).alias("missed_charges"),
            (F.col("amount").cast("bigint") * sign).alias("missed_amount"),
        )

    return (
        sum_by_key(
            ["period", *PAYER_COLUMNS],
            to_signed_deltas(expected_charges, 1),
            to_signed_deltas(select_charges(expected_charges), -1),
        )
        .filter(F.col("missed_charges") > 0)
        .withColumnRenamed("ophone", "account")
    )


def multiply_charged_swipes(charges: DataFrame) -> DataFrame:
    """Find swipes with multiple charges. ``excess`` is the total minus the largest charge."""
    return (
        charges.withColumn("charges", F.count("*").over(Window.partitionBy("id")))
        .filter(F.col("charges") > 1)
        .groupBy("id", "date", "charges")
        .agg(
            F.count_distinct(F.struct(*PAYER_COLUMNS)).alias("payers"),
            F.count_distinct("meal").alias("meals"),
            F.sum("amount").alias("amount"),
            (F.sum("amount") - F.max("amount")).alias("excess"),
        )
    )


def find_double_taps(charges: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find pay-per-swipe charges that closely follow the payer's previous one at that reader."""
    partition_keys = ["date", "meal", *READER_COLUMNS, *PAYER_COLUMNS]
    swipe_charges = materialize(
        charges.filter("p2")
        .groupBy("id", "time", *partition_keys)
        .agg(F.sum("amount").alias("amount"))
    )
    is_skewed = skewed_key_predicate(swipe_charges, partition_keys, within_seconds)
    return (
        with_previous(
            swipe_charges,
            partition_keys,
            F.col("id"),
            within_seconds,
            crowded=is_skewed,
        )
        .dropna(subset="previous")
        .select(
            "id", "date", "meal", *PAYER_COLUMNS, "previous", "gap_seconds", "amount"
        )
        .withColumnsRenamed({"ophone": "account", "previous": "previous_id"})
    )


def standing_order_usage(
    swipes: DataFrame, members: DataFrame, tariffs: DataFrame, periods: Collection[date]
) -> DataFrame:
    """Compute the count and value of covered meals per standing-order member and month."""
    subscribers = members.filter(flags.has_standing_order())
    covered_swipes = join_named_members(
        swipes.filter(flags.in_standing_order_hours()), subscribers
    )
    covered_meals = (
        match_tariffs(covered_swipes, tariffs)
        .groupBy("period", "userid", "ophone", "day", "meal")
        .agg(F.lit(1).alias("meals"), F.max(flags.tier_price()).alias("meal_value"))
        .drop("day", "meal")
    )
    subscriber_periods = subscribers.select(
        explode_dates(periods).alias("period"), "userid", "ophone"
    )
    usage = sum_by_key(
        ["period", "userid", "ophone"], covered_meals, subscriber_periods
    )
    return usage.withColumnRenamed("ophone", "account")


def unusual_account_days(
    charges: DataFrame, min_days: int = 10, mad_multiplier: int = 5, min_mad: int = 20
) -> DataFrame:
    """Find unusually high daily totals per account using the median absolute deviation (MAD).

    Medians are exact. They are computed over daily sums, so an account has at most one row per day.
    """
    account_window = Window.partitionBy("account")
    threshold = F.col("median") + mad_multiplier * F.greatest("mad", F.lit(min_mad))
    return (
        charges.filter(is_filled("ophone"))
        .groupBy(F.col("ophone").alias("account"), "date")
        .agg(F.sum("amount").alias("amount"))
        .withColumns(
            {
                "days": F.count("*").over(account_window),
                "median": F.median("amount").over(account_window),
            }
        )
        .filter(F.col("days") >= min_days)
        .withColumn(
            "mad",
            F.median(F.abs(F.col("amount") - F.col("median"))).over(account_window),
        )
        .filter(F.col("amount") > threshold)
        .drop("days")
    )
