"""Revenue and price history analytics.

Charges are pre-aggregated before any window function or ``collect_list`` to avoid skew from the
house account. Like any other account, it is reduced to one row per month, or per day and meal.
"""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayledger.billing.charging import CHARGE_COLUMNS, compute_account_balances
from trayledger.functions.clock import date_in_period, calendar_months_between
from trayledger.functions.flags import price_tier
from trayledger.functions.text import is_filled
from trayledger.operators.ranking import top_per_key
from trayledger.operators.totals import count_by_key
from trayledger.schemas import READER_COLUMNS
from trayledger.session import get_shuffle_partitions
from trayledger.storage.scratch import materialize, materialize_with_metric

_CATEGORY_KEYS = ["period", "income"]


def member_statements(charges_df: DataFrame) -> DataFrame:
    """Build one statement per month and payer, with ``lines`` sorted by date and meal."""
    statement_keys = ["period", "account", "name", "lastname"]
    line_items = F.sort_array(
        F.collect_list(F.struct("date", "meal", "charges", "amount"))
    )
    return (
        charges_df.withColumnRenamed("ophone", "account")
        .groupBy(*statement_keys, "date", "meal")
        .agg(F.count("*").alias("charges"), F.sum("amount").alias("amount"))
        .groupBy(*statement_keys)
        .agg(F.sum("amount").alias("total"), line_items.alias("lines"))
    )


def compute_account_trend(charges_df: DataFrame) -> DataFrame:
    """Return each account's monthly bill, month-over-month change and year-to-date total.

    Months with no charges after an account's first bill are filled with zero.
    """
    balances_df, latest_period = materialize_with_metric(
        compute_account_balances(charges_df), F.max("period")
    )
    account_window = Window.partitionBy("account").orderBy("period")
    ytd_window = Window.partitionBy("account", F.year("period")).orderBy("period")
    next_billed_period = F.coalesce(
        F.lead("period").over(account_window),
        F.add_months(F.lit(latest_period).cast("date"), 1),
    )
    return (
        balances_df.withColumn(
            "months", calendar_months_between(F.col("period"), next_billed_period)
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("months") - 1)))
        .select(
            "account",
            F.add_months("period", F.col("step")).alias("period"),
            F.when(F.col("step") == 0, F.col("amount")).otherwise(0).alias("amount"),
        )
        .withColumn("change", F.col("amount") - F.lag("amount").over(account_window))
        .withColumn("year_to_date", F.sum("amount").over(ytd_window))
    )


def top_accounts(charges_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top accounts by amount per month and category, with their share of the total."""
    account_totals_df = materialize(
        charges_df.groupBy(*_CATEGORY_KEYS, F.col("ophone").alias("account")).agg(
            F.sum("amount").alias("amount")
        )
    )
    category_totals_df = account_totals_df.groupBy(*_CATEGORY_KEYS).agg(
        F.sum("amount").alias("total")
    )
    valid_accounts_df = account_totals_df.filter(is_filled("account"))
    return (
        top_per_key(
            valid_accounts_df, _CATEGORY_KEYS, [F.desc("amount"), "account"], top_n
        )
        .join(category_totals_df, _CATEGORY_KEYS)
        .withColumn("share", F.try_divide("amount", "total"))
        .select(*_CATEGORY_KEYS, "place", "account", "amount", "share")
    )


def revenue_cube(charges_df: DataFrame) -> DataFrame:
    """Build a cube of charges, revenue and paying accounts over month, category, device and tier.

    Each account is aggregated within one task, so the sixteen grouping sets are never shuffled
    per account, as they would be for a distinct count with ``cube()``.
    """
    dimensions = [*_CATEGORY_KEYS, "device_name", "tier"]
    dimension_options = ([F.col(name), F.lit(None).alias(name)] for name in dimensions)
    grouping_sets = F.array(
        *(F.struct(*grouping_set) for grouping_set in product(*dimension_options))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("charges", "amount")]
    return (
        charges_df.withColumn("tier", price_tier())
        .groupBy(
            *dimensions, F.when(is_filled("ophone"), F.col("ophone")).alias("account")
        )
        .agg(F.count("*").alias("charges"), F.sum("amount").alias("amount"))
        .repartition(get_shuffle_partitions(charges_df.sparkSession), "account")
        .select("account", "charges", "amount", F.inline(grouping_sets))
        .groupBy("account", *dimensions)
        .agg(*sum_exprs)
        .groupBy(*dimensions)
        .agg(*sum_exprs, F.count("account").alias("accounts"))
    )


def sample_charges(charges_df: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Draw a random sample of charges stratified by month and category, with sampling weights.

    Charge rows are unique, so ordering by a hash of the whole row gives a uniform sample that is
    independent of row order and partitioning.
    """
    output_columns = [*_CATEGORY_KEYS, "id", "date", "meal", "account", "amount"]
    hashed_df = materialize(
        charges_df.withColumn("ticket", F.xxhash64(F.lit(seed), *CHARGE_COLUMNS))
        .withColumnRenamed("ophone", "account")
        .select(*output_columns, "ticket")
    )
    return (
        top_per_key(hashed_df, _CATEGORY_KEYS, ["ticket", *output_columns], size)
        .join(count_by_key(hashed_df, _CATEGORY_KEYS, "stratum_size"), _CATEGORY_KEYS)
        .withColumn(
            "weight", F.col("stratum_size") / F.least("stratum_size", F.lit(size))
        )
        .drop("ticket", "place")
    )


def price_history(tariffs_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the highest daily standard price per meal and reader."""
    meal_reader_keys = ["meal", *READER_COLUMNS]
    date_window = Window.partitionBy(*meal_reader_keys).orderBy("date")
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(*meal_reader_keys).orderBy("valid_from")
    )
    return (
        tariffs_df.groupBy(
            *meal_reader_keys, date_in_period(F.col("day")).alias("date")
        )
        .agg(F.max("price").alias("price"))
        .dropna(subset="date")
        .withColumn("changed", F.col("price") != F.lag("price").over(date_window))
        .withColumn("run", F.count_if("changed").over(date_window))
        .groupBy(*meal_reader_keys, "run", "price")
        .agg(F.min("date").alias("valid_from"), F.count("*").alias("days"))
        .select(
            *meal_reader_keys,
            "valid_from",
            F.date_sub(next_valid_from, 1).alias("valid_to"),
            "price",
            "days"
        )
    )
