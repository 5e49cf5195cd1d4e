"""Streaming jobs that maintain meal charges and account balances from the swipe log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayledger.billing.charging import (
    assess_swipes,
    charge_key,
    select_charges,
    filter_payable,
)
from trayledger.billing.swipes import extract_meal_swipes
from trayledger.operators.totals import union_by_name, sum_by_key
from trayledger.site import Site
from trayledger.streaming.job import StreamJob
from trayledger.streaming.tables import UpsertTable, build_range_filter

_CHARGE_SCHEMA = (
    "period date, id bigint, date date, hm string, name string, lastname string, ophone string, "
    "fphone string, pager string, city string, meal string, price int, vegetarian int, kli int, "
    "income string, p2 boolean, youth boolean, amount int"
)
_BALANCE_SCHEMA = (
    "period date, ophone string, charges bigint, amount bigint, last_date date, "
    "days array<struct<date: date, charges: bigint, amount: bigint>>"
)
_ACCOUNT_MONTH_KEY = ["period", "ophone"]


class MealCharges(StreamJob):
    """Computes meal charges incrementally as swipes arrive.

    Each batch is merged with the stored charges for the same key, using the monthly run's rules.
    Duplicates therefore have no effect, and an earlier swipe that arrives late replaces the charge.
    """

    def __init__(self, site: Site, folder: str) -> None:
        super().__init__(site, folder)
        self.tariffs = site.tariffs
        self.charges = UpsertTable(
            site.spark, f"{folder}/charges", _CHARGE_SCHEMA, charge_key()
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return extract_meal_swipes(stream_df, self.site.readers)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._charge(batch_df, batch_id)

    def read(self) -> DataFrame:
        charges_df = self.charges.read().withColumnRenamed("ophone", "account")
        return charges_df.select(
            "id",
            "date",
            "hm",
            "name",
            "lastname",
            "account",
            "income",
            "meal",
            "p2",
            "amount",
        )

    def _charge(self, swipes_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch's charges and return the inserted or updated rows."""
        site = self.site
        payable_df = filter_payable(
            assess_swipes(swipes_df, site.members, self.tariffs, site.exempt_people)
        )
        existing_df = self.charges.held(
            batch_id, payable_df, self.charges.key, build_range_filter("date")
        )
        return self.charges.update(
            batch_id,
            existing_df,
            select_charges(union_by_name(payable_df, existing_df)),
        )


class AccountBalances(MealCharges):
    """Maintains each account's running monthly balance from the streaming charges.

    Each balance stores its daily totals (at most 31) so that ``last_date`` can move back when a
    charge is reassigned to the account of a member with the same name.
    """

    def __init__(self, site: Site, folder: str) -> None:
        super().__init__(site, folder)
        self.balances = UpsertTable(
            site.spark, f"{folder}/balances", _BALANCE_SCHEMA, _ACCOUNT_MONTH_KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = self._charge(batch_df, batch_id)
        replaced_df = self.charges.held(
            batch_id, upserted_df, self.charges.key, build_range_filter("date")
        )
        deltas_df = _entries(upserted_df, 1).unionByName(_entries(replaced_df, -1))
        existing_df = self.balances.held(batch_id, deltas_df, _ACCOUNT_MONTH_KEY)
        existing_daily_df = existing_df.select(*_ACCOUNT_MONTH_KEY, F.inline("days"))
        updated_df = (
            sum_by_key([*_ACCOUNT_MONTH_KEY, "date"], deltas_df, existing_daily_df)
            .filter(F.col("charges") > 0)
            .groupBy(*_ACCOUNT_MONTH_KEY)
            .agg(
                F.sum("charges").alias("charges"),
                F.sum("amount").alias("amount"),
                F.max("date").alias("last_date"),
                F.sort_array(
                    F.collect_list(F.struct("date", "charges", "amount"))
                ).alias("days"),
            )
        )
        self.balances.update(batch_id, existing_df, updated_df)

    def read(self) -> DataFrame:
        return self.balances.read().withColumnRenamed("ophone", "account").drop("days")


def _entries(charges_df: DataFrame, sign: int) -> DataFrame:
    signed_amount = F.col("amount").cast("bigint") * sign
    return charges_df.select(
        *_ACCOUNT_MONTH_KEY,
        "date",
        F.lit(sign).alias("charges"),
        signed_amount.alias("amount"),
    )
