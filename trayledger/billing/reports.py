"""Queries, sort orders and column headers for the five monthly reports."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayledger.billing.members import MemberLookup
from trayledger.billing.swipes import with_reader
from trayledger.functions import flags
from trayledger.functions.clock import period_of
from trayledger.functions.text import strict_concat
from trayledger.operators.joins import broadcast_if_small
from trayledger.schemas import READER_COLUMNS
from trayledger.storage.reports import ReportColumn, ReportLayout

# Labels for the total rows in the meal totals and account totals reports.
MEAL_TOTAL_LABEL = "== Total =="
ACCOUNT_TOTAL_LABEL = 'סה"כ'

# Each report's columns, with the headers that bookkeeping expects in the workbooks.
_ACCOUNT_FIELD = ReportColumn("account", "string", 'מס כרטיס בהנה"ח')
_INCOME_FIELD = ReportColumn("income", "string", "הכנסה")
_READER_FIELDS = (
    ReportColumn("device_name", "string"),
    ReportColumn("event_point_name", "string"),
)
BILLING = ReportLayout(
    name="report",
    fields=(
        ReportColumn("name", "string", "שם"),
        ReportColumn("lastname", "string", "שם משפחה"),
        ReportColumn("phone", "string", "טלפון"),
        _ACCOUNT_FIELD,
        _INCOME_FIELD,
        ReportColumn("meal", "string", "סוג סעודה"),
        ReportColumn("note", "string", "פסצקה"),
        ReportColumn("amount", "int", "מחיר"),
        ReportColumn("date", "date", "תאריך"),
        ReportColumn("vegetarian_mark", "string", "צמחוני"),
        ReportColumn("credentials", "string", "מס' כרטיס/צ'יפ"),
        ReportColumn("reader", "string", "קולט"),
        ReportColumn("hm", "string"),
    ),
    order=("account", "lastname", "name", "date", "hm"),
    repeating=(
        "account",
        "lastname",
        "name",
        "phone",
        "note",
        "vegetarian_mark",
        "credentials",
    ),
)
MEAL_TOTALS = ReportLayout(
    name="meals",
    fields=(
        ReportColumn("meal", "string"),
        ReportColumn("day", "string"),
        ReportColumn("count", "bigint"),
        ReportColumn("sum", "bigint"),
    ),
    order=("meal", "day"),
)
ACCOUNT_TOTALS = ReportLayout(
    name="totals",
    fields=(
        ReportColumn("total_marker", "string", ACCOUNT_TOTAL_LABEL),
        _INCOME_FIELD,
        _ACCOUNT_FIELD,
        ReportColumn("amount", "bigint", "מחיר"),
    ),
    order=("income", "total_marker"),
)
READER_USAGE = ReportLayout(
    name="chip_reader",
    fields=(
        ReportColumn("count", "bigint"),
        ReportColumn("device", "string"),
        *_READER_FIELDS,
    ),
    order=("device_name", "event_point_name"),
)
UNKNOWN_SWIPES = ReportLayout(
    name="unknown",
    fields=(
        ReportColumn("day", "int"),
        ReportColumn("hm", "string"),
        ReportColumn("card_no", "string"),
        *_READER_FIELDS,
    ),
    order=("day", "hm"),
    order_only_on_paper=True,
)
LAYOUTS = (BILLING, MEAL_TOTALS, ACCOUNT_TOTALS, READER_USAGE, UNKNOWN_SWIPES)


def build_billing_lines(charges: DataFrame, readers: DataFrame) -> DataFrame:
    """Build the itemised bill. Phone and note columns are left empty for bookkeeping to fill in."""
    lines = with_reader(charges, readers).withColumns(
        {
            "phone": F.lit(""),
            "account": F.col("ophone"),
            "note": F.lit(""),
            "vegetarian_mark": flags.format_flag(flags.is_vegetarian()),
            "credentials": strict_concat("pin", ",", "card_no"),
            "reader": F.col("label"),
        }
    )
    return lines.select("period", *BILLING.columns)


def compute_meal_totals(charges: DataFrame) -> DataFrame:
    """Aggregate charge counts and two-tier revenue per meal and day, and per meal, in one pass."""
    day_label = F.when(F.grouping("day") == 1, MEAL_TOTAL_LABEL).otherwise(
        F.col("day").cast("string")
    )
    meal_keys = ["period", "meal"]
    return (
        charges.groupingSets([[*meal_keys, "day"], meal_keys], *meal_keys, "day")
        .agg(
            day_label.alias("day_text"),
            F.count("*").alias("count"),
            F.sum(flags.two_tier_price()).alias("sum"),
        )
        .select(*meal_keys, F.col("day_text").alias("day"), "count", "sum")
    )


def compute_account_totals(charges: DataFrame) -> DataFrame:
    """Aggregate the amount owed per revenue category and account, and per category, in one pass."""
    category_keys = ["period", "income"]
    is_total = F.col("is_total")
    return (
        charges.groupingSets(
            [[*category_keys, "ophone"], category_keys], *category_keys, "ophone"
        )
        .agg(
            (F.grouping("ophone") == 1).alias("is_total"),
            F.sum("amount").alias("amount"),
        )
        .select(
            "period",
            F.when(is_total, ACCOUNT_TOTAL_LABEL).otherwise("").alias("total_marker"),
            "income",
            F.when(is_total, "").otherwise(F.col("ophone")).alias("account"),
            "amount",
        )
    )


def filter_usage_records(log: DataFrame, readers: DataFrame) -> DataFrame:
    """Keep rows whose device and event point each match a reader, not necessarily the same one."""
    for name in READER_COLUMNS:
        log = log.join(broadcast_if_small(readers.select(name)), name, "left_semi")
    return log


def compute_reader_usage(
    log: DataFrame, readers: DataFrame, no_fallback: Collection[str]
) -> DataFrame:
    """Count raw log rows per month and reader, identifying each reader by its label.

    A reader without a label falls back to ``device--point``. If its device is in ``no_fallback``,
    it gets a null name and a count of 0 instead.
    """
    counts = (
        filter_usage_records(log.dropna(subset="time"), readers)
        .groupBy(period_of("time").alias("period"), *READER_COLUMNS)
        .count()
    )
    fallback_label = F.when(
        ~F.col("device_name").isin(list(no_fallback)),
        strict_concat("device_name", "--", "event_point_name"),
    )
    return (
        with_reader(counts, readers)
        .withColumn("device", F.coalesce("label", fallback_label))
        .withColumn(
            "count", F.when(F.col("device").isNull(), 0).otherwise(F.col("count"))
        )
        .select("period", *READER_USAGE.columns)
    )


def find_unknown_swipes(
    swipes: DataFrame, members: DataFrame | MemberLookup
) -> DataFrame:
    """Return one row per unmatched swipe, and one per swipe and matching unnamed member."""
    columns = ["period", *UNKNOWN_SWIPES.columns]
    unnamed_swipes = MemberLookup.of(swipes, members).unnamed(swipes)
    return unnamed_swipes.select("id", "userid", *columns).distinct().select(*columns)


def build_monthly_reports(
    charges: DataFrame,
    swipes: DataFrame,
    members: DataFrame | MemberLookup,
    readers: DataFrame,
    usage: DataFrame,
) -> dict[ReportLayout, DataFrame]:
    """Build all five reports, keyed by layout. ``usage`` is the result of `compute_reader_usage`."""
    return {
        BILLING: build_billing_lines(charges, readers),
        MEAL_TOTALS: compute_meal_totals(charges),
        ACCOUNT_TOTALS: compute_account_totals(charges),
        READER_USAGE: usage,
        UNKNOWN_SWIPES: find_unknown_swipes(swipes, members),
    }
