"""Determine which swipes are charged and at what price.

When the member list can be broadcast, computing charges from the raw log takes one scan and one
shuffle: `select_charges` deduplicates log records, equivalent members, repeated tariffs and repeat
visits to a meal in a single step. A larger list requires two shuffles of narrow rows: one by
credentials to join the members, and one by name to select the charges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayledger.billing.members import MemberLookup, join_named_members
from trayledger.billing.swipes import CALENDAR_COLUMNS, SWIPE_COLUMNS, with_calendar
from trayledger.billing.tariffs import PRICES, match_tariffs
from trayledger.functions import flags
from trayledger.operators.joins import broadcast_if_small
from trayledger.operators.ranking import first_per_key
from trayledger.operators.sizes import estimate_task_count
from trayledger.schemas import READER_COLUMNS
from trayledger.storage.scratch import materialize

PAYER_COLUMNS = ["name", "lastname", "ophone"]
RATED_COLUMNS = [
    *SWIPE_COLUMNS,
    *PAYER_COLUMNS,
    *flags.FLAG_COLUMNS,
    "meal",
    *PRICES,
    "income",
    "p2",
    "youth",
]
CHARGE_COLUMNS = [*RATED_COLUMNS, "date", "amount"]

# Columns that can differ between rated rows with the same date, meal and tariff type, in order of
# precedence. The id determines all other swipe columns.
_TIEBREAK_COLUMNS = [
    "id",
    "ophone",
    "name",
    "lastname",
    *flags.FLAG_COLUMNS,
    *PRICES,
    "income",
    "youth",
]


def with_exemption(df: DataFrame, exempt_people: DataFrame) -> DataFrame:
    """Add the first ``exemption`` that applies to each rated row, or null if none applies."""
    exempt_names = exempt_people.select("name", "lastname", F.lit(True).alias("listed"))
    exemption = (
        F.when(flags.is_youth() & ~F.col("youth"), "youth")
        .when(flags.is_group_member() & (F.coalesce("kli", F.lit(0)) == 0), "group")
        .when(
            flags.has_standing_order() & flags.in_standing_order_hours(),
            "standing_order",
        )
        .when(F.col("listed"), "person")
    )
    joined = df.join(
        broadcast_if_small(exempt_names.distinct()), ["name", "lastname"], "left"
    )
    return joined.withColumn("exemption", exemption).drop("listed")


def assess_swipes(
    swipes: DataFrame,
    members: DataFrame | MemberLookup,
    tariffs: DataFrame,
    exempt_people: DataFrame,
) -> DataFrame:
    """Return one row per swipe, named member and matching tariff, with its ``exemption``.

    Swipes outside all meal hours are kept with null tariff columns. Rows are not deduplicated.
    """
    is_lookup = isinstance(members, MemberLookup)
    named_swipes = (
        members.named(swipes) if is_lookup else join_named_members(swipes, members)
    )
    matched = match_tariffs(named_swipes, tariffs, "left")
    columns = dict.fromkeys([*RATED_COLUMNS, *swipes.columns, "exemption"])
    return with_exemption(matched, exempt_people).select(*columns)


def filter_payable(assessed: DataFrame) -> DataFrame:
    """Return the assessed rows that have no exemption."""
    return assessed.filter(F.col("exemption").isNull()).drop("exemption")


def get_rated_swipes(assessed: DataFrame) -> DataFrame:
    """Return the distinct payable rows, including those without a tariff."""
    return filter_payable(assessed).select(*RATED_COLUMNS).distinct()


def charge_key() -> list[Column]:
    """Return the key used to deduplicate rated rows into charges.

    For a once-per-meal tariff, the key is the date, meal and full name. It uses the name rather
    than the member id, so members with the same name share a charge, as do all members with a null
    name part. For a pay-per-swipe tariff (``p2``), only exact duplicates share a key.
    """
    per_swipe_key = F.when(F.col("p2"), F.struct(*_TIEBREAK_COLUMNS))
    return [flags.full_name(), F.col("date"), F.col("meal"), per_swipe_key]


def charge_precedence() -> list[Column]:
    """Return the sort order within a charge key: earliest minute, lowest id, other tiebreakers."""
    return [F.asc_nulls_last(name) for name in ["hm", *_TIEBREAK_COLUMNS]]


def select_charges(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the first rated row with a tariff for each charge key and add its ``amount``.

    The ``within`` columns are added to the deduplication key.
    """
    with_tariff = df.filter(F.col("p2").isNotNull())
    deduplicated = first_per_key(
        with_tariff, [*within, *charge_key()], charge_precedence()
    )
    return deduplicated.withColumn("amount", flags.tier_price())


def charge_swipes(
    swipes: DataFrame,
    members: DataFrame | MemberLookup,
    tariffs: DataFrame,
    exempt_people: DataFrame,
) -> DataFrame:
    """Return one row per charge, with the `CHARGE_COLUMNS` and the swipe's ``time``."""
    lookup = MemberLookup.of(swipes, members)
    if not lookup.shuffles:
        return select_charges(
            filter_payable(assess_swipes(swipes, lookup, tariffs, exempt_people))
        )
    rated = filter_payable(
        with_exemption(
            _match_partitioned_swipes(swipes, lookup, tariffs), exempt_people
        )
    )
    columns = dict.fromkeys([*RATED_COLUMNS, *swipes.columns, "amount"])
    return select_charges(rated, within=["lane"]).select(*columns)


def _match_partitioned_swipes(
    swipes: DataFrame, lookup: MemberLookup, tariffs: DataFrame
) -> DataFrame:
    """Return one row per swipe, named member and tariff, partitioned by ``lane``.

    Rows with the same charge key share a ``lane``. To reduce shuffle size, a surrogate key replaces
    the tariff and reader columns, and the calendar columns are recomputed afterwards. Each payer's
    rows are contiguous, so the payer columns compress very well when packed into one struct.
    """
    tariffs = materialize(
        tariffs.withColumn("tariff_no", F.monotonically_increasing_id())
    )
    matched = match_tariffs(swipes, tariffs).select(
        *swipes.drop(*READER_COLUMNS).columns, "tariff_no"
    )
    payer_columns = ["pin", "card_no", *PAYER_COLUMNS, *flags.FLAG_COLUMNS]
    other_columns = ["lane", *matched.drop(*payer_columns, *CALENDAR_COLUMNS).columns]
    packed = lookup.with_lane(lookup.named(matched)).select(
        F.struct(*payer_columns).alias("payer"), *other_columns
    )
    num_partitions = estimate_task_count(swipes)
    packed = (
        packed.repartition(num_partitions, "lane")
        if num_partitions > 1
        else packed.repartition("lane")
    )
    tariff_lookup = broadcast_if_small(tariffs.drop(*CALENDAR_COLUMNS))
    return with_calendar(packed.select("payer.*", *other_columns)).join(
        tariff_lookup, "tariff_no"
    )


def compute_account_balances(charges: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count ``charges`` and sum their ``amount`` per month, ``account`` and any extra keys."""
    return charges.groupBy("period", F.col("ophone").alias("account"), *extra_keys).agg(
        F.count("*").alias("charges"), F.sum("amount").alias("amount")
    )
