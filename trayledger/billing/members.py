"""Swipe-to-member matching, and lookups in the member list and the card register.

A swipe matches every member whose badge number equals its pin or whose card equals its card. Spark
can only run an OR condition as a nested loop join, so both sides are unpivoted to one row per
credential and matched in a single equi-join. Empty credentials match each other; nulls do not.
"""

from collections.abc import Callable
from copy import copy
from functools import cached_property
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayledger.billing.swipes import CALENDAR_COLUMNS, with_calendar
from trayledger.functions import flags
from trayledger.operators.joins import can_broadcast, join_lookup, split_by_bloom_filter
from trayledger.operators.ranking import first_per_key
from trayledger.operators.skew import hot_key_predicate
from trayledger.operators.totals import union_by_name
from trayledger.storage.scratch import materialize, materialize_with_metric

_PIN_CARD_COLUMNS = ["pin", "card_no"]
_CREDENTIAL_KEYS = ["credential", "is_card"]
_MATCH_RESULT_COLUMNS = ["matched_by", "named"]
_HOT_NAME_MIN_SWIPES = 1_000


class MemberLookup:
    """A member lookup for a set of swipes, or any subset of it, that is reusable across jobs.

    If the member list is too large to broadcast, credentials are matched once, on first use.
    """

    def __init__(self, swipes: DataFrame, members: DataFrame) -> None:
        self.members = members
        self._shown = _DistinctCredentials(swipes)
        self._matched: DataFrame | None = None

    @classmethod
    def of(cls, swipes: DataFrame, members: DataFrame | Self) -> Self:
        """Return ``members`` if it is already a lookup; otherwise build a new one."""
        return members if isinstance(members, cls) else cls(swipes, members)

    def among(self, members: DataFrame) -> Self:
        """Return a lookup for the same swipes against a different member list."""
        lookup = copy(self)
        lookup.members, lookup._matched = members, None
        return lookup

    @property
    def shuffles(self) -> bool:
        """Whether joining the swipes to members requires a shuffle."""
        return not can_broadcast(self.members, copies=len(_PIN_CARD_COLUMNS))

    def named(self, swipes: DataFrame) -> DataFrame:
        """Return one row per swipe and matching named member, as in `join_named_members`."""
        if not self.shuffles:
            return join_named_members(swipes, self.members)
        return self._shown.attach(swipes, self._holders().filter(flags.is_named()))

    def unnamed(self, swipes: DataFrame) -> DataFrame:
        """Return one row per unmatched swipe, and one per swipe and matching unnamed member."""
        if not self.shuffles:
            return identify_members(swipes, self.members, only_unnamed=True).drop(
                *_MATCH_RESULT_COLUMNS
            )
        unnamed_matches = self._holders().filter(~flags.is_named())
        unmatched_pairs = self._shown.missing_from(self._holders())
        return self._shown.attach(
            swipes, materialize(union_by_name(unnamed_matches, unmatched_pairs))
        )

    def with_lane(self, named_swipes: DataFrame) -> DataFrame:
        """Add a ``lane`` partition key shared by all rows with the same full name and date.

        To limit skew, names with too many swipes for one task are salted with the date.
        """
        name_hash = F.xxhash64(flags.full_name()).alias("lane")
        counts = (
            self._holders().groupBy(name_hash).agg(F.sum("pair_swipes").alias("count"))
        )
        salt = F.when(
            hot_key_predicate(counts, ["lane"], _HOT_NAME_MIN_SWIPES), F.col("date")
        )
        return named_swipes.select("*", name_hash).withColumn(
            "lane", F.xxhash64("lane", salt)
        )

    def _holders(self) -> DataFrame:
        if self._matched is None:
            self._matched = materialize(
                _inner_join_members(self._shown.pairs, self.members)
            )
        return self._matched


def with_members(swipes: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per swipe and matching member, with the member's columns."""
    return _apply_member_match(swipes, members, _inner_join_members)


def join_named_members(swipes: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per swipe and matching member who has a name."""
    return with_members(swipes, members.filter(flags.is_named()))


def filter_anonymous_swipes(swipes: DataFrame, members: DataFrame) -> DataFrame:
    """Return the swipes that match no named member and therefore cannot be billed."""
    return _apply_member_match(
        swipes, members.filter(flags.is_named()), _anti_join_members
    )


def identify_members(
    swipes: DataFrame, members: DataFrame, only_unnamed: bool = False
) -> DataFrame:
    """Join like `with_members`, but keep unmatched swipes with null member columns.

    Adds ``matched_by`` (``pin``, ``card``, ``both`` or ``none``) and ``named``. With
    ``only_unnamed``, named rows are filtered out before any shuffle of the swipes.
    """
    by_pin = _equal_non_null("pin", "badgenumber")
    by_card = _equal_non_null("card_no", "cardno")
    matched_by = (
        F.when(by_pin & by_card, "both")
        .when(by_pin, "pin")
        .when(by_card, "card")
        .otherwise("none")
    )
    predicate = ~flags.is_named() if only_unnamed else F.lit(True)
    identified = _apply_member_match(
        swipes, members, lambda *dfs: _left_join_members(*dfs).filter(predicate)
    )
    return identified.withColumns({"matched_by": matched_by, "named": flags.is_named()})


def filter_unlisted_cards(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Return the rows whose ``card_no`` matches no member's card, regardless of pin."""
    return join_lookup(
        rows,
        _distinct_member_values(members, "cardno", "card_no"),
        ["card_no"],
        "left_anti",
    )


def _apply_member_match(
    swipes: DataFrame,
    members: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``join_fn`` to swipes, or to their distinct credentials if members can't be broadcast."""
    if can_broadcast(members, copies=len(_PIN_CARD_COLUMNS)):
        return join_fn(swipes, members)
    credentials = _DistinctCredentials(swipes)
    return credentials.attach(swipes, materialize(join_fn(credentials.pairs, members)))


class _DistinctCredentials:
    """The distinct (pin, card) pairs in a set of swipes, materialized on first use."""

    def __init__(self, swipes: DataFrame) -> None:
        self._swipes = swipes

    @cached_property
    def _counted(self) -> tuple[DataFrame, int | None]:
        pairs = self._swipes.groupBy(*_PIN_CARD_COLUMNS).agg(
            F.count("*").alias("pair_swipes")
        )
        return materialize_with_metric(pairs, F.sum("pair_swipes"))

    @cached_property
    def _number(self) -> Column:
        return _unique_pair_hash(self.pairs).alias("pair")

    @property
    def pairs(self) -> DataFrame:
        """The distinct ``pin`` and ``card_no`` pairs, with their swipe counts in ``pair_swipes``."""
        return self._counted[0]

    def missing_from(self, matched: DataFrame) -> DataFrame:
        """Return the `pairs` that have no row in ``matched``."""
        keyed_pairs = self.pairs.select("*", self._number)
        matched_keys = matched.select(self._number).hint("merge")
        return keyed_pairs.join(matched_keys, "pair", "left_anti").drop("pair")

    def attach(self, swipes: DataFrame, matched: DataFrame) -> DataFrame:
        """Join a subset of the swipes to ``matched``, a materialized enrichment of `pairs`.

        The swipes are shuffled once, as narrow rows: a hash key replaces pin and card, and the
        calendar columns are recomputed afterwards. If most swipes have no match, a Bloom filter
        prunes them before the shuffle.
        """
        pairs, total_count = self._counted
        matched_count = matched.agg(F.sum("pair_swipes")).first()[0]
        matched = matched.select("*", self._number).drop("pair_swipes")
        derived_columns = (
            CALENDAR_COLUMNS if {"time", *CALENDAR_COLUMNS} <= {*swipes.columns} else []
        )
        keyed_swipes = swipes.select("*", self._number).drop(
            *_PIN_CARD_COLUMNS, *derived_columns
        )
        if 2 * (matched_count or 0) < (total_count or 0):
            keyed_swipes, _ = split_by_bloom_filter(keyed_swipes, matched, "pair")
        counts = pairs.select(self._number, F.col("pair_swipes").alias("count"))
        joined = join_lookup(keyed_swipes, matched, ["pair"], key_counts=counts)
        columns = dict.fromkeys([*swipes.columns, *matched.drop("pair").columns])
        return (with_calendar(joined) if derived_columns else joined).select(*columns)


def _unique_pair_hash(pairs: DataFrame) -> Column:
    """Return a hash of pin and card, verified to be collision-free for the given distinct pairs."""
    for seed in count():
        pair_hash = F.xxhash64(F.lit(seed), F.col("pin").isNull(), *_PIN_CARD_COLUMNS)
        if pairs.groupBy(pair_hash).count().filter("count > 1").isEmpty():
            return pair_hash


def _inner_join_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    return _join_on_credentials(rows, members, "inner").drop(*_CREDENTIAL_KEYS)


def _anti_join_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    pins = _distinct_member_values(members, "badgenumber", "pin")
    return join_lookup(filter_unlisted_cards(rows, members), pins, ["pin"], "left_anti")


def _left_join_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    cards = _distinct_member_values(members, "cardno", "card_no").withColumn(
        "card_listed", F.lit(True)
    )
    joined = _join_on_credentials(
        join_lookup(rows, cards, ["card_no"], "left"), members, "left"
    )
    is_pin_row_without_card_match = ~F.col("is_card") & F.col("card_listed").isNull()
    filtered = joined.filter(
        F.col("userid").isNotNull() | is_pin_row_without_card_match
    )
    return filtered.drop("card_listed", *_CREDENTIAL_KEYS)


def _join_on_credentials(rows: DataFrame, members: DataFrame, how: str) -> DataFrame:
    """Join rows to members on pin or card, keeping only the pin row when both match."""
    member_credentials = _explode_credentials(members, "badgenumber", "cardno")
    joined = join_lookup(
        _explode_credentials(rows, *_PIN_CARD_COLUMNS),
        member_credentials,
        _CREDENTIAL_KEYS,
        how,
    )
    return joined.filter(~(F.col("is_card") & _equal_non_null("pin", "badgenumber")))


def _explode_credentials(
    rows: DataFrame, pin_column: str, card_column: str
) -> DataFrame:
    credential = F.when(F.col("is_card"), F.col(card_column)).otherwise(
        F.col(pin_column)
    )
    exploded = rows.withColumn("is_card", F.explode(F.lit([False, True])))
    return exploded.withColumn("credential", credential)


def _distinct_member_values(members: DataFrame, column: str, alias: str) -> DataFrame:
    return members.select(F.col(column).alias(alias)).dropna().distinct()


def _equal_non_null(left: str, right: str) -> Column:
    return F.coalesce(F.col(left) == F.col(right), F.lit(False))


def build_member_roster(members: DataFrame) -> DataFrame:
    """List every member with their account, card, and vegetarian and standing-order flags."""
    return members.select(
        "name",
        "lastname",
        F.col("ophone").alias("account"),
        flags.format_flag(flags.is_vegetarian()).alias("vegetarian_mark"),
        flags.format_flag(flags.has_standing_order()).alias("standing_order_mark"),
        "cardno",
    )


def get_access_level_holders(grants: DataFrame, level: int) -> DataFrame:
    """Return the distinct ``userid`` values that were granted the given access level."""
    level_grants = grants.filter(F.col("acclevelset_id") == level)
    return level_grants.select(F.col("employee_id").alias("userid")).distinct()


def members_with_access(members: DataFrame, grants: DataFrame, level: int) -> DataFrame:
    """Return the names of the members with the given access level, one row per member."""
    authorized_members = members.join(
        get_access_level_holders(grants, level), "userid", "left_semi"
    )
    return authorized_members.select("name", "lastname")


def get_first_register_entries(register: DataFrame) -> DataFrame:
    """Return the first row per card in the manually maintained register, ignoring later rows."""
    return first_per_key(register.dropna(subset="card_no"), ["card_no"], ["row_no"])


def first_match_lookup(rows: DataFrame, register: DataFrame) -> DataFrame:
    """Add ``register_row`` and ``holder`` from each card's first entry, preserving the row count."""
    entries = get_first_register_entries(register).select(
        "card_no", F.col("row_no").alias("register_row"), "holder"
    )
    joined = join_lookup(materialize(rows), entries, ["card_no"], "left")
    return joined.select(*rows.columns, "register_row", "holder")
