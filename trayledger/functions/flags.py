"""Billing flags and price tiers derived from member records.

The access-control system has no billing fields, so the office reuses contact fields: ``ophone``
is the bookkeeping account, and ``pager``, ``city`` and ``fphone`` hold flags. Codes must match
exactly. The predicates here return false, never null, for a missing flag.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trayledger.functions.cells import YES
from trayledger.functions.clock import FRIDAY, SATURDAY
from trayledger.functions.text import is_filled, strict_concat

FLAG_COLUMNS = ["fphone", "pager", "city"]


def is_vegetarian() -> Column:
    """Check whether the member pays the vegetarian price."""
    return F.col("pager").eqNullSafe("1")


def is_youth() -> Column:
    """Check whether the member is a youth, who is charged only for tariffs with ``youth`` set."""
    return F.col("city").eqNullSafe("1")


def is_group_member() -> Column:
    """Check whether the member belongs to the group that has its own price, ``kli``."""
    return F.col("city").eqNullSafe("2")


def has_standing_order() -> Column:
    """The member pays for weekend meals by standing order."""
    return F.col("fphone").eqNullSafe("2")


def in_standing_order_hours() -> Column:
    """Check whether the swipe occurred on Friday from 15:01 or on Saturday."""
    return (F.col("dow") == SATURDAY) | (
        (F.col("dow") == FRIDAY) & (F.col("hm") > "15:00")
    )


def is_named() -> Column:
    """Check whether the member has a first or last name, which is required for billing."""
    return is_filled("name") | is_filled("lastname")


def full_name() -> Column:
    """Concatenate the first and last name; null if either is null."""
    return strict_concat("name", " ", "lastname")


def price_tier() -> Column:
    """Return the name of the member's price tier."""
    return (
        F.when(is_vegetarian(), "vegetarian")
        .when(is_group_member(), "group")
        .otherwise("standard")
    )


def tier_price() -> Column:
    """Return the tariff's price for the member's tier."""
    return (
        F.when(is_vegetarian(), F.col("vegetarian"))
        .when(is_group_member(), F.col("kli"))
        .otherwise(F.col("price"))
    )


def two_tier_price() -> Column:
    """Return the vegetarian or standard price for kitchen totals, ignoring the group price."""
    return F.when(is_vegetarian(), F.col("vegetarian")).otherwise(F.col("price"))


def format_flag(flag: Column) -> Column:
    """Format a flag for reports: ``YES`` if true, otherwise an empty string."""
    return F.when(flag, YES).otherwise("")
