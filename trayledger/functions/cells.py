"""Column expressions for parsing price sheet cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trayledger.functions.text import parse_strict_int, trim_white_space

# Hebrew tokens used in price sheets and reports: yes, no, and the weekdays starting on Sunday.
YES = "כן"
NO = "לא"
WEEKDAYS = ("א'", "ב'", "ג'", "ד'", "ה'", "ו'", "ש'")

_GERESH = "\u05f3"


def decode_weekday(cell: Column) -> Column:
    """Parse a weekday token as 0 (Sunday) to 6 (Saturday); null unless it matches exactly."""
    position = F.array_position(F.lit(list(WEEKDAYS)), cell).cast("int")
    return F.when(position > 0, position - 1)


def encode_weekday(dow: Column) -> Column:
    """Return the token for a weekday number."""
    return F.get(F.lit(list(WEEKDAYS)), dow)


def decode_yes_no(cell: Column) -> Column:
    """Parse a yes/no token as a boolean; null unless it matches exactly."""
    return F.when(cell.isin(YES, NO), cell == YES)


def clean_label(cell: Column) -> Column:
    """Trim a meal or category name and replace each apostrophe with a Hebrew geresh."""
    return trim_white_space(F.translate(cell, "'", _GERESH))


def default_income(income: Column, meal: Column) -> Column:
    """Return the revenue category, falling back to the meal name when it is empty."""
    return F.when(income == "", meal).otherwise(income)


def split_hours(cell: Column) -> tuple[Column, Column]:
    """Split a time range like ``06.30-09.15`` into start and finish.

    The finish is null if there is no dash. Both values are left unpadded and untrimmed, because
    swipe times are compared with them as strings.
    """
    parts = F.split(F.translate(cell, ".", ":"), "-")
    return F.get(parts, 0), F.get(parts, 1)


def int_or_zero(cell: Column) -> Column:
    """Parse an integer price. Blank, fractional and whitespace-padded cells default to 0."""
    return F.coalesce(parse_strict_int(cell), F.lit(0))
