"""Calendar and wall-clock expressions.

Devices record local time without a zone. ``date_format``, ``date_trunc`` and ``timestampdiff``
convert such values through the session time zone and shift them around daylight-saving changes.
They are avoided here so that every result is independent of the session time zone.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

FRIDAY = 5
SATURDAY = 6
SECONDS_PER_DAY = 86_400
EPOCH = date(1970, 1, 1)


def period_of(column: str) -> Column:
    """Truncate a date or wall-clock timestamp to the first day of its month."""
    return F.trunc(F.col(column).cast("date"), "month")


def next_period(period: date) -> date:
    """Return the first day of the following month."""
    return (period.replace(day=1) + timedelta(days=31)).replace(day=1)


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def date_literals(dates: Iterable[date]) -> list[Column]:
    """Build date literals that work for any year.

    Passing a date to ``lit`` fails for year 1, which a faulty device clock can produce.
    """
    return [F.lit(day.isoformat()).cast("date") for day in dates]


def explode_dates(dates: Iterable[date]) -> Column:
    """Explode a small list of dates, such as billing periods, into one row per date."""
    return F.explode(F.array(*date_literals(dates)).cast("array<date>"))


def midnight(day: date) -> Column:
    """Return the start of the day as a ``timestamp_ntz`` literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def in_periods(column: str, periods: Iterable[date]) -> Column:
    """Match timestamps in the given months, using ranges to allow Parquet predicate pushdown."""
    timestamp = F.col(column)
    starts = set(periods)
    ends = set(map(next_period, starts))
    predicate = F.lit(False)
    for start, end in zip(sorted(starts - ends), sorted(ends - starts), strict=True):
        predicate |= (timestamp >= midnight(start)) & (timestamp < midnight(end))
    return predicate


def weekday_of(day: Column) -> Column:
    """Return the weekday of a date, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def date_in_period(day: Column) -> Column:
    """Convert a day of the month to a date in the row's ``period``; null if out of range."""
    is_valid_day = day.between(1, F.dayofmonth(F.last_day("period")))
    return F.when(is_valid_day, F.date_add("period", day - 1))


def wall_seconds(column: str) -> Column:
    """Return wall-clock seconds since 1970-01-01, treating every day as 86,400 seconds."""
    return (F.col(column) - midnight(EPOCH)).cast("bigint")


def from_wall_seconds(seconds: Column) -> Column:
    """Convert wall-clock seconds to a timestamp; the inverse of `wall_seconds`."""
    return midnight(EPOCH) + F.lit(timedelta(seconds=1)) * seconds


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a wall-clock timestamp."""
    return timestamp + F.lit(timedelta(seconds=seconds))


def second_of_day(column: str) -> Column:
    """Return wall-clock seconds since midnight."""
    return F.pmod(wall_seconds(column), F.lit(SECONDS_PER_DAY)).cast("int")


def format_hm(hour: Column, minute: Column) -> Column:
    """Format an hour and minute as zero-padded 24-hour ``HH:MM``."""
    return F.concat(
        F.lpad(hour.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(minute.cast("string"), 2, "0"),
    )


def is_hm(text: Column) -> Column:
    """Check whether a string is exactly ``HH:MM``, from 00:00 to 23:59."""
    return text.rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z")


def minute_of_day(column: str) -> Column:
    """Convert an ``HH:MM`` string to minutes since midnight; null for any other string."""
    text = F.col(column)
    return F.when(
        is_hm(text), text.substr(1, 2).cast("int") * 60 + text.substr(4, 2).cast("int")
    )
