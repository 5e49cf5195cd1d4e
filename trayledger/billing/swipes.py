"""Extract swipes at meal readers from the raw log.

The log contains exact duplicates. `extract_meal_swipes` keeps them because nearly every job has a
downstream aggregation that removes them anyway; deduplicating first would add a shuffle of the
whole log. Functions that take ``swipes`` therefore give the same result with or without duplicates.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayledger.functions.clock import (
    EPOCH,
    format_hm,
    in_periods,
    midnight,
    weekday_of,
)
from trayledger.operators.joins import broadcast_if_small
from trayledger.schemas import READER_COLUMNS

SWIPE_COLUMNS = ["period", "id", "pin", "card_no", *READER_COLUMNS, "dow", "day", "hm"]
CALENDAR_COLUMNS = ["date", "period", "dow", "day", "hm"]

_RAW_SWIPE_COLUMNS = ["id", "time", "pin", "card_no", *READER_COLUMNS]


def filter_by_month(log: DataFrame, periods: Iterable[date]) -> DataFrame:
    """Return the records in the given months, excluding those with a null time."""
    return log.filter(in_periods("time", periods))


def filter_registered_records(log: DataFrame, readers: DataFrame) -> DataFrame:
    """Return the records whose (device, event point) pair exactly matches a meal reader."""
    return log.join(broadcast_if_small(readers), READER_COLUMNS, "left_semi")


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``date``, ``period``, ``dow``, ``day`` and ``hm``. Requires a non-null ``time``.

    The expressions are written so that Catalyst infers them as non-nullable. Otherwise every join
    on these columns would add null checks that evaluate them all a second time.
    """
    event_time = F.coalesce("time", midnight(EPOCH))
    event_date = F.col("date")
    return df.withColumn("date", event_time.cast("date")).withColumns(
        {
            "period": F.date_sub(event_date, F.dayofmonth(event_date) - 1),
            "dow": weekday_of(event_date),
            "day": F.dayofmonth(event_date),
            "hm": format_hm(F.hour(event_time), F.minute(event_time)),
        }
    )


def extract_meal_swipes(log: DataFrame, readers: DataFrame) -> DataFrame:
    """Return meal reader records that have a time and a device serial, adding calendar columns.

    Other columns pass through. Requires no shuffle and supports streaming DataFrames.
    """
    complete_records = log.filter(
        F.col("time").isNotNull() & F.col("device_sn").isNotNull()
    )
    return with_calendar(
        filter_registered_records(complete_records, readers).drop("device_sn")
    )


def deduplicate_swipes(swipes: DataFrame) -> DataFrame:
    """Remove duplicate swipes. Calendar columns are recomputed instead of being shuffled."""
    return with_calendar(swipes.select(*_RAW_SWIPE_COLUMNS).distinct())


def count_swipes_per_minute(swipes: DataFrame) -> DataFrame:
    """Count distinct ``swipes`` per reader and minute, keeping the keys needed to match tariffs."""
    minute_keys = ["period", "date", "day", "dow", *READER_COLUMNS, "hm"]
    deduplicated = with_calendar(
        swipes.select("id", "time", *READER_COLUMNS).distinct()
    )
    return deduplicated.groupBy(*minute_keys).agg(F.count("*").alias("swipes"))


def with_reader(df: DataFrame, readers: DataFrame) -> DataFrame:
    """Add a ``registered`` flag and a nullable display ``label`` for each row's reader.

    Preserves the row count, even if a reader is registered under several aliases.
    """
    labels = readers.groupBy(*READER_COLUMNS).agg(F.min("label").alias("label"))
    reader_lookup = broadcast_if_small(labels.withColumn("registered", F.lit(True)))
    return df.join(reader_lookup, READER_COLUMNS, "left").fillna({"registered": False})
