"""From hand-kept price sheets to tariffs: one row per meal, day and reader."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayledger.functions import cells
from trayledger.functions.clock import date_in_period, weekday_of
from trayledger.functions.text import parse_strict_int, trim_white_space
from trayledger.operators.joins import broadcast_if_small
from trayledger.schemas import READER_COLUMNS

logger = logging.getLogger(__name__)

PRICES = ["price", "vegetarian", "kli"]

# A swipe and a tariff must agree on all of these. The weekday is among them, so a sheet row
# with the wrong weekday bills nothing.
READER_DAY_KEYS = ["period", "day", "dow", *READER_COLUMNS]


def data_rows(sheet: DataFrame) -> DataFrame:
    """Sheet rows whose day is an integer, unlike titles, headers and notes. Nulls become empty."""
    return sheet.filter(parse_strict_int(F.col("day")).isNotNull()).fillna("")


def explode_readers(rows: DataFrame) -> DataFrame:
    """One row per non-empty ``item`` of the reader list, with ``item_no`` and ``reader_alias``.

    Items are trimmed after empty ones are skipped, so an item of only spaces is an unknown alias.
    """
    items = F.posexplode(F.split("reader_list", ";")).alias("item_no", "item")
    return (
        rows.select("*", items)
        .filter(F.col("item") != "")
        .withColumns(
            {
                "item_no": F.col("item_no") + 1,
                "reader_alias": trim_white_space(F.col("item")),
            }
        )
    )


def find_sheet_violations(sheet: DataFrame, readers: DataFrame) -> DataFrame:
    """Every cell, and every item of a reader list, that stops its month's sheet from loading."""
    rows = data_rows(sheet)
    field, value = F.col("field"), F.col("value")
    is_invalid = (
        F.when(field == "day_name", cells.decode_weekday(value).isNull())
        .when(field == "hours", ~value.contains("-"))
        .otherwise(cells.decode_yes_no(value).isNull())
    )
    bad_cells = (
        rows.unpivot(
            ["period", "row_no"], ["day_name", "p2", "youth", "hours"], "field", "value"
        )
        .filter(is_invalid)
        .select("period", "row_no", "field", F.lit(0).alias("item_no"), "value")
    )
    unknown_aliases = (
        explode_readers(rows)
        .join(broadcast_if_small(readers), "reader_alias", "left_anti")
        .withColumns({"field": F.lit("reader_list"), "value": F.col("item")})
        .select(*bad_cells.columns)
    )
    return bad_cells.unionByName(unknown_aliases)


@dataclass(frozen=True)
class SheetValidationResult:
    """The months whose sheets are valid, and the offending row numbers of each other month."""

    accepted: list[date]
    rejected: dict[date, list[int]]


def validate_sheets(sheet: DataFrame, readers: DataFrame) -> SheetValidationResult:
    """Validate each month's sheet and log the rejected ones.

    What is fetched is bounded: a row per month, with at most a worksheet's row numbers.
    """
    faults = find_sheet_violations(sheet, readers).select("period", "row_no")
    verdicts = sorted(
        faults.unionByName(sheet.select("period"), allowMissingColumns=True)
        .groupBy("period")
        .agg(F.sort_array(F.collect_set("row_no")))
        .collect()
    )
    rejected = {period: row_numbers for period, row_numbers in verdicts if row_numbers}
    for period, row_numbers in rejected.items():
        logger.warning(
            "price sheet of %s rejected: see rows %s", f"{period:%Y-%m}", row_numbers
        )
    return SheetValidationResult(
        [period for period, _ in verdicts if period not in rejected], rejected
    )


def resolve_reader_aliases(readers: DataFrame, mirrors: DataFrame) -> DataFrame:
    """The readers that each alias prices: its own, and those that mirror its device.

    Mirroring goes one step only: a copied tariff is not copied again.
    """
    mirrored = readers.join(
        broadcast_if_small(mirrors), F.col("device_name") == F.col("from_device")
    ).select("reader_alias", "to_device", "to_point")
    return readers.select("reader_alias", *READER_COLUMNS).union(mirrored)


def decode_tariffs(
    sheet: DataFrame, readers: DataFrame, mirrors: DataFrame
) -> DataFrame:
    """The tariffs of sheets that are known to be valid. Repeated rows stay repeated."""
    meal = cells.clean_label(F.col("meal"))
    start, finish = cells.split_hours(F.col("hours"))
    return (
        explode_readers(data_rows(sheet))
        .join(
            broadcast_if_small(resolve_reader_aliases(readers, mirrors)), "reader_alias"
        )
        .select(
            "period",
            "row_no",
            parse_strict_int(F.col("day")).alias("day"),
            cells.decode_weekday(F.col("day_name")).alias("dow"),
            cells.decode_yes_no(F.col("p2")).alias("p2"),
            cells.decode_yes_no(F.col("youth")).alias("youth"),
            cells.default_income(cells.clean_label(F.col("income")), meal).alias(
                "income"
            ),
            meal.alias("meal"),
            start.alias("start"),
            finish.alias("finish"),
            *READER_COLUMNS,
            *(cells.int_or_zero(F.col(price)).alias(price) for price in PRICES),
        )
    )


def filter_valid_sheets(sheet: DataFrame, readers: DataFrame) -> DataFrame:
    """The rows of the months without any violation. A sheet loads whole or not at all."""
    rejected = find_sheet_violations(sheet, readers).select("period")
    return sheet.join(broadcast_if_small(rejected), "period", "left_anti")


def normalize_tariffs(
    sheet: DataFrame, readers: DataFrame, mirrors: DataFrame
) -> DataFrame:
    """The tariffs of every month whose sheet is valid."""
    return decode_tariffs(filter_valid_sheets(sheet, readers), readers, mirrors)


def resolve_tariff_dates(tariffs: DataFrame) -> DataFrame:
    """Tariffs whose day exists in their month and falls on their weekday, with that ``date``."""
    dated = tariffs.withColumn("date", date_in_period(F.col("day")))
    return dated.filter(weekday_of(F.col("date")) == F.col("dow"))


def match_tariffs(
    swipes: DataFrame, tariffs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join swipes to every tariff in force at their reader and minute.

    Hours include both ends and compare as text: 10:30:59 is inside a meal that ends at ``10:30``,
    and a start of ``7:00`` matches nothing. This is a hash join on the reader's day, with the
    hours as its residual condition.
    """
    theirs = {name: f"tariff_{name}" for name in READER_DAY_KEYS}
    conditions = [F.col(name) == F.col(renamed) for name, renamed in theirs.items()]
    conditions.append(F.col("hm").between(F.col("start"), F.col("finish")))
    offers = broadcast_if_small(tariffs.withColumnsRenamed(theirs))
    return swipes.join(offers, conditions, how).drop(*theirs.values())
