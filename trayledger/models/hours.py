"""Infer each reader's actual serving hours and the price sheet rows needed to bill them.

Swipes are pre-aggregated per reader and minute, so all later steps scale with the date range and
the number of readers rather than the size of the swipe log.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayledger.billing.swipes import count_swipes_per_minute
from trayledger.billing.tariffs import PRICES, match_tariffs
from trayledger.functions.cells import NO, YES, encode_weekday
from trayledger.functions.clock import format_hm, minute_of_day
from trayledger.operators.joins import broadcast_if_small
from trayledger.operators.ranking import first_per_key
from trayledger.operators.totals import sum_by_key
from trayledger.schemas import READER_COLUMNS
from trayledger.storage.scratch import materialize
from trayledger.storage.tables import period_in, collect_periods

_SLOT_MINUTES = 10
_SLOTS_PER_DAY = 24 * 60 // _SLOT_MINUTES
_BUSY_SHARE_OF_PEAK = 0.1
_VALLEY_RADIUS_SLOTS = 6
_MIN_BURST_SLOTS = 3
_MIN_BURST_SWIPES = 8
_MIN_UNBILLED_SWIPES = 3
# Even with a correct price sheet, up to this fraction of a meal's swipes fall just outside its hours.
_OUTLIER_SHARE = 0.03
_DEVIATIONS = 4

_READER_WEEKDAY_KEYS = [*READER_COLUMNS, "dow"]
_BURST_KEYS = [*_READER_WEEKDAY_KEYS, "hours"]
_TARIFF_TERM_COLUMNS = ["p2", "youth", "income", "meal", *PRICES]


def find_bursts(minute_counts: DataFrame) -> DataFrame:
    """Return each ten-minute ``slot`` in a burst with the burst's ``hours``, per reader and weekday.

    A burst is a run of slots whose smoothed traffic is at least 10% of that day's peak. Runs are
    split at local minima that are too deep to be noise, which separates back-to-back meals.
    """
    slot, traffic = F.col("slot"), F.col("level")
    day_window = Window.partitionBy(*_READER_WEEKDAY_KEYS)
    slot_window = day_window.orderBy("slot")
    lookback = slot_window.rowsBetween(-_VALLEY_RADIUS_SLOTS, -1)
    lookahead = slot_window.rowsBetween(1, _VALLEY_RADIUS_SLOTS)
    lower_peak = F.least(F.max(traffic).over(lookback), F.max(traffic).over(lookahead))
    is_valley = (
        (traffic < F.min(traffic).over(lookback))
        & (traffic <= F.min(traffic).over(lookahead))
        & (lower_peak - traffic > 3 * F.sqrt(lower_peak + traffic))
        & (lower_peak > 1.5 * traffic)
    )
    is_busy = (traffic > 0) & (
        traffic >= _BUSY_SHARE_OF_PEAK * F.max(traffic).over(day_window)
    )
    burst_window = Window.partitionBy(*_READER_WEEKDAY_KEYS, "burst")
    nonempty_slot = F.when(F.col("swipes") > 0, slot)
    start_minute = F.min(nonempty_slot).over(burst_window) * _SLOT_MINUTES
    end_minute = (F.max(nonempty_slot).over(burst_window) + 1) * _SLOT_MINUTES - 1
    meets_min_size = (F.count("*").over(burst_window) >= _MIN_BURST_SLOTS) & (
        F.sum("swipes").over(burst_window) >= _MIN_BURST_SWIPES
    )
    return (
        _histogram(minute_counts)
        .withColumn("level", F.sum("swipes").over(slot_window.rowsBetween(-1, 1)))
        .withColumns({"busy": is_busy, "valley": is_valley})
        .withColumn(
            "burst", F.count_if(~F.col("busy") | F.col("valley")).over(slot_window)
        )
        .filter("busy")
        .withColumn(
            "hours",
            F.when(
                meets_min_size,
                F.concat_ws(
                    "-",
                    _format_minute_of_day(start_minute),
                    _format_minute_of_day(end_minute),
                ),
            ),
        )
        .dropna(subset="hours")
        .select(*_BURST_KEYS, "slot")
    )


def infer_meal_hours(
    swipes: DataFrame, tariffs: DataFrame, readers: DataFrame
) -> DataFrame:
    """Return one row per date, reader and detected burst with swipes, in price sheet format.

    The meal and prices come from the tariff that the burst matches most often. ``finding`` is
    ``covered`` if the number of swipes outside the listed hours is within the outlier tolerance.
    Otherwise the row is a proposed correction, and the finding gives the reason: ``no_sheet``,
    ``wrong_weekday``, ``wrong_hours`` or ``missing_row``. ``complete`` is false if the burst never
    matched a tariff, in which case its meal and prices must be filled in manually.
    """
    slot = F.floor(minute_of_day("hm") / _SLOT_MINUTES)
    minute_counts = materialize(
        count_swipes_per_minute(swipes).withColumn("slot", slot)
    )
    bursts = materialize(find_bursts(minute_counts))
    burst_minutes = minute_counts.join(
        broadcast_if_small(bursts), [*_READER_WEEKDAY_KEYS, "slot"]
    )
    serving_keys = ["period", "date", "day", *_BURST_KEYS]
    unbilled_minutes = match_tariffs(burst_minutes, tariffs, "left_anti")
    serving_totals = sum_by_key(
        serving_keys,
        burst_minutes.select(*serving_keys, "swipes"),
        unbilled_minutes.select(
            *serving_keys, F.col("swipes").alias("unbilled_swipes")
        ),
    )
    tariff_keys = ["period", "day", "meal", *READER_COLUMNS]
    listed_weekdays = tariffs.groupBy(*tariff_keys).agg(
        F.collect_set("dow").alias("listed_weekdays")
    )
    aliases = readers.groupBy(*READER_COLUMNS).agg(
        F.min("reader_alias").alias("reader_alias")
    )
    return (
        serving_totals.join(
            _most_common_tariff_terms(burst_minutes, tariffs), _BURST_KEYS, "left"
        )
        .join(broadcast_if_small(listed_weekdays), tariff_keys, "left")
        .join(broadcast_if_small(aliases), READER_COLUMNS)
        .select(
            "period",
            "date",
            *READER_COLUMNS,
            "hours",
            "swipes",
            "unbilled_swipes",
            _classify_coverage(period_in(collect_periods(tariffs))).alias("finding"),
            "day",
            encode_weekday(F.col("dow")).alias("day_name"),
            *(
                F.when(F.col(c), YES).when(~F.col(c), NO).alias(c)
                for c in ("p2", "youth")
            ),
            "income",
            "meal",
            "reader_alias",
            *PRICES,
            F.col("p2").isNotNull().alias("complete"),
        )
    )


def _histogram(minute_counts: DataFrame) -> DataFrame:
    """Count swipes per reader, weekday and slot, filling empty slots with zero."""
    all_slots = F.explode(F.sequence(F.lit(0), F.lit(_SLOTS_PER_DAY - 1)))
    grid = (
        minute_counts.select(*_READER_WEEKDAY_KEYS)
        .distinct()
        .withColumn("slot", all_slots)
    )
    return sum_by_key(grid.columns, minute_counts.select(*grid.columns, "swipes"), grid)


def _format_minute_of_day(minute: Column) -> Column:
    return format_hm(F.floor(minute / 60), minute % 60)


def _most_common_tariff_terms(
    burst_minutes: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Select each burst's top meal, then that meal's top tariff terms, by matched swipe count."""
    matches = match_tariffs(burst_minutes, tariffs).groupBy(
        *_BURST_KEYS, *_TARIFF_TERM_COLUMNS
    )
    match_counts = matches.agg(F.sum("swipes").alias("votes")).withColumn(
        "meal_votes", F.sum("votes").over(Window.partitionBy(*_BURST_KEYS, "meal"))
    )
    top_terms = first_per_key(
        match_counts,
        _BURST_KEYS,
        [F.desc("meal_votes"), F.desc("votes"), *_TARIFF_TERM_COLUMNS],
    )
    return top_terms.select(*_BURST_KEYS, *_TARIFF_TERM_COLUMNS)


def _classify_coverage(has_sheet: Column) -> Column:
    unbilled_swipes = F.col("unbilled_swipes")
    expected_outliers = _OUTLIER_SHARE * F.col("swipes")
    is_covered = (unbilled_swipes < _MIN_UNBILLED_SWIPES) | (
        unbilled_swipes <= expected_outliers + _DEVIATIONS * F.sqrt(expected_outliers)
    )
    return (
        F.when(~has_sheet, "no_sheet")
        .when(is_covered, "covered")
        .when(F.col("listed_weekdays").isNull(), "missing_row")
        .when(F.array_contains("listed_weekdays", F.col("dow")), "wrong_hours")
        .otherwise("wrong_weekday")
    )
