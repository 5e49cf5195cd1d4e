"""Data quality checks for price sheet errors that pass load validation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayledger.billing.swipes import count_swipes_per_minute
from trayledger.billing.tariffs import PRICES, READER_DAY_KEYS, match_tariffs
from trayledger.functions.cells import decode_weekday, split_hours
from trayledger.functions.clock import date_in_period, is_hm, weekday_of
from trayledger.functions.text import parse_strict_int
from trayledger.operators.totals import sum_by_key
from trayledger.schemas import READER_COLUMNS
from trayledger.storage.scratch import materialize


def _warnings_by_field() -> dict[str, Column]:
    day = parse_strict_int(F.col("day"))
    weekday = decode_weekday(F.col("day_name"))
    start, finish = split_hours(F.col("hours"))
    hours_warning = F.when(~(is_hm(start) & is_hm(finish)), "bad_hours").when(
        start > finish, "reversed_hours"
    )
    data_row_warnings = {
        "day": F.when(date_in_period(day).isNull(), "no_such_day"),
        "day_name": F.when(weekday != weekday_of(date_in_period(day)), "wrong_weekday"),
        "hours": F.when(finish.isNotNull(), hours_warning),
        "reader_list": F.when(~F.col("reader_list").rlike("[^;]"), "no_readers"),
    }
    for price in PRICES:
        is_unparseable = (F.col(price) != "") & parse_strict_int(F.col(price)).isNull()
        data_row_warnings[price] = F.when(is_unparseable, "read_as_zero")
    warnings = {
        field: F.when(day.isNotNull(), warning)
        for field, warning in data_row_warnings.items()
    }
    warnings["day"] = warnings["day"].when(weekday.isNotNull(), "skipped_row")
    return warnings


def find_sheet_warnings(sheet: DataFrame) -> DataFrame:
    """Return cells that load but cause wrong or missing charges, with their raw ``value``."""
    warning_structs = [
        F.struct(
            F.lit(field).alias("field"),
            warning.alias("warning"),
            F.col(field).alias("value"),
        )
        for field, warning in _warnings_by_field().items()
    ]
    checked_cells = sheet.fillna("").select(
        "period", "row_no", F.inline(F.array(*warning_structs))
    )
    return checked_cells.dropna(subset="warning")


def find_overlapping_tariffs(tariffs: DataFrame) -> DataFrame:
    """Return sheet row pairs that overlap at a reader, with the overlap's ``start`` and ``finish``.

    A sweep line ranks the tariffs of each reader and day by start time. A tariff overlaps a
    later-ranked one exactly when that one starts by the time it finishes, so only overlapping
    pairs are generated.
    """
    tariff_columns = [*READER_DAY_KEYS, "row_no", "meal", "start", "finish"]
    boundary_time = F.when(F.col("opening"), F.col("start")).otherwise(F.col("finish"))
    sweep_window = Window.partitionBy(*READER_DAY_KEYS).orderBy(
        boundary_time, F.desc("opening"), "row_no"
    )
    ranked = (
        tariffs.filter(F.col("start") <= F.col("finish"))
        .select(*tariff_columns, F.explode(F.lit([True, False])).alias("opening"))
        .distinct()
        .withColumn("opened", F.count_if("opening").over(sweep_window))
        .groupBy(*tariff_columns)
        .agg(F.min("opened").alias("rank"), F.max("opened").alias("last_rank"))
        .withColumn("row", F.struct("row_no", "meal"))
    )
    earlier_tariffs = ranked.filter(F.col("last_rank") > F.col("rank")).select(
        *READER_DAY_KEYS,
        F.col("row").alias("earlier_row"),
        F.col("finish").alias("earlier_finish"),
        F.explode(F.sequence(F.col("rank") + 1, "last_rank")).alias("rank"),
    )
    row_a = F.least("row", "earlier_row")
    row_b = F.greatest("row", "earlier_row")
    return earlier_tariffs.join(ranked, [*READER_DAY_KEYS, "rank"]).select(
        *READER_DAY_KEYS,
        row_a["row_no"].alias("row_no_a"),
        row_b["row_no"].alias("row_no_b"),
        row_a["meal"].alias("meal_a"),
        row_b["meal"].alias("meal_b"),
        "start",
        F.least("finish", "earlier_finish").alias("finish"),
    )


def count_overlap_swipes(tariffs: DataFrame, swipes: DataFrame) -> DataFrame:
    """Return each pair of overlapping sheet rows with the number of swipes that match both."""
    overlaps = materialize(find_overlapping_tariffs(tariffs))
    pair_keys = [
        "period",
        "day",
        *READER_COLUMNS,
        "row_no_a",
        "row_no_b",
        "meal_a",
        "meal_b",
        "start",
        "finish",
    ]
    minute_counts = count_swipes_per_minute(
        match_tariffs(swipes, overlaps, "left_semi")
    )
    matched = match_tariffs(minute_counts, overlaps).select(*pair_keys, "swipes")
    return sum_by_key(
        pair_keys, matched, overlaps.select(*pair_keys)
    ).withColumnsRenamed({"start": "overlap_start", "finish": "overlap_finish"})


def diff_tariffs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct tariffs that were ``added`` or ``removed``, ignoring row position."""
    compare_columns = [name for name in old.columns if name not in ("period", "row_no")]
    combined = old.withColumn("side", F.lit("removed")).unionByName(
        new.withColumn("side", F.lit("added"))
    )
    return (
        combined.groupBy("period", *compare_columns)
        .agg(F.when(F.min("side") == F.max("side"), F.min("side")).alias("change"))
        .dropna(subset="change")
        .select("period", "change", *compare_columns)
    )
