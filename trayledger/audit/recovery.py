"""Revenue lost to swipe log and price sheet faults that can be repaired automatically."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayledger.audit.log import normalized_reader_name, build_time_estimates
from trayledger.billing.charging import (
    assess_swipes,
    charge_key,
    select_charges,
    filter_payable,
)
from trayledger.billing.members import MemberLookup
from trayledger.billing.swipes import extract_meal_swipes, with_reader
from trayledger.billing.tariffs import (
    data_rows,
    decode_tariffs,
    match_tariffs,
    filter_valid_sheets,
)
from trayledger.functions.cells import encode_weekday, split_hours
from trayledger.functions.clock import (
    date_in_period,
    date_literals,
    is_hm,
    period_of,
    weekday_of,
)
from trayledger.functions.text import parse_strict_int, trim_white_space
from trayledger.operators.joins import (
    broadcast_if_small,
    join_sparse,
    split_by_bloom_filter,
)
from trayledger.operators.ranking import first_per_key
from trayledger.operators.totals import union_by_name
from trayledger.schemas import READER_COLUMNS
from trayledger.site import Site
from trayledger.storage.scratch import materialize, materialize_with_metric

# A reversed time range that ends by this time is treated as crossing midnight.
_END_OF_NIGHT = "06:00"


def repair_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Corrected versions of the rows with a wrong weekday or mistyped hours.

    Hours are trimmed and zero-padded. Those that run past midnight become two rows, the second on
    the next date. Rows that need no mending, or whose intent is unclear, are left out.
    """
    raw_start, raw_finish = split_hours(F.col("hours"))
    start, finish = (
        F.regexp_replace(trim_white_space(time), r"\A(?=[0-9]:)", "0")
        for time in (raw_start, raw_finish)
    )
    day = date_in_period(parse_strict_int(F.col("day")))
    needs_repair = (
        (start != raw_start)
        | (finish != raw_finish)
        | (start > finish)
        | (F.col("day_name") != encode_weekday(weekday_of(day)))
    )
    time_ranges = F.when(
        start <= finish, F.array(F.concat_ws("-", start, finish))
    ).when(
        finish <= _END_OF_NIGHT,
        F.array(F.concat(start, F.lit("-23:59")), F.concat(F.lit("00:00-"), finish)),
    )
    return (
        data_rows(sheet)
        .filter(day.isNotNull() & is_hm(start) & is_hm(finish) & needs_repair)
        .select("*", F.posexplode(time_ranges).alias("days_later", "span"))
        .withColumn("date", F.date_add(day, F.col("days_later")))
        .withColumns(
            {
                "period": period_of("date"),
                "day": F.dayofmonth("date").cast("string"),
                "day_name": encode_weekday(weekday_of(F.col("date"))),
                "hours": F.col("span"),
            }
        )
        .select(*sheet.columns)
    )


def generate_repair_variants(log: DataFrame, readers: DataFrame) -> DataFrame:
    """Return each original log row with a null ``fault``, plus one repaired variant per fault."""
    reader_lookup = first_per_key(
        readers.select("*", normalized_reader_name()), ["spelling"], ["reader_alias"]
    )
    reader_lookup = reader_lookup.select(
        "spelling", F.struct(*READER_COLUMNS).alias("respelt")
    )
    corrected_reader = F.col("respelt")
    estimated_time = F.col("estimated_time")

    def build_variant(
        fault: str | None, condition: Column, **overrides: Column
    ) -> Column:
        values = (overrides.get(name, F.col(name)).alias(name) for name in log.columns)
        return F.when(
            condition, F.struct(*values, F.lit(fault).cast("string").alias("fault"))
        )

    variants = F.array(
        build_variant(None, F.lit(True)),
        build_variant(
            "misspelt_reader",
            ~F.col("registered") & corrected_reader.isNotNull(),
            **{name: corrected_reader[name] for name in READER_COLUMNS},
        ),
        build_variant("no_serial", F.col("device_sn").isNull(), device_sn=F.lit("")),
        build_variant("lost_time", estimated_time.isNotNull(), time=estimated_time),
    )
    return (
        with_reader(join_sparse(log, build_time_estimates(log), "id", "left"), readers)
        .withColumn("spelling", F.when(~F.col("registered"), normalized_reader_name()))
        .join(broadcast_if_small(reader_lookup), "spelling", "left")
        .select(F.explode(variants).alias("version"))
        .filter(F.col("version").isNotNull())
        .select("version.*")
    )


def recoverable_revenue(site: Site) -> DataFrame:
    """Compute the count and amount of recoverable charges per month and ``fault``.

    Only repaired rows are charged, and meals that are already billed are excluded. Each fault is
    evaluated independently, so one meal can count under two faults. The log is scanned twice: once
    for its ids and times, and once to materialize its meal swipes with their repaired variants.
    """
    readers = site.readers
    exempt_people = site.exempt_people
    repaired_rows = repair_sheet_rows(filter_valid_sheets(site.tariff_sheet, readers))
    repaired_tariffs = materialize(
        decode_tariffs(repaired_rows, readers, site.reader_mirrors)
    )
    swipes = materialize(
        extract_meal_swipes(generate_repair_variants(site.swipe_log, readers), readers)
    )
    member_lookup = MemberLookup(swipes, site.members)
    original_swipes = swipes.filter("fault IS NULL")
    repaired_swipes = swipes.filter("fault IS NOT NULL")
    mispriced_swipes = match_tariffs(
        original_swipes, repaired_tariffs, "left_semi"
    ).withColumn("fault", F.lit("sheet_mistake"))
    candidates = union_by_name(
        filter_payable(
            assess_swipes(repaired_swipes, member_lookup, site.tariffs, exempt_people)
        ),
        filter_payable(
            assess_swipes(
                mispriced_swipes, member_lookup, repaired_tariffs, exempt_people
            )
        ),
    )
    join_key = F.struct(*charge_key()).alias("key")
    candidate_charges, charge_dates = materialize_with_metric(
        select_charges(candidates, within=["fault"]).select(
            "period", "fault", "amount", join_key
        ),
        F.collect_set("key.date"),
    )
    swipes_on_charge_dates = original_swipes.filter(
        F.col("date").isin(date_literals(charge_dates))
    )
    assessed = assess_swipes(
        swipes_on_charge_dates, member_lookup, site.tariffs, exempt_people
    )
    billed_keys = filter_payable(assessed).dropna(subset="p2").select(join_key)
    filtered_billed_keys, _ = split_by_bloom_filter(
        billed_keys, candidate_charges, "key"
    )
    return (
        candidate_charges.join(filtered_billed_keys.distinct(), "key", "left_anti")
        .groupBy("period", "fault")
        .agg(F.count("*").alias("charges"), F.sum("amount").alias("amount"))
    )
