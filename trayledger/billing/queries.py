"""Entry points for each billing stage and report.

Each takes a Spark session and a directory of input tables. Those that persist their result write
it to a fresh warehouse and return the stored rows.
"""

from pyspark.sql import DataFrame, SparkSession

from trayledger.billing import charging, members, reports, tariffs
from trayledger.billing.swipes import SWIPE_COLUMNS
from trayledger.plans import loads
from trayledger.site import MEAL_ACCESS_LEVEL, Site
from trayledger.storage.reports import ReportLayout
from trayledger.storage.warehouse import Warehouse


def validate_tariff_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell that prevents a month's price sheet from loading."""
    site = Site(spark, data_dir)
    return tariffs.find_sheet_violations(site.tariff_sheet, site.readers)


def load_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tariffs from all valid sheets, one per meal, day and reader."""
    site = Site(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    loads.load_prices(site, warehouse, site.tariff_sheet)
    return warehouse.tariffs.read()


def load_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated swipes from meal readers, with their calendar columns."""
    site = Site(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    loads.load_swipes(warehouse, site.swipe_log, site.readers)
    return warehouse.swipes.read().select(*SWIPE_COLUMNS)


def identify_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members matching each meal swipe and the credential they matched on."""
    site = Site(spark, data_dir)
    identified = members.identify_members(site.swipes, site.members)
    return identified.select("period", "id", "userid", "matched_by", "named").distinct()


def rate_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return named members' non-exempt swipes with the applicable tariffs."""
    return charging.get_rated_swipes(Site(spark, data_dir).assessed)


def charge_meals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the charges for all months."""
    charges_table = Warehouse.fresh(spark).charges
    charges_table.replace(
        Site(spark, data_dir).charges.select(*charging.CHARGE_COLUMNS)
    )
    return charges_table.read()


def billing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each month's itemised bill, ordered by account."""
    site = Site(spark, data_dir)
    return _write_report(
        reports.BILLING, reports.build_billing_lines(site.charges, site.readers)
    )


def meal_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each month's charge count and revenue per meal and day."""
    return _write_report(
        reports.MEAL_TOTALS, reports.compute_meal_totals(Site(spark, data_dir).charges)
    )


def account_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the amount each account owes per month and revenue category."""
    return _write_report(
        reports.ACCOUNT_TOTALS,
        reports.compute_account_totals(Site(spark, data_dir).charges),
    )


def reader_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each month's count of raw log rows per reader."""
    site = Site(spark, data_dir)
    usage = reports.compute_reader_usage(
        site.swipe_log, site.readers, site.no_fallback_devices
    )
    return _write_report(reports.READER_USAGE, usage)


def unknown_swipes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each month's meal swipes that are unmatched or match an unnamed member."""
    site = Site(spark, data_dir)
    return _write_report(
        reports.UNKNOWN_SWIPES, reports.find_unknown_swipes(site.swipes, site.members)
    )


def member_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every member with their account, card and billing flags."""
    return members.build_member_roster(Site(spark, data_dir).members)


def members_with_access(
    spark: SparkSession, data_dir: str, level: int = MEAL_ACCESS_LEVEL
) -> DataFrame:
    """Return the members with the given access level."""
    site = Site(spark, data_dir)
    return members.members_with_access(site.members, site.access_grants, level)


def first_match_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown swipes enriched with the first register entry for their card."""
    site = Site(spark, data_dir)
    unknown_swipes = reports.find_unknown_swipes(site.swipes, site.members)
    return members.first_match_lookup(unknown_swipes, site.card_register)


def _write_report(layout: ReportLayout, rows: DataFrame) -> DataFrame:
    report = Warehouse.fresh(rows.sparkSession).report(layout, for_export=False)
    report.replace(rows)
    return report.read()
