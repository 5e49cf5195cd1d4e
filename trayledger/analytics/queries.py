"""Analytics entry points. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from trayledger.analytics import attendance, movement, readers, revenue, sketches
from trayledger.site import Site
from trayledger.storage.warehouse import Warehouse


def meal_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance per member, date and meal, including uncharged meals."""
    site = Site(spark, data_dir)
    return attendance.meal_attendance(site.swipes, site.members, site.tariffs)


def meal_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diners, vegetarians and youths at every meal offered."""
    site = Site(spark, data_dir)
    return attendance.meal_headcounts(site.swipes, site.members, site.tariffs)


def diner_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new diners."""
    return attendance.diner_retention(meal_attendance(spark, data_dir))


def member_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one nested monthly statement per payer to a new warehouse and return the result."""
    statements_table = Warehouse.fresh(spark).statements
    statements_table.replace(revenue.member_statements(Site(spark, data_dir).charges))
    return statements_table.read()


def account_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly bill, month-over-month change and year-to-date total."""
    return revenue.compute_account_trend(Site(spark, data_dir).charges)


def top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by amount charged for each month and revenue category."""
    return revenue.top_accounts(Site(spark, data_dir).charges)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue and paying accounts over month, category, device and tier."""
    return revenue.revenue_cube(Site(spark, data_dir).charges)


def charge_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 50 charges per month and category for manual audit."""
    return revenue.sample_charges(Site(spark, data_dir).charges)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity ranges of each meal's price at each reader."""
    return revenue.price_history(Site(spark, data_dir).tariffs)


def reader_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest 15-minute window for each meal reader and day."""
    return readers.compute_peak_load(Site(spark, data_dir).swipes)


def silent_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readers with no swipes during a busy meal, suggesting a fault or incorrect hours."""
    site = Site(spark, data_dir)
    return readers.silent_readers(site.swipes, site.tariffs)


def card_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's records across all doors into site visits."""
    site = Site(spark, data_dir)
    return movement.card_visits(site.swipe_log, site.readers)


def site_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of cards on site per hour, assuming 30 minutes for each meal."""
    site = Site(spark, data_dir)
    return movement.compute_hourly_occupancy(
        movement.sessionize_site_stays(site.swipe_log, site.readers)
    )


def door_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and mean durations of door-to-door transitions."""
    return movement.door_flows(Site(spark, data_dir).swipe_log)


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily card sketches and use them to estimate distinct cards per month and device."""
    sketches_table = Warehouse.fresh(spark).card_sketches
    sketches_table.replace(
        sketches.build_daily_card_sketches(Site(spark, data_dir).swipes)
    )
    return sketches.estimate_distinct_cards(sketches_table.read())


def approx_returning_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of cards common to each pair of months."""
    return sketches.estimate_returning_cards(Site(spark, data_dir).swipes)


def approx_arrival_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival time quantiles for each meal and weekday."""
    site = Site(spark, data_dir)
    return sketches.estimate_arrival_quantiles(site.swipes, site.tariffs)


def approx_frequent_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter cards in the log, such as desk and service cards."""
    return sketches.find_frequent_cards(Site(spark, data_dir).swipe_log)
