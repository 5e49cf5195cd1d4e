"""Entry points that run each streaming job over all available log records in a data directory.

Each starts in a new shared directory. To resume or run continuously, use the job class directly.
"""

from pyspark.sql import DataFrame, SparkSession

from trayledger.site import Site
from trayledger.storage.scratch import create_shared_folder
from trayledger.streaming.charges import AccountBalances, MealCharges
from trayledger.streaming.ingest import SwipeIngest
from trayledger.streaming.job import StreamJob
from trayledger.streaming.monitors import (
    DeviceInactivityMonitor,
    ReaderLoadMonitor,
    UnknownCardAlerts,
)
from trayledger.streaming.movement import CardVisits, QueueWaits


def stream_swipe_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the deduplicated meal swipes."""
    return _run_until_caught_up(SwipeIngest, spark, data_dir)


def stream_meal_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meal charges, corrected whenever an earlier swipe arrives late."""
    return _run_until_caught_up(MealCharges, spark, data_dir)


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running balance per account and month."""
    return _run_until_caught_up(AccountBalances, spark, data_dir)


def stream_reader_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return swipe counts per meal reader in 15-minute windows that slide every 5 minutes."""
    return _run_until_caught_up(ReaderLoadMonitor, spark, data_dir)


def stream_unknown_card_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per card and month with at least three meal swipes and no named member."""
    return _run_until_caught_up(UnknownCardAlerts, spark, data_dir)


def stream_card_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's visits to the site, including those still open."""
    return _run_until_caught_up(CardVisits, spark, data_dir)


def stream_queue_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meal swipe with the wait time since its card's preceding door event."""
    return _run_until_caught_up(QueueWaits, spark, data_dir)


def stream_device_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps of more than a day in which a meal device recorded nothing."""
    return _run_until_caught_up(DeviceInactivityMonitor, spark, data_dir)


def _run_until_caught_up(
    job: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    site = Site(spark, data_dir)
    return job(site, create_shared_folder(spark, "stream")).catch_up(
        site.stream("swipe_log")
    )
