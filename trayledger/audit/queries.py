"""Audit entry points. Each takes a SparkSession and a directory of input tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trayledger.audit import (
    accounts,
    cards,
    charges,
    completeness,
    log,
    members,
    recovery,
    tariffs,
)
from trayledger.billing.tariffs import validate_sheets, decode_tariffs
from trayledger.site import MEAL_ACCESS_LEVEL, Site
from trayledger.storage.tables import period_in, collect_periods


def swipe_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each log record was charged and, if not, why."""
    return completeness.swipe_outcomes(Site(spark, data_dir))


def billing_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and amounts at each stage from raw log to charges for monthly sign-off."""
    return completeness.compute_control_totals(Site(spark, data_dir))


def off_hours_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member swipes outside all meal hours, which reports omit, with the nearest meal."""
    site = Site(spark, data_dir)
    return completeness.off_hours_swipes(site.swipes, site.members, site.tariffs)


def recoverable_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue recoverable by fixing reader names, serials, timestamps or tariff sheets."""
    return recovery.recoverable_revenue(Site(spark, data_dir))


def exemption_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of the meal charges waived by each exemption."""
    return charges.exemption_cost(Site(spark, data_dir).assessed)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported meal totals with billed amounts."""
    return charges.report_reconciliation(Site(spark, data_dir).charges)


def namesake_underbilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report meals left unbilled because members with the same name count as one person."""
    return charges.namesake_underbilling(Site(spark, data_dir).assessed)


def multiply_charged_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find swipes charged more than once due to conflicting credentials or overlapping hours."""
    return charges.multiply_charged_swipes(Site(spark, data_dir).charges)


def double_tap_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refund candidates: pay-per-swipe charges within a minute of the previous one."""
    return charges.find_double_taps(Site(spark, data_dir).charges)


def standing_order_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standing-order usage per member for each month with tariffs."""
    site = Site(spark, data_dir)
    periods = collect_periods(site.tariffs)
    return charges.standing_order_usage(
        site.swipes, site.members, site.tariffs, periods
    )


def unusual_account_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an account's charges far exceed its daily median."""
    return charges.unusual_account_days(Site(spark, data_dir).charges)


def tariff_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tariff sheet errors that pass validation but cause incorrect or missing charges."""
    return tariffs.find_sheet_warnings(Site(spark, data_dir).tariff_sheet)


def tariff_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheet rows with overlapping hours at one reader and count the swipes matching both."""
    site = Site(spark, data_dir)
    return tariffs.count_overlap_swipes(site.tariffs, site.swipes)


def tariff_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tariffs added and removed by each valid sheet revision."""
    site = Site(spark, data_dir)
    in_revised_period = period_in(
        validate_sheets(site.tariff_revisions, site.readers).accepted
    )
    revised_tariffs = decode_tariffs(
        site.tariff_revisions.filter(in_revised_period),
        site.readers,
        site.reader_mirrors,
    )
    return tariffs.diff_tariffs(site.tariffs.filter(in_revised_period), revised_tariffs)


def member_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member records that cause incorrect or unbookable bills."""
    return members.find_member_issues(Site(spark, data_dir).members)


def duplicate_member_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate members on one account by exact or fuzzy name match."""
    return members.find_duplicate_candidates(Site(spark, data_dir).members)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster member records linked by shared credentials or swipes."""
    site = Site(spark, data_dir)
    return members.identity_clusters(site.members, site.swipes)


def access_review(
    spark: SparkSession,
    data_dir: str,
    level: int = MEAL_ACCESS_LEVEL,
    periods: Collection[date] = (date(2024, 3, 1), date(2024, 4, 1)),
) -> DataFrame:
    """Find members with the access level but no meal swipes, or meal swipes but no grant."""
    site = Site(spark, data_dir)
    return members.access_review(
        site.swipes, site.members, site.access_grants, level, periods
    )


def log_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing serials and missing credentials per month and device."""
    return log.profile_log_quality(Site(spark, data_dir).swipe_log)


def late_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's upload lag and how many records arrived after their month ended."""
    return log.late_uploads(Site(spark, data_dir).swipe_log)


def estimate_lost_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a null or invalid timestamp, with an estimate based on upload order."""
    return log.estimate_lost_times(Site(spark, data_dir).swipe_log)


def unregistered_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readers in the log that billing ignores, including misspelt meal readers."""
    site = Site(spark, data_dir)
    return log.unregistered_readers(site.swipe_log, site.readers)


def unknown_card_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cards whose meal swipes match no named member, with the lost revenue."""
    site = Site(spark, data_dir)
    return cards.unknown_card_worklist(
        site.swipes, site.members, site.tariffs, site.card_register
    )


def misread_card_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members whose card number differs from an unknown card by one character."""
    site = Site(spark, data_dir)
    return cards.find_misread_cards(site.swipes, site.members)


def card_owner_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely owner of each card missing from the member list."""
    site = Site(spark, data_dir)
    return cards.infer_card_owners(site.swipe_log, site.members)


def card_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each registered card through its replacement chain to the current card."""
    return cards.resolve_replacement_chains(Site(spark, data_dir).card_register)


def card_sharing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards swiped at two different meal devices too quickly for one person."""
    return cards.detect_card_sharing(Site(spark, data_dir).swipes)


def unbooked_account_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an account for each member without one, based on swipe co-occurrence."""
    site = Site(spark, data_dir)
    return accounts.suggest_accounts(site.swipes, site.members)
