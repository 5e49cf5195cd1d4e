"""Entry points for end-to-end billing runs and corrections.

Each takes a Spark session and a folder of input tables, and runs in a fresh warehouse. Entry
points that correct stored data first seed the warehouse with the initial state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayledger import schemas
from trayledger.billing import reports
from trayledger.operators.joins import join_sparse
from trayledger.plans import backfill, corrections, loads, merges
from trayledger.plans.billing_run import (
    Step,
    bill_from_log,
    billing_period,
    run_billing,
    run_month,
)
from trayledger.plans.ledger import Correction, read_ledger
from trayledger.site import Site
from trayledger.sources.dumps import find_malformed_lines
from trayledger.storage.export import build_manifest
from trayledger.storage.scratch import create_shared_folder
from trayledger.storage.tables import period_in
from trayledger.storage.warehouse import Warehouse


def validate_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all malformed lines in the log and member CSV exports."""
    site = Site(spark, data_dir)
    log_errors = find_malformed_lines(site.log_dump, schemas.SWIPE_LOG)
    member_errors = find_malformed_lines(site.member_dump, schemas.MEMBERS)
    return log_errors.select(F.lit("log_dump").alias("source"), "*").unionByName(
        member_errors.withColumn("source", F.lit("member_dump"))
    )


def monthly_billing_run(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    month: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Bill one month, write its five workbooks and return the itemised bill.

    If ``output_dir`` is omitted, the workbooks are written to a new shared folder.
    """
    billing_period(year, month)
    warehouse = Warehouse.fresh(spark)
    output_dir = (
        create_shared_folder(spark, "workbooks") if output_dir is None else output_dir
    )
    run = run_month(Site(spark, data_dir), warehouse, year, month, output_dir)
    return (
        warehouse.report(reports.BILLING).read()
        if run.periods
        else reports.BILLING.empty(spark)
    )


def export_report_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five workbooks for every month with tariffs, and return their manifest."""
    output_dir = output_dir or create_shared_folder(spark, "workbooks")
    run = bill_from_log(
        Site(spark, data_dir), Warehouse.fresh(spark), output_dir=output_dir
    )
    return build_manifest(spark, run.workbooks)


def recalculate_from_stored_stages(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 2
) -> DataFrame:
    """Stage all months, charge one month in a separate run, and return its meal totals."""
    period = billing_period(year, month)
    warehouse = Warehouse.fresh(spark)
    run_billing(Site(spark, data_dir), warehouse, steps=Step.PRICES | Step.LOG)
    run_billing(Site(spark, data_dir), warehouse, [period], steps=Step.CHARGES)
    return reports.compute_meal_totals(warehouse.charges.read_periods([period]))


def backfill_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill half of the months, stop, resume from the backfill ledger, and return the ledger."""
    site = Site(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    midpoint = len(backfill.pending_periods(site, warehouse)) // 2
    backfill.backfill(site, warehouse, stop_after=midpoint)
    backfill.backfill(site, Warehouse(spark, warehouse.root))
    return warehouse.backfill_ledger.read()


def rerun_revised_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill all months, rebill those with a valid revision, and aggregate the stored charges."""
    site = Site(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    corrections.charge_sheets(site, warehouse, site.tariff_sheet)
    revised_periods = corrections.charge_sheets(
        site, warehouse, site.tariff_revisions
    ).accepted
    return (
        warehouse.charges.read()
        .groupBy("period", "income", "meal")
        .agg(
            period_in(revised_periods).alias("revised"),
            F.count("*").alias("charges"),
            F.sum("amount").alias("amount"),
        )
    )


def merge_log_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log exports into the stored log, and return it with each record's ``change``."""
    site = Site(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    merges.store_log(warehouse, site.swipe_log)
    merge_plan = merges.plan_log_merge(
        warehouse, _load_latest_log_records(site, warehouse)
    )
    merge_plan.commit(warehouse)
    changes = merge_plan.changes.select("id", "change")
    return join_sparse(warehouse.log.read(), changes, "id", "left").fillna(
        {"change": "unchanged"}
    )


def rebill_late_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebill the months affected by the log exports, and return per-account adjustments."""
    site = Site(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    merges.store_log(warehouse, site.swipe_log)
    corrections.charge_sheets(site, warehouse, site.tariff_sheet)
    return corrections.rebill_late_records(
        site, warehouse, _load_latest_log_records(site, warehouse)
    )


def merge_member_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the member export into the stored members, and return the changes."""
    site = Site(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    warehouse.members.replace(site.members)
    return merges.merge_members(warehouse, _load_latest_members(site, warehouse))


def revision_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's credit or additional charge under the revised price sheets."""
    site = Site(spark, data_dir)
    return corrections.revision_adjustments(site, site.tariff_revisions)


def member_change_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjustments to past bills that the exported member list would cause."""
    site = Site(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    return corrections.member_change_adjustments(
        site, _load_latest_members(site, warehouse)
    )


def rebill_replaced_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's missed charges for swipes with cards that were later replaced."""
    return corrections.replaced_card_adjustments(Site(spark, data_dir))


def correction_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill all months, apply three corrections, and return the adjustment ledger.

    Run 0 is the initial billing. Run 1 merges the log exports, run 2 the revised price sheets
    and run 3 the member export. Run 1 is aborted once after storing its charges, then retried.
    """
    site = Site(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    merges.store_log(warehouse, site.swipe_log)
    warehouse.members.replace(site.members)
    initial_run = Correction(site, warehouse, run_no=0)
    initial_run.load_sheets(site.tariff_sheet)
    initial_run.complete()

    late_records = _load_latest_log_records(site, warehouse)
    aborted_run = Correction(site, warehouse, run_no=1)
    aborted_run.merge_log(late_records)
    aborted_run.recharge()
    retry_run = Correction(site, warehouse, run_no=1)
    retry_run.merge_log(late_records)
    retry_run.complete()

    price_revision_run = Correction(site, warehouse, run_no=2)
    price_revision_run.load_sheets(site.tariff_revisions)
    price_revision_run.complete()

    member_update_run = Correction(site, warehouse, run_no=3)
    member_update_run.replace_members(_load_latest_members(site, warehouse))
    member_update_run.complete()
    return read_ledger(warehouse)


def _load_latest_log_records(site: Site, warehouse: Warehouse) -> DataFrame:
    return loads.validate_log_exports(warehouse, site.log_dump).latest()


def _load_latest_members(site: Site, warehouse: Warehouse) -> DataFrame:
    return loads.validate_member_exports(warehouse, site.member_dump).latest()
