"""Correction runs that keep charges, reports and a persistent adjustment ledger consistent."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayledger import schemas
from trayledger.billing import reports
from trayledger.billing.charging import compute_account_balances
from trayledger.billing.members import MemberLookup
from trayledger.billing.swipes import extract_meal_swipes, filter_by_month
from trayledger.billing.tariffs import SheetValidationResult, validate_sheets
from trayledger.operators.totals import sum_by_key
from trayledger.plans import loads, merges
from trayledger.plans.billing_run import publish_reports, store_charges
from trayledger.site import Site
from trayledger.storage.files import Folder
from trayledger.storage.scratch import materialize
from trayledger.storage.tables import PeriodPartitionedTable, UnpartitionedTable
from trayledger.storage.warehouse import Warehouse

_BALANCE_SCHEMA = "period date, account string, charges bigint, amount bigint"
_ENTRY_SCHEMA = (
    "run_no int, period date, account string, old_charges bigint, new_charges bigint,"
    " old_amount bigint, new_amount bigint, adjustment bigint"
)


def compute_adjustments(old_balances: DataFrame, new_balances: DataFrame) -> DataFrame:
    """Return the changed account balances with their old and new values. Credits are negative."""
    before = old_balances.withColumnsRenamed(
        {"charges": "old_charges", "amount": "old_amount"}
    )
    after = new_balances.withColumnsRenamed(
        {"charges": "new_charges", "amount": "new_amount"}
    )
    return (
        sum_by_key(["period", "account"], before, after)
        .select(
            "period",
            "account",
            "old_charges",
            "new_charges",
            "old_amount",
            "new_amount",
        )
        .withColumn("adjustment", F.col("new_amount") - F.col("old_amount"))
        .filter(
            (F.col("old_charges") != F.col("new_charges")) | (F.col("adjustment") != 0)
        )
    )


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Read the adjustments of all completed corrections, each with its ``run_no``."""
    paths = [_entries(warehouse, run_no).path for run_no in _finished_runs(warehouse)]
    if not paths:
        return warehouse.spark.createDataFrame([], _ENTRY_SCHEMA).limit(0)
    return warehouse.spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)


class Correction:
    """A numbered correction run. Update the stored log, prices or members, then call `complete`.

    Balances for the affected months are snapshotted before any change. The run's ledger entries
    are written last and are immutable. A run that fails in between remains the next run, so a
    retry sees the same months and the same balance snapshot.

    Each run starts from the warehouse's log and members, which preserves all earlier corrections.
    It falls back to the site's source tables only for data that was never stored.
    """

    def __init__(
        self, site: Site, warehouse: Warehouse, run_no: int | None = None
    ) -> None:
        next_run_no = max(_finished_runs(warehouse), default=-1) + 1
        if run_no is not None and run_no < next_run_no:
            raise ValueError(
                f"run {run_no} is past; the ledger has reached run {next_run_no - 1}"
            )
        self.run_no = next_run_no if run_no is None else run_no
        self._site = site
        self._warehouse = warehouse
        self._before = PeriodPartitionedTable(
            site.spark, f"{warehouse.root}/ledger/before/{self.run_no}"
        )

    def merge_log(self, incoming: DataFrame) -> None:
        """Upsert records, one per id, into the stored log."""
        merge_plan = merges.plan_log_merge(self._warehouse, incoming)
        self._touch([period for period in merge_plan.periods if period is not None])
        merge_plan.commit(self._warehouse)

    def load_sheets(self, sheet: DataFrame) -> SheetValidationResult:
        """Overwrite the tariffs of months with valid sheets, and log the rejected months."""
        validation = validate_sheets(sheet, self._site.readers)
        self._touch(validation.accepted)
        loads.store_tariffs(self._site, self._warehouse, sheet, validation.accepted)
        return validation

    def replace_members(self, export: DataFrame) -> None:
        """Replace the member list for all months with a full export."""
        warehouse = self._warehouse
        export = materialize(export.select(*schemas.MEMBERS.names))
        if not warehouse.members.exists():
            warehouse.members.replace(self._site.members)
        if not merges.member_changes(warehouse.members.read(), export).isEmpty():
            self._touch(warehouse.tariffs.stored_periods())
            merges.merge_members(warehouse, export)

    def recharge(self) -> MemberLookup:
        """Overwrite the affected months' charges, and their staged swipes if that table exists.

        Returns the member lookup for those months so that their reports can reuse it.
        """
        site = self._site
        warehouse = self._warehouse
        periods = self._before.stored_periods()
        if periods and warehouse.swipes.exists():
            loads.load_log_stages(site, warehouse, self._log(periods), periods)
        swipes = extract_meal_swipes(self._log(periods), site.readers)
        members = MemberLookup(swipes, self._members())
        if periods or not warehouse.charges.exists():
            store_charges(warehouse, periods, swipes, members, site.exempt_people)
        return members

    def complete(self, output_dir: str | None = None) -> DataFrame:
        """Recompute charges, republish reports, write ledger entries and return the adjustments.

        Workbooks are also exported if ``output_dir`` is set. A run that affects no months is not
        recorded, and its run number can be reused.
        """
        warehouse = self._warehouse
        periods = self._before.stored_periods()
        members = self.recharge()
        if periods:
            tariff_periods = sorted({*periods} & {*warehouse.tariffs.stored_periods()})
            self._publish(tariff_periods, members, output_dir)
            new_balances = compute_account_balances(
                warehouse.charges.read_periods(periods)
            )
            adjustments = compute_adjustments(self._before.read(), new_balances)
            ledger_entries = adjustments.select(F.lit(self.run_no).alias("run_no"), "*")
            _entries(warehouse, self.run_no).replace(ledger_entries)
        return (
            read_ledger(warehouse).filter(F.col("run_no") == self.run_no).drop("run_no")
        )

    def _touch(self, periods: Collection[date]) -> None:
        """Snapshot the given months' current balances, skipping any saved by an earlier attempt."""
        charges = self._warehouse.charges
        missing_periods = self._before.never_stored(periods)
        if not missing_periods and (not periods or self._before.exists()):
            return
        if charges.exists():
            self._before.replace(
                compute_account_balances(charges.read_periods(missing_periods))
            )
        else:
            self._before.replace(
                self._site.spark.createDataFrame([], _BALANCE_SCHEMA).limit(0)
            )
        self._before.mark_stored(missing_periods)

    def _publish(
        self, periods: list[date], members: MemberLookup, output_dir: str | None
    ) -> None:
        """Overwrite the given months' reports. Months left without tariffs are no longer billed."""
        site, warehouse = self._site, self._warehouse
        billed_periods = sorted({*periods} & {*warehouse.tariffs.periods()})
        log = self._log(billed_periods)
        report_dfs = reports.build_monthly_reports(
            warehouse.charges.read_periods(billed_periods),
            extract_meal_swipes(log, site.readers),
            members,
            site.readers,
            reports.compute_reader_usage(log, site.readers, site.no_fallback_devices),
        )
        publish_reports(warehouse, report_dfs, periods, output_dir)

    def _log(self, periods: Collection[date]) -> DataFrame:
        if not self._warehouse.log.exists():
            return filter_by_month(self._site.swipe_log, periods)
        log = loads.read_stored_log(self._warehouse, periods)
        missing_periods = self._warehouse.log.never_stored(periods)
        return (
            log.unionByName(filter_by_month(self._site.swipe_log, missing_periods))
            if missing_periods
            else log
        )

    def _members(self) -> DataFrame:
        members_table = self._warehouse.members
        return members_table.read() if members_table.exists() else self._site.members


def _entries(warehouse: Warehouse, run_no: int) -> UnpartitionedTable:
    return UnpartitionedTable(
        warehouse.spark, f"{warehouse.root}/ledger/entries/{run_no}"
    )


def _finished_runs(warehouse: Warehouse) -> list[int]:
    started_runs = map(
        int, Folder(warehouse.spark, f"{warehouse.root}/ledger/entries").names()
    )
    return sorted(
        run_no for run_no in started_runs if _entries(warehouse, run_no).exists()
    )
