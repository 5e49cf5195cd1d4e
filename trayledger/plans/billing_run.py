"""Billing pipeline: load prices and swipes, calculate charges and write the five reports."""

import enum
import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from trayledger.billing import reports
from trayledger.billing.charging import CHARGE_COLUMNS, charge_swipes
from trayledger.billing.members import MemberLookup
from trayledger.billing.swipes import filter_by_month
from trayledger.billing.tariffs import SheetValidationResult, validate_sheets
from trayledger.plans import loads
from trayledger.session import run_concurrently
from trayledger.site import Site
from trayledger.sources.workbooks import read_workbooks
from trayledger.storage.export import export_report, supersede_earlier_export
from trayledger.storage.files import Folder
from trayledger.storage.reports import ReportLayout
from trayledger.storage.tables import MissingTableError, period_in
from trayledger.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Workbooks cannot hold dates before 1900, and the end of each month must also be a valid date.
_YEARS = range(1900, 9999)
_MONTHS = range(1, 13)


class Step(enum.Flag):
    """Pipeline steps. Each reads only the stored output of earlier steps, so any can be skipped."""

    PRICES = enum.auto()
    LOG = enum.auto()
    CHARGES = enum.auto()
    REPORTS = enum.auto()
    ALL = PRICES | LOG | CHARGES | REPORTS


@dataclass(frozen=True)
class RunResult:
    """The billed months, invalid sheet rows per rejected month, and exported workbooks of a run."""

    periods: list[date]
    rejected: dict[date, list[int]] = field(default_factory=dict)
    workbooks: list[dict] = field(default_factory=list)


def billing_period(year: int, month: int) -> date:
    """Return the first day of the month. Raises ``ValueError`` for an invalid year or month."""
    for name, value, allowed in (("year", year, _YEARS), ("month", month, _MONTHS)):
        if type(value) is not int or value not in allowed:
            raise ValueError(
                f"{name} must be from {allowed[0]} to {allowed[-1]}, not {value!r}"
            )
    return date(year, month, 1)


def run_month(
    site: Site,
    warehouse: Warehouse,
    year: int,
    month: int,
    output_dir: str,
    steps: Step = Step.ALL,
) -> RunResult:
    """Bill one month and write its five workbooks into an existing folder."""
    period = billing_period(year, month)
    if Step.REPORTS in steps:
        _require_output_folder(site, output_dir)
    return run_billing(site, warehouse, [period], steps, output_dir)


def run_billing(
    site: Site,
    warehouse: Warehouse,
    periods: Collection[date] | None = None,
    steps: Step = Step.ALL,
    output_dir: str | None = None,
) -> RunResult:
    """Run the selected steps for the given months (all by default). Runs are idempotent.

    A month whose sheet is rejected gets no charges or reports, and does not block other months.
    Reports are written to the warehouse, and also exported as workbooks if ``output_dir`` is set.
    Raises ``MissingTableError`` if a step needs a staging table that was never written.
    """
    rejected = _load_prices(site, warehouse, periods) if Step.PRICES in steps else {}
    if periods is not None and set(periods) <= set(rejected):
        return RunResult([], rejected)
    if Step.LOG in steps:
        _load_log(site, warehouse, periods)
    if not steps & (Step.CHARGES | Step.REPORTS):
        return RunResult([], rejected)

    periods = _billable_periods(warehouse, periods, rejected)
    get_reader_usage = partial(warehouse.reader_counts.read_periods, periods)
    workbooks = _bill_stages(
        site, warehouse, periods, steps, get_reader_usage, output_dir
    )
    return RunResult(periods, rejected, workbooks)


def bill_from_log(
    site: Site,
    warehouse: Warehouse,
    periods: Collection[date] | None = None,
    output_dir: str | None = None,
) -> RunResult:
    """Produce the charges and reports of a full `run_billing` without staging swipes or members.

    This avoids a shuffle and a copy of the log, which matters when billing many months at once.
    A full export also supersedes any months that appear only in an earlier full export.
    """
    rejected = _load_prices(site, warehouse, periods)
    billed_periods = _billable_periods(warehouse, periods, rejected)
    workbooks = []
    if billed_periods:
        log = filter_by_month(site.swipe_log, billed_periods)
        swipes = filter_by_month(site.swipes, billed_periods)
        members = MemberLookup(swipes, site.members)
        store_charges(warehouse, billed_periods, swipes, members, site.exempt_people)
        charges = warehouse.charges.read_periods(billed_periods)
        usage = reports.compute_reader_usage(
            log, site.readers, site.no_fallback_devices
        )
        report_dfs = reports.build_monthly_reports(
            charges, swipes, members, site.readers, usage
        )
        workbooks = publish_reports(warehouse, report_dfs, billed_periods, output_dir)
    if periods is None and output_dir:
        supersede_earlier_export(site.spark, output_dir, workbooks, reports.LAYOUTS)
    return RunResult(billed_periods, rejected, workbooks)


def bill_delivered_files(
    site: Site,
    warehouse: Warehouse,
    year: int,
    month: int,
    output_dir: str | None = None,
    *,
    workbook: str | None = None,
    log_folder: str | None = None,
    member_folder: str | None = None,
    steps: Step = Step.ALL,
) -> RunResult:
    """Run the selected billing steps for one month from a price workbook and CSV export folders.

    ``Step.LOG`` on its own only loads the exports. Running all the other steps rebills the month
    from a corrected workbook. Skipped steps do not need their input files, and the site supplies
    only its readers, mirrors and exempt people.

    If the workbook is missing, unreadable, invalid or for another month, a warning is logged and
    nothing is written. Raises ``MissingTableError``, also before any write, if billing needs
    staged data for this month that no run has stored.
    """
    period = billing_period(year, month)
    billing_steps = steps & (Step.CHARGES | Step.REPORTS)
    if Step.PRICES in steps and not workbook:
        raise ValueError("loading prices needs a workbook")
    if Step.LOG in steps and not (log_folder and member_folder):
        raise ValueError("loading the log needs the folders of log and member exports")
    if Step.REPORTS in steps:
        _require_output_folder(site, output_dir)
    if billing_steps:
        _require_stages(warehouse, period, skipped=~steps)

    if Step.PRICES in steps:
        validation = _load_workbook(site, warehouse, period, workbook)
        if not validation.accepted:
            return RunResult([], validation.rejected or {period: []})
    if Step.LOG in steps:
        loads.load_exports(site, warehouse, period, log_folder, member_folder)
    if not billing_steps:
        return RunResult([])

    def get_reader_usage() -> DataFrame:
        log = loads.read_stored_log(warehouse, [period])
        return reports.compute_reader_usage(log, site.readers, site.no_fallback_devices)

    workbooks = _bill_stages(
        site, warehouse, [period], steps, get_reader_usage, output_dir
    )
    return RunResult([period], workbooks=workbooks)


def store_charges(
    warehouse: Warehouse,
    periods: Collection[date],
    swipes: DataFrame,
    members: DataFrame | MemberLookup,
    exempt_people: DataFrame,
) -> None:
    """Charge swipes using the stored tariffs and overwrite the charges for the given months."""
    tariffs = warehouse.tariffs.read_periods(periods)
    charges = charge_swipes(swipes, members, tariffs, exempt_people)
    warehouse.charges.replace(charges.select(*CHARGE_COLUMNS), periods)


def publish_reports(
    warehouse: Warehouse,
    report_dfs: dict[ReportLayout, DataFrame],
    periods: Collection[date],
    output_dir: str | None = None,
) -> list[dict]:
    """Store the given months' reports. With ``output_dir``, export them and return the manifest."""

    def publish_report(layout: ReportLayout, df: DataFrame) -> list[dict]:
        report = warehouse.report(layout, for_export=bool(output_dir))
        report.replace(df, periods)
        return export_report(report, periods, output_dir) if output_dir else []

    jobs = [partial(publish_report, layout, df) for layout, df in report_dfs.items()]
    return list(chain.from_iterable(run_concurrently(warehouse.spark, jobs)))


def _bill_stages(
    site: Site,
    warehouse: Warehouse,
    periods: Collection[date],
    steps: Step,
    get_reader_usage: Callable[[], DataFrame],
    output_dir: str | None,
) -> list[dict]:
    """Compute charges and reports from the staging tables and return the workbook manifest."""
    swipes = warehouse.swipes.read_periods(periods)
    members = MemberLookup(swipes, warehouse.members.read())
    for table in (warehouse.tariffs, warehouse.swipes):
        for period in table.never_stored(periods):
            logger.warning(
                "%s has no rows of %s, so nothing is billed", table.path, period
            )
    if Step.CHARGES in steps:
        store_charges(warehouse, periods, swipes, members, site.exempt_people)
    if Step.REPORTS not in steps:
        return []
    charges = warehouse.charges.read_periods(periods)
    report_dfs = reports.build_monthly_reports(
        charges, swipes, members, site.readers, get_reader_usage()
    )
    return publish_reports(warehouse, report_dfs, periods, output_dir)


def _require_output_folder(site: Site, output_dir: str | None) -> None:
    if not output_dir or not Folder(site.spark, output_dir).exists():
        raise ValueError(f"the output folder is missing: {output_dir!r}")


def _require_stages(warehouse: Warehouse, period: date, skipped: Step) -> None:
    """Raise ``MissingTableError`` if the output of a skipped load step is not already stored."""
    missing_tables = []
    if Step.PRICES in skipped and not warehouse.tariffs.exists():
        missing_tables.append(warehouse.tariffs)
    if Step.LOG in skipped:
        missing_tables += [
            t for t in (warehouse.log, warehouse.swipes) if t.never_stored([period])
        ]
        missing_tables += [] if warehouse.members.exists() else [warehouse.members]
    if missing_tables:
        paths = ", ".join(table.path for table in missing_tables)
        raise MissingTableError(
            f"{period:%Y-%m} was never stored in {paths}; load it first"
        )


def _load_workbook(
    site: Site, warehouse: Warehouse, period: date, workbook: str
) -> SheetValidationResult:
    folder, _, file_name = workbook.rpartition("/")
    sheet = read_workbooks(site.spark, folder or ".", only=file_name).rows
    validation = validate_sheets(sheet.filter(period_in([period])), site.readers)
    if validation.accepted:
        loads.store_tariffs(site, warehouse, sheet, validation.accepted)
    else:
        logger.warning("%s gives no valid prices for %s", workbook, f"{period:%Y-%m}")
    return validation


def _load_log(
    site: Site, warehouse: Warehouse, periods: Collection[date] | None
) -> None:
    """Stage the access-control data that downstream steps need."""
    log = (
        site.swipe_log if periods is None else filter_by_month(site.swipe_log, periods)
    )
    jobs = [
        partial(loads.load_log_stages, site, warehouse, log, periods or ()),
        partial(warehouse.members.replace, site.members),
    ]
    run_concurrently(site.spark, jobs)


def _load_prices(
    site: Site, warehouse: Warehouse, periods: Collection[date] | None
) -> dict[date, list[int]]:
    sheet = (
        site.tariff_sheet
        if periods is None
        else site.tariff_sheet.filter(period_in(periods))
    )
    return loads.load_prices(site, warehouse, sheet).rejected


def _billable_periods(
    warehouse: Warehouse, periods: Collection[date] | None, rejected: Collection[date]
) -> list[date]:
    """Return the requested months (by default, all with tariffs), excluding rejected months."""
    requested_periods = warehouse.tariffs.periods() if periods is None else periods
    return [period for period in requested_periods if period not in rejected]
