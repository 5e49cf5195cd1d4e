"""Test that corrections recover from a failure at any write and never revert each other."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import (
    FEBRUARY,
    JANUARY,
    member,
    number_sheet_rows,
    offer,
    make_swipe,
)
from tests.comparison import to_multiset, file_states, values
from trayledger.billing.reports import LAYOUTS
from trayledger.plans import corrections, merges
from trayledger.plans.billing_run import Step, bill_from_log, run_billing
from trayledger.plans.ledger import Correction, read_ledger
from trayledger.storage.tables import PeriodPartitionedTable, UnpartitionedTable
from trayledger.storage.warehouse import Warehouse

LOG = [make_swipe(1, 1, "12:00"), make_swipe(2, 1, "2024-02-01 12:00")]
LATE_SWIPES = [make_swipe(3, 2, "12:30"), make_swipe(4, 9, "12:30")]
SHEET = number_sheet_rows(offer(), offer("2024-02-01"))
WRITES = [
    "ledger/before/1",
    "log",
    "charges",
    "reports/report",
    "reports/unknown",
    "ledger/entries/1",
]


@pytest.fixture
def site(make_site, warehouse):
    """Return a site with two months already billed in the warehouse."""
    site = make_site(members=[member(1), member(2)], swipe_log=LOG, tariff_sheet=SHEET)
    merges.store_log(warehouse, site.swipe_log)
    corrections.charge_sheets(site, warehouse, site.tariff_sheet)
    return site


def read_results(warehouse: Warehouse) -> list:
    tables = [warehouse.charges, *map(warehouse.report, LAYOUTS)]
    return [to_multiset(table.read()) for table in tables]


def test_retry_after_any_write_failure_does_not_lose_or_duplicate_rows(
    site, make_site, warehouse, monkeypatch
):
    late_swipes = make_site(swipe_log=LATE_SWIPES).swipe_log
    copy_roots = [
        shutil.copytree(warehouse.root, f"{warehouse.root}{n}")
        for n in range(len(WRITES))
    ]
    failing_paths = {f"{root}/{table}" for root, table in zip(copy_roots, WRITES)}

    def fail_once(replace):
        def wrapper(table, *args):
            if table.path in failing_paths:
                failing_paths.remove(table.path)
                raise OSError("power cut")
            replace(table, *args)

        return wrapper

    def crash_and_retry(root: str) -> tuple:
        warehouse_copy = Warehouse(site.spark, root)
        with pytest.raises(OSError, match="power cut"):
            corrections.rebill_late_records(site, warehouse_copy, late_swipes)
        adjustments = corrections.rebill_late_records(site, warehouse_copy, late_swipes)
        return (
            to_multiset(adjustments),
            to_multiset(read_ledger(warehouse_copy)),
            read_results(warehouse_copy),
        )

    for table_cls in (UnpartitionedTable, PeriodPartitionedTable):
        monkeypatch.setattr(table_cls, "replace", fail_once(table_cls.replace))
    adjustments = to_multiset(
        corrections.rebill_late_records(site, warehouse, late_swipes)
    )
    assert adjustments == {(JANUARY, "a2", 0, 1, 0, 30, 30): 1}
    expected = adjustments, to_multiset(read_ledger(warehouse)), read_results(warehouse)
    with ThreadPoolExecutor(len(copy_roots)) as pool:
        assert list(pool.map(crash_and_retry, copy_roots)) == [expected] * len(
            copy_roots
        )


def test_sequential_corrections_match_full_recalculation(
    site, make_site, warehouse, tmp_path
):
    final_site = make_site(
        members=[member(1, ophone=None), member(2)],
        swipe_log=LOG + LATE_SWIPES,
        tariff_sheet=number_sheet_rows(offer(price="40"), offer("2024-02-01")),
        tariff_revisions=number_sheet_rows(offer(price="40")),
    )
    run_billing(site, warehouse, steps=Step.LOG)
    initial_entry_files = file_states(f"{warehouse.root}/ledger/entries/0")
    corrections.rebill_late_records(site, warehouse, final_site.swipe_log)
    corrections.charge_sheets(
        site, warehouse, final_site.tariff_revisions, str(tmp_path / "out")
    )
    corrections.rebill_members(site, warehouse, final_site.members)

    recalculated = Warehouse(site.spark, str(tmp_path / "recalculated"))
    bill_from_log(final_site, recalculated)
    assert read_results(warehouse) == read_results(recalculated)
    assert len(list((tmp_path / "out").glob("*1-2024.xlsx"))) == 5
    assert values(
        read_ledger(warehouse), "run_no", "period", "account", "adjustment"
    ) == [
        (0, JANUARY, "a1", 30),
        (0, FEBRUARY, "a1", 30),
        (1, JANUARY, "a2", 30),
        (2, JANUARY, "a1", 10),
        (2, JANUARY, "a2", 10),
        (3, JANUARY, None, 40),
        (3, JANUARY, "a1", -40),
        (3, FEBRUARY, None, 30),
        (3, FEBRUARY, "a1", -30),
    ]
    assert file_states(f"{warehouse.root}/ledger/entries/0") == initial_entry_files
    run_billing(site, warehouse, steps=Step.CHARGES | Step.REPORTS)
    assert read_results(warehouse) == read_results(recalculated)
    with pytest.raises(ValueError, match="past"):
        Correction(site, warehouse, run_no=2)
