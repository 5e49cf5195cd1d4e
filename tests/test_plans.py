"""End-to-end pipeline tests: persisted outputs, untouched data, failure handling and recovery."""

import json

import pytest

from tests.builders import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    member,
    number_sheet_rows,
    offer,
    make_price_workbook,
    make_swipe,
    write_export,
)
from tests.comparison import assert_same_rows, to_multiset, file_states, run_sql, values
from tests.spreadsheets import read_sheet_rows
from trayledger import cli
from trayledger.billing import reports
from trayledger.plans import corrections, loads, merges, queries
from trayledger.plans.backfill import backfill, pending_periods
from trayledger.plans.billing_run import (
    Step,
    bill_delivered_files,
    bill_from_log,
    run_billing,
    run_month,
)
from trayledger.schemas import MEMBERS, SWIPE_LOG
from trayledger.site import Site
from trayledger.storage.export import EXPORT_INDEX
from trayledger.storage.reports import ReportTable
from trayledger.storage.tables import MissingTableError

FIRST_DAYS = ["2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01"]
LOG = [
    make_swipe(swipe_id, 1, f"{day} 12:00")
    for swipe_id, day in enumerate(FIRST_DAYS, 1)
]


@pytest.fixture
def site(make_site) -> Site:
    """Build a site with one member's monthly lunch, January to April, and an invalid April sheet."""
    return make_site(
        members=[member(1), member(2, name="First1", lastname="Last1")],
        swipe_log=[
            *LOG,
            make_swipe(5, 9, "2024-01-31 23:59:59"),
            make_swipe(6, 9, "2024-02-01 00:00:00"),
        ],
        tariff_sheet=number_sheet_rows(
            *map(offer, FIRST_DAYS), offer("2024-04-02", reader_list="attic")
        ),
    )


@pytest.fixture
def output(tmp_path):
    (tmp_path / "output").mkdir()
    return tmp_path / "output"


def test_run_month_writes_five_workbooks_and_is_idempotent(site, warehouse, output):
    run_month(site, warehouse, 2024, 1, str(output))
    first_run_files = {path.name: path.read_bytes() for path in output.iterdir()}
    assert {name: read_sheet_rows(output / name)[1:] for name in first_run_files} == {
        "report1-2024.xlsx": [
            [
                "First1",
                "Last1",
                "",
                "a1",
                "daily",
                "lunch",
                "",
                30,
                JANUARY,
                "",
                "p1,c1",
            ]
            + ["Main hall", "12:00"]
        ],
        "meals1-2024.xlsx": [["lunch", "1", 1, 30], ["lunch", "== Total ==", 1, 30]],
        "totals1-2024.xlsx": [["", "daily", "a1", 30], ['סה"כ', "daily", "", 30]],
        "chip_reader1-2024.xlsx": [[2, "Main hall", "Hall", "Counter"]],
        "unknown1-2024.xlsx": [[31, "23:59", "c9", "Hall", "Counter"]],
    }
    run_month(site, warehouse, 2024, 1, str(output))
    assert {
        path.name: path.read_bytes() for path in output.iterdir()
    } == first_run_files
    assert values(warehouse.swipes.read(), "id") == [1, 5]
    assert values(warehouse.charges.read(), "id") == [1]
    assert warehouse.tariffs.periods() == [JANUARY]


@pytest.mark.parametrize(
    ("year", "month", "folder"),
    [
        (2024, 0, "output"),
        (2024, 13, "output"),
        (24, 1, "output"),
        ("2024", 1, "output"),
    ]
    + [(2024, 1, ""), (2024, 1, "absent")],
)
def test_invalid_parameters_fail_fast(site, warehouse, output, year, month, folder):
    with pytest.raises(ValueError, match="must be from|output folder"):
        run_month(site, warehouse, year, month, folder and str(output.parent / folder))
    assert not warehouse.tariffs.exists()


def test_invalid_tariff_sheet_aborts_run(site, warehouse, output, caplog):
    run = run_month(site, warehouse, 2024, 4, str(output))
    assert (run.periods, run.rejected) == ([], {APRIL: [5]})
    assert "2024-04 rejected: see rows [5]" in caplog.text
    assert not list(output.iterdir())
    assert not warehouse.swipes.exists()


def test_reports_are_rebuilt_from_persisted_stages_only(
    spark, site, warehouse, output, tmp_path
):
    reference_tables = {"readers": site.readers, "exempt_people": site.exempt_people}
    site_without_inputs = Site(spark, str(tmp_path / "absent"), **reference_tables)
    with pytest.raises(MissingTableError, match="swipes"):
        run_billing(site_without_inputs, warehouse, [FEBRUARY], Step.CHARGES)
    run_billing(site, warehouse, steps=Step.LOG)
    with pytest.raises(MissingTableError, match="tariffs"):
        run_billing(site_without_inputs, warehouse, [FEBRUARY], Step.CHARGES)
    run_billing(site, warehouse, steps=Step.PRICES)
    assert not warehouse.charges.exists()

    run_month(
        site_without_inputs,
        warehouse,
        2024,
        2,
        str(output),
        Step.CHARGES | Step.REPORTS,
    )
    assert values(warehouse.charges.read(), "id") == [2]
    assert len(list(output.iterdir())) == 5


def test_unloaded_month_has_no_charges_and_logs_warning(site, warehouse, caplog):
    run_billing(site, warehouse, [JANUARY], Step.PRICES | Step.LOG)
    run_billing(site, warehouse, [APRIL], Step.CHARGES)
    assert warehouse.charges.read().isEmpty()
    assert "tariffs has no rows of 2024-04-01" in caplog.text


def test_manifest_counts_match_exported_reports(spark, awkward_dir, output):
    manifest = queries.export_report_workbooks(spark, awkward_dir, str(output))
    assert_same_rows(
        manifest.drop("files"), run_sql(awkward_dir, "FROM {workbook_figures}")
    )
    file_row_counts = sorted(
        (path.name, len(read_sheet_rows(path)) - 1) for path in output.glob("*.xlsx")
    )
    assert values(manifest, "file_name", "data_rows") == file_row_counts


def test_backfill_resumes_after_early_stop_and_failure(site, warehouse, monkeypatch):
    backfill(site, warehouse, stop_after=1)
    january_partition = f"{warehouse.report(reports.BILLING).path}/period=2024-01-01"
    january_before = file_states(january_partition)
    original_replace = ReportTable.replace

    def fail_on_meal_totals(report, rows, periods):
        if report.layout is reports.MEAL_TOTALS:
            raise OSError("disk full")
        original_replace(report, rows, periods)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(ReportTable, "replace", fail_on_meal_totals)
        backfill(site, warehouse)
    assert pending_periods(site, warehouse) == [FEBRUARY, MARCH, APRIL]

    backfill(site, warehouse, months_per_step=2)
    expected = run_sql(site.data_dir, "FROM {backfill_with_restart}")
    assert_same_rows(warehouse.backfill_ledger.read(), expected)
    assert file_states(january_partition) == january_before
    assert pending_periods(site, warehouse) == [APRIL]


def test_revisions_replace_accepted_months_only(site, make_site, warehouse):
    closed = offer("2024-02-01", day="closed")
    invalid = offer("2024-03-01", price="99", p2="maybe")
    corrected = offer("2024-04-01", price="44")
    revisions = make_site(
        tariff_revisions=number_sheet_rows(closed, invalid, corrected)
    ).tariff_revisions
    corrections.charge_sheets(site, warehouse, site.tariff_sheet)
    partition_dirs = [
        f"{warehouse.charges.path}/period={period}" for period in (JANUARY, MARCH)
    ]
    partitions_before = list(map(file_states, partition_dirs))
    for _ in range(2):
        validation = corrections.charge_sheets(site, warehouse, revisions)
        assert (validation.accepted, validation.rejected) == (
            [FEBRUARY, APRIL],
            {MARCH: [2]},
        )
        assert values(warehouse.charges.read(), "id", "amount") == [
            (1, 30),
            (3, 30),
            (4, 44),
        ]
    assert list(map(file_states, partition_dirs)) == partitions_before


def test_late_records_move_charges_between_months_and_accounts(
    site, make_site, warehouse
):
    null_time_update = make_swipe(3, 1, None)
    earlier_same_name_swipe = make_swipe(7, 2, "2024-02-01 11:45")
    incoming = make_site(
        swipe_log=[LOG[0], null_time_update, earlier_same_name_swipe]
    ).swipe_log
    merges.store_log(warehouse, site.swipe_log)
    corrections.charge_sheets(site, warehouse, site.tariff_sheet)
    partition_dirs = [
        f"{table.path}/period={JANUARY}" for table in (warehouse.log, warehouse.charges)
    ]
    partitions_before = list(map(file_states, partition_dirs))

    adjustments = corrections.rebill_late_records(site, warehouse, incoming)
    assert values(adjustments, "period", "account", "adjustment") == [
        (FEBRUARY, "a1", -30),
        (FEBRUARY, "a2", 30),
        (MARCH, "a1", -30),
    ]
    assert warehouse.log.periods() == [None, JANUARY, FEBRUARY, APRIL]
    assert values(warehouse.charges.read(), "id") == [1, 7]
    assert list(map(file_states, partition_dirs)) == partitions_before

    warehouse_before = file_states(warehouse.root)
    assert corrections.rebill_late_records(site, warehouse, incoming).isEmpty()
    assert file_states(warehouse.root) == warehouse_before


def test_member_merge_records_changes_once(make_site, warehouse):
    warehouse.members.replace(
        make_site(members=[member(1), member(2), member(3)]).members
    )
    export = make_site(
        members=[member(2, city="", name="first2"), member(3), member(4)]
    ).members
    merges.merge_members(warehouse, export)
    assert merges.merge_members(warehouse, export).isEmpty()
    assert to_multiset(warehouse.members.read()) == to_multiset(export)
    assert values(
        warehouse.member_changes.read(), "userid", "change", "changed_columns"
    ) == [
        (1, "deleted", []),
        (2, "updated", ["name", "city"]),
        (4, "inserted", []),
    ]


@pytest.fixture
def delivery(tmp_path) -> dict[str, str]:
    """Write January's inputs, with a record whose time a later export nulls, and a malformed export."""
    write_export(
        tmp_path / "log/a.csv",
        SWIPE_LOG,
        [make_swipe(1, 1, "12:00"), make_swipe(2, 2, "12:00")],
    )
    write_export(tmp_path / "log/b.csv", SWIPE_LOG, [make_swipe(2, 2, None)])
    write_export(tmp_path / "log/c.csv", SWIPE_LOG, [make_swipe(3, 2, "12:00"), ""])
    write_export(
        tmp_path / "members/a.csv",
        MEMBERS,
        [member(1), member(2), member(1, ophone="")],
    )
    (tmp_path / "prices2024-01.xlsx").write_bytes(
        make_price_workbook(offer(price="17"))
    )
    (tmp_path / "prices2024-01a.xlsx").write_bytes(
        make_price_workbook(offer(hours="noon"))
    )
    (tmp_path / "prices2024-02.xlsx").write_bytes(make_price_workbook(offer()))
    return {
        "workbook": str(tmp_path / "prices2024-01.xlsx"),
        "log_folder": str(tmp_path / "log"),
        "member_folder": str(tmp_path / "members"),
    }


def test_imports_load_valid_files_and_record_rejected_files(warehouse, delivery):
    loads.import_log(warehouse, delivery["log_folder"])
    loads.import_members(warehouse, delivery["member_folder"])
    imported = values(warehouse.imported_log.read(), "id", "period")
    assert imported == [(1, JANUARY), (2, None), (2, JANUARY)]
    assert values(warehouse.rejected_log_files.read(), "dump_file", "line_no") == [
        ("c.csv", 2)
    ]
    assert values(warehouse.members.read(), "ophone", "city") == [
        ("", None),
        ("a2", None),
    ]


def test_bills_month_from_delivered_files(make_site, warehouse, output, delivery):
    bill_delivered_files(make_site(), warehouse, 2024, 1, str(output), **delivery)
    totals = read_sheet_rows(output / "totals1-2024.xlsx")
    assert totals[1:] == [["", "daily", "", 17], ['סה"כ', "daily", "", 17]]


@pytest.mark.parametrize("name", ["2024-01a", "2024-01b", "2024-02"])
def test_skips_billing_without_valid_workbook(
    make_site, warehouse, output, delivery, name
):
    delivery["workbook"] = str(output.parent / f"prices{name}.xlsx")
    run = bill_delivered_files(make_site(), warehouse, 2024, 1, str(output), **delivery)
    assert not run.periods
    assert not list(output.iterdir())


def test_cli_exit_code_reports_rejected_input(site, warehouse, output, delivery):
    def run_cli(command: str) -> int:
        return cli.main([*command.split(), "--data", site.data_dir])

    warehouse_arg = f"--warehouse {warehouse.root}"
    bill_month_cmd = f"bill-month {warehouse_arg} --output {output} --year 2024 --month"
    assert run_cli(f"{bill_month_cmd} 1 --steps prices log charges") == 0
    assert run_cli(f"{bill_month_cmd} 4") == 1
    with pytest.raises(SystemExit, match="2"):
        run_cli(f"{bill_month_cmd} 13")
    assert run_cli(f"apply-revisions {warehouse_arg}") == 0
    assert (
        run_cli(
            f"update-members {warehouse_arg} --member-exports {delivery['member_folder']}"
        )
        == 0
    )
    log_arg = f"--log-exports {delivery['log_folder']}"
    assert (
        run_cli(f"rebill-late {warehouse_arg} {log_arg} --output {output}/adjustments")
        == 1
    )
    members_arg = f"--member-exports {delivery['member_folder']}"
    assert run_cli(f"rebill-members {warehouse_arg} {members_arg}") == 0
    assert run_cli(f"ledger {warehouse_arg} --output {output}/ledger") == 0
    bill_files_cmd = f"bill-files --warehouse {output}/delivered --year 2024 --month 1"
    assert run_cli(f"{bill_files_cmd} --steps log {log_arg} {members_arg}") == 1
    rebill_args = f"--steps prices charges reports --workbook {delivery['workbook']} --output {output}"
    assert run_cli(f"{bill_files_cmd} {rebill_args}") == 0
    assert run_cli(f"follow-exports {log_arg} --output {output}/records") == 0
    assert run_cli(f"follow-log swipes --output {output}/swipes") == 0
    assert run_cli(f"query member_roster --output {output}/roster") == 0
    assert values(site.spark.read.parquet(f"{output}/roster"), "account") == [
        "a1",
        "a2",
    ]


def test_rebills_from_corrected_workbook_without_reloading_log(
    make_site, warehouse, output, delivery, tmp_path
):
    site = make_site()
    original_workbook = delivery.pop("workbook")

    def rebill(workbook, output_dir, month=1):
        output_dir.mkdir(exist_ok=True)
        return bill_delivered_files(
            site,
            warehouse,
            2024,
            month,
            str(output_dir),
            workbook=str(workbook),
            steps=~Step.LOG,
        )

    with pytest.raises(MissingTableError, match="2024-01"):
        rebill(original_workbook, output)
    bill_delivered_files(site, warehouse, 2024, 1, steps=Step.LOG, **delivery)
    assert not warehouse.charges.exists() and not warehouse.tariffs.exists()
    assert values(warehouse.rejected_log_files.read(), "dump_file") == ["c.csv"]
    loaded_paths = [warehouse.log.path, warehouse.swipes.path, warehouse.members.path]

    rebill(original_workbook, output)
    files_before = list(map(file_states, [*loaded_paths, output]))
    warehouse_before = file_states(warehouse.root)
    assert not rebill(tmp_path / "prices2024-01a.xlsx", tmp_path / "second").periods
    with pytest.raises(MissingTableError, match="2024-02"):
        rebill(tmp_path / "prices2024-02.xlsx", tmp_path / "second", month=2)
    assert file_states(warehouse.root) == warehouse_before

    (tmp_path / "prices2024-01b.xlsx").write_bytes(
        make_price_workbook(offer(price="19"))
    )
    rebill(tmp_path / "prices2024-01b.xlsx", tmp_path / "second")
    assert len(list((tmp_path / "second").iterdir())) == 5
    assert read_sheet_rows(tmp_path / "second/totals1-2024.xlsx")[1] == [
        "",
        "daily",
        "",
        19,
    ]
    assert read_sheet_rows(tmp_path / "second/chip_reader1-2024.xlsx")[1][0] == 1
    assert list(map(file_states, [*loaded_paths, output])) == files_before


def test_full_export_supersedes_previous_export_and_preserves_user_files(
    site, warehouse, output
):
    queries.export_report_workbooks(site.spark, site.data_dir, str(output))
    (output / "notes.txt").write_text("the office's own")
    (output / "report3-2024.xlsx").write_text("replaced by hand")
    january_only = site.with_tables(
        tariff_sheet=site.tariff_sheet.filter("month(period) = 1")
    )
    run = bill_from_log(january_only, warehouse, output_dir=str(output))

    index = json.loads((output / EXPORT_INDEX).read_text())
    assert index["current"].keys() == {entry["file_name"] for entry in run.workbooks}
    assert len(index["superseded"]) == 9
    assert all(len(read_sheet_rows(output / name)) == 1 for name in index["superseded"])
    assert (output / "notes.txt").read_text() == "the office's own"
    assert (output / "report3-2024.xlsx").read_text() == "replaced by hand"
    run_month(site, warehouse, 2024, 2, str(output))
    assert len(read_sheet_rows(output / "report1-2024.xlsx")) == 2
