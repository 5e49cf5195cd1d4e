"""Tests for streaming jobs with out-of-order micro-batches, restarts, crashes and snapshots."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    FEBRUARY,
    GATE,
    JANUARY,
    make_df,
    member,
    number_sheet_rows,
    offer,
    make_swipe,
    write_export,
    write_table,
    write_tables,
)
from tests.comparison import assert_same_rows, file_states, run_sql, values
from trayledger.definitions import load_definition
from trayledger.schemas import SWIPE_LOG
from trayledger.site import Site
from trayledger.sources.dumps import stream_dump_folder
from trayledger.streaming import tables
from trayledger.streaming.charges import AccountBalances, MealCharges
from trayledger.streaming.ingest import DumpIngest, SwipeIngest
from trayledger.streaming.job import StreamJob
from trayledger.streaming.monitors import (
    DeviceInactivityMonitor,
    ReaderLoadMonitor,
    UnknownCardAlerts,
)
from trayledger.streaming.movement import CardVisits, QueueWaits

JOBS = {
    "stream_swipe_ingest": SwipeIngest,
    "stream_meal_charges": MealCharges,
    "stream_account_balances": AccountBalances,
    "stream_reader_load": ReaderLoadMonitor,
    "stream_unknown_card_alerts": UnknownCardAlerts,
    "stream_card_visits": CardVisits,
    "stream_queue_waits": QueueWaits,
    "stream_device_silences": DeviceInactivityMonitor,
}


def backdate(path: Path, months: int) -> None:
    """Backdate a file's modification time to simulate a moved or synced file."""
    mtime = path.stat().st_mtime - months * 31 * 86_400
    os.utime(path, (mtime, mtime))


class LogStreamHarness:
    """Feeds a job log files with decreasing modification times, restarting it for each file."""

    def __init__(
        self, spark, folder: Path, job: type[StreamJob], **rows: list[dict]
    ) -> None:
        self.site = Site(spark, write_tables(folder / "data", **rows))
        self.folder = folder
        self.job = job
        self.files = 0

    def deliver(self, *records: dict, crash: bool = False):
        """Add and process a file. ``crash`` injects a failure between the writes and the commit."""
        self.files += 1
        path = self.folder / f"swipe_log.parquet/{self.files}.parquet"
        write_table(path, "swipe_log", records)
        backdate(path, months=self.files)
        stream_df = Site(self.site.spark, str(self.folder)).stream(
            "swipe_log", files_per_batch=1
        )

        class CrashingJob(self.job):
            def apply(self, batch_df, batch_id):
                super().apply(batch_df, batch_id)
                raise OSError("power cut")

        if crash:
            with pytest.raises(StreamingQueryException, match="power cut"):
                CrashingJob(self.site, str(self.folder / "job")).catch_up(stream_df)
        return self.job(self.site, str(self.folder / "job")).catch_up(stream_df)


def replay_awkward_log(spark, folder: Path, name: str) -> None:
    rows = generate_edge_case_tables()
    harness = LogStreamHarness(spark, folder, JOBS[name], **rows)
    log_rows = rows["swipe_log"]
    harness.deliver(*log_rows[:700])
    harness.deliver(*log_rows[700:1400])
    harness.deliver(*log_rows[1400:-40], crash=True)
    result_df = harness.deliver(*log_rows[-40:], *log_rows[:10])
    assert_same_rows(result_df, run_sql(harness.site.data_dir, load_definition(name)))


@pytest.fixture(scope="module")
def replays(spark, tmp_path_factory) -> dict[str, Future]:
    """Run all jobs concurrently, taking a snapshot every two batches."""
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(JOBS)) as pool:
        patch.setattr(tables, "SNAPSHOT_EVERY", 2)
        return {
            name: pool.submit(
                replay_awkward_log, spark, tmp_path_factory.mktemp(name), name
            )
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_arrival_order_and_restarts_do_not_change_the_result(replays, name):
    replays[name].result()


def test_late_swipe_reassigns_charge_to_member_with_same_name(spark, tmp_path):
    harness = LogStreamHarness(
        spark,
        tmp_path,
        AccountBalances,
        members=[
            member(1, ophone=None),
            member(2, name="First1", lastname="Last1", pager="1"),
        ],
        tariff_sheet=number_sheet_rows(offer(), offer("2024-01-02")),
    )
    harness.deliver(make_swipe(1, 1, "12:00"), make_swipe(2, 1, "2024-01-02 12:00"))
    balances_df = harness.deliver(make_swipe(3, 2, "2024-01-02 11:45"))
    assert values(balances_df, "account", "amount", "last_date") == [
        (None, 30, JANUARY),
        ("a2", 25, JANUARY.replace(day=2)),
    ]
    assert values(harness.deliver(make_swipe(4, 2, "11:45")), "account", "amount") == [
        ("a2", 50)
    ]


def test_late_record_merges_visits_across_month_boundary(spark, tmp_path):
    harness = LogStreamHarness(spark, tmp_path, CardVisits)
    initial_swipes = [
        make_swipe(1, 1, "2023-12-31 23:30"),
        make_swipe(2, 1, "01:30"),
        make_swipe(3, 2, "00:30"),
    ]
    assert values(harness.deliver(*initial_swipes), "records") == [1, 1, 1]
    first_batch_files = file_states(tmp_path / "job/visits/batch=0")
    assert values(harness.deliver(make_swipe(4, 1, "00:30")), "records") == [1, 3]
    assert file_states(tmp_path / "job/visits/batch=0") == first_batch_files
    second_batch_df = spark.read.parquet(str(tmp_path / "job/visits/batch=1"))
    assert values(second_batch_df, "card_no", "deleted") == [
        ("c1", False),
        ("c1", True),
    ]


def test_queue_waits_handle_late_swipes_and_late_passages(spark, tmp_path):
    harness = LogStreamHarness(spark, tmp_path, QueueWaits)
    harness.deliver(
        make_swipe(1, 1, "00:10"), make_swipe(2, 2, "2023-12-31 23:50", **GATE)
    )
    waits_df = harness.deliver(
        make_swipe(3, 1, "2023-12-31 23:50", **GATE), make_swipe(4, 2, "00:10")
    )
    assert values(waits_df, "id", "passage_id", "wait_seconds") == [
        (1, 3, 1200),
        (4, 2, 1200),
    ]


def test_older_export_does_not_overwrite_newer_export(spark, make_site, tmp_path):
    site, inbox = make_site(), tmp_path / "inbox"

    def ingest_export(name: str, *records: dict | str) -> DumpIngest:
        write_export(inbox / name, SWIPE_LOG, records)
        backdate(inbox / name, months=len(list(inbox.iterdir())))
        job = DumpIngest(site, str(tmp_path / "job"))
        job.catch_up(stream_dump_folder(spark, str(inbox)))
        return job

    ingest_export(
        "b.csv",
        make_swipe(1, "first", None),
        make_swipe(1, "second", None),
        make_swipe(2, "kept", "12:00"),
    )
    ingest_export(
        "a.csv", make_swipe(1, "older", "12:00"), make_swipe(3, "older", "12:00")
    )
    ingest_export("d.csv", make_swipe(2, "spoilt", "12:00"), "")
    ingest_export("_e.csv", make_swipe(4, "hidden", "12:00"))
    ingest_export("f.csv", "\ufeff5,,,,,,")
    job = ingest_export("c.csv", make_swipe(3, "newer", "2024-02-01 12:00"))
    assert values(job.read(), "id", "pin", "dump_file") == [
        (1, "psecond", "b.csv"),
        (2, "pkept", "b.csv"),
        (3, "pnewer", "c.csv"),
    ]
    rejected = values(job.rejected_files.read(), "dump_file", "reason")
    assert rejected == [("_e.csv", "name"), ("d.csv", "fields"), ("f.csv", "id")]


def test_upsert_moves_records_between_months_without_rewriting_unchanged_partitions(
    spark, make_site, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 2)
    job = DumpIngest(make_site(), str(tmp_path / "job"))
    inbox = tmp_path / "inbox"

    def ingest_export(name: str, *records: dict) -> list[tuple]:
        write_export(inbox / name, SWIPE_LOG, records)
        job.catch_up(stream_dump_folder(spark, str(inbox)))
        return values(
            job.read().selectExpr("id", "month(time) AS month"), "id", "month"
        )

    january, february, march = (f"2024-0{month}-01 12:00" for month in (1, 2, 3))
    ingest_export(
        "a.csv",
        make_swipe(1, 1, january),
        make_swipe(2, 1, february),
        make_swipe(3, 1, None),
    )
    assert ingest_export("b.csv", make_swipe(2, 1, march), make_swipe(3, 1, march)) == [
        (1, 1),
        (2, 3),
        (3, 3),
    ]
    assert ingest_export(
        "c.csv", make_swipe(2, 1, february), make_swipe(3, 1, None)
    ) == [(1, 1), (2, 2), (3, None)]
    january_files = (
        Path(file) for file in job.read().inputFiles() if str(JANUARY) in file
    )
    assert {file.parts[-3] for file in january_files} == {"batch=0"}


def test_read_starts_at_snapshot_and_skips_uncommitted_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 3)
    table = tables.MicroBatchTable(spark, str(tmp_path), "n int")
    assert table.read().isEmpty()
    for batch_id in range(5):
        table.append(batch_id, make_df(spark, "n int", [(batch_id,)]))
    make_df(spark, "n int", [(5,)]).write.parquet(str(tmp_path / "batch=5"))
    assert values(table.read(), "n") == [0, 1, 2, 3, 4]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_snapshot_rewrites_only_changed_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 2)
    table = tables.MicroBatchTable(spark, str(tmp_path), "period date, n int")
    for batch_id, period in enumerate([JANUARY, JANUARY, *[FEBRUARY] * 5]):
        table.append(
            batch_id, make_df(spark, "period date, n int", [(period, batch_id)])
        )
    assert values(table.read(), "n") == list(range(7))
    assert {
        "/".join(Path(file).parts[-3:-1]) for file in table.read().inputFiles()
    } == {
        f"batch=2/period={JANUARY}",
        f"batch=6/period={FEBRUARY}",
    }


def test_small_batch_reads_only_relevant_time_range(spark, tmp_path, monkeypatch):
    harness = LogStreamHarness(spark, tmp_path, QueueWaits)
    days = [f"2024-01-{day:02d}" for day in range(1, 31)]
    harness.deliver(
        *(make_swipe(n, 1, f"{day} 11:50", **GATE) for n, day in enumerate(days)),
        *(make_swipe(100 + n, 1, f"{day} 12:05") for n, day in enumerate(days)),
    )
    candidate_counts = []
    original_join_lookup = tables.join_lookup

    def join_lookup_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_join_lookup(candidates_df, *args)

    monkeypatch.setattr(tables, "join_lookup", join_lookup_spy)
    waits_df = harness.deliver(make_swipe(200, 1, "2024-01-15 11:55", **GATE))
    assert candidate_counts == [0, 1, 1]
    assert values(waits_df, "wait_seconds") == [600, *[900] * 29]
