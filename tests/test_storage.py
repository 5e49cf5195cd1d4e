"""Tests for table storage, sorted reports, workbook exports and scratch directories."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests.builders import FEBRUARY, JANUARY, MARCH, make_df
from tests.comparison import file_states, values
from tests.spreadsheets import read_sheet_rows
from trayledger.storage.export import SHEET_ROW_LIMIT, export_report
from trayledger.storage.reports import ReportColumn, ReportLayout, ReportTable
from trayledger.storage.scratch import materialize, get_shared_root, short_lived_tables
from trayledger.storage.tables import MissingTableError, PeriodPartitionedTable

LAYOUT = ReportLayout(
    "notes",
    (
        ReportColumn("text", "string", "<הערה>"),
        ReportColumn("number", "bigint"),
        ReportColumn("day", "date"),
    ),
    order=("text",),
)


@pytest.fixture
def store_report(spark, tmp_path):
    def store(rows: list[tuple]) -> ReportTable:
        report = ReportTable(spark, str(tmp_path / "stored"), LAYOUT)
        df = make_df(spark, "period date, text string, number bigint, day date", rows)
        report.replace(df.repartition(5), [JANUARY, FEBRUARY])
        return report

    return store


def test_replace_overwrites_only_specified_partitions(spark, tmp_path):
    table = PeriodPartitionedTable(spark, str(tmp_path))
    rows = [(1, JANUARY), (2, FEBRUARY), (3, MARCH), (4, None)]
    table.replace(make_df(spark, "n int, period date", rows))
    january_files = file_states(tmp_path / "period=2024-01-01")

    table.replace(
        make_df(spark, "n int, period date", [(5, FEBRUARY)]), [FEBRUARY, MARCH]
    )
    assert table.read().columns == ["n", "period"]
    assert values(table.read(), "n") == [1, 4, 5]
    table.replace(make_df(spark, "n int, period date", []), [None])
    assert table.periods() == [JANUARY, FEBRUARY]
    assert file_states(tmp_path / "period=2024-01-01") == january_files


def test_read_raises_missing_table_after_failed_first_write(spark, tmp_path):
    table = PeriodPartitionedTable(spark, str(tmp_path / "charges"))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.sql("SELECT string(raise_error('lost')) AS n, current_date AS period")
        )
    with pytest.raises(MissingTableError, match="charges"):
        table.read()


def test_report_rows_are_sorted_across_files(store_report, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [*sorted(str(number) for number in range(200)), "Z", "a", "é", None]
    store_report(
        [(period, text, 0, None) for text in texts for period in (JANUARY, FEBRUARY)]
    )
    files = sorted((tmp_path / "stored" / "period=2024-02-01").glob("*.parquet"))
    assert len(files) > 1
    assert [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ] == texts


def test_export_preserves_cell_types_and_text(store_report, tmp_path):
    texts = ["", "\0\x1f\t\r\n\uffff", " ", " 007 ", "</t></row>&amp;", "_x0041_x0042_"]
    texts.append("ש" * 40_000)
    rows = [(JANUARY, text, -(2**40), date(2024, 2, 29)) for text in texts]
    report = store_report([*rows, (JANUARY, None, None, None)])
    output_dir = tmp_path / "שנה 100%"
    january, february = export_report(report, [JANUARY, FEBRUARY], str(output_dir))

    header = ["<הערה>", "number", "day"]
    expected = [header, *(list(row[1:]) for row in rows), [" ", " ", " "]]
    assert read_sheet_rows(output_dir / "notes1-2024.xlsx") == expected
    assert read_sheet_rows(output_dir / "notes2-2024.xlsx") == [header]
    summary_fields = ("file_name", "files", "data_rows", "space_cells", "integer_sum")
    assert [january[name] for name in summary_fields] == [
        "notes1-2024.xlsx",
        1,
        8,
        4,
        -7 * 2**40,
    ]
    assert [february[name] for name in summary_fields] == [
        "notes2-2024.xlsx",
        1,
        0,
        0,
        0,
    ]


def test_split_export_preserves_order_and_empties_stale_files(
    store_report, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def export_and_read(row_count: int) -> list[list[int]]:
        rows = [
            (period, "house", n, None)
            for n in range(row_count)
            for period in (JANUARY, FEBRUARY)
        ]
        export_report(
            store_report(rows), [JANUARY, FEBRUARY], str(tmp_path), rows_per_file=10
        )
        files = sorted(tmp_path.glob("notes2-2024*"))
        return [[row[1] for row in read_sheet_rows(file)[1:]] for file in files]

    assert export_and_read(115) == [
        list(range(start, min(start + 10, 115))) for start in range(0, 115, 10)
    ]
    assert export_and_read(11) == [list(range(10)), [10], *[[]] * 10]


def test_export_summary_is_correct_for_workbook_read_in_chunks(store_report, tmp_path):
    report = store_report(
        [(JANUARY, None, number, JANUARY) for number in range(30_000)]
    )
    (summary,) = export_report(report, [JANUARY], str(tmp_path))
    assert (summary["data_rows"], summary["space_cells"]) == (30_000, 30_000)
    assert summary["integer_sum"] == sum(range(30_000))


def test_export_fails_if_a_file_cannot_be_saved(store_report, tmp_path):
    report = store_report([(JANUARY, "a", 1, None)])
    (tmp_path / "out" / "notes1-2024.xlsx").mkdir(parents=True)
    with pytest.raises(PythonException, match="notes1-2024.xlsx"):
        export_report(report, [JANUARY], str(tmp_path / "out"))
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["notes1-2024.xlsx"]
    with pytest.raises(ValueError, match="rows_per_file"):
        export_report(report, [JANUARY], str(tmp_path), rows_per_file=SHEET_ROW_LIMIT)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_context_manager_deletes_only_its_own_scratch_tables(spark):
    def is_on_disk(files: list[str]) -> bool:
        return Path(files[0].removeprefix("file://")).exists()

    files_before = materialize(spark.range(3)).inputFiles()
    with short_lived_tables():
        files_inside = materialize(spark.range(3)).inputFiles()
    files_after = materialize(spark.range(3)).inputFiles()
    assert list(map(is_on_disk, [files_before, files_inside, files_after])) == [
        True,
        False,
        True,
    ]


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_session_stub(master: str) -> SimpleNamespace:
        return SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master=master))

    assert get_shared_root(make_session_stub("local[2]")).startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_session_stub("yarn"))
