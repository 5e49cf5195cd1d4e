"""Tests for reading CSV exports and price workbooks. All malformed files are synthetic."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    format_csv_line,
    make_df,
    member,
    offer,
    make_price_workbook,
    make_swipe,
    workbook,
    write_export,
)
from tests.comparison import to_multiset, values
from trayledger.plans.loads import import_log, import_workbooks
from trayledger.schemas import MEMBERS, SWIPE_LOG
from trayledger.sources.dumps import parse_lines, read_dump_folder
from trayledger.sources.workbooks import read_workbooks

tricky_text = st.none() | st.text(
    "\", \\\t\0#'a0é\u0301ש😀\ufeff\uffff\u2028", max_size=5
)

REJECTION_REASONS = {
    '1,"29-02-2024 23:59:59",,,,,': None,
    '"-007",10-03-2024 02:30:00,a\\,"",",",""""," "': None,
    "9223372036854775807,,,,,,": None,
    "": "fields",
    "1,,,,,": "fields",
    "1,,,,,,,": "fields",
    '1,,,,,,"cut': "fields",
    '1,,,,,,a"b': "fields",
    '1,,,,,,"a"b': "fields",
    '1,,,,,, "a"': "fields",
    "id,time,pin,card_no,device_sn,device_name,event_point_name": "id",
    ",,,,,,": "id",
    "+1,,,,,,": "id",
    " 1,,,,,,": "id",
    "9223372036854775808,,,,,,": "id",
    '1,"",,,,,': "time",
    '1,"29-02-2023 10:00:00",,,,,': "time",
    '1,"01-13-2024 10:00:00",,,,,': "time",
    '1,"1-1-2024 10:00:00",,,,,': "time",
    '1,"01-01-2024 24:00:00",,,,,': "time",
    '1,"01-01-2024 23:59:60",,,,,': "time",
    '1,"01-01-2024 10:00:00 ",,,,,': "time",
}


def test_malformed_lines_report_first_rejection_reason(spark):
    lines_df = make_df(
        spark, "line string, given string", ((line, line) for line in REJECTION_REASONS)
    )
    assert (
        dict(values(parse_lines(lines_df, SWIPE_LOG), "given", "reason"))
        == REJECTION_REASONS
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(*[tricky_text] * 8), min_size=10, max_size=30))
def test_csv_round_trip_preserves_special_characters(spark, text_rows):
    records = [(user_id, *fields) for user_id, fields in enumerate(text_rows)]
    lines = [
        format_csv_line(dict(zip(MEMBERS.names, row, strict=True)), MEMBERS)
        for row in records
    ]
    parsed_df = parse_lines(make_df(spark, "line string", zip(lines)), MEMBERS)
    assert values(parsed_df, *MEMBERS.names) == records


def test_long_field_is_not_truncated(spark, tmp_path):
    long_text = '", ' * 100_000
    write_export(tmp_path / "members.csv", MEMBERS, [member(1, lastname=long_text)])
    assert values(
        read_dump_folder(spark, str(tmp_path), MEMBERS).records, "lastname"
    ) == [long_text]


def test_preserves_order_and_line_numbers_across_input_splits(
    spark, tmp_path, configure, caplog
):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    configure("spark.sql.files.openCostInBytes", "1")
    versions = [member(1, name=f"version {i}") for i in range(500)]
    write_export(tmp_path / "a.csv", MEMBERS, [*versions, member(1), member(2)])
    write_export(tmp_path / "b +100%.csv", MEMBERS, versions)
    write_export(
        tmp_path / "c.csv", MEMBERS, [*versions[:400], "", *versions, "x,,,,,,,,"]
    )
    result = read_dump_folder(spark, str(tmp_path), MEMBERS)
    assert values(result.latest(), "userid", "name", "dump_file") == [
        (1, "version 499", "b +100%.csv"),
        (2, "First2", "a.csv"),
    ]
    assert to_multiset(result.rejected_files) == {("c.csv", 2, 401, "fields"): 1}
    assert "c.csv: bad fields in line 401" in caplog.text


def test_parses_crlf_line_endings_and_day_first_timestamps(spark, tmp_path):
    line = format_csv_line(make_swipe(1, 1, "2024-03-10 02:30:00"), SWIPE_LOG)
    (tmp_path / "log.csv").write_bytes(f"{line}\r\n{line}\r\n".encode())
    records_df = read_dump_folder(spark, str(tmp_path), SWIPE_LOG).records
    assert values(records_df, "time") == [datetime(2024, 3, 10, 2, 30)] * 2


def test_reads_raw_cell_values(spark, tmp_path):
    shared_strings_xml = (
        "<si><t> tea &amp; cake </t></si>"
        "<si><r><t>lu</t></r><r><rPr><b/></rPr><t>nch</t></r><rPh><t>sound</t></rPh></si>"
    )
    rows_xml = (
        '<row r="1"><c r="A1"><v>5</v></c><c r="B1"/><c r="AB1"><v>5</v></c></row>'
        '<row r="4"><c r="B4"><f>1+1</f><v>2</v></c><c r="F4" t="s"><v>0</v></c>'
        '<c r="G4" t="s"><v>1</v></c><c r="K4"><v>12.50</v></c>'
        '<c r="O4" t="inlineStr"><is><r><t>1</t></r><r><t>5</t></r></is></c></row>'
        '<row><c/><c t="str"><v> </v></c></row>'
    )
    (tmp_path / "prices2024-05ab.xlsx").write_bytes(
        workbook(rows_xml, shared_strings_xml)
    )
    file_metadata = ("prices2024-05ab.xlsx", date(2024, 5, 1), "ab")
    assert to_multiset(read_workbooks(spark, str(tmp_path)).rows) == {
        (
            *file_metadata,
            4,
            "2",
            "",
            "",
            "",
            " tea & cake ",
            "lunch",
            "",
            "",
            "12.50",
            "",
            "15",
        ): 1,
        (*file_metadata, 5, " ", *[""] * 10): 1,
    }


def test_invalid_workbooks_are_skipped_and_reported(spark, tmp_path, caplog):
    valid_workbook = make_price_workbook(offer())
    files = {
        "prices2024-01.xlsx": valid_workbook,
        "prices2024-02.xlsx": valid_workbook[:200],
        "prices2024-03.xlsx": workbook(
            '<row><c r="B1"><v>1</v></c><c t="s"><v>7</v></c></row>'
        ),
        "prices2024-04.xlsx": b"",
        "prices2024-05A.xlsx": valid_workbook,
        "prices2024-13.xlsx": valid_workbook,
        "tariffs.xlsx": valid_workbook,
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    result = read_workbooks(spark, str(tmp_path))
    assert values(result.rows, "file_name") == ["prices2024-01.xlsx"]
    skipped = dict(values(result.skipped_files, "file_name", "problem"))
    assert list(skipped) == list(files)[1:]
    assert [problem.split(":")[0] for problem in skipped.values()] == (
        ["unreadable"] * 2 + ["missing or empty"] + ["misnamed"] * 3
    )
    assert all(name in caplog.text for name in skipped)


def test_site_rejects_unknown_table_name(spark, make_site):
    with pytest.raises(TypeError, match="memebrs"):
        make_site().with_tables(memebrs=spark.range(1))


def test_reports_hidden_files_subdirectories_and_bom_as_rejected(
    spark, tmp_path, caplog
):
    write_export(tmp_path / "a b+c%.csv", SWIPE_LOG, ["1,,,,,,"])
    write_export(tmp_path / "_a.csv", SWIPE_LOG, ["2,,,,,,"])
    write_export(tmp_path / "old/a.csv", SWIPE_LOG, ["3,,,,,,"])
    write_export(tmp_path / "marked.csv", SWIPE_LOG, ["\ufeff4,,,,,,", "5,,,,,,"])
    write_export(tmp_path / "_SUCCESS", SWIPE_LOG, [])
    result = read_dump_folder(spark, str(tmp_path), SWIPE_LOG)
    assert values(result.records, "id") == [1]
    assert values(result.rejected_files, "dump_file", "line_no", "reason") == [
        ("_a.csv", None, "name"),
        ("marked.csv", 1, "id"),
        ("old", None, "name"),
    ]
    assert "_a.csv: bad name" in caplog.text


def test_all_invalid_files_in_large_import_are_logged_and_stored(
    warehouse, tmp_path, caplog
):
    names = [f"prices{2000 + i}-01.xlsx" for i in range(60)]
    for name in names:
        write_export(
            tmp_path / "inbox" / name, SWIPE_LOG, ["neither a workbook nor a record"]
        )
    for import_fn, error_table in (
        (import_workbooks, warehouse.skipped_workbooks),
        (import_log, warehouse.rejected_log_files),
    ):
        caplog.clear()
        import_fn(warehouse, str(tmp_path / "inbox"))
        assert values(error_table.read(), error_table.read().columns[0]) == names
        assert all(name in caplog.text for name in names)
