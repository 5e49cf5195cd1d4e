"""Read a directory of monthly price workbooks in a single Spark job.

Tasks unzip the files and emit the cells of each first worksheet, which are then pivoted into rows.
"""

import io
import logging
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayledger.storage.files import Folder
from trayledger.storage.scratch import materialize

logger = logging.getLogger(__name__)

# Maps price sheet column letters to column names. Cells are read by position, never by header.
SHEET_COLUMNS = {
    "B": "day",
    "C": "day_name",
    "D": "p2",
    "E": "youth",
    "F": "income",
    "G": "meal",
    "I": "hours",
    "J": "reader_list",
    "K": "price",
    "M": "vegetarian",
    "O": "kli",
}

_FILE_NAME_PATTERN = r"prices((?!0000)[0-9]{4}-(?:0[1-9]|1[0-2]))([a-z]*)\.xlsx"
_PARSED_WORKBOOK_SCHEMA = (
    "file_name string, problem string, "
    "cells array<struct<row_no: bigint, column: int, text: string>>"
)
_CELL_TYPE = pa.struct(
    [("row_no", pa.int64()), ("column", pa.int32()), ("text", pa.string())]
)
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class WorkbookArchive:
    """Raw sheet ``rows`` from the readable workbooks, plus each skipped file and its error."""

    rows: DataFrame
    skipped_files: DataFrame


def read_workbooks(
    spark: SparkSession, path: str, only: str | None = None
) -> WorkbookArchive:
    """Read all workbooks in a directory, or the one named by ``only``, and log skipped files.

    ``period`` and ``revision`` are parsed from the file name, e.g. ``prices2024-05a.xlsx``.
    """
    file_name_col = F.col("file_name")
    listed_names = Folder(spark, path).names()
    expected_names = [only] if only else listed_names
    valid_names = [
        file
        for file in {*expected_names} & {*listed_names}
        if re.fullmatch(_FILE_NAME_PATTERN, file)
    ]
    if valid_names:
        binary_df = spark.read.format("binaryFile").load(
            [f"{path}/{file}" for file in valid_names]
        )
    else:
        binary_df = spark.createDataFrame([], "path string, content binary").limit(0)
    files_df = binary_df.select(
        F.substring_index("path", "/", -1).alias("file_name"), "content"
    )
    parsed_df = materialize(
        files_df.mapInArrow(_parse_workbooks, _PARSED_WORKBOOK_SCHEMA)
    )

    skipped_df = _find_skipped_files(parsed_df, expected_names)
    skipped_files = skipped_df.collect()
    if skipped_files:
        logger.warning("%d workbook(s) skipped", len(skipped_files))
    for file in skipped_files:
        logger.warning("workbook %s skipped: %s", file.file_name, file.problem)

    rows_df = _pivot_cells_to_rows(parsed_df).select(
        "file_name",
        F.regexp_extract(file_name_col, _FILE_NAME_PATTERN, 1)
        .cast("date")
        .alias("period"),
        F.regexp_extract(file_name_col, _FILE_NAME_PATTERN, 2).alias("revision"),
        "row_no",
        *SHEET_COLUMNS.values(),
    )
    return WorkbookArchive(rows_df, skipped_df)


def _pivot_cells_to_rows(parsed_df: DataFrame) -> DataFrame:
    column_numbers = [_parse_column_number(letter) for letter in SHEET_COLUMNS]
    return (
        parsed_df.select("file_name", F.inline("cells"))
        .filter(F.col("column").isin(column_numbers) & (F.col("text") != ""))
        .groupBy("file_name", "row_no")
        .pivot("column", column_numbers)
        .agg(F.max("text"))
        .toDF("file_name", "row_no", *SHEET_COLUMNS.values())
        .fillna("")
    )


def _find_skipped_files(parsed_df: DataFrame, expected_names: list[str]) -> DataFrame:
    """Find skipped files using the directory listing, since Spark silently ignores empty files."""
    listing = pa.table({"file_name": pa.array(expected_names, pa.string())})
    skip_reason = (
        F.when(~F.col("file_name").rlike(_FILE_NAME_PATTERN), "misnamed")
        .when(F.col("opened").isNull(), "missing or empty")
        .otherwise(F.col("problem"))
    )
    parse_status_df = parsed_df.select(
        "file_name", "problem", F.lit(True).alias("opened")
    )
    return (
        parsed_df.sparkSession.createDataFrame(listing)
        .join(parse_status_df, "file_name", "left")
        .select("file_name", skip_reason.alias("problem"))
        .dropna()
    )


def _parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"], strict=True):
            try:
                cells, error_message = (
                    list(_iter_first_sheet_cells(content.as_py())),
                    None,
                )
            except _CORRUPT_WORKBOOK_ERRORS as error:
                cells, error_message = [], f"unreadable: {error!r}"
            yield pa.record_batch(
                {
                    "file_name": [name.as_py()],
                    "problem": pa.array([error_message], pa.string()),
                    "cells": pa.array([cells], pa.list_(_CELL_TYPE)),
                }
            )


def _iter_first_sheet_cells(content: bytes) -> Iterator[tuple[int, int, str]]:
    """Yield (row number, column number, raw text) for each cell of the first sheet in tab order."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def read_xml_part(target: str) -> ElementTree.Element:
            path = posixpath.normpath(posixpath.join("/xl", target))
            return ElementTree.fromstring(archive.read(path.lstrip("/")))

        relationships = {
            rel.attrib["Id"]: rel.attrib
            for rel in read_xml_part("_rels/workbook.xml.rels")
        }
        first_sheet_entry = read_xml_part("workbook.xml").findall("{*}sheets/{*}sheet")[
            0
        ]
        (rel_id,) = (
            value for key, value in first_sheet_entry.items() if key.endswith("}id")
        )
        sheet = read_xml_part(relationships[rel_id]["Target"])
        shared_strings = [
            _join_text_runs(item)
            for rel in relationships.values()
            if rel["Type"].endswith("/sharedStrings")
            for item in read_xml_part(rel["Target"]).iterfind("{*}si")
        ]
    row_no = 0
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        for cell in row.iterfind("{*}c"):
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            yield row_no, column_no, _get_cell_text(cell, shared_strings)


def _get_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str:
    inline_string = cell.find("{*}is")
    if inline_string is not None:
        return _join_text_runs(inline_string)
    value = cell.findtext("{*}v", "")
    return shared_strings[int(value)] if value and cell.get("t") == "s" else value


def _join_text_runs(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _parse_column_number(cell_ref: str) -> int:
    """Return a cell reference's column number (A is 1, AA is 27), or 0 if it has no letters."""
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
