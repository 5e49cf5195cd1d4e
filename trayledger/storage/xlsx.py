"""Encodes one Arrow table as a one-sheet workbook. Runs inside the export's tasks."""

import io
import re
import zipfile
from collections.abc import Sequence
from string import ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc

_SCHEMA_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_SCHEMA_BASE_URI}/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = f"{_SCHEMA_BASE_URI}/officeDocument/2006/relationships"
_PACKAGE_RELS_NS = f"{_SCHEMA_BASE_URI}/package/2006/relationships"
_OOXML_MIME_PREFIX = "application/vnd.openxmlformats"
_SPREADSHEET_MIME_PREFIX = f"{_OOXML_MIME_PREFIX}-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_SHEET_PATH = "xl/worksheets/sheet1.xml"

# The parts that Office Open XML requires around a sheet. Cell style 1 is the short date format.
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URI}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_OOXML_MIME_PREFIX}-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_SPREADSHEET_MIME_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_SPREADSHEET_MIME_PREFIX}.styles+xml"/>'
        f'<Override PartName="/{_SHEET_PATH}" ContentType="{_SPREADSHEET_MIME_PREFIX}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">'
        f'<Relationship Id="rId1" Type="{_DOCUMENT_RELS_NS}/officeDocument" Target="xl/workbook.xml"/>'
        "</Relationships>"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">'
        f'<Relationship Id="rId1" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_DOCUMENT_RELS_NS}/styles" Target="styles.xml"/></Relationships>'
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_SPREADSHEET_NS}"><fonts><font/></fonts>'
        '<fills><fill><patternFill patternType="none"/></fill></fills>'
        "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs>'
        "</styleSheet>"
    ),
}

# What surrounds the value of each kind of cell, after the cell's address.
_TEXT_CELL_TAGS = (' t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>")
_INTEGER_CELL_TAGS = (' t="n"><v>', "</v></c>")
_DATE_CELL_TAGS = (' s="1"><v>', "</v></c>")
_NULL_CELL_BODY = " ".join(_TEXT_CELL_TAGS)

_UNIX_EPOCH_SERIAL = 25_569
_ROWS_PER_CHUNK = 5_000
_BYTES_PER_READ = 1 << 20
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_NEEDS_ESCAPE_PATTERN = "[&<>\x00-\x08\x0b-\x1f\ufffe\uffff]|_x[0-9A-Fa-f]{4}"


def encode(headings: Sequence[str], rows: pa.Table) -> bytes:
    """A workbook with a header row. Integers and dates are typed, and null is one space."""
    header = pa.table([[heading] for heading in headings], names=list(headings))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, content in _STATIC_PARTS.items():
            archive.writestr(zipfile.ZipInfo(name), _XML_DECLARATION + content)
        with archive.open(_SHEET_PATH, "w") as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'.encode()
            )
            sheet.write(_encode_rows(header, 1))
            for start in range(0, rows.num_rows, _ROWS_PER_CHUNK):
                sheet.write(_encode_rows(rows.slice(start, _ROWS_PER_CHUNK), start + 2))
            sheet.write(b"</sheetData></worksheet>")
    return buffer.getvalue()


def compute_control_totals(workbook: bytes) -> dict[str, int]:
    """Count the data rows and one-space cells of an encoded workbook, and add up its integers."""
    integer = re.compile(_INTEGER_CELL_TAGS[0].encode() + rb"(-?\d+)")
    figures = {"data_rows": -1, "space_cells": 0, "integer_sum": 0}
    unfinished = b""
    with zipfile.ZipFile(io.BytesIO(workbook)) as archive, archive.open(
        _SHEET_PATH
    ) as sheet:
        while chunk := sheet.read(_BYTES_PER_READ):
            whole_rows, _, unfinished = (unfinished + chunk).rpartition(b"</row>")
            figures["data_rows"] += whole_rows.count(b"<row ")
            figures["space_cells"] += whole_rows.count(_NULL_CELL_BODY.encode())
            figures["integer_sum"] += sum(map(int, integer.findall(whole_rows)))
    return figures


def _encode_rows(rows: pa.Table, first_number: int) -> bytes:
    numbers = pa.array(range(first_number, first_number + rows.num_rows)).cast(
        pa.string()
    )
    pieces = ['<row r="', numbers, '">']
    for index, column in enumerate(rows.columns):
        pieces += [
            f'<c r="{ascii_uppercase[index]}',
            numbers,
            '"',
            _encode_cell_bodies(column),
        ]
    xml = pc.binary_join_element_wise(*pieces, "</row>", "")
    return b"".join(xml.cast(pa.binary()).to_pylist())


def _encode_cell_bodies(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_date32(column.type):
        (before, after), values = _DATE_CELL_TAGS, pc.add(
            column.cast(pa.int32()), _UNIX_EPOCH_SERIAL
        )
    elif pa.types.is_integer(column.type):
        (before, after), values = _INTEGER_CELL_TAGS, column
    else:
        (before, after), values = _TEXT_CELL_TAGS, _escape(column.combine_chunks())
    return pc.binary_join_element_wise(
        before, values.cast(pa.string()), after, ""
    ).fill_null(_NULL_CELL_BODY)


def _escape(texts: pa.Array) -> pa.Array:
    """Escape markup. Characters that XML cannot hold take the format's ``_xHHHH_`` form."""

    def escaped(match: re.Match) -> str:
        first, rest = match[0][0], match[0][1:]
        return _XML_ENTITIES.get(first, f"_x{ord(first):04X}_") + rest

    unsafe = pc.match_substring_regex(texts, _NEEDS_ESCAPE_PATTERN).fill_null(False)
    repaired = [
        re.sub(_NEEDS_ESCAPE_PATTERN, escaped, text)
        for text in texts.filter(unsafe).to_pylist()
    ]
    return pc.replace_with_mask(texts, unsafe, pa.array(repaired, texts.type))
