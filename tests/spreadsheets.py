"""Read exported workbooks with a standard XML parser, independently of the code that wrote them."""

import re
import zipfile
from datetime import date, timedelta
from pathlib import Path
from xml.etree import ElementTree


def _parse_cell(cell: ElementTree.Element, date_styles: set[str]) -> str | int | date:
    text = "".join(cell.itertext())
    if cell.get("t") == "inlineStr":
        return re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)
    if cell.get("s") in date_styles:
        return date(1899, 12, 30) + timedelta(days=int(text))
    return int(text)


def read_sheet_rows(path: Path) -> list[list]:
    """Return the rows of a single-sheet workbook as typed values, including the header."""
    with zipfile.ZipFile(path) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    (sheet,) = parts["xl/workbook.xml"].iterfind("*/{*}sheet")
    assert sheet.get("name") == "Sheet1"
    styles = enumerate(parts["xl/styles.xml"].find("{*}cellXfs"))
    date_styles = {
        str(index) for index, style in styles if style.get("numFmtId") == "14"
    }
    rows = parts["xl/worksheets/sheet1.xml"].findall("*/{*}row")
    assert [row[0].get("r") for row in rows] == [f"A{n + 1}" for n in range(len(rows))]
    return [[_parse_cell(cell, date_styles) for cell in row] for row in rows]
