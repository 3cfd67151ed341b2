"""Rows of the first sheet of an Office Open XML workbook, from its bytes.

A workbook is a zip archive; the first sheet is found through the workbook
part and its relationships.  Cells are inline strings, shared strings or
numbers; omitted cells are simply absent from their row.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheet = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    if sheet is None:
        raise ValueError("workbook has no sheet")
    rel_id = sheet.get(f"{_DOC_REL}id")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("first sheet not found")


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    with archive.open("xl/sharedStrings.xml") as part:
        found = []
        for _, node in ElementTree.iterparse(part):
            if node.tag == f"{_MAIN}si":
                found.append(_text(node))
                node.clear()
        return found


def read_first_sheet(content: bytes) -> Iterator[dict[int, str | float | bool]]:
    """Rows of the first sheet as ``{column index: text or number}``, in order.

    The sheet is parsed as it is read, so one row is held at a time.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared = _shared_strings(archive)
        with archive.open(_first_sheet_path(archive)) as part:
            rows = None
            for event, node in ElementTree.iterparse(part, ("start", "end")):
                if event == "start" and node.tag == f"{_MAIN}sheetData":
                    rows = node
                elif event == "end" and node.tag == f"{_MAIN}row":
                    yield _cells(node, shared)
                    rows.clear()


def _cells(row: ElementTree.Element, shared: list[str]) -> dict[int, str | float | bool]:
    cells: dict[int, str | float | bool] = {}
    for position, cell in enumerate(row.iter(f"{_MAIN}c")):
        ref = cell.get("r")
        m = _CELL_REF.match(ref or "")
        col = _column_index(m.group(1)) if m else position
        kind = cell.get("t")
        if kind == "inlineStr":
            cells[col] = _text(cell)
            continue
        v = cell.find(f"{_MAIN}v")
        if v is None or v.text is None:
            continue
        if kind == "s":
            cells[col] = shared[int(v.text)]
        elif kind == "b":
            cells[col] = v.text == "1"
        elif kind in ("str", "e"):
            cells[col] = v.text
        else:
            cells[col] = float(v.text)
    return cells
