"""Cell reader for the first sheet of an .xlsx workbook, used inside Spark tasks.

It understands just what a ledger export needs: the workbook's first sheet and its
date system, shared and inline strings, numeric, boolean and formula-string cells, and
skipped cells or rows. Typing happens afterwards in Spark; this module only yields
each cell's kind ('n' number, 's' text, 'b' boolean, 'e' error) and its text.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal
from typing import IO
from xml.etree import ElementTree as ET

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

_INTEGER = re.compile(r"^-?[0-9]+$")
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


class UnreadableWorkbook(Exception):
    """The bytes are not a workbook whose first sheet can be read."""


def column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def number_text(raw: str) -> str:
    """A numeric cell's value in its shortest decimal form ('45292.0' becomes '45292')."""
    raw = raw.strip()
    if _INTEGER.match(raw):
        return raw.lstrip("+")
    text = format(Decimal(repr(float(raw))), "f")
    return text.removesuffix(".0")


def _text_of(elem: ET.Element) -> str:
    """Concatenated text of all <t> descendants outside phonetic runs."""
    if elem.tag == f"{MAIN}rPh":
        return ""
    if elem.tag == f"{MAIN}t":
        return elem.text or ""
    return "".join(map(_text_of, elem))


def _first_sheet(z: zipfile.ZipFile) -> tuple[str, bool]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find(f"{MAIN}workbookPr")
    date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
    sheet = wb.find(f"{MAIN}sheets/{MAIN}sheet")
    if sheet is None:
        raise UnreadableWorkbook("workbook has no sheet")
    rid = sheet.get(f"{REL}id")
    target = "worksheets/sheet1.xml"
    if "xl/_rels/workbook.xml.rels" in z.namelist():
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{PKG_REL}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target", target)
    path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    return path, date1904


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{MAIN}si")]


def _rows(data: IO[bytes], shared: list[str]) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
    row_no = 0
    rows = None
    for event, elem in ET.iterparse(data, events=("start", "end")):
        if event == "start":
            rows = elem if elem.tag == f"{MAIN}sheetData" else rows
            continue
        if elem.tag != f"{MAIN}row":
            continue
        r = elem.get("r")
        row_no = int(r) if r else row_no + 1
        cells: dict[int, tuple[str, str]] = {}
        col = -1
        for c in elem.iter(f"{MAIN}c"):
            ref = _CELL_REF.match(c.get("r") or "")
            col = column_index(ref.group(1)) if ref else col + 1
            kind = c.get("t", "n")
            v = c.find(f"{MAIN}v")
            if kind == "inlineStr":
                is_ = c.find(f"{MAIN}is")
                kind, text = "s", (_text_of(is_) if is_ is not None else "")
            elif kind == "s":
                text = shared[int(v.text)] if v is not None and v.text else ""
            elif kind in ("str", "d"):
                kind, text = "s", (v.text or "") if v is not None else ""
            elif kind in ("b", "e"):
                text = (v.text or "") if v is not None else ""
            else:
                kind = "n"
                text = number_text(v.text) if v is not None and v.text else ""
            if text != "":
                cells[col] = (kind, text)
        if rows is not None:
            rows.clear()
        yield row_no, cells


@contextmanager
def _damage_as_unreadable() -> Iterator[None]:
    try:
        yield
    except (zipfile.BadZipFile, zlib.error, KeyError, ET.ParseError, ValueError, IndexError, EOFError, OSError) as exc:
        raise UnreadableWorkbook(str(exc)) from exc


def read_first_sheet(content: bytes) -> tuple[bool, Iterator[tuple[int, dict[int, tuple[str, str]]]]]:
    """(date1904, rows) of the first sheet; rows yield (sheet_row, {column: (kind, text)}).

    Rows are parsed as they are taken, so a large sheet is never held whole. A truncated or
    corrupt file, or one with damaged cells, raises UnreadableWorkbook, if need be after some
    rows: these are then not to be used.
    """
    with _damage_as_unreadable():
        z = zipfile.ZipFile(io.BytesIO(content))
        path, date1904 = _first_sheet(z)
        shared = _shared_strings(z)

    def rows() -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
        with _damage_as_unreadable(), z.open(path) as data:
            yield from _rows(data, shared)

    return date1904, rows()
