"""Scan of Excel workbooks (``.xlsx``) without a spreadsheet library.

Each file is decoded in a task with ``zipfile`` and ``xml.etree``: the first
sheet of the workbook, row 1 as header, every later row as one output row.
Sheets are read as a stream, so a task holds a batch of rows and the
workbook's shared strings, but never a whole sheet. Shared and inline strings,
sparse cells, booleans and date serials (by the cell's number format) are
handled; whole numbers print without a trailing ``.0``, so an account cell 4400
reads ``4400``. Cell text is returned as written, uncleaned; conforming cleans
it later.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# The decoder runs in Python workers, which need not have this package
# installed: ship this module's code with the task instead of a reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

#: Rows that a task holds at once.
BATCH_ROWS = 5000

SCAN_SCHEMA = "workbook string, sheet_row bigint, cells map<string,string>"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("first sheet not found")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in st.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", ""))
        custom[int(nf.get("numFmtId"))] = bool(re.search(r"[dmy]", code, re.I))
    out = set()
    for i, xf in enumerate(st.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _number(v: str) -> str:
    x = float(v)
    if x.is_integer() and abs(x) < 1e15:
        return str(int(x))
    return repr(x)


def _serial_date(v: str) -> str:
    x = float(v)
    day = _dt.datetime(1899, 12, 30) + _dt.timedelta(days=x)
    return day.date().isoformat() if x.is_integer() else day.isoformat(sep=" ")


def _elements(z: zipfile.ZipFile, path: str, tag: str) -> Iterator[ET.Element]:
    """The elements named ``tag`` in a part of the workbook, each forgotten before the next is read."""
    with z.open(path) as part:
        parents = []
        for event, element in ET.iterparse(part, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == f"{{{_NS['m']}}}{tag}":
                yield element
                if parents:
                    parents[-1].remove(element)


def _cell_text(cell: ET.Element, shared: list[str], dates: set[int]) -> str | None:
    kind, style, value = cell.get("t", "n"), int(cell.get("s", "0")), cell.find("m:v", _NS)
    if kind == "inlineStr":
        inline = cell.find("m:is", _NS)
        return None if inline is None else _text(inline)
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "true" if value.text == "1" else "false"
    if kind in ("str", "e", "d"):
        return value.text
    return _serial_date(value.text) if style in dates else _number(value.text)


def first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str | None]]]:
    """Rows of the first sheet in order: row number, and cell text by column from 0 (None for empty cells)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = [_text(item) for item in _elements(z, "xl/sharedStrings.xml", "si")] \
        if "xl/sharedStrings.xml" in z.namelist() else []
    dates = _date_styles(z)
    number = 0
    for row in _elements(z, _first_sheet_path(z), "row"):
        number = int(row.get("r", number + 1))
        yield number, {_column_index(cell.get("r")) if cell.get("r") else place: _cell_text(cell, shared, dates)
                       for place, cell in enumerate(row.findall("m:c", _NS))}


def sheet_records(content: bytes) -> Iterator[tuple[int, dict[str, str | None]]]:
    """Row number and text by header for every row below the first that has any text.

    Columns without a header are called ``column_<number>``, and appear only where a row has text in them.
    """
    header: dict[int, str] = {}
    for number, cells in first_sheet_rows(content):
        if number == 1:
            header = {place: text for place, text in cells.items() if text is not None}
        elif any(text is not None for text in cells.values()):
            extra = {f"column_{place + 1}": text for place, text in cells.items()
                     if place not in header and text is not None}
            yield number, {name: cells.get(place) for place, name in header.items()} | extra


def _decode_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            records = sheet_records(bytes(content))
            while rows := [(posixpath.basename(path), *record) for record in islice(records, BATCH_ROWS)]:
                yield pd.DataFrame(rows, columns=["workbook", "sheet_row", "cells"])


def workbook_files(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """``path, content`` of the workbooks in a folder that Spark can read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")


def workbook_scan(files: DataFrame) -> DataFrame:
    """One row per data row of the first sheet of every workbook in ``files`` (``path``, ``content``).

    ``cells`` maps each header of row 1 to the row's cell text.
    """
    return files.select("path", "content").mapInPandas(_decode_files, SCAN_SCHEMA)
