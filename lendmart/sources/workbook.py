"""Reading a folder of ``.xlsx`` workbooks into an untyped grid.

Spark has no spreadsheet source, so files are listed and loaded with the ``binaryFile``
source and decoded inside executor tasks with ``mapInArrow``: each workbook is one
record, decoded with the standard library (an ``.xlsx`` file is a zip of XML parts), and
only its first sheet is read. Output: one row per sheet row holding at least one cell,
``(source, row_idx, cells)``, with ``cells`` up to the last non-empty cell, each
``{text, is_number}`` and a skipped cell NULL.
"""

from __future__ import annotations

import io
import posixpath
import sys
import zipfile
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from lendmart.sources.tables import SHEET_GRID_SCHEMA

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

_ARROW_CELL = pa.struct([("text", pa.string()), ("is_number", pa.bool_())])
_ARROW_SCHEMA = pa.schema([("source", pa.string()), ("row_idx", pa.int64()),
                           ("cells", pa.list_(_ARROW_CELL))])


def _column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as 'AB12'."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _text_of(node) -> str:
    """Concatenated text of a string item (plain ``<t>`` or rich-text runs)."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    first = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = first.get(f"{_REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath("xl/" + target)
    raise ValueError("workbook names no part for its first sheet")


def decode_first_sheet(content: bytes):
    """Yield ``(row_idx, cells)`` for each non-empty row of the workbook's first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text_of(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
        with zf.open(_first_sheet_path(zf)) as sheet:
            next_row = 0
            for _, row in ET.iterparse(sheet):
                if row.tag != f"{_MAIN}row":
                    continue
                r = row.get("r")
                row_idx = int(r) - 1 if r else next_row
                next_row = row_idx + 1
                cells = {}
                next_col = 0
                for c in row.iter(f"{_MAIN}c"):
                    ref = c.get("r")
                    col = _column_index(ref) if ref else next_col
                    next_col = col + 1
                    kind = c.get("t", "n")
                    v = c.find(f"{_MAIN}v")
                    if kind == "inlineStr":
                        node = c.find(f"{_MAIN}is")
                        text = _text_of(node) if node is not None else None
                    elif kind == "s":
                        text = shared[int(v.text)] if v is not None and v.text is not None else None
                    else:
                        text = v.text if v is not None else None
                    if text is None:
                        continue
                    cells[col] = {"text": text, "is_number": kind == "n"}
                row.clear()
                if cells:
                    width = max(cells) + 1
                    yield row_idx, [cells.get(i) for i in range(width)]


def _decode_batches(batches):
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, content in zip(paths, contents):
            source = path.rsplit("/", 1)[-1]
            rows = list(decode_first_sheet(content))
            yield pa.RecordBatch.from_pylist(
                [{"source": source, "row_idx": i, "cells": cells} for i, cells in rows], schema=_ARROW_SCHEMA)


# The decoder runs in Python workers: ship this module's code with each task, so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def workbook_scan(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """The first sheet of every workbook in a folder as an untyped grid."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    return files.mapInArrow(_decode_batches, SHEET_GRID_SCHEMA)
