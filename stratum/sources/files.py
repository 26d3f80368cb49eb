"""Reading a real drop folder into the row shapes the ingest jobs use.

* :func:`feed_lines` turns delimited text files into
  (file_name, modified_at, line_no, raw) rows.  The bytes are mapped 1:1 to
  text with ISO-8859-1, split on newlines and mapped back, so files in any
  code page keep their exact bytes for a later decode.
* :func:`sheet_rows` turns XLSX workbooks into
  (file_name, modified_at, sheet, row_no, cells) rows of the first sheet,
  unpacking the zip and its XML on the executors.

Both read with Spark's ``binaryFile`` source, so listing and reading are
distributed; one file is read by one task.  File names are relative to the
folder given.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHEET_SCHEMA = "file_name string, modified_at timestamp_ntz, sheet string, row_no int, cells array<string>"


def _relative(folder: str):
    base = folder.rstrip("/") + "/"
    return F.regexp_replace(F.regexp_replace(F.col("path"), r"^file:", ""), "^" + re.escape(base.replace("file:", "")), "")


def _binary(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
            .load(folder))


def feed_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """One row per line of every matching file (no line terminators; a final empty line is dropped)."""
    files = _binary(spark, folder, pattern)
    text = F.decode(F.col("content"), "ISO-8859-1")
    parts = F.split(text, "\n", -1)
    rows = files.select(_relative(folder).alias("file_name"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                        F.posexplode(parts).alias("_i", "_line"), F.size(parts).alias("_n"))
    rows = rows.where(~((F.col("_i") == F.col("_n") - 1) & (F.col("_line") == "")))
    return rows.select("file_name", "modified_at", (F.col("_i") + 1).cast("int").alias("line_no"),
                       F.encode(F.regexp_replace("_line", "\r$", ""), "ISO-8859-1").alias("raw"))


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _col_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def parse_workbook(content: bytes) -> tuple[str, list[tuple[int, list[str]]]]:
    """(first sheet name, [(row number, cell texts)]) of an XLSX file; empty cells are ''."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        sheet_name = first.get("name") if first is not None else "Sheet1"
        target = "xl/worksheets/sheet1.xml"
        if first is not None and "xl/_rels/workbook.xml.rels" in names:
            rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            for rel in rels:
                if rel.get("Id") == first.get(_REL):
                    t = rel.get("Target").lstrip("/")
                    target = t if t.startswith("xl/") else "xl/" + t
        sheet = ElementTree.fromstring(z.read(target))
    rows = []
    for r in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str] = {}
        for c in r.findall("m:c", _NS):
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = _text(c)
            else:
                value = v.text if v is not None and v.text is not None else ""
            cells[_col_index(c.get("r", "A"))] = value
        width = max(cells) + 1 if cells else 0
        rows.append((int(r.get("r")), [cells.get(i, "") for i in range(width)]))
    return sheet_name, rows


def _workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for name, mtime, content in zip(pdf["file_name"], pdf["modified_at"], pdf["content"]):
            sheet, rows = parse_workbook(bytes(content))
            out.extend((name, mtime, sheet, n, cells) for n, cells in rows)
        if out:
            yield pd.DataFrame(out, columns=["file_name", "modified_at", "sheet", "row_no", "cells"])


def sheet_rows(spark: SparkSession, folder: str, pattern: str = "*.[xX][lL][sS][xX]") -> DataFrame:
    """Rows of the first sheet of every matching workbook in the folder."""
    files = _binary(spark, folder, pattern).select(
        _relative(folder).alias("file_name"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "content")
    return files.mapInPandas(_workbooks, SHEET_SCHEMA)
