"""Decode .xlsx and .xlsm files into the run's input tables.

Spark spreads the work by sheet, not by file, so one huge workbook keeps many tasks busy:

1. ``workbook_parts`` reads each file's directory. Every sheet, and the list of texts that its cells share, leaves
   as a row of its own, still compressed.
2. ``sheet_cells`` and ``shared_texts`` unpack those parts piece by piece and return cells as they are stored.
3. Joins look up the shared texts, and each row's cells are put in place.

A file that can't be opened, or a sheet whose XML breaks off, becomes an error row beside the data.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from typing import Optional
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.rules import DEFAULT_RULES
from rosterline.sources.tables import RosterTables
from rosterline.work import WorkFolder

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
LINK = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
DATE_FORMATS = {*range(14, 23), *range(45, 48)}
PLAIN_TEXT = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
EPOCHS = {False: dt.datetime(1899, 12, 30), True: dt.datetime(1904, 1, 1)}

PART = "file_id long, sheet_idx int, sheet_name string, hidden boolean, dates array<boolean>, from_1904 boolean, packed boolean, data binary, error string"
CELL = "col_idx: int, text: string, shared: long, value: double"
BATCH_CELLS = 50_000


def _first(root: ET.Element, path: str) -> list[ET.Element]:
    return root.findall("/".join(MAIN + name for name in path.split("/")))


def _parts(content: bytes) -> Iterator[tuple]:
    """The sheets of a workbook in its order, after its shared texts, which have no ``sheet_idx``."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    names = set(zf.namelist())

    def packed(name: str) -> tuple[bool, Optional[bytes]]:
        if name not in names:
            return False, None
        info = zf.getinfo(name)
        sizes = content[info.header_offset + 26 : info.header_offset + 30]
        start = info.header_offset + 30 + int.from_bytes(sizes[:2], "little") + int.from_bytes(sizes[2:], "little")
        return info.compress_type != zipfile.ZIP_STORED, content[start : start + info.compress_size]

    book = ET.fromstring(zf.read("xl/workbook.xml"))
    dates = []
    if "xl/styles.xml" in names:
        styles = ET.fromstring(zf.read("xl/styles.xml"))
        own = {int(f.get("numFmtId")): PLAIN_TEXT.sub("", f.get("formatCode", "")) for f in _first(styles, "numFmts/numFmt")}
        formats = [int(x.get("numFmtId", "0")) for x in _first(styles, "cellXfs/xf")]
        dates = [bool(re.search("[dmyhs]", own[f], re.I)) if f in own else f in DATE_FORMATS for f in formats]
    from_1904 = any(p.get("date1904") in ("1", "true") for p in _first(book, "workbookPr"))
    yield None, None, None, dates, from_1904, *packed("xl/sharedStrings.xml")
    targets = {link.get("Id"): link.get("Target", "") for link in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")).iter(LINK)}
    for i, sheet in enumerate(_first(book, "sheets/sheet")):
        target = targets.get(sheet.get(RELATION), "")
        target = target[1:] if target.startswith("/") else f"xl/{target}"
        yield i, sheet.get("name", ""), sheet.get("state", "visible") != "visible", dates, from_1904, *packed(target)


def workbook_parts(files: DataFrame) -> DataFrame:
    """One row for each sheet and each list of shared texts of ``files`` (``file_id, content``), or an ``error``."""
    names = [field.split()[0] for field in PART.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.list_(pa.bool_()), pa.bool_(), pa.bool_(), pa.binary(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                file_id, content = batch.column("file_id")[i].as_py(), batch.column("content")[i].as_py()
                try:
                    rows = [(file_id, *part, None) for part in _parts(content or b"")]
                except Exception as error:  # whatever is wrong with a file, the others go on
                    rows = [(file_id, *[None] * 7, f"{type(error).__name__}: {error}")]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

    return files.select("file_id", "content").mapInArrow(run, PART)


def _elements(data: bytes, packed: bool, name: str) -> Iterator[ET.Element]:
    """Finished elements called ``name``, unpacked and parsed a piece at a time."""
    parser, unpack = ET.XMLPullParser(["end"]), zlib.decompressobj(-15)
    while data:
        piece = unpack.decompress(data, 1 << 18) if packed else data[: 1 << 18]
        data = unpack.unconsumed_tail if packed else data[1 << 18 :]
        parser.feed(piece)
        for _, element in parser.read_events():
            if element.tag == MAIN + name:
                yield element
                element.clear()
    parser.close()


def _text(item: ET.Element) -> str:
    """The text of an item, plain or in formatted runs; reading aids are left out."""
    return "".join(t.text or "" for t in [*_first(item, "t"), *_first(item, "r/t")])


def _number(value: float, is_date: bool, from_1904: bool) -> str:
    if is_date:
        day = value + (0 < value < 60 and not from_1904)  # 1900 counts as a leap year in the file format
        return (EPOCHS[from_1904] + dt.timedelta(milliseconds=round(day * 86_400_000))).strftime("%Y-%m-%d %H:%M:%S")
    return str(int(value)) if value.is_integer() else format(Decimal(repr(value)), "f")


def _cell(cell: ET.Element, dates: list[bool], from_1904: bool) -> tuple[Optional[str], Optional[int], Optional[float]]:
    """A cell's text, or its place among the shared texts, and its value if it is a number."""
    kind, stored = cell.get("t", "n"), cell.find(f"{MAIN}v")
    if kind == "inlineStr":
        return next(map(_text, _first(cell, "is")), None), None, None
    if stored is None or (not stored.text and kind != "str"):
        return None, None, None
    text = stored.text or ""
    if kind == "s":
        return None, int(text), None
    if kind == "b":
        return str(text.strip() in ("1", "true")), None, None
    if kind != "n":
        return text, None, None
    style = int(cell.get("s", "0"))
    is_date = style < len(dates) and dates[style]
    return _number(float(text), is_date, from_1904), None, None if is_date else float(text)


def _rows(data: bytes, packed: bool, dates: list[bool], from_1904: bool) -> Iterator[tuple[int, list[dict]]]:
    """Rows with their filled cells. Rows and cells without an address follow the one before."""
    row = -1
    for element in _elements(data, packed, "row"):
        row = int(element.get("r", row + 2)) - 1
        cells, column = {}, -1
        for cell in _first(element, "c"):
            letters = re.match("[A-Za-z]*", cell.get("r", ""))[0].upper()
            column = sum((ord(c) - 64) * 26**i for i, c in enumerate(reversed(letters))) - 1 if letters else column + 1
            text, shared, value = _cell(cell, dates, from_1904)
            if text is not None or shared is not None:
                cells[column] = {"col_idx": column, "text": text, "shared": shared, "value": value}
        yield row, list(cells.values())


def sheet_cells(parts: DataFrame) -> DataFrame:
    """Stored rows of every sheet; where its XML is malformed, a last row has the ``error`` and the last whole row."""
    schema = pa.schema([
        ("file_id", pa.int64()), ("sheet_idx", pa.int32()), ("row_idx", pa.int32()),
        ("cells", pa.list_(pa.struct([("col_idx", pa.int32()), ("text", pa.string()), ("shared", pa.int64()), ("value", pa.float64())]))),
        ("error", pa.string()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                key, rows, size, last = {name: part.pop(name) for name in ("file_id", "sheet_idx")}, [], 0, -1
                try:
                    for last, cells in _rows(**part):
                        rows.append({**key, "row_idx": last, "cells": cells})
                        size += len(cells)
                        if size > BATCH_CELLS:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                except (ET.ParseError, zlib.error, ValueError, OverflowError) as error:
                    rows.append({**key, "row_idx": last, "error": f"{type(error).__name__}: {error}"})
                yield pa.RecordBatch.from_pylist(rows, schema)

    sheets = parts.where("sheet_idx is not null and data is not null").repartition("file_id", "sheet_idx")
    return sheets.select("file_id", "sheet_idx", "data", "packed", "dates", "from_1904").mapInArrow(
        run, f"file_id long, sheet_idx int, row_idx int, cells array<struct<{CELL}>>, error string"
    )


def shared_texts(parts: DataFrame) -> DataFrame:
    """``file_id, shared, text``: the texts that cells name by their number. A damaged list ends early."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                file_id, data, packed = (batch.column(name)[i].as_py() for name in ("file_id", "data", "packed"))
                texts, start = [], 0
                try:
                    for item in _elements(data, packed, "si"):
                        texts.append(_text(item))
                        if len(texts) == BATCH_CELLS:
                            yield pa.RecordBatch.from_pydict({"file_id": [file_id] * len(texts), "shared": range(start, start + len(texts)), "text": texts})
                            texts, start = [], start + len(texts)
                except (ET.ParseError, zlib.error):
                    pass  # cells that name a lost text stay empty
                if texts:
                    yield pa.RecordBatch.from_pydict({"file_id": [file_id] * len(texts), "shared": range(start, start + len(texts)), "text": texts})

    lists = parts.where("sheet_idx is null and data is not null").select("file_id", "data", "packed")
    return lists.mapInArrow(run, "file_id long, shared long, text string")


@dataclasses.dataclass(frozen=True)
class DecodedWorkbooks:
    """What was found in some workbook files.

    failures: file_id, error (files that don't open)
    sheets:   file_id, sheet_idx, sheet_name, hidden, n_cols, last_row, error (null for sound sheets)
    grid:     file_id, sheet_idx, row_idx, cells (up to the damage in damaged sheets)
    numbers:  file_id, sheet_idx, row_idx, col_idx, value
    """

    failures: DataFrame
    sheets: DataFrame
    grid: DataFrame
    numbers: DataFrame


def decode_workbooks(files: DataFrame) -> DecodedWorkbooks:
    """Decode all ``files`` (``file_id, content``); parts and cells are written once to the shared work folder."""
    work, key = WorkFolder(files.sparkSession), ["file_id", "sheet_idx"]
    parts = work.stage(workbook_parts(files), "parts")
    stored = work.stage(sheet_cells(parts), "cells")
    cells = stored.where("error is null").select(*key, "row_idx", F.explode("cells").alias("cell")).select(*key, "row_idx", "cell.*")
    known = shared_texts(parts).withColumnRenamed("text", "shared_text")
    texts = cells.join(known, ["file_id", "shared"], "left").withColumn("text", F.coalesce("text", "shared_text")).where("text is not null")
    placed = F.map_from_entries(F.collect_list(F.struct("col_idx", "text")))
    rows = texts.groupBy(*key, "row_idx").agg(placed.alias("placed"), F.max("col_idx").alias("last"))
    in_order = F.transform(F.sequence(F.lit(0), "last"), lambda i: F.try_element_at("placed", i))
    grid = work.stage(rows.select(*key, "row_idx", in_order.alias("cells")), "grid")
    width = grid.groupBy(*key).agg(F.max(F.size("cells")).alias("n_cols"))
    damage = stored.where("error is not null").select(*key, F.col("row_idx").alias("last_row"), "error")
    sheets = parts.where("sheet_idx is not null").select(*key, "sheet_name", "hidden")
    return DecodedWorkbooks(
        failures=parts.where("error is not null").select("file_id", "error"),
        sheets=sheets.join(width, key, "left").join(damage, key, "left").select(
            *key, "sheet_name", "hidden", F.coalesce("n_cols", F.lit(0)).alias("n_cols"), "last_row", "error"
        ),
        grid=grid,
        numbers=cells.where("value is not null").select(*key, "row_idx", "col_idx", "value"),
    )


def _listing(files: DataFrame, decoded: DecodedWorkbooks) -> DataFrame:
    errors = decoded.failures.withColumnRenamed("error", "read_error")
    size = F.octet_length("content").cast("long").alias("size_bytes")
    return files.select("file_id", "path", size, "modified").join(errors, "file_id", "left")


def as_tables(files: DataFrame, decoded: DecodedWorkbooks, preview_rows: int = DEFAULT_RULES.preview_rows) -> RosterTables:
    """Input tables of a roster run over ``files`` (``file_id, path, modified, content``).

    A sheet that breaks off within the rows of the preview counts as missing. One that breaks later is judged by its
    preview, and ``damaged`` tells the run that its rows can't be used.
    """
    key = ["file_id", "sheet_idx"]
    damaged = decoded.sheets.where("error is not null").select(
        *key, "sheet_name", (F.col("last_row") >= preview_rows - 1).alias("previewed"), "error"
    )
    missing = damaged.where("not previewed").select(*key)
    return RosterTables(
        files=_listing(files, decoded),
        sheets=decoded.sheets.drop("error", "last_row").join(missing, key, "left_anti"),
        grid=decoded.grid.join(missing, key, "left_anti"), numbers=decoded.numbers, damaged=damaged,
    )


def stacked_tables(files: DataFrame, decoded: DecodedWorkbooks) -> DataFrame:
    """The four tables of ``files`` in one, told apart by ``table_name``; damaged sheets have no cells and no width."""
    key = ["file_id", "sheet_idx"]
    sound = decoded.sheets.where("error is null").select(*key)
    width = F.when(F.col("error").isNull(), F.col("n_cols")).otherwise(0).alias("n_cols")
    tables = {
        "workbook_files": _listing(files, decoded),
        "workbook_sheets": decoded.sheets.select(*key, "sheet_name", "hidden", width, F.col("error").alias("read_error")),
        "sheet_rows": decoded.grid.join(sound, key, "left_semi"),
        "numeric_cells": decoded.numbers.join(sound, key, "left_semi"),
    }
    schema = (
        "table_name string, file_id long, sheet_idx int, row_idx int, col_idx int, path string, size_bytes long, "
        "modified timestamp, read_error string, sheet_name string, hidden boolean, n_cols int, cells array<string>, value double"
    )
    stacked = files.sparkSession.createDataFrame([], schema)
    for name, table in tables.items():
        if "modified" in table.columns:
            table = table.withColumn("modified", F.col("modified").cast("timestamp"))
        stacked = stacked.unionByName(table.withColumn("table_name", F.lit(name)), allowMissingColumns=True)
    return stacked
