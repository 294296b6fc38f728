"""Workbook folders as tables: the folder listing and the cell text of every row.

:mod:`varejo.sources.landing` scans a landing folder; executors decode the ``.xlsx`` files they
were given (a zip of XML parts) with the standard library, one file per row, in
parallel.  The results have the shapes of ``schemas.WORKBOOK_FILE`` and
``schemas.WORKBOOK_ROW``, so the conformance operators and the ingest jobs read
real folders and landed tables alike.

Notes on the scan: the folder's own files are read (``recursive=True`` reads
sub-folders too); ``~$`` lock files are listed, folders are not.  One workbook is decoded by one task and each row carries a whole file, so cap the
Arrow batches handed to Python by size (``spark.sql.execution.arrow.maxBytesPerBatch``,
set by :func:`varejo.session.build_session`).
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo import schemas
from varejo.functions.files import entry_kind
from varejo.sources.landing import read_files

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
_NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")
_DAYS_1900_TO_1904 = 1462
ROWS_AT_ONCE = 10_000


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text_of(node) -> str:
    # A shared or inline string is one <t> or several rich-text runs <r><t>.
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _sheet_parts(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    parts = []
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        target = targets.get(sheet.get(f"{_REL}id"), "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        parts.append((sheet.get("name"), path))
    return parts


def _counts_days_from_1904(content: bytes) -> bool:
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        properties = ElementTree.fromstring(book.read("xl/workbook.xml")).find(f"{_MAIN}workbookPr")
    return properties is not None and properties.get("date1904") in ("1", "true")


def _from_1900(serial: str | None) -> str | None:
    """A day number of a workbook that counts from 1904, as counted from 1900; other text stays."""
    if serial is None or not _NUMBER.fullmatch(serial):
        return serial
    return str(Decimal(serial) + _DAYS_1900_TO_1904)


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


def _rows(book: zipfile.ZipFile, part: str, strings: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column index: cell text}) for every row of a sheet part.

    A row without a number follows the row before it.
    """
    number = 0
    with book.open(part) as stream:
        for _, node in ElementTree.iterparse(stream):
            if node.tag != f"{_MAIN}row":
                continue
            cells: dict[int, str] = {}
            for c in node.iter(f"{_MAIN}c"):
                match = _CELL_REF.match(c.get("r") or "")
                col = _column_index(match.group(1)) if match else len(cells)
                kind = c.get("t")
                if kind == "inlineStr":
                    is_node = c.find(f"{_MAIN}is")
                    text = _text_of(is_node) if is_node is not None else None
                else:
                    v = c.find(f"{_MAIN}v")
                    text = v.text if v is not None else None
                    if kind == "s" and text is not None:
                        text = strings[int(text)]
                # A cell holding an empty string stays ''; a cell without a value is absent.
                if text is not None:
                    cells[col] = text
            number = int(node.get("r") or number + 1)
            yield number, cells
            node.clear()


def decode_workbook(content: bytes) -> tuple[list[str], list[tuple[str, int, dict[int, str]]]]:
    """Sheet names in order and every row of every sheet as (sheet, row number, cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = _shared_strings(book)
        parts = _sheet_parts(book)
        rows = [(name, num, cells) for name, part in parts for num, cells in _rows(book, part, strings)]
    return [name for name, _ in parts], rows


def _fact_cells(content: bytes) -> Iterator[list]:
    """Sheet, row number and fact cells of every data row, read one by one."""
    fact = list(schemas.FACT_COLUMNS)
    shifted = _counts_days_from_1904(content)
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = _shared_strings(book)
        for sheet, part in _sheet_parts(book):
            where: dict[str, int] | None = None
            for num, cells in _rows(book, part, strings):
                if where is None:
                    # The first row of each sheet names its columns.
                    where = {}
                    for col, text in sorted(cells.items()):
                        key = text.strip().upper()
                        if key in fact and key not in where:
                            where[key] = col
                    continue
                values = {c: cells.get(where[c]) if c in where else None for c in fact}
                if shifted:
                    values["DATA_VENDA"] = _from_1900(values["DATA_VENDA"])
                yield [sheet, num, *values.values()]


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[list]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    for row in _fact_cells(bytes(content)):
                        yield [path, *row]
                except (zipfile.BadZipFile, KeyError, ElementTree.ParseError) as err:
                    raise ValueError(f"cannot read workbook {path}: {err}") from err

    # Cells take many times the room of the zipped file, so they leave in pieces.
    left = rows()
    while some := list(islice(left, ROWS_AT_ONCE)):
        yield pd.DataFrame(some, columns=["path", "sheet", "row_num", *schemas.FACT_COLUMNS])


def sheets_and_header(content: bytes) -> tuple[list[str], list[str]]:
    """Sheet names in order and the first row of the first sheet; no further row is read."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        parts = _sheet_parts(book)
        rows = _rows(book, parts[0][1], _shared_strings(book)) if parts else iter(())
        _, cells = next(rows, (0, {}))
        return [name for name, _ in parts], [text for _, text in sorted(cells.items())]


def _decode_meta(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for content in batch["content"]:
            try:
                found.append(sheets_and_header(bytes(content)))
            except (zipfile.BadZipFile, KeyError, ElementTree.ParseError):
                found.append((None, None))
        yield pd.DataFrame({"path": batch["path"], "sheets": [s for s, _ in found], "header": [h for _, h in found]})


def listing_of(files: DataFrame) -> DataFrame:
    """The listing of binaryFile rows: name, size, time, first bytes, sheets and header.

    Sheets and header are decoded only for names ending in ``.xlsx`` whose bytes
    are a zip archive; other entries get NULL.
    """
    entries = files.select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.lit(False).alias("is_dir"),
        F.substring("content", 1, 4).alias("magic"),
        "content",
    )
    readable = entries.where(entry_kind() == "workbook").select("path", "content")
    meta = readable.mapInPandas(_decode_meta, "path string, sheets array<string>, header array<string>")
    return entries.drop("content").join(meta, "path", "left").select(*[f.name for f in schemas.WORKBOOK_FILE.fields])


def cells_of(files: DataFrame) -> DataFrame:
    """Cell text of every data row of every sheet of the readable workbooks among binaryFile rows.

    Columns are matched to the fact columns by header name (case and surrounding
    spaces ignored); a fact column missing from a sheet's header is NULL.
    """
    entries = files.select(
        "path", F.element_at(F.split("path", "/"), -1).alias("name"), F.lit(False).alias("is_dir"),
        F.substring("content", 1, 4).alias("magic"), "content",
    )
    readable = entries.where(entry_kind() == "workbook").select("path", "content")
    return readable.mapInPandas(_decode_batches, schemas.WORKBOOK_ROW)


def read_listing(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """The listing of a landing folder (see :func:`listing_of`)."""
    return listing_of(read_files(spark, folder, recursive))


def read_cells(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """The cell text of a landing folder's readable workbooks (see :func:`cells_of`)."""
    return cells_of(read_files(spark, folder, recursive))
