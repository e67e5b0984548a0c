"""Landed files: payload screening and OpenDocument spreadsheet decoding.

Landed files arrive as rows `(path, modification_time, length, content)`, the
shape of Spark's `binaryFile` source. A workbook is a zip archive and cannot be
split, so parallelism comes from the number of files: each task decodes whole
files with `zipfile` and a streaming XML parser inside `mapInArrow`, and emits
cell rows in Arrow batches. Everything after decoding (reshaping, loading,
reporting) is ordinary DataFrame work.

Decoding rules, per sheet: rows and cells are numbered from 0 after expanding
`number-rows-repeated` and `number-columns-repeated`; only cells with an
`office:value-type` yield a row; covered cells of merged ranges yield none but
take their column positions; text expands `text:s` to spaces, skips
annotations and joins paragraphs with nothing between them.
"""

from __future__ import annotations

import datetime as dt
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain, islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle

# Functions of this module run in Python workers; ship them by value so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ZIP_MAGIC = b"PK\x03\x04"
CONTENT_MEMBER = "content.xml"
HTML_SNIFF_BYTES = 1024

NS = {
    "office": "urn:oasis:names:tc:opendocument:xmlns:office:1.0",
    "table": "urn:oasis:names:tc:opendocument:xmlns:table:1.0",
    "text": "urn:oasis:names:tc:opendocument:xmlns:text:1.0",
}


# What reading a damaged, encrypted or unusually compressed workbook raises.
UNREADABLE = (
    ElementTree.ParseError, ValueError, KeyError, zipfile.BadZipFile, EOFError, OSError,
    zlib.error, lzma.LZMAError, RuntimeError, NotImplementedError,
)


def _q(prefix: str, name: str) -> str:
    return f"{{{NS[prefix]}}}{name}"


TABLE = _q("table", "table")
ROW = _q("table", "table-row")
CELL = _q("table", "table-cell")
COVERED = _q("table", "covered-table-cell")
TABLE_NAME = _q("table", "name")
ROWS_REPEATED = _q("table", "number-rows-repeated")
COLS_REPEATED = _q("table", "number-columns-repeated")
VALUE_TYPE = _q("office", "value-type")
VALUE = _q("office", "value")
DATE_VALUE = _q("office", "date-value")
ANNOTATION = _q("office", "annotation")
PARAGRAPH = _q("text", "p")
SPACE = _q("text", "s")
SPACE_COUNT = _q("text", "c")
TAB = _q("text", "tab")
LINE_BREAK = _q("text", "line-break")

NUMERIC_TYPES = ("float", "percentage", "currency")

# Cells of one workbook that a task holds at a time.
CELLS_PER_BATCH = 50_000

SCREEN_SCHEMA = "path string, length bigint, kind string"
CELL_COLUMNS = [
    ("path", pa.string()), ("sheet_idx", pa.int32()), ("sheet_name", pa.string()),
    ("row_idx", pa.int32()), ("col_idx", pa.int32()), ("cell_type", pa.string()),
    ("text", pa.string()), ("number", pa.float64()), ("date_value", pa.timestamp("us")),
    ("status", pa.string()),
]
DECODE_SCHEMA = (
    "path string, sheet_idx int, sheet_name string, row_idx int, col_idx int, cell_type string, "
    "text string, number double, date_value timestamp_ntz, status string"
)
CELL_SCHEMA = (
    "path string, sheet_idx int, sheet_name string, row_idx int, col_idx int, cell_type string, "
    "text string, number double, date_value timestamp_ntz"
)


def classify_payload(content: bytes | None) -> str:
    """Kind of a landed file from its bytes: empty, ods, other_zip, damaged, html or other."""
    if not content:
        return "empty"
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            names = set(archive.namelist())
        return "ods" if CONTENT_MEMBER in names else "other_zip"
    except (zipfile.BadZipFile, OSError, ValueError, EOFError):
        pass
    if content[:4] == ZIP_MAGIC:
        return "damaged"
    if b"<html" in content[:HTML_SNIFF_BYTES].lower():
        return "html"
    return "other"


def _paragraph_text(elem: ElementTree.Element) -> str:
    parts: list[str] = []

    def walk(node: ElementTree.Element) -> None:
        if node.tag == ANNOTATION:
            return
        if node.tag == SPACE:
            parts.append(" " * int(node.get(SPACE_COUNT, "1")))
        elif node.tag == TAB:
            parts.append("\t")
        elif node.tag == LINE_BREAK:
            parts.append("\n")
        elif node.text:
            parts.append(node.text)
        for child in node:
            walk(child)
            if child.tail:
                parts.append(child.tail)

    walk(elem)
    return "".join(parts)


def _cell_text(cell: ElementTree.Element) -> str:
    return "".join(_paragraph_text(p) for p in cell if p.tag == PARAGRAPH)


def _date(text: str | None) -> dt.datetime | None:
    if not text:
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def _sheet_rows(content: bytes) -> Iterator[tuple]:
    """The rows of every sheet that hold values, as (sheet_idx, sheet_name, row, repeats, cells).

    Repeated rows and cells are not written out: a cell is (col, repeats, type, text,
    number, date). Raises on a malformed `content.xml`.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(CONTENT_MEMBER) as xml:
        sheet_idx, sheet_name, row_idx, col_idx = -1, None, 0, 0
        depth, sheet = 0, None
        cells: list[tuple] = []
        for event, elem in ElementTree.iterparse(xml, events=("start", "end")):
            tag = elem.tag
            if event == "start":
                if tag == TABLE:
                    depth += 1
                    if depth == 1:
                        sheet_idx += 1
                        sheet, sheet_name, row_idx = elem, elem.get(TABLE_NAME), 0
                elif tag == ROW and depth == 1:
                    col_idx, cells = 0, []
                continue
            if tag == TABLE:
                depth -= 1
                elem.clear()
            elif depth != 1:
                continue
            elif tag in (CELL, COVERED):
                repeats = int(elem.get(COLS_REPEATED, "1"))
                value_type = elem.get(VALUE_TYPE) if tag == CELL else None
                if value_type is not None:
                    number = float(elem.get(VALUE)) if value_type in NUMERIC_TYPES and elem.get(VALUE) else None
                    date = _date(elem.get(DATE_VALUE)) if value_type == "date" else None
                    cells.append((col_idx, repeats, value_type, _cell_text(elem), number, date))
                col_idx += repeats
                elem.clear()
            elif tag == ROW:
                repeats = int(elem.get(ROWS_REPEATED, "1"))
                if cells:
                    yield sheet_idx, sheet_name, row_idx, repeats, cells
                row_idx += repeats
                # Finished rows would otherwise stay in the sheet's element.
                sheet.clear()
    if sheet_idx < 0:
        raise ValueError("no sheet")


def _written_out(row: tuple) -> Iterator[tuple]:
    """The cells of a row and its repeats: (sheet_idx, sheet_name, row, col, type, text, number, date)."""
    sheet_idx, sheet_name, row_idx, row_repeats, cells = row
    for r in range(row_idx, row_idx + row_repeats):
        for col, repeats, *value in cells:
            for k in range(col, col + repeats):
                yield sheet_idx, sheet_name, r, k, *value


def read_workbook(content: bytes | None, most_held: int = CELLS_PER_BATCH) -> tuple[Iterator[tuple], str | None]:
    """(cells, None) of a readable workbook, else (no cells, the reason).

    The whole file is checked before the first cell is handed out, so it yields all
    its cells or none. Up to `most_held` cells are kept from that pass; a larger file
    is parsed again while its cells are taken, so memory does not grow with them.
    """
    kind = classify_payload(content)
    if kind != "ods":
        return iter(()), kind
    held, n = [], 0
    try:
        for row in _sheet_rows(content):
            n += row[3] * sum(cell[1] for cell in row[4])
            if n <= most_held:
                held.extend(_written_out(row))
            else:
                held.clear()
    except UNREADABLE:
        return iter(()), "unreadable"
    return iter(held) if n <= most_held else chain.from_iterable(map(_written_out, _sheet_rows(content))), None


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each file of each input batch into batches of bounded size.

    A file that is not a readable workbook yields a single status row with the
    reason and no cells.
    """
    schema = pa.schema(CELL_COLUMNS)
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            cells, status = read_workbook(content.as_py())
            if status is not None:
                row = {name: None for name in schema.names} | {"path": path, "status": status}
                yield pa.RecordBatch.from_pylist([row], schema=schema)
            while part := list(islice(cells, CELLS_PER_BATCH)):
                columns = [[path] * len(part), *zip(*part), [None] * len(part)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _status_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reasons = [read_workbook(content.as_py(), 0)[1] for content in batch.column("content")]
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(reasons, pa.string())], names=["path", "reason"])


def _screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = batch.column("content").to_pylist()
        kinds = [classify_payload(c) for c in contents]
        yield pa.RecordBatch.from_arrays(
            [batch.column("path"), batch.column("length"), pa.array(kinds, pa.string())],
            names=["path", "length", "kind"],
        )


def payload_screen(landed: DataFrame) -> DataFrame:
    """Kind of every landed file, decided from its bytes alone."""
    return landed.select("path", "length", "content").mapInArrow(_screen_batches, SCREEN_SCHEMA)


def decode_files(landed: DataFrame) -> DataFrame:
    """Cells of every landed file plus one status row per unusable file.

    Rows with a null `status` are cells; a non-null `status` is the reason a
    file yields none ('empty', 'html', 'damaged', 'other_zip', 'other',
    'unreadable').
    """
    return landed.select("path", "content").mapInArrow(_decode_batches, DECODE_SCHEMA)


def cells_of(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("status").isNull()).drop("status")


def file_status(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("status").isNotNull()).select("path", F.col("status").alias("reason"))


def ods_scan(landed: DataFrame) -> DataFrame:
    return cells_of(decode_files(landed))


def scan_quarantine(manifest: DataFrame, landed: DataFrame, cells: DataFrame,
                    status: DataFrame | None = None) -> DataFrame:
    """Listed workbooks that cannot yield long rows, with the reason.

    'missing' when neither the landed files nor the cell table hold the path;
    otherwise the payload kind or 'unreadable' for a landed file that does not
    decode. Paths the cell table already holds are never quarantined. `status` gives
    the reasons of files that were decoded before; without it, the listed files that
    the cell table lacks are read here.
    """
    c = F.col
    listed = manifest.groupBy("path").agg(F.min("file_ord").cast("bigint").alias("file_ord"))
    awaited = listed.join(cells.select("path").distinct(), "path", "left_anti")
    if status is None:
        files = landed.select("path", "content").join(awaited.select("path"), "path", "left_semi")
        status = files.mapInArrow(_status_batches, "path string, reason string")
    arrived = landed.select("path", F.lit(True).alias("_landed"))
    reason = F.when(c("_landed").isNull(), "missing").otherwise(c("reason"))
    return awaited.join(arrived, "path", "left").join(status, "path", "left").select(
        "path", "file_ord", reason.alias("reason")
    ).filter(c("reason").isNotNull())
