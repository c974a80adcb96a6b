"""Parsing of raw CSV export bodies stored in a table.

Each export file is one row holding the whole file text.  A CSV record can
span lines inside quotes, so a file is the unit of parsing: files are
spread over tasks and each task parses its files with the standard-library
CSV reader inside ``mapInArrow``.  One pass yields both the parsed
records and one status row per file, so unreadable files are reported and
the job goes on with the rest.

Two header layouts are read: library exports (a two-line preamble whose
first line says "Total number of results", then quoted ``#Title``-style
headers) and repository exports (plain lower-case headers).
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.functions.text import institution_code
from sylva.session import ship_package

PREAMBLE_MARK = "Total number of results"

# Output field and the header names (compared ignoring case) it is read from.
FIELD_HEADERS = {
    "title": ["title", "titles"],
    "abstract": ["abstract", "abstracts"],
    "authors": ["author(s)", "authors"],
    "pub_date": ["publication date", "year"],
    "degree": ["degree"],
    "link": ["redirects", "location"],
}

PARSED_SCHEMA = (
    "kind string, file_id bigint, file_name string, row_no int, title string, abstract string, "
    "authors string, pub_date string, degree string, link string, layout string, status string, n_records bigint"
)

#: Parsed rows are handed on when they hold about this many characters, counting ``ROW_CHARS`` for the short fields of each.
BATCH_CHARS = 4 << 20
ROW_CHARS = 400


class BadFile(Exception):
    """The body is not readable as CSV under the export rules."""


def _first_line(body: str) -> str:
    return body.split("\n", 1)[0]


def layout_of(file_name: str, body: str) -> str:
    if not file_name.lower().endswith(".csv"):
        return "not_csv"
    return "preamble" if PREAMBLE_MARK in _first_line(body) else "plain"


def read_records(body: str, layout: str) -> Iterator[dict]:
    """Records of one export body, one at a time; raises ``BadFile`` where it can't be read on."""
    text = io.StringIO(body, newline="")
    if layout == "preamble":
        text.readline()
        text.readline()
    csv.field_size_limit(sys.maxsize)  # an abstract may be longer than the default limit
    rows = csv.reader(text, strict=True)
    try:
        header = [h.replace("#", "").replace('"', "").lower() for h in next(rows, [])]
        where = {field: next((i for i, h in enumerate(header) if h in names), None) for field, names in FIELD_HEADERS.items()}
        for row in rows:
            if len(row) != len(header):
                raise BadFile("field count differs from header")
            yield {field: None if i is None else row[i] or None for field, i in where.items()}
    except csv.Error as err:
        raise BadFile(str(err)) from err


def parse_body(body: str, layout: str) -> list[dict]:
    """All records of one export body; raises ``BadFile`` when it cannot be read."""
    return list(read_records(body, layout))


ARROW_SCHEMA = pa.schema(
    [
        ("kind", pa.string()),
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("row_no", pa.int32()),
        ("title", pa.string()),
        ("abstract", pa.string()),
        ("authors", pa.string()),
        ("pub_date", pa.string()),
        ("degree", pa.string()),
        ("link", pa.string()),
        ("layout", pa.string()),
        ("status", pa.string()),
        ("n_records", pa.int64()),
    ]
)


def _parse_file(file_id: int, file_name: str, body: str) -> Iterator[dict]:
    """The records of a readable file and its status row.

    A first pass reads the file to its end without keeping anything, since a
    fault in the last line makes all records void.
    """
    layout, n_records = layout_of(file_name, body), 0
    status = "skipped" if layout == "not_csv" else "ok"
    if status == "ok":
        try:
            n_records = sum(1 for _ in read_records(body, layout))
            for n, record in enumerate(read_records(body, layout), start=1):
                yield {"kind": "record", "file_id": file_id, "file_name": file_name, "row_no": n, **record}
        except BadFile:
            status, n_records = "bad", 0
    yield {"kind": "file", "file_id": file_id, "file_name": file_name, "layout": layout, "status": status, "n_records": n_records}


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of all files in batches of bounded size; one file's body and one batch are in memory at a time."""
    waiting, size = [], 0
    for batch in batches:
        for k in range(batch.num_rows):
            for row in _parse_file(*(batch.column(name)[k].as_py() for name in ("file_id", "file_name", "body"))):
                waiting.append(row)
                size += len(row.get("abstract") or "") + ROW_CHARS
                if size > BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(waiting, schema=ARROW_SCHEMA)
                    waiting, size = [], 0
    yield pa.RecordBatch.from_pylist(waiting, schema=ARROW_SCHEMA)


def parse_exports(export_files: DataFrame) -> DataFrame:
    """Parsed records (``kind`` = 'record') and per-file status rows (``kind`` = 'file')."""
    ship_package(export_files.sparkSession)
    return export_files.select("file_id", "file_name", "body").mapInArrow(_parse_batches, PARSED_SCHEMA)


def export_records(parsed: DataFrame) -> DataFrame:
    """Harvest records parsed from readable CSV files."""
    return parsed.where(F.col("kind") == "record").select(
        "file_id",
        "row_no",
        institution_code(F.col("file_name")).alias("institution"),
        "title",
        "abstract",
        "authors",
        "pub_date",
        "degree",
        "link",
    )


def export_file_report(parsed: DataFrame) -> DataFrame:
    """Layout, read status and record count of every export file."""
    return parsed.where(F.col("kind") == "file").select(
        "file_id",
        "file_name",
        institution_code(F.col("file_name")).alias("institution"),
        "layout",
        "status",
        "n_records",
    )
