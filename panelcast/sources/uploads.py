"""Uploaded wide files (CSV, workbook or Parquet bytes) into observations.

Files arrive as rows of ``file_id, path, content``.  Each file is decoded on
an executor by a small per-file helper that emits one row per cell, a bounded
number at a time; the strict number parsing and the filter of usable cells are
Spark expressions shared with the wide-table path.  A file is rejected with a
reason when its type is unsupported, an identifier column is missing, or any
part of it cannot be decoded.  Observations and rejected files come from the
same pass and are told apart by ``outcome``.
"""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterator
from itertools import chain, islice

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numbers import strict_number
from panelcast.session import ship_package, write_parts
from panelcast.sources.wide import IDENTIFIERS, period_columns
from panelcast.sources.xlsx import read_first_sheet

#: Decoded cells handed to Spark at a time.
CELLS_AT_ONCE = 20_000

CELL_SCHEMA = ("file_id long, reason string, entity string, category string, "
               "declared_text string, declared_number double, period_label string, "
               "period int, cell_text string, cell_number double")

OBS_COLUMNS = ["file_id", "entity", "category", "declared_total", "period_label",
               "period", "value"]


class Rejected(Exception):
    """A file that cannot be turned into observations; the message is the reason."""


def file_format(path: str) -> str:
    """The lower-cased extension of ``path``."""
    name = path.rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[-1].lower() if "." in name else ""


def _csv_rows(content: bytes) -> Iterator[list]:
    text = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="")
    csv.field_size_limit(max(csv.field_size_limit(), len(content) + 1))  # cells of any length
    return (row for row in csv.reader(text, delimiter=",", quotechar='"') if row)


def _xlsx_rows(content: bytes) -> Iterator[list]:
    width = None
    for row in read_first_sheet(content):
        if width is None:  # the first row names the columns
            width = max(row, default=-1) + 1
        yield [row.get(i) for i in range(width)]


def _parquet_rows(content: bytes) -> Iterator[list]:
    file = pq.ParquetFile(io.BytesIO(content))
    yield file.schema_arrow.names
    for batch in file.iter_batches():
        yield from map(list, zip(*[column.to_pylist() for column in batch.columns]))


READERS = {"csv": _csv_rows, "xlsx": _xlsx_rows, "parquet": _parquet_rows}


def _split(cell) -> tuple[str | None, float | None]:
    """A cell as (text, number): text is parsed strictly later, numbers pass
    through unless NaN."""
    if cell is None:
        return None, None
    if isinstance(cell, bool):
        return str(cell), None
    if isinstance(cell, (int, float)):
        number = float(cell)
        return None, (None if math.isnan(number) else number)
    return str(cell), None


def _identifier_positions(header: list[str]) -> dict[str, int]:
    positions = {}
    for ours, accepted in IDENTIFIERS.items():
        hit = next((header.index(name) for name in accepted if name in header), None)
        if hit is None:
            raise Rejected("missing_column")
        positions[ours] = hit
    return positions


def decode_file(file_id: int, path: str, content: bytes) -> Iterator[tuple]:
    """Cell rows of one file (see ``CELL_SCHEMA``), or one row with a reason.

    The file is read through before its first cell is given out, so a file that
    is broken further down is rejected whole; rows are never held.
    """
    try:
        reader = READERS.get(file_format(path))
        if reader is None:
            raise Rejected("unsupported_type")
        rows = reader(content)
        header = next(rows, None)
        if header is None:
            raise Rejected("empty")
        header = ["" if h is None else str(h) for h in header]
        ids = _identifier_positions(header)
        periods = [(header.index(p.name), p.label, p.period) for p in period_columns(header)]
        for _ in rows:
            pass
    except Rejected as why:
        yield (file_id, str(why)) + (None,) * 8
        return
    except Exception:
        yield (file_id, "malformed") + (None,) * 8
        return

    def cell(row, i):
        return row[i] if i < len(row) else None

    for row in islice(reader(content), 1, None):
        entity = cell(row, ids["entity"])
        category = cell(row, ids["category"])
        d_text, d_number = _split(cell(row, ids["declared_total"]))
        for index, label, period in periods:
            text, number = _split(cell(row, index))
            if text is None and number is None:
                continue
            yield (file_id, None, None if entity is None else str(entity),
                   None if category is None else str(category), d_text, d_number,
                   label, period, text, number)


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in CELL_SCHEMA.split(", ")]
    for batch in batches:
        cells = chain.from_iterable(
            decode_file(int(file_id), path, bytes(content))
            for file_id, path, content in zip(batch["file_id"], batch["path"], batch["content"]))
        while part := list(islice(cells, CELLS_AT_ONCE)):
            yield pd.DataFrame(part, columns=columns).astype(
                {"file_id": "int64", "period": "Int32", "declared_number": "float64",
                 "cell_number": "float64"})


def decode_uploads(files: DataFrame) -> DataFrame:
    """Usable cells of accepted files as observations, and a row for each rejected file.

    ``OBS_COLUMNS``, ``reason`` (null in observations) and ``outcome``,
    ``accepted`` or ``rejected``.
    """
    ship_package(files.sparkSession)
    cells = files.select("file_id", "path", "content").mapInPandas(_decode_batches, CELL_SCHEMA)
    value = F.coalesce(strict_number(F.col("cell_text")), F.col("cell_number"))
    declared = F.coalesce(strict_number(F.col("declared_text")), F.col("declared_number"))
    rejected = F.col("reason").isNotNull()
    return cells.select(
        "file_id", "entity", "category", declared.alias("declared_total"), "period_label", "period",
        value.alias("value"), "reason",
        F.when(rejected, "rejected").otherwise("accepted").alias("outcome")).filter(
        rejected | F.col("value").isNotNull())


def by_outcome(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(observations, rejected)`` of the rows of ``decode_uploads``."""
    return (rows.filter(F.col("outcome") == "accepted").select(*OBS_COLUMNS),
            rows.filter(F.col("outcome") == "rejected").select("file_id", "reason"))


def parse_uploads(files: DataFrame, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(observations, rejected)`` of a table of uploaded files.

    With a new ``path``, both are written there by one pass over the files and
    read back; otherwise each is decoded when it is read.
    """
    rows = decode_uploads(files)
    if path:
        write_parts(rows, path, "outcome", 2)
        rows = files.sparkSession.read.schema(rows.schema).parquet(path)
    return by_outcome(rows)
