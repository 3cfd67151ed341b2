"""Compress vectors into short codes, one byte per part of a vector.

Each part of a vector is replaced by the nearest of a few codebook entries
(product quantisation: Jégou, Douze and Schmid, 2011).  Components are whole
numbers, so a dimension has few distinct values: each batch of vectors keeps
them in a dictionary per dimension.  The squared differences of a dictionary's
values to all entries are tabulated once, and the distances of the vectors are
gathered from these tables and added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panelcast.session import materialize, new_run_dir, ship_package

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Scaled components are held within this bound, so that no sum of squares overflows.
LARGEST = 1 << 27
#: Dictionaries are found by marking values where these span at most this range.
_MARKED_RANGE = 1 << 20
#: Labels up to this number are sent to every task with their sums.
_FEW_LABELS = 100_000


def dictionary(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a column of integers, and each row's place among them."""
    low, high = int(column.min()), int(column.max())
    if high - low > _MARKED_RANGE:
        values, codes = np.unique(column, return_inverse=True)
        return values, codes
    shifted = column - low
    seen = np.zeros(high - low + 1, bool)
    seen[shifted] = True
    return np.flatnonzero(seen) + low, (np.cumsum(seen) - 1)[shifted]


def whole_components(vectors: pa.Array) -> np.ndarray:
    """A matrix of the vectors' scaled components, one row per dimension."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64)
    return np.ascontiguousarray(scaled.reshape(len(vectors), -1).T)


@dataclass(frozen=True)
class Codebooks:
    """Entries (rows) over all dimensions (columns), and where each part begins and ends."""

    entries: np.ndarray
    bounds: list[int]

    def assign(self, dictionaries: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each part of each row, and the squared distance to it."""
        codes, distances = [], []
        for first, last in zip(self.bounds[:-1], self.bounds[1:]):
            total = np.zeros((len(dictionaries[0][1]), len(self.entries)), np.int64)
            for dimension in range(first, last):
                values, places = dictionaries[dimension]
                table = np.square(values[:, None] - self.entries[None, :, dimension])
                total += table[places]
            nearest = total.argmin(axis=1)  # the first of equal ones
            codes.append(nearest)
            distances.append(np.take_along_axis(total, nearest[:, None], axis=1)[:, 0])
        return np.array(codes), np.array(distances)

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and position, comma-joined."""
        parts = [self.entries[:, a:b].ravel() for a, b in zip(self.bounds[:-1], self.bounds[1:])]
        return sha256(",".join(map(str, np.concatenate(parts).tolist())).encode()).hexdigest()


def _entry_sums(books: Codebooks) -> Callable:
    """Per task: count and component sum of the rows of every entry and dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, width = books.entries.shape
        sums, counts = np.zeros((width, entries), np.int64), np.zeros((width, entries), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            dictionaries = [dictionary(row) for row in whole_components(batch.column(0))]
            codes, _ = books.assign(dictionaries)
            for part, (first, last) in enumerate(zip(books.bounds[:-1], books.bounds[1:])):
                for dimension in range(first, last):
                    values, places = dictionaries[dimension]
                    uses = np.bincount(codes[part] * len(values) + places,
                                       minlength=entries * len(values)).reshape(entries, -1)
                    sums[dimension] += uses @ values
                    counts[dimension] += uses.sum(axis=1)
        used = np.flatnonzero(counts.ravel())
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts.ravel()[used]), pa.array(sums.ravel()[used])],
            ["cell", "count", "sum"])
    return run


def fit_codebooks(vectors: DataFrame, width: int) -> Codebooks:
    """Codebooks over all rows of ``vectors``, whose ``embedding`` has ``width`` components.

    They start from the rows with the smallest ids.  Each round assigns every
    part to its nearest entry and moves the entries to their parts' floored
    means.  Only counts and sums of the entries reach the driver.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES)
    entries = whole_components(first.select("embedding").toArrow()["embedding"].combine_chunks()).T.copy()
    books = Codebooks(entries, [width * part // PARTS for part in range(PARTS + 1)])
    for _ in range(ROUNDS):
        parts = vectors.select("embedding").mapInArrow(_entry_sums(books), "cell long, count long, sum long")
        sums = parts.groupBy("cell").agg(F.sum("count").alias("count"), F.sum("sum").alias("sum")).toArrow()
        dimension, entry = np.divmod(sums["cell"].to_numpy(), len(entries))
        entries = books.entries.copy()
        entries[entry, dimension] = sums["sum"].to_numpy() // sums["count"].to_numpy()
        books = Codebooks(entries, books.bounds)
    return books


def _encode(books: Codebooks) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, distances = books.assign(
                [dictionary(row) for row in whole_components(batch.column("embedding"))])
            digits = codes.T.astype(np.uint8).tobytes().hex()
            size = 2 * len(codes)
            texts = [digits[i:i + size] for i in range(0, len(digits), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(texts, pa.string()),
                 pa.array(distances.sum(axis=0))], ["vec_id", "label", "code", "error"])
    return run


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Code and error of every vector, and the error of all vectors with its label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns ``vec_id``,
    ``code`` (two hexadecimal digits per part), ``error`` (squared distance of
    the vector to its code, in units of 1/4096), ``label_error`` (summed over
    equal labels, null ones together) and ``codebooks_sha256``.

    Vectors that are null or hold null, NaN or infinite components are left
    out.  The vector with the smallest id sets the length; vectors of another
    length can't share its codebooks and get a null code and error.  Rows that
    repeat an id or a vector count as often as they occur, and a null id comes
    after all others.  Components beyond 32,768 count as that.  An empty table
    gives an empty result; other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    rows = rows.filter(F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    smallest = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    width = smallest[0] if smallest else 0
    alike = F.size("embedding") == width
    label = vectors.schema["label"].dataType.simpleString()
    nothing = F.lit(None)
    coded = rows.filter(~alike if width else F.lit(True)).select(
        "vec_id", "label", nothing.cast("string").alias("code"), nothing.cast("long").alias("error"))
    digest = None
    if width:
        books = fit_codebooks(rows.filter(alike), width)
        digest = books.digest()
        coded = coded.union(rows.filter(alike).mapInArrow(
            _encode(books), f"vec_id long, label {label}, code string, error long"))
    coded = materialize(coded, new_run_dir(spark, "vector-codes"))
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    sums = sums.withColumnRenamed("label", "__label")
    if sums.count() <= _FEW_LABELS:
        sums = F.broadcast(sums)
    return coded.join(sums, F.col("label").eqNullSafe(F.col("__label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).cast("string").alias("codebooks_sha256"))
