"""Nearest vectors by cosine, found through a forest of hash-prefix trees.

A tree gives each vector a long string of bits, the sides of random planes it
lies on, and keeps the strings in a sorted array: vectors that share a prefix
are neighbours there.  A query descends every tree to its longest matching
prefix and then ascends all trees together, one bit at a time, until they hold
enough candidates (LSH Forest: Bawa, Condie and Ganesan, 2005).

Rows are dealt into blocks of bounded size, each with a forest of its own, and
every query visits every block.  Candidates are ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from panelcast.session import ship_package

BLOCK_ROWS = 20_000
BLOCK_QUERIES = 5_000
TREES = 48
BITS = 32
#: Candidates to gather, repeats counted, as a share of the block's rows.  At
#: 0.5, vectors without any structure in 64 dimensions give a recall above 0.9.
CANDIDATES = 0.5
#: More of them, whatever the size, so that small blocks are searched well.
SPARE_CANDIDATES = 500


class HashForest:
    """Sorted arrays of hash strings over the rows of a matrix of unit vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 23) -> None:
        planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * BITS))
        self.planes, self.trees = planes.astype(np.float32), trees
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of each vector in each tree, as one number per tree."""
        result = np.empty((self.trees, len(vectors)), np.uint32)
        for first in range(0, len(vectors), 2048):
            part = vectors[first:first + 2048].astype(np.float32)
            bits = (part @ self.planes > 0).reshape(len(part), self.trees, BITS)
            packed = np.packbits(bits, axis=2).view(">u4")[:, :, 0]
            result[:, first:first + 2048] = packed.T
        return result

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """Row numbers of each query's candidates, at least ``wanted`` with repeats."""
        strings = self.strings(queries).astype(np.uint64)
        low = np.zeros(strings.shape, np.int64)
        high = np.full(strings.shape, self.sorted.shape[1])
        found = np.zeros(len(queries), bool)
        for length in range(BITS, 0, -1):  # from the longest prefix upwards, all trees at once
            open_rows = np.flatnonzero(~found)
            if not len(open_rows):
                break
            step = np.uint64(1 << (BITS - length))
            begin = strings[:, open_rows] // step * step
            for tree in range(self.trees):
                row = self.sorted[tree]
                low[tree, open_rows] = np.searchsorted(row, begin[tree].astype(np.uint32))
                last = (begin[tree] + step - np.uint64(1)).astype(np.uint32)
                high[tree, open_rows] = np.searchsorted(row, last, "right")
            found[open_rows] = (high - low)[:, open_rows].sum(axis=0) >= wanted
        low[:, ~found], high[:, ~found] = 0, self.sorted.shape[1]
        seen = np.zeros(self.sorted.shape[1], bool)
        for query in range(len(queries)):
            seen[:] = False
            for tree in range(self.trees):
                seen[self.order[tree, low[tree, query]:high[tree, query]]] = True
            yield np.flatnonzero(seen)


def cosines(rows: np.ndarray, lengths: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row to the query; equal rows get exactly equal values."""
    return (rows * query).sum(axis=1) / (lengths * np.sqrt((query * query).sum()))


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                     queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, row number and cosine of the best candidates of each query."""
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    units = (vectors / lengths[:, None]).astype(np.float32)
    sizes = np.sqrt((queries * queries).sum(axis=1))
    asked = (queries / sizes[:, None]).astype(np.float32)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    wanted = int(CANDIDATES * len(vectors)) + SPARE_CANDIDATES
    for i, rows in enumerate(HashForest(units).candidates(asked, wanted)):
        rows = rows[ids[rows] != query_ids[i]]
        if len(rows) > count:  # rough cosines first; ties and rounding stay in
            rough = units[rows] @ asked[i]
            rows = rows[rough >= np.partition(rough, -count)[-count] - 1e-5]
        exact = cosines(vectors[rows], lengths[rows], queries[i])
        best = np.lexsort((ids[rows], -exact))[:count]
        found.append((np.full(len(best), i), rows[best], exact[best]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["embedding"].combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that has a direction, components as doubles."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    return rows.filter("vec_id IS NOT NULL AND embedding IS NOT NULL").filter(finite).filter(
        (length > 0) & (length < float("inf")))


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """The ``count`` nearest other rows of every row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the cosine in double precision; ties go
    to the smaller id.  Vectors that are null, zero or hold null, NaN or
    infinite components take no part, nor do rows without an id.  Vectors are
    compared with those of equal length only.  Rows that repeat an id are
    candidates like any other, except for queries with that id.  An empty table
    gives an empty result; columns other than the two are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = usable_vectors(vectors).withColumn("width", F.size("embedding"))
    queries = usable_vectors(vectors.filter(is_query)).withColumn("width", F.size("embedding"))
    total, asked = rows.count(), queries.count()
    blocks, groups = total // BLOCK_ROWS + 1, asked // BLOCK_QUERIES + 1
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    rows = rows.withColumn("block", own).withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    queries = queries.withColumn("group", group).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(key: tuple, block: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        ids, query_ids = block["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        if not len(ids) or not len(query_ids):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        query, row, score = nearest_in_block(ids, _matrix(block), query_ids, _matrix(asked), count)
        return pa.table([query_ids[query], ids[row], score], names)

    keys = ["width", "block", "group"]
    found = rows.groupBy(keys).cogroup(queries.groupBy(keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
