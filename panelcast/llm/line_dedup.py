"""Remove lines that other documents repeat, by probing a sharded line index.

Each shard of the index holds a minimal perfect hash over its repeated line
hashes, which numbers the slots of three flat arrays: the line's fingerprint,
how often it occurs and the document that keeps it.  Documents send the hashes
of their lines to the shards and get back the line numbers to drop; the lines
themselves are never shuffled or joined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panelcast.llm.perfect_hash import PerfectHash
from panelcast.llm.text import SPACE, byte_blocks, span_hashes, text_column
from panelcast.session import materialize, new_run_dir, ship_package

MIN_CHARS = 10
#: Lines that one shard answers for, about.
SHARD_LINES = 1 << 18


def line_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, line number and key hash of each line that is long enough.

    The key is the line without ASCII white space at its ends, A-Z lower-cased.
    """
    breaks = np.flatnonzero(data == 10)
    lines = np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1
    text = np.repeat(np.arange(len(lines)), lines)
    first = np.cumsum(lines) - lines
    number = np.arange(len(text)) - first[text]
    starts = np.empty(len(text), np.int64)
    starts[first] = offsets[:-1]
    starts[number > 0] = breaks + 1
    ends = np.empty(len(text), np.int64)
    ends[first + lines - 1] = offsets[1:]
    ends[number < lines[text] - 1] = breaks
    solid = np.flatnonzero(~SPACE[data])
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    full = np.flatnonzero(high > low)
    starts, ends = solid[low[full]], solid[high[full] - 1] + 1
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = points[ends] - points[starts] >= MIN_CHARS
    full = full[long]
    return text[full], number[full], span_hashes(data, starts[long], ends[long])


def _lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, data, offsets in byte_blocks(text_column(batch, "text")):
            text, number, key = line_keys(data, offsets)
            rows = pa.array(text + first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows),
                 pa.array(number.astype(np.int32)), pa.array(key.view(np.int64))],
                ["doc_id", "row", "number", "line"])


def _probe(key: tuple, lines: pa.Table, repeated: pa.Table) -> pa.Table:
    """Build one shard's arrays and probe them with its lines."""
    hashes = repeated["line"].to_numpy().view(np.uint64)
    index = PerfectHash(hashes)
    slot = index.lookup(hashes)
    fingerprints, counts = np.empty_like(hashes), np.empty(len(hashes), np.int64)
    owners = np.empty(len(hashes), np.int64)
    fingerprints[slot], counts[slot] = hashes, repeated["count"].to_numpy()
    owners[slot] = repeated["owner"].to_numpy()
    wanted = lines["line"].to_numpy().view(np.uint64)
    slot = index.lookup(wanted)
    hits = np.flatnonzero(slot >= 0)
    slot = slot[hits]
    drop = ((fingerprints[slot] == wanted[hits]) & (counts[slot] > 1)
            & (owners[slot] != lines["doc_id"].to_numpy()[hits]))
    return lines.select(["row", "number"]).take(pa.array(hits[drop]))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``row`` and ``number`` of every line to drop; see ``drop_repeated_lines``."""
    spark = documents.sparkSession
    ship_package(spark)
    lines = materialize(documents.select("doc_id", "row", "text").mapInArrow(
        _lines_of, "doc_id long, row long, number int, line long"), new_run_dir(spark, "lines"))
    shard = F.pmod("line", F.lit(lines.count() // SHARD_LINES + 1)).alias("shard")
    repeated = lines.groupBy("line").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"),
        F.count(F.lit(1)).alias("count")).filter("owner < last").drop("last")
    repeated = materialize(repeated, new_run_dir(spark, "repeated-lines"))
    # A very common line overfills its shard: the shard's lines are then dealt to
    # several tasks, each with the whole index of the shard.  Such shards are few,
    # at most one for every 2 * SHARD_LINES lines.
    sizes = lines.groupBy(shard).agg(F.count(F.lit(1)).alias("size"))
    split = F.broadcast(materialize(sizes.filter(F.col("size") > 2 * SHARD_LINES).select(
        "shard", F.ceil(F.col("size") / SHARD_LINES).cast("int").alias("portions")),
        new_run_dir(spark, "split-shards")))
    portions = F.coalesce("portions", F.lit(1))
    probes = lines.select("*", shard).join(split, "shard", "left").withColumn(
        "portion", F.pmod(F.xxhash64("row", "number"), portions).cast("int")).drop("portions")
    index = repeated.select("*", shard).join(split, "shard", "left").withColumn(
        "portion", F.explode(F.sequence(F.lit(0), portions - 1))).drop("portions")
    return probes.groupBy("shard", "portion").cogroup(index.groupBy("shard", "portion")).applyInArrow(
        _probe, "row long, number int")


def drop_repeated_lines(documents: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Keep each repeated line only in the document with the smallest id.

    Texts are split at line feeds.  A line whose key (see ``line_keys``) has
    at least ten code points and occurs in two or more documents is dropped
    everywhere but in the one with the smallest ``doc_id``, which keeps all its
    lines.  Returns ``doc_id``, the new ``text``, ``n_lines`` (before
    dropping), ``n_dropped`` and ``carried``, a struct of the columns named in
    ``carry``; other columns are ignored.

    A null or empty text is one empty line.  Rows without an id count as one
    document that comes before all others, repeated rows as one document.  An
    empty table gives an empty result.
    """
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.struct(F.lit(None).cast("int").alias("_"), *carry).alias("carried"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    known = F.coalesce("doc_id", F.lit(-(1 << 63)))
    drops = repeated_lines(rows.select(known.alias("doc_id"), "row", "text"))
    drops = drops.groupBy("row").agg(F.collect_set("number").alias("drops"))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("drops"))
    joined = F.array_join(F.transform("kept", lambda i: F.get(F.col("lines"), i)), "\n")
    result = rows.join(drops, "row", "left").withColumn("lines", lines).withColumn("kept", kept)
    return result.select(
        "doc_id", F.when(F.col("drops").isNull(), F.col("text")).otherwise(joined).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped"),
        F.col("carried").dropFields("_").alias("carried") if carry else F.lit(None).alias("carried"))
