"""Near-duplicate texts by SimHash fingerprints under a Golay code.

Two fingerprints are linked when they differ in at most two bits.  Comparing
all of them is not an option, so a fingerprint is cut into segments of 23, 23
and 18 bits.  Two wrong bits leave at least one segment intact (pigeonhole),
and another segment is matched through the perfect binary (23, 12) Golay code:
it is decoded to every codeword within four bits.  Segments up to two bits
apart share such a codeword, since the segment half-way between them has a
codeword within three bits.  The intact segment together with a codeword's
index is a join key of 30 or 35 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.text import byte_blocks, text_column
from panelcast.session import materialize, new_run_dir, ship_package

MAX_BITS = 2
#: Fingerprints that share a key are compared pair by pair up to this number.
PAIRWISE = 48
#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the Golay code.
_GENERATOR = 0b101011100011


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """Unsigned XXH64 (seed 42) of each run of words, A-Z lower-cased."""
    tokens = text.lower().split()
    if not tokens:
        return []
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        return [xxhash.xxh64_intdigest(joined, 42)]
    stops = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = [0, *stops[:len(tokens) - words].tolist()]
    ends = (stops[words - 1:] - 1).tolist()
    return list(map(xxhash.xxh64_intdigest, map(joined.__getitem__, map(slice, starts, ends)),
                    repeat(42)))


def fingerprints(texts: pa.Array, words: int) -> np.ndarray:
    """SimHash fingerprint of each text: a bit is set if set in over half the hashes."""
    result = np.zeros(len(texts), np.uint64)
    weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
    for first, _, data, offsets in byte_blocks(texts):
        raw = data.tobytes()
        for i in range(len(offsets) - 1):
            hashes = np.array(shingle_hashes(raw[offsets[i]:offsets[i + 1]], words), np.uint64)
            if len(hashes):
                bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                     bitorder="little")
                votes = bits.sum(axis=0, dtype=np.int64)
                result[first + i] = weights[2 * votes > len(hashes)].sum(dtype=np.uint64)
    return result


def simhash_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit long) of every document.

    Texts with fewer words than a shingle are hashed whole; a null text or one
    without words has fingerprint 0.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = fingerprints(text_column(batch, "text"), shingle_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, fingerprint long")


@lru_cache(1)
def _errors() -> np.ndarray:
    """For each syndrome, the up to six error patterns of at most four bits."""
    remainder = [1 << i for i in range(23)]
    for i in range(11, 23):
        value = 1 << i
        for bit in range(i, 10, -1):
            if value >> bit & 1:
                value ^= _GENERATOR << (bit - 11)
        remainder[i] = value
    table: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            syndrome = pattern = 0
            for place in places:
                syndrome ^= remainder[place]
                pattern |= 1 << place
            table[syndrome].append(pattern)
    return np.array([row + [-1] * (6 - len(row)) for row in table], np.int64)


@lru_cache(1)
def _syndromes() -> np.ndarray:
    """The syndrome of every 23-bit word."""
    word = np.arange(1 << 23, dtype=np.int32)
    for bit in range(22, 10, -1):
        word = np.where(word >> bit & 1, word ^ (_GENERATOR << (bit - 11)), word)
    return word.astype(np.int16)


def codeword_indices(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and 12-bit indices of all codewords within four bits of 23-bit segments."""
    errors = _errors()[_syndromes()[segments]]
    rows, columns = np.nonzero(errors >= 0)
    return rows, (segments[rows] ^ errors[rows, columns]) >> 11


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and keys; fingerprints at most two bits apart share one of them."""
    values = prints.view(np.uint64)
    low = (values & np.uint64((1 << 23) - 1)).astype(np.int64)
    middle = (values >> np.uint64(23) & np.uint64((1 << 23) - 1)).astype(np.int64)
    high = (values >> np.uint64(46)).astype(np.int64)
    rows, keys = [], []
    for kind, (intact, decoded) in enumerate(((low, middle), (middle, low), (high, low))):
        row, index = codeword_indices(decoded)
        rows.append(row)
        keys.append((kind << 40) | (intact[row] << 12) | index)
    return np.concatenate(rows), np.concatenate(keys)


def _keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(1).to_numpy()
        rows, keys = candidate_keys(prints)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys), batch.column(0).take(pa.array(rows)), pa.array(prints[rows])],
            ["key", "doc_id", "fingerprint"])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the ids of fingerprints at most two bits apart.

    ``prints`` has one row per fingerprint with a ``doc_id``.  Fingerprints
    that share a key are joined and verified, as long as at most ``PAIRWISE``
    of them do.  A larger group, such as thousands of slightly different
    copies, gets an equally exact treatment without pairs: two fingerprints
    differ in at most two bits exactly if some value differs from each in at
    most one, so each is linked to the first one at every such value.
    """
    spark = prints.sparkSession
    folder = new_run_dir(spark, "simhash-keys")
    keys = materialize(prints.select("doc_id", "fingerprint").mapInArrow(
        _keys_of, "key long, doc_id long, fingerprint long"), folder)
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = keys.join(sizes, "key")
    few = shared.filter(F.col("size") <= PAIRWISE)
    left = few.select("key", F.col("doc_id").alias("a"), F.col("fingerprint").alias("x"))
    right = few.select("key", F.col("doc_id").alias("b"), F.col("fingerprint").alias("y"))
    pairs = left.join(right, "key").filter(
        (F.col("x") < F.col("y")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= MAX_BITS))
    many = shared.filter(F.col("size") > PAIRWISE).select("doc_id", "fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63))
                                              for b in range(64)))
    near = many.select("doc_id", F.explode(F.transform(
        flips, lambda flip: flip.bitwiseXOR(F.col("fingerprint")))).alias("value"))
    first = near.groupBy("value").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    stars = near.join(first.filter("first < last"), "value").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b")).filter("a <> b")
    return pairs.select("a", "b").union(stars).distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest id of the group.  Equal fingerprints are
    merged first, so a group of any number of equal texts costs one
    fingerprint.  Rows with a null id keep their fingerprint and get the group
    of it (null if nobody else is in it); repeated rows are returned as often
    as they occur; an empty table gives an empty result.  Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    prints = materialize(simhash_fingerprints(documents, shingle_words),
                         new_run_dir(spark, "simhash-prints"))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    distinct = materialize(distinct, new_run_dir(spark, "simhash-distinct"))
    groups = connected_components(fingerprint_links(distinct.filter("doc_id IS NOT NULL")))
    named = distinct.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
