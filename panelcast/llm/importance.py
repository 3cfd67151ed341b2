"""Draw documents that resemble target texts (importance resampling).

Texts become counts of hashed words and word pairs.  A bucket's gain is the log
ratio of its share in the target texts to its share in the corpus; documents
with a high mean gain are likelier to be drawn, by adding Gumbel noise to it and
taking the highest sums (Xie et al., 2023).

The texts of a batch are joined with a separator between them, so one pass of
one pattern finds all words.  The offsets of the documents tell which word
belongs to which, and pairs across a border are masked before counting.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panelcast.llm.text import byte_blocks, text_column
from panelcast.operators.ranking import number_in_order
from panelcast.session import materialize, new_run_dir, ship_package

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
DRAWN_PERCENT = 25
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Which byte values the pattern takes.
_IN_WORD = np.array([_WORD.match(bytes([value])) is not None for value in range(256)])
#: Words handled at a time, which bounds memory for very long texts.
_STEP = 1 << 18


def hashed_features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Document number and bucket of every word and word pair of a block of texts."""
    # A separator, byte 0, goes between texts and moves each by its number.
    joined = np.insert(data, offsets[1:-1], 0).tobytes().lower()
    begins = offsets[:-1] + np.arange(len(offsets) - 1)
    solid = np.concatenate([[False], _IN_WORD[np.frombuffer(joined, np.uint8)]])
    starts = np.flatnonzero(solid[1:] & ~solid[:-1])
    owner = np.searchsorted(begins, starts, "right") - 1
    last_document, last_hash = -1, 0
    for first in range(0, len(starts), _STEP):
        document = owner[first:first + _STEP]
        stop = starts[first + _STEP] if first + _STEP < len(starts) else len(joined)
        words = _WORD.findall(joined, starts[first], stop)
        hashes = list(map(crc32, words))
        # The checksum of a pair goes on from that of its first word and a space.
        spaced = map(crc32, repeat(b" "), [last_hash, *hashes[:-1]])
        pairs = np.array(list(map(crc32, words, spaced)), np.int64)
        inside = document == np.concatenate([[last_document], document[:-1]])
        yield (np.concatenate([document, document[inside]]),
               np.concatenate([np.array(hashes, np.int64), pairs[inside]]) % BUCKETS)
        last_document, last_hash = document[-1], hashes[-1]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, data, offsets in byte_blocks(text_column(batch, "text")):
            for _, bucket in hashed_features(data, offsets):
                counts += np.bincount(bucket, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "count"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    ship_package(texts.sparkSession)
    parts = texts.select("text").mapInArrow(_count_batches, "bucket long, count long")
    found = parts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["count"].to_numpy()
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and the corpus."""
    above = (target + 1.0) * (corpus.sum() + float(BUCKETS))
    below = (corpus + 1.0) * (target.sum() + float(BUCKETS))
    return np.floor(1000 * np.log(above / below)).astype(np.int64)


def _weigh_batches(gains: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in byte_blocks(text_column(batch, "text")):
                size = last - first
                counts, sums = np.zeros(size, np.int64), np.zeros(size, np.int64)
                for document, bucket in hashed_features(data, offsets):
                    counts += np.bincount(document, minlength=size)
                    # Whole numbers far below 2**53, so doubles add them exactly.
                    sums += np.bincount(document, gains[bucket], minlength=size).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, size), pa.array(counts),
                     pa.array(sums // np.maximum(counts, 1))], ["doc_id", "n_features", "weight"])
    return run


def resample(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT,
             seed: int = 7) -> DataFrame:
    """Weight and score of every document, and the place of those drawn.

    Both tables have ``text``, ``documents`` also ``doc_id``.  Returns
    ``doc_id``, ``n_features``, ``weight`` (mean gain of the document's
    features), ``score`` (the weight with noise from ``seed`` and the id) and
    ``rank``: 1, 2, 3, ... for the ``percent`` highest scores among documents of
    at least 20 words, ties to the smaller id, and null for all others.

    A null text has no words and a document without any has weight 0.  A null
    id counts as an empty one in the noise and comes after all others in ties.
    Repeated rows have equal scores and can each be drawn.  An empty table gives
    an empty result, an empty target favours rare features.  Other columns are
    ignored.
    """
    ship_package(documents.sparkSession)
    gains = bucket_gains(bucket_counts(target), bucket_counts(documents))
    weighed = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _weigh_batches(gains), "doc_id long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    # A text of n words has 2n - 1 features.
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn(
        "short", F.col("n_features") < 2 * LEAST_WORDS - 1)
    # Sorting reads its input twice, so the texts are weighed before.
    scored = materialize(scored, new_run_dir(documents.sparkSession, "weighed-texts"))
    ranked = number_in_order(scored, [F.col("short"), F.desc("score"), F.col("doc_id").asc_nulls_last()], "rank")
    drawn = percent * ranked.filter(~F.col("short")).count() // 100
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(~F.col("short") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))
