"""Text quality by a support vector machine on naive Bayes features.

The features are hashed indicators of single words, word pairs and runs of
three bytes.  Each is scaled by its log-count ratio between good and bad
texts, and a linear hinge-loss model is fitted on the scaled indicators by
dual coordinate descent (Wang and Manning, 2012; Hsieh et al., 2008).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from panelcast.llm.text import byte_blocks, mix64, row_of, text_column, word_hashes
from panelcast.session import ship_package

BUCKETS = 1 << 20
#: Runs of three bytes have their own 2**RUN_BITS buckets in the upper half.
RUN_BITS = 15
#: Texts of a block, each of which takes 2**RUN_BITS bytes while its runs are found.
BLOCK_TEXTS = 1000
#: Every fifth document by checksum of its id is held out from training.
FOLDS = 5
#: Labelled documents that a fit uses at most, chosen by hash of the id.
TRAINING_ROWS = 10_000


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; a missing id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS == 0


def indicators(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every distinct n-gram of a block of texts."""
    words, bounds = word_hashes(data, offsets)
    text = row_of(bounds)
    pairs = np.flatnonzero(text[1:] == text[:-1])
    linked = mix64(words[pairs] * np.uint64(3) + words[pairs + 1])
    sizes = np.maximum(np.diff(offsets) - 2, 0)
    byte_text = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(byte_text)) + np.repeat(offsets[:-1] - (np.cumsum(sizes) - sizes), sizes)
    wide = data.astype(np.uint32)
    runs = (wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(0x9E3779B1) >> np.uint32(
        32 - RUN_BITS)
    seen = np.zeros(len(sizes) << RUN_BITS, bool)
    seen[byte_text << RUN_BITS | runs[at]] = True
    run_text, runs = np.divmod(np.flatnonzero(seen), 1 << RUN_BITS)
    half = BUCKETS >> 1
    keys = np.concatenate([text << 20 | (words & np.uint64(half - 1)).astype(np.int64),
                           text[pairs] << 20 | (linked & np.uint64(half - 1)).astype(np.int64)])
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]]
    return np.concatenate([keys >> 20, run_text]), np.concatenate([keys & (half - 1), runs + half])


@dataclass(frozen=True)
class QualityModel:
    """Weight of each bucket, and the scale and offset from margin to score."""

    weights: np.ndarray
    scale: float
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1, higher for better texts."""
        margins = np.zeros(len(texts))
        for first, last, data, offsets in byte_blocks(texts, most=BLOCK_TEXTS):
            text, bucket = indicators(data, offsets)
            margins[first:last] = _margins(self.weights, text, bucket, last - first)
        return 1 / (1 + np.exp(-np.clip(self.scale * margins + self.offset, -30, 30)))


def _margins(weights: np.ndarray, text: np.ndarray, bucket: np.ndarray, count: int) -> np.ndarray:
    size = np.maximum(np.bincount(text, minlength=count), 1)
    return np.bincount(text, weights[bucket], minlength=count) / np.sqrt(size)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share among good and bad texts."""
    shares = []
    for wanted in (True, False):
        counts = np.ones(BUCKETS)
        for row, label in zip(rows, good):
            if label == wanted:
                counts[row] += 1  # a bucket occurs once in a row
        shares.append(np.log(counts / counts.sum()))
    return shares[0] - shares[1]


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0,
              passes: int = 12, seed: int = 5) -> np.ndarray:
    """Weights of a linear hinge-loss model, by dual coordinate descent.

    Both classes weigh the same in total, however many texts each has.
    """
    weights = np.zeros(BUCKETS)

    def values(row: np.ndarray) -> np.ndarray:
        return ratios[row] / np.sqrt(max(len(row), 1))

    norms = np.array([np.square(values(row)).sum() for row in rows]) + 1e-12
    signs = np.where(good, 1.0, -1.0)
    limits = cost * len(rows) / 2 / np.where(good, max(good.sum(), 1), max((~good).sum(), 1))
    duals = np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            value = values(rows[i])
            gradient = signs[i] * (weights[rows[i]] @ value) - 1
            dual = min(max(duals[i] - gradient / norms[i], 0.0), limits[i])
            if dual != duals[i]:
                weights[rows[i]] += (dual - duals[i]) * signs[i] * value
                duals[i] = dual
    return weights * ratios


def fit_scale(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Scale and offset that turn margins into probabilities (Platt, 1999)."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    line = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        slope = inputs.T @ (target - chance) - 1e-3 * line
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        line = line + np.linalg.solve(curve, slope)
    return float(line[0]), float(line[1])


def _indicator_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in byte_blocks(
                text_column(batch, "text"), most=BLOCK_TEXTS):
            text, bucket = indicators(data, offsets)
            order = np.lexsort((bucket, text))
            text, bucket = text[order], bucket[order]
            edges = np.searchsorted(text, np.arange(last - first + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(bucket.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first),
                 batch.column(1).slice(first, last - first), lists], ["doc_id", "quality", "buckets"])


def fit_quality(documents: DataFrame, labels: DataFrame,
                training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit the model on labelled documents outside the held-out fold.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is no
    label).  At most ``training_rows`` documents are used; every fifth of them
    sets the scale of the scores instead of the weights.
    """
    ship_package(documents.sparkSession)
    usable = labels.filter(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    sample = usable.select("doc_id", F.col("quality").cast("int")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = rows.select("doc_id", "quality", "text").mapInArrow(
        _indicator_rows, "doc_id long, quality int, buckets array<int>").toArrow()
    # Views of the Arrow data, in a fixed order: the driver holds it once.
    buckets = [part.values.to_numpy()[a:b] for part in found["buckets"].chunks
               for a, b in zip(part.offsets.to_numpy()[:-1], part.offsets.to_numpy()[1:])]
    order = np.argsort(found["doc_id"].to_numpy(), kind="stable")
    good, buckets = found["quality"].to_numpy()[order] == 1, [buckets[i] for i in order]
    scaled = np.arange(len(buckets)) % 5 == 4
    fitted = [row for row, other in zip(buckets, scaled) if not other]
    weights = fit_hinge(fitted, good[~scaled], log_count_ratios(fitted, good[~scaled]))
    margins = np.array([weights[row].sum() / np.sqrt(max(len(row), 1)) for row in buckets])
    scale, offset = fit_scale(margins[scaled], good[scaled]) if scaled.any() else (1.0, 0.0)
    return QualityModel(weights.astype(np.float32), scale, offset)


def quality_score(model: QualityModel) -> Callable[[Column], Column]:
    """A function that scores a text column."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores(texts.cast(pa.large_string()).fill_null("")))
    return score


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and quality ``score`` of every document, from its text alone.

    A null text is scored as an empty one, repeated rows alike; an empty table
    gives an empty result.  Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    ship_package(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"),
                            quality_score(model)(F.col("text")).alias("score"))
