"""Find secrets in texts: known forms by pattern, unknown ones by their letters.

Random strings follow other characters than ordinary identifiers do.  Two
first-order Markov models of characters, one learned from random strings and
one from the short identifiers and words of the corpus, give each long string
two probabilities; it counts as a secret if the log ratio is high enough.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from panelcast.llm.text import byte_blocks, text_column
from panelcast.session import ship_package

_FLAGS = re.ASCII | re.IGNORECASE
#: Kinds of known secrets, each with its pattern, the group that is measured and its least length.
KNOWN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", _FLAGS), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
RANDOM = "random"
#: Strings of fewer characters are ordinary identifiers to the models, longer ones are judged.
LEAST_LENGTH = 16
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST_LENGTH)
#: One long string in a million is expected to be a secret without a known form.
LEAST_RATIO = float(np.log(1e6))
#: Random strings of each form that the models learn from.
RANDOM_STRINGS = 4_000

#: Characters by class: 0 ends a string, the others are letters, digits and + / _ = -.
_CLASS = np.zeros(256, np.uint8)
_CLASS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = np.arange(1, 68)
_CLASSES = 68
#: Steps that the overall frequency of characters counts for.
_PRIOR = 10


def random_strings(spark: SparkSession, count: int = RANDOM_STRINGS) -> DataFrame:
    """Samples of random strings: digests as lower- and upper-case hex and as base 64."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    forms = F.array(digest, F.upper(digest), F.rtrim(F.base64(F.unhex(digest)), F.lit("=")))
    return spark.range(count).select(F.explode(forms).alias("text"))


def _count_steps(shortest: int, longest: int) -> Callable:
    """Count steps between characters within strings of ``shortest`` to ``longest`` characters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CLASSES ** 2, np.int64)
        for batch in batches:
            for _, _, data, offsets in byte_blocks(text_column(batch, "text")):
                classes = np.insert(_CLASS[data], offsets, 0).astype(np.int64)
                ends = np.flatnonzero(classes == 0)
                sizes = np.diff(ends) - 1
                fits = np.repeat((sizes >= shortest) & (sizes <= longest), sizes + 1)
                steps = classes[:-1] * _CLASSES + classes[1:]
                counts += np.bincount(steps[fits], minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["step", "count"])
    return run


def step_chances(texts: DataFrame, shortest: int = 1, longest: int = 1 << 40) -> np.ndarray:
    """Log probability of each next character, learned from the strings of all texts.

    Steps from rare characters lean on how frequent the next character is anywhere.
    """
    steps = texts.select("text").mapInArrow(_count_steps(shortest, longest), "step long, count long")
    found = steps.groupBy("step").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_CLASSES ** 2)
    counts[found["step"].to_numpy()] = found["count"].to_numpy()
    counts = counts.reshape(_CLASSES, _CLASSES)
    anywhere = (counts.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * _CLASSES)
    return np.log((counts + _PRIOR * anywhere) / (counts.sum(axis=1, keepdims=True) + _PRIOR))


@dataclass(frozen=True)
class SecretModel:
    """Log ratio of each step between characters in random and in ordinary strings."""

    ratios: np.ndarray

    def ratio(self, text: str) -> float:
        """Log-likelihood ratio of a string; above zero it looks random."""
        classes = _CLASS[np.frombuffer(text.encode("ascii"), np.uint8)]
        return float(self.ratios[0, classes[0]] + self.ratios[classes[:-1], classes[1:]].sum())

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """Start, kind number and end of every secret in a text, in order."""
        found = []
        for kind, (pattern, group, least) in enumerate(KNOWN.values()):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text)
                      if m.end(group) - m.start(group) >= least]
        found.sort()
        known, at, reached = found.copy(), 0, 0
        for match in _CANDIDATE.finditer(text):
            while at < len(known) and known[at][0] < match.end():
                reached = max(reached, known[at][2])
                at += 1
            if reached <= match.start() and self.ratio(match.group()) >= LEAST_RATIO:
                found.append((match.start(), len(KNOWN), match.end()))
        return sorted(found)


def fit_secret_model(ordinary: DataFrame, random: DataFrame) -> SecretModel:
    """Learn the two models from the short strings of ``ordinary`` and all of ``random``.

    Both tables have ``text``.  Strings long enough to be judged are no samples
    of ordinary ones, so secrets in the texts don't teach the model.
    """
    ship_package(ordinary.sparkSession)
    return SecretModel(step_chances(random) - step_chances(ordinary, longest=LEAST_LENGTH - 1))


def _find_batches(model: SecretModel) -> Callable:
    names = [*KNOWN, RANDOM]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": names[kind], "start": start, "end": end}
                      for start, kind, end in model.spans(text.as_py())]
                     for text in text_column(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "spans"])
    return run


def find_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: kind, start and end of each secret.

    Kinds are ``assign`` (a value given to a name like ``password``), ``access``
    (an access key id), ``hex`` (a long run of hexadecimal digits) and
    ``random`` (another long string that looks random and touches none of the
    others).  Positions count code points, the end is exclusive; spans are
    ordered by start, then kind.

    A null text is an empty one and has no spans.  Repeated rows each give their
    row, an empty table an empty result; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _find_batches(model), "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
