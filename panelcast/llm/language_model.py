"""Score texts with an n-gram model that runs as a weighted backoff automaton.

Every n-gram of the training texts counts, however rare.  The counts stay
distributed: texts are taken in blocks, each block sends the hashes of its
n-grams to the parts that count them, and gets back how often each occurs in
all training texts.  From these a block builds the part of the automaton that
its texts can reach.

States are contexts, that is n-grams seen in training.  An arc reads a word and
carries its probability after the context: half from the context's own counts,
half from the context without its first word.  Where a context never preceded a
word, a failure arc halves the probability and drops the first word.  So the
probabilities of all words after any context add up to one (interpolation with
fixed weights: Jelinek and Mercer, 1980).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from panelcast.llm.text import byte_blocks, mix64, row_of, text_column, word_hashes
from panelcast.session import ship_package

#: Bytes of text in a block.
BLOCK_BYTES = 1 << 23
#: Bytes of text whose n-grams, about, one part counts.
PART_BYTES = 1 << 24
_END = np.uint64(0x5851F42D4C957F2D)
_HALF = float(np.log10(0.5))
#: Bytes of a hash within its part.  As parts are bounded, two of a part's n-grams
#: share one about once in 200,000, whatever the size of the corpus.
_KEY_BYTES = 5


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block with an end token after each text, and text bounds."""
    words, bounds = word_hashes(data, offsets)
    return (np.insert(words, bounds[1:], _END),
            bounds + np.arange(len(bounds)))


def pack(values: np.ndarray, width: int = 8) -> bytes:
    """The low ``width`` bytes of whole numbers, compressed, after how many there are.

    All lowest bytes come first, then all next ones, so the zeros stand together.
    """
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: pa.Scalar, width: int = 8) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    buffer = packed.as_buffer()
    count = int.from_bytes(buffer[:8].to_pybytes(), "little")
    planes = np.frombuffer(pa.decompress(buffer[8:], count * width, "zstd"), np.uint8).reshape(width, count)
    values = np.zeros((count, 8), np.uint8)
    values[:, :width] = planes.T
    return values.view("<u8")[:, 0]


class BlockNgrams:
    """The distinct n-grams of a block of texts, by order.

    ``keys`` holds their sorted hashes; ``numbers`` the place among these of the
    n-gram that ends at each token, or -1 where a text has too few words before.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        parts = [token_hashes(data, offsets) for _, _, data, offsets in byte_blocks(texts)]
        tokens = np.concatenate([words for words, _ in parts] or [np.empty(0, np.uint64)])
        self.sizes = np.concatenate([np.diff(bounds) for _, bounds in parts] or [np.empty(0, np.int64)])
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.keys, self.numbers, hashes = [], [], tokens
        for n in range(order):
            if n:
                hashes = mix64(np.concatenate([hashes[:1], hashes[:-1]]) * np.uint64(2 * n + 1) + tokens)
            full = place >= n
            keys, found = np.unique(hashes[full], return_inverse=True)
            numbers = np.full(len(tokens), -1)
            numbers[full] = found
            self.keys.append(keys)
            self.numbers.append(numbers)

    def by_part(self, bits: int) -> Iterator[tuple[int, int, slice]]:
        """Part, order and places of the n-grams that the part counts.

        The first ``bits`` bits of a hash choose among the parts of an order.
        """
        begins = np.arange(1 << bits, dtype=np.uint64) * np.uint64((1 << 64 - bits) % (1 << 64))
        for n, keys in enumerate(self.keys):
            edges = np.append(np.searchsorted(keys, begins), len(keys))
            for number in np.flatnonzero(np.diff(edges)).tolist():
                yield (n << bits) + number, n, slice(edges[number], edges[number + 1])


def _texts(rows: pa.Table) -> pa.Array:
    return rows["text"].combine_chunks().cast(pa.large_string()).fill_null("")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in byte_blocks(text_column(batch, "text"), BLOCK_BYTES):
            words, counts = np.unique(token_hashes(data, offsets)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])


def _send_block(order: int, bits: int, rows: pa.Table) -> pa.Table:
    """The n-grams of a block with their training counts, a row for each part."""
    ngrams = BlockNgrams(_texts(rows), order)
    learn = rows["learn"].to_numpy()[ngrams.text]
    counts = [np.bincount(numbers[learn & (numbers >= 0)], minlength=len(keys))
              for keys, numbers in zip(ngrams.keys, ngrams.numbers)]
    # Sorted hashes are sent as their differences, which are small.
    short = [(keys << np.uint64(bits)) >> np.uint64(64 - 8 * _KEY_BYTES) for keys in ngrams.keys]
    parts, keys, sums = zip(*[
        (part, pack(np.diff(short[n][places], prepend=np.uint64(0)), _KEY_BYTES), pack(counts[n][places]))
        for part, n, places in ngrams.by_part(bits)])
    return pa.table({"block": [rows["block"][0].as_py()] * len(parts), "part": pa.array(parts, pa.int32()),
                     "keys": pa.array(keys, pa.binary()), "counts": pa.array(sums, pa.binary())})


def _add_counts(rows: pa.Table) -> pa.Table:
    """Each block's n-grams with their counts in all blocks, in the order sent."""
    keys = [np.cumsum(unpack(value, _KEY_BYTES)) for value in rows["keys"]]
    counts = [unpack(value) for value in rows["counts"]]
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(places, np.concatenate(counts), minlength=len(distinct)).astype(np.int64)
    edges = np.cumsum([len(part) for part in keys])[:-1]
    answers = [pack(part) for part in np.split(totals[places], edges)]
    return pa.table({"block": rows["block"], "part": rows["part"], "counts": pa.array(answers, pa.binary())})


class BackoffAutomaton:
    """The states and arcs that the texts of a block can reach.

    ``counts`` holds the training count of every n-gram of the block, by order.
    """

    def __init__(self, ngrams: BlockNgrams, counts: list[np.ndarray], tokens: int, vocabulary: int) -> None:
        self.start = (counts[0] + 0.5) / (tokens + 0.5 * (vocabulary + 1))
        arcs = [self.start]
        for n in range(1, len(counts)):
            # Any place where the n-gram ends shows its context and its last words.
            place = np.zeros(len(counts[n]), np.int64)
            full = np.flatnonzero(ngrams.numbers[n] >= 0)
            place[ngrams.numbers[n][full]] = full
            context = counts[n - 1][ngrams.numbers[n - 1][place - 1]]
            shorter = arcs[n - 1][ngrams.numbers[n - 1][place]]
            arcs.append(0.5 * counts[n] / np.maximum(context, 1) + 0.5 * shorter)
        #: By length of the context: log10 of the arc to each n-gram, 0 where training lacks the n-gram.
        self.arcs = [np.log10(self.start).tolist()] + [
            np.where(count > 0, np.log10(arc), 0.0).tolist() for arc, count in zip(arcs[1:], counts[1:])]
        self.known = (counts[0] > 0).tolist()

    def walk(self, steps: list[tuple[int, ...]]) -> list[float]:
        """Log10 probability of each token of a text.

        A step holds, by order, the numbers of the n-grams that end at the token.
        The state is the number of words before it that form a context.
        """
        arcs, known, longest, state, found = self.arcs, self.known, len(self.arcs) - 1, 0, []
        for step in steps:
            weight = 0.0
            while state and not arcs[state][step[state]]:  # the failure arc
                weight += _HALF
                state -= 1
            found.append(weight + arcs[state][step[state]])
            # The n-gram just read is the next context, without its first word if it is too long.
            state = min(state + 1, longest) if known[step[0]] else 0
        return found


def _score_block(order: int, bits: int, tokens: int, vocabulary: int,
                 texts: pa.Table, answers: pa.Table) -> pa.Table:
    column = _texts(texts)
    ngrams = BlockNgrams(column, order)
    counts = [np.zeros(len(keys), np.int64) for keys in ngrams.keys]
    answered = dict(zip(answers["part"].to_pylist(), answers["counts"]))
    for part, n, places in ngrams.by_part(bits):
        counts[n][places] = unpack(answered[part])
    automaton = BackoffAutomaton(ngrams, counts, tokens, vocabulary)
    edges = np.concatenate([[0], np.cumsum(ngrams.sizes)]).tolist()
    scores = [sum(automaton.walk(list(zip(*[numbers[a:b].tolist() for numbers in ngrams.numbers]))))
              for a, b in zip(edges[:-1], edges[1:])]
    size, words = len(column), ngrams.numbers[0]
    return pa.table({
        "doc_id": texts["doc_id"], "n_tokens": ngrams.sizes,
        "n_known": np.bincount(ngrams.text, counts[0][words] > 0, minlength=size).astype(np.int64),
        "base_score": np.bincount(ngrams.text, np.log10(automaton.start)[words], minlength=size),
        "score": pa.array(scores, pa.float64())})


def score_texts(documents: DataFrame, learn: Column, order: int = 3) -> DataFrame:
    """Log10 probability of every text under a model of the texts where ``learn`` holds.

    Tokens are words with A-Z lower-cased, then one end token.  Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words with half a count added to
    each, and to one unseen word) and ``score`` (the n-gram model).

    A null text is scored as an empty one, which has only the end token.  A
    null ``learn`` means false; without any training text every token is
    unseen.  Repeated rows count and score as often as they occur; an empty
    table gives an empty result.  Columns other than ``doc_id``, ``text`` and
    those in ``learn`` are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = (size // PART_BYTES).bit_length()
    words = rows.filter("learn").select("text").mapInArrow(_count_words, "word long, count long")
    tokens, vocabulary = words.groupBy("word").agg(F.sum("count").alias("count")).agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()

    def send(block: pa.Table) -> pa.Table:
        return _send_block(order, bits, block)

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(order, bits, tokens, vocabulary, texts, counts)

    # Both uses of the blocks read the same shuffle of the texts.
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1))
    blocks = rows.withColumn("block", block).groupBy("block")
    counts = blocks.applyInArrow(send, "block long, part int, keys binary, counts binary").groupBy(
        "part").applyInArrow(_add_counts, "block long, part int, counts binary")
    scored = blocks.cogroup(counts.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
