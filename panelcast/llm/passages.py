"""Passages that documents share, found by chaining matching word runs.

Some runs of words of every text serve as seeds.  Seeds are joined across
documents; the matches of two documents are chained in order with a cost for
gaps, the best chain so far being kept in a Fenwick tree; and each chain is
aligned word by word between all its matches, and cut into passages where too
few words agree.
A seed, or two in a row, link their documents to the one with the smallest id
that has them, so a passage in thousands of documents costs thousands of
matches, not millions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from panelcast.llm.text import byte_blocks, mix64, row_of, text_column, word_hashes
from panelcast.session import materialize, new_run_dir, ship_package

SEED_WORDS = 8
#: In any run of this many seeds at least one is used.
WINDOW = 16
MIN_WORDS = 50
MIN_IDENTITY = 0.8
#: Words before a chain's first match and after its last that are aligned too.
MARGIN = 96
_GAP_COST = 0.1
#: Of longer gaps within a chain, only the words next to its matches are aligned.
_LONGEST_GAP = 200


def seeds(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word position and hash of the seeds of a block of texts.

    A seed is used if its hash is the least of a window, so equal passages get
    equal seeds wherever they stand.  Two used seeds in a row make a seed too, at
    the place of the first: where a passage joins sentences that earlier texts
    hold singly, it still links the texts that hold both.
    """
    count = len(words) - SEED_WORDS + 1
    text = row_of(bounds)
    if count < 1:
        return (np.empty(0, np.int64),) * 3
    runs = np.zeros(count, np.uint64)
    for i in range(SEED_WORDS):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + words[i:i + count]
    runs = mix64(runs)
    whole = text[:count] == text[SEED_WORDS - 1:]
    ranked = np.where(whole, runs, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded = np.concatenate([ranked, np.full(WINDOW - 1, 0xFFFFFFFFFFFFFFFF, np.uint64)])
    least = np.lib.stride_tricks.sliding_window_view(padded, WINDOW).argmin(axis=1)
    used = np.unique(np.arange(count) + least)
    used = used[used < count]
    used = used[whole[used]]
    in_a_row = text[used[1:]] == text[used[:-1]]
    first, second = used[:-1][in_a_row], used[1:][in_a_row]
    hashes = np.concatenate([runs[used], mix64(runs[first] * np.uint64(0xD6E8FEB86659FD93) + runs[second])])
    used = np.concatenate([used, first])
    # A seed that a text repeats is used once, at its first place.
    order = np.lexsort((used, hashes, text[used]))
    used, hashes = used[order], hashes[order]
    again = (hashes[1:] == hashes[:-1]) & (text[used[1:]] == text[used[:-1]])
    kept = np.concatenate([[True], ~again])[:len(used)]
    used, hashes = used[kept], hashes[kept]
    return text[used], used - bounds[text[used]], hashes


def _seed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, data, offsets in byte_blocks(text_column(batch, "text")):
            text, position, run = seeds(*word_hashes(data, offsets))
            yield pa.RecordBatch.from_arrays(
                [pa.array(run.view(np.int64)), batch.column(0).take(pa.array(text + first)),
                 pa.array(position.astype(np.int32))], ["seed", "doc_id", "position"])


def best_chains(here: list[int], there: list[int]) -> list[tuple[list[int], list[int]]]:
    """Chains of matches that rise in both texts, as positions in either text.

    A chain scores a point per match less a cost for the words between them.
    The cost splits into a part of either match, so the best predecessor is a
    prefix maximum over positions in the other text: a Fenwick tree holds it.
    """
    ranks = {position: i + 1 for i, position in enumerate(sorted(set(there)))}
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(ranks) + 1)
    order = sorted(range(len(here)), key=lambda i: (here[i], -there[i]))
    score, before = [0.0] * len(here), [-1] * len(here)
    for i in order:
        place = _GAP_COST * (here[i] + there[i]) / SEED_WORDS
        best, at = (-1e18, -1), ranks[there[i]] - 1
        while at > 0:
            best = max(best, tree[at])
            at &= at - 1
        score[i] = 1.0
        if best[0] - place > 0:
            score[i], before[i] = 1.0 + best[0] - place, best[1]
        entry, at = (score[i] + place, i), ranks[there[i]]
        while at < len(tree):
            tree[at] = max(tree[at], entry)
            at += at & -at
    chains, used = [], set()
    for i in sorted(range(len(here)), key=lambda i: -score[i]):
        if i not in used:
            chain = [i]
            while before[chain[-1]] >= 0 and before[chain[-1]] not in used:
                chain.append(before[chain[-1]])
            used.update(chain)
            chain.reverse()
            chains.append(([here[k] for k in chain], [there[k] for k in chain]))
    return chains


def _chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["chain", "doc_id", "other_id", "places", "other_places"]
    types = [pa.int64()] * 3 + [pa.list_(pa.int32())] * 2
    for batch in batches:
        rows = []
        for doc, matches in zip(batch["doc_id"].to_pylist(), batch["matches"].to_pylist()):
            by_other: dict[int, tuple[list[int], list[int]]] = {}
            for match in matches:
                here, there = by_other.setdefault(match["other_id"], ([], []))
                here.append(match["position"])
                there.append(match["other_position"])
            for other, (here, there) in by_other.items():
                rows += [(hash((doc, other, *places, *others)), doc, other, places, others)
                         for places, others in best_chains(here, there)]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*rows) if rows else [[]] * 5, types)], names)


def common_words(one: np.ndarray, other: np.ndarray) -> tuple[list[int], list[int]]:
    """Positions in both texts of a longest common subsequence of their words.

    Equal ends are matched at once.  For the rest, each row of the usual table
    is one integer whose clear bits tell where the length goes up.
    """
    size = min(len(one), len(other))
    differs = np.flatnonzero(one[:size] != other[:size])
    head = int(differs[0]) if len(differs) else size
    size -= head
    differs = np.flatnonzero(one[len(one) - size:] != other[len(other) - size:])
    tail = size - 1 - int(differs[-1]) if len(differs) else size
    here, there = list(range(head)), list(range(head))
    places: dict[int, int] = {}
    for i, word in enumerate(one[head:len(one) - tail].tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(one) - tail - head) - 1
    kept, rows = [], [full]
    for j, word in enumerate(other[head:len(other) - tail].tolist()):
        if word in places:
            both = rows[-1] & places[word]
            rows.append((rows[-1] + both | rows[-1] - both) & full)
            kept.append(j)
    i, row, pairs = full.bit_length(), len(kept), []
    while i and row:
        if rows[row] >> i - 1 & 1:
            i -= 1
        else:
            row -= 1
            if rows[row] >> i - 1 & 1:
                i -= 1
                pairs.append((head + i, head + kept[row]))
    here += [i for i, _ in reversed(pairs)] + list(range(len(one) - tail, len(one)))
    there += [j for _, j in reversed(pairs)] + list(range(len(other) - tail, len(other)))
    return here, there


def align(one: np.ndarray, other: np.ndarray, places: list[int],
          other_places: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of equal words, aligned before, between and after the matches of a chain."""
    here, there = [], []
    cuts, other_cuts = [0, *places, len(one)], [0, *other_places, len(other)]
    parts = []
    for a, b, c, d in zip(cuts, cuts[1:], other_cuts, other_cuts[1:]):
        if max(b - a, d - c) > _LONGEST_GAP:
            near, other_near = min(MARGIN, (b - a) // 2), min(MARGIN, (d - c) // 2)
            parts += [(a, a + near, c, c + other_near), (b - near, b, d - other_near, d)]
        else:
            parts.append((a, b, c, d))
    for a, b, c, d in parts:
        left, right = common_words(one[a:b], other[c:d])
        here += [a + i for i in left]
        there += [c + j for j in right]
    return np.array(here, np.int64), np.array(there, np.int64)


def passages_of(here: np.ndarray, there: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """Bounds in both texts, and identity, of the passages among aligned words.

    The longest part with enough equal words is a passage, without ends that
    have more differences than equal words; what lies before and after it is
    searched in the same way.
    """
    found, open_parts = [], [(0, len(here))]
    while open_parts:
        begin, end = open_parts.pop()
        if end - begin < MIN_IDENTITY * MIN_WORDS:
            continue
        i, j = here[begin:end], there[begin:end]
        gaps = np.concatenate([[0], np.cumsum(np.maximum(np.diff(i), np.diff(j)) - 1)])
        count = np.arange(end - begin)
        # A part from s to e is good enough if balance[s] <= balance[e] + 1.
        balance = count - gaps * (MIN_IDENTITY / (1 - MIN_IDENTITY))
        start = np.searchsorted(-np.minimum.accumulate(balance), -(balance + 1 + 1e-6))
        last = int(np.argmax((count + gaps) - (count + gaps)[start]))
        first = int(start[last])
        score = (count - 2 * gaps)[first:last + 1]
        rise = score - np.minimum.accumulate(score)
        stop = int(np.argmax(rise))
        core = first + int(np.argmin(score[:stop + 1])), first + stop
        for s, e in (core, (first, last)):
            sizes = int(i[e] - i[s]) + 1, int(j[e] - j[s]) + 1
            identity = (e - s + 1) / max(sizes)
            if min(sizes) >= MIN_WORDS and identity >= MIN_IDENTITY:
                found.append((int(i[s]), int(i[e]) + 1, int(j[s]), int(j[e]) + 1, identity))
                break
        else:
            if last - first + 1 + gaps[last] - gaps[first] < MIN_WORDS:
                continue
        open_parts += [(begin, begin + s), (begin + e + 1, end)]
    return found


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the words around each requested part of a text."""
    for batch in batches:
        texts, asked = text_column(batch, "text"), batch["parts"].to_pylist()
        for first, last, data, offsets in byte_blocks(texts):
            words, bounds = word_hashes(data, offsets)
            short = (words >> np.uint64(32)).astype(np.uint32)
            chains, sides, starts, slices = [], [], [], []
            for i in range(first, last):
                own = short[bounds[i - first]:bounds[i - first + 1]]
                for part in asked[i]:
                    begin = max(part["first"] - MARGIN, 0)
                    chains.append(part["chain"])
                    sides.append(part["side"])
                    starts.append(begin)
                    slices.append(own[begin:part["last"] + SEED_WORDS + MARGIN].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(chains, pa.int64()), pa.array(sides, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(slices, pa.binary())],
                ["chain", "side", "start", "words"])


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            one, other = np.frombuffer(row["words"], np.uint32), np.frombuffer(row["other_words"], np.uint32)
            start, other_start = row["start"], row["other_start"]
            here, there = align(one, other, [place - start for place in row["places"]],
                                [place - other_start for place in row["other_places"]])
            found += [(row["doc_id"], start + a, start + b, row["other_id"], other_start + c,
                       other_start + d, identity) for a, b, c, d, identity in passages_of(here, there)]
        columns = zip(*found) if found else [[]] * 7
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 6 + [pa.float64()])],
            ["doc_id", "first_word", "end_word", "other_id", "other_first_word", "other_end_word",
             "identity"])


def shared_passages(documents: DataFrame) -> DataFrame:
    """Passages of at least 50 words that a document shares with an earlier one.

    Returns ``doc_id``, the passage's ``first_word`` and ``end_word`` (words are
    counted from 0, A-Z lower-cased), the same for ``other_id``, the smallest id
    that shares it, and ``identity``, the share of equal words (0.8 or more).
    A passage that a text repeats is reported at its first place.

    Null and short texts have no passages.  Rows without an id are left out,
    rows that share an id are not compared with each other, and repeated rows
    do not repeat results.  An empty table gives an empty result; columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = materialize(texts.mapInArrow(
        _seed_batches, "seed long, doc_id long, position int"), new_run_dir(spark, "seeds"))
    place = F.struct("doc_id", "position")
    shared = runs.groupBy("seed").agg(F.min(place).alias("other"), F.max("doc_id").alias("last"))
    shared = shared.filter("other.doc_id < last").select(
        "seed", F.col("other.doc_id").alias("other_id"), F.col("other.position").alias("other_position"))
    matches = runs.join(shared, "seed").filter("doc_id <> other_id")
    by_document = matches.groupBy("doc_id").agg(F.collect_set(F.struct(
        "other_id", "position", "other_position")).alias("matches"))
    chains = materialize(by_document.mapInArrow(_chain_batches, (
        "chain long, doc_id long, other_id long, places array<int>, other_places array<int>")),
        new_run_dir(spark, "chains"))

    def part(side: int, places: str) -> Column:
        return F.struct("chain", F.lit(side).alias("side"), F.col(places)[0].alias("first"),
                        F.element_at(places, -1).alias("last")).alias("part")

    parts = chains.select("doc_id", part(0, "places")).union(
        chains.select("other_id", part(1, "other_places")))
    # A document that thousands of others point to gets its requests in portions.
    portion = F.pmod("part.chain", F.lit(64))
    parts = parts.groupBy("doc_id", portion).agg(F.collect_list("part").alias("parts"))
    slices = texts.join(parts, "doc_id").select("text", "parts").mapInArrow(
        _slice_batches, "chain long, side int, start long, words binary")
    both = slices.groupBy("chain").agg(*(
        F.max(F.when(F.col("side") == side, F.col(column))).alias(name + column)
        for side, name in ((0, ""), (1, "other_")) for column in ("start", "words")))
    return chains.join(both, "chain").mapInArrow(_align_batches, (
        "doc_id long, first_word long, end_word long, other_id long, other_first_word long, "
        "other_end_word long, identity double")).distinct()
