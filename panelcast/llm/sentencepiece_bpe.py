"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Encoding starts from single characters and keeps an agenda of adjacent symbol
pairs that join to a piece; the pair with the best score is merged first, the
leftmost of equals.  No piece crosses the start of a space-marked word or a
character that only ever stands alone, so texts fall apart into short units
that are encoded once per task however often they occur, and the agendas of
many units advance together in array operations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from panelcast.llm.text import text_column
from panelcast.session import ship_package

SPACE_MARK = "▁"
#: Units, and pieces in them, that a task remembers before it starts anew.
REMEMBERED, REMEMBERED_PIECES = 400_000, 4_000_000
#: Longer units, such as texts without spaces, are encoded one by one.
LONG_UNIT = 200
_NO_MERGE = np.int64(1) << 62


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of many runs, one after another."""
    shift = np.cumsum(sizes) - sizes
    return np.repeat(starts - shift, sizes) + np.arange(int(sizes.sum()))


class PieceTable:
    """The pieces of a model as arrays: symbols, merges and their ranks."""

    def __init__(self, library: sentencepiece.SentencePieceProcessor) -> None:
        size = library.vocab_size()
        self.begin, self.end, self.unknown = library.bos_id(), library.eos_id(), library.unk_id()
        pieces = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_unused(i)
                   for i in range(size)]
        byte = [library.is_byte(i) for i in range(size)]
        plain = {piece: i for i, piece in enumerate(pieces) if not special[i] and not byte[i]}
        self.byte_ids = np.full(256, self.unknown)
        for i in np.flatnonzero(byte):
            self.byte_ids[int(pieces[i][3:5], 16)] = i
        # Characters that occur in pieces without being one get numbers of their own.
        symbols = dict(plain)
        for character in sorted({c for piece in plain for c in piece} - plain.keys()):
            symbols[character] = size + len(symbols)
        self.symbol_of = np.full(0x110000, -1, np.int64)
        for symbol, i in symbols.items():
            if len(symbol) == 1:
                self.symbol_of[ord(symbol)] = i
        order = sorted(plain.values(), key=lambda i: -library.get_score(i))
        rank = {i: n for n, i in enumerate(order)}
        merges = sorted((symbols[piece[:cut]] << 32 | symbols[piece[cut:]], rank[i], i)
                        for piece, i in plain.items() for cut in range(1, len(piece))
                        if piece[:cut] in symbols and piece[cut:] in symbols)
        self.pairs, self.ranks, self.merged = np.array(merges, np.int64).reshape(-1, 3).T.copy()
        self.by_rank = np.array(order, np.int64)
        joined = {c for piece in plain if len(piece) > 1 for c in piece}
        self.crosses = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in plain)
        self.lone_newline = "\n" not in joined
        self.piece_count = size
        surface = [b"" if special[i] and i != self.unknown
                   else " ⁇ ".encode() if i == self.unknown
                   else bytes([int(piece[3:5], 16)]) if byte[i]
                   else piece.replace(SPACE_MARK, " ").encode() for i, piece in enumerate(pieces)]
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_size = np.array(list(map(len, surface)), np.int64)
        self.surface_start = np.cumsum(self.surface_size) - self.surface_size

    def agenda(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of symbols; none has a high value."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[at] == wanted),
                        self.ranks[at], _NO_MERGE)

    @cached_property
    def merges(self) -> tuple[dict[int, int], list[int]]:
        """Rank of each pair of symbols that merges, and the piece of each rank."""
        return dict(zip(self.pairs.tolist(), self.ranks.tolist())), self.by_rank.tolist()

    def merge_long(self, symbols: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Places and symbols that are left of one long unit.

        The agenda is a heap, so each merge costs the logarithm of the length.
        Entries whose symbols have changed since are passed over.
        """
        rank_of, piece_of = self.merges
        count, gone = len(symbols), -2
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        agenda = [(rank_of[pair], i, pair) for i, pair in enumerate(
            a << 32 | b for a, b in zip(symbols, symbols[1:])) if pair in rank_of]
        heapify(agenda)
        while agenda:
            rank, i, pair = heappop(agenda)
            j = after[i]
            if j == count or symbols[i] << 32 | symbols[j] != pair:
                continue
            symbols[i], symbols[j], after[i] = piece_of[rank], gone, after[j]
            if after[j] < count:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < count:
                    pair = symbols[left] << 32 | symbols[right]
                    if pair in rank_of:
                        heappush(agenda, (rank_of[pair], left, pair))
        left = np.array(symbols, np.int64)
        places = np.flatnonzero(left != gone)
        return places, left[places]

    def encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the units, one after another, and how many each has."""
        points = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.int64)
        unit = np.repeat(np.arange(len(units)), list(map(len, units)))
        symbol, place = self.symbol_of[points], np.arange(len(points))
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        after = np.append(unit[1:] == unit[:-1], False)
        rank = np.full(len(points), _NO_MERGE)
        rank[after] = self.agenda(symbol[after], symbol[np.flatnonzero(after) + 1])
        sizes = np.array(list(map(len, units)), np.int64)
        long = sizes > LONG_UNIT
        for number in np.flatnonzero(long):
            begin = int(sizes[:number].sum())
            places, left = self.merge_long(symbol[begin:begin + sizes[number]].tolist())
            done.append((np.full(len(left), number), begin + places, left))
        if long.any():
            short = ~np.repeat(long, sizes)
            unit, place, symbol, rank = unit[short], place[short], symbol[short], rank[short]
        while len(unit):
            first = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
            best = np.minimum.reduceat(rank, first)
            sizes = np.diff(np.append(first, len(unit)))
            active = np.repeat(best < _NO_MERGE, sizes)
            if not active.all():
                done.append((unit[~active], place[~active], symbol[~active]))
                unit, place, symbol, rank = unit[active], place[active], symbol[active], rank[active]
                if not len(unit):
                    break
                sizes, best = sizes[best < _NO_MERGE], best[best < _NO_MERGE]
                first = np.cumsum(sizes) - sizes
            top = np.flatnonzero(rank == np.repeat(best, sizes))
            at = top[np.append(True, unit[top[1:]] != unit[top[:-1]])]
            symbol[at] = self.by_rank[rank[at]]
            keep = np.ones(len(unit), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))  # where the merged symbols stand after the removal
            unit, place, symbol, rank = unit[keep], place[keep], symbol[keep], rank[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            right = np.minimum(changed + 1, len(unit) - 1)
            linked = (right > changed) & (unit[right] == unit[changed])
            rank[changed] = np.where(linked, self.agenda(symbol[changed], symbol[right]), _NO_MERGE)
        if not done:
            return np.empty(0, np.int64), np.zeros(len(units), np.int64)
        unit, place, symbol = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(place)
        return self._with_bytes(unit[order], symbol[order], points[place[order]], len(units))

    def _with_bytes(self, unit: np.ndarray, symbol: np.ndarray, points: np.ndarray,
                    units: int) -> tuple[np.ndarray, np.ndarray]:
        """Spell characters without a piece as byte pieces."""
        lone = np.flatnonzero((symbol < 0) | (symbol >= self.piece_count))
        if len(lone):
            spelled = [chr(c).encode("utf-8", "surrogatepass") for c in points[lone].tolist()]
            sizes = np.ones(len(symbol), np.int64)
            sizes[lone] = list(map(len, spelled))
            symbol, unit = np.repeat(symbol, sizes), np.repeat(unit, sizes)
            starts = (np.cumsum(sizes) - sizes)[lone]
            symbol[gather(starts, sizes[lone])] = self.byte_ids[
                np.frombuffer(b"".join(spelled), np.uint8)]
        return symbol, np.bincount(unit, minlength=units)


class Encoder:
    """Encodes and decodes texts exactly as the sentencepiece library does.

    Takes models with merge-type pieces, byte fallback and no text
    normalisation apart from a leading space; others raise ``ValueError``.
    """

    def __init__(self, model_file: str | None = None, model_proto: bytes | None = None) -> None:
        self.library = sentencepiece.SentencePieceProcessor(
            model_file=model_file, model_proto=model_proto)
        self.table = PieceTable(self.library)
        probe = "ﬁ  a½ "
        if (self.table.crosses or (self.table.byte_ids == self.table.unknown).any()
                or self.library.decode(self.library.encode(probe)) != probe):
            raise ValueError("the model needs byte fallback, no normalisation and no piece "
                             "with a space inside")
        lone = "\n|" if self.table.lone_newline else ""
        stop = "\n" if self.table.lone_newline else ""
        self.split = re.compile(f"{lone}{SPACE_MARK}+[^{SPACE_MARK}{stop}]*|[^{SPACE_MARK}{stop}]+")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.empty(0, np.int64), np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with begin and end ids, and where each text starts.

        The starts have one more entry than there are texts.
        """
        if len(self.known) > REMEMBERED or len(self.ids) > REMEMBERED_PIECES:
            self._forget()
        known, numbers, counts, fresh = self.known, [], [], []
        for text in texts:
            units = self.split.findall(SPACE_MARK + text.replace(" ", SPACE_MARK)) if text else []
            for unit in units:
                number = known.get(unit)
                if number is None:
                    number = known[unit] = len(known)
                    fresh.append(unit)
                numbers.append(number)
            counts.append(len(units))
        if fresh:
            ids, sizes = self.table.encode_units(fresh)
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes, self.ids = np.append(self.sizes, sizes), np.append(self.ids, ids)
        unit = np.array(numbers, np.int64)
        body = self.ids[gather(self.starts[unit], self.sizes[unit])]
        upto = np.concatenate([[0], np.cumsum(self.sizes[unit])])
        bounds = upto[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
        marks = np.stack([bounds[:-1], bounds[1:]], axis=1).ravel()
        ends = np.tile([self.table.begin, self.table.end], len(texts))
        return np.insert(body, marks, ends), bounds + 2 * np.arange(len(bounds))

    def check(self, texts: list[str]) -> None:
        """Encode and decode the texts and ``compare`` the results."""
        ids, bounds = self.encode(texts)
        self.compare(texts, ids, bounds, [
            self.decode_bytes(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])])

    def compare(self, texts: list[str], ids: np.ndarray, bounds: np.ndarray, decoded: list[bytes]) -> None:
        """Raise an error unless the library gives the same ids and decoded texts."""
        expected = self.library.encode(texts, add_bos=True, add_eos=True)
        for i, (text, wanted, back) in enumerate(zip(texts, expected, self.library.decode(expected))):
            if (ids[bounds[i]:bounds[i + 1]].tolist() != wanted
                    or decoded[i].decode("utf-8", "replace") != back):
                raise RuntimeError(f"encoding differs from the library's for {text[:200]!r}")

    def decode(self, ids: np.ndarray) -> str:
        """The text of one sequence of ids, without its leading space."""
        return self.decode_bytes(ids).decode("utf-8", "replace")

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        sizes = self.table.surface_size[ids]
        text = self.table.surface[gather(self.table.surface_start[ids], sizes)].tobytes()
        return text[1:] if text.startswith(b" ") else text


@lru_cache(1)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model_proto=model)


def encode_documents(documents: DataFrame, model_file: str, digests: bool = False,
                     carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, piece ``ids`` with begin and end, and the ``decoded`` text.

    With ``digests``, instead of the two: ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of UTF-8).
    ``model_file`` is read where this function is called and sent to the tasks.
    The library encodes and decodes every whole text too, and a difference stops
    the job.

    A null text is encoded as an empty one, which has only the two marks.
    Repeated rows are returned as often as they occur; an empty table gives an
    empty result.  Columns in ``carry`` are returned after ``doc_id``; others are ignored.
    """
    ship_package(documents.sparkSession)
    with open(model_file, "rb") as file:
        model = file.read()

    def full(ids: np.ndarray, bounds: np.ndarray, decoded: list[bytes]) -> list[pa.Array]:
        return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                         pa.array(ids.astype(np.int32))),
                pa.array(decoded, pa.binary()).cast(pa.string())]

    def digest(ids: np.ndarray, bounds: np.ndarray, decoded: list[bytes]) -> list[pa.Array]:
        raw = ids.astype("<u4")
        return [pa.array(np.diff(bounds)),
                pa.array([sha256(raw[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])]),
                pa.array([sha256(text).hexdigest() for text in decoded])]

    names, types = ((["n_tokens", "ids_sha256", "decoded_sha256"], ["long", "string", "string"])
                    if digests else (["ids", "decoded"], ["array<int>", "string"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            column = text_column(batch, "text")
            for first in range(0, len(column), 256):
                texts = column.slice(first, 256).to_pylist()
                ids, bounds = encoder.encode(texts)
                decoded = [encoder.decode_bytes(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                encoder.compare(texts, ids, bounds, decoded)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name).slice(first, len(texts)) for name in ["doc_id", *carry]),
                     *(digest if digests else full)(ids, bounds, decoded)], ["doc_id", *carry, *names])

    rows = documents.select(F.col("doc_id").cast("long"), *carry, "text")
    columns = [*rows.drop("text").dtypes, *zip(names, types)]
    return rows.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in columns))
