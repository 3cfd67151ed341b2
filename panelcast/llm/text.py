"""Word hashing over Arrow text columns, shared by the text operators.

Words are runs of bytes other than the six ASCII white-space characters, with
A-Z lower-cased.  Hashing works on the UTF-8 bytes of many texts at once, so
no Python object is made per word, and texts are taken in blocks of bounded
size, so memory does not depend on the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Which byte values are ASCII white space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = mix64((_LOWER.astype(np.uint64) + np.uint64(1)) * _STEP)
_POWERS: dict[str, np.ndarray] = {}


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < size:
        size = max(size, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _POWERS[name] = np.multiply.accumulate(row)
    return _POWERS["up"], _POWERS["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[start:end]``, A-Z lower-cased."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:len(data)], out=total[1:])
    return mix64((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column as large strings with null turned into the empty text."""
    column = batch.column(batch.schema.get_field_index(name)).cast(pa.large_string())
    return column.fill_null("")


def byte_blocks(texts: pa.Array, limit: int = BLOCK_BYTES,
                most: int = 1 << 31) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole texts.

    Yields ``(first, last, data, offsets)``: the texts ``first..last-1``, their
    UTF-8 bytes, and where each text begins (one more offset than texts).  A
    text longer than ``limit`` bytes makes a block of its own, and no block has
    more than ``most`` texts.
    """
    _, offset_buffer, data_buffer = texts.buffers()
    count = len(texts)
    if not count:
        return
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + count + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + most, count)
        yield (first, last, data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word's number for each text."""
    solid = np.zeros(len(data) + 1, bool)
    solid[:-1] = ~SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = solid[:-1]
    begins = solid & ~before
    stops = before & ~solid
    inner = offsets[1:-1][offsets[1:-1] < len(data)]
    touching = inner[solid[inner] & before[inner]]  # one text ends and the next begins in a word
    begins[touching] = True
    stops[touching] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and the first word's number for each text."""
    starts, ends, bounds = word_spans(data, offsets)
    return span_hashes(data, starts, ends), bounds


def row_of(bounds: np.ndarray) -> np.ndarray:
    """The text number of every word, from the bounds of the texts."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
