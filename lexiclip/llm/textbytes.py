"""Word and shingle access over Arrow text columns, whole blocks at a time.

Texts are processed as the raw UTF-8 bytes of an Arrow column, in blocks of a
few megabytes, so that per-word Python objects never exist.  A word is a run
of bytes other than ASCII white space (space, tab to carriage return), with
A-Z read as a-z.  Words are represented by 64-bit hashes; over a billion
distinct words about 3 % of corpora would see one colliding pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20
_RATIO = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_CODE = mix(np.arange(1, 257, dtype=np.uint64))[LOWER]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _RATIO, np.uint64)
    down = np.full(size, pow(_RATIO, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Block(NamedTuple):
    """Consecutive texts of a column: row ``first + i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``size`` bytes; NULL reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Words of a block: their hashes and byte ranges; text ``i`` owns ``begin[i]:begin[i + 1]``."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    begin: np.ndarray


def words(block: Block) -> Words:
    data, offsets = block.data, block.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = ~SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    size = max(BLOCK_BYTES, 1 << int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    return Words(hashes, start, end, np.searchsorted(start, offsets))


def shingle_sets(found: Words, width: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    h, begin = found.hashes, found.begin
    rolled = np.zeros(max(0, len(h) - width + 1), np.uint64)
    for k in range(width):
        rolled = mix(rolled + h[k: k + len(rolled)])
    out = []
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(rolled[a: b - width + 1]))
        else:
            short = np.zeros(min(1, b - a), np.uint64) + np.uint64(b - a)
            for x in h[a:b]:
                short = mix(short + x)
            out.append(short)
    return out


def fold(doc_id: Column, parts: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``parts``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts
