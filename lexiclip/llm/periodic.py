"""Periodic runs: stretches of words that repeat with a fixed period.

A run of period q and at least four periods holds, for some multiple i of 3q,
both word i and word i + q, and these agree.  So only such pairs are looked at:
a harmonic grid of about n ln n pairs.  A pair that agrees is extended to both
sides by asking how far two places of the text go on alike.

That question is answered by a difference cover: of any two places, the same
small shift brings both to sampled ones.  A few words are compared directly
until then.  Sampled suffixes alone are sorted, in blocks of as many words as
the cover is wide, and the least number of shared blocks between two of them
comes from a sparse table of range minima.  Nothing is sorted where direct
comparisons decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclip.llm.textbytes import SPACE, blocks, mix, words

PERIODS, LEAST = 4, 6        # a run has so many periods and words at least
WIDTH = 31
COVER = np.array([0, 1, 3, 8, 12, 18])   # every difference modulo WIDTH is one of two of these
PAIRS = 1 << 21              # pairs of the grid looked at together
_SAMPLED = np.zeros(WIDTH, bool)
_SAMPLED[COVER] = True
# For each difference of two places, the residue that the first is shifted to.
_MEET = np.array([next(a for a in COVER if _SAMPLED[(a + gap) % WIDTH]) for gap in range(WIDTH)])
_CLASS = np.zeros(WIDTH, np.int64)
_CLASS[COVER] = np.arange(len(COVER))


class Suffixes:
    """How far two places of ``codes`` go on alike, for places both before the end.

    ``codes`` ends with a value that occurs nowhere else.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = np.r_[codes, codes.max() + 1 + np.arange(2 * WIDTH)]
        self.rows = len(codes) // WIDTH + 1
        self.rank: np.ndarray | None = None

    def _sort(self) -> None:
        """Ranks of the sampled suffixes, and range minima of the blocks that neighbours share."""
        rolled, own = np.zeros(self.rows * WIDTH, np.uint64), self.codes.astype(np.uint64)
        for k in range(WIDTH):
            rolled = mix(rolled + own[k: k + len(rolled)])
        # Suffixes of one residue follow one another, so the next block is the next place.
        level = np.unique(np.concatenate([np.r_[rolled[d::WIDTH], np.uint64(d)] for d in COVER]), return_inverse=True)[1]
        size, step, levels = len(level), 1, [level]
        while level.max() < size - 1 and step < size:
            after = np.zeros(size, np.int64)
            after[:-step] = level[step:] + 1
            level = np.unique(level * (size + 1) + after, return_inverse=True)[1]
            levels.append(level)
            step *= 2
        order = np.argsort(level, kind="stable")
        self.rank = np.empty(size, np.int64)
        self.rank[order] = np.arange(size)
        one, two = order[:-1], order[1:]
        shared = np.zeros(size, np.int64)
        for k in range(len(levels) - 1, -1, -1):
            inside = np.maximum(one, two) < size
            more = (inside & (levels[k][np.where(inside, one, 0)] == levels[k][np.where(inside, two, 0)])) * (1 << k)
            shared[1:] += more
            one, two = one + more, two + more
        self.least = [shared]
        while 1 << len(self.least) <= size:
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _direct(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The number of equal words from each pair of places, up to ``WIDTH``."""
        out, left = np.zeros(len(one), np.int64), np.arange(len(one))
        for k in range(WIDTH):
            left = left[self.codes[one[left] + k] == self.codes[two[left] + k]]
            if not len(left):
                break
            out[left] += 1
        return out

    def alike(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The number of equal words from each pair of places on; ``one`` lies before ``two``."""
        out = self._direct(one, two)
        far = np.flatnonzero(out == WIDTH)
        if len(far):
            if self.rank is None:
                self._sort()
            one, two = one[far], two[far]
            shift = (_MEET[(two - one) % WIDTH] - one) % WIDTH
            one, two = one + shift, two + shift
            place = [self.rank[_CLASS[p % WIDTH] * (self.rows + 1) + p // WIDTH] for p in (one, two)]
            low, high = np.minimum(*place) + 1, np.maximum(*place) + 1
            level = np.frexp((high - low).astype(float))[1] - 1
            both = np.zeros(len(low), np.int64)
            for k in np.unique(level):
                at = level == k
                both[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
            out[far] = shift + both * WIDTH + self._direct(one + both * WIDTH, two + both * WIDTH)
        return out


def _grid(size: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of all pairs to look at, in parts of bounded size."""
    period = np.arange(1, longest // PERIODS + 1)
    count = -(-(size - period) // ((PERIODS - 1) * period))
    for part in np.split(np.arange(len(period)), np.flatnonzero(np.diff(np.cumsum(count) // PAIRS)) + 1):
        many = count[part]
        own = np.repeat(period[part], many)
        yield (np.arange(len(own)) - np.repeat(np.cumsum(many) - many, many)) * (PERIODS - 1) * own, own


def runs(codes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """(text, start, length, period) of all runs, in this order; text t has the words ``begin[t]:begin[t + 1]``.

    Equal words have equal ``codes`` from 0 up.
    """
    texts, words_ = len(begin) - 1, len(codes)
    if not words_:
        return np.zeros((0, 4), np.int64)
    # Each text ends with a value of its own, so that nothing goes on into the next one.
    codes = np.insert(codes.astype(np.int64), begin[1:], codes.max() + 1 + np.arange(texts))
    size, own = len(codes), codes.max() + 1
    ahead, behind, found = Suffixes(codes), Suffixes(np.r_[codes[::-1], own]), []
    for one, period in _grid(size, int(np.diff(begin).max())):
        same = np.flatnonzero(codes[one] == codes[one + period])
        one, period = one[same], period[same]
        before = behind.alike(size - one - period, size - one)
        length = before + ahead.alike(one, one + period) + period
        long = length >= np.maximum(LEAST, PERIODS * period)
        found.append(np.stack([one - before, length, period])[:, long])
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # The same stretch is met with multiples of its period as well.
    first = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][: len(start)]
    start, length, period = start[first], length[first], period[first]
    places = begin[:-1] + np.arange(texts)
    text = np.searchsorted(places, start, side="right") - 1
    order = np.lexsort((period, start))
    return np.stack([text, start - places[text], length, period], axis=1)[order]


def _codes(letters: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A number for each word that only equal words share; ``letters`` holds all words without gaps."""
    ends = pa.py_buffer(np.r_[0, np.cumsum(length)])
    own = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(length), [None, ends, pa.py_buffer(letters)])
    return own.dictionary_encode().indices.to_numpy()


def _joined(letters: np.ndarray, length: np.ndarray, begin: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Per text, its kept words joined by one space."""
    count, size = np.r_[0, np.cumsum(kept)][begin], length[kept]
    spaced = np.ones(len(size), np.int64)
    spaced[count[:-1][np.diff(count) > 0]] = 0
    shift = np.cumsum(spaced)                  # spaces up to each word
    ends = np.r_[0, np.cumsum(size) + shift]
    out = np.full(ends[-1], 32, np.uint8)
    out[np.arange(int(size.sum())) + np.repeat(shift, size)] = letters[np.repeat(kept, length)]
    return pa.LargeStringArray.from_buffers(len(begin) - 1, pa.py_buffer(ends[count]), pa.py_buffer(out)).cast(pa.string())


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            found = words(block)
            length, letters = found.end - found.start, block.data[~SPACE[block.data]]
            text, *run = runs(_codes(letters, length), found.begin).T
            repeated = np.zeros(len(length) + 1, np.int64)
            start, many, period = run
            np.add.at(repeated, found.begin[text] + start + period, 1)
            np.add.at(repeated, found.begin[text] + start + many, -1)
            fields = pa.StructArray.from_arrays(list(map(pa.array, run)), ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(block.first, len(found.begin) - 1),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(found.begin))), pa.int32()), fields),
                _joined(letters, length, found.begin, np.cumsum(repeated[:-1]) == 0)], names=["doc_id", "runs", "collapsed"])


def find_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) per row of ``docs`` (doc_id, text, ...).

    A run is a longest stretch of words in which words ``period`` apart are
    identical, its smallest such period, with at least ``PERIODS`` periods and
    ``LEAST`` words.  ``runs`` lists all by start, then period, as (start, length,
    period), counting words from 0.  ``collapsed`` joins the words by one space and
    leaves out those that only repeat: each run keeps its first period.  NULL and
    empty texts have no runs and an empty result.  Repeated rows are rows of their
    own; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _find, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
