"""Benchmark passages in documents, by the CGK embedding and bit sampling.

The CGK embedding reads a word sequence by a random walk: at each step it
writes the current word, and a random bit that depends on the step and the word
decides whether it moves on.  Two walks with the same bits fall into step again
after an edit, so sequences of small edit distance agree in most places of
their embeddings.  Sampling a few places gives a hash key; repeated with other
bits, at least one key of a similar pair agrees with the target probability.

Windows begin at every few words of a document, and items are hashed from
each of their words, so that a passage is met whatever the alignment.  A window
that shares a key with an item is aligned to it.  It is dropped if it holds fewer
three-word runs of any item than the allowed edits can leave intact, and checked
by the exact edit distance over words otherwise.  Short items are
cut into one part more than edits are allowed, so one of them is intact, and exact
parts are looked up instead.  Items are read in groups of bounded size, each of which is
compared with all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclip.llm.textbytes import Block, blocks, mix, words

SIMILARITY = 0.8     # least 1 - edits / words of the item
REPEATS = 6          # walks with independent bits
SAMPLES = 4          # places of the embedding in one key
# Steps of a walk and words between windows, by the least length of an item.  A
# walk reads half as many words as it has steps, so an item leaves room for as
# many windows as there are words between those of a document.
# In items under 40 words the long walk would often have one window only, which
# edits spread over the item can spoil.
WALKS = ((40, 24, 8), (15, 12, 4))
GROUP = 20_000       # benchmark items held in memory at once
FILTER = 1 << 20
_MULTIPLIERS = mix(np.arange(1, REPEATS + 1, dtype=np.uint64)) | np.uint64(1)


class Items(NamedTuple):
    """Items of one walk length, with the keys of all their windows; short items of one length, with those of their parts."""

    ids: list
    tokens: list[np.ndarray]
    steps: int
    stride: int
    keys: list[np.ndarray]     # per repeat, sorted
    at: list[np.ndarray]       # per repeat, (item, first word) of each key
    maybe: list[np.ndarray]    # per repeat, which low key bits occur
    runs: np.ndarray           # which low bits the hashes of three-word runs have


def walk_keys(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, steps: int, repeat: int) -> np.ndarray:
    """A key of the window at each of ``starts``: sampled places of its embedding, as one hash.

    ``ends`` says where the text of each window ends; beyond it the walk writes nothing.
    """
    bits = tokens * _MULTIPLIERS[repeat]
    # The last sample lies in the first half, where similar windows have met few edits.
    places = np.sort(np.random.default_rng([repeat, steps]).choice(steps, min(SAMPLES, steps), replace=False))
    spot, key = starts.copy(), np.full(len(starts), repeat, np.uint64)
    for step in range(int(places[-1]) + 1):
        inside = np.minimum(spot, len(tokens) - 1)
        if step in places:
            key = mix(key + np.where(spot < ends, tokens[inside], np.uint64(0)))
        spot += ((bits[inside] >> np.uint64(32 + step)) & np.uint64(1)).astype(spot.dtype)
    return key


def _parts(size: int) -> list[tuple[int, int]]:
    """The first word and the length of each part of a short item: one more than edits are allowed."""
    bounds = np.linspace(0, size, int(size * (1 - SIMILARITY) + 1e-9) + 2).astype(int).tolist()
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def part_keys(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int, part: int) -> np.ndarray:
    """A key of the words from each of ``starts`` on, as many as that part of an item of ``size`` words has."""
    key = np.full(len(starts), part, np.uint64)
    for step in range(_parts(size)[part][1]):
        at = starts + step
        key = mix(key + np.where(at < ends, tokens[np.minimum(at, len(tokens) - 1)], np.uint64(0)))
    return key


def _near(tokens: np.ndarray, item: np.ndarray, place: np.ndarray, allowed: int) -> np.ndarray:
    """How many words of a short item occur around each place, at most."""
    size, out = item.shape[1], np.zeros(len(place), np.int64)
    around = np.clip(place[:, None] + np.arange(-allowed, size + allowed), 0, len(tokens) - 1)
    for word in item.T:
        out += (tokens[around] == word[:, None]).any(axis=1)
    return out


def keys_at(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, steps: int, stride: int, repeat: int) -> np.ndarray:
    """Keys of windows, or of parts for short items, which are sought at every word."""
    return (walk_keys if stride > 1 else part_keys)(tokens, starts, ends, steps, repeat)


def run_hashes(tokens: np.ndarray) -> np.ndarray:
    """The low bits of the hash of the three-word run at each word; the last two have none."""
    if len(tokens) < 3:
        return np.zeros(0, np.int64)
    return (mix(mix(tokens[:-2] + tokens[1:-1]) ^ tokens[1:-1] ^ tokens[2:]) % np.uint64(FILTER)).astype(np.int64)


def edits(item: np.ndarray, text: np.ndarray) -> int:
    """The least number of word edits that turn the item into some part of ``text``."""
    row = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    for k, word in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.r_[k, best] - steps) + steps
    return int(row.min())


def prepare(items: pa.Table) -> list[Items]:
    """Hash (item_id, text); items too short for the set walks are grouped by length and sought at every word."""
    by_walk: dict[tuple[int, int], list] = {}
    for block in blocks(items["text"].combine_chunks() if items.num_rows else pa.array([], pa.string())):
        found = words(block)
        for k, (a, b) in enumerate(zip(found.begin[:-1], found.begin[1:])):
            if b > a:
                walk = next((w[1:] for w in WALKS if b - a >= w[0]), (int(b - a), 1))
                by_walk.setdefault(walk, []).append(
                    (items["item_id"][block.first + k].as_py(), found.hashes[a:b]))
    out = []
    for (steps, stride), own in sorted(by_walk.items()):
        tokens = [t for _, t in own]
        # Windows near an item's end would read past it, so they begin early enough for an average walk.
        first = [np.arange(len(t) - steps // 2 + 1 if stride > 1 else 1) for t in tokens]
        ends = np.cumsum([len(t) for t in tokens])
        starts = np.concatenate([f + e - len(t) for f, e, t in zip(first, ends, tokens)])
        owner = np.repeat(np.arange(len(own)), [len(f) for f in first])
        keys, at, maybe = [], [], []
        for repeat in range(REPEATS if stride > 1 else len(_parts(steps))):
            shift = _parts(steps)[repeat][0] if stride == 1 else 0
            key = keys_at(np.concatenate(tokens), starts + shift, ends[owner], steps, stride, repeat)
            order = np.argsort(key, kind="stable")
            keys.append(key[order])
            at.append(np.stack([owner, np.concatenate(first) + shift], axis=1)[order])
            maybe.append(np.zeros(FILTER, bool))
            maybe[-1][(key % np.uint64(FILTER)).astype(np.int64)] = True
        runs = np.zeros(FILTER, bool)
        runs[np.concatenate([run_hashes(t) for t in tokens])] = True
        out.append(Items([i for i, _ in own], tokens, steps, stride, keys, at, maybe, runs))
    return out


def matches(block: Block, index: list[Items]) -> Iterator[tuple[int, object, int, int, int]]:
    """(text, item, first word, words of the item, edits) of each passage, best place only."""
    found = words(block)
    tokens, begin = found.hashes, found.begin
    if not len(tokens):
        return
    count = np.diff(begin)
    for items in index:
        windows = -(-count // items.stride)
        owner = np.repeat(np.arange(len(count)), windows)
        starts = begin[owner] + (np.arange(len(owner)) - (np.cumsum(windows) - windows)[owner]) * items.stride
        ends, tried = begin[1:][owner], []
        for repeat in range(len(items.keys)):
            key = keys_at(tokens, starts, ends, items.steps, items.stride, repeat)
            hit = np.flatnonzero(items.maybe[repeat][(key % np.uint64(FILTER)).astype(np.int64)])
            low = np.searchsorted(items.keys[repeat], key[hit], side="left")
            size = np.searchsorted(items.keys[repeat], key[hit], side="right") - low
            which = np.repeat(low + size - np.cumsum(size), size) + np.arange(size.sum())
            item, first = items.at[repeat][which].T
            window = np.repeat(hit, size)
            tried.append(np.stack([owner[window], item, starts[window] - first], axis=1))
        text, item, place = np.concatenate(tried).T
        size = np.array([len(t) for t in items.tokens])[item]
        allowed = (size * (1 - SIMILARITY) + 1e-9).astype(np.int64)
        known = np.r_[0, np.cumsum(items.runs[run_hashes(tokens)]), 0, 0][: len(tokens) + 1]
        last = np.clip(place + size + allowed - 2, 0, max(len(tokens) - 2, 0))
        held = known[last] - known[np.clip(place - allowed, 0, last)]
        good = held >= size - 2 - 3 * allowed
        if items.stride == 1 and good.any():
            good[good] = _near(tokens, np.stack(items.tokens)[item[good]], place[good], int(allowed[0])) >= (size - allowed)[good]
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for text, item, place in np.unique(np.stack([text, item, place], axis=1)[good], axis=0).tolist():
            own = items.tokens[item]
            allowed = int(len(own) * (1 - SIMILARITY) + 1e-9)
            if best.get((text, item), (allowed + 1,))[0] == 0:
                continue
            a, b = max(begin[text], place - allowed), min(begin[text + 1], place + len(own) + allowed)
            part = tokens[a:b]
            ordered = np.sort(part)
            if (ordered[np.searchsorted(ordered[:-1], own)] == own).sum() < len(own) - allowed:
                continue
            distance = edits(own, part)
            if distance <= allowed:
                best[text, item] = min(best.get((text, item), (distance, place)), (distance, place))
        for (text, item), (distance, place) in sorted(best.items()):
            yield text, items.ids[item], int(max(place - begin[text], 0)), len(items.tokens[item]), distance


def _groups(benchmark: DataFrame) -> Iterator[list[Items]]:
    """The benchmark's items, hashed, in groups small enough to be sent to every task."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    parts = -(-max(1, items.count()) // GROUP)
    for part in range(parts):
        yield prepare(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow())


def _find(batches: Iterator[pa.RecordBatch], index: list[Items], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            rows = list(matches(block, index))
            if rows:
                text, item, first, size, distance = map(list, zip(*rows))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(block.first).take(pa.array(text)), pa.array(item, schema.field("item_id").type),
                    *[pa.array(x, pa.int64()) for x in (first, size, distance)]],
                    names=["doc_id", "item_id", "first_word", "item_words", "edits"])


def _clean(batches: Iterator[pa.RecordBatch], index: list[Items]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dirty = np.zeros(batch.num_rows, bool)
        for block in blocks(batch.column("text")):
            dirty[[block.first + row[0] for row in matches(block, index)]] = True
        yield batch.filter(pc.invert(pa.array(dirty)))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, item_words, edits) of each benchmark item found in a document.

    An item (item_id, text) is found where a part of the text differs from it
    by at most a fifth of its words; case is ignored.  One row per document and
    item, for the best place.  NULL and empty texts and items match nothing.
    Repeated documents or items are reported each.
    """
    kinds = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    texts, out = docs.select("doc_id", F.col("text").cast("string").alias("text")), None
    schema = benchmark.select("item_id").limit(0).toArrow().schema
    for index in _groups(benchmark):
        found = texts.mapInArrow(partial(_find, index=index, schema=schema),
                                 f"doc_id {kinds[0]}, item_id {kinds[1]}, first_word long, item_words long, edits long")
        out = found if out is None else out.union(found)
    return out


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which ``find_passages`` finds no item, all columns as they are."""
    for index in _groups(benchmark):
        docs = docs.mapInArrow(partial(_clean, index=index), docs.schema)
    return docs
