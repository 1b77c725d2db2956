"""Text likelihood by logistic mixing of context predictors.

A text is read as its lower-cased words, each followed by a space, and an end
byte.  Every byte is predicted bit by bit.  For each order from 1 to 5 a
predictor looks up how often the bit was 0 and 1 after the same preceding
bytes.  The predictions are added in the logistic domain with weights from a
set that is gated by the bit's place and by how many contexts have been seen;
a final map refines the mixed prediction by how such predictions came out.  Both
are learned on every position of the texts to learn from.  Bits come from
conditional probabilities, so the probabilities of all texts sum to one.

Counts are exact and come from all texts to learn from: they are rows keyed
by context, so the model grows with the corpus.  Contexts of more than two bytes
meet in the task that owns their last three; shorter ones are few enough to be
sent to every task.  Each distinct byte and context is predicted once.  The most
frequent predictions are looked up in memory, all others are joined.

While weights are learned, a position's own occurrence is taken out of its
counts, which is exact leave-one-out.  A word unigram model with add-one
smoothing is reported beside the mixed model as the baseline to beat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclip.llm.grouping import groups
from lexiclip.llm.textbytes import LOWER, SPACE, Block, Words, blocks, mix, words
from lexiclip.session import run_dir
from lexiclip.sources.tables import materialize

ORDERS = 5
SHORT = 2                # contexts of up to so many bytes are sent to every task
FREQUENT = 1 << 21       # words with more than 1/FREQUENT of all tokens are looked up in memory
KEPT = 1 << 21           # predictions of bytes that are looked up in memory, at most
PIECE = 1 << 16          # bytes predicted at once
HELD = 1 << 22           # bytes and words a task gathers before it counts them
SLOTS = 1 << 22          # places for the predictions looked up in memory
BUCKETS = 33
END = int(mix(np.array([0xE0D], np.uint64)).view(np.int64)[0])
BLOCK = 1 << 19          # bytes of text read at once
SENT = 1 << 18           # counts in one Arrow batch

_WORD, _GRAM = 0, 1


class Counts(NamedTuple):
    """How often each byte followed each context of one order."""

    known: np.ndarray        # context and byte as one number, sorted
    below: np.ndarray        # occurrences of all before it; one longer


class Model(NamedTuple):
    weights: np.ndarray      # (gate, ORDERS + 1)
    refined: np.ndarray      # (gate, BUCKETS) log odds


def grams(block: Block, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the normal form after the ``ORDERS`` before it, and where texts begin.

    Packed in 48 bits: the nearest context byte is the highest, the byte itself the lowest.
    """
    count, begin = len(block.offsets) - 1, found.begin
    inside = ~SPACE[block.data]
    length = found.end - found.start
    owner = np.repeat(np.arange(count), np.diff(begin))
    shift = np.cumsum(length) - length + np.arange(len(length)) + owner   # where each word begins
    out = np.full(int(length.sum()) + len(length) + count, 32, np.uint64)
    place = np.arange(int(length.sum())) + np.repeat(shift - (np.cumsum(length) - length), length)
    out[place] = LOWER[block.data[inside]]
    size = np.r_[0, np.cumsum(length)][begin]
    starts = size + begin + np.arange(count + 1)
    out[starts[1:] - 1] = 0
    key = out.copy()
    for k in range(1, ORDERS + 1):
        key[k:] |= out[:-k] << np.uint64(8 * (ORDERS + 1 - k))
    for k in range(ORDERS):  # nothing before the text counts as context
        first = starts[:-1] + k
        key[first[first < starts[1:]]] &= np.uint64((1 << 8 * (ORDERS + 1)) - (1 << 8 * (ORDERS + 1 - k)) + 255)
    return key.view(np.int64), starts


def counted(key: np.ndarray, n: np.ndarray, order: int) -> Counts:
    """Counts of one order from those of whole contexts."""
    own = _within(key, order)
    by = np.argsort(own, kind="stable")
    return Counts(own[by], np.r_[0, np.cumsum(n[by])])


def _within(key: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` bytes of the context, and the byte."""
    return key >> 8 * (ORDERS + 1 - order) << 8 | key & 255


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and byte gram occurs in texts to learn from (``n``) and in texts to score (``uses``)."""
    held: list[list[np.ndarray]] = [[], []]

    def told(kind: int) -> Iterator[pa.RecordBatch]:
        # The two low bits of a gram say where it occurs, so that one sort counts both.
        key = np.concatenate(held[kind])
        held[kind] = []
        key.sort()
        own = key if kind == _WORD else key >> 2
        first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        n = np.diff(np.r_[first, len(key)]) if kind == _WORD else np.add.reduceat(key & 1, first)
        uses = np.zeros(len(first), np.int64) if kind == _WORD else np.add.reduceat(key >> 1 & 1, first)
        for k in range(0, len(first), SENT):
            part = slice(k, k + SENT)
            yield pa.RecordBatch.from_pydict({"kind": np.full(len(first[part]), kind, np.int32), "key": own[first[part]],
                                              "n": n[part], "uses": uses[part]})

    for batch in batches:
        where = batch.column("learned").to_numpy(zero_copy_only=False) + 2 * batch.column("scored").to_numpy(zero_copy_only=False)
        for block in blocks(batch.column("text"), BLOCK):
            found = words(block)
            key, starts = grams(block, found)
            flags = where[block.first: block.first + len(starts) - 1].astype(np.int64)
            held[_GRAM].append(key << 2 | np.repeat(flags, np.diff(starts)))
            learned = flags & 1 > 0
            held[_WORD] += [found.hashes.view(np.int64)[np.repeat(learned, np.diff(found.begin))], np.full(learned.sum(), END)]
            for kind in (_WORD, _GRAM):
                if sum(map(len, held[kind])) > HELD:
                    yield from told(kind)
    for kind in (_WORD, _GRAM):
        if sum(map(len, held[kind])):
            yield from told(kind)


def _inputs(key: np.ndarray, orders: list[Counts], left_out: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the 8 bits of each byte: every order's log odds of a 1, the gate, and the bit.

    ``left_out`` occurrences of the byte itself are taken out of all counts.
    """
    one = (key & 255) >> np.arange(7, -1, -1)[:, None] & 1
    odds, seen = np.empty((8, ORDERS, len(key)), np.float32), np.zeros((8, len(key)), np.int64)
    for order, (known, below) in enumerate(orders, 1):
        own, alike = _within(key, order), np.empty((9, len(key)), np.int64)
        for bits in range(9):  # occurrences of the context before bytes that begin with the same bits
            first = own >> 8 - bits << 8 - bits
            alike[bits] = below[np.searchsorted(known, first + (1 << 8 - bits))] - below[np.searchsorted(known, first)]
        alike = np.maximum(alike - left_out, 0)
        toward = np.clip(np.log((alike[1:] + 0.4) / (alike[:-1] - alike[1:] + 0.4)), -7.9, 7.9)
        odds[:, order - 1] = np.where(one == 1, toward, -toward)
        seen += alike[:-1] >= 2
    return odds, seen * 8 + np.arange(8)[:, None], one


def _asked(batches: Iterator[pa.RecordBatch], short: list[Counts], column: str) -> Iterator[tuple]:
    """Grams with a positive ``column``, its values, and the counts of all orders they need."""
    for table, _ in groups(batches, "context"):
        key, n, asked = (table.column(c).to_numpy() for c in ("key", "n", column))
        rows = np.flatnonzero(asked)
        if len(rows):
            orders = short + [counted(key, n, order) for order in range(SHORT + 1, ORDERS + 1)]
            for k in range(0, len(rows), PIECE):
                yield key[rows[k: k + PIECE]], asked[rows[k: k + PIECE]], orders


def _mix(odds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ji->i", weights[:, :-1], odds) + 0.3 * weights[:, -1]


def _bucket(mixed: np.ndarray) -> np.ndarray:
    return np.rint((np.clip(mixed, -8, 8) + 8) * (BUCKETS - 1) / 16).astype(np.int64)


def _slopes(batches: Iterator[pa.RecordBatch], short: list[Counts], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per gate, slope and curvature of the log likelihood of all bits to learn from."""
    size = ORDERS + 1
    sums = np.zeros((len(weights), size + 1, size))
    for key, n, orders in _asked(batches, short, "n"):
        for odds, gate, one in zip(*_inputs(key, orders, left_out=1)):
            chance = 1 / (1 + np.exp(-np.clip(_mix(odds, weights[gate]), -30, 30)))
            inputs, steep = np.r_[odds, np.full((1, len(key)), 0.3)], n * chance * (1 - chance)
            for own in np.unique(gate):
                rows = np.flatnonzero(gate == own)
                x = inputs[:, rows]
                sums[own, 0] += x @ (n * (one - chance))[rows]
                sums[own, 1:] += x * steep[rows] @ x.T
    yield pa.RecordBatch.from_pydict({"at": np.arange(sums.size), "value": sums.ravel()})


def _outcomes(batches: Iterator[pa.RecordBatch], short: list[Counts], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per gate and bucket of the mixed prediction, how many bits to learn from were 0 and 1."""
    sums = np.zeros(len(weights) * BUCKETS * 2)
    for key, n, orders in _asked(batches, short, "n"):
        for odds, gate, one in zip(*_inputs(key, orders, left_out=1)):
            at = (gate * BUCKETS + _bucket(_mix(odds, weights[gate]))) * 2 + one
            sums += np.bincount(at, n, len(sums))
    yield pa.RecordBatch.from_pydict({"at": np.arange(len(sums)), "value": sums})


def _predict(batches: Iterator[pa.RecordBatch], short: list[Counts], model: Model) -> Iterator[pa.RecordBatch]:
    for key, uses, orders in _asked(batches, short, "uses"):
        yield pa.RecordBatch.from_pydict({"key": key, "uses": uses, "chance": byte_log10(key, orders, model)})


def _learn(owned: DataFrame, short: list[Counts], total: int) -> Model:
    """Mixing weights and refinement from all positions; only sums per gate leave the tasks."""
    def summed(task, weights: np.ndarray) -> np.ndarray:
        sums = owned.mapInArrow(partial(task, short=short, weights=weights), "at long, value double")
        return sums.groupBy("at").agg(F.sum("value").alias("value")).toArrow().sort_by("at")["value"].to_numpy()

    size = ORDERS + 1
    start = np.full((8 * size, size), 0.3)
    start[:, -1] = 0
    weights = start.copy()
    for _ in range(20):  # Newton steps; gates that were hardly met stay near the start
        sums = summed(_slopes, weights).reshape(8 * size, size + 1, size)
        step = np.linalg.solve(sums[:, 1:] + np.eye(size), (sums[:, 0] - (weights - start))[:, :, None])[:, :, 0]
        weights += np.clip(step, -1, 1)
        if (sums[:, 0] * step).sum() < 1e-5 * 8 * total:  # what a step can still gain, over all bits
            break
    counts = summed(_outcomes, weights).reshape(8 * size, BUCKETS, 2)
    centers = 1 / (1 + np.exp(-np.linspace(-8, 8, BUCKETS)))
    return Model(weights, np.log(counts[:, :, 1] + 2 * centers) - np.log(counts[:, :, 0] + 2 * (1 - centers)))


def byte_log10(key: np.ndarray, orders: list[Counts], model: Model) -> np.ndarray:
    """log10 of the probability of each byte after its context."""
    total = np.zeros(len(key))
    for odds, gate, one in zip(*_inputs(key, orders)):
        mixed = np.clip(_mix(odds, model.weights[gate]), -8, 8)
        final = np.clip((mixed + model.refined[gate, _bucket(mixed)]) / 2, -9, 9)
        total -= np.log1p(np.exp(np.where(one == 1, -final, final)))
    return total / np.log(10)


def _look_up(keys: np.ndarray, known: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each key, 0 where it is not among the sorted ``known``, and whether it is."""
    if not len(known):
        return np.zeros(len(keys)), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    hit = known[place] == keys
    return np.where(hit, value[place], 0.0), hit


class Slots(NamedTuple):
    """Predictions by gram.  Each gram has two places; one that finds both taken is left out."""

    keys: np.ndarray
    chances: np.ndarray

    @staticmethod
    def place(keys: np.ndarray, way: int) -> np.ndarray:
        return (keys.view(np.uint64) * (_SPREAD[way]) >> np.uint64(65 - SLOTS.bit_length())).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The prediction of each gram, 0 where it is not among them, and whether it is."""
        at = self.place(keys, 0)
        hit = self.keys[at] == keys
        out, left = np.where(hit, self.chances[at], 0.0).astype(float), np.flatnonzero(~hit)
        at = self.place(keys[left], 1)
        hit[left] = self.keys[at] == keys[left]
        out[left] = np.where(hit[left], self.chances[at], 0.0)
        return out, hit


_SPREAD = mix(np.array([1, 2], np.uint64)) | np.uint64(1)


def slots(keys: np.ndarray, chances: np.ndarray) -> Slots:
    """The first of ``keys`` that have the same places win them."""
    out, left = Slots(np.full(SLOTS, -1), np.zeros(SLOTS, np.float32)), np.arange(len(keys))
    for way in range(2):
        at = Slots.place(keys[left], way)
        free = out.keys[at] == -1
        won, first = np.unique(at[free], return_index=True)
        first = left[free][first]
        out.keys[won], out.chances[won] = keys[first], chances[first]
        left = left[~np.isin(left, first)]
    return out


def _score(batches: Iterator[pa.RecordBatch], known: np.ndarray, counts: np.ndarray, kept: Slots) -> Iterator[pa.RecordBatch]:
    """Scores of whole texts; words and grams outside the in-memory tables are handed on in ``rare`` and ``grams``."""
    value = np.log10(counts + 1.0)
    at_end = value[np.searchsorted(known, END)] if len(known) else 0.0
    for batch in batches:
        for block in blocks(batch.column("text"), BLOCK):
            found = words(block)
            key, starts = grams(block, found)
            chance, met = kept.find(key)
            score = np.add.reduceat(chance, starts[:-1])
            hashes = found.hashes.view(np.int64)
            logs, hit = _look_up(hashes, known, value)
            sums = np.r_[0.0, np.cumsum(logs)][found.begin]
            hits = np.r_[0, np.cumsum(hit)][found.begin]
            missed = np.r_[0, np.cumsum(~hit)][found.begin]
            unmet = np.r_[0, np.cumsum(~met)][starts]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(block.first, len(score)), pa.array(np.diff(found.begin) + 1),
                pa.array(np.diff(hits) + (len(known) > 0)), pa.array(np.diff(sums) + at_end), pa.array(score),
                pa.array(np.diff(starts)),
                pa.ListArray.from_arrays(pa.array(missed, pa.int32()), pa.array(hashes[~hit])),
                pa.ListArray.from_arrays(pa.array(unmet, pa.int32()), pa.array(key[~met]))],
                names=["doc_id", "n_tokens", "hits", "sums", "score", "n_bytes", "rare", "grams"])


def score_texts(docs: DataFrame, learned: Column, scored: Column | None = None) -> DataFrame:
    """Score texts of ``docs`` (doc_id, text, ...) by models of those of its rows that are ``learned`` from.

    One row per row that is ``scored`` (default: all): n_tokens (words and one
    end), n_known (those met in texts to learn from), train_tokens, base_score
    (log10 likelihood under the unigram baseline), score (log10 likelihood under
    the mixed model) and bits_per_byte of the text's normal form.  NULL texts are
    empty: only the end is predicted.  With nothing to learn from, every bit counts
    as even.  Counts and mixing weights come from all texts to learn from.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "context_mixing")
    text, scored = F.col("text").cast("string").alias("text"), F.lit(True) if scored is None else scored
    counts = materialize(spark, docs.select(
        text, F.coalesce(learned, F.lit(False)).alias("learned"), F.coalesce(scored, F.lit(False)).alias("scored"))
        .mapInArrow(_count, "kind int, key long, n long, uses long")
        .groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), f"{folder}/counts")
    tokens, distinct = counts.where(f"kind = {_WORD}").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    often = (counts.where(f"kind = {_WORD}").where((F.col("n") > tokens // FREQUENT) | (F.col("key") == END))
                   .select("key", "n").toArrow().sort_by("key"))
    chances = _chances(counts.where(f"kind = {_GRAM}").select("key", "n", "uses"), folder)
    sizes, least = chances.groupBy("level").count().orderBy(F.desc("level")).collect(), 1 << 30
    for level, size in zip(sizes, np.cumsum([r["count"] for r in sizes])):
        least = level["level"] if size <= KEPT else least
    kept = chances.where(F.col("level") >= least).toArrow().sort_by([("level", "descending"), ("key", "ascending")])
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = materialize(spark, docs.where(scored).select("doc_id", text).mapInArrow(
        partial(_score, known=often["key"].to_numpy(), counts=often["n"].to_numpy(),
                kept=slots(kept["key"].to_numpy(), kept["chance"].to_numpy())),
        f"doc_id {kind}, n_tokens long, hits long, sums double, score double, n_bytes long, rare array<long>, grams array<long>")
        .withColumn("row", F.monotonically_increasing_id()), f"{folder}/scored")
    rest = (scored.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count(F.lit(1)).alias("times"))
                  .join(counts.where(f"kind = {_WORD}").select("key", "n"), "key")
                  .groupBy("row").agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"),
                                      F.sum("times").alias("more_hits")))
    joined = (scored.select("row", F.explode("grams").alias("key"))
                    .join(chances.select("key", "chance"), "key")
                    .groupBy("row").agg(F.sum("chance").alias("more_score")))
    score = F.col("score") + F.coalesce("more_score", F.lit(0.0))
    return scored.join(rest, "row", "left").join(joined, "row", "left").select(
        "doc_id", "n_tokens", (F.col("hits") + F.coalesce("more_hits", F.lit(0))).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("sums") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        score.alias("score"), (-score / F.log10(F.lit(2.0)) / F.col("n_bytes")).alias("bits_per_byte"))


def _chances(pairs: DataFrame, folder: str) -> DataFrame:
    """(key, chance, level) of each gram in use: log10 of its probability, and the rank of its number of uses."""
    short = (pairs.where("n > 0").groupBy(F.expr(f"shiftright(key, {8 * (ORDERS + 1 - SHORT)})").alias("before"), F.expr("key & 255").alias("byte"))
                  .agg(F.sum("n").alias("n")).toArrow())
    n = short["n"].to_numpy()
    key = short["before"].to_numpy() << 8 * (ORDERS + 1 - SHORT) | short["byte"].to_numpy()
    counts = [counted(key, n, order) for order in range(1, SHORT + 1)]
    total = int(n.sum())
    # Read by every pass of learning, so kept with the contexts of a task together.
    owned = (pairs.withColumn("context", F.shiftright("key", 8 * (ORDERS - SHORT)))
                  .repartition("context").sortWithinPartitions("context").checkpoint())
    if total:
        model = _learn(owned, counts, total)
    else:
        model = Model(np.zeros((8 * (ORDERS + 1), ORDERS + 1)), np.zeros((8 * (ORDERS + 1), BUCKETS)))
    return materialize(pairs.sparkSession, owned.mapInArrow(
        partial(_predict, short=counts, model=model), "key long, uses long, chance double")
        .select("key", "chance", F.floor(8 * F.log2("uses")).cast("int").alias("level")), f"{folder}/chances")
