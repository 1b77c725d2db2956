"""Text quality by pairwise ranking.

A Bradley-Terry model gives each document a hidden strength, linear in plain
features of its text; of two documents the one of better quality wins with the
logistic of the difference.  It is learned from all pairs of a good and a bad
labelled document.  The strength at the quantile that equals the share of bad
labelled documents becomes the threshold, and maps to a score of 0.3.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclip.llm.textbytes import SPACE, Block, blocks, fold, words
from lexiclip.operators.ordered import dense_ids
from lexiclip.session import run_dir
from lexiclip.sources.tables import materialize

THRESHOLD = 0.3
RIDGE = 1e-3
BINS = 8             # per unit of strength; documents of a bin share their chances against all others
FEATURES = ("log_words", "word_length", "upper", "digits", "symbols", "symbol_ends", "distinct",
            "repeats", "lone_symbols", "long_words", "spaces")

_UPPER, _DIGITS, _SYMBOLS = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_UPPER[65:91] = _DIGITS[48:58] = True
_SYMBOLS[[*range(33, 44), *range(47, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def measure(block: Block) -> np.ndarray:
    """The features of each text of a block, all from whole texts; empty texts have zeros."""
    data, offsets = block.data, block.offsets
    found = words(block)
    count = np.diff(found.begin)
    size, many = np.maximum(np.diff(offsets), 1), np.maximum(count, 1)

    def per_text(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags)][ends])

    if not len(found.hashes):
        return np.zeros((len(count), len(FEATURES)))
    length = found.end - found.start
    ends = _SYMBOLS[data[found.end - 1]]
    repeat = np.r_[False, found.hashes[1:] == found.hashes[:-1]]
    repeat[found.begin[:-1][count > 0]] = False  # a text's first word follows none
    owner = np.repeat(np.arange(len(count)), count)
    order = np.lexsort((found.hashes, owner))
    new = np.r_[True, (found.hashes[order][1:] != found.hashes[order][:-1]) | (owner[1:] != owner[:-1])]
    shares = [np.log1p(count), per_text(length, found.begin) / many, per_text(_UPPER[data], offsets) / size,
              per_text(_DIGITS[data], offsets) / size, per_text(_SYMBOLS[data], offsets) / size,
              per_text(ends, found.begin) / many, per_text(new, found.begin) / many ** 0.9,
              per_text(repeat, found.begin) / many, per_text(ends & (length == 1), found.begin) / many,
              per_text(length > 30, found.begin) / many, per_text(SPACE[data], offsets) / size]
    return np.where(count[:, None] > 0, np.stack(shares, axis=1), 0.0)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            values = measure(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.first, len(values)), *map(pa.array, np.ascontiguousarray(values.T))],
                names=["doc_id", *FEATURES])


def shaped() -> list[Column]:
    """Shares are most telling near zero, so their roots enter beside them."""
    return [F.col(f) for f in FEATURES] + [F.sqrt(f) for f in FEATURES]


def _total(columns: list[Column], weights: np.ndarray) -> Column:
    total = F.lit(0.0)
    for column, w in zip(columns, weights.tolist()):
        total = total + column * w
    return total


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the products of every two columns, for bad and for good documents."""
    sums = None
    for batch in batches:
        good, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        z = np.stack(columns, axis=1)
        own = np.stack([z[~good].T @ z[~good], z[good].T @ z[good]]).ravel()
        sums = own if sums is None else sums + own
    if sums is not None:
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(sums)), "value": sums})


def _pairs(known: DataFrame, weights: np.ndarray, scatter: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The loss over all pairs of a good and a bad row of ``known``, its downward slope and about its curvature.

    Rows of like strength have the same chances, so one sum per bin of strength stands
    for them, and no pair is formed.
    """
    columns = [F.col(c) for c in known.columns[1:]]
    strength = _total(columns, weights)
    rows = (known.withColumn("strength", strength)
                 .groupBy("good", F.round(BINS * F.greatest(F.lit(-40.0), F.least(F.lit(40.0), "strength"))).alias("bin"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("strength").alias("s"), *[F.sum(c) for c in columns])
                 .toArrow().sort_by([("good", "ascending"), ("bin", "ascending")]))
    good = rows["good"].to_numpy()
    table = np.stack([c.to_numpy().astype(float) for c in rows.columns[2:]], axis=1)
    (m, s, x), (n, r, y) = ((t[:, 0], t[:, 1] / t[:, 0], t[:, 2:]) for t in (table[good], table[~good]))
    gap, all_pairs = s[:, None] - r, m.sum() * n.sum()
    lost = 1 / (1 + np.exp(np.clip(gap, -80, 80)))
    even = lost * (1 - lost) / all_pairs
    loss = m @ np.logaddexp(0, -gap) @ n / all_pairs + RIDGE / 2 * weights @ weights
    slope = (lost @ n @ x - m @ lost @ y) / all_pairs - RIDGE * weights
    cross = x.T @ even @ y
    curve = RIDGE * np.eye(len(weights)) - cross - cross.T
    for count, sums, weight, whole in ((m, x, even @ n, scatter[1]), (n, y, m @ even, scatter[0])):
        between = (sums / count[:, None]).T
        curve += between * (weight * count) @ between.T + (weight @ count) * (whole - between @ sums) / count.sum()
    return float(loss), slope, curve


def fit(known: DataFrame) -> tuple[np.ndarray, float, float]:
    """Center, spread and weights of the shaped features, threshold and scale of the strength.

    ``known`` has ``good`` and the features; it needs rows of both kinds, and all of them count.
    """
    spark, folder, columns = known.sparkSession, run_dir(known.sparkSession, "quality"), shaped()
    total, good, *facts = known.agg(F.count(F.lit(1)), F.sum(F.col("good").cast("long")), *map(F.avg, columns),
                                    *map(F.stddev_pop, columns)).first()
    center, spread = np.array(facts[:len(columns)]), np.array(facts[len(columns):]) + 1e-9
    known = materialize(spark, known.select("good", *[
        ((c - m) / s).alias(f"z{k}") for k, (c, m, s) in enumerate(zip(columns, center.tolist(), spread.tolist()))]), f"{folder}/known")
    products = known.mapInArrow(_scatter, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    scatter = products.sort_by("at")["value"].to_numpy().reshape(2, len(columns), len(columns))
    weights, step = np.zeros(len(columns)), np.zeros(len(columns))
    least, slope, curve = _pairs(known, weights, scatter)
    for _ in range(100):  # Newton steps, shorter where the loss would rise
        step = np.linalg.solve(curve, slope) if slope is not None else step / 4
        if np.abs(step).max() < 1e-5:
            break
        loss, *rest = _pairs(known, weights + step, scatter)
        slope = None
        if loss <= least:
            weights, least, (slope, curve) = weights + step, loss, rest
    strength = known.select(_total([F.col(c) for c in known.columns[1:]], weights).alias("strength"))
    middle = (total - 1) * (1 - good / total)
    ranked = dense_ids(strength, ["strength"], 0, "place").where(F.col("place").isin(math.floor(middle), math.ceil(middle)))
    threshold, scale = ranked.agg(F.avg("strength")).first()[0], strength.agg(F.stddev_pop("strength")).first()[0]
    return np.stack([center, spread, weights]), threshold, scale / 3 + 1e-9


def rate(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, predicted) per row of ``docs`` (doc_id, text, ...), learned from ``labels`` (doc_id, quality).

    ``score`` lies between 0 and 1, higher for better texts; ``predicted`` is 1
    from 0.3 upwards.  NULL and empty texts are scored as texts without words.
    Without labels of both kinds every document scores 0.5.  Pass only the
    labels to learn from; all of them count, repeated ones of a document too.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "quality")
    kind = docs.schema["doc_id"].dataType.simpleString()
    facts = materialize(
        spark, docs.select("doc_id", F.col("text").cast("string").alias("text"))
                   .mapInArrow(_measured, f"doc_id {kind}, " + ", ".join(f"{f} double" for f in FEATURES)),
        f"{folder}/features")
    labels = labels.where("quality is not null").select("doc_id", (F.col("quality") > 0).alias("good"))
    known = materialize(spark, facts.join(labels, "doc_id").select("good", *FEATURES), f"{folder}/labelled")
    if known.select("good").distinct().count() < 2:
        return facts.select("doc_id", F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    (center, spread, weights), threshold, scale = fit(known)
    strength = _total(shaped(), weights / spread) - float(threshold + (center / spread * weights).sum())
    odds = F.exp(-strength / scale) * ((1 - THRESHOLD) / THRESHOLD)
    return (facts.select("doc_id", (1 / (1 + odds)).alias("score"))
                 .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def held_out(doc_id):
    """The fifth of the documents whose labels are never learned from."""
    return fold(doc_id, 5) == 0
