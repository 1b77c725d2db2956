"""Language identification by the nearest of several centroids per language.

A text is the normalised TF-IDF vector of its hashed byte trigrams (A-Z as
a-z, everything in ASCII that is no letter as a space).  Each language has a
few centroids, found by clustering a sample of its labelled documents, so a
language may hold several kinds of text.  The nearest centroid by cosine names
the language; a text too far from all of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclip.llm.textbytes import Block, blocks, fold
from lexiclip.session import run_dir
from lexiclip.sources.tables import materialize

DIMENSIONS = 4096
SAMPLE = 500         # labelled documents per language that centroids are fitted on, about
CENTROIDS = 4        # per language
FLOOR = 0.25         # a text is rejected below this share of its centroid's usual similarity ...
SURE_BYTES = 200     # ... if it is at least this long; shorter ones say too little
UNKNOWN = "und"

_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[:128] = 32
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)


class Model(NamedTuple):
    weights: np.ndarray    # inverse document frequency per dimension
    centroids: np.ndarray  # one unit vector per row
    names: list[str]       # language of each centroid
    usual: np.ndarray      # median similarity of a centroid's own documents


def trigram_counts(block: Block) -> np.ndarray:
    """Counts of hashed trigrams, one row per text; white-space-only trigrams do not count."""
    texts = len(block.offsets) - 1
    code = _FOLDED[block.data]
    if len(code) < 3:
        return np.zeros((texts, DIMENSIONS), np.float32)
    packed = code[:-2] << np.uint32(16) | code[1:-1] << np.uint32(8) | code[2:]
    slot = (packed * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64)
    lengths = np.diff(block.offsets)
    row = np.repeat(np.arange(texts), lengths)[:-2]
    keep = (packed != 0x202020) & (row == np.repeat(np.arange(texts), lengths)[2:])
    return np.bincount(slot[keep] + row[keep] * DIMENSIONS, minlength=texts * DIMENSIONS).reshape(texts, -1).astype(np.float32)


def _chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for block in blocks(column):
        for a in range(0, len(block.offsets) - 1, 256):
            part = block.offsets[a: a + 257]
            yield block.first + a, trigram_counts(Block(0, block.data[part[0]: part[-1]], part - part[0]))


def _unit(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.sqrt(counts) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, texts = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for _, counts in _chunks(batch.column("text")):
            seen += (counts > 0).sum(axis=0)
            texts += len(counts)
    yield pa.RecordBatch.from_pydict({"slot": np.arange(-1, DIMENSIONS), "n": np.r_[texts, seen]})


def _vectors(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, counts in _chunks(batch.column("text")):
            vectors = _unit(counts, weights).astype(np.float16)
            yield pa.RecordBatch.from_pydict({
                "lang": batch.column("lang").slice(first, len(counts)),
                "vector": pa.array([v.tobytes() for v in vectors], pa.binary())})


def _cluster(vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from evenly spread starts; empty clusters vanish."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)]
    for _ in range(12):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack([vectors[own == k].sum(axis=0) for k in np.unique(own)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    near = vectors @ centroids.T
    own = near.argmax(axis=1)
    return centroids, np.array([np.median(near[own == k, k]) if (own == k).any() else 0 for k in range(len(centroids))])


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from (doc_id, text, lang): trigram weights from all rows, centroids from ``sample`` per language."""
    labelled = labelled.where("lang is not null").select("doc_id", "text", "lang")
    slots = {r[0]: r[1] for r in labelled.select("text").mapInArrow(_document_frequency, "slot long, n long")
             .groupBy("slot").agg(F.sum("n")).collect()}
    weights = np.log((1 + slots.get(-1, 0)) / (1 + np.array([slots.get(k, 0) for k in range(DIMENSIONS)]))).astype(np.float32) + 0.1
    # Written first, so that the short list is known to be short and texts stay where they are.
    sizes = materialize(labelled.sparkSession, labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("size")),
                        f"{run_dir(labelled.sparkSession, 'languages')}/sizes")
    chance = (F.pmod(F.xxhash64("doc_id", F.lit("centroids")), F.lit(1 << 30)) / float(1 << 30))
    picked = labelled.join(sizes, "lang").where(chance * F.col("size") < sample)
    rows = picked.select("lang", "text").mapInArrow(partial(_vectors, weights=weights), "lang string, vector binary").toArrow()
    names, centroids, usual = [], [np.zeros((0, DIMENSIONS), np.float32)], [np.zeros(0)]
    for name in sorted(pc.unique(rows["lang"]).to_pylist()):
        own_rows = rows.filter(pc.equal(rows["lang"], name)).sort_by("vector")["vector"].to_pylist()
        vectors = np.frombuffer(b"".join(own_rows), np.float16).reshape(len(own_rows), -1).astype(np.float32)
        found, own = _cluster(vectors[vectors.any(axis=1)], CENTROIDS) if vectors.any() else (vectors[:0], np.zeros(0))
        names += [name] * len(found)
        centroids.append(found)
        usual.append(own)
    return Model(weights, np.concatenate(centroids), names, np.concatenate(usual))


def _nearest(batches: Iterator[pa.RecordBatch], model: Model, keep: list[str]) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.names, UNKNOWN], dtype=object)
    for batch in batches:
        text = batch.column("text")
        best, score = np.full(len(text), len(model.names)), np.zeros(len(text))
        if model.names:
            for first, counts in _chunks(text):
                near = _unit(counts, model.weights) @ model.centroids.T
                best[first: first + len(counts)] = near.argmax(axis=1)
                score[first: first + len(counts)] = near.max(axis=1)
        known = pc.fill_null(batch.column("_letters"), False).to_numpy(zero_copy_only=False) & (best < len(model.names))
        sure = pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False) >= SURE_BYTES
        far = sure & (score < FLOOR * np.r_[model.usual, 0][best])
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in keep], pa.array(names[np.where(known, best, -1)], pa.string()),
             pa.array(np.where(known, np.clip(score, 0, 1), 0)), pa.array(~known | far)],
            names=[*keep, "lang_pred", "score", "rejected"])


def identify(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` (default: all) with lang_pred, score (cosine, 0 to 1) and rejected.

    ``text`` decides alone.  NULL texts and those without a letter are ``und``
    with score 0 and rejected, as is everything when no language was learned.
    A text far from every centroid keeps its nearest language and is rejected.
    Input columns with the names of results are replaced.
    """
    keep = [c for c in keep or docs.columns if c not in ("lang_pred", "score", "rejected")]
    read = docs.select(*dict.fromkeys([*keep, "text"]), F.col("text").rlike(r"\p{L}").alias("_letters"))
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return read.mapInArrow(partial(_nearest, model=model, keep=keep),
                           f"{fields}, lang_pred string, score double, rejected boolean")


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that is never learned from."""
    return fold(doc_id, 5) == 0
