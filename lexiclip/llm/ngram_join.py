"""Near-duplicate texts by the Jaccard similarity of their word shingles.

Documents whose shingle sets are equal form one class first, so exact copies
never meet pairwise.  Sets are banded by size, so that sets of compatible size lie
in the same or in neighbouring bands; those that also agree on a group of minimum
hashes share a tile.  Within a tile sets are compared first by hashed bitmap
signatures: a signature keeps, for each of its bits, the parity of the
shingles hashed there, so the bits in which two signatures differ never exceed
the shingles in which the sets differ, and the overlap is bounded from above.
What passes is only a candidate.  Connected candidates then come together with
their whole sorted sets, and exact intersections decide the links.

The keys are chosen so that a pair at the similarity limit of 0.8 misses all
of them with probability 6e-7; above the limit the chance falls quickly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclip.llm.components import connected_components
from lexiclip.llm.grouping import groups, merge, tiles
from lexiclip.llm.textbytes import blocks, mix, shingle_sets, words
from lexiclip.session import run_dir
from lexiclip.sources.tables import materialize

WIDTH = 5            # words in a shingle
PERCENT = 80         # least similarity of a link, in percent
BAND = 1.2500001     # sizes whose ratio is below it share a band or lie in neighbouring ones
KEYS, AGREE = 20, 3  # tile keys per set, and minimum hashes that form one key
BITS = 1024          # bits of a signature
TILE_ROWS = 8192     # signatures compared in one task at once, at most
TILE_SHINGLES = 8 << 20  # shingles held by one task at once, at most

_SALTS = mix(np.arange(1, KEYS * AGREE + 1, dtype=np.uint64))[:, None]


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name for a set: equal sets, and in practice only those, share it."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The parity of the shingles that fall on each bit, as 64-bit words."""
    return np.packbits(np.bincount(shingles % np.uint64(BITS), minlength=BITS).astype(np.uint8) & 1).view(np.uint64)


def tile_keys(shingles: np.ndarray) -> np.ndarray:
    least = ((shingles[None, :] ^ _SALTS) * np.uint64(0x9E3779B97F4A7C15)).min(axis=1).reshape(KEYS, AGREE)
    key = np.arange(KEYS, dtype=np.uint64)
    for k in range(AGREE):
        key = mix(key + least[:, k])
    return key.view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            sets = shingle_sets(words(block), WIDTH)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").slice(block.first, len(sets)),
                "mark": batch.column("mark").slice(block.first, len(sets)),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([set_id(s) for s in sets], pa.int64()),
                "keys": pa.array([tile_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                "bits": pa.array([signature(s).tobytes() for s in sets], pa.binary())})


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each class of a tile to the smallest id that compatible signatures lead to."""
    for table, bounds in groups(batches, "tile"):
        ids, sizes = table.column("node").to_numpy(), table.column("n_shingles").to_numpy()
        pieces, crossed = table.column("piece").to_numpy(), table.column("crossed").to_numpy()
        bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(len(ids), -1)
        left, right = [], []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            roots = np.arange(b - a)
            for i in range(b - a - 1):
                other = np.flatnonzero(roots != roots[i])
                other = other[other > i] + a
                n, m = sizes[a + i], sizes[other]
                other = other[100 * np.minimum(n, m) >= PERCENT * np.maximum(n, m)]
                if crossed[a]:
                    other = other[pieces[other] != pieces[a + i]]
                apart = np.bitwise_count(bits[other] ^ bits[a + i]).sum(axis=1, dtype=np.int64)
                for j in other[may_link(n, sizes[other], apart)]:
                    merge(roots, i, int(j) - a)
            moved = np.flatnonzero(roots != np.arange(b - a))
            left.append(ids[a + moved])
            right.append(ids[a + roots[moved]])
        if left:
            yield pa.RecordBatch.from_pydict({"a": np.concatenate(left), "b": np.concatenate(right)})


def may_link(n: np.ndarray, m: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Whether sets of ``n`` and ``m`` shingles that differ in at least ``apart`` can reach the limit."""
    return (100 + PERCENT) * (n + m - apart) >= 2 * PERCENT * (n + m)


def linked(one: np.ndarray, two: np.ndarray) -> bool:
    """Exact test on two sorted sets."""
    both = np.concatenate([one, two])
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= PERCENT * (len(one) + len(two) - common)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links within a tile of connected candidates, as links to the smallest id."""
    for table, bounds in groups(batches, "tile"):
        ids = table.column("node").to_numpy()
        pieces, crossed = table.column("piece").to_numpy(), table.column("crossed").to_numpy()
        texts = table.column("text").chunk(0)
        left, right = [], []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            sets = [s for block in blocks(texts.slice(a, b - a)) for s in shingle_sets(words(block), WIDTH)]
            # A repeated doc_id also brings texts of other classes along: they take no part.
            sets = [s if set_id(s) == k else s[:0] for s, k in zip(sets, ids[a:b].tolist())]
            sizes, bits = np.array([len(s) for s in sets]), np.stack([signature(s) for s in sets])
            own, roots = pieces[a:b], np.arange(b - a)
            for i in np.flatnonzero(sizes[:-1]).tolist():
                other = np.arange(i + 1, b - a)[sizes[i + 1:] > 0]
                if crossed[a]:
                    other = other[own[other] != own[i]]
                apart = np.bitwise_count(bits[other] ^ bits[i]).sum(axis=1, dtype=np.int64)
                hopeful = may_link(sizes[i], sizes[other], apart)
                other = other[hopeful][np.argsort(apart[hopeful], kind="stable")]  # likely links first
                while len(other := other[roots[other] != roots[i]]):
                    if linked(sets[i], sets[other[0]]):
                        merge(roots, i, int(other[0]))
                    other = other[1:]
            moved = np.flatnonzero(roots != np.arange(b - a))
            left.append(ids[a + moved])
            right.append(ids[a + roots[moved]])
        if left:
            yield pa.RecordBatch.from_pydict({"a": np.concatenate(left), "b": np.concatenate(right)})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row (doc_id, n_shingles, component_id) per row of ``docs`` (doc_id, text, ...).

    Documents link when 100 * |A and B| >= 80 * |A or B| for their sets of
    distinct 5-word shingles (fewer words: the whole sequence as one).
    ``component_id`` is the smallest doc_id reachable by links, itself
    included.  Texts that are NULL or without words have an empty set and link
    with nothing.  Rows that repeat a doc_id are documents of their own that
    share the id.  Other columns are ignored.
    """
    return _grouped(docs).select("doc_id", "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, all columns as they are.

    The row of the smallest doc_id stays.  Rows that share a doc_id but hold
    different texts are told apart by their text.  Rows without a doc_id and
    texts that are NULL or without words are duplicates of nothing: all stay.
    """
    first = (_grouped(docs).where("doc_id is not null and n_shingles > 0")
             .groupBy("group").agg(F.min(F.struct("doc_id", "mark")).alias("first"))
             .select(F.col("first.doc_id").alias("_id"), F.col("first.mark").alias("_first")))
    single = F.col("doc_id").isNull() | ~F.coalesce(F.col("text").cast("string").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    marked = docs.where(~single).withColumn("_mark", _mark())
    kept = marked.join(first, (F.col("doc_id").cast("long") == F.col("_id")) & (F.col("_mark") == F.col("_first")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_mark"]).select(*docs.columns).union(docs.where(single))


def _mark() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def _grouped(docs: DataFrame) -> DataFrame:
    """The groups of ``near_duplicates``, with a hash of each text and a name for each group that no other shares."""
    spark = docs.sparkSession
    folder = run_dir(spark, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    facts = materialize(spark, texts.withColumn("mark", _mark()).mapInArrow(
        _describe, "doc_id long, mark long, n_shingles long, node long, keys array<long>, bits binary"), f"{folder}/facts")
    classes = materialize(spark, facts.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"),
        *[F.any_value(c).alias(c) for c in ("n_shingles", "keys", "bits")]), f"{folder}/classes")
    # A set is in the tile of its own band and in the next one, where it meets larger sets only.
    band = F.floor(F.log("n_shingles") / F.log(F.lit(BAND)))
    keyed = classes.select("node", F.explode("keys").alias("key"), band.alias("own")).withColumn(
        "band", F.explode(F.array("own", F.col("own") + 1)))
    shared = (keyed.groupBy("key", "band").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("own") == F.col("band")).alias("larger"))
                   .where("n > 1 and larger").drop("n", "larger"))
    rows = keyed.drop("own").join(shared, ["key", "band"]).join(classes.select("node", "n_shingles", "bits"), "node")
    maybe = connected_components(
        tiles(rows, ["key", "band"], "node", F.lit(1), TILE_ROWS)
        .select("tile", "piece", "crossed", "node", "n_shingles", "bits")
        .mapInArrow(_candidates, "a long, b long")).withColumnRenamed("id", "node")
    whole = classes.select("node", "doc_id", "n_shingles").join(maybe, "node").join(texts, "doc_id")
    sure = connected_components(
        tiles(whole, ["component"], "node", F.col("n_shingles"), TILE_SHINGLES)
        .select("tile", "piece", "crossed", "node", "text")
        .mapInArrow(_verify, "a long, b long")).withColumnRenamed("id", "node")
    joined = classes.select("node", "doc_id", "copies").join(sure, "node", "left")
    named = (joined.where("component is not null").groupBy("component")
                   .agg(F.min("doc_id").alias("component_id")))
    found = (joined.where("copies > 1 or component is not null").join(named, "component", "left")
                   .select("node", "component", F.coalesce("component_id", "doc_id").alias("component_id")))
    return (facts.join(found, "node", "left")
                 .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                         "mark", F.coalesce("component", "node").alias("group")))
