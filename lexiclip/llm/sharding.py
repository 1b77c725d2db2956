"""Shards of equal load by vector bin packing.

A load has three parts: bytes, tokens and rows.  Equal texts belong together,
so they form a group, which is placed as a whole: largest first, each into the
shard where the dot product of its load and the shard's residual capacity is
highest.  Only a group that no shard could hold is split.  There may be billions
of small groups, each far below a shard's capacity; those are gathered by hash
into bundles, which are placed like groups.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiclip.session import run_dir
from lexiclip.sources.tables import materialize

BUNDLES = 8192       # of small groups; a group above a bundle's fair share is placed on its own
ROWS = 200_000       # of a group or bundle that are numbered by one task


def pack(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each load vector; capacities are equal and sum to the total load."""
    loads = loads / np.maximum(loads.sum(axis=0), 1e-300) * shards  # each shard's capacity is 1 in every part
    residual, out = np.ones((shards, loads.shape[1])), np.zeros(len(loads), np.int64)
    for k in np.argsort(-loads.sum(axis=1), kind="stable"):
        out[k] = np.argmax(residual @ loads[k])
        residual[out[k]] -= loads[k]
    return out


def _measured(docs: DataFrame, keep: list[str]) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        *keep, (F.octet_length(text) + 1).cast("long").alias("size"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_text_key"),
        F.xxhash64("doc_id").alias("_own_key"))


def assign_shards(docs: DataFrame, shards: int = 8, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: doc_id) with size, tokens, text_crc32, shard and slot, per row of ``docs`` (doc_id, text, ...).

    ``size`` is the text's UTF-8 length plus 1 (NULL: 1), ``text_crc32`` that of
    its bytes (NULL: of none).  ``slot`` numbers the rows of a shard from 0
    without gaps.  Rows of equal text share a shard unless they exceed a shard's
    capacity in bytes, tokens or rows; such a group is dealt by doc_id into pieces
    of about a quarter of a shard.  Repeated rows are rows of their own.  An empty
    table gives an empty result.  Input columns with the names of results are
    replaced.
    """
    spark = docs.sparkSession
    keep = [c for c in keep or ["doc_id"] if c not in ("size", "tokens", "text_crc32", "shard", "slot")]
    facts = materialize(spark, _measured(docs, ["doc_id"]), f"{run_dir(spark, 'shards')}/facts")
    load = [F.sum("size"), F.sum("tokens"), F.count(F.lit(1))]
    total = [max(1, x or 0) for x in facts.agg(*load).first()]
    # In each part of the load at most BUNDLES groups can exceed a fair share.
    large = (facts.groupBy("_text_key").agg(*[x.alias(f"_{k}") for k, x in enumerate(load)])
                  .withColumn("_most", F.greatest(*[F.col(f"_{k}") / t for k, t in enumerate(total)]))
                  .where((F.col("_2") > 1) & (F.col("_most") > 1 / BUNDLES))
                  .select("_text_key", F.when(F.col("_most") * shards > 1, F.ceil(4 * F.col("_most") * shards)).otherwise(1).alias("_pieces")))

    def bundled(rows: DataFrame) -> DataFrame:
        own = F.xxhash64("_text_key", F.pmod("_own_key", F.col("_pieces")))
        return (rows.join(F.broadcast(large), "_text_key", "left")
                    .withColumn("_bundle", F.when(F.col("_pieces").isNotNull(), own).otherwise(F.pmod("_text_key", F.lit(BUNDLES)))))

    loads = sorted(map(tuple, bundled(facts).groupBy("_bundle").agg(*load).collect()))
    placed = pack(np.array([r[1:] for r in loads], float).reshape(-1, 3), shards).tolist()
    places = F.broadcast(spark.createDataFrame(
        [(r[0], shard, -(-r[3] // ROWS)) for r, shard in zip(loads, placed)], "_bundle long, shard int, _parts long"))

    def dealt(rows: DataFrame) -> DataFrame:
        return bundled(rows).join(places, "_bundle").withColumn("_part", F.pmod("_own_key", F.col("_parts")))

    first, table = [0] * shards, []
    for shard, bundle, part, rows in sorted(map(tuple, dealt(facts).groupBy("shard", "_bundle", "_part").count().collect())):
        table.append((bundle, part, first[shard]))
        first[shard] += rows
    firsts = F.broadcast(spark.createDataFrame(table, "_bundle long, _part long, _first long"))
    order = Window.partitionBy("_bundle", "_part").orderBy("doc_id", "_text_key")
    return (dealt(facts if keep == ["doc_id"] else _measured(docs, keep)).join(firsts, ["_bundle", "_part"])
            .withColumn("slot", F.col("_first") + F.row_number().over(order) - 1)
            .select(*keep, "size", "tokens", "text_crc32", "shard", "slot"))
