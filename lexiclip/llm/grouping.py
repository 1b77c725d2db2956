"""Groups of bounded size inside Arrow partitions.

Pairwise operators compare rows that share a key.  A key can own a large part
of all rows, so groups are first cut into tiles: a group above a stated
capacity is dealt into pieces, and every two pieces meet in one tile.  Every
pair of rows of a group then meets in exactly one tile (rows of the same piece
in the piece's own tile), and no task ever holds more than one tile.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tiles(rows: DataFrame, keys: Sequence[str], row_id: str, weight: Column, capacity: int) -> DataFrame:
    """Copy each row into the tiles of its group, dropping groups of one row.

    Adds ``tile`` (long) which identifies the tile together with ``keys``,
    ``piece`` (int) and ``crossed`` (boolean: only pairs of different pieces
    count in this tile).  Rows come out partitioned and sorted by tile.
    """
    totals = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_w"))
                  .where("_n > 1")
                  .select(*keys, F.ceil(2 * F.col("_w") / capacity).cast("int").alias("_pieces")))
    dealt = (rows.join(totals, list(keys))
                 .withColumn("_pieces", F.when(F.col("_pieces") <= 2, 1).otherwise(F.col("_pieces")))
                 .withColumn("piece", F.pmod(F.xxhash64(row_id), F.col("_pieces")).cast("int"))
                 .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))))
    low, high = F.least("piece", "_other"), F.greatest("piece", "_other")
    return (dealt.withColumn("tile", F.xxhash64(*keys, low, high))
                 .withColumn("crossed", low != high).drop("_pieces", "_other")
                 .repartition("tile").sortWithinPartitions("tile"))


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Runs of equal ``key`` from sorted batches: a table of whole runs and their bounds."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        values = batch.column(key).to_numpy(zero_copy_only=False)
        if values[0] == values[-1] and (len(held) == 1 or held[0].column(key)[0].as_py() == values[0]):
            continue
        cut = int(np.searchsorted(values, values[-1]))  # the last run may go on in the next batch
        yield _runs([*held[:-1], batch.slice(0, cut)], key)
        held = [batch.slice(cut)]
    if held:
        yield _runs(held, key)


def _runs(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    values = table.column(key).to_numpy()
    return table, np.flatnonzero(np.r_[True, values[1:] != values[:-1], True])


def merge(roots: np.ndarray, a: int, b: int) -> None:
    """Join the classes of ``a`` and ``b``; ``roots`` names the smallest member of each class."""
    low, high = sorted((roots[a], roots[b]))
    roots[roots == high] = low
