"""Connected components of a link table, as repeated joins.

Alternates the two star steps of the map-reduce algorithm for connected
components: every node's larger neighbours are linked to its smallest
neighbour, then every node's smaller neighbours are.  The link count never
grows by more than the nodes, and the links end as stars around the smallest
id of each component after few rounds.  Each round is written to the shared
folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclip.session import run_dir
from lexiclip.sources.tables import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every node that some link of (a, b) touches.

    ``component`` is the smallest id reachable.  Links from a node to itself
    and NULL ends say nothing and are ignored.
    """
    spark, folder = links.sparkSession, run_dir(links.sparkSession, "components")
    now = materialize(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), f"{folder}/0")
    state, step = _state(now), 0
    while state[0]:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(least, "u").where("v > u")
                     .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .union(lowest).where("u <> v").distinct())
        step += 1
        now = materialize(spark, small, f"{folder}/{step}")
        before, state = state, _state(now)
        if state == before:
            break
    stars = now.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return stars.union(now.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
