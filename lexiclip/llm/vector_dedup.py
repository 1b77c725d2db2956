"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors of one label are projected on many random directions.  Each projection
sorts the vectors along a line; two vectors collide on it when one lies in the
window centred on the other.  Near vectors collide on most lines, so the
number of collisions tells likely links from the rest, and only pairs that
reach a calibrated count are checked by their exact cosine.

One line separates little in high dimensions, so each line is first cut into
cells by the signs of a few further projections, more of them the larger the
largest label is; cells keep their size as the table grows.  The chance that a
pair at the similarity limit collides on a line follows from the angle, and
``plan`` chooses the number of lines and the least count so that such a pair is
missed with probability 1e-4 at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclip.llm.components import connected_components
from lexiclip.llm.grouping import groups, merge, tiles
from lexiclip.session import run_dir
from lexiclip.sources.tables import materialize

LIMIT = 0.98         # least cosine of a link
MISS = 1e-4          # chance to miss a pair at the limit, at most
CELL_ROWS = 512      # aimed size of a cell in the largest label
TILE_ROWS = 2048     # vectors compared in one task at once, at most
WINDOW = 2.5         # half a window, in standard deviations of a linked pair's distance on a line
SEED = 20


class Plan(NamedTuple):
    lines: int
    signs: int       # sign projections that cut a line into cells
    least: int       # collisions that make a pair worth checking
    window: float
    limit: float


def plan(largest: int, limit: float = LIMIT, miss: float = MISS) -> Plan:
    """Lines, cells and least count for labels of up to ``largest`` vectors."""
    signs = max(0, math.ceil(math.log2(max(1, largest) / CELL_ROWS)))
    angle = math.acos(limit)
    hit = (1 - angle / math.pi) ** signs * math.erf(WINDOW / math.sqrt(2))
    lines = 8
    while (1 - hit) ** lines + lines * hit * (1 - hit) ** (lines - 1) > miss:
        lines += 1
    least, below = 2, 0.0
    while (below := sum(math.comb(lines, k) * hit ** k * (1 - hit) ** (lines - k) for k in range(least + 1))) <= miss:
        least += 1
    return Plan(lines, signs, least, WINDOW * math.sqrt(2 - 2 * limit), limit)


def _project(batches: Iterator[pa.RecordBatch], how: Plan) -> Iterator[pa.RecordBatch]:
    """Cells and positions on every line, for the vectors that can link at all."""
    for batch in batches:
        column = batch.column("vector")
        lengths = column.value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            part = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
            x = part.astype(np.float64).reshape(len(rows), int(size))
            norm = np.sqrt((x / np.maximum(np.abs(x).max(axis=1, keepdims=True), 1e-300)) ** 2 @ np.ones(int(size)))
            x = x / np.maximum(np.abs(x).max(axis=1, keepdims=True), 1e-300) / norm[:, None]
            lines = np.random.default_rng([SEED, int(size)]).standard_normal((int(size), how.lines * (how.signs + 1)))
            spots = (x @ lines).reshape(len(rows), how.lines, how.signs + 1)
            cells = (spots[:, :, 1:] > 0) @ (1 << np.arange(how.signs)) if how.signs else np.zeros(spots.shape[:2])
            cells, places = cells.astype(np.int32), spots[:, :, 0].astype(np.float32)
            yield pa.RecordBatch.from_pydict({
                "node": batch.column("node").take(pa.array(rows)), "weight": batch.column("weight").take(pa.array(rows)),
                "label": batch.column("label").take(pa.array(rows)),
                "size": pa.array(np.full(len(rows), size, np.int32)),
                "cells": pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), how.lines).cast(pa.list_(pa.int32())),
                "places": pa.array([r.tobytes() for r in places], pa.binary()),
                "unit": pa.array([r.tobytes() for r in x], pa.binary())})


def _compare(batches: Iterator[pa.RecordBatch], how: Plan) -> Iterator[pa.RecordBatch]:
    """Links of each tile: counts per vector, and a link to the smallest vector reached."""
    for table, bounds in groups(batches, "tile"):
        ids, weight = table.column("node").to_numpy(), table.column("weight").to_numpy()
        line, pieces = table.column("line").to_numpy(), table.column("piece").to_numpy()
        crossed = table.column("crossed").to_numpy()
        cells = table.column("cells").chunk(0).flatten().to_numpy().reshape(len(ids), -1)
        places = np.frombuffer(b"".join(table.column("places").to_pylist()), np.float32).reshape(len(ids), -1)
        unit = table.column("unit")
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            order = a + np.argsort(places[a:b, line[a]], kind="stable")
            x = np.frombuffer(b"".join(unit.take(pa.array(order)).to_pylist()), np.float64).reshape(b - a, -1)
            spot, cell, w, piece = places[order], cells[order], weight[order], pieces[order]
            reach = np.searchsorted(spot[:, line[a]], spot[:, line[a]] + np.float32(how.window), side="right")
            links, roots = np.zeros(b - a, np.int64), np.arange(b - a)
            for i in range(b - a - 1):
                near = slice(i + 1, int(reach[i]))
                met = (cell[near] == cell[i]) & (np.abs(spot[near] - spot[i]) <= how.window)
                # A pair belongs to the first line on which it collides.
                good = (met.sum(axis=1) >= how.least) & (met.argmax(axis=1) == line[a])
                if crossed[a]:
                    good &= piece[near] != piece[i]
                j = i + 1 + np.flatnonzero(good)
                j = j[x[j] @ x[i] >= how.limit]
                if len(j):
                    links[i] += w[j].sum()
                    links[j] += w[i]
                    for k in j[roots[j] != roots[i]]:
                        merge(roots, i, int(k))
            hit = np.flatnonzero(links)
            if len(hit):
                yield pa.RecordBatch.from_pydict({
                    "a": ids[order[hit]], "b": ids[order[roots[hit]]], "links": links[hit]})


def near_duplicates(vectors: DataFrame, limit: float = LIMIT) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) per row of ``vectors`` (vec_id, embedding, label).

    Two vectors link when their labels are equal and not NULL and their cosine
    is ``limit`` or more.  Equal vectors of a label are compared once and
    counted with their number.  Vectors that are NULL, empty, zero or hold
    NULL or non-finite components link with nothing, nor do vectors of
    different lengths.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "near_vectors")
    # Adding 0.0 turns -0.0 into 0.0, so that equal vectors are equal as group keys.
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.transform("embedding", lambda v: v.cast("double") + F.lit(0.0)).alias("vector"))
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = (F.col("label").isNotNull() & F.col("vector").isNotNull() & ~bad
              & F.exists("vector", lambda v: v != 0))
    rows = rows.withColumn("node", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "vector")))
    classes = (rows.where("node is not null").groupBy("node")
                   .agg(F.any_value("label").alias("label"), F.any_value("vector").alias("vector"),
                        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("weight")))
    classes = materialize(spark, classes, f"{folder}/classes")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    how = plan(largest, limit)
    label = classes.schema["label"].dataType.simpleString()
    spots = classes.select("node", "label", "weight", "vector").mapInArrow(
        partial(_project, how=how),
        f"node long, weight long, label {label}, size int, cells array<int>, places binary, unit binary")
    lined = spots.select("*", F.posexplode("cells").alias("line", "cell"))
    met = materialize(spark, tiles(lined, ["label", "size", "line", "cell"], "node", F.lit(1), TILE_ROWS)
                      .select("tile", "piece", "crossed", "line", "node", "weight", "cells", "places", "unit")
                      .mapInArrow(partial(_compare, how=how), "a long, b long, links long"), f"{folder}/links")
    counts = met.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = (classes.select("node", "vec_id", "weight").join(counts, "node", "left")
                     .join(connected_components(met).withColumnRenamed("id", "node"), "node", "left"))
    named = joined.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("first_id"))
    found = joined.join(named, "component", "left").select(
        "node", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("first_id", "vec_id").alias("component_id"))
    own = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"),
        F.coalesce(F.col("vec_id") == own, F.lit(True)).alias("kept"))
