"""Mixing sources to target weights by Poisson replication.

A source's target weight and its size give the mean number of times that each
of its documents should appear.  Every document draws its own count from the
Poisson distribution of that mean, by inverting the distribution at a number
hashed from its id: counts need no coordination, do not depend on the
partitioning, and are the same in every run.  Copies are then dealt over all
partitions and ordered by hash, which is a global shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclip.session import run_dir
from lexiclip.sources.tables import materialize

TEMPERATURE = 0.5    # weights are sizes to this power where no weights are given
STEP = 8.0           # means above this are drawn as sums of smaller ones
TERMS = 48           # P(count >= 48) is below 1e-20 for a mean of 8


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0) -> DataFrame:
    """(source, rate): the mean number of copies of each document of a source.

    ``weights`` (source, weight) are relative; without it a source weighs its
    size in bytes to the power ``TEMPERATURE``.  The mix keeps ``epochs`` times
    the bytes of ``docs`` on average.  Sources without a weight, or with a
    weight that is NULL or not positive, get rate 0.  NULL is a source.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(TEMPERATURE)))
    else:
        given = weights.groupBy(F.col("source").alias("_s")).agg(F.sum("weight").cast("double").alias("weight"))
        sizes = sizes.join(given, sizes.source.eqNullSafe(F.col("_s")), "left").drop("_s")
    sizes = sizes.withColumn("weight", F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0))
    total = sizes.agg(F.sum("weight").alias("_weights"), F.sum("size").alias("_bytes"))
    return (sizes.crossJoin(F.broadcast(total))  # one row
                 .select("source", F.coalesce(epochs * F.col("weight") / F.col("_weights") * F.col("_bytes") / F.col("size"),
                                              F.lit(0.0)).alias("rate")))


def poisson_count(rate: Column, *key: Column) -> Column:
    """A Poisson draw of mean ``rate``, fixed by ``key``."""
    parts = F.greatest(F.ceil(rate / STEP), F.lit(1)).cast("int")
    mean = rate / parts
    zero = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("total"), F.lit(0).alias("n"))

    def draw(u: Column) -> Column:
        # Adds up probabilities until they pass u; n counts the terms passed.
        return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), zero, lambda s, k: F.when(u < s["total"], s).otherwise(
            F.struct((s["p"] * mean / k).alias("p"), (s["total"] + s["p"] * mean / k).alias("total"), k.alias("n"))),
            lambda s: s["n"])

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda n, i: n + draw(_uniform(*key, i)))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated by its count, plus ``copy`` (from 0), in random order.

    Rows with a count of 0 are absent.  Rows that repeat a doc_id share its
    count; rows without one share it if their texts are equal.  An empty table stays empty.  A column named ``copy`` is replaced.
    """
    docs, key = docs.drop("copy"), [F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text").cast("string"))]
    # Written first, so that its size is known when the join is planned: a short list of
    # sources is sent to the documents, a long one is joined by shuffling.
    rates = materialize(docs.sparkSession, repetition_rates(docs, weights, epochs).withColumnRenamed("source", "_source"),
                        f"{run_dir(docs.sparkSession, 'source_rates')}/rates")
    drawn = (docs.join(rates, docs.source.eqNullSafe(F.col("_source")))
                 .withColumn("_n", poisson_count(F.col("rate"), *key, F.lit(seed)))
                 .where("_n > 0").drop("_source", "rate"))
    copies = drawn.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_n") - 1))).drop("_n")
    return (copies.withColumn("_at", F.xxhash64(*key, "copy", F.lit(seed + 1)))
                  .repartition("_at").sortWithinPartitions("_at").drop("_at"))
