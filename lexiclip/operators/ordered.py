"""Order-dependent aggregation that stays balanced when one group is huge.

A 24/7 archive can own a large share of all segments, so nothing here puts a
whole group into one window partition.  Rows are first cut into ordered
buckets (a time range or an index range, so bucket order agrees with row
order); each bucket is sorted and folded on its own, and only the small
per-bucket results meet per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIME_BUCKET_S = 300.0
INDEX_BUCKET = 1024


def time_bucket(col: Column, width: float = TIME_BUCKET_S) -> Column:
    return F.floor(col / F.lit(width)).cast("long")


def index_bucket(col: Column, width: int = INDEX_BUCKET) -> Column:
    return F.floor(col / F.lit(width)).cast("long")


def ordered_text(df: DataFrame, keys: Sequence[str], bucket: Column,
                 order: Sequence[Column], value: Column, sep: str,
                 name: str = "text") -> DataFrame:
    """Per ``keys``, the non-NULL ``value``s joined by ``sep`` in ``order``.

    Groups whose values are all NULL get NULL.
    """
    keys = list(keys)
    item = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], value.alias("_v"))
    parts = (df.groupBy(*keys, bucket.alias("_b"))
               .agg(F.collect_list(F.when(value.isNotNull(), item)).alias("_items"))
               .where(F.size("_items") > 0)
               .select(*keys, "_b",
                       F.array_join(F.transform(F.array_sort("_items"), lambda x: x["_v"]),
                                    sep).alias("_part")))
    return (parts.groupBy(*keys)
                 .agg(F.array_sort(F.collect_list(F.struct("_b", "_part"))).alias("_parts"))
                 .select(*keys, F.array_join(F.transform("_parts", lambda x: x["_part"]),
                                             sep).alias(name)))


def ordered_positions(df: DataFrame, keys: Sequence[str], bucket: Column,
                      order: Sequence[Column], name: str = "position",
                      start: int = 1) -> DataFrame:
    """Add the row's position within ``keys`` in ``order``, counting from ``start``.

    ``bucket`` must be non-decreasing in ``order``.  Ranks are computed within
    each bucket and shifted by the row counts of the earlier buckets.
    """
    keys = list(keys)
    local = Window.partitionBy(*keys, "_b").orderBy(*order)
    d = df.withColumn("_b", bucket).withColumn("_local", F.row_number().over(local))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (d.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
                .drop("_n"))
    return (d.join(offsets, [*keys, "_b"])
             .withColumn(name, (F.col("_off") + F.col("_local") - 1 + start).cast("int"))
             .drop("_b", "_local", "_off"))


def _range_positions(df: DataFrame, order: Sequence[Column | str], partitions: int | None) -> DataFrame:
    """``df`` range-partitioned in ``order``, with the range (``_pid``) and the place in it (``_pos``).

    Checkpointed, so that counts and numbers come from one assignment of rows
    to ranges (a recomputation could sample other bounds).
    """
    from lexiclip.session import shared_dir
    shared_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
              .checkpoint(eager=True))


def dense_ids(df: DataFrame, order: Sequence[str], start: int, name: str = "id",
              partitions: int | None = None) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` in ``order`` (a total order).

    Rows are range-partitioned on ``order`` and sorted within each range, so
    no window runs over all rows in one task; only the row count of each
    range (one number per partition) reaches the driver, to turn positions
    within a range into global numbers.  The numbers are dense and follow
    ``order`` whatever the partitioning.
    """
    tagged = _range_positions(df, order, partitions)
    first, offsets = start, []
    for pid, count in sorted(map(tuple, tagged.groupBy("_pid").count().collect())):
        offsets.append((pid, first))
        first += count
    # One row per partition, so small enough for every task.
    table = F.broadcast(df.sparkSession.createDataFrame(offsets, "_pid int, _first long"))
    return (tagged.join(table, "_pid")
                  .withColumn(name, F.col("_first") + F.col("_pos")).drop("_pid", "_pos", "_first"))


def dense_ranks(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "place",
                partitions: int | None = None) -> DataFrame:
    """Number the rows of each ``keys`` group 1, 2, ... in ``order`` (total within a group).

    A group may own a large part of all rows: it then spans several ranges,
    each sorted by its own task, and only the row counts per group and range
    are added up within a group.
    """
    keys = list(keys)
    tagged = _range_positions(df, [*keys, *order], partitions)
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (tagged.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_least"))
                    .select(*keys, "_pid", (F.coalesce(F.sum("_n").over(before), F.lit(0))
                                            - F.col("_least") + 1).alias("_shift")))
    return (tagged.join(shifts, [*keys, "_pid"])
                  .withColumn(name, F.col("_pos") + F.col("_shift")).drop("_pid", "_pos", "_shift"))
