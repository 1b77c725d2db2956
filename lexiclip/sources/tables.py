"""Stored tables as Parquet datasets under one root folder.

Each table is read with its explicit schema, so column pruning and filter
pushdown reach the Parquet scan and no schema inference runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiclip.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``root``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new table version at ``path`` (never over its own input)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: a stable, lineage-free copy."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stream_source(root: str, name: str) -> str:
    """The path to give ``readStream`` for stored table ``name``.

    A streaming file source wants a folder; a stored table may be a folder
    of part files or a single file.  A glob that matches exactly the table's
    name (the last letter written as a one-letter class) is accepted for
    both, and new files landing in a table folder are picked up as new rows.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"
