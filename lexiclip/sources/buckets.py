"""Stored tables in buckets, so that a small change rewrites a small part.

A table's rows are dealt into buckets by a hash of their key.  Each bucket has
files of its own, and a manifest per table version names the files of every
bucket.  A merge reads and writes only the buckets that its batch touches and
takes the other buckets' files over into the next version.  Nothing is ever
written over or removed: a version stays readable as long as its files are kept,
a merge that breaks off leaves the table as it was, and of two merges that start
from the same version the second to finish fails.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

MANIFEST = "bucket int, files string, rows long, last_id long"


class BucketTable:
    """The table under ``path``; ``key`` gives each row its bucket, from 0 to ``buckets`` - 1.

    ``key`` must not change while a row is stored.  Choose it finer than any value that
    owns a large part of all rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: list[Column], buckets: int = 256):
        self.spark, self.path, self.schema = spark, path, schema
        self.bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")

    def version(self) -> int:
        """The latest version; -1 before the first."""
        try:
            manifests = self.spark.read.schema(f"{MANIFEST}, version int").parquet(f"{self.path}/manifest")
        except Exception as exc:  # nothing written yet
            if "PATH_NOT_FOUND" in str(exc):
                return -1
            raise
        return manifests.agg(F.max("version")).first()[0]

    def manifest(self, version: int | None = None) -> DataFrame:
        """(bucket, files, rows, last_id) of each bucket that has rows."""
        version = self.version() if version is None else version
        return self.spark.read.schema(MANIFEST).parquet(f"{self.path}/manifest/version={version}")

    def _read(self, entries: list) -> DataFrame:
        paths = [f"{self.path}/data/{e.files}/bucket={e.bucket}" for e in entries]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self, version: int | None = None) -> DataFrame:
        return self._read(self.manifest(version).collect())

    def _write(self, rows: DataFrame, others: list, version: int) -> None:
        """Write new files for the buckets of ``rows`` and a manifest that lists them beside ``others``."""
        files = uuid.uuid4().hex
        (rows.select(*self.schema.fieldNames(), self.bucket.alias("bucket")).hint("rebalance", "bucket")
             .write.partitionBy("bucket").parquet(f"{self.path}/data/{files}"))
        last = F.max("id") if "id" in self.schema.fieldNames() else F.lit(None)
        written = StructType([*self.schema.fields, StructField("bucket", IntegerType())])
        new = (self.spark.read.schema(written).parquet(f"{self.path}/data/{files}").groupBy("bucket")
               .agg(F.lit(files).alias("files"), F.count(F.lit(1)).alias("rows"), last.cast("long").alias("last_id")))
        (new.union(self.spark.createDataFrame(others, MANIFEST)).coalesce(1)
            .write.mode("errorifexists").parquet(f"{self.path}/manifest/version={version}"))

    def create(self, rows: DataFrame) -> None:
        """Store the first version."""
        self._write(rows, [], self.version() + 1)

    def merge(self, batch: DataFrame, change: Callable[[DataFrame, DataFrame, int], DataFrame]) -> int:
        """Store the next version and return its number.

        ``change(stored, batch, next_id)`` gets all stored rows of the buckets that ``batch``
        touches and returns what they hold from now on.  ``next_id`` is above all stored ids.
        """
        version = self.version()
        entries = self.manifest(version).collect()
        touched = {r[0] for r in batch.select(self.bucket).distinct().collect()}
        next_id = max((e.last_id or 0 for e in entries), default=0) + 1
        stored = self._read([e for e in entries if e.bucket in touched])
        self._write(change(stored, batch, next_id), [e for e in entries if e.bucket not in touched], version + 1)
        return version + 1
