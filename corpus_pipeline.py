"""From raw documents to training shards.

Five stages, each applied to all documents that the one before kept: languages
are identified and what is no language goes; one document of each group of near
duplicates stays; documents that hold benchmark passages go; sources are mixed
to target weights; and what remains is dealt into balanced shards.  The result
of each stage is written as Parquet under the shared folder and read again by
the next, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclip.llm import decontamination, language_id, mixing, ngram_join, sharding
from lexiclip.session import run_dir
from lexiclip.sources.tables import materialize, table_path


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or far from every known language; without labelled rows, only the former."""
    model = language_id.fit(docs)
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language_id.identify(docs, model).where("not rejected").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group, and all documents without an id or without words."""
    return ngram_join.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which a benchmark item is found."""
    return decontamination.without_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that large sources weigh less; rows come in random order."""
    return mixing.mix_sources(docs).select(*docs.columns)


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return sharding.assign_shards(docs, 8, docs.columns)


STAGES = [
    ("language_id", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("source_mixing", mix_sources),
    ("sharding", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
