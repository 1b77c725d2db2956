"""The corpus jobs: each applies one operator to its whole stored table.

Every job takes (spark, root) and reads ``{root}/documents.parquet``,
``embeddings``, ``pages``, ``labels`` or ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclip.llm import (
    context_mixing, decontamination, extraction, language_id, lexical_search, mixing, ngram_join,
    packing, periodic, personal_data, quality, sharding, vector_dedup,
)
from lexiclip.llm.textbytes import fold
from lexiclip.sources.tables import table_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def ngram_jaccard(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return ngram_join.near_duplicates(_read(spark, root, "documents"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, within each label."""
    return vector_dedup.near_duplicates(_read(spark, root, "embeddings"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents, repeated so that large sources weigh less, in random order."""
    return mixing.mix_sources(_read(spark, root, "documents"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the labels is held out."""
    labels = _read(spark, root, "labels").where(~quality.held_out(F.col("doc_id")))
    return (quality.rate(_read(spark, root, "documents"), labels)
                   .select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data.span_digest(personal_data.find_personal_data(_read(spark, root, "documents")))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents; a fifth of the labels is held out."""
    docs = _read(spark, root, "documents")
    model = language_id.fit(docs.where(~language_id.held_out(F.col("doc_id"))))
    return (language_id.identify(docs, model, ["doc_id"])
                       .withColumn("held_out", language_id.held_out(F.col("doc_id")))
                       .select("doc_id", "held_out", "lang_pred", "score", "rejected"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of equal bytes, tokens and rows."""
    return sharding.assign_shards(_read(spark, root, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "tokens")


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of all documents under models of six sevenths of them."""
    docs, held_out = _read(spark, root, "documents"), fold(F.col("doc_id"), 7) == 2
    scored = context_mixing.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return decontamination.find_passages(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    pages = _read(spark, root, "pages")
    return extraction.extract_text(pages, extraction.fit(pages)).withColumn("n_chars", F.length("text").cast("long"))


def token_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens; ``tokenizers`` is a folder, by default that of TOKENIZER_DIR."""
    ranks = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    pieces = packing.token_pieces(_read(spark, root, "documents"), ranks)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return lexical_search.best_documents(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def run_digest(docs: DataFrame) -> DataFrame:
    """Per document, the number of periodic runs, the longest one, and hashes of all runs and of the collapsed text."""
    line = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("faster"))))
    return (periodic.find_runs(docs).withColumn("_longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.before")).alias("start"),
                    F.col("_longest.length"), (-F.col("_longest.faster")).alias("period"),
                    F.expr("1000 * _longest.length div -_longest.faster").alias("exponent_milli"),
                    F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
