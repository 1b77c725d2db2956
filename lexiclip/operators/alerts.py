"""Alert rows: lexicon gaps and failures as an append-only table.

One row per incident, with a level, a category and a JSON context, so an
outbox writer can deliver them wherever alerts are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclip.functions.codes import tenths_text

ALERT_COLUMNS = ("level", "category", "video_uid", "segment_index", "subject", "context")


def _alert(level: str, category: str, video_uid: Column, segment_index: Column,
           subject: Column, *context: Column) -> list[Column]:
    return [F.lit(level).alias("level"), F.lit(category).alias("category"),
            video_uid.cast("string").alias("video_uid"),
            segment_index.cast("int").alias("segment_index"),
            subject.cast("string").alias("subject"),
            F.to_json(F.struct(*context), {"ignoreNullFields": "false"}).alias("context")]


def missing_phrase_alerts(misses: DataFrame) -> DataFrame:
    """WARNING per phrase with no lexicon sense, with the time range met."""
    return misses.select(*_alert(
        "WARNING", "missing_phrase", F.col("video_uid"), F.col("segment_index"), F.col("lemma"),
        F.col("lang"), tenths_text(F.col("t_start")).alias("start"),
        tenths_text(F.col("t_end")).alias("end"), F.col("text")))


def missing_word_alerts(misses: DataFrame) -> DataFrame:
    """INFO per word with no lexicon sense, with its part of speech (NULL where none is known)."""
    return misses.select(*_alert(
        "INFO", "missing_word", F.col("video_uid"), F.col("segment_index"), F.col("lemma"),
        F.col("lang"), F.col("pos"), F.col("text")))


def failure_alerts(errors: DataFrame) -> DataFrame:
    """ERROR per failure, with its context."""
    return errors.select(*_alert(
        "ERROR", "failure", F.col("video_uid"), F.col("segment_index"), F.col("error"),
        F.col("stage"), F.col("error")))


def unknown_unit_alerts(kept: DataFrame) -> DataFrame:
    """WARNING per resolved annotation naming a unit the lexicon lacks."""
    return kept.where(~F.col("kept")).select(*_alert(
        "WARNING", "unknown_unit", F.col("video_uid"), F.col("ann_index"),
        F.col("fine_id"), F.col("kind"), F.col("model"), F.col("attempt"), F.col("ann_no")))
