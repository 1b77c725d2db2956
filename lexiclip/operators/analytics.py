"""Rankings, transcript roll-ups and the per-video feature table.

Aggregates are taken before joins wherever the result allows it, so the join
meets one row per video or per unit instead of one per segment or occurrence,
and every aggregate keeps Spark's partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclip.functions import text as T
from lexiclip.operators.ordered import ordered_text, time_bucket


# ---------------------------------------------------------------- rankings

def hard_clips(videos: DataFrame, segments: DataFrame, k: int = 5,
               default_duration: float | None = 300.0) -> DataFrame:
    """Videos ranked by spoken characters per minute, fastest first.

    ``wpm`` counts characters (code points), as the published ranking does.
    An unknown duration counts as ``default_duration`` seconds; with
    ``default_duration=None`` it gives NULL.  A zero duration gives NULL, and
    NULLs rank first.
    """
    per_video = (segments.groupBy("video_id")
                 .agg(F.count(F.lit(1)).alias("total_segments"),
                      F.sum(F.length("text")).alias("chars")))
    duration = F.col("duration_seconds")
    if default_duration is not None:
        duration = F.coalesce(duration, F.lit(float(default_duration)))
    ranked = (per_video
              .join(videos.select(F.col("id").alias("video_id"), "title", "duration_seconds"),
                    "video_id")
              .withColumn("wpm", F.try_divide(F.col("chars").cast("double"),
                                              duration / F.lit(60.0))))
    return (ranked.orderBy(F.col("wpm").desc_nulls_first(), F.col("video_id").asc())
                  .limit(k)
                  .select("video_id", "title", "total_segments", "wpm"))


def hard_clips_strict(videos: DataFrame, segments: DataFrame, k: int = 5) -> DataFrame:
    """``hard_clips`` without a default duration."""
    return hard_clips(videos, segments, k, default_duration=None).select("video_id", "wpm")


def top_units(occurrences: DataFrame, fine_units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (label, kind) pairs with the most occurrences; senses merge."""
    per_unit = occurrences.groupBy("fine_id").agg(F.count(F.lit(1)).alias("n"))
    units = fine_units.select(F.col("id").alias("fine_id"), "label", "kind")
    return (per_unit.join(units, "fine_id")
            .groupBy("label", "kind").agg(F.sum("n").alias("frequency"))
            .orderBy(F.col("frequency").desc(), F.col("label").asc(), F.col("kind").asc())
            .limit(k))


def rationale_keywords(occurrences: DataFrame, sample: int = 1000, k: int = 10) -> DataFrame:
    """Most frequent tokens longer than four characters in the rationales of
    the first ``sample`` occurrences in key order."""
    first = (occurrences
             .orderBy(F.col("segment_id").asc_nulls_first(), F.col("fine_id").asc_nulls_first(),
                      F.col("evidence.span.start").asc_nulls_first(),
                      F.col("evidence.span.end").asc_nulls_first(),
                      F.col("created_at").asc_nulls_first())
             .limit(sample)
             .select(F.col("evidence.rationale").alias("rationale")))
    words = first.select(
        F.explode(F.split("rationale", f"[{T.WHITE_SPACE}]+")).alias("word"))
    return (words.where(F.length("word") > 4)
            .groupBy("word").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("word").asc())
            .limit(k))


def table_preview(df: DataFrame, key: str = "id", n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``key``."""
    return df.orderBy(F.col(key).asc()).limit(n)


def lexicon_counts(fine_units: DataFrame) -> DataFrame:
    """Units in the lexicon, and the active ones."""
    return fine_units.agg(F.count(F.lit(1)).alias("units"),
                          F.count_if(F.col("status") == "active").alias("active"))


# ---------------------------------------------------------------- extract and roll-up

def segments_with_video(segments: DataFrame, videos: DataFrame) -> DataFrame:
    """Segments labelled with their video's uid; segments of unknown videos drop."""
    return (segments.select(F.col("id").alias("segment_id"), "video_id", "text",
                            "t_start", "t_end")
            .join(videos.select(F.col("id").alias("video_id"), "video_uid"), "video_id")
            .select("segment_id", "video_uid", "text", "t_start", "t_end"))


def video_rollup(rows: DataFrame) -> DataFrame:
    """Per video: the texts joined by one space in (t_start, id) order, the
    time range and the number of non-NULL texts."""
    stats = rows.groupBy("video_uid").agg(
        F.min("t_start").alias("start_time"), F.max("t_end").alias("end_time"),
        F.count("text").alias("segment_count"))
    text = ordered_text(rows, ["video_uid"], time_bucket(F.col("t_start")),
                        [F.col("t_start"), F.col("segment_id")], F.col("text"), " ",
                        name="full_text")
    return (stats.join(text, "video_uid", "left")
            .select("video_uid", "full_text", "start_time", "end_time", "segment_count"))


# ---------------------------------------------------------------- readability and features

def readability(segments: DataFrame) -> DataFrame:
    """Word, sentence and syllable counts and Flesch-Kincaid grade per segment."""
    plain = F.col("_plain")
    counted = segments.select("id", "text", T.plain_words(F.col("text")).alias("_plain")).select(
        F.col("id").alias("segment_id"), T.word_count(plain).alias("word_count"),
        T.sentence_count(F.col("text")).alias("sentence_count"),
        T.syllable_count(plain).alias("syllable_count"))
    return counted.withColumn(
        "grade", T.grade(F.col("word_count"), F.col("sentence_count"), F.col("syllable_count")))


def difficulty_features(rows: DataFrame) -> DataFrame:
    """The per-video feature table over ``segments_with_video`` rows.

    The readability counts of the whole transcript are computed without
    building it: word and syllable counts add up over segments, and sentence
    counts fold per time bucket and then per video (see
    ``functions.text.sentence_summary``).
    """
    per_segment = rows.withColumn("_plain", T.plain_words(F.col("text"))).select(
        "video_uid", "t_start", "t_end", "segment_id", "text",
        T.word_count(F.col("_plain")).alias("_w"),
        T.syllable_count(F.col("_plain")).alias("_y"),
        T.sentence_summary(F.col("text")).alias("_s"))
    item = F.when(F.col("text").isNotNull(),
                  F.struct("t_start", "segment_id", F.col("_s").alias("s")))
    buckets = (per_segment.groupBy("video_uid", time_bucket(F.col("t_start")).alias("_b"))
               .agg(F.min("t_start").alias("start_time"), F.max("t_end").alias("end_time"),
                    F.sum(F.when(F.col("text").isNotNull(), F.col("_w"))).alias("_w"),
                    F.sum(F.when(F.col("text").isNotNull(), F.col("_y"))).alias("_y"),
                    F.collect_list(item).alias("_items"))
               .select("video_uid", "_b", "start_time", "end_time", "_w", "_y",
                       F.aggregate(F.array_sort("_items"), T.summary_zero(),
                                   lambda acc, x: T.summary_merge(acc, x["s"])).alias("_s")))
    per_video = (buckets.groupBy("video_uid")
                 .agg(F.min("start_time").alias("start_time"),
                      F.max("end_time").alias("end_time"),
                      F.coalesce(F.sum("_w"), F.lit(0)).alias("_w"),
                      F.coalesce(F.sum("_y"), F.lit(0)).alias("_y"),
                      F.array_sort(F.collect_list(F.struct("_b", "_s"))).alias("_parts"))
                 .withColumn("_sent", T.summary_sentences(
                     F.aggregate("_parts", T.summary_zero(),
                                 lambda acc, x: T.summary_merge(acc, x["_s"])))))
    duration_min = F.when(F.col("end_time") > F.col("start_time"),
                          (F.col("end_time") - F.col("start_time")) / F.lit(60.0)
                          ).otherwise(F.lit(1.0))
    return per_video.select(
        "video_uid",
        (F.col("_w").cast("double") / duration_min).alias("wpm"),
        F.col("_w").cast("double").alias("word_count"),
        duration_min.alias("duration_min"),
        T.grade(F.col("_w"), F.col("_sent"), F.col("_y")).alias("difficulty_score"))
