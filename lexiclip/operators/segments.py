"""Keyed maintenance of the segments table.

Upserts are set-based: fold the batch by natural key, split the stored table
into keys the batch touches and keys it does not, and union.  A replayed
batch changes nothing but ``updated_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclip.operators.ordered import dense_ids, index_bucket, ordered_positions

SEGMENT_KEY = ("video_id", "t_start", "text")
CONTEXT_BLOCK = 1024     # segments whose contexts are made together; above any context's size


def fold_batch(batch: DataFrame) -> DataFrame:
    """One row per key: the first position's values with the last position's t_end."""
    first = F.struct("segment_index", "lang", "speaker", "meta")
    return (batch.groupBy(*SEGMENT_KEY)
            .agg(F.min_by(first, F.col("segment_index")).alias("f"),
                 F.max_by("t_end", F.col("segment_index")).alias("t_end"))
            .select(*SEGMENT_KEY, "f.*", "t_end"))


def upsert(stored: DataFrame, batch: DataFrame, now: str, next_id: int) -> DataFrame:
    """The new segments table.

    Existing keys keep id, index, lang, speaker and meta and take the batch's
    t_end; new keys get ids ``next_id, next_id + 1, ...`` in key order.
    Stored keys absent from the batch are unchanged.
    """
    folded = fold_batch(batch).alias("b")
    keys = [F.col(f"b.{k}") == F.col(f"s.{k}") for k in SEGMENT_KEY]
    s = stored.alias("s")
    stamp = F.lit(now).cast("timestamp")
    untouched = s.join(folded, keys, "left_anti").select(stored.columns)
    updated = (s.join(folded, keys, "inner")
               .select(*[F.col(f"b.t_end").alias("t_end") if c == "t_end"
                         else (stamp.alias(c) if c == "updated_at" else F.col(f"s.{c}"))
                         for c in stored.columns]))
    new = dense_ids(folded.join(s, keys, "left_anti").select(*folded.columns),
                    list(SEGMENT_KEY), next_id, name="_new_id")
    new = new.select(*[F.col("_new_id").alias("id") if c == "id"
                       else (stamp.alias(c) if c == "updated_at" else F.col(c))
                       for c in stored.columns])
    return untouched.unionByName(updated).unionByName(new)


def positions(batch: DataFrame, table: DataFrame) -> DataFrame:
    """Map every batch position (video_id, segment_index) to its segment id."""
    return (batch.select(*SEGMENT_KEY, F.col("segment_index").alias("position"))
            .join(table.select(*SEGMENT_KEY, "id"), list(SEGMENT_KEY))
            .select("video_id", "position", F.col("id").alias("segment_id")))


def with_context(segments: DataFrame, around: int = 5) -> DataFrame:
    """``segments`` with ``context``: what is said from ``around`` segments before to as many after.

    Texts come one per line in (segment_index, id) order, the segment's own among
    them.  A video is cut into blocks that overlap by ``around`` segments, so a
    recording of any length is spread over tasks.
    """
    order = [F.col("segment_index"), F.col("id")]
    placed = ordered_positions(segments.select("video_id", "segment_index", "id", "text"), ["video_id"],
                               index_bucket(F.col("segment_index")), order, name="place", start=0)
    blocks = F.array_distinct(F.array(*[F.floor((F.col("place") + shift) / CONTEXT_BLOCK) for shift in (-around, 0, around)]))
    near = (placed.withColumn("block", F.explode(blocks)).groupBy("video_id", "block")
            .agg(F.array_sort(F.collect_list(F.struct("place", "id", "text"))).alias("near")))
    lines = F.transform("near", lambda s, i: F.struct(s["place"], s["id"], F.array_join(F.transform(
        F.slice("near", F.greatest(F.lit(1), i + 1 - around), F.least(i, F.lit(around)) + 1 + around), lambda t: t["text"]), "\n")
        .alias("context")))
    own = near.select("block", F.inline(lines)).where(F.floor(F.col("place") / CONTEXT_BLOCK) == F.col("block"))
    return segments.join(own.select("id", "context"), "id").select(*segments.columns, "context")


def last_segment_end(segments: DataFrame) -> DataFrame:
    """Per video id, the t_end of the segment with the largest index (ties:
    larger id): the end of the transcript in list order."""
    return segments.groupBy("video_id").agg(
        F.max_by("t_end", F.struct("segment_index", "id")).alias("duration"))


def transcript_duration(videos: DataFrame, segments: DataFrame) -> DataFrame:
    """Per video, the end of its last segment in list order; 0.0 without segments."""
    return (videos.select(F.col("id").alias("video_id"))
            .join(last_segment_end(segments), "video_id", "left")
            .select("video_id", F.coalesce(F.col("duration"), F.lit(0.0)).alias("duration")))
