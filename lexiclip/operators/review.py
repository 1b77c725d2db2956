"""What the stored dataset holds, and what is wrong with it.

Occurrences are grouped before they meet other tables, so the joins carry one
row per distinct use rather than every repeat, and a unit that owns a large
part of all occurrences is spread over tasks by its segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclip.operators.ordered import dense_ranks

TRACE_COUNTS = ("notices", "versions", "jobs", "jobs_done", "documents", "segments", "occurrences")
# What a video can reach, in order, with the count that shows it.
TRACE_STEPS = (("notice", "notices"), ("job", "jobs"), ("document", "documents"),
               ("segments", "segments"), ("occurrences", "occurrences"))


def _number(score: str) -> Column:
    value = F.col(f"evidence.{score}")
    return F.when(~F.isnan(value), value)


def unit_examples(occurrences: DataFrame, units: DataFrame, segments: DataFrame,
                  videos: DataFrame) -> DataFrame:
    """Every segment that shows a unit, the best understood first.

    Ordered by textual, then visual comprehensibility (NULL and NaN last), then
    segment id.  Repeated occurrences count once, with the best scores.
    """
    best = (occurrences.groupBy("fine_id", "segment_id")
            .agg(F.max(F.struct(_number("textual_comprehensibility").alias("textual"),
                                _number("visual_comprehensibility").alias("visual"))).alias("s"))
            .select("fine_id", "segment_id", "s.textual", "s.visual"))
    shown = segments.join(videos.select(F.col("id").alias("video_id"), "video_uid"), "video_id").select(
        F.col("id").alias("segment_id"), "video_uid", "t_start", "t_end", "text")
    known = (best.join(units.select(F.col("id").alias("fine_id"), "label"), "fine_id")
                 .join(shown.select("segment_id"), "segment_id", "left_semi"))
    # Numbered before the texts join, so only ids and scores are sorted.
    placed = dense_ranks(known, ["fine_id"], [F.desc_nulls_last("textual"), F.desc_nulls_last("visual"),
                                              F.asc("segment_id")])
    return placed.join(shown, "segment_id").select(
        "fine_id", "place", "segment_id", "label", "video_uid", "t_start", "t_end", "text", "textual", "visual")


def star_audit(occurrences: DataFrame, segments: DataFrame, units: DataFrame,
               videos: DataFrame) -> DataFrame:
    """One row per problem of a stored use (segment, unit, span) or segment.

    Uses: ``unknown_segment``, ``unknown_unit``, ``bad_span`` (reversed, outside
    the text or half open) and ``repeated``; segments: ``unknown_video``.  ``n``
    is the number of rows stored for the use.
    """
    uses = (occurrences.groupBy("segment_id", "fine_id", F.col("evidence.span.start").alias("span_start"),
                                F.col("evidence.span.end").alias("span_end"))
            .agg(F.count(F.lit(1)).alias("n")))
    lengths = segments.select(F.col("id").alias("segment_id"), F.length("text").alias("_chars"),
                              F.lit(True).alias("_segment"))
    known = units.select(F.col("id").alias("fine_id"), F.lit(True).alias("_unit"))
    start, end = F.col("span_start"), F.col("span_end")
    inside = (start >= 0) & (start < end) & (end <= F.col("_chars"))
    problems = F.array(
        F.when(F.col("_segment").isNull(), F.lit("unknown_segment")),
        F.when(F.col("_unit").isNull(), F.lit("unknown_unit")),
        F.when(F.col("_segment") & (start.isNotNull() | end.isNotNull()) & ~F.coalesce(inside, F.lit(False)),
               F.lit("bad_span")),
        F.when(F.col("n") > 1, F.lit("repeated")))
    columns = ("problem", "segment_id", "fine_id", "span_start", "span_end", "n")
    of_uses = (uses.join(lengths, "segment_id", "left").join(known, "fine_id", "left")
                   .withColumn("problem", F.explode(F.array_compact(problems))).select(*columns))
    lost = segments.join(videos.select(F.col("id").alias("video_id")), "video_id", "left_anti")
    none = F.lit(None)
    return of_uses.unionByName(lost.select(
        F.lit("unknown_video").alias("problem"), F.col("id").alias("segment_id"), none.cast("long").alias("fine_id"),
        none.cast("int").alias("span_start"), none.cast("int").alias("span_end"), F.lit(1).cast("long").alias("n")))


def repair(occurrences: DataFrame, segments: DataFrame, units: DataFrame,
           videos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every stored segment and occurrence with the reason to set it aside, NULL for those that stay.

    Segments go for ``unknown_video``.  Occurrences go for ``unknown_segment`` (also one that
    is set aside), ``unknown_unit``, ``bad_span`` or ``repeated``: of sound ones with the same
    segment, unit and span the earliest stays, and ``copies`` counts them.
    """
    known = videos.select(F.col("id").alias("video_id"), F.lit(True).alias("_video"))
    judged = segments.join(known, "video_id", "left").withColumn(
        "reason", F.when(F.col("_video").isNull(), F.lit("unknown_video"))).select(*segments.columns, "reason")
    sound = judged.where("reason is null").select(F.col("id").alias("segment_id"), F.length("text").alias("_chars"))
    listed = units.select(F.col("id").alias("fine_id"), F.lit(True).alias("_unit"))
    start, end = F.col("evidence.span.start"), F.col("evidence.span.end")
    inside = F.coalesce((start >= 0) & (start < end) & (end <= F.col("_chars")), start.isNull() & end.isNull())
    reason = (F.when(F.col("_chars").isNull(), F.lit("unknown_segment")).when(F.col("_unit").isNull(), F.lit("unknown_unit"))
               .when(~F.coalesce(inside, F.lit(False)), F.lit("bad_span")))
    # A key may own many rows, so the first is found by aggregation and only a row's number is compared.
    rows = (occurrences.withColumn("_row", F.monotonically_increasing_id())
            .join(sound, "segment_id", "left").join(listed, "fine_id", "left").withColumn("reason", reason)
            .withColumn("_start", start).withColumn("_end", end).checkpoint())
    first = (rows.where("reason is null").groupBy("segment_id", "fine_id", "_start", "_end")
             .agg(F.min_by("_row", F.struct("created_at", "_row")).alias("_row"), F.count(F.lit(1)).alias("copies"))
             .select("_row", "copies"))
    repeated = F.when(F.col("reason").isNull() & F.col("copies").isNull(), F.lit("repeated")).otherwise(F.col("reason"))
    return judged, rows.join(first, "_row", "left").select(*occurrences.columns, repeated.alias("reason"), "copies")


def lexicon_review(units: DataFrame, occurrences: DataFrame, segments: DataFrame) -> DataFrame:
    """Pending units with their distinct uses, the videos that show them, and
    the active senses of the same kind, language and lower-cased label."""
    same = ("kind", "lang", "_label")
    labelled = units.withColumn("_label", F.lower("label"))
    pending = labelled.where("status = 'pending'").select("id", "label", *same)
    twins = labelled.where("status = 'active'").groupBy(*same).agg(F.count(F.lit(1)).alias("active_twins"))
    spans = (occurrences.join(pending.select(F.col("id").alias("fine_id")), "fine_id", "left_semi")
             .select("fine_id", "segment_id", F.col("evidence.span").alias("span")).distinct()
             .groupBy("fine_id", "segment_id").agg(F.count(F.lit(1)).alias("n")))
    uses = (spans.join(segments.select(F.col("id").alias("segment_id"), "video_id"), "segment_id", "left")
            .groupBy("fine_id", "video_id").agg(F.sum("n").alias("n"))
            .groupBy(F.col("fine_id").alias("id")).agg(F.sum("n").alias("uses"), F.count("video_id").alias("videos")))
    return (pending.join(uses, "id", "left").join(twins, list(same), "left")
            .select("id", "label", "kind", "lang",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("uses", "videos", "active_twins")]))


def video_trace(notices: DataFrame, jobs: DataFrame, documents: DataFrame, videos: DataFrame,
                segments: DataFrame, occurrences: DataFrame) -> DataFrame:
    """How far each video came: its rows at every step, and the last step that has any.

    ``notices`` are accepted upload notices.  Each table is counted by uid on
    its own; only the counts meet.
    """
    one = F.lit(1)
    seen = (notices.groupBy("video_uid", "object_name", "etag").agg(F.count(one).alias("n"))
            .groupBy("video_uid").agg(F.sum("n").alias("notices"), F.count(one).alias("versions")))
    ledger = jobs.groupBy("video_uid").agg(F.count(one).alias("jobs"), F.count_if(F.col("status") == "done").alias("jobs_done"))
    heard = (documents.select("video_uid", F.sha2("output", 256).alias("h")).distinct()
             .groupBy("video_uid").agg(F.count(one).alias("documents")))
    used = occurrences.groupBy(F.col("segment_id").alias("id")).agg(F.count(one).alias("n"))
    stored = (segments.select("id", "video_id").join(used, "id", "left").groupBy(F.col("video_id").alias("id"))
              .agg(F.count(one).alias("segments"), F.coalesce(F.sum("n"), F.lit(0)).alias("occurrences")))
    held = videos.select("id", "video_uid").join(stored, "id", "left").drop("id")
    counts = seen
    for part in (ledger, heard, held):
        counts = counts.unionByName(part, allowMissingColumns=True)
    total = counts.groupBy("video_uid").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TRACE_COUNTS])
    return total.withColumn("reached", F.coalesce(
        *[F.when(F.col(count) > 0, F.lit(step)) for step, count in reversed(TRACE_STEPS)]))
