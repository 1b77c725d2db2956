"""Model annotations: parse replies, validate, resolve, filter, build and insert.

Every step keeps one row per input row and marks it with flags or a reason,
so counts and rejections are read off one lineage instead of re-deriving the
same parse several times.  Joins are keyed on (video, segment index) or on
unit id; the lexicon and the uid map are small and broadcast by the planner
when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclip.functions import modeljson as J

REQUIRED_KEYS = ("segment_index", "fine_id", "span", "rationale",
                 "visual_comprehensibility", "textual_comprehensibility")
BATCH_ORDER = ("requested_at", "attempt", "video_uid", "ann_no")
OCCURRENCE_KEY = ("segment_id", "fine_id", "span_start", "span_end")


def _reply() -> tuple[Column, Column]:
    """What a ``response`` is ('empty', 'invalid' or 'ok'), and the texts of its annotations."""
    is_list, elements = J.annotation_list(J.recover_json(F.col("response")))
    empty = F.col("response").isNull() | (F.col("response") == "")
    return F.when(empty, F.lit("empty")).when(~is_list, F.lit("invalid")).otherwise("ok"), elements


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per list element of each reply (``outcome`` 'ok'), or one row
    per reply that is empty ('empty') or holds no annotation list ('invalid').
    Repeats and attempts are all kept."""
    outcome, elements = _reply()
    none = F.array(F.struct(F.lit(None).cast("int").alias("ann_no"),
                            F.lit(None).cast("string").alias("annotation")))
    items = F.when(outcome == "ok",
                   F.transform(elements, lambda e, i: F.struct(i.alias("ann_no"),
                                                               e.alias("annotation")))
                   ).otherwise(none)
    return responses.select("video_uid", "segment_index", "kind", "model", "attempt",
                            "requested_at", outcome.alias("outcome"),
                            F.inline(items))


def backlog(segments: DataFrame, videos: DataFrame, responses: DataFrame,
            kinds: tuple[str, ...] = ("phrase", "word")) -> DataFrame:
    """What is still to be annotated: each segment and kind without a readable reply.

    An empty reply is readable: it says that there is nothing to annotate.
    ``attempts`` counts the tries so far, ``last_asked`` is the latest.  Segments of
    videos that are not stored need no reply.
    """
    key = ["video_uid", "segment_index", "kind"]
    replies = (responses.where(F.col("kind").isin(*kinds))
               .select(*key, "attempt", "requested_at", (_reply()[0] != "invalid").alias("readable"))
               .groupBy(*key).agg(F.max("readable").alias("readable"), F.count_distinct("attempt").alias("attempts"),
                                  F.max("requested_at").alias("last_asked")))
    wanted = (segments.select(F.col("id").alias("segment_id"), "video_id", "segment_index")
              .join(videos.select(F.col("id").alias("video_id"), "video_uid"), "video_id")
              .withColumn("kind", F.explode(F.array(*map(F.lit, kinds)))))
    return (wanted.join(replies, key, "left").where(~F.coalesce("readable", F.lit(False)))
            .select("segment_id", "kind", "video_uid", "segment_index",
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_asked"))


def video_ids(videos: DataFrame) -> DataFrame:
    """uid -> id (the smallest id when a uid repeats)."""
    return videos.groupBy("video_uid").agg(F.min("id").alias("video_id"))


def segment_lookup(segments: DataFrame, videos: DataFrame) -> DataFrame:
    """(video_uid, segment_index) -> segment id and code-point text length."""
    return (segments.select("video_id", "segment_index", "id", F.length("text").alias("len"))
            .join(video_ids(videos), "video_id")
            .groupBy("video_uid", "segment_index")
            .agg(F.min("id").alias("segment_id"),
                 F.min_by("len", "id").alias("text_len")))


def validate(parsed: DataFrame, segments: DataFrame, videos: DataFrame) -> DataFrame:
    """Check each 'ok' annotation and name the first rule it breaks.

    Adds ``valid``, ``reason``, the typed fields of the annotation
    (``ann_index``, ``fine_id``, ``span_start``, ``span_end``, ``rationale``,
    scores, ``score``) and ``segment_id`` of the segment its index names.
    """
    raw = F.col("annotation")
    v = F.try_parse_json(raw)
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    has_all = is_obj
    for key in REQUIRED_KEYS:
        has_all = has_all & F.try_variant_get(v, f"$.{key}", "variant").isNotNull()

    def typed(path, t):
        return F.try_variant_get(v, path, t)

    def unit_score(path):
        return J.is_number(v, path) & typed(path, "double").between(0.0, 1.0)

    typed_rows = (parsed.where(F.col("outcome") == "ok").select(
        "*",
        has_all.alias("_has_all"),
        J.is_integer(v, raw, "$.segment_index").alias("_int_index"),
        J.is_integer(v, raw, "$.fine_id").alias("_int_unit"),
        F.coalesce(unit_score("$.visual_comprehensibility"), F.lit(False)).alias("_ok_visual"),
        F.coalesce(unit_score("$.textual_comprehensibility"), F.lit(False)).alias("_ok_textual"),
        (J.is_integer(v, raw, "$.span.start") & J.is_integer(v, raw, "$.span.end"))
        .alias("_int_span"),
        (J.is_string(v, "$.rationale") & (typed("$.rationale", "string") != ""))
        .alias("_ok_rationale"),
        F.when(J.is_integer(v, raw, "$.segment_index"), typed("$.segment_index", "int"))
         .alias("ann_index"),
        typed("$.fine_id", "bigint").alias("fine_id"),
        typed("$.span.start", "bigint").alias("_start"),
        typed("$.span.end", "bigint").alias("_end"),
        typed("$.rationale", "string").alias("rationale"),
        typed("$.visual_comprehensibility", "double").alias("visual_comprehensibility"),
        typed("$.textual_comprehensibility", "double").alias("textual_comprehensibility"),
        F.when(J.is_number(v, "$.score"), typed("$.score", "double")).alias("score")))
    lookup = segment_lookup(segments, videos).withColumnRenamed("segment_index", "ann_index")
    joined = typed_rows.join(lookup, ["video_uid", "ann_index"], "left")
    # An end that no bigint holds is NULL, and out of range like any other too large one.
    in_range = F.coalesce((F.col("_start") >= 0) & (F.col("_start") < F.col("_end"))
                          & (F.col("_end") <= F.col("text_len")), F.lit(False))
    reason = (F.when(~F.col("_has_all"), F.lit("missing_key"))
               .when(~F.col("_int_index"), F.lit("bad_index"))
               .when(~F.col("_int_unit"), F.lit("bad_fine_id"))
               .when(~F.col("_ok_visual"), F.lit("bad_visual"))
               .when(~F.col("_ok_textual"), F.lit("bad_textual"))
               .when(~F.col("_int_span"), F.lit("bad_span"))
               .when(F.col("text_len").isNotNull() & ~in_range, F.lit("span_range"))
               .when(~F.col("_ok_rationale"), F.lit("bad_rationale")))
    return (joined.withColumn("reason", reason)
                  .withColumn("valid", F.col("reason").isNull())
                  .withColumn("span_start", F.col("_start").try_cast("int"))
                  .withColumn("span_end", F.col("_end").try_cast("int"))
                  .drop("_has_all", "_int_index", "_int_unit", "_ok_visual", "_ok_textual",
                        "_int_span", "_ok_rationale", "text_len", "_start", "_end"))


def resolve(validated: DataFrame) -> DataFrame:
    """Valid annotations with ``resolved``: their index names a stored segment."""
    return (validated.where("valid")
            .withColumn("resolved", F.coalesce(
                (F.col("ann_index") >= 0) & F.col("segment_id").isNotNull(), F.lit(False)))
            .withColumn("segment_id", F.when(F.col("resolved"), F.col("segment_id"))))


def known_units(resolved: DataFrame, fine_units: DataFrame) -> DataFrame:
    """Resolved annotations with ``kept``: their unit exists, whatever its status."""
    units = fine_units.select(F.col("id").alias("fine_id"), F.lit(True).alias("_known")).distinct()
    return (resolved.where("resolved").join(units, "fine_id", "left")
            .withColumn("kept", F.coalesce(F.col("_known"), F.lit(False))).drop("_known"))


def build_occurrences(kept: DataFrame, method: str = "llm_text") -> DataFrame:
    """Occurrence rows of kept annotations; reliability defaults to 0.5."""
    return kept.where("kept").select(
        "segment_id", "fine_id", "span_start", "span_end",
        F.coalesce(F.col("rationale"), F.lit("")).alias("rationale"),
        "visual_comprehensibility", "textual_comprehensibility",
        F.coalesce(F.col("score"), F.lit(0.5)).alias("reliability_score"),
        F.lit(method).alias("detection_method"),
        F.col("model").alias("ontology_ver"),
        *BATCH_ORDER)


def stored_keys(occurrences: DataFrame) -> DataFrame:
    return occurrences.select("segment_id", "fine_id",
                              F.col("evidence.span.start").alias("span_start"),
                              F.col("evidence.span.end").alias("span_end"))


def insert_occurrences(occurrences: DataFrame, batch: DataFrame,
                       order: tuple[str, ...] = BATCH_ORDER) -> DataFrame:
    """Batch rows whose (segment, unit, span) is neither stored nor earlier in
    the batch; NULL spans compare equal.  One row per new key.

    Both sides are dealt out by segment alone, so a batch that lies so already stays
    where it is, and any other crosses the network once.
    """
    cols = [c for c in batch.columns if c not in OCCURRENCE_KEY]
    first = (batch.repartition("segment_id").groupBy(*OCCURRENCE_KEY)
             .agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_row"))
             .select(*OCCURRENCE_KEY, "_row.*"))
    cond = F.col("b.segment_id") == F.col("s.segment_id")
    for k in OCCURRENCE_KEY[1:]:     # not as join keys, by which Spark would deal the rows out anew
        mine, other = F.col(f"b.{k}"), F.col(f"s.{k}")
        cond &= F.coalesce(mine == other, mine.isNull() & other.isNull())
    return first.alias("b").join(stored_keys(occurrences).alias("s"), cond, "left_anti")


def occurrence_rows(new: DataFrame, created_at: str) -> DataFrame:
    """New occurrences in the stored table's layout."""
    span = F.when(F.col("span_start").isNotNull() | F.col("span_end").isNotNull(),
                  F.struct(F.col("span_start").alias("start"), F.col("span_end").alias("end")))
    return new.select(
        "segment_id", "fine_id", "reliability_score", "detection_method", "ontology_ver",
        F.struct(span.alias("span"), F.col("rationale"),
                 F.col("visual_comprehensibility"),
                 F.col("textual_comprehensibility")).alias("evidence"),
        F.lit(created_at).cast("timestamp").alias("created_at"))


def persist_stats(responses: DataFrame, validated: DataFrame, kept: DataFrame,
                  inserted: DataFrame) -> DataFrame:
    """Per video uid of the replies: annotations received, rejected, inserted
    and skipped.  A kept duplicate of an existing key counts in neither."""
    uids = responses.select("video_uid").distinct()
    received = validated.groupBy("video_uid").agg(
        F.count(F.lit(1)).alias("annotations_in"),
        F.count_if(~F.col("valid")).alias("rejected"))
    skipped = kept_flags_skipped(validated, kept)
    added = inserted.groupBy("video_uid").agg(F.count(F.lit(1)).alias("occurrences_inserted"))
    zero = F.lit(0).cast("long")
    return (uids.join(received, "video_uid", "left").join(added, "video_uid", "left")
            .join(skipped, "video_uid", "left")
            .select("video_uid",
                    F.coalesce("annotations_in", zero).alias("annotations_in"),
                    F.coalesce("rejected", zero).alias("rejected"),
                    F.coalesce("occurrences_inserted", zero).alias("occurrences_inserted"),
                    F.coalesce("occurrences_skipped", zero).alias("occurrences_skipped")))


def kept_flags_skipped(validated: DataFrame, kept: DataFrame) -> DataFrame:
    """Per video: valid rows skipped for an unknown segment or unknown unit."""
    unresolved = resolve(validated).where(~F.col("resolved")).groupBy("video_uid").agg(
        F.count(F.lit(1)).alias("_a"))
    unknown = kept.where(~F.col("kept")).groupBy("video_uid").agg(F.count(F.lit(1)).alias("_b"))
    return (unresolved.join(unknown, "video_uid", "full")
            .select("video_uid", (F.coalesce("_a", F.lit(0)) + F.coalesce("_b", F.lit(0)))
                    .cast("long").alias("occurrences_skipped")))


def union_annotations(valid: DataFrame, phrase_priority: bool = False) -> DataFrame:
    """Bag union of phrase and word annotations.  With ``phrase_priority`` a
    word inside some phrase span of the same segment is dropped."""
    phrases = valid.where(F.col("kind") == "phrase")
    words = valid.where(F.col("kind") == "word")
    if phrase_priority:
        p = phrases.select("video_uid", "ann_index", F.col("span_start").alias("_ps"),
                           F.col("span_end").alias("_pe"))
        cond = ((F.col("w.video_uid") == F.col("p.video_uid"))
                & (F.col("w.ann_index") == F.col("p.ann_index"))
                & (F.col("p._ps") <= F.col("w.span_start"))
                & (F.col("w.span_end") <= F.col("p._pe")))
        words = words.alias("w").join(p.alias("p"), cond, "left_anti")
    return phrases.unionByName(words)
