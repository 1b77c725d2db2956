"""Speech-recognition documents: flatten, reject, export as WebVTT, archive.

A document is one JSON text per row.  Validity is decided over the whole
segment list inside the row (array functions), so a bad segment rejects its
document without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclip.functions.codes import clock
from lexiclip.functions.modeljson import object_fields
from lexiclip.functions.text import strip_ws
from lexiclip.operators.ordered import index_bucket, ordered_positions, ordered_text
from lexiclip.sources.files import write_files

NUMERIC_RE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,\d+\)|FLOAT|DOUBLE)$"

# A number as text; a cast alone would also take the suffixes of numeric literals.
NUMBER_TEXT_RE = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def _get(s: Column, key: str, t: str = "variant") -> Column:
    return F.try_variant_get(s, f"$.{key}", t)


def _number(s: Column, key: str) -> Column:
    """The value as a double when it is a number or a numeric string."""
    kind = F.schema_of_variant(_get(s, key))
    return (F.when(kind.rlike(NUMERIC_RE), _get(s, key, "double"))
             .when((kind == "STRING") & _get(s, key, "string").rlike(NUMBER_TEXT_RE),
                   _get(s, key, "string").try_cast("double")))


def _missing(s: Column) -> Column:
    return (_get(s, "start").isNull() | _get(s, "end").isNull()
            | F.coalesce(F.schema_of_variant(_get(s, "text")) == "VOID", F.lit(True)))


def _bad_number(s: Column) -> Column:
    return _number(s, "start").isNull() | _number(s, "end").isNull()


def _segments(output: Column) -> Column:
    """The document's segments as variants.  Only single segments become
    variants, whose size is limited, so a document may be as long as it likes."""
    return F.from_json(output, "struct<segments: array<variant>>")["segments"]


def _reason(output: Column) -> Column:
    top = object_fields(output)
    is_obj = top.isNotNull()
    has_key = F.coalesce(F.map_contains_key(top, "segments"), F.lit(False))
    segs = _segments(output)
    return (F.when(~is_obj, F.lit("not_json"))
             .when(has_key & (F.coalesce(F.size(segs), F.lit(0)) == 0), F.lit("empty"))
             .when(has_key & F.exists(segs, _missing), F.lit("missing_field"))
             .when(has_key & F.exists(segs, _bad_number), F.lit("bad_number")))


def document_status(docs: DataFrame) -> DataFrame:
    """One row per distinct (uid, output): its earliest produced_at and the
    reason it is rejected (NULL when accepted)."""
    return (docs.groupBy("video_uid", "output").agg(F.min("produced_at").alias("produced_at"))
            .withColumn("reason", _reason(F.col("output"))))


def flatten_documents(status: DataFrame) -> DataFrame:
    """One row per segment of each accepted document, or one row with the
    reason of each rejected document (``document_status`` rows in)."""
    segs = F.coalesce(_segments(F.col("output")), F.array().cast("array<variant>"))
    accepted = F.col("reason").isNull()
    seg_struct = F.transform(
        F.when(accepted, segs).otherwise(F.array().cast("array<variant>")),
        lambda s, i: F.struct(
            i.alias("segment_index"), _number(s, "start").alias("t_start"),
            _number(s, "end").alias("t_end"), strip_ws(_get(s, "text", "string")).alias("text"),
            F.coalesce(_get(s, "language", "string"), F.lit("en")).alias("lang"),
            _get(s, "speaker", "string").alias("speaker"),
            _get(s, "confidence", "double").alias("confidence")))
    rejected = F.array(F.struct(
        F.lit(None).cast("int").alias("segment_index"), F.lit(None).cast("double").alias("t_start"),
        F.lit(None).cast("double").alias("t_end"), F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("speaker"),
        F.lit(None).cast("double").alias("confidence")))
    return status.select("video_uid", "produced_at", "output", "reason",
                         F.inline(F.when(accepted, seg_struct).otherwise(rejected)))


def latest_accepted(status: DataFrame) -> DataFrame:
    """Each uid's latest accepted document (produced_at, then output)."""
    return (status.where(F.col("reason").isNull())
            .groupBy("video_uid")
            .agg(F.max_by(F.struct("produced_at", "output"),
                          F.struct("produced_at", "output")).alias("d"))
            .select("video_uid", "d.produced_at", "d.output"))


def vtt_documents(videos: DataFrame, segments: DataFrame) -> DataFrame:
    """One WebVTT document per video; cues numbered from 1 in
    (segment_index, id) order, text trimmed; a video without cues gets the
    header alone."""
    segs = segments.select("video_id", "segment_index", "id", "t_start", "t_end", "text")
    numbered = ordered_positions(segs, ["video_id"], index_bucket(F.col("segment_index")),
                                 [F.col("segment_index"), F.col("id")], name="cue")
    cue = F.concat(F.lit("\n"), F.col("cue").cast("string"), F.lit("\n"), clock(F.col("t_start")),
                   F.lit(" --> "), clock(F.col("t_end")), F.lit("\n"),
                   F.coalesce(strip_ws(F.col("text")), F.lit("")), F.lit("\n"))
    body = ordered_text(numbered, ["video_id"], index_bucket(F.col("segment_index")),
                        [F.col("segment_index"), F.col("id")], cue, "", name="body")
    return (videos.select(F.col("id").alias("video_id"), "video_uid")
            .join(body, "video_id", "left")
            .select("video_uid", F.concat(F.lit("WEBVTT\n"), F.coalesce(F.col("body"), F.lit("")))
                    .alias("vtt")))


def write_vtt(vtt: DataFrame, path: str) -> None:
    """One file ``{video_uid}.vtt`` per video; reruns replace only the uids they carry."""
    write_files(vtt.select(F.concat("video_uid", F.lit(".vtt")).alias("name"), F.col("vtt").alias("content")), path)


def archive_documents(docs: DataFrame, root: str) -> DataFrame:
    """Keep each uid's latest raw document (produced_at, then the larger
    text), byte for byte, as ``{root}/{video_uid}/asr.json``; a rerun replaces
    only the uids it carries.  Returns (video_uid, uri, bytes)."""
    latest = docs.groupBy("video_uid").agg(
        F.max_by("output", F.struct("produced_at", "output")).alias("output"))
    name = F.concat("video_uid", F.lit("/asr.json"))
    write_files(latest.select(name.alias("name"), F.col("output").alias("content")), root)
    return latest.select("video_uid", F.concat(F.lit(f"{root}/"), name).alias("uri"),
                         F.octet_length("output").cast("long").alias("bytes"))
