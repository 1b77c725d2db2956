"""Explicit schemas of the stored tables and of the intermediate records."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, MapType,
    StringType, StructField, StructType, TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


SPAN = _s(("start", IntegerType()), ("end", IntegerType()))

EVIDENCE = _s(
    ("span", SPAN),
    ("rationale", StringType()),
    ("visual_comprehensibility", DoubleType()),
    ("textual_comprehensibility", DoubleType()),
)

TABLES = {
    "videos": _s(
        ("id", LongType()), ("video_uid", StringType()), ("title", StringType()),
        ("duration_seconds", DoubleType()), ("status", StringType()),
        ("storage_path", StringType()), ("hls_path", StringType()),
        ("structured_transcript_path", StringType()), ("lang_hint", StringType()),
        ("updated_at", TimestampType())),
    "segments": _s(
        ("id", LongType()), ("video_id", LongType()), ("segment_index", IntegerType()),
        ("t_start", DoubleType()), ("t_end", DoubleType()), ("text", StringType()),
        ("lang", StringType()), ("speaker", StringType()), ("meta", StringType()),
        ("updated_at", TimestampType())),
    "fine_units": _s(
        ("id", LongType()), ("kind", StringType()), ("label", StringType()),
        ("lang", StringType()), ("pos", StringType()), ("def", StringType()),
        ("meta", StringType()), ("status", StringType()), ("external_key", StringType())),
    "occurrences": _s(
        ("segment_id", LongType()), ("fine_id", LongType()),
        ("reliability_score", DoubleType()), ("detection_method", StringType()),
        ("ontology_ver", StringType()), ("evidence", EVIDENCE),
        ("created_at", TimestampType())),
    "annotation_responses": _s(
        ("video_uid", StringType()), ("segment_index", IntegerType()), ("kind", StringType()),
        ("model", StringType()), ("attempt", IntegerType()),
        ("requested_at", TimestampType()), ("response", StringType())),
    "upload_events": _s(
        ("received_at", TimestampType()), ("subscription", StringType()),
        ("message", _s(("data", StringType()), ("messageId", StringType()),
                       ("publishTime", StringType()),
                       ("attributes", MapType(StringType(), StringType()))))),
    "ingest_jobs": _s(
        ("object_key", StringType()), ("etag", StringType()), ("video_uid", StringType()),
        ("video_id", LongType()), ("status", StringType()), ("retry_count", IntegerType()),
        ("err", StringType()), ("started_at", TimestampType()),
        ("finished_at", TimestampType())),
    "asr_documents": _s(
        ("video_uid", StringType()), ("object_name", StringType()),
        ("produced_at", TimestampType()), ("output", StringType())),
    "subtitle_files": _s(("path", StringType()), ("value", StringType())),
    "frame_signatures": _s(
        ("episode_path", StringType()), ("frame_no", IntegerType()), ("t_s", DoubleType()),
        ("signature", ArrayType(IntegerType()))),
    "media_listing": _s(
        ("path", StringType()), ("length", LongType()),
        ("modification_time", TimestampType())),
    "stage_calls": _s(
        ("video_uid", StringType()), ("stage", StringType()), ("call_no", IntegerType()),
        ("answer", StringType()), ("output", StringType()), ("message", StringType())),
    "annotator_replies": _s(
        ("segment_id", LongType()), ("kind", StringType()), ("error_type", StringType()),
        ("error", StringType()),
        ("annotations", ArrayType(_s(
            ("fine_id", LongType()), ("span", SPAN), ("rationale", StringType()),
            ("visual_comprehensibility", DoubleType()),
            ("textual_comprehensibility", DoubleType()))))),
    "unit_proposals": _s(
        ("id", LongType()), ("model", StringType()), ("lemma", StringType()),
        ("kind", StringType()), ("pos", StringType()), ("definition", StringType()),
        ("lang", StringType()), ("video_uid", StringType())),
    "job_events": _s(
        ("event_id", LongType()), ("object_key", StringType()), ("etag", StringType()),
        ("at", TimestampType()), ("event", StringType()), ("message", StringType())),
    "scene_replies": _s(
        ("episode_path", StringType()), ("model", StringType()),
        ("requested_at", TimestampType()), ("response", StringType()),
        ("clips", ArrayType(_s(("path", StringType()), ("length", LongType()),
                               ("modification_time", TimestampType()))))),
}

# The annotation record as the model is asked to return it.
ANNOTATION = _s(
    ("segment_index", IntegerType()), ("fine_id", LongType()), ("span", SPAN),
    ("rationale", StringType()), ("visual_comprehensibility", DoubleType()),
    ("textual_comprehensibility", DoubleType()), ("score", DoubleType()),
)

FEATURES = _s(
    ("video_uid", StringType()), ("wpm", DoubleType()), ("word_count", DoubleType()),
    ("duration_min", DoubleType()), ("difficulty_score", DoubleType()),
)

BOOL = BooleanType()
