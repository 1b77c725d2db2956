"""Caller functions over the stored tables, replayed from what services answered.

The tables ``stage_calls`` and ``annotator_replies`` record the answers of
transcribers, transcoders and annotators.  The jobs here run the same stages as
a live run would, with functions that look their answers up in those records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclip.operators import stages as S
from lexiclip.operators.lexicon import segment_lang
from lexiclip.plans.lexicon import propose_units
from lexiclip.sources.tables import read_table

MEDIA_STAGES = ("transcribe", "transcode")


def _answered(row: dict) -> str:
    """The recorded answer to this attempt; a call without one counts as a busy service."""
    calls = {c["call_no"]: c for c in (row["calls"] if row["calls"] is not None else [])}
    call = calls.get(row["attempt"], {"answer": "service_error", "message": "no answer"})
    if call["answer"] == "service_error":
        raise S.ServiceError(call["message"])
    if call["answer"] != "ok":
        raise ValueError(f"{call['answer']}: {call['message']}")
    return call["output"]


def media_stage(spark: SparkSession, root: str) -> DataFrame:
    """Transcription and transcoding of every video, with up to three attempts each."""
    calls = (read_table(spark, root, "stage_calls").where(F.col("stage").isin(*MEDIA_STAGES)).distinct()
             .groupBy("video_uid", "stage")
             .agg(F.collect_list(F.struct("call_no", "answer", "output", "message")).alias("calls")))
    work = read_table(spark, root, "videos").select(
        "id", "video_uid", "storage_path", F.explode(F.array(*map(F.lit, MEDIA_STAGES))).alias("stage"))
    return S.media_stage(work.join(calls, ["video_uid", "stage"], "left"), _answered,
                         key=["id", "video_uid", "stage"], base_delay=0.0)


def _replied(kind: str) -> S.Annotator:
    def annotate(segment: dict, candidates: list) -> list:
        found = []
        for reply in segment["replies"] if segment["replies"] is not None else []:
            if reply["kind"] != kind:
                continue
            if reply["error_type"] is not None:
                raise (S.ModelError if reply["error_type"] == "model" else RuntimeError)(reply["error"])
            for a in reply["annotations"] if reply["annotations"] is not None else []:
                span = a["span"] or {"start": None, "end": None}
                found.append({**a, "span_start": span["start"], "span_end": span["end"]})
        return found
    return S.Annotator(kind, annotate)


def annotate_segments(spark: SparkSession, root: str) -> DataFrame:
    """Phrase and word annotations of every segment, and the failures of either."""
    # Copies of a reply are dropped by their key, as a reply is stored once per segment and kind.
    replies = (read_table(spark, root, "annotator_replies").dropDuplicates(["segment_id", "kind"])
               .groupBy(F.col("segment_id").alias("id"))
               .agg(F.collect_list(F.struct("kind", "error_type", "error", "annotations")).alias("replies")))
    segments = read_table(spark, root, "segments").join(replies, "id", "left").select(
        "video_id", "segment_index", "t_start", "t_end", "text", segment_lang().alias("lang"), "replies")
    # The replies name their units already, so no lexicon senses are looked up for them.
    none = spark.createDataFrame([], "video_id long, segment_index int, kind string, fine_id long, label string, "
                                     "pos string, definition string, span_start int, span_end int")
    return S.annotate_segments(segments, none, [_replied("word"), _replied("phrase")])


def unit_create(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon units for everything that models proposed: stored ones are found, others created."""
    return propose_units(spark, root, read_table(spark, root, "unit_proposals"))


UNIT_CREATE_SQL = """
WITH keyed AS (
  SELECT *, model || ':' || lemma || ':def_' || left(md5(coalesce(definition, '')), 8) AS external_key
  FROM unit_proposals),
new AS (
  SELECT external_key, arg_min(lemma, id) AS label, arg_min(kind, id) AS kind,
         (SELECT coalesce(max(id), 0) FROM fine_units) + row_number() OVER (ORDER BY external_key) AS id
  FROM keyed WHERE external_key NOT IN (SELECT external_key FROM fine_units WHERE external_key IS NOT NULL)
  GROUP BY external_key)
SELECT u.external_key, u.id AS fine_id, u.label, u.kind, u.status, false AS is_new
FROM fine_units u WHERE u.external_key IN (SELECT external_key FROM keyed)
UNION ALL
SELECT external_key, id::BIGINT, label, kind, 'pending', true FROM new
"""
