"""Transcript jobs: recognition documents into segments, subtitles and archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclip.operators import segments as G
from lexiclip.operators.annotations import video_ids
from lexiclip.operators.ordered import time_bucket
from lexiclip.plans import sql_text
from lexiclip.schemas import TABLES
from lexiclip.session import run_dir, shared_dir
from lexiclip.sources import asr as R
from lexiclip.sources.buckets import BucketTable
from lexiclip.sources.tables import materialize, read_table, write_version

NOW = "2025-07-01T00:00:00Z"


def asr_document_load(spark: SparkSession, root: str) -> DataFrame:
    """Recognition documents flattened into segment rows, or rejected with a reason."""
    status = R.document_status(read_table(spark, root, "asr_documents"))
    return R.flatten_documents(status).select(
        "video_uid", "produced_at", "segment_index", "t_start", "t_end", "text", "lang",
        "speaker", "confidence", "reason")


# Reference SQL of document flattening: ``docs`` holds each distinct
# (video_uid, output) with its earliest produced_at and reject reason, ``ok``
# one row per segment of each accepted document.
DOCUMENT_ROWS_CTE = r"""
d AS (
  SELECT video_uid, output, min(produced_at) AS produced_at FROM asr_documents GROUP BY video_uid, output),
j AS (
  SELECT *, CASE WHEN coalesce(json_valid(output), false) THEN json_type(output) = 'OBJECT'
                 ELSE false END AS is_obj FROM d),
s AS (
  SELECT *, CASE WHEN is_obj THEN json_extract(output, '$.segments') END AS segs_json FROM j),
l AS (
  SELECT *, CASE WHEN json_type(segs_json) = 'ARRAY' THEN CAST(segs_json AS JSON[]) END AS segs FROM s),
docs AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'not_json'
         WHEN segs_json IS NULL THEN NULL
         WHEN coalesce(len(segs), 0) = 0 THEN 'empty'
         WHEN list_bool_or(list_transform(segs, lambda x: json_extract(x, '$.start') IS NULL
                                              OR json_extract(x, '$.end') IS NULL
                                              OR coalesce(json_type(x, '$.text'), 'NULL') = 'NULL')) THEN 'missing_field'
         WHEN list_bool_or(list_transform(segs, lambda x:
                 NOT (json_type(x, '$.start') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      OR (json_type(x, '$.start') = 'VARCHAR'
                          AND TRY_CAST(json_extract_string(x, '$.start') AS DOUBLE) IS NOT NULL))
                 OR NOT (json_type(x, '$.end') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      OR (json_type(x, '$.end') = 'VARCHAR'
                          AND TRY_CAST(json_extract_string(x, '$.end') AS DOUBLE) IS NOT NULL)))) THEN 'bad_number'
    END AS reason
  FROM l),
ok AS (
  SELECT video_uid, output, produced_at, i - 1 AS segment_index, segs[i] AS x
  FROM docs, range(1, coalesce(len(segs), 0) + 1) t(i)
  WHERE reason IS NULL AND segs IS NOT NULL)
"""

ASR_DOCUMENT_LOAD_SQL = sql_text(f"""
WITH {DOCUMENT_ROWS_CTE}
SELECT video_uid, produced_at, CAST(segment_index AS INTEGER) AS segment_index,
       TRY_CAST(json_extract_string(x, '$.start') AS DOUBLE) AS t_start,
       TRY_CAST(json_extract_string(x, '$.end') AS DOUBLE) AS t_end,
       regexp_replace(json_extract_string(x, '$.text'), '^[__WS__]+|[__WS__]+$', '', 'g') AS text,
       coalesce(json_extract_string(x, '$.language'), 'en') AS lang,
       json_extract_string(x, '$.speaker') AS speaker,
       TRY_CAST(json_extract_string(x, '$.confidence') AS DOUBLE) AS confidence,
       CAST(NULL AS VARCHAR) AS reason
FROM ok
UNION ALL
SELECT video_uid, produced_at, NULL, NULL, NULL, NULL, NULL, NULL, NULL, reason
FROM docs WHERE reason IS NOT NULL
""")

TRANSCRIPT_LOAD_SQL = sql_text(f"""
WITH {DOCUMENT_ROWS_CTE},
latest AS (
  SELECT video_uid, arg_max(output, (produced_at, output)) AS output
  FROM docs WHERE reason IS NULL GROUP BY video_uid),
counts AS (
  SELECT ok.video_uid, count(*) AS n,
         arg_max(TRY_CAST(json_extract_string(x, '$.end') AS DOUBLE), segment_index) AS last_end
  FROM ok JOIN latest ON ok.video_uid = latest.video_uid AND ok.output = latest.output
  GROUP BY ok.video_uid),
uids AS (SELECT DISTINCT video_uid FROM asr_documents)
SELECT u.video_uid,
       CASE WHEN v.video_uid IS NULL THEN 'unknown_video'
            WHEN l.video_uid IS NULL THEN 'rejected' ELSE 'loaded' END AS outcome,
       CASE WHEN v.video_uid IS NOT NULL AND l.video_uid IS NOT NULL THEN coalesce(c.n, 0)
            ELSE 0 END::BIGINT AS segments_in,
       CASE WHEN v.video_uid IS NOT NULL AND l.video_uid IS NOT NULL
            THEN coalesce(c.last_end, 0.0) END AS duration
FROM uids u
LEFT JOIN (SELECT DISTINCT video_uid FROM videos) v ON v.video_uid = u.video_uid
LEFT JOIN latest l ON l.video_uid = u.video_uid
LEFT JOIN counts c ON c.video_uid = u.video_uid
""")


def transcript_duration(spark: SparkSession, root: str) -> DataFrame:
    """Per video, the end time of its last segment in list order."""
    return G.transcript_duration(read_table(spark, root, "videos"),
                                 read_table(spark, root, "segments"))


TRANSCRIPT_DURATION_SQL = """
SELECT v.id AS video_id,
       coalesce(max_by(s.t_end, {'a': s.segment_index, 'b': s.id}), 0.0) AS duration
FROM videos v LEFT JOIN segments s ON s.video_id = v.id
GROUP BY v.id
"""


def vtt_export(spark: SparkSession, root: str) -> DataFrame:
    """One WebVTT document per video; also written as one file ``{video_uid}.vtt`` each."""
    out = run_dir(spark, "vtt_export")
    vtt = materialize(spark, R.vtt_documents(read_table(spark, root, "videos"),
                                             read_table(spark, root, "segments")), f"{out}/documents")
    R.write_vtt(vtt, f"{out}/vtt")
    return vtt


VTT_EXPORT_SQL = sql_text("""
WITH n AS (
  SELECT video_id, segment_index, id,
         row_number() OVER (PARTITION BY video_id ORDER BY segment_index, id) AS i,
         floor(t_start * 1000.0 + 0.5)::BIGINT AS a, floor(t_end * 1000.0 + 0.5)::BIGINT AS b,
         regexp_replace(text, '^[__WS__]+|[__WS__]+$', '', 'g') AS t
  FROM segments),
c AS (SELECT video_id,
             string_agg(chr(10) || i || chr(10)
               || printf('%02d:%02d:%02d.%03d', a // 3600000, (a // 60000) % 60, (a // 1000) % 60, a % 1000)
               || ' --> '
               || printf('%02d:%02d:%02d.%03d', b // 3600000, (b // 60000) % 60, (b // 1000) % 60, b % 1000)
               || chr(10) || coalesce(t, '') || chr(10), '' ORDER BY segment_index, id) AS body
      FROM n GROUP BY video_id)
SELECT v.video_uid, 'WEBVTT' || chr(10) || coalesce(c.body, '') AS vtt
FROM videos v LEFT JOIN c ON c.video_id = v.id
""")


def asr_archive(spark: SparkSession, root: str) -> DataFrame:
    """Each video's latest raw recognition document, archived under its uid.

    The archive is the same for all runs: a run replaces the documents of its videos.
    """
    return R.archive_documents(read_table(spark, root, "asr_documents"), f"{shared_dir(spark)}/lexiclip/asr_archive")


def segment_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stored segments merged with the latest accepted recognition output."""
    out = run_dir(spark, "segment_upsert")
    table, _ = load_segments(spark, read_table(spark, root, "asr_documents"),
                             read_table(spark, root, "videos"),
                             read_table(spark, root, "segments"), out)
    return table.select("video_id", "t_start", "text", "id", "t_end", "lang", "speaker",
                        "updated_at")


def _batch(status: DataFrame, videos: DataFrame) -> DataFrame:
    """Segment rows of each known uid's latest accepted document."""
    latest = R.latest_accepted(status).select("video_uid", "output")
    rows = R.flatten_documents(status.join(latest, ["video_uid", "output"]))
    return (rows.join(video_ids(videos), "video_uid")
            .select("video_uid", "video_id", "segment_index", "t_start", "t_end", "text", "lang",
                    "speaker",
                    F.to_json(F.struct("confidence", F.array().cast("array<string>").alias("words"),
                                       F.array().cast("array<string>").alias("chars")))
                     .alias("meta")))


def load_segments(spark: SparkSession, docs: DataFrame, videos: DataFrame,
                  segments: DataFrame, out: str, now: str = NOW,
                  status: DataFrame | None = None):
    """Merge the latest accepted documents into ``segments``; writes the new
    table and the position -> segment id map under ``out``.  Returns
    (new table, batch).  ``status`` may pass the documents' status when the
    caller has it already."""
    status = R.document_status(docs) if status is None else status
    batch = materialize(spark, _batch(status, videos), f"{out}/batch")
    next_id = (segments.agg(F.max("id")).first()[0] or 0) + 1
    table = G.upsert(segments, batch.drop("video_uid"), now, next_id)
    write_version(table, f"{out}/segments")
    table = spark.read.schema(segments.schema).parquet(f"{out}/segments")
    G.positions(batch, table).write.mode("overwrite").parquet(f"{out}/positions")
    return table, batch


def segment_table(spark: SparkSession, path: str) -> BucketTable:
    """The segments table in buckets: a stretch of time of a video lies in one of them."""
    return BucketTable(spark, path, TABLES["segments"], [F.col("video_id"), time_bucket(F.col("t_start"))])


def segment_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Merge the newest day of recognition documents into a segments table in buckets.

    Only the buckets that these documents touch are written anew.  Returns the segments
    that they brought or changed, with the files they are in now.
    """
    out = run_dir(spark, "segment_delivery")
    table = segment_table(spark, f"{out}/segments")
    table.create(read_table(spark, root, "segments"))
    docs = read_table(spark, root, "asr_documents")
    newest = docs.agg(F.max("produced_at")).first()[0]
    docs = docs.where(F.col("produced_at") > F.lit(newest) - F.expr("interval 1 day"))
    batch = materialize(spark, _batch(R.document_status(docs), read_table(spark, root, "videos")).drop("video_uid"), f"{out}/batch")
    before = table.manifest().agg(F.max("last_id")).first()[0] or 0
    table.merge(batch, lambda stored, new, next_id: G.upsert(stored, new, NOW, next_id))
    changed = table.read().join(batch.select(*G.SEGMENT_KEY).distinct(), list(G.SEGMENT_KEY), "left_semi")
    return changed.select("video_id", "t_start", "text", F.col("id").alias("segment_id"), "t_end",
                          (F.col("id") > before).alias("is_new"))


def transcript_load(spark: SparkSession, root: str) -> DataFrame:
    """The whole transcript job: parse, reject, upsert, export subtitles, archive.

    Writes the merged segments table, one WebVTT file per loaded video, the
    raw documents by uid and the rejected documents with their reason.
    """
    out = run_dir(spark, "transcript_load")
    docs = read_table(spark, root, "asr_documents")
    videos = read_table(spark, root, "videos")
    status = materialize(spark, R.document_status(docs), f"{out}/documents")
    status.where(F.col("reason").isNotNull()).select("video_uid", "produced_at", "reason") \
        .write.mode("overwrite").parquet(f"{out}/rejected")
    table, batch = load_segments(spark, docs, videos, read_table(spark, root, "segments"), out,
                                 status=status)
    loaded = R.latest_accepted(status).join(video_ids(videos), "video_uid").select("video_id")
    loaded_ids = loaded.select(F.col("video_id").alias("id"))
    R.write_vtt(R.vtt_documents(videos.join(loaded_ids, "id", "left_semi"),
                                table.join(loaded, "video_id", "left_semi")),
                f"{out}/vtt")
    R.archive_documents(docs, f"{out}/archive")
    known = video_ids(videos).select("video_uid", F.lit(True).alias("_known"))
    accepted = R.latest_accepted(status).select("video_uid", F.lit(True).alias("_accepted"))
    counts = batch.groupBy("video_uid").agg(
        F.count(F.lit(1)).alias("segments_in"),
        F.max_by("t_end", "segment_index").alias("_end"))
    outcome = (F.when(F.col("_known").isNull(), F.lit("unknown_video"))
                .when(F.col("_accepted").isNull(), F.lit("rejected"))
                .otherwise(F.lit("loaded")))
    loaded_now = outcome == "loaded"
    return (docs.select("video_uid").distinct()
            .join(known, "video_uid", "left").join(accepted, "video_uid", "left")
            .join(counts, "video_uid", "left")
            .select("video_uid", outcome.alias("outcome"),
                    F.when(loaded_now, F.coalesce("segments_in", F.lit(0)))
                     .otherwise(F.lit(0)).cast("long").alias("segments_in"),
                    F.when(loaded_now, F.coalesce("_end", F.lit(0.0))).alias("duration")))


SEGMENT_UPSERT_SQL = sql_text(f"""
WITH {DOCUMENT_ROWS_CTE},
latest AS (
  SELECT video_uid, arg_max(output, (produced_at, output)) AS output
  FROM docs WHERE reason IS NULL GROUP BY video_uid),
vid AS (SELECT video_uid, min(id) AS video_id FROM videos GROUP BY video_uid),
b AS (
  SELECT vid.video_id, ok.segment_index,
         TRY_CAST(json_extract_string(x, '$.start') AS DOUBLE) AS t_start,
         TRY_CAST(json_extract_string(x, '$.end') AS DOUBLE) AS t_end,
         regexp_replace(json_extract_string(x, '$.text'), '^[__WS__]+|[__WS__]+$', '', 'g') AS text,
         coalesce(json_extract_string(x, '$.language'), 'en') AS lang,
         json_extract_string(x, '$.speaker') AS speaker
  FROM ok JOIN latest ON ok.video_uid = latest.video_uid AND ok.output = latest.output
  JOIN vid ON vid.video_uid = ok.video_uid),
folded AS (
  SELECT video_id, t_start, text,
         arg_min({{'lang': lang, 'speaker': speaker}}, segment_index) AS f,
         arg_max({{'t_end': t_end}}, segment_index) AS l
  FROM b GROUP BY video_id, t_start, text),
next_id AS (SELECT coalesce(max(id), 0) + 1 AS n FROM segments)
SELECT s.video_id, s.t_start, s.text, s.id, coalesce(f.l.t_end, s.t_end) AS t_end, s.lang,
       s.speaker,
       CASE WHEN f.video_id IS NULL THEN s.updated_at
            ELSE TIMESTAMPTZ '2025-07-01 00:00:00+00' END AS updated_at
FROM segments s LEFT JOIN folded f
  ON f.video_id = s.video_id AND f.t_start = s.t_start AND f.text = s.text
UNION ALL
SELECT f.video_id, f.t_start, f.text,
       (SELECT n FROM next_id) + row_number() OVER (ORDER BY f.video_id, f.t_start, f.text) - 1,
       f.l.t_end, f.f.lang, f.f.speaker, TIMESTAMPTZ '2025-07-01 00:00:00+00'
FROM folded f
WHERE NOT EXISTS (SELECT 1 FROM segments s
                  WHERE s.video_id = f.video_id AND s.t_start = f.t_start AND s.text = f.text)
""")
