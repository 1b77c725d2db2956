"""Keyed table jobs: claiming object versions, videos and job outcomes.

Each job reads the stored tables, applies one batch of changes and writes
the new table versions under a fresh folder of the shared folder (never over
its input).  The batch of notices is the batch form of the intake stream:
the earliest accepted notice of each object version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclip.operators import ledger as L
from lexiclip.operators.segments import last_segment_end
from lexiclip.plans import sql_text
from lexiclip.plans.intake import (
    DECODED_NOTICES_CTE, HLS_BUCKET, TRANSCRIPT_BUCKET, VIDEO_UID_SQL_EXPR,
)
from lexiclip.plans.transcripts import DOCUMENT_ROWS_CTE
from lexiclip.session import run_dir
from lexiclip.sources import asr as R
from lexiclip.sources.events import decode_push
from lexiclip.sources.tables import materialize, read_table, write_version
from lexiclip.streaming.intake import accepted_rows, first_per_version

NOW = "2025-07-01T00:00:00Z"


def accepted_versions(spark: SparkSession, root: str) -> DataFrame:
    """The earliest accepted notice of every object version."""
    return first_per_version(accepted_rows(decode_push(read_table(spark, root, "upload_events"))))


def _next_id(df: DataFrame) -> int:
    return (df.agg(F.max("id")).first()[0] or 0) + 1


# ---------------------------------------------------------------- claiming

def job_claim(spark: SparkSession, root: str) -> DataFrame:
    """Run or skip for every incoming object version; writes the new ledger."""
    out = run_dir(spark, "job_claim")
    jobs = read_table(spark, root, "ingest_jobs")
    incoming = accepted_versions(spark, root).select(
        F.col("object_name").alias("object_key"), "etag", "video_uid")
    decisions = materialize(spark, L.claim_decisions(jobs, incoming, NOW), f"{out}/decisions")
    write_version(L.apply_claims(jobs, decisions), f"{out}/ingest_jobs")
    return decisions.select("object_key", "etag", "decision", "status_after",
                            "retry_count_after", "started_at_after")


JOB_CLAIM_SQL = f"""
WITH {DECODED_NOTICES_CTE},
l AS (SELECT DISTINCT object_key, etag, status, retry_count, started_at FROM ingest_jobs),
i AS (SELECT DISTINCT object_name, etag FROM decoded_notices WHERE reject_reason IS NULL)
SELECT i.object_name AS object_key, i.etag,
       CASE WHEN j.object_key IS NULL THEN 'run'
            WHEN j.status = 'done' THEN 'skip'
            WHEN j.status = 'processing' AND j.started_at IS NOT NULL
                 AND epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(j.started_at)
                     < 3600000000 THEN 'skip'
            ELSE 'run' END AS decision,
       CASE WHEN j.object_key IS NULL THEN 'processing'
            WHEN j.status = 'done' THEN j.status
            WHEN j.status = 'processing' AND j.started_at IS NOT NULL
                 AND epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(j.started_at)
                     < 3600000000 THEN j.status
            ELSE 'processing' END AS status_after,
       CASE WHEN j.object_key IS NULL THEN 0
            WHEN j.status = 'processing' AND j.started_at IS NOT NULL
                 AND epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(j.started_at)
                     >= 3600000000 THEN j.retry_count + 1
            ELSE j.retry_count END::INTEGER AS retry_count_after,
       CASE WHEN j.object_key IS NULL THEN TIMESTAMPTZ '2025-07-01 00:00:00+00'
            WHEN j.status = 'done' THEN j.started_at
            WHEN j.status = 'processing' AND j.started_at IS NOT NULL
                 AND epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(j.started_at)
                     < 3600000000 THEN j.started_at
            ELSE TIMESTAMPTZ '2025-07-01 00:00:00+00' END AS started_at_after
FROM i LEFT JOIN l AS j ON i.object_name = j.object_key AND i.etag = j.etag
"""


# ---------------------------------------------------------------- videos

def video_get_or_create(spark: SparkSession, root: str) -> DataFrame:
    """Every known video and one new PROCESSING video per unknown uploaded
    uid; writes the new videos table."""
    out = run_dir(spark, "video_get_or_create")
    videos = read_table(spark, root, "videos")
    table = L.get_or_create_videos(videos, accepted_versions(spark, root), NOW, _next_id(videos))
    table = materialize(spark, table, f"{out}/videos_flagged")
    write_version(table.drop("is_new"), f"{out}/videos")
    return table.select("video_uid", "id", "status", "storage_path", "is_new")


def video_status_update(spark: SparkSession, root: str) -> DataFrame:
    """Apply the outcome of each video's latest finished job to its status
    and streaming path; writes the new videos table."""
    out = run_dir(spark, "video_status_update")
    videos = read_table(spark, root, "videos")
    jobs = (read_table(spark, root, "ingest_jobs")
            .where(F.col("status").isin("done", "error") & F.col("video_id").isNotNull()))
    changes = jobs.select(
        "video_id", "finished_at", "object_key",
        F.when(F.col("status") == "done", "READY").otherwise("ERROR").alias("status"),
        F.when(F.col("status") == "done",
               F.concat(F.lit(f"{HLS_BUCKET}/encoded/"), F.col("video_uid"),
                        F.lit("/manifest.m3u8"))).otherwise(F.lit("")).alias("hls_path"),
        F.lit(None).cast("string").alias("transcript_path"))
    latest = L.latest_change_per_video(changes).drop("finished_at", "object_key")
    table = materialize(spark, L.update_video_status(videos, latest, NOW), f"{out}/videos")
    return table.select("id", "status", "hls_path", "updated_at")


VIDEO_STATUS_UPDATE_SQL = """
WITH c AS (
  SELECT video_id, arg_max(status, (finished_at, object_key)) AS s,
         arg_max(video_uid, (finished_at, object_key)) AS uid
  FROM ingest_jobs WHERE status IN ('done', 'error') AND video_id IS NOT NULL
  GROUP BY video_id)
SELECT v.id,
       CASE WHEN c.video_id IS NULL THEN v.status
            WHEN c.s = 'done' THEN 'READY' ELSE 'ERROR' END AS status,
       CASE WHEN c.s = 'done' THEN 'gs://demo-hls/encoded/' || c.uid || '/manifest.m3u8'
            ELSE v.hls_path END AS hls_path,
       CASE WHEN c.video_id IS NULL THEN v.updated_at
            ELSE TIMESTAMPTZ '2025-07-01 00:00:00+00' END AS updated_at
FROM videos v LEFT JOIN c ON c.video_id = v.id
"""


# ---------------------------------------------------------------- outcomes

def transcript_results(docs: DataFrame) -> DataFrame:
    """Per uid, the recognition stage's result as stored: success with the
    transcript location and duration (end of the last segment in list order,
    0.0 without segments) of the latest accepted document, else failure with
    the reason of its latest rejected document."""
    status = R.document_status(docs)
    latest = R.latest_accepted(status).select("video_uid", "output")
    rows = R.flatten_documents(status.join(latest, ["video_uid", "output"]))
    ends = (last_segment_end(rows.where(F.col("segment_index").isNotNull())
                             .withColumn("id", F.lit(0)).withColumnRenamed("video_uid", "video_id"))
            .withColumnRenamed("video_id", "video_uid"))
    ok = (latest.select("video_uid").join(ends, "video_uid", "left")
          .select("video_uid", F.lit("success").alias("status"),
                  F.concat(F.lit(f"{TRANSCRIPT_BUCKET}/"), F.col("video_uid"),
                           F.lit("/asr.json")).alias("transcript_path"),
                  F.coalesce(F.col("duration"), F.lit(0.0)).alias("duration"),
                  F.lit(None).cast("string").alias("error")))
    bad = (status.where(F.col("reason").isNotNull())
           .join(latest.select("video_uid"), "video_uid", "left_anti")
           .groupBy("video_uid")
           .agg(F.max_by("reason", F.struct("produced_at", "reason")).alias("reason"))
           .select("video_uid", F.lit("failure").alias("status"),
                   F.lit(None).cast("string").alias("transcript_path"),
                   F.lit(None).cast("double").alias("duration"),
                   F.concat(F.lit("transcription failed: "), F.col("reason")).alias("error")))
    return ok.unionByName(bad)


def transcode_results(videos: DataFrame) -> DataFrame:
    """Per uid, the transcode stage's result as stored: a non-empty streaming
    path is a success, anything else a failure."""
    ok = F.coalesce(F.col("hls_path") != "", F.lit(False))
    return videos.select(
        "video_uid", F.when(ok, "success").otherwise("failed").alias("status"),
        F.when(ok, F.col("hls_path")).alias("hls_path"),
        F.when(~ok, F.lit("no streaming manifest")).alias("error_message"))


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    jobs = L.fold_ledger(read_table(spark, root, "ingest_jobs")).where(
        F.col("status") == "processing")
    return L.combine_stage_outcomes(jobs, transcode_results(read_table(spark, root, "videos")),
                                    transcript_results(read_table(spark, root, "asr_documents")))


def stage_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per processing job, the combined transcode and recognition result."""
    return _outcomes(spark, root)


def job_finalize(spark: SparkSession, root: str) -> DataFrame:
    """Close every processing job whose recognition succeeded: the job is
    done, its video READY with a duration; writes both new tables."""
    out = run_dir(spark, "job_finalize")
    outcomes = materialize(spark, _outcomes(spark, root), f"{out}/outcomes")
    successes = outcomes.where(F.col("outcome") == "success")
    jobs, videos = L.finalize_jobs(read_table(spark, root, "ingest_jobs"),
                                   read_table(spark, root, "videos"), successes, NOW)
    write_version(jobs, f"{out}/ingest_jobs")
    videos = materialize(spark, videos, f"{out}/videos")
    return (successes.select("object_key", "etag", "video_id")
            .join(videos.select(F.col("id").alias("video_id"),
                                F.col("status").alias("video_status"), "hls_path",
                                "duration_seconds"), "video_id", "left")
            .select("object_key", "etag", "video_id", F.lit("done").alias("job_status"),
                    "video_status", "hls_path", "duration_seconds"))


def job_fail(spark: SparkSession, root: str) -> DataFrame:
    """Fail every processing job of each video whose recognition failed, and
    mark the video ERROR; writes both new tables."""
    out = run_dir(spark, "job_fail")
    outcomes = materialize(spark, _outcomes(spark, root), f"{out}/outcomes")
    failures = outcomes.where(F.col("outcome") == "failure").select("video_uid", "error")
    jobs, videos = L.fail_jobs(read_table(spark, root, "ingest_jobs"),
                               read_table(spark, root, "videos"), failures, NOW)
    jobs = materialize(spark, jobs, f"{out}/ingest_jobs")
    write_version(videos, f"{out}/videos")
    failed = failures.select("video_uid").distinct()
    return (jobs.join(failed, "video_uid", "left_semi")
            .select("video_uid", "object_key", "etag", "status", "err", "finished_at"))


STAGE_OUTCOMES_SQL = sql_text(f"""
WITH {DOCUMENT_ROWS_CTE},
latest AS (
  SELECT video_uid, arg_max(output, (produced_at, output)) AS output
  FROM docs WHERE reason IS NULL GROUP BY video_uid),
ends AS (
  SELECT ok.video_uid, arg_max(TRY_CAST(json_extract_string(x, '$.end') AS DOUBLE), segment_index) AS e
  FROM ok JOIN latest ON ok.video_uid = latest.video_uid AND ok.output = latest.output
  GROUP BY ok.video_uid),
asr AS (
  SELECT l.video_uid, 'success' AS status, coalesce(e.e, 0.0) AS duration, NULL AS error
  FROM latest l LEFT JOIN ends e ON e.video_uid = l.video_uid
  UNION ALL
  SELECT video_uid, 'failure', NULL, 'transcription failed: ' || arg_max(reason, (produced_at, reason))
  FROM docs WHERE reason IS NOT NULL AND video_uid NOT IN (SELECT video_uid FROM latest)
  GROUP BY video_uid),
jobs AS (SELECT DISTINCT object_key, etag, video_uid, video_id FROM ingest_jobs
         WHERE status = 'processing')
SELECT j.object_key, j.etag, j.video_uid, j.video_id,
       coalesce(a.status, 'pending') AS outcome,
       CASE WHEN a.status = 'success' AND coalesce(v.hls_path <> '', false) THEN v.hls_path END AS hls_path,
       CASE WHEN a.status = 'success' THEN 'gs://demo-transcripts/' || j.video_uid || '/asr.json' END
         AS transcript_path,
       CASE WHEN a.status = 'success' THEN a.duration END AS duration,
       a.error,
       CASE WHEN a.status = 'success' AND NOT coalesce(v.hls_path <> '', false)
            THEN CASE WHEN v.video_uid IS NULL THEN 'no transcode result'
                      ELSE 'no streaming manifest' END END AS transcode_error
FROM jobs j LEFT JOIN videos v ON v.video_uid = j.video_uid
LEFT JOIN asr a ON a.video_uid = j.video_uid
""")


JOB_FINALIZE_SQL = f"""
WITH o AS ({STAGE_OUTCOMES_SQL}),
s AS (SELECT * FROM o WHERE outcome = 'success'),
per_video AS (
  SELECT video_id, arg_max(hls_path, (object_key, etag)) AS hls_path,
         arg_max(duration, (object_key, etag)) AS duration
  FROM s WHERE video_id IS NOT NULL GROUP BY video_id)
SELECT s.object_key, s.etag, s.video_id, 'done' AS job_status,
       CASE WHEN p.video_id IS NOT NULL THEN 'READY' ELSE v.status END AS video_status,
       CASE WHEN p.video_id IS NOT NULL THEN coalesce(nullif(p.hls_path, ''), v.hls_path)
            ELSE v.hls_path END AS hls_path,
       coalesce(v.duration_seconds, p.duration) AS duration_seconds
FROM s LEFT JOIN videos v ON v.id = s.video_id LEFT JOIN per_video p ON p.video_id = s.video_id
"""

JOB_FAIL_SQL = f"""
WITH o AS ({STAGE_OUTCOMES_SQL}),
f AS (SELECT video_uid, min(error) AS err FROM o WHERE outcome = 'failure' GROUP BY video_uid),
j AS (SELECT DISTINCT * FROM ingest_jobs)
SELECT j.video_uid, j.object_key, j.etag,
       CASE WHEN j.status = 'processing' THEN 'error' ELSE j.status END AS status,
       CASE WHEN j.status = 'processing' THEN f.err ELSE j.err END AS err,
       CASE WHEN j.status = 'processing' THEN TIMESTAMPTZ '2025-07-01 00:00:00+00'
            ELSE j.finished_at END AS finished_at
FROM j JOIN f ON f.video_uid = j.video_uid
"""


VIDEO_GET_OR_CREATE_SQL = f"""
WITH {DECODED_NOTICES_CTE},
acc AS (
  SELECT {VIDEO_UID_SQL_EXPR} AS video_uid, bucket, object_name, received_at, message_id
  FROM decoded_notices WHERE reject_reason IS NULL),
firsts AS (
  SELECT video_uid, arg_min('gs://' || bucket || '/' || object_name, (received_at, message_id)) AS storage_path
  FROM acc GROUP BY video_uid),
new AS (
  SELECT video_uid, storage_path,
         (SELECT coalesce(max(id), 0) + 1 FROM videos) + row_number() OVER (ORDER BY video_uid) - 1 AS id
  FROM firsts WHERE video_uid NOT IN (SELECT video_uid FROM videos))
SELECT video_uid, id, status, storage_path, false AS is_new FROM videos
UNION ALL
SELECT video_uid, id::BIGINT, 'PROCESSING', storage_path, true FROM new
"""
