"""Streaming jobs over the notices table, run to completion and read back.

Each job runs its stream with an available-now trigger over the stored
table, under a fresh folder of the shared folder (checkpoint included), and
returns the table the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclip.plans.intake import PULL_EVENT_DECODE_SQL, UPLOAD_VERSIONS_SQL
from lexiclip.schemas import TABLES
from lexiclip.session import run_dir
from lexiclip.sources.tables import stream_source
from lexiclip.streaming import intake as I
from lexiclip.streaming.jobs import start_job_tracking, tracked_transitions

NOW = "2025-07-01T00:00:00Z"


def upload_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each object version once, from a restartable stream over the notices;
    rejected notices go to the dead-letter folder beside it."""
    out = run_dir(spark, "upload_ingest_stream")
    I.start_upload_intake(spark, stream_source(root, "upload_events"), out).awaitTermination()
    return I.intake_versions(spark, out)


UPLOAD_INGEST_STREAM_SQL = UPLOAD_VERSIONS_SQL


def pull_intake_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each object version of the pull subscriptions once, from a restartable
    stream; unreadable payloads go to the retry folder beside it."""
    out = run_dir(spark, "pull_intake_stream")
    I.start_pull_intake(spark, stream_source(root, "upload_events"), out).awaitTermination()
    return I.pull_versions(spark, out)


PULL_INTAKE_STREAM_SQL = f"""
SELECT object_name, etag, arg_min(bucket, (received_at, message_id)) AS bucket,
       arg_min(video_uid, (received_at, message_id)) AS video_uid,
       arg_min(message_id, (received_at, message_id)) AS message_id, min(received_at) AS received_at
FROM ({PULL_EVENT_DECODE_SQL}) WHERE outcome = 'ok' GROUP BY object_name, etag
"""


def redelivery_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each (object_name, etag) once, the first notice by received_at then
    message_id; repeats are dropped for good."""
    out = run_dir(spark, "redelivery_dedup")
    I.start_upload_intake(spark, stream_source(root, "upload_events"), out).awaitTermination()
    return I.intake_versions(spark, out).select("object_name", "etag", "message_id",
                                                "received_at")


REDELIVERY_DEDUP_SQL = f"""
SELECT object_name, etag, message_id, received_at FROM ({UPLOAD_VERSIONS_SQL})
"""


def job_events(ledger: DataFrame, decoded: DataFrame, recorded: DataFrame) -> DataFrame:
    """Ledger rows (to seed the state), accepted notices and recorded events as job events."""
    seed = ledger.select(
        "object_key", "etag", F.lit("ledger").alias("kind"),
        F.lit("1970-01-01 00:00:00").cast("timestamp").alias("at"), "video_uid", "status",
        "retry_count", "started_at", "err")
    arrivals = I.accepted_rows(decoded).select(
        F.col("object_name").alias("object_key"), "etag", F.lit("arrival").alias("kind"),
        F.col("received_at").alias("at"), "video_uid", F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("int").alias("retry_count"),
        F.lit(None).cast("timestamp").alias("started_at"), F.lit(None).cast("string").alias("err"))
    results = recorded.select("object_key", "etag", F.col("event").alias("kind"), "at", F.col("message").alias("err"))
    return seed.unionByName(arrivals).unionByName(results, allowMissingColumns=True)


def job_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """Job state transitions of every object version: the stored ledger seeds
    the state, then notices are claimed and results close their jobs, in time order."""
    from lexiclip.sources.events import decode_push
    out = run_dir(spark, "job_state_stream")
    ledger = spark.readStream.schema(TABLES["ingest_jobs"]).parquet(
        stream_source(root, "ingest_jobs"))
    notices = spark.readStream.schema(TABLES["upload_events"]).parquet(
        stream_source(root, "upload_events"))
    recorded = spark.readStream.schema(TABLES["job_events"]).parquet(stream_source(root, "job_events"))
    start_job_tracking(job_events(ledger, decode_push(notices), recorded), out).awaitTermination()
    return tracked_transitions(spark, out)


def ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """The whole upload flow as a stream over the notices: what happened to
    each object version (claim decision, stage outcome, segments loaded and
    occurrences inserted).  Table changes are written as deltas beside it."""
    from lexiclip.streaming.ingest import run_log, start_ingest
    out = run_dir(spark, "ingest_stream")
    start_ingest(spark, stream_source(root, "upload_events"), root, out,
                 clock=lambda batch_id: NOW).awaitTermination()
    return run_log(spark, out)
