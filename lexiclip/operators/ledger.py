"""The job ledger and the videos table, maintained set-wise.

Every function takes the current table and a batch of changes and returns the
new table (plus, where useful, one row per change saying what happened).  The
current time ``now`` is an argument so a rerun reproduces its result.  Keys
are compared exactly, as stored: case and spaces matter.

Ledger statuses: ``queued``, ``processing``, ``done``, ``error``.  Video
statuses: ``PROCESSING``, ``READY``, ``ERROR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclip.operators.ordered import dense_ids

JOB_KEY = ("object_key", "etag")
PROCESSING_TIMEOUT_S = 3600


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp")


def fold_ledger(jobs: DataFrame) -> DataFrame:
    """One ledger row per (object_key, etag).  Stored copies of a key are
    identical, so the smallest row is as good as any and keeps reruns stable."""
    return (jobs.groupBy(*JOB_KEY)
            .agg(F.min(F.struct(*[c for c in jobs.columns if c not in JOB_KEY])).alias("r"))
            .select(*JOB_KEY, "r.*")
            .select(jobs.columns))


# ---------------------------------------------------------------- claiming

def claim_decisions(jobs: DataFrame, incoming: DataFrame, now: str,
                    timeout_s: int = PROCESSING_TIMEOUT_S) -> DataFrame:
    """Run or skip for each incoming object version.

    ``incoming`` holds ``object_key, etag, video_uid`` (one row per key).
    Unseen: run with retry 0.  ``done``: skip.  ``processing`` started less
    than ``timeout_s`` ago: skip; started that long ago or more: run with one
    more retry.  ``queued``, ``error``, ``processing`` without a start time
    and any other status: run, retries kept.  Every run leaves the job
    ``processing`` with ``started_at = now``; a skip leaves it as it was.
    """
    j = fold_ledger(jobs).alias("j")
    i = incoming.alias("i")
    cond = [F.col(f"i.{k}") == F.col(f"j.{k}") for k in JOB_KEY]
    status, started = F.col("j.status"), F.col("j.started_at")
    elapsed_us = F.unix_micros(_ts(now)) - F.unix_micros(started)
    stale = elapsed_us >= F.lit(timeout_s * 1_000_000)
    seen = F.col("j.object_key").isNotNull()
    decision = (F.when(~seen, "run")
                 .when(status == "done", "skip")
                 .when((status == "processing") & started.isNotNull() & ~stale, "skip")
                 .otherwise("run"))
    retries = (F.when(~seen, F.lit(0))
                .when((status == "processing") & started.isNotNull() & stale,
                      F.col("j.retry_count") + 1)
                .otherwise(F.col("j.retry_count"))).cast("int")
    run = F.col("decision") == "run"
    return (i.join(j, cond, "left")
            .select(F.col("i.object_key").alias("object_key"), F.col("i.etag").alias("etag"),
                    F.coalesce(F.col("j.video_uid"), F.col("i.video_uid")).alias("video_uid"),
                    F.col("j.video_id").alias("video_id"),
                    decision.alias("decision"), status.alias("status_before"),
                    retries.alias("_retries"), started.alias("_started"),
                    F.col("j.err").alias("err"), F.col("j.finished_at").alias("finished_at"))
            .select("object_key", "etag", "video_uid", "video_id", "decision", "status_before",
                    F.when(run, F.lit("processing")).otherwise(F.col("status_before"))
                     .alias("status_after"),
                    F.col("_retries").alias("retry_count_after"),
                    F.when(run, _ts(now)).otherwise(F.col("_started")).alias("started_at_after"),
                    "err", "finished_at"))


def apply_claims(jobs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The new ledger: decided keys take their state after the decision, the
    rest stay as stored."""
    folded = fold_ledger(jobs)
    untouched = folded.join(decisions.select(*JOB_KEY), list(JOB_KEY), "left_anti")
    claimed = decisions.select(
        "object_key", "etag", "video_uid", "video_id",
        F.col("status_after").alias("status"),
        F.col("retry_count_after").alias("retry_count"),
        "err", F.col("started_at_after").alias("started_at"), "finished_at")
    return untouched.unionByName(claimed.select(jobs.columns))


# ---------------------------------------------------------------- videos

def first_event_per_uid(events: DataFrame) -> DataFrame:
    """Per video uid, the bucket and object name of its earliest accepted
    event (by received_at, then message_id)."""
    order = F.struct("received_at", "message_id")
    return (events.groupBy("video_uid")
            .agg(F.min_by(F.struct("bucket", "object_name"), order).alias("e"))
            .select("video_uid", "e.bucket", "e.object_name"))


def get_or_create_videos(videos: DataFrame, events: DataFrame, now: str,
                         next_id: int) -> DataFrame:
    """Every stored video plus one new ``PROCESSING`` row per unknown uid.

    The result has the videos columns and ``is_new``.  New rows get ids
    ``next_id, next_id + 1, ...`` in uid order and
    ``storage_path = gs://{bucket}/{object_name}`` of the uid's first event.
    """
    firsts = first_event_per_uid(events)
    new = dense_ids(firsts.join(videos.select("video_uid"), "video_uid", "left_anti"),
                    ["video_uid"], next_id, name="_new_id")
    new_rows = new.select(
        *[F.col("_new_id").alias(c) if c == "id"
          else F.col("video_uid") if c == "video_uid"
          else F.lit("PROCESSING").alias(c) if c == "status"
          else F.concat(F.lit("gs://"), F.col("bucket"), F.lit("/"), F.col("object_name"))
               .alias(c) if c == "storage_path"
          else _ts(now).alias(c) if c == "updated_at"
          else F.lit(None).cast(videos.schema[c].dataType).alias(c)
          for c in videos.columns],
        F.lit(True).alias("is_new"))
    return videos.withColumn("is_new", F.lit(False)).unionByName(new_rows)


def update_video_status(videos: DataFrame, changes: DataFrame, now: str) -> DataFrame:
    """Apply ``changes`` (``video_id, status, hls_path, transcript_path``, at
    most one per video) to ``videos``.

    A change sets the status and ``updated_at = now``; a path is replaced only
    by a non-NULL, non-empty value.  Videos without a change are unchanged.
    """
    c = changes.select(F.col("video_id").alias("_vid"), F.col("status").alias("_status"),
                       F.col("hls_path").alias("_hls"),
                       F.col("transcript_path").alias("_transcript"))
    hit = F.col("_vid").isNotNull()

    def keep_unless_blank(new: str, old: str) -> Column:
        return F.coalesce(F.nullif(F.col(new), F.lit("")), F.col(old))

    out = videos.join(c, videos["id"] == c["_vid"], "left")
    return out.select(
        *[F.when(hit, F.col("_status")).otherwise(F.col("status")).alias(col)
          if col == "status"
          else F.when(hit, keep_unless_blank("_hls", "hls_path")).otherwise(F.col("hls_path"))
               .alias(col) if col == "hls_path"
          else F.when(hit, keep_unless_blank("_transcript", "structured_transcript_path"))
               .otherwise(F.col("structured_transcript_path")).alias(col)
          if col == "structured_transcript_path"
          else F.when(hit, _ts(now)).otherwise(F.col("updated_at")).alias(col)
          if col == "updated_at"
          else F.col(col)
          for col in videos.columns])


def latest_change_per_video(changes: DataFrame) -> DataFrame:
    """One change per video: the latest ``finished_at`` (ties: larger object_key)."""
    order = F.struct("finished_at", "object_key")
    return (changes.groupBy("video_id")
            .agg(F.max_by(F.struct(*[c for c in changes.columns if c != "video_id"]), order)
                 .alias("c"))
            .select("video_id", "c.*"))


# ---------------------------------------------------------------- outcomes

def combine_stage_outcomes(jobs: DataFrame, transcodes: DataFrame,
                           transcripts: DataFrame) -> DataFrame:
    """Per claimed job, the combined result of its two media stages.

    ``transcodes``: ``video_uid, status, hls_path, error_message``;
    ``transcripts``: ``video_uid, status, transcript_path, duration, error``.
    A failed transcript is fatal (``outcome = 'failure'`` with its error); a
    missing one leaves the job ``pending``.  A failed or missing transcode only
    leaves ``hls_path`` NULL.
    """
    t = transcodes.select("video_uid", F.col("status").alias("_tc_status"),
                          F.col("hls_path").alias("_hls"),
                          F.col("error_message").alias("transcode_error"))
    a = transcripts.select("video_uid", F.col("status").alias("_asr_status"),
                           "transcript_path", "duration", F.col("error").alias("_asr_error"))
    asr_ok = F.coalesce(F.col("_asr_status") == "success", F.lit(False))
    asr_bad = F.coalesce(F.col("_asr_status") != "success", F.lit(False))
    tc_ok = F.coalesce(F.col("_tc_status") == "success", F.lit(False))
    return (jobs.join(t, "video_uid", "left").join(a, "video_uid", "left")
            .select("object_key", "etag", "video_uid", "video_id",
                    F.when(asr_ok, "success").when(asr_bad, "failure").otherwise("pending")
                     .alias("outcome"),
                    F.when(asr_ok & tc_ok, F.col("_hls")).alias("hls_path"),
                    F.when(asr_ok, F.col("transcript_path")).alias("transcript_path"),
                    F.when(asr_ok, F.col("duration")).alias("duration"),
                    F.when(asr_bad, F.coalesce(F.col("_asr_error"), F.lit("transcription failed")))
                     .alias("error"),
                    F.when(asr_ok & ~tc_ok,
                           F.coalesce(F.col("transcode_error"), F.lit("no transcode result")))
                     .alias("transcode_error")))


def finalize_jobs(jobs: DataFrame, videos: DataFrame, successes: DataFrame, now: str):
    """Mark succeeded jobs ``done`` and their videos ``READY``.

    ``successes``: ``object_key, etag, video_id, hls_path, transcript_path,
    duration``.  The job gets ``finished_at = now``.  The video gets its paths
    through :func:`update_video_status` and, where its stored duration is
    NULL, the transcript's duration.  Returns (jobs, videos).
    """
    done = successes.select(*JOB_KEY, F.lit(True).alias("_done"))
    new_jobs = (fold_ledger(jobs).join(done, list(JOB_KEY), "left")
                .select(*[F.when(F.col("_done"), F.lit("done")).otherwise(F.col(c)).alias(c)
                          if c == "status"
                          else F.when(F.col("_done"), _ts(now)).otherwise(F.col(c)).alias(c)
                          if c == "finished_at" else F.col(c)
                          for c in jobs.columns]))
    per_video = (successes.where(F.col("video_id").isNotNull())
                 .groupBy("video_id")
                 .agg(F.max_by(F.struct("hls_path", "transcript_path", "duration"),
                               F.struct("object_key", "etag")).alias("s"))
                 .select("video_id", F.lit("READY").alias("status"), "s.*"))
    updated = update_video_status(videos, per_video.drop("duration"), now)
    durations = per_video.select(F.col("video_id").alias("_vid"), F.col("duration").alias("_d"))
    new_videos = (updated.join(durations, updated["id"] == durations["_vid"], "left")
                  .select(*[F.coalesce(F.col(c), F.col("_d")).alias(c)
                            if c == "duration_seconds" else F.col(c)
                            for c in videos.columns]))
    return new_jobs, new_videos


def fail_jobs(jobs: DataFrame, videos: DataFrame, failures: DataFrame, now: str):
    """Mark every ``processing`` job of each failed video uid as ``error`` with
    the message, and the video ``ERROR``.

    ``failures``: ``video_uid, error`` (the first message per uid is used).
    Jobs of that uid in other states, and the video's other columns, are
    unchanged.
    Returns (jobs, videos).
    """
    per_uid = (failures.groupBy("video_uid")
               .agg(F.min("error").alias("_err"))
               .select(F.col("video_uid").alias("_uid"), "_err"))
    j = fold_ledger(jobs)
    hit = F.col("_uid").isNotNull() & (F.col("status") == "processing")
    new_jobs = (j.join(per_uid, j["video_uid"] == per_uid["_uid"], "left")
                .select(*[F.when(hit, F.lit("error")).otherwise(F.col(c)).alias(c)
                          if c == "status"
                          else F.when(hit, F.col("_err")).otherwise(F.col(c)).alias(c)
                          if c == "err"
                          else F.when(hit, _ts(now)).otherwise(F.col(c)).alias(c)
                          if c == "finished_at" else F.col(c)
                          for c in jobs.columns]))
    failed = F.col("_uid").isNotNull()
    new_videos = (videos.join(per_uid, videos["video_uid"] == per_uid["_uid"], "left")
                  .select(*[F.when(failed, F.lit("ERROR")).otherwise(F.col(c)).alias(c)
                            if c == "status" else F.col(c)
                            for c in videos.columns]))
    return new_jobs, new_videos
