import datetime as dt

from pyspark.sql import functions as F

from lexiclip.operators import ledger as L
from lexiclip.schemas import TABLES

NOW = "2025-07-01T00:00:00Z"
T_NOW = dt.datetime(2025, 7, 1)


def jobs_frame(spark, rows):
    return spark.createDataFrame(rows, TABLES["ingest_jobs"])


def job(key, etag, status, started, retries=0, uid="u", vid=None, err=None, finished=None):
    return (key, etag, uid, vid, status, retries, err, started, finished)


def test_claim_decision_table(spark):
    jobs = jobs_frame(spark, [
        job("a", "1", "processing", T_NOW - dt.timedelta(seconds=3599), 2),
        job("b", "1", "processing", T_NOW - dt.timedelta(seconds=3600), 2),
        job("c", "1", "done", T_NOW - dt.timedelta(days=3)),
        job("d", "1", "error", T_NOW - dt.timedelta(days=3), 1),
        job("e", "1", "processing", None, 4),
        job("f", "1", "queued", None, 0),
        job("g", "1", "done", T_NOW - dt.timedelta(days=9)),
        job("g", "1", "done", T_NOW - dt.timedelta(days=9)),
    ])
    incoming = spark.createDataFrame(
        [(k, e, "u") for k, e in [("a", "1"), ("b", "1"), ("c", "1"), ("d", "1"), ("e", "1"),
                                   ("f", "1"), ("c", "2"), ("G", "1"), ("g", "1")]],
        "object_key string, etag string, video_uid string")
    got = {(r.object_key, r.etag): (r.decision, r.status_after, r.retry_count_after,
                                    r.started_at_after)
           for r in L.claim_decisions(jobs, incoming, NOW).collect()}
    assert got[("a", "1")][:3] == ("skip", "processing", 2)
    assert got[("b", "1")] == ("run", "processing", 3, T_NOW)
    assert got[("c", "1")][:2] == ("skip", "done")
    assert got[("d", "1")] == ("run", "processing", 1, T_NOW)
    assert got[("e", "1")] == ("run", "processing", 4, T_NOW)
    assert got[("f", "1")] == ("run", "processing", 0, T_NOW)
    assert got[("c", "2")] == ("run", "processing", 0, T_NOW)  # a new etag is new work
    assert got[("G", "1")] == ("run", "processing", 0, T_NOW)  # keys compare exactly
    assert got[("g", "1")][0] == "skip"
    assert len(got) == 9


def test_apply_claims_keeps_other_rows(spark):
    jobs = jobs_frame(spark, [job("a", "1", "error", None, 1, err="boom"),
                              job("z", "9", "done", T_NOW, 0)])
    incoming = spark.createDataFrame([("a", "1", "u"), ("n", "1", "v")],
                                     "object_key string, etag string, video_uid string")
    new = L.apply_claims(jobs, L.claim_decisions(jobs, incoming, NOW))
    got = {(r.object_key, r.etag): r for r in new.collect()}
    assert set(got) == {("a", "1"), ("z", "9"), ("n", "1")}
    assert got[("z", "9")].status == "done" and got[("z", "9")].started_at == T_NOW
    assert got[("a", "1")].status == "processing" and got[("a", "1")].retry_count == 1
    assert got[("n", "1")].video_uid == "v" and got[("n", "1")].retry_count == 0


def videos_frame(spark, rows):
    return spark.createDataFrame(rows, TABLES["videos"])


def video(i, uid, status="READY", hls=None, duration=None, transcript=None):
    return (i, uid, "t", duration, status, f"gs://raw/{uid}.mp4", hls, transcript, None,
            dt.datetime(2025, 5, 1))


def test_get_or_create_videos(spark):
    videos = videos_frame(spark, [video(5, "known"), video(7, "Other")])
    events = spark.createDataFrame([
        ("known", "b", "x/known.mp4", dt.datetime(2025, 6, 1), "m1"),
        ("other", "b1", "late.mp4", dt.datetime(2025, 6, 2), "m3"),
        ("other", "b2", "early.mp4", dt.datetime(2025, 6, 1), "m9"),
        ("other", "b3", "tie.mp4", dt.datetime(2025, 6, 1), "m5"),
    ], "video_uid string, bucket string, object_name string, received_at timestamp, "
       "message_id string")
    got = {r.video_uid: r for r in L.get_or_create_videos(videos, events, NOW, 8).collect()}
    assert set(got) == {"known", "Other", "other"}
    assert got["known"].id == 5 and not got["known"].is_new
    assert got["other"].is_new and got["other"].status == "PROCESSING"
    assert got["other"].storage_path == "gs://b3/tie.mp4"
    assert got["other"].id >= 8


def test_update_video_status_keeps_paths_unless_given(spark):
    videos = videos_frame(spark, [video(1, "a", hls="gs://h/a"), video(2, "b", hls="gs://h/b"),
                                  video(3, "c", hls="gs://h/c")])
    changes = spark.createDataFrame(
        [(1, "READY", "gs://new/a", None), (2, "ERROR", "", "gs://t/b")],
        "video_id long, status string, hls_path string, transcript_path string")
    got = {r.id: r for r in L.update_video_status(videos, changes, NOW).collect()}
    assert (got[1].status, got[1].hls_path) == ("READY", "gs://new/a")
    assert (got[2].status, got[2].hls_path, got[2].structured_transcript_path) == \
        ("ERROR", "gs://h/b", "gs://t/b")
    assert got[2].updated_at == T_NOW
    assert got[3].status == "READY" and got[3].updated_at == dt.datetime(2025, 5, 1)


def test_finalize_and_fail(spark):
    jobs = jobs_frame(spark, [job("a", "1", "processing", T_NOW, uid="ua", vid=1),
                              job("b", "1", "processing", T_NOW, uid="ub", vid=2),
                              job("b", "2", "processing", T_NOW, uid="ub", vid=2),
                              job("b", "3", "done", T_NOW, uid="ub", vid=2)])
    videos = videos_frame(spark, [video(1, "ua", status="PROCESSING"),
                                  video(2, "ub", status="PROCESSING", duration=12.0)])
    ok = spark.createDataFrame([("a", "1", 1, None, "gs://t/ua", 42.5)],
                               "object_key string, etag string, video_id long, hls_path string, "
                               "transcript_path string, duration double")
    jobs2, videos2 = L.finalize_jobs(jobs, videos, ok, NOW)
    failures = spark.createDataFrame([("ub", "transcription failed")],
                                     "video_uid string, error string")
    jobs3, videos3 = L.fail_jobs(jobs2, videos2, failures, NOW)
    j = {(r.object_key, r.etag): r for r in jobs3.collect()}
    v = {r.id: r for r in videos3.collect()}
    assert j[("a", "1")].status == "done" and j[("a", "1")].finished_at == T_NOW
    assert [j[("b", e)].status for e in "123"] == ["error", "error", "done"]
    assert j[("b", "1")].err == "transcription failed"
    assert (v[1].status, v[1].duration_seconds, v[1].hls_path) == ("READY", 42.5, None)
    assert (v[2].status, v[2].duration_seconds) == ("ERROR", 12.0)


def test_stage_outcomes(spark):
    jobs = spark.createDataFrame([("a", "1", "ua", 1), ("b", "1", "ub", 2), ("c", "1", "uc", 3)],
                                 "object_key string, etag string, video_uid string, video_id long")
    transcodes = spark.createDataFrame(
        [("ua", "failed", None, "input missing"), ("ub", "success", "gs://h/ub", None)],
        "video_uid string, status string, hls_path string, error_message string")
    transcripts = spark.createDataFrame(
        [("ua", "success", "gs://t/ua", 10.0, None), ("ub", "failure", None, None, "bad json")],
        "video_uid string, status string, transcript_path string, duration double, "
        "error string")
    got = {r.video_uid: r for r in L.combine_stage_outcomes(jobs, transcodes,
                                                            transcripts).collect()}
    assert (got["ua"].outcome, got["ua"].hls_path, got["ua"].duration) == ("success", None, 10.0)
    assert got["ua"].transcode_error == "input missing"
    assert (got["ub"].outcome, got["ub"].error) == ("failure", "bad json")
    assert (got["uc"].outcome, got["uc"].error) == ("pending", None)  # no result yet


def test_fold_ledger_is_stable(spark):
    jobs = jobs_frame(spark, [job("a", "1", "done", T_NOW)] * 3)
    assert L.fold_ledger(jobs).count() == 1
    assert L.fold_ledger(jobs).where(F.col("status") == "done").count() == 1
