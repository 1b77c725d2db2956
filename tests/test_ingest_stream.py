"""The ingest flow as a stream: cut into micro-batches with a restart, it
ends with the same tables as one batch, and no version or occurrence twice."""

import base64
import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from lexiclip.operators.stages import Annotator, ModelError, ServiceError
from lexiclip.schemas import TABLES
from lexiclip.streaming.ingest import IngestTables, Services, process_batch, run_log, start_ingest

NOW = "2025-07-01T00:00:00Z"


def land(src_dirs, landing):
    for d in src_dirs:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(landing, f"{os.path.basename(d)}-{f}"))


def state(spark, root, out):
    t = IngestTables(spark, root, out)
    big = 1 << 40
    return {
        "jobs": sorted(tuple(r) for r in t.current("ingest_jobs", big)
                       .select("object_key", "etag", "status", "retry_count", "err").collect()),
        "videos": sorted(tuple(r) for r in t.current("videos", big)
                         .select("video_uid", "status", "duration_seconds").collect()),
        "segments": sorted(tuple(r) for r in t.current("segments", big)
                           .select("video_id", "t_start", "text", "t_end").collect()),
        # New segment ids are open, so occurrences compare by the segment's key.
        "occurrences": sorted(tuple(r) for r in t.current("occurrences", big)
                              .join(t.current("segments", big)
                                    .select(F.col("id").alias("segment_id"), "video_id",
                                            "t_start", "text"), "segment_id")
                              .select("video_id", "t_start", "text", "fine_id",
                                      "evidence.span").collect()),
    }


def test_micro_batches_and_restart_equal_one_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    notices = spark.read.schema(TABLES["upload_events"]).parquet(f"{root}/upload_events.parquet")
    parts = []
    for p in range(3):
        d = f"{scratch}/parts/part{p}"
        (notices.where(F.pmod(F.xxhash64("message.messageId"), F.lit(3)) == p)
         .coalesce(1).write.parquet(d))
        parts.append(d)

    one = f"{scratch}/one"
    os.makedirs(f"{scratch}/all")
    land(parts, f"{scratch}/all")
    start_ingest(spark, f"{scratch}/all", root, one, clock=lambda b: NOW).awaitTermination()

    many = f"{scratch}/many"
    os.makedirs(f"{scratch}/landing")
    land(parts[:2], f"{scratch}/landing")
    start_ingest(spark, f"{scratch}/landing", root, many, clock=lambda b: NOW,
                 max_files_per_trigger=1, snapshot_every=2).awaitTermination()
    land(parts[2:], f"{scratch}/landing")
    start_ingest(spark, f"{scratch}/landing", root, many, clock=lambda b: NOW,
                 max_files_per_trigger=1, snapshot_every=2).awaitTermination()
    # Batch 2 started from a snapshot of the state after batches 0 and 1.
    assert os.path.isdir(f"{many}/snapshot/segments/upto=2")

    log = run_log(spark, many)
    assert log.select("batch_id").distinct().count() == 3
    assert log.groupBy("object_key", "etag").count().where("count > 1").count() == 0
    assert log.count() == run_log(spark, one).count()

    a, b = state(spark, root, one), state(spark, root, many)
    for table in a:
        assert a[table] == b[table], table
    occ = IngestTables(spark, root, many).current("occurrences", 1 << 40)
    key = ["segment_id", "fine_id", "evidence.span"]
    repeated_now = occ.groupBy(*key).count().where("count > 1").drop("count")
    stored = spark.read.parquet(f"{root}/occurrences.parquet")
    repeated_before = stored.groupBy(*key).count().where("count > 1").drop("count")
    # Inserted rows never repeat a key: the only repeats are the stored ones.
    assert repeated_now.subtract(repeated_before).count() == 0


def notice(spark, path, uid, etag, message_id):
    """One upload notice, made up for the test."""
    data = base64.b64encode(json.dumps({"bucket": "demo", "name": f"uploads/{uid}/video.mp4", "etag": etag,
                                        "generation": "1", "timeCreated": "2025-06-30T00:00:00Z"}).encode()).decode()
    when = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(when, "s", (data, message_id, "2025-06-30T00:00:00Z", {}))],
                          TABLES["upload_events"]).coalesce(1).write.parquet(path)


def test_a_failed_version_finishes_when_its_transcript_has_come(spark, data_dir, scratch):
    root, uid, out = f"{data_dir}/sf0.001", str(uuid.uuid4()), f"{scratch}/out"
    docs = "video_uid string, output string, produced_at timestamp"
    when = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)
    os.makedirs(f"{scratch}/landing")

    def deliver(part, etag, rows):
        notice(spark, f"{scratch}/{part}", uid, etag, part)
        land([f"{scratch}/{part}"], f"{scratch}/landing")
        start_ingest(spark, f"{scratch}/landing", root, out, spark.createDataFrame(rows, docs),
                     clock=lambda b: f"2025-07-01T0{b}:00:00Z").awaitTermination()
        t = IngestTables(spark, root, out)
        video = t.current("videos", 9).where(F.col("video_uid") == uid).first()
        return video, {j.etag: j.status for j in t.current("ingest_jobs", 9).where(F.col("video_uid") == uid).collect()}

    good = json.dumps({"segments": [{"start": 0, "end": 2.5, "text": " Get up now. "}]})
    # The first version waits for its transcript; a bad one of the second version fails both.
    assert deliver("one", "v1", [])[1] == {"v1": "processing"}
    video, jobs = deliver("two", "v2", [(uid, '{"segments": []}', when)])
    assert (video.status, jobs) == ("ERROR", {"v1": "error", "v2": "error"})
    alert = spark.read.parquet(f"{out}/alerts").where(F.col("video_uid") == uid).first()
    assert (alert.level, alert.subject) == ("ERROR", "transcription failed: empty")
    video, jobs = deliver("three", "v2", [(uid, good, when)])
    assert (video.status, video.duration_seconds, jobs) == ("READY", 2.5, {"v1": "error", "v2": "done"})
    with open(f"{out}/subtitles/{uid}.vtt") as f:
        assert f.read() == "WEBVTT\n\n1\n00:00:00.000 --> 00:00:02.500\nGet up now.\n"
    with open(f"{out}/transcripts/{uid}/asr.json") as f:
        assert f.read() == good


def test_a_replayed_batch_calls_no_service_twice(spark, data_dir, scratch):
    root, uid, out = f"{data_dir}/sf0.001", str(uuid.uuid4()), f"{scratch}/out"
    calls = f"{scratch}/calls"
    os.makedirs(calls)

    def called(name):
        open(f"{calls}/{name}-{uuid.uuid4().hex}", "w").close()

    def transcriber(row):
        called("transcribe")
        if row["attempt"] == 1:
            raise ServiceError("busy")
        return json.dumps({"segments": [{"start": k, "end": k + 1, "text": f"give up {k}"} for k in range(3)]})

    def transcoder(row):
        called("transcode")
        return f"{row['storage_path']}.m3u8"

    def annotator(segment, candidates):
        called("annotate")
        assert segment["context"] == "give up 0\ngive up 1\ngive up 2"
        if segment["text"] == "give up 2":
            raise ModelError("no answer")
        return [{"fine_id": unit, "span_start": 0, "span_end": end, "rationale": "seen", "visual_comprehensibility": 0.5,
                 "textual_comprehensibility": 1.0} for unit, end in ((unit_id, 7), (unit_id, 70), (-5, 7))]

    unit_id = spark.read.parquet(f"{root}/fine_units.parquet").agg(F.min("id")).first()[0]
    services = Services(transcriber, transcoder, [Annotator("phrase", annotator)], base_delay=0.0)
    notice(spark, f"{scratch}/notices", uid, "v1", "m1")
    notices, tables = spark.read.schema(TABLES["upload_events"]).parquet(f"{scratch}/notices"), IngestTables(spark, root, out)
    stored = spark.read.schema(TABLES["asr_documents"]).parquet(f"{root}/asr_documents.parquet")
    states = []
    for _ in range(2):
        process_batch(spark, tables, notices, 0, NOW, stored, services)
        segments = tables.current("segments", 1).join(
            tables.current("videos", 1).where(F.col("video_uid") == uid).select(F.col("id").alias("video_id"), "hls_path"), "video_id")
        found = tables.current("occurrences", 1).join(segments.withColumnRenamed("id", "segment_id"), "segment_id")
        states.append(sorted(map(tuple, found.select("text", "fine_id", "evidence.span.end", "hls_path", "ontology_ver").collect())))
        assert sorted(name.split("-")[0] for name in os.listdir(calls)) == ["annotate"] * 3 + ["transcode"] + ["transcribe"] * 2
    path = f"gs://demo/uploads/{uid}/video.mp4.m3u8"
    assert states == [[(f"give up {k}", unit_id, 7, path, "annotators") for k in range(2)]] * 2
    assert sorted(r.reason for r in spark.read.parquet(f"{out}/rejected").collect()) == ["span_range"] * 2 + ["unknown_unit"] * 2
    assert [(r.segment_index, r.subject) for r in spark.read.parquet(f"{out}/alerts").collect()] == [(2, "ModelError: no answer")]
