import datetime as dt
import os

from pyspark.sql import functions as F

from lexiclip.schemas import TABLES
from lexiclip.streaming import intake as I
from lexiclip.streaming.jobs import job_transitions, start_job_tracking, tracked_transitions


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def split_notices(spark, data_dir, scratch, parts=4):
    """The sf0.001 notices cut into ``parts`` files by a hash, so late notices
    of a version can land in a later file than the first one."""
    notices = spark.read.schema(TABLES["upload_events"]).parquet(
        f"{data_dir}/sf0.001/upload_events.parquet")
    src = f"{scratch}/landing"
    with_part = notices.withColumn("_p", F.pmod(F.xxhash64("message.messageId"), F.lit(parts)))
    for p in range(parts):
        with_part.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(
            f"{src}/part={p}")
    return notices, [f"{src}/part={p}" for p in range(parts)]


def test_dedup_keeps_earliest_row_even_when_it_arrives_late(spark):
    rows = [("o", "e", "b", "u", "1", None, "m2", dt.datetime(2025, 3, 2)),
            ("o", "e", "b", "u", "1", None, "m9", dt.datetime(2025, 3, 1)),
            ("o", "e", "b", "u", "1", None, "m1", dt.datetime(2025, 3, 1)),
            ("o", "E", "b", "u", "1", None, "m3", dt.datetime(2025, 3, 5))]
    df = spark.createDataFrame(rows, "object_name string, etag string, bucket string, "
                                     "video_uid string, generation string, "
                                     "event_time timestamp, message_id string, "
                                     "received_at timestamp")
    got = {(r.object_name, r.etag): r.message_id for r in I.first_per_version(df).collect()}
    assert got == {("o", "e"): "m1", ("o", "E"): "m3"}


def event(key, kind, at, status=None, retries=None, started=None, err=None):
    return (key, "1", kind, at, "u", status, retries, started, err)


def test_job_transitions(spark):
    t0 = dt.datetime(2025, 3, 1)
    h = dt.timedelta(hours=1)
    events = spark.createDataFrame([
        event("a", "arrival", t0),
        event("a", "arrival", t0 + h / 2),          # still processing: skip
        event("a", "arrival", t0 + 2 * h),          # stale: run again, retry 1
        event("a", "success", t0 + 3 * h),
        event("a", "arrival", t0 + 4 * h),          # done: skip
        event("b", "ledger", dt.datetime(1970, 1, 1), "error", 2, None, "old"),
        event("b", "arrival", t0),                  # error: run, retries kept
        event("b", "failure", t0 + h, err="boom"),
        event("b", "success", t0 + 2 * h),          # not processing: ignored
    ], "object_key string, etag string, kind string, at timestamp, video_uid string, "
       "status string, retry_count int, started_at timestamp, err string")
    got = [(r.object_key, r.event_kind, r.decision, r.status_after, r.retry_count_after)
           for r in job_transitions(events).orderBy("object_key", "event_at").collect()]
    assert got == [
        ("a", "arrival", "run", "processing", 0),
        ("a", "arrival", "skip", "processing", 0),
        ("a", "arrival", "run", "processing", 1),
        ("a", "success", "close", "done", 1),
        ("a", "arrival", "skip", "done", 1),
        ("b", "ledger", "load", "error", 2),
        ("b", "arrival", "run", "processing", 2),
        ("b", "failure", "close", "error", 2),
        ("b", "success", "ignore", "error", 2),
    ]


def test_job_transitions_hot_key_in_batches(spark):
    """One object version with far more events than one Arrow batch: the
    events are replayed in time order across batches."""
    import random
    rnd = random.Random(7)
    t0 = dt.datetime(2025, 3, 1)
    times = sorted(t0 + dt.timedelta(seconds=rnd.randrange(0, 10_000_000))
                   for _ in range(25_000))
    rnd.shuffle(times)
    rows = [event("hot", "arrival", t) for t in times] + \
           [event("cold", "arrival", t0), event("cold", "success", t0 + dt.timedelta(hours=1))]
    events = spark.createDataFrame(rows, "object_key string, etag string, kind string, "
                                         "at timestamp, video_uid string, status string, "
                                         "retry_count int, started_at timestamp, err string")
    got = [(r.event_at, r.decision, r.retry_count_after)
           for r in job_transitions(events.repartition(5)).where("object_key = 'hot'")
           .orderBy("event_at").collect()]
    # Plain replay: run when new or when the running job started an hour ago or more.
    want, started, retries = [], None, 0
    for t in sorted(times):
        if started is None:
            started, decision = t, "run"
        elif (t - started).total_seconds() >= 3600:
            started, retries, decision = t, retries + 1, "run"
        else:
            decision = "skip"
        want.append((t, decision, retries))
    assert got == want


def test_dedup_within_horizon_passes_each_version_once_per_horizon(spark, scratch):
    rows = [("o", "e", "m1", dt.datetime(2025, 3, 1, 0, 0)),
            ("o", "e", "m2", dt.datetime(2025, 3, 1, 0, 5)),     # repeat within the horizon
            ("o", "E", "m3", dt.datetime(2025, 3, 1, 0, 6)),     # a new etag is new work
            ("p", "e", "m4", dt.datetime(2025, 3, 1, 0, 7))]
    src = f"{scratch}/decoded"
    spark.createDataFrame(rows, "object_name string, etag string, message_id string, "
                                "received_at timestamp").write.parquet(src)
    stream = spark.readStream.schema("object_name string, etag string, message_id string, "
                                     "received_at timestamp").parquet(src)
    q = (I.dedup_within_horizon(stream, "1 hour").writeStream.format("parquet")
         .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/cp")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r.object_name, r.etag) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [("o", "E"), ("o", "e"), ("p", "e")]


def test_job_transitions_load_ledger_copies_once(spark):
    t0 = dt.datetime(2025, 3, 1)
    copy = event("a", "ledger", dt.datetime(1970, 1, 1), "done", 1, t0, None)
    events = spark.createDataFrame([copy, copy, event("a", "arrival", t0)],
                                   "object_key string, etag string, kind string, at timestamp, "
                                   "video_uid string, status string, retry_count int, "
                                   "started_at timestamp, err string")
    got = [(r.event_kind, r.decision) for r in job_transitions(events).orderBy("event_at")
           .collect()]
    assert got == [("ledger", "load"), ("arrival", "skip")]


def test_job_tracking_keeps_states_between_batches_and_restarts(spark, scratch):
    t0, h = dt.datetime(2025, 3, 1), dt.timedelta(hours=1)
    schema = ("object_key string, etag string, kind string, at timestamp, video_uid string, status string, "
              "retry_count int, started_at timestamp, err string")
    days = [[event("a", "arrival", t0), event("b", "ledger", dt.datetime(1970, 1, 1), "error", 2, None, "old")],
            [event("a", "arrival", t0 + h / 2), event("b", "arrival", t0), event("c", "arrival", t0)],
            [event("a", "arrival", t0 + 2 * h), event("a", "success", t0 + 3 * h), event("b", "failure", t0 + h, err="boom")]]
    for day in days:
        spark.createDataFrame(day, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/events")
        start_job_tracking(spark.readStream.schema(schema).parquet(f"{scratch}/events"), f"{scratch}/out").awaitTermination()
    whole = job_transitions(spark.createDataFrame([e for day in days for e in day], schema))
    assert sorted(map(repr, tracked_transitions(spark, f"{scratch}/out").collect())) == sorted(map(repr, whole.collect()))


def test_jobs_are_replayed_without_a_call_per_version(spark):
    events = spark.createDataFrame([event("a", "arrival", dt.datetime(2025, 3, 1))],
                                   "object_key string, etag string, kind string, at timestamp, video_uid string, "
                                   "status string, retry_count int, started_at timestamp, err string")
    plan = job_transitions(events)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "FlatMapGroups" not in plan
