"""Job state per object version, kept between the micro-batches of a stream.

Each object version (object_key, etag) keeps one small state: status, retry
count, start time and error.  Events for a key are applied in time order:

* ``ledger``: a stored ledger row; it sets the state as stored (used to seed
  the state from an existing ledger);
* ``arrival``: a notice for the version; the claim rules decide run or skip,
  with the event's time as "now", so a stale ``processing`` job is noticed
  only when the next notice arrives;
* ``success`` / ``failure``: the outcome of a run; it closes a
  ``processing`` job as ``done`` or ``error`` and is ignored otherwise.

Every event emits one transition row.  Events of one key within a
micro-batch are sorted first; an event arriving in a later micro-batch than a
newer event of the same key is applied after it.

A task walks through the sorted events of all its versions in one pass, so
the cost is one small step per event, however many versions there are, and no
version's events are held at once.  The last transition of a version in a
micro-batch is its state for the next one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexiclip.operators.ledger import PROCESSING_TIMEOUT_S
from lexiclip.sources.tables import materialize, write_version
from lexiclip.streaming.intake import batch_log

EVENT_ORDER = {"state": -1, "ledger": 0, "arrival": 1, "success": 2, "failure": 3}
EVENT_COLUMNS = ("object_key", "etag", "kind", "at", "video_uid", "status", "retry_count", "started_at", "err")

TRANSITION_SCHEMA = (
    "object_key string, etag string, event_kind string, event_at timestamp, "
    "video_uid string, decision string, status_before string, status_after string, "
    "retry_count_after int, started_at_after timestamp, err string")
COLUMNS = [c.split()[0] for c in TRANSITION_SCHEMA.split(", ")]
# Within tasks, times are microseconds; ``last`` marks a version's last transition.
REPLAY_SCHEMA = TRANSITION_SCHEMA.replace("timestamp", "long") + ", last boolean"


def _apply(status, retries, started, err, ev, timeout_s):
    """One event on one state: (decision, status, retries, started, err)."""
    kind, at = ev["kind"], ev["at"]
    if kind == "ledger":
        return "load", ev["status"], ev["retry_count"] or 0, ev["started_at"], ev["err"]
    if kind == "arrival":
        if status is None:
            return "run", "processing", 0, at, err
        if status == "done":
            return "skip", status, retries, started, err
        if status == "processing" and started is not None:
            if at - started < timeout_s * 1_000_000:
                return "skip", status, retries, started, err
            return "run", "processing", retries + 1, at, err
        return "run", "processing", retries, at, err
    if status != "processing":
        return "ignore", status, retries, started, err
    if kind == "success":
        return "close", "done", retries, started, err
    return "close", "error", retries, started, ev["err"]


def _known(at):
    return None if at is None or math.isnan(at) else at


def _replay(batches: Iterator[pa.RecordBatch], timeout_s: int) -> Iterator[pa.RecordBatch]:
    """The transitions of events that are sorted by version and time."""
    schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}[c.split()[1]])
                        for c in REPLAY_SCHEMA.split(", ")])
    key, held, loaded = None, None, set()
    for batch in batches:
        done = []
        for ev in batch.to_pylist():
            if key != (ev["object_key"], ev["etag"]):
                if held:
                    done.append((*held, True))
                key, held, loaded = (ev["object_key"], ev["etag"]), None, set()
                status, retries, started, err, uid = None, 0, None, None, None
            if ev["kind"] == "state":
                status, retries, started, err, uid = (ev[c] for c in ("status", "retry_count", "started_at", "err", "video_uid"))
                continue
            if ev["kind"] == "ledger":  # stored ledger copies of one key are identical: load the state once
                copy = tuple(ev[c] for c in ("status", "retry_count", "started_at", "err"))
                if copy in loaded:
                    continue
                loaded.add(copy)
            if held:
                done.append((*held, False))
            ev["at"] = math.nan if ev["at"] is None else ev["at"]
            uid, before = ev["video_uid"] if ev["video_uid"] is not None else uid, status
            decision, status, retries, started, err = _apply(status, retries, started, err, ev, timeout_s)
            held = (*key, ev["kind"], _known(ev["at"]), uid, decision, before, status, retries, _known(started), err)
        yield _batch(done, schema)
    if held:
        yield _batch([(*held, True)], schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _transitions(events: DataFrame, timeout_s: int) -> DataFrame:
    order = F.coalesce(F.element_at(F.create_map(
        *[F.lit(x) for kv in EVENT_ORDER.items() for x in kv]), F.col("kind")), F.lit(9))
    ordered = (events.select(*EVENT_COLUMNS).withColumn("_kind_order", order)
               .repartition("object_key", "etag")
               .sortWithinPartitions("object_key", "etag", F.col("kind") != "state",
                                     F.col("at").asc_nulls_last(), "_kind_order")
               .drop("_kind_order")
               .withColumns({c: F.unix_micros(c) for c in ("at", "started_at")}))
    return (ordered.mapInArrow(partial(_replay, timeout_s=timeout_s), REPLAY_SCHEMA)
            .withColumns({c: F.timestamp_micros(c) for c in ("event_at", "started_at_after")}))


def job_transitions(events: DataFrame, timeout_s: int = PROCESSING_TIMEOUT_S) -> DataFrame:
    """Transitions of every version from its first event on.

    ``events``: ``object_key, etag, kind, at, video_uid, status, retry_count,
    started_at, err`` (``status`` to ``started_at`` are read for ``ledger``
    events only, ``err`` for ``ledger`` and ``failure`` events).
    """
    return _transitions(events, timeout_s).select(*COLUMNS)


def start_job_tracking(events: DataFrame, out: str, timeout_s: int = PROCESSING_TIMEOUT_S) -> StreamingQuery:
    """Track jobs over a stream of events as in :func:`job_transitions`, until all that is there is processed.

    Each micro-batch writes its transitions to ``{out}/transitions/batch_id=N``, again if it is
    repeated.  States and checkpoint live under ``out`` too, so a restart goes on from there.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            batch = materialize(batch.sparkSession, batch, f"{out}/events/batch_id={batch_id}")
            met = batch.select("object_key", "etag").distinct()
            batch = batch.unionByName(job_states(batch.sparkSession, out, batch_id).join(
                met, ["object_key", "etag"], "left_semi"), allowMissingColumns=True)
        write_version(_transitions(batch, timeout_s), f"{out}/transitions/batch_id={batch_id}")

    return (events.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(availableNow=True).start())


def _logged(spark: SparkSession, out: str) -> DataFrame:
    return batch_log(spark, f"{out}/transitions", f"{TRANSITION_SCHEMA}, last boolean, batch_id int")


def job_states(spark: SparkSession, out: str, before: int) -> DataFrame:
    """The state of each version before micro-batch ``before``, as ``state`` events."""
    state = F.struct(F.col("video_uid"), F.col("status_after").alias("status"), F.col("retry_count_after").alias("retry_count"),
                     F.col("started_at_after").alias("started_at"), F.col("err"))
    return (_logged(spark, out).where(F.col("last") & (F.col("batch_id") < before))
            .groupBy("object_key", "etag").agg(F.max_by(state, "batch_id").alias("s"))
            .select("object_key", "etag", F.lit("state").alias("kind"), "s.*"))


def tracked_transitions(spark: SparkSession, out: str) -> DataFrame:
    """The transitions of all micro-batches under ``out``."""
    return _logged(spark, out).select(*COLUMNS)
