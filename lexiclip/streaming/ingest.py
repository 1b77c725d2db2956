"""The upload-to-dataset flow as one stream.

Every micro-batch of upload notices goes through: decode (bad notices to the
dead-letter folder) -> each object version once -> claim against the job
ledger -> get or create the video -> recognition and transcode results ->
segment upsert, subtitles and archive -> annotation and validation ->
occurrence insert -> finalize or fail each job, with an alert per failure.  One
video's failure never stops the others.

Stored tables are never rewritten in place.  A micro-batch writes only the
rows it changed, as a delta partition ``delta/{table}/batch_id=N`` that is
replaced if the batch is replayed; the current state of a table is its stored
rows overlaid with the latest delta row per key (occurrences only ever
append).  What a batch writes therefore follows the batch, while the tables it
merges with are read whole.  A restart from the checkpoint repeats nothing.  A
batch reads only deltas of earlier batches, so a replay sees what the first
run saw.  The run log (``runs/batch_id=N``) is written last.

Recognition results come from a transcript table (``video_uid, output,
produced_at``), the stored recognition documents, or from a caller's
transcriber; annotations come from the lexicon rules or from a caller's
annotators (:class:`Services`).  Every answer of a service is kept under
``journal``, by object version, stage and attempt, and a replayed batch takes it
from there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from lexiclip.operators import annotations as N
from lexiclip.operators import ledger as L
from lexiclip.operators import segments as G
from lexiclip.operators import stages as S
from lexiclip.operators.alerts import failure_alerts
from lexiclip.operators.annotations import video_ids
from lexiclip.plans.lexicon import (chosen_senses, mentions_and_candidates, rule_annotations,
                                    stored_tokens)
from lexiclip.plans.tables import transcode_results, transcript_results
from lexiclip.schemas import TABLES
from lexiclip.sources import asr as R
from lexiclip.sources.events import decode_push
from lexiclip.sources.files import read_file
from lexiclip.sources.tables import materialize, read_table
from lexiclip.streaming.intake import (VERSION_KEY, accepted_rows, first_per_version,
                                       rejected_rows)

TABLE_KEYS = {"ingest_jobs": L.JOB_KEY, "videos": ("id",), "segments": G.SEGMENT_KEY}
RUN_SCHEMA = ("batch_id int, object_key string, etag string, video_uid string, "
              "decision string, outcome string, error string, segments_loaded long, "
              "occurrences_inserted long")


@dataclass(frozen=True)
class Services:
    """A caller's functions; where one is missing, stored results or rules take its place.

    ``transcriber`` returns a recognition document as JSON and ``transcoder`` the
    path of a streaming manifest.  Both get a dict with ``object_key``, ``etag``,
    ``video_uid``, ``storage_path`` and ``attempt``.  ``annotators`` are described in
    :mod:`lexiclip.operators.stages`; a segment's ``context`` tells them what is said
    up to ``context`` segments before and after it.  ``model`` names them in stored
    occurrences.
    """
    transcriber: Callable[[dict], str] | None = None
    transcoder: Callable[[dict], str] | None = None
    annotators: Sequence[S.Annotator] = ()
    context: int = 5
    model: str = "annotators"
    attempts: int = 3
    base_delay: float = 1.0


def utc_now(batch_id: int) -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


class IngestTables:
    """Stored tables under ``root`` overlaid with the deltas under ``out``.

    Every ``snapshot_every`` batches the current state of each table is
    written once as a snapshot (``snapshot/{table}/upto=N``, replaced on
    replay); later batches start from the latest snapshot and overlay only
    the deltas written since, so the files a batch reads stay bounded however
    long the stream runs.
    """

    def __init__(self, spark: SparkSession, root: str, out: str, snapshot_every: int = 20):
        self.spark, self.root, self.out = spark, root, out
        self.snapshot_every = snapshot_every

    def _read_logged(self, path: str, schema: StructType, column: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(
                StructType([*schema.fields, StructField(column, IntegerType())])).parquet(path)
        except Exception as exc:  # nothing written yet
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise

    def _start(self, name: str, before: int) -> tuple[DataFrame, int]:
        """The latest snapshot taken at or before batch ``before`` (or the
        stored table) and the first batch whose delta it lacks."""
        snaps = self._read_logged(f"{self.out}/snapshot/{name}", TABLES[name], "upto")
        if snaps is not None:
            upto = snaps.where(F.col("upto") <= before).agg(F.max("upto")).first()[0]
            if upto is not None:
                return snaps.where(F.col("upto") == upto).drop("upto"), upto
        return read_table(self.spark, self.root, name), 0

    def current(self, name: str, before: int) -> DataFrame:
        base, since = self._start(name, before)
        deltas = self._read_logged(f"{self.out}/delta/{name}", TABLES[name], "batch_id")
        if deltas is None:
            return base
        deltas = deltas.where((F.col("batch_id") >= since) & (F.col("batch_id") < before))
        if name not in TABLE_KEYS:
            return base.unionByName(deltas.drop("batch_id"))
        key = list(TABLE_KEYS[name])
        cols = [c for c in base.columns if c not in key]
        latest = (deltas.groupBy(*key)
                  .agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
                  .select(*key, "r.*"))
        kept = base.join(latest.select(*key), key, "left_anti")
        return kept.unionByName(latest.select(base.columns))

    def snapshot_if_due(self, batch_id: int) -> None:
        """Write the state before ``batch_id`` as a snapshot every
        ``snapshot_every`` batches."""
        if batch_id == 0 or batch_id % self.snapshot_every:
            return
        for name in (*TABLE_KEYS, "occurrences"):
            (self.current(name, batch_id).write.mode("overwrite")
             .parquet(f"{self.out}/snapshot/{name}/upto={batch_id}"))

    def write_delta(self, name: str, rows: DataFrame, batch_id: int) -> None:
        (rows.select(TABLES[name].fieldNames()).write.mode("overwrite")
         .parquet(f"{self.out}/delta/{name}/batch_id={batch_id}"))



def _next_id(t: IngestTables, name: str, table: DataFrame, batch_id: int) -> int:
    """The first free id: from what the latest earlier batch noted, else from the whole table."""
    noted = t._read_logged(f"{t.out}/ids/{name}", StructType([StructField("next", LongType())]), "batch_id")
    row = noted and noted.where(F.col("batch_id") < batch_id).agg(F.max("next")).first()[0]
    return row or (table.agg(F.max("id")).first()[0] or 0) + 1


def _note_id(t: IngestTables, name: str, rows: DataFrame, free: int, batch_id: int) -> None:
    last = rows.agg(F.max("id")).first()[0] or 0
    (t.spark.createDataFrame([(max(free, last + 1),)], "next long").write.mode("overwrite")
     .parquet(f"{t.out}/ids/{name}/batch_id={batch_id}"))


def _called(t: IngestTables, services: Services, stage: str, fn: Callable[[dict], str] | None,
            objects: DataFrame, batch_id: int) -> DataFrame | None:
    """What a media service made of each object version; no function, no result."""
    if fn is None:
        return None
    answers = S.journalled(fn, f"{t.out}/journal/{stage}/batch_id={batch_id}", L.JOB_KEY)
    return materialize(t.spark, S.media_stage(
        objects, answers, [*L.JOB_KEY, "video_uid"], services.attempts, services.base_delay),
        f"{t.out}/work/batch_id={batch_id}/{stage}")


def _transcripts(called: DataFrame, now: str) -> tuple[DataFrame, DataFrame]:
    """The documents a transcriber made, and a result row for each video without any."""
    docs = called.where("status = 'success'").select(
        "video_uid", F.col("output"), F.lit(now).cast("timestamp").alias("produced_at"))
    failed = called.join(docs.select("video_uid"), "video_uid", "left_anti").groupBy("video_uid").agg(
        F.lit("failure").alias("status"), F.lit(None).cast("string").alias("transcript_path"),
        F.lit(None).cast("double").alias("duration"), F.min("error").alias("error"))
    return docs, failed


def _annotated(t: IngestTables, services: Services, segments: DataFrame, ids: DataFrame, units: DataFrame,
               tokens: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Valid annotations of a caller's annotators as an occurrence batch, and their failures.

    ``segments`` are numbered by their place in the transcript.  Rejected annotations
    are written to ``rejected`` with the first rule they break.
    """
    path = f"{t.out}/journal/annotate/batch_id={batch_id}"
    if read_file(f"{path}/_SUCCESS") is None:
        words, phrases, word_c, phrase_c = mentions_and_candidates(segments, units, tokens)
        senses = word_c.unionByName(phrase_c, allowMissingColumns=True)
        candidates = words.unionByName(phrases).join(senses, ["kind", "lemma", "lang"]).select(
            "video_id", "segment_index", "kind", "fine_id", "label", "pos", "definition",
            F.col("start").alias("span_start"), F.col("end").alias("span_end"))
        S.annotate_segments(
            G.with_context(segments, services.context).select(
                "video_id", "segment_index", "t_start", "t_end", "text", "lang", "context"), candidates,
            services.annotators).withColumn("ann_no", F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    found = t.spark.read.parquet(path).join(ids, "video_id")
    # Written as a reply, so that one set of rules decides what a valid annotation is.
    reply = F.to_json(F.struct(
        "segment_index", "fine_id", F.struct(F.col("span_start").alias("start"), F.col("span_end").alias("end")).alias("span"),
        "rationale", "visual_comprehensibility", "textual_comprehensibility", "score"))
    parsed = found.where("outcome = 'annotation'").select(
        "video_uid", "segment_index", "kind", F.lit(services.model).alias("model"), F.lit(1).alias("attempt"),
        F.lit(batch_id).alias("requested_at"), F.lit("ok").alias("outcome"), "ann_no", reply.alias("annotation"))
    checked = materialize(t.spark, N.validate(parsed, segments, ids.withColumnRenamed("video_id", "id")),
                          f"{t.out}/work/batch_id={batch_id}/checked")
    kept = N.known_units(N.resolve(checked), units)
    (checked.where("not valid").select("video_uid", "segment_index", "kind", "reason", "annotation")
     .unionByName(kept.where("not kept").select("video_uid", "segment_index", "kind", F.lit("unknown_unit").alias("reason"), "annotation"))
     .write.mode("overwrite").parquet(f"{t.out}/rejected/batch_id={batch_id}"))
    errors = found.where("outcome != 'annotation'").select(
        "video_uid", "segment_index", F.concat(F.lit("annotate "), "kind").alias("stage"), "error")
    return N.build_occurrences(kept, services.model), errors


def process_batch(spark: SparkSession, t: IngestTables, notices: DataFrame, batch_id: int,
                  now: str, transcripts: DataFrame, services: Services = Services()) -> None:
    """Run the whole flow for one micro-batch of raw notices."""
    out = t.out
    work = f"{out}/work/batch_id={batch_id}"
    t.snapshot_if_due(batch_id)

    def keep(df: DataFrame, name: str) -> DataFrame:
        # Written and read back: later steps start from a short plan, and a
        # lost executor costs only the step it was running.
        return materialize(spark, df, f"{work}/{name}")

    decoded = keep(decode_push(notices, now), "decoded")
    rejected_rows(decoded).write.mode("overwrite").parquet(f"{out}/dead_letter/batch_id={batch_id}")
    versions = first_per_version(accepted_rows(decoded))
    versions.write.mode("overwrite").parquet(f"{out}/versions/batch_id={batch_id}")
    versions = spark.read.parquet(f"{out}/versions/batch_id={batch_id}")

    # The ledger decides about redeliveries: finished and running versions are
    # skipped, failed, queued and stale ones run again.
    jobs = t.current("ingest_jobs", batch_id)
    incoming = versions.select(F.col("object_name").alias("object_key"), "etag", "video_uid")
    decisions = keep(L.claim_decisions(jobs, incoming, now), "decisions")
    run = decisions.where(F.col("decision") == "run")

    # Make sure each running uid has a video row.
    videos = t.current("videos", batch_id)
    free_video = _next_id(t, "videos", videos, batch_id)
    firsts = versions.join(run.select(F.col("object_key").alias("object_name"), "etag"),
                           list(VERSION_KEY), "left_semi")
    uids = run.select("video_uid").union(firsts.select("video_uid")).distinct()
    with_new = keep(L.get_or_create_videos(videos.join(uids, "video_uid", "left_semi").select(videos.columns),
                                           firsts, now, free_video), "videos")
    _note_id(t, "videos", with_new, free_video, batch_id)
    ids = video_ids(with_new.drop("is_new"))
    run = keep(run.drop("video_id").join(ids, "video_uid", "left"), "run")

    # Stage results: of the caller's services where given, else as stored.
    place = firsts.select(F.col("object_name").alias("object_key"), "etag",
                          F.concat(F.lit("gs://"), "bucket", F.lit("/"), "object_name").alias("storage_path"))
    objects = run.select(*L.JOB_KEY, "video_uid").join(place, list(L.JOB_KEY))
    called = _called(t, services, "transcribe", services.transcriber, objects, batch_id)
    docs, unheard = (transcripts, None) if called is None else _transcripts(called, now)
    docs = keep(docs.join(run.select("video_uid"), "video_uid", "left_semi"), "documents")
    heard = transcript_results(docs)
    coded = _called(t, services, "transcode", services.transcoder, objects, batch_id)
    outcomes = keep(L.combine_stage_outcomes(
        run, transcode_results(with_new.drop("is_new")) if coded is None else coded.groupBy("video_uid").agg(
            F.min_by(F.struct("status", F.col("output").alias("hls_path"), F.col("error").alias("error_message")),
                     F.when(F.col("status") == "success", 0).otherwise(1)).alias("r")).select("video_uid", "r.*"),
        heard if unheard is None else heard.unionByName(unheard)), "outcomes")

    # Load the transcripts of the succeeded videos.
    ok = outcomes.where((F.col("outcome") == "success") & F.col("video_id").isNotNull())
    loading = ok.select("video_uid", "video_id").distinct()
    status = R.document_status(docs.join(loading, "video_uid", "left_semi"))
    latest = keep(R.latest_accepted(status), "latest")
    seg_batch = (R.flatten_documents(latest.withColumn("reason", F.lit(None).cast("string")))
                 .join(loading, "video_uid")
                 .select("video_id", "segment_index", "t_start", "t_end", "text", "lang",
                         "speaker", F.to_json(F.struct("confidence")).alias("meta")))
    seg_batch = keep(seg_batch, "segment_batch")
    segments = t.current("segments", batch_id)
    free_segment = _next_id(t, "segments", segments, batch_id)
    stored = segments.join(loading, "video_id", "left_semi").select(segments.columns)
    upserted = keep(G.upsert(stored, seg_batch, now, free_segment), "upserted")
    _note_id(t, "segments", upserted, free_segment, batch_id)
    changed = keep(upserted.join(seg_batch.select(*G.SEGMENT_KEY).distinct(),
                                 list(G.SEGMENT_KEY), "left_semi").select(segments.columns), "segments")
    t.write_delta("segments", changed.withColumn("batch_id", F.lit(batch_id)), batch_id)
    R.write_vtt(R.vtt_documents(loading.select("video_uid", F.col("video_id").alias("id")), upserted), f"{out}/subtitles")
    R.archive_documents(latest, f"{out}/transcripts")

    # Annotate the loaded segments and insert occurrences not stored yet.
    units, tokens = read_table(spark, t.root, "fine_units"), stored_tokens(spark, changed, work)
    errors = outcomes.where("outcome = 'failure'").select(
        "video_uid", F.lit(None).cast("int").alias("segment_index"), F.lit("transcribe").alias("stage"), "error")
    if services.annotators:
        place = G.positions(seg_batch, changed).groupBy(F.col("segment_id").alias("id")).agg(F.min("position").alias("segment_index"))
        numbered = keep(changed.drop("segment_index").join(place, "id"), "numbered")
        tokens = tokens.drop("segment_index").join(place.withColumnRenamed("id", "segment_id"), "segment_id")
        found, more = _annotated(t, services, numbered, loading, units, tokens, batch_id)
        order, errors = N.BATCH_ORDER, errors.unionByName(more)
    else:
        found, order = rule_annotations(chosen_senses(changed, units, tokens)), ("segment_id", "span_start", "kind")
    failure_alerts(errors).write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")
    seg_ids = changed.select(F.col("id").alias("segment_id"))
    occurrences = t.current("occurrences", batch_id).join(seg_ids, "segment_id", "left_semi")
    inserted = keep(N.insert_occurrences(occurrences, found, order=order), "occurrences")
    t.write_delta("occurrences", N.occurrence_rows(inserted, now)
                  .withColumn("batch_id", F.lit(batch_id)), batch_id)

    # Finalize succeeded jobs, and fail every job still open of the failed videos.
    failures = outcomes.where(F.col("outcome") == "failure").select("video_uid", "error")
    claimed = L.apply_claims(jobs.join(decisions.select(*L.JOB_KEY), list(L.JOB_KEY), "left_semi"), decisions)
    claimed = claimed.drop("video_id").join(ids, "video_uid", "left").select(jobs.columns)
    open_jobs = (jobs.join(failures, "video_uid", "left_semi").where("status = 'processing'")
                     .join(decisions, list(L.JOB_KEY), "left_anti").select(jobs.columns))
    done_jobs, done_videos = L.finalize_jobs(claimed.unionByName(open_jobs), with_new.drop("is_new"),
                                             outcomes.where(F.col("outcome") == "success"), now)
    final_jobs, final_videos = L.fail_jobs(done_jobs, done_videos, failures, now)
    t.write_delta("ingest_jobs", final_jobs.withColumn("batch_id", F.lit(batch_id)), batch_id)
    touched = (with_new.where("is_new").select("id")
               .unionByName(outcomes.select(F.col("video_id").alias("id")))
               .unionByName(ids.join(failures, "video_uid", "left_semi")
                            .select(F.col("video_id").alias("id")))
               .where(F.col("id").isNotNull()).distinct())
    t.write_delta("videos", final_videos.join(touched, "id", "left_semi")
                  .withColumn("batch_id", F.lit(batch_id)), batch_id)

    # The run log, written last.
    loaded = changed.groupBy("video_id").agg(F.count(F.lit(1)).alias("segments_loaded"))
    occ = (inserted.join(changed.select(F.col("id").alias("segment_id"), "video_id"),
                         "segment_id")
           .groupBy("video_id").agg(F.count(F.lit(1)).alias("occurrences_inserted")))
    (decisions.select("object_key", "etag", "video_uid", "decision")
     .join(outcomes.select("object_key", "etag", "video_id", "outcome", "error"),
           list(L.JOB_KEY), "left")
     .join(loaded, "video_id", "left").join(occ, "video_id", "left")
     .select(F.lit(batch_id).alias("batch_id"), "object_key", "etag", "video_uid", "decision",
             "outcome", "error",
             F.coalesce("segments_loaded", F.lit(0)).cast("long").alias("segments_loaded"),
             F.coalesce("occurrences_inserted", F.lit(0)).cast("long")
              .alias("occurrences_inserted"))
     .write.mode("overwrite").parquet(f"{out}/runs/batch_id={batch_id}"))


def start_ingest(spark: SparkSession, source: str, root: str, out: str,
                 transcripts: DataFrame | None = None,
                 clock: Callable[[int], str] = utc_now,
                 max_files_per_trigger: int | None = None,
                 available_now: bool = True, snapshot_every: int = 20,
                 services: Services = Services()) -> StreamingQuery:
    """Start the ingest stream over the notices under ``source``.

    ``root`` holds the stored tables, ``out`` receives deltas, logs and the
    checkpoint.  ``transcripts`` defaults to the stored recognition
    documents; ``services`` may name functions that are called instead.
    ``clock(batch_id)`` gives each batch's current time.
    """
    tables = IngestTables(spark, root, out, snapshot_every)
    docs = transcripts if transcripts is not None else read_table(spark, root, "asr_documents")

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, tables, batch, batch_id, clock(batch_id), docs, services)

    reader = spark.readStream.schema(TABLES["upload_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.foreachBatch(each)
              .option("checkpointLocation", f"{out}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_log(spark: SparkSession, out: str) -> DataFrame:
    """Every object version each batch handled, with what happened to it."""
    try:
        return spark.read.schema(RUN_SCHEMA).parquet(f"{out}/runs")
    except Exception as exc:  # no batch finished yet
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], RUN_SCHEMA)
        raise
