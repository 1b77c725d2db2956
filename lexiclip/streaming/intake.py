"""Upload notices as a stream: decode, set bad rows aside, pass each object
version once.

The stream reads the notices table (a folder of Parquet files, new files being
new notices) and runs each micro-batch through :func:`decode_push`.  Every
micro-batch writes partitions keyed by its batch id, all replaced when a
batch is replayed after a failure, so a restart from the checkpoint neither
loses nor repeats rows:

* ``decoded/batch_id=N``: every notice as decoded, from which the others are made;
* ``dead_letter/batch_id=N``: rejected rows with their reason;
* ``versions/batch_id=N``: the earliest accepted row of each object version
  (object_name, etag) seen in that batch.

The version table is the earliest row per key over all batches (received_at,
then message_id as a string).  It is therefore exactly the batch result,
however the rows were cut into micro-batches and in whatever order late
notices arrived.  A version is new work in the batch where it first appears.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexiclip.schemas import TABLES
from lexiclip.sources.events import DEFAULT_NOW, decode_pull, decode_push
from lexiclip.sources.tables import materialize, write_version

VERSION_KEY = ("object_name", "etag")
VERSION_COLUMNS = ("object_name", "etag", "bucket", "video_uid", "generation", "event_time",
                   "message_id", "received_at")


def first_per_version(accepted: DataFrame) -> DataFrame:
    """The earliest accepted row of each (object_name, etag): by received_at,
    then message_id.  A partial aggregate per task, then one row per key."""
    order = F.struct("received_at", "message_id")
    rest = [c for c in VERSION_COLUMNS if c not in VERSION_KEY and c in accepted.columns]
    return (accepted.groupBy(*VERSION_KEY)
            .agg(F.min_by(F.struct(*rest), order).alias("r"))
            .select(*VERSION_KEY, *[F.col(f"r.{c}").alias(c) for c in rest]))


def accepted_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("outcome") == "accept")


def rejected_rows(decoded: DataFrame) -> DataFrame:
    return (decoded.where(F.col("outcome") == "reject")
            .select("received_at", "message_id", "reject_reason"))


def retry_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("outcome") == "retry").select("received_at", "message_id")


def _start(spark: SparkSession, source: str, out: str, write: Callable[[DataFrame, int], None],
           max_files_per_trigger: int | None, available_now: bool) -> StreamingQuery:
    reader = spark.readStream.schema(TABLES["upload_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.foreachBatch(write)
              .option("checkpointLocation", f"{out}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_upload_intake(spark: SparkSession, source: str, out: str,
                        max_files_per_trigger: int | None = None,
                        now: str = DEFAULT_NOW, available_now: bool = True) -> StreamingQuery:
    """Start the intake stream over the notices under ``source``.

    Output and checkpoint live under ``out``.  With ``available_now`` the
    query processes what is there and stops; otherwise it keeps polling.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = materialize(batch.sparkSession, decode_push(batch, now), f"{out}/decoded/batch_id={batch_id}")
        write_version(rejected_rows(decoded), f"{out}/dead_letter/batch_id={batch_id}")
        write_version(first_per_version(accepted_rows(decoded)), f"{out}/versions/batch_id={batch_id}")

    return _start(spark, source, out, write, max_files_per_trigger, available_now)


def start_pull_intake(spark: SparkSession, source: str, out: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """As :func:`start_upload_intake` for the plain payloads of pull subscriptions.

    Unreadable payloads go to ``retry/batch_id=N``, one row each, so that they
    can be asked for again; notices without a name or bucket leave for good.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = materialize(batch.sparkSession, decode_pull(batch), f"{out}/decoded/batch_id={batch_id}")
        write_version(retry_rows(decoded), f"{out}/retry/batch_id={batch_id}")
        write_version(first_per_version(decoded.where("outcome = 'ok'")), f"{out}/versions/batch_id={batch_id}")

    return _start(spark, source, out, write, max_files_per_trigger, available_now)


def batch_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the micro-batches of a stream wrote under ``path``; empty with ``schema`` before the first."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # no batch has written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


VERSION_SCHEMA = ("object_name string, etag string, bucket string, video_uid string, "
                  "generation string, event_time timestamp, message_id string, "
                  "received_at timestamp, batch_id int")
PULL_VERSION_SCHEMA = ("object_name string, etag string, bucket string, video_uid string, "
                       "message_id string, received_at timestamp, batch_id int")


def intake_versions(spark: SparkSession, out: str) -> DataFrame:
    """Each object version once, from its earliest notice over all batches."""
    log = batch_log(spark, f"{out}/versions", VERSION_SCHEMA)
    return first_per_version(log).select(*VERSION_COLUMNS)


def pull_versions(spark: SparkSession, out: str) -> DataFrame:
    """Each object version of a pull intake once, from its earliest notice over all batches."""
    return first_per_version(batch_log(spark, f"{out}/versions", PULL_VERSION_SCHEMA))


def pull_retries(spark: SparkSession, out: str) -> DataFrame:
    """Notices of a pull intake to ask for again, with the batch that could not read them."""
    return batch_log(spark, f"{out}/retry", "received_at timestamp, message_id string, batch_id int")


def new_versions(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """The versions first seen in micro-batch ``batch_id``: the new work."""
    log = batch_log(spark, f"{out}/versions", VERSION_SCHEMA)
    current = log.where(F.col("batch_id") == batch_id)
    earlier = log.where(F.col("batch_id") < batch_id).select(*VERSION_KEY)
    return current.join(earlier, list(VERSION_KEY), "left_anti").drop("batch_id")


def dead_letters(spark: SparkSession, out: str) -> DataFrame:
    """Rejected notices with their reason and the batch that set them aside."""
    return batch_log(spark, f"{out}/dead_letter",
                      "received_at timestamp, message_id string, reject_reason string, "
                      "batch_id int")


def dedup_within_horizon(events: DataFrame, horizon: str) -> DataFrame:
    """Pass each (object_name, etag) once within ``horizon`` of event time
    (received_at): state older than the watermark is dropped, so memory stays
    bounded, and a repeat arriving later than the horizon passes again."""
    return (events.withWatermark("received_at", horizon)
            .dropDuplicatesWithinWatermark(list(VERSION_KEY)))
