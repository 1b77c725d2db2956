"""Jobs that show what the stored dataset holds and where it is broken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclip.operators import review as R
from lexiclip.plans.intake import UPLOAD_EVENT_DECODE_SQL
from lexiclip.session import run_dir
from lexiclip.sources.events import decode_push
from lexiclip.sources.tables import materialize, read_table, write_version
from lexiclip.streaming.intake import accepted_rows


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def unit_examples(spark: SparkSession, root: str) -> DataFrame:
    """For each lexicon unit, every moment of video that shows it."""
    return R.unit_examples(*_tables(spark, root, "occurrences", "fine_units", "segments", "videos"))


UNIT_EXAMPLES_SQL = """
WITH o AS (
  SELECT fine_id, segment_id,
         CASE WHEN isnan(evidence.textual_comprehensibility) THEN NULL ELSE evidence.textual_comprehensibility END AS textual,
         CASE WHEN isnan(evidence.visual_comprehensibility) THEN NULL ELSE evidence.visual_comprehensibility END AS visual
  FROM occurrences),
best AS (
  SELECT * FROM o QUALIFY row_number() OVER (
    PARTITION BY fine_id, segment_id ORDER BY textual DESC NULLS LAST, visual DESC NULLS LAST) = 1)
SELECT b.fine_id, row_number() OVER (PARTITION BY b.fine_id ORDER BY textual DESC NULLS LAST,
                                     visual DESC NULLS LAST, b.segment_id) AS place,
       b.segment_id, u.label, v.video_uid, s.t_start, s.t_end, s.text, textual, visual
FROM best b JOIN fine_units u ON u.id = b.fine_id JOIN segments s ON s.id = b.segment_id
JOIN videos v ON v.id = s.video_id
"""


def star_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored segments and occurrences that point nowhere, lie outside their text or repeat."""
    return R.star_audit(*_tables(spark, root, "occurrences", "segments", "fine_units", "videos"))


STAR_AUDIT_SQL = """
WITH g AS (
  SELECT segment_id, fine_id, evidence.span.start AS span_start, evidence.span."end" AS span_end, count(*) AS n
  FROM occurrences GROUP BY ALL)
SELECT 'unknown_segment' AS problem, * FROM g WHERE segment_id NOT IN (SELECT id FROM segments)
UNION ALL SELECT 'unknown_unit', * FROM g WHERE fine_id NOT IN (SELECT id FROM fine_units)
UNION ALL SELECT 'repeated', * FROM g WHERE n > 1
UNION ALL SELECT 'bad_span', g.* FROM g JOIN segments s ON s.id = g.segment_id
  WHERE (span_start IS NULL) <> (span_end IS NULL)
     OR span_start < 0 OR span_start >= span_end OR span_end > length(s.text)
UNION ALL SELECT 'unknown_video', id, NULL, NULL, NULL, 1 FROM segments
  WHERE video_id NOT IN (SELECT id FROM videos)
"""


def repair_dataset(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the repaired ``segments`` and ``occurrences`` under ``out``, and what was set aside with its reason.

    Returns the occurrences that stay, with the number of their copies.
    """
    segments, occurrences = (materialize(spark, rows, f"{out}/judged/{name}") for name, rows in zip(
        ("segments", "occurrences"), R.repair(*_tables(spark, root, "occurrences", "segments", "fine_units", "videos"))))
    for name, rows in (("segments", segments), ("occurrences", occurrences)):
        columns = [c for c in rows.columns if c not in ("reason", "copies")]
        write_version(rows.where("reason is null").select(columns), f"{out}/{name}.parquet")
        write_version(rows.where("reason is not null").select(*columns, "reason"), f"{out}/set_aside/{name}")
    return occurrences.where("reason is null")


def dataset_repair(spark: SparkSession, root: str) -> DataFrame:
    """Rid the stored dataset of everything that the audit reports; the occurrences that stay."""
    return repair_dataset(spark, root, run_dir(spark, "dataset_repair")).select(
        "segment_id", "fine_id", F.col("evidence.span.start").alias("span_start"),
        F.col("evidence.span.end").alias("span_end"), "created_at", "copies")


DATASET_REPAIR_SQL = """
SELECT o.segment_id, o.fine_id, evidence.span.start AS span_start, evidence.span."end" AS span_end,
       min(created_at) AS created_at, count(*) AS copies
FROM occurrences o JOIN segments s ON s.id = o.segment_id
WHERE s.video_id IN (SELECT id FROM videos) AND o.fine_id IN (SELECT id FROM fine_units)
  AND ((evidence.span.start IS NULL AND evidence.span."end" IS NULL)
       OR (evidence.span.start >= 0 AND evidence.span.start < evidence.span."end" AND evidence.span."end" <= length(s.text)))
GROUP BY ALL
"""


def lexicon_review(spark: SparkSession, root: str) -> DataFrame:
    """Pending lexicon units with their use and the approved senses they may repeat."""
    return R.lexicon_review(*_tables(spark, root, "fine_units", "occurrences", "segments"))


LEXICON_REVIEW_SQL = """
SELECT p.id, p.label, p.kind, p.lang,
       (SELECT count(*) FROM (SELECT DISTINCT segment_id, evidence.span FROM occurrences o WHERE o.fine_id = p.id)) AS uses,
       (SELECT count(DISTINCT s.video_id) FROM occurrences o JOIN segments s ON s.id = o.segment_id
        WHERE o.fine_id = p.id) AS videos,
       (SELECT count(*) FROM fine_units a WHERE a.status = 'active' AND a.kind = p.kind AND a.lang = p.lang
        AND lower(a.label) = lower(p.label)) AS active_twins
FROM fine_units p WHERE p.status = 'pending'
"""


def video_trace(spark: SparkSession, root: str) -> DataFrame:
    """How far every video came between its upload notice and its occurrences."""
    notices = accepted_rows(decode_push(read_table(spark, root, "upload_events")))
    return R.video_trace(notices, *_tables(
        spark, root, "ingest_jobs", "asr_documents", "videos", "segments", "occurrences"))


VIDEO_TRACE_SQL = f"""
WITH n AS (SELECT * FROM ({UPLOAD_EVENT_DECODE_SQL}) WHERE outcome = 'accept'),
uids AS (SELECT video_uid FROM videos UNION SELECT video_uid FROM ingest_jobs
         UNION SELECT video_uid FROM asr_documents UNION SELECT video_uid FROM n),
nc AS (SELECT video_uid, count(*) AS notices, count(DISTINCT (object_name, etag)) AS versions FROM n GROUP BY 1),
jc AS (SELECT video_uid, count(*) AS jobs, count(*) FILTER (WHERE status = 'done') AS jobs_done FROM ingest_jobs GROUP BY 1),
dc AS (SELECT video_uid, count(DISTINCT output) AS documents FROM asr_documents GROUP BY 1),
sc AS (SELECT v.video_uid, count(*) AS segments FROM segments s JOIN videos v ON v.id = s.video_id GROUP BY 1),
oc AS (SELECT v.video_uid, count(*) AS occurrences FROM occurrences o JOIN segments s ON s.id = o.segment_id
       JOIN videos v ON v.id = s.video_id GROUP BY 1),
c AS (
  SELECT video_uid, coalesce(notices, 0) AS notices, coalesce(versions, 0) AS versions, coalesce(jobs, 0) AS jobs,
         coalesce(jobs_done, 0) AS jobs_done, coalesce(documents, 0) AS documents,
         coalesce(segments, 0) AS segments, coalesce(occurrences, 0) AS occurrences
  FROM uids LEFT JOIN nc USING (video_uid) LEFT JOIN jc USING (video_uid) LEFT JOIN dc USING (video_uid)
            LEFT JOIN sc USING (video_uid) LEFT JOIN oc USING (video_uid))
SELECT *, CASE WHEN occurrences > 0 THEN 'occurrences' WHEN segments > 0 THEN 'segments'
               WHEN documents > 0 THEN 'document' WHEN jobs > 0 THEN 'job' WHEN notices > 0 THEN 'notice' END AS reached
FROM c
"""
