"""Rankings, roll-ups and features over the stored transcript tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiclip.operators import analytics as A
from lexiclip.plans import sql_text
from lexiclip.sources.tables import read_table


def hard_clips(spark: SparkSession, root: str) -> DataFrame:
    """The five videos with the most spoken characters per minute."""
    return A.hard_clips(read_table(spark, root, "videos"), read_table(spark, root, "segments"))


def hard_clips_strict(spark: SparkSession, root: str) -> DataFrame:
    """As ``hard_clips`` without a default for unknown durations."""
    return A.hard_clips_strict(read_table(spark, root, "videos"),
                               read_table(spark, root, "segments"))


HARD_CLIPS_STRICT_SQL = """
SELECT v.id AS video_id,
       s.chars / NULLIF(v.duration_seconds / 60.0, 0) AS wpm
FROM (SELECT video_id, SUM(LENGTH(text)) AS chars FROM segments GROUP BY video_id) s
JOIN videos v ON s.video_id = v.id
ORDER BY wpm DESC NULLS FIRST, video_id
LIMIT 5
"""


def top_units(spark: SparkSession, root: str) -> DataFrame:
    """The ten most used lexicon labels, by label and kind."""
    return A.top_units(read_table(spark, root, "occurrences"),
                       read_table(spark, root, "fine_units"))


def rationale_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Fallback keywords from the rationales of the first 1,000 occurrences."""
    return A.rationale_keywords(read_table(spark, root, "occurrences"))


RATIONALE_KEYWORDS_SQL = sql_text("""
WITH sample AS (
  SELECT evidence.rationale AS rationale FROM occurrences
  ORDER BY segment_id NULLS FIRST, fine_id NULLS FIRST, evidence.span.start NULLS FIRST,
           evidence.span."end" NULLS FIRST, created_at NULLS FIRST
  LIMIT 1000),
words AS (
  SELECT unnest(regexp_split_to_array(rationale, '[__WS__]+')) AS word
  FROM sample WHERE rationale IS NOT NULL)
SELECT word, COUNT(*)::BIGINT AS count FROM words WHERE length(word) > 4
GROUP BY word ORDER BY count DESC, word LIMIT 10
""")


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """The ten videos with the smallest id."""
    return A.table_preview(read_table(spark, root, "videos"), "id", 10)


TABLE_PREVIEW_SQL = "SELECT * FROM videos ORDER BY id LIMIT 10"


def lexicon_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of lexicon units and of active ones."""
    return A.lexicon_counts(read_table(spark, root, "fine_units"))


LEXICON_COUNTS_SQL = """
SELECT COUNT(*)::BIGINT AS units, COUNT(*) FILTER (WHERE status = 'active')::BIGINT AS active
FROM fine_units
"""


def _extract(spark: SparkSession, root: str) -> DataFrame:
    return A.segments_with_video(read_table(spark, root, "segments"),
                                 read_table(spark, root, "videos"))


def segments_with_video(spark: SparkSession, root: str) -> DataFrame:
    """Segments with their video's public uid."""
    return _extract(spark, root)


SEGMENTS_WITH_VIDEO_SQL = """
SELECT s.id AS segment_id, v.video_uid, s.text, s.t_start, s.t_end
FROM segments s JOIN videos v ON s.video_id = v.id
"""


def video_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per video, the whole transcript with its time range and segment count."""
    return A.video_rollup(_extract(spark, root))


VIDEO_ROLLUP_SQL = """
SELECT v.video_uid, string_agg(s.text, ' ' ORDER BY s.t_start, s.id) AS full_text,
       MIN(s.t_start) AS start_time, MAX(s.t_end) AS end_time,
       COUNT(s.text)::BIGINT AS segment_count
FROM segments s JOIN videos v ON s.video_id = v.id
GROUP BY v.video_uid
"""


def readability(spark: SparkSession, root: str) -> DataFrame:
    """Readability counts and grade of every segment."""
    return A.readability(read_table(spark, root, "segments"))


# Word list, sentence count and syllable count of a text column ``t``; shared
# by the per-segment and per-video statements.
_COUNTS = """
  list_filter(regexp_split_to_array(regexp_replace(coalesce(t, ''), '[^__WORD____WS__]', '', 'g'),
                                    '[__WS__]+'), lambda x: x <> '') AS words,
  greatest(1, len(list_filter(regexp_split_to_array(coalesce(t, ''), '[.!?]+'),
                              lambda p: regexp_matches(p, '[__WORD__]')))) AS sentences
"""
_SYLLABLES = """
  coalesce(list_sum(list_transform(words, lambda x: greatest(1,
      len(regexp_extract_all(lower(x), '[__VOWELS__]+'))
      - CASE WHEN lower(x) LIKE '%e' AND lower(x) NOT LIKE '%le' THEN 1 ELSE 0 END))), 0)
"""
_GRADE = """
  CASE WHEN len(words) > 0
       THEN 0.39 * (len(words)::DOUBLE / sentences) + 11.8 * ({y}::DOUBLE / len(words)) - 15.59
       ELSE 0.0 END
"""

READABILITY_SQL = sql_text(f"""
WITH c AS (SELECT id AS segment_id, {_COUNTS} FROM (SELECT id, text AS t FROM segments)),
y AS (SELECT *, {_SYLLABLES} AS syl FROM c)
SELECT segment_id, len(words)::BIGINT AS word_count, sentences::BIGINT AS sentence_count,
       syl::BIGINT AS syllable_count, {_GRADE.format(y='syl')} AS grade
FROM y
""")


def difficulty_features(spark: SparkSession, root: str) -> DataFrame:
    """The per-video feature table of the difficulty model."""
    return A.difficulty_features(_extract(spark, root))


DIFFICULTY_FEATURES_SQL = sql_text(f"""
WITH r AS (
  SELECT v.video_uid, string_agg(s.text, ' ' ORDER BY s.t_start, s.id) AS t,
         MIN(s.t_start) AS start_time, MAX(s.t_end) AS end_time
  FROM segments s JOIN videos v ON s.video_id = v.id GROUP BY v.video_uid),
c AS (SELECT video_uid, start_time, end_time, {_COUNTS} FROM r),
y AS (SELECT *, {_SYLLABLES} AS syl,
             CASE WHEN end_time > start_time THEN (end_time - start_time) / 60.0 ELSE 1.0 END AS dmin
      FROM c)
SELECT video_uid, len(words) / dmin AS wpm, len(words)::DOUBLE AS word_count,
       dmin AS duration_min, {_GRADE.format(y='syl')} AS difficulty_score
FROM y
""")
