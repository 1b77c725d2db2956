"""Lexicon jobs: mentions, candidate senses, gaps and the rule-based annotator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclip.functions.codes import tenths_text
from lexiclip.operators import annotations as N
from lexiclip.operators import lexicon as L
from lexiclip.operators.alerts import (failure_alerts, missing_phrase_alerts,
                                       missing_word_alerts)
from lexiclip.operators.ordered import index_bucket, ordered_text
from lexiclip.plans import sql_text
from lexiclip.session import run_dir
from lexiclip.sources.tables import materialize, read_table, write_version

NOW = "2025-07-01T00:00:00Z"
RULE_METHOD = "rule_fallback"
RULE_VERSION = "rules-1"


def _tokens(spark, root):
    return L.token_stream(read_table(spark, root, "segments"))


def word_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Every word token of every segment with lemma, language and span."""
    return L.word_mentions(_tokens(spark, root))


def phrase_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Two-word lexicon phrases found in segment text."""
    return L.phrase_mentions(_tokens(spark, root), read_table(spark, root, "fine_units")) \
        .select("segment_id", "start", "end", "lemma", "lang")


def word_sense_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Active word senses of every word lemma met, at most 50 per term."""
    return L.word_sense_candidates(L.word_mentions(_tokens(spark, root)),
                                   read_table(spark, root, "fine_units"))


def phrase_sense_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Active phrase senses of every phrase met."""
    units = read_table(spark, root, "fine_units")
    return L.phrase_sense_candidates(L.phrase_mentions(_tokens(spark, root), units), units)


def stored_tokens(spark: SparkSession, segments: DataFrame, out: str) -> DataFrame:
    """The token stream of ``segments``, written once under ``out`` and read
    back: words, phrases and their candidates all start from it, and a plan
    that derived it in each branch would tokenize every text several times."""
    return materialize(spark, L.token_stream(segments), f"{out}/tokens")


def _mentions_and_candidates(spark, root):
    segments = read_table(spark, root, "segments")
    tokens = stored_tokens(spark, segments, run_dir(spark, "tokens"))
    return mentions_and_candidates(segments, read_table(spark, root, "fine_units"), tokens)


def mentions_and_candidates(segments: DataFrame, units: DataFrame,
                            tokens: DataFrame | None = None):
    """Word mentions, phrase mentions and the candidate senses of each.
    ``tokens`` may pass the segments' token stream when it is stored already."""
    tokens = L.token_stream(segments) if tokens is None else tokens
    words = tokens.select("segment_id", "video_id", "segment_index", "start", "end", "lemma",
                          "lang", F.lit("word").alias("kind"))
    phrases = L.phrase_mentions(tokens, units).withColumn("kind", F.lit("phrase"))
    word_c = L.word_sense_candidates(words, units).withColumn("kind", F.lit("word"))
    phrase_c = L.phrase_sense_candidates(phrases, units).withColumn("kind", F.lit("phrase"))
    return words, phrases, word_c, phrase_c


def _unmatched(spark, root):
    words, phrases, word_c, phrase_c = _mentions_and_candidates(spark, root)
    misses = L.unmatched(words, word_c).unionByName(L.unmatched(phrases, phrase_c))
    segs = read_table(spark, root, "segments").select(
        F.col("id").alias("segment_id"), "text", "t_start", "t_end")
    return misses.join(segs, "segment_id")


def unmatched_terms(spark: SparkSession, root: str) -> DataFrame:
    """Word and phrase mentions with no candidate sense: the lexicon's gaps."""
    return _unmatched(spark, root).select("segment_id", "start", "kind", "video_id",
                                          "segment_index", "lemma", "lang", "text")


def _chosen(spark, root):
    """The choice for all segments.

    They meet most of the lexicon, so candidates are looked up for its own labels instead
    of the terms of every text.  The labels of phrases are stored first: a lexicon has few,
    and once their size is known, word pairs meet them without being dealt out.
    """
    segments, units = read_table(spark, root, "segments"), read_table(spark, root, "fine_units")
    phrases = materialize(spark, units.where("kind = 'phrase_sense'").select("kind", "label", "lang"),
                          f"{run_dir(spark, 'phrase_labels')}/labels")
    tokens, labels = L.token_stream(segments), units.select(F.lower("label").alias("lemma"), "lang")
    mentions = (L.word_mentions(tokens).withColumn("kind", F.lit("word"))
                .unionByName(L.phrase_mentions(tokens, phrases).drop("video_id", "segment_index")
                             .withColumn("kind", F.lit("phrase"))))
    candidates = (L.word_sense_candidates(labels, units).drop("pos").withColumn("kind", F.lit("word"))
                  .unionByName(L.phrase_sense_candidates(labels, units).withColumn("kind", F.lit("phrase"))))
    return L.choose_sense(mentions, candidates, segments)


def chosen_senses(segments: DataFrame, units: DataFrame,
                  tokens: DataFrame | None = None) -> DataFrame:
    """The rule-based choice of one sense per mention of ``segments``."""
    words, phrases, word_c, phrase_c = mentions_and_candidates(segments, units, tokens)
    mentions = words.drop("video_id", "segment_index").unionByName(
        phrases.drop("video_id", "segment_index"))
    candidates = word_c.drop("pos").unionByName(phrase_c)
    return L.choose_sense(mentions, candidates, segments)


def choose_sense(spark: SparkSession, root: str) -> DataFrame:
    """The chosen sense of every mention that has candidates."""
    return _chosen(spark, root)


def rule_annotations(chosen: DataFrame) -> DataFrame:
    """Chosen senses as an occurrence batch of the rule-based annotator."""
    return chosen.select(
        "segment_id", "fine_id", F.col("start").alias("span_start"),
        F.col("end").alias("span_end"), "rationale",
        F.col("visual_score").alias("visual_comprehensibility"),
        F.col("textual_score").alias("textual_comprehensibility"),
        F.lit(0.5).alias("reliability_score"), F.lit(RULE_METHOD).alias("detection_method"),
        F.lit(RULE_VERSION).alias("ontology_ver"), "kind")


def rule_annotate(spark: SparkSession, root: str) -> DataFrame:
    """The model-free annotator end to end; writes the new occurrences table."""
    stored = read_table(spark, root, "occurrences")
    path = f"{run_dir(spark, 'rule_annotate')}/occurrences"
    new = N.insert_occurrences(stored, rule_annotations(_chosen(spark, root)), ("segment_id", "span_start", "kind"))
    # The new rows are written once: what is returned are the table's files from before the stored rows join them.
    new = materialize(spark, N.occurrence_rows(new, NOW), path)
    stored.write.mode("append").parquet(path)
    return new.select("segment_id", "fine_id", F.col("evidence.span.start").alias("span_start"),
                      F.col("evidence.span.end").alias("span_end"),
                      F.col("evidence.textual_comprehensibility").alias("textual_comprehensibility"),
                      "reliability_score", "detection_method")


def _segments_with_uid(spark, root):
    videos = N.video_ids(read_table(spark, root, "videos"))
    return read_table(spark, root, "segments").join(videos, "video_id")


# Instructions of the two default annotators; the request carries the segment.
PROMPTS = {
    "phrase": ("Find phrasal verbs, collocations and idioms in segment #{index} "
               "({start}s - {end}s). Give each phrase's lexicon id and the span of the "
               "whole phrase.\nText: {text}"),
    "word": ("Find nouns, verbs, adjectives and adverbs in segment #{index} "
             "({start}s - {end}s). Give each word's lemma, lexicon id and span.\n"
             "Text: {text}"),
}


def _prompt(kind: str):
    template = PROMPTS[kind]
    parts = []
    rest = template
    for field, col in (("{index}", F.col("segment_index").cast("string")),
                       ("{start}", tenths_text(F.col("t_start"))),
                       ("{end}", tenths_text(F.col("t_end"))),
                       ("{text}", F.col("text"))):
        head, rest = rest.split(field, 1)
        parts += [F.lit(head), col]
    parts.append(F.lit(rest))
    return F.concat(*parts)


def annotation_requests(spark: SparkSession, root: str) -> DataFrame:
    """One request per segment and annotator kind, phrases first."""
    rows = _segments_with_uid(spark, root)
    kinds = []
    for order, kind in enumerate(("phrase", "word")):
        kinds.append(rows.select(
            "video_uid", "segment_index", F.lit(kind).alias("kind"), "t_start", "t_end", "text",
            _prompt(kind).alias("prompt"),
            F.substring(F.sha2(F.concat_ws("|", F.col("video_uid"), F.col("id").cast("string"),
                                           F.lit(kind)), 256), 1, 32).alias("trace_id"),
            F.lit(order).alias("_order")))
    return kinds[0].unionByName(kinds[1]).drop("_order")


def annotation_context(spark: SparkSession, root: str) -> DataFrame:
    """Per video, the numbered and timed segment blocks shared by annotators."""
    rows = _segments_with_uid(spark, root)
    block = F.concat(F.lit("Segment #"), F.col("segment_index").cast("string"), F.lit(" ("),
                     tenths_text(F.col("t_start")), F.lit("s - "), tenths_text(F.col("t_end")),
                     F.lit("s):\n"), F.coalesce(F.col("text"), F.lit("")))
    return ordered_text(rows, ["video_uid"], index_bucket(F.col("segment_index")),
                        [F.col("segment_index"), F.col("id")], block, "\n\n", name="context")


ANNOTATION_CONTEXT_SQL = """
WITH v AS (SELECT video_uid, min(id) AS video_id FROM videos GROUP BY video_uid),
s AS (SELECT v.video_uid, s.segment_index, s.id, s.text,
             (floor(s.t_start * 1000.0 + 0.5)::BIGINT + 50) // 100 AS a,
             (floor(s.t_end * 1000.0 + 0.5)::BIGINT + 50) // 100 AS b
      FROM segments s JOIN v ON s.video_id = v.video_id)
SELECT video_uid,
       string_agg('Segment #' || segment_index || ' (' || (a // 10) || '.' || (a % 10) || 's - '
                  || (b // 10) || '.' || (b % 10) || 's):' || chr(10) || coalesce(text, ''),
                  chr(10) || chr(10) ORDER BY segment_index, id) AS context
FROM s GROUP BY video_uid
"""


def alert_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Alerts: missing phrases (WARNING), missing words (INFO), failed replies (ERROR)."""
    misses = _unmatched(spark, root).join(
        N.video_ids(read_table(spark, root, "videos"))
         .withColumnRenamed("video_id", "_vid"),
        F.col("video_id") == F.col("_vid"), "left")
    phrases = missing_phrase_alerts(misses.where(F.col("kind") == "phrase"))
    # A word without an active sense may have been proposed already, with its part of speech.
    proposed = (read_table(spark, root, "fine_units").where(F.col("status") == "pending")
                .groupBy(F.lower(F.trim("label")).alias("lemma"), F.lower("lang").alias("lang"))
                .agg(F.min("pos").alias("pos")))
    words = missing_word_alerts(misses.where(F.col("kind") == "word").drop("pos")
                                .join(proposed, ["lemma", "lang"], "left"))
    failed = (N.parse_responses(read_table(spark, root, "annotation_responses"))
              .where(F.col("outcome") == "invalid")
              .select("video_uid", "segment_index",
                      F.concat(F.lit("unreadable "), F.col("kind"), F.lit(" reply from "),
                               F.col("model")).alias("error"),
                      F.lit("annotate").alias("stage")))
    return phrases.unionByName(words).unionByName(failure_alerts(failed))


def segment_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Per segment, every lexicon sense met in it, with the span of the
    mention: the input handed to annotators along with the segment."""
    words, phrases, word_c, phrase_c = _mentions_and_candidates(spark, root)

    def attach(mentions, cands, kind):
        if "pos" not in cands.columns:
            cands = cands.withColumn("pos", F.lit(None).cast("string"))
        return (mentions.join(cands.drop("kind"), ["lemma", "lang"])
                .select("video_id", "segment_index", F.lit(kind).alias("kind"), "fine_id",
                        "label", "pos", "definition", F.col("start").alias("span_start"),
                        F.col("end").alias("span_end")))
    return attach(phrases, phrase_c, "phrase").unionByName(attach(words, word_c, "word"))


def annotate_with(spark: SparkSession, root: str, annotators) -> DataFrame:
    """Run caller-supplied annotators over every stored segment with the
    lexicon senses met in it; annotations and per-segment failures."""
    from lexiclip.operators.stages import annotate_segments
    segments = read_table(spark, root, "segments").select(
        "video_id", "segment_index", "t_start", "t_end", "text", L.segment_lang().alias("lang"))
    return annotate_segments(segments, segment_candidates(spark, root), annotators)


def annotation_method(spark: SparkSession, root: str) -> DataFrame:
    """Per video, the annotation mode used: video and text when the video has
    a readable storage location and a transcript, text only with a transcript,
    else no shared context."""
    from lexiclip.functions.codes import gs_object
    from lexiclip.operators.stages import annotation_method as first_working
    videos = read_table(spark, root, "videos")
    has_text = read_table(spark, root, "segments").select(
        F.col("video_id").alias("id")).distinct().withColumn("_text", F.lit(True))
    v = videos.join(has_text, "id", "left").select(
        "video_uid", gs_object(F.col("storage_path")).isNotNull().alias("_uri"),
        F.coalesce(F.col("_text"), F.lit(False)).alias("_text"))
    attempts = (v.select("video_uid", F.lit("video_and_text").alias("mode"),
                         (F.col("_uri") & F.col("_text")).alias("ok"))
                .unionByName(v.select("video_uid", F.lit("text_only").alias("mode"),
                                      F.col("_text").alias("ok")))
                .unionByName(v.select("video_uid", F.lit("no_shared_context").alias("mode"),
                                      F.lit(True).alias("ok"))))
    return first_working(attempts)


def propose_units(spark: SparkSession, root: str, proposals: DataFrame) -> DataFrame:
    """Get-or-create lexicon units for ``proposals`` (``id, model, lemma,
    kind, pos, definition, lang, video_uid``); writes the new lexicon and returns
    one row per proposal key with its unit id and whether it is new."""
    units = read_table(spark, root, "fine_units")
    next_id = (units.agg(F.max("id")).first()[0] or 0) + 1
    out = run_dir(spark, "unit_create")
    table = materialize(spark, L.create_units(units, proposals, NOW, next_id),
                        f"{out}/fine_units_flagged")
    write_version(table.drop("is_new"), f"{out}/fine_units")
    keys = proposals.select(L.proposal_key().alias("external_key")).distinct()
    return (table.join(keys, "external_key")
            .select("external_key", F.col("id").alias("fine_id"), "label", "kind", "status",
                    "is_new"))


# Reference SQL of the rule-based annotator.  ``words`` holds one row per
# token with its code-point span, ``phrases`` the two-token lexicon phrases,
# ``wc``/``pc`` the candidate senses, ``chosen`` one sense per mention.
RULE_CHAIN_CTE = r"""
pieces AS (
  SELECT id AS segment_id, video_id, segment_index, text, coalesce(lower(lang), 'en') AS lang,
         regexp_extract_all(text, '[^__WORD__]*[__WORD__]+') AS ps
  FROM segments),
unnested AS (
  SELECT segment_id, video_id, segment_index, lang, i, ps[i] AS piece
  FROM pieces, range(1, coalesce(len(ps), 0) + 1) g(i)),
offsets AS (
  SELECT *, sum(length(piece)) OVER (PARTITION BY segment_id ORDER BY i) AS e,
         regexp_extract(piece, '[__WORD__]+$') AS tok
  FROM unnested),
words AS (
  SELECT segment_id, video_id, segment_index, i, CAST(e - length(tok) AS INTEGER) AS start,
         CAST(e AS INTEGER) AS "end", lower(tok) AS lemma, lang,
         lead(lower(tok)) OVER (PARTITION BY segment_id ORDER BY i) AS next_lemma,
         CAST(lead(e) OVER (PARTITION BY segment_id ORDER BY i) AS INTEGER) AS next_end
  FROM offsets),
labels AS (
  SELECT DISTINCT string_split(lower(label), ' ')[1] AS first,
                  string_split(lower(label), ' ')[2] AS second, lang
  FROM fine_units WHERE kind = 'phrase_sense' AND len(string_split(lower(label), ' ')) = 2),
phrases AS (
  SELECT w.segment_id, w.video_id, w.segment_index, w.start, w.next_end AS "end",
         w.lemma || ' ' || w.next_lemma AS lemma, w.lang
  FROM words w JOIN labels l ON w.lemma = l.first AND w.next_lemma = l.second AND w.lang = l.lang),
wc AS (
  SELECT * FROM (
    SELECT t.lemma, t.lang, u.id AS fine_id, u.label, u.pos, u.def AS definition,
           row_number() OVER (PARTITION BY t.lemma, t.lang ORDER BY u.id) AS rn
    FROM (SELECT DISTINCT lemma, lang FROM words) t
    JOIN fine_units u ON u.kind = 'word_sense' AND u.status = 'active'
                     AND lower(u.label) = t.lemma AND u.lang = t.lang)
  WHERE rn <= 50),
pc AS (
  SELECT t.lemma, t.lang, u.id AS fine_id, u.label, u.def AS definition
  FROM (SELECT DISTINCT lemma, lang FROM phrases) t
  JOIN fine_units u ON u.kind = 'phrase_sense' AND u.status = 'active'
                   AND lower(u.label) = t.lemma AND u.lang = t.lang),
mentions AS (
  SELECT segment_id, start, "end", lemma, lang, 'word' AS kind FROM words
  UNION ALL SELECT segment_id, start, "end", lemma, lang, 'phrase' FROM phrases),
cands AS (
  SELECT lemma, lang, 'word' AS kind, fine_id, definition FROM wc
  UNION ALL SELECT lemma, lang, 'phrase', fine_id, definition FROM pc),
seg_tokens AS (
  SELECT id AS segment_id, list_distinct(regexp_extract_all(lower(text), '[__WORD__]+')) AS toks,
         substr(regexp_replace(text, '^[__WS__]+|[__WS__]+$', '', 'g'), 1, 80) AS rationale
  FROM segments),
scored AS (
  SELECT m.segment_id, m.start, m."end", m.kind, c.fine_id, s.rationale,
         coalesce(len(list_intersect(list_distinct(regexp_extract_all(lower(c.definition), '[__WORD__]+')), s.toks)), 0) AS overlap,
         coalesce(len(list_distinct(regexp_extract_all(lower(c.definition), '[__WORD__]+'))), 0) AS n
  FROM mentions m JOIN cands c ON c.lemma = m.lemma AND c.lang = m.lang AND c.kind = m.kind
  JOIN seg_tokens s ON s.segment_id = m.segment_id),
chosen AS (
  SELECT segment_id, start, "end", kind, fine_id, CAST(overlap AS INTEGER) AS overlap,
         CASE WHEN n > 0 THEN overlap / n ELSE 0.0 END AS textual_score, 0.0 AS visual_score,
         rationale
  FROM (SELECT *, row_number() OVER (PARTITION BY segment_id, start, "end", kind
                                     ORDER BY overlap DESC, fine_id) AS rn FROM scored)
  WHERE rn = 1)
"""

WORD_MENTIONS_SQL = sql_text(f"""
WITH {RULE_CHAIN_CTE}
SELECT segment_id, start, "end", lemma, lang FROM words
""")

PHRASE_MENTIONS_SQL = sql_text(f"""
WITH {RULE_CHAIN_CTE}
SELECT segment_id, start, "end", lemma, lang FROM phrases
""")

WORD_SENSE_CANDIDATES_SQL = sql_text(f"""
WITH {RULE_CHAIN_CTE}
SELECT lemma, lang, fine_id, label, pos, definition FROM wc
""")

PHRASE_SENSE_CANDIDATES_SQL = sql_text(f"""
WITH {RULE_CHAIN_CTE}
SELECT lemma, lang, fine_id, label, definition FROM pc
""")

UNMATCHED_TERMS_SQL = sql_text(f"""
WITH {RULE_CHAIN_CTE},
gaps AS (
  SELECT segment_id, start, 'word' AS kind, video_id, segment_index, lemma, lang FROM words w
  WHERE NOT EXISTS (SELECT 1 FROM wc WHERE wc.lemma = w.lemma AND wc.lang = w.lang)
  UNION ALL
  SELECT segment_id, start, 'phrase', video_id, segment_index, lemma, lang FROM phrases p
  WHERE NOT EXISTS (SELECT 1 FROM pc WHERE pc.lemma = p.lemma AND pc.lang = p.lang))
SELECT g.*, s.text FROM gaps g JOIN segments s ON s.id = g.segment_id
""")

CHOOSE_SENSE_SQL = sql_text(f"""
WITH {RULE_CHAIN_CTE}
SELECT segment_id, start, "end", kind, fine_id, overlap, textual_score, visual_score, rationale
FROM chosen
""")

RULE_ANNOTATE_SQL = sql_text(f"""
WITH {RULE_CHAIN_CTE},
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY segment_id, fine_id, start, "end"
                                 ORDER BY segment_id, start, kind) AS rn2 FROM chosen)
  WHERE rn2 = 1)
SELECT segment_id, fine_id, start AS span_start, "end" AS span_end,
       textual_score AS textual_comprehensibility, 0.5 AS reliability_score,
       'rule_fallback' AS detection_method
FROM firsts f
WHERE NOT EXISTS (
  SELECT 1 FROM occurrences o
  WHERE o.segment_id = f.segment_id AND o.fine_id = f.fine_id
    AND o.evidence.span.start IS NOT DISTINCT FROM f.start
    AND o.evidence.span."end" IS NOT DISTINCT FROM f."end")
""")


def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


ANNOTATION_REQUESTS_SQL = f"""
WITH v AS (SELECT video_uid, min(id) AS video_id FROM videos GROUP BY video_uid),
r AS (
  SELECT v.video_uid, s.id, s.segment_index, s.t_start, s.t_end, s.text,
         (floor(s.t_start * 1000.0 + 0.5)::BIGINT + 50) // 100 AS a,
         (floor(s.t_end * 1000.0 + 0.5)::BIGINT + 50) // 100 AS b
  FROM segments s JOIN v ON s.video_id = v.video_id),
k AS (SELECT * FROM (VALUES ('phrase', {_sql_literal(PROMPTS['phrase'])}),
                            ('word', {_sql_literal(PROMPTS['word'])})) t(kind, tpl))
SELECT video_uid, segment_index, kind, t_start, t_end, text,
       replace(replace(replace(replace(tpl, '{{index}}', CAST(segment_index AS VARCHAR)),
                                       '{{start}}', (a // 10) || '.' || (a % 10)),
                               '{{end}}', (b // 10) || '.' || (b % 10)),
               '{{text}}', text) AS prompt,
       substr(sha256(video_uid || '|' || CAST(id AS VARCHAR) || '|' || kind), 1, 32) AS trace_id
FROM r, k
"""


ANNOTATION_METHOD_SQL = """
WITH t AS (SELECT DISTINCT video_id FROM segments),
m AS (
  SELECT v.video_uid,
         CASE WHEN regexp_extract(v.storage_path, '^gs://[^/]+/(.+)$', 1) <> ''
                   AND t.video_id IS NOT NULL THEN 'video_and_text'
              WHEN t.video_id IS NOT NULL THEN 'text_only'
              ELSE 'no_shared_context' END AS mode
  FROM videos v LEFT JOIN t ON t.video_id = v.id)
SELECT video_uid, mode,
       CASE mode WHEN 'video_and_text' THEN 'llm_video' WHEN 'text_only' THEN 'llm_text'
                 ELSE 'llm_nocache' END AS detection_method
FROM m
"""
