"""Mentions of lexicon units in segment text, their candidate senses and the
rule-based choice among them.

Token offsets are code-point positions.  Each segment's text is cut into
pieces of "separator run + token"; one window pass per segment turns piece
lengths into offsets and also yields the following token, which is all phrase
matching needs.  The lexicon side (labels, capped candidate lists) is small
and joins by equality on (lemma, lang), so the planner broadcasts it when its
measured size allows and otherwise shuffles with adaptive skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiclip.functions.codes import pos_code, unit_key
from lexiclip.operators.ordered import dense_ids
from lexiclip.functions.text import TOKEN_RE, WORD_CHAR, strip_ws

PIECE_RE = f"[^{WORD_CHAR}]*[{WORD_CHAR}]+"
WORD_CAP = 50


def segment_lang(col="lang"):
    return F.coalesce(F.lower(F.col(col)), F.lit("en"))


def token_stream(segments: DataFrame) -> DataFrame:
    """One row per token: segment id, video id, index, ``pos`` (token number
    from 0), ``start``/``end`` offsets, ``lemma``, ``lang`` and the next
    token's ``next_lemma``/``next_end`` (NULL for the last).

    Segments are dealt out before their texts are cut, so that whole texts
    cross the network and not each token with its segment's facts.
    """
    pieces = segments.repartition("id").select(
        F.col("id").alias("segment_id"), "video_id", "segment_index",
        segment_lang().alias("lang"),
        F.posexplode(F.regexp_extract_all(F.col("text"), F.lit(PIECE_RE), F.lit(0)))
         .alias("pos", "piece"))
    w = Window.partitionBy("segment_id").orderBy("pos")
    token = F.regexp_extract(F.col("piece"), f"[{WORD_CHAR}]+$", 0)
    end = F.sum(F.length("piece")).over(w.rowsBetween(Window.unboundedPreceding,
                                                      Window.currentRow))
    toks = pieces.select("segment_id", "video_id", "segment_index", "lang", "pos",
                         end.cast("int").alias("end"),
                         F.length(token).alias("_len"), F.lower(token).alias("lemma"))
    toks = toks.withColumn("start", (F.col("end") - F.col("_len")).cast("int")).drop("_len")
    nxt = Window.partitionBy("segment_id").orderBy("pos")
    return toks.select("*", F.lead("lemma").over(nxt).alias("next_lemma"),
                       F.lead("end").over(nxt).alias("next_end"))


def word_mentions(tokens: DataFrame) -> DataFrame:
    return tokens.select("segment_id", "start", "end", "lemma", "lang")


def phrase_labels(fine_units: DataFrame) -> DataFrame:
    """Two-word phrase labels (lower-cased, split on single spaces) per language."""
    parts = F.split(F.lower(F.col("label")), " ", -1)
    return (fine_units.where(F.col("kind") == "phrase_sense")
            .select(parts.alias("_p"), F.col("lang"))
            .where(F.size("_p") == 2)
            .select(F.element_at("_p", 1).alias("first"), F.element_at("_p", 2).alias("second"),
                    "lang")
            .distinct())


def phrase_mentions(tokens: DataFrame, fine_units: DataFrame) -> DataFrame:
    """Consecutive token pairs whose lemmas form a phrase label of their language."""
    labels = phrase_labels(fine_units)
    pairs = tokens.where(F.col("next_lemma").isNotNull())
    cond = ((pairs["lemma"] == labels["first"]) & (pairs["next_lemma"] == labels["second"])
            & (pairs["lang"] == labels["lang"]))
    return (pairs.join(labels, cond)
            .select(pairs["segment_id"], pairs["video_id"], pairs["segment_index"],
                    pairs["start"], pairs["next_end"].alias("end"),
                    F.concat_ws(" ", pairs["lemma"], pairs["next_lemma"]).alias("lemma"),
                    pairs["lang"]))


def _active(fine_units: DataFrame, kind: str) -> DataFrame:
    return (fine_units.where((F.col("kind") == kind) & (F.col("status") == "active"))
            .select(F.lower(F.col("label")).alias("_key"), F.col("lang").alias("_lang"),
                    F.col("id").alias("fine_id"), "label", "pos",
                    F.col("def").alias("definition")))


def word_sense_candidates(terms: DataFrame, fine_units: DataFrame,
                          cap: int = WORD_CAP) -> DataFrame:
    """Active word senses of each (lemma, lang[, pos]) term, the ``cap`` lowest ids.

    A non-empty term POS must equal the unit's code (``N/A`` matches nothing).
    """
    if "pos" not in terms.columns:
        terms = terms.withColumn("pos", F.lit(None).cast("string"))
    t = terms.select("lemma", "lang", F.col("pos").alias("term_pos")).distinct()
    units = _active(fine_units, "word_sense")
    given = t["term_pos"].isNotNull() & (t["term_pos"] != "")
    cond = ((t["lemma"] == units["_key"]) & (t["lang"] == units["_lang"])
            & (~given | (pos_code(t["term_pos"]) == units["pos"])))
    rank = Window.partitionBy("lemma", "lang", "term_pos").orderBy("fine_id")
    return (t.join(units, cond)
            .withColumn("_n", F.row_number().over(rank)).where(F.col("_n") <= cap)
            .select("lemma", "lang", "fine_id", "label", "pos", "definition"))


def phrase_sense_candidates(terms: DataFrame, fine_units: DataFrame) -> DataFrame:
    """Every active phrase sense of each (lemma, lang) term; no cap, no POS test."""
    t = terms.select("lemma", "lang").distinct()
    units = _active(fine_units, "phrase_sense")
    cond = (t["lemma"] == units["_key"]) & (t["lang"] == units["_lang"])
    return t.join(units, cond).select("lemma", "lang", "fine_id", "label", "definition")


def unmatched(mentions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Mentions whose (lemma, lang) has no candidate."""
    keys = candidates.select("lemma", "lang").distinct()
    return mentions.join(keys, ["lemma", "lang"], "left_anti")


def distinct_tokens(col) -> F.Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(col), F.lit(TOKEN_RE), F.lit(0)))


def choose_sense(mentions: DataFrame, candidates: DataFrame, segments: DataFrame) -> DataFrame:
    """One sense per mention: most distinct tokens shared by definition and
    segment text, then the lowest id.

    A mention first meets all senses of its term, then goes to its segment with
    them.  So a text crosses the network once, not with each of its terms, and what
    does travel with a mention is the same for every mention of the term, which lie
    side by side and compress well.  Each segment's distinct tokens and rationale are
    computed once, overlaps once per (segment, term, candidate).  ``mentions`` and
    ``candidates`` carry ``kind``.  The result is partitioned by segment.
    """
    term = ["lemma", "lang", "kind"]
    words = distinct_tokens(F.col("definition"))
    senses = (candidates.select(*term, F.struct(
                  "fine_id", F.coalesce(F.array_join(words, " "), F.lit("")).alias("words"),
                  F.coalesce(F.size(words), F.lit(0)).alias("n")).alias("s"))
              .groupBy(*term).agg(F.collect_list("s").alias("_senses")))
    met = (mentions.select("segment_id", "start", "end", *term).join(senses, term)
           .repartition("segment_id")
           .groupBy("segment_id", *term)
           .agg(F.collect_list(F.struct("start", "end")).alias("_spans"), F.first("_senses").alias("_senses")))
    texts = segments.select("id", "text").repartition("id").select(
        F.col("id").alias("segment_id"), distinct_tokens(F.col("text")).alias("_seg"),
        F.substring(strip_ws(F.col("text")), 1, 80).alias("rationale"))

    def rated(sense):
        shared = F.size(F.array_intersect(F.split(sense["words"], " "), F.col("_seg")))
        return F.struct(F.coalesce(shared, F.lit(0)).alias("overlap"), (-sense["fine_id"]).alias("last"),
                        sense["n"].alias("n"))

    best = met.join(texts, "segment_id").select(
        "segment_id", "kind", "rationale", "_spans", F.array_max(F.transform("_senses", rated)).alias("b"))
    return best.select("segment_id", F.inline("_spans"), "kind", "rationale", "b").select(
        "segment_id", "start", "end", "kind", (-F.col("b.last")).alias("fine_id"), F.col("b.overlap").cast("int").alias("overlap"),
        F.when(F.col("b.n") > 0, F.col("b.overlap") / F.col("b.n")).otherwise(F.lit(0.0)).alias("textual_score"),
        F.lit(0.0).alias("visual_score"), "rationale")


def proposal_key() -> F.Column:
    """The external key of a proposal row (``model``, ``lemma``, ``definition``)."""
    return unit_key(F.col("model"), F.col("lemma"), F.col("definition"))


def create_units(fine_units: DataFrame, proposals: DataFrame, now: str,
                 next_id: int) -> DataFrame:
    """Get-or-create lexicon units by external key.

    ``proposals``: ``id, model, lemma, kind, pos, definition, lang, video_uid``.
    A key already in the lexicon keeps its unit.  Each new key adds one
    ``pending`` unit from its first proposal (lowest ``id``):
    label = lemma, POS as a one-letter code, provenance in ``meta``
    (``created_by``, ``video_uid``, ``proposed_pos``, ``created_at``).  New
    ids are ``next_id, next_id + 1, ...`` in key order.  Pending units can be
    annotated at once but are not candidates until they become active.
    Returns the lexicon with an ``is_new`` flag.
    """
    keyed = proposals.withColumn("external_key", proposal_key())
    first = (keyed.groupBy("external_key")
             .agg(F.min_by(F.struct("model", "lemma", "kind", "pos", "definition", "lang",
                                    "video_uid"),
                           "id").alias("p"))
             .select("external_key", "p.*"))
    new = first.join(fine_units.select("external_key").where(F.col("external_key").isNotNull()),
                     "external_key", "left_anti")
    meta = F.to_json(F.struct(F.col("model").alias("created_by"), F.col("video_uid"),
                              F.col("pos").alias("proposed_pos"),
                              F.lit(now).alias("created_at")), {"ignoreNullFields": "false"})
    new = dense_ids(new, ["external_key"], next_id, name="_new_id")
    new_rows = new.select(
        F.col("_new_id").alias("id"), "kind",
        F.col("lemma").alias("label"), "lang", pos_code(F.col("pos")).alias("pos"),
        F.col("definition").alias("def"), meta.alias("meta"), F.lit("pending").alias("status"),
        "external_key", F.lit(True).alias("is_new"))
    return fine_units.withColumn("is_new", F.lit(False)).unionByName(new_rows)
