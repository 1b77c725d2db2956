"""Properties: per-video features fold segment summaries exactly as if the
transcript were one text, whatever the bucket boundaries and partitioning;
replaying a batch changes nothing."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lexiclip.operators import analytics as A
from lexiclip.operators import ledger as L
from lexiclip.operators import segments as G
from lexiclip.schemas import TABLES

VOWELS = "aeiouy"

texts = st.one_of(st.none(), st.text(alphabet="ab eo.!?,xy1", max_size=12))
segment = st.tuples(st.floats(min_value=0, max_value=2000, allow_nan=False), texts)


def sentences(text):
    n = sum(1 for p in re.split(r"[.!?]+", text) if re.search(r"[a-z0-9]", p))
    return max(1, n)


def words(text):
    return [w for w in re.split(r"\s+", re.sub(r"[^a-z0-9\s]", "", text)) if w]


def syllables(word):
    groups = len(re.findall(f"[{VOWELS}]+", word))
    silent = 1 if word.endswith("e") and not word.endswith("le") else 0
    return max(1, groups - silent)


def expected(rows):
    ordered = sorted(((t, i, x) for i, (t, x) in enumerate(rows)), key=lambda r: (r[0], r[1]))
    text = " ".join(x for _, _, x in ordered if x is not None)
    w = words(text)
    start, end = min(r[0] for r in rows), max(r[0] + 1.0 for r in rows)
    minutes = (end - start) / 60.0 if end > start else 1.0
    if not w:
        grade = 0.0
    else:
        grade = 0.39 * len(w) / sentences(text) + 11.8 * sum(map(syllables, w)) / len(w) - 15.59
    return float(len(w)), len(w) / minutes, grade


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(segment, min_size=1, max_size=30), st.sampled_from([1, 3, 7]))
def test_features_fold_like_one_text(spark, rows, partitions):
    df = spark.createDataFrame(
        [("v", i, t, t + 1.0, x) for i, (t, x) in enumerate(rows)],
        "video_uid string, segment_id long, t_start double, t_end double, text string")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = A.difficulty_features(df.repartition(partitions)).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    count, wpm, grade = expected(rows)
    assert got.word_count == count
    assert abs(got.wpm - wpm) < 1e-9 * max(1.0, wpm)
    assert abs(got.difficulty_score - grade) < 1e-9 * max(1.0, abs(grade))


def test_segment_upsert_replay_changes_only_the_stamp(spark):
    stamp = dt.datetime(2025, 1, 1)
    stored = spark.createDataFrame(
        [(1, 7, 0, 0.0, 1.0, "hi", "en", None, None, stamp)], TABLES["segments"])
    batch = spark.createDataFrame(
        [(7, 0, 0.0, 3.0, "hi", "fr", None, None), (7, 1, 0.0, 4.0, "hi", "de", None, None),
         (7, 2, 5.0, 6.0, "new", "en", "s1", None)],
        "video_id long, segment_index int, t_start double, t_end double, text string, "
        "lang string, speaker string, meta string")
    once = G.upsert(stored, batch, "2025-07-01T00:00:00Z", 10)
    twice = G.upsert(once, batch, "2025-07-02T00:00:00Z", 20)

    def rows(df):
        return sorted(tuple(r) for r in df.drop("updated_at").collect())
    assert rows(once) == rows(twice)
    got = {r.text: r for r in once.collect()}
    # The first row's id and lang stay; the last position's end time wins.
    assert (got["hi"].id, got["hi"].lang, got["hi"].t_end) == (1, "en", 4.0)
    assert got["new"].id >= 10 and len(got) == 2


def test_claim_replay_skips_what_it_started(spark):
    jobs = spark.createDataFrame([], TABLES["ingest_jobs"])
    incoming = spark.createDataFrame([("a", "1", "u"), ("b", "1", "v")],
                                     "object_key string, etag string, video_uid string")
    now = "2025-07-01T00:00:00Z"
    first = L.claim_decisions(jobs, incoming, now)
    ledger = L.apply_claims(jobs, first)
    second = L.claim_decisions(ledger, incoming, now)
    assert {r.decision for r in first.collect()} == {"run"}
    assert {r.decision for r in second.collect()} == {"skip"}
    assert sorted(tuple(r) for r in L.apply_claims(ledger, second).collect()) == \
        sorted(tuple(r) for r in ledger.collect())


halves = st.integers(min_value=0, max_value=400).map(lambda n: n / 2.0)


def test_dense_ids_are_dense_and_follow_the_order(spark):
    from lexiclip.operators.ordered import dense_ids
    df = (spark.range(0, 5000).selectExpr("CAST(id * 7919 % 5000 AS STRING) AS k")
          .repartition(13))
    got = [(r.k, r.id) for r in dense_ids(df, ["k"], 100, partitions=7).collect()]
    keys = sorted(k for k, _ in got)
    assert sorted(got, key=lambda t: t[1]) == [(k, 100 + i) for i, k in enumerate(keys)]


def _clock(ms):
    return f"{ms // 3600000:02d}:{ms // 60000 % 60:02d}:{ms // 1000 % 60:02d},{ms % 1000:03d}"


block = st.tuples(
    st.sampled_from(["1", " 7 ", "x", ""]),
    st.integers(min_value=0, max_value=90_000_000), st.integers(min_value=0, max_value=5000),
    st.sampled_from([" --> ", " -> "]),
    st.lists(st.text(alphabet="ab <i>/-é", max_size=8), max_size=3))
