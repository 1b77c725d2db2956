"""Reviews, roll-ups, notices and the difficulty model against plain-Python versions of their rules."""

import base64
import binascii
import json
import math
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest

from lexiclip.plans import analytics, lexicon, model, review, transcripts

WS = r"[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def rows(spark, root):
    held = {}

    def read(name):
        if name not in held:
            held[name] = spark.read.parquet(f"{root}/{name}.parquet").collect()
        return held[name]
    return read


def got(df):
    return sorted(map(tuple, df.collect()), key=repr)


def span(o):
    s = o.evidence.span
    return (None, None) if s is None else (s.start, s.end)


def number(x):
    return None if x is None or math.isnan(x) else x


def test_unit_examples(spark, root, rows):
    units, segments = {u.id: u for u in rows("fine_units")}, {s.id: s for s in rows("segments")}
    uid, best = {v.id: v.video_uid for v in rows("videos")}, {}
    for o in rows("occurrences"):
        if o.fine_id in units and o.segment_id in segments and segments[o.segment_id].video_id in uid:
            scores = number(o.evidence.textual_comprehensibility), number(o.evidence.visual_comprehensibility)
            rank = tuple(-math.inf if x is None else x for x in scores)
            if rank >= best.get((o.fine_id, o.segment_id), ((-math.inf,) * 3,))[0][:2] or (o.fine_id, o.segment_id) not in best:
                best[o.fine_id, o.segment_id] = (rank, scores)
    order, want = defaultdict(list), []
    for (unit, sid), (rank, scores) in best.items():
        order[unit].append((-rank[0], -rank[1], sid, scores))
    for unit, own in order.items():
        for place, (_, _, sid, scores) in enumerate(sorted(own), 1):
            s = segments[sid]
            want.append((unit, place, sid, units[unit].label, uid[s.video_id], s.t_start, s.t_end, s.text, *scores))
    assert got(review.unit_examples(spark, root)) == sorted(want, key=repr)


def test_star_audit(spark, root, rows):
    units, segments, videos = {u.id for u in rows("fine_units")}, {s.id: s for s in rows("segments")}, {v.id for v in rows("videos")}
    want = []
    for (sid, unit, (start, end)), n in Counter((o.segment_id, o.fine_id, span(o)) for o in rows("occurrences")).items():
        problems = [("unknown_segment", sid not in segments), ("unknown_unit", unit not in units), ("repeated", n > 1)]
        if sid in segments and (start, end) != (None, None):
            problems.append(("bad_span", start is None or end is None or not 0 <= start < end <= len(segments[sid].text)))
        want += [(problem, sid, unit, start, end, n) for problem, found in problems if found]
    want += [("unknown_video", s.id, None, None, None, 1) for s in rows("segments") if s.video_id not in videos]
    assert got(review.star_audit(spark, root)) == sorted(want, key=repr)


def test_lexicon_review(spark, root, rows):
    video, uses, active = {s.id: s.video_id for s in rows("segments")}, defaultdict(set), Counter()
    for o in rows("occurrences"):
        uses[o.fine_id].add((o.segment_id, None if o.evidence.span is None else span(o)))
    for u in rows("fine_units"):
        active[u.kind, u.lang, u.label.lower()] += u.status == "active"
    want = [(u.id, u.label, u.kind, u.lang, len(uses[u.id]), len({video[s] for s, _ in uses[u.id] if s in video}),
             active[u.kind, u.lang, u.label.lower()]) for u in rows("fine_units") if u.status == "pending"]
    assert got(review.lexicon_review(spark, root)) == sorted(want, key=repr)


def payload(message):
    try:
        return base64.b64decode(message.data, validate=True).decode("utf-8", "replace")
    except (binascii.Error, TypeError, AttributeError):
        return None


def fields(message):
    try:
        value = json.loads(payload(message))
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def plain_uid(name):
    part = name.split("/")
    candidate = part[1] if part[0] == "uploads" and len(part) > 1 else name.replace("/", "-")
    bare = candidate.replace("urn:", "").replace("uuid:", "").strip("{}").replace("-", "")
    return candidate if re.fullmatch("[0-9a-fA-F]{32}", bare) else str(uuid.uuid5(uuid.NAMESPACE_URL, name))


def plain_push(row):
    if row.message is None or row.message.data is None:
        return ("no_message",)
    value = fields(row.message)
    if value is None:
        return ("bad_data",)
    if not value.get("bucket"):
        return ("missing_bucket",)
    if not value.get("name"):
        return ("missing_name",)
    time = value.get("timeCreated", "2025-07-01T00:00:00Z")
    if not re.fullmatch(r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?(Z|[+-]\d\d:?\d\d)?", str(time)):
        return ("bad_time",)
    return (None, value["bucket"], value["name"], value.get("etag", ""), value.get("generation", ""), plain_uid(value["name"]))


def test_video_trace(spark, root, rows):
    count = defaultdict(Counter)
    versions, documents = defaultdict(set), defaultdict(set)
    for r in rows("upload_events"):
        told = plain_push(r)
        if told[0] is None:
            count[told[5]]["notices"] += 1
            versions[told[5]].add((told[2], told[3]))
    for j in rows("ingest_jobs"):
        count[j.video_uid].update(jobs=1, jobs_done=int(j.status == "done"))
    for d in rows("asr_documents"):
        documents[d.video_uid].add(d.output)
    uid = {v.id: v.video_uid for v in rows("videos")}
    video = {s.id: uid.get(s.video_id) for s in rows("segments")}
    for own in video.values():
        count[own]["segments"] += 1
    for o in rows("occurrences"):
        count[video.get(o.segment_id)]["occurrences"] += 1
    want = []
    for u in {*uid.values(), *count, *documents} - {None}:
        c = count[u] + Counter(versions=len(versions[u]), documents=len(documents[u]))
        steps = (("occurrences", "occurrences"), ("segments", "segments"), ("document", "documents"), ("job", "jobs"), ("notice", "notices"))
        want.append((u, *[c[k] for k in ("notices", "versions", "jobs", "jobs_done", "documents", "segments", "occurrences")],
                     next((step for step, k in steps if c[k]), None)))
    assert got(review.video_trace(spark, root)) == sorted(want, key=repr)


def test_transcripts_by_video(spark, root, rows):
    uid, own = {v.id: v.video_uid for v in rows("videos")}, defaultdict(list)
    for s in rows("segments"):
        own[s.video_id].append(s)
    want = [(s.id, uid[s.video_id], s.text, s.t_start, s.t_end) for s in rows("segments") if s.video_id in uid]
    assert got(analytics.segments_with_video(spark, root)) == sorted(want, key=repr)
    rolled = []
    for video, parts in own.items():
        if video in uid:
            parts.sort(key=lambda s: (s.t_start, s.id))
            texts = [s.text for s in parts if s.text is not None]
            rolled.append((uid[video], " ".join(texts), parts[0].t_start, max(s.t_end for s in parts), len(texts)))
    assert got(analytics.video_rollup(spark, root)) == sorted(rolled, key=repr)
    ends = [(v, max(own[v], key=lambda s: (s.segment_index, s.id)).t_end if own[v] else 0.0) for v in uid]
    assert got(transcripts.transcript_duration(spark, root)) == sorted(ends, key=repr)
    told = {r.video_uid: r.context for r in lexicon.annotation_context(spark, root).collect()}
    assert set(told) == {uid[v] for v, parts in own.items() if parts and v in uid}
    for video, parts in own.items():
        if video in uid and 0 < len(parts) < 200:
            parts.sort(key=lambda s: (s.segment_index, s.id))
            tenth = lambda t: f"{math.floor((round(t * 1000) + 50) / 100) / 10:.1f}"
            assert told[uid[video]] == "\n\n".join(f"Segment #{s.segment_index} ({tenth(s.t_start)}s - {tenth(s.t_end)}s):\n{s.text}" for s in parts)


def solved(features):
    x = np.array([[1.0, f.wpm, f.word_count] for f in features])
    return np.linalg.lstsq(x, np.array([f.difficulty_score for f in features]), rcond=None)[0]


def test_difficulty_model(spark, root):
    features = {f.video_uid: f for f in analytics.difficulty_features(spark, root).collect()}
    side = {r.video_uid: r.split for r in model.train_test_split(spark, root).collect()}
    assert set(side) == set(features) and set(side.values()) == {"train", "test"}
    fit = {r.term: r.coefficient for r in model.difficulty_fit(spark, root).collect()}
    assert [fit[k] for k in ("intercept", "wpm", "word_count")] == pytest.approx(solved(list(features.values())), rel=1e-6)
    b = solved([f for u, f in features.items() if side[u] == "train"])
    error, actual = [], []
    for r in model.difficulty_predict(spark, root).collect():
        f = features[r.video_uid]
        assert (r.split, r.difficulty_score) == (side[r.video_uid], pytest.approx(f.difficulty_score))
        assert r.prediction == pytest.approx(b[0] + b[1] * f.wpm + b[2] * f.word_count, rel=1e-6, abs=1e-8)
        if r.split == "test":
            error.append(r.prediction - f.difficulty_score)
            actual.append(f.difficulty_score)
    mse, r2 = np.mean(np.square(error)), 1 - np.sum(np.square(error)) / np.sum(np.square(actual - np.mean(actual)))
    assert tuple(model.difficulty_evaluate(spark, root).first()) == pytest.approx((mse, r2, len(error)))
    told = {r.statistic: r.value for r in model.difficulty_model(spark, root).collect()}
    assert [told[k] for k in ("intercept", "coef_wpm", "coef_word_count", "mse", "r2", "n_train", "n_test")] == pytest.approx(
        [*b, mse, r2, len(features) - len(error), len(error)], rel=1e-6)
    slope, intercept = np.polyfit([f.wpm for f in features.values()], [f.difficulty_score for f in features.values()], 1)
    assert tuple(model.difficulty_trend(spark, root).first()) == pytest.approx((slope, intercept, len(features)), rel=1e-6)


def test_alerts(spark, root, rows):
    misses = Counter((r.kind, r.lemma) for r in lexicon.unmatched_terms(spark, root).collect())
    alerts = lexicon.alert_outbox(spark, root).collect()
    levels = {"missing_word": "INFO", "missing_phrase": "WARNING", "failure": "ERROR"}
    assert all(a.level == levels[a.category] and isinstance(json.loads(a.context), dict) for a in alerts)
    gaps = Counter((a.category.removeprefix("missing_"), a.subject) for a in alerts if a.category != "failure")
    assert gaps and set(gaps) <= set(misses)
    for a in alerts:
        context = json.loads(a.context)
        assert ("pos" in context) == (a.category == "missing_word") and ("start" in context) == (a.category == "missing_phrase")


def test_difficulty_is_fitted_on_stored_features(spark, data_dir, monkeypatch):
    met = []
    monkeypatch.setattr(model.D, "fit", met.append)
    model.difficulty_fit(spark, f"{data_dir}/sf0.001")
    assert met[0].inputFiles() and all("/features/" in f for f in met[0].inputFiles())
