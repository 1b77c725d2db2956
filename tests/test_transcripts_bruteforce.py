"""Recognition documents into segments, against plain-Python versions of the rules."""

import json
import math

import pytest

from lexiclip.plans import transcripts as T

WS = "\t\n\x0b\x0c\r \x85\xa0          " \
     "      　"


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def number(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str):
        try:
            return float(x.strip(WS))
        except ValueError:
            return None
    return None


def flatten(output):
    """(reason, rows) of one document."""
    try:
        doc = json.loads(output)
    except ValueError:
        return "not_json", []
    if not isinstance(doc, dict):
        return "not_json", []
    if "segments" not in doc:
        return None, []
    segs = doc["segments"]
    if not isinstance(segs, list) or not segs:
        return "empty", []
    if any(not isinstance(s, dict) or any(k not in s for k in ("start", "end", "text"))
           for s in segs):
        return "missing_field", []
    if any(number(s["start"]) is None or number(s["end"]) is None for s in segs):
        return "bad_number", []
    rows = []
    for i, s in enumerate(segs):
        text = s["text"] if isinstance(s["text"], str) else json.dumps(s["text"])
        lang = s.get("language")
        rows.append((i, number(s["start"]), number(s["end"]), text.strip(WS),
                     lang if isinstance(lang, str) else "en", s.get("speaker"),
                     number(s.get("confidence")) if s.get("confidence") is not None else None))
    return None, rows


def norm(t):
    return tuple(round(x, 9) if isinstance(x, float) and not math.isnan(x) else x for x in t)


def test_document_load(spark, root):
    docs = {}
    for r in spark.read.parquet(f"{root}/asr_documents.parquet").collect():
        key = (r.video_uid, r.output)
        docs[key] = min(docs.get(key, r.produced_at), r.produced_at)
    want = []
    for (uid, output), produced in docs.items():
        why, rows = flatten(output)
        if why:
            want.append((uid, produced, None, None, None, None, None, None, None, why))
        want += [(uid, produced, *row, None) for row in rows]
    got = [norm(tuple(r)) for r in T.asr_document_load(spark, root).collect()]
    assert sorted(got, key=repr) == sorted((norm(w) for w in want), key=repr)


def test_transcript_load_outcomes(spark, root):
    videos = {r.video_uid for r in spark.read.parquet(f"{root}/videos.parquet").collect()}
    latest = {}
    rejected_only = {}
    for r in spark.read.parquet(f"{root}/asr_documents.parquet").collect():
        why, rows = flatten(r.output)
        rejected_only.setdefault(r.video_uid, True)
        if why is None:
            rejected_only[r.video_uid] = False
            cur = latest.get(r.video_uid)
            if cur is None or (r.produced_at, r.output) > (cur[0], cur[1]):
                latest[r.video_uid] = (r.produced_at, r.output, rows)
    want = []
    for uid in rejected_only:
        if uid not in videos:
            want.append((uid, "unknown_video", 0, None))
        elif rejected_only[uid]:
            want.append((uid, "rejected", 0, None))
        else:
            rows = latest[uid][2]
            want.append((uid, "loaded", len(rows), rows[-1][2] if rows else 0.0))
    got = [tuple(r) for r in T.transcript_load(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_segment_upsert(spark, root):
    import datetime as dt
    vid = {}
    for v in spark.read.parquet(f"{root}/videos.parquet").collect():
        vid[v.video_uid] = min(vid.get(v.video_uid, v.id), v.id)
    latest = {}
    for r in spark.read.parquet(f"{root}/asr_documents.parquet").collect():
        why, rows = flatten(r.output)
        if why is None:
            cur = latest.get(r.video_uid)
            if cur is None or (r.produced_at, r.output) > (cur[0], cur[1]):
                latest[r.video_uid] = (r.produced_at, r.output, rows)
    batch = {}
    for uid, (_, _, rows) in latest.items():
        if uid not in vid:
            continue
        for i, a, b, text, lang, speaker, _ in rows:
            key = (vid[uid], a, text)
            if key not in batch:
                batch[key] = {"first": i, "lang": lang, "speaker": speaker, "last": i, "t_end": b}
            else:
                k = batch[key]
                if i < k["first"]:
                    k.update(first=i, lang=lang, speaker=speaker)
                if i > k["last"]:
                    k.update(last=i, t_end=b)
    now = dt.datetime(2025, 7, 1)
    want, stored_keys = {}, set()
    for s in spark.read.parquet(f"{root}/segments.parquet").collect():
        key = (s.video_id, s.t_start, s.text)
        stored_keys.add(key)
        if key in batch:
            want[key] = (batch[key]["t_end"], s.lang, s.speaker, now, s.id)
        else:
            want[key] = (s.t_end, s.lang, s.speaker, s.updated_at, s.id)
    for key, k in batch.items():
        if key not in stored_keys:
            want[key] = (k["t_end"], k["lang"], k["speaker"], now, None)
    got = {(r.video_id, r.t_start, r.text): (r.t_end, r.lang, r.speaker, r.updated_at, r.id)
           for r in T.segment_upsert(spark, root).collect()}
    assert len(got) == len(want)
    for key, w in want.items():
        g = got[key]
        assert g[:4] == w[:4], key
        if w[4] is not None:
            assert g[4] == w[4]
    new_ids = [got[k][4] for k in want if want[k][4] is None]
    assert len(set(new_ids)) == len(new_ids)
    assert not set(new_ids) & {w[4] for w in want.values() if w[4] is not None}
