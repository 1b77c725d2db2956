"""Mentions, candidate senses, gaps and the sense choice against plain-Python
versions of their rules."""

import pytest
import regex

from lexiclip.plans import lexicon

TOKEN = regex.compile(r"[\p{L}\p{N}]+")
WS = "\t\n\x0b\x0c\r \x85\xa0          " \
     "      　"
POS = {"n": "n", "v": "v", "a": "a", "r": "r", "prep": "p", "conj": "c", "pron": "m",
       "det": "d", "interj": "i"}


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def load(spark, root):
    segs = spark.read.parquet(f"{root}/segments.parquet").collect()
    units = spark.read.parquet(f"{root}/fine_units.parquet").collect()
    words = []
    for s in segs:
        lang = (s.lang or "en").lower()
        for m in TOKEN.finditer(s.text or ""):
            words.append((s.id, m.start(), m.end(), m.group().lower(), lang))
    labels = set()
    for u in units:
        if u.kind == "phrase_sense":
            parts = u.label.lower().split(" ")
            if len(parts) == 2:
                labels.add((parts[0], parts[1], u.lang))
    by_seg = {}
    for w in words:
        by_seg.setdefault(w[0], []).append(w)
    phrases = []
    for sid, toks in by_seg.items():
        toks.sort(key=lambda t: t[1])
        for a, b in zip(toks, toks[1:]):
            if (a[3], b[3], a[4]) in labels:
                phrases.append((sid, a[1], b[2], f"{a[3]} {b[3]}", a[4]))
    return segs, units, words, phrases


def candidates(units, terms, kind, cap=None):
    out = []
    for lemma, lang in terms:
        hits = sorted((u for u in units if u.kind == kind and u.status == "active"
                       and u.label.lower() == lemma and u.lang == lang), key=lambda u: u.id)
        out += [(lemma, lang, u) for u in (hits[:cap] if cap else hits)]
    return out


def test_mentions(spark, root):
    _, _, words, phrases = load(spark, root)
    assert sorted(tuple(r) for r in lexicon.word_mentions(spark, root).collect()) == \
        sorted(words)
    assert sorted(tuple(r) for r in lexicon.phrase_mentions(spark, root).collect()) == \
        sorted(phrases)


def test_candidates_gaps_and_choice(spark, root):
    segs, units, words, phrases = load(spark, root)
    wc = candidates(units, {(w[3], w[4]) for w in words}, "word_sense", cap=50)
    pc = candidates(units, {(p[3], p[4]) for p in phrases}, "phrase_sense")
    assert sorted(tuple(r) for r in lexicon.word_sense_candidates(spark, root).collect()) == \
        sorted((lemma, lang, u.id, u.label, u.pos, u["def"]) for lemma, lang, u in wc)
    assert sorted(tuple(r) for r in lexicon.phrase_sense_candidates(spark, root).collect()) == \
        sorted((lemma, lang, u.id, u.label, u["def"]) for lemma, lang, u in pc)

    seg = {s.id: s for s in segs}
    have_w = {(lemma, lang) for lemma, lang, _ in wc}
    have_p = {(lemma, lang) for lemma, lang, _ in pc}
    gaps = [(m[0], m[1], kind, seg[m[0]].video_id, seg[m[0]].segment_index, m[3], m[4],
             seg[m[0]].text)
            for kind, ms, have in (("word", words, have_w), ("phrase", phrases, have_p))
            for m in ms if (m[3], m[4]) not in have]
    assert sorted(tuple(r) for r in lexicon.unmatched_terms(spark, root).collect()) == \
        sorted(gaps)

    cands = {}
    for kind, cs in (("word", wc), ("phrase", pc)):
        for lemma, lang, u in cs:
            cands.setdefault((kind, lemma, lang), []).append(u)
    want = []
    for kind, ms in (("word", words), ("phrase", phrases)):
        for sid, start, end, lemma, lang in ms:
            options = cands.get((kind, lemma, lang))
            if not options:
                continue
            text_tokens = {t.lower() for t in TOKEN.findall(seg[sid].text or "")}
            best = None
            for u in options:
                d = {t.lower() for t in TOKEN.findall(u["def"] or "")}
                score = (len(d & text_tokens), -u.id)
                if best is None or score > best[0]:
                    best = (score, u, d)
            (overlap, _), u, d = best
            want.append((sid, start, end, kind, u.id, overlap,
                         overlap / len(d) if d else 0.0, 0.0,
                         (seg[sid].text or "").strip(WS)[:80]))
    got = [tuple(r) for r in lexicon.choose_sense(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
