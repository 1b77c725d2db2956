"""Packing, lexical search and periodic runs against brute force and exact round trips, on small made-up texts."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexiclip.llm import jobs, lexical_search, packing, periodic

DOCS = "doc_id long, text string, length long, rank string"
ODD = [None, "", "   \n\t", "A.", "a  b\n\nc \n d  ", "é   x it's 'S <|endoftext|>", "x" * 50_000, "word " * 20_000, "word " * 20_000]


def made_up(count, seed=0, most=200):
    draw = np.random.default_rng(seed)
    known = ["".join(draw.choice(list("abcdefgio"), int(draw.integers(1, 8)))) for _ in range(300)]
    return [" ".join(known[int(k)] for k in draw.zipf(1.3, int(draw.integers(0, most))) % 300) for _ in range(count)]


def table(spark, texts):
    """Documents with columns whose names clash with results."""
    return spark.createDataFrame([(i, t, 7, "old") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def ranks():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k"


def test_packed_sequences_give_back_all_documents(spark, ranks):
    texts = made_up(300, most=3_000) + ODD
    packed = packing.pack(packing.token_pieces(table(spark, texts), f"{ranks}.tiktoken")).checkpoint()
    full = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed).collect()}
    tokenizer = Tokenizer.from_file(f"{ranks}.json")
    tokenizer.encode_special_tokens = True
    read = {}
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = full[r.sequence_id][r.offset: r.offset + r.length]
        assert ids.tobytes() == r.ids and r.start == len(read.setdefault(r.doc_id, [])) and (r.piece == 0 or r.length == 1024)
        read[r.doc_id] += ids.tolist()
    assert read == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    total = sum(map(len, read.values()))
    assert sum(map(len, full.values())) == total and max(map(len, full.values())) <= 1024
    assert len(full) <= -(-total // 1024) + 2


def test_fullest_combination_equals_brute_force():
    draw = np.random.default_rng(3)
    for _ in range(300):
        counts = Counter(draw.integers(1, 40, int(draw.integers(1, 12))).tolist())
        found, sums = packing.fullest(counts, 50), {0}
        assert not Counter(found) - counts and max(counts) in found
        rest = counts - Counter([max(counts)])
        for n in rest.elements():
            sums |= {s + n for s in sums}
        assert sum(found) == max(s + max(counts) for s in sums if s + max(counts) <= 50)


def test_lengths_outside_a_sequence_are_refused(spark):
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(1, 2000)], "doc_id long, length long"))


def scores(texts, items):
    """The 20 best by the plain formula."""
    terms = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    total, size, holding = sum(map(bool, terms)), sum(map(len, terms)), Counter(w for own in terms for w in set(own))
    weight = {w: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for w, n in holding.items()}
    counts = [Counter(own) for own in terms]
    for item, text in items:
        ranked = []
        for doc, own in enumerate(counts):
            m = 75 + 25 * len(terms[doc]) * total // max(1, size)
            score = sum(weight[w] * (10**9 * own[w] // (1000 * own[w] + 12 * m)) for w in re.findall(r"\w+", text.lower()) if w in own)
            ranked.append((-score, doc))
        yield from ((item, k, doc, -score) for k, (score, doc) in enumerate(sorted(ranked)[:20], 1) if score)


def test_best_documents_equal_brute_force(spark, monkeypatch):
    texts = made_up(700, 1) + made_up(1, 2) * 30 + ODD
    items = [(i, t) for i, t in enumerate(made_up(60, 1, 30) + made_up(2, 2) + ["no such terms", "é word A a a"])]
    benchmark = spark.createDataFrame([*items, items[3], (90, None), (91, "")], "item_id long, text string")
    want = sorted(scores(texts, items))
    for part, bucket, group in ((1000, 256, 50_000), (7, 16, 30)):
        monkeypatch.setattr(lexical_search, "PART", part)
        monkeypatch.setattr(lexical_search, "BUCKET", bucket)
        monkeypatch.setattr(lexical_search, "GROUP", group)
        assert sorted(map(tuple, lexical_search.best_documents(table(spark, texts), benchmark).collect())) == want


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted((start, q, length) for (start, length), q in found.items())


def test_periodic_runs_equal_brute_force(spark):
    draw, texts = np.random.default_rng(5), ODD[:6] + ["word " * 5_000]
    for _ in range(400):
        head, part, tail = (draw.integers(0, 4, int(draw.integers(0, n))) for n in (40, 90, 40))
        texts.append("\n ".join(f"W{x}" for x in np.r_[head, np.resize(part, len(part) * int(draw.integers(1, 9))), tail]))
    got = {r.doc_id: r for r in periodic.find_runs(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        assert [(r.start, r.period, r.length) for r in got[i].runs] == runs
        dropped = {k for start, q, length in runs for k in range(start + q, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_run_digest(spark):
    got = jobs.run_digest(table(spark, ["a b " * 4 + "c c c c c c c c", "x"])).orderBy("doc_id").collect()
    assert tuple(got[0])[1:6] == (2, 0, 8, 2, 4000) and tuple(got[1])[1:6] == (0, None, None, None, None)
    assert got[1].runs_sha256.startswith("e3b0c442") and zlib.crc32(got[1].collapsed_sha256.encode()) == zlib.crc32(
        b"2d711642b726b04401627ca9fbac32f5c8530fb1903cc4db02258717921a4881")


def test_operators_take_empty_tables(spark, ranks):
    docs, items = table(spark, ["x"]).limit(0), spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert packing.pack(packing.token_pieces(docs, f"{ranks}.tiktoken")).count() == 0
    assert periodic.find_runs(docs).count() == 0
    for some in (items, items.limit(0)):
        assert lexical_search.best_documents(docs, some).count() == 0
    assert lexical_search.best_documents(table(spark, ["x"]), items.limit(0)).count() == 0
