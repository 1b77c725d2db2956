"""Base forms, phrases, parts of speech and video vocabulary against plain-Python versions of their rules."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
import regex

from lexiclip.functions.text import tokens as text_tokens
from lexiclip.operators.lexicon import token_stream
from lexiclip.sources.tables import read_table

TOKEN = regex.compile(r"[\p{L}\p{N}]+")
IRREGULAR = {f: base for forms, base in (
    ("am are is was were been", "be"), ("has had", "have"), ("did done", "do"), ("went gone", "go"), ("got gotten", "get"),
    ("gave given", "give"), ("knew known", "know"), ("said", "say"), ("made", "make"), ("took taken", "take"), ("came", "come"),
    ("saw seen", "see"), ("ran", "run")) for f in forms.split()}
CODES = {"n": "n", "v": "v", "a": "a", "r": "r", "prep": "p", "conj": "c", "pron": "m", "det": "d", "interj": "i", "N/A": None}


def plain_base(lemma, lang, known):
    tries = [lemma]
    if lang == "en":
        tries = [IRREGULAR.get(lemma), lemma]
        for ending, new in (("s", ""), ("es", ""), ("ies", "y"), ("ied", "y")):
            if lemma.endswith(ending):
                tries.append(lemma[: -len(ending)] + new)
        for ending in ("ed", "ing"):
            stem = lemma[: -len(ending)]
            if lemma.endswith(ending):
                tries += [stem + "e", stem] + ([stem[:-1]] if len(stem) > 1 and stem[-1] == stem[-2] else [])
    return next((t for t in tries if (t, lang) in known), lemma)


class Plain:
    """The tables as plain rows, with every token and its base."""

    def __init__(self, segments, units, videos):
        self.segments, self.units, self.uid = segments, units, {v.id: v.video_uid for v in videos}
        self.known = {(u.label.lower(), u.lang) for u in units if u.kind == "word_sense"}
        self.tokens = {}
        for s in segments:
            lang = (s.lang or "en").lower()
            self.tokens[s.id] = [(m.start(), m.end(), m[0].lower(), lang, plain_base(m[0].lower(), lang, self.known))
                                 for m in TOKEN.finditer(s.text or "")]

    def phrases(self):
        labels, out = defaultdict(set), set()
        for u in self.units:
            words = tuple(w.lower() for w in TOKEN.findall(u.label)) if u.kind == "phrase_sense" else ()
            if len(words) > 1:
                labels[u.lang].add(words)
        for sid, own in self.tokens.items():
            for words, i in product(labels[own[0][3]] if own else (), range(len(own))):
                part = own[i: i + len(words)]
                if len(part) == len(words) and all(w in (t[2], t[4]) for w, t in zip(words, part)):
                    out.add((sid, part[0][0], part[-1][1], " ".join(words), part[0][3], len(words)))
        return out


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """A small dataset made up for the test, with idioms and inflected forms."""
    root = str(tmp_path_factory.mktemp("made"))
    draw = np.random.default_rng(2)
    words = "get got getting give gave up run running out of the big picture pictures stop stopped be is are ams am bus es ed ing s".split()
    lines = [" ".join(draw.choice(words, int(draw.integers(0, 25)))) for _ in range(300)]
    lines += ["He GAVE up, and we're running out-of time: the bigger picture!", None, "", "été en été", "x" * 5000 + " give up"]
    langs = ["en"] * 8 + [None, "EN", "fr"]
    videos = [(k, f"uid{k % 3}") for k in range(5)]
    segments = [(i, i % 6, i, float(i % 97), 0.0, t, langs[i % len(langs)]) for i, t in enumerate(lines)]
    senses = [(w, k, pos) for w in ("get", "give", "run", "be", "am", "stop", "Picture", "big", "up", "out", "the", "of", "", "bus")
              for k, pos in enumerate(draw.choice(["n", "v", "a", "prep", "N/A"], int(draw.integers(1, 3))))]
    phrases = ["give up", "Gave Up", "run out of", "get out", "out of the big picture", "be the", "am up", "single", "the-big", "are up",
               "run out of", "getting given up the bus", "en été", "up the up the up"]
    units = [("word_sense", w, "fr" if k == 7 else "en", p, "pending" if k == 1 else "active") for w, k, p in senses]
    units += [("phrase_sense", p, "fr" if "été" in p else "en", None, "active") for p in phrases]
    spark.createDataFrame(videos, "id long, video_uid string").write.parquet(f"{root}/videos.parquet")
    spark.createDataFrame(segments, "id long, video_id long, segment_index int, t_start double, t_end double, text string, lang string"
                          ).write.parquet(f"{root}/segments.parquet")
    spark.createDataFrame([(i, *u) for i, u in enumerate(units)], "id long, kind string, label string, lang string, pos string, status string"
                          ).write.parquet(f"{root}/fine_units.parquet")
    return root


@pytest.fixture(params=["made", "sf0.001", "odd"])
def root(request, data_dir):
    return request.getfixturevalue("made") if request.param == "made" else f"{data_dir}/{request.param}"


def plain(spark, root):
    return Plain(*[spark.read.parquet(f"{root}/{name}.parquet").collect() for name in ("segments", "fine_units", "videos")])


def test_tokens_of_a_label_are_those_of_text(spark):
    assert spark.createDataFrame([("Out-of  the_blue's",)], "t string").select(text_tokens("t")).first()[0] == ["Out", "of", "the", "blue", "s"]


def test_whole_texts_are_dealt_out_not_their_tokens(spark, root):
    plan = token_stream(read_table(spark, root, "segments"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
