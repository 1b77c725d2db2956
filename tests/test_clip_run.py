"""The splitting job with a model's scenes, against a plain-Python version of its rules."""

import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from sqlcheck import rows
from lexiclip.functions.modeljson import scene_list


def usable(reply):
    """The scenes of a reply, or None."""
    start, end = (reply or "").find("{"), (reply or "").rfind("}")
    try:
        found = json.loads(reply[start:end + 1])["scenes"]
        good = isinstance(found, list) and all(
            type(s[k]) in kinds for s in found
            for k, kinds in (("start", (int, float)), ("end", (int, float)), ("title", (str,)), ("summary", (str,))))
    except (ValueError, KeyError, TypeError):
        return None
    return found if good else None


def test_only_complete_scenes_are_used(spark):
    scene = {"start": 1, "end": 2.5, "title": "a", "summary": "b"}
    cases = [([scene], 1), ([], 0), ([scene, {**scene, "start": "1"}], None), ([scene, {**scene, "title": None}], None),
             ([{"start": 1, "end": 2, "title": "a"}], None), (["x"], None), ({"0": scene}, None), (None, None)]
    texts = [(k, json.dumps({"scenes": s})) for k, (s, _) in enumerate(cases)] + [(8, '{"scenes": ['), (9, None), (10, "[]")]
    got = dict(rows(spark.createDataFrame(texts, "k int, t string").select("k", scene_list(F.col("t")))))
    assert [None if got[k] is None else len(got[k]) for k in range(11)] == [n for _, n in cases] + [None] * 3
