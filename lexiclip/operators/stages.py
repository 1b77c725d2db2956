"""Caller-supplied functions run as distributed stages.

A media stage (a transcriber, a transcoder) or an annotator is a Python
function of one row.  It runs inside ``mapInPandas`` tasks, so the table is
spread over the cluster and the partition count bounds how many calls run at
once.  Failures come back as rows, never as a failed job:

* media stages retry a :class:`ServiceError` up to ``attempts`` times in all,
  waiting ``base_delay * 2**(n-1)`` seconds before attempt ``n + 1``; any
  other error is recorded at once;
* annotators run phrase kinds before word kinds; a :class:`ModelError`
  empties that segment and kind only, any other error the whole segment.

Spark may run a task more than once (a lost executor, speculation, a batch that
is replayed).  :func:`journalled` writes each answer down as it comes, so that a
repeated call finds it instead of reaching the service again.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclip.sources.files import read_file, replace_file


class ServiceError(Exception):
    """A transient failure of an external service: worth another attempt."""


class ModelError(Exception):
    """A failure of the annotation model for one segment and kind."""


class RecordedError(Exception):
    """Any other failure of a call, by its original kind and message."""


def _told(exc: Exception) -> str:
    return str(exc) if isinstance(exc, RecordedError) else f"{type(exc).__name__}: {exc}"


# ---------------------------------------------------------------- media stages

MEDIA_RESULT = ("status string, attempts int, output string, error string")


def _run_with_retries(fn: Callable[[dict], str], row: dict, attempts: int,
                      base_delay: float, sleep: Callable[[float], None]):
    for n in range(1, attempts + 1):
        try:
            return "success", n, fn({**row, "attempt": n}), None
        except ServiceError as exc:
            if n == attempts:
                return "failed", n, None, _told(exc)
            sleep(base_delay * 2 ** (n - 1))
        except Exception as exc:  # recorded as the row's outcome, not retried
            return "failed", n, None, _told(exc)
    return "failed", 0, None, "no attempt"


def journalled(fn: Callable[[dict], str], folder: str, key: Sequence[str]) -> Callable[[dict], str]:
    """``fn`` with a journal of its answers under ``folder``, a shared one.

    An answer belongs to the ``key`` columns of the row and to the attempt.  A call
    whose answer is in the journal returns it, or fails with the same message and
    kind of error, without calling ``fn``.
    """
    def call(row: dict) -> str:
        name = json.dumps([*[str(row[k]) for k in key], row["attempt"]])
        path = f"{folder}/{hashlib.sha256(name.encode()).hexdigest()}.json"
        answer = read_file(path)
        if answer is None:
            try:
                answer = {"output": fn(row)}
            except ServiceError as exc:
                answer = {"busy": str(exc)}
            except Exception as exc:  # recorded as this attempt's answer
                answer = {"error": f"{type(exc).__name__}: {exc}"}
            replace_file(path, json.dumps(answer).encode())
        else:
            answer = json.loads(answer)
        if "busy" in answer:
            raise ServiceError(answer["busy"])
        if "error" in answer:
            raise RecordedError(answer["error"])
        return answer["output"]
    return call


def media_stage(objects: DataFrame, fn: Callable[[dict], str], key: Sequence[str],
                attempts: int = 3, base_delay: float = 1.0, partitions: int | None = None,
                sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Apply ``fn`` to every row of ``objects``.

    ``fn`` gets the row as a dict plus ``attempt`` (1 for the first call).
    Returns ``key`` columns plus ``status`` (success or failed), ``attempts``,
    ``output`` (the function's text result) and ``error``.  ``partitions``
    sets the number of concurrent tasks (and so of calls in flight).
    """
    key = list(key)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in objects.schema.fields if f.name in key)
    schema = f"{schema}, {MEDIA_RESULT}"
    cols = objects.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf[cols].to_dict("records"):
                status, n, output, error = _run_with_retries(fn, row, attempts, base_delay, sleep)
                out.append({**{k: row[k] for k in key}, "status": status, "attempts": n,
                            "output": output, "error": error})
            if out:
                yield pd.DataFrame(out, columns=[*key, "status", "attempts", "output", "error"]) \
                    .astype({"attempts": "Int32", "output": "object", "error": "object"})

    spread = objects.repartition(partitions) if partitions else objects
    return spread.mapInPandas(run, schema)


# ---------------------------------------------------------------- annotators

@dataclass(frozen=True)
class Annotator:
    """One annotation kind: ``fn(segment, candidates) -> list of annotation
    dicts`` with the keys of :data:`ANNOTATION_KEYS`."""
    kind: str
    fn: Callable[[dict, list], list]


ANNOTATION_KEYS = ("fine_id", "span_start", "span_end", "rationale",
                   "visual_comprehensibility", "textual_comprehensibility", "score")
KIND_ORDER = {"phrase": 0, "word": 1}

ANNOTATION_RESULT = (
    "video_id long, segment_index int, kind string, outcome string, fine_id long, "
    "span_start int, span_end int, rationale string, visual_comprehensibility double, "
    "textual_comprehensibility double, score double, error string")


# Explicit nullable dtypes, so an all-NULL column of a batch keeps its type.
ANNOTATION_DTYPES = {"video_id": "Int64", "segment_index": "Int32", "kind": "object",
                     "outcome": "object", "fine_id": "Int64", "span_start": "Int32",
                     "span_end": "Int32", "rationale": "object",
                     "visual_comprehensibility": "Float64",
                     "textual_comprehensibility": "Float64", "score": "Float64",
                     "error": "object"}


def _annotate_segment(seg: dict, candidates: list, annotators: Sequence[Annotator]) -> list:
    rows, base = [], {"video_id": seg["video_id"], "segment_index": seg["segment_index"]}
    for ann in sorted(annotators, key=lambda a: KIND_ORDER.get(a.kind, 9)):
        try:
            found = ann.fn(seg, [c for c in candidates if c.get("kind") == ann.kind])
        except ModelError as exc:
            rows.append({**base, "kind": ann.kind, "outcome": "model_error",
                         "error": f"{type(exc).__name__}: {exc}"})
            continue
        except Exception as exc:  # any other failure empties the whole segment
            return [{**base, "kind": ann.kind, "outcome": "segment_error",
                     "error": f"{type(exc).__name__}: {exc}"}]
        rows.extend({**base, "kind": ann.kind, "outcome": "annotation",
                     **{k: a.get(k) for k in ANNOTATION_KEYS}} for a in found)
    return rows


def annotate_segments(segments: DataFrame, candidates: DataFrame,
                      annotators: Sequence[Annotator]) -> DataFrame:
    """Run every annotator on every segment.

    ``segments``: ``video_id, segment_index, t_start, t_end, text, lang``.
    ``candidates``: ``video_id, segment_index, kind, fine_id, label, pos,
    definition, span_start, span_end`` (the lexicon senses met in the
    segment; joined to it first, so each task gets its segments with their
    candidates and no lexicon lookup runs inside Python).

    Returns one row per annotation (``outcome = 'annotation'``) and one row per
    failure (``model_error`` or ``segment_error``, with the message).
    """
    cand = (candidates.groupBy("video_id", "segment_index")
            .agg(F.collect_list(F.struct("kind", "fine_id", "label", "pos", "definition",
                                         "span_start", "span_end")).alias("candidates")))
    rows = segments.join(cand, ["video_id", "segment_index"], "left")
    names = [c.split()[0] for c in ANNOTATION_RESULT.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                cands = rec.pop("candidates")
                cands = [] if cands is None else [dict(c) for c in cands]
                out.extend(_annotate_segment(rec, cands, annotators))
            if out:
                yield pd.DataFrame(out, columns=names).astype(ANNOTATION_DTYPES)

    return rows.mapInPandas(run, ANNOTATION_RESULT)


# ---------------------------------------------------------------- context modes

# Annotation modes, in the order they are tried, with their detection method.
MODES = (("video_and_text", "llm_video"), ("text_only", "llm_text"),
         ("no_shared_context", "llm_nocache"))


def annotation_method(attempts: DataFrame) -> DataFrame:
    """Per video, the first mode that worked and its detection method.

    ``attempts``: ``video_uid, mode, ok``.  A video without a working video
    or text mode falls back to ``no_shared_context``, which needs nothing
    shared and so always works.
    """
    priority = F.create_map(*[F.lit(x) for i, (m, _) in enumerate(MODES) for x in (m, i)])
    method = F.create_map(*[F.lit(x) for m, d in MODES for x in (m, d)])
    best = (attempts.where(F.col("ok"))
            .groupBy("video_uid")
            .agg(F.min_by("mode", F.element_at(priority, F.col("mode"))).alias("_mode")))
    videos = attempts.select("video_uid").distinct()
    mode = F.coalesce(F.col("_mode"), F.lit(MODES[-1][0]))
    return (videos.join(best, "video_uid", "left")
            .select("video_uid", mode.alias("mode"),
                    F.element_at(method, mode).alias("detection_method")))


def json_text(value) -> str:
    """A JSON text of a stage's result, as stored in ``output``."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True)
