"""Stages replayed from recorded answers, against plain-Python versions of their rules."""

import duckdb
import pytest

from sqlcheck import rows
from lexiclip.plans import stages, streams

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
def test_media_stages_follow_the_recorded_calls(spark, data_dir, folder):
    root, calls, want = f"{data_dir}/{folder}", {}, []
    for uid, stage, n, answer, output in duckdb.sql(
            f"SELECT video_uid, stage, call_no, answer, output FROM '{root}/stage_calls.parquet'").fetchall():
        calls[uid, stage, n] = answer, output
    for (uid,) in duckdb.sql(f"SELECT video_uid FROM '{root}/videos.parquet'").fetchall():
        for stage in stages.MEDIA_STAGES:
            n, (answer, output) = next(
                (n, a) for n in (1, 2, 3)
                if (a := calls.get((uid, stage, n), ("service_error", None)))[0] != "service_error" or n == 3)
            want.append((uid, stage, "success" if answer == "ok" else "failed", n, repr(output if answer == "ok" else None)))
    got = [(*r[:4], repr(r[4])) for r in rows(stages.media_stage(spark, root)
                                              .select("video_uid", "stage", "status", "attempts", "output"))]
    assert {w[2] for w in want} == {"success", "failed"} and sorted(got) == sorted(want)


@FOLDERS
def test_annotators_follow_the_recorded_replies(spark, data_dir, folder):
    root, replies, want = f"{data_dir}/{folder}", {}, []
    for video, index, kind, failure, found in duckdb.sql(f"""
            SELECT video_id, segment_index, kind, error_type, [[a.fine_id, a.span.start, a.span."end"] for a in annotations]
            FROM '{root}/annotator_replies.parquet' r JOIN '{root}/segments.parquet' s ON s.id = r.segment_id""").fetchall():
        replies.setdefault((video, index), {})[kind] = failure, found or []
    for key, kinds in replies.items():
        own = []
        for kind in ("phrase", "word"):
            failure, found = kinds.get(kind, (None, []))
            if failure == "other":
                own = [(*key, kind, "segment_error", None, None, None)]
                break
            own += [(*key, kind, "model_error", None, None, None)] if failure else \
                [(*key, kind, "annotation", *a) for a in found]
        want += own
    got = rows(stages.annotate_segments(spark, root)
               .select("video_id", "segment_index", "kind", "outcome", "fine_id", "span_start", "span_end"))
    assert want and sorted(map(repr, got)) == sorted(map(repr, want))


def test_recorded_results_close_jobs(spark, data_dir):
    got = streams.job_state_stream(spark, f"{data_dir}/sf0.001")
    closed = {kind: after for kind, after in rows(got.where("decision = 'close'").select("event_kind", "status_after").distinct())}
    assert closed == {"success": "done", "failure": "error"}
