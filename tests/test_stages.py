from lexiclip.operators import segments as segment_operators
from lexiclip.operators import stages as X
from lexiclip.operators.lexicon import create_units


def test_media_stage_retries_service_errors_only(spark):
    waits = []

    def fn(row):
        # Made up for the test: a flaky service and a broken input.
        if row["name"] == "flaky" and row["attempt"] < 3:
            raise X.ServiceError("busy")
        if row["name"] == "down":
            raise X.ServiceError("unavailable")
        if row["name"] == "bad":
            raise ValueError("unreadable input")
        return X.json_text({"ok": row["name"]})

    objects = spark.createDataFrame([(1, "fine"), (2, "flaky"), (3, "down"), (4, "bad")],
                                    "id long, name string")
    got = {r.id: r for r in X.media_stage(objects, fn, key=["id"], attempts=3, base_delay=0.0,
                                          partitions=2, sleep=waits.append).collect()}
    assert (got[1].status, got[1].attempts, got[1].output) == ("success", 1, '{"ok": "fine"}')
    assert (got[2].status, got[2].attempts) == ("success", 3)
    assert (got[3].status, got[3].attempts) == ("failed", 3)
    assert got[3].error == "ServiceError: unavailable"
    assert (got[4].status, got[4].attempts, got[4].error) == \
        ("failed", 1, "ValueError: unreadable input")


def test_annotators_isolate_failures(spark):
    def phrases(seg, cands):
        if seg["text"] == "model fails":
            raise X.ModelError("timeout")
        return [{"fine_id": c["fine_id"], "span_start": c["span_start"],
                 "span_end": c["span_end"], "rationale": "phrase"} for c in cands]

    def words(seg, cands):
        if seg["text"] == "all fails":
            raise RuntimeError("broken")
        return [{"fine_id": c["fine_id"], "span_start": c["span_start"],
                 "span_end": c["span_end"], "rationale": "word"} for c in cands]

    segments = spark.createDataFrame(
        [(1, 0, 0.0, 1.0, "give up now", "en"), (1, 1, 1.0, 2.0, "model fails", "en"),
         (1, 2, 2.0, 3.0, "all fails", "en")],
        "video_id long, segment_index int, t_start double, t_end double, text string, "
        "lang string")
    cands = spark.createDataFrame(
        [(1, 0, "phrase", 10, "give up", None, "stop", 0, 7),
         (1, 0, "word", 20, "now", "r", "at present", 8, 11),
         (1, 1, "word", 21, "model", "n", "a copy", 0, 5),
         (1, 2, "phrase", 11, "all fails", None, "x", 0, 9)],
        "video_id long, segment_index int, kind string, fine_id long, label string, "
        "pos string, definition string, span_start int, span_end int")
    got = sorted((r.segment_index, r.kind, r.outcome, r.fine_id)
                 for r in X.annotate_segments(segments, cands, [X.Annotator("word", words),
                                                                X.Annotator("phrase", phrases)])
                 .collect())
    assert got == [(0, "phrase", "annotation", 10), (0, "word", "annotation", 20),
                   (1, "phrase", "model_error", None), (1, "word", "annotation", 21),
                   (2, "word", "segment_error", None)]


def test_annotation_method_prefers_video_then_text(spark):
    attempts = spark.createDataFrame(
        [("a", "video_and_text", True), ("a", "text_only", True),
         ("b", "video_and_text", False), ("b", "text_only", True),
         ("c", "video_and_text", False), ("c", "text_only", False)],
        "video_uid string, mode string, ok boolean")
    got = {r.video_uid: (r.mode, r.detection_method)
           for r in X.annotation_method(attempts).collect()}
    assert got == {"a": ("video_and_text", "llm_video"), "b": ("text_only", "llm_text"),
                   "c": ("no_shared_context", "llm_nocache")}


def test_create_units_gets_or_creates_by_key(spark):
    from lexiclip.schemas import TABLES
    lexicon = spark.createDataFrame(
        [(1, "phrase_sense", "give up", "en", None, "to stop trying", "{}", "pending",
          "m:give up:def_74fe4a70")], TABLES["fine_units"])
    proposals = spark.createDataFrame(
        [(1, "m", "give up", "phrase_sense", None, "to stop trying", "en", "v1"),
         (2, "m", "Give up", "phrase_sense", None, "to stop trying", "en", "v1"),
         (4, "m", "run", "word_sense", "v", "to move fast", "en", "v2"),
         (3, "m", "run", "word_sense", "verb", "to move fast", "en", "v1")],
        "id long, model string, lemma string, kind string, pos string, definition string, "
        "lang string, video_uid string")
    got = {r.external_key: r for r in create_units(lexicon, proposals, "2025-07-01T00:00:00Z",
                                                   2).collect()}
    run_key = [k for k in got if k.startswith("m:run:def_")]
    assert len(got) == 3 and len(run_key) == 1
    assert got["m:give up:def_74fe4a70"].id == 1 and not got["m:give up:def_74fe4a70"].is_new
    assert got["m:Give up:def_74fe4a70"].is_new  # keys are case-sensitive
    run = got[run_key[0]]
    assert run.is_new and run.status == "pending" and run.id >= 2
    # The first proposal of a key (by video uid) supplies the new unit's fields.
    assert '"video_uid":"v1"' in run.meta and '"created_by":"m"' in run.meta
    assert run.pos == "verb"


def test_context_of_segments_in_a_long_video(spark, monkeypatch):
    rows = [(k * 7 % 101, 1, k * 7 % 101 * 3, None if k == 5 else f"t{k * 7 % 101}") for k in range(101)] + [(500, 2, 0, "alone")]
    segments = spark.createDataFrame(rows, "id long, video_id long, segment_index int, text string")
    text = {r[0]: r[3] for r in rows}
    for block in (1024, 8):
        monkeypatch.setattr(segment_operators, "CONTEXT_BLOCK", block)
        got = {r.id: r.context for r in segment_operators.with_context(segments, 3).collect()}
        assert got == {i: "\n".join(t for k in range(i - 3, i + 4) if (t := text.get(k)) is not None) for i in range(101)} | {500: "alone"}
