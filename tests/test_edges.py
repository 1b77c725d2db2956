"""Cases at the edges of the rules: exact limits, odd replies, long documents, spaces in ids."""

from collections import Counter

from pyspark.sql import functions as F

from lexiclip.functions.modeljson import annotation_list, recover_json
from lexiclip.functions.text import VOWELS
from lexiclip.operators import annotations as N
from lexiclip.operators import ledger as L
from lexiclip.plans import analytics, model
from lexiclip.sources import asr as R


def test_reply_elements_keep_their_json_text(spark):
    # Replies invented for this test.
    reply = 'Sure:\n```json\n{"annotations": ["{\\"a\\": 1}", null, {"a": 1}, 3]}\n``` done ```x```'
    row = (spark.createDataFrame([(reply,)], "r string").select(recover_json(F.col("r")).alias("t"))
                .select(*[c.alias(n) for c, n in zip(annotation_list(F.col("t")), ("ok", "items"))]).first())
    assert row.ok and row["items"] == ['"{\\"a\\": 1}"', "null", '{"a":1}', "3"]


def test_span_end_beyond_any_integer_is_out_of_range(spark):
    note = ('{"segment_index": 0, "fine_id": 1, "span": {"start": 0, "end": %s}, "rationale": "r",'
            ' "visual_comprehensibility": 0.5, "textual_comprehensibility": 0.5}')
    parsed = spark.createDataFrame([("u", "ok", note % end) for end in ("3", "9999999999", "9" * 30)],
                                   "video_uid string, outcome string, annotation string")
    segments = spark.createDataFrame([(5, 1, 0, "text")], "id long, video_id long, segment_index int, text string")
    videos = spark.createDataFrame([(1, "u")], "id long, video_uid string")
    found = Counter(r.reason for r in N.validate(parsed, segments, videos).collect())
    assert found[None] == 1 and found["span_range"] + found["bad_span"] == 2 and found["span_range"] >= 1


def test_long_recognition_document_is_read_whole(spark):
    part = '{"start": 1, "end": 2.5, "text": " ' + "word " * 200 + '"}'
    output = '{"segments": [' + ",".join([part] * 20_000) + "]}"  # about 20 MB, more than one variant value may hold
    docs = (spark.createDataFrame([("u", output)], "video_uid string, output string")
                 .withColumn("produced_at", F.lit("2025-03-01").cast("timestamp")))
    rows = R.flatten_documents(R.document_status(docs))
    assert rows.where("reason is null and t_end = 2.5").count() == 20_000


def test_numbers_with_type_suffixes_reject_a_document(spark):
    outputs = ['{"segments": [{"start": "%s", "end": 2, "text": "x"}]}' % start for start in ("1.5", "1.5d", "1e0")]
    docs = (spark.createDataFrame([(o, o) for o in outputs], "video_uid string, output string")
                 .withColumn("produced_at", F.lit("2025-03-01").cast("timestamp")))
    assert {r.output: r.reason for r in R.document_status(docs).collect()} == dict(zip(outputs, (None, "bad_number", None)))


def test_a_job_without_a_transcript_stays_pending(spark):
    jobs = spark.createDataFrame([(k, "e", k, 1) for k in "abc"], "object_key string, etag string, video_uid string, video_id long")
    codes = spark.createDataFrame([], "video_uid string, status string, hls_path string, error_message string")
    texts = spark.createDataFrame([("a", "success", "p", 1.0, None), ("b", "failure", None, None, "bad")],
                                  "video_uid string, status string, transcript_path string, duration double, error string")
    got = {r.video_uid: (r.outcome, r.error) for r in L.combine_stage_outcomes(jobs, codes, texts).collect()}
    assert got == {"a": ("success", None), "b": ("failure", "bad"), "c": ("pending", None)}


def test_accented_vowels_count():
    assert set("ąěęőůűųếợỳ") <= set(VOWELS) and not set("çñß") & set(VOWELS)


def test_feature_files_keep_spaces(spark, scratch):
    kinds = {f.name: f.dataType.simpleString() for f in model.FEATURE_SCHEMA.fields}
    row = [" a " if kind == "string" else 1 for kind in kinds.values()]
    features = spark.createDataFrame([tuple(row)], ", ".join(f"{n} {'string' if k == 'string' else 'int'}" for n, k in kinds.items()))
    features = features.select(*[F.col(n).cast(k).alias(n) for n, k in kinds.items()])
    model.write_features_csv(features, f"{scratch}/csv")
    assert model.read_features_csv(spark, f"{scratch}/csv").collect() == features.collect()


def test_rankings_equal_plain_python(spark, data_dir):
    def rows(name):
        return spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").collect()

    chars = Counter()
    for r in rows("segments"):
        chars[r.video_id] += len(r.text)
    speed = []
    for v in rows("videos"):
        if v.id in chars:
            length = 300 if v.duration_seconds is None else v.duration_seconds
            speed.append((-chars[v.id] / (length / 60) if length else float("-inf"), v.id))
    got = analytics.hard_clips(spark, f"{data_dir}/sf0.001").collect()
    assert [r.video_id for r in got] == [i for _, i in sorted(speed)[:5]]

    units = {r.id: (r.label, r.kind) for r in rows("fine_units")}
    uses = Counter(units[r.fine_id] for r in rows("occurrences") if r.fine_id in units)
    counts = sorted(uses.values(), reverse=True)[:10]
    top = analytics.top_units(spark, f"{data_dir}/sf0.001").collect()
    number = next(f for f in top[0].__fields__ if isinstance(top[0][f], int))
    assert [r[number] for r in top] == counts and all(uses[r.label, r.kind] == r[number] for r in top)


def test_recognition_documents_are_whole_json_objects(spark):
    from lexiclip.sources.asr import document_status
    segment = '{"start": 0, "end": 1, "text": "x"}'
    # Documents made up for the test, each with the reason it is rejected for.
    cases = {
        f'{{"segments": [{segment}]}}': None, ' {"other": 1}\n': None,
        f"{{'segments': [{segment}]}}": "not_json", f'{{"segments": [{segment}]}} and more': "not_json",
        f'{{"segments": [{segment}]}}{{"segments": []}}': "not_json", f'{{"segments": [{segment}]}}, {{}}': "not_json",
        f'{{"segments": [{segment}]}}]': "not_json", f'{{"segments": [{segment}]}}}}': "not_json",
        '{"segments": [{"start": NaN, "end": 1, "text": "x"}]}': "not_json", f"[{segment}]": "not_json", "": "not_json",
        'null': "not_json", '{"segments": [{"start": 0, "end": 1, "text": null}]}': "missing_field",
        '{"segments": [{"start": "x", "end": 1, "text": ""}]}': "bad_number", '{"segments": []}': "empty"}
    docs = spark.createDataFrame([("u", text) for text in cases], "video_uid string, output string")
    got = document_status(docs.selectExpr("*", "timestamp'2025-01-01' produced_at")).collect()
    assert {r.output: r.reason for r in got} == cases
