"""Transcript files at fixed addresses, read back from disk."""

import datetime as dt
import os

from sqlcheck import rows
from lexiclip.plans import transcripts
from lexiclip.sources import asr

DAY = dt.datetime(2025, 3, 1)


def read(path):
    with open(path, "rb") as f:
        return f.read()


def test_archive_keeps_the_latest_document_byte_for_byte(spark, scratch):
    schema = "video_uid string, output string, produced_at timestamp"
    docs = spark.createDataFrame([("007", "old", DAY), ("007", "{é\r\n}\n", DAY + dt.timedelta(1)),
                                  (" a ", "x", DAY), (" a ", "y", DAY)], schema)
    for _ in range(2):
        got = sorted(rows(asr.archive_documents(docs, scratch)))
        assert got == [(" a ", f"{scratch}/ a /asr.json", 1), ("007", f"{scratch}/007/asr.json", 7)]
        assert [read(uri) for _, uri, _ in got] == [b"y", "{é\r\n}\n".encode()]
    asr.archive_documents(spark.createDataFrame([("007", "new", DAY)], schema), f"file:{scratch}")
    assert {u: os.listdir(f"{scratch}/{u}") for u in os.listdir(scratch)} == {"007": ["asr.json"], " a ": ["asr.json"]}
    assert read(f"{scratch}/007/asr.json") == b"new" and read(f"{scratch}/ a /asr.json") == b"y"


def test_one_subtitle_file_per_video(spark, scratch):
    vtt = spark.createDataFrame([("007", "WEBVTT\n"), ("b", "WEBVTT\n\n1\n00:00:00.000 --> 00:00:01.000\nhé\n")],
                                "video_uid string, vtt string")
    asr.write_vtt(vtt, scratch)
    assert {f: read(f"{scratch}/{f}").decode() for f in os.listdir(scratch)} == \
        {f"{u}.vtt": text for u, text in rows(vtt)}


def test_every_loaded_video_gets_its_subtitles(spark, data_dir):
    shared = f"{spark.conf.get('spark.checkpoint.dir')}/lexiclip/transcript_load"
    before = set(os.listdir(shared)) if os.path.isdir(shared) else set()
    loaded = rows(transcripts.transcript_load(spark, f"{data_dir}/sf0.001").where("outcome = 'loaded'").select("video_uid"))
    (run,) = set(os.listdir(shared)) - before
    assert loaded and set(os.listdir(f"{shared}/{run}/vtt")) == {f"{uid}.vtt" for uid, in loaded}
