from pyspark.sql import functions as F

from lexiclip.functions import codes as C


def one(spark, col, value):
    return spark.createDataFrame([(value,)], "x string").select(col(F.col("x"))).first()[0]


def test_video_uid_from_names(spark):
    assert one(spark, C.video_uid, "uploads/abc123/video.mp4") == \
        "e8c8ad32-8f9a-59f7-aa0b-e9c318af9121"
    assert one(spark, C.video_uid, "clips/é 1.mp4") == "9a14c7d5-06ea-5899-a092-e96591801ac8"
    upper = "uploads/0A1B2C3D-0000-4000-8000-00000000ABCD/video.mp4"
    assert one(spark, C.video_uid, upper) == "0A1B2C3D-0000-4000-8000-00000000ABCD"
    braced = "uploads/{0a1b2c3d-0000-4000-8000-00000000abcd}/v.mp4"
    assert one(spark, C.video_uid, braced) == "{0a1b2c3d-0000-4000-8000-00000000abcd}"
    assert one(spark, C.video_uid, "uploads/urn:uuid:0a1b2c3d000040008000000000000abc/v.mp4") \
        == "urn:uuid:0a1b2c3d000040008000000000000abc"


def test_video_uid_matches_python_uuid5(spark):
    import uuid
    names = ["a", "uploads/x/y.mp4", "other/ünï cödé.mkv", "😀/z"]
    df = spark.createDataFrame([(n,) for n in names], "x string")
    got = {r[0]: r[1] for r in df.select("x", C.uuid5_url(F.col("x"))).collect()}
    for n in names:
        assert got[n] == str(uuid.uuid5(uuid.NAMESPACE_URL, n))


def test_clock_formats(spark):
    df = spark.createDataFrame([(83.456,), (59.9996,), (90000.0,), (0.25,)], "s double")
    got = df.select(C.clock(F.col("s")), C.short_clock(F.col("s")),
                    C.parse_clock(C.clock(F.col("s")))).collect()
    assert [r[0] for r in got] == ["00:01:23.456", "00:01:00.000", "25:00:00.000",
                                   "00:00:00.250"]
    assert got[0][1] == "01:23.5 (83.5s)"
    assert got[3][1] == "00:00.3 (0.3s)"
    assert got[0][2] == 83.456


def test_pos_codes(spark):
    df = spark.createDataFrame([("pron",), ("N/A",), ("x",), (None,), ("n",), ("Prep",)],
                               "p string")
    assert [r[0] for r in df.select(C.pos_code(F.col("p"))).collect()] == \
        ["m", None, "x", None, "n", "Prep"]


def test_unit_key(spark):
    df = spark.createDataFrame([("m", "give up", "to stop trying")], "m string, l string, d string")
    assert df.select(C.unit_key(F.col("m"), F.col("l"), F.col("d"))).first()[0] == \
        "m:give up:def_74fe4a70"
