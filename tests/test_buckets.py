"""Tables in buckets: merges equal those of whole tables and leave other buckets' files alone."""

import os

import pytest
from pyspark.sql import functions as F

from lexiclip.operators import segments as G
from lexiclip.plans import transcripts

NOW = "2025-07-01T00:00:00Z"


def files(folder):
    return {f"{at}/{name}": (os.stat(f"{at}/{name}").st_mtime_ns, os.stat(f"{at}/{name}").st_size)
            for at, _, names in os.walk(folder) for name in names}


def test_a_small_merge_rewrites_its_buckets_only(spark, data_dir, scratch):
    stored = spark.read.parquet(f"{data_dir}/sf0.001/segments.parquet")
    table = transcripts.segment_table(spark, f"{scratch}/segments")
    assert table.version() == -1
    table.create(stored)
    assert table.read().exceptAll(stored).count() == 0 and table.read().count() == stored.count()
    one = stored.where("text != ''").orderBy("id").first()
    # One stored segment that now ends later and a new one, both made up for the test.
    batch = spark.createDataFrame([(one.video_id, 0, one.t_start, one.t_end + 9, one.text, "en", None, None),
                                   (one.video_id, 1, one.t_start, one.t_end + 9, "new here", "en", None, None)],
                                  "video_id long, segment_index int, t_start double, t_end double, text string, lang string, speaker string, meta string")
    before, names = files(f"{scratch}/segments"), {r.bucket: r.files for r in table.manifest().collect()}
    assert table.merge(batch, lambda old, new, next_id: G.upsert(old, new, NOW, next_id)) == 1
    after = files(f"{scratch}/segments")
    assert before.items() <= after.items()
    changed = {r.bucket for r in table.manifest().collect() if names.get(r.bucket) != r.files}
    assert len(changed) == 1 and len(names) > 20
    next_id = stored.agg(F.max("id")).first()[0] + 1
    want = G.upsert(stored, batch, NOW, next_id)
    assert table.read().exceptAll(want).count() == 0 and table.read().count() == want.count()
    assert table.read(0).exceptAll(stored).count() == 0


def test_of_two_merges_from_one_version_the_second_fails(spark, data_dir, scratch):
    stored = spark.read.parquet(f"{data_dir}/sf0.001/segments.parquet").limit(50)
    table = transcripts.segment_table(spark, f"{scratch}/segments")
    table.create(stored)

    def slow(old, new, next_id):
        table.merge(stored.limit(1), lambda old, new, next_id: old)  # another writer is faster
        return old
    with pytest.raises(Exception, match="already exists"):
        table.merge(stored.limit(2), slow)
    assert table.version() == 1 and table.read().count() == 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_delivery_equals_the_upsert_of_the_whole_table(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    got = {(r.video_id, r.t_start, r.text): (r.t_end, r.is_new) for r in transcripts.segment_delivery(spark, root).collect()}
    docs, videos, stored = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("asr_documents", "videos", "segments"))
    newest = docs.agg(F.max("produced_at")).first()[0]
    whole, batch = transcripts.load_segments(spark, docs.where(F.col("produced_at") > F.lit(newest) - F.expr("interval 1 day")),
                                             videos, stored, f"{scratch}/whole")
    old = {r.id for r in stored.select("id").collect()}
    keys = {(r.video_id, r.t_start, r.text) for r in batch.collect()}
    assert keys and got == {(r.video_id, r.t_start, r.text): (r.t_end, r.id not in old)
                            for r in whole.collect() if (r.video_id, r.t_start, r.text) in keys}
