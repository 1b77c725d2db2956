"""Dataset repair and scenes by story change, against their rules in plain Python."""
from fractions import Fraction

import numpy as np
import pytest
import regex
from lexiclip.plans import review


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_repaired_dataset_has_nothing_to_repair(spark, data_dir, scratch, folder):
    root, out = f"{data_dir}/{folder}", f"{scratch}/one"
    kept = review.repair_dataset(spark, root, out)
    for name in ("videos", "fine_units"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    assert review.star_audit(spark, root).count() > 0 and review.star_audit(spark, out).count() == 0
    for name in ("segments", "occurrences"):
        stored, aside = spark.read.parquet(f"{root}/{name}.parquet"), spark.read.parquet(f"{out}/set_aside/{name}")
        now = spark.read.parquet(f"{out}/{name}.parquet")
        assert now.count() + aside.count() == stored.count() and aside.where("reason is null").count() == 0
        assert now.exceptAll(stored.select(now.columns)).count() == 0
    again = review.repair_dataset(spark, out, f"{scratch}/two")
    assert again.count() == kept.count() and again.where("copies > 1").count() == 0
    assert all(spark.read.parquet(f"{scratch}/two/set_aside/{name}").count() == 0 for name in ("segments", "occurrences"))


def plain_stories(cues, width=20):
    """Numbers of cues per scene: ``cues`` are texts in order."""
    words = [{w.lower() for w in regex.findall(r"[\p{L}\p{N}]+", regex.sub("<[^>]*>", "", t))} for t in cues]
    cohesion = {}
    for i in range(width, len(cues) - width + 1):
        before, after = set().union(*words[i - width: i]), set().union(*words[i: i + width])
        cohesion[i] = Fraction(len(before & after), len(before | after)) if before | after else Fraction(1)
    starts = [0]
    for i, own in cohesion.items():
        earlier = [cohesion[k] for k in range(i - width, i) if k in cohesion]
        later = [cohesion[k] for k in range(i + 1, i + width + 1) if k in cohesion]
        if earlier and later and min(earlier) > own and min(later) >= own and max(later) > own:
            starts.append(i)
    return [b - a for a, b in zip(starts, [*starts[1:], len(cues)])]
