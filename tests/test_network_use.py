"""What the jobs over every token send between tasks."""

import re

import pytest

from lexiclip.operators import annotations as N
from lexiclip.operators.lexicon import token_stream
from lexiclip.plans import lexicon
from lexiclip.sources.tables import read_table


@pytest.fixture
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture
def sent(spark, capsys):
    """The columns that each exchange of a plan sends, where no table is small enough to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def columns(df):
        capsys.readouterr()
        df.explain("formatted")
        found = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
        return [re.findall(r"([\w.]+)#", x) for x in found]
    yield columns
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_what_a_segment_says_is_not_sent_with_its_terms(spark, root, sent):
    batch = lexicon.rule_annotations(lexicon.choose_sense(spark, root))
    new = N.insert_occurrences(read_table(spark, root, "occurrences"), batch, ("segment_id", "span_start", "kind"))
    exchanges = sent(new)
    assert any("text" in x for x in exchanges)
    assert not any({"rationale", "_seg", "_row"} & set(x) for x in exchanges)


def test_the_rule_annotator_returns_new_rows_and_stores_all(spark, root):
    stored, new = read_table(spark, root, "occurrences"), lexicon.rule_annotate(spark, root)
    folder, = {f.rpartition("/")[0] for f in new.inputFiles()}
    table = spark.read.schema(stored.schema).parquet(folder)
    keys = N.stored_keys(table).subtract(N.stored_keys(stored))
    assert new.count() == keys.count() > 0
    assert table.count() == stored.count() + new.count()
    assert table.exceptAll(stored).where("detection_method != 'rule_fallback'").isEmpty()
