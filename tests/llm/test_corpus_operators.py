"""The corpus operators against brute force, exact rules and held-out accuracy, on small made-up texts."""

import re
import time
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lexiclip.llm import (
    context_mixing, decontamination, extraction, language_id, mixing, ngram_join, personal_data, quality,
    sharding, vector_dedup,
)
from lexiclip.llm.page_blocks import leaves
from lexiclip.llm.textbytes import blocks

DOCS = "doc_id long, text string, lang string, source string, n_chars long, copy int, score string"


def made_up(count, seed=0, words="ba co di fu ge ho ju ka lo mi na po qu ra so tu ve wa xo yi"):
    draw, parts = np.random.default_rng(seed), words.split()
    vocabulary = ["".join(draw.choice(parts, 3)) for _ in range(400)]
    return [" ".join(draw.choice(vocabulary, int(draw.integers(20, 120)))) for _ in range(count)]


def table(spark, texts, lang="en"):
    """Documents with columns whose names clash with results."""
    return spark.createDataFrame([(i, t, lang, f"s{i % 3}" if i % 5 else None, 0, 7, "old") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", "   \n\t", "A.", "7 7 7", "one two three", "one two three", "x" * 200_000, "word " * 30_000]


def components(ids, linked):
    root = {i: i for i in ids}
    for a, b in combinations(ids, 2):
        if linked(a, b):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {k: new if v == old else v for k, v in root.items()}
    return root


def test_near_duplicate_texts_equal_brute_force(spark):
    draw, texts = np.random.default_rng(1), made_up(40)
    for text in texts[:12]:
        for edits in (0, 1, 2, 4, 7):
            words = text.split()
            for at in draw.integers(0, len(words), edits):
                words[at] = "new"
            texts.append(" ".join(words).upper())
    texts += ODD
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    want = components(range(len(texts)), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = ngram_join.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in want}


def test_one_row_of_each_group_stays(spark):
    one, two, three, four = made_up(4, 12)
    rows = [(1, one), (1, two), (1, two), (2, one.upper()), (3, two + " end"), (None, three), (None, three), (None, four), (4, four),
            (5, None), (5, " "), (6, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, 7, "old") for i, t in rows], DOCS)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    want = [(1, one), (1, two), (None, three), (None, three), (None, four), (4, four), (5, None), (5, " "), (6, "")]
    assert got.columns == docs.columns
    assert sorted(map(str, got.select("doc_id", "text").collect())) == sorted(
        map(str, spark.createDataFrame(want, "doc_id long, text string").collect()))


def test_near_duplicates_do_not_depend_on_tile_size(spark, monkeypatch):
    texts = [" ".join(["same"] * k + made_up(1, 3)[0].split()) for k in range(30)]
    whole = sorted(map(tuple, ngram_join.near_duplicates(table(spark, texts)).collect()))
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 6)
    monkeypatch.setattr(ngram_join, "TILE_SHINGLES", 500)
    assert sorted(map(tuple, ngram_join.near_duplicates(table(spark, texts)).collect())) == whole


def test_near_duplicate_vectors_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(30, 16))
    rows = [(i, [float(x) for x in base[i % 30] + draw.normal(size=16) * (i % 4) * 0.06], i % 2) for i in range(180)]
    rows += [(180, rows[0][1], 0), (181, None, 0), (182, [0.0] * 16, 0), (183, [float("nan")] * 16, 0), (184, rows[0][1], None),
             (185, [None] * 16, 0), (186, [], 1), (187, rows[0][1][:8], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    good = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i <= 180}

    def linked(a, b):
        return a in good and b in good and good[a][1] == good[b][1] and good[a][0] @ good[b][0] >= 0.98
    root = components([r[0] for r in rows], linked)
    degree = {i: sum(linked(i, j) for j in root if j != i) for i in root}
    for capacity in (2048, 10):
        monkeypatch.setattr(vector_dedup, "TILE_ROWS", capacity)
        got = {r.vec_id: tuple(r)[1:] for r in vector_dedup.near_duplicates(vectors).collect()}
        assert got == {i: (degree[i], root[i], root[i] == i) for i in root}


def test_quality_ranks_held_out_texts(spark):
    texts = [t if i % 4 else " ".join(w + "###" for w in t.split()) for i, t in enumerate(made_up(200))] + ODD
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(120)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.rate(table(spark, texts), labels).collect()}
    assert len(got) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    assert np.mean([got[i].predicted == (i % 4 > 0) for i in range(120, 200)]) > 0.95


def test_quality_is_learned_from_all_pairs(spark):
    draw = np.random.default_rng(3)
    good = draw.random(400) < 0.7
    rows = draw.random((400, len(quality.FEATURES))) + 0.3 * good[:, None]
    known = spark.createDataFrame([(bool(g), *map(float, r)) for g, r in zip(good, rows)],
                                  "good boolean, " + ", ".join(f"{f} double" for f in quality.FEATURES))
    (center, spread, weights), threshold, _ = quality.fit(known)
    z = (np.c_[rows, np.sqrt(rows)] - center) / spread
    gap = (z[good][:, None] - z[~good]).reshape(-1, z.shape[1])
    slope = gap.T @ (1 / (1 + np.exp(gap @ weights))) / len(gap) - quality.RIDGE * weights
    assert np.abs(slope).max() < 1e-3
    assert threshold == pytest.approx(np.quantile(z @ weights, np.mean(~good), method="midpoint"))


def test_quality_features_do_not_depend_on_the_text_before():
    texts = ["one two two", "two three", "", "three", "two"]
    alone = np.concatenate([quality.measure(next(blocks(pa.array([t])))) for t in texts])
    assert (quality.measure(next(blocks(pa.array(texts)))) == alone).all() and alone[0, quality.FEATURES.index("repeats")] > 0


def test_likelihood_baseline_is_exact_and_the_model_better(spark):
    texts = made_up(150) + ODD
    docs = table(spark, texts)
    got = {r.doc_id: r for r in context_mixing.score_texts(docs, F.col("doc_id") < 120).collect()}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in texts]
    counts = {}
    for own in tokens[:120]:
        for word in own:
            counts[word] = counts.get(word, 0) + 1
    total, size = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert got[i].base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / (total + size + 1)) for w in own))
        assert got[i].score < 0 and got[i].bits_per_byte > 0


def test_mixing_weights_are_the_best_for_all_positions(spark):
    """Any change of the learned weights makes the texts they were learned from less likely."""
    docs = table(spark, made_up(60)).select("text", F.lit(True).alias("learned"), F.lit(True).alias("scored"))
    pairs = docs.mapInArrow(context_mixing._count, "kind int, key long, n long, uses long").where("kind = 1").groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("uses").alias("uses"))
    rows = pairs.toArrow().sort_by("key")
    key, n = rows["key"].to_numpy(), rows["n"].to_numpy()
    orders = [context_mixing.counted(key, n, order) for order in range(1, context_mixing.ORDERS + 1)]
    owned = pairs.withColumn("context", F.shiftright("key", 8 * (context_mixing.ORDERS - context_mixing.SHORT)))
    model = context_mixing._learn(owned.repartition("context").sortWithinPartitions("context"), orders[:context_mixing.SHORT], int(n.sum()))

    def likelihood(weights):
        return sum((n * -np.logaddexp(0, np.where(one == 1, -1, 1) * context_mixing._mix(odds, weights[gate]))).sum()
                   for odds, gate, one in zip(*context_mixing._inputs(key, orders, left_out=1)))
    best, draw = likelihood(model.weights), np.random.default_rng(5)
    assert all(likelihood(model.weights + draw.normal(0, 0.1, model.weights.shape)) < best for _ in range(20))


def test_byte_probabilities_sum_to_one():
    draw = np.random.default_rng(4)
    orders = context_mixing.ORDERS
    gates = 8 * (orders + 1)
    model = context_mixing.Model(draw.normal(0.3, 0.1, (gates, orders + 1)), draw.normal(0, 3, (gates, context_mixing.BUCKETS)))
    keys = np.int64(int.from_bytes(b"abcdef"[:orders])) * 256 + np.arange(256)
    seen = [context_mixing.counted(keys, draw.integers(0, 50, 256), order) for order in range(1, orders + 1)]
    assert (10 ** context_mixing.byte_log10(keys, seen, model)).sum() == pytest.approx(1)


def test_other_texts_do_not_blur_what_was_learned(spark, monkeypatch):
    draw, signs = np.random.default_rng(6), np.array(list("abcdefghijklmnopqrstuvwxyz0123456789"))
    known = "".join(draw.choice(signs, 2_000))
    docs = table(spark, [known] * 100 + ["".join(draw.choice(signs, 50_000)) for _ in range(60)])
    whole = {r.doc_id: r.score for r in context_mixing.score_texts(docs, F.lit(True), F.col("doc_id") == 0).collect()}
    assert -whole[0] / np.log10(2) / 2_000 < 1
    monkeypatch.setattr(context_mixing, "KEPT", 100)
    joined = {r.doc_id: r.score for r in context_mixing.score_texts(docs, F.lit(True), F.col("doc_id") == 0).collect()}
    assert joined == pytest.approx(whole)


def test_personal_data_spans():
    # All addresses and numbers are made up for this test.
    text = "é a@b.co_d@e.fr 1.2.3.4.5.6.7.8 999.1.1.1 or 4111 1111-1111 1111 or 4111111111111112 or +1 (803) 555-5351 or DE89 3704 0044 0532 0130 00."
    found = [(personal_data.KINDS + personal_data.MORE_KINDS)[k] + ":" + text[a:b] for a, k, b in personal_data.spans(text)]
    assert found == ["email:a@b.co", "email:_d@e.fr", "ip:1.2.3.4", "ip:5.6.7.8", "card:4111 1111-1111 1111",
                     "phone:+1 (803) 555-5351", "iban:DE89 3704 0044 0532 0130 00"]
    near = "phone 030 555 1234, account 030 555 1234"
    assert [personal_data.score(near, "local_phone", a, a + 12) >= personal_data.REPORT for a in (6, 28)] == [True, True]
    assert personal_data.score("size 030 555 1234", "local_phone", 5, 17) < personal_data.REPORT
    assert personal_data.spans("a" * 300_000 + "1" * 300_000) == []


def test_account_numbers_end_before_the_next_word():
    # Example numbers and payment details made up for this test.
    text = ("DE89370400440532013000 BIC COBADEFF or DE89 3704 0044 0532 0130 00 EUR 50 or "
            "DE89370400440532013000 GB82WEST12345698765432 or DE89370400440532013001 EUR")
    assert [text[a:b] for a, k, b in personal_data.spans(text) if k == 4] == [
        "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82WEST12345698765432"]


def test_languages_are_told_apart(spark):
    other = made_up(80, 5, "sch ein der ung lich keit zu ver be ge")
    docs = table(spark, made_up(80)).union(table(spark, other, "de").withColumn("doc_id", F.col("doc_id") + 100))
    model = language_id.fit(docs.where("doc_id % 4 > 0"))
    got = language_id.identify(docs.union(table(spark, ODD, None).withColumn("doc_id", F.col("doc_id") + 1000)), model).collect()
    assert all(r.lang_pred == ("en" if r.doc_id < 100 else "de") and not r.rejected for r in got if r.doc_id < 1000)
    assert [r.lang_pred == "und" for r in sorted(got) if r.doc_id >= 1000] == [True] * 3 + [False, True] + [False] * 4


def test_mixing_draws_poisson_counts(spark):
    drawn = spark.range(20_000).select(*[mixing.poisson_count(F.lit(m), F.col("id"), F.lit(int(m * 10))).alias(f"m{k}")
                                         for k, m in enumerate((0.3, 2.0, 30.0))]).toPandas()
    for name, mean in zip(drawn, (0.3, 2.0, 30.0)):
        assert drawn[name].mean() == pytest.approx(mean, rel=0.05) and drawn[name].var() == pytest.approx(mean, rel=0.08)
    docs = table(spark, made_up(300) + ODD)
    weights = spark.createDataFrame([("s0", 1.0), (None, 3.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    assert {r.source for r in mixed.select("source").distinct().collect()} == {"s0", None}
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(docs.repartition(7), weights).collect()))


def test_rows_without_an_id_are_drawn_each(spark):
    docs = table(spark, made_up(400)).withColumn("doc_id", F.lit(None).cast("long")).withColumn("source", F.lit("s"))
    kept = mixing.mix_sources(docs, spark.createDataFrame([("s", 1.0)], "source string, weight double"), epochs=0.5).count()
    assert 120 < kept < 280


def test_shards_are_balanced_and_slots_gapless(spark):
    texts = made_up(400) + ["copy of one text"] * 300 + ODD[:7]
    got = sharding.assign_shards(table(spark, texts), 8).toPandas()
    assert len(got) == len(texts)
    load = got.groupby("shard").agg(size=("size", "sum"), rows=("slot", "size"), slots=("slot", "nunique"), last=("slot", "max"))
    assert len(load) == 8 and (load.rows == load.slots).all() and (load["last"] == load.rows - 1).all()
    assert load["size"].max() < 1.1 * load["size"].min()


def test_only_groups_above_a_shard_are_split(spark):
    texts = made_up(1180, 11) + ["one per cent"] * 20 + ["a tenth of all rows"] * 200 + ["nearly a third"] * 600
    got = sharding.assign_shards(table(spark, texts), 8).toPandas()
    spread = got.groupby("text_crc32").shard.nunique()
    assert (spread > 1).sum() == 1 and spread[got[got.doc_id == 1999].text_crc32.iloc[0]] > 1
    # Rows and bytes cannot both be equal beside groups of so many short texts.
    load = got.groupby("shard").agg(size=("size", "sum"), tokens=("tokens", "sum"), rows=("slot", "size"))
    assert len(load) == 8 and (load / load.mean() - 1).abs().max().max() < 0.25


def test_benchmark_passages_are_found_after_edits(spark):
    items, draw = made_up(40, 8), np.random.default_rng(9)
    texts = made_up(60, 10)
    for k, item in enumerate(items):
        words = item.split()
        for at in draw.integers(0, len(words), len(words) // 10):
            words[at] = "edited"
        texts[k] = " ".join([*texts[k].split()[: k % 9], *words, texts[k]])
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    docs = table(spark, texts + ODD)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {(k, k) for k in range(40)}
    assert decontamination.without_passages(docs, benchmark).count() == docs.count() - 40


@pytest.mark.parametrize("size", [1, 4, 5, 6, 7, 8, 9, 10, 12, 14, 15, 20, 22, 25, 30, 39, 40, 60])
def test_most_items_are_found_at_the_allowed_edits(size):
    draw = np.random.default_rng(size)

    def some(count):
        return [f"w{x}" for x in draw.integers(0, 50_000, count)]
    items, texts = [some(size) for _ in range(200)], []
    for item in items:
        words = list(item)
        for _ in range(size // 5):
            at, kind = int(draw.integers(0, len(words))), int(draw.integers(0, 3))
            words[at: at + (kind < 2)] = some(1) if kind else []
        texts.append(" ".join(some(int(draw.integers(20, 60))) + words + some(40)))
    index = decontamination.prepare(pa.table({"item_id": range(200), "text": [" ".join(i) for i in items]}))
    found = {(block.first + row[0], row[1]) for block in blocks(pa.array(texts)) for row in decontamination.matches(block, index)}
    assert sum((k, k) in found for k in range(200)) >= 194


def test_pages_keep_their_main_text():
    page = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
            '<div class="{}"><p>Something else here.</p></div><article><h1>A title</h1><p><b>First &amp; best.<br><p>Second\n line.</p>'
            '</article><footer>&copy; someone</footer></body></html>')
    pages = [leaves(page.format(name)) for name in ("ad", "sidebar", "comments", "cookie") for _ in range(8)]
    net = extraction.train(pages)
    main = [leaf.text for leaf, keep in zip(pages[0], extraction.label(pages[:1], net)[0]) if keep]
    assert main == ["A title", "First & best.", "Second line."]
    assert leaves("") == [] and extraction.label([[]], net)[0].size == 0


def test_text_after_a_self_closed_icon_is_kept():
    for icon in ('<svg class="icon"/>', "<svg/>", '<svg aria-label="a > b" hidden />', "<svg class=icon/><path></svg>", "<svg><path/></svg>"):
        for rest in ("", "<svg><text>hidden</text></svg>"):
            assert [leaf.text for leaf in leaves(f"<p>{icon}The article.</p>{rest}")] == ["The article."], icon


@pytest.mark.parametrize("part", ["<svg ", "<a ", '<a "', "<a '", '<a ">"', "<!--", "<div>a", "</x>", "<svg>", "&lt", "<a ======", "<svg =/ "])
def test_broken_pages_are_read_in_linear_time(part):
    start = time.process_time()
    leaves(part * (1_000_000 // len(part)) + "\">")
    assert time.process_time() - start < 5


def test_text_after_broken_quotes_is_kept():
    page = "<p>One</p><p title='a > b'>Two</p><p title=\"never closed>Three</p><p>It's > four</p>"
    assert [leaf.text for leaf in leaves(page)] == ["One", "Two", "Three", "It's > four"]


def test_pages_without_telling_names_keep_their_main_text(data_dir):
    rows = pq.read_table(f"{data_dir}/sf0.01/pages.parquet", columns=["html"])["html"].to_pylist()
    pages = [leaves(page or "") for page in rows]
    net, held = extraction.train(pages[:150]), pages[150:]
    main = np.concatenate([[extraction.role(leaf) for leaf in page] for page in held])
    for plain in (False, True):
        found = np.concatenate(extraction.label([extraction.unnamed(page, plain) for page in held], net))
        assert (found == main).mean() > 0.97


def test_operators_take_empty_tables(spark):
    docs, labels = table(spark, ["x"]).limit(0), spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (ngram_join.near_duplicates(docs), vector_dedup.near_duplicates(vectors), quality.rate(docs, labels),
                   context_mixing.score_texts(docs, F.lit(True)), personal_data.find_personal_data(docs),
                   language_id.identify(docs, language_id.fit(docs)), mixing.mix_sources(docs), sharding.assign_shards(docs),
                   decontamination.find_passages(docs, benchmark), extraction.extract_text(pages, extraction.fit(pages))):
        assert result.count() == 0


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and docs.count() > 0, name
    assert corpus_pipeline.write_shards(spark, docs, folder).count() == docs.count()
