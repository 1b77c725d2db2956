"""The corpus jobs over stored tables, against plain versions of what they promise."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lexiclip.llm import jobs

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def docs(spark, root):
    return {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def fold(doc, parts):
    return zlib.crc32(str(doc).encode()) % parts


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    """E-mail, IP, card and phone spans by the plain patterns."""
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    return sorted((m.start(), k, name, m.end()) for k, (name, pattern, good) in enumerate(kinds)
                  for m in re.finditer(pattern, text) if good(m[0]))


def test_personal_data(spark, root, docs):
    for r in jobs.personal_data_spans(spark, root).collect():
        spans = plain_spans(docs[r.doc_id].text or "")
        count = Counter(name for _, _, name, _ in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(count[k] for k in ("email", "ip", "card", "phone"))
        told = [f"{name}:{a}:{b}" for a, _, name, b in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(told).encode()).hexdigest()
        assert not Counter(told) - Counter(r.spans.split(","))


def test_quality_and_language_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rated, told = jobs.text_quality(spark, root).collect(), jobs.document_language(spark, root).collect()
    assert len(rated) == len(told) == len(docs)
    assert all(r.held_out == (fold(r.doc_id, 5) == 0) for r in [*rated, *told])
    assert np.mean([r.predicted == labels[r.doc_id] for r in rated if r.held_out and labels.get(r.doc_id) is not None]) > 0.95
    assert np.mean([r.lang_pred == docs[r.doc_id].lang for r in told
                    if r.held_out and docs[r.doc_id].lang and r.lang_pred != "und"]) > 0.95


def test_held_out_labels_are_not_learned_from(spark, data_dir, tmp_path):
    """With all held-out labels and languages turned wrong, nothing changes."""
    root = f"{data_dir}/sf0.001"
    for name, change in (("documents", "if(crc32(cast(cast(doc_id as string) as binary)) % 5 = 0, 'xx', lang) lang"),
                         ("labels", "if(crc32(cast(cast(doc_id as string) as binary)) % 5 = 0, 1 - quality, quality) quality")):
        rows = spark.read.parquet(f"{root}/{name}.parquet")
        own = change.split()[-1]
        rows.selectExpr(*[c if c != own else change for c in rows.columns]).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.text_quality, jobs.document_language):
        one, two = (sorted((r[0], r[3], round(r[2], 6) if isinstance(r[2], float) else r[2]) for r in job(spark, at).collect())
                    for at in (root, str(tmp_path)))
        assert [x[0] for x in one] == [x[0] for x in two] and one == two


def test_likelihood_learns_from_its_fold_only(spark, root, docs):
    words = {i: [*SPACED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), d.text or "")), None] for i, d in docs.items()}
    known = Counter(w for i, own in words.items() if fold(i, 7) != 2 for w in own)
    total, size = sum(known.values()), len(known)
    got = jobs.text_likelihood(spark, root).collect()
    assert len(got) == len(docs)
    for r in got:
        own = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(r.doc_id, 7) == 2, len(own), sum(w in known for w in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((known[w] + 1) / (total + size + 1)) for w in own), rel=1e-9)


def test_the_mixed_model_is_better_than_the_baseline(spark, data_dir):
    score, base = jobs.text_likelihood(spark, f"{data_dir}/sf0.1").where("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    assert score > base


def test_shards(spark, root, docs):
    got, slots, places = jobs.document_shards(spark, root).collect(), defaultdict(list), defaultdict(set)
    for r in got:
        data = (docs[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
        places[data].add(r.shard)
    assert len(got) == len(docs) and all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(len(shards) == 1 for shards in places.values())


def distance(item, words):
    """The least number of word edits that turn the item into a part of the text."""
    row = [0] * (len(words) + 1)
    for k, word in enumerate(item, 1):
        new = [k]
        for j, other in enumerate(words, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (word != other)))
        row = new
    return min(row)


def test_benchmark_passages_equal_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = {r.doc_id: SPACED.findall((r.text or "").lower()) for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    items = {r.item_id: SPACED.findall((r.text or "").lower()) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()}
    want = set()
    for i, words in docs.items():
        held = Counter(words)
        for k, item in items.items():
            # Edits change so many words at most, so texts that lack more are left out.
            if item and sum((Counter(item) - held).values()) <= len(item) // 5 and distance(item, words) <= len(item) // 5:
                want.add((i, k))
    got = {(r.doc_id, r.item_id) for r in jobs.benchmark_passages(spark, root).collect()}
    assert want and got <= want and len(got) >= 0.98 * len(want)


def test_mixed_sources_keep_their_share(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{root}/documents.parquet").selectExpr("source", "octet_length(coalesce(text, '')) + 1 n").groupBy("source").sum("n").collect()
    size = {r[0]: r[1] for r in docs}
    mixed = jobs.source_mix(spark, root).selectExpr("source", "octet_length(coalesce(text, '')) + 1 n").groupBy("source").sum("n").collect()
    from lexiclip.llm.mixing import TEMPERATURE
    weights = {s: n ** TEMPERATURE for s, n in size.items()}
    for source, n in mixed:
        assert n / sum(size.values()) == pytest.approx(weights[source] / sum(weights.values()), rel=0.25)


def test_pages(spark, root):
    pages = {r.page_id: r for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    got = jobs.page_text(spark, root).collect()
    assert sorted(r.page_id for r in got) == sorted(pages)
    for r in got:
        assert r.url == pages[r.page_id].url and r.n_chars == len(r.text) and not re.search(r"<(p|div|script)\b|\n\n|  ", r.text)
        assert r.text or not pages[r.page_id].html
