"""The best documents for each query text, by their common terms.

Terms are runs of ASCII letters and digits and of all other characters beyond
ASCII; case of A-Z is ignored.  A document's score is the sum, over the query's
terms, of the term's weight (higher for rare terms) times its impact in the
document, which grows with its occurrences and shrinks with the length of the
document.  All of it is integer arithmetic, so scores are exact.

Finding the best is a search for large inner products.  Documents are impact
vectors, gathered into buckets of like length.  Once a query has enough results,
its least score is a threshold: by Cauchy-Schwarz, the terms that a bucket is
too short to reach it with are left out, and often that is all of them.  The
remaining terms bound each document from above, and only those whose bound
reaches the threshold are scored, with all terms.

One pass over the documents counts terms, a second one searches.  Each task keeps
the best of its own documents only, and those meet at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiclip.llm.textbytes import Block, blocks, words

BEST = 20
BUCKET = 256         # documents of like length that are searched together
BLOCK = 8 << 20
GROUP = 50_000       # queries per pass over the documents
PART = 1_000         # queries that meet a bucket at once
FILTER = 1 << 20
_ENDS = np.ones(256, bool)
_ENDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


class Vectors(NamedTuple):
    """Texts as sparse vectors over a sorted vocabulary, text after text, terms in order."""

    text: np.ndarray
    term: np.ndarray
    times: np.ndarray
    size: np.ndarray         # all terms of each text, known or not


class Queries(NamedTuple):
    """Up to PART queries; their terms lie in order of falling weight."""

    ids: pa.Array
    number: np.ndarray       # a number of each query's own
    query: np.ndarray
    term: np.ndarray
    value: np.ndarray        # weight times occurrences
    rest: np.ndarray         # length of the vector from this term on
    first: np.ndarray        # where each query's terms begin; one longer


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and where each text's begin."""
    found = words(block._replace(data=np.where(_ENDS[block.data], np.uint8(32), block.data)))
    return found.hashes, found.begin


def vectors(block: Block, known: np.ndarray, maybe: np.ndarray) -> Vectors:
    hashes, begin = _terms(block)
    hit = np.flatnonzero(maybe[(hashes % np.uint64(FILTER)).astype(np.int64)])
    place = np.minimum(np.searchsorted(known, hashes[hit]), max(0, len(known) - 1))
    hit, place = (x[known[place] == hashes[hit]] for x in (hit, place)) if len(known) else (hit[:0], place[:0])
    text = np.searchsorted(begin, hit, side="right") - 1
    key, times = np.unique(text * max(1, len(known)) + place, return_counts=True)
    return Vectors(key // max(1, len(known)), key % max(1, len(known)), times, np.diff(begin))


def _filter(known: np.ndarray) -> np.ndarray:
    maybe = np.zeros(FILTER, bool)
    maybe[(known % np.uint64(FILTER)).astype(np.int64)] = True
    return maybe


def _count(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents that hold each known term; under -1 those with any term, under -2 all terms."""
    maybe, holding, docs, total = _filter(known), np.zeros(len(known), np.int64), 0, 0
    for batch in batches:
        for block in blocks(batch.column("text"), BLOCK):
            found = vectors(block, known, maybe)
            holding += np.bincount(found.term, minlength=len(known))
            docs, total = docs + int((found.size > 0).sum()), total + int(found.size.sum())
    met = np.flatnonzero(holding)
    yield pa.RecordBatch.from_pydict({"term": np.r_[-1, -2, met], "n": np.r_[docs, total, holding[met]]})


def prepare(items: pa.Table, numbers: np.ndarray, found: Vectors, weight: np.ndarray) -> list[Queries]:
    out = []
    for first in range(0, len(numbers), PART):
        own = (found.text >= first) & (found.text < first + PART)
        query, term = found.text[own] - first, found.term[own]
        value, long = weight[term] * found.times[own], np.sqrt(weight[term]) * found.times[own]
        order = np.lexsort((-long, query))
        query, term, value, long = query[order], term[order], value[order], long[order]
        begin = np.searchsorted(query, np.arange(min(PART, len(numbers) - first) + 1))
        squares = np.r_[0.0, np.cumsum(long ** 2)]
        rest = np.sqrt(np.maximum(squares[begin[query + 1]] - squares[:-1], 0)) * (1 + 1e-9)
        out.append(Queries(items["item_id"].slice(first, PART).combine_chunks(), numbers[first: first + PART],
                           query, term, value, rest, begin))
    return out


def _pairs(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range, its number and every place in it."""
    many = high - low
    return np.repeat(np.arange(len(low)), many), np.arange(int(many.sum())) + np.repeat(low - (np.cumsum(many) - many), many)


def search(queries: Queries, text: np.ndarray, term: np.ndarray, impact: np.ndarray, length: np.ndarray,
           least: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, text, score) of all texts of a bucket that reach their query's ``least`` score.

    ``text``, ``term`` and ``impact`` are sorted by text and term; ``length`` has the length of each text's vector.
    """
    focus = np.flatnonzero(queries.rest * length.max() >= least[queries.query])
    used = np.bincount(queries.query[focus], minlength=len(least))
    left = queries.first[:-1] + used
    rest = np.where(left < queries.first[1:], np.r_[queries.rest, 0.0][left], 0.0)
    by_term = np.argsort(term, kind="stable")
    ordered = term[by_term]
    at, place = _pairs(np.searchsorted(ordered, queries.term[focus]), np.searchsorted(ordered, queries.term[focus], side="right"))
    at, place = focus[at], by_term[place]
    partly = np.bincount(queries.query[at] * len(length) + text[place], queries.value[at] * impact[place].astype(float),
                         minlength=len(least) * len(length)).reshape(len(least), len(length))
    query, own = np.nonzero((partly > 0) & (partly + rest[:, None] * length * (1 + 1e-9) >= least[:, None]))
    if not len(query):
        return query, own, query
    pair, at = _pairs(queries.first[query], queries.first[query + 1])
    key, sought = text * terms + term, own[pair] * terms + queries.term[at]
    place = np.minimum(np.searchsorted(key, sought), len(key) - 1)
    score = np.where(key[place] == sought, queries.value[at] * impact[place], 0)
    score = np.add.reduceat(score, np.r_[0, np.cumsum(np.diff(queries.first)[query])[:-1]])
    good = score >= least[query]
    return query[good], own[good], score[good]


def _merged(best: pa.Table, count: int) -> tuple[pa.Table, np.ndarray]:
    """The best rows of each query, and the least score that could still enter."""
    best = best.take(pc.sort_indices(best, [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]))
    query = best["query"].to_numpy()
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    least = np.ones(count, np.int64)
    last = rank == BEST - 1
    least[query[last]] = best["score"].to_numpy()[last]
    return best.filter(pa.array(rank < BEST)).combine_chunks(), least


def _search(batches: Iterator[pa.RecordBatch], known: np.ndarray, weight: np.ndarray, parts: list[Queries],
            docs: int, total: int) -> Iterator[pa.RecordBatch]:
    maybe, best, least = _filter(known), [None] * len(parts), [np.ones(len(q.ids), np.int64) for q in parts]
    for batch in batches:
        for block in blocks(batch.column("text"), BLOCK):
            found = vectors(block, known, maybe)
            slow = 75 + 25 * found.size * docs // max(1, total)
            impact = 1_000_000_000 * found.times // (1000 * found.times + 12 * slow[found.text])
            length = np.sqrt(np.bincount(found.text, weight[found.term] * impact.astype(float) ** 2, minlength=len(slow)))
            begin = np.searchsorted(found.text, np.arange(len(slow) + 1))
            order = np.argsort(-length, kind="stable")
            order = order[: int((length > 0).sum())]
            for k in range(0, len(order), BUCKET):
                own = order[k: k + BUCKET]
                text, at = _pairs(begin[own], begin[own + 1])
                for p, queries in enumerate(parts):
                    query, doc, score = search(queries, text, found.term[at], impact[at], length[own], least[p], len(known))
                    if len(query):
                        new = pa.table({"query": query, "score": score,
                                        "doc_id": batch.column("doc_id").take(pa.array(block.first + own[doc]))})
                        best[p], least[p] = _merged(pa.concat_tables([best[p], new]) if best[p] else new, len(queries.ids))
    for queries, table in zip(parts, best):
        if table:
            query = table["query"].combine_chunks()
            yield from pa.table({"item_id": queries.ids.take(query), "number": queries.number[query.to_numpy()],
                                 "doc_id": table["doc_id"], "score": table["score"]}).combine_chunks().to_batches()


def best_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``BEST`` highest-scoring rows of ``docs`` for each of ``items``.

    ``docs`` has (doc_id, text, ...), ``items`` (item_id, text, ...); other columns
    are ignored.  Only scores above 0 count, so an item without terms, or whose terms
    no document holds, has no row.  Equal scores are ranked by doc_id, NULL last.
    Repeated documents are ranked each; repeated items count once, and different
    texts under one id are ranked apart.
    """
    kinds = [items.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()]
    texts, out = docs.select("doc_id", F.col("text").cast("string").alias("text")), None
    items = items.select("item_id", F.col("text").cast("string").alias("text")).distinct()
    parts = -(-max(1, items.count()) // GROUP)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        column = own["text"].combine_chunks() if own.num_rows else pa.array([], pa.string())
        cut = list(blocks(column))
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *[_terms(b)[0] for b in cut]]))
        counts = dict(map(tuple, texts.mapInArrow(partial(_count, known=known), "term long, n long")
                                      .groupBy("term").agg(F.sum("n")).collect()))
        total, holding = counts.get(-1, 0), np.array([counts.get(k, 0) for k in range(len(known))], np.int64)
        weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        found = [vectors(b, known, _filter(known)) for b in cut]
        found = Vectors(np.concatenate([np.zeros(0, np.int64), *[f.text + b.first for f, b in zip(found, cut)]]),
                        *[np.concatenate([np.zeros(0, np.int64), *x]) for x in list(zip(*found))[1:] or [[]] * 3])
        queries = prepare(own, np.arange(own.num_rows) * parts + part, found, weight)
        result = texts.mapInArrow(
            partial(_search, known=known, weight=weight, parts=queries, docs=total, total=counts.get(-2, 0)),
            f"item_id {kinds[0]}, number long, doc_id {kinds[1]}, score long")
        out = result if out is None else out.union(result)
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
               .select("item_id", "rank", "doc_id", "score"))
