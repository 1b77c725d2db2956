"""Token sequences of one length, filled by minimum bin slack.

Documents become token ids, each followed by an end id.  Documents longer than
a sequence are cut into full sequences and one shorter first piece; no other
document is ever cut.  The pieces are then packed: the fullest combination of
the lengths still there is found by subset-sum dynamic programming over bit
sets, and taken out as often as the lengths allow.  Only the number of pieces
of each length matters for that, so the search works on one small table,
whatever the size of the corpus, and its result is a list of patterns with
their repeats.  Pieces find their place by their rank among those of their
length.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclip.llm.textbytes import Block, blocks
from lexiclip.operators.ordered import dense_ranks
from lexiclip.session import run_dir
from lexiclip.sources.tables import materialize

# How byte-level vocabularies of this family split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CAPACITY = 1024
END_ID = 2
BLOCK = 8 << 20      # bytes of text that share one table of encoded words
SENT = 1 << 14       # pieces in one Arrow batch
# A token starts at a space before these bytes, whatever stands around it: they
# begin no white space, neither ASCII nor beyond.
_STARTS = np.ones(256, bool)
_STARTS[[*range(33), 127, 0xC2, 0xE1, 0xE2, 0xE3]] = False


class Pattern(NamedTuple):
    """One way to fill a sequence, and how many sequences are filled like that."""

    lengths: list[int]
    times: int


def load(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file: lines of a token in base 64 and its id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encode(block: Block, tokenizer: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each with an end id, and where each text begins.

    Texts are cut at spaces where a token always begins, and each distinct part is
    encoded once; the ids equal those of whole texts.
    """
    data, offsets = block.data, block.offsets
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = (data[:-1] == 32) & _STARTS[data[1:]] if len(data) > 1 else False
    cut[offsets[:-1]] = True
    cut[-1] = True
    bounds = np.flatnonzero(cut)
    parts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
    known = parts.dictionary_encode()
    flat, size = array("I"), array("q")
    for part in known.dictionary.to_pylist():
        ids = tokenizer.encode_ordinary(part)
        flat.extend(ids)
        size.append(len(ids))
    flat.append(END_ID)
    size.append(1)
    flat, size = np.frombuffer(flat, np.uint32), np.frombuffer(size, np.int64)
    first = np.cumsum(size) - size
    begin = np.searchsorted(bounds[:-1], offsets)
    code = np.insert(known.indices.to_numpy().astype(np.int64), begin[1:], len(size) - 1)
    count = size[code]
    ends = np.cumsum(count)
    place = np.repeat(first[code] - (ends - count), count) + np.arange(int(ends[-1]) if len(ends) else 0)
    return flat[place], np.r_[0, ends][begin + np.arange(len(begin))]


def cut(begin: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, piece, start, length) of the pieces; all but a text's first have ``capacity`` tokens."""
    total = np.diff(begin)
    pieces = -(-total // capacity)
    text = np.repeat(np.arange(len(total)), pieces)
    piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    head = (total - capacity * (pieces - 1))[text]
    start = np.where(piece > 0, head + capacity * (piece - 1), 0)
    return text, piece, start, np.where(piece > 0, capacity, head)


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    tokenizer = load(path)
    for batch in batches:
        for block in blocks(batch.column("text"), BLOCK):
            ids, begin = encode(block, tokenizer)
            text, piece, start, length = cut(begin, capacity)
            ends = np.cumsum(length)
            for k in range(0, len(text), SENT):
                own = slice(k, k + SENT)
                first, last = int(ends[k] - length[k]), int(ends[own][-1])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(block.first + text[own])), pa.array(piece[own], pa.int32()),
                    pa.array(start[own]), pa.array(length[own]),
                    pa.BinaryArray.from_buffers(pa.binary(), len(text[own]), [
                        None, pa.py_buffer((np.r_[first, ends[own]] - first).astype(np.int32) * 4),
                        pa.py_buffer(ids[first:last].astype("<u4"))])],
                    names=["doc_id", "piece", "start", "length", "ids"])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids) of each piece of ``docs`` (doc_id, text, ...).

    ``tokenizer`` is the path of a rank file that every executor can open; names of
    special tokens in a text are ordinary text.  ``piece`` counts from
    0, ``start`` is the number of the document's ids before it, and ``ids`` holds
    ``length`` little-endian 32-bit numbers.  NULL and empty texts have the end id
    only.  Repeated rows have pieces of their own; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_pieces, path=tokenizer, capacity=capacity),
        f"doc_id {kind}, piece int, start long, length long, ids binary")


def fullest(counts: dict[int, int], capacity: int) -> list[int]:
    """Available lengths, repeats included, whose sum is the largest up to ``capacity``.

    The longest length is always among them, as it is the hardest to place later.
    Bit s of a set says that the sum s can be reached; sets are kept for each
    length, so the sum can be taken apart again.
    """
    lengths = sorted((n for n in counts if counts[n]), reverse=True)
    head, whole = lengths[0], (1 << capacity - lengths[0] + 1) - 1
    reached, steps = 1, []
    for length in lengths:
        left = min(counts[length] - (length == head), (capacity - head) // length)
        copies = 1
        while left > 0:
            copies = min(copies, left)
            steps.append((length, copies, reached))
            reached |= reached << length * copies & whole
            left -= copies
            copies *= 2
        if reached >> capacity - head:
            break
    total, out = reached.bit_length() - 1, [head]
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            out += [length] * copies
            total -= length * copies
    return out


def patterns(counts: dict[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    """Patterns that use up all ``counts`` pieces of each length."""
    counts, out = dict(counts), []
    while any(counts.values()):
        lengths = fullest(counts, capacity)
        times = min(counts[n] // lengths.count(n) for n in set(lengths))
        for n in lengths:
            counts[n] -= times
        out.append(Pattern(lengths, times))
    return out


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, length, ...) with ``sequence_id`` and ``offset``, their place in a sequence.

    Sequences hold at most ``capacity`` tokens, without gaps from 0.  Lengths must
    lie between 1 and ``capacity``.  All other columns are kept; ``sequence_id`` and
    ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    pieces = materialize(spark, pieces.drop("sequence_id", "offset"), f"{run_dir(spark, 'packing')}/pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not all(n and 0 < n <= capacity for n in counts):
        raise ValueError(f"Lengths must lie between 1 and {capacity}")
    # Copies of a length within a pattern take ranks in turn, `times` each.
    used, table, sequence = dict.fromkeys(counts, 0), [], 0
    for lengths, times in patterns(counts, capacity):
        offset = 0
        for n in lengths:
            table.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    places = spark.createDataFrame(table, "length long, _first long, _sequence long, offset long")
    order = [c for c in ("doc_id", "piece", "start") if c in pieces.columns]
    ranked = dense_ranks(pieces, ["length"], [F.col(c) for c in order], "_rank")
    # A rank lies in the last range that begins before it; at most `capacity` lengths have ranges.
    ranges = places.groupBy("length").agg(F.array_sort(F.collect_list(F.struct("_first", "_sequence", "offset"))).alias("_ranges"))
    at = F.col("_rank") - 1
    own = F.element_at(F.filter("_ranges", lambda r: r["_first"] <= at), -1)
    return (ranked.join(F.broadcast(ranges), "length").withColumn("_own", own)
                  .select(*pieces.columns, (F.col("_own._sequence") + at - F.col("_own._first")).alias("sequence_id"), "_own.offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids, starts): the filled sequences, their ids as in ``token_pieces``, and where pieces begin.

    ``packed`` has the columns of ``token_pieces`` and ``pack``.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("_parts")).select(
        "sequence_id", F.aggregate("_parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
        F.col("_parts.offset").alias("starts"))
