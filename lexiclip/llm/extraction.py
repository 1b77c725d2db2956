"""Main text of web pages by a recurrent block labeller.

A page is a sequence of text blocks.  Each block is described by a hashed
vector of the elements around it, a hashed vector of its words and a few
measures of its form.  A bidirectional LSTM reads the whole sequence and
labels every block as main text or not, so a block is judged in the context of
the whole document.

No page is labelled by hand.  The labeller learns from a sample of pages in
which element names that state their role (``nav``, ``footer``, ``comments``,
``article``, ...) give the labels.  As pages of one site use few such names,
training pages are varied: boilerplate parts are renamed to others of their
kind, and copies of blocks are put into parts that the page lacks, so that all
names in the lists below are learned.  Other copies lose their names but keep
their labels, so that words, links and the blocks around must decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclip.llm.page_blocks import Leaf, leaves
from lexiclip.llm.textbytes import blocks, words

SAMPLE = 300         # pages that the labeller is trained on, about
VARIANTS = 4         # varied copies of each
PATH, WORDS, FORM, HIDDEN = 256, 64, 5, 12
LONGEST = 200        # blocks of a page that the labeller learns from, and below its characters
LONGEST_HTML = 200_000
DEPTH = 8            # elements around a block that are read, from the inside out
STEPS, RATE = 300, 0.01

# Element names, classes and ids that state the role of a part of a page.
BOILERPLATE = (
    "ad ads advert advertisement aside author banner breadcrumb breadcrumbs button comment comments consent cookie cookies "
    "copyright dialog disclaimer disqus footer form header legal links login masthead menu meta modal nav navbar navigation "
    "newsletter notice pagination popup privacy promo promoted recommended related replies reply respond search share sharing "
    "sidebar signup sitemap social sponsor sponsored subscribe tags toolbar trending widget").split()
MAIN = "article body content entry main post story text".split()
_ROLE = {**dict.fromkeys(BOILERPLATE, False), **dict.fromkeys(MAIN, True)}
_WRAPPERS = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "search", "article", "main"}


def role(leaf: Leaf) -> bool:
    """Whether the innermost part with a stated role holds main text; without any, it does."""
    for names in reversed(leaf.path[1:] if leaf.path and leaf.path[0][0] == "html" else leaf.path):
        stated = [_ROLE[n] for n in names if n in _ROLE]
        if stated:
            return all(stated)
    return True


def _named(name: str) -> tuple[str, ...]:
    return (name,) if name in _WRAPPERS else ("div", name)


def vary(page: list[Leaf], draw: np.random.Generator) -> tuple[list[Leaf], list[bool]]:
    """A page with its parts renamed and parts added, and the labels of its blocks."""
    new: dict[tuple, tuple[str, ...]] = {}

    def renamed(names: tuple[str, ...]) -> tuple[str, ...]:
        stated = [_ROLE[n] for n in names if n in _ROLE]
        if names not in new:
            pool = (MAIN if all(stated) else BOILERPLATE) if stated and names[0] != "body" else None
            new[names] = _named(str(draw.choice(pool))) if pool and draw.random() < 0.7 else names
        return new[names]

    out = [(leaf._replace(path=tuple(map(renamed, leaf.path))), role(leaf)) for leaf in page]
    inside = [k for k, (leaf, main) in enumerate(out) if main]
    if draw.random() < 0.1:  # bare text, or paragraphs and nothing else
        bare = ((), (("p",),), (("html",), ("body",), ("p",)))[int(draw.integers(3))]
        out, inside = [(out[k][0]._replace(path=bare), True) for k in inside[: int(draw.integers(1, 6))]] or out, []
    for _ in range(int(draw.integers(0, 5)) if inside else 0):
        block = page[int(draw.integers(len(page)))]
        part = _named(str(draw.choice(BOILERPLATE)))
        at = int(draw.integers(len(out) + 1))
        around = out[inside[0]][0].path[:3] if draw.random() < 0.5 else (("html",), ("body",))
        leaf = Leaf(block.text, (*around, part, ("p",)), block.linked)
        out[at:at] = [(leaf, False)] * int(draw.integers(1, 4))
    return [leaf for leaf, _ in out], [main for _, main in out]


def unnamed(page: list[Leaf], plain: bool) -> list[Leaf]:
    """A page without classes and ids; if ``plain``, elements that state a role become ``div`` too."""
    def bare(names: tuple[str, ...]) -> tuple[str, ...]:
        return ("div",) if plain and names[0] in _WRAPPERS else names[:1]
    return [leaf._replace(path=tuple(map(bare, leaf.path))) for leaf in page]


def _hash(name: str) -> int:
    value = 2166136261
    for byte in name.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return value % (PATH // 2)


_SLOT: dict[str, int] = {}


def describe(pages: list[list[Leaf]]) -> np.ndarray:
    """The input vectors of all blocks, page after page."""
    flat = [leaf for page in pages for leaf in page]
    out = np.zeros((len(flat), PATH + WORDS + FORM), np.float32)
    rows, slots = [], []
    for k, leaf in enumerate(flat):
        nearest = True  # the innermost part that states its role has slots of its own
        for names in leaf.path[:-DEPTH - 1:-1]:
            stated = False
            for name in names:
                if name not in _SLOT:
                    _SLOT[name] = _hash(name)
                stated |= name in _ROLE and name != "body"
                rows.append(k)
                slots.append(_SLOT[name] + (PATH // 2 if nearest and name in _ROLE else 0))
            nearest &= not stated
    out[rows, slots] = 1
    first = 0
    for block in blocks(pa.array([leaf.text for leaf in flat], pa.string())):
        found, size = words(block), len(block.offsets) - 1
        owner = np.repeat(np.arange(size), np.diff(found.begin))
        counts = np.bincount(owner * WORDS + (found.hashes % np.uint64(WORDS)).astype(np.int64), minlength=size * WORDS)
        counts = np.sqrt(counts.reshape(size, WORDS))
        out[first: first + size, PATH: PATH + WORDS] = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
        out[first: first + size, -FORM] = np.log1p(np.diff(found.begin)) / 4
        first += size
    place = np.concatenate([np.arange(len(page)) / max(1, len(page)) for page in pages]) if flat else []
    out[:, -FORM + 1], out[:, -FORM + 2] = place, [leaf.linked for leaf in flat]
    out[:, -FORM + 3], out[:, -FORM + 4] = [leaf.text[-1] in ".!?" for leaf in flat], 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def start(seed: int = 3) -> dict[str, np.ndarray]:
    draw, size = np.random.default_rng(seed), PATH + WORDS + FORM
    net = {}
    for way in "fb":
        net[f"x{way}"] = draw.normal(0, 0.1, (size, 4 * HIDDEN)).astype(np.float32)
        net[f"h{way}"] = draw.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
    net["out"] = draw.normal(0, 0.2, 2 * HIDDEN).astype(np.float32)
    net["bias"] = np.zeros(1, np.float32)
    return net


def _run(net: dict, way: str, x: np.ndarray, mask: np.ndarray, learning: bool = False) -> tuple[np.ndarray, list]:
    """One direction over (time, page, feature); returns the states and, for learning, what the way back needs."""
    drive = x @ net[f"x{way}"]
    h, c = np.zeros((x.shape[1], HIDDEN), np.float32), np.zeros((x.shape[1], HIDDEN), np.float32)
    states, trace = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
        z = drive[t] + h @ net[f"h{way}"]
        i, f, o = np.split(_sigmoid(z[:, : 3 * HIDDEN]), 3, axis=1)
        g, m = np.tanh(z[:, 3 * HIDDEN:]), mask[t][:, None]
        before, c = (h, c), m * (f * c + i * g)
        h = m * o * np.tanh(c)
        states[t] = h
        if learning:
            trace.append((t, i, f, o, g, *before, c))
    return states, trace


def _back(net: dict, way: str, x: np.ndarray, mask: np.ndarray, trace: list, slope: np.ndarray, grad: dict) -> None:
    """Backpropagation through time of one direction."""
    dh, dc, drive = np.zeros_like(slope[0]), np.zeros_like(slope[0]), np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
    for t, i, f, o, g, h, c, new in reversed(trace):
        m, flat = mask[t][:, None], np.tanh(new)
        dh = (dh + slope[t]) * m
        dc = (dc + dh * o * (1 - flat ** 2)) * m
        drive[t] = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * flat * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
        grad[f"h{way}"] += h.T @ drive[t]
        dh, dc = drive[t] @ net[f"h{way}"].T, dc * f
    grad[f"x{way}"] += x.reshape(-1, x.shape[2]).T @ drive.reshape(-1, 4 * HIDDEN)


def _padded(vectors: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    steps = np.arange(lengths.max())[:, None]
    mask = steps < lengths
    x = np.zeros((*mask.shape, vectors.shape[1]), np.float32)
    x.transpose(1, 0, 2)[mask.T] = vectors
    return x, mask.astype(np.float32)


def train(pages: list[list[Leaf]]) -> dict[str, np.ndarray]:
    """Fit the labeller on varied copies of ``pages`` by Adam steps on small batches."""
    draw, net = np.random.default_rng(5), start()
    pages = [page for page in sorted(pages) if 0 < len(page) <= LONGEST]
    varied = [vary(page, draw) for page in pages for _ in range(VARIANTS)]
    varied += [(unnamed(page, plain), list(map(role, page))) for page in pages for plain in (False, True)]
    if not varied:
        return net
    vectors = [describe([page]) for page, _ in varied]
    first, second = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        picked = draw.integers(0, len(varied), 24)
        x, mask = _padded(np.concatenate([vectors[k] for k in picked]), np.array([len(vectors[k]) for k in picked]))
        label = np.zeros(mask.shape, np.float32)
        label.T[mask.T > 0] = np.concatenate([varied[k][1] for k in picked])
        grad = {k: np.zeros_like(v) for k, v in net.items()}
        (forth, trace_f), (back, trace_b) = _run(net, "f", x, mask, True), _run(net, "b", x, mask, True)
        both = np.concatenate([forth, back], axis=2)
        error = (_sigmoid(both @ net["out"] + net["bias"]) - label) * mask / mask.sum()
        grad["out"], grad["bias"] = np.einsum("tp,tph->h", error, both), error.sum(keepdims=True).reshape(1)
        slope = error[:, :, None] * net["out"]
        _back(net, "f", x, mask, trace_f, slope[:, :, :HIDDEN], grad)
        _back(net, "b", x, mask, trace_b, slope[:, :, HIDDEN:], grad)
        for k, g in grad.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            net[k] = net[k] - RATE * (first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return net


def label(pages: list[list[Leaf]], net: dict[str, np.ndarray]) -> list[np.ndarray]:
    """Per page, whether each block is main text."""
    out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = sorted((k for k, page in enumerate(pages) if page), key=lambda k: len(pages[k]))
    while order:
        # Pages of like length go together, about 8,192 padded blocks at a time.
        count = 1
        while count < len(order) and (count + 1) * len(pages[order[count]]) <= 8192:
            count += 1
        part, order = order[:count], order[count:]
        lengths = np.array([len(pages[k]) for k in part])
        x, mask = _padded(describe([pages[k] for k in part]), lengths)
        both = np.concatenate([_run(net, "f", x, mask)[0], _run(net, "b", x, mask)[0]], axis=2)
        main = both @ net["out"] + net["bias"] > 0
        for column, k in enumerate(part):
            out[k] = main[: len(pages[k]), column]
    return out


def _extract(batches: Iterator[pa.RecordBatch], net: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            pages = [leaves(page or "") for page in part.column("html").to_pylist()]
            texts = ["\n".join(leaf.text for leaf, main in zip(page, mains) if main)
                     for page, mains in zip(pages, label(pages, net))]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def fit(pages: DataFrame, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Train on about ``sample`` pages (page_id, html), picked by hash; without pages, an untrained labeller.

    Pages of more than ``LONGEST`` blocks or ``LONGEST_HTML`` characters are not learned
    from; they are labelled like all others.
    """
    share = sample / max(1, pages.count())
    chance = F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) / float(1 << 30)
    rows = pages.where((chance < share) & (F.length("html") < LONGEST_HTML)).select("html").collect()
    return train([leaves(r[0]) for r in rows])


def extract_text(pages: DataFrame, net: dict[str, np.ndarray]) -> DataFrame:
    """(page_id, url, text) per row of ``pages`` (page_id, url, html, ...).

    ``text`` holds the blocks of main text, one per line; it is empty for NULL
    and empty pages and those without main text.  Repeated pages are rows of
    their own; other columns are ignored.
    """
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    return pages.select("page_id", "url", F.col("html").cast("string").alias("html")).mapInArrow(
        partial(_extract, net=net), f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
