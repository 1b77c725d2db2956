"""HTML pages as sequences of text blocks with their place in the page."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Elements whose content is no page text.
_HIDDEN = frozenset("script style title noscript template svg textarea select iframe object".split())
_OPEN = re.compile(r"<(?:(/?)([A-Za-z][A-Za-z0-9-]*)|[!?/])")
_MARK = re.compile(r"""[>"']""")
NESTED = 100         # elements deeper than that count as siblings of the last one around them
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PART = re.compile(r"[a-z]+|[0-9]+")

# Elements that do not end a block of running text; void ones are never open.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small "
                   "span strike strong sub sup time tt u var wbr br img input".split())
VOID = frozenset("area base col embed hr link meta param source track".split())
# An element of the key closes open elements of the value that nothing else holds.
CLOSES = {"p": ("p",), "li": ("p", "li"), "tr": ("p", "td", "th", "tr"), "td": ("p", "td", "th"), "th": ("p", "td", "th"),
          "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"), "option": ("option",)}
_ENDS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol "
                    "pre section table ul".split())


class Tag(NamedTuple):
    """A tag or comment in a page, with all that it hides; those of no element have no name."""

    start: int
    end: int
    closing: bool = False
    name: str = ""
    attributes: str = ""


def _closes_itself(attributes: str) -> bool:
    """Whether a tag ends with a slash that is not the end of an unquoted value."""
    *before, last = attributes.rsplit(None, 1) or [""]
    value = last.partition("=")[2] or (last if before and before[0].endswith("=") else "")
    return last.endswith("/") and (not value or value[-2:-1] in ('"', "'"))


def tags(page: str) -> Iterator[Tag]:
    """The tags of a page from left to right, in time proportional to its length.

    A ``>`` within quotes does not end a tag.  If the quotes of a tag are never closed,
    quotes no longer count from there on.  A ``<`` that no ``>`` follows is text.
    """
    at, quotes, last, closers = 0, True, page.rfind(">"), {}
    while found := _OPEN.search(page, at):
        start, after = found.span()
        if page.startswith("<!--", start):
            at = page.find("-->", start + 4) + 3
            at = at if at > 2 else len(page)
            yield Tag(start, at)
            continue
        if start > last:
            return
        end = after
        while quotes and found[2] and (mark := _MARK.search(page, end)) and mark[0] != ">":
            end = page.find(mark[0], mark.end()) + 1
            quotes = end > 0
        if quotes and found[2]:
            end = page.find(">", end)
            quotes = end >= 0
        if not (quotes and found[2]):
            end = page.find(">", after)
        name, attributes, at = (found[2] or "").lower(), page[after:end], end + 1
        if name in _HIDDEN and not found[1]:
            if not (name == "svg" and _closes_itself(attributes)):
                if name not in closers:
                    closers[name] = re.compile(rf"</{name}\s*+>", re.IGNORECASE)
                close = closers[name].search(page, at)
                at = close.end() if close else len(page)
            yield Tag(start, at)
        else:
            yield Tag(start, at, bool(found[1]), name, attributes)


class Leaf(NamedTuple):
    """A block: its text, the elements around it from the outside in, and how much of it is links."""

    text: str
    path: tuple[tuple[str, ...], ...]
    linked: float


def leaves(page: str) -> list[Leaf]:
    """The text blocks of a page in order.

    Character references are decoded, white space becomes single spaces, and
    blocks without text are left out.  Unclosed and stray tags are tolerated.
    """
    out: list[Leaf] = []
    path: list[tuple[str, ...]] = []
    parts: list[str] = []
    last, linked, in_link = 0, 0, False

    def flush() -> None:
        nonlocal linked
        text = "".join(parts)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            out.append(Leaf(text, tuple(path), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for tag in tags(page):
        if tag.start > last:
            parts.append(page[last: tag.start])
            linked += in_link * (tag.start - last)
        last, name = tag.end, tag.name
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not tag.closing
            elif name in ("br", "img", "input"):
                parts.append(" ")
            continue
        flush()
        if tag.closing:
            for k in range(len(path) - 1, -1, -1):
                if path[k][0] == name:
                    del path[k:]
                    break
        elif name not in VOID:
            closed = CLOSES.get(name, ("p",) if name in _ENDS_P else ())
            while path and path[-1][0] in closed:
                path.pop()
            names = " ".join(m[1] or m[2] or m[3] or "" for m in _NAMES.finditer(tag.attributes)) if "=" in tag.attributes else ""
            if len(path) < NESTED:
                path.append((name, *_PART.findall(names.lower())))
    parts.append(page[last:])
    flush()
    return out
