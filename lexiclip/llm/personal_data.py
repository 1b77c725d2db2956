"""Personal data in texts: patterns propose spans, checksums confirm, context scores.

Each kind has a pattern and a validator: part ranges for IP addresses, the
Luhn sum for payment cards, digit counts for international phone numbers, the
modulo-97 sum for bank account numbers (IBAN).  A confirmed span starts with
the confidence of its kind, and words near it that name such data raise it.
Kinds whose form alone proves little (local phone numbers) are reported only
where the context does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")       # always reported when confirmed
MORE_KINDS = ("iban", "local_phone")           # reported from REPORT upwards
REPORT = 0.5
REACH = 40                                     # characters of context on either side

# Confidence of a confirmed span, and the words that raise it by 0.3.
CONFIDENCE = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.9, "local_phone": 0.3}
CONTEXT = {
    "email": ("mail", "contact", "correo", "kontakt"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "tarjeta", "carte", "karte"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "telefon"),
    "iban": ("iban", "account", "bank", "konto", "cuenta", "compte"),
    "local_phone": ("phone", "call", "tel", "mobile", "fax", "telefon"),
}

# Characters of an account number, by country.
IBAN_SIZES = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs and the look-behind keep scans linear and change no match.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_ALNUM = re.compile("[A-Za-z0-9]")
_LOCAL_PHONE = re.compile(r"(?<![\w+.)-])(?<![0-9)][ -])(?:\([0-9]{2,5}\)|[0-9]{2,5})[ /.-]{1,2}[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-]|[ .][0-9])")
_DIGIT, _WORD = re.compile("[0-9]"), re.compile(r"[^\W\d_]+")


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def mod97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ so that long runs cost linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers from left to right; words and numbers after one are no part of it.

    The country says where a number ends.  For other countries the longest end
    between words that the checksum confirms is taken.
    """
    at = 0
    while m := _IBAN.search(text, at):
        at = m.start() + 1
        ends = [k + 1 for k in range(m.start(), m.end()) if text[k] != " "]
        size = IBAN_SIZES.get(m[0][:2])
        for end in ends[size - 1: size] if size else ends[:13:-1]:
            if not _ALNUM.match(text, end) and mod97(text[m.start():end]):
                yield m.start(), end
                at = end
                break


def spans(text: str) -> list[tuple[int, int, int]]:
    """Confirmed (start, rank of the kind, end), sorted; ends are exclusive."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if 14 <= m.end() - m.start() and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 10 <= len(_digits(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
        found += [(a, 4, b) for a, b in ibans(text)]
        found += [(m.start(), 5, m.end()) for m in _LOCAL_PHONE.finditer(text)]
    return sorted(found)


def score(text: str, kind: str, start: int, end: int) -> float:
    """Confidence of a confirmed span, raised by words around it that name such data."""
    near = f"{text[max(0, start - REACH):start]} {text[end:end + REACH]}".lower()
    named = any(word in CONTEXT[kind] for word in _WORD.findall(near))
    return round(min(1.0, CONFIDENCE[kind] + 0.3 * named), 2)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = KINDS + MORE_KINDS
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    for batch in batches:
        found = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            rows = [{"kind": names[k], "start": a, "end": b, "score": score(text, names[k], a, b)}
                    for a, k, b in spans(text)]
            found.append([r for r in rows if r["kind"] in KINDS or r["score"] >= REPORT])
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "found": pa.array(found, pa.list_(kind))})


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, found) per row of ``docs`` (doc_id, text, ...).

    ``found`` lists {kind, start, end, score} by start, then by kind in the
    order of ``KINDS`` and ``MORE_KINDS``; positions count code points and ends
    are exclusive.  NULL and empty texts have an empty list.  Spans of one kind
    never overlap, those of different kinds may.
    """
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
               "found array<struct<kind: string, start: long, end: long, score: double>>")


def span_digest(found: DataFrame) -> DataFrame:
    """Counts per kind, all spans as ``kind:start:end`` text, and a hash of the always-reported ones."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("found", lambda s: s["kind"].isin(*kinds))
    base, counts = of(*KINDS), [F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"), "found")
