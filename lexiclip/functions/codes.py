"""Identifiers, keys, time codes and storage locations as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4122 name-space id of URLs, as 32 hex digits.
URL_NAMESPACE_HEX = "6ba7b8119dad11d180b400c04fd430c8"

# Part-of-speech names and their one-letter codes; other values pass through.
POS_CODES = {"n": "n", "v": "v", "a": "a", "r": "r", "prep": "p", "conj": "c",
             "pron": "m", "det": "d", "interj": "i"}


# ---------------------------------------------------------------- video uids

def uid_candidate(name: Column) -> Column:
    """The second path part under ``uploads/``, else the name with '/' -> '-'."""
    parts = F.split(name, "/", -1)
    return F.when((F.element_at(parts, 1) == "uploads") & (F.size(parts) >= 2),
                  F.element_at(parts, 2)).otherwise(F.regexp_replace(name, "/", "-"))


def is_uuid_text(candidate: Column) -> Column:
    """True when the text is a UUID once 'urn:', 'uuid:', outer braces and
    hyphens are removed: exactly 32 hex digits."""
    bare = F.regexp_replace(candidate, "urn:|uuid:", "")
    bare = F.regexp_replace(bare, r"^[{}]+|[{}]+$", "")
    bare = F.regexp_replace(bare, "-", "")
    return bare.rlike("^[0-9a-fA-F]{32}$")


def uuid5_url(name: Column) -> Column:
    """Name-based UUID version 5 of the UTF-8 ``name`` in the URL name space."""
    digest = F.sha1(F.concat(F.unhex(F.lit(URL_NAMESPACE_HEX)), F.encode(name, "UTF-8")))
    h = F.substring(digest, 1, 32)
    variant = F.lower(F.hex(F.lit(8) + F.conv(F.substring(h, 17, 1), 16, 10).cast("int")
                            .bitwiseAND(F.lit(3))))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("5"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)),
                       F.substring(h, 21, 12))


def video_uid(name: Column) -> Column:
    """The public uid of an uploaded object: its embedded UUID as written,
    otherwise the UUID version 5 of the whole name."""
    cand = uid_candidate(name)
    return F.when(is_uuid_text(cand), cand).otherwise(uuid5_url(name))


# ---------------------------------------------------------------- time codes

def millis(seconds: Column) -> Column:
    """Seconds rounded half up to whole milliseconds."""
    return F.floor(seconds * F.lit(1000.0) + F.lit(0.5)).cast("long")


def clock(seconds: Column) -> Column:
    """``HH:MM:SS.mmm``; hours are at least two digits and do not wrap."""
    ms = millis(seconds)
    return F.format_string("%02d:%02d:%02d.%03d",
                           F.floor(ms / 3600000).cast("long"),
                           (F.floor(ms / 60000) % 60).cast("long"),
                           (F.floor(ms / 1000) % 60).cast("long"),
                           (ms % 1000).cast("long"))


def tenths_text(seconds: Column) -> Column:
    """Seconds to one decimal, tenths rounded half up from milliseconds."""
    t = F.floor((millis(seconds) + F.lit(50)) / 100).cast("long")
    return F.format_string("%d.%d", F.floor(t / 10).cast("long"), (t % 10).cast("long"))


def short_clock(seconds: Column) -> Column:
    """``MM:SS.s (N.Ns)`` with tenths rounded half up from milliseconds."""
    t = F.floor((millis(seconds) + F.lit(50)) / 100).cast("long")
    in_minute = t % 600
    return F.format_string("%02d:%02d.%d (%d.%ds)",
                           F.floor(t / 600).cast("long"),
                           F.floor(in_minute / 10).cast("long"), (in_minute % 10).cast("long"),
                           F.floor(t / 10).cast("long"), (t % 10).cast("long"))


def parse_clock(text: Column) -> Column:
    """``HH:MM:SS.mmm`` or ``HH:MM:SS,mmm`` to seconds (exact milliseconds)."""
    m = F.regexp_extract_all(text, F.lit(r"\d+"), F.lit(0))
    ms = (F.element_at(m, 1).cast("long") * 3600000 + F.element_at(m, 2).cast("long") * 60000
          + F.element_at(m, 3).cast("long") * 1000 + F.element_at(m, 4).cast("long"))
    return ms.cast("double") / F.lit(1000.0)


# ---------------------------------------------------------------- lexicon codes

def pos_code(pos: Column) -> Column:
    """One-letter part-of-speech code; 'N/A' gives NULL, unknown values pass."""
    mapping = F.create_map(*[F.lit(x) for kv in POS_CODES.items() for x in kv])
    return (F.when(pos == "N/A", F.lit(None).cast("string"))
             .when(F.map_contains_key(mapping, pos), F.element_at(mapping, pos))
             .otherwise(pos))


def unit_key(model: Column, lemma: Column, definition: Column) -> Column:
    """``{model}:{lemma}:def_{first 8 hex digits of md5(definition)}``."""
    h = F.substring(F.md5(F.encode(F.coalesce(definition, F.lit("")), "UTF-8")), 1, 8)
    return F.concat(model, F.lit(":"), lemma, F.lit(":def_"), h)


# ---------------------------------------------------------------- storage locations

def gs_object(uri: Column) -> Column:
    """The object part of ``gs://bucket/object``; NULL when malformed."""
    obj = F.regexp_extract(uri, r"^gs://[^/]+/(.+)$", 1)
    return F.when(obj != "", obj)


def artifact_uris(uid: Column, storage_path: Column, raw_bucket: str, hls_bucket: str,
                  transcript_bucket: str) -> list[Column]:
    obj = gs_object(storage_path)
    return [
        obj.isNotNull().alias("valid"),
        obj.alias("object"),
        F.concat(F.lit(f"{raw_bucket}/"), obj).alias("raw_uri"),
        F.concat(F.lit(f"{hls_bucket}/encoded/"), uid, F.lit("/manifest.m3u8")).alias("hls_uri"),
        F.concat(F.lit(f"{transcript_bucket}/"), uid, F.lit("/asr.json")).alias("asr_uri"),
        F.concat(F.lit(f"{transcript_bucket}/"), uid, F.lit("/subs.vtt")).alias("vtt_uri"),
    ]
