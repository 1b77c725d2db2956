"""Recovering JSON from model replies and checking JSON value types.

Replies arrive fenced in ```json, bare, or wrapped in prose.  Validity and
value types come from strict variant parsing; the raw text of each list
element is kept as well, because only the text tells ``3`` from ``3.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexiclip.functions.text import strip_ws

FENCE = "```"
INTEGRAL_TYPES_RE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
NUMERIC_TYPES_RE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,\d+\)|FLOAT|DOUBLE)$"
INTEGER_TEXT_RE = r"^-?[0-9]+$"


# Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def object_fields(text: Column) -> Column:
    """The fields of a JSON object, their values as text; NULL if the text is anything else.

    The text may have any length.  Parsing stops where the first value ends, so it is
    read as part of a list and of an object: what follows it would break one of them.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", STRICT)
    held = F.from_json(F.concat(F.lit('{"x":'), text, F.lit("}")), "map<string,map<string,string>>", STRICT)
    return F.when((F.size(listed) == 1) & (F.size(held) == 1), F.get(listed, F.lit(0)))


def recover_json(reply: Column) -> Column:
    """The JSON object text inside a model reply.

    The first part between fences that is an object wins; otherwise fences are removed.  The
    result is trimmed and, unless it already starts with '{' and ends with
    '}', cut from the first '{' to the last '}'.
    """
    between = F.filter(F.split(reply, FENCE), lambda part, i: i % 2 == 1)
    bodies = F.transform(between, lambda part: strip_ws(F.regexp_replace(part, "^json", "")))
    fenced = F.get(F.filter(bodies, lambda b: b.startswith("{") & b.endswith("}")), F.lit(0))
    unfenced = F.regexp_replace(F.regexp_replace(reply, "```json", ""), "```", "")
    text = strip_ws(F.when(fenced.isNotNull(), fenced)
                     .when(reply.contains("```"), unfenced)
                     .otherwise(reply))
    first = F.instr(text, "{")
    last = F.length(text) - F.instr(F.reverse(text), "}") + 1
    braced = text.startswith("{") & text.endswith("}")
    has_both = (F.instr(text, "{") > 0) & (F.instr(text, "}") > 0)
    cut = F.when(last >= first, F.substring(text, first, last - first + 1)).otherwise(F.lit(""))
    return F.when(braced | ~has_both, text).otherwise(cut)


def annotation_list(text: Column) -> tuple[Column, Column]:
    """(is the text a JSON object with an 'annotations' list, raw element texts)."""
    v = F.try_parse_json(text)
    is_list = F.coalesce(
        F.schema_of_variant(F.try_variant_get(v, "$.annotations", "variant")).startswith("ARRAY"),
        F.lit(False))
    raw = F.from_json(text, "struct<annotations: array<string>>")["annotations"]
    typed = F.from_json(text, "struct<annotations: array<variant>>")["annotations"]
    # Read as text, a string loses its quotes and a null vanishes; both are written out again.
    elements = F.zip_with(raw, typed, lambda r, v: F.when(
        r.isNull() | (F.schema_of_variant(v) == "STRING"), F.coalesce(F.to_json(v), F.lit("null"))).otherwise(r))
    return is_list, elements


def scene_list(text: Column) -> Column:
    """The scenes (start, end, title, summary) of a reply's JSON object.

    NULL unless the object has a list of scenes that all have numbers as start
    and end and strings as title and summary.
    """
    v = F.try_parse_json(text)
    is_list = F.coalesce(vtype(v, "$.scenes").startswith("ARRAY"), F.lit(False))
    scenes = F.from_json(text, "struct<scenes: array<variant>>")["scenes"]
    sound = F.forall(scenes, lambda s: is_number(s, "$.start") & is_number(s, "$.end")
                     & is_string(s, "$.title") & is_string(s, "$.summary"))
    fields = (("start", "double"), ("end", "double"), ("title", "string"), ("summary", "string"))
    return F.when(is_list & sound, F.transform(scenes, lambda s: F.struct(
        *[F.try_variant_get(s, f"$.{name}", kind).alias(name) for name, kind in fields])))


def vtype(v: Column, path: str) -> Column:
    """Type name of the JSON value at ``path`` ('NULL' for JSON null), or NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_integer(v: Column, raw: Column, path: str) -> Column:
    return F.coalesce(vtype(v, path).rlike(INTEGRAL_TYPES_RE)
                      & F.get_json_object(raw, path).rlike(INTEGER_TEXT_RE), F.lit(False))


def is_number(v: Column, path: str) -> Column:
    return F.coalesce(vtype(v, path).rlike(NUMERIC_TYPES_RE), F.lit(False))


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(vtype(v, path) == "STRING", F.lit(False))
