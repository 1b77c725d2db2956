"""Text expressions: white space, tokens and readability counts.

The same character classes are written into the DuckDB reference SQL, so both
engines agree on what white space, a word character and a vowel are.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, as a regex character-class body.
WHITE_SPACE = (r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
# A word character: a Unicode letter or number.
WORD_CHAR = r"\p{L}\p{N}"
TOKEN_RE = f"[{WORD_CHAR}]+"
# Vowels for syllable counting: a e i o u y and their accented lower-case forms,
# which are the letters that decompose into one of them and marks.
VOWELS = "aeiouy" + "".join(
    c for c in map(chr, range(0xC0, 0x2000))
    if c.islower() and len(d := unicodedata.normalize("NFD", c)) > 1 and d[0] in "aeiouy")


def lit_re(pattern: str) -> Column:
    return F.lit(pattern)


def strip_ws(col: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(col, f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$", "")


def tokens(col: Column) -> Column:
    """Maximal runs of letters and digits, in text order."""
    return F.regexp_extract_all(col, lit_re(TOKEN_RE), F.lit(0))


# Spelled as a range first, so that plain letters are told apart without a look at the list.
_ACCENTED = rf"[\x{{C0}}-\x{{1FFF}}&&[{VOWELS[6:]}]]"
_INSIDE = f"[^{WHITE_SPACE}]"


def plain_words(col: Column) -> Column:
    """The text's words in lower case, apart by white space: only letters, digits and white
    space stay, and every accented vowel reads as an a."""
    cleaned = F.regexp_replace(F.coalesce(col, F.lit("")), f"[^{WORD_CHAR}{WHITE_SPACE}]", "")
    return F.regexp_replace(F.lower(cleaned), _ACCENTED, "a")


def word_count(plain: Column) -> Column:
    """The number of words of :func:`plain_words`."""
    return F.regexp_count(plain, lit_re(f"{_INSIDE}+")).cast("long")


def syllable_count(plain: Column) -> Column:
    """Syllables of :func:`plain_words`: per word its vowel groups, less a final
    silent e (not after l), and at least one.

    Counted over the whole text: all groups, less all silent ones, and one more for
    each word that has no group left.
    """
    groups = F.regexp_count(plain, lit_re("[aeiouy]+"))
    silent = F.regexp_count(plain, lit_re(f"(?<!l)e(?!{_INSIDE})"))
    consonants = f"[^aeiouy{WHITE_SPACE}]"
    bare = F.regexp_count(plain, lit_re(
        f"(?<!{_INSIDE})(?:{consonants}++|{consonants}*+[aeiouy]*(?<!l)e)(?!{_INSIDE})"))
    return (groups - silent + bare).cast("long")


# From its first word character on, a piece between sentence ends is met once.
_PIECE = f"[{WORD_CHAR}][^.!?]*+"


def sentence_count(col: Column) -> Column:
    """Pieces between runs of . ! ? that hold a word; at least one."""
    return F.greatest(F.lit(1), F.regexp_count(F.coalesce(col, F.lit("")), lit_re(_PIECE))).cast("long")


def grade(words: Column, sentences: Column, syll: Column) -> Column:
    """Flesch-Kincaid grade, 0.0 for a text without words."""
    w = words.cast("double")
    return F.when(words > 0,
                  F.lit(0.39) * (w / sentences.cast("double"))
                  + F.lit(11.8) * (syll.cast("double") / w)
                  - F.lit(15.59)).otherwise(F.lit(0.0))


# Sentence counting over a concatenation of texts is order dependent but
# associative: each text is summarised as (has_end, lead, inner, trail) and the
# summaries fold left to right.  ``has_end`` says the text holds an end mark;
# ``lead`` whether the piece before its first mark holds a word (for a text
# without marks: whether it holds a word at all); ``inner`` the number of
# word-holding pieces between its first and last marks; ``trail`` whether the
# piece after its last mark holds a word.  Joining texts with a space adds no
# mark and no word, so folding the summaries counts the sentences of the
# joined text exactly, in any grouping of consecutive texts.

def sentence_summary(col: Column) -> Column:
    text = F.coalesce(col, F.lit(""))
    has_end = text.rlike("[.!?]")
    lead = text.rlike(rf"\A[^.!?{WORD_CHAR}]*+[{WORD_CHAR}]")
    trail = text.rlike(rf"(?:\A|[.!?])[^.!?{WORD_CHAR}]*+{_PIECE}\z")
    inner = F.regexp_count(text, lit_re(_PIECE)) - lead.cast("int") - trail.cast("int")
    return F.struct(has_end.alias("has_end"), lead.alias("lead"),
                    F.when(has_end, inner).otherwise(F.lit(0)).cast("long").alias("inner"), trail.alias("trail"))


def summary_zero() -> Column:
    return F.struct(F.lit(False).alias("has_end"), F.lit(False).alias("lead"),
                    F.lit(0).cast("long").alias("inner"), F.lit(False).alias("trail"))


def summary_merge(a: Column, b: Column) -> Column:
    both = a["has_end"] & b["has_end"]
    return F.struct(
        (a["has_end"] | b["has_end"]).alias("has_end"),
        F.when(a["has_end"], a["lead"]).otherwise(a["lead"] | b["lead"]).alias("lead"),
        F.when(both, a["inner"] + b["inner"] + (a["trail"] | b["lead"]).cast("long"))
         .when(a["has_end"], a["inner"]).otherwise(b["inner"]).alias("inner"),
        F.when(b["has_end"], b["trail"])
         .when(a["has_end"], a["trail"] | b["lead"])
         .otherwise(a["lead"] | b["lead"]).alias("trail"),
    )


def summary_sentences(s: Column) -> Column:
    n = F.when(s["has_end"],
               s["lead"].cast("long") + s["inner"] + s["trail"].cast("long")
               ).otherwise(s["lead"].cast("long"))
    return F.greatest(F.lit(1).cast("long"), n)
