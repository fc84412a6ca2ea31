"""Tokens, hashtags and sentences of post text, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, numbers and underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"
# A hashtag is '#' directly followed by such a run; the run is the tag.
HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"
# Sentences end at line ends, and after '.', '!' or '?' followed by a space or tab.
SENTENCE_BREAK = r"(?<=[.!?])(?=[ \t])|\r\n|\n|\r"


def tokens(text: Column) -> Column:
    """Tokens of the lower-cased text (an empty array for empty text)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def hashtags(text: Column) -> Column:
    """Hashtags of the lower-cased text, without '#', in order of use."""
    return F.regexp_extract_all(F.lower(text), F.lit(HASHTAG_PATTERN), 1)


def mentions_any(text: Column, terms_lower: Column) -> Column:
    """True when some token equals one of the (lower-cased) terms."""
    return F.coalesce(F.arrays_overlap(tokens(text), terms_lower), F.lit(False))


def sentences(text: Column) -> Column:
    """Sentence texts: cut, trimmed of spaces and tabs, empty pieces dropped."""
    pieces = F.split(text, SENTENCE_BREAK)
    trimmed = F.transform(pieces, lambda p: F.trim(p, F.lit(" \t")))
    return F.filter(trimmed, lambda p: p != F.lit(""))
