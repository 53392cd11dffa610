"""Title tokenization for keyword search.

A text is lower-cased; each Han-script character is one token and each
maximal run of other Unicode letters or digits is one token; everything else
separates.  (Dictionary segmentation is a join; see ``operators.segment``.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Han character, or a run of letters/digits that are not Han (Java regex).
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def tokens(text: Column) -> Column:
    """Array of tokens in order of appearance, repeats kept; null text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def tokens_with_pattern(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(pattern), 0), F.array().cast("array<string>"))


def contains_all(haystack: Column, needles: Column) -> Column:
    """Every element of ``needles`` is an element of ``haystack``."""
    return F.size(F.array_except(needles, haystack)) == F.lit(0)


def is_blank(keyword: Column) -> Column:
    """Null, empty or only white space (any width)."""
    return F.coalesce(F.regexp_replace(keyword, r"[\s\p{Z}]+", "") == F.lit(""), F.lit(True))
