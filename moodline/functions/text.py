"""Text cleaning, sentence splitting and tokenization."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodline.functions.arrays import let

ASCII_SPACE = " \t\n\x0b\f\r"

# Patterns removed from a lowercased post, in order: line feeds, repost markers, mentions, hashtags
# and URLs. They are unanchored, so 'start now' becomes 'stanow'; trained models depend on that.
# Each pattern is paired with a substring that all its matches contain, used as a prefilter.
NOISE_PATTERNS = (
    (r"\n", "\n"),
    (r"rt\s+", "rt"),
    (r"\s+@\w+", "@"),
    (r"@\w+", "@"),
    (r"\s+#\w+", "#"),
    (r"#\w+", "#"),
    (r"(https?|htt)://[\w/%.-]+", "://"),
    (r"(https?|htt)://[\w/%.-]+\s+", "://"),
    (r"(https?|htt)//[\w/%.-]+\s+", "//"),
    (r"(https?|htt)//[\w/%.-]+", "//"),
)

# Digits and punctuation that never occur in a word-vector vocabulary.
VECTOR_NOISE = r"""[0-9.:,"'()\[\]|/?!;]+"""

# Keywords that the collector tracks by default.
TRACKED_KEYWORDS = ("avengers", "football", "oscar")

PREVIEW_LENGTH = 50


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace. Non-breaking spaces are preserved."""
    return F.btrim(text, F.lit(ASCII_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only ASCII whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def remove_line_feeds(text: Column) -> Column:
    """Remove line feeds without inserting a separator."""
    return F.replace(text, F.lit("\n"))


def plain_words(text: Column) -> Column:
    """Lowercase a post, remove ``NOISE_PATTERNS`` and extract the words containing only a-z, in order."""
    cleaned = F.lower(text)
    for pattern, substring in NOISE_PATTERNS:
        cleaned = _remove_matches(cleaned, pattern, substring)
    return F.regexp_extract_all(cleaned, F.lit(r"(?<!\w)[a-z]++(?!\w)"), 0)


def _remove_matches(text: Column, pattern: str, substring: str) -> Column:
    """Remove regex matches. A much cheaper substring check runs first, since few posts need the regex."""
    return let(
        text,
        lambda col: F.when(
            col.contains(substring), F.regexp_replace(col, pattern, "")
        ).otherwise(col),
    )


def vector_words(text: Column) -> Column:
    """Normalize and tokenize text for lookup in a word-vector table."""
    cleaned = F.lower(F.regexp_replace(text, VECTOR_NOISE, ""))
    return F.regexp_extract_all(cleaned, F.lit(r"[^ \t\n\r\f]+"), 0)


def split_sentences(text: Column) -> Column:
    """Split on whitespace after '.', '!' or '?', preserving punctuation. Blank text yields an empty array."""
    return F.array_remove(F.split(trim_whitespace(text), r"(?<=[.!?])\s+"), "")


def keywords_in(text: Column, keywords: Iterable[str] = TRACKED_KEYWORDS) -> Column:
    """Return the keywords found anywhere in the text, ignoring ASCII case, in alphabetical order."""
    matches = [
        F.when(text.rlike(f"(?i){re.escape(keyword)}"), keyword)
        for keyword in sorted({keyword.lower() for keyword in keywords})
    ]
    return F.array_compact(F.array(*matches))


def preview(text: Column, length: int = PREVIEW_LENGTH) -> Column:
    """Truncate text to ``length`` characters and append '..'. Text shorter than ``length`` is unchanged."""
    return F.when(F.length(text) < length, text).otherwise(
        F.concat(F.left(text, F.lit(length)), F.lit(".."))
    )
