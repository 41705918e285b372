"""Audience segmentation by language group and follower bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Languages counted individually, their alias codes, and the catch-all group for the rest.
LANGUAGES = ("zh", "en", "ja", "es", "pt", "ar", "fr", "ko")
LANGUAGE_ALIASES = {"jp": "ja", "sp": "es", "po": "pt"}
OTHER_LANGUAGE = "ot"
LANGUAGE_GROUPS = tuple(sorted((*LANGUAGES, OTHER_LANGUAGE)))

# Follower buckets in ascending order, and the inclusive upper bounds of all but the last.
FOLLOWER_BUCKETS = ("200", "800", "2k", "5k", "20k", "100k", "1kk", "1kk+")
FOLLOWER_BOUNDS = (200, 800, 2_000, 5_000, 20_000, 100_000, 1_000_000)


def language_group(lang: Column) -> Column:
    """Map a language code to one of nine groups by its first two characters. Null input returns null."""
    code = F.substring(lang, 1, 2)
    group = F.when(code.isin(*LANGUAGES), code)
    for alias, language in LANGUAGE_ALIASES.items():
        group = group.when(code == alias, language)
    return group.when(lang.isNotNull(), OTHER_LANGUAGE)


def is_english(lang: str = "lang", author_lang: str = "author.lang") -> Column:
    """Return true if the post and author profile languages are both 'en', otherwise false or null."""
    return (F.col(lang) == "en") & (F.col(author_lang) == "en")


def bucketize(
    value: Column, bounds: Sequence[float], labels: Sequence[str | int]
) -> Column:
    """Return the label of the first bound that the value does not exceed, or the last label if it exceeds all."""
    bucket = F.when(value.isNull(), None)
    for bound, label in zip(bounds, labels[:-1], strict=True):
        bucket = bucket.when(value <= bound, label)
    return bucket.otherwise(labels[-1])


def follower_level(followers: Column) -> Column:
    """Map a follower count to one of the eight follower buckets. Null input returns null."""
    return bucketize(followers, FOLLOWER_BOUNDS, FOLLOWER_BUCKETS)
