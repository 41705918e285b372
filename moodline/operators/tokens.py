"""Tokenization and stop word removal for posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from moodline.functions.sql_text import sql_word_set
from moodline.functions.text import plain_words
from moodline.operators.lookup import lookup_join, map_elements

# Word lists up to this size are inlined in the query plan as a hash set; larger ones are joined.
MAX_INLINE_WORDS = 20_000


def filter_plain_words(df: DataFrame) -> DataFrame:
    """Keep rows whose ``word`` contains only a-z, since other entries can never match a token."""
    return df.filter(F.col("word").rlike(r"\A[a-z]+\z"))


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect the DataFrame if it has at most ``max_rows`` rows; otherwise return None."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


class Tokenizer:
    """Cleans text, splits it into words and removes stop words."""

    def __init__(self, stop_words: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        self._stop_words = filter_plain_words(stop_words).select("word")
        self._inline = collect_if_small(self._stop_words, max_inline_words)

    def tokenize(self, df: DataFrame, text: Column) -> DataFrame:
        """Add a ``tokens`` array, preserving word order and duplicates."""
        tokenized = df.withColumn("tokens", plain_words(F.coalesce(text, F.lit(""))))
        if self._inline is None:
            return map_elements(tokenized, "tokens", "tokens", self._without_stop_words)
        stop_words_sql = sql_word_set(row.word for row in self._inline)
        return tokenized.withColumn(
            "tokens", F.expr(f"filter(tokens, token -> token NOT IN {stop_words_sql})")
        )

    def _without_stop_words(self, elements: DataFrame) -> DataFrame:
        stop_words = self._stop_words.distinct().toDF("element")
        return lookup_join(elements, stop_words, ["element"], "left_anti").withColumn(
            "value", F.col("element")
        )
