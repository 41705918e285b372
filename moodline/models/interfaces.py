"""The binary classifier interface that lets jobs use either word-vector model."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame


class ProbabilityScorer(Protocol):
    """A loaded model together with the word vectors it uses."""

    def predict(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``known_words`` and ``p_positive``, which lies between 0 and 1 and is never null."""
