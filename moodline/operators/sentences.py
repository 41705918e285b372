"""Sentence sentiment: a pluggable scorer assigns classes 0 to 4, and two strategies aggregate them into a polarity."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.arrays import let
from moodline.functions.polarity import polarity_of_class
from moodline.functions.sql_text import sql_case, sql_word_set
from moodline.functions.text import split_sentences
from moodline.operators.layout import evaluate_once
from moodline.operators.lookup import map_elements
from moodline.operators.tokens import (
    MAX_INLINE_WORDS,
    collect_if_small,
    filter_plain_words,
)
from moodline.operators.word_table import WordTable

LOWEST_CLASS = 0
NEUTRAL_CLASS = 2
HIGHEST_CLASS = 4

# Extract ASCII letters before lowercasing, because some non-ASCII characters lowercase to a-z.
SENTENCE_WORDS = (
    "transform(regexp_extract_all(sentence, '[A-Za-z]+', 0), letters -> lower(letters))"
)


class SentenceScorer(Protocol):
    """Interface for classifying sentences from 0 (very negative) to 4 (very positive)."""

    def classify(self, df: DataFrame) -> DataFrame:
        """Add a ``classes`` array with one class for each element of the ``sentences`` array."""


@dataclass(frozen=True)
class ModelScorer:
    """Adapter for a model that scores one sentence per row, such as an ML pipeline or a pandas UDF.

    ``transform`` receives a DataFrame with a ``sentence`` column and adds ``sentence_class``.
    Duplicate texts are scored only once.
    """

    transform: Callable[[DataFrame], DataFrame]

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``classes`` by applying the model to ``sentences``."""

        def score_sentences(elements: DataFrame) -> DataFrame:
            scored = self.transform(elements.withColumnRenamed("element", "sentence"))
            return scored.withColumn("value", F.col("sentence_class").cast("int"))

        return map_elements(df, "sentences", "classes", score_sentences)


class LexiconScorer:
    """Scores a sentence as the neutral class plus the sum of its word scores from a ``(word, score)`` table."""

    def __init__(
        self, word_scores: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
    ):
        self._lexicon = (
            filter_plain_words(word_scores)
            .where(F.col("score") != 0)
            .select("word", "score")
        )
        self._inline = collect_if_small(self._lexicon, max_inline_words)

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``classes`` for ``sentences``. Avoids a shuffle if the lexicon is small enough to inline."""
        if self._inline is None:
            return ModelScorer(self._score_by_table).classify(df)
        words_by_score = defaultdict(list)
        for word, score in self._inline:
            words_by_score[score].append(word)
        word_score = sql_case(
            (
                (f"word IN {sql_word_set(words)}", score)
                for score, words in words_by_score.items()
            ),
            0,
        )
        score_sum = (
            f"aggregate({SENTENCE_WORDS}, 0L, (total, word) -> total + {word_score})"
        )
        return df.withColumn(
            "classes",
            F.expr(
                f"transform(sentences, sentence -> {_sentence_class_sql(score_sum)})"
            ),
        )

    def _score_by_table(self, sentences: DataFrame) -> DataFrame:
        table = WordTable(
            self._lexicon.select(
                "word", F.array(F.col("score").cast("double")).alias("vec")
            ),
            width=1,
        )
        summed = table.sum_vectors(sentences, F.expr(SENTENCE_WORDS))
        return summed.withColumn(
            "sentence_class", F.expr(_sentence_class_sql("vec_sum[0]"))
        )


def _sentence_class_sql(score_sum: str) -> str:
    return f"int(least({HIGHEST_CLASS}, greatest({LOWEST_CLASS}, {NEUTRAL_CLASS} + {score_sum})))"


def with_sentences(df: DataFrame, text: Column, scorer: SentenceScorer) -> DataFrame:
    """Add ``sentences``, an array of ``struct<sentence, char_count, sentence_class>`` in text order."""
    classified = scorer.classify(
        df.withColumn("sentences", split_sentences(F.coalesce(text, F.lit(""))))
    )
    sentence_structs = F.zip_with(
        "sentences",
        "classes",
        lambda sentence, sentence_class: F.struct(
            sentence.alias("sentence"),
            F.length(sentence).alias("char_count"),
            sentence_class.alias("sentence_class"),
        ),
    )
    return evaluate_once(classified, "sentences", sentence_structs).drop("classes")


def mean_class() -> Column:
    """Return the length-weighted mean class of ``sentences``, or -1 if there are none."""
    weighted = F.expr(
        "aggregate(sentences, 0L, (total, own) -> total + bigint(own.char_count) * own.sentence_class)"
    )
    total_length = F.expr(
        "aggregate(sentences, 0L, (total, own) -> total + own.char_count)"
    )
    return F.coalesce(F.try_divide(weighted, total_length), F.lit(-1.0))


def longest_sentence() -> Column:
    """Return ``struct<sentence_no, sentence_class>`` for the longest of ``sentences``, taking the first on ties."""
    lengths = F.transform("sentences", lambda sentence: sentence["char_count"])

    def build_struct(sentence_no: Column) -> Column:
        sentence_class = F.try_element_at("sentences", sentence_no)["sentence_class"]
        return F.struct(
            sentence_no.alias("sentence_no"), sentence_class.alias("sentence_class")
        )

    return let(
        F.array_position(lengths, F.array_max(lengths)).cast("int"), build_struct
    )


def with_weighted_polarity(
    df: DataFrame, text: Column, scorer: SentenceScorer, out_col: str = "polarity"
) -> DataFrame:
    """Add ``sentence_count``, ``mean_class`` and the polarity of that mean class."""
    metrics = {"sentence_count": F.size("sentences"), "mean_class": mean_class()}
    scored = with_sentences(df, text, scorer).withColumns(metrics).drop("sentences")
    return scored.withColumn(out_col, polarity_of_class(F.col("mean_class")))


def with_longest_polarity(
    df: DataFrame, text: Column, scorer: SentenceScorer, out_col: str = "polarity"
) -> DataFrame:
    """Add ``sentence_no``, ``sentence_class`` and the polarity of the longest sentence."""
    scored = with_sentences(df, text, scorer).withColumn("_longest", longest_sentence())
    return scored.select(*df.columns, "_longest.*").withColumn(
        out_col, polarity_of_class(F.col("sentence_class"))
    )
