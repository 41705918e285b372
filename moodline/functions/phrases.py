"""What the trained sentence model reads: the words of sentences, with marks where clauses and sentences end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodline.functions.text import vector_words

CLAUSE_BREAK = r"[,;:]\s|\s[-–—]++\s|[()\n]"

# These characters never occur in word tokens, so they are safe to use as markers.
CLAUSE_END, SENTENCE_END = ",", "."


def words_with_boundary_markers(sentences: Column) -> Column:
    """Tokenize an array of sentences in order, appending a marker after each clause and each sentence."""

    def tokenize_clause(clause: Column) -> Column:
        return F.array_append(vector_words(clause), CLAUSE_END)

    def tokenize_sentence(sentence: Column) -> Column:
        return F.array_append(
            F.flatten(F.transform(F.split(sentence, CLAUSE_BREAK), tokenize_clause)),
            SENTENCE_END,
        )

    return F.flatten(F.transform(sentences, tokenize_sentence))
