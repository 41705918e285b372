"""A pre-trained five-class sentence model: word vectors are joined pair by pair up a binary parse tree.

The model is three tables in one folder. ``tree_words`` gives each word a vector and a split rank,
``tree_units`` the tensor layer that joins two phrases, and ``tree_classes`` the output layer. A phrase
splits before its word of the highest rank, the earliest on ties; unknown words have zeros for both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.polarity import polarity_of_class
from moodline.functions.text import split_sentences
from moodline.operators.arrow import as_ragged_lists
from moodline.operators.sentences import SENTENCE_WORDS
from moodline.operators.word_table import Sequences, WordTable
from moodline.sources.tables import read_table

_SENTENCE_END = "."
_PAIR_BATCH_SIZE = 2_048


class TensorTreeScorer:
    """A ``SentenceScorer`` that classifies all sentences of a text, of any length, within a single task."""

    def __init__(self, spark: SparkSession, model_dir: str):
        units = read_table(spark, model_dir, "tree_units").toArrow().sort_by("unit_no")
        classes = (
            read_table(spark, model_dir, "tree_classes").toArrow().sort_by("class_no")
        )
        self._layers = _Layers(units, classes)
        vec_with_rank = F.array_append(
            F.col("vec").cast("array<double>"), F.col("split_rank").cast("double")
        )
        words = read_table(spark, model_dir, "tree_words").withColumn(
            "vec", vec_with_rank
        )
        self._words = WordTable.of_vectors(words, len(units) + 1).with_marks(
            (_SENTENCE_END,)
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add a ``classes`` column with the predicted class of each element of ``sentences``."""
        return (
            self.explain(df)
            .withColumn("classes", F.col("verdicts.sentence_class"))
            .drop("verdicts")
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``verdicts``: ``known_words``, ``sentence_class`` and ``confidence`` for each of the ``sentences``."""
        words = F.expr(
            f"flatten(transform(sentences, sentence -> array_append({SENTENCE_WORDS}, '{_SENTENCE_END}')))"
        )
        output_schema = "verdicts array<struct<known_words int, sentence_class int, confidence double>>"
        return self._words.apply(df, words, None, output_schema, self._layers.judge)

    def score_sentences(self, posts: DataFrame) -> DataFrame:
        """Return one row per sentence of each post's ``text``, numbered from 1, with its prediction and ``polarity``."""
        split_posts = posts.select(
            "msg_offset",
            split_sentences(F.coalesce("text", F.lit(""))).alias("sentences"),
        )
        exploded = F.posexplode_outer(F.arrays_zip("sentences", "verdicts")).alias(
            "place", "own"
        )
        sentences = (
            self.explain(split_posts)
            .select("msg_offset", exploded)
            .filter(F.col("place").isNotNull())
        )
        select_exprs = (
            "place + 1 AS sentence_no",
            "own.sentences AS sentence",
            "own.verdicts.*",
        )
        predictions = sentences.selectExpr("msg_offset", *select_exprs)
        return predictions.withColumn(
            "polarity", polarity_of_class(F.col("sentence_class"))
        )


class _Layers:
    """Holds the composition and output layer weights and runs the forward pass on a batch of texts."""

    # Classes whose logits differ by no more than this tolerance are tied.
    TIE = 1e-9

    def __init__(self, units: pa.Table, classes: pa.Table):
        self.bias, self.weights, self.pair_weights = (
            np.array(units[name].to_pylist(), float)
            for name in ("bias", "weights", "pair_weights")
        )
        self.class_bias, self.class_weights = (
            np.array(classes[name].to_pylist()) for name in ("bias", "weights")
        )
        self.class_numbers = classes["class_no"].to_numpy().astype(np.int32)

    def judge(self, sequences: Sequences) -> pa.Array:
        sequences = sequences.compact()
        is_marker = pc.equal(sequences.words, _SENTENCE_END).to_numpy(
            zero_copy_only=False
        )[sequences.ids]
        ends = sequences.places[is_marker]
        starts = np.concatenate([[0], ends + 1])
        entries = np.zeros((starts[-1], len(self.bias) + 1))
        entries[sequences.places] = sequences.vectors[sequences.ids]
        vectors, ranks = entries[:, :-1], entries[:, -1]
        ranks[starts[:-1]] = ranks[ends] = np.inf
        self._join_all(vectors, ranks)

        logits = vectors[starts[:-1]] @ self.class_weights.T + self.class_bias
        logits -= logits.max(axis=1, keepdims=True)
        class_indices = (logits >= -self.TIE).argmax(axis=1)
        confidences = np.exp(
            logits[np.arange(len(class_indices)), class_indices]
        ) / np.exp(logits).sum(axis=1)
        known_word_counts = (np.diff(np.flatnonzero(is_marker), prepend=-1) - 1).astype(
            np.int32
        )
        fields = [known_word_counts, self.class_numbers[class_indices], confidences]
        predictions = pa.StructArray.from_arrays(
            fields, ["known_words", "sentence_class", "confidence"]
        )
        sentence_counts = np.bincount(
            sequences.owners()[is_marker], minlength=len(sequences)
        )
        return pa.StructArray.from_arrays(
            [as_ragged_lists(sentence_counts, predictions)], ["verdicts"]
        )

    def _join_all(self, vectors: np.ndarray, ranks: np.ndarray) -> None:
        """Compose all trees bottom-up in place, storing each phrase's vector at the index of its first word.

        A phrase merges with its left neighbour once the splits on both sides of the pair outrank the one between them.
        """
        prev_split = np.arange(len(ranks)) - 1
        next_split = np.arange(len(ranks)) + 1
        candidates = np.flatnonzero(np.isfinite(ranks))
        while len(candidates):
            split_ranks = ranks[candidates]
            right = candidates[
                (split_ranks <= ranks[prev_split[candidates]])
                & (split_ranks < ranks[next_split[candidates]])
            ]
            left = prev_split[right]
            successors = next_split[right]
            for start in range(0, len(right), _PAIR_BATCH_SIZE):
                batch = slice(start, start + _PAIR_BATCH_SIZE)
                vectors[left[batch]] = self._join(
                    np.hstack([vectors[left[batch]], vectors[right[batch]]])
                )
            next_split[left], prev_split[successors] = successors, left
            neighbours = np.union1d(left, successors)
            candidates = neighbours[np.isfinite(ranks[neighbours])]

    def _join(self, pairs: np.ndarray) -> np.ndarray:
        tensor_products = np.einsum("unj,nj->nu", pairs @ self.pair_weights, pairs)
        return np.tanh(self.bias + pairs @ self.weights.T + tensor_products)
