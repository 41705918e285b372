"""The word-vector sentiment model: logistic regression on the mean vector of a text's in-vocabulary words."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.numbers import ratio
from moodline.functions.text import vector_words
from moodline.operators.arrow import as_matrix
from moodline.operators.word_table import SEQUENCE_LENGTH, WordTable
from moodline.sources.files import Location
from moodline.sources.scratch import materialize
from moodline.sources.stored import VersionedOutput


@dataclass(frozen=True)
class PooledModel:
    """Logistic regression parameters: one weight per word-vector dimension, and an intercept."""

    weights: list[float]
    intercept: float

    @classmethod
    def train(
        cls, reviews: DataFrame, vectors: WordTable, regularization: float = 0.3
    ) -> PooledModel:
        """Fit on rows with a ``body`` and a ``label`` of 1 or -1. Rows with no in-vocabulary words are ignored."""
        pooled_df = vectors.mean_vectors(reviews, vector_words(F.col("body")))
        examples = materialize(
            pooled_df.select(
                (F.col("label") == 1).cast("double").alias("label"), "mean_vec"
            )
        ).dropna()
        n_positive, n_negative = examples.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not (n_positive and n_negative):
            return cls(
                [0.0] * vectors.width, math.log((n_positive + 1) / (n_negative + 1))
            )
        features_df = examples.select(
            "label", array_to_vector("mean_vec").alias("features")
        )
        model = LogisticRegression(regParam=regularization, tol=1e-4).fit(features_df)
        return cls(model.coefficients.toArray().tolist(), model.intercept)

    @classmethod
    def load(cls, root: Location) -> PooledModel:
        """Load the latest version saved at ``root``."""
        return cls(
            **json.loads((VersionedOutput(root).latest() / "model.json").read_bytes())
        )

    def save(self, root: Location) -> PooledModel:
        """Save a new version at ``root`` and return it reloaded."""
        with VersionedOutput(root).new() as staging_dir:
            (staging_dir / "model.json").write_bytes(json.dumps(asdict(self)).encode())
        return self.load(root)

    def scorer(self, vectors: WordTable) -> PooledScorer:
        """Build a scorer. The model is linear, so each word vector reduces to one precomputed logit."""
        weights = np.array(self.weights)
        if len(weights) != vectors.width:
            raise ValueError(
                f"the model was trained on vectors of width {len(weights)}, not {vectors.width}"
            )

        @F.arrow_udf("double")
        def word_logit(embeddings: pa.Array) -> pa.Array:
            return pa.array((as_matrix(embeddings, len(weights)) * weights).sum(axis=1))

        logits_df = materialize(
            vectors.entries.select("word", F.array(word_logit("vec")).alias("vec"))
        )
        return PooledScorer(WordTable(logits_df, width=1), self.intercept)


@dataclass(frozen=True)
class PooledScorer:
    """Scores texts using a lookup table of per-word logits, which is much smaller than the word vectors."""

    word_logits: WordTable
    intercept: float

    def predict(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``known_words`` and ``p_positive``. Texts with no in-vocabulary words are scored by the intercept alone."""
        summed_df = self.word_logits.sum_vectors(
            df, vector_words(text), SEQUENCE_LENGTH
        )
        logit = self.intercept + ratio(F.col("vec_sum")[0], F.col("known_words"))
        return summed_df.withColumn("p_positive", 1 / (1 + F.exp(-logit))).drop(
            "vec_sum"
        )
