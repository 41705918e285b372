"""Training data sampling and probability calibration shared by the binary text classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.batches import (
    distinct_in_rows,
    map_texts,
    lengths_to_offsets,
    null_to_empty,
)
from moodline.llm.rows import hash_sample, join_by_id
from moodline.llm.words import WordSplitter
from moodline.sources.scratch import materialize

_SHINGLE_WORDS = 5
_NEWTON_STEPS = 200
_RIDGE = 1e-6


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``label`` and ``text`` for at most ``max_examples`` labelled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label`` columns. Rows with a null id or a label other than 0 or 1
    are excluded, as are documents with conflicting labels.
    """
    valid_labels = labels.filter(F.col("label").isin(0, 1)).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    consistent = materialize(
        mean_labels.filter("label IN (0, 1)").withColumn(
            "label", F.col("label").cast("int")
        )
    )
    sampled = hash_sample(consistent, consistent.count(), max_examples, "doc_id")
    return join_by_id(
        documents.select("doc_id", null_to_empty("text").alias("text")),
        sampled,
        ["doc_id"],
    ).drop("doc_id")


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one text per label and minimum shingle hash, adding its distinct word count as ``kinds``.

    Exact and near-duplicates would make incidental features of one text look typical of its class.
    """
    splitter = WordSplitter()

    def compute_features(texts: pa.Array) -> pa.Array:
        words = splitter.split(texts)
        shingles, counts = splitter.grams(words, _SHINGLE_WORDS, whole_if_short=True)
        minhash = np.minimum.reduceat(shingles, lengths_to_offsets(counts)[:-1]).view(
            np.int64
        )
        return pa.StructArray.from_arrays(
            [minhash, distinct_in_rows(words.hashes, words.counts)[1]], ["key", "kinds"]
        )

    features = examples.withColumn(
        "about", map_texts("text", compute_features, "struct<key bigint, kinds bigint>")
    )
    deduplicated = features.groupBy("label", "about.key").agg(
        F.max(F.struct("about.kinds", "text")).alias("example")
    )
    return deduplicated.select("label", "example.*")


@dataclass(frozen=True)
class PlattCalibration:
    """Logistic calibration over a few text features (Platt, 1999). The first weight is the intercept."""

    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> PlattCalibration:
        """Fit on one feature row per example. With no examples, the model always predicts 0.5."""
        design = _with_intercept(features)
        n_positive = labels.sum()
        # Label smoothing keeps the weights finite when the classes are separable or one is missing.
        targets = np.where(
            labels == 1,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )

        def loss(weights: np.ndarray) -> float:
            logits = design @ weights
            return (
                np.sum(np.logaddexp(0, logits) - targets * logits)
                + _RIDGE * weights @ weights / 2
            )

        weights = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = _logistic(design @ weights)
            hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE * np.eye(
                len(weights)
            )
            step = np.linalg.solve(
                hessian, design.T @ (targets - probs) - _RIDGE * weights
            )
            while loss(weights + step) > loss(weights):
                step /= 2
            weights += step
            if np.abs(step).max() < 1e-9:
                break
        return cls(weights)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return _logistic((_with_intercept(features) * self.weights).sum(axis=1))


def _with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
