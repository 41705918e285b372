"""Toxicity scoring that compares Kneser-Ney language models of toxic and non-toxic text.

Toxic texts are scarce and consist mostly of ordinary words, so the difference between two full-vocabulary
models would be mostly noise. The vocabulary is therefore restricted to words and stems that are significantly
more frequent in toxic texts. A word too rare to be included backs off to its longest in-vocabulary stem, so
inflections of an insult share counts. All other words map to a single out-of-vocabulary symbol. The per-word
log-likelihood ratio is calibrated to produce the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.llm.batches import (
    distinct_in_rows,
    map_texts,
    positions_in_rows,
    row_indices,
    iter_text_chunks,
)
from moodline.llm.kneser_ney import SYMBOL_BITS, ClassModels, look_up, encode_trigrams
from moodline.llm.labelled import (
    PlattCalibration,
    sample_labelled_documents,
    deduplicate_examples,
)
from moodline.llm.words import NO_STEM, WordSplitter
from moodline.models.network_files import read_arrays, write_arrays
from moodline.sources.files import Location
from moodline.sources.scratch import materialize
from moodline.sources.stored import VersionedOutput

# A word or stem is included in the vocabulary if it is at least MIN_RATIO times as frequent in toxic
# texts and the difference is significant under a G-test (p < 0.0001).
MIN_RATIO = 4.0
MIN_G_STATISTIC = 15.1
# Lengths of the word prefixes used as stems, in backoff order.
STEM_LENGTHS = (8, 7, 6, 5, 4)
# Smoothing term added to the word count, so one ambiguous word cannot dominate the score of a very short text.
PADDING_WORDS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier made up of sorted vocabulary hashes, two language models and a Platt calibration."""

    vocabulary: np.ndarray
    models: ClassModels
    calibration: PlattCalibration

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 100_000,
        max_words: int = 50_000,
        max_trigrams: int = 500_000,
    ) -> ToxicityModel:
        """Fit the model on ``labels`` (``doc_id``, ``label``; 1 is toxic), as read by ``sample_labelled_documents``.

        Spark aggregates counts over the full text of up to ``max_examples`` documents, after removing exact
        and near duplicates. The model keeps the ``max_words`` most discriminative words and stems and the
        ``max_trigrams`` most frequent trigrams. With no labelled documents every score is 0.5; with a single
        class, scores are biased towards that class.
        """
        if max_words >= 1 << SYMBOL_BITS:
            raise ValueError(f"max_words must be below {1 << SYMBOL_BITS}")
        examples = materialize(
            deduplicate_examples(
                sample_labelled_documents(documents, labels, max_examples)
            )
        )
        vocabulary = _select_vocabulary(examples, max_words)
        models = _count_trigrams(examples, vocabulary, max_trigrams)
        splitter = WordSplitter()
        ratio = map_texts(
            "text",
            lambda texts: pa.array(
                _log_likelihood_ratios(texts, splitter, vocabulary, models)
            ),
            "double",
        )
        scored = (
            examples.select("label", ratio.alias("ratio")).toArrow().sort_by("ratio")
        )
        return cls(
            vocabulary,
            models,
            PlattCalibration.fit(
                scored["ratio"].to_numpy(), scored["label"].to_numpy()
            ),
        )

    @classmethod
    def load(cls, root: Location) -> ToxicityModel:
        """Load the latest model version from ``root``."""
        arrays = read_arrays(VersionedOutput(root).latest())
        models = ClassModels.of(
            arrays["trigrams"], arrays["counts"], len(arrays["vocabulary"]) + 1
        )
        return cls(
            arrays["vocabulary"], models, PlattCalibration(arrays["calibration"])
        )

    def save(self, root: Location) -> None:
        """Save the model as a new version under ``root``."""
        (trigrams, counts), calibration = self.models.counts(), self.calibration.weights
        with VersionedOutput(root).new() as staging:
            write_arrays(
                staging,
                vocabulary=self.vocabulary,
                trigrams=trigrams,
                counts=counts,
                calibration=calibration,
            )

    def probability(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null, empty and wordless texts have a log ratio of 0."""
        splitter = WordSplitter()

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration(
                    _log_likelihood_ratios(
                        texts, splitter, self.vocabulary, self.models
                    )
                )
            )

        return map_texts(text, score, "double")

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each row, including duplicates and null ids, without a shuffle.

        Identical texts get identical scores. Other columns are ignored. Empty input produces empty output.
        """
        return documents.select("doc_id", self.probability("text").alias("score"))

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Drop rows scoring above ``threshold``, keeping all columns. By default, an untrained model drops no rows."""
        return documents.filter(self.probability("text") <= threshold)


def _select_vocabulary(examples: DataFrame, max_words: int) -> np.ndarray:
    """Select the most discriminative words and stems. A word counts once per text, for itself and for each stem."""
    is_toxic = F.col("label") == 1

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter()
        for chunk in iter_text_chunks(batches):
            forms, indices, counts = _extract_word_forms(chunk["text"], splitter)
            indices, counts = distinct_in_rows(indices, counts)
            ordinary, toxic = _count_by_label(
                chunk["label"], indices, counts, forms.shape[1]
            )
            levels, word_indices = np.nonzero(forms != NO_STEM)
            hashes = forms[levels, word_indices].view(np.int64)
            yield pa.record_batch(
                {
                    "word": hashes,
                    "ordinary": ordinary[word_indices],
                    "toxic": toxic[word_indices],
                }
            )

    (toxic_share,) = examples.agg(
        F.try_divide(F.sum(F.when(is_toxic, F.col("kinds"))), F.sum("kinds"))
    ).first()
    if not toxic_share or toxic_share == 1:
        return np.empty(0, np.uint64)
    counts = _totals(
        examples.mapInArrow(
            count_batches, "word bigint, ordinary bigint, toxic bigint"
        ),
        "word",
    )
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    toxic_lift = toxic / ((toxic + ordinary) * toxic_share)
    ordinary_lift = ordinary / ((toxic + ordinary) * (1 - toxic_share))
    scored = counts.withColumn(
        "g",
        2 * (toxic * F.log(toxic_lift) + F.zeroifnull(ordinary * F.log(ordinary_lift))),
    )
    selected = scored.filter(
        (toxic_lift >= MIN_RATIO * ordinary_lift) & (F.col("g") >= MIN_G_STATISTIC)
    )
    return np.sort(
        selected.orderBy(F.desc("g"), "word")
        .limit(max_words)
        .toArrow()["word"]
        .to_numpy()
        .view(np.uint64)
    )


def _count_trigrams(
    examples: DataFrame, vocabulary: np.ndarray, max_trigrams: int
) -> ClassModels:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter()
        for chunk in iter_text_chunks(batches):
            trigrams, indices, counts = _extract_trigrams(
                chunk["text"], splitter, vocabulary
            )
            ordinary, toxic = _count_by_label(
                chunk["label"], indices, counts, len(trigrams)
            )
            yield pa.record_batch(
                {"trigram": trigrams, "ordinary": ordinary, "toxic": toxic}
            )

    totals = _totals(
        examples.mapInArrow(
            count_batches, "trigram bigint, ordinary bigint, toxic bigint"
        ),
        "trigram",
    )
    top_trigrams = totals.orderBy(
        F.desc(F.col("ordinary") + F.col("toxic")), "trigram"
    ).limit(max_trigrams)
    trigrams, ordinary, toxic = (
        column.to_numpy()
        for column in top_trigrams.toArrow().sort_by("trigram").columns
    )
    return ClassModels.of(trigrams, (ordinary, toxic), len(vocabulary) + 1)


def _count_by_label(
    labels: pa.Array, indices: np.ndarray, counts: np.ndarray, n_bins: int
) -> list[np.ndarray]:
    """Count occurrences of each index in non-toxic and toxic texts. ``counts`` is the number of indices per text."""
    repeated_labels = np.repeat(labels.to_numpy(), counts)
    return [
        np.bincount(indices[repeated_labels == label], minlength=n_bins)
        for label in (0, 1)
    ]


def _totals(partial_counts: DataFrame, key: str) -> DataFrame:
    return partial_counts.groupBy(key).agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
    )


def _extract_word_forms(
    texts: pa.Array, splitter: WordSplitter
) -> tuple[np.ndarray, ...]:
    """Return a matrix of word forms, the column index of each word occurrence, and the word count of each text.

    The matrix has one column per distinct word, holding the word's hash followed by its stem hashes.
    """
    words = splitter.split(texts)
    encoded = pa.array(words.hashes).dictionary_encode()
    indices = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[indices] = np.arange(len(indices))
    return (
        np.vstack(
            [words.hashes[positions], splitter.stems(words, positions, STEM_LENGTHS)]
        ),
        indices,
        words.counts,
    )


def _extract_trigrams(
    texts: pa.Array, splitter: WordSplitter, vocabulary: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct trigrams, the index of the trigram ending at each word, and the word count of each text."""
    forms, indices, counts = _extract_word_forms(texts, splitter)
    (vocab_ids,) = look_up(vocabulary, forms, np.arange(1, len(vocabulary) + 1))
    symbols = np.choose((vocab_ids > 0).argmax(axis=0), vocab_ids)
    encoded = pa.array(
        encode_trigrams(symbols[indices], positions_in_rows(counts))
    ).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), counts


def _log_likelihood_ratios(
    texts: pa.Array, splitter: WordSplitter, vocabulary: np.ndarray, models: ClassModels
) -> np.ndarray:
    """Compute the per-word log-likelihood ratio (toxic versus non-toxic) of each text."""
    trigrams, indices, counts = _extract_trigrams(texts, splitter, vocabulary)
    ordinary, toxic = models.probabilities(trigrams)
    return np.bincount(
        row_indices(counts), np.log(toxic / ordinary)[indices], len(counts)
    ) / (counts + PADDING_WORDS)
