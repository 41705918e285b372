"""Two interpolated Kneser-Ney trigram models with shared lower-order distributions.

Each class has its own trigram counts. The discounted probability mass goes to a shared bigram
model built from continuation counts: the number of distinct contexts in which an n-gram occurs
across both classes. An n-gram that is rare or unseen in a class therefore still has non-zero
probability there, and one with an unseen context is equally likely in both classes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

DISCOUNT = 0.75
# N-grams are packed into one integer with this many bits per symbol, the last symbol in the lowest bits.
SYMBOL_BITS = 21


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts for one order, with the total count and number of distinct n-grams per context."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray) -> NgramCounts:
        """Build from distinct n-grams in ascending order and their counts."""
        contexts, context_ids, n_distinct = np.unique(
            ngrams >> SYMBOL_BITS, return_inverse=True, return_counts=True
        )
        return cls(
            ngrams, counts, contexts, np.bincount(context_ids, counts), n_distinct
        )

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return the n-gram probabilities, interpolated with those of the next lower order."""
        (counts,) = look_up(self.grams, ngrams, self.counts)
        totals, n_distinct = look_up(
            self.contexts, ngrams >> SYMBOL_BITS, self.totals, self.kinds
        )
        smoothed_counts = (
            np.maximum(counts - DISCOUNT, 0) + DISCOUNT * n_distinct * lower_order_probs
        )
        return np.where(
            totals > 0, smoothed_counts / np.maximum(totals, 1), lower_order_probs
        )


@dataclass(frozen=True)
class ClassModels:
    """Trigram models for classes 0 and 1, with shared bigram and unigram models."""

    trigrams: tuple[NgramCounts, NgramCounts]
    bigrams: NgramCounts
    unigrams: NgramCounts
    n_symbols: int

    @classmethod
    def of(
        cls, trigrams: np.ndarray, counts: Sequence[np.ndarray], n_symbols: int
    ) -> ClassModels:
        """Build from distinct trigrams in ascending order and their per-class counts."""
        bigrams = NgramCounts.of(
            *np.unique(_ngram_suffix(trigrams, 2), return_counts=True)
        )
        unigrams = NgramCounts.of(
            *np.unique(_ngram_suffix(bigrams.grams, 1), return_counts=True)
        )
        return cls(
            tuple(
                NgramCounts.of(trigrams[freq > 0], freq[freq > 0]) for freq in counts
            ),
            bigrams,
            unigrams,
            n_symbols,
        )

    def counts(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the trigrams and per-class counts the models were built from."""
        trigrams = np.union1d(*(model.grams for model in self.trigrams))
        return trigrams, [
            look_up(model.grams, trigrams, model.counts)[0] for model in self.trigrams
        ]

    def probabilities(self, trigrams: np.ndarray) -> list[np.ndarray]:
        """Return the per-class probability of each trigram's last symbol given its first two."""
        shared_probs = self.unigrams.interpolate(
            _ngram_suffix(trigrams, 1), np.full(len(trigrams), 1 / self.n_symbols)
        )
        shared_probs = self.bigrams.interpolate(
            _ngram_suffix(trigrams, 2), shared_probs
        )
        return [model.interpolate(trigrams, shared_probs) for model in self.trigrams]


def encode_trigrams(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Encode the trigram ending at each symbol, given its position in its text. Texts are left-padded with symbol 0."""
    trigrams = symbols.astype(np.int64)
    for lag in (1, 2):
        trigrams[lag:] |= (
            np.where(positions[lag:] >= lag, symbols[:-lag], 0) << lag * SYMBOL_BITS
        )
    return trigrams


def look_up(
    sorted_keys: np.ndarray, query_keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Return each column's values for ``query_keys``, with 0 for keys missing from ``sorted_keys``."""
    if not len(sorted_keys):
        return [np.zeros(query_keys.shape, np.int64) for _ in columns]
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    found = sorted_keys[indices] == query_keys
    return [np.where(found, column[indices], 0) for column in columns]


def _ngram_suffix(ngrams: np.ndarray, size: int) -> np.ndarray:
    return ngrams & ((1 << size * SYMBOL_BITS) - 1)
