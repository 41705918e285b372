"""Look up the tokens of each text in a word-vector table.

Word embeddings, Naive Bayes log-likelihoods and the per-word weights of a linear model all use this
format. If the table's measured size is within the broadcast limit, it is broadcast and texts are
processed map-side, with no shuffle or explode. For a larger table, only the most frequent words in
the first input are broadcast, once, and the vectors of each text's rare words are fetched with a
join. Both strategies produce the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.arrays import is_finite_vector
from moodline.operators.arrow import (
    as_lists,
    as_matrix,
    slice_by_bytes,
    as_ragged_lists,
)
from moodline.operators.layout import evaluate_once
from moodline.operators.lookup import (
    MAX_HOT_KEYS,
    fits_broadcast,
    map_elements,
    salted_join,
)
from moodline.operators.per_worker import WorkerCache
from moodline.session import broadcast_limit
from moodline.sources.scratch import materialize

VECTOR_WIDTH = 300
# Maximum number of in-vocabulary tokens that the word-vector models read per text.
SEQUENCE_LENGTH = 256

_SHORT_WORD_BYTES = 48
# A lookup uses several times its input size in memory, so cap how much text a worker processes at once.
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Sequences:
    """The in-vocabulary tokens of a batch of texts. ``ids`` is flattened and indexes ``words`` and ``vectors``.

    ``places`` holds each token's position in the flattened batch, counting out-of-vocabulary tokens.
    """

    lengths: np.ndarray
    ids: np.ndarray
    places: np.ndarray
    words: pa.Array
    vectors: np.ndarray

    def __len__(self) -> int:
        return len(self.lengths)

    def owners(self) -> np.ndarray:
        """Return the text index of each element of ``ids``."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def compact(self) -> Sequences:
        """Return a copy without unused vocabulary, so per-word work runs once for each word in the batch."""
        unique_ids, ids = np.unique(self.ids, return_inverse=True)
        return replace(
            self,
            ids=ids,
            words=self.words.take(unique_ids),
            vectors=self.vectors[unique_ids],
        )

    def steps(self, text_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the vectors of the active sequences at each time step. Texts must be sorted longest first."""
        return (self.vectors[ids] for ids in self.step_ids(text_indices))

    def step_ids(self, text_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Like ``steps``, but yield row indices into ``vectors``."""
        offsets = (np.cumsum(self.lengths) - self.lengths)[text_indices]
        lengths = self.lengths[text_indices]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for step, count in enumerate(active_counts):
            yield self.ids[offsets[:count] + step]

    def longest_first(self, text_indices: np.ndarray | None = None) -> np.ndarray:
        """Sort text indices (all by default) by descending length, as ``steps`` requires."""
        text_indices = np.arange(len(self)) if text_indices is None else text_indices
        return text_indices[np.argsort(-self.lengths[text_indices], kind="stable")]


Decoder = Callable[[pa.Array], Sequences]


class WordTable:
    """A ``(word, vec)`` lookup table with one row per word and vectors of length ``width``."""

    def __init__(self, entries: DataFrame, width: int):
        self.entries = entries.select("word", "vec")
        self.width = width
        self._with_marks: dict[tuple[str, ...], WordTable] = {}
        self._frequent: tuple[DataFrame, WorkerCache] | None = None

    @classmethod
    def of_vectors(
        cls, word_vectors: DataFrame, width: int = VECTOR_WIDTH
    ) -> WordTable:
        """Build a table from word embeddings, keeping only complete, finite vectors."""
        return cls(word_vectors.filter(is_finite_vector(F.col("vec"), width)), width)

    def with_marks(self, markers: tuple[str, ...]) -> WordTable:
        """Return a table that maps marker tokens to zero vectors, so they are not dropped as out-of-vocabulary."""
        if markers not in self._with_marks:
            zeros = F.array_repeat(F.lit(0), self.width).cast(
                self.entries.schema["vec"].dataType
            )
            markers_df = (
                self.entries.sparkSession.tvf.explode(F.lit(list(markers)))
                .toDF("word")
                .withColumn("vec", zeros)
            )
            words_df = self.entries.filter(~F.col("word").isin(*markers))
            self._with_marks[markers] = WordTable(
                words_df.unionByName(markers_df), self.width
            )
        return self._with_marks[markers]

    def known_words(
        self, df: DataFrame, words: Column, limit: int | None = None
    ) -> DataFrame:
        """Add a ``known`` column of in-vocabulary tokens, truncated to ``limit`` if given."""

        def ids_to_words(sequences: Sequences) -> pa.Array:
            known = as_ragged_lists(
                sequences.lengths, sequences.words.take(sequences.ids)
            )
            return pa.StructArray.from_arrays([known], ["known"])

        return self._vocabulary.apply(
            df, words, limit, "known array<string>", ids_to_words
        )

    def sum_vectors(
        self, df: DataFrame, words: Column, limit: int | None = None
    ) -> DataFrame:
        """Add ``known_words`` and ``vec_sum``. Summing in token order gives identical texts bit-identical sums."""

        def sum_batch(sequences: Sequences) -> pa.Array:
            order = sequences.longest_first()
            sums = np.zeros((len(order), sequences.vectors.shape[1]))
            for vectors in sequences.steps(order):
                sums[: len(vectors)] += vectors
            fields = [
                pa.array(sequences.lengths, pa.int32()),
                as_lists(sums[np.argsort(order)]),
            ]
            return pa.StructArray.from_arrays(fields, ["known_words", "vec_sum"])

        return self.apply(
            df, words, limit, "known_words int, vec_sum array<double>", sum_batch
        )

    def mean_vectors(
        self, df: DataFrame, words: Column, limit: int | None = SEQUENCE_LENGTH
    ) -> DataFrame:
        """Add ``known_words`` and ``mean_vec``. The mean is null if no token is in the vocabulary."""
        mean = F.expr(
            "if(known_words > 0, transform(vec_sum, total -> total / known_words), NULL)"
        )
        return (
            self.sum_vectors(df, words, limit)
            .withColumn("mean_vec", mean)
            .drop("vec_sum")
        )

    def apply(
        self,
        df: DataFrame,
        words: Column,
        limit: int | None,
        schema: str,
        kernel: Callable[[Sequences], pa.Array],
    ) -> DataFrame:
        """Add the columns in ``schema``, which ``kernel`` returns as a struct array for each batch of texts."""
        encoded_df, decode = self.encode(df, words, limit)

        @F.arrow_udf(f"struct<{schema}>")
        def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for chunk in slice_by_bytes(batch, _SLICE_BYTES):
                    yield kernel(decode(chunk))

        return evaluate_once(encoded_df, "_result", apply_kernel("encoded")).select(
            *df.columns, "_result.*"
        )

    def encode(
        self, df: DataFrame, words: Column, limit: int | None
    ) -> tuple[DataFrame, Decoder]:
        """Return ``df`` with an ``encoded`` column, and a function that decodes batches of it inside a task."""
        if index_cache := self._shared:
            return df.withColumn(
                "encoded", words
            ), lambda texts: index_cache.value.look_up(texts, limit)
        if limit and self.width:
            # Truncate using only the vocabulary, to avoid fetching vectors for tokens beyond the limit.
            return self._encode_by_join(
                self.known_words(df, words, limit).withColumnRenamed("known", "_words"),
                None,
            )
        return self._encode_by_join(df.withColumn("_words", words), limit)

    def _encode_by_join(
        self, df: DataFrame, limit: int | None
    ) -> tuple[DataFrame, Decoder]:
        if self._frequent is None:
            broadcast_df = F.broadcast(self._frequent_words(df))
            self._frequent = broadcast_df, self._broadcast(
                self.entries.join(broadcast_df, "word", "left_semi")
            )
        (frequent_df, index_cache), width = self._frequent, self.width

        def join_rare_words(elements_df: DataFrame) -> DataFrame:
            rare_df = elements_df.withColumnRenamed("element", "word").join(
                frequent_df, "word", "left_anti"
            )
            return salted_join(rare_df, self.entries, ["word"]).withColumn(
                "value", F.struct("word", "vec")
            )

        def decode(encoded: pa.Array) -> Sequences:
            texts, rare = encoded.flatten()
            frequent, (rare_words, rare_vectors) = (
                index_cache.value.look_up(texts, None).compact(),
                rare.flatten().flatten(),
            )
            vectors = np.vstack([frequent.vectors, as_matrix(rare_vectors, width)])
            return _WordIndex(
                pa.concat_arrays([frequent.words, rare_words]), vectors
            ).look_up(texts, limit)

        joined_df = map_elements(
            df.withColumn("_rare", F.array_distinct("_words")),
            "_rare",
            "_rare",
            join_rare_words,
        )
        return (
            joined_df.withColumn("encoded", F.struct("_words", "_rare")).drop(
                "_words", "_rare"
            ),
            decode,
        )

    def _frequent_words(self, df: DataFrame) -> DataFrame:
        """Select the most frequent words (shortest first on ties), capped so their entries fit the broadcast limit."""
        value_bytes = 4 if dict(self.entries.dtypes)["vec"] == "array<float>" else 8
        max_entries = broadcast_limit(df.sparkSession) // (
            value_bytes * self.width + 2 * _SHORT_WORD_BYTES
        )
        word_counts = (
            df.select(F.explode_outer("_words").alias("word")).groupBy("word").count()
        )
        short_words = self.entries.select("word").filter(
            F.octet_length("word") <= _SHORT_WORD_BYTES
        )
        ranked = short_words.join(word_counts, "word", "left").orderBy(
            F.desc("count"), F.length("word"), "word"
        )
        return materialize(ranked.limit(min(max_entries, MAX_HOT_KEYS)).select("word"))

    def _broadcast(self, entries: DataFrame) -> WorkerCache:
        words, vectors = (
            column.combine_chunks() for column in entries.toArrow().columns
        )
        return WorkerCache(
            entries.sparkSession, _WordIndex, words, as_matrix(vectors, self.width)
        )

    @cached_property
    def _shared(self) -> WorkerCache | None:
        return self._broadcast(self.entries) if fits_broadcast(self.entries) else None

    @cached_property
    def _vocabulary(self) -> WordTable:
        """A vocabulary-only table, materialized once so that later batches do not scan the vectors."""
        words_df = materialize(self.entries.select("word"))
        return WordTable(
            words_df.withColumn("vec", F.array().cast("array<float>")), width=0
        )


class _WordIndex:
    """A worker-local index of word vectors with constant-time lookup per word."""

    def __init__(self, words: pa.Array, vectors: np.ndarray):
        self._words, self._vectors = words, vectors
        self._numbers = {
            word: word_id
            for word_id, word in enumerate(words.to_numpy(zero_copy_only=False))
        }

    def look_up(self, texts: pa.Array, limit: int | None) -> Sequences:
        encoded = texts.flatten().dictionary_encode(null_encoding="encode")
        vocab_ids = [
            self._numbers.get(word, -1)
            for word in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids = np.array(vocab_ids, np.int64)[encoded.indices.to_numpy()]
        positions = np.flatnonzero(ids >= 0)
        text_indices = np.repeat(
            np.arange(len(texts)), texts.value_lengths().fill_null(0).to_numpy()
        )[positions]
        lengths = np.bincount(text_indices, minlength=len(texts))
        if limit:
            steps = (
                np.arange(len(positions)) - (np.cumsum(lengths) - lengths)[text_indices]
            )
            positions = positions[steps < limit]
            lengths = np.minimum(lengths, limit)
        return Sequences(lengths, ids[positions], positions, self._words, self._vectors)
