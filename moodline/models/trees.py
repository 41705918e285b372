"""A sentence model to train on one's own posts: word vectors are composed up a shallow tree into five classes.

Punctuation separates clauses. A phrase is a run of function words with the content words behind
them, which is the 'chinks and chunks' rule of Liberman and Church (1992) and needs no grammar.
Function words are flagged in the word table, so there may be any number of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.phrases import (
    CLAUSE_END,
    SENTENCE_END,
    words_with_boundary_markers,
)
from moodline.models.averaging import TrainingConfig, train_by_averaging
from moodline.models.network_files import read_arrays, write_arrays
from moodline.models.recursive import Forest, RecursiveNetwork
from moodline.operators.arrow import as_ragged_lists
from moodline.operators.lookup import lookup_join
from moodline.operators.word_table import Sequences, WordTable
from moodline.sources.files import Location
from moodline.sources.stored import VersionedOutput
from moodline.sources.tables import read_parquet

TREE_TRAINING_CONFIG = TrainingConfig(
    units=16, learning_rate=1e-2, batch_size=16, epochs=3, min_shards=2
)


@dataclass(frozen=True)
class TreeModel:
    """A recursive network and the function-word table used to parse its input sentences."""

    network: RecursiveNetwork
    function_words: DataFrame

    @classmethod
    def train(
        cls,
        sentences: DataFrame,
        vectors: WordTable,
        function_words: DataFrame,
        config: TrainingConfig = TREE_TRAINING_CONFIG,
    ) -> TreeModel:
        """Train on rows with a unique ``example_id``, a ``sentence`` and a ``sentence_class`` from 0 to 4."""
        encoded, decode = _with_function_word_flag(vectors, function_words).encode(
            sentences, words_with_boundary_markers(F.array("sentence")), None
        )
        examples = encoded.select("example_id", "encoded", "sentence_class")
        width = vectors.width

        def compute_gradient(
            weights: np.ndarray, batch: pa.RecordBatch
        ) -> tuple[np.ndarray, int]:
            forest = build_shallow_trees(decode(batch["encoded"]).compact())
            labels = batch["sentence_class"].to_numpy()
            return RecursiveNetwork(width, config.units, weights).gradient(
                forest, labels
            ), len(labels)

        initial = RecursiveNetwork.initial(width, config.units, config.seed)
        trained_weights = train_by_averaging(
            examples, initial.flat, compute_gradient, config
        )
        return cls(
            RecursiveNetwork(width, config.units, trained_weights), function_words
        )

    @classmethod
    def load(cls, root: Location) -> TreeModel:
        """Load the latest model version from ``root``."""
        version_dir = VersionedOutput(root).latest()
        arrays = read_arrays(version_dir)
        network = RecursiveNetwork(
            int(arrays["width"]), int(arrays["units"]), arrays["weights"]
        )
        return cls(network, read_parquet(version_dir / "function_words", "stop_words"))

    def save(self, root: Location) -> TreeModel:
        """Save a new version under ``root`` and return the reloaded model."""
        with VersionedOutput(root).new() as version_dir:
            write_arrays(
                version_dir,
                width=self.network.width,
                units=self.network.units,
                weights=self.network.flat,
            )
            self.function_words.write.parquet((version_dir / "function_words").path)
        return self.load(root)

    def scorer(self, vectors: WordTable) -> TreeScorer:
        """Create a scorer that uses the given word vectors."""
        return TreeScorer(self, vectors)


class TreeScorer:
    """A ``SentenceScorer`` that classifies all sentences of a text within a single task."""

    def __init__(self, model: TreeModel, vectors: WordTable):
        self._network = model.network
        self._table = _with_function_word_flag(vectors, model.function_words)

    def classify(self, df: DataFrame) -> DataFrame:
        """Add a ``classes`` column with the predicted class of each element of ``sentences``."""
        network = self._network

        def classify_batch(sequences: Sequences) -> pa.Array:
            sequences = sequences.compact()
            classes = network.probabilities(build_shallow_trees(sequences)).argmax(
                axis=1
            )
            sentence_counts = np.bincount(
                sequences.owners()[_is_marker(sequences, SENTENCE_END)],
                minlength=len(sequences),
            )
            return pa.StructArray.from_arrays(
                [as_ragged_lists(sentence_counts, pa.array(classes, pa.int32()))],
                ["classes"],
            )

        return self._table.apply(
            df,
            words_with_boundary_markers(F.col("sentences")),
            None,
            "classes array<int>",
            classify_batch,
        )


def _with_function_word_flag(
    vectors: WordTable, function_words: DataFrame
) -> WordTable:
    """Append a flag to each vector (1 for function words, otherwise 0) and add the boundary markers."""
    flags = function_words.select("word", F.lit(1).alias("flag")).distinct()
    vec_with_flag = F.array_append("vec", F.zeroifnull("flag").cast("float"))
    entries = lookup_join(vectors.entries, flags, ["word"], "left").withColumn(
        "vec", vec_with_flag
    )
    return WordTable(entries, vectors.width + 1).with_marks((CLAUSE_END, SENTENCE_END))


def _is_marker(sequences: Sequences, marker: str) -> np.ndarray:
    return pc.equal(sequences.words, marker).to_numpy(zero_copy_only=False)[
        sequences.ids
    ]


def build_shallow_trees(sequences: Sequences) -> Forest:
    """Build parse trees from sequences with boundary markers. Each vector must end in the function-word flag.

    A word belongs to the most recently started phrase, a phrase to the next clause marker,
    and a clause to the next sentence marker.
    """
    ends_clause = _is_marker(sequences, CLAUSE_END)
    ends_sentence = _is_marker(sequences, SENTENCE_END)
    is_word = ~(ends_clause | ends_sentence)
    is_function_word = sequences.vectors[sequences.ids, -1] > 0
    starts_phrase = is_word & (
        ~np.roll(is_word, 1) | (is_function_word & ~np.roll(is_function_word, 1))
    )
    levels = [
        (np.cumsum(starts_phrase)[is_word] - 1, starts_phrase.sum()),
        (np.cumsum(ends_clause)[starts_phrase], ends_clause.sum()),
        (np.cumsum(ends_sentence)[ends_clause], ends_sentence.sum()),
    ]
    return Forest(sequences.vectors[:, :-1], sequences.ids[is_word], levels)
