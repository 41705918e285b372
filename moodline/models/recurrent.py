"""Recurrent sentiment model: an LSTM over word vectors, with distributed training and inference."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.text import vector_words
from moodline.models.averaging import TrainingConfig, train_by_averaging
from moodline.models.lstm import Lstm
from moodline.models.network_files import read_arrays, write_arrays
from moodline.operators.word_table import SEQUENCE_LENGTH, Sequences, WordTable
from moodline.sources.files import Location
from moodline.sources.stored import VersionedOutput

RECURRENT_TRAINING_CONFIG = TrainingConfig()
# Reviews are longer than posts, so review prefixes of these lengths are also used as training examples.
PAUSES = (8, 16, 32, 64)
_SCORING_BATCH_SIZE = 256


@dataclass(frozen=True)
class RecurrentModel:
    """An LSTM that reads a text's first in-vocabulary words and predicts from the final time step."""

    network: Lstm

    @classmethod
    def train(
        cls,
        reviews: DataFrame,
        vectors: WordTable,
        config: TrainingConfig = RECURRENT_TRAINING_CONFIG,
    ) -> RecurrentModel:
        """Train on rows with a unique ``file_path``, a ``body`` and a ``label`` of 1 or -1."""
        encoded, decode = vectors.encode(
            reviews, vector_words(F.col("body")), SEQUENCE_LENGTH
        )
        examples = encoded.selectExpr(
            "file_path AS example_id", "encoded", "label = 1 AS is_positive"
        )
        width = vectors.width

        def compute_gradient(
            weights: np.ndarray, batch: pa.RecordBatch
        ) -> tuple[np.ndarray | None, int]:
            sequences = decode(batch["encoded"])
            labels = batch["is_positive"].to_numpy(zero_copy_only=False)
            indices = sequences.longest_first(np.flatnonzero(sequences.lengths))
            if not len(indices):
                return None, 0
            network = Lstm(width, config.units, weights)
            compacted = sequences.compact()
            return network.gradient(
                list(compacted.step_ids(indices)),
                labels[indices],
                PAUSES,
                compacted.vectors,
            ), len(indices)

        initial = Lstm.initial(width, config.units, SEQUENCE_LENGTH, config.seed)
        return cls(
            Lstm(
                width,
                config.units,
                train_by_averaging(examples, initial.flat, compute_gradient, config),
            )
        )

    @classmethod
    def load(cls, root: Location) -> RecurrentModel:
        """Load the latest model version from ``root``."""
        arrays = read_arrays(VersionedOutput(root).latest())
        return cls(Lstm(int(arrays["width"]), int(arrays["units"]), arrays["weights"]))

    def save(self, root: Location) -> RecurrentModel:
        """Save a new version under ``root`` and return the reloaded model."""
        with VersionedOutput(root).new() as version_dir:
            write_arrays(
                version_dir,
                width=self.network.width,
                units=self.network.units,
                weights=self.network.flat,
            )
        return self.load(root)

    def scorer(self, vectors: WordTable) -> RecurrentScorer:
        """Create a scorer that uses the given word vectors."""
        return RecurrentScorer(self.network, vectors)


class RecurrentScorer:
    """Scores texts in minibatches of similar length, with the weights broadcast once."""

    def __init__(self, network: Lstm, vectors: WordTable):
        self._vectors = vectors
        self._shared = vectors.entries.sparkSession.sparkContext.broadcast(
            (network.width, network.units, network.flat)
        )

    def predict(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``known_words`` and ``p_positive``. Texts with no in-vocabulary words are scored by the output bias alone."""
        broadcast_params = self._shared

        def score_batch(sequences: Sequences) -> pa.Array:
            network = Lstm(*broadcast_params.value)
            sorted_indices = sequences.longest_first()
            compacted = sequences.compact()
            projected = replace(compacted, vectors=network.read(compacted.vectors))
            p_positive = np.empty(len(sorted_indices))
            for start in range(0, len(sorted_indices), _SCORING_BATCH_SIZE):
                indices = sorted_indices[start : start + _SCORING_BATCH_SIZE]
                p_positive[indices] = network.probabilities(
                    projected.steps(indices), len(indices)
                )
            fields = [pa.array(sequences.lengths, pa.int32()), p_positive]
            return pa.StructArray.from_arrays(fields, ["known_words", "p_positive"])

        output_schema = "known_words int, p_positive double"
        return self._vectors.apply(
            df, vector_words(text), SEQUENCE_LENGTH, output_schema, score_batch
        )
