"""Compression-based text quality scoring with two zstandard dictionaries.

One dictionary is trained on good text and the other on bad text. A text's margin is the number of bytes
the good dictionary saves over the bad one, per input byte. Platt scaling, fitted on held-out labelled
texts, converts the margin to a probability. Repetitive text compresses well with both dictionaries, so
the compression ratio without a dictionary is used as a second feature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.llm.batches import map_texts
from moodline.llm.labelled import (
    PlattCalibration,
    sample_labelled_documents,
    deduplicate_examples,
)
from moodline.llm.rows import hash_sample
from moodline.models.network_files import read_arrays, write_arrays
from moodline.operators.arrow import as_lists, as_matrix
from moodline.sources.files import Location
from moodline.sources.scratch import materialize
from moodline.sources.stored import VersionedOutput

LEVEL = 3
DICTIONARY_BYTES = 110 << 10
BLOCK_CHARS = 1_024

# A dictionary must be much smaller than its training data to avoid overfitting.
_TEXT_PER_DICTIONARY_BYTE = 4
_MIN_DICTIONARY_BYTES = 256
# Smoothing term added to the text length, so a single byte cannot dominate the score of a very short text.
_PADDING_BYTES = 16
# Margins beyond roughly this value are damped, so outliers do not flatten the calibration curve.
_DECISIVE_MARGIN = 0.02
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier made up of the (bad, good) compression dictionaries and a Platt calibration."""

    dictionaries: tuple[bytes, bytes]
    calibration: PlattCalibration

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_blocks: int = 4_000,
    ) -> QualityModel:
        """Fit the model on ``labels`` (``doc_id``, ``label``; 1 is good), as read by ``sample_labelled_documents``.

        Up to ``max_examples`` documents are sampled and deduplicated, and a third are held out for calibration.
        The rest are split into blocks, and each class's dictionary is trained on up to ``max_blocks`` of them.
        With no labelled documents every score is 0.5; with a single class, scores are biased towards that class.
        """
        examples = materialize(
            deduplicate_examples(
                sample_labelled_documents(documents, labels, max_examples)
            )
        )
        is_held_out = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
        dictionaries = _train_dictionaries(examples.filter(~is_held_out), max_blocks)
        features = map_texts(
            "text",
            lambda texts: as_lists(_compute_compression_features(texts, dictionaries)),
            "array<double>",
        )
        held_out = (
            examples.filter(is_held_out)
            .select("label", features.alias("measures"))
            .toArrow()
        )
        samples = np.column_stack(
            [held_out["label"], as_matrix(held_out["measures"].combine_chunks(), 2)]
        )
        samples = samples[np.lexsort(samples.T)]
        return cls(dictionaries, PlattCalibration.fit(samples[:, 1:], samples[:, 0]))

    @classmethod
    def load(cls, root: Location) -> QualityModel:
        """Load the latest model version from ``root``."""
        arrays = read_arrays(VersionedOutput(root).latest())
        return cls(
            (arrays["bad"].tobytes(), arrays["good"].tobytes()),
            PlattCalibration(arrays["calibration"]),
        )

    def save(self, root: Location) -> None:
        """Save the model as a new version under ``root``."""
        bad, good = (
            np.frombuffer(dictionary, np.uint8) for dictionary in self.dictionaries
        )
        with VersionedOutput(root).new() as staging:
            write_arrays(
                staging, bad=bad, good=good, calibration=self.calibration.weights
            )

    def probability(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Scoring is deterministic and treats null as empty."""

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration(
                    _compute_compression_features(texts, self.dictionaries)
                )
            )

        return map_texts(text, score, "double", _CHUNK_BYTES)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each row, including duplicates and null ids, without a shuffle.

        Other columns are ignored. Empty input produces empty output.
        """
        return documents.select("doc_id", self.probability("text").alias("score"))


def _train_dictionaries(examples: DataFrame, max_blocks: int) -> tuple[bytes, bytes]:
    """Train the (bad, good) dictionaries with the same target size, so that size does not bias the margin."""
    text_blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), 0)
    blocks = examples.select("label", F.explode(text_blocks).alias("block"))
    counts = blocks.agg(
        F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
    ).first()
    samples = (
        hash_sample(
            blocks.filter(f"label = {label}"), counts[label], max_blocks, "block"
        )
        for label in (0, 1)
    )
    bad, good = (
        [block.encode() for block in sample.toArrow()["block"].to_pylist()]
        for sample in samples
    )
    size_budget = (
        min(sum(map(len, bad)), sum(map(len, good))) // _TEXT_PER_DICTIONARY_BYTE
    )
    size = min(max(size_budget, _MIN_DICTIONARY_BYTES), DICTIONARY_BYTES)
    return _train_dictionary(sorted(bad), size), _train_dictionary(sorted(good), size)


def _train_dictionary(blocks: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, blocks, k=200, d=6, level=LEVEL, dict_id=1
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw text as the dictionary.
        return b"".join(blocks)[:size]


def _compute_compression_features(
    texts: pa.Array, dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Compute the damped margin and the compression ratio of each text."""
    contents = texts.cast(pa.large_binary()).to_pylist()
    bad, good, baseline = (
        _compressed_sizes(contents, dictionary) for dictionary in (*dictionaries, b"")
    )
    lengths = np.array([len(content) for content in contents]) + _PADDING_BYTES
    return np.column_stack(
        [np.arcsinh((bad - good) / lengths / _DECISIVE_MARGIN), baseline / lengths]
    )


def _compressed_sizes(contents: list[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
    return np.array([len(compressor.compress(content)) for content in contents])
