"""Document fingerprinting with locally consistent parsing.

A text is split into short phrases and each phrase is hashed. The hash sequence is then split and
hashed repeatedly until a single root hash remains. Deterministic coin tossing (Cole and Vishkin, 1986)
chooses each boundary from only a few neighbouring symbols. Equal substrings therefore produce the same
phrases at every level regardless of position, except for a few at their ends.

A fingerprint consists of the root hash, a colon, and a bottom-k sketch of the phrase hashes.
If a text has too few long phrases, its sketch is padded with shorter ones, down to single characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.llm.batches import (
    map_texts,
    lengths_to_offsets,
    row_indices,
    run_starts,
    iter_text_chunks,
)
from moodline.llm.hashing import SpanHasher
from moodline.llm.words import code_points

# Phrases at this level span about 20 characters. Shorter ones also occur in unrelated texts.
FIRST_LEVEL = 3
SKETCH_SIZE = 64
# With fewer hashes than this, a single edit could change all of them.
MIN_PHRASE_HASHES = 16

# Four rounds reduce 64-bit hashes to at most 128, 14, 8 and finally 6 colours.
_COIN_TOSS_ROUNDS = 4
# An arbitrary odd number, added to a symbol's hash once per repeat.
_RUN_HASH_MULTIPLIER = 0xD6E8FEB86659FD93


def fingerprint(text: Column | str) -> Column:
    """Compute a deterministic fingerprint of the full text, at most 600 characters long. Null is treated as empty."""
    hasher = SpanHasher()
    return map_texts(text, lambda texts: _compute_fingerprints(texts, hasher), "string")


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    Returns 1 for equal texts, including empty ones, and null if either fingerprint is null. Very short texts
    are compared by syllables or characters, so unrelated ones may score above 0.
    """
    left_hashes, right_hashes = (
        F.split(F.substring_index(side, ":", -1), "-") for side in (left, right)
    )
    union_sketch = F.slice(
        F.sort_array(F.array_union(left_hashes, right_hashes)), 1, SKETCH_SIZE
    )
    shared_hashes = F.array_intersect(
        union_sketch, F.array_intersect(left_hashes, right_hashes)
    )
    return F.array_size(shared_hashes) / F.array_size(union_sketch)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null ids, without a shuffle.

    Texts are parsed in full, in linear time. Other columns are ignored, and empty input produces no rows.
    """
    return documents.select("doc_id", fingerprint("text").alias("fingerprint"))


def extract_phrases(documents: DataFrame, first_level: int = FIRST_LEVEL) -> DataFrame:
    """Return ``doc_id``, ``level``, ``start``, ``stop`` and ``name`` for each phrase at or above ``first_level``.

    Positions are zero-based code point offsets. ``name`` is the phrase hash; group by it to find passages
    shared between documents. Null or empty texts, and texts that reduce to a single phrase below
    ``first_level``, produce no rows.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for chunk in iter_text_chunks(batches):
            levels = _parse_levels(chunk["text"].fill_null(""), hasher)
            text_starts = levels[0].offsets
            for level_index, (prev_level, level) in enumerate(pairwise(levels), 1):
                text_indices = row_indices(level.counts)
                stops = np.append(level.starts[1:], text_starts[-1])
                spans = {
                    "doc_id": chunk["doc_id"].take(text_indices),
                    "level": np.full(len(text_indices), level_index, np.int32),
                    "start": level.starts - text_starts[text_indices],
                    "stop": stops - text_starts[text_indices],
                    "name": level.names.view(np.int64),
                }
                yield pa.record_batch(spans).filter(
                    (prev_level.counts[text_indices] > 1) & (level_index >= first_level)
                )

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        parse_batches,
        "doc_id bigint, level int, start bigint, stop bigint, name bigint",
    )


@dataclass(frozen=True)
class _Level:
    """One parse level for a batch of texts: phrase hashes, character start positions and per-text phrase offsets."""

    names: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def firsts(self) -> np.ndarray:
        return self.offsets[:-1][self.counts > 0]


def _parse_levels(texts: pa.Array, hasher: SpanHasher) -> list[_Level]:
    """Build all parse levels bottom-up from the characters. A text already reduced to one phrase keeps its hash."""
    strings = texts.to_pylist()
    characters = code_points("".join(strings)) + np.uint64(1)
    text_starts = lengths_to_offsets(np.array([len(text) for text in strings]))
    levels = [
        _Level(characters, np.arange(len(characters), dtype=np.int32), text_starts)
    ]
    while (prev_level := levels[-1]).counts.max() > 1:
        runs = _collapse_runs(prev_level)
        landmarks = _find_landmarks(runs)
        hashes = hasher(
            runs.names, landmarks, np.append(landmarks[1:], len(runs.names))
        )
        level = _Level(
            hashes,
            runs.starts.take(landmarks),
            np.searchsorted(landmarks, runs.offsets),
        )
        is_finished = prev_level.counts == 1
        level.names[level.offsets[:-1][is_finished]] = prev_level.names[
            prev_level.offsets[:-1][is_finished]
        ]
        levels.append(level)
    return levels


def _collapse_runs(level: _Level) -> _Level:
    """Collapse each run of equal hashes into one symbol, because coin tossing requires adjacent symbols to differ."""
    is_run_start = np.empty(len(level.names), bool)
    is_run_start[1:] = level.names[1:] != level.names[:-1]
    is_run_start[level.firsts] = True
    hashes = level.names[is_run_start]
    repeats = np.flatnonzero(~is_run_start)
    np.add.at(
        hashes,
        repeats - np.arange(1, len(repeats) + 1),
        np.uint64(_RUN_HASH_MULTIPLIER),
    )
    return _Level(
        hashes,
        level.starts[is_run_start],
        level.offsets - np.searchsorted(repeats, level.offsets),
    )


def _find_landmarks(level: _Level) -> np.ndarray:
    """Return the phrase start indices: each text's start and the local colour maxima, at least two symbols apart."""
    colours, text_starts = level.names, level.firsts
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = np.empty_like(colours)
        np.bitwise_xor(colours[1:], colours[:-1], out=diff_bits[1:])
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        colours = 2 * np.bitwise_count(lowest_bit - 1) + ((colours & lowest_bit) != 0)
    is_landmark = np.zeros(len(colours) + 1, bool)
    is_landmark[1:-2] = (colours[1:-1] > colours[:-2]) & (colours[1:-1] > colours[2:])
    is_landmark[text_starts - 1] = is_landmark[text_starts + 1] = False
    is_landmark[text_starts] = True
    return np.flatnonzero(is_landmark)


def _compute_fingerprints(texts: pa.Array, hasher: SpanHasher) -> pa.Array:
    levels = _parse_levels(texts, hasher)
    roots = np.zeros(len(texts), np.uint64)
    roots[levels[-1].counts > 0] = levels[-1].names
    text_indices = np.concatenate(
        [
            np.arange(len(texts)),
            *(row_indices(level.counts) for level in levels[FIRST_LEVEL:]),
        ]
    )
    all_hashes = np.concatenate(
        [roots, *(level.names for level in levels[FIRST_LEVEL:])]
    )
    keys = np.sort(text_indices << 32 | all_hashes.astype(np.uint32))
    keys = keys[run_starts(keys)]
    bounds = pairwise(np.searchsorted(keys, np.arange(len(texts) + 1) << 32).tolist())
    bottom_k = (
        keys[start:stop][:SKETCH_SIZE].astype(np.uint32) for start, stop in bounds
    )
    sketches = (
        _pad_phrase_hashes(hashes, levels, i).astype(">u4").tobytes().hex("-", 4)
        for i, hashes in enumerate(bottom_k)
    )
    return pa.array(
        [
            f"{root:016x}:{sketch}"
            for root, sketch in zip(roots.tolist(), sketches, strict=True)
        ]
    )


def _pad_phrase_hashes(
    hashes: np.ndarray, levels: list[_Level], text_index: int
) -> np.ndarray:
    """Pad a text's hashes to ``MIN_PHRASE_HASHES`` with the smallest hashes from successively lower levels.

    Adding entire levels would make similar texts on opposite sides of that threshold appear dissimilar.
    """
    for level in reversed(levels[:FIRST_LEVEL]):
        if len(hashes) >= MIN_PHRASE_HASHES:
            break
        level_hashes = level.names[
            level.offsets[text_index] : level.offsets[text_index + 1]
        ].astype(np.uint32)
        hashes = np.union1d(
            hashes,
            np.setdiff1d(level_hashes, hashes)[: MIN_PHRASE_HASHES - len(hashes)],
        )
    return hashes
