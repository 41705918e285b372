"""Split batches of texts into arrays of lowercase word hashes, without creating a Python object per word."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodline.llm.batches import lengths_to_offsets, positions_in_rows
from moodline.llm.hashing import SpanHasher

NO_STEM = 0

# No code point beyond the first two Unicode planes has a lowercase form.
_CASED_CODE_POINTS = 0x20000
_SURROGATES = slice(0xD800, 0xE000)


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts. Positions are code point offsets into the concatenated texts."""

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    counts: np.ndarray
    text_starts: np.ndarray
    letters: np.ndarray


class WordSplitter:
    """Splits text into runs of alphanumeric characters or, with ``keep_punctuation``, of non-whitespace characters."""

    def __init__(self, keep_punctuation: bool = False) -> None:
        self._keep_punctuation = keep_punctuation
        self._hash = SpanHasher()

    def split(self, texts: pa.Array) -> WordBatch:
        """Split the texts into words, treating nulls as empty strings."""
        strings = texts.fill_null("").to_pylist()
        char_codes = self._letter_of.take(code_points(" ".join(["", *strings, ""])))
        is_word_char = char_codes != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        starts, stops = boundaries[::2], boundaries[1::2]
        text_starts = (
            lengths_to_offsets(np.array([len(string) + 1 for string in strings])) + 1
        )
        counts = np.diff(np.searchsorted(starts, text_starts))
        return WordBatch(
            self._hash(char_codes, starts, stops),
            starts,
            stops,
            counts,
            text_starts[:-1],
            char_codes,
        )

    def stems(
        self, words: WordBatch, selection: np.ndarray, prefix_lengths: Sequence[int]
    ) -> np.ndarray:
        """Return prefix hashes of the selected words, one row per prefix length.

        Words no longer than the prefix get ``NO_STEM``. A stem hashes differently from an identical whole word.
        """
        starts = words.starts[selection]
        stops = words.stops[selection]
        prefix_stops = starts + np.array(prefix_lengths)[:, None]
        return np.where(
            prefix_stops < stops,
            ~self._hash(words.letters, starts, np.minimum(prefix_stops, stops)),
            NO_STEM,
        )

    def grams(
        self, words: WordBatch, n: int, whole_if_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams within each text, and the n-gram count per text.

        With ``whole_if_short``, a text with fewer than ``n`` words, even zero, yields one n-gram of all its words.
        """
        counts = np.maximum(words.counts - n + 1, int(whole_if_short))
        starts = np.repeat(
            lengths_to_offsets(words.counts)[:-1], counts
        ) + positions_in_rows(counts)
        return (
            self._hash(
                words.hashes,
                starts,
                starts + np.repeat(np.minimum(words.counts, n), counts),
            ),
            counts,
        )

    @cached_property
    def _letter_of(self) -> np.ndarray:
        """Lookup table mapping each code point to its lowercase code point plus one, or to 0 for word separators."""
        points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        points[_SURROGATES] = ord(" ")
        characters = points.view("U1")
        is_word_char = (
            ~np.strings.isspace(characters)
            if self._keep_punctuation
            else np.strings.isalnum(characters)
        )
        cased = points[:_CASED_CODE_POINTS].tobytes().decode("utf-32-le")
        points[:_CASED_CODE_POINTS] = code_points(pc.utf8_lower(cased).as_py())
        return np.where(is_word_char, points + 1, 0)


def code_points(text: str) -> np.ndarray:
    """Convert the text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
