"""Word segmentation and caching, so that each distinct word is tokenized only once.

Subword tokenizers never merge a word with the previous one across a space, so texts can safely be split
there. Most words repeat, so only a small fraction of the segments needs to be tokenized.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

import numpy as np
import pyarrow as pa

from moodline.llm.batches import lengths_to_offsets

# Larger chunks have a higher proportion of duplicate words.
SEGMENT_CHUNK_BYTES = 8 << 20

_SPACE = ord(" ")
# Possible lead bytes of a UTF-8 whitespace character.
_WHITE_SPACE_LEAD_BYTES = list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")


def split_at_word_boundaries(
    texts: list[bytes],
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split UTF-8 texts before each single space that is followed by a word.

    Returns the dictionary-encoded segments and the offset of each text's first segment.
    """
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    text_offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[1:-1] == _SPACE) + 1
    is_boundary[spaces] = (data[spaces - 1] != _SPACE) & ~np.isin(
        data[spaces + 1], _WHITE_SPACE_LEAD_BYTES
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(joined)
    )
    return segments.dictionary_encode(), np.searchsorted(boundaries, text_offsets)


class BoundedCache(dict):
    """Cache that calls ``compute(key)`` on a miss. It skips keys longer than ``longest_key`` and clears when full."""

    def __init__(self, compute: Callable, capacity: int, longest_key: int = 48) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self.longest_key = longest_key

    def __missing__(self, key: Hashable) -> object:
        value = self._compute(key)
        if len(key) <= self.longest_key:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value
