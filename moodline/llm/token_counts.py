"""Byte-level BPE token counting without materializing the tokens.

Each word starts as a linked list with one symbol per byte. A min-heap orders adjacent pairs by merge rank.
Each merge of the lowest-ranked pair removes one symbol, so the token count is the byte count minus the merges.
"""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from moodline.llm.batches import map_texts, lengths_to_offsets, null_to_empty
from moodline.llm.segments import (
    SEGMENT_CHUNK_BYTES,
    BoundedCache,
    split_at_word_boundaries,
)
from moodline.operators.per_worker import WorkerCache
from moodline.sources.files import Location

# Byte-level pre-tokenization pattern that splits text into words. Merges never cross word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_CACHE_SIZE = 600_000

# Exclusive upper bound of the Latin range, where all Unicode versions classify letters the same way.
_LATIN_END = "\u0250"
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, using a ``tokenizers`` JSON file.

    Counts match that library with no inserted tokens, truncation or padding. A special token in the
    text counts as one token. Ties between equal pairs merge leftmost first. Null or empty text has
    a count of 0, and a word of any length takes O(n log n) time. Duplicate rows and rows with null ids
    are preserved, other columns are ignored, and empty input produces empty output. No shuffle is required.
    """
    spark = documents.sparkSession
    counter = WorkerCache(
        spark, TokenCounter, Location(spark, tokenizer_path).read_bytes()
    )
    n_tokens = map_texts(
        "text", lambda texts: counter.value.count(texts), "bigint", SEGMENT_CHUNK_BYTES
    )
    n_bytes = F.octet_length(null_to_empty("text")).cast("bigint")
    return documents.select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )


class TokenCounter:
    """Token counter for one tokenizer's merge rules. Symbol ids 0 to 255 are bytes; higher ids are merged symbols."""

    def __init__(self, tokenizer_json: bytes) -> None:
        config = json.loads(tokenizer_json)
        _validate_tokenizer(config)
        symbol_ids = {char: byte for byte, char in _bytes_to_unicode().items()}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._results = [
            symbol_ids.setdefault(left + right, len(symbol_ids))
            for left, right in merges
        ]
        self._ranks: list[dict[int, int]] = [{} for _ in symbol_ids]
        for rank, (left, right) in enumerate(merges):
            self._ranks[symbol_ids[left]][symbol_ids[right]] = rank
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = regex.compile(
            "|".join(map(regex.escape, special_tokens)).encode() or b"(?!)"
        )
        self._latin_words = regex.compile(WORD_PATTERN).findall
        self._any_words = Split(Regex(WORD_PATTERN), "isolated").pre_tokenize_str
        self._word_counts = BoundedCache(self._count_word, WORD_CACHE_SIZE)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        parts = [self._specials.split(text.encode()) for text in texts.to_pylist()]
        n_parts = np.array([len(text_parts) for text_parts in parts])
        segments, part_offsets = split_at_word_boundaries(
            [part for text_parts in parts for part in text_parts]
        )
        split_words = self._words_in
        get_count = self._word_counts.__getitem__
        counts = np.array(
            [
                sum(map(get_count, split_words(segment)))
                for segment in segments.dictionary.to_pylist()
            ]
        )
        token_offsets = lengths_to_offsets(counts[segments.indices.to_numpy()])
        return pa.array(
            np.diff(token_offsets[part_offsets[lengths_to_offsets(n_parts)]])
            + n_parts
            - 1
        )

    def _words_in(self, segment: str) -> list[str]:
        """Split a segment into words. Non-Latin text uses ``tokenizers``, as letter classes vary by Unicode version."""
        if segment.isascii() or max(segment) < _LATIN_END:
            return self._latin_words(segment)
        return [word for word, _ in self._any_words(segment)]

    def _count_word(self, word: str) -> int:
        ranks, merged_ids = self._ranks, self._results
        symbols = list(word.encode())
        n_bytes = len(symbols)
        next_pos = list(range(1, n_bytes + 1))
        prev_pos = list(range(-1, n_bytes))
        # Current rank of the pair starting at each position. Heap entries with a different rank are stale.
        pair_ranks = [ranks[left].get(right) for left, right in pairwise(symbols)] + [
            None
        ]
        heap = [
            rank << _POSITION_BITS | pos
            for pos, rank in enumerate(pair_ranks)
            if rank is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            entry = heappop(heap)
            rank, pos = entry >> _POSITION_BITS, entry & _POSITION_MASK
            if pair_ranks[pos] != rank:
                continue
            n_merges += 1
            symbols[pos] = merged = merged_ids[rank]
            pair_ranks[pos] = pair_ranks[next_pos[pos]] = None
            left_pos = prev_pos[pos]
            right_pos = next_pos[next_pos[pos]]
            next_pos[pos], prev_pos[right_pos] = right_pos, pos
            if left_pos >= 0:
                pair_ranks[left_pos] = rank = ranks[symbols[left_pos]].get(merged)
                if rank is not None:
                    heappush(heap, rank << _POSITION_BITS | left_pos)
            if right_pos < n_bytes:
                pair_ranks[pos] = rank = ranks[merged].get(symbols[right_pos])
                if rank is not None:
                    heappush(heap, rank << _POSITION_BITS | pos)
        return n_bytes - n_merges


def _bytes_to_unicode() -> dict[int, str]:
    """Map bytes to vocabulary characters: visible Latin-1 bytes to themselves, the rest to code points from 256 up."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        byte: chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    }


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be counted")
