"""Streaming Viterbi tokenization: segment characters into pieces without waiting for the end of the input.

The search keeps only the boundaries at which a piece may still be incomplete, each with the best path
ending there. They all lie within one maximum piece length of the latest character. Once their paths
converge on a boundary, later characters cannot change the common prefix, so it is committed.

A unigram model scores a path by the sum of its piece scores. BPE scores are merge ranks, so their
sum is meaningless. For BPE, a piece may follow another only if applying the merges to their concatenation
yields exactly those two pieces. Exactly one path passes this check at every step, and it matches
BPE on the whole text, because any merge across a boundary would also happen within the pair.
"""

from __future__ import annotations

import marshal
import math
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from moodline.llm.batches import lengths_to_offsets
from moodline.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from moodline.llm.segments import BoundedCache
from moodline.llm.words import code_points

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
MAX_CACHED_PAIRS = 80_000
REMEMBERED_STEPS = 500_000
# Longer texts are too rare to benefit from batching.
MAX_BATCHED_TEXT_LENGTH = 1_024

Path = tuple[str, ...]
# One entry per active boundary, oldest first: (text since the boundary, path score, path since the last commit).
Window = tuple[tuple[str, float, Path], ...]
INITIAL_WINDOW: Window = (("", 0.0, ()),)

_SYMBOL_BITS = 21
_END_SYMBOL = (1 << _SYMBOL_BITS) - 1


class ViterbiSearch:
    """Incremental Viterbi search for a unigram or BPE model."""

    def __init__(self, model: PieceModel) -> None:
        self._ids = model.ids_of(PieceType.NORMAL)
        self._byte_ids = model.ids_of(PieceType.BYTE)
        self._unknown_id = model.unknown_id
        self._is_bpe = model.is_bpe
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._beginnings = {
            piece[:size] for piece in self._ids for size in range(1, len(piece))
        }
        self._may_follow = BoundedCache(self._survives_merging, MAX_CACHED_PAIRS)

    def advance(self, window: Window, character: str) -> tuple[Path, Window]:
        """Consume a character and return the committed pieces and the new window. Ties favour a longer last piece."""
        candidates, best_score, best_path = [], -math.inf, ()
        for prefix, score, path in window:
            piece = prefix + character
            if piece in self._beginnings:
                candidates.append((piece, score, path))
            if prefix and piece not in self._scores:
                continue
            total = (
                score
                if self._is_bpe
                else score + self._scores.get(piece, self._unknown_score)
            )
            if total > best_score and (
                not self._is_bpe
                or self._may_follow[SPACE_MARK.join((*path[-1:], piece))]
            ):
                best_score, best_path = total, (*path, piece)
        common_length = len(best_path)
        for _, _, path in candidates:
            common_length = _common_length(path, best_path, common_length)
        candidates.append(("", best_score, best_path))
        if common_length:
            candidates = [
                (prefix, score, path[common_length:])
                for prefix, score, path in candidates
            ]
        return best_path[:common_length], tuple(candidates)

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield the token ids of a text as soon as they are committed."""
        window = INITIAL_WINDOW
        for character in characters:
            committed, window = self.advance(window, character)
            yield from self.ids_of(committed)
        yield from self.ids_of(final_path(window))

    def ids_of(self, path: Path) -> Iterator[int]:
        """Yield the token ids of a path, using byte fallback for unknown characters if the model supports it."""
        for piece in path:
            if piece in self._ids or not self._byte_ids:
                yield self._ids.get(piece, self._unknown_id)
            else:
                yield from (
                    self._byte_ids[f"<0x{byte:02X}>"]
                    for byte in piece.replace(" ", SPACE_MARK).encode()
                )

    def _survives_merging(self, pair: str) -> bool:
        """Check whether applying BPE merges to the pair yields its last piece as the final token.

        ``pair`` is either a first piece alone or two pieces joined by ``SPACE_MARK``, which pieces no longer contain.
        """
        previous, _, piece = pair.rpartition(SPACE_MARK)
        symbols = list(previous + piece)
        get_score = self._scores.get
        scores = [
            get_score(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        while scores and (best_score := max(scores)) > -math.inf:
            i = scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del scores[i]
            if i > 0:
                scores[i - 1] = get_score(symbols[i - 1] + symbols[i], -math.inf)
            if i < len(scores):
                scores[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)
        return symbols[-1] == piece


def final_path(window: Window) -> Path:
    """Return the remaining uncommitted pieces, assuming the text ends here."""
    return window[-1][2]


def _common_length(left: Path, right: Path, max_length: int) -> int:
    for i in range(max_length):
        if i == len(left) or left[i] != right[i]:
            return i
    return max_length


class BatchedViterbiSearch:
    """Vectorized Viterbi search over a batch of short texts.

    After a commit, the search state depends only on the uncommitted text. Each (window, character)
    transition is therefore computed once, cached, and looked up for all texts in the batch together.
    """

    def __init__(self, search: ViterbiSearch) -> None:
        self._search = search
        self._forget()

    def encode(self, texts: list[str]) -> pa.LargeListArray:
        """Return one list of token ids per text."""
        is_long = np.fromiter(map(len, texts), np.int64) > MAX_BATCHED_TEXT_LENGTH
        short_ids = self._encode_in_step(
            [text for text in texts if len(text) <= MAX_BATCHED_TEXT_LENGTH]
        )
        long_ids = pa.array(
            [list(self._search.stream(texts[i])) for i in np.flatnonzero(is_long)],
            short_ids.type,
        )
        indices = (
            np.where(is_long, len(short_ids) + np.cumsum(is_long), np.cumsum(~is_long))
            - 1
        )
        return pa.concat_arrays([short_ids, long_ids]).take(indices)

    def _encode_in_step(self, texts: list[str]) -> pa.LargeListArray:
        if len(self._moves) > REMEMBERED_STEPS:
            self._forget()
        offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64) + 1)
        symbols = code_points("\0".join([*texts, ""])).astype(np.int64)
        symbols[offsets[1:] - 1] = _END_SYMBOL
        transition_ids = np.empty(len(symbols), np.int32)
        positions = offsets[:-1]
        window_ids = np.zeros(len(texts), np.int64)
        while len(positions):
            keys = pa.array(
                window_ids << _SYMBOL_BITS | symbols[positions]
            ).dictionary_encode()
            transition_ids[positions] = self._steps_of(keys.dictionary.to_numpy())[
                keys.indices.to_numpy()
            ]
            positions = positions[symbols[positions] != _END_SYMBOL]
            window_ids = np.frombuffer(self._targets, np.int64)[
                transition_ids[positions]
            ]
            positions = positions + 1
        emitted = pa.LargeListArray.from_arrays(
            np.array(self._id_offsets), np.array(self._ids)
        ).take(transition_ids)
        return pa.LargeListArray.from_arrays(
            emitted.offsets.to_numpy()[offsets], emitted.values
        )

    def _steps_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the transition ids for distinct packed (window id, symbol) keys, computing any not yet cached."""
        is_new = self._moves[np.searchsorted(self._moves, keys)] != keys
        if len(new_keys := np.sort(keys[is_new])):
            positions = np.searchsorted(self._moves, new_keys)
            self._step_numbers = np.insert(
                self._step_numbers,
                positions,
                list(map(self._add_step, new_keys.tolist())),
            )
            self._moves = np.insert(self._moves, positions, new_keys)
        return self._step_numbers[np.searchsorted(self._moves, keys)]

    def _add_step(self, key: int) -> int:
        window = marshal.loads(self._windows[key >> _SYMBOL_BITS])
        symbol = key & _END_SYMBOL
        committed, window = (
            (final_path(window), INITIAL_WINDOW)
            if symbol == _END_SYMBOL
            else self._search.advance(window, chr(symbol))
        )
        target = self._window_numbers.setdefault(
            "".join(final_path(window)), len(self._windows)
        )
        if target == len(self._windows):
            self._windows.append(marshal.dumps(window))
        self._targets.append(target)
        self._ids.extend(self._search.ids_of(committed))
        self._id_offsets.append(len(self._ids))
        return len(self._targets) - 1

    def _forget(self) -> None:
        # A serialized window uses a fifth of the memory of its tuple form.
        self._windows, self._window_numbers = [marshal.dumps(INITIAL_WINDOW)], {"": 0}
        # Cached transition keys in ascending order, terminated by a sentinel.
        self._moves, self._step_numbers = np.array([np.iinfo(np.int64).max]), np.array(
            [-1], np.int32
        )
        # The target window and committed token ids of each transition.
        self._targets, self._id_offsets, self._ids = (
            array("q"),
            array("q", [0]),
            array("i"),
        )
