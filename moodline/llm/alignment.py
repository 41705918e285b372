"""Smith-Waterman local alignment of two word sequences."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its score into the high bits and its alignment's start position into the low bits,
# so taking a maximum also propagates the start position and no traceback is needed.
_START_BITS = 32
_SCORE_UNIT = 1 << _START_BITS


def align(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best alignment's score and its start and stop positions in the passage. Ties favour a later start.

    The scoring matrix is computed one vectorized row at a time, without retaining earlier rows.
    """
    positions = np.arange(len(passage) + 1)
    gap_penalties = positions * (GAP * _SCORE_UNIT)
    row, best = positions.copy(), positions.copy()
    for word in query:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
        )
        row[1:] = np.maximum(
            np.maximum(diagonal, row[1:] + GAP * _SCORE_UNIT), positions[1:]
        )
        # A running maximum offset by the gap penalty finds each cell's best score from skipping passage words.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    stop = int(best.argmax())
    score, start = divmod(int(best[stop]), _SCORE_UNIT)
    return score, start, stop
