"""A bounded-size Bloom filter over 64-bit hashes, built with Spark and probed in tasks with NumPy."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MiB. Beyond roughly ten million hashes the false positive rate rises, but there are no false negatives.
MAX_SLOTS = 1 << 22
MIN_SLOTS = 1 << 16

# The low bits of a hash select a 64-bit slot. The six bits at each of these offsets select a bit within it.
_BIT_SHIFTS = (32, 38, 44, 50)


def build_bloom_filter(df: DataFrame, hash_col: str) -> np.ndarray:
    """Build a Bloom filter over a hash column and return its slots. The input is scanned twice."""
    num_slots = min(max(1 << df.count().bit_length(), MIN_SLOTS), MAX_SLOTS)
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))")
        for shift in _BIT_SHIFTS
    )
    by_slot = df.groupBy(F.col(hash_col).bitwiseAND(num_slots - 1).alias("slot"))
    slot_masks = by_slot.agg(
        F.bit_or(reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)).alias("bits")
    ).toArrow()
    slots = np.zeros(num_slots, np.int64)
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return slots


def probe_bloom_filter(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed hashes that may be in the filter."""
    slot_masks = slots.take(hashes & (len(slots) - 1))
    candidates = np.flatnonzero(slot_masks)
    for shift in _BIT_SHIFTS:
        candidates = candidates[
            (slot_masks[candidates] >> (hashes[candidates] >> shift & 63)) & 1 == 1
        ]
    return candidates
