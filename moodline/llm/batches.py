"""Helpers for applying a kernel to a column in bounded-size chunks and for working with ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A kernel needs tens of bytes of memory per byte of text. This chunk size keeps its arrays in the CPU cache.
CHUNK_BYTES = 256 << 10

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

TextKernel = Callable[[pa.Array], pa.Array]


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to 2 MiB unless the session already configures it. Results are unaffected.

    Spark's default 64 MiB batches are held in several off-heap copies per running task, in both the JVM and Python.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "2m")


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into (start, stop) ranges whose sizes, excluding the last item, sum to less than ``limit``."""
    return pairwise(
        [*run_starts((np.cumsum(sizes) - sizes) // limit).tolist(), len(sizes)]
    )


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with roughly ``chunk_bytes`` bytes of ``text``. Individual texts are never split."""
    for batch in batches:
        for start, stop in chunk_bounds(_text_byte_lengths(batch["text"]), chunk_bytes):
            yield batch.slice(start, stop - start)


def map_texts(
    text: Column | str,
    kernel: TextKernel,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a kernel to chunks of whole texts, returning one value per text. Nulls are passed as empty strings."""

    @F.arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        chunks = chunk_bounds(_text_byte_lengths(texts), chunk_bytes)
        return pa.concat_arrays([kernel(texts[start:stop]) for start, stop in chunks])

    # Mark the UDF nondeterministic so the optimiser does not duplicate it in every filter on its result.
    return apply.asNondeterministic()(null_to_empty(text))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def _text_byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a flattened ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its row for a flattened ragged array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def distinct_in_rows(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, and the distinct count per row."""
    values = values.copy()
    for start, stop in pairwise(lengths_to_offsets(lengths).tolist()):
        values[start:stop].sort()
    row_ids = row_indices(lengths)
    first_indices = run_starts(row_ids, values)
    return values[first_indices], np.bincount(
        row_ids[first_indices], minlength=len(lengths)
    )
