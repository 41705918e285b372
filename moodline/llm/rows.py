"""Helpers for joining results back to documents and for drawing bounded-size samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.operators.lookup import fits_broadcast
from moodline.sources.scratch import materialize

# Non-null composite join key that distinguishes rows with the same id but different text.
ROW_KEY = ("row_id", "row_hash")

_HASH_RANGE = 1 << 48


def with_row_key(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the ``ROW_KEY`` columns, nesting all original columns in a ``row`` struct."""
    doc_id = F.col("doc_id").cast("bigint")
    row_key = F.coalesce(doc_id, F.lit(0)).alias("row_id"), F.xxhash64(
        doc_id, "text"
    ).alias("row_hash")
    return documents.select(doc_id, "text", *row_key, F.struct("*").alias("row"))


def join_by_id(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on document id keys, broadcasting ``lookup_df`` if its measured size allows, to avoid shuffling the text."""
    lookup_df = materialize(lookup_df)
    return df.join(
        F.broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df,
        list(keys),
        how,
    )


def hash_sample(df: DataFrame, n_rows: int, size: int, *keys: str) -> DataFrame:
    """Sample the ``size`` rows with the smallest key hashes out of ``n_rows``, independently of partitioning."""
    if n_rows <= size:
        return df
    key_hash = F.pmod(F.xxhash64(*keys), F.lit(_HASH_RANGE))
    # Pre-filter to limit the input to the task that merges the per-partition top-k results.
    return (
        df.filter(key_hash < (2 * size + 50) / n_rows * _HASH_RANGE)
        .orderBy(key_hash, *keys)
        .limit(size)
    )
