"""Tiled computation of exact Jaccard similarities within neighbourhoods of any size.

Each neighbourhood is hash-partitioned into blocks of bounded size. A pair of blocks forms a tile, processed by
one call in one task. Most neighbourhoods fit in one tile, while skewed ones are distributed across the cluster.
A tile's intersection sizes come from a matrix product, so candidate pairs are never materialized as rows.

A schedule selects the tiles to run by giving each member the ``first`` and ``last`` block to compare against.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.llm.batches import row_indices, iter_text_chunks
from moodline.llm.rows import ROW_KEY, join_by_id
from moodline.operators.lookup import lookup_join
from moodline.sources.scratch import materialize

# Approximate maximum number of shingles and texts per block.
BLOCK_SHINGLES = 500_000
BLOCK_TEXTS = 1_500

_MATRIX_CELLS = 1 << 22

Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SimilarPairs:
    """Similar pairs in a tile. ``left`` and ``right`` index into ``doc_ids`` (sorted ascending) and ``copies``."""

    doc_ids: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    similarities: np.ndarray


def assign_blocks(members: DataFrame) -> DataFrame:
    """Add each member's ``block`` and the number of ``blocks`` in its neighbourhood.

    ``members`` must contain ``neighbourhood``, ``doc_id``, the ``ROW_KEY`` columns, ``size`` and ``copies``.
    """
    members = materialize(members)
    oversized = (
        members.groupBy("neighbourhood")
        .agg(_required_block_count(F.lit(True)).alias("blocks"))
        .filter("blocks > 1")
    )
    with_counts = lookup_join(members, oversized, ["neighbourhood"], "left").fillna(
        1, "blocks"
    )
    return with_counts.withColumn("block", _hash_to_block("blocks"))


def all_tiles(members: DataFrame) -> DataFrame:
    """Build a schedule that compares all pairs within each neighbourhood."""
    return members.withColumns({"first": F.lit(0), "last": F.col("blocks") - 1})


def adjacent_tiles(members: DataFrame) -> DataFrame:
    """Build a linear-size schedule pairing each block with itself and adjacent blocks (exhaustive up to two blocks)."""
    block = F.col("block")
    return members.withColumns(
        {
            "first": F.greatest(block, F.lit(1)) - 1,
            "last": F.least(block + 2, "blocks") - 1,
        }
    )


def non_core_tiles(members: DataFrame) -> DataFrame:
    """Build a schedule of all pairs except those within a neighbourhood's core (its most frequent ``component``).

    Blocks are reassigned, with negative block ids for core members.
    """
    labelled = materialize(members.drop("block", "blocks"))
    in_core = F.col("component") == F.col("core")
    sizes = labelled.groupBy("neighbourhood", "component").count()
    cores = sizes.groupBy("neighbourhood").agg(
        F.max(F.struct("count", "component"))["component"].alias("core")
    )
    with_core = lookup_join(labelled, cores, ["neighbourhood"])
    count_exprs = _required_block_count(in_core).alias(
        "core_blocks"
    ), _required_block_count(~in_core).alias("blocks")
    with_counts = lookup_join(
        with_core,
        with_core.groupBy("neighbourhood").agg(*count_exprs).filter("blocks > 0"),
        ["neighbourhood"],
    )
    return with_counts.withColumns(
        {
            "block": F.when(in_core, -1 - _hash_to_block("core_blocks")).otherwise(
                _hash_to_block("blocks")
            ),
            "first": F.when(in_core, 0).otherwise(-F.col("core_blocks")),
            "last": F.col("blocks") - 1,
        }
    )


def _required_block_count(condition: Column) -> Column:
    return F.ceil(
        F.sum(F.when(condition, F.col("size"))) / BLOCK_SHINGLES
        + F.count_if(condition) / BLOCK_TEXTS
    )


def _hash_to_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), block_count_col)


def verify(
    schedule: DataFrame,
    documents: DataFrame,
    shingler: Shingler,
    threshold: float,
    build_output: Callable[[SimilarPairs], pa.Table],
    schema: str,
) -> DataFrame:
    """Find similar ``documents`` in each scheduled tile and apply ``build_output``. No pair is reported twice."""
    # Each text belongs to at most one neighbourhood per tree.
    memberships = F.sort_array(
        F.collect_list(F.struct("neighbourhood", "block", "first", "last"))
    )
    candidates = schedule.groupBy(*ROW_KEY, "copies").agg(memberships.alias("homes"))
    texts = join_by_id(
        documents.select("doc_id", "text", *ROW_KEY), candidates, ROW_KEY
    ).dropDuplicates(list(ROW_KEY))

    members = texts.select("*", F.posexplode("homes").alias("home_no", "home"))
    replicated = members.select(
        "doc_id",
        "text",
        "copies",
        "home.neighbourhood",
        F.slice("homes.neighbourhood", 1, "home_no").alias("earlier"),
        "home.block",
        F.explode(F.sequence("home.first", "home.last")).alias("other"),
    )
    tiled = replicated.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return build_output(
            _find_similar_pairs(tile.sort_by("doc_id"), shingler, threshold)
        )

    return tiled.groupBy("neighbourhood", "low", "high").applyInArrow(
        verify_tile, schema
    )


def _find_similar_pairs(
    tile: pa.Table, shingler: Shingler, threshold: float
) -> SimilarPairs:
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    shingled_chunks = [
        shingler(chunk["text"]) for chunk in iter_text_chunks(tile.to_batches())
    ]
    shingles, sizes = map(np.concatenate, zip(*shingled_chunks, strict=True))
    overlaps = _intersection_sizes(shingles, sizes, left, right)
    similarities = overlaps / (sizes[left, None] + sizes[right] - overlaps)
    is_match = (
        np.triu(similarities >= threshold, 1)
        if low == high
        else similarities >= threshold
    )

    # Deduplicate pairs that share several neighbourhoods by reporting them only in the first.
    earlier = tile["earlier"].combine_chunks()
    if len(earlier.flatten()):
        is_match &= (
            _intersection_sizes(
                earlier.flatten().to_numpy(),
                earlier.value_lengths().to_numpy(),
                left,
                right,
            )
            == 0
        )
    rows, columns = np.nonzero(is_match)
    return SimilarPairs(
        tile["doc_id"].to_numpy(),
        tile["copies"].to_numpy(),
        left[rows],
        right[columns],
        similarities[is_match],
    )


def _intersection_sizes(
    items: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets, skipping items that occur in only one set."""
    _, item_ids, item_counts = np.unique(items, return_inverse=True, return_counts=True)
    is_shared = item_counts > 1
    set_ids = row_indices(sizes)[is_shared[item_ids]]
    columns = (np.cumsum(is_shared) - 1)[item_ids[is_shared[item_ids]]]
    overlaps = np.zeros((len(left), len(right)))
    n_columns = is_shared.sum()
    chunk_width = max(_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, n_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros(
            (len(sizes), min(chunk_width, n_columns - start)), np.float32
        )
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps
