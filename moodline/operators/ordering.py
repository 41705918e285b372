"""Scalable row numbering, running totals and lag operations for large or skewed groups.

A window function processes each group in a single task. These operators split groups into blocks of
bounded size, compute within each block and propagate only one summary row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.sources.scratch import materialize

# Positions are grouped into blocks of 2^15, and those into second-level blocks of 2^21 blocks each.
POSITION_BITS = (15, 21)
# Time steps and histogram bins are dense and few enough to need only one level of blocks.
DENSE_POSITION_BITS = (15,)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    amounts: Mapping[str, Column],
    bits: Sequence[int] = POSITION_BITS,
) -> DataFrame:
    """Add the running total of each integer amount, and a ``group_total`` struct of the per-group totals.

    ``position_col`` must be an integer column that is unique within each group; gaps are allowed. This
    bounds the number of rows per block, so no sampling, caching or checkpointing is needed.
    """
    return _accumulate_by_position(
        df.withColumns(dict(amounts)), list(keys), position_col, list(amounts), bits
    )


def running_totals_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Like ``running_totals``, for any ``order_by`` columns that uniquely order the rows of each group.

    Blocks are range partitions on the keys and sort columns, which spreads a hot key across many
    tasks. Partition boundaries are sampled, so the rows are checkpointed with their block IDs.
    """
    partitioned = df.withColumns(dict(amounts)).repartitionByRange(*keys, *order_by)
    blocked = materialize(partitioned.withColumn("_part", F.spark_partition_id()))
    return _accumulate_blocks(
        blocked, list(keys), F.col("_part"), order_by, list(amounts), bits=()
    ).drop("_part")


def _accumulate_by_position(
    df: DataFrame,
    keys: list[str],
    position_col: str,
    sum_cols: list[str],
    bits: Sequence[int],
) -> DataFrame:
    if bits:
        return _accumulate_blocks(
            df,
            keys,
            F.shiftright(position_col, bits[0]),
            [position_col],
            sum_cols,
            bits[1:],
        )
    # This is the only window over a whole group. It sees one summary row per top-level block or range partition.
    window = Window.partitionBy(*keys).orderBy(position_col)
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    group_total = F.struct(*(F.sum(col).over(unbounded).alias(col) for col in sum_cols))
    return df.withColumns(
        {
            **{col: F.sum(col).over(running) for col in sum_cols},
            "group_total": group_total,
        }
    )


def _accumulate_blocks(
    df: DataFrame,
    keys: list[str],
    block_id: Column,
    order_by: Sequence[str],
    sum_cols: list[str],
    bits: Sequence[int],
) -> DataFrame:
    """Compute running totals within each block, seeded by an offset row with the sum of all preceding blocks."""
    block_col = f"_block_{len(bits)}"
    subtotal_col = f"_own_{len(bits)}"
    blocked = df.withColumn(block_col, block_id)
    sums = blocked.groupBy(*keys, block_col).agg(
        *(F.sum(col).alias(col) for col in sum_cols)
    )
    cumsum = _accumulate_by_position(
        sums.withColumn(subtotal_col, F.struct(*sum_cols)),
        keys,
        block_col,
        sum_cols,
        bits,
    )
    offsets = ((F.col(col) - F.col(subtotal_col)[col]).alias(col) for col in sum_cols)
    offset_rows = cumsum.select(
        *keys, block_col, *offsets, "group_total", F.lit(True).alias("_opens")
    )

    block_window = Window.partitionBy(*keys, block_col).orderBy(
        F.desc_nulls_last("_opens"), *order_by
    )
    running = block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {col: F.sum(col).over(running) for col in sum_cols} | {
        "group_total": F.first("group_total").over(running)
    }
    summed = blocked.unionByName(offset_rows, allowMissingColumns=True).withColumns(
        totals
    )
    return summed.filter(F.col("_opens").isNull()).drop(block_col, "_opens")


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    row_no: str,
    value: Column,
    offset: int,
    out_col: str,
    block_rows: int = 65_536,
) -> DataFrame:
    """Add the value from ``offset`` rows earlier in the group, like ``lag``.

    ``row_no`` must be consecutive within each group. The last rows of each block are replicated into the next.
    """
    block_rows = max(block_rows, offset)
    block_id = F.floor(F.col(row_no) / block_rows)
    exploded = df.withColumn(
        "_block",
        F.explode(F.sequence(block_id, F.floor((F.col(row_no) + offset) / block_rows))),
    )
    lagged = F.lag(value, offset).over(
        Window.partitionBy(*keys, "_block").orderBy(row_no)
    )
    return (
        exploded.withColumn(out_col, lagged)
        .filter(F.col("_block") == block_id)
        .drop("_block")
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: str,
    out_col: str,
    bits: Sequence[int] = POSITION_BITS,
) -> DataFrame:
    """Add the maximum ``value`` over each group's preceding rows. See ``running_totals`` for ``position_col``."""

    def preceding_max(*block_cols: str) -> Column:
        window = Window.partitionBy(*keys, *block_cols).orderBy(
            F.asc_nulls_first(position_col)
        )
        return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    if not bits:
        return df.withColumn(out_col, preceding_max())
    block = f"_block_{len(bits)}"
    blocked = df.withColumn(block, F.shiftright(position_col, bits[0]))
    block_maxima = blocked.groupBy(*keys, block).agg(F.max(value).alias(value))
    seeds = with_preceding_max(block_maxima, keys, block, value, out_col, bits[1:])
    seeded = blocked.unionByName(
        seeds.select(*keys, block, F.col(out_col).alias(value)),
        allowMissingColumns=True,
    )
    return (
        seeded.withColumn(out_col, preceding_max(block))
        .filter(F.col(position_col).isNotNull())
        .drop(block)
    )


def with_range_bucket(
    df: DataFrame, value_col: str, bounds: Column, max_buckets: int, out_col: str
) -> DataFrame:
    """Add the number of sorted ``bounds`` below the value, by binary search over at most ``max_buckets`` buckets."""
    df = df.withColumn(out_col, F.lit(0))
    for stride in (1 << bit for bit in reversed(range((max_buckets - 1).bit_length()))):
        exceeds_bound = F.get(bounds, F.col(out_col) + (stride - 1)) < F.col(value_col)
        df = df.withColumn(
            out_col, F.col(out_col) + F.when(exceeds_bound, stride).otherwise(0)
        )
    return df


def expand_range(
    df: DataFrame, start_col: str, end_col: str, out_col: str, block_rows: int = 65_536
) -> DataFrame:
    """Emit one row per integer from ``start_col`` to ``end_col`` inclusive, distributing long ranges across tasks."""
    block_starts = F.explode(
        F.sequence(start_col, end_col, F.lit(block_rows).cast("bigint"))
    )
    blocks = df.withColumn("_start", block_starts)
    block_range = F.sequence(
        "_start", F.least(F.col("_start") + (block_rows - 1), end_col)
    )
    return (
        blocks.repartition(*blocks.columns)
        .withColumn(out_col, F.explode(block_range))
        .drop("_start")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "msg_offset"
) -> DataFrame:
    """Return the first row per key by a unique column. Partial aggregation reduces hot keys before the shuffle."""
    return df.groupBy(*keys).agg(
        *(F.min_by(col, order_by).alias(col) for col in df.columns if col not in keys)
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1.

    For ``n`` up to 1,000, Spark applies the limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def share_of_total(amount_col: str, *partition_cols: str) -> Column:
    """Return each row's share of its partition total. Intended for summaries with small, fixed-size partitions."""
    return F.try_divide(
        amount_col, F.sum(amount_col).over(Window.partitionBy(*partition_cols))
    )
