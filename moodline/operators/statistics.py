"""Descriptive statistics for grouped numeric values and for the dimensions of a vector column."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.numbers import cell_number, ratio
from moodline.operators.layout import evaluate_once
from moodline.operators.lookup import lookup_join
from moodline.operators.ordering import running_totals_in_order
from moodline.sources.scratch import materialize


def filter_numeric_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the given string columns as doubles and drop rows where any of them is not numeric."""
    numbers = F.struct(
        *(cell_number(F.col(column)).alias(column) for column in columns)
    )
    parsed = evaluate_once(df, "_numbers", numbers).withColumns(
        {name: F.col("_numbers")[name] for name in columns}
    )
    return parsed.drop("_numbers").dropna(subset=list(columns))


def summarize(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the sum, mean, sample variance, standard deviation, minimum and maximum per group.

    Nulls are excluded from the sums but included in the row count used for the mean and variance denominators.
    """
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count(value_col).alias("number_count"),
        F.zeroifnull(F.sum(value_col)).alias("total"),
        F.zeroifnull(F.var_pop(value_col)).alias("scatter"),
        F.coalesce(F.min(value_col), F.lit(math.inf)).alias("low"),
        F.coalesce(F.max(value_col), F.lit(-math.inf)).alias("high"),
    )
    moments = _with_stable_variance(materialize(moments), df, list(keys), value_col)
    n_rows = F.col("row_count")
    n_values = F.col("number_count")
    total = F.col("total")
    mean = total / n_rows
    # Shift the squared deviations from the non-null mean to the all-rows mean, avoiding catastrophic cancellation.
    sum_of_squares = n_values * (
        F.col("scatter") + (ratio(total, n_values) - mean) ** 2
    )
    variance = ratio(sum_of_squares, n_rows - 1)
    stats = {
        "sum": total,
        "mean": mean,
        "variance": variance,
        "deviation": F.sqrt(variance),
    }
    stats |= {"min": F.col("low"), "max": F.col("high")}
    return moments.select(
        *keys,
        n_rows,
        n_values,
        *(stat.alias(f"{value_col}_{name}") for name, stat in stats.items()),
    )


def _with_stable_variance(
    moments: DataFrame, df: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Recompute the variance from centred values for the rare groups whose values agree to five significant digits."""
    with_mean = moments.withColumn(
        "centre", ratio(F.col("total"), F.col("number_count"))
    )
    unstable_groups = with_mean.filter(
        "low < high AND scatter < centre * centre * 1e-10"
    ).select(*keys, "centre")
    if unstable_groups.isEmpty():
        return moments
    stable_variance = F.var_pop(F.col(value_col) - F.col("centre")).alias("accurate")
    corrections = (
        lookup_join(df, unstable_groups, keys).groupBy(*keys).agg(stable_variance)
    )
    return moments.join(corrections, keys, "left").withColumn(
        "scatter", F.coalesce("accurate", "scatter")
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute ``number_count`` and an array of linearly interpolated ``quantiles`` per group, ignoring nulls.

    Spark's ``percentile`` holds a whole group in one task's memory. This instead counts each distinct
    value and ranks the values across the cluster, so each row can be checked against the quantile
    positions independently. Groups with only null values have null quantiles.
    """
    value_counts = df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        F.count(value_col).alias("copies")
    )
    ranked = running_totals_in_order(
        value_counts, keys, ["value"], {"through": F.col("copies")}
    )
    return ranked.groupBy(*keys).agg(
        F.sum("copies").alias("number_count"), ranked_quantiles(percentiles)
    )


def ranked_quantiles(percentiles: Sequence[int]) -> Column:
    """Return the ``quantiles`` aggregate over rows holding a distinct ``value`` and its cumulative count ``through``."""

    def build_quantile_sql(percentile: int) -> str:
        scaled_rank = f"(group_total.through - 1) * {int(percentile)}"
        lower = f"double(min(value) FILTER (WHERE through > {scaled_rank} DIV 100))"
        upper = (
            f"double(min(value) FILTER (WHERE through > ({scaled_rank} + 99) DIV 100))"
        )
        return f"{lower} + ({upper} - {lower}) * (max({scaled_rank} % 100) / 100)"

    return F.array(
        *(F.expr(build_quantile_sql(percentile)) for percentile in percentiles)
    ).alias("quantiles")


def column_statistics(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Compute the count, sum, mean, minimum and maximum per dimension. Each task shuffles one row per dimension."""
    exploded = vectors.select(F.posexplode(vector_col).alias("dim_no", "value"))
    value = F.col("value").cast("double")
    return exploded.groupBy("dim_no").agg(
        F.count("*").alias("vector_count"),
        F.sum(value).alias("dim_sum"),
        F.avg(value).alias("dim_mean"),
        F.min(value).alias("dim_min"),
        F.max(value).alias("dim_max"),
    )
