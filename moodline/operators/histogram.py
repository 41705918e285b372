"""Histograms with round bin edges, for any number of groups. The grouping ``keys`` must be non-null."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.sql_text import sql_array, sql_struct
from moodline.operators.lookup import lookup_join
from moodline.operators.ordering import expand_range, running_totals_in_order
from moodline.operators.statistics import ranked_quantiles
from moodline.sources.scratch import materialize

# Target bin count for each rule. A ratio at most 1e-9 above an integer is rounded down to it.
BIN_RULES = {
    "squareRoot": "least(ceil(sqrt(n)), 50)",
    "sturges": "length(bin(n - 1)) + 1",
    "scott": "ceil(try_divide(high - low, 3.5 * deviation / cbrt(n)) - 1e-9)",
    "freedmanDiaconis": "ceil(try_divide(high - low, 2 * (quantiles[1] - quantiles[0]) / cbrt(n)) - 1e-9)",
}

# Exponent of the largest power of ten that a double represents exactly.
_MAX_EXACT_POWER_OF_TEN = 22


def _bin_edge(multiple: Column) -> Column:
    """Return the double nearest to ``multiple * digit * 10^exponent``, so that an edge of 0.3 equals 0.3."""
    significand = multiple * F.col("digit")
    exponent = F.col("exponent")
    return (
        F.when(
            F.abs(exponent) > _MAX_EXACT_POWER_OF_TEN,
            F.format_string("%de%d", significand, exponent).try_cast("double"),
        )
        .when(exponent < 0, significand / F.pow(10.0, -exponent))
        .otherwise(significand * F.pow(10.0, exponent))
    )


def choose_bins(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rules: Sequence[str] = ("squareRoot",),
) -> DataFrame:
    """Compute ``bin_target`` and a ``bin_width`` of 1, 2 or 5 times a power of ten per group and ``rule_name``.

    A group needs at least two distinct values, and for 'freedmanDiaconis' a non-zero interquartile range.
    """
    return _compute_bin_widths(
        _compute_group_stats(df, keys, value_col, rules)[1], keys, rules
    )


def _compute_group_stats(
    df: DataFrame, keys: Sequence[str], value_col: str, rules: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the ``value`` and ``copies`` (frequency) rows to bin, and the per-group statistics the rules need.

    Quartiles require a table of value counts. The other statistics then reuse it, so the input is scanned once.
    """
    if unknown := set(rules) - set(BIN_RULES):
        raise ValueError(
            f"unknown bin rules {sorted(unknown)}; choose from {list(BIN_RULES)}"
        )
    non_null = df.filter(F.col(value_col).isNotNull()).select(
        *keys, F.col(value_col).cast("double").alias("value")
    )
    value, frequency = F.col("value"), F.col("copies")
    base_aggs = (
        F.sum(frequency).alias("n"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    if "freedmanDiaconis" not in rules:
        values = non_null.withColumn("copies", F.lit(1))
        return values, values.groupBy(*keys).agg(
            *base_aggs, F.stddev_samp(value).alias("deviation")
        )

    values = materialize(
        non_null.groupBy(*keys, value).agg(F.count("*").alias("copies"))
    )
    ranked = running_totals_in_order(
        values, keys, ["value"], {"through": frequency, "mass": value * frequency}
    )
    centred = value - F.col("group_total.mass") / F.col("group_total.through")
    stddev = F.sqrt(
        F.try_divide(F.sum(frequency * centred * centred), F.sum(frequency) - 1)
    ).alias("deviation")
    return values, ranked.groupBy(*keys).agg(
        *base_aggs, stddev, ranked_quantiles((25, 75))
    )


def _compute_bin_widths(
    stats: DataFrame, keys: Sequence[str], rules: Sequence[str]
) -> DataFrame:
    targets_sql = sql_array(
        sql_struct(rule_name=f"'{rule}'", bin_target=f"bigint({BIN_RULES[rule]})")
        for rule in rules
    )
    targets = (
        stats.filter("low < high")
        .selectExpr(*keys, "low", "high", f"inline({targets_sql})")
        .filter("bin_target > 0")
    )

    raw_width = (F.col("high") - F.col("low")) / F.col("bin_target")
    mantissa = raw_width / F.pow(10.0, "exponent")
    digit = (
        F.when(mantissa >= math.sqrt(50), 10)
        .when(mantissa >= math.sqrt(10), 5)
        .when(mantissa >= math.sqrt(2), 2)
        .otherwise(1)
    )
    scaled = targets.withColumn("exponent", F.floor(F.log10(raw_width))).withColumn(
        "digit", digit
    )
    return scaled.withColumn("bin_width", _bin_edge(F.lit(1)))


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rules: Sequence[str] = ("squareRoot",),
) -> DataFrame:
    """Return the right-open bins ``[x0, x1)`` and their ``value_count`` per group and rule, including empty bins.

    The first bin ends at the first edge greater than or equal to the minimum.
    """

    def get_nearest_edge_index(value: Column) -> Column:
        return F.floor(value / F.col("bin_width") + 0.5)

    def get_bin_index(value: Column) -> Column:
        # Floating-point division can put a value on the wrong side of an edge, so compare with the edge directly.
        return get_nearest_edge_index(value) - (
            value < _bin_edge(get_nearest_edge_index(value))
        ).cast("int")

    low = F.col("low")
    bin_range = {
        "first_bin": get_nearest_edge_index(low)
        - (low <= _bin_edge(get_nearest_edge_index(low))).cast("int"),
        "last_bin": get_bin_index(F.col("high")),
    }
    values, stats = _compute_group_stats(df, keys, value_col, rules)
    bin_specs = materialize(
        _compute_bin_widths(stats, keys, rules).withColumns(bin_range)
    )

    widths = F.collect_list(
        F.struct("rule_name", "digit", "exponent", "bin_width")
    ).alias("one_per_rule")
    group_widths = bin_specs.groupBy(*keys).agg(widths)
    values_by_rule = lookup_join(values, group_widths, keys).select(
        *values.columns, F.inline("one_per_rule")
    )
    counts = values_by_rule.groupBy(
        *keys, "rule_name", get_bin_index(F.col("value")).alias("bin")
    ).agg(F.sum("copies").alias("count"))

    bins = expand_range(bin_specs, "first_bin", "last_bin", "bin").join(
        counts, [*keys, "rule_name", "bin"], "left"
    )
    bin_index = F.col("bin")
    return bins.select(
        *keys,
        "rule_name",
        (bin_index - F.col("first_bin")).alias("bin_no"),
        _bin_edge(bin_index).alias("x0"),
        _bin_edge(bin_index + 1).alias("x1"),
        (_bin_edge(2 * bin_index + 1) / 2).alias("midpoint"),
        F.zeroifnull("count").alias("value_count"),
    )
