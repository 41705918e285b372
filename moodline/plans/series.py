"""Queries on chart series: summaries, quantiles, histograms and trend lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.numbers import cell_number
from moodline.jobs.charts import chart_table
from moodline.operators.curves import METHODS, polynomial
from moodline.operators.histogram import BIN_RULES, choose_bins, histogram
from moodline.operators.layout import evaluate_once
from moodline.operators.regression import fit_curves, fitted_points, rank_curves
from moodline.operators.statistics import (
    exact_quantiles,
    filter_numeric_rows,
    summarize,
)
from moodline.plans.inputs import load_points, work_folder
from moodline.sources.tables import read_table

SERIES = ("series_id",)
PERCENTS = (0, 5, 25, 50, 75, 95, 100)


def _load_y_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_once(
        read_table(spark, data_dir, "chart_points").select(*SERIES, "y"),
        "y",
        cell_number(F.col("y")),
    )


def _fit_series(
    spark: SparkSession, data_dir: str, method: str, *parameters: str
) -> DataFrame:
    fits = fit_curves(numeric_rows_clean(spark, data_dir), SERIES, [METHODS[method]])
    return fits.selectExpr(*SERIES, "point_count", *parameters, "expression")


def numeric_rows_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart points whose x and y are both numeric, cast to numbers."""
    return filter_numeric_rows(read_table(spark, data_dir, "chart_points"), ["x", "y"])


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sum, mean, variance, stddev, min and max of y per series; row counts include non-numeric values."""
    return summarize(_load_y_values(spark, data_dir), SERIES, "y")


def series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven exact quantiles of y per series, defaulting to 0 if it has no numeric values."""
    pairs = F.inline(F.arrays_zip(F.lit(list(PERCENTS)).alias("pct"), "quantiles"))
    quantiles = exact_quantiles(
        _load_y_values(spark, data_dir), SERIES, "y", PERCENTS
    ).select(*SERIES, "number_count", pairs)
    return quantiles.select(
        *SERIES, "pct", "number_count", F.zeroifnull("quantiles").alias("y_quantile")
    )


def histogram_bin_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' target bin count and rounded bin width under each of the four binning rules."""
    bins = choose_bins(_load_y_values(spark, data_dir), SERIES, "y", list(BIN_RULES))
    return bins.select(*SERIES, "rule_name", "bin_target", "bin_width")


def series_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' histogram under each of the four binning rules, including empty bins."""
    return histogram(_load_y_values(spark, data_dir), SERIES, "y", list(BIN_RULES))


def regression_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line to each series."""
    return _fit_series(
        spark,
        data_dir,
        "linear",
        "coefficients[1] AS gradient",
        "coefficients[0] AS intercept",
    )


def regression_through_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line through the origin to each series."""
    return _fit_series(
        spark, data_dir, "linearThroughOrigin", "coefficients[1] AS gradient"
    )


def regression_exponential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential curve to each series, weighting each point by its y value."""
    return _fit_series(
        spark,
        data_dir,
        "exponential",
        "exp(coefficients[0]) AS coefficient",
        "coefficients[1] AS growth",
    )


def regression_logarithmic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logarithmic curve to each series."""
    return _fit_series(
        spark,
        data_dir,
        "logarithmic",
        "coefficients[1] AS gradient",
        "coefficients[0] AS intercept",
    )


def regression_polynomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least-squares polynomials of order 2 and 3 to each series."""
    fits = fit_curves(
        load_points(spark, data_dir), SERIES, [polynomial(2), polynomial(3)]
    )
    coefficients = (f"get(coefficients, {power}) AS c{power}" for power in range(4))
    return fits.selectExpr(
        *SERIES,
        "size(coefficients) - 1 AS poly_order",
        "point_count",
        *coefficients,
        "expression",
    )


def regression_fitted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's fitted value and residual under each of the five regression methods."""
    fitted = fitted_points(load_points(spark, data_dir), SERIES, list(METHODS.values()))
    return fitted.select(
        "point_id", "method_name", *SERIES, "x", "y", "fitted", "residual"
    )


def regression_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five regression methods by error per series, using only points valid for all of them."""
    points = load_points(spark, data_dir).filter("x > 0 AND y > 0")
    return rank_curves(points, SERIES, list(METHODS.values()), min_distinct_x=5)


def table_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart line item prices as an order-4 polynomial fit against quantity and as a histogram."""
    line_items = read_table(spark, data_dir, "lineitem")
    output_dir = work_folder(spark, "table-chart")
    return chart_table(
        line_items,
        "l_quantity",
        "l_extendedprice",
        polynomial(4),
        output_dir,
        "sturges",
    )
