"""Validate the regression queries against an exact least-squares solution computed with fractions."""

import math
import re
from fractions import Fraction

import pytest

from moodline.operators.curves import LINEAR, METHODS, polynomial
from moodline.operators.regression import fit_curves
from moodline.plans import series
from moodline.plans.series_sql import NUMERIC_ROWS_CLEAN
from tests.support import group_rows, collect_rows, run_duckdb_query

QUERIES = (
    series.regression_linear,
    series.regression_through_origin,
    series.regression_exponential,
    series.regression_logarithmic,
    series.regression_polynomial,
    series.regression_method_comparison,
)


def least_squares(samples, powers):
    """Solve weighted least squares exactly for ``(u, v, weight)`` samples.

    Return the coefficients keyed by power of u, or None if the system is singular.
    """
    samples = [tuple(map(Fraction, sample)) for sample in samples]
    moments = {
        power: sum(w * u**power for u, _, w in samples)
        for power in range(2 * max(powers) + 1)
    }
    matrix = [
        [moments[p + q] for q in powers] + [sum(w * v * u**p for u, v, w in samples)]
        for p in powers
    ]
    for i in range(len(matrix)):
        if not matrix[i][i]:
            return None
        pivot_row = [value / matrix[i][i] for value in matrix[i]]
        matrix = [
            [a - row[i] * b for a, b in zip(row, pivot_row, strict=True)]
            for row in matrix
        ]
        matrix[i] = pivot_row
    return dict(zip(powers, (row[-1] for row in matrix), strict=True))


def exact_fit(method, points, order=2):
    """Return the valid points, coefficients and prediction function for a method, or None if it cannot be fitted."""
    transform_x, powers = float, {
        "linearThroughOrigin": [1],
        "polynomial": range(order + 1),
    }.get(method, [0, 1])
    if method == "exponential":
        valid_points = [point for point in points if point["y"] > 0]
        samples = [
            (point["x"], math.log(point["y"]), point["y"]) for point in valid_points
        ]
    else:
        valid_points = [
            point for point in points if method != "logarithmic" or point["x"] > 0
        ]
        transform_x = math.log if method == "logarithmic" else float
        samples = [(transform_x(point["x"]), point["y"], 1) for point in valid_points]
    if not (coeffs := least_squares(samples, powers)):
        return None

    def predict(x):
        v = float(
            sum(
                coeff * Fraction(transform_x(x)) ** power
                for power, coeff in coeffs.items()
            )
        )
        return math.exp(v) if method == "exponential" else v

    return (
        valid_points,
        {power: float(coeff) for power, coeff in coeffs.items()},
        predict,
    )


def exact_fits(data_dir, method, order=2):
    by_series = group_rows(run_duckdb_query(data_dir, NUMERIC_ROWS_CLEAN), "series_id")
    return {
        key: fit
        for key, points in by_series.items()
        if (fit := exact_fit(method, points, order))
    }


def approx(value):
    return pytest.approx(value, rel=1e-6, abs=1e-9)


def assert_formatted_values(expression, values, decimals):
    parsed_values = [
        float(number) for number in re.findall(r"(?<!x\^)-?\d+\.?\d*", expression)
    ]
    for actual, expected, places in zip(parsed_values, values, decimals, strict=True):
        assert actual == pytest.approx(
            expected, rel=1e-6, abs=0.50001 * 10**-places
        ), expression


@pytest.mark.parametrize(
    ("query", "method", "parameters"),
    [
        (
            series.regression_linear,
            "linear",
            lambda c: {"gradient": c[1], "intercept": c[0]},
        ),
        (
            series.regression_through_origin,
            "linearThroughOrigin",
            lambda c: {"gradient": c[1]},
        ),
        (
            series.regression_exponential,
            "exponential",
            lambda c: {"coefficient": math.exp(c[0]), "growth": c[1]},
        ),
        (
            series.regression_logarithmic,
            "logarithmic",
            lambda c: {"intercept": c[0], "gradient": c[1]},
        ),
    ],
)
def test_one_and_two_parameter_curves_match_exact_fit(
    result, data_dir, query, method, parameters
):
    expected = exact_fits(data_dir, method)
    rows = result(query, data_dir)
    assert sorted(row["series_id"] for row in rows) == sorted(expected)
    for row in rows:
        points, coeffs, _ = expected[row["series_id"]]
        expected_params = parameters(coeffs)
        assert row["point_count"] == len(points)
        assert {name: row[name] for name in expected_params} == approx(
            expected_params
        ), row
        assert_formatted_values(
            row["expression"], expected_params.values(), [2] * len(expected_params)
        )


def test_polynomials_match_exact_fit(result, data_dir):
    by_order = group_rows(result(series.regression_polynomial, data_dir), "poly_order")
    assert sorted(by_order) == [2, 3]
    for order, rows in by_order.items():
        expected = exact_fits(data_dir, "polynomial", order)
        assert sorted(row["series_id"] for row in rows) == sorted(expected)
        for row in rows:
            points, coeffs, _ = expected[row["series_id"]]
            assert row["point_count"] == len(points)
            assert {power: row[f"c{power}"] for power in coeffs} == approx(coeffs), row
            assert order == 3 or row["c3"] is None
            powers = range(order, -1, -1)
            assert_formatted_values(
                row["expression"],
                [coeffs[p] for p in powers],
                [max(2, p + 1) for p in powers],
            )


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_fitted_points(request, session, data_dir):
    expected = {}
    for method in METHODS:
        for points, _, predict in exact_fits(data_dir, method).values():
            atol = 1e-6 * max(abs(point["y"]) for point in points)
            expected |= {
                (point["point_id"], method): pytest.approx(
                    predict(point["x"]), abs=atol
                )
                for point in points
            }
    rows = collect_rows(
        series.regression_fitted_points(request.getfixturevalue(session), data_dir)
    )
    assert len(rows) == len(expected)
    for row in rows:
        assert row["fitted"] == expected.pop((row["point_id"], row["method_name"])), row
        assert row["residual"] == row["y"] - row["fitted"]


def test_method_comparison(result, data_dir):
    positive_points = [
        point
        for point in run_duckdb_query(data_dir, NUMERIC_ROWS_CLEAN)
        if point["x"] > 0 and point["y"] > 0
    ]
    valid_series = {
        key: group
        for key, group in group_rows(positive_points, "series_id").items()
        if len({p["x"] for p in group}) >= 5
    }
    results_by_series = group_rows(
        result(series.regression_method_comparison, data_dir), "series_id"
    )
    assert results_by_series.keys() == valid_series.keys()
    for key, rows in results_by_series.items():
        points = valid_series[key]
        atol = 1e-9 * max(point["y"] for point in points)
        assert sorted(row["method_name"] for row in rows) == sorted(METHODS)
        for row in rows:
            predict = exact_fit(row["method_name"], points)[2]
            rmse = math.sqrt(
                sum((point["y"] - predict(point["x"])) ** 2 for point in points)
                / len(points)
            )
            assert (row["point_count"], row["rmse"]) == approx((len(points), rmse))
            assert row["rank_no"] == 1 + sum(
                row["rmse"] - other["rmse"] > atol for other in rows
            )


def test_expressions_round_half_up(spark):
    points_df = spark.createDataFrame(
        [(1, 0.0, -0.125), (1, 8.0, 0.875), (1, 4.0, 0.375)],
        "key int, x double, y double",
    )
    fits_df = fit_curves(points_df, ["key"], [LINEAR, polynomial(2)])
    assert sorted(row["expression"] for row in collect_rows(fits_df)) == [
        "y = 0.13x + -0.12",
        "y = 0x^2 + 0.13x + -0.12",
    ]


def test_coefficient_overflow_returns_null(spark):
    points_df = spark.createDataFrame(
        [(1, x * 1e-200, float(x * x)) for x in range(5)], "key int, x double, y double"
    )
    (fit,) = collect_rows(fit_curves(points_df, ["key"], [polynomial(2)]))
    assert (fit["point_count"], fit["coefficients"][2]) == (5, None)


def test_recovers_high_order_polynomial_coefficients(spark):
    expected = [3.0, -2.0, 0.5, 0.25, -0.125, 0.01]
    rows = [
        (1, float(x), sum(c * x**power for power, c in enumerate(expected)))
        for x in range(-6, 14)
    ]
    points_df = spark.createDataFrame(rows, "key int, x double, y double")
    assert collect_rows(fit_curves(points_df, ["key"], [polynomial(5)]))[0][
        "coefficients"
    ] == approx(expected)


@pytest.mark.parametrize(
    ("x", "scans"), [("double(id)", 2), ("if(id = 0, 1e4, id / 50)", 3)]
)
def test_only_ill_conditioned_fits_need_third_scan(spark, x, scans):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        return batches

    points_df = spark.range(50, numPartitions=1).selectExpr(
        "1 AS key", f"{x} AS x", "sin(id) AS y"
    )
    assert (
        len(
            fit_curves(
                points_df.mapInArrow(count_scans, points_df.schema),
                ["key"],
                [polynomial(3)],
            ).collect()
        )
        == 1
    )
    assert scan_count.value == scans
