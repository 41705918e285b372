"""Validate table charts, comparing the trend line with NumPy and the histogram with reference SQL."""

from collections import Counter

import numpy as np
import pytest

from moodline.jobs.charts import chart_table
from moodline.operators.curves import get_curve
from moodline.plans import series
from moodline.plans.series_sql import histogram_ctes
from moodline.sources.stored import VersionedOutput
from tests.support import assert_same_rows, collect_rows, run_duckdb_query

QUERIES = (series.table_chart_job,)


def test_price_chart_matches_reference(result, data_dir):
    points_sql = "SELECT l_quantity AS x, l_extendedprice AS y FROM lineitem WHERE isfinite(x) AND isfinite(y)"
    x, y = np.array(
        [list(row.values()) for row in run_duckdb_query(data_dir, points_sql)]
    ).T
    curve = np.polynomial.Polynomial.fit(x, y, 4)
    trend_rows = [
        {
            "layer": "trend",
            "item_no": index,
            "chart_x": x_value,
            "row_count": count,
            "fitted": float(curve(x_value)),
        }
        for index, (x_value, count) in enumerate(sorted(Counter(x.tolist()).items()))
    ]
    histogram_sql = f"""WITH numbers AS (SELECT 0 AS series_id, l_extendedprice AS y FROM lineitem WHERE isfinite(y)),
        {histogram_ctes("rule_name = 'sturges'")}
        SELECT 'histogram' AS layer, bin_no AS item_no, midpoint AS chart_x, value_count AS row_count, NULL AS fitted
        FROM bins"""
    assert_same_rows(
        result(series.table_chart_job, data_dir),
        trend_rows + run_duckdb_query(data_dir, histogram_sql),
    )


@pytest.mark.parametrize(
    ("method", "order", "fitted", "expressions"),
    [
        ("exponential", 2, [2, 4, 8], ["y = 1e^(0.69x)"]),
        ("polynomial", 0, [3.5] * 4, ["y = 3.5"]),
        ("polynomial", 4, [], []),
    ],
)
def test_parses_numeric_strings_and_writes_curve(
    spark, folder, method, order, fitted, expressions
):
    rows = [(1, " 2"), (2, "4e0"), (3, "8"), (4, "0"), (5, "n/a"), (None, "1")]
    df = spark.createDataFrame(rows, "y int, x string")
    chart_rows = collect_rows(
        chart_table(df, "y", "x", get_curve(method, order), folder).orderBy("item_no")
    )
    assert [
        row["fitted"] for row in chart_rows if row["layer"] == "trend"
    ] == pytest.approx(fitted)
    assert (
        sum(row["row_count"] for row in chart_rows if row["layer"] == "histogram") == 5
    )
    curves_df = spark.read.parquet((VersionedOutput(folder).latest() / "curve").path)
    assert [row.expression for row in curves_df.collect()] == expressions


def test_get_curve_rejects_unknown_method():
    with pytest.raises(ValueError, match="unknown regression method"):
        get_curve("guess")
