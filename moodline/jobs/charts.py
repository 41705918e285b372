"""Chart data for two columns of any table: a trend line of y against x, and a histogram of y."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from moodline.functions.numbers import cell_number, is_finite
from moodline.operators.curves import Curve
from moodline.operators.histogram import histogram
from moodline.operators.layout import evaluate_once
from moodline.operators.ordering import running_totals_in_order
from moodline.operators.regression import trend_lines
from moodline.sources.files import Location
from moodline.sources.stored import VersionedOutput

_SERIES = ("series",)


def chart_table(
    df: DataFrame,
    x: str,
    y: str,
    curve: Curve,
    output: Location,
    bin_rule: str = "squareRoot",
) -> DataFrame:
    """Write the chart's ``layers`` and ``curve`` to a new version at ``output``, and return the layers.

    The 'trend' layer has one row per distinct x among the numeric pairs that are valid for the curve.
    The 'histogram' layer bins all numeric y values and has one row per bin, at the bin's midpoint.
    """
    point = F.struct(
        _finite_or_null(df, x).alias("x"), _finite_or_null(df, y).alias("y")
    )
    points = evaluate_once(df, "_cells", point).select(
        F.lit(0).alias("series"), "_cells.*"
    )
    bins = histogram(points, _SERIES, "y", [bin_rule])
    parameters, fitted_line = trend_lines(points.dropna(), _SERIES, curve)

    numbered = running_totals_in_order(fitted_line, [], ["x"], {"place": F.lit(1)})
    trend = numbered.selectExpr("'trend'", "place - 1", "x", "row_count", "fitted")
    bars = bins.selectExpr("'histogram'", "bin_no", "midpoint", "value_count", "NULL")
    layers = trend.union(bars).toDF(
        "layer", "item_no", "chart_x", "row_count", "fitted"
    )
    versions = VersionedOutput(output)
    with versions.new() as staging_dir:
        layers.write.parquet((staging_dir / "layers").path)
        parameters.drop(*_SERIES).write.parquet((staging_dir / "curve").path)
    return df.sparkSession.read.schema(layers.schema).parquet(
        (versions.latest() / "layers").path
    )


def _finite_or_null(df: DataFrame, col_name: str) -> Column:
    data_type = df.select(col_name).schema[0].dataType
    if isinstance(data_type, StringType):
        return cell_number(F.col(col_name))
    if not isinstance(data_type, NumericType):
        raise TypeError(
            f"the column {col_name} holds {data_type.simpleString()}, not numbers or text"
        )
    value = F.col(col_name).cast("double")
    return F.when(is_finite(value), value)
