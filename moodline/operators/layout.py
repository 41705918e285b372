"""Control where expensive expressions are evaluated in the query plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of how it is used downstream.

    Predicate pushdown inlines a projected expression into every filter condition, so a message would
    be parsed once per predicate. The optimiser never inlines a generator, so the expression is wrapped in one.
    """
    return df.withColumn(name, F.explode_outer(F.array(expr)))
