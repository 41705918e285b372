"""Registry of predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodline.plans import (
    audience,
    bayes,
    clusters,
    dashboard,
    intake,
    reviews,
    scoring,
    sentiment,
    series,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            intake,
            scoring,
            audience,
            sentiment,
            bayes,
            reviews,
            dashboard,
            series,
            clusters,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
