"""Cache indexes and other expensive objects so that each Python worker builds them only once."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class WorkerCache:
    """Lazily computes ``value`` as ``factory(*arguments)`` and reuses it across a worker's batches and tasks.

    The arguments are broadcast. They must be plain data, because this package may not be installed on executors.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    @property
    def value(self) -> Any:
        """The cached object, built on first access in this process."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]
