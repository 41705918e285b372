"""Array column helpers that avoid exploding and regrouping rows."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. A lambda would otherwise recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_runs(keys: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(start, length)`` to each run of consecutive equal ``keys``. ``start`` is zero-based."""
    boundaries = F.transform(
        keys, lambda key, i: F.when(~key.eqNullSafe(F.get(keys, i - 1)), i)
    )

    def apply_to_runs(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: func(
                start, F.coalesce(F.get(starts, i + 1), F.size(keys)) - start
            ),
        )

    return let(F.array_compact(boundaries), apply_to_runs)


def is_finite_vector(vector: Column, width: int) -> Column:
    """Return true if the vector consists of exactly ``width`` finite values, otherwise false or null."""
    # array_contains returns null if there is a null element and no match, and NaN sorts above infinity.
    no_nulls = F.array_contains(vector, F.lit(math.inf).cast("float")).isNotNull()
    all_finite = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return (F.size(vector) == width) & no_nulls & all_finite
