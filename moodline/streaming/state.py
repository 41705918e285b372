"""Table-backed streaming state that persists across batches and is computed in parallel.

Spark's built-in stateful operators send all rows for a key to one task. That would cause skew here,
since a stream has a single running total and one language dominates. Instead, each batch is
pre-aggregated in parallel, and only the few rows the next batch needs are carried forward. A batch
reads the previous batch's state, never its own, which makes replays idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.clock import interval_index
from moodline.operators.count_windows import WINDOW_COLUMNS, CountWindows
from moodline.operators.ordering import (
    DENSE_POSITION_BITS,
    expand_range,
    running_totals,
)
from moodline.sources.files import Location
from moodline.sources.stored import BatchTable, ServingTable, latest_by_key
from moodline.streaming.job import cached


class StreamedCountWindows:
    """Count-based windows that are keyed by string columns and can span batches."""

    def __init__(self, root: Location, windows: CountWindows):
        self._windows = windows
        self._tallies = BatchTable(
            root,
            ", ".join([*(f"{key} string" for key in windows.keys), WINDOW_COLUMNS]),
        )

    def advance(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch to the window counts and return the newly completed windows."""
        open_windows_df = (
            self._tallies.batch(batch_id - 1).filter(~self._windows.is_complete)
            if batch_id
            else None
        )
        return self._tallies.append(
            self._windows.tally(df, open_windows_df), batch_id
        ).filter(self._windows.is_complete)

    def completed(self) -> DataFrame:
        """Return one row per completed window."""
        return self._tallies.read().filter(self._windows.is_complete)


class RunningCounters:
    """A serving table of conditional row counts and running totals per arrival-time interval (``step``).

    Each batch recomputes all steps from its earliest one onward, so late data corrects all later totals.
    """

    def __init__(
        self,
        root: Location,
        conditions: Mapping[str, Column],
        step_seconds: int,
        fill_gaps: bool = False,
    ):
        self._conditions = conditions
        self._step_seconds = step_seconds
        self._fill_gaps = fill_gaps
        counter_schema = ", ".join(
            f"{name} bigint, {name}_so_far bigint" for name in conditions
        )
        self._table = ServingTable(
            root,
            f"step bigint, batch_no bigint, {counter_schema}",
            latest_by_key("step"),
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Aggregate a batch and upsert the updated counts and running totals."""
        counter_names = list(self._conditions)
        counts_df = df.groupBy(
            interval_index("arrived_at", self._step_seconds).alias("step")
        ).agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in self._conditions.items()
            )
        )
        with cached(counts_df, eager=True) as batch_counts_df:
            steps_df = batch_counts_df.withColumn("is_base", F.lit(False))
            if batch_id:
                steps_df = steps_df.unionByName(
                    self._affected(batch_counts_df, batch_id)
                )
            if self._fill_gaps:
                bounds_df = steps_df.agg(
                    F.min("step").alias("first"), F.max("step").alias("last")
                )
                all_steps_df = expand_range(bounds_df, "first", "last", "step").select(
                    "step"
                )
                steps_df = steps_df.unionByName(all_steps_df, allowMissingColumns=True)
            sum_exprs = (
                F.zeroifnull(F.sum(name)).alias(name) for name in counter_names
            )
            merged_df = steps_df.groupBy("step").agg(
                (F.count_if("is_base") > 0).alias("is_base"), *sum_exprs
            )
            cumulative_columns = {
                f"{name}_so_far": F.col(name) for name in counter_names
            }
            totals_df = running_totals(
                merged_df, [], "step", cumulative_columns, DENSE_POSITION_BITS
            )
            self._table.upsert(
                totals_df.filter("NOT is_base").withColumn("batch_no", F.lit(batch_id)),
                batch_id,
            )

    def read(self, start_column: str) -> DataFrame:
        """Return each step's start time as ``start_column``, with its counts and ``<counter>_so_far`` totals."""
        steps_df = self._table.read().withColumn(
            start_column, F.timestamp_seconds(F.col("step") * self._step_seconds)
        )
        return steps_df.drop("step", "batch_no")

    def _affected(self, batch_counts_df: DataFrame, batch_id: int) -> DataFrame:
        """Return stored steps from the batch's earliest step onward, plus the preceding totals as a baseline."""
        min_step = F.lit(batch_counts_df.agg(F.min("step")).first()[0])
        stored_df = self._table.read(before=batch_id)
        affected_df = stored_df.filter(F.col("step") >= min_step).select(
            "step", *self._conditions, F.lit(False).alias("is_base")
        )
        baseline_step = (
            stored_df.filter(F.col("step") < min_step).agg(F.max("step")).first()[0]
        )
        baseline_df = stored_df.filter(F.col("step") == F.lit(baseline_step))
        cumulative_columns = (
            F.col(f"{name}_so_far").alias(name) for name in self._conditions
        )
        return affected_df.unionByName(
            baseline_df.select(
                "step", *cumulative_columns, F.lit(True).alias("is_base")
            )
        )
