"""Base class for jobs that process rows in offset order, regardless of input file modification times."""

from __future__ import annotations

import json
import logging
import math
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.operators.ordering import with_range_bucket
from moodline.sources.files import Location
from moodline.sources.scratch import materialize_partitioned
from moodline.sources.tables import empty_table
from moodline.streaming.job import Batch, MicroBatchJob

logger = logging.getLogger(__name__)

STEP_ROWS = 50_000_000


@dataclass(frozen=True)
class _BatchPlan:
    """Plan for splitting a micro-batch into steps. The dictionaries hold offsets keyed by source."""

    first_step: int = 0
    steps: int = 0
    cuts: dict[str, list[int]] = field(default_factory=dict)
    highest: dict[str, int] = field(default_factory=dict)
    # The highest offset processed before this micro-batch, for each source that has out-of-order rows in it.
    passed: dict[str, int] = field(default_factory=dict)


class OrderedJob(MicroBatchJob):
    """Processes all available input in offset ranges of about ``step_rows`` rows each.

    Each range is passed to ``process`` as a separate batch, so a restart reprocesses only the current one. A row
    at or below an offset that was already processed is written to ``out_of_order`` with a warning.
    """

    step_rows: int | None = None

    # The columns that identify a source. Offsets are comparable only within a source.
    SOURCE_COLUMNS: tuple[str, ...] = ("sender",)
    # Only a job that defines its own ordering can accept multiple sources or out-of-order rows.
    MAKES_ORDER = False

    def take(self, batch: Batch) -> None:
        """Run the steps of a micro-batch that have not completed yet."""
        plan = self._plan(batch)
        folder = self._plan_folder(batch.number)
        pending_steps = [
            step for step in range(plan.steps) if not (folder / f"done-{step}").exists()
        ]
        df = self._guarded(batch, plan)
        if plan.cuts and pending_steps:
            boundaries = _source_map_literal(plan.cuts, "array<bigint>")[self._source]
            bucketed = with_range_bucket(
                df, "msg_offset", boundaries, plan.steps, "_step"
            )
            df = materialize_partitioned(
                bucketed.filter(F.col("_step") >= pending_steps[0]), "_step"
            )
        for step in pending_steps:
            step_df = (
                df.filter(F.col("_step") == step).drop("_step") if plan.cuts else df
            )
            self.process(
                Batch(
                    step_df,
                    replace(batch.key, number=plan.first_step + step),
                    step < plan.steps - 1,
                )
            )
            (folder / f"done-{step}").make_folder()

    def out_of_order(self) -> DataFrame:
        """Return the rows that arrived out of offset order."""
        spark = self.output.spark
        folders = self.output.glob("out_of_order/batch-*")
        if not folders:
            return empty_table(spark, "msg_offset bigint")
        return spark.read.parquet(*(folder.path for folder in folders))

    @property
    def _source(self) -> Column:
        return F.concat_ws("\n", *self.SOURCE_COLUMNS)

    def _guarded(self, batch: Batch, plan: _BatchPlan) -> DataFrame:
        if not plan.passed:
            return batch.rows
        is_late = F.coalesce(
            F.col("msg_offset")
            <= _source_map_literal(plan.passed, "bigint")[self._source],
            F.lit(False),
        )
        folder = self.output / "out_of_order" / f"batch-{batch.number:010d}"
        with folder.committed(may_exist=True) as staging_dir:
            batch.rows.filter(is_late).write.parquet(staging_dir.path)
        logger.warning(
            "%s got rows behind the offsets that it has handled; see %s",
            type(self).__name__,
            folder.path,
        )
        return batch.rows if self.MAKES_ORDER else batch.rows.filter(~is_late)

    def _plan(self, batch: Batch) -> _BatchPlan:
        """Load or create the batch plan. It is persisted before the first step so replays use the same boundaries."""
        folder = self._plan_folder(batch.number)
        if not folder.exists():
            plan = self._draw_up(
                batch.rows,
                self._stored_plan(batch.number - 1) if batch.number else _BatchPlan(),
            )
            with folder.committed() as staging_dir:
                (staging_dir / "plan.json").write_bytes(
                    json.dumps(asdict(plan)).encode()
                )
        return self._stored_plan(batch.number)

    def _draw_up(self, df: DataFrame, previous_plan: _BatchPlan) -> _BatchPlan:
        by_source = df.groupBy(self._source)
        max_offsets = dict(previous_plan.highest)
        late_thresholds = {}
        total_rows = 0
        for source, count, low, high in by_source.agg(
            F.count("*"), F.min("msg_offset"), F.max("msg_offset")
        ).collect():
            if source in max_offsets and low <= max_offsets[source]:
                late_thresholds[source] = max_offsets[source]
            max_offsets[source] = max(high, max_offsets.get(source, high))
            total_rows += count
        if len(max_offsets) > 1 and not self.MAKES_ORDER:
            raise ValueError(
                f"the offsets of {sorted(max_offsets)} cannot be compared; merge them into one feed first"
            )

        n_steps = max(math.ceil(total_rows / (self.step_rows or STEP_ROWS)), 1)
        boundaries = {}
        if n_steps > 1:
            quantiles = [step / n_steps for step in range(1, n_steps)]
            boundaries = dict(
                by_source.agg(
                    F.percentile_approx("msg_offset", quantiles, 100 * n_steps)
                ).collect()
            )
        return _BatchPlan(
            previous_plan.first_step + previous_plan.steps,
            n_steps,
            boundaries,
            max_offsets,
            late_thresholds,
        )

    def _plan_folder(self, batch_id: int) -> Location:
        return self.output / "plans" / f"batch-{batch_id:010d}"

    def _stored_plan(self, batch_id: int) -> _BatchPlan:
        return _BatchPlan(
            **json.loads((self._plan_folder(batch_id) / "plan.json").read_bytes())
        )


def _source_map_literal(values: dict, value_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"map<string,{value_type}>")
