"""Base classes and scheduling for starting, stopping and resuming streaming jobs."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodline.sources.files import Location
from moodline.sources.topics import BatchKey, with_sender

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    """Trigger settings: process all available data once or, if ``live``, run at a fixed interval up to a time limit."""

    live: bool = False
    batch_seconds: float = 15
    run_minutes: float = 60

    def wait(self, queries: Sequence[StreamingQuery]) -> None:
        """Wait until the queries terminate or a live run reaches its time limit. If one fails, stop all and raise."""
        deadline = time.monotonic() + self.run_minutes * 60
        active_queries = list(queries)
        try:
            while active_queries and not (self.live and time.monotonic() > deadline):
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def run(self, *stages: tuple[StreamJob, DataFrame]) -> None:
        """Run jobs that each consume the previous job's output: concurrently when live, otherwise sequentially."""
        for group in [stages] if self.live else ([stage] for stage in stages):
            self.wait([job.start(stream, self) for job, stream in group])


AVAILABLE_NOW = Schedule()


@dataclass(frozen=True)
class Batch:
    """A micro-batch, or one step of it. ``has_backlog`` is true if more steps are pending."""

    rows: DataFrame
    key: BatchKey
    has_backlog: bool = False

    @property
    def number(self) -> int:
        """The batch number: zero-based, contiguous and stable across replays."""
        return self.key.number


class StreamJob(ABC):
    """Base class for streaming jobs. The checkpoint and tables are stored in ``output`` and must stay in sync."""

    def __init__(self, output: Location):
        self.output = output

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the stream and configure its sink."""

    def start(
        self, stream: DataFrame, schedule: Schedule = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the job, resuming from its checkpoint if one exists."""
        writer = self.writer(stream).option(
            "checkpointLocation", (self.output / "checkpoint").path
        )
        trigger = (
            {"processingTime": f"{schedule.batch_seconds} seconds"}
            if schedule.live
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start()

    def run(self, stream: DataFrame, schedule: Schedule = AVAILABLE_NOW) -> Self:
        """Start the job and wait for it to terminate."""
        schedule.wait([self.start(stream, schedule)])
        return self


class MicroBatchJob(StreamJob):
    """Base class for jobs that use ``foreachBatch`` to write to multiple sinks or to use persisted state."""

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs. Only filters and projections applied here are pushed down."""
        return stream

    @abstractmethod
    def process(self, batch: Batch) -> None:
        """Write the batch to all of the job's tables. Implementations must be idempotent."""

    def take(self, batch: Batch) -> None:
        """Handle a micro-batch as Spark delivers it."""
        self.process(batch)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a ``foreachBatch`` sink that passes each micro-batch to ``take``."""

        def handle_batch(rows: DataFrame, batch_id: int) -> None:
            query_id = rows.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            start_time = time.monotonic()
            self.take(Batch(rows, BatchKey(batch_id, query_id)))
            logger.info(
                "%s wrote batch %d in %.1f s",
                type(self).__name__,
                batch_id,
                time.monotonic() - start_time,
            )

        return self.narrow(with_sender(stream)).writeStream.foreachBatch(handle_batch)


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across a batch's outputs. Lineage is preserved, so lost blocks are recomputed.

    Set ``eager`` if the first action reads the rows in several plan branches, which would race to compute them.
    """
    try:
        rows.persist()
        if eager:
            rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
