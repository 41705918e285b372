"""Relay records from the result topic to the dashboard, converting ten-field lines to JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.clock import MINUTE
from moodline.functions.messages import (
    parse_record_json,
    parse_record_line,
    record_to_json,
)
from moodline.operators.layout import evaluate_once
from moodline.sources.files import Location
from moodline.sources.stored import BatchTable
from moodline.sources.tables import LOG_COLUMNS
from moodline.sources.topics import Topic
from moodline.streaming.job import AVAILABLE_NOW, Batch, MicroBatchJob, Schedule, cached
from moodline.streaming.scoring import SentimentJob
from moodline.streaming.state import RunningCounters


def feed_records(documents: DataFrame) -> DataFrame:
    """Parse JSON messages into the dashboard's ``feed_records`` schema, using the topic as the channel."""
    parsed = evaluate_once(documents, "record", parse_record_json(F.col("payload")))
    return parsed.select(
        "msg_offset", "arrived_at", F.col("topic").alias("channel"), "record.*"
    )


class RelayJob(MicroBatchJob):
    """Publishes each valid line as a JSON document and quarantines the invalid lines."""

    def __init__(self, output: Location, target: Topic):
        super().__init__(output)
        self.target = target
        self.invalid = BatchTable(output / "invalid", f"{LOG_COLUMNS}, payload string")

    def process(self, batch: Batch) -> None:
        """Parse the batch once and cache it for all outputs."""
        with cached(
            batch.rows.withColumn("record", parse_record_line(F.col("payload")))
        ) as lines:
            self.process_lines(lines, batch)

    def process_lines(self, lines: DataFrame, batch: Batch) -> None:
        """Publish lines with a parsed ``record`` and append those with a null ``record`` to ``invalid``."""
        self.invalid.append(lines.filter(F.col("record").isNull()), batch.number)
        records = lines.filter(F.col("record").isNotNull()).select(
            "msg_offset", "arrived_at", "sender", "record.*"
        )
        self.target.publish(records.withColumn("payload", record_to_json()), batch.key)


class CountingRelayJob(RelayJob):
    """A relay that also maintains the dashboard's counters, including the number of rejected lines."""

    def __init__(self, output: Location, target: Topic):
        super().__init__(output, target)
        self._verdicts = {
            "nlp_positive": F.col("record.nlp_polarity") == 1,
            "nlp_negative": F.col("record.nlp_polarity") == -1,
            "nb_positive": F.col("record.nb_polarity") == 1,
            "nb_negative": F.col("record.nb_polarity") == -1,
        }
        conditions = {
            "published": F.lit(True),
            "rejected": F.col("record").isNull(),
            **self._verdicts,
        }
        self._counters = RunningCounters(output / "counters", conditions, MINUTE)

    def process_lines(self, lines: DataFrame, batch: Batch) -> None:
        """Relay the lines, then count them by minute."""
        super().process_lines(lines, batch)
        self._counters.add(lines, batch.number)

    def read(self) -> DataFrame:
        """Return the published and rejected line counts per minute, with cumulative polarity counts."""
        cumulative_cols = (
            F.col(f"{name}_so_far").alias(name) for name in self._verdicts
        )
        return self._counters.read("minute_start").select(
            "minute_start", "published", "rejected", *cumulative_cols
        )


def run_scoring_and_relay(
    raw_stream: DataFrame,
    scoring_job: SentimentJob,
    relay_job: RelayJob,
    schedule: Schedule = AVAILABLE_NOW,
) -> None:
    """Run both jobs, concurrently when live and otherwise sequentially. They share only the result topic."""
    schedule.run((scoring_job, raw_stream), (relay_job, scoring_job.target.stream()))
