"""Streaming jobs that aggregate the statistics topics for the dashboard and monitor traffic on all topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions.clock import HOUR, MINUTE, interval_index, interval_start
from moodline.functions.geo import grid_cell
from moodline.functions.json_text import parse_counts
from moodline.functions.messages import parse_follower_counts, parse_location_line
from moodline.functions.text import is_blank
from moodline.operators.layout import evaluate_once
from moodline.sources.files import Location
from moodline.sources.stored import BatchTable, ServingTable, sum_by_key
from moodline.sources.tables import LOG_COLUMNS
from moodline.streaming.job import Batch, MicroBatchJob, cached

TICK_SECONDS = 3
CHART_SLOTS = 6
HEARTBEAT = "ping-alive"

# Languages charted as separate series, and the follower levels in each bucket.
CHART_LANGUAGES = ("en", "fr", "es", "pt")
LANGUAGE_SERIES = (*CHART_LANGUAGES, "other_langs")
FOLLOWER_BUCKETS = {
    "upto_800": (0, 1),
    "upto_2k": (2,),
    "upto_5k": (3,),
    "upto_20k": (4,),
    "over_20k": (5, 6, 7),
}


class _TickChartJob(MicroBatchJob):
    """Keeps the series values of the latest valid message per tick (a tumbling window), with no late-data cutoff.

    The latest message is chosen by offset within a sender, and by arrival time across senders.
    """

    def __init__(
        self, output: Location, topic: str, counts: Column, series: dict[str, Column]
    ):
        super().__init__(output)
        self.topic = topic
        self._counts = counts
        self._series = series
        struct_fields = ", ".join([LOG_COLUMNS, *(f"{name} bigint" for name in series)])
        schema = f"tick_start timestamp, sender string, messages bigint, newest struct<{struct_fields}>"
        self._ticks = ServingTable(output / "ticks", schema, self._merge)

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Map each valid message on the topic to a single-message partial aggregate for its tick."""
        parsed_df = evaluate_once(
            stream.filter(F.col("topic") == self.topic), "counts", self._counts
        )
        series_cols = (expr.alias(name) for name, expr in self._series.items())
        return parsed_df.filter(F.col("counts").isNotNull()).select(
            interval_start("arrived_at", TICK_SECONDS).alias("tick_start"),
            "sender",
            F.lit(1).alias("messages"),
            F.struct("msg_offset", "arrived_at", *series_cols).alias("newest"),
        )

    def process(self, batch: Batch) -> None:
        """Upsert the batch."""
        self._ticks.upsert(batch.rows, batch.number)

    def read(self) -> DataFrame:
        """Return one row per tick, with the number of superseded messages as ``skipped``."""
        latest = F.max_by("newest", F.struct("newest.arrived_at", "sender")).alias(
            "newest"
        )
        ticks = (
            self._ticks.read()
            .groupBy("tick_start")
            .agg((F.sum("messages") - 1).alias("skipped"), latest)
        )
        return ticks.select(
            "tick_start",
            "newest.msg_offset",
            "skipped",
            *(f"newest.{name}" for name in self._series),
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        agg_exprs = F.sum("messages").alias("messages"), F.max("newest").alias("newest")
        return df.groupBy("tick_start", "sender").agg(*agg_exprs)


class LanguageChartJob(_TickChartJob):
    """Computes five language series per tick from the latest message on the ``lang`` topic."""

    def __init__(self, output: Location, topic: str = "lang"):
        series = {
            language: F.zeroifnull(F.col("counts")[language])
            for language in CHART_LANGUAGES
        }
        other_entries = F.filter(
            F.map_entries("counts"), lambda entry: ~entry["key"].isin(*CHART_LANGUAGES)
        )
        series["other_langs"] = F.aggregate(
            other_entries,
            F.lit(0).cast("bigint"),
            lambda total, entry: F.try_add(total, entry["value"]),
        )
        super().__init__(output, topic, parse_counts(F.col("payload")), series)

    def read(self) -> DataFrame:
        """Return all ticks. The latest six get a ``chart_slot``, numbered chronologically from 1."""
        ticks = super().read()
        latest = (
            ticks.orderBy(F.desc("tick_start"))
            .limit(CHART_SLOTS)
            .agg(F.sort_array(F.collect_list("tick_start")))
        )
        slot = F.array_position(latest.scalar(), F.col("tick_start"))
        return ticks.withColumn("chart_slot", F.nullifzero(slot).cast("int"))


class FollowerChartJob(_TickChartJob):
    """Computes five follower buckets per tick from the latest message on the ``fans`` topic."""

    def __init__(self, output: Location, topic: str = "fans"):
        buckets = {
            name: sum(F.col("counts")[level] for level in levels)
            for name, levels in FOLLOWER_BUCKETS.items()
        }
        super().__init__(
            output, topic, parse_follower_counts(F.col("payload")), buckets
        )

    def read(self) -> DataFrame:
        """Return one row per tick."""
        return super().read().drop("skipped")


class TopicMonitorJob(MicroBatchJob):
    """Tracks per-minute traffic, heartbeats and idle gaps for each subscribed topic."""

    def __init__(self, output: Location):
        super().__init__(output)
        schema = """topic string, minute_start timestamp, message_count bigint, heartbeats bigint,
            blanks bigint, byte_count bigint, last_offset bigint"""
        self._minutes = ServingTable(output / "minutes", schema, self._merge)

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Map each message to a single-message partial aggregate for its minute."""
        return stream.select(
            "topic",
            interval_start("arrived_at", MINUTE).alias("minute_start"),
            F.lit(1).alias("message_count"),
            F.col("payload").eqNullSafe(HEARTBEAT).cast("int").alias("heartbeats"),
            is_blank(F.col("payload")).cast("int").alias("blanks"),
            F.zeroifnull(F.octet_length("payload")).alias("byte_count"),
            F.col("msg_offset").alias("last_offset"),
        )

    def process(self, batch: Batch) -> None:
        """Upsert the batch."""
        self._minutes.upsert(batch.rows, batch.number)

    def read(self) -> DataFrame:
        """Return metrics for each minute with traffic, with the preceding idle gap as ``silent_minutes``."""
        minute = interval_index("minute_start", MINUTE)
        previous_minute = F.lag(minute).over(
            Window.partitionBy("topic").orderBy("minute_start")
        )
        return self._minutes.read().withColumn(
            "silent_minutes", minute - previous_minute - 1
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("message_count", "heartbeats", "blanks", "byte_count")
        )
        return df.groupBy("topic", "minute_start").agg(
            *sum_exprs, F.max("last_offset").alias("last_offset")
        )


class GeoDensityJob(MicroBatchJob):
    """Counts posts per one-degree grid cell and event-time hour, with no late-data cutoff."""

    def __init__(self, output: Location, topic: str = "geo"):
        super().__init__(output)
        self.topic = topic
        self.unreadable = BatchTable(
            output / "unreadable", f"{LOG_COLUMNS}, payload string"
        )
        schema = "hour_start timestamp, cell_lat int, cell_lon int, post_count bigint"
        self._cells = ServingTable(
            output / "cells", schema, sum_by_key("hour_start", "cell_lat", "cell_lon")
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Filter the stream to location messages and parse their payloads."""
        return stream.filter(F.col("topic") == self.topic).withColumn(
            "location", parse_location_line(F.col("payload"))
        )

    def process(self, batch: Batch) -> None:
        """Count valid messages and write malformed ones to the ``unreadable`` dead-letter table."""
        with cached(batch.rows) as parsed_df:
            self.unreadable.append(
                parsed_df.filter(F.col("location").isNull()), batch.number
            )
            cell_counts_df = parsed_df.filter(F.col("location").isNotNull()).select(
                interval_start("location.posted_at", HOUR).alias("hour_start"),
                grid_cell("location.latitude").alias("cell_lat"),
                grid_cell("location.longitude").alias("cell_lon"),
                F.lit(1).alias("post_count"),
            )
            self._cells.upsert(cell_counts_df, batch.number)

    def read(self) -> DataFrame:
        """Return the current post counts per hour and grid cell."""
        return self._cells.read()
