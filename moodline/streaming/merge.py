"""Merge topics, partitions and producers with independent offsets into one feed in arrival order."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.operators.ordering import running_totals_in_order, with_preceding_max
from moodline.sources.files import Location
from moodline.sources.stored import BatchTable
from moodline.sources.tables import LOG_COLUMNS
from moodline.sources.topics import TOPIC_SCHEMA, FolderTopic
from moodline.streaming.job import Batch
from moodline.streaming.ordered import OrderedJob

_FEED_ORDER = ("ordered_at", "topic", "sender", "msg_offset")


class MergeJob(OrderedJob):
    """Merges messages from several sources and publishes them with sequential offsets starting at 1.

    Messages are ordered by their source's watermark (its running maximum arrival time), so a clock that moves
    backwards never reorders a source. A message is buffered until every source's watermark has passed it, which
    makes the order independent of which source is read first. The job also waits for ``expected`` topics that
    have not sent anything yet. With ``max_wait_seconds``, a message is released once the highest watermark is that
    far ahead, so an idle source cannot stall the feed; anything that source sends afterwards gets later offsets.
    """

    SOURCE_COLUMNS = ("topic", "sender")
    MAKES_ORDER = True

    def __init__(
        self,
        output: Location,
        target: FolderTopic,
        expected: Collection[str] = (),
        max_wait_seconds: float | None = None,
    ):
        super().__init__(output)
        self.target = target
        self.expected = expected
        self.max_wait_seconds = max_wait_seconds
        self._clocks = BatchTable(
            output / "clocks",
            f"topic string, sender string, {LOG_COLUMNS}, messages bigint",
        )
        self._waiting = BatchTable(
            output / "waiting", f"feed_no bigint, {TOPIC_SCHEMA}, ordered_at timestamp"
        )

    def process(self, batch: Batch) -> None:
        """Assign sequence numbers to buffered and new messages, publish those that are ready, and buffer the rest."""
        previous_watermarks = self._clocks.batch(batch.number - 1)
        buffered = self._waiting.batch(batch.number - 1)
        # Seed each source's running maximum by adding its previous watermark as a row before its new messages.
        df = batch.rows.withColumns({"messages": F.lit(1), "is_new": F.lit(True)})
        df = df.unionByName(previous_watermarks, allowMissingColumns=True)
        max_exprs = (F.max(name).alias(name) for name in ("msg_offset", "arrived_at"))
        watermarks = df.groupBy(*self.SOURCE_COLUMNS).agg(
            *max_exprs, F.sum("messages").alias("messages")
        )
        is_ready = self._is_due(self._clocks.append(watermarks, batch.number), batch)

        with_ordered_at = with_preceding_max(
            df, self.SOURCE_COLUMNS, "msg_offset", "arrived_at", "ordered_at"
        )
        incoming = with_ordered_at.filter("is_new").withColumn(
            "ordered_at", F.greatest("ordered_at", "arrived_at")
        )
        pending = buffered.drop("feed_no")
        queue = running_totals_in_order(
            pending.union(incoming.select(pending.columns)),
            [],
            _FEED_ORDER,
            {"feed_no": F.lit(1)},
        )
        if batch.number:
            published_count = (
                previous_watermarks.agg(F.zeroifnull(F.sum("messages"))).first()[0]
                - buffered.count()
            )
            queue = queue.withColumn("feed_no", F.col("feed_no") + published_count)

        self._waiting.append(queue.filter(~is_ready), batch.number)
        ready = queue.filter(is_ready).withColumns(
            {"source_offset": F.col("msg_offset"), "msg_offset": F.col("feed_no")}
        )
        self.target.publish(
            ready.drop("sender"),
            batch.key,
            extras=("topic", "source_offset", "ordered_at"),
        )

    def read(self) -> DataFrame:
        """Return the published feed plus the buffered messages, provisionally numbered assuming no further input."""
        published = self.target.read(
            extras=("source_offset bigint", "ordered_at timestamp")
        )
        renamed = published.withColumns(
            {"feed_no": F.col("msg_offset"), "msg_offset": F.col("source_offset")}
        )
        feed = renamed.drop("source_offset").unionByName(self._waiting.last_batch())
        return feed.select(
            "feed_no", "topic", "msg_offset", "arrived_at", "ordered_at", "payload"
        )

    def _is_due(self, watermarks: DataFrame, batch: Batch) -> Column:
        watermark = F.unix_micros("arrived_at")
        ordered_at = F.unix_micros("ordered_at")
        min_watermark, max_watermark, topics = watermarks.agg(
            F.min(watermark), F.max(watermark), F.collect_set("topic")
        ).first()
        is_ready = (
            ordered_at < min_watermark
            if topics and set(topics).issuperset(self.expected)
            else F.lit(False)
        )
        if topics and self.max_wait_seconds is not None and not batch.has_backlog:
            is_ready |= ordered_at <= max_watermark - round(
                self.max_wait_seconds * 1_000_000
            )
        return is_ready
