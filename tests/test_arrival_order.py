"""Tests for message ordering across partitions, topics and producers. All messages are synthetic."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from moodline import cli
from moodline.sources.tables import stream_parquet
from moodline.sources.topics import (
    TOPIC_SCHEMA,
    BatchKey,
    FolderTopic,
    from_kafka_records,
)
from moodline.streaming.charts import LanguageChartJob
from moodline.streaming.intake import (
    CollectorJob,
    DropFolderJob,
    DeduplicatePostsJob,
    stream_lines,
)
from moodline.streaming.merge import MergeJob

NOON = datetime(2024, 3, 9, 12, tzinfo=UTC)


def publish(topic, batch_id, messages):
    """Publish (offset, seconds after noon, payload) tuples to the topic as one batch."""
    rows = [
        (offset, NOON + timedelta(seconds=seconds), payload)
        for offset, seconds, payload in messages
    ]
    batch_df = topic.root.spark.createDataFrame(
        rows, "msg_offset bigint, arrived_at timestamp, payload string"
    )
    topic.publish(batch_df.coalesce(1), BatchKey(batch_id, "test"))


def make_partitioned_stream(spark, folder, records):
    """Simulate a Kafka stream from (partition, offset, seconds after noon, value) tuples."""
    rows = [
        (partition, offset, NOON + timedelta(seconds=seconds), value)
        for partition, offset, seconds, value in records
    ]
    kafka_df = spark.createDataFrame(
        rows, "partition int, offset long, timestamp timestamp, value string"
    )
    from_kafka_records(kafka_df, "lang").write.parquet(folder.path)
    return stream_parquet(folder, TOPIC_SCHEMA)


def collect_payloads(messages_df, order_by="msg_offset"):
    return [row.payload for row in messages_df.orderBy(order_by).collect()]


def test_selects_latest_message_across_partitions_with_skewed_offsets(spark, folder):
    records = [
        (0, 9_000, 0, '{"en": 1}'),
        (1, 3, 2, '{"en": 2}'),
        (1, 4, 1, '{"en": 3}'),
    ]
    (tick,) = (
        LanguageChartJob(folder / "chart")
        .run(make_partitioned_stream(spark, folder / "in", records))
        .read()
        .collect()
    )
    assert (tick.en, tick.skipped) == (3, 2)


def test_collector_and_merge_preserve_partition_order(spark, folder):
    positions = [(1, 3, 0), (0, 9_000, 1), (1, 4, 5), (1, 5, 2), (0, 9_001, 6)]
    records = [
        (*position, f'{{"text": "oscar {index}"}}')
        for index, position in enumerate(positions)
    ]
    raw = FolderTopic(folder / "raw", "raw")
    feed = FolderTopic(folder / "feed", "feed")
    CollectorJob(folder / "collect", raw).run(
        make_partitioned_stream(spark, folder / "in", records)
    )
    MergeJob(folder / "merge", feed, max_wait_seconds=0).run(raw.stream())
    assert collect_payloads(feed.read()) == [record[-1] for record in records]


def test_rate_cap_is_shared_evenly_between_channels(spark, folder):
    for channel, first_offset in {"sentiment": 0, "deep": 1_000_000}.items():
        publish(
            FolderTopic(folder / channel, channel),
            0,
            [(first_offset + n, n / 10, "{}") for n in range(80)],
        )
    source = f"{folder.path}/sentiment,{folder.path}/deep"
    accepted_df = cli.run(
        spark,
        ["rate-cap", "--source", source, "--output", (folder / "cap").path, "--once"],
    )
    assert dict(accepted_df.groupBy("channel").count().collect()) == {
        "sentiment": 25,
        "deep": 25,
    }


def test_multiple_producers_have_unique_positions_and_require_merge_for_ordered_jobs(
    spark, folder, tmp_path
):
    topic = FolderTopic(folder / "topic", "incoming")
    feed = FolderTopic(folder / "feed", "feed")
    for producer in ("east", "west"):
        (tmp_path / producer).mkdir()
        (tmp_path / producer / "lines.txt").write_text(f"{producer} 1\n{producer} 2")
        DropFolderJob(folder / f"job-{producer}", topic).run(
            stream_lines(spark, str(tmp_path / producer))
        )
    assert topic.read().select("sender", "msg_offset").distinct().count() == 4
    with pytest.raises(StreamingQueryException, match="merge them"):
        DeduplicatePostsJob(folder / "refusing").run(topic.stream())

    MergeJob(folder / "merge", feed, max_wait_seconds=0).run(topic.stream())
    assert collect_payloads(feed.read()) == ["east 1", "east 2", "west 1", "west 2"]
    DeduplicatePostsJob(folder / "accepting").run(feed.stream())


def test_merge_waits_for_lagging_topic_and_preserves_published_offsets(folder):
    fast_topic, slow_topic, feed = (
        FolderTopic(folder / name, name) for name in ("quick", "slow", "feed")
    )

    def run_merge(**options):
        job = MergeJob(folder / "merge", feed, ["quick", "slow"], **options)
        return job.run(fast_topic.stream().union(slow_topic.stream()))

    publish(fast_topic, 0, [(1, 1, "b"), (2, 4, "d"), (3, 99, "f")])
    assert (
        collect_payloads(run_merge().read(), "feed_no") == ["b", "d", "f"]
        and feed.read().isEmpty()
    )
    publish(slow_topic, 0, [(70, 0, "a"), (71, 2, "c")])
    run_merge()
    assert collect_payloads(feed.read()) == ["a", "b"]
    publish(slow_topic, 1, [(5, 3, "straggler")])
    assert collect_payloads(run_merge(max_wait_seconds=60).out_of_order()) == [
        "straggler"
    ]
    assert collect_payloads(feed.read()) == ["a", "b", "c", "straggler", "d"]
    assert feed.read().agg(F.sort_array(F.collect_list("msg_offset"))).first()[0] == [
        1,
        2,
        3,
        4,
        5,
    ]
