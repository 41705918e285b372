"""Tests for streaming jobs with processing-time triggers and for quarantining of late or invalid records."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from moodline.sources.tables import read_table, stream_table
from moodline.sources.topics import BatchKey, FolderTopic
from moodline.streaming.charts import (
    FollowerChartJob,
    GeoDensityJob,
    LanguageChartJob,
    TopicMonitorJob,
)
from moodline.streaming.feed import LatestScoresJob
from moodline.streaming.intake import DropFolderJob, stream_lines
from moodline.streaming.job import MicroBatchJob, Schedule
from moodline.streaming.statistics import PostingTimeLanguagesJob
from tests.support import assert_same_rows, collect_rows, run_duckdb_query

LIVE_SCHEDULE = Schedule(live=True, batch_seconds=0.5)


@pytest.mark.parametrize(
    "job_type", [LanguageChartJob, FollowerChartJob, TopicMonitorJob]
)
def test_live_run_matches_single_run_with_late_messages(
    spark, sample_dir, folder, job_type
):
    recent_df = read_table(spark, sample_dir, "stat_messages")
    late_df = recent_df.withColumn("arrived_at", F.expr("arrived_at - INTERVAL 2 DAYS"))
    topic = FolderTopic(folder / "topic", "statistics")
    live_job = job_type(folder / "live")
    query = live_job.start(topic.stream(), LIVE_SCHEDULE)
    try:
        for batch_id, messages in enumerate([recent_df, recent_df.limit(0), late_df]):
            topic.publish(messages, BatchKey(batch_id, "test"), extras=["topic"])
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        collect_rows(live_job.read()),
        collect_rows(job_type(folder / "once").run(topic.stream()).read()),
    )


def test_job_failure_stops_concurrent_jobs(spark, sample_dir, folder):
    class FailingJob(MicroBatchJob):
        def process(self, batch):
            raise OSError("the disk is full")

    jobs = [GeoDensityJob(folder / "sound"), FailingJob(folder / "failing")]
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        LIVE_SCHEDULE.wait(
            [
                job.start(
                    stream_table(spark, sample_dir, "stat_messages"), LIVE_SCHEDULE
                )
                for job in jobs
            ]
        )
    assert not spark.streams.active


def test_drop_folder_ingests_file_with_old_mtime(spark, folder, tmp_path):
    topic = FolderTopic(folder / "topic", "incoming")
    (tmp_path / "drop").mkdir()
    for name, age_days in [("recent", 0), ("restored", 400)]:
        file_path = tmp_path / "drop" / name
        mtime = time.time() - age_days * 86_400
        file_path.write_text(f"{name} 1\n{name} 2\n")
        os.utime(file_path, (mtime, mtime))
        DropFolderJob(folder / "job", topic).run(
            stream_lines(spark, str(tmp_path / "drop"))
        )
    lines = [row["payload"] for row in collect_rows(topic.read().orderBy("msg_offset"))]
    assert lines == ["recent 1", "recent 2", "restored 1", "restored 2"]


def test_late_posts_are_quarantined(spark, awkward_dir, folder):
    job = PostingTimeLanguagesJob(folder).run(stream_table(spark, awkward_dir, "posts"))
    sql = "SELECT msg_offset FROM posts WHERE lang NOTNULL AND epoch_us(arrived_at) - epoch_us(created_at) > 6e8"
    assert_same_rows(
        collect_rows(job.late.read().select("msg_offset")),
        run_duckdb_query(awkward_dir, sql),
    )


def test_records_with_null_id_are_quarantined(spark, awkward_dir, folder):
    job = LatestScoresJob(folder).run(stream_table(spark, awkward_dir, "feed_records"))
    sql = "SELECT msg_offset FROM feed_records WHERE record_id ISNULL AND channel IN ('sentiment', 'deep')"
    assert_same_rows(
        collect_rows(job.without_id.read().select("msg_offset")),
        run_duckdb_query(awkward_dir, sql),
    )


def test_every_location_message_is_counted_or_quarantined(spark, awkward_dir, folder):
    job = GeoDensityJob(folder).run(stream_table(spark, awkward_dir, "stat_messages"))
    valid_count = sum(row["post_count"] for row in collect_rows(job.read()))
    messages = run_duckdb_query(awkward_dir, "FROM stat_messages WHERE topic = 'geo'")
    assert 0 < job.unreadable.read().count() == len(messages) - valid_count
