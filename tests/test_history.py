"""Tests for history pruning and skew handling in stateful jobs, using synthetic records."""

from pyspark.sql import functions as F

from moodline.sources.stored import SlotIndexedTable
from moodline.sources.tables import SCHEMAS, stream_parquet
from moodline.streaming.feed import ChannelJoinJob


def test_late_record_reads_only_batch_containing_its_slot(spark, folder):
    table = SlotIndexedTable(folder, "id bigint", F.floor(F.col("id") / 10))
    for batch_id in range(5):
        table.append(
            spark.range(20 * batch_id, 20 * batch_id + 20, numPartitions=1), batch_id
        )
    lookup_slots = spark.range(25, 100, 74).select(table.slot)
    assert {
        path.split("/")[-2][-1]
        for path in table.read_near(lookup_slots, before=5).inputFiles()
    } == {"1", "4"}
    assert table.read_near(lookup_slots, before=1).isEmpty()


def test_hot_key_in_one_slot_is_joined_across_multiple_tasks(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(ChannelJoinJob, "PAIRS_PER_PART", 500)
    skewed_df = spark.range(400).selectExpr(
        "id AS msg_offset",
        "timestamp_millis(100000 + id) AS arrived_at",
        "if(id % 2 = 0, 'sentiment', 'deep') AS channel",
        "if(id % 2 = 0, '7', 'dl4j7') AS record_id",
    )
    skewed_df.write.parquet((folder / "feed").path)
    job = ChannelJoinJob(folder / "job").run(
        stream_parquet(folder / "feed", SCHEMAS["feed_records"])
    )
    assert job.read().count() == job.read().distinct().count() == 200 * 200
    rows_per_task = (
        spark.read.parquet(f"{folder.path}/job/pairs/*")
        .groupBy("_metadata.file_name")
        .count()
    )
    assert rows_per_task.agg(F.max("count")).first()[0] <= 200 * 200 / 3
