"""Verify that streaming results do not depend on batch boundaries, restarts or replays."""

import os
import random
import shutil
from contextvars import ContextVar
from pathlib import Path

import pytest

from moodline.plans import inputs
from moodline.plans.catalog import all_queries
from moodline.sources.tables import SCHEMAS, stream_table, table_path
from moodline.streaming.feed import LoadSheddingJob
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_reference_sql,
    run_duckdb_query,
    read_table_rows,
    write_rows,
)

QUERIES = all_queries()

# Maps each streaming query to the tables it reads as streams.
STREAM_INPUT_TABLES = {
    "collect_tracked_posts": ["raw_posts"],
    "stream_first_deliveries": ["raw_posts"],
    "archive_raw_topic_job": ["raw_posts"],
    "stream_sentiment_job": ["raw_posts"],
    "stream_vector_sentiment_job": ["raw_posts"],
    "stream_statistics_job": ["raw_posts"],
    "statistics_to_charts_job": ["raw_posts"],
    "topic_to_dashboard_job": ["raw_posts"],
    "archive_posts_job": ["posts"],
    "stream_geo_sentiment_job": ["posts"],
    "stream_batch_sentiment": ["posts"],
    "stream_event_time_languages": ["posts"],
    "stream_keyed_count_windows": ["posts"],
    "stream_author_upsert": ["posts"],
    "relay_scored_lines_job": ["scored_lines"],
    "comment_wall_job": ["feed_records"],
    "sentiment_trend_job": ["feed_records"],
    "feed_rate_cap": ["feed_records"],
    "feed_buffer_shedding": ["feed_records"],
    "stream_channel_join": ["feed_records"],
    "stream_score_upsert": ["feed_records"],
    "language_chart_job": ["stat_messages"],
    "follower_chart_job": ["stat_messages"],
    "geo_topic_density": ["stat_messages"],
    "stream_topic_monitor": ["raw_posts", "scored_lines", "stat_messages"],
    "merge_topics_job": ["raw_posts", "scored_lines", "stat_messages"],
}
# These queries count rows in arrival order and need the larger sample to fill their windows and
# buffers. All other queries run on the edge-case dataset in random order.
ORDERED_QUERIES = {
    "stream_first_deliveries",
    "stream_statistics_job",
    "statistics_to_charts_job",
    "stream_keyed_count_windows",
    "feed_buffer_shedding",
    "merge_topics_job",
}

work_root = ContextVar("work_root")


@pytest.fixture(scope="module", autouse=True)
def lasting_work_folders():
    """Reuse each query's work directory so that a rerun resumes from its checkpoint."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            inputs, "scratch_folder", lambda _, purpose: str(work_root.get() / purpose)
        )
        yield


def delete_last_commits(root):
    """Simulate each job crashing after writing its last batch but before committing it to the checkpoint."""
    for commit_dir in root.rglob("commits"):
        last_batch_id = max(
            int(entry.name) for entry in commit_dir.iterdir() if entry.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def prepare_inputs(name, source_dir, root):
    """Copy the static tables to an input directory and return it with each streamed table's rows in offset order."""
    work_root.set(root / "work")
    input_dir = root / "tables"
    input_dir.mkdir()
    for table in SCHEMAS.keys() - STREAM_INPUT_TABLES[name]:
        source_path = Path(table_path(source_dir, table))
        (shutil.copytree if source_path.is_dir() else shutil.copyfile)(
            source_path, input_dir / source_path.name
        )
    return input_dir, {
        table_name: sorted(
            read_table_rows(source_dir, table_name), key=lambda row: row["msg_offset"]
        )
        for table_name in STREAM_INPUT_TABLES[name]
    }


def run_incrementally(spark, name, source_dir, root):
    """Write the streaming input in four chunks, one of them empty, and run the query after each."""
    input_dir, rows_by_table = prepare_inputs(name, source_dir, root)
    if name not in ORDERED_QUERIES:
        for rows in rows_by_table.values():
            random.Random(3).shuffle(rows)
    for part, (start, end) in enumerate(
        [(0, 0.31), (0.31, 0.31), (0.31, 0.97), (0.97, 1)]
    ):
        for table, rows in rows_by_table.items():
            chunk = rows[int(start * len(rows)) : int(end * len(rows))]
            write_rows(
                input_dir / f"{table}.parquet" / f"{part}.parquet",
                chunk,
                like=table_path(source_dir, table),
            )
        if part == 3:
            delete_last_commits(root / "work")
        result_df = QUERIES[name](spark, str(input_dir))
    return collect_rows(result_df)


@pytest.mark.parametrize("name", STREAM_INPUT_TABLES)
def test_batches_restarts_and_replays_do_not_change_the_result(
    spark, folders, tmp_path_factory, ahead, name
):
    def get_source_dir(name):
        return folders["sample" if name in ORDERED_QUERIES else "awkward"]

    result = ahead(
        lambda name: run_incrementally(
            spark, name, get_source_dir(name), tmp_path_factory.mktemp(name)
        )
    )
    if sql := get_reference_sql(QUERIES[name]):
        assert_same_rows(result, run_duckdb_query(get_source_dir(name), sql))
    else:
        work_root.set(tmp_path_factory.mktemp("in-one-go"))
        assert_same_rows(
            result,
            collect_rows(QUERIES[name](spark, get_source_dir(name))),
            tolerance=1e-6,
        )


def test_backlog_with_reversed_mtimes_is_batched_by_offset(
    spark, sample_dir, tmp_path, pool, monkeypatch
):
    monkeypatch.setattr("moodline.streaming.ordered.STEP_ROWS", 1_800)

    def check_query(name):
        (root := tmp_path / name).mkdir()
        input_dir, rows_by_table = prepare_inputs(name, sample_dir, root)
        for table, rows in rows_by_table.items():
            for part in range(3):
                path = input_dir / f"{table}.parquet" / f"{part}.parquet"
                chunk = rows[part * len(rows) // 3 : (part + 1) * len(rows) // 3]
                write_rows(path, chunk, like=table_path(sample_dir, table))
                os.utime(path, (0, 1_700_000_000 - part))
        assert_same_rows(
            collect_rows(QUERIES[name](spark, str(input_dir))),
            run_duckdb_query(sample_dir, get_reference_sql(QUERIES[name])),
        )
        return len(list(root.rglob("done-*")))

    assert min(pool.map(check_query, ORDERED_QUERIES)) > 1


def test_restart_retries_only_failed_batch_and_quarantines_out_of_order_rows(
    spark, sample_dir, folder, tmp_path
):
    started_batches = []

    class FailOnceJob(LoadSheddingJob):
        step_rows = 1_500

        def process(self, batch):
            started_batches.append(batch.number)
            if started_batches == [0, 1]:
                raise OSError("the disk is full")
            super().process(batch)

    def write_input_file(name, rows):
        write_rows(
            tmp_path / "feed_records.parquet" / name,
            rows,
            like=table_path(sample_dir, "feed_records"),
        )

    job = FailOnceJob(folder / "job")
    records = read_table_rows(sample_dir, "feed_records")
    write_input_file("backlog", records)
    stream = stream_table(spark, str(tmp_path), "feed_records", in_order=True)
    with pytest.raises(Exception, match="the disk is full"):
        job.run(stream)
    job.run(stream)
    write_input_file("straggler", [records[0] | {"msg_offset": -1}])
    job.run(stream)
    assert started_batches == [0, 1, 1, 2, 3] and [
        row.msg_offset for row in job.out_of_order().collect()
    ] == [-1]
    assert_same_rows(
        collect_rows(job.read()),
        run_duckdb_query(
            sample_dir, get_reference_sql(QUERIES["feed_buffer_shedding"])
        ),
    )
