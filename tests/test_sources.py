"""Tests for stored tables, topics and text files. All test data is synthetic."""

from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from moodline.operators.parsing import label_reviews
from moodline.operators.word_table import WordTable
from moodline.sources import text_files, topics
from moodline.sources.scratch import shared_folder
from moodline.sources.stored import (
    BatchTable,
    ServingTable,
    VersionedOutput,
    sum_by_key,
)
from tests.support import assert_same_rows, collect_rows


def test_serving_table_compacts_batches_and_ignores_replays(spark, folder, monkeypatch):
    monkeypatch.setattr("moodline.sources.stored.FOLD_FACTOR", 2)
    table = ServingTable(folder, "key bigint, total bigint", sum_by_key("key"))
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 5, 6):
        table.upsert(
            spark.range(batch_id + 1, numPartitions=1).selectExpr(
                "id AS key", "1 AS total"
            ),
            batch_id,
        )
    assert dict(table.read().collect()) == {key: 7 - key for key in range(7)}
    assert dict(table.read(before=3).collect()) == {0: 3, 1: 2, 2: 1}
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 3


def test_failed_batch_leaves_no_partial_output(spark, folder, tmp_path):
    table = BatchTable(folder, "id bigint")
    with pytest.raises(Exception, match="is not true"):
        table.append(
            spark.range(100)
            .filter(F.assert_true(F.col("id") < 99).isNull())
            .coalesce(1),
            0,
        )
    assert table.read().isEmpty() and not list(tmp_path.iterdir())
    assert table.append(spark.range(5), 0).count() == 5


def test_reading_missing_output_raises(folder):
    with pytest.raises(FileNotFoundError, match="nothing has been saved"):
        VersionedOutput(folder / "model").read()


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


def test_open_topic_parses_addresses(spark):
    session = spark.newSession()
    session.conf.set("spark.moodline.kafka.security.protocol", "SSL")
    topic = topics.open_topic(session, "lang=kafka://one:9092;two:9092/language-counts")
    options = topic.read_options(batch_size=500)
    assert (topic.name, options["subscribe"], options["kafka.security.protocol"]) == (
        "lang",
        "language-counts",
        "SSL",
    )
    assert (options["kafka.bootstrap.servers"], options["maxOffsetsPerTrigger"]) == (
        "one:9092,two:9092",
        "500",
    )
    assert topics.open_topic(spark, "/topics/day=1/raw/").name == "raw"
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        topics.open_topic(spark, "kafka://one:9092")


def test_kafka_records_round_trip_with_unique_offsets(spark):
    timestamp = datetime(2024, 3, 9, tzinfo=UTC)
    rows = [
        (0, 7, timestamp, "é".encode()),
        (1, 7, timestamp, None),
        (0, 8, timestamp, b"{}"),
    ]
    kafka_df = spark.createDataFrame(
        rows, "partition int, offset long, timestamp timestamp, value binary"
    )
    records = topics.to_kafka_records(
        topics.from_kafka_records(kafka_df, "raw").orderBy("msg_offset"), "batch"
    ).collect()
    assert [record.value for record in records] == ["é", None, "{}"]
    assert len({record.key for record in records}) == 3


def test_review_reader_preserves_paths_and_contents(spark, tmp_path):
    files = {
        "train/pos/a b+%20é.txt": "two\r\nlines\n",
        "test/neg/empty.txt": "",
        "train/unsup/c.txt": "left out",
    }
    for name, content in files.items():
        path = tmp_path / "my reviews" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(content.encode())
    reviews_df = label_reviews(
        text_files.read_review_folder(spark, str(tmp_path / "my reviews"))
    )
    assert sorted(map(tuple, reviews_df.collect())) == [
        ("corpus/test/neg/empty.txt", "test", -1, ""),
        ("corpus/train/pos/a b+%20é.txt", "train", 1, "two\r\nlines\n"),
    ]


def test_reads_labelled_csv(spark, tmp_path):
    (tmp_path / "posts.csv").write_text(
        '"4","1","date","","name","a ""b"", c\\"\nlabel,id,d,q,n,text\n'
    )
    posts_df = text_files.read_labelled_csv(spark, str(tmp_path), "test").select(
        "polarity", "status", "data_set"
    )
    assert list(map(tuple, posts_df.collect())) == [
        (4, 'a "b", c\\', "test"),
        (None, "text", "test"),
    ]


def test_reads_word_vectors_from_text(spark, tmp_path):
    (tmp_path / "vectors.txt").write_text("3 2\nfine 0.5 -1e1 \nbroken 1 x\nalone\n\n")
    table = WordTable.of_vectors(
        text_files.read_word_vectors(spark, str(tmp_path)), width=2
    )
    assert list(map(tuple, table.entries.collect())) == [("fine", [0.5, -10.0])]


def test_tsv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [None, "", " ", '"', '""', "\\", "a\tb", "a\rb", "#", ' "quoted"\\ ', "😍"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    text_files.write_tab_separated(df, str(tmp_path))
    assert_same_rows(
        collect_rows(
            text_files.read_tab_separated(spark, str(tmp_path), "id int, text string")
        ),
        collect_rows(df),
    )
