"""Text message topics backed by a directory or by Kafka.

A message has a ``msg_offset``, an ``arrived_at`` timestamp, a ``topic`` name and a ``payload``.
Offsets are assigned per partition and producer, so a message's position is the combination of its offset and
its ``sender``. Offsets are not comparable across senders; ``MergeJob`` assigns a global order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.sources.files import Location
from moodline.sources.tables import MESSAGE_SCHEMA, empty_table, stream_parquet

# Kafka offsets are per partition, so the partition ID is packed into this many low bits of the message offset.
PARTITION_BITS = 12
# Session configs with this prefix are passed to the Kafka client, e.g. for authentication.
KAFKA_CONFIG_PREFIX = "spark.moodline.kafka."

TOPIC_SCHEMA = f"{MESSAGE_SCHEMA}, sender string"


@dataclass(frozen=True)
class BatchKey:
    """Identifies one batch from one producer. A replayed batch has the same key."""

    number: int
    producer: str

    def __str__(self) -> str:
        return f"batch-{self.number:010d}-{self.producer}"


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each batch is published exactly once."""

    root: Location
    name: str

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream all messages from the beginning, with at most ``batch_size`` files per micro-batch.

        The directory is created if missing, so that a consumer can start before its producer.
        """
        if not self.root.exists():
            self.root.make_folder()
        return self._named(
            stream_parquet(self.root, TOPIC_SCHEMA, batch_size, nested=True)
        )

    def read(self, extras: Sequence[str] = ()) -> DataFrame:
        """Read all messages published so far, including any additional columns declared in ``extras``."""
        schema = ", ".join([TOPIC_SCHEMA, *extras])
        if not self.root.exists():
            return empty_table(self.root.spark, schema)
        return self._named(
            self.root.spark.read.schema(schema).parquet(
                self.root.path, recursiveFileLookup=True
            )
        )

    def publish(
        self, messages: DataFrame, batch_key: BatchKey, extras: Sequence[str] = ()
    ) -> None:
        """Append the messages as compressed Parquet, unless a batch with this key is already committed.

        Forwarded messages keep their offsets, so the upstream sender is included in the new ``sender``.
        """
        sender = F.concat_ws("/", F.lit(batch_key.producer), "sender").alias("sender")
        output_df = with_sender(messages).select(
            "msg_offset", "arrived_at", "payload", sender, *extras
        )
        with (self.root / str(batch_key)).committed(may_exist=True) as staging_dir:
            output_df.write.parquet(staging_dir.path, compression="snappy")

    def _named(self, messages: DataFrame) -> DataFrame:
        return messages.fillna({"topic": self.name, "sender": self.root.path})


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic that jobs refer to as ``name``. Requires Spark's Kafka connector; delivery is at-least-once."""

    spark: SparkSession
    servers: str
    kafka_name: str
    name: str

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream messages that arrive after the query first starts, at most ``batch_size`` per micro-batch."""
        records = (
            self.spark.readStream.format("kafka")
            .options(**self.read_options(batch_size))
            .load()
        )
        return from_kafka_records(records, self.name)

    def read_options(self, batch_size: int | None = None) -> dict[str, str]:
        """Return the Kafka source options. ``minPartitions`` lets all cores read a topic with few partitions."""
        options = self._client_options() | {
            "subscribe": self.kafka_name,
            "startingOffsets": "latest",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        return options | (
            {"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}
        )

    def publish(
        self, messages: DataFrame, batch_key: BatchKey, extras: Sequence[str] = ()
    ) -> None:
        """Publish only the payloads, compressed, with keys that let consumers deduplicate replayed batches."""
        options = {"kafka.compression.type": "snappy"} | self._client_options()
        to_kafka_records(messages, batch_key).write.format("kafka").options(
            topic=self.kafka_name, **options
        ).save()

    def _client_options(self) -> dict[str, str]:
        configs = {
            key: value
            for key, value in self.spark.conf.getAll.items()
            if key.startswith(KAFKA_CONFIG_PREFIX)
        }
        options = {
            f"kafka.{key.removeprefix(KAFKA_CONFIG_PREFIX)}": value
            for key, value in configs.items()
        }
        return options | {"kafka.bootstrap.servers": self.servers}


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame, topic: str) -> DataFrame:
    """Convert Kafka records to messages. The resulting offsets are unique, but ordered only within a partition."""
    return records.select(
        (F.shiftleft("offset", PARTITION_BITS) + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("timestamp").alias("arrived_at"),
        F.lit(topic).alias("topic"),
        F.col("value").cast("string").alias("payload"),
        F.concat_ws("/", F.lit(topic), "partition").alias("sender"),
    )


def with_sender(df: DataFrame) -> DataFrame:
    """Add a null ``sender`` column if it is missing, as it is for a table that holds a single log."""
    return (
        df
        if "sender" in df.columns
        else df.withColumn("sender", F.lit(None).cast("string"))
    )


def to_kafka_records(messages: DataFrame, batch_key: BatchKey) -> DataFrame:
    """Convert messages to the ``key`` and ``value`` columns expected by the Kafka sink."""
    key = F.concat_ws("/", F.lit(str(batch_key)), "sender", "msg_offset")
    return with_sender(messages).select(
        key.alias("key"), F.col("payload").alias("value")
    )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open the topic at a filesystem path or at ``kafka://host:port;host:port/topic``.

    The topic name defaults to the last segment of the address; a ``name=`` prefix overrides it.
    """
    name, separator, rest = address.partition("=")
    name, address = (name, rest) if separator and "/" not in name else (None, address)
    if address.startswith("kafka://"):
        servers, _, kafka_name = address.removeprefix("kafka://").partition("/")
        if not (servers and kafka_name):
            raise ValueError(f"expected kafka://servers/topic, got {address!r}")
        return KafkaTopic(
            spark, servers.replace(";", ","), kafka_name, name or kafka_name
        )
    root = Location(spark, address.rstrip("/"))
    return FolderTopic(root, name or root.name)


def open_topics(spark: SparkSession, addresses: str) -> list[Topic]:
    """Open each topic in a comma-separated list of addresses."""
    return [open_topic(spark, address.strip()) for address in addresses.split(",")]


def subscribe(
    spark: SparkSession,
    addresses: str,
    batch_size: int | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Union the messages of the given topics into a single stream.

    The files of a ``FolderTopic`` may not be in offset order, so ``in_order`` disables its batch size limit.
    """
    streams = [
        topic.stream(
            None if in_order and isinstance(topic, FolderTopic) else batch_size
        )
        for topic in open_topics(spark, addresses)
    ]
    return reduce(DataFrame.unionByName, streams)
