"""Post ingestion: assigning offsets to drop folder lines, keyword filtering, archiving and deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from moodline.functions.json_text import parse_object, parse_paths
from moodline.functions.text import TRACKED_KEYWORDS, keywords_in
from moodline.operators.layout import evaluate_once
from moodline.operators.lookup import lookup_join
from moodline.operators.ordering import first_per_key, running_totals_in_order
from moodline.operators.parsing import parse_messages
from moodline.sources.files import Location
from moodline.sources.stored import SlotIndexedTable
from moodline.sources.tables import LOG_COLUMNS, SCHEMAS, file_stream_reader
from moodline.sources.topics import TOPIC_SCHEMA, Topic
from moodline.streaming.job import Batch, MicroBatchJob, StreamJob, cached
from moodline.streaming.ordered import OrderedJob
from moodline.streaming.scoring import RawTopicJob

_ARCHIVE_FORMAT = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def stream_lines(
    spark: SparkSession, folder: str, batch_size: int | None = None
) -> DataFrame:
    """Stream lines from the text files that arrive in a folder, with their source file metadata."""
    return (
        file_stream_reader(spark, batch_size)
        .text(folder)
        .selectExpr(
            "value AS payload",
            "_metadata.file_modification_time AS arrived_at",
            "_metadata.file_path",
            "_metadata.file_block_start",
        )
    )


class DropFolderJob(MicroBatchJob):
    """Publishes the lines that ``stream_lines`` reads from a receiver's drop folder, in file and line order."""

    # An offset packs the batch number into its high bits and the line number into this many low bits.
    LINE_BITS = 36

    def __init__(self, output: Location, target: Topic):
        super().__init__(output)
        self.target = target

    def process(self, batch: Batch) -> None:
        """Assign an offset to each line and publish it."""
        lines = batch.rows.withColumn("line_in_block", F.monotonically_increasing_id())
        order_cols = ["arrived_at", "file_path", "file_block_start", "line_in_block"]
        numbered = running_totals_in_order(lines, [], order_cols, {"line_no": F.lit(1)})
        offset = F.col("line_no") + (batch.number << self.LINE_BITS)
        self.target.publish(numbered.withColumn("msg_offset", offset), batch.key)


class CollectorJob(MicroBatchJob):
    """Forwards messages whose top-level ``text`` field contains a tracked keyword to the raw topic.

    With ``flatten_lines``, escaped line breaks in the forwarded JSON are replaced with spaces.
    """

    def __init__(
        self,
        output: Location,
        target: Topic,
        keywords: Sequence[str] = TRACKED_KEYWORDS,
        flatten_lines: bool = False,
    ):
        if not keywords or not all(keywords):
            raise ValueError(
                "the collector needs at least one keyword, and none may be empty"
            )
        super().__init__(output)
        self.target = target
        self.keywords = keywords
        self.flatten_lines = flatten_lines

    def process(self, batch: Batch) -> None:
        """Publish the matching messages. Folder topics also store the matched keywords."""
        with_text = evaluate_once(
            batch.rows, "text", parse_object(F.col("payload"), "text string")["text"]
        )
        matched = with_text.withColumn(
            "keywords", keywords_in(F.col("text"), self.keywords)
        ).filter(F.size("keywords") > 0)
        if self.flatten_lines:
            # An even number of backslashes before 'n' or 'r' encodes literal backslashes, not a line break.
            matched = matched.withColumn(
                "payload",
                F.regexp_replace("payload", r"(?<!\\)((?:\\\\)*+)\\[rn]", "$1 "),
            )
        self.target.publish(matched, batch.key, extras=["keywords"])

    def read(self) -> DataFrame:
        """Return the messages published to a folder topic so far, with their matched ``keywords``."""
        return self.target.read(extras=["keywords array<string>"])


class ArchiveJob(StreamJob):
    """Appends every post exactly once to a lossless archive of gzipped JSON Lines files."""

    SCHEMA = SCHEMAS["posts"]

    def __init__(self, output: Location):
        super().__init__(output)
        self.folder = output / "archive"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a JSON file sink. Its metadata log hides the files of failed batches from readers."""
        return stream.writeStream.format("json").options(
            path=self.folder.path, compression="gzip", **_ARCHIVE_FORMAT
        )

    def read(self) -> DataFrame:
        """Return the archived rows unmodified."""
        return (
            self.output.spark.read.schema(self.SCHEMA)
            .options(**_ARCHIVE_FORMAT)
            .json(self.folder.path)
        )


class RawArchiveJob(ArchiveJob):
    """Archives every message of the raw topic unparsed, so that any of its fields can be read later."""

    SCHEMA = TOPIC_SCHEMA

    def read_fields(self, fields: Mapping[str, tuple[str, str]]) -> DataFrame:
        """Return all messages with an ``is_post`` flag; for posts, add ``post_id`` and the ``parse_paths`` fields."""
        is_post = F.col("reason").isNull()
        parsed_fields = F.when(is_post, parse_paths(F.col("payload"), fields))
        messages = evaluate_once(parse_messages(self.read()), "_fields", parsed_fields)
        post_id = F.when(is_post, F.col("post_id")).alias("post_id")
        return messages.select(
            "msg_offset",
            "arrived_at",
            "payload",
            is_post.alias("is_post"),
            post_id,
            "_fields.*",
        )


class DeduplicatePostsJob(RawTopicJob, OrderedJob):
    """Deduplicates posts by id, keeping the first delivery no matter how often or how late a post is redelivered.

    ``dropDuplicates`` would keep an arbitrary row within a batch and retain every id in the state
    store indefinitely. Instead, each batch reads only the earlier batches that contain nearby ids.
    """

    POST_COLUMNS = ("post_id", "created_at", "text")
    # Ids that differ only in this many low bits share an index slot.
    SLOT_BITS = 28

    def __init__(self, output: Location):
        super().__init__(output)
        schema = f"post_id bigint, {LOG_COLUMNS}, created_at timestamp, text string"
        self._deliveries = SlotIndexedTable(
            output / "deliveries", schema, F.shiftright("post_id", self.SLOT_BITS)
        )

    def process_posts(self, posts: DataFrame, batch: Batch) -> None:
        """Append the posts whose id has not been seen before."""
        deduplicated = first_per_key(
            posts.filter(F.col("post_id").isNotNull()).drop("sender"), ["post_id"]
        )
        if batch.number:
            with cached(deduplicated) as candidates:
                self._deliveries.append(
                    self._unseen(candidates, batch.number), batch.number
                )
        else:
            self._deliveries.append(deduplicated, batch.number)

    def read(self) -> DataFrame:
        """Return the first delivery of each post seen so far."""
        return self._deliveries.read()

    def _unseen(self, candidates: DataFrame, batch_id: int) -> DataFrame:
        seen_ids = self._deliveries.read_near(
            candidates.select(self._deliveries.slot), batch_id
        ).select("post_id")
        # Filter the history map-side so that only the duplicate ids are shuffled.
        duplicate_ids = lookup_join(
            seen_ids,
            candidates.select("post_id"),
            ["post_id"],
            "left_semi",
            checkpoint=False,
        )
        return candidates.join(duplicate_ids, "post_id", "left_anti")
