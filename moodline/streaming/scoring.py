"""Three streaming jobs that score post sentiment."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.audience import is_english
from moodline.functions.clock import COMPACT_TIMESTAMP_FORMAT, format_utc
from moodline.functions.geo import (
    POINT_PATH,
    is_position,
    point_location,
    point_or_unknown,
)
from moodline.functions.messages import (
    DEEP_TAG,
    RECORD_FIELDS,
    RECORD_SEPARATOR,
    format_delimited_line,
    record_to_json,
)
from moodline.functions.polarity import polarity_of_label, polarity_of_probability
from moodline.functions.text import remove_line_feeds
from moodline.models.bayes import BayesModel
from moodline.models.interfaces import ProbabilityScorer
from moodline.operators.parsing import dead_letters, parse_messages, filter_valid_posts
from moodline.operators.sentences import (
    SentenceScorer,
    with_longest_polarity,
    with_weighted_polarity,
)
from moodline.operators.tokens import Tokenizer
from moodline.sources.files import Location
from moodline.sources.stored import BatchTable
from moodline.sources.tables import LOG_COLUMNS, empty_table
from moodline.sources.text_files import read_tab_separated, write_tab_separated
from moodline.sources.topics import Topic
from moodline.streaming.job import Batch, MicroBatchJob, cached
from moodline.streaming.ordered import OrderedJob

MIN_DEEP_TEXT_LENGTH = 5

_RECORD_COLUMNS = ", ".join(
    f"{name} {data_type}" for name, data_type, _ in RECORD_FIELDS
)


class RawTopicJob(MicroBatchJob):
    """Base raw topic consumer that parses each batch once and routes invalid messages to a dead-letter table."""

    # Post columns the job requires; the others are pruned before the batch is cached.
    POST_COLUMNS: tuple[str, ...] = ()

    def __init__(self, output: Location):
        super().__init__(output)
        self.unreadable = BatchTable(
            output / "unreadable", f"{LOG_COLUMNS}, reason string, payload string"
        )

    @abstractmethod
    def process_posts(self, posts_df: DataFrame, batch: Batch) -> None:
        """Process the valid posts in a batch."""

    def process(self, batch: Batch) -> None:
        """Split the batch into valid posts and dead letters."""
        rejected_payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias(
            "payload"
        )
        parsed_df = parse_messages(batch.rows)
        projected_df = parsed_df.select(
            "msg_offset",
            "arrived_at",
            "sender",
            "reason",
            rejected_payload,
            *self.POST_COLUMNS,
        )
        with cached(projected_df) as messages_df:
            self.unreadable.append(dead_letters(messages_df), batch.number)
            self.process_posts(filter_valid_posts(messages_df), batch)


class _ParsingJob(RawTopicJob):
    POST_COLUMNS = (
        "post_id",
        "author_id",
        "created_at",
        "text",
        "lang",
        "author",
        "coordinates",
    )

    def __init__(self, job: MicroBatchJob):
        super().__init__(job.output)
        self._job = job

    def process_posts(self, posts_df: DataFrame, batch: Batch) -> None:
        self._job.process(replace(batch, rows=self._job.narrow(posts_df)))


class _OrderedParsingJob(_ParsingJob, OrderedJob):
    """Splits a backlog into ordered chunks before parsing."""


def from_raw_topic(job: MicroBatchJob) -> RawTopicJob:
    """Adapt a job that expects parsed posts to consume the raw topic. Invalid messages go to ``unreadable``."""
    return _OrderedParsingJob(job) if isinstance(job, OrderedJob) else _ParsingJob(job)


class _RecordJob(RawTopicJob):
    """Scores posts, then persists and publishes the resulting ten-field records."""

    POST_COLUMNS = ("post_id", "created_at", "text", "lang", "author", "coordinates")

    def __init__(
        self, output: Location, target: Topic, extra_columns: str, payload: Column
    ):
        super().__init__(output)
        self.target = target
        schema = f"{LOG_COLUMNS}, sender string, {_RECORD_COLUMNS}, {extra_columns}"
        self._records = BatchTable(output / "records", schema)
        self._payload = payload

    @abstractmethod
    def score(self, posts_df: DataFrame) -> DataFrame:
        """Return the posts to publish, with ``record_id``, ``image`` and the three polarity columns."""

    def process_posts(self, posts_df: DataFrame, batch: Batch) -> None:
        """Write the records first, then publish from storage to avoid scoring them twice."""
        posted = format_utc(F.col("created_at")).alias("posted")
        records_df = self.score(posts_df).select(
            "*", "author.screen_name", posted, *point_or_unknown()
        )
        stored_df = self._records.append(records_df, batch.number)
        self.target.publish(stored_df.withColumn("payload", self._payload), batch.key)

    def read(self) -> DataFrame:
        """Return the records published so far, as typed columns."""
        return self._records.read()


class SentimentJob(_RecordJob):
    """Scores English posts with the sentence scorer and the Bayes model, and publishes ten-field delimited records."""

    def __init__(
        self,
        output: Location,
        target: Topic,
        scorer: SentenceScorer,
        tokenizer: Tokenizer,
        model: BayesModel,
    ):
        payload = format_delimited_line(
            (name for name, _, _ in RECORD_FIELDS), RECORD_SEPARATOR
        )
        super().__init__(output, target, "post_id bigint", payload)
        self.scorer = scorer
        self.tokenizer = tokenizer
        self.model = model

    def score(self, posts_df: DataFrame) -> DataFrame:
        """Remove line feeds from English posts and add the sentence-weighted and Bayes polarities."""
        text = F.col("text")
        english_df = posts_df.filter(is_english()).withColumn(
            "text", remove_line_feeds(text)
        )
        sentence_scored_df = with_weighted_polarity(
            english_df, text, self.scorer, "nlp_polarity"
        )
        return self.model.predict(
            self.tokenizer.tokenize(sentence_scored_df, text)
        ).withColumns(
            {
                "record_id": F.col("post_id").cast("string"),
                "image": F.col("author.profile_image_url"),
                "nb_polarity": polarity_of_label(F.col("label")),
                "dl_polarity": F.lit(0),
            }
        )


class VectorSentimentJob(_RecordJob):
    """Scores posts in any language with a word-vector model and publishes tagged JSON records."""

    def __init__(self, output: Location, target: Topic, scorer: ProbabilityScorer):
        super().__init__(output, target, "p_positive double", record_to_json())
        self.scorer = scorer

    def score(self, posts_df: DataFrame) -> DataFrame:
        """Predict the polarity of each post that has an author and meets the minimum text length."""
        eligible_df = posts_df.filter(
            F.col("author").isNotNull() & (F.length("text") >= MIN_DEEP_TEXT_LENGTH)
        )
        return self.scorer.predict(eligible_df, F.col("text")).withColumns(
            {
                "record_id": F.concat(F.lit(DEEP_TAG), F.col("post_id").cast("string")),
                "image": F.lit(DEEP_TAG),
                "nlp_polarity": F.lit(0),
                "nb_polarity": F.lit(0),
                "dl_polarity": polarity_of_probability(F.col("p_positive")),
            }
        )


class GeoSentimentJob(MicroBatchJob):
    """Scores geotagged English posts by their longest sentence and writes each batch as TSV."""

    # (header, source column, data type) for each column in the output files.
    SAVED_COLUMNS = (
        ("ID", "post_id", "bigint"),
        ("ScreenName", "screen_name", "string"),
        ("Text", "text", "string"),
        ("Sentiment", "sentiment", "int"),
        ("Latitude", "latitude", "double"),
        ("Longitude", "longitude", "double"),
        ("Offset", "msg_offset", "bigint"),
    )

    def __init__(self, output: Location, target: Topic, scorer: SentenceScorer):
        super().__init__(output)
        self.target = target
        self.scorer = scorer
        self.folder = output / "classified"

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        """Select English posts with non-null text and valid point coordinates."""
        posts_df = stream_df.filter(
            F.col("text").isNotNull() & is_english() & is_position(F.col(POINT_PATH))
        )
        post_columns = (
            "post_id",
            "author.screen_name",
            "text",
            "point.latitude",
            "point.longitude",
        )
        return posts_df.withColumn("point", point_location()).select(
            "msg_offset", "arrived_at", "sender", *post_columns
        )

    def process(self, batch: Batch) -> None:
        """Score a non-empty batch, write it to a directory named after its latest arrival time and publish it."""
        scored_df = with_longest_polarity(
            batch.rows, F.col("text"), self.scorer, "sentiment"
        )
        with cached(
            scored_df.withColumn("text", remove_line_feeds(F.col("text")))
        ) as cleaned_df:
            batch_timestamp = cleaned_df.agg(
                format_utc(F.max("arrived_at"), COMPACT_TIMESTAMP_FORMAT)
            ).first()[0]
            if batch_timestamp is None:
                return
            output_df = cleaned_df.select(
                [F.col(name).alias(header) for header, name, _ in self.SAVED_COLUMNS]
            )
            with (self.folder / f"batch-{batch_timestamp}-{batch.number}").committed(
                may_exist=True
            ) as staging_dir:
                write_tab_separated(output_df, staging_dir.path)
            payload = format_delimited_line(
                name for _, name, _ in self.SAVED_COLUMNS if name != "msg_offset"
            )
            self.target.publish(cleaned_df.withColumn("payload", payload), batch.key)

    def read(self) -> DataFrame:
        """Read all saved batches."""
        spark = self.output.spark
        schema = ", ".join(
            f"{header} {data_type}" for header, _, data_type in self.SAVED_COLUMNS
        )
        df = empty_table(spark, schema)
        if self.folder.glob("batch-*"):
            df = read_tab_separated(spark, (self.folder / "batch-*").path, schema)
        return df.toDF(*(name for _, name, _ in self.SAVED_COLUMNS))
