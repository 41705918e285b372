"""Streaming post statistics: locations, languages, follower counts, sentiment and frequent terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions.audience import (
    FOLLOWER_BUCKETS,
    LANGUAGE_GROUPS,
    follower_level,
    is_english,
    language_group,
)
from moodline.functions.clock import MINUTE, interval_start
from moodline.functions.messages import (
    format_delimited_line,
    follower_counts_line,
    language_counts_json,
)
from moodline.functions.polarity import SENTIMENT_POLARITIES, sentiment_counts
from moodline.operators.count_windows import CountWindows, category_no
from moodline.operators.ordering import share_of_total
from moodline.operators.parsing import BATCH_SECONDS, extract_locations
from moodline.operators.sentences import SentenceScorer, with_weighted_polarity
from moodline.operators.tokens import Tokenizer
from moodline.sources.files import Location
from moodline.sources.stored import BatchTable, ServingTable, sum_by_key
from moodline.sources.tables import LOG_COLUMNS
from moodline.sources.topics import Topic
from moodline.streaming.job import Batch, MicroBatchJob, cached
from moodline.streaming.ordered import OrderedJob
from moodline.streaming.scoring import RawTopicJob
from moodline.streaming.state import StreamedCountWindows


class StatisticsJob(RawTopicJob, OrderedJob):
    """Consumes the raw topic and publishes locations, language counts and follower counts to separate topics."""

    POST_COLUMNS = (
        "created_at",
        "lang",
        "author.followers_count",
        "coordinates",
        "place",
    )

    def __init__(self, output: Location, geo: Topic, lang: Topic, fans: Topic):
        super().__init__(output)
        self.geo = geo
        self.lang = lang
        self.fans = fans
        windows = CountWindows(
            max(len(LANGUAGE_GROUPS), len(FOLLOWER_BUCKETS)), keys=("subject",)
        )
        self._windows = StreamedCountWindows(output / "windows", windows)

    def process_posts(self, posts_df: DataFrame, batch: Batch) -> None:
        """Publish post locations and the language and follower windows completed by this batch."""
        geo_payload = format_delimited_line(["latitude", "longitude", "epoch_ms"])
        self.geo.publish(
            extract_locations(posts_df).withColumn("payload", geo_payload), batch.key
        )

        categories = {
            "lang": category_no(language_group(F.col("lang")), LANGUAGE_GROUPS),
            "fans": category_no(
                follower_level(F.col("followers_count")), FOLLOWER_BUCKETS
            ),
        }
        category_structs = F.array(
            *(
                F.struct(F.lit(subject).alias("subject"), index)
                for subject, index in categories.items()
            )
        )
        windows_df = self._windows.advance(
            posts_df.select(
                "msg_offset", "arrived_at", F.inline(category_structs)
            ).dropna(),
            batch.number,
        )
        completed_df = windows_df.withColumnsRenamed(
            {"last_offset": "msg_offset", "last_arrival": "arrived_at"}
        )
        language_counts_df = completed_df.filter("subject = 'lang'").withColumn(
            "payload", language_counts_json(F.col("counts"))
        )
        follower_counts_df = completed_df.filter("subject = 'fans'").withColumn(
            "payload", follower_counts_line(F.col("counts"))
        )
        self.lang.publish(language_counts_df, batch.key)
        self.fans.publish(follower_counts_df, batch.key)


class LanguageMoodJob(OrderedJob):
    """Publishes sentiment counts per language group over a 100-post window that slides every 80 posts."""

    # Schema of the published JSON payload.
    DOCUMENT = "lang_group string, window_no bigint, last_offset bigint, positive int, neutral int, negative int"

    def __init__(self, output: Location, target: Topic, scorer: SentenceScorer):
        super().__init__(output)
        self.target = target
        self.scorer = scorer
        self._windows = StreamedCountWindows(
            output / "windows",
            CountWindows(len(SENTIMENT_POLARITIES), keys=("lang_group",)),
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        """Select posts with non-null text and language."""
        lang_group = language_group(F.col("lang")).alias("lang_group")
        return stream_df.dropna(subset=["text", "lang"]).select(
            "msg_offset", "arrived_at", "sender", "text", lang_group
        )

    def process(self, batch: Batch) -> None:
        """Score the posts and publish the newly completed windows."""
        scored_df = with_weighted_polarity(batch.rows, F.col("text"), self.scorer)
        sentiment_index = category_no(
            F.col("polarity"), list(SENTIMENT_POLARITIES.values())
        )
        with cached(
            scored_df.select("lang_group", "msg_offset", "arrived_at", sentiment_index),
            eager=True,
        ) as sentiment_df:
            completed_df = self._windows.advance(sentiment_df, batch.number)
        log_columns = F.col("last_offset").alias("msg_offset"), F.col(
            "last_arrival"
        ).alias("arrived_at")
        payload = F.to_json(F.struct(*self._fields())).alias("payload")
        self.target.publish(completed_df.select(*log_columns, payload), batch.key)

    def read(self) -> DataFrame:
        """Return all published windows."""
        return self._windows.completed().select(*self._fields())

    @staticmethod
    def _fields() -> list[Column | str]:
        count_columns = (
            F.col("counts")[index].alias(label)
            for index, label in enumerate(SENTIMENT_POLARITIES)
        )
        return ["lang_group", "window_no", "last_offset", *count_columns]


class IntervalMoodJob(MicroBatchJob):
    """Aggregates total post counts and English post sentiment per 15-second arrival-time interval."""

    def __init__(self, output: Location, scorer: SentenceScorer):
        super().__init__(output)
        self.scorer = scorer
        schema = "batch_start timestamp, received bigint, positive bigint, neutral bigint, negative bigint"
        self._counts = ServingTable(
            output / "intervals", schema, sum_by_key("batch_start")
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        """Select each post's interval start and text, with null text for non-English posts."""
        english_text = F.when(is_english(), F.col("text")).alias("text")
        return stream_df.select(
            interval_start("arrived_at", BATCH_SECONDS).alias("batch_start"),
            english_text,
        )

    def process(self, batch: Batch) -> None:
        """Merge the batch's counts into the per-interval totals."""
        scored_df = with_weighted_polarity(batch.rows, F.col("text"), self.scorer)
        sentiment_df = scored_df.withColumn(
            "polarity", F.when(F.col("text").isNotNull(), F.col("polarity"))
        )
        counts_df = sentiment_df.groupBy("batch_start").agg(
            F.count("*").alias("received"), *sentiment_counts()
        )
        self._counts.upsert(counts_df, batch.number)

    def read(self) -> DataFrame:
        """Return one row per interval, with the mean polarity as ``mood``."""
        scored_count = F.col("positive") + F.col("neutral") + F.col("negative")
        mean_polarity = F.try_divide(
            F.col("positive") - F.col("negative"), scored_count
        )
        return self._counts.read().select(
            "batch_start",
            "received",
            scored_count.alias("scored"),
            *SENTIMENT_POLARITIES,
            mean_polarity.alias("mood"),
        )


class PostingTimeLanguagesJob(MicroBatchJob):
    """Counts posts per language group in five-minute event-time windows that slide every minute.

    Lateness is based on each post's arrival delay rather than a watermark: a watermark depends on
    batch boundaries, and one future-dated post would make all others late.
    """

    MAX_DELAY_SECONDS = 10 * MINUTE

    def __init__(self, output: Location):
        super().__init__(output)
        self.late = BatchTable(
            output / "late",
            f"{LOG_COLUMNS}, post_id bigint, created_at timestamp, lang string",
        )
        schema = "window_start timestamp, lang_group string, post_count bigint"
        self._counts = ServingTable(
            output / "windows", schema, sum_by_key("window_start", "lang_group")
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        """Select posts with non-null event time and language."""
        posts_df = stream_df.filter("created_at IS NOT NULL AND lang IS NOT NULL")
        return posts_df.select(
            "msg_offset", "arrived_at", "post_id", "created_at", "lang"
        )

    def process(self, batch: Batch) -> None:
        """Write late posts to ``late``. Pre-aggregate the rest by minute, then add each count to its five windows."""
        is_late = (
            F.unix_micros("arrived_at") - F.unix_micros("created_at")
            > self.MAX_DELAY_SECONDS * 1_000_000
        )
        self.late.append(batch.rows.filter(is_late), batch.number)
        group_keys = interval_start("created_at", MINUTE).alias(
            "minute"
        ), language_group(F.col("lang")).alias("lang_group")
        minute_counts_df = (
            batch.rows.filter(~is_late)
            .groupBy(*group_keys)
            .agg(F.count("*").alias("post_count"))
        )
        window_start = F.window("minute", "5 minutes", "1 minute")["start"].alias(
            "window_start"
        )
        self._counts.upsert(
            minute_counts_df.select(window_start, "lang_group", "post_count"),
            batch.number,
        )

    def read(self) -> DataFrame:
        """Return each language group's post count and share of the window total."""
        return self._counts.read().withColumn(
            "post_share", share_of_total("post_count", "window_start")
        )


class FrequentTermsJob(MicroBatchJob):
    """Tracks the most frequent terms across the whole stream using a fixed-size summary.

    Uses a mergeable Misra-Gries summary: each batch's exact counts are added to the counters, then all
    counters are decremented by the largest evicted count. Estimates never overcount, and undercount
    by at most the total token count divided by ``counters + 1``.
    """

    def __init__(self, output: Location, tokenizer: Tokenizer, counters: int = 4_000):
        super().__init__(output)
        self.tokenizer = tokenizer
        self.counters = counters
        # The row with a null token holds the total token count.
        self._summaries = BatchTable(
            output / "summaries", "token string, estimate bigint"
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        """Select non-null post text."""
        return stream_df.select("text").dropna()

    def process(self, batch: Batch) -> None:
        """Merge the batch into the previous summary."""
        tokenized_df = self.tokenizer.tokenize(batch.rows, F.col("text"))
        tokens_df = tokenized_df.select(
            F.explode_outer("tokens").alias("token")
        ).dropna()
        counts_df = tokens_df.groupBy("token").agg(F.count("*").alias("estimate"))
        with_total_df = counts_df.select(
            F.explode(F.array("token", F.lit(None))).alias("token"), "estimate"
        )
        merged_df = sum_by_key("token")(
            with_total_df.unionByName(self._summaries.batch(batch.number - 1))
        )

        # The total row sorts first, followed by the retained counters and the largest evicted counter.
        sort_order = [F.desc("estimate"), F.asc_nulls_first("token")]
        top_counts_df = merged_df.orderBy(*sort_order).limit(self.counters + 2)
        global_window = Window.orderBy(*sort_order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        decrement = F.when(
            F.col("token").isNotNull(),
            F.nth_value("estimate", self.counters + 2).over(global_window),
        )
        decremented_df = top_counts_df.withColumn(
            "estimate", F.col("estimate") - F.zeroifnull(decrement)
        )
        self._summaries.append(
            decremented_df.filter(F.col("estimate") > 0), batch.number
        )

    def read(self, min_share: float = 0.001) -> DataFrame:
        """Return tokens whose estimated count is at least ``min_share`` of ``total_tokens``."""
        summary_df = self._summaries.last_batch()
        total_tokens = (
            summary_df.filter(F.col("token").isNull()).select("estimate").scalar()
        )
        estimates_df = summary_df.dropna().withColumn("total_tokens", total_tokens)
        return estimates_df.filter(
            F.col("estimate") >= F.col("total_tokens") * min_share
        )


class AuthorProfilesJob(MicroBatchJob):
    """Maintains each author's latest profile by event time. Late-arriving posts never overwrite newer data."""

    _SCHEMA = """author_id bigint, first_posted timestamp, delivery_count bigint,
        newest struct<created_at timestamp, msg_offset bigint, screen_name string, followers_count int>"""

    def __init__(self, output: Location):
        super().__init__(output)
        self._authors = ServingTable(output / "authors", self._SCHEMA, self._merge)

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        """Convert each post with an author ID and event time into a profile update."""
        return stream_df.filter(
            "author_id IS NOT NULL AND created_at IS NOT NULL"
        ).select(
            "author_id",
            F.col("created_at").alias("first_posted"),
            F.lit(1).alias("delivery_count"),
            F.struct(
                "created_at",
                "msg_offset",
                "author.screen_name",
                "author.followers_count",
            ).alias("newest"),
        )

    def process(self, batch: Batch) -> None:
        """Upsert the batch."""
        self._authors.upsert(batch.rows, batch.number)

    def read(self) -> DataFrame:
        """Return one row per author."""
        return self._authors.read().select(
            "author_id",
            "newest.screen_name",
            "newest.followers_count",
            follower_level(F.col("newest.followers_count")).alias("follower_level"),
            "first_posted",
            F.col("newest.created_at").alias("last_posted"),
            "delivery_count",
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy("author_id").agg(
            F.min("first_posted").alias("first_posted"),
            F.sum("delivery_count").alias("delivery_count"),
            F.max("newest").alias("newest"),
        )
