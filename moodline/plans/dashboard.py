"""Dashboard queries: the feed, charts, map and topic monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.clock import HOUR, interval_start, parse_date_text
from moodline.functions.messages import (
    DEEP_CHANNEL,
    DEEP_TAG,
    SENTIMENT_CHANNEL,
    strip_id_tag,
)
from moodline.functions.polarity import majority
from moodline.jobs.exports import export_record_details, export_sentiment_map
from moodline.operators.ordering import share_of_total
from moodline.operators.statistics import exact_quantiles
from moodline.plans.inputs import topic_in, work_folder
from moodline.sources.scratch import materialize
from moodline.sources.tables import read_table, stream_table, table_path
from moodline.sources.topics import subscribe
from moodline.streaming import charts, feed
from moodline.streaming.merge import MergeJob
from moodline.streaming.relay import RelayJob, feed_records
from moodline.streaming.statistics import StatisticsJob

# Source table for each monitored topic. Statistics messages carry their own topic column.
MONITORED_TABLES = {
    "raw": "raw_posts",
    "result": "scored_lines",
    "statistics": "stat_messages",
}
MERGED_TOPICS = ("raw", "result", "geo", "lang", "fans")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "feed_records")


def _stream_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "stat_messages")


def _subscribe_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    addresses = (
        f"{topic}={table_path(data_dir, table)}"
        for topic, table in MONITORED_TABLES.items()
    )
    return subscribe(spark, ",".join(addresses))


def relay_scored_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the result topic and return the published records and invalid lines, flagged by ``is_valid``."""
    output_dir = work_folder(spark, "relay")
    channel = topic_in(output_dir, SENTIMENT_CHANNEL)
    job = RelayJob(output_dir, channel).run(
        stream_table(spark, data_dir, "scored_lines", spread=True)
    )
    invalid_df = job.invalid.read().select("msg_offset", F.lit(False).alias("is_valid"))
    valid_df = (
        feed_records(channel.read())
        .drop("arrived_at", "channel")
        .withColumn("is_valid", F.lit(True))
    )
    return invalid_df.unionByName(valid_df, allowMissingColumns=True)


def comment_wall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to the comment wall, with an emoji and a text preview per record and scoring method."""
    return (
        feed.CommentWallJob(work_folder(spark, "comment-wall"))
        .run(_records(spark, data_dir))
        .read()
    )


def sentiment_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into running positive and negative counts per scoring method, every two seconds."""
    return (
        feed.TrendJob(work_folder(spark, "trend")).run(_records(spark, data_dir)).read()
    )


def feed_rate_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-limit the feed to the first 50 records per 15-second window and count the dropped records."""
    return (
        feed.RateLimitJob(work_folder(spark, "rate-cap"))
        .run(_records(spark, data_dir))
        .read()
    )


def feed_buffer_shedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into bounded buffers and report whether each record is retained or evicted."""
    records_df = stream_table(spark, data_dir, "feed_records", in_order=True)
    return feed.LoadSheddingJob(work_folder(spark, "shedding")).run(records_df).read()


def stream_channel_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two channel streams on post ID, matching predictions that arrive within a minute of each other."""
    return (
        feed.ChannelJoinJob(work_folder(spark, "channel-join"))
        .run(_records(spark, data_dir))
        .read()
    )


def stream_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both channel streams into a table of the latest predictions for each post."""
    return (
        feed.LatestScoresJob(work_folder(spark, "latest-scores"))
        .run(_records(spark, data_dir))
        .read()
    )


def language_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the language topic into five series per tick; the chart shows the last six ticks."""
    return (
        charts.LanguageChartJob(work_folder(spark, "language-chart"))
        .run(_stream_statistics(spark, data_dir))
        .read()
    )


def follower_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the follower topic into five follower-count buckets per tick."""
    return (
        charts.FollowerChartJob(work_folder(spark, "follower-chart"))
        .run(_stream_statistics(spark, data_dir))
        .read()
    )


def statistics_to_charts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw topic through the statistics and chart jobs, returning one row per chart, tick and series."""
    output_dir = work_folder(spark, "chart-chain")
    geo_topic, lang_topic, follower_topic = (
        topic_in(output_dir, name) for name in ("geo", "lang", "fans")
    )
    messages_df = stream_table(spark, data_dir, "raw_posts", spread=True, in_order=True)
    StatisticsJob(output_dir / "statistics", geo_topic, lang_topic, follower_topic).run(
        messages_df
    )

    def unpivot_series(
        chart_name: str, ticks_df: DataFrame, series_cols: list[str]
    ) -> DataFrame:
        unpivoted_df = ticks_df.unpivot(
            ["tick_start", "msg_offset"], series_cols, "series_name", "post_count"
        )
        return unpivoted_df.select(F.lit(chart_name).alias("chart"), "*")

    languages_df = (
        charts.LanguageChartJob(output_dir / "languages")
        .run(lang_topic.stream())
        .read()
    )
    followers_df = (
        charts.FollowerChartJob(output_dir / "followers")
        .run(follower_topic.stream())
        .read()
    )
    return unpivot_series(
        "languages", languages_df, list(charts.LANGUAGE_SERIES)
    ).unionByName(
        unpivot_series("followers", followers_df, list(charts.FOLLOWER_BUCKETS))
    )


def geo_topic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the location topic into post counts per grid cell and event-time hour."""
    return (
        charts.GeoDensityJob(work_folder(spark, "geo-density"))
        .run(_stream_statistics(spark, data_dir))
        .read()
    )


def stream_topic_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to all topics and report throughput, heartbeats and idle gaps per minute."""
    return (
        charts.TopicMonitorJob(work_folder(spark, "monitor"))
        .run(_subscribe_all_topics(spark, data_dir))
        .read()
    )


def merge_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all topics into one feed in arrival order, assigning each message a unique sequence number."""
    output_dir = work_folder(spark, "merge")
    return (
        MergeJob(output_dir, topic_in(output_dir, "feed"), MERGED_TOPICS)
        .run(_subscribe_all_topics(spark, data_dir))
        .read()
    )


def record_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table for the detail view, keeping the first record received for each ID."""
    return export_record_details(
        read_table(spark, data_dir, "feed_records"),
        work_folder(spark, "record-details"),
    )


def sentiment_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sentiment map: one point per one-degree grid cell, with its share of positive records."""
    return export_sentiment_map(
        read_table(spark, data_dir, "feed_records"), work_folder(spark, "map")
    ).drop("point")


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post-to-dashboard latency statistics per channel and hour, including an exact median."""
    group_keys = ["channel", "hour_start"]
    hour_start = interval_start("arrived_at", HOUR).alias("hour_start")
    latency_ms = (
        F.unix_millis("arrived_at") - F.unix_millis(parse_date_text(F.col("posted")))
    ).alias("ms")
    latency_df = materialize(
        read_table(spark, data_dir, "feed_records", spread=True).select(
            "channel", hour_start, latency_ms
        )
    )
    hourly_df = latency_df.groupBy(*group_keys).agg(
        F.count("*").alias("record_count"),
        F.count_if(F.col("ms").isNull()).alias("bad_dates"),
        F.min("ms").alias("min_ms"),
        F.max("ms").alias("max_ms"),
        F.avg("ms").alias("mean_ms"),
        F.count_if(F.col("ms") > 60_000).alias("over_minute"),
    )
    return hourly_df.join(
        exact_quantiles(latency_df, group_keys, "ms", [50]), group_keys
    ).selectExpr(
        *group_keys,
        "record_count",
        "bad_dates",
        "min_ms",
        "max_ms",
        "mean_ms",
        "quantiles[0] AS median_ms",
        "over_minute",
    )


def method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of the three predicted polarities among posts scored on both channels."""
    record_id = F.col("record_id")
    offset = F.col("msg_offset")
    is_sentiment = (F.col("channel") == SENTIMENT_CHANNEL) & record_id.isNotNull()
    is_deep = (F.col("channel") == DEEP_CHANNEL) & record_id.startswith(DEEP_TAG)
    polarity_filters = {
        "nlp_polarity": is_sentiment,
        "nb_polarity": is_sentiment,
        "dl_polarity": is_deep,
    }
    # A single aggregation picks each post's first record on each channel and combines them, avoiding a join.
    posts_df = (
        read_table(spark, data_dir, "feed_records")
        .filter(is_sentiment | is_deep)
        .groupBy(F.when(is_deep, strip_id_tag(record_id)).otherwise(record_id))
        .agg(
            *(
                F.min_by(name, F.when(condition, offset)).alias(name)
                for name, condition in polarity_filters.items()
            )
        )
    )
    fully_scored_df = posts_df.filter(
        " AND ".join(f"{name} BETWEEN -1 AND 1" for name in polarity_filters)
    )
    combinations_df = fully_scored_df.groupBy(*polarity_filters).agg(
        F.count("*").alias("post_count")
    )
    shares_df = combinations_df.withColumn("post_share", share_of_total("post_count"))
    return shares_df.withColumn("majority", majority(*map(F.col, polarity_filters)))
