"""Ingestion queries that collect, parse, validate and archive raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.audience import is_english
from moodline.functions.geo import POINT_PATH, RINGS_PATH, point_location, post_location
from moodline.functions.text import is_blank, trim_whitespace
from moodline.jobs.ingest import (
    accept_clean_batches,
    ingest_labelled_lines,
    ingest_reviews,
    quarantine_messages,
)
from moodline.operators.json_shapes import discover_fields
from moodline.operators.layout import evaluate_once
from moodline.operators.parsing import parse_messages, filter_valid_posts
from moodline.plans.inputs import topic_in, work_folder
from moodline.sources.tables import LABELLED_COLUMNS, read_table, stream_table
from moodline.streaming.intake import (
    ArchiveJob,
    CollectorJob,
    DeduplicatePostsJob,
    RawArchiveJob,
)
from moodline.streaming.scoring import MIN_DEEP_TEXT_LENGTH

_FLAT_AUTHOR = (
    "author.screen_name",
    "author.lang AS author_lang",
    "author.followers_count",
    "author.profile_image_url AS image",
)


def _read_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_posts", spread=True)


def collect_tracked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector and return the messages that mention a tracked keyword, with the matched keywords."""
    output_dir = work_folder(spark, "collector")
    job = CollectorJob(output_dir, topic_in(output_dir, "raw")).run(
        stream_table(spark, data_dir, "raw_posts", spread=True)
    )
    return job.read().select("msg_offset", "keywords", "payload")


def archive_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all posts into the JSON archive and read them back with nested fields flattened."""
    posts_df = stream_table(spark, data_dir, "posts", spread=True)
    archived_df = ArchiveJob(work_folder(spark, "archive")).run(posts_df).read()
    scalar_cols = (
        "msg_offset",
        "arrived_at",
        "post_id",
        "author_id",
        "created_at",
        "text",
        "lang",
    )
    return archived_df.selectExpr(
        *scalar_cols,
        *_FLAT_AUTHOR,
        f"{POINT_PATH} AS point_values",
        f"{RINGS_PATH} AS rings",
    )


def archive_raw_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the full raw topic and read back every message, extracting fields that the other jobs drop."""
    job = RawArchiveJob(work_folder(spark, "raw-archive")).run(
        stream_table(spark, data_dir, "raw_posts", spread=True)
    )
    return job.read_fields(
        {
            "client": ("source", "string"),
            "verified": ("user.verified", "boolean"),
            "place_name": ("place.name", "string"),
            "repost_text": ("reposted_status.text", "string"),
            "repost_author": ("reposted_status.user.screen_name", "string"),
            "hashtags": ("entities.hashtags[].text", "string"),
        }
    )


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic and deduplicate by post ID, keeping the first valid message."""
    job = DeduplicatePostsJob(work_folder(spark, "first-deliveries"))
    return job.run(
        stream_table(spark, data_dir, "raw_posts", spread=True, in_order=True)
    ).read()


def post_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw messages and return the valid posts as typed columns."""
    posts_df = filter_valid_posts(parse_messages(_read_raw_posts(spark, data_dir)))
    return evaluate_once(posts_df, "point", point_location()).selectExpr(
        "msg_offset",
        "post_id",
        "created_at",
        "text",
        "lang",
        *_FLAT_AUTHOR,
        "point.longitude",
        "point.latitude",
    )


def post_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw messages that are not valid posts, each with its rejection reason."""
    return quarantine_messages(
        _read_raw_posts(spark, data_dir), work_folder(spark, "dead-letters")
    )


def post_parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept only the 15-second batches with no malformed messages, and report the status of each batch."""
    return accept_clean_batches(
        _read_raw_posts(spark, data_dir), work_folder(spark, "strict-batches")
    ).drop("batch_start")


def json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON field path in the raw messages, with its types and occurrence counts."""
    return discover_fields(_read_raw_posts(spark, data_dir))


def consumer_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw messages that match each downstream consumer filter, in a single pass."""
    payload = F.col("payload")
    is_post = F.col("reason").isNull()
    filters = {
        "all": F.lit(True),
        "not_empty": payload != "",
        "not_blank": ~is_blank(payload),
        "over_5": F.length(trim_whitespace(payload)) > 5,
        "post": is_post,
        "text_5": is_post & (F.length("text") >= MIN_DEEP_TEXT_LENGTH),
        "english": is_post & is_english(),
        "english_point": is_post & is_english() & (F.col("location.origin") == "point"),
        "located": is_post & F.col("location").isNotNull(),
        "has_lang": is_post & F.col("lang").isNotNull(),
        "has_user": is_post & F.col("author").isNotNull(),
    }
    parsed_df = parse_messages(_read_raw_posts(spark, data_dir))
    counts_df = evaluate_once(parsed_df, "location", post_location()).agg(
        F.count("*").alias("total"),
        *(F.count_if(condition).alias(name) for name, condition in filters.items()),
    )
    funnel_df = counts_df.unpivot("total", list(filters), "filter_name", "passed")
    return funnel_df.select(
        "filter_name", "passed", F.try_divide("passed", "total").alias("passed_share")
    )


def label_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV lines of labelled posts, with a validation status for each line and typed columns for valid ones."""
    lines_df = read_table(spark, data_dir, "label_csv_lines", spread=True)
    parsed_df = ingest_labelled_lines(lines_df, work_folder(spark, "labelled-lines"))
    return parsed_df.select("line_id", "verdict", *LABELLED_COLUMNS)


def review_corpus_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load review files into a table, deriving the dataset split and label from each file path."""
    return ingest_reviews(
        read_table(spark, data_dir, "review_files"), work_folder(spark, "review-corpus")
    )
