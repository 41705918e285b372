"""Audience queries: languages, follower counts, locations and author profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.functions.audience import (
    FOLLOWER_BUCKETS,
    LANGUAGE_GROUPS,
    follower_level,
    language_group,
)
from moodline.functions.clock import HOUR, interval_start
from moodline.functions.messages import follower_counts_line, language_counts_json
from moodline.operators.count_windows import CountWindows, category_no
from moodline.operators.histogram import histogram
from moodline.operators.ordering import (
    DENSE_POSITION_BITS,
    running_totals,
    share_of_total,
)
from moodline.operators.parsing import extract_locations
from moodline.plans.inputs import topic_in, work_folder
from moodline.sources.scratch import materialize
from moodline.sources.tables import read_table, stream_table
from moodline.streaming.statistics import (
    AuthorProfilesJob,
    PostingTimeLanguagesJob,
    StatisticsJob,
)

FOLLOWER_PERCENTS = (25, 50, 75, 90, 99)
# These give a 0.05% rank error for quantiles and a 0.8% standard error for distinct counts.
QUANTILE_ACCURACY = 2_000
SKETCH_BITS = 14

_WINDOW_BOUNDS = ("window_no", "first_offset", "last_offset")


def _posts_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "posts").filter(F.col("lang").isNotNull())
    return posts.withColumn("lang_group", language_group(F.col("lang")))


def _posts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    followers = F.col("author.followers_count")
    posts = read_table(spark, data_dir, "posts").filter(followers.isNotNull())
    return posts.withColumn("follower_level", follower_level(followers))


def _post_and_author_counts(posts: DataFrame, key: str) -> DataFrame:
    return posts.groupBy(key).agg(
        F.count("*").alias("post_count"),
        F.count_distinct("author_id").alias("author_count"),
    )


def language_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and distinct authors per language group, with each group's share of posts."""
    totals = _post_and_author_counts(_posts_by_language(spark, data_dir), "lang_group")
    return totals.withColumn("post_share", share_of_total("post_count"))


def follower_level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and distinct authors in each of the eight follower buckets, including empty buckets."""
    buckets = spark.tvf.posexplode(F.lit(list(FOLLOWER_BUCKETS))).toDF(
        "place", "follower_level"
    )
    totals = _post_and_author_counts(_posts_by_level(spark, data_dir), "follower_level")
    return (
        buckets.selectExpr("follower_level", "place + 1 AS level_no")
        .join(totals, "follower_level", "left")
        .fillna(0)
    )


def post_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's coordinates, falling back to the centre of its place's bounding box."""
    posts = extract_locations(read_table(spark, data_dir, "posts"))
    return posts.select("msg_offset", "origin", "latitude", "longitude", "epoch_ms")


def language_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return language counts as a JSON object for each 100-post window, sliding by 80 posts."""
    posts = _posts_by_language(spark, data_dir).filter(
        "created_at IS NOT NULL AND text IS NOT NULL"
    )
    events = posts.select(
        "msg_offset", "arrived_at", category_no(F.col("lang_group"), LANGUAGE_GROUPS)
    )
    windows = CountWindows(len(LANGUAGE_GROUPS)).complete(events)
    counts = language_counts_json(F.col("counts")).alias("counts_json")
    return windows.select(
        *_WINDOW_BOUNDS, F.col("row_count").alias("post_count"), counts
    )


def follower_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight follower bucket counts as a delimited line for each 100-post window, sliding by 80 posts."""
    posts = _posts_by_level(spark, data_dir).filter(
        "created_at IS NOT NULL AND text IS NOT NULL"
    )
    events = posts.select(
        "msg_offset",
        "arrived_at",
        category_no(F.col("follower_level"), FOLLOWER_BUCKETS),
    )
    windows = CountWindows(len(FOLLOWER_BUCKETS)).complete(events)
    counts = follower_counts_line(F.col("counts")).alias("counts_line")
    return windows.select(
        *_WINDOW_BOUNDS, F.col("row_count").alias("post_count"), counts
    )


def follower_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of authors' latest follower counts using Scott's rule, with cumulative shares."""
    followers = F.col("author.followers_count")
    posts = read_table(spark, data_dir, "posts").filter(
        F.col("author_id").isNotNull() & (followers >= 0)
    )
    authors = posts.groupBy("author_id").agg(
        F.max_by(followers, "msg_offset").alias("followers")
    )
    follower_counts = materialize(
        authors.select(F.lit("authors").alias("subject"), "followers")
    )
    bins = materialize(histogram(follower_counts, ["subject"], "followers", ["scott"]))
    cumulative = running_totals(
        bins, [], "bin_no", {"so_far": F.col("value_count")}, DENSE_POSITION_BITS
    )
    share = (F.col("so_far") / F.col("group_total.so_far")).alias("cumulative_share")
    return cumulative.select(
        "bin_no", "x0", "x1", F.col("value_count").alias("author_count"), share
    )


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate follower-count quantiles per language group and overall, using mergeable sketches."""
    posts = (
        _posts_by_language(spark, data_dir)
        .select("lang_group", "author.followers_count")
        .dropna()
    )
    quantiles = F.percentile_approx(
        "followers_count", [pct / 100 for pct in FOLLOWER_PERCENTS], QUANTILE_ACCURACY
    )
    rollup = posts.rollup("lang_group").agg(
        F.count("*").alias("post_count"), quantiles.alias("followers")
    )
    quantile_pairs = F.inline(
        F.arrays_zip(F.lit(list(FOLLOWER_PERCENTS)).alias("pct"), "followers")
    )
    exploded = rollup.fillna({"lang_group": "all"}).select(
        "lang_group", "post_count", quantile_pairs
    )
    return exploded.select("lang_group", "pct", "post_count", "followers")


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct authors per language group, using HyperLogLog sketches."""
    posts = _posts_by_language(spark, data_dir).filter(F.col("author_id").isNotNull())
    hourly = posts.groupBy(
        "lang_group", interval_start("arrived_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("post_count"),
        F.hll_sketch_agg("author_id", SKETCH_BITS).alias("authors"),
    )
    cumulative = F.hll_union_agg("authors").over(
        Window.partitionBy("lang_group").orderBy("hour_start")
    )
    estimates = {
        "hour_authors": F.hll_sketch_estimate("authors"),
        "authors_so_far": F.hll_sketch_estimate(cumulative),
    }
    return hourly.withColumns(estimates).drop("authors")


def stream_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics job on the raw topic and return all messages from its three output topics."""
    output_dir = work_folder(spark, "statistics")
    geo, lang, followers = (
        topic_in(output_dir, name) for name in ("geo", "lang", "fans")
    )
    StatisticsJob(output_dir, geo, lang, followers).run(
        stream_table(spark, data_dir, "raw_posts", spread=True, in_order=True)
    )
    fields = F.from_csv(
        "payload", "latitude double, longitude double, epoch_ms bigint", {"sep": "|"}
    )
    locations = geo.read().select("topic", "msg_offset", F.inline(F.array(fields)))
    windows = (
        lang.read()
        .unionByName(followers.read())
        .select("topic", "msg_offset", F.col("payload").alias("counts"))
    )
    return windows.unionByName(locations, allowMissingColumns=True)


def stream_event_time_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all posts and count them by language in sliding event-time windows, dropping late posts."""
    return (
        PostingTimeLanguagesJob(work_folder(spark, "languages"))
        .run(stream_table(spark, data_dir, "posts"))
        .read()
    )


def stream_author_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all posts and upsert each author's latest profile."""
    return (
        AuthorProfilesJob(work_folder(spark, "authors"))
        .run(stream_table(spark, data_dir, "posts"))
        .read()
    )
