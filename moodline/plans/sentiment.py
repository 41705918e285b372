"""Queries on the terms and sentiment of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.functions.audience import follower_level, is_english, language_group
from moodline.functions.clock import HOUR, MINUTE, interval_index, interval_start
from moodline.functions.polarity import SENTIMENT_POLARITIES, sentiment_counts
from moodline.functions.text import keywords_in
from moodline.jobs.exports import export_term_vectors
from moodline.operators.layout import evaluate_once
from moodline.operators.ordering import (
    first_per_key,
    running_totals_in_order,
    top_n_per_key,
    with_lag,
)
from moodline.operators.sentences import (
    with_longest_polarity,
    with_sentences,
    with_weighted_polarity,
)
from moodline.plans.inputs import (
    load_lexicon,
    load_tokenizer,
    posts_with_text,
    topic_in,
    work_folder,
)
from moodline.sources.tables import read_table, stream_table
from moodline.streaming.statistics import (
    FrequentTermsJob,
    IntervalMoodJob,
    LanguageMoodJob,
)

TOP_TERMS = 20
RECENT_POSTS = 100


def _with_polarity(posts: DataFrame, data_dir: str) -> DataFrame:
    return with_weighted_polarity(
        posts, F.col("text"), load_lexicon(posts.sparkSession, data_dir)
    )


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each post, removing repost markers, mentions, hashtags, links and stop words."""
    tokenized = load_tokenizer(spark, data_dir).tokenize(
        posts_with_text(spark, data_dir), F.col("text")
    )
    return tokenized.select(
        "msg_offset", "tokens", F.size("tokens").alias("token_count")
    )


def hashed_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sparse term vector per post, and return each token's feature index and value."""
    posts = read_table(spark, data_dir, "posts", spread=True)
    vectors = export_term_vectors(
        posts, load_tokenizer(spark, data_dir), work_folder(spark, "term-vectors")
    )
    slots = vectors.select("msg_offset", F.inline("slots"))
    return slots.withColumn("token", F.explode(F.array_distinct("tokens"))).selectExpr(
        "msg_offset",
        "token",
        "size(tokens) - size(array_remove(tokens, token)) AS occurrences",
        "slot_no",
        "size(tokens) AS slot_value",
    )


def sentence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sentence of each post, with its sentiment class from 0 to 4."""
    posts = with_sentences(
        posts_with_text(spark, data_dir), F.col("text"), load_lexicon(spark, data_dir)
    )
    sentences = posts.select(
        "msg_offset", F.posexplode_outer("sentences").alias("place", "scored")
    ).dropna()
    return sentences.select(
        "msg_offset", (F.col("place") + 1).alias("sentence_no"), "scored.*"
    )


def weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's polarity from its sentence classes, weighted by sentence length."""
    scored = _with_polarity(posts_with_text(spark, data_dir), data_dir)
    return scored.select("msg_offset", "sentence_count", "mean_class", "polarity")


def longest_sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's polarity from its longest sentence."""
    scored = with_longest_polarity(
        posts_with_text(spark, data_dir), F.col("text"), load_lexicon(spark, data_dir)
    )
    return scored.select("msg_offset", "sentence_no", "sentence_class", "polarity")


def top_terms_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent terms in English posts per posting hour and polarity."""
    posts = posts_with_text(spark, data_dir).filter(
        F.col("created_at").isNotNull() & is_english()
    )
    tokenized = load_tokenizer(spark, data_dir).tokenize(
        _with_polarity(posts, data_dir), F.col("text")
    )
    hour_start = interval_start("created_at", HOUR).alias("hour_start")
    # Append each post's distinct tokens so that one aggregation computes both term and document frequency.
    combined_tokens = F.concat("tokens", F.array_distinct("tokens")).alias("both")
    token_arrays = tokenized.select(
        hour_start, "polarity", F.size("tokens").alias("uses"), combined_tokens
    )
    terms = token_arrays.select(
        "*", F.posexplode_outer("both").alias("place", "token")
    ).filter(F.col("token").isNotNull())
    counts = terms.groupBy("hour_start", "polarity", "token").agg(
        F.count_if(F.col("place") < F.col("uses")).alias("occurrences"),
        F.count_if(F.col("place") >= F.col("uses")).alias("post_count"),
    )
    top_terms = top_n_per_key(
        counts,
        ["hour_start", "polarity"],
        [F.desc("occurrences"), "token"],
        TOP_TERMS,
        "rank_no",
    )
    return top_terms.select(
        "hour_start", "polarity", "rank_no", "token", "occurrences", "post_count"
    )


def sentiment_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated posts by sentiment for each tracked keyword and five-minute event-time window."""
    english_text = F.when(is_english() & F.col("created_at").isNotNull(), F.col("text"))
    tagged = evaluate_once(
        read_table(spark, data_dir, "posts", spread=True),
        "keywords",
        keywords_in(english_text),
    )
    # Score only posts with a keyword, and do so before deduplicating to avoid shuffling the text.
    scored = _with_polarity(
        tagged.withColumn("text", F.when(F.size("keywords") > 0, F.col("text"))),
        data_dir,
    )
    deduped = first_per_key(
        scored.select("post_id", "msg_offset", "created_at", "keywords", "polarity"),
        ["post_id"],
    )
    window_start = interval_start("created_at", 5 * MINUTE).alias("window_start")
    mentions = deduped.select(
        F.explode("keywords").alias("keyword"), window_start, "polarity"
    )
    counts = mentions.groupBy("keyword", "window_start").agg(*sentiment_counts())
    running_window = Window.partitionBy("keyword").orderBy("window_start")
    return counts.withColumn(
        "running_net", F.sum(F.col("positive") - F.col("negative")).over(running_window)
    )


def sentiment_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unweighted and reach-weighted sentiment by language and follower bucket, with all subtotals."""
    posts = (
        posts_with_text(spark, data_dir)
        .select("text", "lang", "author.followers_count")
        .dropna()
    )
    followers = F.col("followers_count")
    reach = F.greatest(followers, F.lit(0))
    group_totals = (
        _with_polarity(posts, data_dir)
        .groupBy(
            language_group(F.col("lang")).alias("lang_group"),
            follower_level(followers).alias("follower_level"),
        )
        .agg(
            *sentiment_counts(),
            F.sum(reach).alias("reach"),
            F.sum(reach * F.col("polarity")).alias("signed_reach"),
        )
    )
    # Cube the 72 pre-aggregated groups to avoid expanding every post into four rows.
    totals = group_totals.cube("lang_group", "follower_level").agg(
        *(F.sum(name).alias(name) for name in (*SENTIMENT_POLARITIES, "reach")),
        F.try_divide(F.sum("signed_reach"), F.sum("reach")).alias("reach_mood"),
    )
    return totals.fillna("all", ["lang_group", "follower_level"])


def author_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's running counts and rolling sentiment per post, splitting skewed keys across tasks."""
    scored = _with_polarity(read_table(spark, data_dir, "posts", spread=True), data_dir)
    polarity = F.when(F.col("text").isNotNull(), F.col("polarity")).alias("polarity")
    deduped = first_per_key(
        scored.select("post_id", "msg_offset", "author_id", "created_at", polarity),
        ["post_id"],
    )
    increments = {
        "post_no": F.lit(1),
        "positive_so_far": (F.col("polarity") == 1).cast("int"),
        "negative_so_far": (F.col("polarity") == -1).cast("int"),
    }
    totals = running_totals_in_order(
        deduped.dropna(), ["author_id"], ["created_at", "msg_offset"], increments
    )
    running_net = F.col("positive_so_far") - F.col("negative_so_far")
    rolling_mean = (running_net - F.zeroifnull("earlier_net")) / F.least(
        "post_no", F.lit(RECENT_POSTS)
    )
    trend = with_lag(
        totals, ["author_id"], "post_no", running_net, RECENT_POSTS, "earlier_net"
    )
    return trend.withColumn("recent_mood", rolling_mean).select(
        "post_id",
        "author_id",
        "post_no",
        "polarity",
        "positive_so_far",
        "negative_so_far",
        "recent_mood",
    )


def sentiment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line to each language's mean polarity per minute."""
    posts = _with_polarity(
        posts_with_text(spark, data_dir).filter(F.col("lang").isNotNull()), data_dir
    )
    keys = language_group(F.col("lang")).alias("lang_group"), interval_index(
        "arrived_at", MINUTE
    ).alias("minute")
    minute_means = posts.groupBy(*keys).agg(F.avg("polarity").alias("mood"))
    fits = minute_means.groupBy("lang_group").agg(
        F.count("*").alias("minute_count"),
        F.regr_slope("mood", "minute").alias("gradient"),
        F.avg("mood").alias("mean_mood"),
        F.sum("minute").alias("minute_sum"),
        F.min("minute").alias("first_minute"),
    )
    # The slope is independent of the x origin, so the origin is computed from the nine aggregated rows.
    origin = F.min("first_minute").over(Window.partitionBy())
    mean_minute = (F.col("minute_sum") - origin * F.col("minute_count")) / F.col(
        "minute_count"
    )
    intercept = (F.col("mean_mood") - F.col("gradient") * mean_minute).alias(
        "intercept"
    )
    return fits.select("lang_group", "minute_count", "gradient", intercept).filter(
        "minute_count >= 2"
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all posts through a fixed-size sketch and return the terms with a frequency above 0.1%."""
    job = FrequentTermsJob(
        work_folder(spark, "frequent-terms"), load_tokenizer(spark, data_dir)
    )
    return job.run(stream_table(spark, data_dir, "posts", spread=True)).read()


def stream_batch_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all posts and return volume and English-post sentiment per 15-second arrival window."""
    job = IntervalMoodJob(
        work_folder(spark, "interval-mood"), load_lexicon(spark, data_dir)
    )
    return job.run(stream_table(spark, data_dir, "posts", spread=True)).read()


def stream_keyed_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all posts and return each language's published sentiment per count window (size 100, slide 80)."""
    output_dir = work_folder(spark, "language-mood")
    topic = topic_in(output_dir, "moods")
    job = LanguageMoodJob(output_dir, topic, load_lexicon(spark, data_dir))
    job.run(stream_table(spark, data_dir, "posts", spread=True, in_order=True))
    return topic.read().select(F.inline(F.array(F.from_json("payload", job.DOCUMENT))))
