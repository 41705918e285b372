"""Queries that run the scoring jobs and compare the sentiment methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.arrays import let
from moodline.functions.messages import DEEP_CHANNEL, SENTIMENT_CHANNEL
from moodline.functions.polarity import polarity_of_class, polarity_of_label
from moodline.jobs.exports import export_daily_scores, read_daily_scores
from moodline.models.bayes import is_valid_example
from moodline.models.evaluation import polarity_metrics
from moodline.models.interfaces import ProbabilityScorer
from moodline.models.recurrent import RecurrentModel
from moodline.models.tensor_trees import TensorTreeScorer
from moodline.operators.sentences import (
    longest_sentence,
    mean_class,
    with_sentences,
    with_weighted_polarity,
)
from moodline.plans.inputs import (
    load_labelled,
    load_lexicon,
    load_reviews,
    load_tokenizer,
    posts_with_text,
    saved_bayes_model,
    saved_review_scorer,
    saved_tree_scorer,
    topic_in,
    work_folder,
)
from moodline.sources.files import Location
from moodline.sources.tables import read_table, stream_table
from moodline.streaming.relay import CountingRelayJob, run_scoring_and_relay
from moodline.streaming.scoring import GeoSentimentJob, SentimentJob, VectorSentimentJob

_VERDICTS = ("screen_name", "text", "nlp_polarity", "nb_polarity", "dl_polarity")
_WHERE_AND_WHEN = ("latitude", "longitude", "image", "posted")


def _build_sentiment_job(
    spark: SparkSession, data_dir: str, folder: Location
) -> SentimentJob:
    tokenizer = load_tokenizer(spark, data_dir)
    model = saved_bayes_model(spark, data_dir, tokenizer)
    return SentimentJob(
        folder / "scoring",
        topic_in(folder, "result"),
        load_lexicon(spark, data_dir),
        tokenizer,
        model,
    )


def stream_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main scoring job on the raw topic and return the published records."""
    job = _build_sentiment_job(spark, data_dir, work_folder(spark, "sentiment"))
    records = job.run(stream_table(spark, data_dir, "raw_posts", spread=True)).read()
    return records.select("msg_offset", "post_id", *_VERDICTS, *_WHERE_AND_WHEN)


def stream_geo_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score geotagged English posts by their longest sentence and read back the saved text files."""
    output_dir = work_folder(spark, "geo-sentiment")
    job = GeoSentimentJob(
        output_dir, topic_in(output_dir, "located"), load_lexicon(spark, data_dir)
    )
    records = job.run(stream_table(spark, data_dir, "posts")).read()
    return records.select(
        "msg_offset",
        "post_id",
        "screen_name",
        "text",
        "sentiment",
        "latitude",
        "longitude",
    )


def _deep_records(
    spark: SparkSession, data_dir: str, scorer: ProbabilityScorer
) -> DataFrame:
    output_dir = work_folder(spark, "vector-sentiment")
    job = VectorSentimentJob(output_dir, topic_in(output_dir, DEEP_CHANNEL), scorer)
    records = job.run(stream_table(spark, data_dir, "raw_posts", spread=True)).read()
    return records.select(
        "msg_offset", "record_id", *_VERDICTS, "p_positive", *_WHERE_AND_WHEN
    )


def stream_vector_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word-vector scoring job on the raw topic and return the published records."""
    return _deep_records(spark, data_dir, saved_review_scorer(spark, data_dir))


def stream_recurrent_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts with the order-sensitive recurrent network and return the records sent to ``DEEP_CHANNEL``."""
    return _deep_records(
        spark, data_dir, saved_review_scorer(spark, data_dir, RecurrentModel)
    )


def topic_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, score and relay end to end, and return per-minute dashboard counters and rejected line counts."""
    output_dir = work_folder(spark, "chain")
    relay = CountingRelayJob(
        output_dir / "relay", topic_in(output_dir, SENTIMENT_CHANNEL)
    )
    run_scoring_and_relay(
        stream_table(spark, data_dir, "raw_posts", spread=True),
        _build_sentiment_job(spark, data_dir, output_dir),
        relay,
    )
    return relay.read()


def three_method_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the stored English posts with all three methods and export them to a daily table."""
    output_dir = work_folder(spark, "daily-scores")
    tokenizer = load_tokenizer(spark, data_dir)
    export_daily_scores(
        read_table(spark, data_dir, "posts", spread=True),
        load_lexicon(spark, data_dir),
        tokenizer,
        saved_bayes_model(spark, data_dir, tokenizer),
        saved_review_scorer(spark, data_dir),
        output_dir,
    )
    return read_daily_scores(output_dir)


def method_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both sentence rules and Naive Bayes against human labels on short posts and long reviews."""
    is_test = F.col("data_set") == "test"
    text = F.col("text")
    posts = load_labelled(spark, data_dir).filter(is_test & is_valid_example())
    post_examples = posts.select(
        F.lit("posts"), polarity_of_label(F.col("polarity")), "status"
    )
    review_examples = (
        load_reviews(spark, data_dir)
        .filter(is_test)
        .select(F.lit("reviews"), "label", "body")
    )
    examples = post_examples.union(review_examples).toDF("corpus", "actual", "text")

    tokenizer = load_tokenizer(spark, data_dir)
    bayes_predictions = saved_bayes_model(spark, data_dir, tokenizer).predict(
        tokenizer.tokenize(examples, text)
    )
    methods = {
        "weighted": let(mean_class(), polarity_of_class),
        "longest": let(longest_sentence()["sentence_class"], polarity_of_class),
        "bayes": polarity_of_label(F.col("label")),
    }
    scored = with_sentences(
        bayes_predictions, text, load_lexicon(spark, data_dir)
    ).withColumns(methods)
    predictions = scored.unpivot(
        ["corpus", "actual"], list(methods), "method_name", "predicted"
    )
    return predictions.groupBy("corpus", "method_name").agg(*polarity_metrics())


def parse_tree_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each post's sentences from 0 to 4 with the pre-trained parse-tree model in ``data_dir``."""
    return TensorTreeScorer(spark, data_dir).score_sentences(
        posts_with_text(spark, data_dir)
    )


def sentence_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the lexicon and the lexicon-supervised and pre-trained tree models on human-labelled test posts."""
    posts = load_labelled(spark, data_dir).filter(
        (F.col("data_set") == "test") & is_valid_example()
    )
    scored = posts.select(
        polarity_of_label(F.col("polarity")).alias("actual"), "status"
    )
    lexicon = load_lexicon(spark, data_dir)
    scorers = {
        "lexicon": lexicon,
        "parse_tree": saved_tree_scorer(spark, data_dir, lexicon),
        "pretrained_tree": TensorTreeScorer(spark, data_dir),
    }
    for name, scorer in scorers.items():
        scored = with_weighted_polarity(scored, F.col("status"), scorer, name)
    predictions = scored.unpivot("actual", list(scorers), "model_name", "predicted")
    return predictions.groupBy("model_name").agg(*polarity_metrics())
