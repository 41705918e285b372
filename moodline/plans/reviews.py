"""Queries on word vectors and the review models that use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.audience import language_group
from moodline.functions.polarity import REVIEW_LABELS, polarity_of_probability
from moodline.functions.text import vector_words
from moodline.jobs.training import evaluate_review_model, predict_test_reviews
from moodline.models.evaluation import accuracy_pct, confusion_matrix, threshold_sweep
from moodline.models.pooled import PooledModel
from moodline.models.recurrent import RecurrentModel
from moodline.operators.layout import evaluate_once
from moodline.operators.sequences import (
    interleave_labels,
    sequence_steps,
    with_minibatches,
)
from moodline.operators.statistics import column_statistics
from moodline.operators.word_table import SEQUENCE_LENGTH
from moodline.plans.inputs import (
    load_reviews,
    load_vectors,
    posts_with_text,
    saved_review_scorer,
    work_folder,
)
from moodline.sources.scratch import materialize


def review_token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each of a review's first 256 in-vocabulary words, with its vector."""
    return sequence_steps(
        load_reviews(spark, data_dir),
        "file_path",
        F.col("body"),
        load_vectors(spark, data_dir),
    )


def review_mean_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean vector of each review's first 256 in-vocabulary words."""
    pooled = load_vectors(spark, data_dir).mean_vectors(
        load_reviews(spark, data_dir), vector_words(F.col("body"))
    )
    return pooled.select("file_path", "data_set", "label", "known_words", "mean_vec")


def review_minibatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign reviews to padded minibatches of 64, in training order with alternating labels."""
    words = vector_words(F.col("body"))
    in_vocab = load_vectors(spark, data_dir).known_words(
        load_reviews(spark, data_dir), words, SEQUENCE_LENGTH
    )
    lengths = materialize(
        in_vocab.select(
            "file_path", "data_set", "label", F.size("known").alias("known_words")
        )
    )
    return with_minibatches(interleave_labels(lengths)).select(
        "file_path",
        "data_set",
        "label",
        "example_no",
        "batch_no",
        "known_words",
        "padded_length",
        "label_step",
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word vectors' vocabulary coverage for each language group."""
    posts = (
        posts_with_text(spark, data_dir)
        .select(language_group(F.col("lang")).alias("lang_group"), "text")
        .dropna()
    )
    tokenized = evaluate_once(posts, "words", vector_words(F.col("text")))
    with_known_words = load_vectors(spark, data_dir).known_words(
        tokenized, F.col("words")
    )
    word_counts = with_known_words.selectExpr(
        "lang_group",
        "size(words) AS words",
        "size(known) AS known",
        "array_except(words, known) AS unknown",
    )
    # Exploding repeats a post for each out-of-vocabulary word, so count it on its first row only.
    exploded = word_counts.select(
        "lang_group",
        "words",
        "known",
        F.posexplode_outer("unknown").alias("place", "word"),
    )
    is_first = F.zeroifnull("place") == 0
    totals = exploded.groupBy("lang_group").agg(
        F.count_if(is_first).alias("post_count"),
        F.sum(F.when(is_first, F.col("words"))).alias("word_count"),
        F.sum(F.when(is_first, F.col("known"))).alias("known_count"),
        F.count_distinct("word").alias("unknown_distinct"),
        F.count_if(is_first & (F.col("known") == 0)).alias("blind_posts"),
    )
    return totals.withColumn("coverage", F.try_divide("known_count", "word_count"))


def vector_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean, min and max of each word-vector dimension."""
    return column_statistics(load_vectors(spark, data_dir).entries, "vec")


def review_model_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the word-vector model, and return its prediction for each test review."""
    scorer = saved_review_scorer(spark, data_dir)
    return evaluate_review_model(
        load_reviews(spark, data_dir), scorer, work_folder(spark, "review-evaluation")
    )


def review_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word-vector model's precision, recall and accuracy at thresholds from 10% to 90%."""
    predictions = predict_test_reviews(
        load_reviews(spark, data_dir), saved_review_scorer(spark, data_dir)
    )
    return threshold_sweep(predictions, range(10, 100, 10))


def review_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled and the recurrent model side by side on the test reviews, to choose the one to serve."""

    def evaluate_model(
        name: str, model_cls: type[PooledModel | RecurrentModel]
    ) -> DataFrame:
        predictions = predict_test_reviews(
            load_reviews(spark, data_dir),
            saved_review_scorer(spark, data_dir, model_cls),
        )
        return confusion_matrix(predictions, REVIEW_LABELS).selectExpr(
            f"'{name}' AS model_name",
            "actual",
            "predicted_counts[0] AS called_negative",
            "predicted_counts[1] AS called_positive",
            "label_precision",
            "label_recall",
            "label_f1",
            "accuracy_pct",
        )

    return evaluate_model("pooled", PooledModel).unionByName(
        evaluate_model("recurrent", RecurrentModel)
    )


def recurrent_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the recurrent network, and score each post at its last in-vocabulary word.

    ``polarity`` is the more probable class; ``review_accuracy_pct`` is the model's accuracy on the
    test reviews.
    """
    scorer = saved_review_scorer(spark, data_dir, RecurrentModel)
    accuracy = (
        predict_test_reviews(load_reviews(spark, data_dir), scorer)
        .agg(accuracy_pct())
        .first()[0]
    )
    return scorer.predict(posts_with_text(spark, data_dir), F.col("text")).select(
        "msg_offset",
        "known_words",
        "p_positive",
        polarity_of_probability(F.col("p_positive"), threshold=0.5).alias("polarity"),
        F.lit(accuracy).alias("review_accuracy_pct"),
    )
