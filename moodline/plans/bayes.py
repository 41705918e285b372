"""Queries that train, explain, update and evaluate the Naive Bayes model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.functions.polarity import LABELS, polarity_of_label
from moodline.jobs import training
from moodline.models.bayes_tuning import cross_validate
from moodline.models.evaluation import confusion_matrix
from moodline.operators.ordering import top_n_per_key
from moodline.plans.inputs import (
    load_labelled,
    load_tokenizer,
    posts_with_text,
    saved_bayes_model,
    work_folder,
)
from moodline.sources.tables import read_table

TELLING_TERMS = 100
FOLDS = 5
SMOOTHINGS = (0.01, 0.1, 0.5, 1.0, 2.0)


def bayes_train_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return its test set predictions with the overall accuracy."""
    output_dir = work_folder(spark, "bayes-training")
    tokenizer = load_tokenizer(spark, data_dir)
    return training.train_and_validate_bayes(
        load_labelled(spark, data_dir), tokenizer, output_dir / "model", output_dir
    )


def bayes_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model as a readable table with one row per label and token."""
    return saved_bayes_model(spark, data_dir, load_tokenizer(spark, data_dir)).table()


def bayes_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the saved model to score every stored post that has text."""
    tokenizer = load_tokenizer(spark, data_dir)
    tokens = tokenizer.tokenize(posts_with_text(spark, data_dir), F.col("text"))
    scored = saved_bayes_model(spark, data_dir, tokenizer).predict(tokens)
    return scored.select(
        "msg_offset",
        "label",
        polarity_of_label(F.col("label")).alias("polarity"),
        "log_score",
    )


def bayes_discriminative_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 positive and top 100 negative terms, ranked by likelihood ratio."""
    model = saved_bayes_model(spark, data_dir, load_tokenizer(spark, data_dir))
    terms = model.contrast(4, 0).toDF(
        "token", "positive_count", "negative_count", "log_ratio"
    )
    # Long division to 24 decimal places gives an exact ordering of the ratios for counts below a trillion.
    odds = terms.selectExpr(
        "*",
        "CAST(positive_count + 1 AS decimal(19)) AS above",
        "negative_count + 1 AS below",
        "above % below * 1000000000000 AS rest",
        "array(above DIV below, rest DIV below, rest % below * 1000000000000 DIV below) AS negative",
        "transform(negative, digits -> -digits) AS positive",
    )
    unpivoted = odds.unpivot(
        terms.columns, ["positive", "negative"], "side", "odds_against"
    )
    top_terms = top_n_per_key(
        unpivoted, ["side"], ["odds_against", "token"], TELLING_TERMS, "rank_no"
    )
    return top_terms.select("side", "rank_no", *terms.columns)


def bayes_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and per-label precision, recall and F1 on the test set."""
    tokenizer = load_tokenizer(spark, data_dir)
    model = saved_bayes_model(spark, data_dir, tokenizer)
    matrix = confusion_matrix(
        training.predict_test_set(load_labelled(spark, data_dir), tokenizer, model),
        LABELS,
    )
    counts = (
        F.col("predicted_counts")[i].alias(f"predicted_{label}")
        for i, label in enumerate(LABELS)
    )
    return matrix.select(
        "actual", *counts, "label_precision", "label_recall", "label_f1", "accuracy_pct"
    )


def bayes_model_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the labelled CSV batch into the saved model and report the changes per label and token."""
    output_dir = work_folder(spark, "bayes-merge")
    tokenizer = load_tokenizer(spark, data_dir)
    old_model = training.train_bayes(
        load_labelled(spark, data_dir), tokenizer, output_dir / "model"
    )
    csv_lines = read_table(spark, data_dir, "label_csv_lines", spread=True)
    new_model = training.update_bayes_model(
        csv_lines, tokenizer, output_dir / "model", output_dir
    )

    old_counts = old_model.table().select(
        "label", "token", F.col("occurrences").alias("old_count")
    )
    joined = (
        new_model.table()
        .filter("occurrences > 0")
        .join(old_counts, ["label", "token"], "left")
        .fillna({"old_count": 0})
    )
    added_count = F.col("occurrences") - F.col("old_count")
    change_kind = (
        F.when(F.col("old_count") == 0, "inserted")
        .when(added_count == 0, "kept")
        .otherwise("updated")
    )
    return joined.withColumns(
        {"added_count": added_count, "change_kind": change_kind}
    ).select(
        "label",
        "token",
        "old_count",
        "added_count",
        "change_kind",
        "log_prior",
        "log_likelihood",
    )


def bayes_smoothing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the smoothing parameter with five-fold cross-validation. Duplicates of a post share a fold."""
    examples = training.prepare_bayes_examples(
        load_labelled(spark, data_dir), "train", load_tokenizer(spark, data_dir)
    )
    fold_no = F.pmod(F.zeroifnull("post_id"), F.lit(FOLDS)).cast("int")
    cv_results = cross_validate(
        examples.withColumn("fold_no", fold_no), FOLDS, SMOOTHINGS
    )
    totals = cv_results.withColumn(
        "all_hits", F.sum("hits").over(Window.partitionBy("smoothing"))
    )
    best_smoothing = F.first("smoothing").over(
        Window.orderBy(F.desc("all_hits"), "smoothing")
    )
    accuracy = (100 * F.col("hits") / F.col("row_count")).alias("accuracy_pct")
    return totals.select(
        *cv_results.columns,
        accuracy,
        (F.col("smoothing") == best_smoothing).alias("is_best"),
    )
