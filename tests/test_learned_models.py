"""Tests for the word-vector and parse-tree models. Accuracy is evaluated on held-out rows; other checks are exact."""

import pytest
from pyspark.sql import functions as F

from moodline.jobs.exports import export_daily_scores, read_daily_scores
from moodline.models.pooled import PooledModel
from moodline.models.recurrent import RecurrentModel
from moodline.models.saved import load_review_model
from moodline.models.trees import TreeModel
from moodline.operators.sentences import with_sentences
from moodline.plans import inputs, reviews, scoring
from moodline.plans.reviews_sql import REVIEW_MINIBATCHES
from moodline.plans.scoring_sql import (
    THREE_METHOD_FIXED_COLUMNS,
    VECTOR_SENTIMENT_FIXED_COLUMNS,
)
from moodline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    group_rows,
    select_columns,
    collect_rows,
    run_duckdb_query,
)

QUERIES = (
    reviews.review_model_train_job,
    reviews.review_model_comparison,
    reviews.review_threshold_sweep,
    scoring.stream_vector_sentiment_job,
    scoring.stream_recurrent_sentiment_job,
    reviews.recurrent_review_model,
    scoring.three_method_scores,
    scoring.sentence_model_comparison,
)


def assert_fixed_columns(rows, data_dir, sql):
    expected = run_duckdb_query(data_dir, sql)
    assert_same_rows(select_columns(rows, *expected[0]), expected)


def test_review_model_scores_every_test_review(result, data_dir):
    rows = result(reviews.review_model_train_job, data_dir)
    sql = f"SELECT file_path, label AS actual, known_words FROM ({REVIEW_MINIBATCHES}) WHERE data_set = 'test'"
    assert_fixed_columns(rows, data_dir, sql)
    assert all(
        0 <= row["p_positive"] <= 1
        and (row["predicted"] == 1) == (row["p_positive"] > 0.5)
        for row in rows
    )


def test_review_models_meet_minimum_held_out_accuracy(result, sample_dir):
    rows_by_model = group_rows(
        result(reviews.review_model_comparison, sample_dir), "model_name"
    )
    assert sorted(rows_by_model) == ["pooled", "recurrent"]
    for negative, positive in rows_by_model.values():
        correct = negative["called_negative"] + positive["called_positive"]
        incorrect = negative["called_positive"] + positive["called_negative"]
        assert negative["accuracy_pct"] == pytest.approx(
            100 * correct / (correct + incorrect)
        )
        assert negative["accuracy_pct"] >= 83


def test_threshold_sweep_metrics_match_model_predictions(result, sample_dir):
    predictions = result(reviews.review_model_train_job, sample_dir)
    sweep = result(reviews.review_threshold_sweep, sample_dir)
    assert [row["threshold_pct"] for row in sweep] == list(range(10, 100, 10))
    for row in sweep:
        outcomes = [
            (pred["actual"], pred["p_positive"] > row["threshold_pct"] / 100)
            for pred in predictions
        ]
        tp = outcomes.count((1, True))
        fp = outcomes.count((-1, True))
        fn = outcomes.count((1, False))
        assert (row["true_positives"], row["false_positives"], row["positives"]) == (
            tp,
            fp,
            tp + fn,
        )
        assert row["pos_precision"] == pytest.approx(tp / (tp + fp))
        assert row["pos_recall"] == pytest.approx(tp / (tp + fn))
        assert row["pos_f1"] == pytest.approx(
            2 / (1 / row["pos_precision"] + 1 / row["pos_recall"])
        )
        assert row["accuracy_pct"] == pytest.approx(
            100 - 100 * (fp + fn) / len(outcomes)
        )


@pytest.mark.parametrize("kind", [PooledModel, RecurrentModel])
def test_reloaded_model_with_joined_vectors_matches_original(
    spark, cramped_spark, awkward_dir, folder, kind
):
    def predict(model, session):
        scorer = model.scorer(inputs.load_vectors(session, awkward_dir))
        return collect_rows(
            scorer.predict(inputs.load_reviews(session, awkward_dir), F.col("body"))
        )

    trained = kind.train(
        inputs.load_reviews(spark, awkward_dir), inputs.load_vectors(spark, awkward_dir)
    )
    trained.save(folder)
    assert_same_rows(
        predict(load_review_model(folder), cramped_spark),
        predict(trained, spark),
        tolerance=1e-5,
    )


@pytest.mark.parametrize(
    "query",
    [scoring.stream_vector_sentiment_job, scoring.stream_recurrent_sentiment_job],
)
def test_streaming_deep_learning_scores(result, data_dir, query):
    rows = result(query, data_dir)
    assert_fixed_columns(rows, data_dir, VECTOR_SENTIMENT_FIXED_COLUMNS)
    assert all(
        row["dl_polarity"] == (1 if row["p_positive"] > 0.8 else -1) for row in rows
    )
    for group in group_rows(rows, "text").values():
        assert [row["p_positive"] for row in group] == pytest.approx(
            [group[0]["p_positive"]] * len(group)
        )


def test_served_recurrent_model_beats_majority_baseline_on_held_out_posts(
    spark, sample_dir
):
    posts = (
        inputs.load_labelled(spark, sample_dir)
        .filter("data_set = 'test' AND polarity IN (0, 4)")
        .dropna()
    )
    scored = collect_rows(
        inputs.saved_review_scorer(spark, sample_dir, RecurrentModel).predict(
            posts, F.col("status")
        )
    )
    correct = sum((row["p_positive"] > 0.8) == (row["polarity"] == 4) for row in scored)
    assert correct >= max(
        map(len, group_rows(scored, "polarity").values())
    ) + 0.1 * len(scored)


def test_recurrent_model_scores_every_post(result, data_dir):
    rows = result(reviews.recurrent_review_model, data_dir)
    assert_fixed_columns(
        rows, data_dir, "SELECT msg_offset FROM posts WHERE text IS NOT NULL"
    )
    assert all(
        0 <= row["p_positive"] <= 1 and 0 <= row["known_words"] <= 256 for row in rows
    )


def test_three_method_scores_and_majority_vote(result, data_dir):
    rows = result(scoring.three_method_scores, data_dir)
    assert_fixed_columns(rows, data_dir, THREE_METHOD_FIXED_COLUMNS)
    for row in rows:
        votes = [row["nlp_polarity"], row["nb_polarity"], row["dl_polarity"]]
        assert row["dl_polarity"] == (1 if row["p_positive"] > 0.8 else -1)
        assert row["majority"] == next(
            (vote for vote in votes if votes.count(vote) > 1), None
        )


def test_rescoring_overwrites_only_affected_date_partitions(spark, awkward_dir, folder):
    tokenizer = inputs.load_tokenizer(spark, awkward_dir)
    posts = read_table(spark, awkward_dir, "posts")
    lexicon = inputs.load_lexicon(spark, awkward_dir)
    bayes = inputs.saved_bayes_model(spark, awkward_dir, tokenizer)

    def rescore(df, intercept):
        constant_scorer = PooledModel([0.0] * 300, intercept).scorer(
            inputs.load_vectors(spark, awkward_dir)
        )
        export_daily_scores(df, lexicon, tokenizer, bayes, constant_scorer, folder)
        return collect_rows(
            read_daily_scores(folder).selectExpr(
                "post_id", "string(post_day) AS day", "dl_polarity"
            )
        )

    before = rescore(posts, intercept=-9.0)
    after = rescore(
        posts.filter(
            "created_at BETWEEN '2024-03-10 00:00:00Z' AND '2024-03-10 23:59:59Z'"
        ),
        intercept=9.0,
    )
    assert {"2024-03-09", "2024-03-10"} <= {row["day"] for row in before}
    assert_same_rows(
        after,
        [
            row | {"dl_polarity": 1 if row["day"] == "2024-03-10" else -1}
            for row in before
        ],
    )


def test_tree_model_is_at_least_as_accurate_as_lexicon_on_held_out_posts(
    result, sample_dir
):
    rows = result(scoring.sentence_model_comparison, sample_dir)
    accuracy = {row["model_name"]: row["accuracy_pct"] for row in rows}
    assert accuracy["parse_tree"] >= accuracy["lexicon"] > 50


def test_sentence_class_is_independent_of_surrounding_text(
    spark, cramped_spark, awkward_dir
):
    posts = read_table(spark, awkward_dir, "posts")
    lexicon = inputs.load_lexicon(spark, awkward_dir)
    vectors = inputs.load_vectors(spark, awkward_dir)
    examples = (
        with_sentences(posts, F.col("text"), lexicon)
        .select(F.inline("sentences"))
        .distinct()
    )
    synthetic_words = spark.range(25_000).select(
        F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    )
    long_stop_list = read_table(spark, awkward_dir, "stop_words").union(synthetic_words)
    model = TreeModel.train(
        examples.withColumn("example_id", F.col("sentence")), vectors, long_stop_list
    )

    in_context_df = with_sentences(posts, F.col("text"), model.scorer(vectors)).select(
        F.inline("sentences")
    )
    expected = collect_rows(
        in_context_df.select("sentence", "sentence_class").distinct()
    )
    isolated_df = cramped_spark.createDataFrame(
        [([row["sentence"]],) for row in expected], "sentences array<string>"
    )
    classified = model.scorer(inputs.load_vectors(cramped_spark, awkward_dir)).classify(
        isolated_df
    )
    assert_same_rows(
        collect_rows(
            classified.selectExpr("sentences[0] sentence", "classes[0] sentence_class")
        ),
        expected,
    )
