"""Tests for the Naive Bayes model: parity with Spark ML, persistence, incremental updates and reporting."""

import json
from collections import Counter

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from moodline.functions.terms import NUM_FEATURES
from moodline.jobs.exports import export_term_vectors, read_term_vectors
from moodline.jobs.training import (
    update_bayes_model,
    train_and_validate_bayes,
    train_bayes,
)
from moodline.models.bayes import BayesModel
from moodline.operators.tokens import Tokenizer
from moodline.plans import sentiment
from moodline.plans.sentiment_sql import CLEAN_TOKENS
from moodline.sources.stored import VersionedOutput
from moodline.sources.text_files import read_tab_separated
from tests.support import assert_same_rows, group_rows, collect_rows, run_duckdb_query

# Synthetic test posts.
LABELLED_ROWS = [
    (1, 4, "what a fine day", "train"),
    (2, 4, "fine fine film", "train"),
    (3, 0, "a dull film", "train"),
    (4, 2, "", "train"),
    (5, 3, "an unknown label", "train"),
    (6, 0, None, "train"),
    (7, 4, 'fine\t"new"\n film', "test"),
    (8, 4, "dull dull", "test"),
]
INCOMING_CSV_LINES = [
    (1, '"2","9","","","","a new day"'),
    (2, "polarity,id,date,query,user,text"),
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark.createDataFrame([("a",)], "word string"))


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(
        LABELLED_ROWS, "post_id long, polarity int, status string, data_set string"
    )


def test_scores_match_spark_naive_bayes_on_hashed_vectors(labelled, tokenizer, folder):
    posts_df = labelled.withColumnsRenamed({"post_id": "msg_offset", "status": "text"})
    export_term_vectors(posts_df, tokenizer, folder / "vectors")
    vectors_df = read_term_vectors(folder / "vectors").join(
        posts_df.filter("polarity <> 3"), "msg_offset"
    )
    reference_model = NaiveBayes().fit(
        vectors_df.filter("data_set = 'train'").withColumn(
            "label", F.col("polarity") / 2
        )
    )

    model = train_bayes(labelled, tokenizer, folder / "model")
    actual = {
        row.msg_offset: row
        for row in model.predict(tokenizer.tokenize(posts_df, F.col("text"))).collect()
    }
    expected = reference_model.transform(vectors_df).collect()
    assert len(expected) == 6
    for row in expected:
        assert row.features.size == NUM_FEATURES
        assert actual[row.msg_offset].label == 2 * row.prediction
        assert actual[row.msg_offset].log_score == pytest.approx(max(row.rawPrediction))


def test_training_appends_predictions_and_overwrites_report(
    spark, labelled, tokenizer, folder
):
    train_and_validate_bayes(
        labelled.filter("post_id < 8"), tokenizer, folder / "model", folder
    )
    train_and_validate_bayes(labelled, tokenizer, folder / "model", folder)
    predictions_df = read_tab_separated(
        spark, (folder / "predictions").path, "Actual int, Predicted int, Text string"
    )
    assert Counter(map(tuple, predictions_df.collect())) == {
        (4, 4, 'fine\t"new" film'): 2,
        (4, 0, "dull dull"): 1,
    }
    assert (folder / "predictions").glob("*.csv.gz")
    assert json.loads((folder / "accuracy.json").read_bytes())["accuracy_pct"] == 50
    assert {
        row.post_id for row in VersionedOutput(folder / "unusable").read().collect()
    } == {5, 6}


def test_incremental_update_is_idempotent_and_matches_retraining(
    spark, labelled, tokenizer, folder
):
    lines_df = spark.createDataFrame(
        INCOMING_CSV_LINES, "line_id long, csv_line string"
    )
    train_bayes(labelled, tokenizer, folder / "model")
    for _ in range(2):
        update_bayes_model(lines_df, tokenizer, folder / "model", folder)
    combined_df = labelled.union(
        spark.createDataFrame([(9, 2, "a new day", "train")], labelled.schema)
    )
    retrained = train_bayes(combined_df, tokenizer, folder / "retrained")
    assert_same_rows(
        collect_rows(BayesModel.load(folder / "model").table()),
        collect_rows(retrained.table()),
    )
    assert [
        row.verdict for row in VersionedOutput(folder / "quarantine").read().collect()
    ] == ["bad_label"]


def test_empty_training_set_warns_and_predicts_null_labels(
    labelled, tokenizer, folder, caplog
):
    model = train_bayes(labelled.filter("data_set = 'test'"), tokenizer, folder)
    predictions_df = model.predict(tokenizer.tokenize(labelled, F.col("status")))
    assert [row.label for row in predictions_df.collect()] == [None] * len(
        LABELLED_ROWS
    )
    assert "no usable training row" in caplog.text


def test_failed_save_preserves_previous_model(labelled, tokenizer, folder):
    model = train_bayes(labelled, tokenizer, folder)
    failing_df = model.counts.filter(F.assert_true(F.col("token") != "film").isNull())
    with pytest.raises(Exception, match="is not true"):
        model.merge(failing_df, "second").save(folder, replacing=model)
    assert_same_rows(
        collect_rows(BayesModel.load(folder).table()), collect_rows(model.table())
    )


def test_rejects_update_based_on_stale_version(labelled, tokenizer, folder):
    model = train_bayes(labelled, tokenizer, folder)
    model.merge(model.counts, "quick").save(folder, replacing=model)
    with pytest.raises(FileExistsError):
        model.merge(model.counts, "slow").save(folder, replacing=model)


def test_hashed_frequencies_count_all_tokens_with_few_collisions(spark, data_dir):
    rows = collect_rows(sentiment.hashed_term_frequencies(spark, data_dir))
    expected_counts = Counter(
        (row["msg_offset"], token)
        for row in run_duckdb_query(data_dir, CLEAN_TOKENS)
        for token in row["tokens"]
    )
    assert len(rows) == len(expected_counts)
    assert {
        (row["msg_offset"], row["token"]): row["occurrences"] for row in rows
    } == expected_counts
    for bucket_rows in group_rows(rows, "msg_offset", "slot_no").values():
        assert {row["slot_value"] for row in bucket_rows} == {
            sum(row["occurrences"] for row in bucket_rows)
        }
    tokens = group_rows(rows, "token")
    buckets = group_rows(rows, "slot_no")
    assert len(group_rows(rows, "token", "slot_no")) == len(tokens)
    assert (
        len(buckets) > 0.98 * len(tokens)
        and 0 <= min(buckets)
        and max(buckets) < NUM_FEATURES
    )
