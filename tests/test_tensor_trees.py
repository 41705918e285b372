"""Validate the pre-trained parse-tree model against a recursive reference implementation."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodline.models.tensor_trees import TensorTreeScorer
from moodline.operators.sentences import with_longest_polarity, with_weighted_polarity
from moodline.plans import scoring
from moodline.plans.sentiment_sql import SENTENCE_SCORES
from moodline.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)


def make_recursive_scorer(data_dir):
    vocab = {
        row["word"]: (row["split_rank"], np.array(row["vec"]))
        for row in read_table_rows(data_dir, "tree_words")
    }
    units = sorted(
        read_table_rows(data_dir, "tree_units"), key=lambda row: row["unit_no"]
    )
    classes = sorted(
        read_table_rows(data_dir, "tree_classes"), key=lambda row: row["class_no"]
    )
    bias, weights, pair_weights = (
        np.array([unit[name] for unit in units])
        for name in ("bias", "weights", "pair_weights")
    )

    def encode_span(span):
        if len(span) < 2:
            return span[0][1] if span else np.zeros(16)
        split_index = max(range(1, len(span)), key=lambda i: span[i][0])
        children = np.concatenate(
            [encode_span(span[:split_index]), encode_span(span[split_index:])]
        )
        return np.tanh(bias + weights @ children + pair_weights @ children @ children)

    def score_sentence(sentence):
        tokens = [word.lower() for word in re.findall("[A-Za-z]+", sentence)]
        root_vector = encode_span(
            [vocab.get(word, (0, np.zeros(16))) for word in tokens]
        )
        exp_logits = np.exp(
            [row["bias"] + row["weights"] @ root_vector for row in classes]
        )
        return {
            "known_words": sum(word in vocab for word in tokens),
            "sentence_class": int(exp_logits.argmax()),
            "confidence": float(exp_logits.max() / exp_logits.sum()),
            "polarity": [0, -1, 0, 1, 1][exp_logits.argmax()],
        }

    return score_sentence


def test_scores_all_sentences_using_only_posts_and_model_tables(
    spark, data_dir, tmp_path
):
    for name in ("posts", "tree_words", "tree_units", "tree_classes"):
        (tmp_path / f"{name}.parquet").symlink_to(table_path(data_dir, name))
    reference_scorer = make_recursive_scorer(data_dir)
    sentences = run_duckdb_query(
        data_dir, f"SELECT msg_offset, sentence_no, sentence FROM ({SENTENCE_SCORES})"
    )
    expected = [row | reference_scorer(row["sentence"]) for row in sentences]
    assert_same_rows(
        collect_rows(scoring.parse_tree_sentiment(spark, str(tmp_path))), expected
    )


def test_supports_longest_and_weighted_polarity_with_deep_trees(spark, sample_dir):
    reference_scorer = make_recursive_scorer(sample_dir)
    scorer = TensorTreeScorer(spark, sample_dir)
    long_sentence = " ".join(
        row["word"] for row in read_table_rows(sample_dir, "tree_words")[:40]
    )
    posts_df = spark.createDataFrame(
        [(1, f"42! {long_sentence}"), (2, None), (3, "qqq " * 5_000)],
        "id int, text string",
    )
    longest_rows = collect_rows(
        with_longest_polarity(posts_df, F.col("text"), scorer).orderBy("id")
    )
    weighted_rows = collect_rows(
        with_weighted_polarity(posts_df, F.col("text"), scorer).orderBy("id")
    )
    assert [row["sentence_no"] for row in longest_rows] == [2, None, 1]
    assert (
        longest_rows[0]["sentence_class"]
        == reference_scorer(long_sentence)["sentence_class"]
    )
    classes = [
        reference_scorer(sentence)["sentence_class"]
        for sentence in ("42!", long_sentence)
    ]
    assert weighted_rows[0]["mean_class"] == pytest.approx(
        np.average(classes, weights=[3, len(long_sentence)])
    )
