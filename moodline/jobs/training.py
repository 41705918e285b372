"""Jobs that train, update and validate the sentiment models."""

from __future__ import annotations

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.polarity import (
    REVIEW_LABELS,
    polarity_of_label,
    polarity_of_probability,
)
from moodline.functions.text import remove_line_feeds
from moodline.jobs.ingest import ingest_labelled_lines
from moodline.models.averaging import TrainingConfig
from moodline.models.bayes import BayesModel, count_tokens, is_valid_example
from moodline.models.evaluation import accuracy_pct, confusion_matrix
from moodline.models.interfaces import ProbabilityScorer
from moodline.models.trees import TREE_TRAINING_CONFIG, TreeModel
from moodline.operators.sentences import NEUTRAL_CLASS, SentenceScorer, with_sentences
from moodline.operators.tokens import Tokenizer
from moodline.operators.word_table import WordTable
from moodline.sources.files import Location
from moodline.sources.scratch import materialize
from moodline.sources.stored import VersionedOutput
from moodline.sources.text_files import write_tab_separated


def prepare_bayes_examples(
    labelled: DataFrame, data_set: str, tokenizer: Tokenizer
) -> DataFrame:
    """Select the valid labelled posts of one dataset split and add their ``tokens``."""
    valid_examples = labelled.filter(
        (F.col("data_set") == data_set) & is_valid_example()
    )
    return tokenizer.tokenize(valid_examples, F.col("status"))


def train_bayes(
    labelled: DataFrame, tokenizer: Tokenizer, model_root: Location
) -> BayesModel:
    """Train on the 'train' split, save the model and return the reloaded copy."""
    return BayesModel.train(prepare_bayes_examples(labelled, "train", tokenizer)).save(
        model_root
    )


def predict_test_set(
    labelled: DataFrame, tokenizer: Tokenizer, model: BayesModel
) -> DataFrame:
    """Return ``post_id``, ``actual``, ``predicted`` and ``text`` for each valid row in the 'test' split."""
    return model.predict(prepare_bayes_examples(labelled, "test", tokenizer)).select(
        "post_id",
        F.col("polarity").alias("actual"),
        F.col("label").alias("predicted"),
        remove_line_feeds(F.col("status")).alias("text"),
    )


def train_and_validate_bayes(
    labelled: DataFrame, tokenizer: Tokenizer, model_root: Location, output: Location
) -> DataFrame:
    """Train and save the Bayes model, then evaluate the reloaded copy on the 'test' split.

    Under ``output``, each run appends to ``predictions``, overwrites ``accuracy.json`` and writes
    invalid rows to ``unusable``. Returns the run's predictions with an ``accuracy_pct`` column.
    """
    VersionedOutput(output / "unusable").write(labelled.filter(~is_valid_example()))
    predictions = materialize(
        predict_test_set(
            labelled, tokenizer, train_bayes(labelled, tokenizer, model_root)
        )
    )
    tsv_rows = predictions.select("actual", "predicted", "text").toDF(
        "Actual", "Predicted", "Text"
    )
    write_tab_separated(tsv_rows, (output / "predictions").path, compression="gzip")

    accuracy = predictions.agg(accuracy_pct()).first()[0]
    report = {
        "run_at": datetime.now(UTC).isoformat(timespec="seconds"),
        "accuracy_pct": accuracy,
    }
    (output / "accuracy.json").replace_bytes(json.dumps(report).encode())
    return predictions.withColumn("accuracy_pct", F.lit(accuracy))


def update_bayes_model(
    lines: DataFrame, tokenizer: Tokenizer, model_root: Location, output: Location
) -> BayesModel:
    """Incrementally update the saved model with a batch's valid CSV lines and return the updated model.

    The update is idempotent: the model stores a fingerprint of each batch already applied.
    """
    model = BayesModel.load(model_root)
    line_count, digest = lines.agg(
        F.count("*"), F.sum(F.xxhash64("csv_line").cast("decimal(38)"))
    ).first()
    fingerprint = f"{line_count}:{digest}"
    if fingerprint in model.deliveries:
        return model
    valid_lines = ingest_labelled_lines(lines, output).filter(F.col("verdict") == "ok")
    token_counts = count_tokens(tokenizer.tokenize(valid_lines, F.col("status")))
    return model.merge(token_counts, fingerprint).save(model_root, replacing=model)


def pseudo_label_sentences(labelled: DataFrame, teacher: SentenceScorer) -> DataFrame:
    """Generate training sentences with five-class pseudo-labels from hand-labelled three-class posts.

    The teacher, such as a lexicon, classifies each sentence. A sentence is kept if its class
    has the same sign relative to neutral as its post's label. Duplicates are removed.
    """
    posts = labelled.filter((F.col("data_set") == "train") & is_valid_example())
    sentences = with_sentences(posts, F.col("status"), teacher).select(
        "polarity", F.inline_outer("sentences")
    )
    matched = sentences.filter(
        F.signum(F.col("sentence_class") - NEUTRAL_CLASS)
        == polarity_of_label(F.col("polarity"))
    )
    return (
        matched.select("sentence", "sentence_class")
        .distinct()
        .withColumn("example_id", F.xxhash64("sentence"))
    )


def train_tree_model(
    labelled: DataFrame,
    teacher: SentenceScorer,
    function_words: DataFrame,
    vectors: WordTable,
    model_root: Location,
    config: TrainingConfig = TREE_TRAINING_CONFIG,
) -> TreeModel:
    """Train the shallow tree model on the 'train' split, save it and return the reloaded copy."""
    sentences = pseudo_label_sentences(labelled, teacher)
    return TreeModel.train(sentences, vectors, function_words, config).save(model_root)


def predict_test_reviews(reviews: DataFrame, scorer: ProbabilityScorer) -> DataFrame:
    """Score the 'test' reviews, returning the ``actual`` label and the more probable label as ``predicted``."""
    return scorer.predict(
        reviews.filter(F.col("data_set") == "test"), F.col("body")
    ).select(
        "file_path",
        F.col("label").alias("actual"),
        "known_words",
        "p_positive",
        polarity_of_probability(F.col("p_positive"), threshold=0.5).alias("predicted"),
    )


def evaluate_review_model(
    reviews: DataFrame, scorer: ProbabilityScorer, output: Location
) -> DataFrame:
    """Write the scored 'test' reviews to ``predictions`` and the confusion matrix to ``evaluation``."""
    predictions = VersionedOutput(output / "predictions").write(
        predict_test_reviews(reviews, scorer)
    )
    VersionedOutput(output / "evaluation").write(
        confusion_matrix(predictions, REVIEW_LABELS)
    )
    return predictions
