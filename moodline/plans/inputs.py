"""Shared query setup: input tables, word lists, trained models and scratch directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.jobs.training import train_bayes, train_tree_model
from moodline.models.bayes import BayesModel
from moodline.models.interfaces import ProbabilityScorer
from moodline.models.pooled import PooledModel
from moodline.models.recurrent import RecurrentModel
from moodline.models.trees import TreeScorer
from moodline.operators.parsing import label_reviews
from moodline.operators.sentences import LexiconScorer, SentenceScorer
from moodline.operators.statistics import filter_numeric_rows
from moodline.operators.tokens import Tokenizer
from moodline.operators.word_table import WordTable
from moodline.sources.files import Location
from moodline.sources.scratch import scratch_folder
from moodline.sources.tables import read_table
from moodline.sources.topics import FolderTopic


def work_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a new scratch directory for job output in the cluster's shared storage."""
    return Location(spark, scratch_folder(spark, purpose))


def topic_in(work_dir: Location, name: str) -> FolderTopic:
    """Return a file-backed topic stored under ``work_dir``."""
    return FolderTopic(work_dir / "topics" / name, name)


def posts_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posts with non-null text, partitioned for expensive per-row processing."""
    return read_table(spark, data_dir, "posts", spread=True).filter(
        F.col("text").isNotNull()
    )


def load_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled posts, partitioned for expensive per-row processing."""
    return read_table(spark, data_dir, "labelled_posts", spread=True)


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled reviews, partitioned for expensive per-row processing."""
    return label_reviews(read_table(spark, data_dir, "review_files", spread=True))


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chart points with numeric ``x`` and ``y``, partitioned for expensive per-row processing."""
    return filter_numeric_rows(
        read_table(spark, data_dir, "chart_points", spread=True), ["x", "y"]
    )


def load_tokenizer(spark: SparkSession, data_dir: str) -> Tokenizer:
    """Build a tokenizer from the ``stop_words`` table."""
    return Tokenizer(read_table(spark, data_dir, "stop_words"))


def load_lexicon(spark: SparkSession, data_dir: str) -> LexiconScorer:
    """Build a lexicon-based sentence scorer from the ``word_scores`` table."""
    return LexiconScorer(read_table(spark, data_dir, "word_scores"))


def load_vectors(spark: SparkSession, data_dir: str) -> WordTable:
    """Load the word embeddings from the ``word_vectors`` table."""
    return WordTable.of_vectors(read_table(spark, data_dir, "word_vectors"))


def saved_bayes_model(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer
) -> BayesModel:
    """Train a Naive Bayes model on the labelled posts, then save and reload it."""
    return train_bayes(
        load_labelled(spark, data_dir), tokenizer, work_folder(spark, "bayes-model")
    )


def saved_review_scorer(
    spark: SparkSession,
    data_dir: str,
    kind: type[PooledModel | RecurrentModel] = PooledModel,
) -> ProbabilityScorer:
    """Train a word-vector model on the training reviews, save and reload it, and return its scorer."""
    vectors = load_vectors(spark, data_dir)
    model = kind.train(
        load_reviews(spark, data_dir).filter(F.col("data_set") == "train"), vectors
    )
    return model.save(work_folder(spark, "review-model")).scorer(vectors)


def saved_tree_scorer(
    spark: SparkSession, data_dir: str, teacher: SentenceScorer
) -> TreeScorer:
    """Train the shallow tree model on the labelled posts, save and reload it, and return its scorer."""
    labelled_df = load_labelled(spark, data_dir)
    vectors = load_vectors(spark, data_dir)
    stop_words_df = read_table(spark, data_dir, "stop_words")
    model_root = work_folder(spark, "sentence-model")
    return train_tree_model(
        labelled_df, teacher, stop_words_df, vectors, model_root
    ).scorer(vectors)
