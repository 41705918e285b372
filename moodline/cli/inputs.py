"""Shared CLI options, and loaders for the word lists and models they refer to."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from moodline.cli.settings import Option, SettingsError, positive
from moodline.models.interfaces import ProbabilityScorer
from moodline.models.saved import load_review_model
from moodline.models.tensor_trees import TensorTreeScorer
from moodline.models.trees import TreeModel
from moodline.operators.sentences import LexiconScorer, SentenceScorer
from moodline.operators.tokens import Tokenizer
from moodline.operators.word_table import VECTOR_WIDTH, WordTable
from moodline.sources import text_files
from moodline.sources.files import Location
from moodline.sources.tables import read_parquet

OUTPUT = Option(
    "output", "the folder for the job's tables and, for a stream, its checkpoint"
)
STOP_WORDS = Option(
    "stop-words", "the stop list: a .parquet table, or text with one word per line"
)
WORD_SCORES = Option(
    "word-scores",
    "the lexicon: a .parquet table, or text with a word, a tab and a score per line",
)
BAYES_MODEL = Option("bayes-model", "the folder of the Naive Bayes model")
REVIEW_MODEL = Option("review-model", "the folder of the word-vector model")
WORD_VECTORS = (
    Option(
        "word-vectors",
        "the word vectors: a .parquet table, or text with a word and its values per line",
    ),
    Option(
        "vector-width",
        "the number of values in a word vector",
        VECTOR_WIDTH,
        positive(int),
    ),
)
SENTENCE_MODEL = Option(
    "sentence-model", "the folder of a sentence model that train-sentences has saved"
)
TREE_MODEL = Option(
    "tree-model", "the folder with the tables tree_words, tree_units and tree_classes"
)
# The first configured sentence scorer is used, in this order: pre-trained model, trained model, lexicon.
SENTENCE_SCORER = tuple(
    option.optional()
    for option in (TREE_MODEL, SENTENCE_MODEL, *WORD_VECTORS, WORD_SCORES)
)
LABELLED_POSTS = (
    Option(
        "labelled",
        "a Parquet table of labelled posts that names each row's data set",
        None,
    ),
    Option(
        "train-csv",
        "training posts as headerless six-column CSV, in place of the table",
        None,
    ),
    Option("test-csv", "test posts in the same form", None),
    Option(
        "multi-line",
        "let CSV fields hold line breaks; a file is then read by a single task",
        False,
        bool,
    ),
)

_WORD_TABLE_READERS = {
    "stop_words": text_files.read_word_list,
    "word_scores": text_files.read_word_scores,
    "word_vectors": text_files.read_word_vectors,
}
_TEXT_READERS = _WORD_TABLE_READERS | {"review_files": text_files.read_review_folder}


def read_input_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read an input table as Parquet, or as text if it has a text reader and the path doesn't end in '.parquet'."""
    if table_name in _TEXT_READERS and not path.rstrip("/").endswith(".parquet"):
        return _TEXT_READERS[table_name](spark, path)
    return read_parquet(
        Location(spark, path), table_name, spread=table_name not in _WORD_TABLE_READERS
    )


def read_labelled_posts(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Read the training and test posts from a Parquet table or CSV files."""
    if not settings.train_csv:
        if not settings.labelled:
            raise SettingsError("either --labelled or --train-csv is required")
        return read_input_table(spark, settings.labelled, "labelled_posts")
    posts = text_files.read_labelled_csv(
        spark, settings.train_csv, "train", settings.multi_line
    )
    if settings.test_csv:
        posts = posts.unionByName(
            text_files.read_labelled_csv(
                spark, settings.test_csv, "test", settings.multi_line
            )
        )
    return posts


def load_tokenizer(spark: SparkSession, settings: Namespace) -> Tokenizer:
    """Build a tokenizer with the configured stop words."""
    return Tokenizer(read_input_table(spark, settings.stop_words, "stop_words"))


def load_sentence_scorer(spark: SparkSession, settings: Namespace) -> SentenceScorer:
    """Load the first configured scorer: pre-trained parse-tree model, trained model with word vectors, or lexicon."""
    if settings.tree_model:
        return TensorTreeScorer(spark, settings.tree_model)
    if not (settings.word_vectors if settings.sentence_model else settings.word_scores):
        raise SettingsError(
            "--word-scores, --tree-model, or --sentence-model with --word-vectors is required"
        )
    if settings.sentence_model:
        return TreeModel.load(Location(spark, settings.sentence_model)).scorer(
            load_word_vectors(spark, settings)
        )
    return LexiconScorer(read_input_table(spark, settings.word_scores, "word_scores"))


def load_word_vectors(spark: SparkSession, settings: Namespace) -> WordTable:
    """Load the configured word vectors."""
    return WordTable.of_vectors(
        read_input_table(spark, settings.word_vectors, "word_vectors"),
        settings.vector_width,
    )


def load_review_scorer(spark: SparkSession, settings: Namespace) -> ProbabilityScorer:
    """Build a scorer from the saved review model, regardless of model type, and its word vectors."""
    return load_review_model(Location(spark, settings.review_model)).scorer(
        load_word_vectors(spark, settings)
    )
