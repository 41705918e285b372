"""Batch commands that train models, rebuild tables and run predefined queries."""

from __future__ import annotations

import inspect
from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.cli import inputs
from moodline.cli.inputs import (
    BAYES_MODEL,
    LABELLED_POSTS,
    OUTPUT,
    REVIEW_MODEL,
    SENTENCE_MODEL,
    SENTENCE_SCORER,
    STOP_WORDS,
    TREE_MODEL,
    WORD_SCORES,
    WORD_VECTORS,
)
from moodline.cli.settings import Option, SettingsError, command, one_of, positive
from moodline.clustering.kmeans import bisecting_kmeans, kmeans
from moodline.functions.polarity import LABELS
from moodline.jobs import charts, exports, ingest, training
from moodline.models.averaging import TrainingConfig
from moodline.models.bayes import BayesModel
from moodline.models.evaluation import confusion_matrix
from moodline.models.pooled import PooledModel
from moodline.models.recurrent import RECURRENT_TRAINING_CONFIG, RecurrentModel
from moodline.models.tensor_trees import TensorTreeScorer
from moodline.models.trees import TREE_TRAINING_CONFIG
from moodline.operators.curves import METHODS, get_curve
from moodline.operators.histogram import BIN_RULES
from moodline.operators.parsing import label_reviews
from moodline.operators.sentences import LexiconScorer
from moodline.plans.catalog import all_queries
from moodline.sources.files import Location
from moodline.sources.stored import VersionedOutput
from moodline.streaming.intake import RawArchiveJob

POSTS = Option("posts", "a Parquet table of stored posts")
RECORDS = Option("records", "a Parquet table of scored records")
MESSAGES = Option("messages", "a Parquet table of raw messages")
LINES = Option("lines", "a Parquet table of numbered CSV lines of labelled posts")
REVIEWS = Option(
    "reviews",
    "the reviews: a .parquet table of files, or a folder with {train,test}/{pos,neg}/ below it",
)
SEED = Option("seed", "the seed of all random choices", 0, int)


def _training_plan_options(config: TrainingConfig) -> tuple[Option, ...]:
    return (
        Option(
            "epochs",
            "how often the network reads the examples",
            config.epochs,
            positive(int),
        ),
        Option(
            "shards",
            "how many copies train side by side; unset, it grows with the data",
            config.shards,
            positive(int),
        ),
        Option(
            "rounds",
            "averagings of the copies per epoch; unset, it grows with the data",
            config.rounds,
            positive(int),
        ),
        SEED,
    )


def _resolve_training_plan(
    config: TrainingConfig, settings: Namespace
) -> TrainingConfig:
    return replace(
        config,
        **{
            option.name: getattr(settings, option.name)
            for option in _training_plan_options(config)
        },
    )


@command(
    "train-bayes", *LABELLED_POSTS, STOP_WORDS, BAYES_MODEL, OUTPUT, show=len(LABELS)
)
def train_bayes(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Train and save the Naive Bayes model, then reload it and evaluate it on the test posts."""
    predictions = training.train_and_validate_bayes(
        inputs.read_labelled_posts(spark, settings),
        inputs.load_tokenizer(spark, settings),
        Location(spark, settings.bayes_model),
        Location(spark, settings.output),
    )
    return confusion_matrix(predictions, LABELS)


@command("merge-bayes", LINES, STOP_WORDS, BAYES_MODEL, OUTPUT)
def merge_bayes(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Update the saved Bayes model with a batch of labelled posts, and quarantine invalid lines."""
    model = training.update_bayes_model(
        inputs.read_input_table(spark, settings.lines, "label_csv_lines"),
        inputs.load_tokenizer(spark, settings),
        Location(spark, settings.bayes_model),
        Location(spark, settings.output),
    )
    return model.table()


@command(
    "train-reviews",
    REVIEWS,
    *WORD_VECTORS,
    REVIEW_MODEL,
    OUTPUT,
    Option(
        "recurrent",
        "train the recurrent network instead of the pooled linear model",
        False,
        bool,
    ),
    *_training_plan_options(RECURRENT_TRAINING_CONFIG),
    show=2,
)
def train_reviews(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Train and save a word-vector model, then reload it and evaluate it on the test reviews."""
    reviews = label_reviews(
        inputs.read_input_table(spark, settings.reviews, "review_files")
    )
    train_df = reviews.filter(F.col("data_set") == "train")
    vectors = inputs.load_word_vectors(spark, settings)
    if settings.recurrent:
        model = RecurrentModel.train(
            train_df,
            vectors,
            _resolve_training_plan(RECURRENT_TRAINING_CONFIG, settings),
        )
    else:
        model = PooledModel.train(train_df, vectors)
    scorer = model.save(Location(spark, settings.review_model)).scorer(vectors)
    output = Location(spark, settings.output)
    training.evaluate_review_model(reviews, scorer, output)
    return VersionedOutput(output / "evaluation").read()


@command(
    "train-sentences",
    *LABELLED_POSTS,
    STOP_WORDS,
    WORD_SCORES,
    *WORD_VECTORS,
    SENTENCE_MODEL,
    *_training_plan_options(TREE_TRAINING_CONFIG),
)
def train_sentences(spark: SparkSession, settings: Namespace) -> None:
    """Train and save a shallow tree model, which the scoring jobs can use in place of the lexicon."""
    training.train_tree_model(
        inputs.read_labelled_posts(spark, settings),
        LexiconScorer(
            inputs.read_input_table(spark, settings.word_scores, "word_scores")
        ),
        inputs.read_input_table(spark, settings.stop_words, "stop_words"),
        inputs.load_word_vectors(spark, settings),
        Location(spark, settings.sentence_model),
        _resolve_training_plan(TREE_TRAINING_CONFIG, settings),
    )


@command("score-sentences", POSTS, TREE_MODEL, OUTPUT)
def score_sentences(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Classify each sentence of the stored posts with a pre-trained parse-tree model, and write the results."""
    posts = inputs.read_input_table(spark, settings.posts, "posts")
    scorer = TensorTreeScorer(spark, settings.tree_model)
    return VersionedOutput(Location(spark, settings.output)).write(
        scorer.score_sentences(posts)
    )


@command(
    "rescore",
    POSTS,
    BAYES_MODEL,
    STOP_WORDS,
    *SENTENCE_SCORER,
    REVIEW_MODEL,
    *WORD_VECTORS,
    OUTPUT,
)
def rescore(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Score stored English posts with all three methods, and overwrite the affected daily partitions."""
    output = Location(spark, settings.output)
    exports.export_daily_scores(
        inputs.read_input_table(spark, settings.posts, "posts"),
        inputs.load_sentence_scorer(spark, settings),
        inputs.load_tokenizer(spark, settings),
        BayesModel.load(Location(spark, settings.bayes_model)),
        inputs.load_review_scorer(spark, settings),
        output,
    )
    return exports.read_daily_scores(output)


@command("term-vectors", POSTS, STOP_WORDS, OUTPUT)
def term_vectors(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Write one sparse vector of hashed term frequencies per stored post."""
    posts = inputs.read_input_table(spark, settings.posts, "posts")
    output = Location(spark, settings.output)
    exports.export_term_vectors(posts, inputs.load_tokenizer(spark, settings), output)
    return exports.read_term_vectors(output)


@command("record-details", RECORDS, OUTPUT)
def record_details(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Write the lookup table for the dashboard's detail view."""
    records = inputs.read_input_table(spark, settings.records, "feed_records")
    return exports.export_record_details(records, Location(spark, settings.output))


@command("sentiment-map", RECORDS, OUTPUT)
def sentiment_map(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Write the points for the dashboard's sentiment map."""
    records = inputs.read_input_table(spark, settings.records, "feed_records")
    return exports.export_sentiment_map(records, Location(spark, settings.output))


@command(
    "hot-spots",
    POSTS,
    OUTPUT,
    Option("clusters", "how many clusters to find", 8, positive(int)),
    Option(
        "bisecting", "build a hierarchy by splitting one cluster at a time", False, bool
    ),
    SEED,
)
def hot_spots(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Cluster geotagged posts, and write the centroids and cluster assignments."""
    points = exports.build_location_points(
        inputs.read_input_table(spark, settings.posts, "posts")
    )
    clustering = (bisecting_kmeans if settings.bisecting else kmeans)(
        points, settings.clusters, seed=settings.seed
    )
    output = Location(spark, settings.output)
    VersionedOutput(output / "posts").write(clustering.assign())
    return VersionedOutput(output / "centroids").write(clustering.centroids())


@command(
    "chart-table",
    Option("table", "any Parquet table"),
    Option("x", "the column along the horizontal axis; numbers or text"),
    Option("y", "the column to fit and to count; numbers or text"),
    OUTPUT,
    Option(
        "method",
        f"the regression method: {', '.join(METHODS)}",
        "linear",
        one_of(*METHODS),
    ),
    Option("order", "the order of a polynomial", 2, int),
    Option(
        "bin-rule",
        f"the rule for the number of bins: {', '.join(BIN_RULES)}",
        "squareRoot",
        one_of(*BIN_RULES),
    ),
)
def chart_table(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Write a trend line and histogram for two columns, along with the fitted curve's parameters and formula."""
    df = spark.read.parquet(settings.table)
    curve = get_curve(settings.method, settings.order)
    return charts.chart_table(
        df,
        settings.x,
        settings.y,
        curve,
        Location(spark, settings.output),
        settings.bin_rule,
    )


def _fields(text: str) -> dict[str, tuple[str, str]]:
    field_specs = dict(field.strip().split("=") for field in text.split(","))
    return {
        name: (*spec.split(":"), "string")[:2] for name, spec in field_specs.items()
    }


@command(
    "read-archive",
    Option("archive-folder", "the output folder of the archive command"),
    Option(
        "fields",
        "comma-separated NAME=PATH or NAME=PATH:TYPE, like tags=entities.hashtags[].text",
        type=_fields,
    ),
    OUTPUT,
)
def read_archive(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Write the archived raw messages as a table, extracting the selected fields into columns."""
    messages = RawArchiveJob(Location(spark, settings.archive_folder)).read_fields(
        settings.fields
    )
    return VersionedOutput(Location(spark, settings.output)).write(messages)


@command("load-labelled", LINES, OUTPUT)
def load_labelled(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Load a batch of CSV lines into a training table, and quarantine invalid lines."""
    lines = inputs.read_input_table(spark, settings.lines, "label_csv_lines")
    return (
        ingest.ingest_labelled_lines(lines, Location(spark, settings.output))
        .groupBy("verdict")
        .count()
    )


@command("load-reviews", REVIEWS, OUTPUT)
def load_reviews(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Load review files into a labelled table partitioned by dataset split."""
    files = inputs.read_input_table(spark, settings.reviews, "review_files")
    return (
        ingest.ingest_reviews(files, Location(spark, settings.output))
        .groupBy("data_set", "label")
        .count()
    )


@command("quarantine", MESSAGES, OUTPUT)
def quarantine(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Write the raw messages that are not posts to a quarantine table, and count them by reason."""
    output = Location(spark, settings.output)
    ingest.quarantine_messages(
        inputs.read_input_table(spark, settings.messages, "raw_posts"), output
    )
    return VersionedOutput(output / "reasons").read()


@command("strict-batches", MESSAGES, OUTPUT)
def strict_batches(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Keep only the 15-second batches that contain no malformed raw messages."""
    messages = inputs.read_input_table(spark, settings.messages, "raw_posts")
    return ingest.accept_clean_batches(messages, Location(spark, settings.output))


@command(
    "query",
    Option("name", "the query to run; without one, all are listed", None),
    Option("data", "the folder that holds the tables as NAME.parquet", "."),
    Option("output", "a folder to which the result is added as a new version", None),
    show=20,
)
def query(spark: SparkSession, settings: Namespace) -> DataFrame | None:
    """Run a predefined query on a directory of tables."""
    queries = all_queries()
    if settings.name is None:
        print(
            "\n".join(
                f"{name:30} {inspect.getdoc(query_fn).splitlines()[0]}"
                for name, query_fn in queries.items()
            )
        )
        return None
    if settings.name not in queries:
        raise SettingsError(
            f"there is no query {settings.name!r}; leave --name out to list them"
        )
    result = queries[settings.name](spark, settings.data)
    return (
        VersionedOutput(Location(spark, settings.output)).write(result)
        if settings.output
        else result
    )


COMMANDS = (
    train_bayes,
    merge_bayes,
    train_reviews,
    train_sentences,
    score_sentences,
    rescore,
    term_vectors,
    record_details,
    sentiment_map,
    hot_spots,
    chart_table,
    read_archive,
    load_labelled,
    load_reviews,
    quarantine,
    strict_batches,
    query,
)
