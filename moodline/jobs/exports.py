"""Export jobs that rebuild derived tables from stored posts and records for downstream consumers."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodline.clustering.points import PointSet
from moodline.functions.audience import is_english
from moodline.functions.clock import utc_date
from moodline.functions.geo import grid_cell, null_if_unknown
from moodline.functions.messages import DEEP_TAG, SENTIMENT_CHANNEL
from moodline.functions.polarity import (
    majority,
    mood,
    polarity_of_label,
    polarity_of_probability,
)
from moodline.functions.terms import hashed_terms, sparse_vector
from moodline.functions.text import remove_line_feeds
from moodline.models.bayes import BayesModel
from moodline.models.interfaces import ProbabilityScorer
from moodline.operators.layout import evaluate_once
from moodline.operators.ordering import first_per_key
from moodline.operators.parsing import extract_locations
from moodline.operators.sentences import SentenceScorer, with_weighted_polarity
from moodline.operators.tokens import Tokenizer
from moodline.sources.files import Location
from moodline.sources.stored import VersionedOutput

DAILY_SCORES_SCHEMA = """post_id bigint, post_day date, nlp_polarity int, nb_polarity int,
    p_positive double, dl_polarity int, majority int"""


def export_record_details(records: DataFrame, table: Location) -> DataFrame:
    """Write the first record per ID, formatted for display and sorted so that lookups skip most Parquet pages."""
    is_deep = F.col("image").eqNullSafe(DEEP_TAG)
    details = records.filter(F.col("record_id").isNotNull()).select(
        "record_id",
        "msg_offset",
        "screen_name",
        "text",
        F.when(~is_deep, mood(F.col("nlp_polarity"))).alias("nlp_mood"),
        F.when(~is_deep, mood(F.col("nb_polarity"))).alias("nb_mood"),
        F.when(is_deep, mood(F.col("dl_polarity"), has_neutral=False)).alias("dl_mood"),
        null_if_unknown("latitude").alias("latitude"),
        null_if_unknown("longitude").alias("longitude"),
        "posted",
    )
    return VersionedOutput(table).write(
        first_per_key(details, ["record_id"]).sortWithinPartitions("record_id")
    )


def look_up_record(table: Location, record_id: str) -> DataFrame:
    """Look up a record by ID in the table written by ``export_record_details``."""
    return VersionedOutput(table).read().filter(F.col("record_id") == record_id)


def export_sentiment_map(records: DataFrame, table: Location) -> DataFrame:
    """Write one row per one-degree grid cell, with ``point`` as [longitude, latitude, mood_index]."""
    has_valid_coords = (F.abs(null_if_unknown("latitude")) <= 90) & (
        F.abs(null_if_unknown("longitude")) <= 180
    )
    cells = (
        records.filter((F.col("channel") == SENTIMENT_CHANNEL) & has_valid_coords)
        .groupBy(
            grid_cell("longitude").alias("cell_lon"),
            grid_cell("latitude").alias("cell_lat"),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.avg("longitude").alias("longitude"),
            F.avg("latitude").alias("latitude"),
            (100 * F.count_if(F.col("nlp_polarity") == 1) / F.count("*")).alias(
                "mood_index"
            ),
        )
    )
    display_cols = {
        "symbol_size": F.col("mood_index") / 10,
        "point": F.array("longitude", "latitude", "mood_index"),
    }
    return VersionedOutput(table).write(cells.withColumns(display_cols))


def build_location_points(posts: DataFrame) -> PointSet:
    """Convert geolocated posts to planar (longitude, latitude) points."""
    points = extract_locations(posts).select(
        "msg_offset", F.array("longitude", "latitude").alias("point")
    )
    return PointSet(points, "msg_offset", width=2)


def export_term_vectors(
    posts: DataFrame, tokenizer: Tokenizer, table: Location
) -> DataFrame:
    """Write each post's hashed term frequencies as sparse ``features``, with each bucket's tokens in ``slots``."""
    tokenized = tokenizer.tokenize(
        posts.filter(F.col("text").isNotNull()), F.col("text")
    )
    hashed = evaluate_once(tokenized, "slots", hashed_terms(F.col("tokens")))
    return VersionedOutput(table).write(
        hashed.select(
            "msg_offset", sparse_vector(F.col("slots")).alias("features"), "slots"
        )
    )


def read_term_vectors(table: Location) -> DataFrame:
    """Read the output of ``export_term_vectors``, with ``features`` as vectors for ``pyspark.ml`` estimators."""
    schema = StructType().add("msg_offset", "long").add("features", VectorUDT())
    return table.spark.read.schema(schema).parquet(VersionedOutput(table).latest().path)


def export_daily_scores(
    posts: DataFrame,
    sentence_scorer: SentenceScorer,
    tokenizer: Tokenizer,
    bayes: BayesModel,
    vector_scorer: ProbabilityScorer,
    table: Location,
) -> None:
    """Score the first occurrence of each English post with all three methods and replace the affected day partitions.

    Scoring runs before deduplication so that the shuffle moves scores rather than text.
    """
    text = F.col("text")
    eligible_text = F.when(is_english() & F.col("created_at").isNotNull(), text).alias(
        "text"
    )
    df = posts.select(
        "post_id", "msg_offset", utc_date("created_at").alias("post_day"), eligible_text
    )
    df = with_weighted_polarity(
        df, remove_line_feeds(text), sentence_scorer, "nlp_polarity"
    )
    df = vector_scorer.predict(
        bayes.predict(tokenizer.tokenize(df, remove_line_feeds(text))), text
    )
    scores = df.select(
        "post_id",
        "msg_offset",
        F.when(text.isNotNull(), F.col("post_day")).alias("post_day"),
        "nlp_polarity",
        polarity_of_label(F.col("label")).alias("nb_polarity"),
        "p_positive",
        polarity_of_probability(F.col("p_positive")).alias("dl_polarity"),
    )
    deduplicated = (
        first_per_key(scores, ["post_id"])
        .filter(F.col("post_day").isNotNull())
        .drop("msg_offset")
    )
    vote = majority(F.col("nlp_polarity"), F.col("nb_polarity"), F.col("dl_polarity"))
    VersionedOutput(table).write(
        deduplicated.withColumn("majority", vote).hint("rebalance", "post_day"),
        "post_day",
    )


def read_daily_scores(table: Location) -> DataFrame:
    """Read the latest version of each day partition written by ``export_daily_scores``."""
    return VersionedOutput(table).read_partitions("post_day", DAILY_SCORES_SCHEMA)
