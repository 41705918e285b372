"""Ingestion jobs that load raw data into tables and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.operators.lookup import lookup_join
from moodline.operators.parsing import (
    dead_letters,
    assign_batches,
    validate_batches,
    label_reviews,
    parse_labelled_lines,
    parse_messages,
)
from moodline.sources.files import Location
from moodline.sources.scratch import materialize
from moodline.sources.stored import VersionedOutput


def quarantine_messages(messages: DataFrame, output: Location) -> DataFrame:
    """Write raw messages that are not valid posts to ``quarantine`` and their counts by reason to ``reasons``."""
    rejected = VersionedOutput(output / "quarantine").write(
        dead_letters(parse_messages(messages))
    )
    VersionedOutput(output / "reasons").write(
        rejected.groupBy("reason").agg(F.count("*").alias("message_count"))
    )
    return rejected


def accept_clean_batches(messages: DataFrame, output: Location) -> DataFrame:
    """Write batch validation results to ``batches`` and the messages of fully valid batches to ``accepted``."""
    batch_results = VersionedOutput(output / "batches").write(
        validate_batches(assign_batches(messages))
    )
    rejected = batch_results.filter("NOT accepted").select("batch_start")
    accepted = lookup_join(
        assign_batches(messages),
        rejected,
        ["batch_start"],
        "left_anti",
        checkpoint=False,
    )
    VersionedOutput(output / "accepted").write(accepted)
    return batch_results


def ingest_labelled_lines(lines: DataFrame, output: Location) -> DataFrame:
    """Write valid CSV lines to ``training`` and the rest to ``quarantine``; return all rows with their ``verdict``."""
    parsed = materialize(parse_labelled_lines(lines))
    is_valid = F.col("verdict") == "ok"
    VersionedOutput(output / "training").write(
        parsed.filter(is_valid).select("polarity", "status")
    )
    VersionedOutput(output / "quarantine").write(
        parsed.filter(~is_valid).select("line_id", "csv_line", "verdict")
    )
    return parsed


def ingest_reviews(files: DataFrame, output: Location) -> DataFrame:
    """Extract labelled reviews from the files and write them to ``reviews``, partitioned by ``data_set``."""
    reviews = label_reviews(files).withColumn("char_count", F.length("body"))
    return VersionedOutput(output / "reviews").write(reviews, "data_set")
