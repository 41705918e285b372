"""Parse JSON posts, labelled CSV lines and review files into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.clock import (
    COMPACT_TIMESTAMP_FORMAT,
    format_utc,
    interval_start,
    parse_date_text,
)
from moodline.functions.geo import post_location
from moodline.functions.json_text import is_object, numbers_only, parse_object
from moodline.functions.text import is_blank
from moodline.operators.layout import evaluate_once
from moodline.sources.tables import LABELLED_COLUMNS

# Schema of the raw post fields used by the jobs. Numbers are read as strings or variants and cast
# individually, so an invalid value does not affect the rest of the record.
RAW_POST_FIELDS = """
    id string, created_at string, text string, lang string,
    user struct<id string, screen_name string, lang string, followers_count string, profile_image_url string>,
    coordinates struct<coordinates array<variant>>,
    place struct<bounding_box struct<coordinates array<variant>>>"""

BATCH_SECONDS = 15

_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_REVIEW_PATH = r"\Acorpus/(train|test)/(pos|neg)/[^/]+\z"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse raw messages, adding the ``posts`` table columns and a rejection ``reason``.

    The reason is 'blank', 'malformed', 'no_text' or 'bad_date', or null for a valid post. No rows
    are dropped, and invalid messages never fail the job. Supports batch and streaming DataFrames.
    """
    parsed = evaluate_once(
        messages, "_post", parse_object(F.col("payload"), RAW_POST_FIELDS)
    )
    post = F.col("_post")
    with_created_at = evaluate_once(
        parsed, "created_at", parse_date_text(post["created_at"])
    )
    user = post["user"]
    author = F.struct(
        user["screen_name"].alias("screen_name"),
        user["lang"].alias("lang"),
        user["followers_count"].try_cast("int").alias("followers_count"),
        user["profile_image_url"].alias("profile_image_url"),
    )
    rings = F.transform(
        "_post.place.bounding_box.coordinates",
        lambda ring: F.transform(ring.try_cast("array<array<variant>>"), numbers_only),
    )
    reason = (
        F.when(post.isNull() & is_blank(F.col("payload")), "blank")
        .when(post.isNull(), "malformed")
        .when(post["text"].isNull(), "no_text")
        .when(F.col("created_at").isNull(), "bad_date")
    )
    return with_created_at.withColumns(
        {
            "post_id": post["id"].try_cast("bigint"),
            "author_id": user["id"].try_cast("bigint"),
            "text": post["text"],
            "lang": post["lang"],
            "author": F.when(user.isNotNull(), author),
            "coordinates": F.struct(
                numbers_only(F.col("_post.coordinates.coordinates")).alias(
                    "coordinates"
                )
            ),
            "place": F.struct(
                F.struct(rings.alias("coordinates")).alias("bounding_box")
            ),
            "reason": reason,
        }
    ).drop("_post")


def filter_valid_posts(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed messages with the schema of the ``posts`` table."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "payload", "topic")


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Return the rejected messages with their original payload and rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "msg_offset", "arrived_at", "reason", "payload"
    )


def extract_locations(posts: DataFrame) -> DataFrame:
    """Return the posts that have a location, adding ``origin``, ``latitude``, ``longitude`` and ``epoch_ms``."""
    geotagged = evaluate_once(posts, "_location", post_location()).filter(
        F.col("_location").isNotNull()
    )
    return geotagged.select(
        *posts.columns, "_location.*", F.unix_millis("created_at").alias("epoch_ms")
    )


def assign_batches(messages: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Drop empty messages and add ``batch_start``, the start of each message's arrival interval."""
    return messages.filter(F.col("payload") != "").withColumn(
        "batch_start", interval_start("arrived_at", seconds)
    )


def validate_batches(batched: DataFrame) -> DataFrame:
    """Return one row per batch with its ``batch_stamp``, marked ``accepted`` only if every message is a JSON object."""
    bad_offset = F.when(~is_object(F.col("payload")), F.col("msg_offset"))
    batch_stats = (
        evaluate_once(batched, "bad_offset", bad_offset)
        .groupBy("batch_start")
        .agg(
            format_utc(F.col("batch_start"), COMPACT_TIMESTAMP_FORMAT).alias(
                "batch_stamp"
            ),
            F.count("*").alias("message_count"),
            F.count("bad_offset").alias("malformed"),
            F.min("bad_offset").alias("first_bad_offset"),
        )
    )
    return batch_stats.withColumn("accepted", F.col("malformed") == 0)


def parse_labelled_lines(lines: DataFrame) -> DataFrame:
    """Validate each ``csv_line``, adding a ``verdict`` and six typed columns that are null unless it is 'ok'.

    Spark's CSV reader silently repairs unclosed quotes and stray characters, so the fields are
    matched with a strict regex instead.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    terminated_line = F.concat("csv_line", F.lit(","))
    is_well_formed = terminated_line.rlike(
        rf"\A(?:(?:{_CSV_FIELD}),){{{len(LABELLED_COLUMNS)}}}\z"
    )
    field_array = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(rf"\G({_CSV_FIELD}),"), 1), unquote
    )
    fields = {name: F.col("_fields")[i] for i, name in enumerate(LABELLED_COLUMNS)}
    validation_status = (
        F.when(F.col("_fields").isNull(), "malformed")
        .when(~fields["polarity"].isin("0", "2", "4"), "bad_label")
        .when(~fields["post_id"].rlike(r"\A\d{1,18}\z"), "bad_id")
        .when(fields["status"] == "", "no_text")
        .otherwise("ok")
    )
    typed_cols = {
        name: F.when(
            (F.col("verdict") == "ok") & (fields[name] != ""),
            fields[name].try_cast(data_type),
        )
        for name, data_type in LABELLED_COLUMNS.items()
    }
    parsed = evaluate_once(lines, "_fields", F.when(is_well_formed, field_array))
    return (
        parsed.withColumn("verdict", validation_status)
        .withColumns(typed_cols)
        .drop("_fields")
    )


def label_reviews(files: DataFrame) -> DataFrame:
    """Select files matching ``corpus/{train,test}/{pos,neg}/<name>`` and derive their ``data_set`` and ``label``."""
    path_parts = F.split("file_path", "/")
    return files.filter(F.col("file_path").rlike(_REVIEW_PATH)).select(
        "file_path",
        F.get(path_parts, 1).alias("data_set"),
        F.when(F.get(path_parts, 2) == "pos", 1).otherwise(-1).alias("label"),
        "body",
    )
