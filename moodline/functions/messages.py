"""Serialization formats for the scored records and statistics exchanged between jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodline.functions.arrays import let
from moodline.functions.audience import FOLLOWER_BUCKETS, LANGUAGE_GROUPS
from moodline.functions.json_text import parse_object
from moodline.functions.numbers import parse_double, parse_int

RECORD_SEPARATOR = "¦"
FIELD_SEPARATOR = "|"

# The ten fields of a scored record in serialization order: column name, data type and JSON key.
RECORD_FIELDS = (
    ("record_id", "string", "id"),
    ("screen_name", "string", "name"),
    ("text", "string", "text"),
    ("nlp_polarity", "int", "nlpPolarity"),
    ("nb_polarity", "int", "nbPolarity"),
    ("dl_polarity", "int", "dlPolarity"),
    ("latitude", "double", "latitude"),
    ("longitude", "double", "longitude"),
    ("image", "string", "image"),
    ("posted", "string", "date"),
)

# The two channels of the dashboard feed, and the tag that marks the id and image of a deep learning record.
SENTIMENT_CHANNEL = "sentiment"
DEEP_CHANNEL = "deep"
DEEP_TAG = "dl4j"


def format_delimited_line(
    fields: Iterable[Column | str], separator: str = FIELD_SEPARATOR
) -> Column:
    """Join the fields without escaping. Nulls are written as 'null' to preserve field positions."""
    columns = (F.col(field) if isinstance(field, str) else field for field in fields)
    return F.array_join(
        F.array(*(column.cast("string") for column in columns)), separator, "null"
    )


def parse_record_line(line: Column) -> Column:
    """Parse a ten-field line into a typed struct, or null if a number is invalid or the date is missing."""
    parsers = {"string": lambda text: text, "int": parse_int, "double": parse_double}

    def parse_fields(parts: Column) -> Column:
        return F.struct(
            *(
                parsers[data_type](F.get(parts, i)).alias(name)
                for i, (name, data_type, _) in enumerate(RECORD_FIELDS)
            )
        )

    def null_if_incomplete(record: Column) -> Column:
        is_complete = record["posted"] != ""
        for name, data_type, _ in RECORD_FIELDS:
            if data_type != "string":
                is_complete &= record[name].isNotNull()
        return F.when(is_complete, record)

    return let(let(F.split(line, RECORD_SEPARATOR), parse_fields), null_if_incomplete)


def record_to_json() -> Column:
    """Serialize a row's record columns to JSON for subscribers. All ten keys are always present."""
    fields = F.struct(*(F.col(name).alias(key) for name, _, key in RECORD_FIELDS))
    return F.to_json(fields, {"ignoreNullFields": "false"})


def parse_record_json(document: Column) -> Column:
    """Parse ``record_to_json`` output into a typed struct, or null if the text is not a JSON object."""
    parsed = parse_object(
        document,
        ", ".join(f"`{key}` {data_type}" for _, data_type, key in RECORD_FIELDS),
    )
    return let(
        parsed,
        lambda record: F.when(
            record.isNotNull(),
            F.struct(*(record[key].alias(name) for name, _, key in RECORD_FIELDS)),
        ),
    )


def strip_id_tag(record_id: Column) -> Column:
    """Remove the ``DEEP_TAG`` prefix from a record id, if present."""
    return F.regexp_replace(record_id, rf"\A{DEEP_TAG}", "")


def language_counts_json(counts: Column) -> Column:
    """Serialize an array of counts, one per language group, as a JSON object of the groups with positive counts."""
    counts_by_group = F.map_from_arrays(F.lit(list(LANGUAGE_GROUPS)), counts)
    return F.to_json(F.map_filter(counts_by_group, lambda _, count: count > 0))


def follower_counts_line(counts: Column) -> Column:
    """Format the array's leading counts, one per follower bucket, as a delimited line that includes zeros."""
    return F.array_join(
        F.slice(counts, 1, len(FOLLOWER_BUCKETS)).cast("array<string>"), FIELD_SEPARATOR
    )


def parse_follower_counts(line: Column) -> Column:
    """Parse ``follower_counts_line`` output into an array of eight counts, or null if it is malformed."""
    return F.when(
        line.rlike(r"\A\d{1,9}(\|\d{1,9}){7}\z"),
        F.split(line, r"\|").try_cast("array<bigint>"),
    )


def parse_location_line(line: Column) -> Column:
    """Parse 'latitude|longitude|epoch_ms' into ``struct<latitude, longitude, posted_at>``, or null if invalid."""

    def parse_fields(parts: Column) -> Column:
        latitude = parse_double(F.get(parts, 0))
        longitude = parse_double(F.get(parts, 1))
        millis = F.get(parts, 2)
        in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
        posted_at = F.timestamp_millis(millis.try_cast("bigint"))
        return F.when(
            (F.size(parts) == 3) & millis.rlike(r"\A\d{1,13}\z") & in_range,
            F.struct(
                latitude.alias("latitude"),
                longitude.alias("longitude"),
                posted_at.alias("posted_at"),
            ),
        )

    return let(F.split(line, r"\|"), parse_fields)
