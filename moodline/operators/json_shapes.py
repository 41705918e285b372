"""Field discovery for JSON messages with no predefined schema."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.json_text import is_object
from moodline.operators.layout import evaluate_once

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Preserves keys, and reduces string values to "" and numbers to their first digit.
_VALUE = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")|-?(\d)[\d.eE+-]*+|\s++'


def discover_fields(messages: DataFrame) -> DataFrame:
    """Return every field path and JSON type in the payloads, with its message count and value count.

    Values are masked in the JVM first, which leaves few distinct shapes even among billions of
    messages. Only those are traversed in Python, which is needed because SQL cannot recurse to arbitrary depth.
    """
    payload = F.col("payload")
    shape = F.when(is_object(payload), F.regexp_replace(payload, _VALUE, "$1$2$3$4"))
    shape_counts = (
        evaluate_once(messages, "shape", shape)
        .filter(F.col("shape").isNotNull())
        .groupBy("shape")
        .count()
    )
    fields = shape_counts.mapInArrow(
        _count_fields, "field_path string, json_type string, messages long, uses long"
    )
    return fields.groupBy("field_path", "json_type").agg(
        F.sum("messages").alias("message_count"), F.sum("uses").alias("value_count")
    )


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        message_counts, value_counts = Counter(), Counter()
        for shape, shape_count in zip(
            batch["shape"].to_pylist(), batch["count"].to_pylist(), strict=True
        ):
            for field, occurrences in Counter(_walk_fields(json.loads(shape))).items():
                message_counts[field] += shape_count
                value_counts[field] += shape_count * occurrences
        if message_counts:
            yield pa.record_batch(
                {
                    # A JSON escape may decode to an unpaired surrogate, which cannot be encoded as UTF-8.
                    "field_path": [
                        path.encode(errors="replace").decode()
                        for path, _ in message_counts
                    ],
                    "json_type": [json_type for _, json_type in message_counts],
                    "messages": list(message_counts.values()),
                    "uses": [value_counts[field] for field in message_counts],
                }
            )


def _walk_fields(document: dict) -> Iterator[tuple[str, str]]:
    stack = list(document.items())
    while stack:
        path, value = stack.pop()
        yield path, JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", child) for key, child in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", child) for child in value)
