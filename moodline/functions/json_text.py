"""Strict parsing of messages that should contain exactly one JSON object."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodline.functions.arrays import let

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Random so that input messages cannot spoof it. Results do not depend on its value.
_SENTINEL = uuid.uuid4().hex
_SPACE = r"[ \t\n\r]*+"
_COUNT_ENTRY = rf'{_SPACE}"(?:[^"\\]++|\\.)*+"{_SPACE}:{_SPACE}-?\d++{_SPACE}'
_COUNT_OBJECT = (
    rf"\A{_SPACE}\{{(?:{_COUNT_ENTRY}(?:,{_COUNT_ENTRY})*+|{_SPACE})\}}{_SPACE}\z"
)


def parse_object(text: Column, fields: str) -> Column:
    """Parse the text into a struct of the given fields, or null unless it is one well-formed JSON object.

    A field of the wrong type becomes null without affecting the others. Spark recovers from some
    syntax errors in the same way, so the few records flagged as corrupt are validated again.
    """

    def null_if_malformed(parsed: Column) -> Column:
        return F.when(
            _has_valid_sentinel(parsed)
            & (parsed["_trouble"].isNull() | is_object(text)),
            parsed["values"][0],
        )

    return let(_parse_with_sentinel(text, f"{fields}, _seal string"), null_if_malformed)


def parse_paths(text: Column, fields: Mapping[str, tuple[str, str]]) -> Column:
    """Extract named fields from a JSON object into a struct, given each field's dotted path and type.

    ``[]`` after a path segment selects every element of an array, as in ``entities.hashtags[].text``.
    A field that is missing or does not match its type is null.
    """

    def build_schema(typed_paths: list[tuple[list[str], str]]) -> str:
        children = defaultdict(list)
        for segments, data_type in typed_paths:
            if not segments:
                return data_type
            children[segments[0]].append((segments[1:], data_type))
        templates = {
            segment: "`{}` array<{}>" if segment.endswith("[]") else "`{}` {}"
            for segment in children
        }
        field_ddls = (
            templates[segment].format(
                segment.removesuffix("[]"), build_schema(subpaths)
            )
            for segment, subpaths in children.items()
        )
        return f"struct<{', '.join(field_ddls)}>"

    def extract_fields(document: Column) -> Column:
        segments = {
            name: path.replace("[]", "").split(".")
            for name, (path, _) in fields.items()
        }
        return F.struct(
            *(
                reduce(
                    lambda value, segment: value[segment], segments[name], document
                ).alias(name)
                for name in segments
            )
        )

    schema = build_schema(
        [(path.split("."), data_type) for path, data_type in fields.values()]
    )
    return let(F.from_json(text, schema, STRICT_JSON), extract_fields)


def is_object(text: Column) -> Column:
    """Return true if the text is exactly one well-formed JSON object, ignoring surrounding whitespace."""
    is_valid = let(
        _parse_with_sentinel(text, "_seal string"),
        lambda parsed: _has_valid_sentinel(parsed) & parsed["_trouble"].isNull(),
    )
    return F.coalesce(is_valid, F.lit(False))


def _parse_with_sentinel(text: Column, fields: str) -> Column:
    """Parse the text as the first element of a ``values`` array whose second element holds the sentinel.

    ``from_json`` stops at the end of the first value and ignores trailing content. The sentinel is
    reached only if exactly one complete value precedes it.
    """
    wrapped = F.concat(
        F.lit('{"values":['), text, F.lit(f',{{"_seal":"{_SENTINEL}"}}]}}')
    )
    schema = f"values array<struct<{fields}>>, _trouble string"
    return F.from_json(
        wrapped, schema, STRICT_JSON | {"columnNameOfCorruptRecord": "_trouble"}
    )


def _has_valid_sentinel(parsed: Column) -> Column:
    values = parsed["values"]
    return (
        (F.size(values) == 2)
        & F.get(values, 0).isNotNull()
        & (F.get(values, 1)["_seal"] == _SENTINEL)
    )


def parse_counts(text: Column) -> Column:
    """Parse the text into ``map<string,bigint>``, or null unless it is one JSON object with only integer values.

    Duplicate keys keep their last value; ``from_json`` alone would keep every entry.
    """

    def deduplicate_keys(counts: Column) -> Column:
        def is_last_occurrence(entry: Column, i: Column) -> Column:
            return (
                F.array_position(F.reverse(F.map_keys(counts)), entry["key"])
                == F.size(counts) - i
            )

        return F.map_from_entries(F.filter(F.map_entries(counts), is_last_occurrence))

    return F.when(
        text.rlike(_COUNT_OBJECT),
        let(F.from_json(text, "map<string,bigint>", STRICT_JSON), deduplicate_keys),
    )


def numbers_only(values: Column) -> Column:
    """Cast an array of variants to doubles, with null for any element that is not a JSON number."""
    return F.transform(values, lambda value: F.to_json(value).try_cast("double"))
