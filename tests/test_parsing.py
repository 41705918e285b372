"""Compare lenient parsing with Python's json module, using deliberately corrupted synthetic messages."""

import json
import random

import pytest

from moodline.operators.parsing import extract_locations, parse_messages
from tests.support import collect_rows

SAMPLE_POST = {
    "id": 2**62 + 1,
    "created_at": "Sat Mar 09 20:17:31 +0000 2024",
    "text": "made up",
    "lang": "en",
    "user": {"screen_name": "made_up", "lang": "fr", "followers_count": 7},
    "coordinates": {"type": "Point", "coordinates": [1.5, -2, 9]},
    "place": {"bounding_box": {"coordinates": [[[1, 2], [3, 6.5]], [[0, 0]]]}},
    "repost": {"text": "other", "user": {"lang": "de"}},
}
FUZZ_VALUES = [
    None,
    True,
    5,
    "",
    "x",
    "3",
    [],
    {},
    [None],
    [[1, 2]],
    {"text": "inner", "lang": [{"id": 1}]},
    [SAMPLE_POST],
]


def corrupt_value(value, rng):
    """Return a copy of the value with keys shuffled and nested values randomly replaced by fuzz values."""
    if isinstance(value, dict):
        entries = rng.sample(list(value.items()), len(value))
        return {
            key: (
                rng.choice(FUZZ_VALUES)
                if rng.random() < 0.12
                else corrupt_value(item, rng)
            )
            for key, item in entries
        }
    if isinstance(value, list):
        return [
            rng.choice(FUZZ_VALUES) if rng.random() < 0.08 else corrupt_value(item, rng)
            for item in value
        ]
    return value


def get_nested_value(value, *path):
    for key in path:
        exists = (
            key in value
            if isinstance(value, dict)
            else isinstance(value, list) and key in range(len(value))
        )
        value = value[key] if exists else None
    return value


def expected_location(post):
    def parse_point(values):
        pair = [get_nested_value(values, 0), get_nested_value(values, 1)]
        return pair if all(type(value) in (int, float) for value in pair) else None

    ring = get_nested_value(post, "place", "bounding_box", "coordinates", 0)
    corners = [parse_point(corner) for corner in ring] if isinstance(ring, list) else []
    centre = (
        [sum(axis) / len(corners) for axis in zip(*corners, strict=True)]
        if corners and all(corners)
        else None
    )
    return parse_point(get_nested_value(post, "coordinates", "coordinates")) or centre


@pytest.fixture(scope="module")
def posts():
    rng = random.Random(11)
    return [corrupt_value(SAMPLE_POST, rng) for _ in range(3_000)]


def parsed(spark, payloads):
    return parse_messages(
        spark.createDataFrame(
            list(enumerate(payloads)), "msg_offset long, payload string"
        )
    )


def test_type_mismatch_does_not_affect_other_fields(spark, posts):
    for row in collect_rows(parsed(spark, map(json.dumps, posts))):
        post = posts[row["msg_offset"]]
        has_valid_date = post["created_at"] == SAMPLE_POST["created_at"]
        assert row["reason"] == (
            "no_text"
            if post["text"] is None
            else None if has_valid_date else "bad_date"
        ), post
        assert (row["author"] is not None) == isinstance(post["user"], dict), post
        for path in [
            ("text",),
            ("lang",),
            ("user", "lang"),
            ("user", "followers_count"),
            ("id",),
        ]:
            column = {"user": "author", "id": "post_id"}.get(path[0], path[0])
            if get_nested_value(post, *path) in (
                None,
                get_nested_value(SAMPLE_POST, *path),
            ):
                assert get_nested_value(row, column, *path[1:]) == get_nested_value(
                    post, *path
                ), post


def test_location_extraction_requires_only_valid_coordinates(spark, posts):
    rows = collect_rows(extract_locations(parsed(spark, map(json.dumps, posts))))
    actual = {row["msg_offset"]: [row["longitude"], row["latitude"]] for row in rows}
    for offset, post in enumerate(posts):
        assert actual.get(offset) == expected_location(post), post


def test_message_is_malformed_iff_not_json_object(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    valid = json.dumps(SAMPLE_POST)
    typos = ["", *'{}[],:"\\\t0-.e']
    payloads = [
        valid[:i] + typo + valid[i + skip :]
        for i in range(len(valid))
        for typo in typos
        for skip in (0, 1)
    ]
    for row in collect_rows(parsed(spark, payloads).select("payload", "reason")):
        assert (row["reason"] != "malformed") == is_json_object(row["payload"]), row
