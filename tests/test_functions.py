"""Tests for column functions against hand-computed results. All posts and messages are synthetic."""

from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodline.functions import (
    audience,
    clock,
    json_text,
    messages,
    numbers,
    phrases,
    polarity,
    terms,
    text,
)
from moodline.models.trees import build_shallow_trees
from moodline.operators.word_table import Sequences
from tests.support import evaluate_expression

BASE_TIMESTAMP = datetime(2024, 3, 9, 12, 17, 31, tzinfo=UTC)

# Maps each function to (input data type, {input: expected output}).
EXAMPLES = {
    text.plain_words: (
        "string",
        {
            "RT @name: Start NOW #tag": ["stanow"],
            "see https://s.example/a?b=word http//x.y  z": ["see", "b", "word", "z"],
            "line\nbreak a_b c3po café": ["linebreak", "caf"],
            "httphttp://a://b c": ["c"],
            "": [],
        },
    ),
    text.vector_words: (
        "string",
        {"It's 10/10!<br />ÉTÉ a_b\u00a0c": ["its", "<br", ">été", "a_b\u00a0c"]},
    ),
    text.split_sentences: (
        "string",
        {
            " One. Two!?\n3.5\nmore.\u00a0x ": ["One.", "Two!?", "3.5\nmore.\u00a0x"],
            " \t": [],
            None: None,
        },
    ),
    text.keywords_in: (
        "string",
        {"#OSCARs and footBall, football": ["football", "oscar"], "o\u017fcar": []},
    ),
    text.preview: (
        "string",
        {"😍" * 49: "😍" * 49, "x" * 50: "x" * 50 + "..", "y" * 51: "y" * 50 + ".."},
    ),
    audience.language_group: (
        "string",
        {
            "en-gb": "en",
            "jp": "ja",
            "spa": "es",
            "po": "pt",
            "EN": "ot",
            "e": "ot",
            "": "ot",
            None: None,
        },
    ),
    audience.follower_level: (
        "int",
        {
            -1: "200",
            200: "200",
            201: "800",
            10**6: "1kk",
            10**6 + 1: "1kk+",
            None: None,
        },
    ),
    polarity.polarity_of_class: (
        "double",
        {-1.0: 0, 0.0: 0, 0.1: -1, 1.99: -1, 2.0: 0, 3.0: 1, 4.0: 1, 5.0: 0},
    ),
    polarity.polarity_of_label: ("int", {0: -1, 2: 0, 4: 1, 3: 0}),
    polarity.polarity_of_probability: ("double", {0.8: -1, 0.81: 1}),
    polarity.mood: (
        "int",
        {1: "positive", 0: "neutral", -1: "negative", 7: "negative", None: "negative"},
    ),
    numbers.cell_number: (
        "string",
        {
            " 4.5 ": 4.5,
            "+7": 7.0,
            "1.2e+03": 1200.0,
            "": None,
            "NaN": None,
            "1e999": None,
            "12,5": None,
            "3d": None,
        },
    ),
    clock.parse_date_text: (
        "string",
        {
            "Xyz Mar 09 20:17:31 +0800 2024": BASE_TIMESTAMP,
            "Thu Feb 30 10:00:00 +0000 2024": None,
            "Sat Mar 09": None,
        },
    ),
    clock.format_utc: (
        "timestamp",
        {BASE_TIMESTAMP: "Sat Mar 09 12:17:31 +0000 2024", None: None},
    ),
    json_text.is_object: (
        "string",
        {
            " {} ": True,
            '{"a": [1]}': True,
            "{} x": False,
            "{},{}": False,
            "[{}]": False,
            "null": False,
            None: False,
        },
    ),
    messages.parse_follower_counts: (
        "string",
        {
            "1|2|3|4|5|6|7|08": [1, 2, 3, 4, 5, 6, 7, 8],
            "1|2|3|4|5|6|7": None,
            "ping-alive": None,
        },
    ),
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    data_type, cases = EXAMPLES[function]
    assert evaluate_expression(spark, function, list(cases), data_type) == list(
        cases.values()
    )


def test_sums_token_counts_on_hash_collision(spark):
    def vectorize(tokens):
        return terms.sparse_vector(terms.hashed_terms(tokens, width=1), width=1)

    (vector,) = evaluate_expression(
        spark, vectorize, [["b", "a", "b"]], "array<string>"
    )
    assert (vector["indices"], vector["values"]) == ([0], [3.0])


def test_record_round_trips_through_delimited_line_and_json(spark):
    line = '7¦null¦ a "b" ¦1¦-1¦0¦1.5¦-1.0¦¦Sat Mar 09 12:17:31 +0000 2024'
    record_df = (
        spark.range(1)
        .select(messages.parse_record_line(F.lit(line)).alias("record"))
        .select("record.*")
    )
    round_trip_df = record_df.select(
        messages.parse_record_json(messages.record_to_json()).alias("record")
    ).select("record.*")
    assert (
        round_trip_df.select(
            messages.format_delimited_line(
                round_trip_df.columns, messages.RECORD_SEPARATOR
            )
        ).first()[0]
        == line
    )


def test_builds_shallow_trees_from_sentences(spark):
    def format_bracketed_tree(nodes):
        flags = np.isin(nodes, ["a", "of", "its", "but", "too"])[:, None]
        indices = np.arange(len(nodes))
        forest = build_shallow_trees(
            Sequences(np.array([len(nodes)]), indices, indices, pa.array(nodes), flags)
        )
        nodes = np.array(nodes)[forest.leaves]
        for parents, count in forest.levels:
            nodes = np.array(
                [f"({' '.join(nodes[parents == parent])})" for parent in range(count)]
            )
        return nodes.item()

    expected_trees = {
        "A fine film of its kind, but too long.": "(((a fine film) (of its kind)) ((but too long)))",
        "Fine (1|2) - dull too": "(((fine)) () () ((dull) (too)))",
        "42!": "(())",
    }
    token_lists = evaluate_expression(
        spark,
        lambda sentence: phrases.words_with_boundary_markers(F.array(sentence)),
        list(expected_trees),
    )
    assert list(map(format_bracketed_tree, token_lists)) == list(
        expected_trees.values()
    )
