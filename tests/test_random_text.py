"""Fuzz text processing against plain Python implementations, using random strings built from edge-case fragments."""

import csv
import json
import math
import random
import re
import statistics
from collections import Counter
from datetime import UTC, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from moodline.functions import json_text, text
from moodline.functions.numbers import cell_number
from moodline.operators.histogram import BIN_RULES, histogram
from moodline.operators.parsing import parse_labelled_lines
from moodline.sources.tables import SCHEMAS, empty_table, stream_table, table_path
from moodline.sources.text_files import read_tab_separated, write_tab_separated
from moodline.streaming.intake import ArchiveJob
from tests.support import (
    assert_same_rows,
    evaluate_expression,
    group_rows,
    collect_rows,
)

TEXT_FRAGMENTS = [
    "rt",
    "RT",
    "http",
    "htt",
    "s",
    "://",
    "//",
    "ab",
    "Z",
    "É",
    "ΑΣ",
    "İ",
    "\u212a",
    "😍",
    *"@#_1.!?%-/,'|",
]
WHITESPACE_CHARS = [*" \t\n\r\x0b\f\u00a0\x85\u2028\x1c\x00\ufeff"]


def make_random_strings(fragments, count=4_000, longest=12):
    rng = random.Random(13)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


def plain_words(post):
    cleaned = post.lower()
    for pattern, _ in text.NOISE_PATTERNS:
        cleaned = re.sub(pattern, "", cleaned, flags=re.ASCII)
    return [
        token
        for token in re.split(r"\W+", cleaned, flags=re.ASCII)
        if re.fullmatch("[a-z]+", token)
    ]


def vector_words(review):
    tokens = (
        re.sub(r"""[0-9.:,"'()\[\]|/?!;]""", "", token).lower()
        for token in re.split("[ \t\n\r\f]", review)
    )
    return [token for token in tokens if token]


def split_sentences(post):
    sentences = (
        sentence.strip(" \t\n\r\x0b\f")
        for sentence in re.split(r"(?<=[.!?])\s+", post, flags=re.ASCII)
    )
    return [sentence for sentence in sentences if sentence]


@pytest.mark.parametrize("rule", [plain_words, vector_words, split_sentences])
def test_word_and_sentence_tokenization_matches_python(spark, rule):
    texts = make_random_strings(TEXT_FRAGMENTS + WHITESPACE_CHARS + [" "] * 5)
    for value, actual in zip(
        texts,
        evaluate_expression(spark, getattr(text, rule.__name__), texts),
        strict=True,
    ):
        assert actual == rule(value), repr(value)


def test_numeric_cell_parsing_matches_python(spark):
    cells = make_random_strings([*"0123456789.. +-eEdx,\t", "٣", "999"], longest=5)
    for cell, actual in zip(
        cells, evaluate_expression(spark, cell_number, cells), strict=True
    ):
        is_number = re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell, re.ASCII
        )
        assert actual == (
            float(cell) if is_number and math.isfinite(float(cell)) else None
        ), repr(cell)


def test_count_message_parsing_matches_python(spark):
    def parse_expected_counts(payload):
        try:
            counts = json.loads(payload)
        except ValueError:
            return None
        return counts if all(type(value) is int for value in counts.values()) else None

    fragments = [
        '"en":1',
        '"en":2',
        '"a\\"b" : -30',
        '"\\u0066r":0',
        '"\\q":1',
        '"\t":1',
        *",,,,, 0.e}",
    ]
    payloads = [f"{{{body}}}" for body in make_random_strings(fragments, longest=5)]
    for payload, actual in zip(
        payloads,
        evaluate_expression(spark, json_text.parse_counts, payloads),
        strict=True,
    ):
        expected = parse_expected_counts(payload)
        assert (actual and sorted(actual)) == (
            None if expected is None else sorted(expected.items())
        ), payload


def test_csv_line_parsing_matches_python(spark):
    lines = [
        "4,1,d,," + suffix
        for suffix in make_random_strings([*'""",,a \\', '""'], longest=7)
    ]
    rows = collect_rows(
        parse_labelled_lines(
            spark.createDataFrame([(line,) for line in lines], "csv_line string")
        )
    )
    pattern = '([^",]*|"([^"]|"")*")'
    for row in rows:
        fields = (
            next(csv.reader([row["csv_line"]]))
            if re.fullmatch(",".join([pattern] * 6), row["csv_line"])
            else None
        )
        assert row["verdict"] == (
            "malformed" if not fields else "ok" if fields[5] else "no_text"
        ), row
        assert row["verdict"] != "ok" or (
            row["screen_name"] or "",
            row["status"],
        ) == tuple(fields[4:]), row


def test_tsv_round_trip_preserves_text(spark, tmp_path):
    texts = [
        None,
        *make_random_strings([*WHITESPACE_CHARS, *'""\\\\#a', "null", "😍"], longest=4),
    ]
    schema = "id int, first string, second string"
    df = spark.createDataFrame(
        [(i, value, texts[-i]) for i, value in enumerate(texts)], schema
    )
    write_tab_separated(df, str(tmp_path))
    assert_same_rows(
        collect_rows(read_tab_separated(spark, str(tmp_path), schema)), collect_rows(df)
    )


def test_archive_round_trip_preserves_text_and_timestamps(spark, folder):
    years = [1, 1500, 1582, 1969, 2024, 9999]
    times = [
        datetime(year, 10, 10, 1, 2, 3, 456_789, UTC).isoformat() for year in years
    ]
    rows = [
        (i, times[i % len(times)], value)
        for i, value in enumerate(
            make_random_strings([*WHITESPACE_CHARS, *'"\\a', "😍"])
        )
    ]
    posts = spark.createDataFrame(
        rows, "msg_offset long, created_at string, text string"
    )
    posts = posts.withColumn("created_at", F.to_timestamp("created_at")).to(
        empty_table(spark, SCHEMAS["posts"]).schema
    )
    posts.write.parquet(table_path(folder.path, "posts"))
    archived = (
        ArchiveJob(folder / "job").run(stream_table(spark, folder.path, "posts")).read()
    )
    assert_same_rows(collect_rows(archived), collect_rows(posts))


def compute_exact_histogram(cells, rule):
    """Compute histogram bin edges and counts using exact rational arithmetic."""
    values = sorted(map(Fraction, cells))
    count, span = len(values), values[-1] - values[0]
    low_quartile, _, high_quartile = statistics.quantiles(values, method="inclusive")
    if rule == "freedmanDiaconis" and low_quartile == high_quartile:
        return []
    n_bins = {
        "squareRoot": lambda: min(math.ceil(math.sqrt(count)), 50),
        "sturges": lambda: math.ceil(math.log2(count)) + 1,
        "scott": lambda: math.ceil(
            span / (3.5 * float(statistics.stdev(values)) * count ** (-1 / 3)) - 1e-9
        ),
        "freedmanDiaconis": lambda: math.ceil(
            span / (2 * (high_quartile - low_quartile) * count ** (-1 / 3)) - 1e-9
        ),
    }[rule]()
    scale = Fraction(10) ** math.floor(math.log10(span / n_bins))
    width = scale * next(
        d
        for d, bound in [(10, 50), (5, 10), (2, 2), (1, 0)]
        if (span / n_bins / scale) ** 2 >= bound
    )
    counts = Counter(value // width for value in values)
    bin_indices = range(math.ceil(values[0] / width) - 1, values[-1] // width + 1)
    return [(float(k * width), float((k + 1) * width), counts[k]) for k in bin_indices]


def test_histogram_matches_exact_reference_across_magnitudes(spark):
    rng, series = random.Random(17), {}
    for key, exponent in enumerate([*range(-12, 13), -40, -25, 25, 40] * 4):
        base = rng.choice([0, -500, 123_456])
        series[key] = [
            f"{base + step}e{exponent}"
            for step in [0, 41, *rng.choices(range(60), k=rng.randint(0, 60))]
        ]
    df = spark.createDataFrame(
        [(key, cell) for key, cells in series.items() for cell in cells],
        "key int, y string",
    )
    bins = histogram(
        df.withColumn("y", cell_number(F.col("y"))), ["key"], "y", list(BIN_RULES)
    ).orderBy("bin_no")
    histograms = group_rows(collect_rows(bins), "key", "rule_name")
    for key, cells in series.items():
        for rule in BIN_RULES:
            actual = [
                (row["x0"], row["x1"], row["value_count"])
                for row in histograms.get((key, rule), [])
            ]
            assert actual == compute_exact_histogram(cells, rule), (cells, rule)
