"""Tests that line deduplication matches a pure-Python reference implementation."""

import random
import re
from collections import defaultdict

import pytest

from moodline.llm.lines import dedup_lines, drop_repeated_lines
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    prose,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)

SHARED_LINE = "this line is in many documents"
LINES = [
    SHARED_LINE,
    f" \t{SHARED_LINE.upper()}\r",
    f"\xa0{SHARED_LINE}",
    "",
    "short",
    "x" * 19,
    "😍" * 20,
]
LINES += ["é" * 20, "É" * 20 + "A", "É" * 20 + "a", "É" * 20]


def key_of(line):
    return re.sub("[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r"))


def expected_rows(rows):
    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for key in map(key_of, (text or "").split("\n")):
            doc_ids_by_key[key] |= {doc_id} - {None} if len(key) >= 20 else set()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped_indices = [
            i
            for i, line in enumerate(lines)
            if len(ids := doc_ids_by_key[key_of(line)]) >= 3 and doc_id != max(ids)
        ]
        deduped_text = "\n".join(
            lines[i] for i in sorted(set(range(len(lines))) - set(dropped_indices))
        )
        yield doc_id, text and deduped_text, len(lines), dropped_indices


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    line_pool = LINES + [prose(6, seed) for seed in range(60)]
    random_rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randrange(12))))
        for doc_id in range(40)
    ]
    return [
        *random_rows,
        *make_edge_case_rows(f"{SHARED_LINE}\n\n{SHARED_LINE}\n"),
        (50, f"{SHARED_LINE}\nkept\n" * 30_000),
    ]


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_dedup_lines_matches_reference_implementation(
    request, session, rows, monkeypatch
):
    monkeypatch.setattr("moodline.operators.lookup.ROWS_PER_SALT", 1_000)
    deduped_df = dedup_lines(
        with_conflicting_columns(table(request.getfixturevalue(session), rows))
    )
    assert to_sorted_tuples(deduped_df) == to_sorted_tuples(list(expected_rows(rows)))


def test_drop_repeated_lines_preserves_rows_and_schema_and_updates_n_chars(spark, rows):
    input_df = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "-1L AS n_chars"
    )
    deduped_df = drop_repeated_lines(input_df)
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text, _, _ in expected_rows(rows)
    ]
    assert deduped_df.dtypes == input_df.dtypes and to_sorted_tuples(
        deduped_df, "doc_id", "text", "n_chars"
    ) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        deduped_df.select("row", "lines", "dropped").distinct()
    ) == [("extra",) * 3]


def test_handles_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
