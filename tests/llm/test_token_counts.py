"""Tests that token counts match the encoding lengths from the ``tokenizers`` library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodline.llm.tables import BYTE_BPE_FILE, tokenizer_path
from moodline.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)

TOKENIZER_PATH = tokenizer_path(BYTE_BPE_FILE)
FILE = Path(TOKENIZER_PATH.removeprefix("file://"))
LIBRARY = Tokenizer.from_file(str(FILE))
COUNTER = TokenCounter(FILE.read_bytes())

FRAGMENTS = [
    *" \t\n\x1c\x85\xa0 　é汉1½!'a",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|endoftext",
    "©",
]


def expected_count(text):
    return len(LIBRARY.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_reference_for_arbitrary_text(texts):
    assert COUNTER.count(pa.array(texts)).to_pylist() == list(
        map(expected_count, texts)
    )


def test_counts_match_reference_across_unicode_versions():
    code_points = [*range(0x300), *range(0x300, 0xD800, 7), *range(0xE000, 0x40000, 7)]
    texts = [f"{chr(code_point)}'s 1{chr(code_point)}'re" for code_point in code_points]
    assert COUNTER.count(pa.array(texts)).to_pylist() == list(
        map(expected_count, texts)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*make_edge_case_rows("some text"), (7, "é" * 100_000)]
    expected = [
        (doc_id, len((text or "").encode()), expected_count(text))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        count_tokens(with_conflicting_columns(table(spark, rows)), TOKENIZER_PATH)
    ) == to_sorted_tuples(expected)
    assert count_tokens(documents(spark, []), TOKENIZER_PATH).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(FILE.with_name("word_bpe_49k.json").read_bytes())
