"""Tests that token ids match the SentencePiece library for the BPE model and a synthetic unigram model."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from moodline.llm.piece_model import PieceType, PieceModel
from moodline.llm.pieces import PieceCodec, PieceTokenizer
from moodline.llm.tables import SENTENCEPIECE_FILE, tokenizer_path
from moodline.llm.viterbi import INITIAL_WINDOW, ViterbiSearch
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    prose,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)

TOKENIZER_PATH = tokenizer_path(SENTENCEPIECE_FILE)
MODEL_BYTES = Path(TOKENIZER_PATH.removeprefix("file://")).read_bytes()
LIBRARY = SentencePieceProcessor(model_proto=MODEL_BYTES)
CODEC = PieceCodec(MODEL_BYTES)


def build_model_file(pieces):
    """Serialize (piece, score, piece_type) tuples as a unigram model in protobuf format."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece, score, piece_type):
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    return b"".join(encode_piece(*piece) for piece in pieces) + encode_field(
        3, encode_field(1, b"identity")
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text(" ▁\naeht-=0é"), min_size=1, max_size=4))
def test_encode_matches_sentencepiece(texts):
    assert CODEC.encode(pa.array(texts)).to_pylist() == LIBRARY.encode(texts)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=12))
def test_decode_matches_sentencepiece(ids):
    ids = [272, *ids]
    assert CODEC.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        LIBRARY.decode(ids)
    ]


def test_unigram_model_selects_most_likely_segmentation():
    rng = random.Random(1)
    words = {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(80)}
    pieces = sorted(
        {"▁", "a", "b", "c", *words, *(f"▁{word}" for word in sorted(words)[::3])}
    )
    model_bytes = build_model_file(
        [
            ("<unk>", 0, PieceType.UNKNOWN),
            *((piece, -rng.uniform(2, 9), PieceType.NORMAL) for piece in pieces),
        ]
    )
    reference = SentencePieceProcessor(model_proto=model_bytes)
    texts = [
        "".join(rng.choices("aaabbcc ?", k=rng.randrange(60))) for _ in range(300)
    ] + ["??", "?", "abc" * 700]

    for actual, expected in zip(
        PieceCodec(model_bytes).encode(pa.array(texts)).to_pylist(),
        reference.encode(texts),
    ):
        # Ignore order: permutations of the same pieces are equally likely, so only rounding breaks the tie.
        assert sorted(actual) == sorted(expected) and reference.decode(
            actual
        ) == reference.decode(expected)


@pytest.mark.parametrize(
    "text",
    [prose(800, seed=1).replace(" ", ""), "a" * 3_000, " " * 3_000, "-=" * 1_500],
)
def test_viterbi_window_and_pending_paths_stay_bounded(text):
    model = PieceModel.parse(MODEL_BYTES)
    search, window, max_piece_len = (
        ViterbiSearch(model),
        INITIAL_WINDOW,
        max(map(len, model.pieces)),
    )
    for character in text:
        _, window = search.advance(window, character)
        assert len(window) <= max_piece_len and all(
            len("".join(path)) <= 4 * max_piece_len for _, _, path in window
        )


def test_step_cache_eviction_does_not_change_ids(monkeypatch):
    monkeypatch.setattr("moodline.llm.viterbi.REMEMBERED_STEPS", 10)
    for seed in range(3):
        assert CODEC.encode(pa.array([prose(50, seed)])).to_pylist() == [
            LIBRARY.encode(prose(50, seed))
        ]


def test_encodes_edge_case_rows_and_reports_round_trip_status(spark):
    rows = [*make_edge_case_rows("some text"), (7, "the mark ▁ becomes a space")]
    tokenizer = PieceTokenizer(spark, TOKENIZER_PATH)
    expected = [
        (doc_id, ids := LIBRARY.encode(text or ""), len(ids), doc_id != 7)
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        tokenizer.encode_documents(with_conflicting_columns(table(spark, rows)))
    ) == to_sorted_tuples(expected)
    assert tokenizer.encode_documents(documents(spark, [])).collect() == []


def test_invalid_ids_decode_to_null(spark):
    ids_df = table(
        spark,
        list(enumerate([[272], [], None, [272, None], [-1], [32_000]])),
        "at int, ids array<int>",
    )
    decoded_df = ids_df.select(
        "at", PieceTokenizer(spark, TOKENIZER_PATH).decode("ids")
    )
    assert to_sorted_tuples(decoded_df) == list(
        enumerate(["the", "", None, None, None, None])
    )


def test_parse_rejects_unsupported_model():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(
            build_model_file(
                [("<unk>", 0, PieceType.UNKNOWN), ("<sep>", 0, PieceType.USER_DEFINED)]
            )
        )
