"""SentencePiece encoding using streaming Viterbi search, and decoding back to text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from moodline.llm.batches import (
    CHUNK_BYTES,
    chunk_bounds,
    map_texts,
    lengths_to_offsets,
    iter_text_chunks,
)
from moodline.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from moodline.llm.segments import split_at_word_boundaries
from moodline.llm.viterbi import BatchedViterbiSearch, ViterbiSearch
from moodline.operators.per_worker import WorkerCache
from moodline.sources.files import Location

# Decoded form of the unknown token.
UNKNOWN_TEXT = " ⁇ "

_CHUNK_BYTES = 1 << 20
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceTokenizer:
    """Column functions for a SentencePiece model. All operations are row-wise and require no shuffle."""

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        model_bytes = Location(spark, model_path).read_bytes()
        self._codec = WorkerCache(spark, PieceCodec, model_bytes)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS or EOS tokens. Null or empty text yields an empty array."""
        codec = self._codec
        return map_texts(
            text, lambda texts: codec.value.encode(texts), "array<int>", _CHUNK_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, or to null if the array is null or has a null or out-of-vocabulary id.

        A round trip returns the text as normalised by the model, with ``▁`` decoded as a space.
        """
        codec = self._codec

        @F.arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            chunks = chunk_bounds(
                id_lists.value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES
            )
            return pa.concat_arrays(
                [codec.value.decode(id_lists[start:stop]) for start, stop in chunks]
            )

        return decode(ids)

    def encode_documents(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip`` (whether decoding is lossless) for each row.

        Duplicate rows and rows with null ids are preserved. Other columns are ignored.
        """
        codec = self._codec

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
                texts = chunk["text"].fill_null("")
                ids = codec.value.encode(texts)
                round_trip = pc.equal(codec.value.decode(ids), texts)
                columns = [
                    chunk["doc_id"],
                    ids,
                    ids.value_lengths().cast(pa.int64()),
                    round_trip,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "ids", "n_tokens", "round_trip"]
                )

        schema = "doc_id bigint, ids array<int>, n_tokens bigint, round_trip boolean"
        return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            encode_batches, schema
        )


class PieceCodec:
    """Worker-side encoder and decoder. The ``sentencepiece`` library is used only for text normalisation."""

    def __init__(self, model_bytes: bytes) -> None:
        self._content = model_bytes
        self._model = PieceModel.parse(model_bytes)
        if any(" " in piece.lstrip(" ") for piece in self._model.pieces):
            raise ValueError("models whose pieces span several words are not supported")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of ids. Pieces never span words, so each distinct word is searched once."""
        normalized = [
            self._normalizer.normalize(text).replace(SPACE_MARK, " ").encode()
            for text in texts.to_pylist()
        ]
        segments, text_offsets = split_at_word_boundaries(normalized)
        id_lists = self._search.encode(segments.dictionary.to_pylist()).take(
            segments.indices
        )
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()[text_offsets]
        if self._model.unknown_id in ids:
            ids, offsets = self._fuse_unknown(ids, offsets)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._surfaces)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, surfaces, mask=id_lists.is_null()),
            b"",
        )
        return pa.array(
            [
                None if data is None else self._as_text(data)
                for data in joined.to_pylist()
            ],
            pa.string(),
        )

    def _fuse_unknown(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown tokens within each text into a single unknown token."""
        is_known = ids != self._model.unknown_id
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = is_known[1:] | is_known[:-1]
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]

    def _as_text(self, data: bytes) -> str:
        try:
            text = data.decode()
        except UnicodeDecodeError:
            text = _ESCAPED_BYTE.sub(
                "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
            )
        return text.removeprefix(" ") if self._model.adds_space else text

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _search(self) -> BatchedViterbiSearch:
        return BatchedViterbiSearch(ViterbiSearch(self._model))

    @cached_property
    def _surfaces(self) -> pa.Array:
        surfaces = [b""] * len(self._model.pieces)
        for piece, piece_id in self._model.ids_of(PieceType.NORMAL).items():
            surfaces[piece_id] = piece.encode()
        for piece, piece_id in self._model.ids_of(PieceType.BYTE).items():
            surfaces[piece_id] = bytes([int(piece.strip("<>"), 16)])
        surfaces[self._model.unknown_id] = UNKNOWN_TEXT.encode()
        return pa.array(surfaces, pa.binary())
