"""Benchmark decontamination: detect exact, paraphrased and partial copies of benchmark items in training documents.

Matching uses seed-and-extend, with the items' word n-grams as seeds. A Bloom filter scan extracts candidate
passages, a join on the seeds pairs them with items, and local alignment scores each pair that shares enough
words to be a leak. Passages are normally aligned without a shuffle. They are shuffled only if they exceed the
hit or word limits, or if the items are too large to broadcast. The surrounding text is never shuffled.

Seeds are not filtered by frequency: an edited or partial copy may retain any one of the n-grams,
and the more often an item has leaked, the more frequent its words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.llm.alignment import MATCH, align
from moodline.llm.batches import (
    map_texts,
    lengths_to_offsets,
    positions_in_rows,
    iter_text_chunks,
)
from moodline.llm.bloom import build_bloom_filter, probe_bloom_filter
from moodline.llm.rows import ROW_KEY, join_by_id, with_row_key
from moodline.llm.words import WordSplitter
from moodline.operators.arrow import as_ragged_lists
from moodline.operators.layout import evaluate_once
from moodline.operators.lookup import fits_broadcast, lookup_join
from moodline.sources.scratch import materialize

# The broadcast path scans a passage's hits once per hit and copies its words once per item. These limits
# keep that cheaper than the subsequent alignment. Larger passages use the shuffle path, with the same result.
MAX_HITS_IN_PLACE = 64
MAX_WORDS_IN_PLACE = 4_096

_PASSAGE_SCHEMA = """doc_id bigint, row_id bigint, row_hash bigint, words array<bigint>, starts array<int>,
    stops array<int>, hits array<bigint>, places array<int>"""


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents against benchmark ``items``, a DataFrame with ``item_id`` and ``text`` columns.

    Words are lowercased runs of letters and digits. A match must contain a seed: any ``seed_words``
    consecutive words of the item. Alignment scores 2 per matching word and -1 per substitution,
    insertion or deletion. A match is a leak if its score is equivalent to ``long_match`` matching words,
    to both ``min_share`` of the item and ``short_match`` words, or to the whole item. Each document is
    evaluated independently.

    Null or empty texts and items shorter than a seed never match. Duplicate rows in either table
    count once, rows that share only an id are evaluated separately, and null ids are preserved.
    Texts are never truncated, and other columns are ignored. An empty item table produces no
    leaks, and an empty document table produces no rows.
    """

    items: DataFrame
    seed_words: int = 3
    min_share: float = 0.5
    short_match: int = 8
    long_match: int = 13

    def leaks(self, documents: DataFrame) -> DataFrame:
        """Return the best alignment of each leaked item in each document.

        The columns are ``doc_id``, ``item_id``, ``score``, ``share`` (fraction of the item's maximum score),
        and ``start`` and ``stop`` (zero-based code point offsets in the document). Ties go to the later position.
        """
        return self._leaks(with_row_key(documents)).drop(*ROW_KEY)

    def report(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``contaminated``, maximum ``share`` (or 0) and ``leaks`` sorted by item id."""
        rows = with_row_key(documents)
        sorted_leaks = F.sort_array(
            F.collect_list(F.struct("item_id", "score", "start", "stop"))
        )
        summary = (
            self._leaks(rows)
            .groupBy(*ROW_KEY)
            .agg(F.max("share").alias("share"), sorted_leaks.alias("leaks"))
        )
        return join_by_id(
            rows.select("doc_id", *ROW_KEY), summary, ROW_KEY, "left"
        ).select(
            "doc_id",
            F.col("leaks").isNotNull().alias("contaminated"),
            F.zeroifnull("share").alias("share"),
            F.coalesce("leaks", F.array()).alias("leaks"),
        )

    def drop_contaminated(self, documents: DataFrame) -> DataFrame:
        """Return the uncontaminated rows with all their original columns."""
        rows = with_row_key(documents)
        return join_by_id(
            rows, self._leaks(rows).select(*ROW_KEY), ROW_KEY, "left_anti"
        ).select("row.*")

    def _leaks(self, rows: DataFrame) -> DataFrame:
        items = materialize(self._split_items())
        seeds = materialize(
            items.select(
                "item_no", "n_words", F.posexplode("grams").alias("offset", "seed")
            )
        )
        (max_item_words,) = items.agg(F.zeroifnull(F.max("n_words"))).first()
        passages = materialize(
            self._passages(rows, seeds, _max_match_span(max_item_words))
        )
        pairs = _pair(passages, seeds, items)

        partial_threshold = F.greatest(
            F.col("n_words") * self.min_share, F.lit(self.short_match)
        )
        min_matches = F.least(partial_threshold, "n_words", F.lit(self.long_match))
        # Words missing from the passage cannot match. This bound prunes most spurious pairs without losing a leak.
        max_matches = F.col("n_words") - F.array_size(
            F.array_except("item_words", "words")
        )
        candidates = pairs.filter(max_matches >= min_matches)
        aligned = candidates.withColumn(
            "found", _alignment(F.col("item_words"), F.col("words"))
        )
        leak = F.struct(
            "found.score",
            (F.col("found.score") / (MATCH * F.col("n_words"))).alias("share"),
            F.get("starts", "found.start").alias("start"),
            F.get("stops", F.col("found.stop") - 1).alias("stop"),
        )
        leaks = aligned.filter(F.col("found.score") >= MATCH * min_matches)
        best_leaks = leaks.groupBy("doc_id", *ROW_KEY, "item_id").agg(
            F.max(leak).alias("leak")
        )
        return best_leaks.select("doc_id", *ROW_KEY, "item_id", "leak.*")

    def _split_items(self) -> DataFrame:
        """Deduplicate the items and tokenize each into word and n-gram hashes."""
        splitter, size = WordSplitter(), self.seed_words

        def tokenize(texts: pa.Array) -> pa.Array:
            words = splitter.split(texts)
            hashes, counts = splitter.grams(words, size)
            ngrams = pa.array(hashes.view(np.int64))
            fields = [
                as_ragged_lists(words.counts, pa.array(words.hashes.view(np.int64))),
                as_ragged_lists(counts, ngrams),
            ]
            return pa.StructArray.from_arrays(fields, ["item_words", "grams"])

        schema = "struct<item_words array<bigint>, grams array<bigint>>"
        items = (
            self.items.select("item_id", "text")
            .distinct()
            .withColumn("split", map_texts("text", tokenize, schema))
        )
        keyed_items = items.select(
            "item_id", F.xxhash64("item_id", "text").alias("item_no"), "split.*"
        )
        return keyed_items.withColumn("n_words", F.array_size("item_words"))

    def _passages(self, rows: DataFrame, seeds: DataFrame, max_span: int) -> DataFrame:
        bloom_broadcast = rows.sparkSession.sparkContext.broadcast(
            build_bloom_filter(seeds, "seed")
        )
        size = self.seed_words

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            splitter = WordSplitter()
            return (
                _extract_candidate_passages(
                    chunk, splitter, bloom_broadcast.value, size, max_span
                )
                for chunk in iter_text_chunks(batches)
            )

        passages = rows.select("doc_id", *ROW_KEY, "text").mapInArrow(
            scan_batches, _PASSAGE_SCHEMA
        )
        return passages.withColumn("passage_no", F.monotonically_increasing_id())


def _max_match_span(words: Column | int) -> Column | int:
    """Return the maximum number of words that ``words`` item words may span in an edited copy."""
    return 2 * words


def _extract_candidate_passages(
    chunk: pa.RecordBatch,
    splitter: WordSplitter,
    seeds: np.ndarray,
    size: int,
    max_span: int,
) -> pa.RecordBatch:
    """Extract the words within ``max_span`` of each Bloom filter hit, merging overlapping ranges into one passage."""
    words = splitter.split(chunk["text"])
    ngrams, ngram_counts = splitter.grams(words, size)
    hit_indices = probe_bloom_filter(seeds, ngrams.view(np.int64))
    ngram_offsets = lengths_to_offsets(ngram_counts)
    word_offsets = lengths_to_offsets(words.counts)
    hit_rows = np.searchsorted(ngram_offsets, hit_indices, side="right") - 1
    positions = word_offsets[hit_rows] + hit_indices - ngram_offsets[hit_rows]

    first_hits = np.flatnonzero(
        (np.diff(hit_rows, prepend=-1) > 0)
        | (np.diff(positions, prepend=0) > 2 * max_span)
    )
    n_hits = np.diff(first_hits, append=len(hit_indices))
    passage_rows = hit_rows[first_hits]
    passage_starts = np.maximum(
        positions[first_hits] - max_span, word_offsets[passage_rows]
    )
    lengths = (
        np.minimum(
            positions[first_hits + n_hits - 1] + max_span,
            word_offsets[passage_rows + 1],
        )
        - passage_starts
    )
    word_indices = np.repeat(passage_starts, lengths) + positions_in_rows(lengths)
    text_starts = np.repeat(words.text_starts[passage_rows], lengths)
    return pa.record_batch(
        {
            **{name: chunk[name].take(passage_rows) for name in ("doc_id", *ROW_KEY)},
            "words": as_ragged_lists(
                lengths, pa.array(words.hashes[word_indices].view(np.int64))
            ),
            "starts": as_ragged_lists(
                lengths, pa.array(words.starts[word_indices] - text_starts, pa.int32())
            ),
            "stops": as_ragged_lists(
                lengths, pa.array(words.stops[word_indices] - text_starts, pa.int32())
            ),
            "hits": as_ragged_lists(
                n_hits, pa.array(ngrams[hit_indices].view(np.int64))
            ),
            "places": as_ragged_lists(
                n_hits,
                pa.array(positions - np.repeat(passage_starts, n_hits), pa.int32()),
            ),
        }
    )


def _pair(passages: DataFrame, seeds: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per passage-item pair that shares a seed, with the passage sliced to the match window."""
    if not (fits_broadcast(seeds) and fits_broadcast(items)):
        return _pair_by_shuffle(passages, seeds, items)
    is_small = (F.array_size("hits") <= MAX_HITS_IN_PLACE) & (
        F.array_size("words") <= MAX_WORDS_IN_PLACE
    )
    broadcast_pairs = _pair_by_broadcast(passages.filter(is_small), items)
    return broadcast_pairs.unionByName(
        _pair_by_shuffle(passages.filter(~is_small), seeds, items)
    )


def _pair_by_broadcast(passages: DataFrame, items: DataFrame) -> DataFrame:
    """Pair passages with items using broadcast joins.

    Every joined row carries the full passage, so the first hit for an item is enough to find all shared seeds.
    """
    seeds = items.select("item_no", F.explode(F.array_distinct("grams")).alias("seed"))
    probes = passages.select("*", F.posexplode("hits").alias("hit_no", "seed"))
    hits = lookup_join(probes, seeds, ["seed"], checkpoint=False)
    item_hits = lookup_join(hits, items, ["item_no"], checkpoint=False)
    has_earlier_hit = F.arrays_overlap(F.slice("hits", 1, "hit_no"), "grams")
    pairs = item_hits.filter(~has_earlier_hit).withColumn(
        "shared", F.array_intersect("grams", "hits")
    )

    def earliest_start(seed: Column) -> Column:
        return _earliest_match_start(
            F.get("places", _first_index("hits", seed)), _last_index("grams", seed)
        )

    def latest_stop(seed: Column) -> Column:
        return _latest_match_stop(
            F.get("places", _last_index("hits", seed)), _first_index("grams", seed)
        )

    first = F.array_min(F.transform("shared", earliest_start))
    last = F.array_max(F.transform("shared", latest_stop))
    # Downstream filters reference the window and would otherwise recompute it for every joined hit.
    windows = evaluate_once(pairs, "window", _window(first, last))
    return _slice_to_window(windows).drop(
        "hits", "places", "grams", "hit_no", "seed", "shared"
    )


def _pair_by_shuffle(
    passages: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Pair passages with items using a shuffle join.

    Only the hits are joined to the seeds. The passages are shuffled once, to join them to their match windows.
    """
    probes = passages.select(
        "passage_no", F.inline(F.arrays_zip("hits", "places")).alias("seed", "place")
    )
    hits = lookup_join(probes, seeds, ["seed"], checkpoint=False)
    place, offset = F.col("place"), F.col("offset")
    first = F.min(_earliest_match_start(place, offset))
    last = F.max(_latest_match_stop(place, offset))
    windows = hits.groupBy("passage_no", "item_no").agg(
        _window(first, last).alias("window")
    )
    candidates = _slice_to_window(
        passages.drop("hits", "places").join(windows, "passage_no")
    )
    return lookup_join(candidates, items.drop("grams"), ["item_no"], checkpoint=False)


def _earliest_match_start(place: Column, offset: Column) -> Column:
    """Return the earliest match start for a seed at ``offset`` in the item and ``place`` in the passage."""
    return place - _max_match_span(offset)


def _latest_match_stop(place: Column, offset: Column) -> Column:
    """Return the latest match stop for a seed at ``offset`` in the item and ``place`` in the passage."""
    return place + _max_match_span(F.col("n_words") - offset)


def _window(first: Column, last: Column) -> Column:
    return F.struct(F.greatest(first, F.lit(0)).alias("first"), last.alias("last"))


def _slice_to_window(passages: DataFrame) -> DataFrame:
    first = F.col("window.first")
    last = F.col("window.last")
    sliced_columns = {
        name: F.slice(name, first + 1, last - first)
        for name in ("words", "starts", "stops")
    }
    return passages.withColumns(sliced_columns).drop("window")


def _first_index(array_col: str, value: Column) -> Column:
    return F.array_position(array_col, value) - 1


def _last_index(array_col: str, value: Column) -> Column:
    return F.array_size(array_col) - F.array_position(F.reverse(array_col), value)


def _alignment(item: Column, passage: Column) -> Column:
    @F.arrow_udf("struct<score int, start int, stop int>")
    def align_batch(items: pa.Array, passages: pa.Array) -> pa.Array:
        pairs = zip(items, passages, strict=True)
        alignments = np.array(
            [
                align(query.values.to_numpy(), target.values.to_numpy())
                for query, target in pairs
            ],
            np.int32,
        )
        return pa.StructArray.from_arrays(
            list(alignments.T), ["score", "start", "stop"]
        )

    return align_batch.asNondeterministic()(item, passage)
