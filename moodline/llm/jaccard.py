"""Document self-join on the Jaccard similarity of word n-grams.

Texts with identical n-gram sets are deduplicated first. An LSH forest groups the rest into candidate
neighbourhoods, and every pair within a neighbourhood is verified exactly, so there are no false positives.
When only cluster ids are needed, already connected pairs in large neighbourhoods are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.batches import distinct_in_rows, map_texts
from moodline.llm.components import connected_components
from moodline.llm.forest import LSHForest
from moodline.llm.rows import ROW_KEY, join_by_id, with_row_key
from moodline.llm.tiles import (
    SimilarPairs,
    Shingler,
    adjacent_tiles,
    all_tiles,
    assign_blocks,
    non_core_tiles,
    verify,
)
from moodline.llm.words import WordSplitter
from moodline.operators.lookup import lookup_join
from moodline.sources.scratch import materialize


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``words``-grams have a Jaccard similarity of at least ``threshold``.

    Text is split on whitespace and lowercased. A text with fewer than ``words`` words is a single n-gram,
    so it matches only its duplicates; null, empty and blank texts are duplicates of each other.
    Rows that share an id are treated as one document, represented by the text with the smallest hash.
    Rows with a null id are excluded from matching. Texts are never truncated, other columns are ignored,
    and empty input produces empty output.
    """

    words: int = 5
    threshold: float = 0.8
    forest: LSHForest = field(default_factory=LSHForest)

    def classes(self, documents: DataFrame) -> DataFrame:
        """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``n_links`` for each document.

        ``class_id`` is the smallest id in the document's connected component. ``n_links`` is the number
        of other documents similar to this one, including exact duplicates.
        """
        index = self._index(documents)
        summaries = materialize(
            self._summaries(index, all_tiles(self._candidates(index)))
        )
        components = connected_components(summaries, "original", "root").toDF(
            "original", "class_id"
        )
        link_counts = summaries.groupBy("original").agg(
            F.sum("n_links").alias("n_links")
        )
        classes = _with_classes(index, link_counts.join(components, "original", "left"))
        return classes.select(
            "doc_id",
            "class_id",
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        )

    def class_ids(self, documents: DataFrame) -> DataFrame:
        """Return the same ``doc_id`` and ``class_id`` as ``classes``, without counting links.

        Counting links in a large near-duplicate cluster requires comparing every pair. Connecting it is
        linear in its size, plus the pairs involving candidates that the first pass leaves unconnected.
        """
        index = self._index(documents)
        return _with_classes(index, self._components(index)).select(
            "doc_id", "class_id"
        )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the similar pairs of distinct texts and a mapping from each document to its canonical id.

        The first DataFrame has ``doc_id``, a larger ``other_id`` and their ``jaccard`` similarity. The
        second maps every ``doc_id`` to its ``original``, the smallest id with the same n-gram set.
        """
        index = self._index(documents)
        schedule = all_tiles(self._candidates(index))
        schema = "doc_id bigint, other_id bigint, jaccard double"
        links = verify(
            schedule, index.rows, self._shingler(), self.threshold, _list_pairs, schema
        )
        return links, _with_originals(index).select("doc_id", "original")

    def drop_near_duplicates(self, documents: DataFrame) -> DataFrame:
        """Keep one row per cluster, the one with the smallest id. All columns and null-id rows are preserved."""
        index = self._index(documents)
        classes = _with_classes(index, self._components(index)).withColumn(
            "stays", F.expr("doc_id = class_id")
        )
        duplicates = materialize(
            classes.filter("NOT stays OR n_rows > 1").select(
                "doc_id", *ROW_KEY, "stays"
            )
        )
        deduplicated = join_by_id(
            index.rows, duplicates.select("doc_id"), ["doc_id"], "left_anti"
        ).select("row")
        canonical_keys = duplicates.filter("stays").select(*ROW_KEY)
        if canonical_keys.count():
            canonical_rows = join_by_id(
                index.rows, canonical_keys, ROW_KEY, "left_semi"
            )
            deduplicated = deduplicated.union(
                canonical_rows.dropDuplicates(list(ROW_KEY)).select("row")
            )
        return deduplicated.select("row.*")

    def _shingler(self) -> Shingler:
        splitter = WordSplitter(keep_punctuation=True)
        return lambda texts: distinct_in_rows(
            *splitter.grams(splitter.split(texts), self.words, whole_if_short=True)
        )

    def _index(self, documents: DataFrame) -> _Index:
        shingler = self._shingler()

        def compute_sketches(texts: pa.Array) -> pa.Array:
            shingles, sizes = shingler(texts)
            digests = [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, np.cumsum(sizes)[:-1])
            ]
            fields = [
                pa.array(digests),
                pa.array(sizes),
                self.forest.signatures(shingles, sizes),
            ]
            return pa.StructArray.from_arrays(fields, ["digest", "size", "signature"])

        rows = with_row_key(documents)
        sketch = map_texts(
            "text",
            compute_sketches,
            "struct<digest binary, size bigint, signature binary>",
        )
        sketches = rows.filter("doc_id IS NOT NULL").select(
            *ROW_KEY, sketch.alias("sketch")
        )
        signatures = materialize(sketches.select(*ROW_KEY, "sketch.*"))
        canonical_text = F.min(F.struct("row_hash", "digest", "size")).alias("text")
        by_id = signatures.groupBy("row_id").agg(
            canonical_text, F.count("*").alias("n_rows")
        )
        ids = materialize(
            by_id.select(F.col("row_id").alias("doc_id"), "row_id", "text.*", "n_rows")
        )
        canonical_doc = F.min(F.struct("doc_id", *ROW_KEY, "size")).alias("original")
        by_digest = ids.groupBy("digest").agg(
            canonical_doc, F.count("*").alias("copies")
        )
        return _Index(
            rows,
            signatures,
            ids,
            materialize(by_digest.select("digest", "original.*", "copies")),
        )

    def _candidates(self, index: _Index) -> DataFrame:
        signatures = index.signed.select("digest", "signature").dropDuplicates(
            ["digest"]
        )
        unique_docs = signatures.join(index.originals, "digest").select(
            "doc_id", "signature"
        )
        return assign_blocks(
            self.forest.neighbourhoods(unique_docs, self.threshold).join(
                index.originals.drop("digest"), "doc_id"
            )
        )

    def _summaries(self, index: _Index, schedule: DataFrame) -> DataFrame:
        schema = "original bigint, root bigint, n_links bigint"
        return verify(
            schedule,
            index.rows,
            self._shingler(),
            self.threshold,
            _summarize_links,
            schema,
        )

    def _components(self, index: _Index) -> DataFrame:
        """Return the ``class_id`` of each ``original`` that is connected to a smaller id."""
        candidates = self._candidates(index)
        components = connected_components(
            self._summaries(index, adjacent_tiles(candidates)), "original", "root"
        )
        pending = candidates.filter("blocks > 2")
        if pending.count():
            labelled = pending.join(
                components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
            )
            schedule = non_core_tiles(
                labelled.withColumn("component", F.coalesce("component", "doc_id"))
            )
            extra_edges = self._summaries(index, schedule).select("original", "root")
            components = connected_components(
                extra_edges.union(components), "original", "root"
            )
        return components.toDF("original", "class_id")


@dataclass(frozen=True)
class _Index:
    """Intermediate tables: the keyed rows, their signatures, one row per id, and one row per distinct n-gram set."""

    rows: DataFrame
    signed: DataFrame
    ids: DataFrame
    originals: DataFrame


def _with_originals(index: _Index) -> DataFrame:
    duplicated = index.originals.filter("copies > 1").select(
        "digest", F.col("doc_id").alias("original"), "copies"
    )
    joined = lookup_join(index.ids, duplicated, ["digest"], "left")
    return joined.withColumn("original", F.coalesce("original", "doc_id")).fillna(
        1, "copies"
    )


def _with_classes(index: _Index, class_lookup: DataFrame) -> DataFrame:
    joined = lookup_join(_with_originals(index), class_lookup, ["original"], "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "original"))


def _list_pairs(links: SimilarPairs) -> pa.Table:
    smaller_ids, larger_ids = links.doc_ids[np.sort([links.left, links.right], axis=0)]
    return pa.table(
        {"doc_id": smaller_ids, "other_id": larger_ids, "jaccard": links.similarities}
    )


def _summarize_links(links: SimilarPairs) -> pa.Table:
    """Return each linked text's count of similar documents and the smallest id in its component within this tile."""
    n_links = np.zeros(len(links.doc_ids), np.int64)
    roots = np.arange(len(links.doc_ids))
    np.add.at(n_links, links.left, links.copies[links.right])
    np.add.at(n_links, links.right, links.copies[links.left])
    while ((left := roots[links.left]) != (right := roots[links.right])).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.table(
        {"original": links.doc_ids, "root": links.doc_ids[roots], "n_links": n_links}
    ).filter(n_links > 0)
