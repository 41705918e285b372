"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) for finding near-duplicate candidates.

Each tree is a trie over its own MinHash values, stored as the sorted list of the texts' paths: a node
is a run of paths with a common prefix. Two texts of similarity s share a prefix of k values with
probability s^k. Starting from the leaves, each text's prefixes are shortened until the forest
reaches the target recall, and then further as long as the resulting node is still small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.batches import lengths_to_offsets
from moodline.llm.hashing import mix64
from moodline.operators.lookup import lookup_join
from moodline.sources.scratch import materialize

_LABEL_DTYPE = np.dtype("<u2")
# Up to this size, an all-pairs comparison is cheaper than replicating each text to several nodes.
_SMALL_NEIGHBOURHOOD = 100


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest, configured by its dimensions and the minimum recall for pairs at the similarity threshold.

    Once ``recall`` is met, prefixes are shortened down to ``shortest_prefix`` as long as the node holds at
    most ``small_node`` texts. The probability of finding a pair always increases with its similarity.
    """

    trees: int = 32
    depth: int = 8
    recall: float = 0.9999
    small_node: int = 8
    shortest_prefix: int = 4

    def recall_at(self, similarity: float, prefix_length: int) -> float:
        """Return the probability that two texts share a prefix of the given length in at least one tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Compute the MinHash signature (all path labels, as bytes) of each shingle set. Sets must be non-empty."""
        values = shingles.astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1]
        multipliers = (
            mix64(np.arange(self.trees * self.depth, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        # The low bits of a MinHash value are still uniformly distributed, so they serve as its label.
        labels = np.array(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        ).T
        return pa.array(
            [row.tobytes() for row in labels.astype(_LABEL_DTYPE)], pa.binary()
        )

    def neighbourhoods(self, signatures: DataFrame, threshold: float) -> DataFrame:
        """Assign (``doc_id``, ``signature``) rows to candidate groups, returning ``neighbourhood`` and ``doc_id``.

        Texts that share a node share a neighbourhood. Near-duplicates share nodes in most trees, so overlapping
        nodes within two hops of their minimum id are merged, and each text is checked roughly once.
        Nodes with little overlap, such as those of texts that only share a passage, are not merged: a
        large neighbourhood never has more pairs than its nodes combined.
        """
        if self.recall_at(threshold, 1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at {threshold}"
            )
        nodes = materialize(self._nodes(signatures, threshold))
        node_stats = nodes.groupBy("node").agg(
            F.min("doc_id").alias("neighbourhood"), F.count("*").alias("texts")
        )
        labelled = lookup_join(nodes, node_stats.filter("texts > 1"), ["node"])
        for key in ("doc_id", "node"):
            min_labels = labelled.groupBy(key).agg(
                F.min("neighbourhood").alias("neighbourhood")
            )
            labelled = lookup_join(labelled.drop("neighbourhood"), min_labels, [key])
        n_docs = F.count_distinct("doc_id")
        is_sparse = (n_docs > _SMALL_NEIGHBOURHOOD) & (
            n_docs > F.sum(F.col("texts").cast("double")) / n_docs
        )
        sparse_groups = (
            labelled.groupBy("neighbourhood")
            .agg(is_sparse.alias("is_loose"))
            .filter("is_loose")
        )
        group_id = (
            F.when(F.col("is_loose"), F.col("node"))
            .otherwise(F.col("neighbourhood"))
            .alias("neighbourhood")
        )
        return (
            lookup_join(labelled, sparse_groups, ["neighbourhood"], "left")
            .select(group_id, "doc_id")
            .distinct()
        )

    def _nodes(self, signatures: DataFrame, threshold: float) -> DataFrame:
        """Assign each text to a ``node`` in each tree, omitting singleton nodes."""
        width = self.depth * _LABEL_DTYPE.itemsize
        tree = F.col("tree")
        exploded = signatures.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1)))
        )
        root = F.unhex(F.lpad(F.hex(tree), 2 * _LABEL_DTYPE.itemsize, "0"))
        labels = F.substring("signature", tree * width + 1, width)
        paths = exploded.select(F.concat(root, labels).alias("path"), "doc_id")
        # Include doc_id in the range partition key so that even a single skewed leaf is spread across tasks.
        sorted_paths = paths.repartitionByRange("path", "doc_id").sortWithinPartitions(
            "path", "doc_id"
        )

        def assign_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (self._climb(batch, threshold) for batch in batches)

        return sorted_paths.mapInArrow(assign_nodes, "node bigint, doc_id bigint")

    def _climb(self, batch: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
        """Assign one batch of sorted paths to nodes by shortening their prefixes.

        A run at either batch boundary may continue in the adjacent batch, so it is never treated as small or
        as a singleton. Node ids are prefix hashes, so the parts of a split run get the same id.
        """
        n_rows = len(batch)
        column = batch["path"].cast(pa.binary((self.depth + 1) * _LABEL_DTYPE.itemsize))
        paths = np.frombuffer(
            column.buffers()[1], _LABEL_DTYPE, n_rows * (self.depth + 1)
        ).reshape(n_rows, -1)
        common_prefix_lengths = (
            np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
        )
        prefix_lengths = np.zeros(n_rows, np.int64)
        has_neighbours = np.zeros(n_rows, bool)
        recall = 0.0
        for prefix_length in range(self.depth, 0, -1):
            if recall >= self.recall and prefix_length < self.shortest_prefix:
                break
            run_ids = lengths_to_offsets(common_prefix_lengths < prefix_length)
            sizes = np.where(
                (run_ids == 0) | (run_ids == run_ids[-1]),
                np.inf,
                np.bincount(run_ids)[run_ids],
            )
            should_shorten = (sizes <= self.small_node) | (recall < self.recall)
            prefix_lengths[should_shorten], has_neighbours[should_shorten] = (
                prefix_length,
                sizes[should_shorten] > 1,
            )
            recall = self.recall_at(threshold, prefix_length)
        node_ids = np.zeros(has_neighbours.sum(), np.uint64)
        for level, labels in enumerate(paths[has_neighbours].T):
            node_ids = np.where(
                level <= prefix_lengths[has_neighbours],
                mix64(node_ids + labels),
                node_ids,
            )
        return pa.record_batch(
            {
                "node": node_ids.view(np.int64),
                "doc_id": batch["doc_id"].filter(has_neighbours),
            }
        )
