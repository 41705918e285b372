"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from moodline.llm.components import connected_components
from moodline.llm.forest import LSHForest
from moodline.llm.jaccard import JaccardJoin
from moodline.llm.tiles import verify
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    replace_every_nth_word,
    prose,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def find_similar_pairs(texts):
    shingle_sets = list(map(shingles, texts))
    scored_pairs = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(range(len(texts)), 2)
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def expected_classes(texts):
    class_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b, _ in find_similar_pairs(texts):
        ids_to_merge = (class_ids[a], class_ids[b])
        class_ids = [
            min(ids_to_merge) if class_id in ids_to_merge else class_id
            for class_id in class_ids
        ]
        link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
    return list(zip(range(len(texts)), class_ids, link_counts))


@pytest.fixture(scope="module")
def texts():
    """Return exact and near-duplicates, a transitive chain, borderline pairs, texts sharing a passage and edge cases."""
    near_duplicates = [
        replace_every_nth_word(prose(200, seed=1), every=70 + seed % 60, seed=seed)
        for seed in range(120)
    ]
    words = prose(900, seed=2).split()
    chain = [" ".join(words[start : start + 150]) for start in range(0, 700, 12)]
    borderline = [
        " ".join(f"w{seed}x{i}" for i in range(length))
        for seed in range(10)
        for length in (43, 44, 54)
    ]
    overlapping = [f"{prose(80, seed=3)} {prose(30, seed)}" for seed in range(10, 50)]
    corpus = [
        *near_duplicates,
        *chain,
        *borderline,
        *overlapping,
        *near_duplicates[:5] * 8,
        near_duplicates[9].upper().replace(" ", "\n "),
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(corpus)
    return corpus


def test_classes_and_link_counts_match_brute_force(spark, texts):
    assert to_sorted_tuples(
        JaccardJoin().classes(documents(spark, texts))
    ) == to_sorted_tuples(expected_classes(texts))


def test_classes_match_with_small_tiles_and_batches_and_no_broadcast(
    cramped_spark, texts, monkeypatch
):
    monkeypatch.setattr("moodline.llm.tiles.BLOCK_TEXTS", 25)
    monkeypatch.setattr("moodline.llm.tiles._MATRIX_CELLS", 2_000)
    cramped_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    try:
        assert to_sorted_tuples(
            JaccardJoin().classes(documents(cramped_spark, texts))
        ) == to_sorted_tuples(expected_classes(texts))
    finally:
        cramped_spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_skipping_connected_pairs_preserves_class_ids(spark, texts, monkeypatch):
    monkeypatch.setattr("moodline.llm.tiles.BLOCK_TEXTS", 4)
    expected = [(doc_id, class_id) for doc_id, class_id, _ in expected_classes(texts)]
    assert to_sorted_tuples(
        JaccardJoin().class_ids(documents(spark, texts))
    ) == to_sorted_tuples(expected)


def test_deduplicates_large_cluster_with_linear_work(spark, monkeypatch):
    scheduled_counts = []

    def verify_spy(schedule_df, *args):
        scheduled_counts.append(
            schedule_df.selectExpr("sum(last - first + 1)").first()[0]
        )
        return verify(schedule_df, *args)

    monkeypatch.setattr("moodline.llm.jaccard.verify", verify_spy)
    monkeypatch.setattr("moodline.llm.tiles.BLOCK_TEXTS", 20)
    template = prose(100, seed=1)
    texts = [
        *(f"{template} serial{i}" for i in range(2_000)),
        f"{template} {prose(26, seed=2)}",
    ]
    assert to_sorted_tuples(
        JaccardJoin().drop_near_duplicates(documents(spark, texts)), "doc_id"
    ) == [(0,), (2_000,)]
    assert len(scheduled_counts) == 2 and sum(scheduled_counts) < 5 * len(texts)


def test_pairs_link_canonical_documents_with_exact_similarity(spark, texts):
    shingle_sets = list(map(shingles, texts))
    canonical_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    links_df, membership_df = JaccardJoin().pairs(documents(spark, texts))
    assert to_sorted_tuples(membership_df) == to_sorted_tuples(
        list(enumerate(canonical_ids))
    )
    assert to_sorted_tuples(links_df) == to_sorted_tuples(
        [pair for pair in find_similar_pairs(texts) if {*pair[:2]} <= {*canonical_ids}]
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    input_df = with_conflicting_columns(table(spark, make_edge_case_rows("some text")))
    classes = {
        row.doc_id: (row.class_id, row.n_links)
        for row in JaccardJoin().classes(input_df).collect()
    }
    assert [classes[doc_id] for doc_id in range(100, 105)] == [(100, 3)] * 4 + [
        (104, 0)
    ] and None not in classes

    deduped_df = JaccardJoin().drop_near_duplicates(input_df)
    representatives = [
        (class_id,) for class_id in {class_id for class_id, _ in classes.values()}
    ]
    assert deduped_df.columns == input_df.columns and to_sorted_tuples(
        deduped_df, "doc_id"
    ) == to_sorted_tuples([*representatives, (None,), (None,)])
    assert JaccardJoin().classes(documents(spark, [])).collect() == []


def test_prefix_collision_rate_matches_recall_formula():
    forest = LSHForest()
    rng = np.random.default_rng(0)
    hash_pools = rng.integers(0, 2**63, (400, 100), np.uint64)
    shingle_sets = np.stack([hash_pools[:, :90], hash_pools[:, 10:]], axis=1)
    signatures = forest.signatures(shingle_sets.ravel(), np.full(800, 90)).to_pylist()
    labels = np.frombuffer(b"".join(signatures), np.uint16).reshape(
        400, 2, forest.trees, forest.depth
    )
    prefix_matches = np.logical_and.accumulate(labels[:, 0] == labels[:, 1], axis=2)
    assert prefix_matches.mean(axis=(0, 1)) == pytest.approx(
        0.8 ** np.arange(1, forest.depth + 1), abs=0.015
    )
    assert prefix_matches[:, :, 5].any(axis=1).all()


def test_shared_passage_does_not_cause_all_pairs_comparison(spark):
    forest = LSHForest()
    rng = np.random.default_rng(1)
    shingle_sets = rng.integers(0, 2**63, (3_000, 100), np.uint64)
    shingle_sets[:, :50] = shingle_sets[0, :50]
    signatures = forest.signatures(
        shingle_sets.ravel(), np.full(len(shingle_sets), 100)
    ).to_pylist()
    signatures_df = table(
        spark, list(enumerate(signatures)), "doc_id bigint, signature binary"
    )
    bucket_sizes_df = (
        forest.neighbourhoods(signatures_df, 0.8).groupBy("neighbourhood").count()
    )
    assert (
        bucket_sizes_df.selectExpr("sum(count * count)").first()[0]
        < 0.03 * len(shingle_sets) ** 2
    )


def test_forest_rejects_unreachable_recall_target(spark):
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(trees=2).neighbourhoods(
            table(spark, [], "doc_id bigint, signature binary"), 0.5
        )


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain_nodes = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in (*range(501, 600), 999)
    ]
    assert to_sorted_tuples(
        connected_components(table(spark, edges, "a bigint, b bigint"), "a", "b")
    ) == to_sorted_tuples(expected)
