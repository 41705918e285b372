"""Tests that decontamination detects injected copies of synthetic benchmark items without false positives."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodline.llm import decontamination
from moodline.llm.alignment import GAP, MATCH, MISMATCH, align
from moodline.llm.bloom import build_bloom_filter, probe_bloom_filter
from moodline.llm.decontamination import Decontaminator
from tests.llm.corpus import (
    make_edge_case_rows,
    collect_by_id,
    documents,
    replace_every_nth_word,
    prose,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

ITEM_SCHEMA = "item_id bigint, text string"
ITEMS = [
    prose(length, seed=1_000 + length, vocabulary=10**6)
    for length in (5, 16, 30, 40, 120)
]


def smith_waterman_score(item, passage):
    """Compute the reference Smith-Waterman score one matrix cell at a time."""
    row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (MATCH if item_word == passage_word else MISMATCH),
                    prev_row[i + 1] + GAP,
                    row[-1] + GAP,
                )
            )
        best_score = max(best_score, *row)
    return best_score


@pytest.fixture(scope="module")
def decontaminator(spark):
    return Decontaminator(table(spark, list(enumerate(ITEMS)), ITEM_SCHEMA))


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 3), max_size=25)
)
def test_alignment_matches_reference_implementation(item, passage):
    score, start, stop = align(np.array(item), np.array(passage))
    assert (
        score
        == smith_waterman_score(item, passage)
        == smith_waterman_score(item, passage[start:stop])
    )


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_leaks_match_brute_force_alignment(request, session):
    spark = request.getfixturevalue(session)
    words = ITEMS[3].split()
    copies = [
        *ITEMS,
        replace_every_nth_word(ITEMS[3], every=4, seed=0),
        replace_every_nth_word(ITEMS[4], every=6, seed=1),
        " ".join(word for i, word in enumerate(words) if i % 5),
        " ".join(f"{word} um" if i % 4 == 0 else word for i, word in enumerate(words)),
        " ".join(words[20:] + words[:20]),
        " ".join(ITEMS[4].split()[50:64]),
        f"{ITEMS[1]} {prose(700, seed=0)} {ITEMS[2]} {ITEMS[1]}",
    ]
    negatives = [" ".join(words[:7]), " ".join(reversed(words)), *[""] * 10]
    texts = [
        f"{prose(seed * 9, seed)} {passage} {prose(30, -seed)}"
        for seed, passage in enumerate(copies + negatives)
    ]

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(map(str.split, ITEMS)):
            if (score := smith_waterman_score(item, text.split())) >= MATCH * min(
                max(len(item) / 2, 8), len(item), 13
            ):
                expected.append((doc_id, item_id, score))
    leaks_df = Decontaminator(table(spark, list(enumerate(ITEMS)), ITEM_SCHEMA)).leaks(
        documents(spark, texts)
    )
    assert to_sorted_tuples(leaks_df, "doc_id", "item_id", "score") == to_sorted_tuples(
        expected
    )
    assert {doc_id for doc_id, _, _ in expected} == set(range(len(copies)))


def test_locates_leak_regardless_of_case_and_punctuation(spark, decontaminator):
    copy = ITEMS[2].upper().replace(" ", "”,\n“")
    text = f"😍 é {prose(500, seed=1)} — {copy}!"
    (leak,) = decontaminator.leaks(documents(spark, ["first", text])).collect()
    assert (leak.item_id, leak.share, text[leak.start : leak.stop]) == (2, 1.0, copy)


def test_detects_item_present_in_most_documents(spark, decontaminator):
    texts = [
        ITEMS[1] * (doc_id % 10 > 0) + " " + prose(3, doc_id) for doc_id in range(3_000)
    ]
    actual = collect_by_id(
        decontaminator.report(documents(spark, texts)), "contaminated"
    )
    assert actual == {doc_id: doc_id % 10 > 0 for doc_id in range(3_000)}


def test_detects_edited_and_partial_copies_of_frequent_item(spark):
    item, words = ITEMS[3], ITEMS[3].split()
    # Synthetic copies: one word replaced, every fourth word replaced, and excerpts.
    copies = [
        *(" ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(40)),
        *(replace_every_nth_word(item, every=4, seed=seed) for seed in range(8)),
        *(" ".join(words[i : i + 13]) for i in range(28)),
    ]
    exact_copies = [f"{item} {prose(3, seed)}" for seed in range(300)]
    texts = [
        *copies,
        *exact_copies,
        *(prose(20, seed) for seed in range(600 - len(copies))),
    ]

    scores = [
        (doc_id, smith_waterman_score(words, text.split()))
        for doc_id, text in enumerate(texts)
    ]
    expected = [(doc_id, score) for doc_id, score in scores if score >= MATCH * 13]
    leaks_df = Decontaminator(table(spark, [(0, item)], ITEM_SCHEMA)).leaks(
        documents(spark, texts)
    )
    assert to_sorted_tuples(leaks_df, "doc_id", "score") == to_sorted_tuples(expected)
    assert len(expected) == len(copies) + len(exact_copies)


def test_shuffles_only_leaks_for_small_passages(spark, decontaminator):
    leaks_df = decontaminator.leaks(
        documents(spark, [f"{prose(50, seed=1)} {item}" for item in ITEMS[:4]])
    )
    assert len(leaks_df.collect()) == 4
    final_plan, _ = get_physical_plan(leaks_df).split("== Initial Plan ==")
    assert final_plan.count("ShuffleQueryStage") == 1


def test_finds_all_leaks_in_passage_too_large_for_map_side_alignment(spark):
    items = [
        prose(40, seed, vocabulary=10**6)
        for seed in range(decontamination.MAX_WORDS_IN_PLACE // 40 + 1)
    ]
    texts = [" ".join(items), items[0]]
    leaks_df = Decontaminator(table(spark, list(enumerate(items)), ITEM_SCHEMA)).leaks(
        documents(spark, texts)
    )
    actual = [
        (leak.doc_id, leak.item_id, texts[leak.doc_id][leak.start : leak.stop])
        for leak in leaks_df.collect()
    ]
    assert sorted(actual) == [
        *((0, *item) for item in enumerate(items)),
        (1, 0, items[0]),
    ]


def test_map_side_and_shuffle_pairing_produce_same_windows(spark, monkeypatch):
    # Use a tiny synthetic vocabulary so that alignment seeds repeat within both items and documents.
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdef", k=rng.randrange(3, size)))
        for size in [25] * 20 + [300] * 60
    ]
    items = [
        *enumerate(texts[:20]),
        (0, texts[0]),
        (0, "a a a a a a"),
        (None, texts[1]),
        (20, None),
        (21, ""),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(f"{'a ' * 40} {texts[0]}")]
    original_pair = decontamination._pair
    pairings = []

    def pair_with_each_limit(*args):
        for limit in (0, 50, 10**6):
            monkeypatch.setattr(decontamination, "MAX_HITS_IN_PLACE", limit)
            pairings.append(to_sorted_tuples(original_pair(*args)))
        return original_pair(*args)

    monkeypatch.setattr(decontamination, "_pair", pair_with_each_limit)
    Decontaminator(table(spark, items, ITEM_SCHEMA)).leaks(table(spark, rows))
    shuffled, mixed, map_side = pairings
    assert len(shuffled) > len(rows) and shuffled == mixed == map_side


def test_handles_edge_case_documents_and_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "a"),
        (None, ITEMS[2]),
        (4, ITEMS[2]),
        (4, ITEMS[2]),
        (4, ITEMS[3]),
    ]
    decontaminator = Decontaminator(table(spark, items, ITEM_SCHEMA))
    rows = make_edge_case_rows(ITEMS[2])
    input_df = with_conflicting_columns(table(spark, rows))

    expected = [
        (doc_id, text == ITEMS[2], [None, 4] * (text == ITEMS[2]))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        decontaminator.report(input_df), "doc_id", "contaminated", "leaks.item_id"
    ) == to_sorted_tuples(expected)
    clean_df = decontaminator.drop_contaminated(input_df)
    assert clean_df.columns == input_df.columns
    assert to_sorted_tuples(clean_df, "doc_id", "text") == to_sorted_tuples(
        [row for row in rows if row[1] != ITEMS[2]]
    )


def test_handles_empty_tables(spark, decontaminator):
    assert decontaminator.report(documents(spark, [])).collect() == []
    empty_decontaminator = Decontaminator(table(spark, [], ITEM_SCHEMA))
    assert to_sorted_tuples(
        empty_decontaminator.report(documents(spark, ITEMS[:1]))
    ) == [(0, False, 0, [])]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(40_000).selectExpr("id", "xxhash64(id) AS hash")
    hits = probe_bloom_filter(
        build_bloom_filter(hashes_df.filter("id < 20000"), "hash"),
        hashes_df.toArrow()["hash"].to_numpy(),
    )
    assert hits[:20_000].tolist() == list(range(20_000)) and len(hits) < 20_020
