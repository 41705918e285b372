"""Tests for document fingerprinting and phrase extraction."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from moodline.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
    extract_phrases,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    collect_by_id,
    documents,
    prose,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import group_rows, collect_rows


def test_each_level_covers_text_with_at_most_half_as_many_phrases(spark):
    texts = [
        prose(300, seed=1),
        "a" * 500 + "b" + "a" * 500,
        "ab" * 400,
        "汉字😍" * 50 + "x",
    ]
    for doc_id, rows in group_rows(
        collect_rows(extract_phrases(documents(spark, texts), first_level=1)), "doc_id"
    ).items():
        prev_starts = range(len(texts[doc_id]))
        for _, level_rows in sorted(group_rows(rows, "level").items()):
            starts = [row["start"] for row in level_rows]
            assert [*starts, len(texts[doc_id])] == [
                0,
                *(row["stop"] for row in level_rows),
            ]
            assert set(starts) <= set(prev_starts) and 2 * len(starts) <= len(
                prev_starts
            )
            prev_starts = starts
        assert prev_starts == [0]


def test_phrase_name_identifies_unique_substring(spark):
    texts = [prose(2_000, seed, vocabulary=20) for seed in range(3)] + [
        "aab aaab aaaab " * 9
    ]
    phrase_groups = group_rows(
        collect_rows(extract_phrases(documents(spark, texts), first_level=1)),
        "level",
        "name",
    ).values()
    assert all(
        len({texts[row["doc_id"]][row["start"] : row["stop"]] for row in rows}) == 1
        for rows in phrase_groups
    )


def test_interior_phrases_are_shift_invariant(spark):
    passage, margin = prose(1_500, seed=2), 600
    prefixes = [prose(40, seed=3)[:length] for length in (0, 1, 2, 7, 150)]
    texts = [prefix + passage + prose(9, seed=len(prefix)) for prefix in prefixes]
    interior_phrases = [set() for _ in texts]
    for row in collect_rows(
        extract_phrases(documents(spark, texts), first_level=1).filter("level <= 4")
    ):
        if (
            margin
            < (start := row["start"] - len(prefixes[row["doc_id"]]))
            < len(passage) - margin
        ):
            interior_phrases[row["doc_id"]].add((row["level"], start, row["name"]))
    assert len(interior_phrases[0]) > 1_000 and all(
        left == right for left, right in pairwise(interior_phrases)
    )


def test_estimated_similarity_approximates_phrase_jaccard(spark):
    text = prose(1_000, seed=4)
    candidates = [
        text,
        "shifted " + text,
        text[:4_000] + prose(300, seed=5),
        text[3_000:] + text[:3_000],
        prose(900, 6),
    ]
    phrases_by_doc = group_rows(
        collect_rows(extract_phrases(documents(spark, candidates))), "doc_id"
    )
    phrase_sets = [
        {row["name"] for row in phrases_by_doc[doc_id]}
        for doc_id in range(len(candidates))
    ]
    similarity_df = documents(spark, candidates).withColumn(
        "near", estimate_similarity(fingerprint("text"), fingerprint(F.lit(text)))
    )
    estimated = collect_by_id(similarity_df, "near")
    exact = {
        doc_id: len(phrases & phrase_sets[0]) / len(phrases | phrase_sets[0])
        for doc_id, phrases in enumerate(phrase_sets)
    }
    assert estimated == pytest.approx(exact, abs=0.15)
    assert (
        estimated[0] == 1
        and min(estimated[1], estimated[3]) > 0.8
        and 0.3 < estimated[2] < 0.7
        and estimated[4] < 0.05
    )


def test_short_text_partially_matches_copy_with_modified_suffix(spark):
    texts = [
        prose(40, seed)[:length]
        for length in (4, 8, 12, 20, 30, 50, 80)
        for seed in range(20)
    ]
    # Build synthetic near-duplicates by overwriting the last quarter of each text.
    rows = [(text, text[: -(len(text) // 4)].ljust(len(text), "#")) for text in texts]
    pairs_df = table(spark, rows, "text string, copy string")
    assert all(
        0 < similarity < 1
        for (similarity,) in pairs_df.select(
            estimate_similarity(fingerprint("text"), fingerprint("copy"))
        ).collect()
    )


def test_fingerprints_are_unique_per_text_and_independent_of_other_rows(spark):
    rows = make_edge_case_rows("the same text")
    fingerprint_dfs = [
        table(spark, batch).select("text", fingerprint("text"))
        for batch in (rows, rows[::-1], rows[:5])
    ]
    pairs = {
        (text or "", digest) for df in fingerprint_dfs for text, digest in df.collect()
    }
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({digest for _, digest in pairs})
    )
    assert max(len(digest) for _, digest in pairs) <= 600

    expected = [(doc_id, dict(pairs)[text or ""]) for doc_id, text in rows]
    assert to_sorted_tuples(
        fingerprint_documents(with_conflicting_columns(table(spark, rows)))
    ) == to_sorted_tuples(expected)


def test_handles_empty_texts_and_tables(spark):
    assert (
        extract_phrases(documents(spark, [None, ""])).count()
        == fingerprint_documents(documents(spark, [])).count()
        == 0
    )
    null_text_df = documents(spark, [None]).select(fingerprint("text").alias("mark"))
    assert to_sorted_tuples(
        null_text_df.select(
            estimate_similarity("mark", "mark"),
            estimate_similarity("mark", F.lit(None).cast("string")),
        )
    ) == [(1, None)]
