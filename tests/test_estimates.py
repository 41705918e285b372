"""Tests that approximate queries stay within their documented error bounds of the exact results."""

import bisect
from collections import Counter

import pytest

from moodline.operators.tokens import Tokenizer
from moodline.plans import audience, sentiment
from moodline.plans.common_sql import floor_time, lang_group
from moodline.plans.sentiment_sql import CLEAN_TOKENS
from moodline.sources.topics import BatchKey
from moodline.streaming.job import Batch
from moodline.streaming.statistics import FrequentTermsJob
from tests.support import group_rows, collect_rows, run_duckdb_query

QUERIES = (
    audience.approx_follower_quantiles,
    audience.approx_distinct_authors,
    sentiment.approx_frequent_terms,
)


def test_follower_quantile_rank_error_is_within_half_a_percent(result, data_dir):
    sql = f"SELECT {lang_group()} AS code, author.followers_count AS n FROM posts WHERE code NOTNULL AND n NOTNULL"
    posts = run_duckdb_query(data_dir, sql)
    exact = group_rows(posts, "code") | {"all": posts}
    groups = group_rows(
        result(audience.approx_follower_quantiles, data_dir), "lang_group"
    )
    assert groups.keys() == exact.keys()
    for code, rows in groups.items():
        values = sorted(post["n"] for post in exact[code])
        assert [row["pct"] for row in rows] == [25, 50, 75, 90, 99]
        assert [row["followers"] for row in rows] == sorted(
            row["followers"] for row in rows
        )
        for row in rows:
            min_rank = bisect.bisect_left(values, row["followers"]) + 1
            max_rank = bisect.bisect(values, row["followers"])
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= len(values) * row["pct"] / 100
                <= max_rank + tolerance
            )
            assert row["post_count"] == len(values)


def test_distinct_author_counts_are_within_five_percent(result, data_dir):
    sql = f"""SELECT {lang_group()} AS code, {floor_time("arrived_at", 3600)} AS hour, author_id
        FROM posts WHERE code NOTNULL AND author_id NOTNULL"""
    exact = group_rows(run_duckdb_query(data_dir, sql), "code", "hour")
    rows = result(audience.approx_distinct_authors, data_dir)
    estimates = {
        (row["lang_group"], row["hour_start"].replace(tzinfo=None)): row for row in rows
    }
    assert len(rows) == len(exact)
    cumulative_authors = {}
    for (code, hour), posts in sorted(exact.items()):
        authors, row = {post["author_id"] for post in posts}, estimates[code, hour]
        cumulative_authors[code] = cumulative_authors.get(code, set()) | authors
        assert row["post_count"] == len(posts)
        assert row["hour_authors"] == pytest.approx(len(authors), rel=0.05, abs=2)
        assert row["authors_so_far"] == pytest.approx(
            len(cumulative_authors[code]), rel=0.05, abs=2
        )


def test_frequent_terms_include_all_heavy_hitters_and_exclude_rare_terms(
    result, data_dir
):
    exact = Counter(
        token
        for row in run_duckdb_query(data_dir, CLEAN_TOKENS)
        for token in row["tokens"]
    )
    rows = result(sentiment.approx_frequent_terms, data_dir)
    total = exact.total()
    assert {token for token, count in exact.items() if count >= 0.002 * total} <= {
        row["token"] for row in rows
    }
    for row in rows:
        assert row["total_tokens"] == total
        assert exact[row["token"]] >= 0.001 * total
        assert abs(row["estimate"] - exact[row["token"]]) <= 0.0005 * total


def test_small_sketch_stays_within_error_bound_across_batches_and_replays(
    spark, folder
):
    job = FrequentTermsJob(
        folder, Tokenizer(spark.createDataFrame([], "word string")), counters=4
    )
    batches = [
        "a a a a b c d e f g",
        "",
        "h h h h h h a a i j k",
        "a a a b l m n o h h",
    ]
    for batch_id in (0, 1, 2, 2, 3):
        rows = spark.createDataFrame(
            [(1, batches[batch_id])], "msg_offset long, text string"
        )
        job.process(Batch(rows, BatchKey(batch_id, "test")))
    exact = Counter(" ".join(batches).split())
    rows = collect_rows(job.read(min_share=0))
    estimates = {row["token"]: row["estimate"] for row in rows}
    assert {row["total_tokens"] for row in rows} == {exact.total()}
    assert len(estimates) <= 4
    assert all(
        0 <= count - estimates.get(token, 0) <= exact.total() / 5
        for token, count in exact.items()
    )
