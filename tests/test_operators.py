"""Compare operators with plain Python implementations, using small blocks to exercise every block boundary."""

import os
import random
import uuid
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodline.functions.text import vector_words
from moodline.operators.count_windows import CountWindows
from moodline.operators.histogram import histogram
from moodline.operators.lookup import lookup_join
from moodline.operators.ordering import (
    expand_range,
    running_totals,
    running_totals_in_order,
    with_preceding_max,
    with_lag,
    with_range_bucket,
)
from moodline.operators.per_worker import WorkerCache
from moodline.operators.sentences import (
    LexiconScorer,
    ModelScorer,
    with_longest_polarity,
    with_sentences,
)
from moodline.operators.statistics import exact_quantiles
from moodline.operators.tokens import Tokenizer
from moodline.operators.word_table import WordTable
from moodline.plans.inputs import load_reviews, load_vectors
from moodline.session import BROADCAST_LIMIT_KEY
from moodline.sources.tables import read_table
from tests.support import assert_same_rows, group_rows, get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def uncoalesced(spark):
    """Return a session with AQE coalescing disabled, so small tables keep all shuffle partitions like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def skewed(uncoalesced):
    """Return a DataFrame of unique, non-contiguous positions with a hot key, a null key and a few rare keys."""
    rng = random.Random(5)
    positions = [*rng.sample(range(-900, 900), 600), -(2**63), 2**63 - 1]
    keys = ["hot"] * 6 + [None, "a", "b"]
    rows = [(rng.choice(keys), position, rng.randint(-3, 9)) for position in positions]
    return uncoalesced.createDataFrame(rows, "key string, position bigint, amount int")


@pytest.mark.parametrize(
    "accumulate_rows",
    [
        lambda df, amounts: running_totals(df, ["key"], "position", amounts),
        lambda df, amounts: running_totals(
            df, ["key"], "position", amounts, bits=(3, 2, 2)
        ),
        lambda df, amounts: running_totals_in_order(df, ["key"], ["position"], amounts),
    ],
    ids=["usual blocks", "tiny blocks", "ranges"],
)
def test_running_totals(skewed, accumulate_rows):
    rows = collect_rows(
        accumulate_rows(skewed, {"so_far": F.col("amount")}).orderBy("position")
    )
    assert len(rows) == skewed.count()
    for group in group_rows(rows, "key").values():
        expected = list(accumulate(row["amount"] for row in group))
        assert [row["so_far"] for row in group] == expected
        assert {row["group_total"]["so_far"] for row in group} == {expected[-1]}


def test_hot_key_row_numbering_is_distributed_across_tasks(skewed):
    numbered_df = running_totals_in_order(
        skewed, ["key"], ["position"], {"row_no": F.lit(1)}
    )
    rows = collect_rows(numbered_df.select("key", F.spark_partition_id().alias("task")))
    assert len({row["task"] for row in rows if row["key"] == "hot"}) > 2


def test_lag_crosses_block_boundaries(spark):
    df = spark.range(1, 30).selectExpr("0 AS key", "id")
    lagged_df = with_lag(
        df, ["key"], "id", F.col("id") * 2, 3, "earlier", block_rows=4
    ).orderBy("id")
    assert [row["earlier"] for row in collect_rows(lagged_df)] == [None] * 3 + list(
        range(2, 54, 2)
    )


def test_ranges_are_expanded_across_blocks(spark):
    ranges = spark.createDataFrame([(-3, 7), (20, 20)], "first long, last long")
    numbers = collect_rows(
        expand_range(ranges, "first", "last", "number", block_rows=4)
    )
    assert sorted(row["number"] for row in numbers) == [*range(-3, 8), 20]


@pytest.mark.parametrize(("size", "slide"), [(100, 80), (7, 2)])
def test_count_windows(skewed, size, slide):
    df = skewed.dropna().selectExpr(
        "key", "position msg_offset", "now() arrived_at", "abs(amount % 3) category_no"
    )
    expected = []
    for key, group in group_rows(collect_rows(df.orderBy("msg_offset")), "key").items():
        for end in range(slide, len(group) + 1, slide):
            window_categories = [
                row["category_no"] for row in group[max(end - size, 0) : end]
            ]
            counts = [window_categories.count(category) for category in range(3)]
            expected.append(
                {
                    "key": key,
                    "last_offset": group[end - 1]["msg_offset"],
                    "counts": counts,
                }
            )
    windows = CountWindows(3, ("key",), size, slide).complete(df)
    assert_same_rows(
        collect_rows(windows.select("key", "last_offset", "counts")), expected
    )


def test_exact_quantiles_for_groups_spanning_partitions(skewed):
    percents = [0, 1, 33, 50, 99, 100]
    actual = {
        row["key"]: row["quantiles"]
        for row in collect_rows(exact_quantiles(skewed, ["key"], "amount", percents))
    }
    for key, group in group_rows(collect_rows(skewed), "key").items():
        assert actual[key] == pytest.approx(
            np.percentile([row["amount"] for row in group], percents)
        )


def test_histogram_bins_include_lower_edge(spark):
    df = spark.createDataFrame(
        [(1, value) for value in (0.1, 0.3, 0.3, 0.29999, 0.4)], "key int, value double"
    )
    bins = (
        histogram(df, ["key"], "value")
        .orderBy("bin_no")
        .select("x0", "x1", "value_count")
    )
    assert list(map(tuple, bins.collect())) == [
        (0, 0.1, 0),
        (0.1, 0.2, 1),
        (0.2, 0.3, 1),
        (0.3, 0.4, 2),
        (0.4, 0.5, 1),
    ]


def test_histogram_rejects_unknown_bin_rule(skewed):
    with pytest.raises(ValueError, match="unknown bin rules"):
        histogram(skewed, ["key"], "amount", ["guess"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_limit_matches_plain_join(
    cramped_spark, monkeypatch, how
):
    monkeypatch.setattr("moodline.operators.lookup.ROWS_PER_SALT", 20)
    df = cramped_spark.range(300).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN 8 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup = cramped_spark.range(0, 200, 2).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        collect_rows(lookup_join(df, lookup, ["key"], how)),
        collect_rows(df.join(lookup, "key", how)),
    )


def test_salted_join_distributes_duplicate_hot_key_rows_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr("moodline.operators.lookup.ROWS_PER_SALT", 20)
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "0")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Use far more partitions than the 20 salts, so that few salts hash to the same partition.
    session.conf.set("spark.sql.shuffle.partitions", "100")
    duplicates_df = session.range(400, numPartitions=20).selectExpr(
        "id DIV 1000 AS key"
    )
    joined_df = lookup_join(duplicates_df, session.range(5).toDF("key"), ["key"])
    rows_per_task = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 400 and max(rows_per_task) <= 400 / 5


def test_word_lists_above_inline_limit_match_inlined_results(spark, awkward_dir):
    posts = read_table(spark, awkward_dir, "posts").select("msg_offset", "text")

    def tokenize_and_score(**kwargs):
        tokenizer = Tokenizer(read_table(spark, awkward_dir, "stop_words"), **kwargs)
        scorer = LexiconScorer(read_table(spark, awkward_dir, "word_scores"), **kwargs)
        return collect_rows(
            with_sentences(
                tokenizer.tokenize(posts, F.col("text")), F.col("text"), scorer
            )
        )

    assert_same_rows(tokenize_and_score(max_inline_words=5), tokenize_and_score())


def test_partially_broadcast_word_table_gives_same_vector_sums(spark, awkward_dir):
    def sum_review_vectors(session):
        vectors = load_vectors(session, awkward_dir)
        reviews = load_reviews(session, awkward_dir)
        return vectors.sum_vectors(reviews, vector_words(F.col("body")), limit=100)

    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "100000")
    partial_broadcast_df = sum_review_vectors(session)
    assert "Join" in get_physical_plan(partial_broadcast_df)
    assert_same_rows(
        collect_rows(partial_broadcast_df),
        collect_rows(sum_review_vectors(spark)),
        tolerance=0,
    )


def test_large_word_table_broadcasts_once_and_limits_vector_lookups(
    spark, awkward_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "1000000")
    vectors = load_vectors(session, awkward_dir)
    reviews = load_reviews(session, awkward_dir)
    vectors.encode(reviews.limit(1), vector_words(F.col("body")), limit=5)
    monkeypatch.delattr(type(spark.sparkContext), "broadcast")
    encoded_df, _ = vectors.encode(reviews, vector_words(F.col("body")), limit=5)
    assert 0 < encoded_df.agg(F.max(F.size("encoded._rare"))).first()[0] <= 5


@pytest.mark.parametrize("session_name", ["spark", "cramped_spark"])
def test_long_texts_are_looked_up_in_bounded_batches_without_truncation(
    request, session_name
):
    def count_tokens(sequences):
        batch_tokens = np.full(len(sequences), len(sequences.ids))
        return pa.StructArray.from_arrays(
            [sequences.lengths, batch_tokens], ["known", "held"]
        )

    session = request.getfixturevalue(session_name)
    table = WordTable(
        session.sql("SELECT repeat('w', 40) AS word, array(1F) AS vec"), width=1
    )
    texts = session.range(2_000, numPartitions=1).selectExpr(
        "id", "int(if(id = 700, 120000, 200 + id % 7)) AS length"
    )
    counts = table.apply(
        texts,
        F.array_repeat(F.lit("w" * 40), "length"),
        None,
        "known long, held long",
        count_tokens,
    )
    rows = counts.collect()
    assert sorted(row.id for row in rows) == list(range(2_000))
    assert all(
        row.known == row.length and row.held <= max(row.length, 100_000) for row in rows
    )


def test_worker_cache_is_initialized_once_per_worker(spark):
    cache = WorkerCache(spark, lambda: f"{os.getpid()} {uuid.uuid4()}")
    rows = (
        spark.range(200, numPartitions=20)
        .select(F.udf(lambda _: cache.value)("id"))
        .distinct()
        .collect()
    )
    assert len(rows) == len({row[0].split()[0] for row in rows})


def test_preceding_max_and_range_bucket(spark):
    rng = random.Random(5)
    bounds = [-90, 0, 0, 17, 250]
    rows = [
        (position % 2, position, rng.randrange(999) + position)
        for position in rng.sample(range(-300, 300), 200)
    ]
    df = spark.createDataFrame(rows, "key int, position int, value int")
    max_df = with_preceding_max(df, ["key"], "position", "value", "peak", bits=(3, 2))
    actual = with_range_bucket(
        max_df, "position", F.lit(bounds), len(bounds) + 1, "range_no"
    ).collect()
    for key, position, _, preceding_max, bucket in actual:
        assert preceding_max == max(
            (row[2] for row in rows if row[0] == key and row[1] < position),
            default=None,
        )
        assert bucket == bisect_left(bounds, position)
    assert len(actual) == len(rows)


def test_sentence_scoring_accepts_custom_model(spark):
    class_expr = F.when(F.col("sentence").endswith("!"), 4).otherwise(1)
    scorer = ModelScorer(
        lambda sentences: sentences.withColumn("sentence_class", class_expr)
    )
    cases = {"No. Oh yes!": 1, "Yes! Oh, no.": -1, "": 0, None: 0}
    posts = spark.createDataFrame([(text,) for text in [*cases, *cases]], "text string")
    scored = collect_rows(
        with_longest_polarity(posts, F.col("text"), scorer).select("text", "polarity")
    )
    assert_same_rows(
        scored,
        [{"text": text, "polarity": polarity} for text, polarity in cases.items()] * 2,
    )
