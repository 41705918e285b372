"""Check physical plans for the optimizations that keep queries efficient on large tables."""

import re

import pytest

from moodline.plans import audience, bayes, dashboard, intake, sentiment, series
from moodline.sources.tables import SCHEMAS, read_table, table_path
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def split_dir(spark, sample_dir, tmp_path_factory):
    """Return a directory of the sample tables rewritten with one file per core, to mimic large tables."""
    output_dir = str(tmp_path_factory.mktemp("split"))
    for name in SCHEMAS:
        df = read_table(spark, sample_dir, name).repartition(
            spark.sparkContext.defaultParallelism
        )
        df.write.parquet(table_path(output_dir, name))
    return output_dir


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "shuffles", "python_steps"),
    [
        (intake.post_parse, 0, 0),
        (sentiment.clean_tokens, 0, 0),
        (sentiment.weighted_sentiment, 0, 0),
        (bayes.bayes_score_posts, 0, 1),
        (series.regression_linear, 1, 0),
    ],
)
def test_plan_has_no_extra_scans_shuffles_or_python_udfs(
    spark, split_dir, query, shuffles, python_steps
):
    operators = get_plan_operators(query(spark, split_dir))
    assert operators.count("Scan") == 1
    assert operators.count("Exchange") == shuffles
    assert [op for op in operators if "Python" in op] == [
        "ArrowEvalPython"
    ] * python_steps


def test_filters_do_not_duplicate_json_parsing(spark, split_dir):
    operators = re.split(
        r"\n\(\d+\) ",
        get_physical_plan(intake.post_parse(spark, split_dir).filter("lang = 'en'")),
    )
    (parse_op,) = (op for op in operators if "from_json(" in op)
    assert (
        parse_op.startswith("Generate")
        and parse_op.count("StructField(followers_count") == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, split_dir):
    plan = get_physical_plan(audience.follower_level_totals(spark, split_dir))
    assert (
        "ReadSchema: struct<author_id:bigint,author:struct<followers_count:int>>"
        in plan
    )
    assert "IsNotNull(author.followers_count)" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, split_dir):
    assert (
        get_plan_operators(sentiment.top_terms_by_sentiment(spark, split_dir)).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_channels_are_paired_without_join(spark, split_dir):
    assert not [
        op
        for op in get_plan_operators(dashboard.method_agreement(spark, split_dir))
        if "Join" in op
    ]


def test_table_is_repartitioned_only_when_scan_parallelism_is_low(
    spark, sample_dir, split_dir, monkeypatch
):
    monkeypatch.setattr("moodline.sources.tables.MIN_BYTES_PER_TASK", 1)
    has_idle_cores = spark.sparkContext.defaultParallelism > 2
    assert (
        "Exchange"
        in get_plan_operators(read_table(spark, sample_dir, "posts", spread=True))
    ) == has_idle_cores
    assert "Exchange" not in get_plan_operators(
        read_table(spark, split_dir, "posts", spread=True)
    )
