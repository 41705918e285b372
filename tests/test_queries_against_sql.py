"""Compare each query with its reference SQL, where available, on sample, edge-case and empty datasets."""

import pytest

from moodline.plans.catalog import all_queries
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_reference_sql,
    run_duckdb_query,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# One query for each kind of table that is broadcast when it is small.
QUERIES_WITH_LOOKUPS = (
    "bayes_score_posts",
    "bayes_smoothing_search",
    "post_parse_strict",
    "review_mean_vectors",
    "review_minibatches",
    "series_histograms",
    "series_summary",
    "vocabulary_coverage",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(spark, folders, ahead, tables, name):
    actual = ahead(lambda tables, name: QUERIES[name](spark, folders[tables]).toArrow())
    expected = run_duckdb_query(folders[tables], get_reference_sql(QUERIES[name]))
    assert expected or tables == "empty"
    assert_same_rows(collect_rows(actual), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_query_matches_reference_sql_without_broadcast(
    cramped_spark, awkward_dir, ahead, name
):
    actual = ahead(lambda name: collect_rows(QUERIES[name](cramped_spark, awkward_dir)))
    assert_same_rows(
        actual, run_duckdb_query(awkward_dir, get_reference_sql(QUERIES[name]))
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_handles_empty_tables(spark, folders, ahead, name):
    rows = ahead(lambda name: collect_rows(QUERIES[name](spark, folders["empty"])))
    assert len(rows) == {"review_threshold_sweep": 9, "review_model_comparison": 4}.get(
        name, 0
    )
