"""Test named queries against their reference SQL."""

import pytest

from cabcarbon.plans.catalog import named_queries
from cabcarbon.session import run_concurrently
from tests.compare import assert_matches_sql, assert_matches_sql_on_datasets

QUERIES = named_queries()


@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql(spark, name, all_data):
    assert_matches_sql_on_datasets(
        spark, QUERIES[name].run, QUERIES[name].sql, all_data
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not query.sql]
)
def test_query_without_sql_handles_empty_and_sparse_data(
    spark, empty_data, barren_data, name
):
    expected_sparse_counts = {
        "clipped_distance_profile": 1,
        "approx_distance_quantiles": 6,
        "approx_distinct_trips": 4,
        "impute_missing_distance": 2,
        "forecast_monthly_co2": 12,
        "detect_co2_level_shifts": 4,
        "score_trip_anomalies": 1,
    }
    empty_result, sparse_result = run_concurrently(
        spark,
        lambda: QUERIES[name].run(spark, empty_data).collect(),
        lambda: QUERIES[name].run(spark, barren_data).collect(),
    )
    assert (len(empty_result), len(sparse_result)) == (
        0,
        expected_sparse_counts.get(name, 0),
    )


@pytest.mark.parametrize(
    ("right", "wrong"),
    [
        ("> 100)", ">= 100)"),
        ("SELECT DISTINCT *", "SELECT *"),
        ("/ 1000 AS", "/ 1000.001 AS"),
    ],
)
def test_comparison_detects_small_sql_mutations(spark, awkward_data, right, wrong):
    query = QUERIES["total_co2_by_month"]
    result = query.run(spark, awkward_data)
    with pytest.raises(AssertionError):
        assert_matches_sql(result, query.sql.replace(right, wrong), awkward_data)
