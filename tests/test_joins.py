"""Tests for joins on skewed keys, using plain joins as the baseline."""

import pytest
from pyspark.sql import functions as F

from cabcarbon.operators.joins import join_lookup, join_salted
from cabcarbon.session import session_settings
from tests.compare import assert_same_rows, get_executed_plan

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half the rows are identical and some keys are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 <> 0 THEN id END AS key"
    return spark.range(0, 4000, 1, 16).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    """Return a lookup with missing keys, duplicate keys and a name clash with the salt column."""
    return spark.range(0, 3010, 1, 2).selectExpr("id % 3000 AS key", "id AS Slice")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, rows, lookup, how
):
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined = join_salted(rows, lookup, ["key"], how, slice_rows=125)
        actual = joined.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:2] for row in actual], rows.join(lookup, "key", how).collect()
    )
    assert len({row.task for row in actual if row.key == 0}) >= 5


def test_lookup_is_broadcast_only_within_row_limit(spark, rows, lookup):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_join, shuffle_join = (
            join_lookup(rows, lookup, ["key"], max_rows=limit) for limit in (3010, 3009)
        )
        assert "SortMergeJoin" not in get_executed_plan(
            broadcast_join
        ) and "SortMergeJoin" in get_executed_plan(shuffle_join)
        assert_same_rows(shuffle_join.collect(), broadcast_join.collect())
