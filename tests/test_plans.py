"""Test the physical plan properties that keep queries efficient on large tables."""

import re
import shutil

import pytest

from cabcarbon.operators.cleaning import add_rejection_reason
from cabcarbon.operators.joins import broadcast_if_few, broadcast_if_small
from cabcarbon.plans import reports
from cabcarbon.plans.catalog import named_queries
from cabcarbon.session import session_settings
from cabcarbon.sources.trip_data import TripData
from tests.compare import assert_matches_sql, get_executed_plan

QUERIES = named_queries()
ANALYSES = [
    name
    for name, query in QUERIES.items()
    if query.topic
    in ("reports", "quality", "profiles", "over_time", "places", "scenarios")
    and query.sql
    and not query.stores_tables
]
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("name", ANALYSES)
def test_plan_has_no_repeated_trip_scan_cross_join_or_python_udf(
    spark, awkward_data, name
):
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = get_executed_plan(QUERIES[name].run(spark, awkward_data))
    assert len(re.findall(r"FileScan parquet \[[^\]]*tpep_pickup", plan)) <= 1
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)


def test_transform_shuffles_once_and_pushes_down_filters(spark, sample_data):
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = get_executed_plan(TripData(spark, sample_data).transformed())
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan
    assert plan.count("PushedFilters: [Or(IsNull(passenger_count)") == 2


def test_route_medians_use_broadcast_join(spark, awkward_data):
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = get_executed_plan(
            QUERIES["route_distance_outliers"].run(spark, awkward_data)
        )
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan


def test_add_rejection_reason_shuffles_once_with_partial_aggregation(
    spark, awkward_data
):
    plan = get_executed_plan(add_rejection_reason(TripData(spark, awkward_data).raw()))
    assert plan.count("Exchange ") == 1 and "partial_count" in plan


def test_join_side_over_threshold_is_not_broadcast(spark, sample_data):
    zones = TripData(spark, sample_data).zones()
    ids = spark.range(9).toDF("location_id")
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        for add_hint in (broadcast_if_small, broadcast_if_few):
            assert "Broadcast" in get_executed_plan(
                ids.join(add_hint(zones), "location_id")
            )
            assert "Broadcast" not in get_executed_plan(
                ids.join(add_hint(zones, 10), "location_id")
            )


def test_materialized_stage_is_read_instead_of_recomputed(
    spark, awkward_data, tmp_path
):
    data_dir = str(shutil.copytree(awkward_data, tmp_path / "data"))
    reports.transform_trips(spark, data_dir, warehouse=data_dir)
    plan = get_executed_plan(QUERIES["extreme_hours"].run(spark, data_dir))
    (scan,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.sub(r"#\d+L?", "", scan) == "trip_co2_kgs,hour_of_day,write_id,fleet"
    for name in ("top_co2_trip", "co2_by_pickup_zone", "peak_concurrent_trips"):
        assert_matches_sql(
            QUERIES[name].run(spark, data_dir), QUERIES[name].sql, data_dir
        )
