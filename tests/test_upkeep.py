"""Warehouse maintenance tests: stale stages, compaction, SQL views and undeclared columns."""

import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from cabcarbon.functions.rules import CleaningRules
from cabcarbon.jobs import compaction, deliveries, load, stages
from cabcarbon.jobs.rebuild import rebuild_stale_stages
from cabcarbon.operators.layout import SchemaMismatchError
from cabcarbon.plans import deliveries as delivery_queries
from cabcarbon.plans import reports
from cabcarbon.schema import FACTOR_SCHEMA, FLEETS, YELLOW
from cabcarbon.sources.monthly_files import TripFile, scan_files
from cabcarbon.sources.raw_table import RawTable, collect_file_keys
from cabcarbon.sources.trip_data import TripData
from cabcarbon.sources.views import query_stages
from cabcarbon.sources.warehouse import (
    CLEAN_TRIPS,
    FACTORS,
    TRANSFORMED_TRIPS,
    StaleTableError,
    Warehouse,
)
from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import make_factor, fleet_table, create_df, trip

JANUARY = datetime(2024, 1, 9)
MARCH = datetime(2024, 3, 9)
TRIPS = [trip(JANUARY, miles=5.0), trip(miles=10.0), trip(miles=4.0, fleet="green")]
DOUBLED_FACTORS = [make_factor("yellow_taxi", 800), make_factor("green_taxi", 500)]


def co2_by_fleet(transformed_df):
    return dict(transformed_df.groupBy("fleet").sum("trip_co2_kgs").collect())


def run_rebuild(warehouse, *rules):
    report = rebuild_stale_stages(warehouse, *rules).collect()
    return [row.stage for row in report if row.outcome == "rebuilt"]


@pytest.fixture
def table(spark, warehouse):
    raw_df = create_df(spark, TRIPS)
    RawTable(warehouse).store_files(raw_df, collect_file_keys(raw_df))
    warehouse.replace(FACTORS, create_df(spark, made_up.FACTORS, FACTOR_SCHEMA))
    return RawTable(warehouse)


@pytest.mark.parametrize("apart", [False, True])
def test_rerun_applies_updated_factors_to_both_fleets(spark, tmp_path, apart):
    data_dir = made_up.write_tables(tmp_path, TRIPS, TRIPS[:1], made_up.FACTORS)
    warehouse_dir = str(tmp_path / "store") if apart else data_dir
    delivery_queries.merge_new_clean_trips(spark, data_dir, warehouse_dir)
    delivery_queries.replace_reissued_months(spark, data_dir, warehouse_dir)
    assert co2_by_fleet(reports.transform_trips(spark, data_dir, warehouse_dir)) == {
        "yellow": 6,
        "green": 1,
    }
    clean_dirs = Warehouse(spark, warehouse_dir).folders(CLEAN_TRIPS)

    pq.write_table(
        made_up.create_arrow_table(DOUBLED_FACTORS, FACTOR_SCHEMA),
        f"{data_dir}/vehicle_emissions.parquet",
    )
    assert co2_by_fleet(TripData(spark, data_dir).transformed()) == {
        "yellow": 12,
        "green": 2,
    }
    assert co2_by_fleet(reports.transform_trips(spark, data_dir, warehouse_dir)) == {
        "yellow": 12,
        "green": 2,
    }
    assert reports.emissions_report(spark, data_dir, warehouse_dir).count() == 8
    assert Warehouse(spark, warehouse_dir).folders(CLEAN_TRIPS) == clean_dirs


def test_rebuilds_only_stale_stages_and_never_serves_stale_data(
    spark, warehouse, table
):
    assert run_rebuild(warehouse) == ["clean", "transform", "report"]
    assert run_rebuild(warehouse) == []
    assert warehouse.journal(stages.FINDINGS).last()["settings"]["fleets"] == [
        "green",
        "yellow",
    ]

    warehouse.replace(FACTORS, create_df(spark, DOUBLED_FACTORS, FACTOR_SCHEMA))
    with pytest.raises(StaleTableError, match="transformed_trips"):
        stages.store_report(warehouse)
    assert run_rebuild(warehouse) == ["transform", "report"]

    deliveries.replace_months(table, create_df(spark, [trip(miles=20.0)]))
    with pytest.raises(StaleTableError, match="clean_trips"):
        stages.store_transformed_trips(warehouse)
    assert co2_by_fleet(TripData(spark, warehouse.root).transformed()) == {
        "yellow": 20,
        "green": 2,
    }
    assert run_rebuild(warehouse) == ["clean", "transform", "report"]
    assert run_rebuild(warehouse, CleaningRules(max_miles=9)) == [
        "clean",
        "transform",
        "report",
    ]
    assert co2_by_fleet(warehouse.read_current(stages.TOP_TRIPS)) == {
        "yellow": 4,
        "green": 2,
    }


def test_rebuild_preserves_merged_trips(spark, warehouse, table):
    stages.store_clean_trips(warehouse, table.read())
    deliveries.merge_new_clean_trips(
        warehouse, create_df(spark, [trip(MARCH, miles=5.0)]), "later"
    )
    rebuild_stale_stages(warehouse)
    assert co2_by_fleet(warehouse.read_current(TRANSFORMED_TRIPS)) == {
        "yellow": 8,
        "green": 1,
    }


def test_sql_views_expose_current_rows_in_another_session(spark, warehouse, table):
    reader_warehouse = Warehouse(spark.newSession(), warehouse.root)
    total_miles_sql = "SELECT sum(trip_distance) FROM {}"
    with pytest.raises(AnalysisException, match="clean_trips"):
        query_stages(reader_warehouse, total_miles_sql.format("clean_trips"))
    stages.store_clean_trips(warehouse, table.read())
    assert (
        query_stages(reader_warehouse, total_miles_sql.format("clean_trips")).first()[0]
        == 19
    )
    deliveries.replace_months(table, create_df(spark, [trip(miles=20.0)]))
    assert (
        query_stages(reader_warehouse, total_miles_sql.format("raw_trips")).first()[0]
        == 29
    )
    with pytest.raises(AnalysisException, match="not offered: .*clean_trips"):
        query_stages(reader_warehouse, total_miles_sql.format("clean_trips"))


def test_compaction_changes_only_file_layout(
    spark, warehouse, table, tmp_path, monkeypatch
):
    table.append(create_df(spark, [trip(JANUARY, vendor_id=2), trip(vendor_id=2)] * 2))
    deliveries.upsert_corrections(
        table, create_df(spark, [trip(miles=7.0, filed=MARCH)])
    )
    stages.store_clean_trips(warehouse, table.read())
    expected_rows = table.read().collect()
    loaded_files = table.whole_files()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(RawTable, "_record", lambda *_: 1 / 0)
        compaction.compact_raw_trips(warehouse)
    assert_same_rows(table.read().collect(), expected_rows)

    report = compaction.compact_raw_trips(warehouse).collect()
    assert [row.files_after for row in report] == [1] * 4
    assert sum(row.files_before for row in report) > 4
    assert table.whole_files() == loaded_files and warehouse.is_current(CLEAN_TRIPS)
    compacted_files = table.read().inputFiles()
    compaction.compact_raw_trips(warehouse)
    assert table.read().inputFiles() == compacted_files

    expirable_dirs = {
        row.folder for row in warehouse.read(compaction.EXPIRABLE_FOLDERS).collect()
    }
    pruned_root = shutil.copytree(
        warehouse.root,
        tmp_path / "pruned",
        ignore=lambda parent, names: [
            name for name in names if f"{parent}/{name}" in expirable_dirs
        ],
    )
    assert len(list(pruned_root.glob("raw_trips/**/part-*"))) == 4
    assert_same_rows(
        RawTable(Warehouse(spark, str(pruned_root))).read().collect(), expected_rows
    )
    assert Warehouse(spark, str(pruned_root)).is_current(CLEAN_TRIPS)


def publish_trip_file(landing_dir, rows, transform):
    (fleet,) = (fleet for fleet in FLEETS if fleet.name == rows[0]["fleet"])
    file_name = rows[0]["source_file"]
    pq.write_table(
        transform(fleet_table(rows, fleet).drop("source_file")), landing_dir / file_name
    )
    return TripFile(fleet, file_name)


def test_first_file_defines_extra_columns_for_all_stages(spark, warehouse, tmp_path):
    def prepend_column(name, values):
        return lambda tbl: tbl.add_column(0, name, pa.array(values))

    files = [
        publish_trip_file(
            tmp_path, [trip(JANUARY)] * 3, prepend_column("shift no.", [1, 1, 2])
        ),
        publish_trip_file(tmp_path, [trip()], prepend_column("renamed", [2.5])),
        publish_trip_file(
            tmp_path, [trip(fleet="green")], lambda tbl: tbl.drop("ehail_fee")
        ),
    ]
    table = RawTable(warehouse)
    for file in files:
        load.ingest_files(table, str(tmp_path), [file])
    warehouse.replace(FACTORS, create_df(spark, made_up.FACTORS, FACTOR_SCHEMA))
    stages.store_clean_trips(warehouse, table.read())
    march_file = publish_trip_file(
        tmp_path, [trip(filed=MARCH)] * 2, prepend_column("shift no.", [2, 3])
    )
    incoming_df = scan_files(
        spark, str(tmp_path), [TripFile(table.layout(YELLOW), march_file.name)]
    )
    deliveries.merge_new_clean_trips(warehouse, incoming_df, "later")
    stored_df = stages.store_transformed_trips(warehouse).select(
        "`shift no.`", "trip_co2_kgs"
    )
    assert_same_rows(
        stored_df.collect(), [(1, 0.8), (2, 0.8), (2, 0.8), (3, 0.8), (None, 0.5)]
    )


def test_extra_column_shared_by_fleets_uses_first_ingested_type(warehouse, tmp_path):
    files = [
        publish_trip_file(
            tmp_path, [trip()], lambda tbl: tbl.append_column("shift", [["night"]])
        ),
        publish_trip_file(
            tmp_path,
            [trip(fleet="green")],
            lambda tbl: tbl.append_column("shift", [[2]]),
        ),
    ]
    load.ingest_files(RawTable(warehouse), str(tmp_path), files, files_per_load=1)
    assert sorted(row.shift for row in RawTable(warehouse).read().collect()) == [
        "2",
        "night",
    ]


def test_first_file_missing_required_column_is_rejected(warehouse, tmp_path):
    file = publish_trip_file(tmp_path, [trip()], lambda tbl: tbl.drop("trip_distance"))
    with pytest.raises(SchemaMismatchError, match="lacks the column trip_distance"):
        load.ingest_files(RawTable(warehouse), str(tmp_path), [file])
