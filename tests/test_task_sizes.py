"""Task count scales with table size so that the data per task stays bounded."""

import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabcarbon.jobs.load import ingest_files
from cabcarbon.plans import models, quality, storage
from cabcarbon.quality.audits import file_verdicts
from cabcarbon.schema import YELLOW
from cabcarbon.session import TASK_BYTES
from cabcarbon.sources.monthly_files import TripFile
from cabcarbon.sources.raw_table import RawTable
from cabcarbon.sources.trip_data import TripData
from cabcarbon.sources.warehouse import Table, Warehouse
from tests import made_up
from tests.compare import assert_matches_sql, get_executed_plan

NUM_ROWS = 8000
LATE_PICKUPS = [
    None,
    *(made_up.NOON - timedelta(days=days) for days in (40, 400, 41, 90)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Return a directory of synthetic trips from a single month, written in small row groups."""
    trips = [made_up.trip(made_up.NOON + timedelta(seconds=i)) for i in range(NUM_ROWS)]
    folder = made_up.write_tables(tmp_path_factory.mktemp("one_month"))
    table = made_up.fleet_table(trips, YELLOW)
    pq.write_table(
        table, f"{folder}/yellow_trips.parquet", row_group_size=NUM_ROWS // 16
    )
    return folder


@pytest.fixture
def session(spark, folder, monkeypatch):
    """Return a session that defaults to one partition, with TASK_BYTES at 1/4 of the input size."""
    file_size = Path(folder, "yellow_trips.parquet").stat().st_size
    monkeypatch.setattr("cabcarbon.session.TASK_BYTES", file_size // 4)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


def max_rows_per_partition(df, partition_col):
    return (
        df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_snapshot_write_has_bounded_task_size(session, folder):
    stored_df = storage.create_table_as(session, folder)
    assert (
        stored_df.count() == NUM_ROWS
        and max_rows_per_partition(stored_df, F.input_file_name()) < NUM_ROWS / 3
    )


def test_finer_partition_settings_are_preserved(session, folder):
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.shuffle.partitions": "500",
    }
    for key, value in partition_conf.items():
        session.conf.set(key, value)
    TripData(session, folder).raw()
    assert {key: session.conf.get(key) for key in partition_conf} == partition_conf


def test_load_if_absent_is_idempotent_with_bounded_task_size(session, folder, tmp_path):
    stored_df, rerun_df = (
        storage.load_if_absent(session, folder, str(tmp_path)) for _ in range(2)
    )
    assert (
        stored_df.count() == NUM_ROWS
        and max_rows_per_partition(stored_df, F.input_file_name()) < NUM_ROWS / 3
    )
    assert sorted(rerun_df.inputFiles()) == sorted(stored_df.inputFiles())


def assert_grouped_in_small_tasks(session, folder, result_df):
    assert (
        max_rows_per_partition(TripData(session, folder).raw(), F.spark_partition_id())
        < NUM_ROWS / 3
    )
    assert re.search(
        r"Exchange hashpartitioning\(.*vendor_id.*, 8\)", get_executed_plan(result_df)
    )


def test_distance_imputation_has_bounded_task_size(session, folder):
    assert_grouped_in_small_tasks(
        session, folder, models.impute_missing_distance(session, folder)
    )


def test_large_file_validation_has_bounded_task_size(session, folder):
    assert_grouped_in_small_tasks(
        session, folder, file_verdicts(TripData(session, folder).raw())
    )


def test_cleaning_audit_has_bounded_task_size(session, folder):
    assert_grouped_in_small_tasks(
        session, folder, quality.cleaning_audit(session, folder)
    )


def test_large_file_ingestion_has_bounded_task_size(session, folder):
    table = RawTable(Warehouse.at(session))
    ingest_files(table, folder, [TripFile(YELLOW, "yellow_trips.parquet")])
    stored_df = table.read()
    assert (
        stored_df.count() == NUM_ROWS
        and max_rows_per_partition(stored_df, F.input_file_name()) < NUM_ROWS / 3
    )


def count_buffered_write_rows(tasks):
    """Return the output row count of each task that buffered rows in memory."""
    buffering_tasks = (task for task in tasks if task["Peak Execution Memory"])
    return [task["Output Metrics"]["Records Written"] for task in buffering_tasks]


def test_snapshot_write_does_not_buffer_rows(session, folder, finished_tasks):
    stored_df = storage.load_if_absent(session, folder)
    assert finished_tasks() and sum(count_buffered_write_rows(finished_tasks())) == 0
    assert stored_df.count() == NUM_ROWS


def test_exceeding_open_writer_limit_writes_one_file_per_partition_per_task(
    session, folder
):
    df = TripData(session, folder).raw().withColumn("second", F.second("pickup_ts"))
    stored_df = Warehouse.at(session).create(
        Table("by_second", partition_by=("second",)), df
    )
    assert (
        stored_df.filter("second = second(pickup_ts)").distinct().count()
        == stored_df.count()
        == NUM_ROWS
    )
    assert len(stored_df.inputFiles()) <= 60 * df.rdd.getNumPartitions()


def test_large_single_task_output_is_splittable_on_read(spark):
    session = spark.newSession()
    row_count = 3 * TASK_BYTES // 64
    df = session.range(0, row_count, 1, 1).select(
        *(F.rand(n).alias(f"x{n}") for n in range(8))
    )
    stored_df = Warehouse.at(session).create(Table("noise"), df)
    assert (
        stored_df.count() == row_count
        and max_rows_per_partition(stored_df, F.spark_partition_id()) < row_count / 2
    )


@pytest.fixture
def large_file(tmp_path, monkeypatch):
    """Return a directory of synthetic trips, a few of them late, in one file treated as large."""
    monkeypatch.setattr("cabcarbon.sources.files._LARGE_FILE_BYTES", 0, raising=False)
    trips = [made_up.trip(made_up.NOON + timedelta(seconds=i)) for i in range(NUM_ROWS)]
    for i, pickup in enumerate(LATE_PICKUPS):
        trips[1000 * i]["pickup_ts"] = pickup
    return made_up.write_tables(tmp_path, trips, factors=made_up.FACTORS)


def test_sql_stages_write_late_trips_from_large_file_separately(
    session, large_file, tmp_path
):
    root = tmp_path / "warehouse"
    yearly_df = storage.query_stages_in_sql(session, large_file, str(root))
    assert_matches_sql(yearly_df, storage.QUERY_STAGES_IN_SQL_SQL, large_file)
    part_files = (root / "raw_trips").rglob("part-*.parquet")
    month_keys_per_file = [
        pq.ParquetFile(path).read()["month_key"].to_pylist() for path in part_files
    ]
    assert sorted(map(len, month_keys_per_file)) == [
        len(LATE_PICKUPS),
        NUM_ROWS - len(LATE_PICKUPS),
    ]
    assert all(keys == sorted(keys) for keys in month_keys_per_file)


def test_audit_shuffle_is_not_coalesced_to_single_partition(
    session, folder, finished_tasks
):
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    (audit,) = quality.cleaning_audit(session, folder).collect()
    shuffle_read_counts = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in finished_tasks()
    ]
    assert audit.rows_after == NUM_ROWS and 0 < max(shuffle_read_counts) < NUM_ROWS / 3


def test_ingestion_buffers_only_late_trips_from_large_file(
    session, large_file, finished_tasks
):
    table = RawTable(Warehouse.at(session))
    ingest_files(table, large_file, [TripFile(YELLOW, "yellow_trips.parquet")])
    assert sum(count_buffered_write_rows(finished_tasks())) == len(LATE_PICKUPS)
    assert table.read().distinct().count() == table.read().count() == NUM_ROWS


def test_ingestion_buffers_only_late_trips_from_small_file_with_many_rows(
    spark, tmp_path, monkeypatch, finished_tasks
):
    monkeypatch.setattr("cabcarbon.session.TASK_ROWS", NUM_ROWS // 4, raising=False)
    late_trips = [made_up.trip() | {"pickup_ts": pickup} for pickup in LATE_PICKUPS]
    folder = made_up.write_tables(tmp_path, [made_up.trip()] * NUM_ROWS + late_trips)
    table = RawTable(Warehouse.at(spark.newSession()))
    ingest_files(table, folder, [TripFile(YELLOW, "yellow_trips.parquet")])
    assert sum(count_buffered_write_rows(finished_tasks())) == len(late_trips)
    assert table.read().count() == NUM_ROWS + len(late_trips)


def test_ingestion_splits_small_file_with_many_rows_across_tasks(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("cabcarbon.session.TASK_ROWS", NUM_ROWS // 4, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    table = RawTable(Warehouse.at(session))
    ingest_files(table, folder, [TripFile(YELLOW, "yellow_trips.parquet")])
    stored_df = table.read()
    assert (
        stored_df.count() == NUM_ROWS
        and max_rows_per_partition(stored_df, F.input_file_name()) <= NUM_ROWS // 4
    )
