"""Test file readers and table storage."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabcarbon.operators.layout import SchemaMismatchError, conform_to_schema
from cabcarbon.period import Period
from cabcarbon.schema import (
    FACTOR_SCHEMA,
    FLEETS,
    INTEGER,
    DOUBLE,
    STRING,
    TIMESTAMP,
    YELLOW,
    build_schema,
)
from cabcarbon.session import new_scratch_path, session_settings, get_checkpoint_dir
from cabcarbon.sources.csv_export import read_csv, write_csv
from cabcarbon.sources.factor_csv import scan_factor_csv
from cabcarbon.sources.files import Folder, Journal
from cabcarbon.sources.monthly_files import (
    TripFile,
    monthly_files,
    scan_files,
    scan_month_range,
)
from cabcarbon.sources.raw_table import FileKey, RawTable
from cabcarbon.sources.summary_table import SummaryTable
from cabcarbon.sources.warehouse import Table
from tests.compare import assert_same_rows, get_executed_plan
from tests.made_up import fleet_table, create_df, trip, write_monthly_files

HEADER = ",".join(FACTOR_SCHEMA.names)
NUMBERS = Table(
    "numbers", build_schema({"id": INTEGER, "kind": STRING}), partition_by=("kind",)
)
FIRST_QUARTER_TRIPS = [
    trip(datetime(2024, month, 9), fleet=fleet.name)
    for month in (1, 2, 3)
    for fleet in FLEETS
]


def create_numbers_df(spark, count, kind="a"):
    return spark.range(count).withColumn("kind", F.lit(kind))


def with_failing_row(df):
    """Add a filter that raises an error when the row with id 2 is evaluated."""
    return df.filter(F.assert_true(F.col("id") != 2).isNull())


def test_month_range_scan_prunes_by_file_name(spark, tmp_path):
    late_trip = trip(datetime(2019, 5, 5), filed=date(2024, 2, 1))
    landing = write_monthly_files(
        tmp_path / "in coming", [*FIRST_QUARTER_TRIPS, late_trip, late_trip]
    )
    # Deliberately not Parquet: a file outside the range must never be opened.
    Path(landing, "yellow_tripdata_2024-01.parquet").write_text("made-up damage")
    df = scan_month_range(spark, landing, FLEETS, Period.parse("2024-02", "2024-03"))
    expected = [(fleet.name, 2024, month) for fleet in FLEETS for month in (2, 3)]
    result = df.select("fleet", "source_year", "source_month").collect()
    assert_same_rows(result, expected + [("yellow", 2024, 2)] * 2)


def test_missing_file_error_includes_file_name(spark, tmp_path):
    landing = write_monthly_files(tmp_path, FIRST_QUARTER_TRIPS[:-1])
    with pytest.raises(FileNotFoundError, match="green_tripdata_2024-03.parquet"):
        scan_month_range(spark, landing, FLEETS, Period.parse("2024-01", "2024-03"))


def test_scan_handles_schema_drift_across_files(spark, tmp_path):
    counts = {0.5: 0, 1.5: 2, 2.5: 2, -1.5: -2, None: None}
    drifted_trips = [trip(passenger_count=count, airport_fee=1.25) for count in counts]
    write_monthly_files(tmp_path / "yellow", FIRST_QUARTER_TRIPS[:1])
    write_monthly_files(tmp_path / "yellow", drifted_trips, drifted=True)
    files = monthly_files([YELLOW], Period.parse("2024-01", "2024-02"))
    rounded = [
        {**row, "passenger_count": counts[row["passenger_count"]]}
        for row in drifted_trips
    ]
    assert_same_rows(
        scan_files(spark, f"{tmp_path}/{{fleet}}", files).collect(),
        create_df(spark, [FIRST_QUARTER_TRIPS[0], *rounded]).collect(),
    )


def test_scan_reads_directory_of_part_files_with_arbitrary_names(spark, tmp_path):
    name = "yellow extra+1%.parquet"
    (tmp_path / name).mkdir()
    for part in ("a", "b"):
        pq.write_table(
            fleet_table([trip()], YELLOW).drop("source_file"), tmp_path / name / part
        )
    rows = scan_files(spark, str(tmp_path), [TripFile(YELLOW, name)]).collect()
    assert [row.source_file for row in rows] == [name, name]


def test_scan_handles_schema_drift_across_part_files(spark, tmp_path):
    rows = [trip(pu_location_id=7), trip(pu_location_id=8), trip(pu_location_id=9)]
    name = rows[0]["source_file"]
    (tmp_path / name).mkdir()
    for i, row in enumerate(rows):
        part = fleet_table([row], YELLOW, drifted=i == 1).drop("source_file")
        pq.write_table(part, tmp_path / name / f"part [{i}]")
    result = scan_files(spark, str(tmp_path), [TripFile(YELLOW, name)])
    assert_same_rows(result.collect(), create_df(spark, rows).collect())


def test_missing_column_error_includes_file_name(spark, tmp_path):
    landing = write_monthly_files(tmp_path, FIRST_QUARTER_TRIPS)
    incomplete_table = fleet_table([trip()], YELLOW).drop(["source_file", "extra"])
    pq.write_table(incomplete_table, tmp_path / "yellow_tripdata_2024-02.parquet")
    with pytest.raises(
        SchemaMismatchError, match="yellow_tripdata_2024-02.parquet: 18"
    ):
        scan_month_range(spark, landing, FLEETS, Period.parse("2024-01", "2024-03"))


def test_conform_to_schema_matches_columns_by_name(spark):
    batch = spark.sql("SELECT 'a' AS KIND, 2.5D AS id")
    assert tuple(conform_to_schema(batch, NUMBERS.schema, by="name").first()) == (
        2,
        "a",
    )
    with pytest.raises(SchemaMismatchError, match="missing columns: id"):
        conform_to_schema(batch.toDF("kind", "other"), NUMBERS.schema, by="name")


def test_utc_timestamps_preserve_wall_clock_time(spark):
    batch = spark.sql("SELECT TIMESTAMP '2024-03-10 02:30:00.000001Z'")
    assert conform_to_schema(
        batch, build_schema({"at": TIMESTAMP})
    ).first().at == datetime(2024, 3, 10, 2, 30, 0, 1)


def test_store_files_is_idempotent_for_names_with_special_characters(spark, warehouse):
    names = ["it's \\ 100%.parquet", "a=b/c", "${env:HOME}"]
    table = RawTable(warehouse)
    files = [FileKey("yellow", name) for name in names]
    for _ in range(2):
        table.store_files(
            create_df(spark, [trip(source_file=name) for name in names]), files
        )
    assert sorted(row.source_file for row in table.read().collect()) == sorted(names)


def test_factor_csv_parses_valid_records_and_rejects_malformed_ones(spark, tmp_path):
    long_text = 'x, ""y"" ' * 20_000
    accepted = {
        "yellow_taxi,petrol,19,22,421,2025": (
            "yellow_taxi",
            "petrol",
            19,
            22,
            421,
            2025,
        ),
        '"a, ""b""","","-07",,,': ('a, "b"', None, -7, None, None, None),
        " Légère ,\\,,,0,999999999999999999": (
            " Légère ",
            "\\",
            None,
            None,
            0,
            10**18 - 1,
        ),
        ",,,,,": (None,) * 6,
        f'"{long_text}",,,,,': (long_text.replace('""', '"'), *[None] * 5),
    }
    # Synthetic lines, deliberately malformed for this test.
    rejected = {
        '"open,petrol,1,2,3,4': "broken quoting",
        'in"side,petrol,1,2,3,4': "broken quoting",
        '"closed" early,petrol,1,2,3,4': "broken quoting",
        "short,petrol,1": "wrong number of fields",
        "long,petrol,1,2,3,4,": "wrong number of fields",
        "a,b,1.5,2,3,4": "not an integer",
        "a,b,+1,2,3,4": "not an integer",
        "a,b,1,2,3, 4": "not an integer",
        "a,b,1,2,٣,4": "not an integer",
        "a,b,1,2,3,1000000000000000000": "not an integer",
    }
    path = tmp_path / "factors.csv"
    lines = [HEADER, *accepted, "", *rejected, *accepted]
    path.write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    result = scan_factor_csv(spark, str(path))
    assert_same_rows(result.factors.collect(), list(accepted.values()) * 2)
    assert dict(result.rejected.collect()) == rejected


def test_factor_csv_without_header_is_rejected(spark, tmp_path):
    (tmp_path / "factors.csv").write_text("yellow_taxi,petrol,19,22,421,2025\n")
    with pytest.raises(ValueError, match="lacks the header"):
        scan_factor_csv(spark, str(tmp_path / "factors.csv"))


def test_factor_csv_treats_only_first_line_as_header(spark, tmp_path):
    path = tmp_path / "factors.csv"
    record = "yellow_taxi,petrol,19,22,421,2025"
    path.write_text("\n".join([HEADER, record, HEADER]))
    result = scan_factor_csv(spark, str(path))
    assert (result.factors.count(), result.rejected.collect()) == (
        1,
        [(HEADER, "not an integer")],
    )
    path.write_text("\n".join([record, HEADER]))
    with pytest.raises(ValueError, match="lacks the header"):
        scan_factor_csv(spark, str(path))


def test_factor_csv_maps_columns_by_header(spark, tmp_path):
    path = tmp_path / "factors.csv"
    path.write_text(
        "Checked by,CO2_grams_per_mile,vehicle_type\n Ann ,400,yellow_taxi\n"
    )
    factors = scan_factor_csv(spark, str(path), by_header=True).factors
    assert factors.columns == [*FACTOR_SCHEMA.names, "Checked by"]
    assert factors.collect() == [("yellow_taxi", None, None, None, 400, None, " Ann ")]
    path.write_text("vehicle_type,grams\nyellow_taxi,400\n")
    with pytest.raises(ValueError, match="lacks the column co2_grams_per_mile"):
        scan_factor_csv(spark, str(path), by_header=True)


def test_csv_export_round_trip_is_lossless(spark, warehouse):
    texts = [
        None,
        "",
        " ",
        ' a, "b" ',
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "null",
    ]
    rows = [(text, 0.1 + 0.2, "x") for text in [*texts, "Möre" * 50_000]] + [
        (None, None, None)
    ]
    table = Table(
        "export",
        build_schema({"text": STRING, "amount": DOUBLE, "part": STRING}),
        ("part",),
    )
    write_csv(
        warehouse, table, spark.createDataFrame([("stale", 1.0, "old")], table.schema)
    )
    write_csv(warehouse, table, spark.createDataFrame(rows, table.schema))
    assert_same_rows(read_csv(warehouse, table).collect(), rows, tolerance=0)


def test_table_is_created_once_then_appended_to_or_replaced(spark, warehouse):
    assert warehouse.create(NUMBERS, create_numbers_df(spark, 3)).count() == 3
    with pytest.raises(FileExistsError):
        warehouse.create(NUMBERS, create_numbers_df(spark, 3))
    assert (
        warehouse.create_if_absent(
            NUMBERS, with_failing_row(create_numbers_df(spark, 9))
        ).count()
        == 3
    )
    assert (
        warehouse.append(NUMBERS, spark.sql("SELECT 1.0D AS other, 'b'")).count() == 4
    )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert (
            warehouse.replace(NUMBERS, create_numbers_df(spark, 0, "c")).collect() == []
        )


def test_partially_written_table_is_treated_as_missing(spark, warehouse):
    with pytest.raises(Exception, match="is not true"):
        warehouse.create(NUMBERS, with_failing_row(create_numbers_df(spark, 9)))
    with pytest.raises(FileNotFoundError):
        warehouse.read(NUMBERS)
    assert warehouse.create_if_absent(NUMBERS, create_numbers_df(spark, 4)).count() == 4


def test_failed_write_preserves_table_and_leaves_no_orphan_files(spark, warehouse):
    original = warehouse.replace(NUMBERS, create_numbers_df(spark, 3))
    for write in (warehouse.replace, warehouse.append):
        with pytest.raises(Exception, match="is not true"):
            write(NUMBERS, with_failing_row(create_numbers_df(spark, 9).coalesce(1)))
    assert warehouse.read(NUMBERS).count() == 3
    assert len(Folder(spark, warehouse.path(NUMBERS.name)).names()) == 1
    assert warehouse.replace(NUMBERS, original.union(original)).count() == 6
    assert (
        original.count(),
        spark.read.parquet(*warehouse.folders(NUMBERS)).count(),
    ) == (3, 6)


def test_journal_finds_latest_record_without_listing(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for i in range(18):
        assert (len(journal), journal.last()) == (i, {"at": i - 1} if i else None)
        journal.append({"at": i})


def test_raw_table_read_uses_one_journal_record_and_no_filter(
    spark, warehouse, monkeypatch
):
    table = RawTable(warehouse)
    df = create_df(spark, [trip()])
    reads = []
    for _ in range(3):
        table.append(df)
        table.store_files(df, [FileKey("yellow", trip()["source_file"])])
    read_json = Folder.read_json
    monkeypatch.setattr(
        Folder, "read_json", lambda *args: reads.append(args) or read_json(*args)
    )
    stored = table.read()
    assert (len(reads), len(stored.inputFiles()), stored.count()) == (1, 1, 1)
    assert "Filter " not in get_executed_plan(stored)


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_table_name_validation_prevents_path_traversal(spark, warehouse, name):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.replace(Table(name), create_numbers_df(spark, 1))


def test_summary_table_is_idempotent_per_version_and_survives_failed_write(
    spark, warehouse
):
    summary = SummaryTable(warehouse, "sums")
    for version in (0, 0, 1, 2, 2):
        summary.add(create_numbers_df(spark, 3), ["kind"], version)
    with pytest.raises(Exception, match="is not true"):
        summary.add(with_failing_row(create_numbers_df(spark, 3)), ["kind"], 3)
    assert (summary.latest_version(), summary.read().first().id) == (2, 9)
    for version in (0, 4):
        with pytest.raises(ValueError, match="is at version 2"):
            summary.write(create_numbers_df(spark, 1), version)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second and first.startswith(get_checkpoint_dir(spark))


def test_cluster_without_checkpoint_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
