"""Tests for jobs that write tables: output, recovery from interruptions, and reruns."""

from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pytest

from cabcarbon import cli
from cabcarbon.functions.rules import CleaningRules
from cabcarbon.jobs import deliveries, load, publishing, screening, stages
from cabcarbon.jobs.full_run import run_all_stages
from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.period import Period
from cabcarbon.schema import FACTOR_SCHEMA, FLEETS, YELLOW
from cabcarbon.sources.monthly_files import monthly_files, scan_files
from cabcarbon.sources.raw_table import RawTable
from cabcarbon.sources.summary_table import SummaryTable
from cabcarbon.sources.warehouse import CLEAN_TRIPS, FACTORS
from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import generate_edge_case_trips, create_df, trip, write_monthly_files

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 9, month) for month in (1, 2, 3))
FILES = monthly_files(FLEETS, Period.parse("2024-01", "2024-02"))
TRIPS = [
    trip(JANUARY, miles=1.0),
    trip(JANUARY, miles=1.0),
    trip(FEBRUARY, miles=10.0),
    trip(FEBRUARY, miles=0.0),
    trip(JANUARY, miles=4.0, fleet="green"),
    trip(FEBRUARY, miles=None, fleet="green"),
]
EXPECTED_SUMMARY = [
    ("yellow", 4, 2, 2, 4.4, 4.0, 2, 1),
    ("green", 2, 2, 2, 1.0, 1.0, 1, 1),
]


class SimulatedInterruption(Exception):
    pass


@contextmanager
def stopping_at(owner, name):
    """Patch ``owner.name`` to raise ``SimulatedInterruption`` and assert the block raises it."""

    def interrupt(*args, **kwargs):
        raise SimulatedInterruption

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(owner, name, interrupt)
        yield


def list_part_files(warehouse, table_name):
    return set(Path(warehouse.path(table_name)).rglob("part-*"))


@pytest.fixture
def landing(tmp_path):
    return write_monthly_files(tmp_path / "landing", TRIPS)


@pytest.fixture
def factor_csv(tmp_path):
    lines = [
        ",".join(FACTOR_SCHEMA.names),
        "yellow_taxi,,,,400,",
        "green_taxi,,,,250,",
        "van,1",
    ]
    (tmp_path / "factors.csv").write_text("\n".join(lines))
    return str(tmp_path / "factors.csv")


@pytest.fixture
def factors(spark):
    return create_df(spark, made_up.FACTORS, FACTOR_SCHEMA)


@pytest.fixture
def table(spark, warehouse):
    raw_table = RawTable(warehouse)
    raw_table.append(create_df(spark, TRIPS))
    return raw_table


def test_reload_skips_ingested_files_and_overwrites_lookup(warehouse, landing, factors):
    first_summary = load.load_trips(warehouse, landing, FILES, factors).collect()
    expected = [
        ("yellow", 2, 4, 3.0, 1.0, 22**0.5, 2),
        ("green", 2, 2, 4.0, 4.0, None, 2),
    ]
    assert_same_rows(first_summary, expected)
    files_before = list_part_files(warehouse, "raw_trips")
    second_summary = load.load_trips(
        warehouse, landing + "-gone", FILES, factors.limit(1)
    ).collect()
    assert_same_rows(second_summary, [(*row[:-1], 1) for row in expected])
    assert list_part_files(warehouse, "raw_trips") == files_before


def test_missing_file_fails_load_before_any_write(warehouse, landing):
    files = monthly_files([YELLOW], Period.parse("2024-01", "2024-03"))
    with pytest.raises(FileNotFoundError, match="yellow_tripdata_2024-03.parquet"):
        load.ingest_files(RawTable(warehouse), landing, files, files_per_load=1)
    assert not RawTable(warehouse).exists()


def test_interrupted_load_hides_uncommitted_rows_and_resumes(spark, warehouse, landing):
    table = RawTable(warehouse)
    load.ingest_files(table, landing, FILES[:2])
    with stopping_at(RawTable, "_record"):
        load.ingest_files(table, landing, FILES)
    assert table.read().count() == 3
    assert load.ingest_files(table, landing, FILES, files_per_load=1) == FILES[2:]
    assert load.ingest_files(table, landing, FILES) == []
    assert_same_rows(table.read().collect(), create_df(spark, TRIPS).collect())


def test_factor_refresh_stores_rejected_lines_and_keeps_lookup_on_invalid_csv(
    warehouse, factor_csv
):
    assert load.refresh_emission_factors(warehouse, factor_csv).count() == 2
    rejected = warehouse.read(load.REJECTED_FACTOR_LINES).collect()
    assert_same_rows(rejected, [("van,1", "wrong number of fields")])
    Path(factor_csv).write_text("some,other,file")
    with pytest.raises(ValueError):
        load.refresh_emission_factors(warehouse, factor_csv)
    assert warehouse.read(FACTORS).count() == 2


def test_run_aborts_at_and_resumes_from_failed_stage(warehouse, landing, factor_csv):
    with stopping_at(stages, "store_transformed_trips"):
        run_all_stages(warehouse, landing, FILES, factor_csv)
    assert not warehouse.has(stages.FINDINGS)
    files_before = list_part_files(warehouse, CLEAN_TRIPS.name)

    assert_same_rows(
        run_all_stages(warehouse, landing, FILES, factor_csv).collect(),
        EXPECTED_SUMMARY,
    )
    assert list_part_files(warehouse, CLEAN_TRIPS.name) == files_before
    audit = warehouse.read(stages.CLEANING_AUDIT).collect()
    assert_same_rows(audit, [("yellow", 4, 2, 2), ("green", 2, 2, 0)])
    assert [
        row.violations for row in warehouse.read(stages.CLEAN_CHECKS).collect()
    ] == [0] * 10
    assert warehouse.read(stages.TOP_TRIPS).count() == 2
    series = warehouse.read(stages.MONTHLY_SERIES).collect()
    assert_same_rows(series, [(1, "Jan", 4e-7, 1e-6), (2, "Feb", 4e-6, None)])

    assert_same_rows(
        run_all_stages(warehouse, landing, FILES, factor_csv).collect(),
        EXPECTED_SUMMARY,
    )
    assert list_part_files(warehouse, CLEAN_TRIPS.name) != files_before


def test_run_does_not_resume_when_rules_change(warehouse, landing, factor_csv):
    with stopping_at(stages, "store_transformed_trips"):
        run_all_stages(warehouse, landing, FILES, factor_csv)
    summary = run_all_stages(
        warehouse, landing, FILES, factor_csv, CleaningRules(max_miles=0.5)
    )
    expected = [("yellow", 4, 0, 0, *[None] * 4), ("green", 2, 1, 1, *[None] * 4)]
    assert_same_rows(summary.collect(), expected)


def test_cast_overflow_leaves_table_unchanged(spark, table, tmp_path):
    rows = [trip(MARCH), trip(MARCH, passenger_count=1e30)]
    landing = write_monthly_files(tmp_path / "later", rows, drifted=True)
    march_files = monthly_files([YELLOW], Period.parse("2024-03", "2024-03"))
    delivery = scan_files(spark, landing, march_files)
    with pytest.raises(Exception, match="does not fit column passenger_count"):
        deliveries.append_delivery(table, delivery)
    assert table.read().count() == len(TRIPS)


def test_replace_months_is_atomic(spark, warehouse, table):
    rows = [trip(FEBRUARY, miles=7.0), trip(MARCH)]
    files_before = list_part_files(warehouse, "raw_trips")
    with stopping_at(RawTable, "_record"):
        deliveries.replace_months(table, create_df(spark, rows))
    assert_same_rows(table.read().collect(), create_df(spark, TRIPS).collect())
    for _ in range(2):
        deliveries.replace_months(table, create_df(spark, rows))
        expected = create_df(spark, [*TRIPS[:2], *TRIPS[4:], *rows])
        assert_same_rows(table.read().collect(), expected.collect())
    files_after = list_part_files(warehouse, "raw_trips")
    assert files_before < files_after and not any(
        "2024-01" in str(path) for path in files_after - files_before
    )


def test_upsert_is_atomic_and_idempotent_when_emptying_a_file(spark, table):
    rows = [
        trip(FEBRUARY, miles=9.0, filed=MARCH),
        trip(None, vendor_id=None, filed=MARCH),
    ]
    with stopping_at(RawTable, "_record"):
        deliveries.upsert_corrections(table, create_df(spark, rows))
    assert table.read().count() == len(TRIPS)
    for last_outcome in ("inserted", "updated"):
        actual = deliveries.upsert_corrections(table, create_df(spark, rows))
        expected = create_df(spark, [*TRIPS[:2], *TRIPS[4:], *rows]).collect()
        outcomes = ["kept"] * 4 + ["updated", last_outcome]
        assert_same_rows(
            actual.collect(),
            [(*row, outcome) for row, outcome in zip(expected, outcomes)],
        )


def test_merge_is_insert_only_and_idempotent(spark, warehouse):
    warehouse.replace(CLEAN_TRIPS, clean_trips(create_df(spark, TRIPS)))
    files_before = list_part_files(warehouse, CLEAN_TRIPS.name)
    rows = [trip(JANUARY, miles=1.0, filed=MARCH), trip(MARCH), trip(MARCH), trip(None)]
    deliveries.merge_new_clean_trips(warehouse, create_df(spark, rows[:2]), "first")
    for _ in range(2):
        merged = deliveries.merge_new_clean_trips(
            warehouse, create_df(spark, rows), "second"
        )
        counts_by_delivery = dict(merged.groupBy("merged_from").count().collect())
        assert counts_by_delivery == {None: 4, "first": 1, "second": 1}
    assert files_before < list_part_files(warehouse, CLEAN_TRIPS.name)


def test_refresh_recomputes_only_affected_months_after_interruption(
    spark, warehouse, table, factors
):
    initial_totals = deliveries.rebuild_monthly_totals(warehouse, table.read(), factors)
    sentinel_totals = initial_totals.replace(1, 99, "trips")
    SummaryTable(warehouse, deliveries.MONTHLY_TOTALS).write(sentinel_totals, 1)
    delivery = create_df(
        spark, [trip(MARCH, filed=FEBRUARY), trip(None, filed=FEBRUARY)]
    )
    with stopping_at(RawTable, "store_files"):
        deliveries.refresh_monthly_totals(warehouse, delivery, factors)
    totals = deliveries.refresh_monthly_totals(warehouse, delivery, factors)
    assert_same_rows(
        totals.select("fleet", "pickup_month", "trips").collect(),
        [
            ("green", date(2024, 1, 1), 99),
            ("green", date(2024, 2, 1), 99),
            ("yellow", date(2024, 1, 1), 99),
            ("yellow", date(2024, 3, 1), 1),
            ("yellow", None, 1),
        ],
    )


def test_quarantine_and_clean_tables_account_for_all_raw_rows(spark, warehouse):
    raw = create_df(spark, generate_edge_case_trips(300))
    quarantined = screening.clean_with_quarantine(warehouse, raw)
    assert_same_rows(warehouse.read(CLEAN_TRIPS).collect(), clean_trips(raw).collect())
    assert quarantined.count() + warehouse.read(CLEAN_TRIPS).count() == raw.count()


def test_rejects_entire_file_with_over_ten_percent_invalid_rows(spark, warehouse):
    at_threshold = [*[trip(JANUARY)] * 9, trip(JANUARY, miles=0.0)]
    over_threshold = [*[trip(FEBRUARY)] * 8, trip(FEBRUARY, miles=0.0)]
    screening.load_valid_files(
        warehouse, create_df(spark, at_threshold + over_threshold)
    )
    assert_same_rows(
        RawTable(warehouse).read().collect(), create_df(spark, at_threshold).collect()
    )
    assert_same_rows(
        warehouse.read(screening.HELD_BACK_TRIPS).collect(),
        create_df(spark, over_threshold).collect(),
    )


def test_partitioning_overwrites_previous_run_with_one_file_per_small_partition(
    spark, warehouse
):
    publishing.partition_by_pickup_month(warehouse, create_df(spark, [trip(MARCH)]))
    raw = create_df(spark, [*TRIPS, trip(None)]).repartition(4)
    partitioned = publishing.partition_by_pickup_month(warehouse, raw)
    assert_same_rows(partitioned.drop("pickup_month").collect(), raw.collect())
    assert len(warehouse.read(publishing.TRIPS_BY_PICKUP_MONTH).inputFiles()) == 5


def test_cli_runs_stages_individually(warehouse, landing, factor_csv, capsys):
    warehouse_args = ["--warehouse", warehouse.root]
    input_args = ["--landing", landing, "--months", "2024-01", "2024-02"]
    with pytest.raises(FileNotFoundError):
        cli.main(["clean", *warehouse_args])
    cli.main(["load", *warehouse_args, *input_args, "--factors", factor_csv])
    for stage in ("clean", "transform", "report"):
        cli.main([stage, *warehouse_args])
    assert "February" in capsys.readouterr().out
    assert_same_rows(stages.stage_summary(warehouse).collect(), EXPECTED_SUMMARY)

    cli.main(["deliver", "append", *warehouse_args, *input_args, "--fleets", "green"])
    cli.main(
        ["query", "row_counts", warehouse.root, "--output", warehouse.path("counts")]
    )
    counts = dict(warehouse.spark.read.parquet(warehouse.path("counts")).collect())
    assert counts == {"yellow_trips": 4, "green_trips": 4, "emission_factors": 2}

    cli.main(["deliver", "diff", *warehouse_args, *input_args])
    assert warehouse.read(deliveries.DELIVERY_DIFF).count() == len(FILES)
    cli.main(["rebuild", *warehouse_args])
    cli.main(["compact", *warehouse_args])
    capsys.readouterr()
    cli.main(
        [
            "sql",
            *warehouse_args,
            "SELECT concat('rows: ', sum(rows_before)) FROM cleaning_audit",
        ]
    )
    assert "rows: 8" in capsys.readouterr().out
