"""Test that jobs writing trips shuffle as few full-width rows as possible."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cabcarbon.functions.rules import DEFAULT_RULES
from cabcarbon.jobs import deliveries, full_run, rebuild, screening
from cabcarbon.models.distance import DistanceModel, impute_missing_distance
from cabcarbon.operators import sieves
from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.operators.increments import prefilter_match_candidates
from cabcarbon.plans.storage import query_stages_in_sql
from cabcarbon.quality.audits import file_verdicts, run_checks
from cabcarbon.schema import FACTOR_SCHEMA, TRIP_COLUMNS, YELLOW
from cabcarbon.sources.monthly_files import TripFile
from cabcarbon.sources.raw_table import RawTable, rebalance_by_file_if_needed
from cabcarbon.sources.warehouse import CLEAN_TRIPS, FACTORS, TRANSFORMED_TRIPS, Table
from cabcarbon.streaming.repeats import SeenTrips
from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import create_df, trip

# Synthetic trips spanning two months, five of which are duplicated in TRIPS.
UNIQUE_TRIPS = [
    trip(datetime(2024, 1, 1) + timedelta(hours=hour)) for hour in range(1000)
]
TRIPS = UNIQUE_TRIPS + UNIQUE_TRIPS[:5]


def whole_trips_shuffled(result):
    def count_shuffled(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_shuffled(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_shuffled(node.plan())
        shuffles_full_rows = (
            node_type == "ShuffleExchangeExec"
            and node.output().size() > len(TRIP_COLUMNS) / 2
        )
        row_count = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_full_rows
            else 0
        )
        return row_count + sum(
            count_shuffled(node.children().apply(i))
            for i in range(node.children().size())
        )

    result.collect()
    return count_shuffled(result._jdf.queryExecution().executedPlan())


@pytest.fixture
def shuffled_for(monkeypatch):
    """Return a function that counts full-width rows shuffled across all writes to a named table."""
    writes, original_writer = {}, Table.writer

    def spy_writer(table, rows, mode):
        writes.setdefault(table.name, []).append(rows)
        return original_writer(table, rows, mode)

    monkeypatch.setattr(Table, "writer", spy_writer)
    return lambda name: sum(map(whole_trips_shuffled, writes[name]))


def test_rebuild_shuffles_only_duplicates(spark, warehouse, shuffled_for):
    RawTable(warehouse).append(create_df(spark, TRIPS))
    warehouse.replace(FACTORS, create_df(spark, made_up.FACTORS, FACTOR_SCHEMA))
    rebuild.rebuild_stale_stages(warehouse)
    assert 5 <= shuffled_for("clean_trips") <= 10


@pytest.mark.parametrize(("hash_bits", "word_bits"), [(40, 20), (40, 2), (3, 1)])
def test_prefiltering_preserves_results_despite_hash_collisions(
    spark, monkeypatch, hash_bits, word_bits
):
    monkeypatch.setattr(sieves, "_HASH_BITS", hash_bits)
    monkeypatch.setattr(sieves, "_WORD_BITS", word_bits)
    float_cases = [
        trip(extra=extra) for extra in (0.0, -0.0, float("nan"), -float("nan"), None)
    ]
    raw = create_df(
        spark,
        [*made_up.generate_edge_case_trips(600), *float_cases, trip(mta_tax=-0.0)],
    )
    prefiltered, baseline = (
        sorted(map(str, clean_trips(raw, sift=s).collect())) for s in (True, False)
    )
    assert prefiltered == baseline
    assert_same_rows(run_checks(raw, sift=True).collect(), run_checks(raw).collect())


def test_rebalances_only_when_files_span_partitions(spark):
    raw = create_df(spark, TRIPS)
    assert whole_trips_shuffled(rebalance_by_file_if_needed(raw.coalesce(1))) == 0
    assert whole_trips_shuffled(
        rebalance_by_file_if_needed(raw.repartition(4).localCheckpoint())
    ) == len(TRIPS)


def test_transformed_trips_use_zstd_compression(spark, warehouse):
    stored = warehouse.replace(
        TRANSFORMED_TRIPS, made_up.transformed(spark, UNIQUE_TRIPS)
    )
    assert {name.split(".")[-2] for name in stored.inputFiles()} == {"zstd"}


def test_raw_and_clean_trips_use_zstd_compression(spark, warehouse):
    table = RawTable(warehouse)
    table.append(create_df(spark, TRIPS))
    clean = warehouse.replace(CLEAN_TRIPS, clean_trips(table.read()))
    files = [*table.read().inputFiles(), *clean.inputFiles()]
    assert {name.split(".")[-2] for name in files} == {"zstd"} and clean.count() == len(
        UNIQUE_TRIPS
    )


def test_prefiltered_deduplication_includes_extra_columns(spark):
    extra_columns = {
        "_sieve_hash": F.lit(1.5).cast("float"),
        "a.b": F.array("vendor_id"),
    }
    raw = create_df(spark, TRIPS).withColumns(extra_columns)
    raw = raw.withColumn("hash", F.lit("first")).union(
        raw.withColumn("hash", F.lit("second"))
    )
    clean = clean_trips(raw, sift=True)
    assert clean.dtypes == raw.drop("source_file").dtypes
    assert whole_trips_shuffled(clean) <= 20 and clean.count() == 2 * len(UNIQUE_TRIPS)


def test_stream_shuffles_only_duplicates(spark, warehouse):
    seen = SeenTrips(warehouse)
    first = seen.new_clean_trips(create_df(spark, UNIQUE_TRIPS[:500]), DEFAULT_RULES, 0)
    seen.remember(first, 0)
    second = seen.new_clean_trips(
        create_df(spark, TRIPS[500:] + UNIQUE_TRIPS[-2:]), DEFAULT_RULES, 1
    )
    assert whole_trips_shuffled(first) == 0 and whole_trips_shuffled(second) <= 20
    pickups = sorted(row.pickup_ts for row in second.collect())
    assert pickups == [row["pickup_ts"] for row in UNIQUE_TRIPS[500:]]


def test_full_run_shuffles_only_duplicates(warehouse, tmp_path, shuffled_for):
    landing = made_up.write_monthly_files(tmp_path / "landing", TRIPS)
    lookup = tmp_path / "f.csv"
    lookup.write_text(
        f"{','.join(FACTOR_SCHEMA.names)}\nyellow_taxi,petrol,20,30,400,2020\n"
    )
    files = [
        TripFile(YELLOW, name) for name in sorted({row["source_file"] for row in TRIPS})
    ]
    (summary,) = full_run.run_all_stages(
        warehouse, landing, files, str(lookup)
    ).collect()
    assert summary.clean_rows == len(UNIQUE_TRIPS) and shuffled_for("clean_trips") <= 10


def test_sql_stages_are_written_without_shuffling_raw_trips(
    spark, tmp_path, shuffled_for
):
    data_dir = made_up.write_tables(tmp_path, TRIPS, factors=made_up.FACTORS)
    (year_summary,) = query_stages_in_sql(spark, data_dir).collect()
    assert (year_summary.raw_rows, year_summary.clean_rows) == (
        len(TRIPS),
        len(UNIQUE_TRIPS),
    )
    assert shuffled_for("raw_trips") == 0 and shuffled_for("clean_trips") <= 10


def test_prefilter_stays_selective_for_large_batch(spark):
    stored = spark.range(-100_000, 10)
    batch = spark.range(500_000)
    candidate_ids = [
        row.id for row in prefilter_match_candidates(stored, batch, ["id"]).collect()
    ]
    assert set(range(10)) <= set(candidate_ids) and len(candidate_ids) < 100


def test_upsert_does_not_shuffle_unchanged_trips(spark, warehouse, shuffled_for):
    table = RawTable(warehouse)
    table.append(create_df(spark, TRIPS).coalesce(1))
    stored = deliveries.upsert_corrections(
        table, create_df(spark, [TRIPS[0] | {"extra": 1.0}])
    )
    outcomes = dict(stored.groupBy("outcome").count().collect())
    assert (
        outcomes == {"kept": len(TRIPS) - 2, "updated": 1}
        and shuffled_for("raw_trips") <= 2
    )


def test_distance_model_shuffles_only_duplicates(spark, monkeypatch):
    training_sets = []
    original_fit = DistanceModel.fit

    def spy_fit(measured, last_year):
        training_sets.append(measured)
        return original_fit(measured, last_year)

    monkeypatch.setattr(DistanceModel, "fit", spy_fit)
    monkeypatch.setattr("cabcarbon.session.TASK_BYTES", 10_000)
    impute_missing_distance(create_df(spark, TRIPS), holdout_year=2025)
    (training,) = training_sets
    assert whole_trips_shuffled(training) <= 10 and training.count() == len(
        UNIQUE_TRIPS
    )


def test_file_validation_shuffles_only_duplicates(spark, warehouse, shuffled_for):
    cross_file_duplicate = UNIQUE_TRIPS[9] | {
        "source_file": UNIQUE_TRIPS[-1]["source_file"]
    }
    batch = create_df(spark, [*TRIPS, cross_file_duplicate])
    results = screening.load_valid_files(warehouse, batch).collect()
    assert_same_rows(results, file_verdicts(batch).collect())
    assert (
        sum(row.repeated_rows for row in results) == 5
        and shuffled_for("file_verdicts") <= 10
    )
