"""Synthetic test data: trips, lookup tables, zones and feed messages."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cabcarbon.functions.file_names import monthly_file_name
from cabcarbon.operators.emissions import transform_trips
from cabcarbon.schema import (
    EDITION_SCHEMA,
    FACTOR_SCHEMA,
    FEED_SCHEMA,
    FLEETS,
    RAW_SCHEMA,
    TRIP_SCHEMA,
    YELLOW,
    ZONE_SCHEMA,
)

NOON = datetime(2024, 2, 5, 12)

DRIFTED_COLUMNS = {
    "vendor_id": ("vendorid", pa.int64()),
    "passenger_count": ("passenger_count", pa.float64()),
    "rate_code": ("ratecode", pa.float64()),
    "pu_location_id": ("pulocationid", pa.int64()),
    "do_location_id": ("dolocationid", pa.int64()),
    "payment_type": ("payment_type", pa.int32()),
    "airport_fee": ("airport_surcharge", pa.float64()),
}


def trip(pickup=NOON, seconds=600, miles=2.0, fleet="yellow", filed=None, **columns):
    """Build a plausible raw trip record. The source file defaults to that of the pickup month."""
    has_dropoff = pickup is not None and seconds is not None
    return {
        "source_file": monthly_file_name(fleet, filed or pickup or NOON),
        "fleet": fleet,
        "vendor_id": 1,
        "pickup_ts": pickup,
        "dropoff_ts": pickup + timedelta(seconds=seconds) if has_dropoff else None,
        "passenger_count": 1,
        "trip_distance": miles,
        "pu_location_id": 1,
        "do_location_id": 2,
        **columns,
    }


def make_factor(vehicle_type, grams_per_mile, **columns):
    return {
        "vehicle_type": vehicle_type,
        "co2_grams_per_mile": grams_per_mile,
        **columns,
    }


FACTORS = [make_factor("yellow_taxi", 400), make_factor("green_taxi", 250)]


def make_message(message_id, payload, fleet="yellow", received_at=NOON):
    return dict(zip(FEED_SCHEMA.names, (message_id, received_at, fleet, payload)))


def serialize_payload(row):
    fields = ["pickup_ts", "dropoff_ts", "passenger_count", "trip_distance"]
    return json.dumps(
        {name: row[name] for name in fields}, default=lambda ts: str(ts)[:19]
    )


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, rows, schema=RAW_SCHEMA):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def transformed(spark, trips, factors=FACTORS):
    return transform_trips(
        create_df(spark, trips, TRIP_SCHEMA), create_df(spark, factors, FACTOR_SCHEMA)
    )


def fleet_table(trips, fleet, drifted=False):
    """Return a fleet's trips in its source schema, optionally with later files' schema drift."""
    fleet_trips = [row for row in trips if row["fleet"] == fleet.name]
    columns = {}
    for name, field in zip(
        ["source_file", *fleet.columns], to_arrow_schema(fleet.table_schema)
    ):
        drifted_field = DRIFTED_COLUMNS.get(name) if drifted else None
        source_name, source_type = drifted_field or (field.name, field.type)
        columns[source_name] = pa.array(
            [row.get(name) for row in fleet_trips], source_type
        )
    return pa.table(columns)


def write_monthly_files(output_dir, trips, drifted=False):
    """Write one Parquet file per ``source_file``, using the fleet's source schema."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for fleet in FLEETS:
        for name in {row["source_file"] for row in trips if row["fleet"] == fleet.name}:
            file_trips = [row for row in trips if row["source_file"] == name]
            pq.write_table(
                fleet_table(file_trips, fleet, drifted).drop("source_file"),
                output_dir / name,
            )
    return str(output_dir)


def write_tables(
    output_dir, trips=(), reissues=(), factors=(), editions=(), zones=(), feed=()
):
    """Write all input tables to ``output_dir`` as Parquet and return its path."""
    tables = {
        **{f"{fleet.name}_trips": fleet_table(trips, fleet) for fleet in FLEETS},
        "yellow_reissues": fleet_table(reissues, YELLOW, drifted=True),
        "vehicle_emissions": create_arrow_table(factors, FACTOR_SCHEMA),
        "factor_editions": create_arrow_table(editions, EDITION_SCHEMA),
        "taxi_zones": create_arrow_table(zones, ZONE_SCHEMA),
        "trip_feed": create_arrow_table(feed, FEED_SCHEMA),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_trips(count, seed=1):
    """Generate trips from a small set of edge-case values, with duplicates, voids and retries."""
    choice = random.Random(seed).choice
    base_times = [
        datetime(1969, 12, 31, 23, 50),
        datetime(2014, 12, 31, 23, 55),
        datetime(2020, 12, 31, 23, 58),
        datetime(2023, 11, 5, 1, 30),
        datetime(2023, 12, 31, 23, 55),
        datetime(2024, 2, 29, 23, 0),
        datetime(2024, 3, 10, 1, 55),
        datetime(2024, 12, 31, 23, 55),
        *(datetime(2022, 1, 3, 8) + timedelta(weeks=week) for week in range(10)),
    ]
    offsets = [0, 0, 0.5, 15, 30, 31, 60, 120, 299, 300, 301, 600, 3600]
    durations = [
        None,
        -300,
        0,
        0.25,
        72,
        300,
        300,
        330,
        600,
        3600,
        10_800,
        86_400,
        86_400.5,
    ]
    distances = [
        None,
        -2.0,
        0.0,
        0.5,
        1.0,
        1.0,
        2.0,
        2.0,
        2.0,
        5.01,
        25.0,
        100.0,
        100.01,
        1e9,
    ]
    trips = []
    while len(trips) < count:
        base_time = choice([None, *base_times, *base_times])
        row = trip(
            pickup=base_time and base_time + timedelta(seconds=choice(offsets)),
            seconds=choice(durations),
            miles=choice(distances),
            fleet=choice(["yellow", "yellow", "green"]),
            filed=choice(
                [
                    date(2022, 1, 1),
                    date(2023, 12, 1),
                    date(2024, 1, 1),
                    date(2024, 3, 1),
                ]
            ),
            vendor_id=choice([None, 1, 1, 2]),
            passenger_count=choice([None, 0, 1, 1, 1, 1, 1, 2, 176]),
            rate_code=choice([None, 1, 1, 2]),
            store_and_fwd_flag=choice([None, "", "N", "N", "n", " N"]),
            pu_location_id=choice([None, 1, 1, 1, 1, 2, 3, 4, 5, 99]),
            do_location_id=choice([None, 1, 2, 2, 2, 2, 3, 4, 6]),
            fare_amount=choice([None, 0.0, 7.5, 30.0]),
            total_amount=choice([None, 0.0, 10.0, 10.0, -10.0]),
        )
        later_file = {"source_file": monthly_file_name(row["fleet"], date(2024, 12, 1))}
        void = {"total_amount": row["total_amount"] and -row["total_amount"]}
        duplicate_overrides = choice(
            [[], [], [], [{}], [{}, later_file], [void], [{"extra": 1}]]
        )
        trips += [row, *({**row, **overrides} for overrides in duplicate_overrides)]
    return trips


def write_edge_case_tables(output_dir):
    trips = generate_edge_case_trips(4000)
    yellow_trips = [row for row in trips if row["fleet"] == "yellow"]
    reissued_file, new_file = (
        monthly_file_name("yellow", date(year, 1, 1)) for year in (2024, 2025)
    )
    reissues = [
        *[row for row in yellow_trips if row["source_file"] == reissued_file][::2],
        *({**row, "source_file": new_file} for row in yellow_trips[::40]),
        *(
            {**row, "source_file": new_file, "passenger_count": 2.5}
            for row in yellow_trips[1::40]
        ),
        *(
            {**row, "source_file": new_file, "passenger_count": 0.5}
            for row in yellow_trips[2::40]
        ),
        trip(datetime(2025, 1, 9)),
    ]
    factors = [
        *FACTORS,
        make_factor("green_taxi", 250),
        make_factor("green_taxi", 310),
        make_factor("green_taxi", None),
        make_factor("Yellow_Taxi", 900),
        make_factor("yellow_taxi ", 900),
        make_factor("battery_cab", 0),
        make_factor(None, 100),
    ]
    editions = [
        make_factor("yellow_taxi", 450, valid_from=date(2015, 1, 1)),
        make_factor("yellow_taxi", None, valid_from=date(2021, 1, 1)),
        make_factor("green_taxi", 300, valid_from=date(2021, 1, 1)),
        make_factor("green_taxi", 280, valid_from=date(2022, 1, 17)),
        make_factor("green_taxi", 290, valid_from=date(2022, 1, 17)),
        make_factor("yellow_taxi", 410, valid_from=date(2030, 1, 1)),
    ]
    zones = [
        (1, "Élan", 'Quay, "Old" Side', "core"),
        (2, " élan ", " Padded ", "outer"),
        (3, "ÉLAN", "", "airport"),
        (4, None, None, None),
        (5, "Elan", "Two\nlines \\", "outer"),
        (6, "", "Only arrivals", "outer"),
    ]
    feed = [
        make_message(
            message_id,
            serialize_payload(row),
            row["fleet"],
            (row["dropoff_ts"] or NOON) + delay,
        )
        for message_id, row in enumerate(
            trips[::3] + generate_edge_case_trips(200, seed=2)
        )
        for delay in [timedelta(seconds=[5, -60, 86_400, 86_401][message_id % 4])]
    ]
    zone_rows = [dict(zip(ZONE_SCHEMA.names, zone)) for zone in zones]
    return write_tables(
        output_dir, trips, reissues, factors, editions, zone_rows, feed + feed[::7]
    )
