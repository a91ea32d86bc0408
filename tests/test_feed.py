"""Tests for feed message parsing. All payloads are synthetic, and many are deliberately invalid."""

import json
import random
import re
from datetime import datetime

from cabcarbon.operators.feed import (
    MESSAGE_FIELDS,
    get_complete_trip_messages,
    validate_messages,
)
from cabcarbon.schema import FEED_SCHEMA
from tests.made_up import create_df, make_message

VALID_TRIP_FIELDS = '"pickup_ts":"2024-03-10 02:30:00","dropoff_ts":"2024-03-10 02:40:00","trip_distance":2'


def validate_payloads(spark, payloads, fleet="yellow"):
    feed = create_df(
        spark, [make_message(0, payload, fleet) for payload in payloads], FEED_SCHEMA
    )
    return {row.payload: row for row in validate_messages(feed).collect()}


def assert_all_have_status(spark, payloads, status, fleet="yellow"):
    rows = validate_payloads(spark, payloads, fleet)
    assert {payload: row.status for payload, row in rows.items()} == dict.fromkeys(
        payloads, status
    )
    assert all(row[name] is None for row in rows.values() for name in MESSAGE_FIELDS)


def test_payload_is_malformed_unless_single_json_object(spark):
    non_objects = [None, "", " ", "PING", "null", "7", '"{}"', "[]", "[{}]"]
    trailing_content = [
        "{}{}",
        "{},{}",
        "{},",
        "{} x",
        "{}]",
        '{},{"_seal":"0"}]',
        "{}\0",
    ]
    invalid_json = [
        '{"a":1',
        '{"a":1,}',
        "{'a':1}",
        "{a:1}",
        '{"a":01}',
        '{"a":NaN}',
        '{"a":"\t"}',
    ]
    invalid_json += ['{"a":[1,}', '{"a":"\\x"}', "{/**/}"]
    invalid_json += ['{"trip_distance":.5}', '{"pickup_ts":"\\x"}']
    assert_all_have_status(
        spark, non_objects + trailing_content + invalid_json, "malformed", "amber"
    )


def test_fleet_must_match_exactly(spark):
    for fleet in (None, "Yellow", "green "):
        assert_all_have_status(spark, ['{"trip_distance":"x"}'], "unknown_fleet", fleet)


def test_rejects_fields_with_invalid_type_or_format(spark):
    invalid_values = {
        "pickup_ts": [
            '"2024-02-30 10:00:00"',
            '"2024-01-01T10:00:00"',
            '"2024-1-1 10:00:00"',
        ],
        "dropoff_ts": [
            '"2024-01-01 24:00:00"',
            '"2024-01-01 10:00:00\\n"',
            "20240101",
            "{}",
            '""',
        ],
        "trip_distance": [
            '"2.4"',
            '"NaN"',
            '""',
            "true",
            "[1]",
            '{"a":1}',
            '{"a":1,"a":2}',
        ],
        "passenger_count": ["1.0", "1e0", '"1"', "false", "9223372036854775808"],
    }
    payloads = [
        f'{{{VALID_TRIP_FIELDS},"{name}":{value}}}'
        for name in invalid_values
        for value in invalid_values[name]
    ]
    assert_all_have_status(spark, payloads, "bad_field")


def test_accepted_messages_contain_parsed_values(spark):
    expected = {
        " {\n} ": {},
        '{"trip_distance":null,"pickup_ts":null,"Passenger_Count":"x","_seal":[1]}': {},
        '{"trip_distance":"x","trip_distance" : 2.5e-1}': {"trip_distance": 0.25},
        '{"trip_distance":1,"trip_distance":null}': {},
        '{"meter":{"trip_distance":"x"},"trip_distance":-3}': {"trip_distance": -3.0},
        '{"trip_distance":0.30000000000000004}': {"trip_distance": 0.1 + 0.2},
        '{"passenger_count":-9223372036854775808}': {"passenger_count": -(2**63)},
        '{"pickup\\u005fts":"2024-03-10 02:30:00"}': {
            "pickup_ts": datetime(2024, 3, 10, 2, 30)
        },
    }
    for payload, row in validate_payloads(spark, expected).items():
        values = {name: row[name] for name in MESSAGE_FIELDS if row[name] is not None}
        assert (payload, row.status, values) == (payload, "accepted", expected[payload])


def test_complete_trip_messages_ignore_invalid_optional_fields(spark):
    payloads = [
        f'{{{VALID_TRIP_FIELDS},"passenger_count":"two"}}',
        f'{{{VALID_TRIP_FIELDS},"dropoff_ts":null}}',
        f"{{{VALID_TRIP_FIELDS}}} and more",
        f'{{{VALID_TRIP_FIELDS},"cut":"sho',
    ]
    feed = create_df(
        spark,
        [make_message(*id_and_payload) for id_and_payload in enumerate(payloads)],
        FEED_SCHEMA,
    )
    assert [row.message_id for row in get_complete_trip_messages(feed).collect()] == [0]


def parse_with_python(payload):
    """Return a message's expected status and fields, using Python's JSON parser as a reference."""
    try:
        body = json.loads(payload, parse_constant=int)
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return "malformed", None, None, None, None
    *timestamps, passengers, miles = map(body.get, MESSAGE_FIELDS)
    try:
        for ts in timestamps:
            assert ts is None or re.fullmatch(
                r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", str(ts)
            )
        assert type(passengers) in (type(None), int) and type(miles) in (
            type(None),
            int,
            float,
        )
        return (
            "accepted",
            *(t and datetime.fromisoformat(t) for t in timestamps),
            passengers,
            miles,
        )
    except (AssertionError, ValueError):
        return "bad_field", None, None, None, None


def test_validation_matches_python_parser_on_fuzzed_payloads(spark):
    rng = random.Random(6)
    seed_payloads = [
        f'{{{VALID_TRIP_FIELDS}.5,"passenger_count":1,"note":"a \\"2\\"","meter":{{"x":[1,null]}}}}',
        '{"trip_distance":[1,{"a":"b"}],"passenger_count":"\\u0031"}',
        '{"trip_distance":"-2.4","passenger_count":null}',
    ]
    payloads = []
    for _ in range(20_000):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(payload))
            insertion = rng.choice(["", "", *'"\\{}[],:. -019x'])
            payload = payload[:pos] + insertion + payload[pos + rng.randint(0, 1) :]
        payloads.append(payload)
    for payload, row in validate_payloads(spark, payloads).items():
        actual = row.status, *(row[name] for name in MESSAGE_FIELDS)
        assert actual == parse_with_python(payload), payload
