"""Parse the JSON messages that meters send when a trip ends.

Spark's JSON parser is lenient in two ways that matter here. It ignores trailing content after the
first value, so each payload is wrapped in an envelope that ends with a sentinel. It also returns
the same string for ``2.4`` and ``"2.4"``, so strings that start like a number are prefixed first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.columns import any_of
from cabcarbon.schema import FLEET_NAMES

ACCEPTED = "accepted"

# Deduplication key for the feed, where the same trip may be sent under several message ids.
FEED_TRIP_KEYS = ("fleet", "pickup_ts", "dropoff_ts", "trip_distance")

MESSAGE_FIELDS = ("pickup_ts", "dropoff_ts", "passenger_count", "trip_distance")

_TEXT_FIELDS = ", ".join(f"{name}: string" for name in (*MESSAGE_FIELDS, "_seal"))
_ENVELOPE_SCHEMA = f"contents array<struct<{_TEXT_FIELDS}>>, damage string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Matches a quote before a literal or escaped digit or minus sign. An "s" is inserted after it.
_NUMERIC_STRING_PATTERN = r'"(?=[-0-9]|\\u00(?:2[dD]|3[0-9]))'
_TIMESTAMP_PATTERN = r"\As(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_INTEGER_PATTERN = r"\A-?\d+\z"
_NUMBER_PATTERN = r"\A-?\d"


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse each payload into four typed fields, each null unless valid, and two validation flags.

    ``is_object`` is true if the payload is exactly one JSON object. ``has_bad_field`` is true if
    any of the four fields has a non-null value of the wrong type or format.
    """
    # Derive the sentinel from the payload's hash so that a payload cannot spoof it.
    sentinel = F.concat(F.lit("#"), F.xxhash64("payload").cast("string"))
    prefixed = F.regexp_replace("payload", _NUMERIC_STRING_PATTERN, '"s')
    wrapped = F.concat(
        F.lit('{"contents":['), prefixed, F.lit(',{"_seal":"'), sentinel, F.lit('"}]}')
    )
    parsed = F.from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    contents = F.col("_json.contents")
    has_sentinel = (F.size(contents) == 2) & (F.get(contents, 1)["_seal"] == sentinel)

    message = F.col("_message")
    pickup, dropoff, passengers, miles = (message[name] for name in MESSAGE_FIELDS)
    typed_values = [
        _parse_timestamp(pickup),
        _parse_timestamp(dropoff),
        F.when(passengers.rlike(_INTEGER_PATTERN), passengers.try_cast("bigint")),
        F.when(miles.rlike(_NUMBER_PATTERN), miles.try_cast("double")),
    ]
    has_bad_field = any_of(
        F.isnull(name) & message[name].isNotNull() for name in MESSAGE_FIELDS
    )
    return (
        # The explode stops Spark from re-parsing the JSON in every filter on a parsed field.
        feed.withColumn("_json", F.explode_outer(F.array(parsed)))
        .withColumn(
            "_message",
            F.when(has_sentinel & F.isnull("_json.damage"), F.get(contents, 0)),
        )
        .withColumns(dict(zip(MESSAGE_FIELDS, typed_values)))
        .withColumns({"is_object": message.isNotNull(), "has_bad_field": has_bad_field})
        .drop("_json", "_message")
    )


def _parse_timestamp(text: Column) -> Column:
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.substr(text, F.lit(2)).try_cast("timestamp_ntz"),
    )


def validate_messages(feed: DataFrame) -> DataFrame:
    """Add a validation ``status`` and the four typed fields, null for rejected messages."""
    status = (
        F.when(~F.col("is_object"), "malformed")
        .when(~F.col("fleet").isin(*FLEET_NAMES).eqNullSafe(True), "unknown_fleet")
        .when(F.col("has_bad_field"), "bad_field")
        .otherwise(ACCEPTED)
    )
    is_accepted = F.col("status") == ACCEPTED
    fields = [F.when(is_accepted, F.col(name)).alias(name) for name in MESSAGE_FIELDS]
    with_status = parse_messages(feed).withColumn("status", status)
    return with_status.select(*feed.columns, "status", *fields)


def get_complete_trip_messages(feed: DataFrame) -> DataFrame:
    """Return the messages that have a known fleet, both timestamps and a distance."""
    parsed = parse_messages(feed.filter(F.col("fleet").isin(*FLEET_NAMES)))
    return parsed.dropna(subset=FEED_TRIP_KEYS).select(
        *dict.fromkeys([*feed.columns, *FEED_TRIP_KEYS])
    )
