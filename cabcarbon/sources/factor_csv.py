"""Read the emission-factor lookup table from a manually maintained CSV file.

Spark's CSV reader silently repairs malformed quoting, and one wrong factor would affect every
total. Each line is therefore validated against a strict record pattern, and invalid lines are
rejected and reported.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.functions.columns import any_of
from cabcarbon.schema import FACTOR_SCHEMA, INTEGER, STRING, merge_schemas, build_schema

# Matches a quoted field with doubled inner quotes, or an unquoted field. Possessive quantifiers
# prevent a stack overflow on very long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"

_REQUIRED_COLUMNS = ("vehicle_type", "co2_grams_per_mile")


class FactorFile(NamedTuple):
    """Valid factor records, and rejected lines with ``line_text`` and ``reason`` columns."""

    factors: DataFrame
    rejected: DataFrame


def scan_factor_csv(
    spark: SparkSession, path: str, by_header: bool = False
) -> FactorFile:
    """Read a UTF-8 CSV file with a header and one record per line.

    Blank lines are skipped, empty fields become null, and strings and duplicates are preserved.
    A header that does not match the lookup schema raises an error, as it is likely the wrong file.
    With ``by_header``, the header defines the columns instead, and unknown ones are strings.
    """
    content = F.regexp_replace("value", r"\A\x{FEFF}", "")
    numbered_lines = F.posexplode(F.split(content, r"\r?\n|\r\z")).alias(
        "line", "line_text"
    )
    lines_df = spark.read.text(path, wholetext=True).select(numbered_lines)
    lines_df = lines_df.withColumn("fields", _split_fields(F.col("line_text")))
    headers = lines_df.filter("line = 0").select("fields").distinct().take(2)
    if len(headers) != 1:
        raise ValueError(f"{path} lacks the header, or has parts with different ones")
    schema = _resolve_schema(path, headers[0].fields, by_header)

    records_df = lines_df.filter("line > 0 AND trim(line_text) <> ''").withColumn(
        "reason", _rejection_reason(schema)
    )
    raw_columns = {
        name: F.get("fields", position) for position, name in enumerate(schema.names)
    }
    typed_columns = [
        raw_columns.get(field.name, F.lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in merge_schemas(FACTOR_SCHEMA, schema)
    ]
    return FactorFile(
        factors=records_df.filter("reason IS NULL").select(*typed_columns),
        rejected=records_df.filter("reason IS NOT NULL").select("line_text", "reason"),
    )


def _resolve_schema(path: str, header: list[str | None], by_header: bool) -> StructType:
    known_types = {field.name: field.dataType for field in FACTOR_SCHEMA}
    names = [(name or "").strip() for name in header]
    names = [name.lower() if name.lower() in known_types else name for name in names]
    if not by_header and names != FACTOR_SCHEMA.names:
        raise ValueError(f"{path} lacks the header {','.join(FACTOR_SCHEMA.names)}")
    if missing := [name for name in _REQUIRED_COLUMNS if name not in names]:
        raise ValueError(f"{path} lacks the column {', '.join(missing)}")
    if len({name.lower() for name in names if name}) < len(names):
        raise ValueError(f"{path} has an empty or repeated name in its header")
    return build_schema({name: known_types.get(name, STRING) for name in names})


def _split_fields(line: Column) -> Column:
    def unquote_field(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        text = F.when(field.startswith('"'), unescaped).otherwise(field)
        return F.when(text != "", text)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"{_FIELD_PATTERN},"), 1
    )
    return F.transform(fields, unquote_field)


def _rejection_reason(schema: StructType) -> Column:
    has_invalid_integer = any_of(
        ~F.get("fields", position).rlike(_INTEGER_PATTERN)
        for position, field in enumerate(schema)
        if field.dataType == INTEGER
    )
    return (
        F.when(~F.col("line_text").rlike(_VALID_LINE_PATTERN), "broken quoting")
        .when(F.size("fields") != len(schema), "wrong number of fields")
        .when(has_invalid_integer, "not an integer")
    )
