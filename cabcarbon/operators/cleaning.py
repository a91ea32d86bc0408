"""Deduplicate trips and filter out implausible ones.

Trips have no primary key. Two rows are duplicates if they match on every column except
``source_file``, so deduplication shuffles full rows and is the only large shuffle in the pipeline.
It is always an aggregation: partial aggregation collapses duplicates before the shuffle, so even a
heavily duplicated trip contributes at most one row per task.

Jobs that write trips enable ``sift``: an eager pass over the row hashes builds a Bloom filter of
candidate duplicates, and only those are shuffled in full. This gives the same result but takes
three scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cabcarbon.functions.columns import quoted
from cabcarbon.functions.rules import (
    DEFAULT_RULES,
    MAX_MILES,
    MAX_SECONDS,
    CleaningRules,
    long_distance,
    long_duration,
    passes_rule,
    zero_distance,
    zero_passengers,
)
from cabcarbon.operators.sieves import BloomFilter

DUPLICATES = "duplicates"

# The file limit is well above the number of monthly files that can contain one trip. File hashes
# are short enough to fit in a double with headroom for rounding error.
_MAX_FILES = 4096
_FILE_NUMBER_BITS = 40


def get_trip_key_columns(trips: DataFrame) -> list[str]:
    """Return the quoted names of the deduplication key columns: all except ``source_file``."""
    return [quoted(name) for name in trips.columns if name != "source_file"]


def drop_zero_passengers(trips: DataFrame) -> DataFrame:
    return trips.filter(passes_rule(zero_passengers(), "passenger_count"))


def drop_zero_distance(trips: DataFrame) -> DataFrame:
    return trips.filter(passes_rule(zero_distance(), "trip_distance"))


def drop_long_distance(trips: DataFrame, max_miles: float = MAX_MILES) -> DataFrame:
    return trips.filter(passes_rule(long_distance(max_miles), "trip_distance"))


def drop_long_duration(trips: DataFrame, max_seconds: float = MAX_SECONDS) -> DataFrame:
    return trips.filter(passes_rule(long_duration(max_seconds)))


def drop_implausible(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Apply all four rules in one filter. All but the duration rule are pushed down to Parquet."""
    return trips.filter(
        passes_rule(zero_passengers(), "passenger_count")
        & passes_rule(zero_distance() | long_distance(rules.max_miles), "trip_distance")
        & passes_rule(long_duration(rules.max_seconds))
    )


def distinct_trips(raw_df: DataFrame, sift: bool = False) -> DataFrame:
    """Deduplicate trips within and across source files."""
    trips = raw_df.drop("source_file")
    if not sift:
        return trips.distinct()
    bloom = BloomFilter.of_repeats(trips, trips.columns)
    return normalize_negative_zeros(bloom.passed(trips)).union(
        bloom.held(trips).distinct()
    )


def clean_trips(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES, sift: bool = False
) -> DataFrame:
    """Drop implausible trips and deduplicate the rest."""
    return distinct_trips(drop_implausible(raw_df, rules), sift)


def count_trip_occurrences(raw_df: DataFrame, sift: bool = False) -> DataFrame:
    """Return each distinct trip with its occurrence count as ``copies``."""
    return count_row_occurrences(raw_df.select(*get_trip_key_columns(raw_df)), sift)


def count_row_occurrences(df: DataFrame, sift: bool = False) -> DataFrame:
    """Return each distinct row with its occurrence count as ``copies``."""
    if not sift:
        return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("copies"))
    bloom = BloomFilter.of_repeats(df, df.columns)
    unique_df = normalize_negative_zeros(bloom.passed(df)).withColumn(
        "copies", F.lit(1).cast("bigint")
    )
    return unique_df.union(count_row_occurrences(bloom.held(df)))


def normalize_negative_zeros(trips: DataFrame) -> DataFrame:
    """Convert -0.0 to 0.0, as grouping does, so unique and deduplicated rows are consistent."""
    column_types = {quoted(field.name): field.dataType for field in trips.schema}
    return trips.selectExpr(
        *(
            (
                f"{name} + float(0) AS {name}"
                if isinstance(dtype, DoubleType | FloatType)
                else name
            )
            for name, dtype in column_types.items()
        )
    )


def dedup_trips(raw_df: DataFrame) -> DataFrame:
    """Deduplicate trips, adding each trip's first source file, file count and row count.

    The collected set is bounded by the number of delivered files, not by the number of duplicates.
    """
    files = F.collect_set("source_file")
    return raw_df.groupBy(*get_trip_key_columns(raw_df)).agg(
        F.array_min(files).alias("first_file"),
        F.size(files).cast("bigint").alias("source_files"),
        F.count("*").alias("copies"),
    )


def add_rejection_reason(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add each raw row's rejection ``reason``, which is null for rows that pass cleaning.

    One row from a trip's earliest file is treated as the original and validated against the rules.
    The others are duplicates. Identical rows with the same reason stay aggregated, with their count
    in ``copies``.
    """

    def hash_file_name(file: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(file), 64 - _FILE_NUMBER_BITS).cast(
            "double"
        )

    def count_rows(file: Column) -> Column:
        bins = F.filter(
            "_bins", lambda bucket: F.abs(bucket.x - hash_file_name(file)) < 0.5
        )
        return F.aggregate(bins, F.lit(0.0), lambda acc, bucket: acc + bucket.y).cast(
            "bigint"
        )

    def build_outcome(file: Column, reason: Column, copies: Column) -> Column:
        return F.struct(
            file.alias("source_file"), reason.alias("reason"), copies.alias("copies")
        )

    def build_duplicate_outcome(file: Column) -> Column:
        return build_outcome(
            file,
            F.lit(DUPLICATES),
            count_rows(file) - (file == first_file).cast("bigint"),
        )

    # A histogram with more bins than files gives exact per-file row counts and supports partial
    # aggregation, so the counts need only a single shuffle.
    trips = raw_df.groupBy(*get_trip_key_columns(raw_df)).agg(
        F.count("*").alias("_rows"),
        F.collect_set("source_file").alias("_files"),
        F.histogram_numeric(
            hash_file_name(F.col("source_file")), F.lit(_MAX_FILES)
        ).alias("_bins"),
    )
    first_file = F.array_min("_files")
    original = F.array(
        build_outcome(first_file, rules.first_violation(), F.lit(1).cast("bigint"))
    )
    with_duplicates = F.concat(original, F.transform("_files", build_duplicate_outcome))
    outcomes = F.inline(
        F.when(F.col("_rows") == 1, original).otherwise(with_duplicates)
    )
    return (
        trips.select(*get_trip_key_columns(raw_df), outcomes)
        .filter("copies > 0")
        .select(*map(quoted, raw_df.columns), "reason", "copies")
    )


def explode_copies(df: DataFrame, block_rows: int = 100_000) -> DataFrame:
    """Repeat each row ``copies`` times, repartitioning large counts in blocks to avoid skew."""
    copies = F.col("copies")
    block_start = F.explode(F.sequence(F.lit(0), copies - 1, F.lit(block_rows)))
    blocks = df.filter(copies > 0).withColumn("_start", block_start)
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    block_size = F.least(copies - F.col("_start"), F.lit(block_rows)).cast("int")
    return (
        blocks.repartition(num_partitions, *map(quoted, blocks.columns))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), block_size)))
        .drop("copies", "_start", "_copy")
    )
