"""Streaming deduplication with no limit on how far apart duplicates may arrive.

State can never be evicted, so no watermarks are used. Each strategy partially deduplicates first to
avoid skew: a plain streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.columns import row_hash
from cabcarbon.functions.rules import CleaningRules
from cabcarbon.operators.cleaning import (
    clean_trips,
    drop_implausible,
    normalize_negative_zeros,
)
from cabcarbon.operators.increments import (
    MONTH_KEY,
    in_months,
    month_key,
    collect_month_keys,
    prefilter_match_candidates,
)
from cabcarbon.operators.joins import join_null_safe
from cabcarbon.operators.sieves import BloomFilter
from cabcarbon.schema import (
    DATE,
    INTEGER,
    STRING,
    TIMESTAMP,
    TRIP_COLUMNS,
    extend_schema,
    build_schema,
)
from cabcarbon.sources.files import Folder
from cabcarbon.sources.warehouse import Table, Warehouse
from cabcarbon.streaming.runtime import cached

_TRIP_KEY_SCHEMA = build_schema(
    {"fleet": STRING, "pickup_ts": TIMESTAMP, "hash_1": INTEGER, "hash_2": INTEGER}
)
SEEN_TRIPS = Table(
    "seen_trips",
    extend_schema(_TRIP_KEY_SCHEMA, batch_id=INTEGER, year=INTEGER),
    ("year",),
    by_month=True,
)

_NUM_SALT_BUCKETS = 256


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ID, assuming rows sharing an ID are equal. State holds only IDs."""
    salted_df = df.withColumn("_salt", F.spark_partition_id() % _NUM_SALT_BUCKETS)
    return (
        salted_df.dropDuplicates([id_column, "_salt"])
        .drop("_salt")
        .dropDuplicates([id_column])
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Emit each distinct row in the micro-batch where it first arrives, using Spark's state store.

    This suits small, frequent batches. A row is new if it was first and last seen in one batch.
    """
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class SeenTrips:
    """Trip deduplication state, kept in a table because ten years would not fit on executor disks.

    Trips are keyed by fleet, pickup time and a 128-bit hash of all columns. Each batch opens only
    the partitions for its pickup years and reads only its own months within them.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._folder = Folder(warehouse.spark, warehouse.path(SEEN_TRIPS.name))

    def new_clean_trips(
        self, raw_df: DataFrame, rules: CleaningRules, batch_id: int
    ) -> DataFrame:
        """Return the clean trips not seen in earlier batches, with their two hash columns.

        Full rows are shuffled only for possible duplicates, within this batch or across batches.
        """
        hashes = {f"hash_{seed}": row_hash(*TRIP_COLUMNS, seed=seed) for seed in (1, 2)}
        if batch_id == 0:
            return clean_trips(raw_df, rules, sift=True).withColumns(hashes)
        trips = drop_implausible(raw_df, rules).drop("source_file").withColumns(hashes)
        # Compute the months and both Bloom filters eagerly, from one scan of the batch's files.
        with cached(trips.select("fleet", "pickup_ts", "hash_1")) as keys:
            seen_keys = self._seen_in(collect_month_keys(keys), batch_id)
            candidate_keys = prefilter_match_candidates(
                seen_keys.select(*keys.columns), keys, ["fleet", "pickup_ts"]
            )
            duplicate_filter = BloomFilter.of_repeats(
                keys.union(candidate_keys), ["hash_1"]
            )
        possible_duplicates = clean_trips(duplicate_filter.held(trips), rules)
        unseen_trips = join_null_safe(
            possible_duplicates,
            duplicate_filter.held(seen_keys),
            _TRIP_KEY_SCHEMA.names,
            "anti",
        )
        return normalize_negative_zeros(duplicate_filter.passed(trips)).union(
            unseen_trips
        )

    def remember(self, new_trips: DataFrame, batch_id: int) -> None:
        """Record the new trips' keys. A retried batch writes them again, which is harmless."""
        metadata = {
            "batch_id": F.lit(batch_id).cast("bigint"),
            "year": F.year(month_key("pickup_ts")),
        }
        keys = SEEN_TRIPS.columns_of(new_trips.withColumns(metadata)).hint(
            "rebalance", "year"
        )
        SEEN_TRIPS.writer(keys, "append").parquet(self._folder.path)

    def _seen_in(
        self, months_by_fleet: dict[str, list[date]], batch_id: int
    ) -> DataFrame:
        """Read the trip keys recorded for the given months by batches before ``batch_id``."""
        year_partitions = {
            f"year={month.year}"
            for months in months_by_fleet.values()
            for month in months
        }
        stored_keys = self._folder.read_parquet(
            sorted(year_partitions.intersection(self._folder.names())),
            extend_schema(SEEN_TRIPS.schema, **{MONTH_KEY: DATE}),
        )
        seen_keys = stored_keys.filter(
            in_months(months_by_fleet) & (F.col("batch_id") < batch_id)
        )
        return seen_keys.select(*_TRIP_KEY_SCHEMA.names)
