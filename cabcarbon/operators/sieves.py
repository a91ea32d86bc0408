"""Bloom filters that select the few rows that need a shuffle, so that the rest can skip it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.columns import row_hash
from cabcarbon.session import checkpoint_dataframe

# Each key hashes to three bits in one of 2**_WORD_BITS words, which bounds the broadcast size.
_WORD_BITS = 20
_HASH_BITS = 40


@dataclass(frozen=True)
class BloomFilter:
    """A null-safe Bloom filter over key columns, stored as a table of 64-bit words.

    It matches every row whose key was inserted, plus a few false positives, so callers must compare
    matches exactly. False positives grow with tens of millions of keys, but there are no false
    negatives. Key types must be consistent, and input DataFrames must be deterministic.
    """

    keys: Sequence[str]
    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from all keys in ``df``."""
        return cls(keys, _words(df.select(_short_hash(keys))))

    @classmethod
    def of_repeats(cls, df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from the duplicate keys in ``df``. Only hashes are shuffled."""
        return cls(
            keys, _words(df.groupBy(_short_hash(keys)).count().filter("count > 1"))
        )

    def held(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._sift(df, held=True)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sift(df, held=False)

    def marked(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` that is true for possible matches, in a single scan."""
        key_hash, word, bits = (
            _make_temp_column_name(df, name) for name in ("hash", "word", "bits")
        )
        return (
            df.withColumn(key_hash, _short_hash(self.keys))
            .join(
                F.broadcast(self.words.toDF(word, bits)),
                _word_index(key_hash) == F.col(word),
                "left",
            )
            .withColumn(
                flag_col,
                F.expr(f"({_bit_mask_sql(key_hash)} & ~coalesce({bits}, 0L)) = 0"),
            )
            .drop(key_hash, word, bits)
        )

    def _sift(self, df: DataFrame, held: bool) -> DataFrame:
        flag = _make_temp_column_name(df, "held")
        return (
            self.marked(df, flag)
            .filter(F.col(flag) if held else ~F.col(flag))
            .drop(flag)
        )


def _make_temp_column_name(df: DataFrame, suffix: str) -> str:
    prefix = "_sieve"
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "_"
    return f"{prefix}_{suffix}"


def _short_hash(keys: Sequence[str]) -> Column:
    return F.shiftrightunsigned(row_hash(*keys), 64 - _HASH_BITS).alias("hash")


def _word_index(name: str) -> Column:
    return F.shiftright(name, _HASH_BITS - _WORD_BITS)


def _bit_mask_sql(name: str) -> str:
    bits = (
        f"shiftleft(1L, int(shiftright({name}, {offset}) & 63))"
        for offset in (0, 6, 12)
    )
    return f"({' | '.join(bits)})"


def _words(hashes: DataFrame) -> DataFrame:
    bits = F.bit_or(F.expr(_bit_mask_sql("hash"))).alias("bits")
    return checkpoint_dataframe(
        hashes.groupBy(_word_index("hash").alias("word")).agg(bits)
    )
