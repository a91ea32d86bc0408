"""Pipeline that turns raw documents into packed training sequences.

The stages run in order: toxicity filtering, near-duplicate removal, passage-level deduplication and
sequence packing. Each stage is materialized as Parquet in the cluster's shared scratch directory
and read back by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.queries import (
    PASSAGE_WORDS,
    packing_plan,
    read_table,
    toxicity_model,
)
from cabcarbon.llm.repeats import remove_repeats
from cabcarbon.llm.simhash import drop_near_duplicates
from cabcarbon.llm.toxicity import drop_toxic
from cabcarbon.session import new_scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit to ``sf_dir``'s labels. Null text counts as empty."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop documents that contained nothing else.

    A passage is a span of at least 400 bytes or at least ``PASSAGE_WORDS`` words.
    ``n_chars`` is recomputed where the text changed. Null and empty texts are left unchanged.
    """
    text_length = F.length("text").cast("long")
    original_lengths = F.struct(
        F.col("n_chars").alias("stated"), text_length.alias("was")
    )
    n_chars = F.when(text_length < F.col("n_chars.was"), text_length).otherwise(
        F.col("n_chars.stated")
    )
    deduplicated_docs = remove_repeats(
        docs.withColumn("n_chars", original_lengths), min_words=PASSAGE_WORDS
    )
    return deduplicated_docs.withColumn("n_chars", n_chars)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a sequence and offset. Null text counts as one EOS token."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_copies),
    ("suffix_array_dedup", without_repeated_passages),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return the final materialized output."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
