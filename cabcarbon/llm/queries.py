"""Named corpus queries, each applying one operator to a full table in a data directory.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each stored as
``<table>.parquet``. When an operator's output is as large as the corpus, the query returns sizes
and digests instead.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm import bpe, packing, repeats, toxicity
from cabcarbon.llm.embedding_dedup import embedding_components
from cabcarbon.llm.frames import apply_arrow_udf
from cabcarbon.llm.licenses import scan_licenses
from cabcarbon.llm.main_text import extract_main_text
from cabcarbon.llm.neighbours import nearest_neighbours
from cabcarbon.llm.simhash import simhash_components
from cabcarbon.llm.url_filter import UrlRule, classify_urls

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"

# A run of more than 50 words counts as a passage, regardless of its length in bytes.
PASSAGE_WORDS = 51

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of every 100th embedding, with distance as ``score``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 100 = 0"), k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the matching sentences."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model, holding out both the texts and labels of 20% of the documents."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.train_on_labels(
        documents.filter(~_is_held_out()), labels.filter(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(documents, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(
        tokenizer_file(BYTE_VOCABULARY, tokenizer_dir)
    )
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    # Spark fuses this UDF with the encoding UDF, so the token ids never leave the Python worker.
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    digests = apply_arrow_udf(
        partial(_round_trip_digests, vocabulary), F.col("token_ids"), schema
    )
    return encoded.select("doc_id", digests.alias("digests")).select(
        "doc_id", "digests.*"
    )


def _round_trip_digests(vocabulary: bpe.Vocabulary, token_ids: pa.Array) -> pa.Array:
    def sha256(values: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(value).hexdigest() for value in values.to_pylist()]
        )

    n_tokens = pc.divide(pc.binary_length(token_ids), 4)
    digests = [n_tokens, sha256(token_ids), sha256(vocabulary.decode(token_ids))]
    return pa.StructArray.from_arrays(
        digests, ["n_tokens", "ids_sha256", "decoded_sha256"]
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and connected component within its label."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


EMBEDDING_NEAR_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's sequence id and offset, with a checksum instead of its token ids."""
    checksum = packing.Payload("ids_crc32", "long", _crc32)
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    return packing.pack_pieces(
        packing.cut_pieces(documents, tokenizer_path, payload=checksum)
    )


def _crc32(token_ids: pa.Array) -> pa.Array:
    return pa.array(map(zlib.crc32, token_ids.to_pylist()), pa.int64())


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the plan for packing all documents into 2,048-token sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's repeated substrings of at least 400 bytes and hash the remaining text.

    A repeated run of ``PASSAGE_WORDS`` words may be under 400 bytes, in which case it is retained.
    ``n_word_repeat_bytes`` counts the bytes in all repeated word runs, whether removed or not, and
    ``has_repeats`` indicates whether the document contains either kind of repeat.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    documents = read_table(spark, data_dir, "documents").select("doc_id", text)
    with_spans = repeats.find_repeats(
        documents, min_words=PASSAGE_WORDS, words_apart=True
    )
    spans = F.col("repeated_spans")
    word_spans = F.col("repeated_word_spans")
    return with_spans.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        _total_span_bytes(spans).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(repeats.remove_byte_spans(F.col("text"), spans), 256).alias(
            "kept_sha256"
        ),
        _total_span_bytes(word_spans).alias("n_word_repeat_bytes"),
        (F.size(spans) + F.size(word_spans) > 0).alias("has_repeats"),
    )


def _total_span_bytes(spans: Column) -> Column:
    size = F.aggregate(
        spans, F.lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return size.cast("long")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and return the matching rule, if any."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "content_path")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate connected component."""
    components = simhash_components(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
