"""Detect near-duplicate documents using SimHash fingerprints and bit-sliced comparison.

Fingerprints are deduplicated first. If the 64 bits are split into b blocks, two fingerprints within
Hamming distance r match in at least b - r blocks. Each combination of b - r blocks is used as a
bucket key, so no match is missed. Oversized buckets are split into slices, and each pair of slices
(a tile) is processed by a single task.

Within a bucket, fingerprints are stored as bit planes: one machine word holds the same bit of 64
fingerprints. A fingerprint is compared with all 64 at once, accumulating distances in carry-save
counters and exiting early once all 64 exceed the radius. Each task emits only a spanning forest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.arrays import UnionFind, concat_ranges, run_bounds, rebatch_by_key
from cabcarbon.llm.frames import (
    ROW_KEY,
    limit_arrow_batch_size,
    checkpoint_and_cleanup,
    apply_arrow_udf,
    row_key,
    with_component_ids,
)
from cabcarbon.operators.joins import join_lookup, join_salted

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_ROWS = 2048

_SEED = 42
_WHITE_SPACE = re.compile(rb"\s")
_BYTES_PER_BATCH = 1 << 18
_WORDS_PER_BATCH = 1 << 14
_PLANES_PER_CHECK = 8


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null texts and texts with no words hash to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(text or b"", shingle_words) for text in texts.to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return apply_arrow_udf(compute_fingerprints, text.cast("binary"), "long")


def simhash_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, dropping other columns.

    Rows are linked if their Hamming distance is at most ``max_distance``, and each connected
    component is labeled with its minimum id. All texts with no words share a component. Duplicate
    rows are kept. Rows with null ids are linked normally, and a component containing only such rows
    has a null id. ``bucket_rows`` does not affect results.
    """
    fingerprints = _fingerprint_documents(
        documents, shingle_words, id_column, text_column
    )
    components = fingerprint_components(fingerprints, max_distance, bucket_rows)
    return components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row with the minimum id in each ``simhash_components`` component, unchanged.

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
    """
    fingerprints = _fingerprint_documents(
        documents, shingle_words, id_column, text_column
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)
    clusters = _cluster_fingerprints(fingerprints, sort_key, max_distance, BUCKET_ROWS)
    canonical_keys = (
        clusters.filter("first_id = component_id").select("first_id.*").select(*ROW_KEY)
    )
    rows = documents.select(
        *row_key(id_column, text_column), F.struct("*").alias("row")
    )
    return (
        rows.dropDuplicates(ROW_KEY)
        .join(canonical_keys, ROW_KEY, "semi")
        .select("row.*")
    )


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add ``component_id`` to rows with a ``doc_id`` and precomputed, non-null ``fingerprint``."""
    clusters = _cluster_fingerprints(
        fingerprints, F.col("doc_id"), max_distance, bucket_rows
    )
    components = clusters.select(F.col("node").alias("fingerprint"), "component_id")
    return join_salted(fingerprints.drop("component_id"), components, ["fingerprint"])


def _fingerprint_documents(
    documents: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    return checkpoint_and_cleanup(
        limit_arrow_batch_size(documents).select(
            F.col(id_column).alias("doc_id"),
            simhash(F.col(text_column), shingle_words).alias("fingerprint"),
            *row_key(id_column, text_column),
        )
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for chunk in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, chunk, repeat(_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _shingles(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield the text's shingles in chunks to bound memory usage on long texts."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        space = _WHITE_SPACE.search(text, start + _BYTES_PER_BATCH)
        end = space.end() if space else len(text)
        words += text[start:end].lower().split()
        if len(words) >= width:
            yield map(b" ".join, zip(*(words[shift:] for shift in range(width))))
            words, has_full_shingle = words[len(words) - width + 1 :], True
        start = end
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def _cluster_fingerprints(
    fingerprints: DataFrame, id_expr: Column, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each distinct fingerprint as ``node``, with the minimum id per node and component."""
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be between 0 and 15")
    grouped = fingerprints.groupBy(F.col("fingerprint").alias("node"))
    nodes = checkpoint_and_cleanup(grouped.agg(F.min(id_expr).alias("first_id")))
    tiles = _assign_tiles(
        nodes, _key_masks(nodes.count(), max_distance, bucket_rows), bucket_rows
    )
    edges = (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(
            partial(_spanning_links, radius=max_distance), "source long, target long"
        )
    )
    return with_component_ids(nodes, edges)


def _key_masks(num_nodes: int, radius: int, bucket_rows: int) -> list[int]:
    """Return the bucket key bitmasks, using the fewest blocks that keep most buckets small."""
    for num_blocks in range(radius + 1, radius + 5):
        if num_nodes >> (64 * (num_blocks - radius) // num_blocks) <= bucket_rows // 2:
            break
    bounds = [64 * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    key_masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - radius)
    ]
    return np.array(key_masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(nodes: DataFrame, masks: list[int], bucket_rows: int) -> DataFrame:
    """Replicate nodes across bounded-size tiles so that every pair in a bucket shares a tile."""
    keys = (F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks)
    bucketed = nodes.select("node", F.explode(F.array(*keys)).alias("bucket"))
    sizes = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / bucket_rows).alias("slices")
    )
    oversized = checkpoint_and_cleanup(sizes.filter("slices > 1"))
    slice_id = F.pmod(F.xxhash64("node"), "slices")
    tile = F.xxhash64(
        "bucket", F.least(slice_id, "other"), F.greatest(slice_id, "other")
    )
    return (
        join_lookup(bucketed, oversized, ["bucket"], "left")
        .fillna({"slices": 1})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(tile.alias("tile"), "node")
    )


def _spanning_links(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare each fingerprint with the rest of its tile and yield a spanning forest of matches.

    A machine word may also include fingerprints from the next tile. Those matches are still valid.
    """
    for batch in rebatch_by_key(batches, "tile"):
        fingerprints = batch["node"].to_numpy()
        bounds = run_bounds(batch["tile"].to_numpy())
        last_row = np.repeat(bounds[1:] - 1, np.diff(bounds))
        rows = np.flatnonzero(np.arange(len(batch)) < last_row)
        first_word = (rows + 1) // 64
        counts = last_row[rows] // 64 - first_word + 1
        rows = np.repeat(rows, counts)
        words = concat_ranges(first_word, counts)
        planes = _bit_planes(fingerprints)
        forest = UnionFind(len(batch))
        for start in range(0, len(rows), _WORDS_PER_BATCH):
            chunk = slice(start, start + _WORDS_PER_BATCH)
            probe, lane = _within_radius(
                planes, words[chunk], fingerprints[rows[chunk]], radius
            )
            matches = 64 * words[chunk][probe] + lane
            forest.link(
                rows[chunk][probe][matches < len(batch)], matches[matches < len(batch)]
            )
        source, target = forest.edges()
        yield pa.record_batch(
            {"source": fingerprints[source], "target": fingerprints[target]}
        )


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit l of ``planes[b, w]`` is bit b of fingerprint ``64 * w + l``."""
    bits = _bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<i8"
    )


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<i8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _within_radius(
    planes: np.ndarray, words: np.ndarray, probes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (i, lane) for each lane of ``words[i]`` within the Hamming radius of ``probes[i]``."""
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    counter_bits = max(1, radius.bit_length())
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(words), -(bias >> digit & 1)) for digit in range(counter_bits)
    ]
    exceeded = np.zeros(len(words), np.int64)
    active = np.arange(len(words))
    for bit in range(0, 64, 2):
        low_diff, high_diff = (
            planes[b][words] ^ -(probes >> b & 1) for b in (bit, bit + 1)
        )
        half_sum = low_diff ^ high_diff
        carry = (low_diff & high_diff) | (half_sum & counters[0])
        counters[0] ^= half_sum
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        exceeded |= carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            candidates = np.flatnonzero(~exceeded)
            state = (active, words, probes, exceeded, *counters)
            active, words, probes, exceeded, *counters = (
                values[candidates] for values in state
            )
    probe, lane = np.nonzero(_bits(~exceeded))
    return active[probe], lane
