"""Remove every long substring that is duplicated in a corpus, using a sharded suffix array.

Only the first ``min_bytes`` bytes of each suffix are compared. This prefix is called a window.

1. Shard windows by their minimizer, the q-gram with the smallest hash. Identical windows share a
   shard, as do long runs of adjacent windows, which are shuffled together as one passage.
2. Skip shards whose minimizer occurs only once, since they cannot contain duplicates. Only the
   remaining passages are extracted from the texts.
3. Deduplicate and count passages to reduce shuffle volume. Sort the suffixes of each shard's
   distinct passages by bucket-pointer refinement. A window is a duplicate if its bucket has at
   least two occurrences.
4. Sort oversized shards in slices, which resolves their frequent windows. Each slice forwards its
   distinct windows to be resharded by a longer q-gram. The final q-gram is the whole window, so
   this terminates regardless of skew.
5. Map the duplicate windows back to their documents and merge them into spans.

The q-gram hashes are used only for partitioning. Duplicates are detected by comparing bytes.

Repeated sequences of ``min_words`` words are found the same way, using words instead of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.arrays import (
    byte_view,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    rebatch_by_key,
)
from cabcarbon.llm.frames import (
    ROW_KEY,
    limit_arrow_batch_size,
    checkpoint_and_cleanup,
    apply_arrow_udf,
    row_key,
)
from cabcarbon.llm.suffix_sort import MAX_BYTES, bucket_pointers
from cabcarbon.llm.symbols import Bytes, Unit, Words
from cabcarbon.operators.joins import join_lookup, join_salted

MIN_BYTES = 400
SHARD_BYTES = 1 << 18

_RUN_WINDOWS = 512
_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 16
_RUNS_SCHEMA = "array<struct<shard: long, start: int, length: int, grams: int>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"

# Each row is a range within a distinct passage, plus the location of one copy of that passage.
# A null ``passage`` marks a duplicate range; otherwise it holds the bytes for the next round.
_PASSTHROUGH_COLUMNS = [*ROW_KEY, "start", "digest", "copies"]
_RANGES_SCHEMA = (
    "id_hash long, text_hash long, start int, digest binary, copies long, low int, high int,"
    " passage binary"
)


def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int | None = None,
    words_apart: bool = False,
) -> DataFrame:
    """Add or replace a ``repeated_spans`` column marking duplicated substrings.

    Each span is a maximal UTF-8 byte range (``start``, exclusive ``end``) covered by substrings of
    ``min_bytes`` bytes that also occur elsewhere, in the same text or another. All occurrences
    count, including overlapping ones. Null or short texts have no spans. Duplicate rows are kept
    and match each other; ids may be null or duplicated. ``shard_bytes`` does not affect results.

    If ``min_words`` is set, spans also cover every repeated sequence of that many words, regardless
    of byte length. Words are split on ASCII whitespace, and whitespace differences are ignored.
    If ``words_apart`` is set, these matches go in a separate ``repeated_word_spans`` column.
    """
    if not 0 < min_bytes <= shard_bytes <= MAX_BYTES // 2:
        raise ValueError("min_bytes must be positive and fit a shard of under 1 MB")
    if min_words is not None and not 1 < min_words <= shard_bytes:
        raise ValueError("min_words must be at least 2 and fit a shard")
    if words_apart and min_words is None:
        raise ValueError("words_apart needs min_words")
    rows = limit_arrow_batch_size(documents).select(
        *row_key(id_column, text_column), F.struct("*").alias("row")
    )
    texts = rows.select(
        *ROW_KEY, F.col("row")[text_column].cast("binary").alias("passage")
    )
    byte_ranges = _covered_ranges(
        _shared_passages(texts, min_bytes), min_bytes, shard_bytes, Bytes
    )
    ranges_by_column = {"repeated_spans": byte_ranges}
    if min_words:
        passages = _shared_passages(texts, min_words, Words)
        word_ranges = _covered_ranges(passages, min_words, shard_bytes, Words)
        if words_apart:
            ranges_by_column["repeated_word_spans"] = word_ranges
        else:
            ranges_by_column["repeated_spans"] = byte_ranges.union(word_ranges)
    spans = F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    for name, ranges in ranges_by_column.items():
        rows = rows.join(checkpoint_and_cleanup(_merge_spans(ranges)), ROW_KEY, "left")
        rows = rows.select(*ROW_KEY, F.col("row").withField(name, spans).alias("row"))
    return rows.select("row.*")


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each document, preserving all columns.

    Partially covered characters are also removed, so the text remains valid UTF-8. Documents whose
    entire text is removed are dropped; those that were already null or empty are unchanged.
    """
    rows = documents.select(
        F.col(id_column).alias("doc_id"),
        F.col(text_column).cast("binary").alias("text"),
        F.struct("*").withField(f"`{text_column}`", F.lit("")).alias("row"),
    )
    text = F.col("text")
    spans = F.col("repeated_spans")
    cleaned_text = remove_byte_spans(
        text, _expand_to_char_boundaries(text, spans)
    ).cast("string")
    return (
        find_repeats(rows, min_bytes, min_words=min_words)
        .withColumn("kept", cleaned_text)
        .filter((F.size(spans) == 0) | (F.col("kept") != ""))
        .select(F.col("row").withField(f"`{text_column}`", F.col("kept")).alias("row"))
        .select("row.*")
    )


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Remove sorted byte spans from a binary column, preserving nulls."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))
    parts = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    joined = F.array_join(parts.cast("array<string>"), "").cast("binary")
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def _expand_to_char_boundaries(text: Column, spans: Column) -> Column:
    def find_boundary(offset: Column, step: int) -> Column:
        def boundary_or_null(candidate: Column) -> Column:
            mid_char = F.substring(text, candidate + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )
            return F.when(~mid_char, candidate)

        return F.coalesce(
            *(boundary_or_null(offset + step * shift) for shift in range(4)), offset
        )

    def expand_span(span: Column) -> Column:
        start = find_boundary(span["start"], -1)
        end = find_boundary(span["end"], 1)
        return F.struct(start.alias("start"), end.alias("end"))

    return F.transform(spans, expand_span)


def _gram_lengths(width: int, unit: Unit) -> list[int]:
    """Return increasing q-gram lengths, each giving about 1/8 as many q-grams per window."""
    lengths = [min(unit.RARE_GRAM, (width + 1) // 2)]
    while lengths[-1] < width:
        lengths.append(width - (width - lengths[-1]) // 8)
    return lengths


def _runs_of_passage(width: int, gram: int, unit: Unit) -> Column:
    find_runs = partial(_window_runs, width=width, gram=gram, unit=unit)
    return apply_arrow_udf(find_runs, F.col("passage"), _RUNS_SCHEMA)


def _cut(passages: DataFrame, runs: Column) -> DataFrame:
    """Explode passages into one row per run, with its bytes and ``start`` offset in the text."""
    run_bytes = F.substring("passage", F.col("run.start") + 1, F.col("run.length"))
    start = F.col("start") + F.col("run.start")
    return (
        passages.withColumn("run", F.explode(runs))
        .select(
            *ROW_KEY,
            "run.shard",
            "run.grams",
            start.alias("start"),
            run_bytes.alias("passage"),
        )
        .withColumn("digest", F.unhex(F.sha2("passage", 256)))
    )


def _shared_passages(texts: DataFrame, width: int, unit: Unit = Bytes) -> DataFrame:
    """Return the passages whose shard's q-gram is a minimizer at two or more positions."""
    runs = _runs_of_passage(width, _gram_lengths(width, unit)[0], unit)
    runs = checkpoint_and_cleanup(
        texts.select(*ROW_KEY, F.inline_outer(runs)).filter("shard IS NOT NULL")
    )
    sizes = runs.groupBy("shard").agg(
        F.sum("grams").alias("grams"), F.count("*").alias("count")
    )
    shared_shards = checkpoint_and_cleanup(sizes.filter("grams > 1").drop("grams"))
    candidates = (
        join_salted(
            runs, shared_shards.select("shard"), ["shard"], counts=shared_shards
        )
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("shard", "start", "length", "grams")).alias("runs"))
    )
    joined = texts.join(checkpoint_and_cleanup(candidates), ROW_KEY).withColumn(
        "start", F.lit(0)
    )
    return checkpoint_and_cleanup(_cut(joined, F.col("runs")))


def _covered_ranges(
    passages: DataFrame, width: int, shard_bytes: int, unit: Unit
) -> DataFrame:
    """Return the ``start`` and ``end`` of each text's duplicate windows. Ranges may overlap."""
    all_passages, all_ranges = [], []
    for next_gram in [*_gram_lengths(width, unit)[1:], None]:
        # In the final round each shard has one distinct window, so no slicing is needed.
        oversized = _oversized_shards(
            passages if next_gram else passages.limit(0), shard_bytes
        )
        ranges = checkpoint_and_cleanup(
            _assign_slices(passages, oversized)
            .repartition("slice")
            .sortWithinPartitions("slice")
            .mapInArrow(partial(_sort_slices, width=width, unit=unit), _RANGES_SCHEMA)
        )
        all_passages.append(passages.drop("passage"))
        all_ranges.append(ranges.filter("passage IS NULL"))
        if not oversized.count():
            break
        pending = ranges.filter("passage IS NOT NULL").withColumn(
            "start", F.expr("start + low")
        )
        passages = checkpoint_and_cleanup(
            _cut(pending, _runs_of_passage(width, next_gram, unit))
        )

    repeated = reduce(DataFrame.union, all_ranges)
    multi_copy_ranges = repeated.filter("copies > 1").select(
        "digest", "low", "high", "copies"
    )
    copy_counts = multi_copy_ranges.groupBy("digest").agg(
        F.max("copies").alias("count")
    )
    occurrences = reduce(DataFrame.union, all_passages)
    expanded = join_salted(
        occurrences, multi_copy_ranges, ["digest"], counts=copy_counts
    )
    exprs = [*ROW_KEY, "start + low AS start", "start + high AS end"]
    return (
        repeated.filter("copies = 1")
        .selectExpr(*exprs)
        .union(expanded.selectExpr(*exprs))
    )


def _oversized_shards(passages: DataFrame, shard_bytes: int) -> DataFrame:
    """Return shards whose distinct passages exceed ``shard_bytes``, with their slice counts."""
    distinct = passages.select(
        "shard", "digest", F.length("passage").alias("bytes")
    ).distinct()
    sizes = distinct.groupBy("shard").agg(
        F.ceil(F.sum("bytes") / shard_bytes).alias("slices")
    )
    return checkpoint_and_cleanup(sizes.filter("slices > 1"))


def _assign_slices(passages: DataFrame, oversized: DataFrame) -> DataFrame:
    """Deduplicate passages and assign each a ``slice``, keeping its copy count and one location."""
    location = F.min(F.struct(*ROW_KEY, "start")).alias("place")
    slice_id = F.xxhash64("shard", F.pmod(F.xxhash64("digest"), "slices")).alias(
        "slice"
    )
    distinct = passages.groupBy("shard", "digest", "passage").agg(
        F.count("*").alias("copies"), F.sum("grams").alias("grams"), location
    )
    return (
        join_lookup(distinct, oversized, ["shard"], "left")
        .fillna({"slices": 1})
        .select("place.*", "digest", "copies", "grams", "passage", "slices", slice_id)
    )


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge each text's adjacent or overlapping ranges into a sorted ``spans`` array."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.distinct()
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy(*ROW_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _window_runs(texts: pa.Array, width: int, gram: int, unit: Unit) -> pa.Array:
    """Group each text's windows into runs by minimizer; ``grams`` counts its occurrences."""
    symbols = unit(texts)
    offsets = symbols.offsets
    starts, shards = _find_minimizers(symbols.hashes(), offsets, width, gram)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + width <= offsets[rows + 1]
    starts, shards, rows = (
        (starts - offsets[rows])[in_bounds],
        shards[in_bounds],
        rows[in_bounds],
    )

    # Periodic text repeats the same minimizer, so group its occurrences into bounded-length runs.
    groups = np.union1d(run_bounds(shards), run_bounds(rows))
    chunk_ids = (
        starts - np.repeat(starts[groups[:-1]], np.diff(groups))
    ) // _RUN_WINDOWS
    bounds = np.union1d(groups, run_bounds(chunk_ids))
    starts, shards, rows = starts[bounds[:-1]], shards[bounds[:-1]], rows[bounds[:-1]]

    ends = np.diff(offsets)[rows]
    ends[:-1] = np.where(rows[1:] == rows[:-1], starts[1:] + width - 1, ends[:-1])
    starts, ends = symbols.in_bytes(rows, starts, ends)
    fields = [
        values.astype(np.int32) for values in (starts, ends - starts, np.diff(bounds))
    ]
    runs = pa.StructArray.from_arrays(
        [shards, *fields], ["shard", "start", "length", "grams"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))), runs
    )


def _find_minimizers(
    data: np.ndarray, text_starts: np.ndarray, width: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return window offsets and minimizer hashes wherever a text starts or the minimizer moves."""
    starts = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    prev_position = -1
    position_mask = np.uint64(MAX_BYTES)
    for offset in range(0, len(data) - width + 1, _HASH_BATCH_SIZE):
        grams = _gram_hashes(data[offset : offset + _HASH_BATCH_SIZE + width - 1], gram)
        minima = (grams & ~position_mask) | np.arange(len(grams), dtype=np.uint64)
        covered = 1
        while step := min(covered, width - gram + 1 - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        positions = (minima & position_mask).view(np.int64)
        changed = np.diff(positions, prepend=prev_position - offset) != 0
        low, high = np.searchsorted(text_starts, [offset, offset + len(positions)])
        changed[text_starts[low:high] - offset] = True
        starts.append(offset + np.flatnonzero(changed))
        hashes.append(grams[positions[changed]])
        prev_position = offset + positions[-1]
    return np.concatenate(starts), np.concatenate(hashes).view(np.int64)


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash every q-gram of length ``gram`` by combining the hashes of overlapping halves."""
    size = data.itemsize
    covered = 8 // size if gram > 8 else 1
    packed = np.ndarray(
        len(data) - covered + 1, f"<u{covered * size}", data, strides=(size,)
    )
    hashes = packed.astype(np.uint64)
    while step := min(covered, gram - covered):
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _sort_slices(
    batches: Iterator[pa.RecordBatch], width: int, unit: Unit
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort small batches of complete slices, skipping shards whose minimizer occurs once."""
    for batch in rebatch_by_key(batches, "slice"):
        sizes = np.diff(run_bounds(batch["slice"].to_numpy()))
        est_counts = (
            np.repeat(sizes, sizes)
            * batch["grams"].to_numpy()
            * batch["slices"].to_numpy()
        )
        batch = batch.filter(est_counts > 1)
        slice_bounds = run_bounds(batch["slice"].to_numpy())
        byte_offsets = byte_view(batch["passage"])[1][slice_bounds[:-1]]
        for start, end in pairwise(
            slice_bounds[run_bounds(byte_offsets // _SORT_BATCH_SIZE)]
        ):
            yield from _sort_passages(batch[start:end], width, unit)


def _sort_passages(
    passages: pa.RecordBatch, width: int, unit: Unit
) -> Iterator[pa.RecordBatch]:
    symbols = unit(passages["passage"])
    offsets, (data, byte_offsets) = symbols.offsets, byte_view(passages["passage"])
    counts = np.diff(offsets) - width + 1
    windows = concat_ranges(offsets[:-1], counts)
    rows = np.repeat(np.arange(len(passages)), counts)
    buckets = bucket_pointers(symbols.codes, width)[windows]

    def build_ranges(indices: np.ndarray, with_bytes: bool) -> pa.RecordBatch:
        bounds = run_bounds(indices - np.arange(len(indices)) + rows[indices])
        first = indices[bounds[:-1]]
        last = indices[bounds[1:] - 1]
        range_rows = rows[first]
        starts = windows[first] - offsets[range_rows]
        low, high = symbols.in_bytes(range_rows, starts, starts + last - first + width)
        byte_ranges = zip(
            byte_offsets[range_rows] + low, byte_offsets[range_rows] + high
        )
        parts = (data[start:end].tobytes() for start, end in byte_ranges)
        payloads = pa.array(parts if with_bytes else [None] * len(first), pa.binary())
        return (
            passages.select(_PASSTHROUGH_COLUMNS)
            .take(range_rows)
            .append_column("low", pa.array(low, pa.int32()))
            .append_column("high", pa.array(high, pa.int32()))
            .append_column("passage", payloads)
        )

    occurrences = np.bincount(buckets, passages["copies"].to_numpy()[rows])[buckets]
    yield build_ranges(np.flatnonzero(occurrences > 1), with_bytes=False)
    sliced_indices = np.flatnonzero(passages["slices"].to_numpy()[rows] > 1)
    _, unique_indices = np.unique(buckets[sliced_indices], return_index=True)
    yield build_ranges(np.sort(sliced_indices[unique_indices]), with_bytes=True)
