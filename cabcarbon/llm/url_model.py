"""Classify URLs by the log-likelihood ratio of two character-level language models.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs, each with
Witten-Bell smoothing. A URL's ratio is the difference of its two per-character log-likelihoods. An
isotonic calibration curve fitted on held-out URLs maps that ratio to a rejection probability.

Spark counts the n-grams of every URL, with no sampling or pruning. Models that fit in memory are
sent to the tasks. Larger ones remain in a DataFrame, and each block of URLs looks up the n-grams it
needs with a join. Both paths produce the same ratios.
"""

from __future__ import annotations

import sys
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.arrays import (
    HashIndex,
    code_points,
    combine_hashes,
    lengths_to_offsets,
    to_strings,
)
from cabcarbon.llm.frames import (
    limit_arrow_batch_size,
    checkpoint_and_cleanup,
    apply_arrow_udf,
)
from cabcarbon.operators.joins import join_salted

MAX_ORDER = 4
MAX_GRAMS = 500_000

# Sentinel marking the start and end of a URL.
_BOUNDARY_SYMBOL = sys.maxunicode + 1
_FOLDS = 5
_RATIO_STEP = 0.001
_BLOCK_SYMBOLS = 100_000


@dataclass(frozen=True, kw_only=True)
class UrlModel(ABC):
    """A pair of language models and the points of the calibration curve for their ratio."""

    curve: Sequence[tuple[float, float]] = ((-1.0, 0.0), (1.0, 1.0))

    @abstractmethod
    def ratio(self, urls: pa.Array) -> pa.Array:
        """Return each URL's log-likelihood ratio (rejected vs. accepted) in nats per character."""

    @abstractmethod
    def with_ratio(self, df: DataFrame) -> DataFrame:
        """Add the ``ratio`` of each row's ``url``. A null URL is scored as an empty string."""

    def rejection_chance(self, urls: pa.Array) -> pa.Array:
        return _apply_calibration(self.curve, self.ratio(urls))

    def chance_at(self, ratio: Column) -> Column:
        return apply_arrow_udf(partial(_apply_calibration, self.curve), ratio, "double")


@dataclass(frozen=True)
class InMemoryUrlModel(UrlModel):
    """A URL model whose weights are held in memory."""

    accepted: MarkovModel
    rejected: MarkovModel

    @classmethod
    def of(cls, weights: pa.Table, max_order: int) -> InMemoryUrlModel:
        weights_by_label = (
            weights.filter(pc.equal(weights["rejected"], label))
            for label in (False, True)
        )
        return cls(
            *(
                MarkovModel(label_weights, max_order)
                for label_weights in weights_by_label
            )
        )

    def ratio(self, urls: pa.Array) -> pa.Array:
        return pa.array(
            self.rejected.log_likelihood(urls) - self.accepted.log_likelihood(urls)
        )

    def with_ratio(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "ratio", apply_arrow_udf(self.ratio, F.col("url"), "double")
        )


@dataclass(frozen=True)
class DistributedUrlModel(UrlModel):
    """A DataFrame-backed URL model. Scoring runs Spark jobs, so it cannot be called in a task."""

    weights: DataFrame
    max_order: int

    def ratio(self, urls: pa.Array) -> pa.Array:
        texts = to_strings(urls)
        df = self.weights.sparkSession.createDataFrame(list(zip(texts)), "url string")
        ratios = dict(self.with_ratio(df).collect())
        return pa.array([ratios[text] for text in texts], pa.float64())

    def with_ratio(self, df: DataFrame) -> DataFrame:
        max_order = self.max_order

        def get_block_keys(block: pa.Table) -> pa.Table:
            return _get_lookup_keys(block, max_order)

        def score_block(block: pa.Table, weights: pa.Table) -> pa.Table:
            urls = block["url_bytes"].combine_chunks()
            ratios = InMemoryUrlModel.of(weights, max_order).ratio(urls)
            return pa.table({"url_bytes": urls, "ratio": ratios})

        keyed = df.withColumn("url_bytes", F.coalesce("url", F.lit("")).cast("binary"))
        url_counts = checkpoint_and_cleanup(keyed.groupBy("url_bytes").count())
        total_symbols = (
            url_counts.select(F.sum(F.length("url_bytes") + 1)).first()[0] or 0
        )
        block_id = F.pmod(
            F.xxhash64("url_bytes"), F.lit(total_symbols // _BLOCK_SYMBOLS + 1)
        )
        blocks = url_counts.select("url_bytes", block_id.alias("block")).groupBy(
            "block"
        )
        # Keys are deduplicated per block, so even the most frequent n-gram does not skew the join.
        lookup_keys = blocks.applyInArrow(
            get_block_keys, "block long, is_context boolean, key long"
        )
        block_weights = lookup_keys.join(
            self.weights.hint("merge"), ["is_context", "key"]
        ).groupBy("block")
        ratios = blocks.cogroup(block_weights).applyInArrow(
            score_block, "url_bytes binary, ratio double"
        )
        scored = join_salted(
            keyed, checkpoint_and_cleanup(ratios), ["url_bytes"], counts=url_counts
        )
        return scored.drop("url_bytes")


def train_url_model(
    examples: DataFrame, max_order: int = MAX_ORDER, max_grams: int = MAX_GRAMS
) -> UrlModel:
    """Train on the ``url`` and ``rejected`` columns, ignoring rows where ``rejected`` is null.

    A context has up to ``max_order`` characters. The models are collected to the driver if neither
    has more than ``max_grams`` n-grams, and otherwise remain in a DataFrame; this does not affect
    predictions. Examples are deduplicated. If either class has no examples, every rejection
    probability is 0.
    """
    labelled = (
        limit_arrow_batch_size(examples)
        .select("url", "rejected")
        .filter("rejected IS NOT NULL")
    )
    labelled = labelled.distinct().withColumn(
        "held_out", F.pmod(F.xxhash64("url"), _FOLDS) == 0
    )
    labelled = checkpoint_and_cleanup(labelled)
    ngram_counts = checkpoint_and_cleanup(
        labelled.mapInArrow(
            partial(_count_ngrams, max_order=max_order),
            "rejected boolean, held_out boolean, context long, gram long, count long",
        )
        .groupBy("rejected", "held_out", "context", "gram")
        .agg(F.sum("count").alias("count"))
    )
    model = _build_model(ngram_counts, max_order, max_grams)
    if labelled.select("rejected").distinct().count() < 2:
        return replace(model, curve=[(0.0, 0.0)])

    train_split_model = _build_model(
        ngram_counts.filter("NOT held_out"), max_order, max_grams
    )
    binned_ratio = F.rint(F.col("ratio") / _RATIO_STEP) * _RATIO_STEP
    scored = train_split_model.with_ratio(labelled.filter("held_out")).select(
        binned_ratio.alias("ratio"), "rejected"
    )
    # Safe to collect: ratios are a few nats at most, so the bins number only in the thousands.
    histogram = (
        scored.groupBy("ratio").agg(F.count_if("rejected"), F.count("*")).collect()
    )
    curve = _fit_isotonic_curve(sorted(histogram))
    return replace(model, curve=curve) if len(curve) > 1 else model


class MarkovModel:
    """A character-level Markov model with interpolated Witten-Bell smoothing.

    A character's probability is its discounted probability in the context, plus the context's
    escape probability times the lower-order estimate.
    """

    def __init__(self, weights: pa.Table, max_order: int) -> None:
        """Index the weights by ``key``.

        ``weight`` is an escape probability if ``is_context`` is true, and otherwise a discounted
        n-gram probability.
        """
        is_context = weights["is_context"]
        ngrams = weights.filter(pc.invert(is_context))
        contexts = weights.filter(is_context)
        self._max_order = max_order
        self._grams = HashIndex(ngrams["key"].to_numpy())
        self._contexts = HashIndex(contexts["key"].to_numpy())
        self._shares = np.append(ngrams["weight"].to_numpy(), 0.0)
        self._escapes = np.append(contexts["weight"].to_numpy(), 1.0)

    def log_likelihood(self, urls: pa.Array) -> np.ndarray:
        """Return each URL's mean log-likelihood per symbol, including the end sentinel."""
        rows, symbols, contexts = _extract_symbol_contexts(urls, self._max_order)
        probs = np.full(len(symbols), 1 / (_BOUNDARY_SYMBOL + 1))
        for context in contexts:
            discounted_probs = self._shares[
                self._grams.find(combine_hashes(context, symbols))
            ]
            probs = (
                discounted_probs + self._escapes[self._contexts.find(context)] * probs
            )
        return np.bincount(rows, np.log(probs)) / np.bincount(rows)


def _extract_symbol_contexts(
    urls: pa.Array, max_order: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the row indices, symbols and, for each order n, hashes of the n preceding symbols."""
    texts = to_strings(urls)
    lengths = np.array([len(text) for text in texts], np.int64)
    symbols = np.insert(
        code_points("".join(texts)), np.cumsum(lengths), _BOUNDARY_SYMBOL
    )
    rows = np.repeat(np.arange(len(texts)), lengths + 1)
    positions = np.arange(len(symbols)) - lengths_to_offsets(lengths + 1)[rows]
    contexts = [np.ones(len(symbols), np.uint64)]
    for lag in range(1, max_order + 1):
        contexts.append(
            combine_hashes(
                contexts[-1],
                np.where(positions < lag, _BOUNDARY_SYMBOL, np.roll(symbols, lag)),
            )
        )
    return rows, symbols, contexts


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], max_order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, symbols, contexts = _extract_symbol_contexts(batch["url"], max_order)
        flags = {name: batch[name].take(rows) for name in ("rejected", "held_out")}
        for context in contexts:
            hashes = {"context": context, "gram": combine_hashes(context, symbols)}
            ngrams = pa.table(
                flags | {name: values.view(np.int64) for name, values in hashes.items()}
            )
            groups = ngrams.group_by(ngrams.column_names, use_threads=False)
            counts = groups.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "count"}
            )
            yield from counts.to_batches()


def _get_lookup_keys(block: pa.Table, max_order: int) -> pa.Table:
    """Return the distinct context and n-gram hashes in one block of URLs."""
    _, symbols, contexts = _extract_symbol_contexts(
        block["url_bytes"].combine_chunks(), max_order
    )
    ngrams = np.unique([combine_hashes(context, symbols) for context in contexts])
    keys = np.append(ngrams, np.unique(contexts)).view(np.int64)
    block_ids = pa.repeat(block["block"][0], len(keys))
    is_context = np.arange(len(keys)) >= len(ngrams)
    return pa.table({"block": block_ids, "is_context": is_context, "key": keys})


def _build_model(ngram_counts: DataFrame, max_order: int, max_grams: int) -> UrlModel:
    """Build an uncalibrated model. Each context's window has at most one row per character."""
    context_window = Window.partitionBy("rejected", "context")
    denominator = F.sum(F.col("count") + 1)
    totals = ngram_counts.groupBy("rejected", "context", "gram").agg(
        F.sum("count").alias("count")
    )
    ngram_probs = totals.select(
        "rejected",
        "gram",
        F.col("count") / denominator.over(context_window),
        F.lit(False),
    )
    escape_probs = totals.groupBy("rejected", "context").agg(
        F.count("*") / denominator, F.lit(True)
    )
    weights = checkpoint_and_cleanup(
        ngram_probs.union(escape_probs).toDF("rejected", "key", "weight", "is_context")
    )
    model_sizes = weights.filter("NOT is_context").groupBy("rejected").count().collect()
    if any(num_ngrams > max_grams for _, num_ngrams in model_sizes):
        return DistributedUrlModel(weights, max_order)
    return InMemoryUrlModel.of(weights.toArrow(), max_order)


def _apply_calibration(
    curve: Sequence[tuple[float, float]], ratios: pa.Array
) -> pa.Array:
    return pa.array(np.interp(ratios.to_numpy(), *zip(*curve)))


def _fit_isotonic_curve(
    histogram: Iterable[tuple[float, int, int]],
) -> list[tuple[float, float]]:
    """Fit an isotonic regression of rejection rate on ratio by pooling adjacent violators."""
    pools: list[np.ndarray] = []
    for ratio, num_rejected, num_urls in histogram:
        pool = np.array([ratio * num_urls, num_rejected, num_urls])
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    return [
        (ratio_sum / num_urls, num_rejected / num_urls)
        for ratio_sum, num_rejected, num_urls in pools
    ]
