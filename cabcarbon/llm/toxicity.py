"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms what is toxic but rarely what is clean. The risk on clean texts is therefore
estimated as the unlabelled risk minus its toxic component, and is constrained to be non-negative,
following Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).

The model is linear in a set of selected features called cues: words and word prefixes that are far
more frequent in the toxic examples than in the whole corpus. Spark computes document frequencies
over all distinct texts, with no cap on the number of cues. The weights are fitted on a bounded
sample, and scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.arrays import (
    HashIndex,
    code_points,
    combine_hashes,
    lengths_to_offsets,
    run_bounds,
    to_strings,
)
from cabcarbon.llm.frames import (
    limit_arrow_batch_size,
    bounded_sample,
    checkpoint_and_cleanup,
    apply_arrow_udf,
)
from cabcarbon.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_few

_STEM_LENGTHS = range(4, 8)
_HASHED_LETTERS = 32

# Minimum lift (frequency in toxic texts relative to the corpus) for a cue, and the number of
# standard deviations subtracted from its toxic count before computing that lift.
_MIN_LIFT = 2.0
_UNCERTAINTY_PENALTY = 2.0

_STEPS = 500
_INITIAL_LEARNING_RATE = 0.25
_WEIGHT_DECAY = 3e-5


@dataclass(frozen=True)
class TrainingLimits:
    """Limits on the data collected to the driver during training; none apply to scoring.

    ``toxic_rows`` and ``unlabelled_rows`` cap the sample used to fit the weights.
    If the toxic texts yield at most ``candidates`` features, these are sent to the tasks, which
    count only those in the corpus. Otherwise the tasks count all features. Both paths select the
    same cues.
    """

    toxic_rows: int = 50_000
    unlabelled_rows: int = 100_000
    candidates: int = 500_000


DEFAULT_LIMITS = TrainingLimits()


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier: cue hashes, their weights, and a bias (the log-odds with no cues)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.cues)

    def score(self, texts: pa.Array) -> pa.Array:
        features = _FeatureMatrix(_cue_counts(texts, self._index))
        return pa.array(_sigmoid(features.times(self.weights) + self.bias))


def score_toxicity(
    df: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, replacing any existing column of that name.

    The score depends only on the row's full text. A null text is scored as an empty string.
    """
    score = apply_arrow_udf(model.score, F.col(text_column).cast("string"), "double")
    return limit_arrow_batch_size(df).withColumn("toxicity", score)


def drop_toxic(
    df: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged and including duplicates."""
    score = apply_arrow_udf(model.score, F.col(text_column).cast("string"), "double")
    return limit_arrow_batch_size(df).filter(score < threshold)


def train_on_labels(
    documents: DataFrame, labels: DataFrame, limits: TrainingLimits = DEFAULT_LIMITS
) -> ToxicityModel:
    """Train on documents (``doc_id``, ``text``) with 0/1 ``toxic`` labels for a random subset.

    Documents labelled 1 form the positive set, and all documents form the unlabelled set. Labels
    of 0 are only used to estimate the class prior. Null labels and labels without an id are ignored.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    prior = doc_labels.select(F.avg("toxic")).first()[0]
    toxic_ids = checkpoint_and_cleanup(doc_labels.filter("toxic = 1").select("doc_id"))
    toxic = documents.join(broadcast_if_few(toxic_ids), "doc_id", "semi")
    return train_toxicity_model(toxic, documents, prior or 0.0, limits)


def train_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    limits: TrainingLimits = DEFAULT_LIMITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model, where ``prior`` is the fraction of unlabelled texts that are toxic.

    Ids are only used for sampling. Texts are deduplicated for feature selection but not for
    fitting the weights. If either input is empty or no cues are selected, the model scores every
    text 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must be between 0 and 1")
    columns = F.col(id_column).alias("id"), F.col(text_column).cast("string").alias(
        "text"
    )
    toxic = checkpoint_and_cleanup(limit_arrow_batch_size(toxic).select(*columns))
    unlabelled = unlabelled.select(*columns)
    toxic_count = toxic.count()
    unlabelled_count = unlabelled.count()
    cues = np.empty(0, np.int64)
    if toxic_count and unlabelled_count:
        cues = _select_cues(
            _distinct_texts(toxic), _distinct_texts(unlabelled), prior, limits
        )
    if not len(cues):
        return ToxicityModel(cues, np.empty(0), -np.inf)

    def sample_feature_matrix(
        df: DataFrame, total_rows: int, max_rows: int
    ) -> _FeatureMatrix:
        count_cues = partial(_cue_counts, cues=HashIndex(cues))
        counts = apply_arrow_udf(
            count_cues, F.col("text"), "array<struct<cue: int, count: int>>"
        )
        sample = bounded_sample(df, total_rows, max_rows, "id", "text", keep=counts)
        return _FeatureMatrix(sample.toArrow().column(0).combine_chunks())

    weights, bias = _minimise_risk(
        sample_feature_matrix(toxic, toxic_count, limits.toxic_rows),
        sample_feature_matrix(unlabelled, unlabelled_count, limits.unlabelled_rows),
        prior,
        len(cues),
    )
    return ToxicityModel(cues, weights, bias)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of lowercased words and prefixes, one length at a time."""
    lowercased = [text.lower() for text in to_strings(texts)]
    chars = code_points(" ".join(["", *lowercased, ""]))
    is_alnum = np.strings.isalnum(np.arange(chars.max() + 1, dtype="<u4").view("<U1"))[
        chars
    ]
    boundaries = np.flatnonzero(is_alnum[1:] != is_alnum[:-1]) + 1
    starts = boundaries[::2]
    lengths = np.minimum(boundaries[1::2] - boundaries[::2], _HASHED_LETTERS)
    word_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in lowercased])
    )
    rows = np.repeat(np.arange(len(lowercased)), np.diff(word_offsets))

    # Sort by length so that fully hashed words can be sliced off the front.
    by_length = np.argsort(lengths.astype(np.uint8), kind="stable")
    rows, starts, hashes = (
        rows[by_length],
        starts[by_length],
        np.zeros(len(rows), np.uint64),
    )
    for length, num_complete in enumerate(np.bincount(lengths)[1:], start=1):
        hashes = combine_hashes(hashes, chars[starts + length - 1])
        if length in _STEM_LENGTHS:
            yield rows, hashes
        yield rows[:num_complete], combine_hashes(hashes[:num_complete], ord(" "))
        rows = rows[num_complete:]
        starts = starts[num_complete:]
        hashes = hashes[num_complete:]


def _cue_counts(texts: pa.Array, cues: HashIndex) -> pa.Array:
    """Return a list of (cue index, occurrence count) structs for each text."""
    pairs = [np.empty(0, np.int64)]
    for rows, hashes in _extract_features(texts):
        cue_indices = cues.find(hashes)
        pairs.append((rows[cue_indices >= 0] << 32) | cue_indices[cue_indices >= 0])
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    fields = [pairs.astype(np.int32), counts.astype(np.int32)]
    offsets = lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(texts)))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["cue", "count"])
    )


def _distinct_texts(df: DataFrame, max_hashes: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Deduplicate the ``text`` column. If few texts have duplicates, only those are shuffled."""
    texts = df.select(F.coalesce("text", F.lit("")).alias("text"))
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    duplicate_hashes = checkpoint_and_cleanup(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    )
    if duplicate_hashes.count() > max_hashes:
        return texts.distinct()
    unique_texts = hashed.join(F.broadcast(duplicate_hashes), "hash", "anti").select(
        "text"
    )
    duplicate_texts = hashed.join(F.broadcast(duplicate_hashes), "hash", "semi").select(
        "text"
    )
    return unique_texts.union(checkpoint_and_cleanup(duplicate_texts.distinct()))


def _select_cues(
    toxic: DataFrame, unlabelled: DataFrame, prior: float, limits: TrainingLimits
) -> np.ndarray:
    """Select all features that are significantly more frequent in toxic texts than in the corpus."""
    size_ratio = toxic.count() / unlabelled.count()
    candidates = checkpoint_and_cleanup(
        _sum_feature_counts(toxic, _count_all_features, "in_toxic").filter(
            "in_toxic > 2"
        )
    )
    count_fn = _count_all_features
    if candidates.count() <= limits.candidates:
        count_fn = partial(_count_candidates, candidates=_collect_features(candidates))
    corpus_counts = _sum_feature_counts(unlabelled, count_fn, "in_corpus")
    counts = candidates.join(corpus_counts.hint("merge"), "feature", "left")

    # The square root of a Poisson count has a standard deviation of about 0.5.
    lower_bound = (
        F.greatest(F.sqrt("in_toxic") - _UNCERTAINTY_PENALTY / 2, F.lit(0.0)) ** 2
    )
    lift = lower_bound / (size_ratio * (F.coalesce("in_corpus", F.lit(0)) + 1))
    # Lift cannot exceed 1 / prior, so lower the threshold when toxic texts are common.
    return _collect_features(
        counts.filter(lift > 1 + (_MIN_LIFT - 1) * (1 - prior) ** 2)
    )


def _sum_feature_counts(
    texts: DataFrame, count_fn: Callable, output_column: str
) -> DataFrame:
    counts = texts.mapInArrow(count_fn, "feature long, texts long")
    return counts.groupBy("feature").agg(F.sum("texts").alias(output_column))


def _collect_features(features: DataFrame) -> np.ndarray:
    return np.sort(features.select("feature").toArrow()["feature"].to_numpy())


def _count_all_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, hashes in _extract_features(batch["text"]):
            _, unique_indices = np.unique(
                combine_hashes(hashes, rows.view(np.uint64)), return_index=True
            )
            hashes = np.sort(hashes[unique_indices]).view(np.int64)
            bounds = run_bounds(hashes)
            yield pa.record_batch(
                {"feature": hashes[bounds[:-1]], "texts": np.diff(bounds)}
            )


def _count_candidates(
    batches: Iterator[pa.RecordBatch], candidates: np.ndarray
) -> Iterator[pa.RecordBatch]:
    index = HashIndex(candidates)
    doc_freqs = np.zeros(len(candidates), np.int64)
    for batch in batches:
        cue_indices = _cue_counts(batch["text"], index).flatten().field("cue")
        doc_freqs += np.bincount(cue_indices.to_numpy(), minlength=len(candidates))
    yield pa.record_batch(
        {"feature": candidates[doc_freqs > 0], "texts": doc_freqs[doc_freqs > 0]}
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class _FeatureMatrix:
    """A sparse text-by-cue matrix of square-root-scaled counts."""

    def __init__(self, cue_counts: pa.Array) -> None:
        entries = cue_counts.flatten()
        self.size = len(cue_counts)
        self._rows = cue_counts.value_parent_indices().to_numpy()
        self._cues = entries.field("cue").to_numpy()
        self._values = np.sqrt(entries.field("count").to_numpy())

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, self._values * weights[self._cues], self.size)

    def mean_score(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score over all texts and its gradient. The last parameter is the bias."""
        scores = _sigmoid(self.times(parameters) + parameters[-1])
        derivatives = scores * (1 - scores)
        gradient = np.bincount(
            self._cues, self._values * derivatives[self._rows], len(parameters) - 1
        )
        size = max(1, self.size)
        return scores.sum() / size, np.append(gradient, derivatives.sum()) / size


def _minimise_risk(
    toxic: _FeatureMatrix, unlabelled: _FeatureMatrix, prior: float, cues: int
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk by gradient descent and return the weights and bias.

    Under the sigmoid loss, a clean text's loss equals its score. All weights share one learning
    rate, so a stem gains more weight than any of its rare inflections.
    """
    parameters = np.zeros(cues + 1)
    momentum = np.zeros(cues + 1)
    mean_sq_norm = 1e-12
    for learning_rate in np.linspace(_INITIAL_LEARNING_RATE, 0, _STEPS):
        toxic_score, toxic_grad = toxic.mean_score(parameters)
        unlabelled_score, unlabelled_grad = unlabelled.mean_score(parameters)
        clean_risk = unlabelled_score - prior * toxic_score
        clean_grad = unlabelled_grad - prior * toxic_grad
        # A negative clean risk can only come from overfitting, so apply gradient ascent to it instead.
        gradient = clean_grad - prior * toxic_grad if clean_risk >= 0 else -clean_grad
        gradient[:-1] += _WEIGHT_DECAY * parameters[:-1]
        momentum = 0.9 * momentum + 0.1 * gradient
        mean_sq_norm = 0.9 * mean_sq_norm + 0.1 * gradient @ gradient
        parameters -= learning_rate * momentum / np.sqrt(mean_sq_norm)
        # Keep the weights non-negative so that adding words can never lower a text's score.
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])
