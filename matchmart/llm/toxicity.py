"""Train a toxicity classifier with positive-unlabelled (PU) learning.

Moderation confirms some toxic documents but rarely labels clean ones. Given the class prior (the
fraction of toxic documents in the corpus), the negative-class risk can be estimated as the loss on
unlabelled text minus the prior-weighted loss on the positives. Overfitting drives that estimate
below zero, so it is clamped at zero (non-negative PU learning, Kiryo et al., 2017).

The model is linear in the rates of hashed features ("cues"): words and word stems that are much
more frequent in the positives than in the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.arrays import (
    ArrowColumn,
    Batches,
    RaggedArray,
    compute_bucket_counts,
    map_chunks,
    run_start_mask,
)
from matchmart.llm.corpus import deduplicate_by_id, unpack_row, pack_row
from matchmart.llm.training import (
    clean_binary_labels,
    bounded_sample,
    sigmoid,
    join_sample_texts,
    with_scores,
)
from matchmart.llm.words import (
    ALPHANUMERIC,
    GOLDEN_RATIO_64,
    LEADING_BYTE_MASKS,
    Words,
    shingles,
    split_words,
)
from matchmart.operators.ranking import top_n_per_group
from matchmart.session import run_concurrently
from matchmart.sources.scratch import workspace

# Maps margins to the losses for the negative (clean) label and their derivatives.
_LossFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_HASH_BITS = 22
_STEM_BYTE_LENGTHS = range(3, 9)

# Feature selection thresholds: minimum log-likelihood ratio and minimum lift over the corpus.
_MIN_EVIDENCE, _MIN_LIFT = 4.0, 2.0

# Cap on near-duplicates in training, low enough that one text can't get its words selected.
_MAX_COPIES_PER_MINHASH = 3

# Rates are per _RATE_WORDS words. Padding the length stops one word from dominating a short text.
_RATE_WORDS, _PADDING_WORDS = 200, 20

_PACKED_RATE_DTYPE = np.dtype([("cue", np.int32), ("rate", np.float16)])


class PuTrainingParams(NamedTuple):
    """Sample size limits and optimiser hyperparameters for training on the driver.

    ``l1`` is the L1 penalty per unit of weight, relative to the loss summed over the sample.
    """

    max_positives: int = 5_000
    max_unlabelled: int = 20_000
    steps: int = 300
    learning_rate: float = 0.1
    l1: float = 0.7


class ToxicityModel(NamedTuple):
    """A linear model with one weight per feature. ``cues`` holds the features' hash buckets."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: ArrowColumn) -> np.ndarray:
        """Return a score from 0 to 1 for each text; higher means more likely toxic."""
        return sigmoid(
            compute_feature_rates(texts, self.cues) @ self.weights + self.bias
        )


@dataclass(frozen=True)
class SparseRates:
    """A sparse text-by-feature matrix in coordinate (COO) format."""

    texts: np.ndarray
    cues: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, self.values * weights[self.cues], self.shape[0])

    def transpose(self) -> SparseRates:
        """Return the feature-by-text matrix."""
        return SparseRates(self.cues, self.texts, self.values, self.shape[::-1])


class TrainingExamples(NamedTuple):
    """A matrix of feature ``rates``, with each row's occurrence count in ``copies``."""

    rates: np.ndarray | SparseRates
    copies: np.ndarray

    def shares(self) -> np.ndarray:
        """Return each row's sample weight as a fraction of all examples."""
        return (self.copies / max(self.copies.sum(), 1)).astype(np.float32)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's margin. The last element of ``weights`` is the bias."""
        return self.rates @ weights[:-1] + weights[-1]

    def gradient(self, margin_gradients: np.ndarray) -> np.ndarray:
        """Backpropagate the per-row margin gradients to the weights and the bias."""
        return np.append(
            self.rates.transpose() @ margin_gradients, margin_gradients.sum()
        )


class _CountedTexts(NamedTuple):
    """A DataFrame with a ``text`` column, and its row count."""

    rows: DataFrame
    n_texts: int

    def frequencies(self) -> np.ndarray:
        """Return the document frequency of each hash bucket."""
        return compute_bucket_counts(
            self.rows, "text", _distinct_buckets_per_text, 1 << _HASH_BITS
        )


class _TrainingSample(NamedTuple):
    """A materialized sample before (``drawn``) and after (``kept``) capping near-duplicates."""

    drawn: _CountedTexts
    kept: _CountedTexts

    @property
    def kept_share(self) -> float:
        return (self.kept.n_texts + 1) / (self.drawn.n_texts + 1)


def train_from_labels(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: PuTrainingParams = PuTrainingParams(),
) -> ToxicityModel:
    """Train with documents labelled 1 as positives. Labels of 0 are only used for the prior.

    Labels that are null, not 0 or 1, or have no matching document are ignored. Duplicate ids count
    once, and 1 takes precedence over 0.
    """
    valid_labels = clean_binary_labels(labels, label_col).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    prior = valid_labels.agg(F.avg("label")).first()[0] or 0.0
    return train_toxicity_model(
        documents, valid_labels.where("label = 1"), prior, settings
    )


def train_toxicity_model(
    documents: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    settings: PuTrainingParams = PuTrainingParams(),
) -> ToxicityModel:
    """Fit a model on the toxic doc_ids in ``positive_ids``, with all documents as unlabelled data.

    ``prior`` is the fraction of toxic documents in the corpus. Features are selected against word
    counts from the full corpus, with no limit on their number. For optimisation, both sets are
    downsampled to roughly the limits in ``settings``. Rows with a null id are dropped and duplicate
    ids count once. With no positives, the model scores every text 0.
    """
    spark = documents.sparkSession
    documents = deduplicate_by_id(documents.select("doc_id", "text"))
    positive_ids = (
        positive_ids.select("doc_id").distinct().join(documents, "doc_id", "left_semi")
    )
    n_positives = positive_ids.count()
    if not n_positives or prior <= 0:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)
    positives = join_sample_texts(
        documents, bounded_sample(positive_ids, n_positives, settings.max_positives)
    )
    corpus = _CountedTexts(documents, documents.count())
    unlabelled = bounded_sample(documents, corpus.n_texts, settings.max_unlabelled)

    with workspace(spark) as scratch:

        def prepare_sample(sample: DataFrame) -> _TrainingSample:
            sampled, (n_sampled,) = scratch.store_and_measure(
                sample.select("text"), F.count("*")
            )
            capped, (n_capped,) = scratch.store_and_measure(
                _limit_near_duplicates(sampled), F.count("*")
            )
            return _TrainingSample(
                _CountedTexts(sampled, n_sampled), _CountedTexts(capped, n_capped)
            )

        samples = run_concurrently(
            spark, lambda: prepare_sample(positives), lambda: prepare_sample(unlabelled)
        )
        # Dropping near-duplicates changes the class balance, so rescale the prior.
        prior = min(prior * samples[0].kept_share / samples[1].kept_share, 1.0)
        features = _select_features(samples[0], corpus, prior)
        examples = [_collect_rates(sample.kept.rows, features) for sample in samples]
    weights, bias = minimise_pu_risk(*examples, prior, settings)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` column computed from each row's full ``text``.

    Null text is scored as empty, and identical texts get identical scores. All rows are kept,
    including those with null or duplicate ids, and empty input gives empty output. An existing
    ``score`` column is replaced; other columns pass through.
    """
    return unpack_row(_score_wrapped_rows(documents, model), "score")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all their original columns."""
    return unpack_row(
        _score_wrapped_rows(documents, model).where(F.col("score") < threshold)
    )


def _score_wrapped_rows(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    return with_scores(documents.select(pack_row(documents)), "row.text", model.score)


def minimise_pu_risk(
    positives: TrainingExamples,
    unlabelled: TrainingExamples,
    prior: float,
    settings: PuTrainingParams,
) -> tuple[np.ndarray, float]:
    """Return the non-negative weights and the bias that minimise the non-negative PU risk.

    The risk is ``prior * loss(P as toxic) + max(0, loss(U as clean) - prior * loss(P as clean))``.
    The first pass uses the bounded sigmoid loss, which saturates on well-classified examples. It
    sets the bias and prunes spurious features, but underfits examples with a weak signal. The
    remaining weights are therefore refitted with the logistic loss, which still learns from them.
    """
    optimise = partial(_minimise_with_adam, positives, unlabelled, prior, settings)
    zero_weights = np.zeros(positives.rates.shape[1])
    start = np.append(zero_weights, np.log((prior + 1e-6) / (1 - prior + 1e-6)))
    *weights, bias = optimise(_sigmoid_loss, start, np.ones(len(start), bool))
    is_active = (np.array(weights) > 0) | (not any(weights))
    refitted = optimise(
        _logistic_loss, np.append(zero_weights, bias), np.append(is_active, False)
    )
    return refitted[:-1].astype(np.float64), float(bias)


def _sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    losses = sigmoid(margins)
    return losses, losses * (1 - losses)


def _logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, margins), sigmoid(margins)


def _minimise_with_adam(
    positives: TrainingExamples,
    unlabelled: TrainingExamples,
    prior: float,
    settings: PuTrainingParams,
    loss: _LossFunction,
    start: np.ndarray,
    is_free: np.ndarray,
) -> np.ndarray:
    """Minimise the PU risk for the given loss with Adam. The last weight is the bias."""
    positive_weights = prior * positives.shares()
    unlabelled_weights = unlabelled.shares()
    weights = start.astype(np.float32)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, settings.steps + 1):
        margins = positives.margins(weights)
        p_as_clean = loss(margins)
        p_as_toxic = loss(-margins)
        u_as_clean = loss(unlabelled.margins(weights))
        gradient = -positives.gradient(positive_weights * p_as_toxic[1])
        if unlabelled_weights @ u_as_clean[0] > positive_weights @ p_as_clean[0]:
            gradient += unlabelled.gradient(unlabelled_weights * u_as_clean[1])
            gradient -= positives.gradient(positive_weights * p_as_clean[1])
        gradient[:-1] += settings.l1 / max(unlabelled.copies.sum(), 1)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= (
            settings.learning_rate * (1 - step / settings.steps) * direction * is_free
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def compute_feature_rates(texts: ArrowColumn, features: np.ndarray) -> SparseRates:
    """Return ``log1p`` of each feature's rate in each text, as a sparse matrix."""
    words = split_words(texts, ALPHANUMERIC)
    is_feature = np.zeros(1 << _HASH_BITS, bool)
    is_feature[features] = True
    hits = [
        (rows << _HASH_BITS | buckets)[is_feature[buckets]]
        for rows, buckets in _hash_words_and_stems(words)
    ]
    pairs, counts = np.unique(np.concatenate(hits), return_counts=True)
    rows, buckets = np.divmod(pairs, 1 << _HASH_BITS)
    rates = np.log1p(
        counts * _RATE_WORDS / (words.hashes.lengths[rows] + _PADDING_WORDS)
    )
    return SparseRates(
        rows, np.searchsorted(features, buckets), rates, (len(texts), len(features))
    )


def _hash_words_and_stems(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (row indices, hash buckets) for the whole words and for each stem length."""

    def to_bucket(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)

    rows = words.hashes.owners
    first_bytes = words.first_bytes
    hashed_terms = [(rows, to_bucket(words.hashes.values))]
    for n in _STEM_BYTE_LENGTHS:
        is_long_enough = first_bytes > LEADING_BYTE_MASKS[n - 1]
        rows = rows[is_long_enough]
        first_bytes = first_bytes[is_long_enough]
        hashed_terms.append(
            (rows, to_bucket((first_bytes & LEADING_BYTE_MASKS[n]) * GOLDEN_RATIO_64))
        )
    return hashed_terms


def _distinct_buckets_per_text(texts: ArrowColumn) -> np.ndarray:
    """Return the hash buckets of all texts, deduplicated within each text."""
    hashed_terms = _hash_words_and_stems(split_words(texts, ALPHANUMERIC))
    pairs = np.sort(
        np.concatenate([rows << _HASH_BITS | buckets for rows, buckets in hashed_terms])
    )
    return pairs[run_start_mask(pairs)] & ((1 << _HASH_BITS) - 1)


def _limit_near_duplicates(texts: DataFrame) -> DataFrame:
    """Cap the texts per MinHash so that a heavily duplicated one can't dominate the features."""

    def add_minhash(batches: Batches) -> Batches:
        for batch in batches:
            shingle_hashes = shingles(split_words(batch["text"]).hashes, 5)
            minhashes = [
                row.view(np.int64).min(initial=2**63 - 1)
                for row in shingle_hashes.rows()
            ]
            yield batch.append_column("minhash", pa.array(minhashes, pa.int64()))

    hashed_df = map_chunks(texts, "text", add_minhash, "text string, minhash long")
    return top_n_per_group(
        hashed_df, ["minhash"], ["text"], _MAX_COPIES_PER_MINHASH
    ).select("text")


def _select_features(
    positives: _TrainingSample, corpus: _CountedTexts, prior: float
) -> np.ndarray:
    """Return the sorted hash buckets that are significantly overrepresented in the positives."""
    sampled, capped = positives
    capped_counts, sampled_counts, corpus_counts = run_concurrently(
        corpus.rows.sparkSession,
        capped.frequencies,
        sampled.frequencies,
        corpus.frequencies,
    )
    buckets = np.flatnonzero(capped_counts)
    observed = capped_counts[buckets]
    base_rate = (corpus_counts[buckets] + 1) / (corpus.n_texts + 1)
    # Corpus counts include duplicates, so discount each bucket for those dropped from the
    # positives. Otherwise a heavily duplicated toxic text would make its own features look common.
    effective_n = np.minimum(
        capped.n_texts, sampled.n_texts * observed / sampled_counts[buckets]
    )
    # A bucket's corpus frequency is at least what the toxic documents alone contribute.
    expected = np.maximum(base_rate * effective_n, observed * prior)
    log_ratio = observed * np.log(observed / expected) - observed + expected
    is_significant = (observed >= min(_MIN_LIFT, prior**-0.5) * expected) & (
        log_ratio >= _MIN_EVIDENCE
    )
    return buckets[is_significant]


def _collect_rates(sample: DataFrame, features: np.ndarray) -> TrainingExamples:
    """Collect a bounded sample's distinct feature vectors and their counts to the driver.

    Rows are sorted so that the order doesn't depend on partitioning. Most texts contain no features
    and collapse into a single row.
    """

    def featurize(batches: Batches) -> Batches:
        for batch in batches:
            rates = compute_feature_rates(batch["text"], features)
            entries = np.empty(len(rates.values), _PACKED_RATE_DTYPE)
            entries["cue"], entries["rate"] = rates.cues, rates.values
            rows = RaggedArray.of_lengths(
                entries, np.bincount(rates.texts, minlength=len(batch))
            )
            yield pa.record_batch({"rates": rows.to_binary()})

    vector_counts = (
        map_chunks(sample, "text", featurize, "rates binary").groupBy("rates").count()
    )
    rows = sorted(vector_counts.collect())
    entries = np.frombuffer(b"".join(packed for packed, _ in rows), _PACKED_RATE_DTYPE)
    lengths = np.array(
        [len(packed) // _PACKED_RATE_DTYPE.itemsize for packed, _ in rows]
    )
    rates = SparseRates(
        RaggedArray.of_lengths(entries, lengths).owners,
        entries["cue"].astype(np.int64),
        entries["rate"].astype(np.float32),
        (len(rows), len(features)),
    )
    return TrainingExamples(rates, np.array([n for _, n in rows]))
