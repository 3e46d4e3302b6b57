"""Toxicity classifier using FTRL-proximal logistic regression on hashed word n-grams and skip-grams.

The optimiser follows McMahan et al. (KDD 2013), with per-coordinate learning rates and L1 regularisation that keeps
most weights at exactly zero. Features use their full 64-bit hash: with only a few million buckets, a long clean text
would eventually produce a hash collision with a toxic feature.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    log,
    shiftright,
    when,
)

from crashlake.llm.documents import sample_labels, sanitised_text
from crashlake.llm.text_arrays import (
    HashIndex,
    TextArray,
    folded_alphanumeric,
    list_column,
    run_starts,
    sigmoid,
    iter_text_slices,
)
from crashlake.session import materialize

# Word offsets for each feature type: n-grams of up to three words, and bigrams that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))

_TOP_BIT = np.uint64(1 << 63)
# Bloom filter size in 64-bit words. A fuller filter gives more false positives to count, but never false negatives.
_BLOOM_FILTER_WORDS = 1 << 19


@dataclass(frozen=True)
class FtrlSettings:
    """Learning rate, regularisation and feature selection settings.

    A feature is selected if it occurs in at least ``min_support`` toxic documents and its G statistic against the label
    reaches ``word_evidence``. Multi-word features are far more numerous, so they produce more spurious associations and
    must reach ``phrase_evidence``. All candidates are scored before the top ``max_features`` by G statistic are kept.
    """

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    epochs: int = 8
    min_support: int = 2
    word_evidence: float = 10.8
    phrase_evidence: float = 24.0
    max_features: int = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: feature hashes in ascending order, their non-zero weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Train on the full text of at most ``max_rows`` documents labelled in ``labels`` (``doc_id``, ``label``).

    Features are counted in Spark; only each document's selected features are collected to the driver. Null labels and
    ids are ignored, and texts are deduplicated per label. With no labels, the model always predicts 0.5.
    """
    sampled_labels = broadcast(sample_labels(docs, labels, max_rows))
    labelled_docs = docs.select("doc_id", sanitised_text()).join(
        sampled_labels, "doc_id"
    )
    sample = materialize(
        labelled_docs.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    )
    features, feature_values = _select_features(sample, settings)
    table = (
        _extract_document_features(sample, features)
        .orderBy("doc_id", "features")
        .limit(max_rows)
        .toArrow()
    )
    feature_lists = table["features"].combine_chunks()
    feature_indices = np.searchsorted(
        features, feature_lists.flatten().to_numpy().view(np.uint64)
    )
    examples = np.split(
        feature_indices, np.cumsum(feature_lists.value_lengths().to_numpy())
    )[:-1]
    weights, intercept = ftrl_proximal(
        examples, table["label"].to_numpy(), feature_values, settings
    )
    return ToxicityModel(
        features[weights != 0], (weights * feature_values)[weights != 0], intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the probability of label 1) for each row, based only on its text.

    Each feature counts once per document, so an insult has the same weight regardless of text length. Null and empty
    texts are scored using only the intercept. Null ids and duplicate rows are preserved, and identical texts get
    identical scores. Empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights, model.intercept)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights, intercept = broadcast_model.value
        index = HashIndex(features)
        for batch, texts in iter_text_slices(batches):
            text_indices, feature_indices = _lookup_features(texts, index)
            logits = intercept + np.bincount(
                text_indices, weights[feature_indices], len(texts)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": sigmoid(logits)})

    return docs.select(col("doc_id").cast("long"), sanitised_text()).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def ftrl_proximal(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    feature_values: np.ndarray,
    settings: FtrlSettings,
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept. Each example lists its active features as indices into ``feature_values``."""
    feature_values = np.append(feature_values, 1.0)
    l1 = np.append(np.full(len(feature_values) - 1, settings.l1), 0.0)
    examples = [np.append(example, len(feature_values) - 1) for example in examples]
    linear_terms = np.zeros(len(feature_values))
    squared_gradients = np.zeros(len(feature_values))

    def compute_weights(active: np.ndarray | slice) -> np.ndarray:
        thresholded = np.maximum(np.abs(linear_terms[active]) - l1[active], 0)
        inverse_rate = (
            settings.beta + np.sqrt(squared_gradients[active])
        ) / settings.alpha
        return (
            -np.sign(linear_terms[active]) * thresholded / (inverse_rate + settings.l2)
        )

    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for example_index in rng.permutation(len(examples)):
            active = examples[example_index]
            weights = compute_weights(active)
            old_sum_sq = squared_gradients[active]
            gradient = (
                sigmoid(weights @ feature_values[active]) - labels[example_index]
            ) * feature_values[active]
            squared_gradients[active] = new_sum_sq = old_sum_sq + gradient**2
            linear_terms[active] += (
                gradient
                - (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / settings.alpha * weights
            )
    weights = compute_weights(slice(None))
    return weights[:-1], float(weights[-1])


def _extract_features(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    words = texts.tokens(texts.mapped(folded_alphanumeric))
    hashes, text_indices = zip(*map(words.grams, NGRAM_OFFSETS), strict=True)
    # The top bit (the sign bit in Spark) distinguishes multi-word features from unigrams.
    tagged = [
        part | _TOP_BIT if len(offsets) > 1 else part & ~_TOP_BIT
        for offsets, part in zip(NGRAM_OFFSETS, hashes, strict=True)
    ]
    return np.concatenate(tagged), np.concatenate(text_indices)


def _lookup_features(
    texts: TextArray, index: HashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, feature index) pairs for features in ``index``, as two arrays."""
    hashes, text_indices = _extract_features(texts)
    matches, feature_indices = index.find(hashes)
    pairs = np.sort((text_indices[matches] << 32) | feature_indices)
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _build_bloom_filter(features: DataFrame) -> np.ndarray:
    """Build a fixed-size Bloom filter, setting one bit per ``feature``."""
    word_index = (
        shiftright("feature", 6).bitwiseAND(_BLOOM_FILTER_WORDS - 1).alias("word")
    )
    masks = (
        features.groupBy(word_index)
        .agg(expr("bit_or(shiftleft(1L, int(feature & 63)))").alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bloom_filter[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return bloom_filter


def _passes(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    features = hashes.view(np.int64)
    return (
        (bloom_filter[(features >> 6) & (len(bloom_filter) - 1)] >> (features & 63)) & 1
    ).astype(bool)


def _extract_document_features(
    sample: DataFrame,
    vocabulary: np.ndarray | None = None,
    passing: np.ndarray | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``label`` and the distinct ``features`` of each document.

    Features can be restricted to either a sorted ``vocabulary`` or those matching the Bloom filter ``passing``.
    """
    broadcast_filters = sample.sparkSession.sparkContext.broadcast(
        (vocabulary, passing)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary_hashes, bloom_filter = broadcast_filters.value
        index = None if vocabulary_hashes is None else HashIndex(vocabulary_hashes)
        for batch, texts in iter_text_slices(batches):
            if index is None:
                hashes, text_indices = _extract_features(texts)
                if bloom_filter is not None:
                    is_candidate = _passes(bloom_filter, hashes)
                    hashes = hashes[is_candidate]
                    text_indices = text_indices[is_candidate]
                order = np.lexsort((hashes, text_indices))
                order = order[run_starts(text_indices[order], hashes[order])]
                hashes = hashes[order]
                text_indices = text_indices[order]
            else:
                text_indices, feature_indices = _lookup_features(texts, index)
                hashes = vocabulary_hashes[feature_indices]
            features = list_column(
                hashes.view(np.int64), np.bincount(text_indices, minlength=len(texts))
            )
            yield batch.drop_columns("text").append_column("features", features)

    docs = sample.select(col("doc_id").cast("long"), "label", "text")
    return docs.mapInArrow(extract, "doc_id long, label int, features array<long>")


def _select_features(
    sample: DataFrame, settings: FtrlSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected feature hashes in ascending order, and the value each feature takes when present.

    The value is the log-ratio of the feature's rates in the two classes (Wang and Manning, 2012), which lets a rare
    insult outweigh a frequent word that only correlates with text length.
    """
    class_counts = dict(sample.groupBy("label").count().collect())
    n_toxic = class_counts.get(1, 0)
    n_clean = class_counts.get(0, 0)
    if not n_toxic or not n_clean:
        return np.zeros(0, np.uint64), np.zeros(0)

    toxic_features = _extract_document_features(
        sample.filter(col("label") == 1)
    ).select(explode("features").alias("feature"))
    frequent_features = (
        toxic_features.groupBy("feature")
        .count()
        .filter(col("count") >= settings.min_support)
    )

    # The Bloom filter drops most low-support features before the shuffle. Exact counts remove its false positives.
    doc_features = _extract_document_features(
        sample, passing=_build_bloom_filter(frequent_features)
    )
    occurrences = doc_features.select("label", explode("features").alias("feature"))
    counts = occurrences.groupBy("feature").agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    split_log_likelihood = _log_likelihood(toxic, clean) + _log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    toxic_prior = n_toxic / (n_toxic + n_clean)
    scored = counts.filter(toxic >= max(settings.min_support, 1)).select(
        "feature",
        (
            2 * (split_log_likelihood - _log_likelihood(lit(n_toxic), lit(n_clean)))
        ).alias("evidence"),
        log(
            (toxic + toxic_prior) / n_toxic / ((clean + 1 - toxic_prior) / n_clean)
        ).alias("value"),
    )
    threshold = when(col("feature") < 0, settings.phrase_evidence).otherwise(
        settings.word_evidence
    )
    ranked = scored.filter(col("evidence") >= threshold).orderBy(
        desc("evidence"), "feature"
    )
    selected = ranked.limit(settings.max_features).toArrow()
    selected = selected.take(np.argsort(selected["feature"].to_numpy().view(np.uint64)))
    return selected["feature"].to_numpy().view(np.uint64), selected["value"].to_numpy()


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    """Return the log-likelihood of the label counts under their empirical class probabilities."""
    return sum(
        when(count > 0, count * log(count / (toxic + clean))).otherwise(0.0)
        for count in (toxic, clean)
    )
