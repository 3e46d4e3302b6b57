"""Language identification using averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017).

The model is trained with stochastic gradient descent in numpy. A held-out calibration set is then used to fit the
softmax temperature, so that scores are probabilities, and to choose the rejection threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    lit,
    pmod,
    size,
    xxhash64,
)

from crashlake.llm.documents import (
    ROW_KEY_TYPE,
    sanitised_text,
    row_key,
    drop_documents_by_key,
)
from crashlake.llm.text_arrays import TextArray, iter_text_slices

UNDETERMINED = "und"
SUBWORD_LENGTHS = (2, 3, 4)

_BOUNDARY = ord(" ")
_GATHER_BATCH_SIZE = 1 << 15
_CALIBRATION_INTERVAL = 5


@dataclass(frozen=True)
class LanguageSettings:
    """Model size, training sample limits, and the confidence required to accept a prediction.

    The sample holds at most ``max_rows`` full texts, roughly balanced across languages. Sampling for a language stops
    once it reaches its equal share of ``max_characters``. The rejection threshold is the lowest value of at least
    ``min_score`` at which the accepted calibration texts reach ``precision``. ``min_score`` defaults to below 0.5,
    the most that a valid text mixing two known languages can score.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    epochs: int = 4
    learning_rate: float = 0.3
    max_rows: int = 3000
    max_characters: int = 12_000_000
    precision: float = 0.95
    min_score: float = 0.4


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one embedding per hash bucket and one column of calibrated softmax weights per language."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    softmax_weights: np.ndarray
    threshold: float


@dataclass(frozen=True)
class _Example:
    buckets: np.ndarray
    shares: np.ndarray
    language: int
    is_excerpt: bool


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a classifier for the ``lang`` column on a bounded sample of ``docs``. Training is deterministic.

    Rows with a null language or no letters are ignored, and duplicate rows count once. If no rows remain, the
    model has no languages.
    """
    sample = _collect_training_sample(docs, settings)
    languages = tuple(sorted({language for _, language in sample}))
    rng = np.random.default_rng(0)
    training = []
    calibration = []
    language_counts = dict.fromkeys(languages, 0)
    for text, language in sample:
        language_counts[language] += 1
        examples = (
            calibration
            if language_counts[language] % _CALIBRATION_INTERVAL == 0
            else training
        )
        examples += _build_examples(
            text, languages.index(language), settings.bucket_bits, rng
        )
    embeddings, weights = _train_sgd(training, len(languages), settings, rng)
    if not calibration:
        return LanguageModel(languages, embeddings, weights, settings.min_score)

    logits = np.array(
        [
            example.shares @ embeddings[example.buckets] @ weights
            for example in calibration
        ]
    )
    labels = np.array([example.language for example in calibration])
    inverse_temperature = _fit_inverse_temperature(logits, labels)
    is_full_text = [not example.is_excerpt for example in calibration]
    probs = _softmax(inverse_temperature * logits[is_full_text])
    threshold = compute_rejection_threshold(
        probs.max(axis=1), probs.argmax(axis=1) == labels[is_full_text], settings
    )
    return LanguageModel(
        languages, embeddings, inverse_temperature * weights, threshold
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language as ``doc_id``, ``lang_pred``, ``score`` (probability), ``rejected`` and ``row_key``.

    Only the text is used, without truncation. A text that is null or has no letters is labelled ``und`` with score 0
    and rejected. A model with no languages labels every text that way, but rejects only those without letters. Ties
    between languages are broken in code point order. Null ids and duplicate rows pass through. Empty input yields
    empty output.
    """
    embeddings_broadcast = docs.sparkSession.sparkContext.broadcast(model.embeddings)
    names = np.array([*model.languages, UNDETERMINED])
    weights = model.softmax_weights
    threshold = model.threshold

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        embeddings = embeddings_broadcast.value
        for rows, texts in iter_text_slices(batches):
            subwords = _subword_buckets(texts, len(embeddings).bit_length() - 1)
            has_letter = np.array([len(buckets) > 0 for buckets in subwords])
            best_idx = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            rejected = ~has_letter
            if weights.size:
                probs = _softmax(
                    np.array(
                        [_mean_embedding(embeddings, buckets) for buckets in subwords]
                    )
                    @ weights
                )
                best_idx = np.where(has_letter, probs.argmax(axis=1), -1)
                scores = has_letter * probs.max(axis=1)
                rejected |= scores < threshold
            results = {
                "lang_pred": names[best_idx],
                "score": scores,
                "rejected": rejected,
                "row_key": rows["row_key"],
            }
            yield pa.record_batch(results)

    keyed_texts = docs.select(row_key().alias("row_key"), sanitised_text())
    schema = f"lang_pred string, score double, rejected boolean, row_key {ROW_KEY_TYPE}"
    return keyed_texts.mapInArrow(predict_batches, schema).select("row_key.doc_id", "*")


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the documents rejected by ``identify_languages``, preserving all columns and duplicate rows."""
    return drop_documents_by_key(
        docs, identify_languages(docs, model).filter("rejected")
    )


def compute_rejection_threshold(
    scores: np.ndarray, is_correct: np.ndarray, settings: LanguageSettings
) -> float:
    """Return the lowest score to accept, or ``min_score`` if the target precision is unreachable (noisy labels)."""
    accepted = np.argsort(-scores, kind="stable")[
        : np.count_nonzero(scores >= settings.min_score)
    ]
    cutoffs = np.flatnonzero(
        np.cumsum(is_correct[accepted])
        >= settings.precision * np.arange(1, len(accepted) + 1)
    )
    if not len(cutoffs) or cutoffs[-1] == len(accepted) - 1:
        return settings.min_score
    return float(min(scores[accepted[cutoffs[-1]]], settings.precision))


def _collect_training_sample(
    docs: DataFrame, settings: LanguageSettings
) -> list[tuple[str, str]]:
    labelled = docs.select(
        "doc_id", sanitised_text(), col("lang").cast("string")
    ).filter(col("lang").isNotNull())
    hashed = labelled.filter(col("text").rlike(r"\p{L}")).select(
        xxhash64("*").alias("lot"), "text", "lang"
    )
    counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(settings.max_rows)
    )

    # Scale the uniform hash by the language's row count so that rare and common languages are sampled equally.
    sort_key = (pmod("lot", lit(1 << 53)).cast("double") * col("count")).alias("turn")
    candidates = hashed.join(broadcast(counts), "lang").select(
        "lot", "lang", F.length("text").alias("length"), sort_key
    )
    sampled = candidates.distinct().orderBy("turn", "lot").limit(settings.max_rows)
    chars_used = F.sum("length").over(
        Window.partitionBy("lang").orderBy("turn", "lot")
    ) - col("length")
    num_languages = size(collect_set("lang").over(Window.partitionBy(lit(0))))
    sample_keys = (
        sampled.withColumn("fits", chars_used * num_languages < settings.max_characters)
        .filter("fits")
        .select("lot")
    )
    rows = (
        hashed.join(broadcast(sample_keys), "lot", "left_semi")
        .dropDuplicates(["lot"])
        .collect()
    )
    return [(text, language) for _, text, language in sorted(rows)]


def _letter_code(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else _BOUNDARY


def _subword_buckets(texts: TextArray, bucket_bits: int) -> list[np.ndarray]:
    """Return the hash buckets of each text's character n-grams, with a boundary marker around each word."""
    codes = np.append(
        texts.mapped(_letter_code), np.full(SUBWORD_LENGTHS[-1], _BOUNDARY, np.uint32)
    )
    is_letter = codes != _BOUNDARY
    count = len(texts.points)
    buckets = np.empty((count, len(SUBWORD_LENGTHS)), np.uint32)
    in_word = np.empty((count, len(SUBWORD_LENGTHS)), bool)
    hashes = codes[:count] * np.uint32(0x9E3779B1)
    interior_mask = np.ones(count, bool)
    for column, length in enumerate(SUBWORD_LENGTHS):
        last_char = slice(length - 1, count + length - 1)
        hashes = ((hashes ^ (hashes >> np.uint32(15))) + codes[last_char]) * np.uint32(
            0x85EBCA6B
        )
        buckets[:, column] = hashes >> np.uint32(32 - bucket_bits)
        in_word[:, column] = (
            interior_mask if column else is_letter[:count] | is_letter[last_char]
        )
        interior_mask = interior_mask & is_letter[last_char]
    spans = (
        slice(start - 1, start + length)
        for start, length in zip(texts.starts, texts.lengths, strict=True)
    )
    return [buckets[span].ravel().compress(in_word[span].ravel()) for span in spans]


def _mean_embedding(embeddings: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    total = np.zeros(embeddings.shape[1])
    for start in range(0, len(buckets), _GATHER_BATCH_SIZE):
        vectors = embeddings.take(buckets[start : start + _GATHER_BATCH_SIZE], axis=0)
        total += np.ones(len(vectors), np.float32) @ vectors
    return total / max(len(buckets), 1)


def _build_examples(
    text: str, language: int, bucket_bits: int, rng: np.random.Generator
) -> list[_Example]:
    """Build examples from the full text and two short excerpts, so training and calibration also cover short texts."""
    words = text.split()
    excerpts = [
        " ".join(words[rng.integers(max(len(words) - length, 0) + 1) :][:length])
        for length in (3, 12)
    ]
    examples = []
    for subwords in filter(
        len, _subword_buckets(TextArray([text, *excerpts]), bucket_bits)
    ):
        buckets, counts = np.unique(subwords, return_counts=True)
        examples.append(
            _Example(
                buckets,
                (counts / len(subwords)).astype(np.float32),
                language,
                bool(examples),
            )
        )
    return examples


def _train_sgd(
    examples: Sequence[_Example],
    num_languages: int,
    settings: LanguageSettings,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    # Initialize embeddings to zero so that subwords unseen in training make rejection more likely.
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    weights = rng.normal(size=(settings.dimensions, num_languages)).astype(np.float32)
    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(settings.epochs)]
    )
    for step, example_idx in enumerate(order):
        example = examples[example_idx]
        vectors = embeddings.take(example.buckets, axis=0)
        hidden = example.shares @ vectors
        error = _softmax(hidden @ weights)
        error[example.language] -= 1
        error *= settings.learning_rate * (1 - step / len(order))
        # Divide by the squared norm of the subword frequencies so the mean embedding's update is length-independent.
        step_sizes = example.shares / (example.shares @ example.shares)
        embeddings[example.buckets] = vectors - np.outer(step_sizes, weights @ error)
        weights -= np.outer(hidden, error) / (1 + hidden @ hidden)
    return embeddings, weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_inverse_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the logit scale that minimizes log loss, with Platt-style label smoothing to handle error-free samples."""
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    scales = 2.0 ** np.linspace(-4, 4, 65)
    losses = [
        -(targets * np.log(_softmax(scale * logits.astype(float)) + 1e-300)).sum()
        for scale in scales
    ]
    return float(scales[np.argmin(losses)])
