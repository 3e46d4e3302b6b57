"""Document quality classifier using histogram gradient-boosted trees on full-text statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from crashlake.llm.boosting import BoostingParams, Forest, fit_forest
from crashlake.llm.documents import sample_labels, sanitised_text
from crashlake.llm.text_arrays import (
    TextArray,
    folded_alphanumeric,
    list_column,
    iter_text_slices,
)

STATISTICS = (
    "characters",
    "words",
    "mean_word_length",
    "words_per_line",
    "lower_case_share",
    "upper_case_share",
    "digit_share",
    "space_share",
    "symbol_share",
    "stops_per_word",
    "exclamations_per_word",
    "commas_per_word",
    "symbols_per_word",
    "short_word_share",
    "long_word_share",
    "capitalised_word_share",
    "finished_line_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "top_pair_share",
    "distinct_phrase_share",
    "top_phrase_share",
)

_SPACE, _LINE_FEED, _LOWER, _UPPER, _DIGIT, _STOP, _EXCLAMATION, _COMMA, _SYMBOL = (
    range(9)
)
_PUNCTUATION = {
    "\n": _LINE_FEED,
    ".": _STOP,
    "?": _STOP,
    "!": _EXCLAMATION,
    ",": _COMMA,
    ";": _COMMA,
    ":": _COMMA,
}


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    settings: BoostingParams = BoostingParams(),
) -> Forest:
    """Train on at most ``max_rows`` documents labelled 1 or 0 in ``labels`` (``doc_id``, ``label``).

    Only the sample's statistics are collected to the driver, not its texts. Null labels and ids are ignored, and rows
    are deduplicated. With no labelled documents, the model always predicts 0.5.
    """

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            values = list_column(
                compute_document_statistics(texts).ravel(),
                np.full(len(texts), len(STATISTICS)),
            )
            yield batch.drop_columns("text").append_column("statistics", values)

    sample = docs.select("doc_id", sanitised_text()).join(
        broadcast(sample_labels(docs, labels, max_rows)), "doc_id"
    )
    stats_df = sample.mapInArrow(
        compute_statistics,
        sample.drop("text").schema.toDDL() + ", statistics array<double>",
    )
    table = (
        stats_df.distinct().orderBy("doc_id", "statistics").limit(max_rows).toArrow()
    )
    statistics = (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_forest(statistics, table["label"].to_numpy(), settings)


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the probability of label 1) for each row, based only on its text.

    Null text is treated as empty, with all statistics 0, and long text is not truncated. Null ids and duplicate rows
    are preserved, and identical texts get identical scores. Empty input returns an empty DataFrame.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.predict(compute_document_statistics(texts)),
                }
            )

    return docs.select(col("doc_id").cast("long"), sanitised_text()).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def compute_document_statistics(texts: TextArray) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. No statistic depends on a language-specific vocabulary."""
    classes = texts.mapped(_character_class, np.uint8)
    lines, lower, upper, digits, stops, exclamations, commas, symbols = (
        texts.count(classes == char_class)
        for char_class in range(_LINE_FEED, _SYMBOL + 1)
    )
    follows_sentence_end = np.roll((classes == _STOP) | (classes == _EXCLAMATION), 1)
    words = texts.tokens(texts.mapped(folded_alphanumeric))
    word_lengths = words.ends - words.starts
    per_character = 1 / np.maximum(texts.lengths, 1)
    per_word = 1 / np.maximum(words.per_text, 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts)) * per_word

    statistics = {
        "characters": texts.lengths,
        "words": words.per_text,
        "mean_word_length": average_over_words(word_lengths),
        "words_per_line": words.per_text / lines,
        "lower_case_share": lower * per_character,
        "upper_case_share": upper * per_character,
        "digit_share": digits * per_character,
        "space_share": texts.count(classes == _SPACE) * per_character,
        "symbol_share": symbols * per_character,
        "stops_per_word": stops * per_word,
        "exclamations_per_word": exclamations * per_word,
        "commas_per_word": commas * per_word,
        "symbols_per_word": symbols * per_word,
        "short_word_share": average_over_words(word_lengths <= 3),
        "long_word_share": average_over_words(word_lengths >= 15),
        "capitalised_word_share": average_over_words(classes[words.starts] == _UPPER),
        "finished_line_share": texts.count(
            (classes == _LINE_FEED) & follows_sentence_end
        )
        / lines,
    }
    for name, ngram_size in (("word", 1), ("pair", 2), ("phrase", 4)):
        ratios = _repetition_ratios(*words.grams(range(ngram_size)), len(texts))
        statistics[f"distinct_{name}_share"], statistics[f"top_{name}_share"] = ratios
    return np.column_stack([statistics[name] for name in STATISTICS]).astype(np.float64)


def _character_class(character: str) -> int:
    if character in _PUNCTUATION:
        return _PUNCTUATION[character]
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    return _DIGIT if character.isdigit() else _SPACE if character.isspace() else _SYMBOL


def _repetition_ratios(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram count and highest n-gram frequency, as fractions of its total n-grams."""
    keys, counts = np.unique(
        (text_indices << 40) | (hashes >> np.uint64(24)).view(np.int64),
        return_counts=True,
    )
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, keys >> 40, counts)
    totals = np.maximum(np.bincount(text_indices, minlength=n_texts), 1)
    return np.bincount(keys >> 40, minlength=n_texts) / totals, max_counts / totals
