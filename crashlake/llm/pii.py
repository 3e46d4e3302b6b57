"""PII detection using regular expressions for structured values and a skip-chain CRF for context-dependent ones.

The CRF labels each token as non-PII, a name, a secret such as a password or key, or a personal number. A skip edge
links each token to the mention of the same word with the strongest cue in the document, regardless of case or distance.
One "Dr. Okoro" can therefore label any number of uncued "Okoro" or "okoro" mentions, while the edge count stays linear
in the token count. Lowercase mentions of an in-vocabulary word are grouped separately, so "Mr. Brown" and "brown" are
not linked.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from crashlake.llm.documents import sanitised_text
from crashlake.llm.pii_examples import generate_synthetic_examples
from crashlake.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from crashlake.llm.skip_chain import Graph, SkipChainCrf, fit_crf
from crashlake.llm.text_arrays import (
    TextArray,
    combine_hashes,
    folded_alphanumeric,
    iter_text_slices,
)

LEARNED_KINDS = ("name", "secret", "number")
KINDS = (*PATTERN_KINDS, *LEARNED_KINDS)

_MIN_FEATURE_COUNT = 5
_EXAMPLES_PER_STEP = 25
_LOWER, _UPPER, _DIGIT, _HYPHEN = 1, 2, 4, 8
_LENGTH_BUCKET_BOUNDS = (2, 3, 6, 12, 18, 28)
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


@dataclass(frozen=True)
class PiiModel:
    """A trained CRF and the sorted hashes of the features it has weights for."""

    features: np.ndarray
    crf: SkipChainCrf

    @cached_property
    def known(self) -> _FeatureIndex:
        """The lookup index over ``features``."""
        return _FeatureIndex(self.features)


class _FeatureIndex:
    """Index over sorted hashes, using bucket offsets keyed by the high bits. Designed for lookups that mostly hit."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = len(keys).bit_length() + 3
        self._shift = np.uint64(64 - bits)
        self._keys = np.append(keys, ~np.uint64(0))
        self._starts = np.searchsorted(
            keys, np.arange(1 << bits, dtype=np.uint64) << self._shift
        ).astype(np.int32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each hash is in the index and, if so, its position."""
        slots = self._starts.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys.take(slots) < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._keys.take(slots[pending]) < hashes[pending]]
        return (self._keys.take(slots) == hashes) & (slots < len(self._keys) - 1), slots


@dataclass(frozen=True)
class _Candidates:
    """Tokens for the CRF to label, with their document indices, character offsets, feature hashes and chain edges.

    Mentions of the same word in a document share an id in ``groups``. The last feature is the word identity.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    groups: np.ndarray
    is_lower_case: np.ndarray

    def graph(self, feature_index: _FeatureIndex) -> Graph:
        """Build the graph with integer feature ids. The lowest ids are out-of-vocabulary buckets, one per template."""
        feature_ids = np.empty(self.features.shape, np.int64)
        for template_id, hashes in enumerate(self.features):
            is_known, slots = feature_index.find(hashes)
            feature_ids[template_id] = template_id + is_known * (
                len(feature_ids) - template_id + slots
            )
        groups = 2 * self.groups + (
            self.is_lower_case & (feature_ids[-1] >= len(feature_ids))
        )
        positions = np.arange(len(groups))
        first_mentions = np.full(2 * len(groups), len(groups))
        np.minimum.at(first_mentions, groups, positions)
        repeat_mentions = np.flatnonzero(first_mentions[groups] != positions)
        return Graph(
            feature_ids,
            self.chain,
            np.array([first_mentions[groups[repeat_mentions]], repeat_mentions]),
        )


def fit_pii(examples: Sequence[tuple[str, Sequence[Span]]]) -> PiiModel:
    """Train on texts annotated with ``LEARNED_KINDS`` spans. With no examples, the model predicts no spans."""
    batches = []
    for batch in batched(examples or [("", [])], _EXAMPLES_PER_STEP):
        tokens = _extract_candidates(TextArray([text for text, _ in batch]))
        labels = np.zeros(len(tokens.owners), np.int64)
        for doc_index, (_, spans) in enumerate(batch):
            for kind, start, end in spans:
                in_span = (
                    (tokens.owners == doc_index)
                    & (tokens.starts >= start)
                    & (tokens.ends <= end)
                )
                labels[in_span] = 1 + LEARNED_KINDS.index(kind)
        batches.append((tokens, labels))
    feature_hashes = np.hstack([tokens.features for tokens, _ in batches])
    features, counts = np.unique(feature_hashes, return_counts=True)
    features = features[counts >= _MIN_FEATURE_COUNT]
    feature_index = _FeatureIndex(features)
    graphs = [(tokens.graph(feature_index), labels) for tokens, labels in batches]
    return PiiModel(
        features,
        fit_crf(graphs, len(feature_hashes) + len(features), 1 + len(LEARNED_KINDS)),
    )


def bootstrap_pii(
    docs: DataFrame, max_rows: int = 500, max_characters: int = 2_000_000
) -> PiiModel:
    """Train a model without annotations by injecting synthetic PII into a sample of the corpus.

    Sampling is deterministic. It selects at most ``max_rows`` texts and stops once it reaches ``max_characters``.
    """
    hashed_df = docs.select(xxhash64("doc_id", "text").alias("lot"), sanitised_text())
    candidates_df = (
        hashed_df.select("lot", length("text").alias("length"))
        .orderBy("lot")
        .limit(max_rows)
    )
    preceding_chars = F.sum("length").over(
        Window.partitionBy(lit(0)).orderBy("lot")
    ) - col("length")
    sample_keys_df = candidates_df.withColumn("used", preceding_chars).filter(
        col("used") < max_characters
    )
    sample_rows = (
        hashed_df.join(broadcast(sample_keys_df), "lot", "left_semi")
        .dropDuplicates(["lot"])
        .collect()
    )
    return fit_pii(
        generate_synthetic_examples([text for _, text in sorted(sample_rows)])
    )


def find_pii(docs: DataFrame, model: PiiModel, redact: bool = False) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``), sorted by start, then ``KINDS`` order.

    All pattern spans are kept; model spans are added only if they overlap no pattern span. If ``redact`` is set, a
    ``text`` column is appended in which each span is replaced by its kind in brackets.

    Null text is treated as empty and has no spans. Long texts are processed as a single graph, without chunking. Tokens
    with tied label scores are non-PII. Null ids and duplicate rows pass through. Empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, vars(model.crf))
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights = broadcast_model.value
        local_model = PiiModel(features, SkipChainCrf(**weights))
        for rows, texts in iter_text_slices(batches):
            spans = find_all_spans(texts, local_model)
            columns = {
                "doc_id": rows["doc_id"],
                "spans": pa.array(spans, pa.list_(_SPAN)),
            }
            if redact:
                columns["text"] = pa.array(
                    map(_redact, texts.texts, spans), pa.string()
                )
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
        + ", text string" * redact
    )
    return docs.select(col("doc_id").cast("long"), sanitised_text()).mapInArrow(
        scan_partition, schema
    )


def find_all_spans(texts: TextArray, model: PiiModel) -> list[list[Span]]:
    """Return the pattern-matched and model-predicted spans for each text."""
    spans = [find_pattern_spans(text) for text in texts.texts]
    tokens = _extract_candidates(texts)
    labels = model.crf.infer(tokens.graph(model.known)).tokens.argmax(axis=0)

    pii_tokens = np.flatnonzero(labels)
    pattern_mask = np.zeros(len(texts.points), bool)
    for doc_index in np.unique(tokens.owners[pii_tokens]):
        for _, start, end in spans[doc_index]:
            pattern_mask[
                texts.starts[doc_index] + start : texts.starts[doc_index] + end
            ] = True
    for token in pii_tokens:
        doc_index = int(tokens.owners[token])
        start = int(tokens.starts[token])
        end = int(tokens.ends[token])
        if pattern_mask[
            texts.starts[doc_index] + start : texts.starts[doc_index] + end
        ].any():
            continue
        kind, doc_spans = LEARNED_KINDS[labels[token] - 1], spans[doc_index]
        if (
            doc_spans
            and (doc_spans[-1].kind, doc_spans[-1].end + 1) == (kind, start)
            and texts.texts[doc_index][start - 1] == " "
        ):
            start = doc_spans.pop().start
        doc_spans.append(Span(kind, start, end))
    return [sorted(doc_spans, key=lambda span: span.start) for doc_spans in spans]


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _character_class(character: str) -> int:
    if not character.isalnum():
        return 0
    return _UPPER if character.isupper() else _DIGIT if character.isdigit() else _LOWER


def _extract_candidates(texts: TextArray) -> _Candidates:
    code_points = texts.points
    folded = texts.mapped(folded_alphanumeric)
    char_classes = texts.mapped(_character_class, np.uint8)
    hyphens = np.flatnonzero(code_points == ord("-"))
    hyphens = hyphens[(folded[hyphens - 1] != 0) & (folded[hyphens + 1] != 0)]
    folded[hyphens], char_classes[hyphens] = ord("-"), _HYPHEN
    tokens = texts.tokens(folded)
    class_masks = np.bitwise_or.reduceat(char_classes, tokens.starts)
    doc_indices = tokens.owners
    starts = tokens.starts
    ends = tokens.ends
    is_lower_case = (class_masks & (_UPPER | _DIGIT)) == 0

    def get_neighbor(values: np.ndarray, offset: int) -> np.ndarray:
        current, neighbor = (slice(-abs(offset)), slice(abs(offset), None))[
            :: np.sign(offset)
        ]
        shifted = np.zeros(len(values), np.uint64)
        shifted[current] = values[neighbor] * (
            doc_indices[current] == doc_indices[neighbor]
        )
        return shifted

    def get_separator(positions: np.ndarray) -> np.ndarray:
        return np.where(folded[positions] == 0, code_points[positions], 0).astype(
            np.uint64
        )

    group_keys, groups = np.unique(
        combine_hashes(tokens.hashes, doc_indices.view(np.uint64)), return_inverse=True
    )
    has_lower_case_mention = np.zeros(len(group_keys), np.uint64)
    has_lower_case_mention[groups[is_lower_case]] = 1
    class_feature = class_masks.astype(np.uint64)
    length_bucket = np.searchsorted(
        _LENGTH_BUCKET_BOUNDS, ends - starts, side="right"
    ).astype(np.uint64)
    word_shape = combine_hashes(
        combine_hashes(class_feature, length_bucket), char_classes[starts]
    )
    prev_separators = combine_hashes(
        get_separator(np.maximum(starts - 2, texts.starts[doc_indices] - 1)),
        get_separator(starts - 1),
    )
    prev_token = get_neighbor(tokens.hashes, -1)
    # For lowercase tokens, include punctuation in the cue to distinguish "Patient: anna" from "the patient recovered".
    cue = np.where(
        is_lower_case, combine_hashes(prev_token, prev_separators), prev_token
    )
    prev_bigram = combine_hashes(prev_token, get_neighbor(tokens.hashes, -2))
    prev_token_context = combine_hashes(
        combine_hashes(get_neighbor(cue, -1), get_neighbor(class_masks, -1)),
        is_lower_case,
    )
    templates = [
        class_feature,
        word_shape,
        combine_hashes(class_feature, has_lower_case_mention[groups]),
        cue,
        combine_hashes(cue, class_feature),
        combine_hashes(prev_token, prev_separators),
        prev_bigram,
        combine_hashes(prev_bigram, class_feature),
        combine_hashes(prev_token_context, prev_separators),
        combine_hashes(prev_token_context, get_neighbor(tokens.hashes, -3)),
        combine_hashes(
            combine_hashes(class_feature, prev_separators),
            get_neighbor(class_masks, -1),
        ),
        combine_hashes(
            combine_hashes(class_feature, get_separator(ends)),
            get_neighbor(class_masks, 1),
        ),
        combine_hashes(tokens.hashes, is_lower_case),
    ]
    features = np.array(
        [
            combine_hashes(values, template_id)
            for template_id, values in enumerate(templates)
        ]
    )

    # Consecutive capitalised words usually form one entity. Lowercase neighbours carry no such signal and get no edge.
    is_space_separated = (starts[1:] == ends[:-1] + 1) & (
        code_points[ends[:-1]] == ord(" ")
    )
    adjacent = np.flatnonzero(
        is_space_separated & ~is_lower_case[:-1] & ~is_lower_case[1:]
    )
    chain_edges = np.array([adjacent, adjacent + 1])
    doc_offsets = texts.starts[doc_indices]
    return _Candidates(
        doc_indices,
        starts - doc_offsets,
        ends - doc_offsets,
        features,
        chain_edges,
        groups,
        is_lower_case,
    )
