"""Tests for PII detection and redaction. All names, addresses, numbers and keys are fictitious."""

from __future__ import annotations

import random
import re
from dataclasses import replace
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from crashlake.llm import jobs
from crashlake.llm.pii import (
    LEARNED_KINDS,
    find_all_spans,
    bootstrap_pii,
    find_pii,
    fit_pii,
)
from crashlake.llm.pii_examples import generate_synthetic_examples
from crashlake.llm.pii_patterns import find_pattern_spans
from crashlake.llm.skip_chain import Graph, SkipChainCrf
from crashlake.llm.text_arrays import TextArray
from tests.llm.corpus import documents, random_text
from tests.support.compare import collect_sorted


@pytest.fixture(scope="module")
def model():
    return fit_pii(
        generate_synthetic_examples(
            [
                f"{random_text(seed, 30)}. The {random_text(-seed, 30)}"
                for seed in range(100)
            ]
        )
    )


def detect_pii_values(text, model):
    return [
        (kind, text[start:end])
        for kind, start, end in find_all_spans(TextArray([text]), model)[0]
    ]


def reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        return (
            sum(
                sum(map(int, str(digit << i % 2)))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = [
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if rules[kind][1](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference_implementation():
    rng, kinds = random.Random(1), set()
    fragments = [
        "a",
        "@",
        ".",
        "_",
        "-",
        " ",
        "+",
        "(",
        "é",
        "0",
        "25",
        "256",
        "1.2",
        "4242",
        "4242 4242",
        "b.c",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=16))
        assert find_pattern_spans(text) == reference_spans(text)
        kinds |= {span.kind for span in find_pattern_spans(text)}
    assert len(kinds) == 4


def test_long_character_runs_are_scanned_in_linear_time():
    assert find_pattern_spans("1" * 500_000 + ".1.1.1 " + "a" * 500_000 + "@") == []


def test_very_long_word_does_not_inflate_synthetic_examples():
    examples = generate_synthetic_examples(["a" * 100_000 + " some words"], count=50)
    assert max(len(text) for text, _ in examples) < 5000


def test_message_passing_is_exact_on_a_tree():
    rng = np.random.default_rng(3)
    crf = SkipChainCrf(
        *(rng.normal(size=shape).astype(np.float32) for shape in ((4, 3), (3, 3), 1))
    )
    graph = Graph(
        np.array([[0, 1, 2, 3]]),
        chain=np.array([[0, 1], [1, 2]]),
        skips=np.array([[1], [3]]),
    )
    marginals = np.zeros((3, 4))
    for labels in product(range(3), repeat=4):
        score = (
            crf.emissions[range(4), labels].sum()
            + crf.transitions[labels[:2], labels[1:3]].sum()
        )
        marginals[labels, range(4)] += np.exp(
            score + crf.agreement[0] * (labels[1] == labels[3])
        )
    assert crf.infer(graph).tokens == pytest.approx(
        marginals / marginals.sum(axis=0), abs=1e-4
    )


def test_skip_edge_propagates_label_to_distant_mention(model):
    text = (
        f"we met Dr. Okoro and {random_text(1, 50_000)} and then Okoro wrote to Lisbon"
    )
    assert detect_pii_values(text, model) == [("name", "Okoro")] * 2
    assert detect_pii_values(text.partition("and")[2], model) == []
    model_without_skips = replace(
        model, crf=replace(model.crf, agreement=np.zeros(1, np.float32))
    )
    assert detect_pii_values(text, model_without_skips) == [("name", "Okoro")]


@pytest.mark.parametrize("repeats", [50, 2000])
@pytest.mark.parametrize(
    ("kind", "cue", "value"),
    [
        ("name", "Dr.", "Okoro"),
        ("secret", "password:", "9f86d081884c7d659a2f"),
        ("number", "SSN", "123-45-6789"),
    ],
)
def test_single_context_cue_labels_every_mention(model, kind, cue, value, repeats):
    uncued_mentions = [
        f"{random_text(i, 5)} {value} {random_text(-i, 5)}" for i in range(repeats)
    ]
    assert detect_pii_values(" ".join(uncued_mentions), model) == []
    for position in (0, repeats // 2, repeats):
        text = " ".join(
            [
                *uncued_mentions[:position],
                f"we saw {cue} {value} there",
                *uncued_mentions[position:],
            ]
        )
        assert detect_pii_values(text, model) == [(kind, value)] * (repeats + 1)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("password is swordfish", [("secret", "swordfish")]),
        ("my name is anna", [("name", "anna")]),
        (
            "we met Dr. Okoro and then okoro wrote",
            [("name", "Okoro"), ("name", "okoro")],
        ),
        ("my name is anna." + " and then anna wrote" * 50, [("name", "anna")] * 51),
    ],
    ids=["secret", "name", "repeat", "many repeats"],
)
def test_detects_lowercase_pii(model, text, expected):
    assert detect_pii_values(text, model) == expected


def test_common_words_are_not_flagged(model):
    assert detect_pii_values("then anna and okoro ate swordfish", model) == []
    passage = random_text(1, 30)
    for word in passage.split()[:10]:
        assert detect_pii_values(f"call {word}, {passage}", model) == []
        assert detect_pii_values(f"we met Dr. {word.title()}, {passage}", model) == [
            ("name", word.title())
        ]


def test_messages_propagate_to_end_of_long_chain():
    emissions = np.float32([[0, 0], [0, 9]])
    transitions = np.float32([[0, -12], [-12, 0]])
    tokens = np.arange(300)
    graph = Graph(
        np.array([tokens == 0], int),
        np.array([tokens[:-1], tokens[1:]]),
        np.zeros((2, 0), int),
    )
    assert (
        SkipChainCrf(emissions, transitions, np.zeros(1, np.float32))
        .infer(graph)
        .tokens[1]
        .min()
        > 0.99
    )


def test_message_passing_terminates_on_cycle_with_conflicting_constraints():
    crf = SkipChainCrf(
        np.float32([[0, 0], [0, 1]]), np.float32([[-20, 0], [0, -20]]), np.float32([20])
    )
    graph = Graph(
        np.array([[1, 0]]), chain=np.array([[0], [1]]), skips=np.array([[0], [1]])
    )
    assert crf.infer(graph).tokens.sum(axis=0) == pytest.approx(1)


def test_precision_and_recall_on_held_out_examples(model):
    examples = generate_synthetic_examples(
        [random_text(seed, 60) for seed in range(200, 220)], count=300, seed=9
    )
    detected_spans = find_all_spans(TextArray([text for text, _ in examples]), model)
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    predicted = {
        (i, span)
        for i, spans in enumerate(detected_spans)
        for span in spans
        if span.kind in LEARNED_KINDS
    }
    assert len(expected & predicted) > 0.9 * max(len(expected), len(predicted))


def test_detects_and_redacts_pii_in_edge_case_rows(spark, model):
    pii_text = '😀 Mrs. Anna Berg, Berg@mail.example, token = "9f86d081884c7d659a2f", +1 4242 4242 4242'
    rows = [(1, None), (2, ""), (3, "10.0.0.1"), (3, "10.0.0.1"), (None, pii_text)]
    assert collect_sorted(
        find_pii(documents(spark, rows), model, redact=True).select(
            "doc_id", "text", "spans.start"
        )
    ) == [
        (None, '😀 Mrs. [NAME], [EMAIL], token = "[SECRET]", [PHONE]', (7, 18, 46, 69)),
        (1, "", ()),
        (2, "", ()),
        (3, "[IP]", (0,)),
        (3, "[IP]", (0,)),
    ]
    empty_df = documents(spark, [])
    assert find_pii(empty_df, bootstrap_pii(empty_df)).isEmpty()
    assert detect_pii_values("Dr. Okoro", fit_pii([])) == []


def test_job_keeps_all_pattern_spans_and_does_not_flag_clean_documents(
    spark, small_sample
):
    texts = dict(
        spark.read.parquet(f"{small_sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    for row in jobs.personal_data(spark, small_sample).collect():
        text = texts.pop(row.doc_id)
        expected_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        ]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("secret")
        ] == expected_spans
        assert row.spans.count("secret") >= text.count('token = "')
    assert not texts
