"""Tests for chat templates and formatting. All conversations are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from crashlake.llm.chat_format import (
    TURN_ESCAPING,
    audit_formatted,
    format_conversations,
    compile_turn_template,
)
from crashlake.llm.chat_syntax import (
    OPERATIONS,
    Constant,
    Loop,
    Output,
    TemplateError,
    Variable,
    fold,
    parse,
)
from crashlake.llm.chat_template import Message, RenderBuffer, compile_template
from crashlake.session import create_small_dataframe
from tests.support.compare import sort_rows, collect_sorted

EDGE_CASE_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "\\",
    "\\0;",
    "<",
    "turn>",
    "\n",
    "😀",
    "{{ x }}",
    "1;",
]


def render_with_loss_texts(template, *turns):
    buffer = RenderBuffer()
    for index, (role, text) in enumerate(turns):
        template(Message(role, text, index, len(turns)), buffer)
    text = "".join(buffer.pieces)
    return text, [text[start:end] for start, end in buffer.loss_spans]


def conversations(spark, rows):
    turns_df = create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        dict.fromkeys(("stretch", "count", "total", "complete"), lit("mine"))
    )


def expected_audit(conv_id, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_template_renders_branches_filters_and_generation_markers():
    source = """{{ bos }}{# a comment #}
        {%- for m in messages -%}
            {% if m.role == 'system' and loop.first %}[{{ m.content | trim | upper }}]
            {%- elif not m.role in 'user,tool' %}{% generation %}{{ m.text ~ eos }}{% endgeneration %}
            {%- else %}{{ (loop.index0 + 2) % 3 }}/{{ loop.length }} {{ '}}' }} {% endif %}
        {%- endfor %}{% if add_generation_prompt %}>{% endif %}"""
    template = compile_template(
        source, bos="<s>", eos="</s>", add_generation_prompt=True
    )
    turns = ("system", " be brief "), ("user", "hi"), ("assistant", "hello")
    assert render_with_loss_texts(template, *turns) == (
        "<s>[BE BRIEF]0/3 }} hello</s>>",
        ["hello</s>"],
    )


def test_constants_are_folded_and_dead_branches_removed():
    source = "{{ bos | upper }}-{% if 1 + 1 == 2 %}a{% else %}{{ x }}{% endif %}"
    source += "{% for m in messages %}{{ off or m.text }}{% if off and m.text %}never{% endif %}{% endfor %}"
    folded = fold(parse(source), {"bos": "<s>", "off": False}, OPERATIONS)
    assert folded == (
        Output(Constant("<S>-a")),
        Loop("m", (Output(Variable("m.text")),)),
    )


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.text.__class__ }}",
        "{{ m.__dict__ }}",
        "{{ open('secrets') }}",
        "{{ m.text | eval }}",
        "{{ m['text'] }}",
        "{% include 'other' %}",
        "{% if m.text %}",
        "{{ m.text",
        "{{ (m.text }}",
        "{% for n in messages %}{% endfor %}",
    ],
)
def test_rejects_sandbox_escapes_and_malformed_templates(body):
    with pytest.raises(TemplateError):
        compile_template("{% for m in messages %}" + body + "{% endfor %}")


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=6))
        escaped = TURN_ESCAPING.escape(text)
        assert TURN_ESCAPING.unescape(escaped) == text
        assert not any(control in escaped for control in EDGE_CASE_FRAGMENTS[:3])


def test_default_template_adds_generation_prompt():
    assert render_with_loss_texts(
        compile_turn_template(add_generation_prompt=True), ("user", "a</turn>")
    ) == (
        "<turn>user<text>a\\2;</turn>\n<turn>assistant<text>",
        [],
    )


def test_edge_case_conversations_round_trip(spark):
    edge_case_text = "".join(EDGE_CASE_FRAGMENTS)
    long_text = "word " * 400_000
    rows = [
        *[
            (1, None, "user", "last"),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, -3, None, None),
        ],
        *[
            (2, 0, edge_case_text, "x"),
            (2, 1, "assistant", edge_case_text),
            (2, 1, "assistant", edge_case_text),
            (2, 2, "assistant", ""),
        ],
        *[(None, 1, "assistant", long_text), (None, 0, "user", "go")],
    ]
    audits = audit_formatted(format_conversations(conversations(spark, rows)))
    assert collect_sorted(audits.drop("formatted_chars")) == sort_rows(
        [
            expected_audit(
                1, [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]
            ),
            expected_audit(
                2,
                [
                    (edge_case_text, "x"),
                    ("assistant", edge_case_text),
                    ("assistant", edge_case_text),
                    ("assistant", ""),
                ],
            ),
            expected_audit(None, [("user", "go"), ("assistant", long_text)]),
        ]
    )
    assert audit_formatted(format_conversations(conversations(spark, []))).isEmpty()


def test_skewed_conversation_parts_concatenate_to_full_rendering(large_scale):
    turns = [
        ("assistant" if index % 2 else "user", f"text {index:04d}")
        for index in range(1000)
    ]
    turns_df = conversations(
        large_scale, [(5, 3 * index, *turn) for index, turn in enumerate(turns)]
    )
    template = compile_template(
        "^{% for m in messages %}{{ loop.index }}{{ m.text }}{% endfor %}$"
    )
    parts = collect_sorted(
        format_conversations(turns_df, template, turns_per_part=100).select(
            "first_turn", "text"
        )
    )
    assert len(parts) == 30
    assert (
        "".join(text for _, text in parts)
        == render_with_loss_texts(template, *turns)[0]
    )
    audits = audit_formatted(format_conversations(turns_df, turns_per_part=100))
    assert collect_sorted(audits.drop("formatted_chars")) == [expected_audit(5, turns)]


def test_audit_renders_each_turn_once(spark):
    default_template = compile_turn_template()
    render_count = spark.sparkContext.accumulator(0)

    def render_and_count(message, buffer):
        render_count.add(1)
        default_template(message, buffer)

    turns_df = conversations(
        spark,
        [
            (1, 0, "user", "short"),
            *((2, turn, "assistant", "long") for turn in range(5)),
        ],
    )
    audits = audit_formatted(
        format_conversations(turns_df, render_and_count, turns_per_part=2)
    )
    assert collect_sorted(audits.select("conv_id", "n_turns", "loss_chars")) == [
        (1, 1, 0),
        (2, 5, 20),
    ]
    assert render_count.value == 6
