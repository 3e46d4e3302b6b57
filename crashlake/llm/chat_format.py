"""Format conversations for training with a compiled template, and audit the output by parsing it back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crashlake.llm.chat_template import (
    ControlTokenEscaper,
    Message,
    Renderer,
    RenderBuffer,
    compile_template,
)
from crashlake.llm.documents import sanitised_text
from crashlake.session import materialize

TURN_ESCAPING = ControlTokenEscaper("<turn>", "<text>", "</turn>")
TURN_TEMPLATE = r"""
{%- for message in messages -%}
    <turn>{{ message.role | escape }}<text>
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.text | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.text | escape }}
    {%- endif -%}
    </turn>{{ '\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}<turn>assistant<text>{% endif -%}
"""

_TURN_PATTERN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)
_MAX_BATCH_ROWS = 1000
_MAX_BATCH_CHARS = 1 << 22

_PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "complete": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_AUDIT_OR_PARSED_SCHEMA = pa.schema(
    [
        *_AUDIT_SCHEMA,
        ("first_turn", pa.int64()),
        ("text", pa.string()),
        ("loss_text", pa.string()),
    ]
)


def compile_turn_template(add_generation_prompt: bool = False) -> Renderer:
    """Compile the default template, which delimits each turn and includes only assistant text in the loss mask."""
    return compile_template(
        TURN_TEMPLATE, TURN_ESCAPING, add_generation_prompt=add_generation_prompt
    )


def format_conversations(
    turns_df: DataFrame, template: Renderer | None = None, turns_per_part: int = 256
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``first_turn``, ``complete``, ``text`` and ``loss_spans`` (``start``, ``end``). Most
    conversations produce a single ``complete`` row. If turn numbers reach ``turns_per_part``, the conversation is
    split into parts across tasks; concatenate them in ascending ``first_turn`` order to get the full text.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows are kept as separate turns. A null
    role or text is treated as empty, and long text is not truncated. Rows with a null ID form a single conversation.
    Empty input produces empty output.
    """
    render = template or compile_turn_template()
    conv_id = col("conv_id").cast("long")
    chunk_number = expr(f"turn DIV {turns_per_part}")
    chunked_df = turns_df.select(
        struct(conv_id.alias("conv_id"), chunk_number.alias("number")).alias("stretch"),
        "turn",
        make_valid_utf8(coalesce("role", lit(""))).alias("role"),
        sanitised_text(),
    )
    conv_window = Window.partitionBy("stretch.conv_id")
    running_count = F.sum("count").over(
        conv_window.orderBy(asc_nulls_last("stretch.number"))
    )
    chunk_sizes_df = chunked_df.groupBy("stretch").count()
    offsets_df = chunk_sizes_df.select(
        "stretch",
        (running_count - col("count")).alias("earlier"),
        F.sum("count").over(conv_window).alias("total"),
    )

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, offset, total), messages in groupby(
            _iter_rows(batches), itemgetter("conv_id", "earlier", "total")
        ):
            indexed_messages = enumerate(messages, offset)
            for part_number, part in groupby(
                indexed_messages, lambda entry: (entry[0] - offset) // turns_per_part
            ):
                first_turn = offset + part_number * turns_per_part
                buffer = RenderBuffer()
                for index, row in part:
                    render(Message(row["role"], row["text"], index, total), buffer)
                yield {
                    "conv_id": conv_id,
                    "first_turn": first_turn,
                    "complete": first_turn == 0 and index == total - 1,
                    "text": "".join(buffer.pieces),
                    "loss_spans": buffer.loss_spans,
                }

    joined_df = chunked_df.repartition("stretch").join(
        offsets_df.hint("shuffle_hash"), "stretch"
    )
    sorted_df = joined_df.select(
        "stretch.conv_id", "earlier", "total", "turn", "role", "text"
    ).sortWithinPartitions("conv_id", "earlier", asc_nulls_last("turn"), "role", "text")
    return _map_in_arrow(sorted_df, render_parts, _PART_SCHEMA)


def audit_formatted(formatted_df: DataFrame) -> DataFrame:
    """Parse default-template output from ``format_conversations`` and compute checksums of the training text.

    Returns one row per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (over the unescaped roles and texts,
    each followed by a line feed), ``loss_chars`` and ``loss_sha256`` (over all unescaped text in the loss mask) and
    ``formatted_chars``. Each part is parsed in the task that rendered it. Only multi-part conversations are
    shuffled, because SHA-256 needs their parts in order; a single task then hashes them incrementally.
    """

    def parse_or_audit_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part in _iter_rows(batches):
            parsed = _parse_part(part)
            yield (
                _audit_conversation(part["conv_id"], [parsed])
                if part["complete"]
                else parsed
            )

    def audit_multipart(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return starmap(
            _audit_conversation, groupby(_iter_rows(batches), itemgetter("conv_id"))
        )

    parsed_df = materialize(
        _map_in_arrow(formatted_df, parse_or_audit_parts, _AUDIT_OR_PARSED_SCHEMA)
    )
    multipart_df = (
        parsed_df.dropna(subset="first_turn")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return (
        parsed_df.dropna(subset="turns_sha256")
        .select(*_AUDIT_SCHEMA.names)
        .union(_map_in_arrow(multipart_df, audit_multipart, _AUDIT_SCHEMA))
    )


def _parse_part(part: dict) -> dict:
    text = part["text"]
    unescape = TURN_ESCAPING.unescape
    turns = [
        f"{unescape(role)}\n{unescape(content)}\n"
        for role, content in _TURN_PATTERN.findall(text)
    ]
    return {
        "conv_id": part["conv_id"],
        "first_turn": part["first_turn"],
        "n_turns": len(turns),
        "formatted_chars": len(text),
        "text": "".join(turns),
        "loss_text": "".join(
            unescape(text[span["start"] : span["end"]]) for span in part["loss_spans"]
        ),
    }


def _audit_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["text"].encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss_text"])
        formatted_chars += part["formatted_chars"]
    audit_values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_AUDIT_SCHEMA.names, audit_values, strict=True))


def _map_in_arrow(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: _batches(func(batches), schema), from_arrow_schema(schema)
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _MAX_BATCH_ROWS):
            yield from batch.slice(offset, _MAX_BATCH_ROWS).to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, n_chars = [], 0
    for row in rows:
        buffer.append(row)
        n_chars += len(row.get("text", ""))
        if len(buffer) == _MAX_BATCH_ROWS or n_chars >= _MAX_BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
