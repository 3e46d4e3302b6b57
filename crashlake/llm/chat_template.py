"""Compile chat templates into Python closures and reversibly escape their control tokens."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from operator import attrgetter

from crashlake.llm.chat_syntax import (
    OPERATIONS,
    Body,
    Conditional,
    Constant,
    Expression,
    Generation,
    Loop,
    Operation,
    Output,
    Statement,
    TemplateError,
    Variable,
    fold,
    parse,
)


class ControlTokenEscaper:
    r"""Escapes control tokens in message text: the n-th token becomes ``\n;`` and backslashes are doubled."""

    def __init__(self, *control_tokens: str) -> None:
        if any(
            not token or "\\" in token or token[0] in "0123456789;"
            for token in control_tokens
        ):
            raise TemplateError(
                "A control string must not be empty, hold a backslash, or begin with a digit or ';'"
            )
        self._codes = {
            "\\": "\\\\",
            **{token: f"\\{index};" for index, token in enumerate(control_tokens)},
        }
        self._originals = {code: original for original, code in self._codes.items()}
        self._special = re.compile("|".join(map(re.escape, self._codes)))
        self._coded = re.compile("|".join(map(re.escape, self._originals)))

    def escape(self, text: str) -> str:
        """Replace control tokens and backslashes with escape sequences."""
        return self._special.sub(lambda match: self._codes[match[0]], text)

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return self._coded.sub(lambda match: self._originals[match[0]], text)


@dataclass(frozen=True)
class Message:
    """A single turn, with its zero-based ``index`` in a conversation of ``count`` turns."""

    role: str
    text: str
    index: int
    count: int


class RenderBuffer:
    """Accumulates rendered text and its loss mask spans, given as end-exclusive code point offsets."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.loss_spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        """Append text."""
        self.pieces.append(text)
        self.length += len(text)


Renderer = Callable[[Message, RenderBuffer], None]
Evaluator = Callable[[Message], object]

_MESSAGE_FIELDS = {
    "role": attrgetter("role"),
    "text": attrgetter("text"),
    "content": attrgetter("text"),
}
_LOOP_FIELDS = {
    "loop.index0": attrgetter("index"),
    "loop.index": lambda message: message.index + 1,
    "loop.length": attrgetter("count"),
    "loop.first": lambda message: message.index == 0,
    "loop.last": lambda message: message.index == message.count - 1,
}


def compile_template(
    source: str,
    escaper: ControlTokenEscaper = ControlTokenEscaper(),
    **constants: str | int | bool,
) -> Renderer:
    """Compile a template into a function that renders one message at a time.

    Content before the loop is rendered with the first message, and content after the loop with the last.

    The template must have exactly one loop over ``messages``, at the top level, so that separate tasks can render
    different parts of a conversation. ``constants``, such as ``bos_token`` or ``add_generation_prompt``, are folded
    at compile time. The ``escape`` filter uses ``escaper``. Unknown names raise ``TemplateError``.
    """
    operations = {**OPERATIONS, "escape": lambda value: escaper.escape(str(value))}
    tree = fold(parse(source), constants, operations)
    loop_indices = [
        index for index, statement in enumerate(tree) if isinstance(statement, Loop)
    ]
    if len(loop_indices) != 1:
        raise TemplateError(
            "A template needs exactly one loop over messages, at its top level"
        )
    loop = tree[loop_indices[0]]
    scope = _LOOP_FIELDS | {
        f"{loop.variable}.{name}": getter for name, getter in _MESSAGE_FIELDS.items()
    }
    outer_compiler = _Compiler({}, operations)
    loop_compiler = _Compiler(scope, operations)
    render_prefix = outer_compiler.body(tree[: loop_indices[0]])
    render_turn = loop_compiler.body(loop.body)
    render_suffix = outer_compiler.body(tree[loop_indices[0] + 1 :])

    def render(message: Message, buffer: RenderBuffer) -> None:
        if message.index == 0:
            render_prefix(message, buffer)
        render_turn(message, buffer)
        if message.index == message.count - 1:
            render_suffix(message, buffer)

    return render


@dataclass(frozen=True)
class _Compiler:
    """Compiles each syntax tree node into a closure to avoid tree traversal and name lookups at render time."""

    scope: Mapping[str, Evaluator]
    operations: Mapping[str, Callable]

    def body(self, statements: Body) -> Renderer:
        renderers = [self.statement(statement) for statement in statements]

        def render_body(message: Message, buffer: RenderBuffer) -> None:
            for render in renderers:
                render(message, buffer)

        return renderers[0] if len(renderers) == 1 else render_body

    def statement(self, statement: Statement) -> Renderer:
        match statement:
            case Output(expression):
                evaluate = self.expression(expression)
                return lambda message, buffer: buffer.write(str(evaluate(message)))
            case Conditional(condition, body, else_body):
                predicate = self.expression(condition)
                render_if = self.body(body)
                render_else = self.body(else_body)
                return lambda message, buffer: (
                    render_if if predicate(message) else render_else
                )(message, buffer)
            case Generation(body):
                return self.masked(self.body(body))
        raise TemplateError("The loop over messages cannot be nested")

    def expression(self, expression: Expression) -> Evaluator:
        match expression:
            case Constant(value):
                return lambda _: value
            case Operation(name, (operand,)):
                op, eval_operand = self.operations[name], self.expression(operand)
                return lambda message: op(eval_operand(message))
            case Operation(name, (left, right)):
                op, eval_left, eval_right = (
                    self.operations[name],
                    self.expression(left),
                    self.expression(right),
                )
                return lambda message: op(eval_left(message), eval_right(message))
            case Variable(name) if name in self.scope:
                return self.scope[name]
        raise TemplateError(f"{expression.name!r} is not available here")

    @staticmethod
    def masked(render_body: Renderer) -> Renderer:
        def render_with_loss_span(message: Message, buffer: RenderBuffer) -> None:
            start = buffer.length
            n_previous_spans = len(buffer.loss_spans)
            render_body(message, buffer)
            buffer.loss_spans[n_previous_spans:] = [(start, buffer.length)]

        return render_with_loss_span
