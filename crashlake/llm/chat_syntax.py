"""Syntax tree, parser and constant folding for the chat template language.

A template is literal text with ``{{ expression }}``, ``{% if %}`` / ``{% elif %}`` / ``{% else %}``,
``{% for name in messages %}``, ``{% generation %}`` around text that the model is trained to produce, and
``{# comments #}``. A ``-`` inside a tag's braces strips the whitespace on that side.

The language is sandboxed by construction. Expressions can only read the supplied fields and apply the ``OPERATIONS``
below; they cannot call functions or access attributes of Python objects.
"""

from __future__ import annotations

import ast
import operator
import re
from collections import deque
from collections.abc import Callable, Mapping
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported name or construct."""


@dataclass(frozen=True)
class Constant:
    """A value known at compile time."""

    value: str | int | bool


@dataclass(frozen=True)
class Variable:
    """A dotted name, such as ``message.role``."""

    name: str


@dataclass(frozen=True)
class Operation:
    """An operator or filter applied to expressions."""

    name: str
    operands: tuple[Expression, ...]


@dataclass(frozen=True)
class Output:
    """A statement that writes the value of an expression."""

    value: Expression


@dataclass(frozen=True)
class Conditional:
    """An if/else statement."""

    condition: Expression
    body: Body
    otherwise: Body


@dataclass(frozen=True)
class Loop:
    """A loop that renders its body once per message, with the message bound to ``variable``."""

    variable: str
    body: Body


@dataclass(frozen=True)
class Generation:
    """A block whose output is included in the loss mask."""

    body: Body


Expression = Constant | Variable | Operation
Statement = Output | Conditional | Loop | Generation
Body = tuple[Statement, ...]

FILTERS = {
    "trim": lambda value: str(value).strip(),
    "upper": lambda value: str(value).upper(),
    "lower": lambda value: str(value).lower(),
    "capitalize": lambda value: str(value).capitalize(),
    "length": lambda value: len(str(value)),
}
OPERATIONS = {
    "or": lambda left, right: left or right,
    "and": lambda left, right: left and right,
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    ">": operator.gt,
    "in": lambda left, right: str(left) in str(right),
    "~": lambda left, right: f"{left}{right}",
    "+": operator.add,
    "%": lambda left, right: int(left) % int(right),
    **FILTERS,
}

# Ordered from lowest to highest precedence.
_PRECEDENCE = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", ">", "in"),
    ("~", "+"),
    ("%",),
)
_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_PATTERN = re.compile(
    rf"""(\{{#.*?#\}}|\{{\{{(?:{_STRING_PATTERN}|[^'"])*?\}}\}}|\{{%(?:{_STRING_PATTERN}|[^'"])*?%\}})""",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(
    rf"{_STRING_PATTERN}|[0-9]+|[A-Za-z_][\w.]*|[=!]=|\S", re.DOTALL
)


def parse(source: str) -> Body:
    """Parse a template into a syntax tree."""
    segments = _TAG_PATTERN.split(source)
    for index in range(1, len(segments), 2):
        if segments[index][2] == "-":
            segments[index - 1] = segments[index - 1].rstrip()
        if segments[index][-3] == "-":
            segments[index + 1] = segments[index + 1].lstrip()
    if any(re.search(r"\{[{%#]", literal) for literal in segments[::2]):
        raise TemplateError("A tag is not closed")
    return _parse_body(deque(filter(None, segments)))[0]


def fold(
    body: Body,
    constants: Mapping[str, str | int | bool],
    operations: Mapping[str, Callable],
) -> Body:
    """Evaluate constant expressions, remove dead branches and merge adjacent literals."""
    folded = []
    for statement in body:
        for simplified in _fold_statement(statement, constants, operations):
            match folded[-1:], simplified:
                case [Output(Constant(previous))], Output(Constant(current)):
                    folded[-1] = Output(Constant(f"{previous}{current}"))
                case _:
                    folded.append(simplified)
    return tuple(folded)


def _fold_statement(
    statement: Statement, constants: Mapping, operations: Mapping
) -> Body:
    match statement:
        case Output(value):
            return (Output(_fold_expression(value, constants, operations)),)
        case Loop(variable, body):
            return (Loop(variable, fold(body, constants, operations)),)
        case Generation(body):
            return (Generation(fold(body, constants, operations)),)
        case Conditional(condition, body, else_body):
            condition = _fold_expression(condition, constants, operations)
            if isinstance(condition, Constant):
                return fold(
                    body if condition.value else else_body, constants, operations
                )
            return (
                Conditional(
                    condition,
                    fold(body, constants, operations),
                    fold(else_body, constants, operations),
                ),
            )


def _fold_expression(
    expression: Expression, constants: Mapping, operations: Mapping
) -> Expression:
    match expression:
        case Variable(name) if name in constants:
            return Constant(constants[name])
        case Operation(name, operands):
            if name not in operations:
                raise TemplateError(f"There is no filter {name!r}")
            operands = tuple(
                _fold_expression(operand, constants, operations) for operand in operands
            )
            if all(isinstance(operand, Constant) for operand in operands):
                return Constant(
                    operations[name](*(operand.value for operand in operands))
                )
            if name in ("and", "or") and isinstance(operands[0], Constant):
                return operands[bool(operands[0].value) == (name == "and")]
            return Operation(name, operands)
    return expression


def _parse_body(segments: deque[str], *end_keywords: str) -> tuple[Body, deque[str]]:
    """Parse up to a tag starting with one of ``end_keywords``, and return the statements and that tag's tokens."""
    statements = []
    while segments:
        segment = segments.popleft()
        if segment[:2] not in ("{{", "{%", "{#"):
            statements.append(Output(Constant(segment)))
            continue
        tokens = deque(
            _TOKEN_PATTERN.findall(segment[2:-2].removeprefix("-").removesuffix("-"))
        )
        if segment.startswith("{{"):
            statements.append(Output(_parse_full_expression(tokens)))
        elif segment.startswith("{%") and tokens and tokens[0] in end_keywords:
            return tuple(statements), tokens
        elif segment.startswith("{%"):
            statements.append(_block(tokens, segments))
    if end_keywords:
        raise TemplateError(f"Missing {{% {end_keywords[-1]} %}}")
    return tuple(statements), deque()


def _block(tokens: deque[str], segments: deque[str]) -> Statement:
    match list(tokens):
        case ["for", variable, "in", "messages"] if variable.isidentifier():
            return Loop(variable, _parse_body(segments, "endfor")[0])
        case ["generation"]:
            return Generation(_parse_body(segments, "endgeneration")[0])
        case ["if", *condition]:
            body, end_tokens = _parse_body(segments, "elif", "else", "endif")
            keyword, else_body = end_tokens.popleft(), ()
            if keyword == "elif":
                else_body = (_block(deque(["if", *end_tokens]), segments),)
            elif keyword == "else":
                else_body = _parse_body(segments, "endif")[0]
            return Conditional(
                _parse_full_expression(deque(condition)), body, else_body
            )
    raise TemplateError(f"Unexpected tag {{% {' '.join(tokens)} %}}")


def _parse_full_expression(tokens: deque[str]) -> Expression:
    expression = _parse_expression(tokens)
    if tokens:
        raise TemplateError(f"Unexpected {tokens[0]!r}")
    return expression


def _parse_expression(tokens: deque[str], level: int = 0) -> Expression:
    if level == len(_PRECEDENCE):
        return _parse_filtered_term(tokens)
    if _PRECEDENCE[level] == ("not",):
        if tokens and tokens[0] == "not":
            return Operation(tokens.popleft(), (_parse_expression(tokens, level),))
        return _parse_expression(tokens, level + 1)
    left = _parse_expression(tokens, level + 1)
    while tokens and tokens[0] in _PRECEDENCE[level]:
        left = Operation(tokens.popleft(), (left, _parse_expression(tokens, level + 1)))
    return left


def _parse_filtered_term(tokens: deque[str]) -> Expression:
    term = _parse_term(tokens)
    while len(tokens) > 1 and tokens[0] == "|":
        tokens.popleft()
        if tokens[0] in OPERATIONS.keys() - FILTERS.keys():
            raise TemplateError(f"There is no filter {tokens[0]!r}")
        term = Operation(tokens.popleft(), (term,))
    return term


def _parse_term(tokens: deque[str]) -> Expression:
    token = tokens.popleft() if tokens else "the end of a tag"
    if token == "(":
        inner = _parse_expression(tokens)
        if not tokens or tokens.popleft() != ")":
            raise TemplateError("Missing ')'")
        return inner
    if token in ("true", "false"):
        return Constant(token == "true")
    if token.isascii() and token.isdigit():
        return Constant(int(token))
    if re.fullmatch(_STRING_PATTERN, token, re.DOTALL):
        return Constant(ast.literal_eval(token.replace("\n", r"\n")))
    if all(part.isidentifier() for part in token.split(".")):
        return Variable(token)
    raise TemplateError(f"Expected a value, found {token}")
