"""Regex-based detection of structured PII: email and IP addresses, payment cards and international phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


# In the email and IP patterns, the suffix group is optional so that a prefix without it is consumed once instead of
# being rescanned from each character. This finds the same leftmost matches in linear time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each kind that pass validation, sorted by start and then kind.

    Matches that fail validation are dropped without being rescanned. Spans of different kinds may overlap.
    """
    matches_by_kind = {}
    if "@" in text:
        matches_by_kind["email"] = [
            match for match in _EMAIL.finditer(text) if match[1]
        ]
    if any(digit in text for digit in "0123456789"):
        matches_by_kind["ip"] = [
            match
            for match in _IP.finditer(text)
            if match[1] and all(map(_is_octet, match[0].split(".")))
        ]
        matches_by_kind["card"] = [
            match
            for match in _CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ]
        matches_by_kind["phone"] = [
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ]
    spans = [
        Span(kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span.start)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_octet(part: str) -> bool:
    significant_digits = part.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _is_card(digits: list[int]) -> bool:
    luhn_doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0
