"""Regex detection of PII in standard formats, and the validation rules applied to every detected span."""

import ipaddress
from collections.abc import Iterable
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone")
SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"

# Matches start only at the beginning of a character run or at the end of the previous match, and possessive quantifiers
# avoid needless backtracking. This finds the same spans as naive patterns, but in linear time on long alphanumeric runs.
_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Every match of a kind contains one of these characters, and checking for them is much faster than running the regex.
_PREFILTER_CHARS = {
    "email": "@",
    "ip": "0123456789",
    "card": "0123456789",
    "phone": "+",
}

_OBFUSCATED_AT = regex.compile(r"(?i) ?[\[({]at[\])}] ?| @ ")
_OBFUSCATED_DOT = regex.compile(r"(?i) ?[\[({](?:dot|\.)[\])}] ?")
_GROUPED_AMOUNT = regex.compile(r"[1-9][0-9, ]*")


class Span(NamedTuple):
    """A range of code points with an exclusive end."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation. Invalid matches are not rescanned."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if any(map(text.__contains__, _PREFILTER_CHARS[kind]))
        for match in pattern.finditer(text)
        if _is_valid_match(kind, match[0])
    ]


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind in ``KINDS`` order, with unknown kinds last."""
    return sorted(
        spans, key=lambda span: (span.start, (*KINDS, span.kind).index(span.kind))
    )


def is_plausible(kind: str, candidate: str) -> bool:
    """Validate a PII candidate in any format, since a neural network cannot count digits or verify checksums."""
    normalized = _OBFUSCATED_DOT.sub(".", _OBFUSCATED_AT.sub("@", candidate))
    if kind == "ip" and ":" in normalized:
        return _is_ipv6_host_address(normalized)
    if kind in ("email", "ip"):
        return bool(_PATTERNS[kind].fullmatch(normalized)) and _is_valid_match(
            kind, normalized
        )
    if kind == "phone" and (
        _GROUPED_AMOUNT.fullmatch(candidate) or _PATTERNS["ip"].fullmatch(candidate)
    ):
        return False
    if kind in ("card", "phone"):
        return not any(map(str.isalpha, candidate)) and _is_valid_match(kind, candidate)
    return True


def _is_valid_match(kind: str, candidate: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in candidate.split(".")
        )
    digits = [int(character) for character in candidate if "0" <= character <= "9"]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return 12 <= len(digits) <= 19 and _luhn_sum(digits) % 10 == 0


def _luhn_sum(digits: list[int]) -> int:
    return sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )


def _is_ipv6_host_address(candidate: str) -> bool:
    """Check for a non-reserved IPv6 address. Reserved ones such as ``a::b`` are more likely to be source code."""
    try:
        return not ipaddress.IPv6Address(candidate).is_reserved
    except ValueError:
        return False
