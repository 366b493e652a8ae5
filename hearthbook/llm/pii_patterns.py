"""Regex-based detection and validation of PII: email addresses, IP addresses, card numbers and phone numbers."""

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A PII span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip_address(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


# Each kind maps to (prefilter characters, pattern, validator). Every match contains a prefilter character.
# A match that fails after (*SKIP) would fail from any later start in the same run, so skipping
# those starts does not change the result and keeps the search linear on very long runs.
_PATTERNS_BY_KIND = {
    "email": (
        "@",
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (
        "0123456789",
        regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"),
        _is_ip_address,
    ),
    "card": ("0123456789", regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": ("+", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}

PATTERN_KINDS = tuple(_PATTERNS_BY_KIND)


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _PATTERNS_BY_KIND.items()
        if any(char in text for char in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
