"""Regex patterns and validators for detecting fixed-format PII."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

from cobuy.llm.tagger import Span

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# A match that fails at the start of one of these runs fails at every offset within it. Skip the
# whole run to avoid quadratic scan time.
_LEADING_RUNS = {"email": r"[A-Za-z0-9._%+-]+", "ip": r"[0-9]+"}

_MIN_VALUE_LENGTH = 7

_SCANNERS = {
    kind: re.compile(f"({pattern})|{_LEADING_RUNS.get(kind, '(?!)')}")
    for kind, pattern in PATTERNS.items()
}


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of ten for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(doubled)


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's ``(kind, start, end)`` spans, sorted by kind and then by start.

    Offsets are in code points, and kinds are indexed in ``PATTERNS`` order. Each pattern yields its
    leftmost non-overlapping matches, excluding those that fail validation.
    """
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind_index, (kind, pattern) in enumerate(PATTERNS.items()):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            spans[row] += [
                (kind_index, *span) for span in _scan(kind, texts[row].as_py())
            ]
    return spans


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a PII candidate passes the validation rules that the model cannot learn."""
    if kind == "ip" and not re.fullmatch(PATTERNS[kind], value):
        return value.count(":") >= 3
    return len(value) >= _MIN_VALUE_LENGTH and _CHECKS.get(kind, bool)(value)


def _scan(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Yield valid match spans. Matches never cross lines, so skip lines without a digit or "@"."""
    start = 0
    for line in text.split("\n"):
        if "@" in line if kind == "email" else re.search("[0-9]", line):
            for match in _SCANNERS[kind].finditer(text, start, start + len(line)):
                if match[1] and _CHECKS[kind](match[1]):
                    yield match.span()
        start += len(line) + 1


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0").rjust(3, "0") for octet in value.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


_CHECKS: dict[str, Callable[[str], bool]] = {
    "email": bool,
    "ip": _is_ip_address,
    "card": _is_card_number,
    "phone": lambda value: 9 <= len(_extract_digits(value)) <= 15,
}
