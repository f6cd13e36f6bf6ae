"""Generate candidate spans that may contain PII.

Strict patterns accept only matches that pass format validation, and their spans are always
redacted. Loose patterns favour recall and may overlap; their spans are scored by a classifier.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

# Every candidate contains a digit, an at sign or a spelled-out dot, and lies within one line.
PREFILTER_PATTERN = r"[0-9@]|[ (\[](?:dot|DOT)[ )\]]"


class Candidate(NamedTuple):
    """A span in code points, end exclusive; ``validated`` if it passed strict validation."""

    kind: str
    start: int
    end: int
    validated: bool


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(text: str) -> int:
    """Return the IBAN mod-97 checksum, which is 1 for a valid IBAN."""
    characters = re.sub("[^0-9A-Za-z]", "", text)
    remainder = 0
    for value in (int(character, 36) for character in characters[4:] + characters[:4]):
        remainder = (remainder * (10 if value < 10 else 100) + value) % 97
    return remainder


def is_ipv4(text: str) -> bool:
    """Return whether ``text`` is four dot-separated octets, each at most 255."""
    octets = [octet.lstrip("0") or octet[:1] for octet in text.split(".")]
    return len(octets) == 4 and all(
        re.fullmatch("[0-9]{1,3}", octet) and int(octet) <= 255 for octet in octets
    )


def _is_card(text: str) -> bool:
    return 13 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def _compile_run_anchored(char_class: str, suffix: str) -> regex.Pattern:
    """Compile ``[char_class]+suffix``, anchored so a failed run is not retried at every offset."""
    return regex.compile(rf"(?:\G|(?<![{char_class}]))[{char_class}]++{suffix}")


_STRICT_PATTERNS: tuple[tuple[str, regex.Pattern, Callable[[str], bool]], ...] = (
    (
        "email",
        _compile_run_anchored("A-Za-z0-9._%+-", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    ("ip", _compile_run_anchored("0-9", r"(?:\.[0-9]++){3}"), is_ipv4),
    ("card", regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    ("phone", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
)

_AT_PATTERN = r"(?:@| ?[(\[](?:at|AT)[)\]] ?| (?:at|AT) )"
_DOT_PATTERN = r"(?: ?[(\[](?:dot|DOT)[)\]] ?| (?:dot|DOT) )"
_CANDIDATE_PATTERNS = tuple(
    (kind, regex.compile(pattern))
    for kind, pattern in (
        ("email", r"(?<![\w.%+-])[\w.%+-]{1,64}+@[\w-]{1,63}(?:\.[\w-]{1,63}){0,6}"),
        (
            "email",
            rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT_PATTERN}[\w.-]{{1,63}}(?:{_DOT_PATTERN}\w{{2,24}}){{1,3}}",
        ),
        ("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
        (
            "ip",
            r"(?<![\w:])(?=[A-Fa-f:]{0,38}[0-9])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b",
        ),
        ("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
        (
            "card",
            r"(?<![0-9])[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1|[0-9]{6}\1[0-9])[0-9]{4}\b",
        ),
        (
            "phone",
            r"(?<![\w(])(?:\+?[0-9]{1,3}[ .-])?\([0-9]{2,4}\) ?[0-9]{3,4}[ .-]?[0-9]{4}\b",
        ),
        (
            "phone",
            r"(?<!\w)(?:\+?[0-9]{1,3}[ .-])?[0-9]{3}([ .-]?)[0-9]{3}\1[0-9]{4}\b",
        ),
        ("phone", r"(?<!\w)0[0-9](?:[ .][0-9]{2}){4}\b"),
        ("phone", r"(?<!\w)0[0-9]{2,4}[ /-](?:[0-9]{6,8}|[0-9]{3,4} [0-9]{4})\b"),
        ("ssn", r"(?<!\w)[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}\b"),
        ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"),
        (
            "secret",
            r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
        ),
    )
)
_PREFILTER_PATTERN = re.compile(PREFILTER_PATTERN)


def find_candidates(text: str) -> list[Candidate]:
    """Return the deduplicated candidate spans in the full text."""
    spans: dict[tuple[str, int, int], bool] = {}
    for offset, line in _prefilter_lines(text):
        for kind, pattern in _CANDIDATE_PATTERNS:
            for match in pattern.finditer(line, overlapped=True):
                spans[kind, offset + match.start(), offset + match.end()] = False
        for kind, pattern, is_valid in _STRICT_PATTERNS:
            for match in pattern.finditer(line):
                if is_valid(match[0]):
                    spans[kind, offset + match.start(), offset + match.end()] = True
    return [Candidate(*span, validated) for span, validated in spans.items()]


def _prefilter_lines(text: str) -> Iterator[tuple[int, str]]:
    offset = 0
    for line in text.split("\n"):
        if _PREFILTER_PATTERN.search(line):
            yield offset, line
        offset += len(line) + 1
