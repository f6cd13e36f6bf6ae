"""Extract format and context features for candidate spans."""

from __future__ import annotations

import ipaddress
import re

from caregrade.llm.pii.candidates import (
    KINDS,
    Candidate,
    extract_digits,
    iban_remainder,
    is_ipv4,
    passes_luhn,
)

# Context keywords that indicate each PII kind, in English, German, French and Spanish.
PII_CUES = {
    "email": ("email", "mail", "contact", "write", "kontakt", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "login", "adresse", "dirección"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": (
        "token",
        "key",
        "secret",
        "password",
        "bearer",
        "apikey",
        "passwort",
        "clave",
    ),
}

# Context keywords that indicate non-PII numbers and codes.
NON_PII_CUES = {
    "reference": (
        "order",
        "invoice",
        "tracking",
        "serial",
        "part",
        "sku",
        "ticket",
        "isbn",
    ),
    "measure": (
        "total",
        "population",
        "bytes",
        "timestamp",
        "distance",
        "views",
        "years",
    ),
    "software": (
        "commit",
        "sha",
        "checksum",
        "hash",
        "version",
        "build",
        "uuid",
        "install",
    ),
}

_CUE_SETS = [frozenset(words) for words in (*PII_CUES.values(), *NON_PII_CUES.values())]
_CONTEXT_CHARS = 40
_WORDS_BEFORE = 3
_CARD_DIGITS = 16
_WORD_PATTERN = re.compile(r"[^\W_]+")


def extract_features(text: str, candidate: Candidate) -> list[float]:
    """Return the feature vector for a candidate."""
    kind, start, end, validated = candidate
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + _CONTEXT_CHARS]
    features = (
        *(kind == other for other in KINDS),
        validated,
        _has_valid_structure(kind, text[start:end]),
        *_format_features(text[start:end]),
        *_context_features(kind, before, after),
    )
    return list(map(float, features))


def _has_valid_structure(kind: str, span: str) -> bool:
    """Return whether a span is structurally valid for its kind, regardless of formatting.

    The feature has the same meaning for every kind, which helps the model generalize across
    formats.
    """
    if kind == "email":
        return bool(re.search(r"(?:@|\bat\b).*(?:\.|\bdot\b)", span, re.IGNORECASE))
    if kind == "ip":
        try:
            ipaddress.ip_address(span.replace("[.]", "."))
        except ValueError:
            return False
        return True
    if kind == "iban":
        return iban_remainder(span) == 1
    return kind != "secret" and (not span.isdigit() or len(span) == _CARD_DIGITS)


def _format_features(span: str) -> list[float]:
    digits = extract_digits(span)
    groups = _WORD_PATTERN.findall(span)
    return [
        len(span),
        len(digits),
        len(digits) / len(span),
        len(set(span)) / len(span),
        len(groups),
        max(map(len, groups), default=0),
        *(span.count(char) for char in " .-:(+@"),
        span[-1].isalpha(),
        passes_luhn(digits),
        iban_remainder(span) == 1,
        is_ipv4(span.replace("[.]", ".")),
        all(re.fullmatch("(19|20)[0-9]{2}", group) for group in groups),
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    leading = _WORD_PATTERN.findall(before.lower())[-_WORDS_BEFORE:]
    trailing = _WORD_PATTERN.findall(after.lower())[:1]
    return [
        # Whether the span is only part of a longer number or code.
        bool(re.search(r"(?:[^\W_]|[0-9][.,:-]|[+(])\Z", before)),
        bool(re.match(r"[^\W_]|[.,:-][0-9]", after)),
        bool(re.search(r"\+[0-9]{1,3}[ .-]\Z", before)),
        bool(re.search(r"[=:] ?[\"']?\Z", before)),
        not set(PII_CUES[kind]).isdisjoint(leading),
        any(word in cues for word in leading[-2:] for cues in NON_PII_CUES.values()),
        not set(NON_PII_CUES["measure"]).isdisjoint(trailing),
        *(not cues.isdisjoint(leading) for cues in _CUE_SETS),
    ]
