"""Serialize, parse and validate WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_FIELD_NAME_PATTERN = re.compile(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+")
# Fields required exactly once in every record, and the pattern each must match.
_REQUIRED_FIELD_PATTERNS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<[A-Za-z][A-Za-z0-9+.-]*:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_TYPES_REQUIRING_TARGET_URI = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """A parsed record: headers keyed by lowercase name, and the payload after any HTTP header."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes
    payload_digest: str | None


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete record, omitting header fields whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header_bytes = "\r\n".join((_VERSIONS[-1], *lines)).encode()
    return b"".join((header_bytes, _BLANK_LINE, block, _BLANK_LINE))


def parse_record(data: bytes) -> Record:
    """Parse bytes containing exactly one record, validating its header, length and digests.

    ``payload_digest`` is the declared digest, hex-encoded, if its algorithm is supported.
    """
    header_bytes, separator, body = data.partition(_BLANK_LINE)
    version, headers = _parse_header(header_bytes, strict=True)
    if not separator or version not in _VERSIONS:
        raise ArchiveError("no WARC 1.0 or 1.1 header")
    _check_fields(headers)
    if len(body) != int(headers["content-length"]) + len(_BLANK_LINE):
        raise ArchiveError(
            f"Content-Length {headers['content-length']} does not fit the frame"
        )
    if not body.endswith(_BLANK_LINE):
        raise ArchiveError("the record does not end with two line breaks")

    payload = block = body[: -len(_BLANK_LINE)]
    http_headers = {}
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_header_bytes, _, payload = block.partition(_BLANK_LINE)
        _, http_headers = _parse_header(http_header_bytes, strict=False)

    _check_digest(headers, "warc-block-digest", block)
    # Revisit, truncated and segmented records lack the full payload, so its digest is unverifiable.
    is_partial = headers["warc-type"] == "revisit" or not headers.keys().isdisjoint(
        ("warc-truncated", "warc-segment-number")
    )
    digest = _check_digest(
        headers, "warc-payload-digest", None if is_partial else payload
    )
    return Record(headers, http_headers, payload, digest)


def _parse_header(header_bytes: bytes, strict: bool) -> tuple[str, dict[str, str]]:
    """Return the start line and fields, unfolding continuation lines and joining repeated fields."""
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon and _FIELD_NAME_PATTERN.fullmatch(name):
            name, value = name.lower(), value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        elif strict:
            raise ArchiveError(f"malformed header line {line[:80]!r}")
    return start_line, fields


def _check_fields(headers: dict[str, str]) -> None:
    for name, pattern in _REQUIRED_FIELD_PATTERNS.items():
        if not pattern.fullmatch(headers.get(name, "")):
            raise ArchiveError(f"{name} is missing, repeated or malformed")
    if headers["warc-type"] in _TYPES_REQUIRING_TARGET_URI and not headers.get(
        "warc-target-uri"
    ):
        raise ArchiveError("warc-target-uri is missing")
    if headers["warc-type"] == "revisit" and not headers.get("warc-profile"):
        raise ArchiveError("warc-profile is missing")


def _check_digest(
    headers: dict[str, str], field: str, content: bytes | None
) -> str | None:
    algorithm, _, encoded = headers.get(field, "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, content or b"").digest()
    try:
        if len(encoded) == 2 * len(actual) and not encoded.endswith("="):
            declared = bytes.fromhex(encoded)
        else:
            declared = base64.b32decode(
                encoded + "=" * (-len(encoded) % 8), casefold=True
            )
    except ValueError:
        raise ArchiveError(f"{field} is malformed") from None
    if len(declared) != len(actual) or (content is not None and declared != actual):
        raise ArchiveError(f"{field} does not match the content")
    return declared.hex()
