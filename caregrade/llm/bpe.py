"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from caregrade.llm.batches import add_columns, whole_text

# Pre-tokenization pattern that the rank files were built with. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Positions that no SPLIT_PATTERN match or lookahead crosses: where whitespace begins, and where
# punctuation follows a Latin letter, a digit, a kana or a common ideograph.
_SAFE_BOUNDARY = regex.compile(
    r"\S(?=[ \t\r\n])|[0-9A-Za-zぁ-んァ-ン一-龥](?=[,.;:!?、。，])"
)
_CHUNK_CHARS = 2**15
_MAX_RANK_FILE_BYTES = 32 * 2**20
# tiktoken's regex engine overflows its stack only on very long runs of whitespace. These are the
# characters that it treats as whitespace.
_LONG_WHITESPACE = regex.compile(
    r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{256,}+"
)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a tiktoken rank file, by default from the ``TOKENIZER_DIR`` directory.

    The file is needed only on the driver. Its ranks are sent to every task, so its size is
    limited to 32 MB.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a rank file, or set TOKENIZER_DIR")
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
    if file.stat().st_size > _MAX_RANK_FILE_BYTES:
        raise ValueError(f"{file} is too large for a rank file")
    lines = (line.split() for line in file.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{file} lacks some single bytes, so it cannot encode every text"
        )
    return ranks


def encode_texts(
    documents: DataFrame, ranks: dict[bytes, int], *, chunk_chars: int = _CHUNK_CHARS
) -> DataFrame:
    """Add ``token_ids``, the tiktoken encoding of the full ``text`` without special tokens.

    Long texts are encoded in chunks of about ``chunk_chars``, split at boundaries that cannot
    change the ids. A null or empty text produces an empty array. Rows are encoded independently,
    so duplicate rows get the same ids and empty input gives empty output. An existing
    ``token_ids`` column is replaced.
    """
    _check_chunk_chars(chunk_chars)

    def init_task():
        codec = _Codec(ranks)
        return lambda texts: (
            {"token_ids": ids} for ids in codec.encode(texts, chunk_chars)
        )

    return add_columns(documents, "token_ids array<int>", init_task, whole_text("text"))


def decode_tokens(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the raw bytes of ``token_ids``, which may end mid-character.

    The result is null if the array is null or contains a null or unknown id, and empty if the
    array is empty. An existing ``decoded`` column is replaced.
    """

    def init_task():
        codec = _Codec(ranks)

        def decode(ids: pa.ListScalar) -> dict:
            has_no_nulls = ids.is_valid and not ids.values.null_count
            return {
                "decoded": codec.decode(ids.values.to_numpy()) if has_no_nulls else None
            }

        return lambda id_lists: map(decode, id_lists)

    return add_columns(df, "decoded binary", init_task, "token_ids")


def encode_and_decode(
    documents: DataFrame, ranks: dict[bytes, int], *, chunk_chars: int = _CHUNK_CHARS
) -> DataFrame:
    """Apply the equivalent of :func:`encode_texts` and :func:`decode_tokens` in one pass.

    Chaining those functions needs two Python workers per task; this needs only one.
    """
    _check_chunk_chars(chunk_chars)

    def init_task():
        codec = _Codec(ranks)
        return lambda texts: (
            {"token_ids": ids, "decoded": codec.decode(ids)}
            for ids in codec.encode(texts, chunk_chars)
        )

    schema = "token_ids array<int>, decoded binary"
    return add_columns(documents, schema, init_task, whole_text("text"))


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars - 1):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def _check_chunk_chars(chunk_chars: int) -> None:
    if chunk_chars < 1:
        raise ValueError("chunk_chars must be positive")


class _Codec:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._splitting = _build_encoding(ranks, SPLIT_PATTERN)
        self._unsplit: tiktoken.Encoding | None = None

    def encode(self, texts: pa.Array, chunk_chars: int) -> Iterator[np.ndarray]:
        for text in texts.to_pylist():
            chunks = map(
                self._encode_chunk, split_at_safe_boundaries(text, chunk_chars)
            )
            yield np.concatenate(
                [np.array(ids, np.int32) for parts in chunks for ids in parts]
            )

    def decode(self, ids: np.ndarray) -> bytes | None:
        try:
            return self._splitting.decode_bytes(ids.tolist())
        except (KeyError, OverflowError):
            return None

    def _encode_chunk(self, chunk: str) -> Iterator[list[int]]:
        offset = 0
        for run in _LONG_WHITESPACE.finditer(chunk):
            # SPLIT_PATTERN matches the whole run, except its last character if more text follows.
            stop = run.end() - (run.end() < len(chunk))
            self._unsplit = self._unsplit or _build_encoding(self._ranks, r"(?s).+")
            yield self._splitting.encode_ordinary(chunk[offset : run.start()])
            yield self._unsplit.encode_ordinary(chunk[run.start() : stop])
            offset = stop
        yield self._splitting.encode_ordinary(chunk[offset:])


def _build_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
