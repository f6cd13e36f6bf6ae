"""Tokenize a batch of texts into words and hashed shingles."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from caregrade.llm.batches import offsets, concat_ranges

_NON_WORD_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

# Scripts that are written without spaces between words.
UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
# Applied in order: case-fold letters that do not round-trip through uppercase, strip invisible
# format characters, replace separators with spaces (including the modifier apostrophe, which
# Unicode classifies as a letter), and split unspaced scripts into single-character tokens.
_NORMALIZATION_RULES = (
    ("ß", "ss"),
    ("ς", "σ"),
    (r"\p{Cf}", ""),
    (r"(?:[^\p{L}\p{M}\p{N}]|ʼ)\p{M}*", " "),
    (rf"[{UNSPACED_SCRIPTS}]\p{{M}}*", r" \0 "),
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    ``codes`` indexes into the ``distinct`` vocabulary, and ``lengths`` holds each text's token count.
    """

    distinct: pa.StringArray
    codes: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each token in order, stable across batches and processes."""
        encoded = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)[
            self.codes
        ]


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened tokens and the token count per text."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return tokens.filter(is_word), np.diff(
        offsets(is_word)[token_lists.offsets.to_numpy()]
    )


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    return _split_and_encode(pc.ascii_lower(texts))


def bare_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase, NFKD-normalized runs of letters and digits in any script.

    In scripts written without spaces, each character is a separate token.
    """
    lowered = pc.ascii_lower(texts)
    validity, value_offsets, data = lowered.buffers()
    buffers = [
        validity,
        value_offsets,
        pa.py_buffer(data.to_pybytes().translate(_NON_WORD_TO_SPACE)),
    ]
    cleaned = pa.Array.from_buffers(
        lowered.type, len(lowered), buffers, offset=lowered.offset
    )
    raw_tokens = _split_and_encode(cleaned)

    # Unicode normalization is slow, so apply it only to the distinct non-ASCII tokens.
    is_non_ascii = pc.invert(pc.string_is_ascii(raw_tokens.distinct))
    normalized = pc.utf8_lower(
        pc.utf8_normalize(raw_tokens.distinct.filter(is_non_ascii), "NFKD")
    )
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    words = _split_and_encode(
        pc.replace_with_mask(raw_tokens.distinct, is_non_ascii, normalized)
    )

    counts = words.lengths[raw_tokens.codes]
    codes = words.codes[concat_ranges(offsets(words.lengths)[raw_tokens.codes], counts)]
    return TokenizedTexts(
        words.distinct, codes, np.diff(offsets(counts)[offsets(raw_tokens.lengths)])
    )


def ngram_hashes(words: TokenizedTexts, width: int) -> list[np.ndarray]:
    """Return the n-gram hashes at each token position, for n from 1 to ``width``.

    N-grams that cross text boundaries are included.
    """
    token_hashes = words.hashes()
    ngrams = [token_hashes]
    for length in range(1, width):
        ngrams.append(extend_hashes(ngrams[-1][:-1], token_hashes[length:]))
    return ngrams


def shingle_sets(words: TokenizedTexts, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    ngrams, shingles = ngram_hashes(words, width), []
    for start, stop in pairwise(offsets(words.lengths).tolist()):
        extra_words = max(min(width, stop - start) - 1, 0)
        shingles.append(
            sorted_distinct(ngrams[extra_words][start : stop - extra_words])
        )
    return shingles


def extend_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's hash with the hash of its next element."""
    mixed = prefix_hashes * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(29))) + next_hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values; several times faster than ``np.unique`` on random hashes."""
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values common to two arrays, each of which must be free of duplicates."""
    merged = np.sort(np.concatenate((left, right)))
    return int(np.count_nonzero(merged[1:] == merged[:-1]))


def _split_and_encode(texts: pa.Array) -> TokenizedTexts:
    words, lengths = split_on_whitespace(texts)
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)
