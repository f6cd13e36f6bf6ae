"""Map shingles back to their code point offsets in the original, unnormalized text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex

from caregrade.llm.batches import offsets, concat_ranges
from caregrade.llm.words import UNSPACED_SCRIPTS, bare_words, ngram_hashes

Span = tuple[int, int]

_SEPARATORS = r"\p{P}\p{Z}\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Marks, format characters, and the Thai, Lao and half-width kana letters that normalize to a mark.
_COMBINING_CHARS = r"\p{M}\p{Cf}ำຳﾞﾟ"
# Normalization changes lengths, so first split the text at positions that are always word boundaries.
_TOKEN_PATTERN = regex.compile(
    rf"[{_SEPARATORS}]*"
    rf"([{UNSPACED_SCRIPTS}][{_COMBINING_CHARS}]*|(?:[^{_SEPARATORS}{UNSPACED_SCRIPTS}]++|[{_COMBINING_CHARS}]++)+)?"
)


class ShinglePositions:
    """Positional index of the normalized word shingles in one text."""

    def __init__(self, word_spans: np.ndarray, runs: list[np.ndarray]) -> None:
        self._word_spans = word_spans
        self._orders = [hashes.argsort() for hashes in runs]
        self._hashes = [
            hashes[order] for hashes, order in zip(runs, self._orders, strict=True)
        ]

    def passages(self, shingles: np.ndarray, width: int) -> list[Span]:
        """Return the sorted spans that the shingles cover, merging gaps under ``width`` words."""
        hashes = self._hashes[width - 1]
        lower_bounds = hashes.searchsorted(shingles)
        match_indices = concat_ranges(
            lower_bounds, hashes.searchsorted(shingles, "right") - lower_bounds
        )
        starts = np.sort(self._orders[width - 1][match_indices])
        groups = np.split(starts, np.flatnonzero(np.diff(starts) >= 2 * width) + 1)
        return [
            (
                int(self._word_spans[group[0], 0]),
                int(self._word_spans[group[-1] + width - 1, 1]),
            )
            for group in groups
            if len(group)
        ]


def iter_shingle_positions(
    texts: pa.Array, max_width: int
) -> Iterator[ShinglePositions]:
    """Yield a positional index for each text, covering shingles of up to ``max_width`` words."""
    tokens, spans, token_offsets = [], [], [0]
    for text in texts.to_pylist():
        for match in _TOKEN_PATTERN.finditer(text):
            tokens.append(match[0])
            spans += match.span(1)
        token_offsets.append(len(tokens))

    words = bare_words(pa.array(tokens, pa.string()))
    word_spans = np.array(spans, np.int64).reshape(-1, 2).repeat(words.lengths, axis=0)
    ngrams = ngram_hashes(words, max_width)
    bounds = offsets(words.lengths)[token_offsets]
    for start, stop in pairwise(bounds):
        text_ngrams = [
            hashes[start : max(stop - extra_words, start)]
            for extra_words, hashes in enumerate(ngrams)
        ]
        yield ShinglePositions(word_spans[start:stop], text_ngrams)


def redact_spans(text: str, spans: Iterable[Span], placeholder: str) -> tuple[str, int]:
    """Merge overlapping or adjacent spans and replace each merged span with ``placeholder``.

    Returns the redacted text and the number of replacements.
    """
    segments, cursor = [], 0
    for start, end in sorted(spans):
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*segments, text[cursor:]]), len(segments)
