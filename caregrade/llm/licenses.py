"""Detect short license notices with fuzzy matching that tolerates typos and corrupted text.

A phrase that allows k edits is split into k + 1 seeds, at least one of which must match exactly. A
single Aho-Corasick pass over a text finds the seeds of all phrases, and only the windows around
those hits are verified with the regex library's fuzzy matching.

Texts and phrases are normalized to words, with ASCII letters lowercased. A word is a run of ASCII
letters, digits and non-ASCII characters, so punctuation and line breaks do not count as edits.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, array_sort, coalesce, lit

from caregrade.llm.batches import add_columns, whole_text


class LicensePhrase(NamedTuple):
    """A phrase that identifies a license. With ``max_edits=0`` it must match on word boundaries."""

    label: str
    phrase: str
    max_edits: int = 0


# License names that must match exactly.
LICENSE_NAMES = (
    LicensePhrase("mit", "mit license"),
    LicensePhrase("apache", "apache license"),
    LicensePhrase("gpl", "general public license"),
)

# Standard license wordings, allowing about one edit per twelve characters.
LICENSE_WORDINGS = (
    LicensePhrase("agpl", "GNU Affero General Public License", 2),
    LicensePhrase("all-rights-reserved", "All rights reserved", 1),
    LicensePhrase("apache", "Apache License, Version 2.0", 2),
    LicensePhrase("apache", "Licensed under the Apache License", 2),
    LicensePhrase("bsd", "Redistribution and use in source and binary forms", 4),
    LicensePhrase("bsd", "under the BSD License", 1),
    LicensePhrase("cc-by", "Creative Commons Attribution", 2),
    LicensePhrase("cc-by", "Licensed under CC BY", 1),
    LicensePhrase("cc-by-nc", "Creative Commons Attribution-NonCommercial", 3),
    LicensePhrase("cc-by-nc", "Licensed under CC BY-NC", 1),
    LicensePhrase("cc-by-nd", "Creative Commons Attribution-NoDerivatives", 3),
    LicensePhrase("cc-by-nd", "Licensed under CC BY-ND", 1),
    LicensePhrase("cc-by-sa", "Creative Commons Attribution-ShareAlike", 3),
    LicensePhrase("cc-by-sa", "Licensed under CC BY-SA", 1),
    LicensePhrase("cc0", "CC0 1.0 Universal", 1),
    LicensePhrase("gpl", "GNU General Public License", 2),
    LicensePhrase("lgpl", "GNU Lesser General Public License", 2),
    LicensePhrase("mit", "Permission is hereby granted, free of charge", 3),
    LicensePhrase("mit", "under the MIT License", 1),
    LicensePhrase("mpl", "Mozilla Public License", 2),
    LicensePhrase("public-domain", "released into the public domain", 2),
)

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_WORD_BYTES = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_MIN_SEED_CHARS = 3
# Overlapping matches are ranked by phrase length, minus this penalty for each edit.
_CHARS_PER_EDIT = 4
_FINDINGS_SCHEMA = (
    "n_words long, notices array<struct<start: long, end: long, word: long, label: string,"
    " phrase: string, edits: int, score: double>>"
)


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[LicensePhrase] = LICENSE_NAMES + LICENSE_WORDINGS,
) -> DataFrame:
    """Scan each full ``text`` and add ``n_words``, ``notices``, ``labels`` and ``score``.

    Each notice has ``start`` and exclusive ``end`` offsets in code points, the index of its first
    ``word``, its ``label`` and ``phrase``, the number of ``edits``, and a ``score`` equal to
    ``1 - edits / normalized phrase length``. Every occurrence of an exact-match phrase is reported.
    Among overlapping fuzzy matches only the best is reported, with ties broken by list order.
    ``labels`` is deduplicated and sorted, and ``score`` is the highest notice score, or 0.

    Null or empty text has no words and no notices. Rows are scanned independently, so duplicate
    rows get the same result and empty input gives empty output. Existing columns with the same
    names are overwritten.
    """
    if not notices:
        raise ValueError("there must be at least one notice to look for")
    for notice in notices:
        if (
            not 0
            <= notice.max_edits
            < len(_normalize_text(notice.phrase)) // _MIN_SEED_CHARS
        ):
            raise ValueError(
                f"{notice.phrase!r} is too short for {notice.max_edits} edits"
            )

    def make_scan_fn():
        scanner = _LicenseScanner(notices)
        return lambda texts: map(scanner.scan, texts.to_pylist())

    return add_columns(
        documents, _FINDINGS_SCHEMA, make_scan_fn, whole_text("text")
    ).withColumns(
        {
            "labels": array_sort(array_distinct("notices.label")),
            "score": coalesce(array_max("notices.score"), lit(0.0)),
        }
    )


class _Match(NamedTuple):
    first_word: int
    last_word: int
    notice: int
    edits: int


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicensePhrase]) -> None:
        self._notices = notices
        self._phrases = [_normalize_text(notice.phrase) for notice in notices]
        self._patterns = [
            [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice, phrase in zip(notices, self._phrases, strict=True)
        ]
        self._verify = functools.lru_cache(4096)(self._closest)

        seed_index = defaultdict(list)
        for notice_idx, (notice, phrase) in enumerate(
            zip(notices, self._phrases, strict=True)
        ):
            num_seeds = notice.max_edits + 1
            bounds = (len(phrase) * i // num_seeds for i in range(num_seeds + 1))
            for start, stop in itertools.pairwise(bounds):
                seed_index[phrase[start:stop]].append((notice_idx, stop))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seed_index.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def scan(self, text: str) -> dict:
        normalized = _normalize_text(text)
        findings = []
        if matches := self._best_fits(set(self._matches(normalized))):
            spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
            for first, last, notice_idx, edits in matches:
                label, phrase, _ = self._notices[notice_idx]
                score = 1 - edits / len(self._phrases[notice_idx])
                findings.append(
                    (
                        spans[first][0],
                        spans[last][1],
                        first,
                        label,
                        phrase,
                        edits,
                        score,
                    )
                )
        return {"n_words": normalized.count(" ") - 1, "notices": findings}

    def _matches(self, normalized: str) -> Iterator[_Match]:
        candidates = {
            (notice_idx, hit_end + 1 - seed_end)
            for hit_end, postings in self._seeds.iter(normalized)
            for notice_idx, seed_end in postings
        }
        space_offsets = None
        for notice_idx, expected_start in candidates:
            max_edits = self._notices[notice_idx].max_edits
            offset = max(expected_start - max_edits, 0)
            window = normalized[
                offset : expected_start + len(self._phrases[notice_idx]) + max_edits
            ]
            if best_match := self._verify(notice_idx, window):
                space_offsets = space_offsets or [
                    m.start() for m in re.finditer(" ", normalized)
                ]
                start, end, edits = best_match
                # The match's first and last characters correspond to the phrase's padding spaces.
                first = bisect.bisect_right(space_offsets, offset + start + 1) - 1
                last = bisect.bisect_left(space_offsets, offset + end - 2) - 1
                yield _Match(min(first, last), last, notice_idx, edits)

    def _closest(self, notice_idx: int, window: str) -> tuple[int, int, int] | None:
        """Return ``(start, end, edits)`` for the match with the fewest edits, or None."""
        for edits, pattern in enumerate(self._patterns[notice_idx]):
            if match := pattern.search(window):
                return *match.span(), edits
        return None

    def _best_fits(self, matches: set[_Match]) -> list[_Match]:
        def sort_key(match: _Match) -> tuple:
            score = len(self._phrases[match.notice]) - _CHARS_PER_EDIT * match.edits
            return -score, match.notice, match

        selected, covered_words = [], set()
        for match in sorted(matches, key=sort_key):
            words = range(match.first_word, match.last_word + 1)
            if not self._notices[match.notice].max_edits:
                selected.append(match)
            elif covered_words.isdisjoint(words):
                selected.append(match)
                covered_words.update(words)
        return sorted(selected)


def _normalize_text(text: str) -> str:
    """Return the lowercased words joined by single spaces, with a leading and trailing space."""
    return b" ".join([b"", *text.encode().translate(_WORD_BYTES).split(), b""]).decode()
