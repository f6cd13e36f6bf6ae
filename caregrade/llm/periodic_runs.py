"""Detect and collapse periodic runs: spans of text that repeat the same word sequence.

A run of period q matches itself at a lag of q words, so it forms a diagonal in the text's
self-comparison matrix. Runs are found by seed-and-extend: a run overlaps its shifted copy by a
guaranteed number of words, n-grams of that width are indexed, and two occurrences of an n-gram in
one document seed the diagonal for their lag. Tracking the covered range per lag ensures that each
diagonal is extended only once.

The guaranteed overlap grows with the period, so the n-gram width doubles from one lag range to the
next. Each seed then has only a few matches in range, and even a single word repeated a million
times is processed in roughly linear time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from caregrade.llm.batches import (
    add_columns,
    offsets,
    segment_ids,
    concat_ranges,
    iter_text_blocks,
    whole_text,
)
from caregrade.llm.words import split_on_whitespace

_FINDINGS_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_INITIAL_STRIDE = 64


def find_periodic_runs(documents: DataFrame, *, min_words: int = 12) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` columns computed from the full ``text``.

    Words are split on ASCII whitespace and compared exactly. A run spans at least ``min_words``
    words and two full periods, and cannot be extended in either direction. It is described by its
    zero-based word offset (``start``), its ``length`` and its smallest ``period``. Runs may nest
    and overlap, and are sorted by start, then period. Collapsing drops every word after the first
    period of any run and joins the remaining words with single spaces.

    Null or blank text has no runs and collapses to an empty string. Rows are processed
    independently with no shuffle, so duplicate rows get identical results and empty input gives
    empty output. Existing columns with the same names are overwritten.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")

    def process_batch(texts: pa.Array) -> Iterator[dict]:
        for block in iter_text_blocks(texts):
            yield from _analyze_block(block, min_words)

    return add_columns(
        documents, _FINDINGS_SCHEMA, lambda: process_batch, whole_text("text")
    )


def _analyze_block(texts: pa.Array, min_words: int) -> Iterator[dict]:
    words, lengths = split_on_whitespace(texts)
    text_ids = segment_ids(lengths)
    text_offsets = offsets(lengths)
    # Give each text its own symbol range so that no seed or run can cross a text boundary.
    symbols = text_ids * len(words) + _factorize(words)

    runs = [[] for _ in lengths]
    keep_mask = np.ones(len(words), bool)
    for start, period, stop in sorted(_find_runs(symbols, min_words)):
        text_id = text_ids[start]
        runs[text_id].append((start - text_offsets[text_id], stop - start, period))
        keep_mask[start + period : stop] = False

    retained = pa.LargeListArray.from_arrays(
        offsets(keep_mask)[text_offsets], words.filter(keep_mask)
    )
    collapsed = pc.binary_join(retained, pa.scalar(" ", words.type)).to_pylist()
    for n_words, text_runs, text in zip(lengths.tolist(), runs, collapsed, strict=True):
        yield {"n_words": n_words, "runs": text_runs, "collapsed": text}


def _find_runs(symbols: np.ndarray, min_words: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, smallest period, stop)`` for every run."""
    covered_until: dict[int, int] = {}
    runs_by_start: dict[int, list[tuple[int, int]]] = {}
    for start, lag in _seeds(symbols, -(-min_words // 2)):
        if start < covered_until.get(lag, 0):
            continue
        # A run also matches itself at each multiple of its period, up to the same stop.
        for period, stop in runs_by_start.get(start, ()):
            if lag % period == 0 and start + lag <= stop:
                break
        else:
            stop = _find_first_mismatch(symbols, start + lag, lag)
            if stop - start >= max(min_words, 2 * lag):
                runs_by_start.setdefault(start, []).append((lag, stop))
                yield start, lag, stop
        covered_until[lag] = stop - lag


def _find_first_mismatch(symbols: np.ndarray, pos: int, lag: int) -> int:
    """Return the first index ``i >= pos`` where ``symbols[i] != symbols[i - lag]``, or the end."""
    stride = _INITIAL_STRIDE
    while len(chunk := symbols[pos : pos + stride]):
        mismatches = chunk != symbols[pos - lag : pos - lag + len(chunk)]
        if mismatches.any():
            return pos + int(mismatches.argmax())
        pos, stride = pos + len(chunk), 2 * stride
    return pos


def _seeds(symbols: np.ndarray, min_overlap: int) -> Iterator[tuple[int, int]]:
    """Yield ``(position, lag)`` for repeated n-grams, ordered by lag range, then position.

    The first seed of every diagonal is included. An occurrence within half an n-gram of the
    previous one is inside a run. Two such occurrences are preceded by the same word, so they can
    never start a diagonal and are not paired.
    """
    key_stride = 4 * len(symbols)
    for width, starts, ngram_ids in _find_repeated_ngrams(symbols, min_overlap):
        min_lag = 1 if width == min_overlap else width
        max_lag = 2 * width - 1
        index = np.sort(ngram_ids * key_stride + starts)
        in_run = np.diff(index, prepend=-key_stride) <= width // 2
        forward = _range_join(index[~in_run], index, min_lag, max_lag)
        backward = _range_join(index[~in_run], index[in_run], -max_lag, -min_lag)
        earlier, later = np.concatenate((forward, backward[::-1]), axis=1)
        positions = earlier % key_stride
        lags = later - earlier
        order = np.lexsort((lags, positions))
        yield from zip(positions[order].tolist(), lags[order].tolist(), strict=True)


def _range_join(
    keys: np.ndarray, index: np.ndarray, min_delta: int, max_delta: int
) -> np.ndarray:
    """Join each key to the sorted ``index`` entries in ``[key + min_delta, key + max_delta]``."""
    starts = index.searchsorted(keys + min_delta)
    counts = index.searchsorted(keys + max_delta, side="right") - starts
    return np.stack((keys.repeat(counts), index[concat_ranges(starts, counts)]))


def _find_repeated_ngrams(
    symbols: np.ndarray, min_width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(width, starts, ids)`` for repeated n-grams, doubling the width each time.

    Each id is derived from the two shorter n-grams that cover it, which avoids hash collisions.
    """
    width = 1
    starts = np.arange(len(symbols))
    keys = symbols
    while len(starts):
        ngram_ids = _factorize(pa.array(keys))
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if width >= min_width:
            yield width, starts, ngram_ids
        step = width if width >= min_width else min(width, min_width - width)
        id_by_position = np.full(len(symbols) + step, -1)
        id_by_position[starts] = ngram_ids
        next_ids = id_by_position[starts + step]
        keys = (ngram_ids * len(symbols) + next_ids)[next_ids >= 0]
        width = width + step
        starts = starts[next_ids >= 0]


def _factorize(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
