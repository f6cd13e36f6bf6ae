"""Detect and redact PII in documents."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from caregrade.llm.batches import add_columns, whole_text
from caregrade.llm.pii.candidates import KINDS, PREFILTER_PATTERN, find_candidates
from caregrade.llm.pii.features import extract_features
from caregrade.llm.pii.model import SpanModel

_CANDIDATE_BATCH_SIZE = 4096
_DETECTION_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, validated: boolean,"
    " probability: double>>, redacted string"
)


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    validated: bool
    probability: float


def detect_pii(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add the PII ``spans`` detected in the full ``text``, and the ``redacted`` text.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``validated`` flag
    for strict matches, and a calibrated ``probability``. Validated spans are always kept. Other
    spans are kept if they meet the threshold for their kind and are not fully covered by validated
    or higher-probability spans; ties are broken by longest span, then earliest start. Spans are
    sorted by kind, then start. Redaction replaces each span with a tag such as ``[EMAIL]``;
    overlapping spans are merged into one tag.

    Null or empty text has no spans and is left unchanged. Rows are processed independently, so
    duplicate rows get identical results and empty input gives empty output. Existing columns with
    the same names are overwritten.
    """

    def process_batch(batch: pa.Array) -> Iterator[dict]:
        rows = pc.indices_nonzero(pc.match_substring_regex(batch, PREFILTER_PATTERN))
        texts = dict(zip(rows.to_pylist(), batch.take(rows).to_pylist(), strict=True))
        predicted = _predict_spans(texts, model)
        for row in range(len(batch)):
            spans = (
                _drop_covered_spans(predicted[row], len(texts[row]))
                if row in predicted
                else []
            )
            yield {
                "spans": spans,
                "redacted": _replace(texts[row], spans) if spans else None,
            }

    detected = add_columns(
        documents, _DETECTION_SCHEMA, lambda: process_batch, whole_text("text")
    )
    return detected.withColumn("redacted", coalesce("redacted", "text"))


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Redact ``text`` using :func:`detect_pii`, preserving all rows and other columns."""
    detected = detect_pii(documents.select("text", struct("*").alias("row")), model)
    redacted_row = col("row").withField("text", col("redacted"))
    return detected.select(redacted_row.alias("row")).select("row.*")


def _predict_spans(texts: dict[int, str], model: SpanModel) -> dict[int, list[_Span]]:
    spans_by_row = defaultdict(list)
    candidates = (
        (row, candidate)
        for row, text in texts.items()
        for candidate in find_candidates(text)
    )
    while batch := list(itertools.islice(candidates, _CANDIDATE_BATCH_SIZE)):
        features = np.array(
            [extract_features(texts[row], candidate) for row, candidate in batch]
        )
        for (row, candidate), probability in zip(
            batch, model.probabilities(features), strict=True
        ):
            if candidate.validated or probability >= model.thresholds[candidate.kind]:
                spans_by_row[row].append(_Span(*candidate, float(probability)))
    return spans_by_row


def _drop_covered_spans(spans: list[_Span], text_length: int) -> list[_Span]:
    def priority_key(span: _Span) -> tuple:
        return (
            not span.validated,
            -span.probability,
            span.start - span.end,
            span.start,
            span.kind,
        )

    selected = []
    covered = np.zeros(text_length, bool)
    for span in sorted(spans, key=priority_key):
        if span.validated or not covered[span.start : span.end].all():
            selected.append(span)
            covered[span.start : span.end] = True
    return sorted(
        selected, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _replace(text: str, spans: list[_Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
