"""Evaluate a redaction model against annotated texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, expr

from caregrade.llm.pii.model import SpanModel
from caregrade.llm.pii.redaction import detect_pii


def evaluate_redaction(examples: DataFrame, model: SpanModel) -> DataFrame:
    """Compute span counts, recall and precision per ``kind``, plus a total row with a null kind.

    ``examples`` has the schema expected by :func:`~caregrade.llm.pii.model.fit_span_model`.
    ``marked`` counts annotated spans and ``found`` counts predicted spans. ``recall`` is the
    fraction of annotated spans fully contained in a predicted span, and ``precision`` is the
    fraction of predicted spans that overlap an annotated span; each is null if its denominator is
    zero. Empty input gives empty output.
    """
    annotated_spans = coalesce(array_compact("spans"), array()).alias("marked")
    span_results = detect_pii(
        examples.select("text", annotated_spans), model
    ).selectExpr(
        """
        inline(concat(
            transform(marked, m -> struct(
                m.kind AS kind, true AS is_marked,
                exists(spans, f -> f.start <= m.start AND m.end <= f.end) AS is_right)),
            transform(spans, f -> struct(
                f.kind AS kind, false AS is_marked,
                exists(marked, m -> f.start < m.end AND m.start < f.end) AS is_right))))
        """
    )
    return span_results.rollup("kind").agg(
        expr("count_if(is_marked) AS marked"),
        expr("count_if(NOT is_marked) AS found"),
        expr("avg(int(is_right)) FILTER (WHERE is_marked) AS recall"),
        expr("avg(int(is_right)) FILTER (WHERE NOT is_marked) AS precision"),
    )
