"""Train a classifier that predicts which candidate spans are PII."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, posexplode, xxhash64

from caregrade.llm.batches import add_columns, whole_text
from caregrade.llm.pii.boosting import BoostedTrees, calibrate, fit_trees
from caregrade.llm.pii.candidates import KINDS, find_candidates
from caregrade.llm.pii.features import extract_features

# Texts are hashed into this many folds; one fold is held out for calibration.
_NUM_FOLDS = 3
_THRESHOLDS = np.arange(1, 20) / 20
# Shallow trees that each sample half of the features generalize best to unseen formats.
_FOREST_PARAMS = {"trees": 100, "depth": 3, "feature_share": 0.5}


class SpanModel(NamedTuple):
    """Boosted trees with their calibration curve and per-kind decision thresholds."""

    trees: BoostedTrees
    calibration: tuple[np.ndarray, np.ndarray]
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated PII probability for each candidate's feature vector."""
        return np.interp(self.trees.margins(features), *self.calibration)


def fit_span_model(
    examples: DataFrame, *, max_candidates: int = 30_000, miss_cost: float = 3.0
) -> SpanModel:
    """Fit a model to annotated texts: ``text``, and ``spans`` of ``kind``, ``start`` and ``end``.

    A candidate is labelled positive if it exactly matches an annotated span. At most
    ``max_candidates`` are sampled by hash. A third of the texts are held out to calibrate the
    probabilities and select the minimum-cost threshold for each kind, where a false negative costs
    ``miss_cost`` times as much as a false positive.

    Null texts and null spans are treated as empty. Raises ``ValueError`` if the training set lacks
    either class or the calibration set is empty.
    """

    def label_candidates(text: str, spans: list[dict] | None) -> dict:
        annotated = {
            (span["kind"], span["start"], span["end"]) for span in spans or () if span
        }
        candidates = find_candidates(text)
        return {
            "found": [
                (c.kind, extract_features(text, c), c[:3] in annotated)
                for c in candidates
            ]
        }

    labelled = add_columns(
        examples.select(whole_text("text").alias("text"), "spans"),
        "found array<struct<kind: string, features: array<double>, right: boolean>>",
        lambda: lambda texts, spans: map(
            label_candidates, texts.to_pylist(), spans.to_pylist()
        ),
        "text",
        "spans",
    )
    sample = (
        labelled.select(xxhash64("text").alias("source"), posexplode("found"))
        .orderBy(xxhash64("source", "pos"), "col.right")
        .limit(max_candidates)
        .select("col.*", (pmod("source", lit(_NUM_FOLDS)) == 0).alias("aside"))
        .toArrow()
    )
    kinds, labels, held_out = (
        sample[name].to_numpy() for name in ("kind", "right", "aside")
    )
    if len(set(labels[~held_out])) < 2 or not held_out.any():
        raise ValueError(
            "too few examples of personal data and of harmless look-alikes"
        )
    features = np.stack(sample["features"].to_numpy())

    trees = fit_trees(features[~held_out], labels[~held_out], **_FOREST_PARAMS)
    kinds, labels, margins = (
        kinds[held_out],
        labels[held_out],
        trees.margins(features[held_out]),
    )
    calibration = calibrate(margins, labels)
    probabilities = np.interp(margins, *calibration)
    thresholds = {
        kind: _select_min_cost_threshold(
            probabilities[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def _select_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the minimum-cost threshold, breaking ties by distance to the Bayes-optimal one."""
    predictions = probabilities >= _THRESHOLDS[:, None]
    costs = miss_cost * (labels & ~predictions).sum(axis=1) + (
        predictions & ~labels
    ).sum(axis=1)
    best_thresholds = _THRESHOLDS[costs == costs.min()]
    return float(
        best_thresholds[np.abs(best_thresholds - 1 / (1 + miss_cost)).argmin()]
    )
