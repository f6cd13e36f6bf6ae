"""Evaluate models on a holdout set."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from caregrade.sources.writers import materialize

logger = logging.getLogger(__name__)

IS_TRAINING = "label IS NOT NULL AND NOT held_out"

_NUM_FOLDS = 5


@dataclass(frozen=True)
class Predictions:
    """Predictions for every row, with the holdout errors of the model and a baseline.

    The errors are ``None`` when no held-out row has a label.
    """

    rows: DataFrame
    held_out_rows: int
    error: float | None
    baseline_error: float | None


def is_held_out(*id_cols: str) -> str:
    """Return a SQL predicate for the 20% holdout set: rows whose IDs sum to a multiple of five."""
    return f"({' + '.join(f'{name} % {_NUM_FOLDS}' for name in id_cols)}) % {_NUM_FOLDS} = 0"


def evaluate(
    name: str, predictions: DataFrame, prediction_col: str, root: bool = True
) -> Predictions:
    """Materialize predictions and report the holdout error of ``prediction_col`` and ``baseline``.

    The metric is RMSE, or MSE when ``root`` is false.
    """
    materialized = materialize(predictions, name)
    mse_exprs = (
        f"avg(pow({column} - double(label), 2))"
        for column in (prediction_col, "baseline")
    )
    count, error, baseline_error = (
        materialized.filter("held_out AND label IS NOT NULL")
        .selectExpr("count(*)", *(f"sqrt({mse})" if root else mse for mse in mse_exprs))
        .first()
    )
    logger.info(
        "%s: error %s, baseline %s, %d held-out rows",
        name,
        error,
        baseline_error,
        count,
    )
    return Predictions(materialized.drop("baseline"), count, error, baseline_error)
