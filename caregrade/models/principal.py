"""Derive pillar weights by principal component analysis (PCA) of pillar correlations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType

from caregrade.frames import create_local_df
from caregrade.sources.schemas import build_schema

_SCHEMA = build_schema(
    pillar=StringType(), weight=DoubleType(), explained_share=DoubleType()
)


def principal_pillar_weights(correlations: DataFrame) -> DataFrame:
    """Return each pillar's squared loading on the first principal component.

    ``explained_share`` is that component's explained variance ratio. The input has one row per
    pair of pillars; a missing correlation is treated as 0.
    """
    pairs = correlations.collect()
    pillar_names = sorted(
        {name for pair in pairs for name in (pair.pillar_a, pair.pillar_b)}
    )
    corr_matrix = np.identity(len(pillar_names))
    for pair in pairs:
        i = pillar_names.index(pair.pillar_a)
        j = pillar_names.index(pair.pillar_b)
        corr_matrix[i, j] = corr_matrix[j, i] = pair.correlation or 0.0

    eigenvalues, eigenvectors = np.linalg.eigh(corr_matrix)
    explained_share = float(eigenvalues[-1]) / len(pillar_names)
    weights = (eigenvectors[:, -1] ** 2).tolist()
    rows = [
        (name, weight, explained_share)
        for name, weight in zip(pillar_names, weights, strict=True)
    ]
    return create_local_df(correlations.sparkSession, rows, _SCHEMA)
