"""Rank providers by how anomalous their pillar profile is for their specialties."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrade.functions.sql import array, literal
from caregrade.operators.ranking import rank_in_groups
from caregrade.operators.roster import distinct_specialties
from caregrade.sources.writers import materialize

# Prior weight, in providers, for shrinking each specialty's baseline toward the global one.
_PRIOR_PROVIDERS = 20

# Standard deviations between the 10th and 90th percentiles of a normal distribution.
_INTERDECILE_Z_RANGE = 2.563

# Z-scores are clipped to this magnitude when estimating covariance, to limit outlier influence.
_DEVIATION_CAP = 3

# Added to the covariance diagonal to keep it invertible with constant or collinear pillars.
_RIDGE = 0.05


def provider_anomalies(
    profile: DataFrame, provider_specialties: DataFrame, pillar_names: Sequence[str]
) -> DataFrame:
    """Return one row per profiled provider, where ``anomaly_rank`` 1 is the most anomalous.

    Each pillar's center and spread are estimated per specialty from percentiles, which are robust
    to the outliers being detected. ``anomaly_score`` is the Mahalanobis distance from that
    baseline, so it captures unusual combinations as well as extreme values. Each provider is
    scored against its best-fitting specialty. ``pillar`` is the pillar with the largest absolute
    z-score in that specialty, reported with its ``observed`` and ``expected`` values.
    """
    profile = materialize(profile, "profile")
    specialty_profiles = profile.join(
        distinct_specialties(provider_specialties), "provider_id"
    )
    baselines = materialize(
        _specialty_baselines(specialty_profiles, profile, pillar_names), "norms"
    )
    z_scores = specialty_profiles.join(baselines, "specialty_id").selectExpr(
        "*",
        *(
            f"coalesce(try_divide({name}_mean - {name}_usual, {name}_spread), 0) AS {name}_z"
            for name in pillar_names
        ),
    )
    deviations = array(
        f"struct(abs({name}_z) AS deviation, {literal(name)} AS pillar, "
        f"{name}_mean AS observed, {name}_usual AS expected)"
        for name in pillar_names
    )
    distance = _mahalanobis(z_scores, [f"{name}_z" for name in pillar_names])
    fit_expr = f"struct({distance} AS anomaly_score, specialty_id, array_max({deviations}) AS worst)"
    best_fit = (
        z_scores.groupBy("provider_id")
        .agg(F.expr(f"min({fit_expr}) AS fit"))
        .selectExpr(
            "provider_id", "fit.specialty_id", "fit.anomaly_score", "fit.worst.*"
        )
    )
    return rank_in_groups(best_fit, [], "anomaly_score").selectExpr(
        "provider_id",
        "rank AS anomaly_rank",
        "anomaly_score",
        "specialty_id",
        "pillar",
        "observed",
        "expected",
    )


def _specialty_baselines(
    specialty_profiles: DataFrame, profile: DataFrame, pillar_names: Sequence[str]
) -> DataFrame:
    agg_exprs = {}
    for name in pillar_names:
        deciles = f"percentile_approx({name}_mean, array(0.1, 0.5, 0.9))"
        spread = f"({deciles}[2] - {deciles}[0]) / {_INTERDECILE_Z_RANGE}"
        agg_exprs[f"{name}_usual"] = f"{deciles}[1]"
        agg_exprs[f"{name}_spread"] = (
            f"coalesce(nullif(round({spread}, 9), 0), round(stddev_pop({name}_mean), 9))"
        )
    global_stats = profile.selectExpr(
        *(f"coalesce({expr}, 0D)" for expr in agg_exprs.values())
    ).first()
    return specialty_profiles.groupBy("specialty_id").agg(
        *(
            F.expr(
                f"(count(*) * {expr} + {_PRIOR_PROVIDERS} * {literal(prior)})"
                f" / (count(*) + {_PRIOR_PROVIDERS}) AS {column}"
            )
            for (column, expr), prior in zip(
                agg_exprs.items(), global_stats, strict=True
            )
        )
    )


def _mahalanobis(z_scores: DataFrame, columns: Sequence[str]) -> str:
    """Estimate covariance over all rows and return SQL for the Mahalanobis distance from zero."""
    clipped = [
        f"least(greatest({column}, -{_DEVIATION_CAP}), {_DEVIATION_CAP})"
        for column in columns
    ]
    moments = z_scores.selectExpr(
        *(f"coalesce(avg({a} * {b}), 0D)" for a, b in product(clipped, repeat=2))
    ).first()
    covariance = np.reshape(moments, (len(columns), -1)) + _RIDGE * np.identity(
        len(columns)
    )
    terms = zip(product(columns, repeat=2), np.linalg.inv(covariance).flat, strict=True)
    return f"sqrt({' + '.join(f'{literal(weight)} * {a} * {b}' for (a, b), weight in terms)})"
