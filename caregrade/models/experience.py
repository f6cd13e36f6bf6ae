"""Model experience as a global mean plus a provider effect and a category effect.

The effects are fitted by alternating ridge regression over cells (provider-category pairs). Each
effect is the sum of its cells' residuals divided by the cell count plus a prior, which shrinks
effects with few observations toward zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, var_pop

from caregrade.frames import union_all
from caregrade.functions.sql import literal
from caregrade.models.holdout import IS_TRAINING, Predictions, evaluate, is_held_out
from caregrade.operators.partitioning import repartition_by_provider
from caregrade.operators.roster import distinct_specialties
from caregrade.sources.readers import Sources
from caregrade.sources.writers import materialize

_CELL_KEYS = ["provider_id", "category_key"]
_IS_VALID = (
    "provider_id IS NOT NULL AND category_key IS NOT NULL AND score BETWEEN 1 AND 100"
)
_SCALE_MIDPOINT = 50.5

# Approximate ratio of the cells' in-memory size to their on-disk size.
_CELL_GROWTH_FACTOR = 10

# Keeps the priors finite when the estimated factor or noise variance is zero.
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class Effects:
    """Fitted effects. ``providers`` also includes each provider's cell count and unadjusted mean."""

    mean: float
    categories: DataFrame
    providers: DataFrame


def fit_effects(
    cells: DataFrame, passes: int, provider_prior: float, category_prior: float
) -> Effects:
    """Fit provider and category effects to rows of ``provider_id``, ``category_key`` and ``value``.

    Expects at most one row per provider and category. The input is partitioned by provider once.
    Each iteration updates the category effects first, and shuffles and materializes only those,
    which also keeps the query plan from growing.
    """
    if passes < 1:
        raise ValueError(f"passes must be at least 1, not {passes}")
    cells = (
        repartition_by_provider(cells, cells, _CELL_GROWTH_FACTOR)
        .sortWithinPartitions("provider_id")
        .persist()
    )
    try:
        mean = cells.agg(coalesce(avg("value"), lit(_SCALE_MIDPOINT))).first()[0]
        category_residual_sum = F.sum(col("value") - mean - col("provider_effect"))
        provider_residual_sum = F.sum(col("value") - mean - col("category_effect"))
        cell_count = count("*")
        window = Window.partitionBy("provider_id")
        category_effect = category_residual_sum / (cell_count + category_prior)
        provider_effect = provider_residual_sum.over(window) / (
            cell_count.over(window) + provider_prior
        )

        current = cells.withColumn("provider_effect", lit(0.0))
        for _ in range(passes):
            fitted = current.groupBy("category_key").agg(
                category_effect.alias("category_effect")
            )
            categories = materialize(fitted, "category_effects")
            joined = cells.join(categories, "category_key")
            current = joined.withColumn("provider_effect", provider_effect)

        providers = joined.groupBy("provider_id").agg(
            cell_count.alias("category_count"),
            avg("value").alias("raw_mean"),
            (provider_residual_sum / (cell_count + provider_prior)).alias(
                "provider_effect"
            ),
        )
        return Effects(mean, categories, materialize(providers, "provider_effects"))
    finally:
        cells.unpersist()


def adjusted_experience(
    experience_scores: DataFrame, passes: int = 10, prior: float = 5
) -> DataFrame:
    """Return each provider's mean experience score, adjusted for category effects."""
    cells = (
        experience_scores.filter(_IS_VALID)
        .groupBy(*_CELL_KEYS)
        .agg(avg("score").alias("value"))
    )
    effects = fit_effects(cells, passes, provider_prior=prior, category_prior=prior)
    return effects.providers.selectExpr(
        "provider_id",
        "category_count",
        "raw_mean",
        f"{literal(effects.mean)} + provider_effect AS adjusted_score",
    )


def predict_experience(sources: Sources, passes: int = 3) -> Predictions:
    """Predict experience for each provider-category pair that is scored or linked by a specialty.

    The priors are estimated from the training cells. The baseline is an additive model of the raw
    provider and category means, with no shrinkage.
    """
    pairs = materialize(_labelled_pairs(sources), "pairs")
    training = pairs.filter(IS_TRAINING).selectExpr(*_CELL_KEYS, "label AS value")
    effects = fit_effects(training, passes, *_estimate_priors(training))
    category_means = training.groupBy("category_key").agg(
        avg("value").alias("category_mean")
    )
    categories = materialize(
        effects.categories.join(category_means, "category_key"), "categories"
    )

    mean = literal(effects.mean)
    prediction_expr = (
        f"{mean} + coalesce(provider_effect, 0) + coalesce(category_effect, 0)"
    )
    predictions = (
        pairs.join(categories, "category_key", "left")
        .join(effects.providers, "provider_id", "left")
        .selectExpr(
            *pairs.columns,
            f"least(greatest({prediction_expr}, 1), 100) AS prediction",
            f"coalesce(raw_mean, {mean}) + coalesce(category_mean, {mean}) - {mean} AS baseline",
        )
    )
    return evaluate("experience", predictions, "prediction")


def _labelled_pairs(sources: Sources) -> DataFrame:
    provider_categories = distinct_specialties(sources["provider_specialties"]).join(
        sources["specialty_categories"].filter("category_key IS NOT NULL"),
        "specialty_id",
    )
    return (
        union_all([sources["experience_scores"].filter(_IS_VALID), provider_categories])
        .groupBy(*_CELL_KEYS)
        .agg(avg("score").alias("label"))
        .selectExpr("*", f"{is_held_out(*_CELL_KEYS)} AS held_out")
    )


def _estimate_priors(cells: DataFrame) -> tuple[float, float]:
    """Estimate the provider and category priors as noise variance divided by factor variance."""
    (provider_variance, within_provider), (category_variance, _) = (
        _variance_components(cells, factor) for factor in _CELL_KEYS
    )
    noise_variance = max(within_provider - category_variance, _MIN_VARIANCE)
    return noise_variance / provider_variance, noise_variance / category_variance


def _variance_components(cells: DataFrame, factor: str) -> tuple[float, float]:
    """Estimate a factor's between-group and within-group variance using one-way ANOVA."""
    group_stats = cells.groupBy(factor).agg(
        expr("double(count(*)) AS n"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
    )
    ms_within, ms_between, effective_group_size = group_stats.selectExpr(
        "try_divide(sum(n * variance), sum(n - 1))",
        "try_divide(sum(n * mean * mean) - pow(sum(n * mean), 2) / sum(n), count(*) - 1)",
        "try_divide(sum(n) - sum(n * n) / sum(n), count(*) - 1)",
    ).first()
    if ms_within is None or ms_between is None:
        return _MIN_VARIANCE, _MIN_VARIANCE
    return (
        max((ms_between - ms_within) / effective_group_size, _MIN_VARIANCE),
        ms_within,
    )
