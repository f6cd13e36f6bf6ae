"""Predict a provider's patient score from its other pillars."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, isnull

from caregrade.frames import union_all
from caregrade.functions.sql import is_in, literal
from caregrade.models.holdout import IS_TRAINING, Predictions, evaluate, is_held_out
from caregrade.sources.readers import Sources
from caregrade.sources.schemas import SCORE_SCALES
from caregrade.sources.writers import materialize
from caregrade.spec import Pillar, ScoringSpec
from caregrade.standard import STANDARD

_OTHER_PILLARS = ("aoc_scores", "cost_scores", "experience_scores", "quality_scores")


def predict_patient_score(
    sources: Sources, spec: ScoringSpec = STANDARD
) -> Predictions:
    """Predict each provider's patient score using linear regression.

    The features for each other source are the mean of all scores, the mean of in-range scores,
    and a missing-value indicator for each. Remapped scores are placeholders, so they are excluded
    from the labels. The baseline is the pillar's default score.
    """
    patient_pillar = spec.pillar("patient")
    default = literal(float(patient_pillar.default))
    providers = materialize(_labelled_providers(sources, patient_pillar), "providers")
    feature_cols = [name for name in providers.columns if name.startswith("mean_")]
    training_count, *means = (
        providers.filter(IS_TRAINING)
        .selectExpr(
            "count(*)", *(f"coalesce(avg({name}), 0D)" for name in feature_cols)
        )
        .first()
    )
    if training_count:
        predictions = _with_prediction(
            providers, dict(zip(feature_cols, means, strict=True))
        )
    else:
        predictions = providers.selectExpr("*", f"{default} AS prediction")
    result = predictions.selectExpr(
        "provider_id",
        "label",
        "held_out",
        "least(greatest(prediction, 1), 100) AS prediction",
        f"{default} AS baseline",
    )
    return evaluate("patient_score", result, "prediction")


def _labelled_providers(sources: Sources, patient_pillar: Pillar) -> DataFrame:
    is_valid_label = (
        f"score BETWEEN 1 AND 100 AND NOT {is_in('score', patient_pillar.remap)}"
    )
    observations = union_all(
        [
            sources[patient_pillar.source]
            .filter(is_valid_label)
            .selectExpr("provider_id", "score AS label"),
            sources["providers"].selectExpr(
                "provider_id", "1 AS known", "int(is_md_do) AS mean_md_do"
            ),
            *(
                sources[name].selectExpr(
                    "provider_id",
                    f"double(score) AS mean_{name}",
                    f"if(score > 0 AND score <= {SCORE_SCALES[name]}, double(score), NULL)"
                    f" AS mean_valid_{name}",
                )
                for name in _OTHER_PILLARS
            ),
        ]
    )
    return (
        observations.groupBy("provider_id")
        .agg(*(avg(name).alias(name) for name in observations.columns[1:]))
        .filter("provider_id IS NOT NULL AND known IS NOT NULL")
        .selectExpr("* EXCEPT (known)", f"{is_held_out('provider_id')} AS held_out")
    )


def _with_prediction(
    providers: DataFrame, training_means: dict[str, float]
) -> DataFrame:
    missing_flags = {f"no_{name}": isnull(name) for name in training_means}
    assembler = VectorAssembler(
        inputCols=[*training_means, *missing_flags], outputCol="features"
    )
    features_df = assembler.transform(
        providers.withColumns(missing_flags).fillna(training_means)
    )
    # The normal equation solver needs one pass; a small L2 penalty handles collinear features.
    model = LinearRegression(solver="normal", regParam=0.01).fit(
        features_df.filter(IS_TRAINING)
    )
    return model.transform(features_df)
