"""Predict whether a provider is an MD or DO from its specialties."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from caregrade.models.errors import ConvergenceError
from caregrade.models.holdout import IS_TRAINING, Predictions, evaluate, is_held_out
from caregrade.sources.readers import Sources
from caregrade.sources.writers import materialize

# The largest value Spark accepts, so the vocabulary is never truncated.
_MAX_VOCAB_SIZE = 2**31 - 1


def predict_credential(sources: Sources, max_passes: int = 1000) -> Predictions:
    """Predict each provider's probability of being an MD or DO using logistic regression.

    Each specialty seen in training has two binary features: whether the provider has it, and
    whether it is the provider's lowest specialty ID. The baseline is the positive rate among
    training providers with the same lowest specialty ID. Raises ``ConvergenceError`` if the model
    does not converge within ``max_passes`` iterations.
    """
    providers = materialize(_labelled_providers(sources), "providers")
    training = providers.filter(IS_TRAINING)
    training_count, positive_rate = training.selectExpr(
        "count(*)", "coalesce(avg(int(label)), 0.5D)"
    ).first()

    if training_count and 0 < positive_rate < 1:
        predictions = _with_probability(providers, training_count, max_passes)
    else:
        predictions = providers.withColumn("probability", lit(positive_rate))

    baseline_rates = training.groupBy("lowest").agg(expr("avg(int(label)) AS baseline"))
    result = (
        predictions.join(materialize(baseline_rates, "shares"), "lowest", "left")
        .select("provider_id", "label", "held_out", "probability", "baseline")
        .fillna({"baseline": positive_rate})
    )
    return evaluate("credential", result, "probability", root=False)


def _labelled_providers(sources: Sources) -> DataFrame:
    specialties = (
        sources["provider_specialties"]
        .dropna()
        .groupBy("provider_id")
        .agg(
            F.min("specialty_id").alias("lowest_id"),
            expr("collect_set('has ' || specialty_id) AS specialties"),
        )
    )
    return (
        sources["providers"]
        .filter("provider_id IS NOT NULL")
        .groupBy("provider_id")
        .agg(expr("if(min(is_md_do) = max(is_md_do), min(is_md_do), NULL) AS label"))
        .join(specialties, "provider_id", "left")
        .selectExpr(
            "provider_id",
            "label",
            f"{is_held_out('provider_id')} AS held_out",
            "concat_ws(' ', 'lowest', lowest_id) AS lowest",
            "array_append(coalesce(specialties, array()), lowest) AS terms",
        )
    )


def _with_probability(
    providers: DataFrame, training_count: int, max_passes: int
) -> DataFrame:
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=_MAX_VOCAB_SIZE, binary=True
    ).fit(providers.filter(IS_TRAINING))
    features_df = vectorizer.transform(providers).withColumn(
        "target", col("label").cast("double")
    )
    # L2 regularization (a standard normal prior) keeps rare specialties near the overall rate.
    regression = LogisticRegression(
        labelCol="target",
        regParam=1 / training_count,
        standardization=False,
        maxIter=max_passes,
        tol=1e-4,
    )
    model = regression.fit(features_df.filter(IS_TRAINING))
    if model.summary.totalIterations >= max_passes:
        raise ConvergenceError(
            f"the credential model has not settled after {max_passes} passes"
        )
    return model.transform(features_df).withColumn(
        "probability", vector_to_array("probability")[1]
    )
