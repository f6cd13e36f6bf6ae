"""Data quality checks to run on the source tables before scoring."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from caregrade.frames import union_with_label
from caregrade.functions import pillar_values as values
from caregrade.functions.sql import all_of, literal
from caregrade.layout import CATEGORY_COLUMNS
from caregrade.sources.readers import Sources
from caregrade.spec import GRAIN_KEYS, Pillar, ScoringSpec
from caregrade.standard import STANDARD

# Expected unique key of each source. Sources not listed here are keyed by provider.
EXPECTED_KEYS = {
    "provider_specialties": GRAIN_KEYS["specialty"],
    "specialties": ("specialty_id",),
    "specialty_categories": ("specialty_id", "category_key"),
    "category_levels": ("category_key",),
    "cost_scores": GRAIN_KEYS["payer"],
    "experience_scores": GRAIN_KEYS["category"],
}


def validate_sources(sources: Sources) -> DataFrame:
    """Return one row per source with counts of null keys, duplicate rows and duplicate keys."""
    profiles = {
        name: profile_keys(df, EXPECTED_KEYS.get(name, GRAIN_KEYS["provider"]))
        for name, df in sources.items()
    }
    return union_with_label(profiles, "source_table")


def profile_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of null and uniqueness statistics for ``keys``, computed in a single scan."""
    keys_not_null = all_of(f"{key} IS NOT NULL" for key in keys)
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*keys)
        .agg(F.sum("copies").alias("rows"), count("*").alias("distinct_rows"))
        .selectExpr(
            "coalesce(sum(rows), 0) AS row_count",
            "coalesce(sum(rows - distinct_rows), 0) AS repeated_rows",
            f"coalesce(sum(if({keys_not_null}, 0, rows)), 0) AS null_key_rows",
            f"count_if({keys_not_null}) AS key_count",
            f"count_if({keys_not_null} AND rows > 1) AS repeated_keys",
            f"coalesce(max(if({keys_not_null}, rows, 0)), 0) AS largest_key_rows",
        )
    )


def audit_lexicographic_max(
    sources: Sources, spec: ScoringSpec = STANDARD
) -> DataFrame:
    """Return the source keys whose lexicographic max score is lower than their numeric max."""
    mismatches = {
        p.source: _find_lexicographic_max_mismatches(sources[p.source], p)
        for p in spec.pillars
        if p.is_text
    }
    findings_df = union_with_label(mismatches, "source_table")
    keys = (
        key
        for key in (*CATEGORY_COLUMNS, "specialty_id", "payer_group")
        if key in findings_df.columns
    )
    return findings_df.select(
        "source_table", "provider_id", *keys, "text_max", "numeric_max"
    )


def find_skewed_providers(df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return providers that account for at least ``min_share`` of rows with a non-null provider ID.

    The counts are exact: map-side aggregation reduces even the most skewed provider to one row
    per task, so a sketch would save little.
    """
    provider_ids_df = df.select("provider_id").dropna()
    return (
        provider_ids_df.groupBy("provider_id")
        .agg(count("*").alias("row_estimate"))
        .withColumn("total_rows", provider_ids_df.agg(count("*")).scalar())
        .filter(f"row_estimate >= total_rows * {literal(Decimal(str(min_share)))}")
    )


def reconcile_quality_scores(
    quality_scores: DataFrame,
    quality_detail: DataFrame,
    tolerance: Decimal = Decimal("0.10"),
) -> DataFrame:
    """Return quality scores more than ``tolerance`` from the provider's mean domain-level score.

    The two tables are delivered separately. The mean weights each domain by its measure count.
    """
    detail_totals_df = (
        quality_detail.filter("score IS NOT NULL AND measures > 0")
        .distinct()
        .groupBy("provider_id")
        .agg(
            F.sum("measures").alias("measures"),
            expr("sum(score * measures) AS weighted"),
        )
    )
    return (
        quality_scores.distinct()
        .join(detail_totals_df, "provider_id")
        .filter(f"abs(score * measures - weighted) > {literal(tolerance)} * measures")
        .selectExpr("* EXCEPT (weighted)", "double(weighted) / measures AS detail_mean")
    )


def _find_lexicographic_max_mismatches(
    scores_df: DataFrame, pillar: Pillar
) -> DataFrame:
    return (
        scores_df.dropna(subset=[*pillar.keys, "score"])
        .selectExpr(*pillar.keys, f"{values.prepare_score(pillar)} AS score")
        .groupBy(*pillar.keys)
        .agg(
            expr(values.max_value(pillar, "score"))
            .cast(values.STORED_DECIMAL)
            .alias("text_max"),
            F.max("score").cast(values.STORED_DECIMAL).alias("numeric_max"),
        )
        .filter("text_max != numeric_max")
    )
