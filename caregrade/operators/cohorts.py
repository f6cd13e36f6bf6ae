"""Assign office-visit providers to cohorts based on the categories their specialties map to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from caregrade.frames import union_all
from caregrade.functions.sql import case_when, is_in, literal
from caregrade.sources.readers import Sources
from caregrade.spec import ScoringSpec


def tag_cohorts(sources: Sources, spec: ScoringSpec) -> DataFrame:
    """Return one row per office-visit provider, specialty and category, with one-hot cohort flags."""
    specialties = sources["provider_specialties"].distinct().hint("merge")
    categories = (
        sources["specialty_categories"]
        .select("specialty_id", "category_key")
        .distinct()
    )
    return (
        sources["office_visit_providers"]
        .distinct()
        .join(specialties, "provider_id", "left")
        .join(categories, "specialty_id", "left")
        .selectExpr(
            "provider_id", "specialty_id", "category_key", *_category_flags(spec)
        )
    )


def provider_cohorts(sources: Sources, spec: ScoringSpec) -> DataFrame:
    """Return one row per office-visit provider, with a flag set for each cohort it belongs to.

    Flags are pre-aggregated by specialty, so the join never fans out to one row per category.
    """
    default_flags = {
        cohort.name: int(not cohort.category_keys) for cohort in spec.cohorts
    }
    specialty_flags = (
        sources["specialty_categories"]
        .selectExpr("specialty_id", *_category_flags(spec))
        .groupBy("specialty_id")
        .agg(*_flag_aggregates(spec))
    )
    provider_flags = (
        sources["provider_specialties"]
        .filter("provider_id IS NOT NULL")
        .join(specialty_flags, "specialty_id", "left")
        .fillna(default_flags)
    )
    office_visit_providers = sources["office_visit_providers"].selectExpr(
        "provider_id", "true AS _listed"
    )
    return (
        union_all([office_visit_providers, provider_flags])
        .groupBy("provider_id")
        .agg(expr("bool_or(_listed) AS _listed"), *_flag_aggregates(spec))
        .filter("_listed")
        .drop("_listed")
        .fillna(default_flags)
    )


def merge_flags(flags: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Aggregate stored tags or flags to one row per provider, so joins cannot duplicate scores."""
    return flags.groupBy("provider_id").agg(*_flag_aggregates(spec))


def _category_flags(spec: ScoringSpec) -> list[str]:
    """Return a 0/1 SQL expression per cohort, based on the nullable ``category_key`` column."""
    [default_cohort] = (
        cohort.name for cohort in spec.cohorts if not cohort.category_keys
    )
    cohort_expr = case_when(
        (
            (is_in("category_key", c.category_keys), literal(c.name))
            for c in spec.cohorts
        ),
        otherwise=literal(default_cohort),
    )
    return [
        f"int({cohort_expr} = {literal(name)}) AS `{name}`"
        for name in spec.cohort_names
    ]


def _flag_aggregates(spec: ScoringSpec) -> list[Column]:
    return [expr(f"max(int(`{name}`)) AS `{name}`") for name in spec.cohort_names]
