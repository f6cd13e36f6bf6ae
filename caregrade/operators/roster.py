"""Build the roster: the provider, category, care level and payer combinations to score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from caregrade.frames import union_all
from caregrade.functions.sql import is_in
from caregrade.layout import CATEGORY_COLUMNS
from caregrade.operators.lanes import (
    replicate_to_buckets,
    join_on_buckets,
    payer_bucket,
    find_extra_buckets,
)
from caregrade.operators.partitioning import (
    repartition_by_bucket,
    repartition_by_provider,
)
from caregrade.sources.readers import Sources
from caregrade.spec import LevelOverride, ScoringSpec

HAS_NAMED_CATEGORY = "specialty_id IS NOT NULL AND category_name != ''"


def build_roster(sources: Sources) -> DataFrame:
    """Join every provider row to its specialties, categories and listed care levels.

    Unmatched providers are kept and duplicate source rows fan out, so the result reflects the
    directory as delivered. The left join to specialties is split into an inner join and an anti
    join, because Spark can split a skewed provider's specialty rows across tasks only in an
    inner join.
    """
    providers = sources["providers"]
    provider_specialties = sources["provider_specialties"]
    unmatched_df = providers.join(
        provider_specialties.select("provider_id").distinct(), "provider_id", "anti"
    )
    return (
        union_all([providers.join(provider_specialties, "provider_id"), unmatched_df])
        .join(sources["specialties"], "specialty_id", "left")
        .join(sources["specialty_categories"], "specialty_id", "left")
        .join(sources["category_levels"], "category_key", "left")
        .selectExpr(
            "provider_id",
            "is_md_do",
            "specialty_id",
            "nullif(specialty_code, '') AS specialty_code",
            "category_key",
            "nullif(category_name, '') AS category_name",
            "care_level",
        )
    )


def should_override(override: LevelOverride) -> str:
    """Return a SQL predicate for rows the override applies to. A null credential never matches."""
    return f"(NOT is_md_do AND {is_in('category_key', override.category_keys)})"


def override_level(roster: DataFrame, override: LevelOverride) -> DataFrame:
    """Apply the care level override to providers without an MD or DO degree, then deduplicate."""
    level_expr = f"if({should_override(override)}, {override.care_level}, care_level)"
    return roster.withColumn("care_level", expr(level_expr)).distinct()


def filter_roster(roster: DataFrame) -> DataFrame:
    """Keep the rows that have a specialty and a named category, with or without a care level."""
    return roster.filter(HAS_NAMED_CATEGORY)


def join_roster_payers(
    roster: DataFrame, sources: Sources, spec: ScoringSpec
) -> DataFrame:
    """Join each roster row to every payer that its provider has costs for, under any specialty."""
    costs_df = sources["cost_scores"]
    payers_df = costs_df.select("provider_id", "payer_group").distinct()
    replicated_df = repartition_by_bucket(
        replicate_to_buckets(roster, find_extra_buckets(costs_df, spec)),
        sources["providers"],
    )
    return join_on_buckets(
        replicated_df, payers_df.selectExpr("*", payer_bucket("payer_group", spec))
    ).drop("_lane")


def deduplicate_directory(sources: Sources) -> dict[str, DataFrame]:
    """Return the sources with the provider tables deduplicated to prevent join fan-out."""
    return {
        **sources,
        "providers": repartition_by_provider(
            sources["providers"].distinct(), sources["providers"]
        ),
        "provider_specialties": sources["provider_specialties"].distinct(),
    }


def category_roster(sources: Sources, spec: ScoringSpec) -> DataFrame:
    """Return the distinct provider, specialty, category and care level combinations to score."""
    expanded_df = build_roster(deduplicate_directory(sources))
    return filter_roster(override_level(expanded_df, spec.level_override))


def provider_roster(sources: Sources, spec: ScoringSpec) -> DataFrame:
    """Return the category roster joined to each provider's payers."""
    return join_roster_payers(category_roster(sources, spec), sources, spec)


def named_categories(sources: Sources) -> DataFrame:
    """Return the specialty and category pairs that can be scored."""
    return sources["specialty_categories"].filter(HAS_NAMED_CATEGORY)


def scorable_specialties(sources: Sources) -> DataFrame:
    """Return the provider specialty rows that map to at least one named category."""
    return sources["provider_specialties"].join(
        named_categories(sources), "specialty_id", "semi"
    )


def rostered_providers(sources: Sources) -> DataFrame:
    """Return the distinct providers on the roster without building the full roster."""
    scorable_ids_df = scorable_specialties(sources).select("provider_id").distinct()
    return (
        sources["providers"]
        .select("provider_id")
        .distinct()
        .join(scorable_ids_df, "provider_id")
    )


def category_specialties(sources: Sources) -> DataFrame:
    """Return one row per named category, with the specialties that map to it in ``_reached_by``."""
    specialty_ids = expr("collect_set(specialty_id) AS _reached_by")
    return named_categories(sources).groupBy(*CATEGORY_COLUMNS).agg(specialty_ids)


def filter_to_providers(df: DataFrame, providers: DataFrame | None) -> DataFrame:
    """Keep the rows of the given providers, or all rows if ``providers`` is None."""
    return df if providers is None else df.join(providers, "provider_id", "semi")


def distinct_specialties(provider_specialties: DataFrame) -> DataFrame:
    """Return distinct non-null provider and specialty pairs, even those not in any lookup."""
    return (
        provider_specialties.select("provider_id", "specialty_id").dropna().distinct()
    )
