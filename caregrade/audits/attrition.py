"""Audits of where providers and source rows are dropped in the scoring pipeline."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from caregrade.frames import union_all, union_with_label
from caregrade.functions.scores import IS_SCORED
from caregrade.functions.sql import case_when, is_in, literal
from caregrade.layout import CATEGORY_COLUMNS
from caregrade.operators import roster
from caregrade.sources.readers import Sources
from caregrade.spec import LevelOverride, Pillar, ScoringSpec
from caregrade.standard import STANDARD

# Per-grain SQL predicate for whether a source row matches the roster, given its provider's
# specialties.
_MATCH_CONDITIONS = {
    "provider": "true",
    "specialty": "array_contains(practised, specialty_id)",
    "category": "arrays_overlap(practised, _reached_by)",
    "payer": "array_contains(practised, specialty_id) AND payer_group IS NOT NULL",
}
_KEY_TYPES = {
    "specialty_id": "bigint",
    "payer_group": "string",
    "category_key": "bigint",
    "category_name": "string",
}


def provider_funnel(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct providers at each stage, numbering the stages in input order."""
    return union_all(
        df.selectExpr(
            f"{stage_number} AS stage_number",
            f"{literal(name)} AS stage",
            "count(DISTINCT provider_id) AS provider_count",
        )
        for stage_number, (name, df) in enumerate(stages.items(), start=1)
    )


def find_dropped_providers(sources: Sources, raw_df: DataFrame) -> DataFrame:
    """Return each known provider with no published score, along with the first step it failed."""
    dfs_by_flag = {
        "known": sources["providers"],
        "has_specialty": sources["provider_specialties"].filter(
            "specialty_id IS NOT NULL"
        ),
        "has_category": roster.scorable_specialties(sources),
        "listed": sources["office_visit_providers"],
    }
    flags_df = union_all(
        [
            *(
                df.selectExpr("provider_id", f"true AS {flag}")
                for flag, df in dfs_by_flag.items()
            ),
            raw_df.filter(IS_SCORED).selectExpr(
                "provider_id", "true AS eligible", "score IS NOT NULL AS published"
            ),
        ]
    )
    flag_aggs = (
        expr(f"count_if({flag}) > 0 AS {flag}") for flag in flags_df.columns[1:]
    )
    reason = case_when(
        [
            ("NOT has_specialty", "'no_specialty'"),
            ("NOT has_category", "'no_category'"),
            ("NOT eligible", "'not_eligible'"),
            ("NOT listed", "'not_in_office_list'"),
        ],
        otherwise="'null_scores'",
    )
    return (
        flags_df.groupBy("provider_id")
        .agg(*flag_aggs)
        .filter("provider_id IS NOT NULL AND known AND NOT published")
        .selectExpr("provider_id", f"{reason} AS reason")
    )


def summarize_level_overrides(sources: Sources, override: LevelOverride) -> DataFrame:
    """Count overridden and unaffected providers per override category and listed care level."""
    conditions = {
        "overridden_providers": "NOT is_md_do",
        "md_do_providers": "is_md_do",
        "unknown_providers": "is_md_do IS NULL",
    }
    return (
        roster.filter_roster(roster.build_roster(roster.deduplicate_directory(sources)))
        .filter(is_in("category_key", override.category_keys))
        .selectExpr(
            "provider_id", "is_md_do", "category_key", "care_level AS listed_level"
        )
        .distinct()
        .groupBy("category_key", "listed_level")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def summarize_unmatched_scores(
    sources: Sources, spec: ScoringSpec = STANDARD
) -> DataFrame:
    """Count each pillar source's rows and providers by roster match outcome.

    This avoids expanding the roster: a row matches if and only if its provider has the row's
    specialty, or a specialty that maps to the row's category.
    """
    pillars = {pillar.source: pillar for pillar in spec.pillars}
    key_counts_df = union_with_label(
        {
            name: _count_by_join_key(sources[name], pillar)
            for name, pillar in pillars.items()
        },
        "source_table",
    )
    known_df = sources["providers"].selectExpr("provider_id", "true AS known")
    providers_df = (
        union_all([known_df, roster.scorable_specialties(sources)])
        .groupBy("provider_id")
        .agg(
            expr("bool_or(known) AS known"),
            expr("collect_set(specialty_id) AS practised"),
        )
    )
    outcome = case_when(
        [
            ("provider_id IS NULL", "'no_provider'"),
            ("known IS NULL", "'unknown_provider'"),
            ("size(practised) = 0", "'off_roster'"),
            *(
                (
                    f"source_table = '{name}' AND ({_MATCH_CONDITIONS[p.grain]}) IS NOT TRUE",
                    "'no_match'",
                )
                for name, p in pillars.items()
            ),
            ("null_score", "'null_score'"),
        ],
        otherwise="'matched'",
    )
    return (
        key_counts_df.join(providers_df.hint("merge"), "provider_id", "left")
        .join(roster.category_specialties(sources), list(CATEGORY_COLUMNS), "left")
        .selectExpr("source_table", f"{outcome} AS outcome", "provider_id", "rows")
        .groupBy("source_table", "outcome")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("provider_id").alias("provider_count"),
        )
    )


def _count_by_join_key(scores_df: DataFrame, pillar: Pillar) -> DataFrame:
    """Count a source's rows per join key, adding any missing key columns as nulls."""
    missing_keys = [key for key in _KEY_TYPES if key not in pillar.keys]
    return (
        scores_df.groupBy(*pillar.keys, expr("score IS NULL AS null_score"))
        .agg(count("*").alias("rows"))
        .selectExpr("*", *(f"{_KEY_TYPES[key]}(NULL) AS {key}" for key in missing_keys))
    )
