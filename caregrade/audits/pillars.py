"""Coverage, imputation and range checks on the pillar values used in scoring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from caregrade.frames import union_all
from caregrade.functions import pillar_values as values
from caregrade.functions.scores import IS_SCORED, is_office_visit
from caregrade.functions.sql import array, case_when, is_in, literal
from caregrade.layout import SCORE_KEY
from caregrade.operators.release import COMPOSITE_SCORE
from caregrade.operators.scoring import is_required_pillar_missing, pillar_points
from caregrade.sources.readers import Sources
from caregrade.sources.schemas import SCORE_SCALES
from caregrade.spec import ScoringSpec
from caregrade.standard import STANDARD

COVERED_PILLARS = ("aoc", "experience", "patient", "cost")


def provider_pillar_profile(
    raw_df: DataFrame, spec: ScoringSpec = STANDARD
) -> DataFrame:
    """Compute each provider's mean value per pillar across its scored categories.

    Each category counts once, using each pillar's maximum across payers. The office-visit
    category is excluded by key, regardless of its name.
    """
    pillars = spec.stored_pillars
    category_max_df = (
        raw_df.filter(
            f"{IS_SCORED} AND category_key != {spec.office_visit.category_key}"
        )
        .selectExpr(
            "provider_id",
            "category_key",
            *(f"{values.from_stored(p)} AS `{p.name}`" for p in pillars),
        )
        .groupBy("provider_id", "category_key")
        .agg(
            *(
                expr(f"{values.max_value(p, f'`{p.name}`')} AS `{p.name}`")
                for p in pillars
            )
        )
    )
    mean_aggs = (
        expr(f"double(sum(`{p.name}`)) / count(*) AS {p.name}_mean") for p in pillars
    )
    return category_max_df.groupBy("provider_id").agg(*mean_aggs)


def compute_coverage(raw_df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Return one row of exact distinct counts over the scored rows matching each named condition.

    A condition ``x`` produces ``x_keys`` (provider, category and payer), ``x_provider_payers``
    and ``x_providers``. Each level is rolled up from the previous one, so rows are scanned once.
    """

    def build_aggs(template: str) -> list[Column]:
        return [expr(template.format(name=name)) for name in conditions]

    flag_aggs = (
        expr(f"bool_or({condition}) AS {name}_passed")
        for name, condition in conditions.items()
    )
    return (
        raw_df.filter(IS_SCORED)
        .groupBy(*SCORE_KEY)
        .agg(*flag_aggs)
        .groupBy("provider_id", "payer_group")
        .agg(*build_aggs("count_if({name}_passed) AS {name}_keys"))
        .groupBy("provider_id")
        .agg(
            *build_aggs("sum({name}_keys) AS {name}_keys"),
            *build_aggs("count_if({name}_keys > 0) AS {name}_payers"),
        )
        .agg(
            *build_aggs("count_if({name}_keys > 0) AS {name}_providers"),
            *build_aggs("coalesce(sum({name}_keys), 0) AS {name}_keys"),
            *build_aggs("coalesce(sum({name}_payers), 0) AS {name}_provider_payers"),
        )
    )


def pillar_coverage(raw_df: DataFrame, spec: ScoringSpec = STANDARD) -> DataFrame:
    """Count providers and keys with measured aoc, experience, patient or cost values, in one row.

    Values equal to the pillar default and placeholders in office-visit rows are excluded.
    """
    non_default_conditions = {
        name: f"{values.as_number(spec.pillar(name))} != {literal(spec.pillar(name).default)}"
        for name in COVERED_PILLARS
    }
    counts_df = compute_coverage(
        raw_df.filter(f"NOT {is_office_visit(spec)}"), non_default_conditions
    )
    aoc_count_df = count_nonzero_aoc_providers(provider_pillar_profile(raw_df, spec))
    return counts_df.select(
        "aoc_providers",
        "aoc_keys",
        "experience_keys",
        "patient_providers",
        "patient_keys",
        "cost_provider_payers",
        aoc_count_df.scalar().alias("profile_aoc_providers"),
    )


def count_nonzero_aoc_providers(profile_df: DataFrame) -> DataFrame:
    """Count the profiled providers with a nonzero mean aoc, returned as column ``total``."""
    return profile_df.selectExpr("count_if(aoc_mean != 0) AS total")


def no_score_reasons(
    category_scores: DataFrame, spec: ScoringSpec = STANDARD
) -> DataFrame:
    """Count unscored rows and their providers by care level and first applicable reason."""
    missing_pillars = ", ".join(
        f"if({is_required_pillar_missing(p, category_scores.schema[p.name].dataType, spec)}, '{p.name}', NULL)"
        for p in spec.pillars
    )
    md_do_levels = [level for level, gate in spec.gates.items() if gate.md_do_only]
    reason = case_when(
        [
            (is_office_visit(spec), "'office_credential'"),
            (f"({is_in('care_level', spec.gates)}) IS NOT TRUE", "'no_level'"),
            (
                f"{is_in('care_level', md_do_levels)} AND is_md_do IS NOT TRUE",
                "'credential'",
            ),
        ],
        otherwise=f"concat_ws('+', {missing_pillars})",
    )
    return (
        category_scores.filter(f"NOT {IS_SCORED}")
        .selectExpr("provider_id", "care_level", f"{reason} AS reason")
        .groupBy("care_level", "reason")
        .agg(
            count("*").alias("row_count"),
            count_distinct("provider_id").alias("provider_count"),
        )
    )


def off_scale_pillars(
    category_scores: DataFrame, spec: ScoringSpec = STANDARD
) -> DataFrame:
    """Find each provider's pillar values that are outside the source's scale and affect a score.

    Scoring does not validate ranges, so a quality of 72 instead of 0.72 is used as is.
    """
    violations = array(
        f"if({values.as_number(p)} NOT BETWEEN 0 AND {SCORE_SCALES[p.source]}"
        f" AND {pillar_points(p, spec)} > 0,"
        f" struct({literal(p.name)} AS pillar, {values.as_number(p)} AS value), NULL)"
        for p in spec.pillars
    )
    return (
        category_scores.filter("score IS NOT NULL")
        .selectExpr("provider_id", "score", f"inline({violations})")
        .filter("pillar IS NOT NULL")
        .groupBy("provider_id", "pillar", "value")
        .agg(
            count("*").alias("row_count"),
            expr(f"max({COMPOSITE_SCORE}) AS highest_score"),
        )
    )


def compute_imputation_rates(
    category_scores: DataFrame, sources: Sources, spec: ScoringSpec = STANDARD
) -> DataFrame:
    """Compute per-category counts and rates of scored rows with imputed patient or quality values.

    The score table cannot distinguish a measured value from an identical default, so the sources
    are checked. A value counts as remapped only if it never appears as one of the provider's
    original scores.
    """
    patient = spec.pillar("patient")
    quality = spec.pillar("quality")
    remapped_to = (
        f"if({is_in('score', patient.remap)}, {values.prepare_score(patient)}, NULL)"
    )
    source_scores_df = union_all(
        [
            sources[patient.source].selectExpr(
                "provider_id",
                "score AS patient_score",
                f"{remapped_to} AS remapped_to",
                f"if({is_in('score', patient.remap.values())}, score, NULL) AS scored_outright",
            ),
            sources[quality.source].selectExpr("provider_id", "score AS quality_score"),
        ]
    )
    provider_summary_df = source_scores_df.groupBy("provider_id").agg(
        expr("count(patient_score) > 0 AS has_patient"),
        expr("count(quality_score) > 0 AS has_quality"),
        expr(
            "array_except(collect_set(remapped_to), collect_set(scored_outright)) AS remaps"
        ),
    )
    conditions = {
        "patient_defaulted": "has_patient IS NOT TRUE",
        "patient_remapped": f"array_contains(remaps, {values.from_stored(patient)})",
        "quality_defaulted": "has_quality IS NOT TRUE",
    }
    return (
        category_scores.filter(IS_SCORED)
        .groupBy("provider_id", "category_key", "patient")
        .agg(count("*").alias("rows"))
        .join(provider_summary_df.hint("merge"), "provider_id", "left")
        .groupBy("category_key")
        .agg(
            F.sum("rows").alias("scored_rows"),
            *(
                expr(f"sum(if({condition}, rows, 0)) AS {name}")
                for name, condition in conditions.items()
            ),
            expr(
                f"sum(if({' OR '.join(conditions.values())}, rows, 0)) / sum(rows) AS imputed_share"
            ),
        )
    )
