"""Explode packed provider rows into one row per category, care level and payer.

Only two lookup tables are joined here, so output rows stay in their packed row's partition. No
step produces duplicates, so the result needs no aggregation or deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from caregrade.functions import pillar_values as values
from caregrade.functions.sql import all_of
from caregrade.layout import CATEGORY_COLUMNS
from caregrade.operators.lanes import BUCKET_KEY
from caregrade.operators.packing import map_key
from caregrade.operators.payers import complete_payers
from caregrade.operators.roster import category_specialties, should_override
from caregrade.sources.readers import Sources
from caregrade.spec import Pillar, ScoringSpec


def unpack_categories(
    packed_df: DataFrame, sources: Sources, spec: ScoringSpec
) -> DataFrame:
    """Explode each packed row by category and care level, leaving the payer arrays packed.

    ``_route`` holds the provider's specialties that map to the category. Only the row for the
    first of them is kept, and each pillar takes its maximum value across all of them.
    """
    categories_df = category_specialties(sources).selectExpr(
        "*", "explode(_reached_by) AS specialty_id"
    )
    levels_df = (
        sources["category_levels"]
        .groupBy("category_key")
        .agg(expr("collect_set(struct(care_level)).care_level AS _levels"))
    )
    override = spec.level_override
    has_single_specialty = "size(_specialties) = 1 OR size(_reached_by) = 1"
    matched_specialties = f"if({has_single_specialty}, array(specialty_id), array_intersect(_specialties, _reached_by))"
    care_levels = (
        f"if({should_override(override)}, array({override.care_level}), _levels)"
    )
    return (
        packed_df.selectExpr("*", "explode(_specialties) AS specialty_id")
        .join(categories_df, "specialty_id")
        .selectExpr("*", f"{matched_specialties} AS _route")
        .filter("get(_route, 0) = specialty_id")
        .selectExpr(
            *BUCKET_KEY,
            "is_md_do",
            *CATEGORY_COLUMNS,
            "_payers",
            *(
                f"{_merge_across_specialties(pillar, spec)} AS `{pillar.name}`"
                for pillar in spec.pillars
            ),
        )
        .join(levels_df, "category_key", "left")
        .selectExpr("*", f"explode_outer({care_levels}) AS care_level")
    )


def unpack_payers(categories_df: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Explode each category row by payer, converting blank payers to null."""
    return _select_slot_values(_explode_slots(categories_df), spec)


def unpack_completed_payers(categories_df: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Explode by payer, expand blank payers, and drop rows that are duplicates after defaults.

    A duplicate only arises when a blank payer expands to a payer the provider already has, with
    the same values. Both rows come from the same packed row, so a filter is enough to remove it.
    """
    payer_slot = "int(array_position(_payers, payer_group)) - 1"
    equality_checks = [
        f"{values.fill_default(pillar, _slot_value(pillar, '_slot'))} = "
        f"{values.fill_default(pillar, _slot_value(pillar, payer_slot))}"
        for pillar in spec.payer_pillars
    ]
    is_duplicate = all_of(["_slot = 0", f"{payer_slot} > 0", *equality_checks])
    completed_df = complete_payers(_explode_slots(categories_df), spec.payers)
    return _select_slot_values(completed_df.filter(f"NOT {is_duplicate}"), spec)


def _merge_across_specialties(pillar: Pillar, spec: ScoringSpec) -> str:
    packed_col = f"`{pillar.name}`"
    if pillar.grain == "provider":
        return values.prepare_matched_value(pillar, packed_col)
    if pillar.grain == "category":
        return values.prepare_matched_value(pillar, f"{packed_col}[{map_key(pillar)}]")

    missing_value = values.prepare_matched_value(
        pillar, values.typed_literal(pillar, None)
    )
    merge_lambda = f"(_a, _b) -> {values.greatest_value(pillar, '_a', '_b')}"
    if pillar.grain == "payer":
        missing_value = f"array_repeat({missing_value}, {len(spec.payers) + 1})"
        merge_lambda = f"(_best, _next) -> zip_with(_best, _next, {merge_lambda})"
    first_value = f"coalesce({packed_col}[_route[0]], {missing_value})"
    all_values = (
        f"transform(_route, _step -> coalesce({packed_col}[_step], {missing_value}))"
    )
    return f"if(size(_route) = 1, {first_value}, aggregate({all_values}, {first_value}, {merge_lambda}))"


def _explode_slots(categories_df: DataFrame) -> DataFrame:
    return (
        categories_df.selectExpr("*", "posexplode(_payers) AS (_slot, _code)")
        .filter("_code IS NOT NULL")
        .selectExpr("*", "nullif(_code, '') AS payer_group")
    )


def _select_slot_values(df: DataFrame, spec: ScoringSpec) -> DataFrame:
    return df.withColumns(
        {p.name: expr(_slot_value(p, "_slot")) for p in spec.payer_pillars}
    )


def _slot_value(pillar: Pillar, slot: str) -> str:
    return f"get(`{pillar.name}`, {slot})"
