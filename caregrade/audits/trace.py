"""Trace selected providers through the scoring stages to investigate a disputed score."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from caregrade.audits.spot_checks import drill_down_stage
from caregrade.frames import create_empty_df, union_all, union_with_label
from caregrade.functions.pillar_values import stored_type
from caregrade.operators import pillars, scoring
from caregrade.operators.roster import filter_to_providers
from caregrade.plans.stages import ScoringPlan
from caregrade.plans.steps import get_step
from caregrade.sources.readers import Sources
from caregrade.sources.schemas import (
    EXTRACT_METADATA_COLUMNS,
    SCORING_SOURCES,
    SOURCE_SCHEMAS,
)
from caregrade.sources.writers import materialize
from caregrade.spec import ScoringSpec
from caregrade.standard import STANDARD


def _build_specialty_stage(plan: ScoringPlan) -> DataFrame:
    assembled_df = get_step("assemble_pillars").rows(plan)
    collapsed_df = pillars.collapse_pillars(
        assembled_df, plan.spec, keep_apart=["specialty_id"]
    )
    return scoring.cast_to_storage_types(collapsed_df, plan.spec.pillars)


# Stages available in a trace, in pipeline order.
TRACE_STAGES: dict[str, Callable[[ScoringPlan], DataFrame]] = {
    "roster": get_step("override_level").rows,
    "specialty": _build_specialty_stage,
    "category": get_step("category_scores").rows,
    "office_visit": get_step("office_visit_rows").rows,
    "published": get_step("publish_scores").rows,
}

_SCORED_STAGES = {"category", "office_visit", "published"}


def select_providers(
    sources: Sources,
    provider_ids: Collection[int] = (),
    equals: Mapping[str, object] | None = None,
    spec: ScoringSpec = STANDARD,
) -> DataFrame:
    """Return the distinct providers in ``provider_ids`` that have a roster row matching ``equals``.

    Either filter may be omitted, but not both.
    """
    if not provider_ids and not equals:
        raise ValueError("choose providers by id or by the values of a roster row")
    providers_df = sources["providers"]
    if provider_ids:
        providers_df = providers_df.filter(col("provider_id").isin(list(provider_ids)))
    if equals:
        stage = "provider_roster" if "payer_group" in equals else "filter_roster"
        providers_df = drill_down_stage(
            {**sources, "providers": providers_df}, stage, equals, spec
        )
    return providers_df.select("provider_id").distinct()


def trace_providers(
    sources: Sources,
    providers_df: DataFrame,
    stages: Sequence[str] | None = None,
    spec: ScoringSpec = STANDARD,
) -> DataFrame:
    """Return the providers' rows at each ``stage``, defaulting to all :data:`TRACE_STAGES`.

    The output schema is the same for any choice of stages; columns missing from a stage are null.
    Each source is scanned once and filtered to the providers, and all stages reuse those rows.
    """
    stages = stages or list(TRACE_STAGES)
    unknown_stages = sorted(set(stages) - set(TRACE_STAGES))
    if unknown_stages:
        raise ValueError(
            f"unknown stages {unknown_stages}; expected some of {', '.join(TRACE_STAGES)}"
        )

    ids_df = materialize(providers_df.select("provider_id").distinct(), "chosen")
    plan = ScoringPlan(
        {
            name: _filter_source_by_providers(ids_df, sources, name)
            for name in SCORING_SOURCES
        },
        spec,
    )
    if len(_SCORED_STAGES.intersection(stages)) > 1:
        plan = plan.with_stored("category_scores")

    empty_df = create_empty_df(ids_df.sparkSession, _trace_schema(spec))
    stages_df = union_with_label(
        {name: TRACE_STAGES[name](plan) for name in stages}, "stage"
    )
    return union_all([empty_df, stages_df]).select(*empty_df.columns)


def _filter_source_by_providers(
    providers_df: DataFrame, sources: Sources, name: str
) -> DataFrame:
    """Deduplicate a source, filter it to the given providers and materialize the result.

    Lookup tables, which have no ``provider_id``, are returned with all their rows.
    """
    columns = [
        column
        for column in SOURCE_SCHEMAS[name].names
        if column not in EXTRACT_METADATA_COLUMNS
    ]
    source_df = sources[name].select(*columns)
    if "provider_id" not in columns:
        return source_df
    return materialize(filter_to_providers(source_df.distinct(), providers_df), name)


def _trace_schema(spec: ScoringSpec) -> StructType:
    pillar_ddl = ", ".join(
        f"`{pillar.name}` {stored_type(pillar)}" for pillar in spec.stored_pillars
    )
    return StructType.fromDDL(
        "stage string, provider_id bigint, is_md_do boolean, specialty_id bigint,"
        " specialty_code string, category_key bigint, category_name string, care_level int,"
        f" payer_group string, {pillar_ddl}, score_flag string, den int, score double,"
        " composite_score double"
    )
