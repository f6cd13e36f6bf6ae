"""Aggregate all sources into compact nested rows, a single row for most providers.

A provider is scored once for every category and payer, so the score table is far larger than
its sources. Joining and grouping at that size is what makes scoring slow. Instead each source
is aggregated to its own grain and nested into the provider's row, and
:mod:`caregrade.operators.unpacking` explodes that row at the very end without a shuffle.

Nested columns do not grow with the number of source rows. Scores are aggregated map-side before
the shuffle, specialties and categories are kept only if they are in the category lookup, and the
standard payers are stored in a fixed number of array slots. Each non-standard payer gets its own
row, and :mod:`caregrade.operators.lanes` distributes those rows across tasks.

``provider_filter`` limits the work to the providers in a DataFrame. It is applied after
aggregation, so it cannot shuffle a hot key's raw rows into one partition; Spark pushes it down to
the scan whenever it is small enough to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr, struct

from caregrade.frames import union_all
from caregrade.functions import pillar_values as values
from caregrade.functions.credentials import collect_credentials
from caregrade.functions.sql import array, literal
from caregrade.operators.lanes import BUCKET_KEY, payer_bucket
from caregrade.operators.roster import (
    named_categories,
    filter_to_providers,
    scorable_specialties,
)
from caregrade.sources.readers import Sources
from caregrade.spec import Pillar, ScoringSpec

_SLOTS_PER_MASK = 64


def pack_providers(
    sources: Sources,
    spec: ScoringSpec,
    provider_filter: DataFrame | None = None,
    pillars: Sequence[Pillar] | None = None,
) -> DataFrame:
    """Build one row per rostered provider and credential with all payer-independent attributes.

    ``_specialties`` lists the provider's specialties. A pillar at provider grain is a scalar
    column; one at specialty or category grain is a map from :func:`map_key` to the value.
    ``pillars`` limits the row to a subset of the pillars.
    """
    pillars = spec.pillars if pillars is None else pillars
    map_pillars = [
        pillar
        for pillar in spec.pillars_by("specialty", "category")
        if pillar in pillars
    ]
    scalar_pillars = [
        pillar for pillar in spec.pillars_by("provider") if pillar in pillars
    ]
    nested_df = _aggregate_nested_attributes(sources, map_pillars, provider_filter)
    scalar_df = _aggregate_scalar_attributes(sources, scalar_pillars, provider_filter)
    return scalar_df.join(nested_df.hint("merge"), "provider_id")


def join_payers(
    providers: DataFrame,
    sources: Sources,
    spec: ScoringSpec,
    provider_filter: DataFrame | None = None,
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join packed providers to their payers; a provider without cost rows gets a blank payer.

    Slots 1 to n represent the standard payers and slot 0 a blank payer. ``_payers`` holds the
    code of each slot in use, with ``''`` for blank, and null for unused slots. Each payer pillar
    is a map from specialty to one value per slot. A non-standard payer gets its own row, in which
    it takes slot 0.

    Those rows are joined by bucket. ``repartition_fn`` hash-partitions both sides by provider and
    bucket into the output partitioning, so the join needs no additional shuffle.
    """
    costs_df = _aggregate_costs(sources, spec, provider_filter)
    default_bucket_df = costs_df.groupBy("provider_id").agg(
        collect_set("_lane").alias("_lanes"),
        *_payer_slot_aggregates(spec, "_lane = 0", "''"),
    )
    # A filter on the bucket would be pushed down and cause a second scan of the costs. Exploding
    # drops the same rows after the shuffle, so both branches reuse the same exchange.
    nonstandard_df = costs_df.withColumn(
        "_lane", expr("explode(array_remove(array(_lane), 0))")
    )
    extra_buckets_df = (
        (
            repartition_fn(nonstandard_df)
            if repartition_fn
            else nonstandard_df.repartition(*BUCKET_KEY)
        )
        .groupBy(*BUCKET_KEY, "_other_payer")
        .agg(
            struct(*_payer_slot_aggregates(spec, "true", "_other_payer")).alias(
                "_other"
            )
        )
        .drop("_other_payer")
    )
    replicated_df = providers.join(
        default_bucket_df.hint("merge"), "provider_id", "left"
    ).selectExpr("* EXCEPT (_lanes)", "explode(coalesce(_lanes, array(0))) AS _lane")
    if repartition_fn:
        replicated_df = repartition_fn(replicated_df)
        extra_buckets_df = extra_buckets_df.hint("shuffle_hash")
    return replicated_df.join(extra_buckets_df, list(BUCKET_KEY), "left").selectExpr(
        *(f"`{name}`" for name in providers.columns),
        "_lane",
        *(
            f"coalesce(_other.`{p.name}`, `{p.name}`) AS `{p.name}`"
            for p in spec.payer_pillars
        ),
        "coalesce(_other._payers, _payers, array('')) AS _payers",
    )


def map_key(pillar: Pillar) -> str:
    """Return the SQL expression for the map key of a specialty or category pillar.

    Category names are long, so categories are keyed by a hash. Only categories in the lookup
    are hashed, so 64 bits are enough to avoid collisions.
    """
    if pillar.grain == "specialty":
        return "specialty_id"
    return "xxhash64(category_key, category_name)"


def _aggregate_scalar_attributes(
    sources: Sources, pillars: Sequence[Pillar], provider_filter: DataFrame | None
) -> DataFrame:
    """Compute credentials and provider-level values in one aggregation over their sources."""
    directory_df = sources["providers"].selectExpr("*", "true AS _listed")
    score_dfs = (
        sources[p.source].selectExpr("provider_id", _sort_key(p)) for p in pillars
    )
    credentials = expr(f"{collect_credentials('_listed')} AS _credentials")
    aggregated_df = (
        union_all([directory_df, *score_dfs])
        .groupBy("provider_id")
        .agg(credentials, *_max_aggregates(pillars))
    )
    return (
        filter_to_providers(aggregated_df, provider_filter)
        .selectExpr("* EXCEPT (_credentials)", "inline(_credentials)")
        .filter("_held")
        .drop("_held")
    )


def _aggregate_nested_attributes(
    sources: Sources, pillars: Sequence[Pillar], provider_filter: DataFrame | None
) -> DataFrame:
    """Collect specialties and pillar maps, deduplicating entries before shuffling by provider."""
    entry_dfs = [
        scorable_specialties(sources).distinct(),
        *(_pillar_map_entries(sources, p) for p in pillars),
    ]
    return (
        filter_to_providers(union_all(entry_dfs), provider_filter)
        .repartition("provider_id")
        .groupBy("provider_id")
        .agg(
            expr("sort_array(collect_list(specialty_id)) AS _specialties"),
            *(
                expr(f"map_from_entries(collect_list(`{p.name}`)) AS `{p.name}`")
                for p in pillars
            ),
        )
        .filter("size(_specialties) > 0")
    )


def _pillar_map_entries(sources: Sources, pillar: Pillar) -> DataFrame:
    return (
        sources[pillar.source]
        .join(named_categories(sources), list(pillar.keys[1:]), "semi")
        .selectExpr("provider_id", f"{map_key(pillar)} AS _key", _sort_key(pillar))
        .groupBy("provider_id", "_key")
        .agg(*_max_aggregates([pillar]))
        .selectExpr("provider_id", f"struct(_key, `{pillar.name}`) AS `{pillar.name}`")
    )


def _aggregate_costs(
    sources: Sources, spec: ScoringSpec, provider_filter: DataFrame | None
) -> DataFrame:
    """Pivot costs into slots per provider and specialty, with a row per non-standard payer."""
    num_slots = len(spec.payers) + 1
    # A null payer has a null slot: it adds a blank payer to the roster but matches no score.
    slotted_df = sources["cost_scores"].selectExpr(
        "provider_id",
        "specialty_id",
        f"int(array_position({array(map(literal, spec.payers))}, payer_group)) AS _slot",
        "if(_slot = 0, nullif(payer_group, ''), NULL) AS _other_payer",
        *map(_sort_key, spec.payer_pillars),
    )
    by_specialty_df = slotted_df.groupBy(
        "provider_id", "_other_payer", "specialty_id"
    ).agg(
        *map(_used_slots_mask, range(math.ceil(num_slots / _SLOTS_PER_MASK))),
        *(_max_per_slot(pillar, num_slots) for pillar in spec.payer_pillars),
    )
    known_specialties_df = (
        named_categories(sources)
        .selectExpr("specialty_id", "true AS _known")
        .distinct()
    )
    return (
        filter_to_providers(by_specialty_df, provider_filter)
        .join(known_specialties_df, "specialty_id", "left")
        .selectExpr("*", payer_bucket("_other_payer", spec))
    )


def _payer_slot_aggregates(
    spec: ScoringSpec, condition: str, slot_zero_code: str
) -> list[Column]:
    """Return aggregates that pack costs matching ``condition``; slot 0 is ``slot_zero_code``."""
    payer_codes = [slot_zero_code, *map(literal, spec.payers)]
    bit_positions = (divmod(slot, _SLOTS_PER_MASK) for slot in range(len(payer_codes)))
    payers_expr = array(
        f"if(getbit(bit_or(if({condition}, _used_{mask}, 0)), {bit}) = 1, {code}, NULL)"
        for (mask, bit), code in zip(bit_positions, payer_codes, strict=True)
    )
    pillar_aggs = (
        _slots_by_specialty(pillar, condition) for pillar in spec.payer_pillars
    )
    return [expr(payers_expr).alias("_payers"), *pillar_aggs]


def _sort_key(pillar: Pillar) -> str:
    return (
        f"{values.to_sort_key(pillar, values.prepare_score(pillar))} AS `{pillar.name}`"
    )


def _max_aggregates(pillars: Sequence[Pillar]) -> list[Column]:
    return [
        expr(values.from_sort_key(p, f"max(`{p.name}`)")).alias(p.name) for p in pillars
    ]


def _used_slots_mask(mask: int) -> Column:
    slot = "coalesce(_slot, 0)"
    bit = f"if({slot} div {_SLOTS_PER_MASK} = {mask}, shiftleft(1L, {slot} % {_SLOTS_PER_MASK}), 0)"
    return expr(f"bit_or({bit}) AS _used_{mask}")


def _max_per_slot(pillar: Pillar, num_slots: int) -> Column:
    max_sort_keys = (
        f"max(if(_slot = {slot}, `{pillar.name}`, NULL))" for slot in range(num_slots)
    )
    max_values = (
        values.prepare_matched_value(pillar, values.from_sort_key(pillar, key))
        for key in max_sort_keys
    )
    return expr(f"{array(max_values)} AS `{pillar.name}`")


def _slots_by_specialty(pillar: Pillar, condition: str) -> Column:
    entry = f"if(_known AND {condition}, struct(specialty_id, `{pillar.name}`), NULL)"
    return expr(f"map_from_entries(collect_list({entry}))").alias(pillar.name)
