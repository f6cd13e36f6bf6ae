"""Join pillars to a flat roster with one row per specialty.

Scoring itself uses the packed representation, which never builds these rows. They show which
specialty each value came from, and allow a manually edited roster to be scored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from caregrade.functions import pillar_values as values
from caregrade.functions.sql import is_in
from caregrade.layout import CATEGORY_COLUMNS, PILLAR_ROW_COLUMNS
from caregrade.operators.lanes import (
    BUCKET_KEY,
    replicate_to_buckets,
    join_on_buckets,
    payer_bucket,
    find_extra_buckets,
)
from caregrade.operators.partitioning import (
    SCORE_TABLE_GROWTH_FACTOR,
    assign_payer_buckets,
    estimate_partition_count,
)
from caregrade.operators.roster import join_roster_payers
from caregrade.sources.readers import Sources
from caregrade.spec import GRAIN_KEYS, Pillar, ScoringSpec

_SPECIALTY_ROW_KEYS = (
    "provider_id",
    "is_md_do",
    "specialty_id",
    *CATEGORY_COLUMNS,
    "care_level",
)


def prepare_scores(scores: DataFrame, pillar: Pillar) -> DataFrame:
    """Return each source row's raw score, prepared pillar value and ``remapped`` flag."""
    return scores.selectExpr(
        *pillar.keys,
        "score AS raw_score",
        f"{values.prepare_score(pillar)} AS `{pillar.name}`",
        f"coalesce({is_in('score', pillar.remap)}, false) AS remapped",
    ).withColumn(pillar.name, expr(values.as_stored(pillar)))


def max_by_key(scores: DataFrame, pillar: Pillar) -> DataFrame:
    """Aggregate a pillar's source to its maximum value per key."""
    max_expr = values.max_value(pillar, values.prepare_score(pillar))
    return scores.groupBy(*pillar.keys).agg(expr(f"{max_expr} AS `{pillar.name}`"))


def assemble_pillars(
    category_roster: DataFrame, sources: Sources, spec: ScoringSpec
) -> DataFrame:
    """Expand the roster by each provider's payers and join every pillar's maximum matching value.

    Sources are aggregated before they are joined, and categories are joined to payers last, so
    the expanded rows are never shuffled; that join's partitions are sized for its output. An empty
    payer is converted to null only at the end, because it must first match the cost rows that
    also have an empty payer.
    """
    categories_df = category_roster.select(*_SPECIALTY_ROW_KEYS).distinct()
    payers_df = join_roster_payers(
        categories_df.select(*GRAIN_KEYS["specialty"]).distinct(), sources, spec
    )
    by_payer_df = _join_pillars(payers_df, sources, spec.payer_pillars)
    by_category_df = replicate_to_buckets(
        _join_pillars(categories_df, sources, spec.shared_pillars),
        find_extra_buckets(sources["cost_scores"], spec),
    )
    num_partitions = estimate_partition_count(
        sources["providers"], SCORE_TABLE_GROWTH_FACTOR
    )
    join_inputs = (
        df.repartition(num_partitions, *BUCKET_KEY, "specialty_id")
        for df in (
            by_category_df,
            by_payer_df.selectExpr("*", payer_bucket("payer_group", spec)),
        )
    )
    return join_on_buckets(*join_inputs, "specialty_id").selectExpr(
        *_SPECIALTY_ROW_KEYS,
        "nullif(payer_group, '') AS payer_group",
        *(
            f"{values.prepare_matched_value(p, f'`{p.name}`')} AS `{p.name}`"
            for p in spec.stored_pillars
        ),
    )


def collapse_pillars(
    assembled_df: DataFrame, spec: ScoringSpec, keep_apart: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a provider's rows by category and payer, taking each pillar's max independently.

    ``keep_apart`` lists additional grouping columns, such as the specialty.
    """
    max_aggs = (
        expr(
            f"{values.max_value(pillar, values.from_stored(pillar))} AS `{pillar.name}`"
        )
        for pillar in spec.stored_pillars
    )
    grouped = assign_payer_buckets(assembled_df, spec).groupBy(
        *PILLAR_ROW_COLUMNS, *keep_apart, "_lane"
    )
    return grouped.agg(*max_aggs).drop("_lane")


def _join_pillars(
    df: DataFrame, sources: Sources, pillars: Sequence[Pillar]
) -> DataFrame:
    for pillar in sorted(pillars, key=lambda pillar: len(pillar.keys)):
        max_scores_df = max_by_key(sources[pillar.source], pillar)
        df = df.join(max_scores_df.hint("merge"), list(pillar.keys), "left")
    return df
