"""Spot checks on a stored release's rows as published, unaffected by later source changes."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from caregrade.audits.spot_checks import drill_down
from caregrade.frames import union_with_label
from caregrade.functions.scores import to_fixed_point
from caregrade.functions.sql import literal
from caregrade.sources.releases import Release
from caregrade.sources.writers import materialize


def search_release(
    release: Release,
    provider_ids: Collection[int] = (),
    equals: Mapping[str, object] | None = None,
    above: Decimal | float | None = None,
) -> DataFrame:
    """Return matching rows from both stored tables, labeled by ``lookup`` and ``stage``.

    The ``provider`` lookup returns all rows for providers that are in ``provider_ids`` or have a
    raw row matching every value in ``equals``. If both filters are given, both must match. The
    ``high_score`` lookup returns rows whose score exceeds ``above``, compared on the raw table's
    scale to nine decimal places.

    ``stage`` is ``raw`` or ``published``, and columns missing from a stage are null. A row matched
    by both lookups appears once for each. No sources are read and no scores are recomputed.
    """
    lookups = {}
    if provider_ids or equals:
        lookups["provider"] = get_provider_rows(release, provider_ids, equals)
    if above is not None:
        lookups["high_score"] = get_high_scores(release, above)
    if not lookups:
        raise ValueError(
            "look up providers, by id or by a raw row's values, or a score threshold"
        )
    return union_with_label(lookups, "lookup")


def get_provider_rows(
    release: Release,
    provider_ids: Collection[int] = (),
    equals: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return all stored rows for the selected providers.

    Filtering by ID alone needs no join, and the predicate is pushed down to the scans.
    """
    id_filter = (
        col("provider_id").isin(list(provider_ids)) if provider_ids else lit(True)
    )
    df = _union_stages(release.raw, release.published).filter(id_filter)
    if not equals:
        return df
    matching_ids_df = (
        drill_down(release.raw.filter(id_filter), **equals)
        .select("provider_id")
        .distinct()
    )
    materialized_ids_df = materialize(matching_ids_df, "chosen")
    return df.join(materialized_ids_df, "provider_id", "left_semi").select(*df.columns)


def get_high_scores(release: Release, threshold: Decimal | float) -> DataFrame:
    """Return all stored rows with a score above ``threshold``, excluding null scores."""

    def exceeds_threshold(score_expr: str) -> str:
        return f"{to_fixed_point(score_expr)} > {literal(Decimal(str(threshold)).scaleb(9))}"

    return _union_stages(
        release.raw.filter(exceeds_threshold("score")),
        release.published.filter(exceeds_threshold("composite_score / 100")),
    )


def _union_stages(raw_df: DataFrame, published_df: DataFrame) -> DataFrame:
    return union_with_label({"raw": raw_df, "published": published_df}, "stage")
