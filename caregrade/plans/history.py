"""Build the history of every published score across all extract dates.

Every cost or aoc extract date is a release date. Scoring each release separately would repeat
nearly all the work, because a provider's scores change only when an extract adds a new payer or a
higher pillar value. Instead, each provider's timeline is split into validity intervals at those
dates, and a single plan scores every interval as a separate provider. Undated pillars are packed
once per provider and joined to its intervals just before scoring.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from caregrade.frames import create_empty_df, union_all
from caregrade.functions import pillar_values as values
from caregrade.functions.scores import is_office_visit
from caregrade.functions.sql import literal
from caregrade.layout import CATEGORY_COLUMNS, PEER_GROUP, SCORE_KEY
from caregrade.operators.lanes import (
    replicate_to_buckets,
    payer_bucket,
    find_extra_buckets,
)
from caregrade.operators.packing import join_payers, pack_providers
from caregrade.operators.partitioning import (
    SCORE_TABLE_GROWTH_FACTOR,
    assign_payer_buckets,
    estimate_partition_count,
)
from caregrade.operators.payers import complete_payers
from caregrade.operators.release import IS_PUBLISHED, PUBLISHED_COLUMNS
from caregrade.plans.stages import ScoringPlan
from caregrade.sources.readers import Sources, read_sources
from caregrade.sources.schemas import DATED_SOURCES, SCORE_SOURCES, SOURCE_SCHEMAS
from caregrade.sources.writers import validate_save_mode, materialize, write_table
from caregrade.spec import Pillar, ScoringSpec
from caregrade.standard import STANDARD

# Minimum difference between two releases that counts as a score change.
MIN_SCORE_CHANGE = 1e-9

_VALIDITY_COLUMNS = ("valid_from", "valid_to")
_SPANNED_SOURCES = (
    "providers",
    "provider_specialties",
    "office_visit_providers",
    *DATED_SOURCES,
)
_SPAN_SCORE_COLUMNS = ("provider_id.*", *PEER_GROUP, "composite_score")
_SOURCE_KEYS = ("provider_id", "specialty_id", *CATEGORY_COLUMNS, "payer_group")


def backfill_history(
    spark: SparkSession,
    locations: Mapping[str, str],
    output: str,
    mode: str = "error",
    spec: ScoringSpec = STANDARD,
) -> DataFrame:
    """Write :func:`score_history` and return the stored table. Append mode is not supported."""
    validate_save_mode(mode)
    return write_table(
        score_history(read_sources(spark, locations), spec), output, mode
    )


def score_history(sources: Sources, spec: ScoringSpec = STANDARD) -> DataFrame:
    """Return the SCD Type 2 history of the highest score per provider, category key and payer.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive and null for current scores. A score
    missing from a release leaves a gap. With no extracts there are no releases, so the result
    is empty.
    """
    pruned_sources = {
        name: _prune_source_rows(sources, name, spec) for name in _SPANNED_SOURCES
    }
    intervals_df = materialize(
        _build_validity_intervals(pruned_sources, _get_first_release_date(sources)),
        "spans",
    )
    interval_sources = {
        **sources,
        **{
            name: _expand_rows_by_interval(df, intervals_df)
            for name, df in pruned_sources.items()
        },
    }
    plan = _IntervalScoringPlan(
        interval_sources,
        spec,
        packed=_pack_interval_rows(sources, interval_sources, spec),
    )

    # Rebuilt office visits are no longer partitioned by bucket, and must be co-located with any
    # category that shares their key.
    has_visit_key = f"category_key <=> {spec.office_visit.category_key}"
    keeps_bucket = (
        f"{IS_PUBLISHED} AND NOT {is_office_visit(spec)} AND NOT {has_visit_key}"
    )
    bucketed_df = plan.workings.filter(keeps_bucket).selectExpr(
        *PUBLISHED_COLUMNS, "_lane"
    )
    visits_df = _partition_office_visit_scores(
        plan.published.filter(has_visit_key), spec
    )
    score_dfs = bucketed_df.select(*_SPAN_SCORE_COLUMNS, "_lane"), visits_df
    return union_all(merge_periods(scores_df, spec) for scores_df in score_dfs)


def merge_periods(scores_df: DataFrame, spec: ScoringSpec = STANDARD) -> DataFrame:
    """Take the highest score per interval and merge adjacent intervals with an unchanged score.

    All steps share one shuffle, and the number of release dates bounds the intervals per group.
    Input that still has its ``_lane`` bucket column from scoring skips that shuffle.
    """
    bucketed_df = (
        scores_df
        if "_lane" in scores_df.columns
        else assign_payer_buckets(scores_df, spec)
    )
    window = Window.partitionBy(*SCORE_KEY, "_lane").orderBy("valid_from")
    score_change = F.abs(col("composite_score") - lag("composite_score").over(window))
    continues_period = (lag("valid_to").over(window) == col("valid_from")) & (
        score_change < MIN_SCORE_CHANGE
    )
    return (
        bucketed_df.groupBy(*SCORE_KEY, "_lane", *_VALIDITY_COLUMNS)
        .agg(F.max("composite_score").alias("composite_score"))
        .withColumn("_starts", ~continues_period.eqNullSafe(True))
        .withColumn("_period", count_if("_starts").over(window))
        .groupBy(*SCORE_KEY, "_lane", "_period")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            min_by("composite_score", "valid_from").alias("composite_score"),
        )
        .drop("_lane", "_period")
    )


def get_scores_as_of(history_df: DataFrame, date: dt.date) -> DataFrame:
    """Return the scores that were valid on the given date."""
    is_expired = (col("valid_to") <= date).eqNullSafe(True)
    return history_df.filter((col("valid_from") <= date) & ~is_expired).drop(
        *_VALIDITY_COLUMNS
    )


class _IntervalScoringPlan(ScoringPlan):
    """Score intervals as providers, reusing the partitioning from :func:`_pack_interval_rows`."""

    def _deal(self, packed_df: DataFrame) -> DataFrame:
        return packed_df


def _pack_interval_rows(
    sources: Sources, interval_sources: Sources, spec: ScoringSpec
) -> DataFrame:
    """Pack each interval's dated pillars and payers with its provider's undated pillars.

    All intervals for a provider and bucket share a partition, so the specialties and undated
    pillars are shuffled there only once.
    """
    dated_pillars = [
        pillar for pillar in spec.shared_pillars if pillar.source in DATED_SOURCES
    ]
    undated_pillars = [
        pillar for pillar in spec.shared_pillars if pillar not in dated_pillars
    ]
    static_cols = "_specialties", *(pillar.name for pillar in undated_pillars)
    num_partitions = estimate_partition_count(
        sources["providers"], SCORE_TABLE_GROWTH_FACTOR
    )

    def repartition_by_bucket(df: DataFrame, provider_col: str) -> DataFrame:
        bucket_key = expr(f"shiftleft(bigint(hash({provider_col})), 32) + _lane")
        return df.withColumn("_lane", bucket_key).repartition(num_partitions, "_lane")

    intervals_df = pack_providers(interval_sources, spec, pillars=dated_pillars).drop(
        "_specialties"
    )
    dated_df = join_payers(intervals_df, interval_sources, spec)
    # Pillars do not depend on the credential, so a constant is_md_do avoids a row per credential.
    single_credential_sources = {
        **sources,
        "providers": sources["providers"].withColumn("is_md_do", lit(True)),
    }
    static_df = replicate_to_buckets(
        pack_providers(single_credential_sources, spec, pillars=undated_pillars),
        find_extra_buckets(sources["cost_scores"], spec),
    ).select(col("provider_id").alias("_owner"), "_lane", *static_cols)
    # Use BETWEEN because an equality would become a second join key and reshuffle both sides.
    is_same_provider = "provider_id.provider_id BETWEEN _owner AND _owner"
    return (
        repartition_by_bucket(dated_df, "provider_id.provider_id")
        .join(repartition_by_bucket(static_df, "_owner").hint("merge"), "_lane")
        .filter(is_same_provider)
        .drop("_owner")
    )


def _partition_office_visit_scores(
    published_df: DataFrame, spec: ScoringSpec
) -> DataFrame:
    """Repartition published interval scores with the office-visit key by provider and bucket.

    A rebuilt office visit has the same score for all standard payers, which share a bucket. It is
    therefore shuffled as a single row with a null payer and expanded to each payer afterwards.
    """
    is_rebuilt = is_office_visit(spec)
    collapsed_df = (
        published_df.filter(
            f"NOT {is_rebuilt} OR payer_group = {literal(spec.payers[0])}"
        )
        .withColumn("payer_group", expr(f"if({is_rebuilt}, NULL, payer_group)"))
        .select(*_SPAN_SCORE_COLUMNS)
    )
    return complete_payers(assign_payer_buckets(collapsed_df, spec), spec.payers)


def _prune_source_rows(sources: Sources, name: str, spec: ScoringSpec) -> DataFrame:
    """Drop source rows that cannot affect any release."""
    df = sources[name]
    if name not in SCORE_SOURCES:
        return df.distinct()
    empty_df = create_empty_df(df.sparkSession, SOURCE_SCHEMAS[name])
    change_dfs = [
        _filter_running_max_scores(df, pillar, spec)
        for pillar in spec.pillars
        if pillar.source == name
    ]
    if "payer_group" in df.columns and not change_dfs:
        first_seen = F.min("snapshot_date").alias("snapshot_date")
        change_dfs.append(df.groupBy("provider_id", "payer_group").agg(first_seen))
    return materialize(union_all([empty_df, *change_dfs]), name)


def _filter_running_max_scores(
    df: DataFrame, pillar: Pillar, spec: ScoringSpec
) -> DataFrame:
    """Keep scores that exceed their key's running maximum over earlier extracts.

    Each key's first row is kept even with a null score, since it may add a payer to the roster.
    Payers in the same bucket are co-located, so later steps can aggregate them before shuffling.
    """
    keys, sort_key = _get_key_columns(df), expr(
        values.to_sort_key(pillar, values.prepare_score(pillar))
    )
    max_scores_df = (
        df.withColumn("_rank", sort_key)
        .groupBy(*keys, "snapshot_date")
        .agg(max_by("score", "_rank").alias("score"))
    )
    if "payer_group" in keys:
        max_scores_df, keys = max_scores_df.selectExpr(
            "*", payer_bucket("payer_group", spec)
        ), [*keys, "_lane"]
    window = Window.partitionBy(*keys).orderBy("snapshot_date")
    previous_max = F.max("_rank").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        max_scores_df.repartition(*(key for key in keys if key != "payer_group"))
        .withColumn("_rank", sort_key)
        .withColumns({"_to_beat": previous_max, "_number": row_number().over(window)})
        .filter("_number = 1 OR coalesce(_rank > _to_beat, _rank IS NOT NULL)")
        .drop("_lane", "_rank", "_to_beat", "_number")
    )


def _get_first_release_date(sources: Sources) -> dt.date | None:
    dates_df = union_all(
        sources[name].select("snapshot_date") for name in DATED_SOURCES
    )
    return dates_df.agg(F.min("snapshot_date")).first()[0]


def _build_validity_intervals(
    pruned_sources: Sources, first_release_date: dt.date | None
) -> DataFrame:
    """Build the date intervals within which a provider's scores cannot change."""
    initial_df = pruned_sources["providers"].withColumn(
        "snapshot_date", lit(first_release_date).cast("date")
    )
    start_dates_df = union_all(
        df.selectExpr("provider_id", "snapshot_date AS valid_from")
        for df in (initial_df, *(pruned_sources[name] for name in DATED_SOURCES))
    )
    next_start = lead("valid_from").over(
        Window.partitionBy("provider_id").orderBy("valid_from")
    )
    return start_dates_df.dropna().distinct().withColumn("valid_to", next_start)


def _expand_rows_by_interval(df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Replicate rows to each interval they apply to, and embed the interval in ``provider_id``."""
    if "provider_id" not in df.columns:
        return df
    expanded_df = df.join(intervals_df, "provider_id")
    if "snapshot_date" in df.columns:
        expanded_df = expanded_df.filter("snapshot_date <= valid_from")
    return expanded_df.withColumn(
        "provider_id", struct("provider_id", *_VALIDITY_COLUMNS)
    ).drop(*_VALIDITY_COLUMNS)


def _get_key_columns(df: DataFrame) -> list[str]:
    return [column for column in _SOURCE_KEYS if column in df.columns]
