"""Row count and distribution audits for the tables of a release."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr, lit

from caregrade.audits.pillars import (
    COVERED_PILLARS,
    pillar_coverage,
    provider_pillar_profile,
)
from caregrade.frames import union_all, union_with_label
from caregrade.functions.scores import (
    BAND_EDGES,
    IS_SCORED,
    band_names,
    assign_band,
    is_office_visit,
)
from caregrade.functions.sketches import hll_sketch
from caregrade.functions.sql import array, literal
from caregrade.layout import PEER_GROUP
from caregrade.sources.readers import CATALOG_PREFIX, resolve_location
from caregrade.sources.releases import PUBLISHED_TABLE, RAW_TABLE, Release, read_release
from caregrade.sources.writers import validate_save_mode, write_table
from caregrade.spec import ScoringSpec
from caregrade.standard import STANDARD

# Audits of a stored release, keyed by output table name.
RELEASE_AUDITS: dict[str, Callable[[Release], DataFrame]] = {
    "counts": lambda release: compute_release_counts(release.raw, release.published),
    "office_visits": lambda release: get_office_visit_rows(
        release.published, release.spec
    ),
    "score_bands": lambda release: score_bands(release.published, release.spec),
    "payer_coverage": lambda release: payer_coverage(release.published),
    "pillar_profile": lambda release: provider_pillar_profile(
        release.raw, release.spec
    ),
    "pillar_coverage": lambda release: pillar_coverage(release.raw, release.spec),
}

_ROW_COUNT_EXPRS = [
    f"count_if(_table = '{name}') AS {name}_rows" for name in ("raw", "published")
]


def audit_release(
    spark: SparkSession,
    release: str | Release,
    output: str,
    mode: str = "error",
    names: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Audit a stored release using its own spec, write the results and return them by audit name.

    ``release`` is either a target location, whose current release is used, or a ``Release``
    loaded by run or by table names. No sources are read, and nothing is written if either table
    is missing. ``output`` is a folder or ``table:<database>``. All audits run by default, except
    that pillar coverage is skipped if the release lacks one of the pillars it counts.
    """
    validate_save_mode(mode)
    loaded_release = (
        read_release(spark, release) if isinstance(release, str) else release
    )
    if names is None:
        has_covered_pillars = set(COVERED_PILLARS) <= set(
            loaded_release.spec.pillar_names
        )
        names = [
            name
            for name in RELEASE_AUDITS
            if has_covered_pillars or name != "pillar_coverage"
        ]
    results = {name: RELEASE_AUDITS[name](loaded_release) for name in names}
    output_prefix = resolve_location(
        output, "audit_" if output.startswith(CATALOG_PREFIX) else ""
    )
    return {
        name: write_table(df, output_prefix + name, mode)
        for name, df in results.items()
    }


def summarize_audits(results: Mapping[str, DataFrame]) -> DataFrame:
    """Combine all six audit results into rows of ``audit``, ``metric``, ``item`` and ``total``.

    ``item`` is the care level, band or payer that a count applies to. The two row-level audits
    are reduced to row counts.
    """

    def unpivot_metrics(df: DataFrame, item_col: str = "item") -> DataFrame:
        df = (
            df
            if item_col in df.columns
            else df.withColumn(item_col, lit(None).cast("string"))
        )
        return df.withColumnRenamed(item_col, "item").unpivot(
            "item", None, "metric", "total"
        )

    def count_rows(name: str) -> DataFrame:
        return unpivot_metrics(results[name].selectExpr("count(*) AS row_count"))

    summaries = {
        "qa_report": results["counts"].selectExpr(
            "metric", "string(care_level) AS item", "total"
        ),
        "score_bands": unpivot_metrics(results["score_bands"], "band"),
        "payer_coverage": unpivot_metrics(results["payer_coverage"], "payer_group"),
        "pillar_coverage": unpivot_metrics(results["pillar_coverage"]),
        "provider_pillar_profile": count_rows("pillar_profile"),
        "office_visit_listing": count_rows("office_visits"),
    }
    return union_with_label(summaries, "audit")


def compute_table_totals(release: Release) -> DataFrame:
    """Return each table's row count, distinct provider count and score sum, to compare releases."""
    tables = {
        RAW_TABLE: release.raw,
        PUBLISHED_TABLE: release.published.withColumnRenamed(
            "composite_score", "score"
        ),
    }
    agg_exprs = (
        "count(*) AS row_count",
        "count(DISTINCT provider_id) AS provider_count",
        "sum(score) AS score_sum",
    )
    totals_by_table = {name: df.selectExpr(*agg_exprs) for name, df in tables.items()}
    return union_with_label(totals_by_table, "table_name")


def compute_payer_totals(release: Release) -> DataFrame:
    """Return row counts and score sums per payer, to reconcile the raw and published tables."""

    def aggregate_by_payer(df: DataFrame, table: str, score_col: str) -> DataFrame:
        row_count = count("*").alias(f"{table}_rows")
        score_sum = F.sum(score_col).alias(f"{table}_sum")
        return df.groupBy("payer_group").agg(row_count, score_sum)

    raw_totals_df = aggregate_by_payer(release.raw, "raw", "score")
    combined_df = union_all(
        [
            raw_totals_df,
            aggregate_by_payer(release.published, "published", "composite_score"),
        ]
    )
    return combined_df.groupBy("payer_group").agg(
        *(
            expr(f"nvl(sum({column}), 0) AS {column}")
            for column in ("raw_rows", "published_rows")
        ),
        *(F.sum(column).alias(column) for column in ("raw_sum", "published_sum")),
    )


def compute_category_totals(release: Release) -> DataFrame:
    """Return row counts per category key for both tables.

    Also includes the distinct provider count, distinct payer count and mean score of the
    published rows.
    """
    raw_keys_df = release.raw.select("category_key")
    combined_df = union_with_label(
        {"raw": raw_keys_df, "published": release.published}, "_table"
    )
    return combined_df.groupBy("category_key").agg(
        *map(expr, _ROW_COUNT_EXPRS),
        count_distinct("provider_id").alias("provider_count"),
        count_distinct("payer_group").alias("payer_count"),
        avg("composite_score").alias("mean_score"),
    )


def compute_release_counts(raw_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Return the four standard release counts as rows of ``metric``, ``care_level``, ``total``."""
    published_counts_df = compute_published_counts(published_df).unpivot(
        [], None, "metric", "total"
    )
    level_counts_df = scores_by_level(raw_df).withColumn(
        "metric", lit("scores_by_level")
    )
    return union_all([published_counts_df, level_counts_df]).select(
        "metric", "care_level", "total"
    )


def compute_published_counts(published_df: DataFrame) -> DataFrame:
    """Count rows (including duplicates), distinct providers and distinct category keys in one scan.

    Returns a single row. The row count is summed from the per-provider counts, so each input row
    is hashed twice instead of three times.
    """
    keys = ("provider_id", "category_key")
    return (
        published_df.groupingSets([[key] for key in keys], *keys)
        .agg(
            expr("count(*) AS _rows"), expr("grouping(provider_id) = 0 AS _by_provider")
        )
        .selectExpr(
            "nvl(sum(if(_by_provider, _rows, 0)), 0) AS row_count",
            "count(provider_id) AS provider_count",
            "count(category_key) AS category_count",
        )
    )


def scores_by_level(raw_df: DataFrame) -> DataFrame:
    """Count scored rows per care level as ``total``. Rebuilt office visits have a null level."""
    return raw_df.filter(IS_SCORED).groupBy("care_level").agg(count("*").alias("total"))


def get_office_visit_rows(
    published_df: DataFrame, spec: ScoringSpec = STANDARD
) -> DataFrame:
    """Return the published office-visit rows."""
    return published_df.filter(is_office_visit(spec))


def score_bands(
    published_df: DataFrame,
    spec: ScoringSpec = STANDARD,
    edges: Sequence[int] = BAND_EDGES,
) -> DataFrame:
    """Count published rows per score band, overall and for office visits. Empty bands report 0."""
    band_counts_expr = array(
        f"struct({name} AS band, count_if(band = {name}) AS row_count, "
        f"count_if(office_visit AND band = {name}) AS office_visit_rows)"
        for name in map(literal, band_names(edges))
    )
    return (
        published_df.selectExpr(
            f"{assign_band('composite_score', edges)} AS band",
            f"{is_office_visit(spec)} AS office_visit",
        )
        .selectExpr(f"{band_counts_expr} AS bands")
        .selectExpr("inline(bands)")
    )


def payer_coverage(published_df: DataFrame) -> DataFrame:
    """Count the distinct (provider, category) pairs published for each payer group."""
    pair_count = expr(
        "count(DISTINCT provider_id, category_key) AS provider_categories"
    )
    return published_df.groupBy("payer_group").agg(pair_count)


def estimate_coverage(published_df: DataFrame) -> DataFrame:
    """Return exact row counts and approximate provider counts for a cube of category and payer.

    The release is scanned once to build an HLL sketch per category and payer. Subtotals and the
    grand total merge those sketches instead of rescanning rows. A null grouping column means
    all values.
    """
    return (
        published_df.groupBy(*PEER_GROUP)
        .agg(
            count("*").alias("rows"), expr(f"{hll_sketch('provider_id')} AS providers")
        )
        .cube(*PEER_GROUP)
        .agg(
            F.sum("rows").alias("row_count"),
            expr("hll_sketch_estimate(hll_union_agg(providers)) AS provider_estimate"),
        )
        .filter("row_count > 0")
    )
