"""Export published scores partitioned by payer group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct

from caregrade.session import OPEN_FILES_SETTING, apply_default_setting
from caregrade.sources.schemas import PUBLISHED_SCHEMA
from caregrade.sources.writers import (
    validate_save_mode,
    check_safe_to_overwrite,
    write_table,
)

MANIFEST = "_manifest"

# Uppercase alphanumeric codes are used as partition values directly. Others are hex-encoded so
# that "mlp" and " 001" do not collide with "MLP" and "001" on any file system.
_PAYER_PARTITION_EXPR = (
    r"if(payer_group RLIKE '^[A-Z0-9]+\\z', payer_group, 'hex-' || hex(payer_group))"
)


def export_by_payer(
    published: DataFrame, target: str, mode: str = "error"
) -> DataFrame:
    """Write ``<target>/payer=<code>`` partitions. An existing target needs ``mode="overwrite"``.

    The files retain the ``payer_group`` column, so each partition is self-contained and codes are
    never inferred from folder names. Finally, the export is read back and its manifest (see
    :func:`build_export_manifest`) is written to ``<target>/_manifest`` and returned.

    Concurrent file writers avoid a sort by payer. If the session has no concurrent writer limit
    configured, the library default is applied and remains set after this call.
    """
    validate_save_mode(mode)
    if mode == "overwrite":
        check_safe_to_overwrite(published.sparkSession, target, "payer=", MANIFEST)
    apply_default_setting(published.sparkSession, OPEN_FILES_SETTING)
    (
        published.selectExpr("*", f"{_PAYER_PARTITION_EXPR} AS payer")
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy("payer")
        .parquet(target)
    )
    manifest = build_export_manifest(read_export(published.sparkSession, target))
    return write_table(manifest, f"{target}/{MANIFEST}")


def read_export(spark: SparkSession, target: str) -> DataFrame:
    """Read all exported rows using the published schema."""
    return (
        spark.read.schema(PUBLISHED_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(target)
    )


def build_export_manifest(exported: DataFrame) -> DataFrame:
    """Compute row count, provider count and mean score per payer group for reconciliation."""
    return exported.groupBy("payer_group").agg(
        count("*").alias("row_count"),
        count_distinct("provider_id").alias("provider_count"),
        avg("composite_score").alias("mean_score"),
    )
