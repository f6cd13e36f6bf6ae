"""Helpers to create databases with minimal releases and read them via the catalog or release API."""

from caregrade import STANDARD
from caregrade.operators.release import publish_scores
from caregrade.sources import releases
from caregrade.sources.writers import create_scratch_database
from tests.comparing import collect_rows

RELEASE_CONFIG = releases.ReleaseConfig(STANDARD)
TABLE_NAMES = ("raw_scores", "composite_scores")


def create_raw_df(spark, provider_id: int):
    """Create a single-row raw scores DataFrame whose provider ID identifies the release."""
    return spark.sql(
        f"SELECT {provider_id}L AS provider_id, 7L AS category_key, 'CAT' AS category_name,"
        " '001' AS payer_group, 'Score' AS score_flag, 0.5D AS score"
    )


def workspace(spark, initial_state: str) -> str:
    """Create a database that is empty or holds provider 1 in the form given by `initial_state`."""
    database = create_scratch_database(spark, "test")
    raw_df = create_raw_df(spark, 1)
    if initial_state in ("release", "release and table"):
        releases.store_release(raw_df, RELEASE_CONFIG, f"table:{database}")
    if initial_state in ("tables", "table and view"):
        raw_df.write.saveAsTable(f"{database}.raw_scores")
    if initial_state in ("tables", "release and table"):
        spark.sql(f"DROP VIEW IF EXISTS {database}.composite_scores")
        publish_scores(raw_df).write.saveAsTable(f"{database}.composite_scores")
    if initial_state == "table and view":
        spark.sql(
            f"CREATE VIEW {database}.composite_scores AS SELECT * FROM {database}.raw_scores"
        )
    return database


def collect_provider_ids(df) -> list[int]:
    return [provider_id for (provider_id,) in collect_rows(df, "provider_id")]


def read_providers_from_catalog(spark, database: str) -> list[list[int]]:
    existing_tables = filter(
        spark.catalog.tableExists, (f"{database}.{name}" for name in TABLE_NAMES)
    )
    return [collect_provider_ids(spark.table(name)) for name in existing_tables]


def read_providers_from_release(spark, database: str) -> list[list[int]]:
    release = releases.find_release(spark, f"table:{database}")
    return (
        [collect_provider_ids(release.raw), collect_provider_ids(release.published)]
        if release
        else [[], []]
    )
