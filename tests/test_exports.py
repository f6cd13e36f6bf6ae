"""Test that partitioned exports avoid a sort, which would spill to disk on a large table."""

from caregrade.frames import create_local_df
from caregrade.session import OPEN_FILES_SETTING
from caregrade.sources.exports import export_by_payer, read_export
from caregrade.sources.schemas import PUBLISHED_SCHEMA
from tests.comparing import collect_rows

ROWS = [
    (provider_id, 1, "KNEE", f"P{provider_id % 40}", 50.0) for provider_id in range(120)
]


def collect_exported_rows(session, output_path) -> list[tuple]:
    export_by_payer(
        create_local_df(session, ROWS, PUBLISHED_SCHEMA).coalesce(1), str(output_path)
    )
    return collect_rows(read_export(session, str(output_path)))


def test_export_avoids_sort_when_open_files_limit_is_unset(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(OPEN_FILES_SETTING)
    assert collect_exported_rows(session, tmp_path / "export") == ROWS

    session.read.parquet(str(tmp_path / "export")).createTempView("exported")
    [plan] = session.sql("EXPLAIN INSERT INTO exported SELECT * FROM exported").first()
    assert "WriteFiles" in plan and "Sort" not in plan


def test_export_preserves_session_open_files_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(OPEN_FILES_SETTING, 0)
    assert collect_exported_rows(session, tmp_path / "export") == ROWS
    assert session.conf.get(OPEN_FILES_SETTING) == "0"
