import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from caregrade import SourceError, folder_locations, read_sources
from caregrade.frames import create_local_df
from caregrade.sources import exports, files
from caregrade.sources.readers import read_source
from caregrade.sources.schemas import PUBLISHED_SCHEMA
from caregrade.sources.writers import write_table
from tests.building import to_source_table, make_extract_metadata, source
from tests.comparing import collect_rows


@pytest.fixture
def read(spark, tmp_path):
    """Return a function that writes an Arrow table to Parquet and reads it as the named source."""

    def write_and_read(name, table):
        pq.write_table(table, tmp_path / "delivered.parquet")
        return read_source(spark, name, str(tmp_path / "delivered.parquet"))

    return write_and_read


def test_error_names_missing_source(spark, example_folder, tmp_path):
    locations = {
        **folder_locations(example_folder),
        "aoc_scores": str(tmp_path / "absent"),
    }
    with pytest.raises(SourceError, match="aoc_scores: cannot read"):
        read_sources(spark, locations)
    with pytest.raises(SourceError, match="no location is given for providers"):
        read_sources(spark, {}, ["providers"])


def test_error_names_missing_column(read):
    with pytest.raises(SourceError, match="providers: column is_md_do is missing"):
        read("providers", pa.table({"provider_id": [1]}))


def test_score_type_mismatch_is_rejected(read):
    with pytest.raises(
        SourceError, match=r"column score is double, expected decimal\(5,2\)"
    ):
        read("quality_scores", pa.table({"provider_id": [1], "score": [0.5]}))


def test_column_case_order_and_extra_columns_are_ignored(read):
    df = read(
        "providers", pa.table({"note": ["x"], "IS_MD_DO": [True], "Provider_Id": [1]})
    )
    assert (df.columns, collect_rows(df)) == (["provider_id", "is_md_do"], [(1, True)])


def test_patient_extract_columns_are_read_by_position(read):
    table = to_source_table("patient_scores", [(7, 50)]).rename_columns(
        ["score", "provider_id", "a.b", "c", "d", "e", "f", "g"]
    )
    assert collect_rows(read("patient_scores", table), "provider_id", "score") == [
        (7, 50)
    ]


def test_patient_extract_with_too_few_columns_is_rejected(read):
    with pytest.raises(SourceError, match="has 7 columns, needs at least 8"):
        read(
            "patient_scores",
            to_source_table("patient_scores", [(7, 50)]).drop_columns("_c3"),
        )


def test_load_timestamps_are_utc_in_any_session_time_zone(spark, read):
    table = to_source_table(
        "cost_scores", [(1, 1, "001", 1, *make_extract_metadata(3))]
    )
    tz_aware_table = table.set_column(
        5, "loaded_at", table["loaded_at"].cast(pa.timestamp("us", "UTC"))
    )
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert collect_rows(read("cost_scores", tz_aware_table), "loaded_at") == [
            (dt.datetime(2025, 3, 1, 6),)
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("location", ["{folder}/providers", "table:stored_providers"])
def test_table_round_trips_and_is_replaced_only_in_overwrite_mode(
    spark, tmp_path, location
):
    location = location.format(folder=tmp_path)
    old_rows = [(None, None), (1, True), (1, True)]
    new_rows = [(2, False)]

    assert (
        collect_rows(write_table(source(spark, "providers", old_rows), location))
        == old_rows
    )
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        write_table(source(spark, "providers", new_rows), location)
    write_table(source(spark, "providers", new_rows), location, "overwrite")
    assert collect_rows(read_source(spark, "providers", location)) == new_rows


@pytest.mark.parametrize("write", [write_table, exports.export_by_payer])
def test_overwrite_rejects_folder_with_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="also holds notes.txt"):
        write(create_local_df(spark, [], PUBLISHED_SCHEMA), str(tmp_path), "overwrite")
    assert (tmp_path / "notes.txt").exists()


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (Path(files.create_scratch_folder(spark, "test")) for _ in range(2))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second
    assert first.parent == Path(checkpoint_dir) and files.exists(spark, str(first))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_is_rejected(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_export_writes_separate_partition_per_payer_code(spark, tmp_path):
    payer_codes = [
        "001",
        " 001",
        "001\n",
        "1",
        "MLP",
        "mlp",
        "é/b=%41",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    rows = sorted((1, 2, "NAME", code, 3.5) for code in payer_codes * 2)
    published_df = create_local_df(spark, rows, PUBLISHED_SCHEMA)
    target = str(tmp_path / "export")

    exports.export_by_payer(published_df, target)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        exports.export_by_payer(published_df, target)
    with pytest.raises(ValueError, match="mode"):
        exports.export_by_payer(published_df, target, "append")
    exports.export_by_payer(published_df, target, "overwrite")

    folders = {path.name.lower() for path in Path(target).iterdir() if path.is_dir()}
    assert len(folders - {exports.MANIFEST}) == len(payer_codes)
    assert {"payer=001", exports.MANIFEST} <= folders
    assert collect_rows(exports.read_export(spark, target)) == rows
