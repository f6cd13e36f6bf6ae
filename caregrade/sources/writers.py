"""Write DataFrames to Parquet folders or catalog tables."""

from __future__ import annotations

import uuid

from pyarrow import ArrowException
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from caregrade.functions.sql import literal
from caregrade.layout import SCORE_KEY
from caregrade.sources.files import qualify_path, list_names, create_scratch_folder
from caregrade.sources.readers import CATALOG_PREFIX, read_location

_SPARK_METADATA_PREFIXES = ("_SUCCESS", "_temporary", ".spark-staging")
_COPY_BLOCK_BYTES = 2**22
_FILTER_COLUMNS = ("provider_id", "category_key", "score", "composite_score")


def validate_save_mode(mode: str) -> None:
    """Allow only ``error`` and ``overwrite``, so that rerunning a job cannot duplicate rows."""
    if mode not in ("error", "overwrite"):
        raise ValueError(f"mode must be 'error' or 'overwrite', not {mode!r}")


def check_safe_to_overwrite(spark: SparkSession, folder: str, *prefixes: str) -> None:
    """Raise if a folder contains anything but Spark metadata and output matching ``prefixes``.

    Spark clears a folder before overwriting it, so a mistyped path could delete unrelated data.
    """
    for name in list_names(spark, folder):
        if not name.startswith((*prefixes, *_SPARK_METADATA_PREFIXES)):
            raise FileExistsError(f"will not overwrite {folder}: it also holds {name}")


def write_table(frame: DataFrame, location: str, mode: str = "error") -> DataFrame:
    """Write a DataFrame to ``location`` and return the stored table.

    ``mode`` is a Spark save mode; by default an existing table is an error.
    """
    spark = frame.sparkSession
    writer = frame.write.format("parquet").mode(mode)
    writer = writer.options(**_get_statistics_options(frame))
    if location.startswith(CATALOG_PREFIX):
        name = location.removeprefix(CATALOG_PREFIX)
        writer.saveAsTable(name)
        return spark.table(name)
    if mode == "overwrite":
        check_safe_to_overwrite(spark, location, "part-")
    writer.save(location)
    return spark.read.schema(frame.schema).parquet(location)


def copy_table(table: DataFrame, location: str) -> DataFrame:
    """Copy an entire table written by :func:`write_table` and return the stored copy.

    Executors copy the files byte for byte, which avoids decoding and re-encoding every value.
    If PyArrow cannot access the storage, the rows are rewritten through Spark instead.
    """
    spark = table.sparkSession
    src_files = table.inputFiles()
    if not src_files or not _arrow_can_open(src_files[0]):
        return write_table(table, location)
    [schema_file] = write_table(table.limit(0), location).inputFiles()
    if not _arrow_can_open(schema_file):
        return write_table(table, location, "append")
    dst_uri = schema_file.rpartition("/")[0]

    def copy_file(uri: str) -> None:
        (src_fs, path), (dst_fs, dst_dir) = FileSystem.from_uri(
            uri
        ), FileSystem.from_uri(dst_uri)
        # Readers skip hidden files, so a failed or retried task never exposes a partial file.
        tmp_path = f"{dst_dir}/.{uuid.uuid4().hex}"
        with src_fs.open_input_stream(path) as src, dst_fs.open_output_stream(
            tmp_path
        ) as dst:
            while block := src.read(_COPY_BLOCK_BYTES):
                dst.write(block)
        dst_fs.move(tmp_path, f"{dst_dir}/{path.rpartition('/')[2]}")

    spark.sparkContext.parallelize(src_files).foreach(copy_file)
    if location.startswith(CATALOG_PREFIX):
        spark.catalog.refreshTable(location.removeprefix(CATALOG_PREFIX))
    return read_location(spark, location)


def create_scratch_database(spark: SparkSession, purpose: str) -> str:
    """Create an empty database in the session's catalog, located in a scratch folder."""
    name = f"caregrade_{purpose}_{uuid.uuid4().hex}"
    folder = qualify_path(spark, create_scratch_folder(spark, purpose))
    spark.sql(f"CREATE DATABASE {name} LOCATION {literal(folder)}")
    return name


def materialize(frame: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a scratch table on shared storage and return the stored table.

    This truncates lineage in a way that survives executor loss. It also gives Spark file-based
    size statistics, so the table is broadcast only if it really is small.
    """
    return write_table(
        frame, f"{create_scratch_folder(frame.sparkSession, name)}/{name}"
    )


def _get_statistics_options(frame: DataFrame) -> dict[str, bool]:
    """Return writer options that limit a score table's Parquet statistics to its filter columns.

    Rows are clustered by provider, so every page spans nearly the full range of the other
    columns. Their min/max statistics would cost two comparisons per value and rarely skip data.
    """
    if not set(SCORE_KEY) <= set(frame.columns):
        return {}
    non_filter_cols = (name for name in frame.columns if name not in _FILTER_COLUMNS)
    options = {
        f"parquet.column.statistics.enabled#{name}": False for name in non_filter_cols
    }
    return {**options, "parquet.size.statistics.enabled": False}


def _arrow_can_open(uri: str) -> bool:
    try:
        fs, path = FileSystem.from_uri(uri)
        return fs.get_file_info(path).is_file
    except (ArrowException, OSError):
        return False
