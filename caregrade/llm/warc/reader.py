"""Read Zstandard web archives as a DataFrame of validated records."""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from caregrade.llm.batches import to_arrow_schema, map_batches
from caregrade.llm.warc.frames import Frame, decompress_frames
from caregrade.llm.warc.records import ArchiveError, parse_record
from caregrade.llm.warc.storage import can_stream, resolve_filesystem
from caregrade.sources.files import qualify_path

RECORD_SCHEMA = (
    "file string, offset long, frame_bytes long, record_type string, record_id string,"
    " target_uri string, headers map<string, string>, http_headers map<string, string>,"
    " payload binary, payload_digest string, error string"
)

_BATCH_BYTES = 4 * 2**20
_BATCH_ROWS = 4096
# Approximate maximum size of a Spark row.
_MAX_ROW_BYTES = 2**31 - 2**20


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    max_record_bytes: int = _MAX_ROW_BYTES,
) -> DataFrame:
    """Read the ``*.warc.zst`` files at or below ``path``, returning one row per record.

    ``offset`` and ``frame_bytes`` locate the record's frame in its ``file``. Header names are
    lowercased, ``payload`` is the content after any HTTP header, and ``payload_digest`` is the
    declared digest, hex-encoded. Checksums, required fields, lengths and digests are validated.
    A record that is invalid or exceeds ``max_record_bytes`` fails the job if ``strict``; otherwise
    it produces a row with only its location and an ``error``, and reading continues. Lower the size
    limit for untrusted archives. Empty files and directories produce no rows.

    Files are read in parallel. On local disks, HDFS, S3 and GCS, each task streams its file one
    record at a time; on any other file system, Spark loads the whole file into memory.
    """
    column_names = to_arrow_schema(RECORD_SCHEMA).names

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            with _open_stream(file) as stream:
                for frame in decompress_frames(stream, max_record_bytes):
                    row = _parse_frame(frame)
                    if strict and "error" in row:
                        raise ArchiveError(
                            f"{file['path']}, byte {frame.offset}: {row['error']}"
                        )
                    location = {"offset": frame.offset, "frame_bytes": frame.length}
                    rows.append({"file": file["path"], **location, **row})
                    buffered_bytes += len(frame.content or b"")
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield _rows_to_columns(rows, column_names)
                        rows, buffered_bytes = [], 0
        yield _rows_to_columns(rows, column_names)

    options = {"pathGlobFilter": "*.warc.zst", "recursiveFileLookup": True}
    files_df = spark.read.load(path, "binaryFile", **options)
    input_cols = (
        ["path"] if can_stream(qualify_path(spark, path)) else ["path", "content"]
    )
    return map_batches(files_df.select(*input_cols), RECORD_SCHEMA, read_files)


def _open_stream(file: dict) -> BinaryIO:
    if "content" in file:
        return io.BytesIO(file["content"])
    filesystem, path = resolve_filesystem(file["path"])
    return filesystem.open_input_stream(path, compression=None, buffer_size=2**20)


def _parse_frame(frame: Frame) -> dict:
    if frame.content is None:
        return {"error": frame.error}
    try:
        record = parse_record(frame.content)
    except ArchiveError as error:
        return {"error": str(error)}
    return {
        "record_type": record.headers["warc-type"],
        "record_id": record.headers["warc-record-id"],
        "target_uri": record.headers.get("warc-target-uri"),
        **record._asdict(),
    }


def _rows_to_columns(rows: list[dict], column_names: list[str]) -> dict:
    return {name: [row.get(name) for row in rows] for name in column_names}
