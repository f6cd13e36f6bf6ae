"""Write web pages as Zstandard-compressed WARC files, deduplicating large payloads."""

from __future__ import annotations

import base64
import itertools
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    sha1,
)

from caregrade.llm.batches import map_batches, whole_text
from caregrade.llm.tables import Store, save, working_tables
from caregrade.llm.warc.frames import compress_records
from caregrade.llm.warc.records import format_record
from caregrade.llm.warc.storage import (
    STREAMABLE_SCHEMES,
    can_stream,
    resolve_filesystem,
)
from caregrade.sources.files import qualify_path, list_names

PAGE_ID_HEADER = "Page-ID"
REFERS_TO_PAGE_ID_HEADER = "Refers-To-Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new or empty folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the highest
    page ID become response records, and the rest become revisit records referring to one of them.
    A null ID sorts lowest, null HTML is written as an empty payload, and a null or empty URL is
    written as ``about:blank``. Duplicate rows each get a record with a unique ID. Other columns
    are ignored, and empty input produces no archives. Records are timestamped with
    ``captured_at``, which defaults to the current time.

    Each task writes to a hidden temporary file and renames it on completion, so a retried task
    overwrites its own output. A manifest with the columns ``file`` and ``bytes`` is written last,
    as ``_manifest``, and returned.
    """
    spark = pages.sparkSession
    output_uri = qualify_path(spark, folder)
    if not can_stream(output_uri):
        raise ValueError(
            f"archives can be written only to {', '.join(STREAMABLE_SCHEMES)}"
        )
    if list_names(spark, output_uri):
        raise FileExistsError(f"{folder} is not empty")
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        frames = compress_records(
            (_build_record(row, warc_date) for row in rows), level
        )
        if (first_frame := next(frames, None)) is None:
            return
        fs, path = resolve_filesystem(output_uri)
        filename = f"part-{TaskContext.get().partitionId():05}.warc.zst"
        temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            bytes_written = sum(
                map(stream.write, itertools.chain([first_frame], frames))
            )
        fs.move(temp_path, f"{path}/{filename}")
        yield {"file": [f"{output_uri}/{filename}"], "bytes": [bytes_written]}

    payloads = pages.select(
        col("page_id").cast("long"),
        whole_text("url").alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha1("payload"))
    with working_tables(spark, "originals") as store:
        marked = _mark_duplicate_payloads(payloads, min_revisit_bytes, store)
        manifest = map_batches(marked, "file string, bytes long", write_partition)
        return save(manifest, f"{output_uri}/_manifest")


def _mark_duplicate_payloads(
    payloads: DataFrame, min_bytes: int, store: Store
) -> DataFrame:
    """Add the ``original`` of each duplicated payload and flag that one row as ``is_original``."""
    originals = store(
        payloads.filter(length("payload") >= min_bytes)
        .groupBy("digest", "page_id", "url")
        .count()
        .groupBy("digest")
        .agg(
            expr("max(struct(page_id, url, count)) AS original"),
            F.sum("count").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    # Materializing lets Spark broadcast the table if it is small, or else split skewed join keys.
    is_original = expr("page_id <=> original.page_id AND url <=> original.url")
    marked = payloads.join(originals, "digest", "left").withColumn(
        "is_original", is_original
    )
    if originals.filter("original.count > 1").isEmpty():
        return marked

    # Exact duplicate rows need a generated ID as a tiebreaker, which is stable only once written.
    is_tied = expr("is_original AND original.count > 1")
    tied = store(
        marked.filter(is_tied).withColumn("serial", monotonically_increasing_id())
    )
    min_serials = store(tied.groupBy("digest").agg(F.min("serial").alias("first")))
    resolved = tied.join(min_serials, "digest").withColumn(
        "is_original", expr("serial = first")
    )
    return marked.filter(~is_tied).unionByName(resolved.drop("serial", "first"))


def _build_record(page: dict, date: str) -> bytes:
    original = page["original"]
    digest = page["digest"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    record_id = (
        _original_record_id(page, digest, date)
        if page["is_original"]
        else f"<{uuid.uuid4().urn}>"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_HEADER: page["page_id"],
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(page["payload"])
    )
    if not is_revisit:
        return format_record(headers, http_headers + page["payload"])
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _original_record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID_HEADER: original["page_id"],
    }
    return format_record(headers | revisit_headers, http_headers)


def _original_record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic ID, so a revisit can reference its original without a lookup."""
    name = f"{page['page_id']} {digest} {date} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"], safe=string.punctuation) or "about:blank"
