import hashlib
import io
import random
import struct

import pytest
import zstandard

from caregrade.llm.warc.frames import decompress_frames
from caregrade.llm.warc.reader import read_archives
from caregrade.llm.warc.records import ArchiveError, parse_record
from caregrade.llm.warc.writer import write_archives
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def resource(body: bytes) -> bytes:
    """Build a WARC resource record without using the library's writer."""
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:%d>\r\n"
        b"WARC-Date: 2025-01-02T03:04:05Z\r\nWARC-Target-URI: http://example.org/\r\n"
        b"Note: folded\r\n\tline\r\nWARC-Block-Digest: sha256:%s\r\nContent-Length: %d\r\n\r\n"
        b"%s\r\n\r\n"
        % (len(body), hashlib.sha256(body).hexdigest().encode(), len(body), body)
    )


def build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


BODIES = [generate_text(random.Random(seed), 60).encode() for seed in range(60)]
DICTIONARY = zstandard.train_dictionary(2000, list(map(resource, BODIES)))
DICTIONARY_FRAME = build_skippable_frame(0x184D2A5D, DICTIONARY.as_bytes())


def frame(record: bytes, **options) -> bytes:
    compressor = zstandard.ZstdCompressor(
        dict_data=DICTIONARY, write_checksum=True, **options
    )
    return compressor.compress(record)


def get_decompression_errors(
    archive: bytes, max_bytes: int = 2**20
) -> list[str | None]:
    return [
        result.error for result in decompress_frames(io.BytesIO(archive), max_bytes)
    ]


def test_pages_round_trip(spark, tmp_path):
    rng = random.Random(1)
    header_like_body = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    bodies = [
        *(generate_text(rng, 300, "de") for _ in range(90)),
        *EDGE_CASE_TEXTS,
        header_like_body,
        "é" * 3_000_000,
    ]
    rows = [
        (n, f"http://example.org/{n} é\r\nX: y", body) for n, body in enumerate(bodies)
    ]
    output_dir = tmp_path / "with space"
    pages_df = add_conflicting_columns(
        table(spark, PAGE_SCHEMA, rows), "payload", "digest", "original"
    )
    manifest_df = write_archives(pages_df, str(output_dir))

    files = sorted(output_dir.glob("*.warc.zst"))
    assert [size for _, size in collect_rows(manifest_df)] == [
        file.stat().st_size for file in files
    ]
    assert files[0].read_bytes().startswith(struct.pack("<I", 0x184D2A5D))
    records_df = read_archives(spark, str(output_dir))
    assert collect_rows(
        records_df.selectExpr("int(headers['page-id'])", "target_uri", "payload")
    ) == [
        (n, f"http://example.org/{n}%20%C3%A9%0D%0AX:%20y", (body or "").encode())
        for n, body in enumerate(bodies)
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir))


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large_payload = "é" * 500
    small_payload = "x" * 999
    rows = [(n, None, large_payload) for n in (3, 9, None, 3)] + [
        (n, "", small_payload) for n in (1, 2)
    ]
    write_archives(table(spark, PAGE_SCHEMA, rows), str(tmp_path))
    records_df = read_archives(spark, str(tmp_path))
    summary_df = records_df.selectExpr(
        "headers['page-id']",
        "record_type",
        "headers['refers-to-page-id']",
        "length(payload)",
    )
    assert collect_rows(summary_df) == [
        (None, "revisit", "9", 0),
        ("1", "response", None, 999),
        ("2", "response", None, 999),
        *[("3", "revisit", "9", 0)] * 2,
        ("9", "response", None, 1000),
    ]
    original = records_df.filter("length(payload) = 1000").first()
    assert original.payload_digest == hashlib.sha1(large_payload.encode()).hexdigest()
    for revisit in records_df.filter("record_type = 'revisit'").collect():
        assert revisit.headers["warc-refers-to"] == original.record_id
        assert revisit.payload_digest == original.payload_digest


def test_max_page_id_ties_are_responses_and_record_ids_are_unique(spark, tmp_path):
    html = "x" * 1000
    rows = [
        (9, "http://a.test/", html),
        (9, "http://b.test/", html),
        (1, None, html),
        (2, "", ""),
    ]
    write_archives(table(spark, PAGE_SCHEMA, rows * 2), str(tmp_path))
    records_by_id = {
        row.record_id: row for row in read_archives(spark, str(tmp_path)).collect()
    }
    assert len(records_by_id) == 8
    revisits = [row for row in records_by_id.values() if row.record_type == "revisit"]
    assert [row.headers["page-id"] for row in revisits] == ["1", "1"]
    for revisit in revisits:
        assert (
            records_by_id[revisit.headers["warc-refers-to"]].target_uri
            == "http://b.test/"
        )


def test_reads_records_after_oversized_and_long_skippable_frames(spark, tmp_path):
    frames = [
        DICTIONARY_FRAME,
        frame(resource(random.randbytes(300_000))),
        frame(resource(b"first")),
        build_skippable_frame(0x184D2A50, bytes(17 * 2**20)),
        frame(resource(bytes(300_000)), write_content_size=False),
        frame(resource(b"second")),
    ]
    (tmp_path / "large.warc.zst").write_bytes(b"".join(frames))
    records_df = read_archives(
        spark, str(tmp_path), strict=False, max_record_bytes=1000
    )
    size_error = "the frame holds more than 1000 bytes"
    assert [
        row[1:]
        for row in collect_rows(records_df, "offset", "frame_bytes", "payload", "error")
    ] == [
        (len(frames[1]), None, size_error),
        (len(frames[2]), b"first", None),
        (len(frames[4]), None, size_error),
        (len(frames[5]), b"second", None),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path)).isEmpty()
    (tmp_path / "empty.warc.zst").touch()
    assert read_archives(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("compress_dictionary", [False, True])
def test_reads_archives_from_other_writers(compress_dictionary):
    dictionary = DICTIONARY.as_bytes()
    stored_dictionary = (
        zstandard.compress(dictionary) if compress_dictionary else dictionary
    )
    records = list(
        map(resource, (b"", BODIES[0], b"\0" * 400_000, random.randbytes(300_000)))
    )
    frames = [
        build_skippable_frame(0x184D2A5D, stored_dictionary),
        frame(records[0], write_content_size=False),
        build_skippable_frame(0x184D2A50, b"an extension"),
        *map(frame, records[1:]),
    ]
    archive = b"".join(frames)
    results = list(decompress_frames(io.BytesIO(archive), 2**20))
    assert [result.content for result in results] == records
    assert [
        archive[result.offset : result.offset + result.length] for result in results[1:]
    ] == frames[3:]
    assert parse_record(results[1].content).headers["note"] == "folded line"


# The records and archives below are intentionally corrupted.
@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.0", b"WARC/9.9", "no WARC"),
        (b"Content-Length: 4", b"Content-Length: 3", "does not fit"),
        (b"Content-Length: 4", b"Content-Length: -4", "content-length"),
        (b"Note:", b"Content-Length:", "content-length"),
        (b"Note:", b"No colon", "malformed header"),
        (b"2025-01-02T", b"yesterday ", "warc-date"),
        (b"WARC-Target-URI", b"Other", "warc-target-uri"),
        (b"body\r\n\r\n", b"body\n\n\n\n", "line breaks"),
        (b"body\r\n\r\n", b"body\r\n\r\n" + resource(b"second"), "does not fit"),
        (b"body", b"bodx", "does not match"),
        (b"sha256:", b"sha256:!", "malformed"),
    ],
)
def test_invalid_records_are_rejected(old, new, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        parse_record(resource(b"body").replace(old, new))


def test_corrupt_frames_are_reported():
    valid_frame = frame(resource(BODIES[0]))
    bad_checksum_frame = valid_frame[:-1] + bytes([valid_frame[-1] ^ 1])
    assert [
        bool(error)
        for error in get_decompression_errors(
            DICTIONARY_FRAME + bad_checksum_frame + valid_frame
        )
    ] == [True, False]
    assert (
        "ends inside"
        in get_decompression_errors(DICTIONARY_FRAME + valid_frame + valid_frame[:-9])[
            1
        ]
    )
    assert (
        "not a Zstandard frame"
        in get_decompression_errors(DICTIONARY_FRAME + b"junk" + valid_frame)[0]
    )
    assert (
        "no dictionary"
        in get_decompression_errors(
            build_skippable_frame(0x184D2A5D, b"junk") + valid_frame
        )[0]
    )
    assert "ictionary" in get_decompression_errors(valid_frame)[0]
    assert (
        "more than 1000"
        in get_decompression_errors(DICTIONARY_FRAME + frame(b"\0" * 9999), 1000)[0]
    )


def test_invalid_record_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    frames = [DICTIONARY_FRAME, frame(b"not a record"), frame(resource(b"fine"))]
    (tmp_path / "mixed.warc.zst").write_bytes(b"".join(frames))
    permissive_df = read_archives(spark, str(tmp_path), strict=False)
    assert collect_rows(permissive_df, "offset", "payload", "error") == [
        (len(frames[0]), None, "no WARC 1.0 or 1.1 header"),
        (len(frames[0] + frames[1]), b"fine", None),
    ]
    with pytest.raises(Exception, match="mixed.warc.zst, byte"):
        read_archives(spark, str(tmp_path)).collect()


def test_reads_from_hadoop_only_filesystems(spark, tmp_path):
    (tmp_path / "one.warc.zst").write_bytes(DICTIONARY_FRAME + frame(resource(b"fine")))
    mount_key = "fs.viewfs.mounttable.archives.link./crawl"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    assert collect_rows(read_archives(spark, "viewfs://archives/crawl"), "payload") == [
        (b"fine",)
    ]
