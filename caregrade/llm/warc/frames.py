"""Zstandard framing for WARC files: a dictionary in a skippable frame, then one frame per record.

See "Zstandard Compression for WARC Files 1.0" and, for the frame layout, RFC 8878.
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import zstandard

from caregrade.llm.warc.records import ArchiveError

_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_HEADER = b"\x37\xa4\x30\xec"
_RLE_BLOCK_TYPE = 1
# Dictionaries up to this size are allowed regardless of the record size limit.
_MAX_DICTIONARY_BYTES = 16 * 2**20
_TRAINED_DICTIONARY_BYTES = 2**15
_TRAINING_BYTES = 2**20
_CHUNK_BYTES = 2**20


class Frame(NamedTuple):
    """A frame's byte range in its file, with either its decompressed ``content`` or an ``error``."""

    offset: int
    length: int
    content: bytes | None
    error: str | None = None


def compress_records(records: Iterator[bytes], level: int) -> Iterator[bytes]:
    """Yield the frames of one file, using a dictionary trained on the first megabyte of records.

    If there are too few samples to train on, the dictionary is omitted, which the format allows.
    """
    samples, sample_bytes = [], 0
    while (
        sample_bytes < _TRAINING_BYTES and (record := next(records, None)) is not None
    ):
        samples.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            min(_TRAINED_DICTIONARY_BYTES, sample_bytes // 8),
            samples,
            k=256,
            d=8,
            f=16,
            level=level,
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        yield struct.pack(
            "<II", _DICTIONARY_MAGIC, len(compressed_dict)
        ) + compressed_dict
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    yield from map(compressor.compress, itertools.chain(samples, records))


def decompress_frames(stream: BinaryIO, max_bytes: int) -> Iterator[Frame]:
    """Decompress a stream one frame at a time.

    An oversized or corrupt frame, including the dictionary frame, is yielded with an error and
    skipped. Reading stops early only if the end of a frame cannot be found.
    """
    reader = _FrameReader(stream)
    decompressor = zstandard.ZstdDecompressor()
    while magic := stream.read(4):
        offset = reader.position
        magic_number = int.from_bytes(magic, "little")
        reader.position += len(magic)
        is_dictionary = offset == 0 and magic_number == _DICTIONARY_MAGIC
        limit = max(max_bytes, _MAX_DICTIONARY_BYTES) if is_dictionary else max_bytes
        try:
            if magic_number not in _SKIPPABLE_MAGICS:
                raw_frame = _join_chunks(reader.frame_pieces(magic), 2 * limit)
            else:
                raw_frame = _join_chunks(
                    reader.skippable_pieces(), limit if is_dictionary else 0
                )
                if not is_dictionary:
                    continue
        except (ArchiveError, zstandard.ZstdError) as error:
            yield Frame(
                offset,
                reader.position - offset,
                None,
                f"{error}; the rest is unreadable",
            )
            return
        try:
            if raw_frame is None:
                raise _frame_too_large_error(limit)
            if is_dictionary:
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=_load_dictionary(raw_frame, limit)
                )
            else:
                yield Frame(
                    offset, len(raw_frame), _decompress(decompressor, raw_frame, limit)
                )
        except (ArchiveError, zstandard.ZstdError) as error:
            yield Frame(offset, reader.position - offset, None, str(error))


class _FrameReader:
    def __init__(self, stream: BinaryIO) -> None:
        self._stream, self.position = stream, 0

    def skippable_pieces(self) -> Iterator[bytes]:
        size = int.from_bytes(self._take(4), "little")
        for bytes_read in range(0, size, _CHUNK_BYTES):
            yield self._take(min(size - bytes_read, _CHUNK_BYTES))

    def frame_pieces(self, magic: bytes) -> Iterator[bytes]:
        """Yield a frame's raw bytes, using the block headers to find its end without decompressing."""
        if magic != zstandard.FRAME_HEADER:
            raise ArchiveError("not a Zstandard frame")
        frame_header = magic + self._take(1)
        frame_header += self._take(
            zstandard.frame_header_size(frame_header) - len(frame_header)
        )
        yield frame_header
        is_last = False
        while not is_last:
            block_header = self._take(3)
            header_bits = int.from_bytes(block_header, "little")
            is_last = header_bits & 1
            block_type = header_bits >> 1 & 3
            block_size = header_bits >> 3
            yield block_header + self._take(
                1 if block_type == _RLE_BLOCK_TYPE else block_size
            )
        yield self._take(4 * zstandard.get_frame_parameters(frame_header).has_checksum)

    def _take(self, size: int) -> bytes:
        data = self._stream.read(size)
        self.position += len(data)
        if len(data) < size:
            raise ArchiveError("the file ends inside a frame")
        return data


def _join_chunks(chunks: Iterator[bytes], max_bytes: int) -> bytes | None:
    """Consume all chunks and concatenate them, or return None if they exceed ``max_bytes``."""
    buffered, total_bytes = [], 0
    for chunk in chunks:
        total_bytes += len(chunk)
        if total_bytes <= max_bytes:
            buffered.append(chunk)
    return b"".join(buffered) if total_bytes <= max_bytes else None


def _load_dictionary(content: bytes, max_bytes: int) -> zstandard.ZstdCompressionDict:
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decompress(zstandard.ZstdDecompressor(), content, max_bytes)
    if not content.startswith(_DICTIONARY_HEADER):
        raise ArchiveError("the leading frame holds no dictionary")
    return zstandard.ZstdCompressionDict(content)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    declared_size = zstandard.frame_content_size(frame)
    if declared_size > max_bytes:
        raise _frame_too_large_error(max_bytes)
    if declared_size >= 0:
        return decompressor.decompress(frame)
    content = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        content += chunk
        if len(content) > max_bytes:
            raise _frame_too_large_error(max_bytes)
    return bytes(content)


def _frame_too_large_error(max_bytes: int) -> ArchiveError:
    return ArchiveError(f"the frame holds more than {max_bytes} bytes")
