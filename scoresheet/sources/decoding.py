"""The Python side of an archive scan: decompress bytes and split them at record boundaries.

Spark's text reader infers compression from file names and cannot read a binary column, so this
step runs in ``mapInArrow``. It streams, buffers about a megabyte at a time and leaves all parsing
to Spark. A *part* is a byte range of a file that one task decodes; a *segment* is a run of whole
records within a part. This module is pickled by value and must not import the package.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem

# Magic bytes, in hex, of a Zstandard frame and of a skippable frame (RFC 8878).
FRAME_MAGIC = "28B52FFD"
SKIPPABLE_MAGIC_PATTERN = "5[0-9A-F]2A4D18"
ZSTD_MAGIC_PATTERN = f"{FRAME_MAGIC}|{SKIPPABLE_MAGIC_PATTERN}"
_MAX_FRAME_HEADER_BYTES = 18
_RUN_LENGTH_BLOCK = 1

SEGMENT_BYTES = 1 << 20
MAX_RECORD_BYTES = 2**31 - 1
_READ_BYTES = 4 << 20
_BATCH_BYTES = 8 << 20
# Feed the decompressor small chunks, because each can expand by a factor of many thousands.
_FEED_BYTES = 16 << 10
_BOM = b"\xef\xbb\xbf"
_EVENT = b"[Event "

Part = dict[str, Any]


class TruncatedFrameError(zstandard.ZstdError):
    """Raised when the input ends in the middle of a frame."""


class Unit(NamedTuple):
    """The boundary pattern, record counter and text filter for a record type."""

    boundary: re.Pattern[bytes]
    count: Callable[[bytes], int]
    keep: Callable[[bytes], bytes] = bytes


def _count_lines(text: bytes) -> int:
    bare_cr_count = text.count(b"\r") - text.count(b"\r\n") if b"\r" in text else 0
    return text.count(b"\n") + bare_cr_count + (text[-1:] not in (b"", b"\n", b"\r"))


def _count_games(text: bytes) -> int:
    return (
        text.startswith(_EVENT)
        + text.count(b"\n" + _EVENT)
        + text.count(b"\r" + _EVENT)
    )


def _count_games_ignoring_errors(text: bytes) -> int:
    """Also count an Event line that only invalid bytes keep from the start of its line."""
    if not text.isascii():
        text = text.decode(errors="replace").replace("\ufffd", "").encode()
    return _count_games(text)


def _count_blocks(text: bytes) -> int:
    return text.count(b"\n\n") + 1 if text else 0


def _extract_header_blocks(text: bytes) -> bytes:
    """Drop the movetext (about 80% of a typical archive) before transferring data to Spark."""
    return b"\n\n".join(
        block for block in text.split(b"\n\n") if block.startswith(_EVENT)
    )


def _extract_game_headers(text: bytes) -> bytes:
    """Drop movetext but keep every block containing a game start, regardless of line endings."""
    separator = b"\r\n\r\n" if b"\r" in text else b"\n\n"
    return separator.join(block for block in text.split(separator) if _EVENT in block)


LINES = Unit(re.compile(rb"\n|\r(?=[^\n])"), _count_lines)
GAMES = Unit(re.compile(rb"[\r\n](?=\[Event )"), _count_games)
GAMES_IGNORING_ERRORS = GAMES._replace(count=_count_games_ignoring_errors)
GAME_HEADERS = GAMES._replace(keep=_extract_game_headers)
# Counts lines, but splits only before an Event tag with a quoted value.
EVENT_LINES = LINES._replace(boundary=re.compile(rb'[\r\n](?=\[Event ")'))
BLOCKS = Unit(re.compile(rb"[^\n](?=\n\n)"), _count_blocks)
HEADER_BLOCKS = BLOCKS._replace(keep=_extract_header_blocks)


def _read_byte_range(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    for offset in range(start, end, _READ_BYTES):
        yield file.read_at(min(_READ_BYTES, end - offset), offset)


def _decompress(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decoder = zstandard.ZstdDecompressor(max_window_size=1 << 31)
    frame = None
    for chunk in chunks:
        for offset in range(0, len(chunk), _FEED_BYTES):
            data = chunk[offset : offset + _FEED_BYTES]
            while data:
                frame = frame or decoder.decompressobj()
                yield frame.decompress(data)
                data, frame = (frame.unused_data, None) if frame.eof else (b"", frame)
    if frame is not None:
        raise TruncatedFrameError("the content ends inside a Zstandard frame")


def _read_content(
    file: pa.NativeFile, compressed: bool, start: int, end: int
) -> Iterator[bytes]:
    return (
        _decompress(_read_byte_range(file, start, end))
        if compressed
        else _read_byte_range(file, start, end)
    )


def _cut(chunks: Iterable[bytes], unit: Unit, min_first_bytes: int) -> Iterator[bytes]:
    """Regroup ``chunks`` into segments; the first ends at a boundary past ``min_first_bytes``."""
    buffer, search_from = bytearray(), min_first_bytes
    for chunk in chunks:
        buffer += chunk
        while boundary := unit.boundary.search(buffer, search_from):
            yield bytes(memoryview(buffer)[: boundary.end()])
            del buffer[: boundary.end()]
            search_from = SEGMENT_BYTES
        if len(buffer) > MAX_RECORD_BYTES:
            raise ValueError(
                "a record is too long for one row; is CRLF text being cut by block?"
            )
        search_from = max(search_from, len(buffer) - len(_EVENT) - 1)
    yield bytes(buffer)


def find_start(file: pa.NativeFile, part: Part) -> Iterator[Part]:
    """Find the first offset in a byte range at which decoding can begin, if any.

    Plain text can be read from any offset and Zstandard from any frame. The magic number can also
    occur by chance in compressed data, so each candidate is test-decoded. A decodable candidate
    may still lie inside another frame, which only ``find_end`` on the previous part can rule out.
    """
    start, end = part["part_start"], part["part_end"]
    magic = file.read_at(4, 0)
    compressed = bool(re.fullmatch(ZSTD_MAGIC_PATTERN, magic.hex().upper()))
    metadata = {"compressed": compressed, "blank": magic in (b"", _BOM)}
    if start == 0 or not compressed:
        yield metadata
        return
    raw_bytes = b"".join(_read_byte_range(file, start, end))
    for candidate in re.finditer(re.escape(bytes.fromhex(FRAME_MAGIC)), raw_bytes):
        offset = start + candidate.start()
        try:
            sum(map(len, _decompress([file.read_at(SEGMENT_BYTES, offset)])))
        except TruncatedFrameError:
            if offset + SEGMENT_BYTES >= part["size_bytes"]:
                continue
        except zstandard.ZstdError:
            continue
        yield metadata | {"part_start": offset}
        return


def find_end(file: pa.NativeFile, part: Part) -> Iterator[Part]:
    """Find ``frames_end``, the end of the last frame starting in a part, from headers alone."""
    position, end, size = part["part_start"], part["part_end"], part["size_bytes"]
    if not part["compressed"] or end == size:
        position = end

    @functools.lru_cache(1)
    def read_page(page_index: int) -> bytes:
        return file.read_at(
            _READ_BYTES + _MAX_FRAME_HEADER_BYTES, page_index * _READ_BYTES
        )

    def peek(num_bytes: int) -> bytes:
        page_index, offset = divmod(position, _READ_BYTES)
        return read_page(page_index)[offset : offset + num_bytes]

    while position < end:
        header = peek(_MAX_FRAME_HEADER_BYTES)
        if re.fullmatch(SKIPPABLE_MAGIC_PATTERN, header[:4].hex().upper()):
            position += 8 + int.from_bytes(header[4:8], "little")
            continue
        try:
            checksum_bytes = 4 * zstandard.get_frame_parameters(header).has_checksum
        except zstandard.ZstdError:
            position = end + 1
            break
        position, is_last = position + zstandard.frame_header_size(header), False
        while not is_last and position < size:
            block_header = int.from_bytes(peek(3), "little")
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            length = block_header >> 3
            position += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else length)
        position += checksum_bytes
    yield {"frames_end": position}


def _read_part_segments(file: pa.NativeFile, part: Part, unit: Unit) -> Iterator[bytes]:
    """Read segments from the first boundary after a part's start to the first after its end."""
    start = part["part_start"]
    end = part["part_end"]
    compressed = part["compressed"]
    record_tail = next(
        _cut(_read_content(file, compressed, end, part["size_bytes"]), unit, 0)
    )
    chunks = itertools.chain(_read_content(file, compressed, start, end), [record_tail])
    if start == 0:
        return _cut(chunks, unit, SEGMENT_BYTES)
    return itertools.islice(_cut(chunks, unit, 0), 1, None)


def _filter_segment(data: bytes, index: int, part: Part, unit: Unit) -> bytes:
    return unit.keep(
        data.removeprefix(_BOM) if index == part["part_start"] == 0 else data
    )


def verify(file: pa.NativeFile, part: Part, unit: Unit | None = None) -> Iterator[Part]:
    """Yield a part's uncompressed size, or its decompression error.

    If ``unit`` is given, also count a compressed part's ``records`` in the same pass.
    """
    start = part["part_start"]
    end = part["part_end"]
    record_count = None
    try:
        if not part["compressed"]:
            size = end - start
        elif unit is None:
            size = sum(map(len, _read_content(file, True, start, end)))
        else:
            size = record_count = 0
            for index, data in enumerate(_read_part_segments(file, part, unit)):
                size += len(data)
                record_count += unit.count(_filter_segment(data, index, part, unit))
    except zstandard.ZstdError as error:
        yield {"text_bytes": None, "records": None, "problem": str(error)}
    else:
        yield {"text_bytes": size, "records": record_count, "problem": None}


def segments(
    file: pa.NativeFile, part: Part, unit: Unit, counted: bool, limit: float = math.inf
) -> Iterator[Part]:
    """Yield a part's segments with their record counts and record offsets, up to ``limit``."""
    offset = part.get("offset", 0) + (part.get("records_before") or 0)
    for index, data in enumerate(_read_part_segments(file, part, unit)):
        if offset >= limit:
            return
        text = _filter_segment(data, index, part, unit)
        record_count = unit.count(text) if counted else 0
        yield {
            "segment": index,
            "records_before": offset,
            "records": record_count,
            "data": text,
        }
        offset += record_count


def inspect(file: pa.NativeFile, part: Part) -> Iterator[Part]:
    """Yield the SHA-256 digest of a part's raw bytes, plus encoding metadata if it is readable."""
    digest = hashlib.sha256()
    for chunk in _read_byte_range(file, part["part_start"], part["part_end"]):
        digest.update(chunk)
    metadata = {
        "text_bytes": 0,
        "valid_utf8": True,
        "has_bom": False,
        "has_crlf": False,
    }
    try:
        for index, data in enumerate(_read_part_segments(file, part, LINES)):
            metadata["text_bytes"] += len(data)
            metadata["valid_utf8"] &= (
                data.isascii() or data.decode(errors="ignore").encode() == data
            )
            metadata["has_bom"] |= index == part["part_start"] == 0 and data.startswith(
                _BOM
            )
            metadata["has_crlf"] |= b"\r\n" in data
    except zstandard.ZstdError:
        yield {
            "digest": digest.hexdigest(),
            "readable": False,
            **dict.fromkeys(metadata),
        }
    else:
        yield {"digest": digest.hexdigest(), "readable": True, **metadata}


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _open(batch: pa.RecordBatch, row: int) -> pa.NativeFile:
    if "file_bytes" in batch.schema.names:
        return pa.BufferReader(batch["file_bytes"][row].as_buffer() or b"")
    fs, path = resolve_uri(batch["file_path"][row].as_py())
    return fs.open_input_file(path)


def over_parts(
    batches: Iterator[pa.RecordBatch],
    step: Callable[[pa.NativeFile, Part], Iterator[Part]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Apply ``step`` to every part; output columns it does not set are copied from the part."""
    rows, buffered_bytes = [], 0
    for batch in batches:
        parts = batch.select(
            [name for name in batch.schema.names if name != "file_bytes"]
        )
        for row, part in enumerate(parts.to_pylist()):
            with _open(batch, row) as file:
                for result in step(file, part):
                    rows.append(part | result)
                    buffered_bytes += len(result.get("data", b"")) + 256
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)
