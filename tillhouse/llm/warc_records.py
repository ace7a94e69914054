"""Serialize, parse and validate WARC records (ISO 28500), resynchronizing after corrupt data."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_MAX_START_MARKER_BYTES = len(b"WARC/0.17\r\n")
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_CHUNK_BYTES = 1 << 13
_READ_AHEAD = 1 << 20


class Record(NamedTuple):
    """A validated WARC record. In a compressed file, the byte range is that of its gzip member."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return self.block
        end_of_headers = re.search(rb"\n\r?\n", self.block)
        return self.block[end_of_headers.end() :] if end_of_headers else b""


class Gap(NamedTuple):
    """A byte range that could not be parsed as a valid record, with the validation error at its start."""

    offset: int
    length: int
    problem: str


class _CorruptRecordError(Exception):
    pass


def sha1_base32(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, the conventional format in web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(
    fields: Mapping[str, object], block: bytes, *, compress: bool
) -> bytes:
    """Serialize a record, as its own gzip member if ``compress`` is set. Fields set to None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    record = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    return zlib.compress(record, 4, _GZIP_FORMAT) if compress else record


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    parts = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    if not all(colon for _, colon, _ in parts):
        raise _CorruptRecordError("malformed header line")
    fields = {name.strip().lower(): value.strip(" \t") for name, _, value in parts}
    if not _REQUIRED_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("required header field missing or invalid")
    return fields


def _is_digest_mismatch(labeled_digest: str, data: bytes) -> bool:
    """Return True if ``data`` does not match a digest such as ``sha1:<base32 or hex>``.

    A digest with an unknown algorithm cannot be verified and is not treated as a mismatch.
    """
    algorithm, _, expected = labeled_digest.lower().partition(":")
    if algorithm.replace("-", "") not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm.replace("-", ""), data).digest()
    return expected.rstrip("=") not in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )


class TolerantWarcReader:
    """Reader for files of uncompressed records, gzip members or both. Holds one record in memory at a time."""

    def __init__(self, file: pa.NativeFile, max_record_bytes: int):
        self._file = file
        self._size = file.size()
        self._largest_record = max_record_bytes
        self._buffer, self._buffer_offset = b"", 0

    def scan(self, start: int, end: int) -> Iterator[Record | Gap]:
        """Yield records starting in [start, end), the gaps that follow them, and any gap at the start of the file."""
        offset = start
        is_synced = start == 0
        pending_gap = None
        while offset < (self._size if is_synced else end):
            try:
                results = (
                    self._member(offset)
                    if self._read(offset, 3) == _GZIP_MAGIC
                    else [self._record(offset)]
                )
            except _CorruptRecordError as error:
                if is_synced and pending_gap is None:
                    pending_gap = Gap(offset, 0, str(error))
                offset = self._next_start(offset + 1)
                continue
            if pending_gap:
                yield pending_gap._replace(length=offset - pending_gap.offset)
            if offset >= end:
                return
            yield from results
            offset = offset + results[0].length
            is_synced = True
            pending_gap = None
        if pending_gap:
            yield pending_gap._replace(length=self._size - pending_gap.offset)

    def _read(self, offset: int, size: int) -> bytes:
        size = max(min(size, self._size - offset), 0)
        if (
            size
            and not self._buffer_offset
            <= offset
            <= self._buffer_offset + len(self._buffer) - size
        ):
            self._buffer, self._buffer_offset = (
                self._file.read_at(max(size, _READ_AHEAD), offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_offset : offset - self._buffer_offset + size
        ]

    def _next_start(self, offset: int) -> int:
        for chunk_start in range(offset, self._size, _CHUNK_BYTES):
            if match := _RECORD_START_PATTERN.search(
                self._read(chunk_start, _CHUNK_BYTES + _MAX_START_MARKER_BYTES)
            ):
                return chunk_start + match.start()
        return self._size

    def _header(self, offset: int) -> bytes:
        if not _VERSION_LINE.match(self._read(offset, _MAX_START_MARKER_BYTES)):
            raise _CorruptRecordError("no version line or gzip member")
        size = _CHUNK_BYTES
        while True:
            header, delimiter, _ = self._read(offset, size).partition(_BLANK_LINE)
            if (
                _VERSION_LINE.search(header, 1)
                or not delimiter
                and (len(header) < size or size > self._largest_record)
            ):
                raise _CorruptRecordError("truncated header")
            if delimiter:
                return header
            size *= 4

    def _record(self, offset: int) -> Record:
        header = self._header(offset)
        fields = _parse_fields(header)
        block_offset = offset + len(header) + len(_BLANK_LINE)
        size = int(fields["content-length"])
        if self._read(block_offset + size, len(_BLANK_LINE)) != _BLANK_LINE:
            raise _CorruptRecordError("block does not end at its stated length")
        if size > self._largest_record:
            raise _CorruptRecordError("record too large")
        record = Record(
            offset,
            block_offset + size + len(_BLANK_LINE) - offset,
            fields,
            self._read(block_offset, size),
        )
        if "warc-block-digest" in fields:
            if _is_digest_mismatch(fields["warc-block-digest"], record.block):
                raise _CorruptRecordError("block digest mismatch")
        elif (
            fields["warc-type"] != "revisit"
            and not {"warc-truncated", "warc-segment-number"} & fields.keys()
        ):
            if _is_digest_mismatch(
                fields.get("warc-payload-digest", ""), record.payload
            ):
                raise _CorruptRecordError("payload digest mismatch")
        return record

    def _member(self, offset: int) -> list[Record | Gap]:
        decompressor, content, end = (
            zlib.decompressobj(_GZIP_FORMAT),
            bytearray(),
            offset,
        )
        while not decompressor.eof:
            if not (compressed := self._read(end, _CHUNK_BYTES)):
                raise _CorruptRecordError("truncated gzip member")
            try:
                content += decompressor.decompress(compressed)
            except zlib.error as error:
                raise _CorruptRecordError("corrupt gzip member") from error
            if len(content) > self._largest_record:
                raise _CorruptRecordError("record too large")
            end += len(compressed) - len(decompressor.unused_data)
        results = list(
            TolerantWarcReader(pa.BufferReader(content), self._largest_record).scan(
                0, len(content)
            )
        )
        records = [result for result in results if isinstance(result, Record)]
        gaps = (
            [result for result in results if isinstance(result, Gap)]
            if results
            else [Gap(0, 0, "empty gzip member")]
        )
        return [
            result._replace(offset=offset, length=end - offset)
            for result in records + gaps[:1]
        ]
