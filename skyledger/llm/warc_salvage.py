"""Read a single WARC file (ISO 28500) in bounded memory, recovering from corruption.

The file may be uncompressed, gzipped per record or as a whole, or a concatenation of those. After a validation failure
the reader resynchronises by scanning from the next byte for a gzip member or version line that passes all checks.
Skipped byte ranges are reported as gaps, so every byte of the file is accounted for.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Generator, Iterable, Iterator
from typing import NamedTuple

END_OF_HEADERS = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_OR_WARC_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len("WARC/1.1\r\n")
_HEADER_FIELD = re.compile(r"([\w.-]+):[ \t]*([^\x00-\x08\x0a-\x1f]*)")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_REPEATABLE_FIELDS = {"warc-concurrent-to", "warc-protocol"}
_MAX_HEADER_BYTES = 1 << 20
_STEP_BYTES = 1 << 12
_READ_BYTES = 1 << 20


class Span(NamedTuple):
    """A byte range of a file: either a record with its ``fields`` and ``block``, or a gap with its first ``fault``.

    If a gzip member contains several spans, their ``offset`` and ``length`` refer to its decompressed bytes, and
    ``member_offset`` is the member's position in the file.
    """

    offset: int
    length: int
    fields: dict[str, str] | None = None
    block: bytes | None = None
    fault: str | None = None
    member_offset: int | None = None


class _InvalidRecordError(Exception):
    pass


class _InvalidGzipMemberError(Exception):
    pass


def salvage_records(
    read_at: Callable[[int, int], bytes], max_record_bytes: int
) -> Iterator[Span]:
    """Yield a file's records and gaps in order, reading it through ``read_at(size, offset)``."""
    return _merge_gaps(
        _scan_spans(
            _ByteStreamBuffer(lambda offset: read_at(_READ_BYTES, offset)),
            _GZIP_OR_WARC_START,
            max_record_bytes,
        )
    )


def extract_payload(fields: dict[str, str], block: bytes) -> bytes:
    """Return a record's payload: the body if its block is an HTTP message, otherwise the whole block."""
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(END_OF_HEADERS)[2] if is_http else block


class _ByteStreamBuffer:
    """A sliding buffer over a byte stream. ``fetch(offset)`` returns a chunk from that offset, or empty bytes at EOF."""

    def __init__(self, fetch: Callable[[int], bytes]) -> None:
        self._fetch = fetch
        self._held = bytearray()
        self._start = 0

    def read(self, offset: int, size: int) -> bytes:
        if offset < self._start:
            self._held, self._start = bytearray(), offset
        while self._start + len(self._held) < offset + size and (
            chunk := self._fetch(self._start + len(self._held))
        ):
            self._held += chunk
        return bytes(memoryview(self._held)[offset - self._start :][:size])

    def release(self, offset: int) -> None:
        """Discard the buffered bytes before ``offset``, which must already have been read."""
        if offset > self._start:
            del self._held[: offset - self._start]
            self._start = offset

    def find(self, pattern: re.Pattern, offset: int) -> int:
        """Return the offset of the next match of ``pattern``, or the end of the stream if there is none."""
        while True:
            window = self.read(offset, _STEP_BYTES + _MAX_START_MARKER_BYTES)
            if match := pattern.search(window):
                return offset + match.start()
            if len(window) <= _STEP_BYTES:
                return offset + len(window)
            offset += _STEP_BYTES
            self.release(offset)


class _GzipMemberReader:
    """Incrementally decompress the gzip member at ``offset``. Once it is fully read, ``end`` is its end offset."""

    def __init__(self, source: _ByteStreamBuffer, offset: int) -> None:
        self._source = source
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self.end = offset

    def fetch(self, _offset: int) -> bytes:
        while not self._inflater.eof:
            compressed = self._source.read(self.end, _STEP_BYTES)
            self._source.release(self.end - _READ_BYTES)
            try:
                decompressed = self._inflater.decompress(compressed)
            except zlib.error as error:
                raise _InvalidGzipMemberError("corrupt_member") from error
            if not compressed:
                raise _InvalidGzipMemberError("truncated_member")
            self.end += len(compressed) - len(self._inflater.unused_data)
            if decompressed:
                return decompressed
        return b""


def _scan_spans(
    source: _ByteStreamBuffer, start_pattern: re.Pattern, max_record_bytes: int
) -> Iterator[Span]:
    offset = 0
    while magic := source.read(offset, len(_GZIP_MAGIC)):
        is_gzip = magic == _GZIP_MAGIC and start_pattern is _GZIP_OR_WARC_START
        try:
            offset = yield from (_read_gzip_member if is_gzip else _read_record)(
                source, offset, max_record_bytes
            )
        except _InvalidGzipMemberError if is_gzip else _InvalidRecordError as error:
            resume_offset = source.find(start_pattern, offset + 1)
            yield Span(offset, resume_offset - offset, fault=str(error))
            offset = resume_offset
        source.release(offset)


def _read_gzip_member(
    source: _ByteStreamBuffer, offset: int, max_record_bytes: int
) -> Generator[Span, None, int]:
    """Yield a member's spans and return its end offset. The last span is deferred until the checksum is verified."""
    member = _GzipMemberReader(source, offset)
    pending = None
    for span in _merge_gaps(
        _scan_spans(_ByteStreamBuffer(member.fetch), _VERSION_LINE, max_record_bytes)
    ):
        if pending:
            yield pending
        pending = span._replace(member_offset=offset)
    pending = pending or Span(0, 0, fault="empty_member")
    yield (
        pending
        if pending.offset
        else pending._replace(
            offset=offset, length=member.end - offset, member_offset=None
        )
    )
    return member.end


def _read_record(
    source: _ByteStreamBuffer, offset: int, max_record_bytes: int
) -> Generator[Span, None, int]:
    """Validate and yield the uncompressed record at ``offset``, and return its end offset."""
    fields, block_start = _read_header(source, offset)
    length = int(fields["content-length"])
    if length > max_record_bytes:
        raise _InvalidRecordError("oversized_record")
    if source.read(block_start + length, len(END_OF_HEADERS)) != END_OF_HEADERS:
        raise _InvalidRecordError("wrong_length")
    block = source.read(block_start, length)
    _check_digest(fields.get("warc-block-digest"), block)
    # Only complete payloads can be verified. In other records the digest covers content stored elsewhere or in part.
    partial_markers = fields.keys() & {"warc-truncated", "warc-segment-number"}
    has_full_payload = (
        fields["warc-type"] in ("response", "resource") and not partial_markers
    )
    if has_full_payload and "warc-block-digest" not in fields:
        _check_digest(fields.get("warc-payload-digest"), extract_payload(fields, block))
    end = block_start + length + len(END_OF_HEADERS)
    yield Span(offset, end - offset, fields, block)
    return end


def _read_header(source: _ByteStreamBuffer, offset: int) -> tuple[dict[str, str], int]:
    """Return a record's header fields, keyed by lower-case name, and the start offset of its block."""
    chunk = source.read(offset, _STEP_BYTES)
    if not _VERSION_LINE.match(chunk):
        raise _InvalidRecordError("no_version_line")
    if END_OF_HEADERS not in chunk:
        chunk = source.read(offset, _MAX_HEADER_BYTES)
    header, terminator, _ = chunk.partition(END_OF_HEADERS)
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        match = _HEADER_FIELD.fullmatch(line)
        # A duplicate field indicates that a truncated header has run into the next record's header.
        if not match or match[1].lower() in fields.keys() - _REPEATABLE_FIELDS:
            raise _InvalidRecordError("bad_header")
        fields[match[1].lower()] = match[2].rstrip()
    if (
        not terminator
        or _MANDATORY_FIELDS - fields.keys()
        or not re.fullmatch("[0-9]{1,18}", fields["content-length"])
    ):
        raise _InvalidRecordError("bad_header")
    return fields, offset + len(header) + len(END_OF_HEADERS)


def _check_digest(expected_digest: str | None, content: bytes) -> None:
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if value.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise _InvalidRecordError("wrong_digest")


def _merge_gaps(spans: Iterable[Span]) -> Iterator[Span]:
    """Merge adjacent gaps that were split by false-positive start markers."""
    gap = None
    for span in spans:
        if gap and span.fault and span.member_offset == gap.member_offset:
            gap = gap._replace(length=span.offset + span.length - gap.offset)
            continue
        if gap:
            yield gap
        gap = span if span.fault else None
        if not gap:
            yield span
    if gap:
        yield gap
