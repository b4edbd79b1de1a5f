"""Serialize and parse WARC records (ISO 28500), recovering all valid records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from copy import copy
from dataclasses import dataclass, replace
from itertools import chain, islice

_CHUNK_BYTES = 1 << 16
_TYPICAL_HEADER_BYTES = 2048
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_VERSION_BYTES = len(_VERSION_LINES[0])
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_HEADER_END_PATTERN = re.compile(
    b"|".join(map(re.escape, (_BLANK_LINE, *_VERSION_LINES)))
)
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}

ReadAt = Callable[[int, int], bytes]


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record."""


@dataclass(frozen=True)
class Record:
    """A record with lowercase field names. ``start`` and ``end`` are the file offsets of the record or its gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class Gap:
    """A byte range that could not be parsed as a record, and the first check that failed in it."""

    start: int
    end: int
    reason: str


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC's ``sha1:<base32>`` format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def digest_to_hex(digest_field: str) -> str | None:
    """Convert a hex or base32 digest field to lowercase hex. Return None for any other encoding."""
    value = digest_field.partition(":")[2].rstrip("=")
    if re.fullmatch(r"[0-9a-fA-F]{32,}", value):
        return value.lower()
    try:
        return (
            base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()
            or None
        )
    except ValueError:
        return None


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, optionally as one gzip member, adding its length and block digest and omitting None fields."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    )
    record = b"".join(
        (_VERSION_LINES[-1], header.encode(), _BLANK_LINE, block, _BLANK_LINE)
    )
    return zlib.compress(record, wbits=_GZIP_WBITS) if compress else record


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the ``Name: value`` lines after the first line of a WARC or HTTP header, keyed by lowercase name."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def scan_records(read_at: ReadAt) -> Iterator[Record | Gap]:
    """Yield the valid records and the gaps between them, in order, from a plain or gzipped file of any size.

    ``read_at(size, offset)`` must return the file's bytes, or empty bytes past EOF. After a failed check, the scanner
    advances byte by byte to the next gzip member or version line that passes all checks: the member decompresses with
    a valid checksum, the header has the mandatory fields, a blank line follows the block at its declared length, and
    the block digest matches if present. Large blocks are validated while streaming, so a corrupt length does not cause
    them to be loaded into memory.

    A corrupt member is reported as a gap. If it contains several records, as with whole-file gzip, those before the
    corruption are still yielded, with an empty byte range, provided their own digests match.
    """
    return _scan_buffer(_SlidingBuffer(read_at), inside_member=False)


class _SlidingBuffer:
    """A sliding buffer over bytes that are read once, sequentially. Bytes before the last ``release`` are discarded."""

    def __init__(self, read_at: ReadAt):
        self._read_at = read_at
        self._buffer = bytearray()
        self._start = 0

    def get(self, start: int, end: int) -> bytes:
        while (buffer_end := self._start + len(self._buffer)) < end and (
            chunk := self._read_at(16 * _CHUNK_BYTES, buffer_end)
        ):
            self._buffer += chunk
        return bytes(memoryview(self._buffer)[start - self._start : end - self._start])

    def scout(self) -> ReadAt:
        """Return a lookahead reader that does not fill the buffer. It is valid only until the buffer is next filled."""
        reader = (
            copy(self._read_at)
            if isinstance(self._read_at, _Inflater)
            else self._read_at
        )

        def read_ahead(size: int, offset: int) -> bytes:
            buffer_end = self._start + len(self._buffer)
            return (
                self.get(offset, min(offset + size, buffer_end))
                if offset < buffer_end
                else reader(size, offset)
            )

        return read_ahead

    def stream(self, start: int, end: float = math.inf) -> Iterator[bytes]:
        """Yield a byte range in chunks. Only short ranges are buffered."""
        if end - start <= 16 * _CHUNK_BYTES and start <= self._start + len(
            self._buffer
        ):
            yield self.get(start, end)
            return
        read_ahead = self.scout()
        while start < end and (
            chunk := read_ahead(min(_CHUNK_BYTES, end - start), start)
        ):
            yield chunk
            start += len(chunk)

    def release(self, place: int) -> None:
        del self._buffer[: place - self._start]
        self._start = place

    def next_start(self, place: int) -> int:
        """Return the first offset at or after ``place`` where a gzip member or record could start, or the EOF offset."""
        while True:
            self.release(place)
            chunk = self.get(place, place + _CHUNK_BYTES)
            if match := _RECORD_START_PATTERN.search(chunk):
                return place + match.start()
            if len(chunk) < _CHUNK_BYTES:
                return place + len(chunk)
            place += _CHUNK_BYTES - _VERSION_BYTES


def _scan_buffer(data: _SlidingBuffer, inside_member: bool) -> Iterator[Record | Gap]:
    offset, gap, recovered_end = 0, None, 0
    while prefix := data.get(offset, offset + len(_GZIP_MAGIC)):
        is_member = prefix == _GZIP_MAGIC and not inside_member
        try:
            end, items = (_read_gzip_member if is_member else _read_record)(
                data, offset
            )
            # Gzip may store records uncompressed, in which case the scan finds already recovered records again.
            if end <= recovered_end and not is_member:
                raise CorruptRecordError("inside a damaged member")
        except CorruptRecordError as error:
            if is_member:
                inflater = _FaultTolerantInflater(data.scout(), offset)
                for record in _recover_verified_records(inflater):
                    yield from filter(
                        None, [gap, replace(record, start=offset, end=offset)]
                    )
                    gap, recovered_end = None, inflater.place
            end = data.next_start(offset + 1)
            gap = replace(gap, end=end) if gap else Gap(offset, end, str(error))
        else:
            yield from filter(None, [gap])
            yield from items
            gap = None
        data.release(offset := end)
    yield from filter(None, [gap])


def _read_record(data: _SlidingBuffer, start: int) -> tuple[int, list[Record]]:
    if data.get(start, start + _VERSION_BYTES) not in _VERSION_LINES:
        raise CorruptRecordError("no version line")
    header = _read_header(data, start)
    fields = parse_fields(header)
    if not _MANDATORY_FIELDS <= fields.keys() or not re.fullmatch(
        r"[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("malformed head")

    block_start = start + len(header) + len(_BLANK_LINE)
    block_end = block_start + int(fields["content-length"])
    end = block_end + len(_BLANK_LINE)
    if b"".join(data.stream(block_end, end)) != _BLANK_LINE:
        raise CorruptRecordError("wrong length")
    if algorithm := _digest_algorithm(fields):
        digest = hashlib.new(algorithm)
        for chunk in data.stream(block_start, block_end):
            digest.update(chunk)
        if digest.hexdigest() != digest_to_hex(fields["warc-block-digest"]):
            raise CorruptRecordError("wrong block digest")
    return end, [Record(start, end, fields, data.get(block_start, block_end))]


def _digest_algorithm(fields: Mapping[str, str]) -> str | None:
    algorithm = (
        fields.get("warc-block-digest", "").partition(":")[0].lower().replace("-", "")
    )
    return algorithm if algorithm in _DIGEST_ALGORITHMS else None


def _read_header(data: _SlidingBuffer, start: int) -> bytes:
    """Read a record header, rejecting a truncated one so that the next record's fields are not parsed as part of it."""
    offset = start + 1
    window = b""
    typical_end = start + _TYPICAL_HEADER_BYTES
    for chunk in chain(data.stream(offset, typical_end), data.stream(typical_end)):
        offset += max(len(window) - _VERSION_BYTES, 0)
        window = window[-_VERSION_BYTES:] + chunk
        if match := _HEADER_END_PATTERN.search(window):
            if match[0] != _BLANK_LINE:
                raise CorruptRecordError("head cut short")
            return data.get(start, offset + match.start())
    raise CorruptRecordError("head without an end")


def _read_gzip_member(
    data: _SlidingBuffer, start: int
) -> tuple[int, Iterable[Record | Gap]]:
    """Validate a whole gzip member before parsing it. Only members too large to buffer are decompressed twice."""
    inflater = _Inflater(data.scout(), start)
    decompressed = _SlidingBuffer(inflater)
    prefix = decompressed.get(0, 16 * _CHUNK_BYTES)
    end = inflater.find_end()
    if not prefix.startswith(_VERSION_LINES):
        raise CorruptRecordError("gzip member without a record")
    return end, (
        replace(item, start=start, end=end)
        for item in _scan_buffer(decompressed, inside_member=True)
    )


def _recover_verified_records(inflater: _FaultTolerantInflater) -> Iterator[Record]:
    """Yield the digest-verified records of a corrupt gzip member, unless it contains only a single record."""
    items = _scan_buffer(_SlidingBuffer(inflater), inside_member=True)
    if len(first_two := list(islice(items, 2))) == 2:
        records = (item for item in chain(first_two, items) if isinstance(item, Record))
        yield from (record for record in records if _digest_algorithm(record.fields))


class _Inflater:
    """A forward-only decompressor for the gzip member at file offset ``place``. Copies advance independently."""

    def __init__(self, read_at: ReadAt, place: int):
        self._read_at = read_at
        self.place = place
        self._feed = _CHUNK_BYTES
        self._state = zlib.decompressobj(_GZIP_WBITS)
        self._given = 0

    def __copy__(self) -> _Inflater:
        clone = object.__new__(type(self))
        vars(clone).update(vars(self), _state=self._state.copy())
        return clone

    def __call__(self, size: int, offset: int) -> bytes:
        while self._given < offset and self._inflate(
            min(16 * _CHUNK_BYTES, offset - self._given)
        ):
            continue
        return self._inflate(size)

    def find_end(self) -> int:
        """Validate the rest of the member without advancing this reader, and return its end offset in the file."""
        lookahead = self if self._state.eof else copy(self)
        while lookahead._inflate(16 * _CHUNK_BYTES):
            continue
        return lookahead.place

    def _inflate(self, size: int) -> bytes:
        """Return up to ``size`` more decompressed bytes. The result is empty only at the end of the member."""
        while not self._state.eof:
            compressed = self._read_at(self._feed, self.place)
            try:
                decompressed = self._state.decompress(compressed, size)
            except zlib.error as error:
                raise CorruptRecordError("broken gzip member") from error
            unconsumed = (
                self._state.unused_data
                if self._state.eof
                else self._state.unconsumed_tail
            )
            self.place += len(compressed) - len(unconsumed)
            self._given += len(decompressed)
            if decompressed:
                return decompressed
            if not compressed:
                raise CorruptRecordError("gzip member cut short")
        return b""


class _FaultTolerantInflater(_Inflater):
    """A decompressor that reads up to the first corruption by retrying with halved input chunks, then signals EOF."""

    def _inflate(self, size: int) -> bytes:
        while self._feed:
            snapshot = self._state.copy(), self.place
            try:
                return super()._inflate(size)
            except CorruptRecordError:
                (self._state, self.place), self._feed = snapshot, self._feed // 2
        return b""
