"""Serialize and parse WARC records (ISO 28500), uncompressed or gzipped per record, and recover from corruption."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

BAD_MEMBER = "bad_member"
BAD_HEADER = "bad_header"
BAD_LENGTH = "bad_length"
BAD_DIGEST = "bad_digest"
TOO_LARGE = "too_large"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_LINE_BYTES = 10
_CANDIDATE_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_FIELD_LINE = re.compile(rb"([!-9;-~]+):(.*)\r\n|[ \t](.*)\r\n")
_RECORD_END = b"\r\n\r\n"
_READ_BYTES = 16 * 1024


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes


class Segment(NamedTuple):
    """The byte range ``[start, end)``: either valid ``records``, or a gap with its first error in ``damage``."""

    start: int
    end: int
    records: list[Record]
    damage: str | None = None


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message is the failure reason."""


def gzip_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, omitting None fields and adding the block's digest and length."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + _RECORD_END, level, mtime=0
    )


def recover_records(
    stream: BinaryIO, start: int, end: int, max_record_bytes: int
) -> Iterator[Segment]:
    """Yield segments covering every byte from ``start`` to ``end``, resuming at the next valid record on error."""
    offset, first_error = start, None
    while offset < end:
        try:
            records = _read_records_at(stream, offset, max_record_bytes)
        except _CorruptRecordError as exc:
            first_error = first_error or str(exc)
            offset = _find_next_candidate_start(stream, offset + 1, end)
            continue
        record_end = stream.tell()
        if first_error:
            yield Segment(start, offset, [], first_error)
        yield Segment(offset, record_end, records)
        start = record_end
        offset = record_end
        first_error = None
    if first_error:
        yield Segment(start, end, [], first_error)


def parse_digest(labelled_digest: str | None) -> tuple[str, str] | None:
    """Parse a hex or Base32 digest into its algorithm and lowercase hex value. Return None if unrecognized."""
    label, _, value = (labelled_digest or "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    try:
        is_hex = len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size
        digest = (
            bytes.fromhex(value)
            if is_hex
            else base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)
        )
    except ValueError:
        return None
    return algorithm, digest.hex()


def _read_records_at(stream: BinaryIO, offset: int, max_bytes: int) -> list[Record]:
    stream.seek(offset)
    is_gzip = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    stream.seek(offset)
    if not is_gzip:
        return [_read_record(stream, max_bytes)]
    content = _inflate(stream, max_bytes)
    member = io.BytesIO(content)
    records = [_read_record(member, max_bytes)]
    while member.tell() < len(content):
        records.append(_read_record(member, max_bytes))
    return records


def _inflate(stream: BinaryIO, max_bytes: int) -> bytes:
    """Decompress the gzip member at the current stream position, verifying its CRC and length."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    chunks = []
    size = 0
    while not decompressor.eof:
        compressed = stream.read(_READ_BYTES)
        if not compressed:
            raise _CorruptRecordError(BAD_MEMBER)
        try:
            chunks.append(decompressor.decompress(compressed))
        except zlib.error:
            raise _CorruptRecordError(BAD_MEMBER) from None
        size += len(chunks[-1])
        if size > max_bytes:
            raise _CorruptRecordError(TOO_LARGE)
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(chunks)


def _read_record(stream: BinaryIO, max_bytes: int) -> Record:
    fields = _read_header(stream, max_bytes)
    if "warc-type" not in fields or not re.fullmatch(
        "[0-9]{1,18}", fields.get("content-length", "")
    ):
        raise _CorruptRecordError(BAD_HEADER)
    length = int(fields["content-length"])
    if length > max_bytes:
        raise _CorruptRecordError(TOO_LARGE)
    block = stream.read(length)
    if stream.read(len(_RECORD_END)) != _RECORD_END:
        raise _CorruptRecordError(BAD_LENGTH)
    expected_digest = parse_digest(fields.get("warc-block-digest"))
    if (
        expected_digest
        and hashlib.new(expected_digest[0], block).hexdigest() != expected_digest[1]
    ):
        raise _CorruptRecordError(BAD_DIGEST)
    return Record(fields, block)


def _read_header(stream: BinaryIO, max_bytes: int) -> dict[str, str]:
    if not _VERSION_LINE.fullmatch(stream.read(_VERSION_LINE_BYTES)):
        raise _CorruptRecordError(BAD_HEADER)
    fields, name = {}, None
    while (line := stream.readline(max_bytes)) != b"\r\n":
        match = _FIELD_LINE.fullmatch(line)
        max_bytes -= len(line)
        if not match or not (match[1] or name):
            raise _CorruptRecordError(BAD_HEADER)
        if match[1]:
            name = match[1].decode().lower()
            # A truncated header runs into the next record's header, which duplicates these fields.
            if name in fields and name in (
                "warc-type",
                "warc-record-id",
                "content-length",
            ):
                raise _CorruptRecordError(BAD_HEADER)
            fields[name] = match[2].strip().decode(errors="replace")
        else:
            fields[name] += " " + match[3].strip().decode(errors="replace")
    return fields


def _find_next_candidate_start(stream: BinaryIO, offset: int, end: int) -> int:
    """Return the offset of the next possible gzip member or version line, or ``end`` if there is none."""
    for start in range(offset, end, _READ_BYTES):
        stream.seek(start)
        if match := _CANDIDATE_START.search(
            stream.read(_READ_BYTES + _VERSION_LINE_BYTES)
        ):
            return min(start + match.start(), end)
    return end
