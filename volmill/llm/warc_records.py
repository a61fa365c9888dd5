"""Serialize individual WARC records (ISO 28500) and parse them from a byte stream."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION = "WARC/1.1"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_LEVEL = 1
GZIP_FORMAT = 16 + zlib.MAX_WBITS
# Maximum header line length. Prevents a non-WARC file from being read into memory as a single line.
MAX_LINE_BYTES = 16 << 20


class CorruptArchiveError(ValueError):
    """Raised when the input is not a valid sequence of WARC records."""


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_member(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as its own gzip member so that readers can seek to it. The last byte is always zero."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    member = zlib.compress(
        f"{VERSION}\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n",
        GZIP_LEVEL,
        GZIP_FORMAT,
    )
    # A member ends with the high byte of its uncompressed size. If that is nonzero (16 MB+), append an empty member.
    return member + zlib.compress(b"", wbits=GZIP_FORMAT) if member[-1] else member


class _GzipMemberReader(io.RawIOBase):
    """Reader for concatenated gzip members. On small members, the gzip module's overhead exceeds decompression time."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._member = None
        self._waiting = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            data := self._waiting or self._file.read(io.DEFAULT_BUFFER_SIZE)
        ) or self._member:
            decoder = self._member or zlib.decompressobj(GZIP_FORMAT)
            decompressed = decoder.decompress(data, len(buffer))
            self._member, self._waiting = (
                (None, decoder.unused_data)
                if decoder.eof
                else (decoder, decoder.unconsumed_tail)
            )
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not data:
                raise CorruptArchiveError("A gzip member is cut short")
        return 0


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read headers up to a blank line, keyed by lowercase name. Folded lines and repeated fields are space-joined."""
    fields, name = {}, None
    while (line := stream.readline(MAX_LINE_BYTES).decode(errors="replace")) not in (
        "\r\n",
        "\n",
    ):
        if not line.endswith("\n"):
            raise CorruptArchiveError("A record's header is cut short")
        if name is None or line[0] not in " \t":
            name, _, line = line.partition(":")
            name = name.strip().lower()
        fields[name] = (
            f"{fields[name]} {line.strip()}" if name in fields else line.strip()
        )
    return fields


def _read_block(stream: BinaryIO, content_length: str) -> bytes:
    """Read a block in chunks, so that memory use is bounded by the actual data even if Content-Length is wrong."""
    if not content_length.isdecimal():
        raise CorruptArchiveError("A record has no proper Content-Length")
    chunks, remaining = [], int(content_length)
    while remaining:
        chunks.append(stream.read(min(remaining, MAX_LINE_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError("A record's block is cut short")
        remaining -= len(chunks[-1])
    return b"".join(chunks)


def _matches_digest(block: bytes, digest_header: str) -> bool | None:
    algorithm, _, expected = digest_header.upper().partition(":")
    if algorithm not in ("MD5", "SHA1", "SHA256"):
        return None
    actual = hashlib.new(algorithm.lower(), block).digest()
    return expected.rstrip("=") in (
        actual.hex().upper(),
        base64.b32encode(actual).decode().rstrip("="),
    )


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    http_head, payload = None, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        line_end = b"\r\n" if block.partition(b"\n")[0].endswith(b"\r") else b"\n"
        head, _, payload = block.partition(line_end * 2)
        http_head = head.decode("latin-1")
    return {
        "headers": headers,
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": sha1_base32(payload),
        "is_intact": _matches_digest(block, headers.get("warc-block-digest", "")),
    }


def parse_records(file: BinaryIO) -> Iterator[dict]:
    """Yield the records of a plain or gzipped archive. On corruption, yield a final row with only an ``error``."""
    stream = io.BufferedReader(file, 1 << 20)
    if stream.peek(2).startswith(GZIP_MAGIC):
        stream = io.BufferedReader(_GzipMemberReader(stream))
    try:
        while line := stream.readline(MAX_LINE_BYTES):
            if line.startswith(b"WARC/"):
                headers = _read_fields(stream)
                yield _parse_record(
                    headers, _read_block(stream, headers.get("content-length", ""))
                )
            elif line.strip():
                raise CorruptArchiveError("A record does not start with a WARC version")
    except (CorruptArchiveError, zlib.error) as error:
        yield {"error": str(error)}
