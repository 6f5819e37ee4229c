"""Streaming WARC 1.1 reader and writer that use bounded chunks instead of buffering records."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 2**24
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 2**16
# Header name components that the WARC standard writes in uppercase.
_ACRONYMS = {"WARC", "ID", "IP", "URI"}


class Chunk(NamedTuple):
    """A chunk of a record's payload. ``size`` and ``digest`` are cumulative through this chunk."""

    record_no: int
    headers: dict[str, str]
    http_headers: str | None
    chunk_no: int
    is_last: bool
    data: bytes
    size: int
    digest: str


class RecordWriter:
    """Writes each record as a separate gzip member, as WARC tools expect."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream, self._level = stream, level
        self._member = None
        self._missing = 0
        self.n_records = 0

    def begin(
        self, headers: Mapping[str, str | None], prefix: bytes, payload_bytes: int
    ) -> None:
        """Start a record whose block is ``prefix`` followed by a payload of the given size."""
        self.finish()
        fields = {**headers, "Content-Length": len(prefix) + payload_bytes}
        lines = [
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        ]
        self._member, self._missing = (
            zlib.compressobj(self._level, wbits=_GZIP_WBITS),
            payload_bytes,
        )
        header_block = "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode()
        self._stream.write(self._member.compress(header_block + prefix))
        self.n_records += 1

    def write(self, chunk: bytes) -> None:
        self._missing -= len(chunk)
        self._stream.write(self._member.compress(chunk))

    def finish(self) -> None:
        if self._missing:
            raise ValueError("a record's chunks do not add up to its stated size")
        if self._member:
            self._stream.write(self._member.compress(RECORD_END) + self._member.flush())
        self._member = None


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield payload chunks from a plain or gzipped archive.

    An empty payload yields one empty chunk. Header names are lowercased. For an HTTP block, the
    payload is the raw, undecoded body after the HTTP headers. Raises ``ValueError`` if the archive
    is truncated or malformed.
    """
    stream = io.BufferedReader(stream, _BUFFER_BYTES)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        version_lines = filter(
            bytes.strip, iter(lambda: stream.readline(_BUFFER_BYTES), b"")
        )
        for record_no, version_line in enumerate(version_lines):
            if not version_line.startswith(b"WARC/"):
                raise ValueError(
                    f"record {record_no} does not begin with a WARC version"
                )
            yield from _read_record(stream, record_no, chunk_bytes)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"the archive's compression is damaged: {error}") from error


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def canonicalize_header_name(name: str) -> str:
    """Return a header name in canonical case, such as ``WARC-Record-ID``."""
    return "-".join(
        part if part in _ACRONYMS else part.title() for part in name.upper().split("-")
    )


def _read_record(stream: BinaryIO, record_no: int, chunk_bytes: int) -> Iterator[Chunk]:
    headers = _parse_header_fields(_read_header_block(stream, MAX_HEADER_BYTES))
    if not headers.get("content-length", "").isdigit():
        raise ValueError(f"record {record_no} has no valid Content-Length")
    payload_bytes = int(headers["content-length"])
    http_headers = None
    if headers.get("content-type", "").startswith("application/http"):
        header_block = _read_header_block(stream, min(payload_bytes, MAX_HEADER_BYTES))
        payload_bytes = payload_bytes - len(header_block)
        http_headers = header_block.decode("latin-1")

    digest = hashlib.sha1(usedforsecurity=False)
    bytes_read = 0
    for chunk_no in range(max(1, -(-payload_bytes // chunk_bytes))):
        read_size = min(payload_bytes - bytes_read, chunk_bytes)
        data = stream.read(read_size)
        if len(data) < read_size:
            raise ValueError(f"record {record_no} is cut off")
        digest.update(data)
        bytes_read += read_size
        progress = bytes_read, encode_base32(digest.digest())
        yield Chunk(
            record_no,
            headers,
            http_headers,
            chunk_no,
            bytes_read == payload_bytes,
            data,
            *progress,
        )


def _read_header_block(stream: BinaryIO, limit: int) -> bytes:
    """Read through the first blank line, consuming at most ``limit`` bytes."""
    header_block = bytearray()
    while line := stream.readline(limit - len(header_block)):
        header_block += line
        if line in (b"\r\n", b"\n"):
            return bytes(header_block)
    if len(header_block) >= MAX_HEADER_BYTES:
        raise ValueError(f"a header does not end within {MAX_HEADER_BYTES} bytes")
    return bytes(header_block)


def _parse_header_fields(header_block: bytes) -> dict[str, str]:
    unfolded = (
        header_block.replace(b"\r\n", b"\n")
        .replace(b"\n ", b" ")
        .replace(b"\n\t", b" ")
    )
    fields = (
        line.partition(":") for line in unfolded.decode(errors="replace").split("\n")
    )
    return {name.lower(): value.strip(" \t") for name, colon, value in fields if colon}
