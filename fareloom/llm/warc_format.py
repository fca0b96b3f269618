"""Parse and serialize WARC records (ISO 28500) and decode the HTTP responses they contain."""

import base64
import codecs
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

VERSION = "WARC/1.1"
RECORD_END = b"\r\n\r\n"
MAX_HEADER_LINE_BYTES = 1 << 20
# Payloads that decompress to more than this are reported as malformed.
MAX_DECOMPRESSED_BYTES = 128 << 20

_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\n]*\n")


class MalformedRecord(ValueError):
    """Raised when a WARC record or HTTP response cannot be parsed or decoded."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, made up of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the value of the first header matching ``name``, ignoring case."""
        name = name.lower()
        return next((value for key, value in self.fields if key.lower() == name), None)

    def field_map(self) -> dict[str, str | list[str]]:
        """Return the headers as a dict. Repeated headers map to a list of values."""
        grouped: dict[str, list[str]] = {}
        for name, value in self.fields:
            grouped.setdefault(name, []).append(value)
        return {
            name: values[0] if len(values) == 1 else values
            for name, values in grouped.items()
        }

    def as_record(self) -> bytes:
        lines = [
            self.first_line,
            *(f"{name}: {value}" for name, value in self.fields),
            "",
            "",
        ]
        return "\r\n".join(lines).encode() + self.body + RECORD_END


def new_record(fields: dict[str, str | None], block: bytes) -> Message:
    """Build a record from the non-null ``fields``, adding the block digest and content length."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    return Message(
        VERSION, [field for field in fields.items() if field[1] is not None], block
    )


def read_records(stream: BinaryIO) -> Iterator[Message]:
    """Yield an archive's records, framed by Content-Length and never by their block contents."""
    while line := stream.readline(MAX_HEADER_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecord("no WARC version line")
        header = Message(_decode_header_line(line), _read_fields(stream), b"")
        content_length = header.get("Content-Length") or ""
        if not re.fullmatch("[0-9]{1,10}", content_length):
            raise MalformedRecord("no valid Content-Length")
        block = stream.read(int(content_length))
        if len(block) < int(content_length):
            raise MalformedRecord("the block is cut short")
        yield Message(header.first_line, header.fields, block)


def parse_record(data: bytes) -> Message:
    for record in read_records(io.BytesIO(data)):
        return record
    raise MalformedRecord("no record")


def parse_response(block: bytes) -> Message:
    stream = io.BytesIO(block)
    status_line = _decode_header_line(stream.readline(MAX_HEADER_LINE_BYTES))
    if not re.match(r"HTTP/\S+ +[0-9]{3}( |$)", status_line):
        raise MalformedRecord("no HTTP status line")
    return Message(status_line, _read_fields(stream), stream.read())


def decoded_payload(response: Message) -> str:
    """Dechunk, decompress and decode the response body, replacing undecodable bytes."""
    body = response.body
    if "chunked" in (response.get("Transfer-Encoding") or "").lower():
        body = _decode_chunked(body)
    compression = (response.get("Content-Encoding") or "identity").lower()
    if body and compression != "identity":
        body = _decompress(body, compression)
    if body.startswith(codecs.BOM_UTF8):
        return body.decode("utf-8-sig", "replace")
    charset = _CHARSET.search(
        (response.get("Content-Type") or "").encode() + b"\n" + body[:1024]
    )
    try:
        text = body.decode(charset[1].decode() if charset else "utf-8", "replace")
    except (LookupError, ValueError):
        return body.decode("utf-8", "replace")
    # Some codecs produce lone surrogates, which cannot be encoded as UTF-8.
    return text.encode("utf-8", "replace").decode()


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(expected: str | None, data: bytes) -> bool | None:
    """Check a base32 or hex digest against ``data``. Return None if missing or unsupported."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    actual_base32 = base64.b32encode(actual).decode().lower()
    return value.rstrip("=") in (actual.hex(), actual_base32.rstrip("="))


def _decode_header_line(line: bytes) -> str:
    return line.decode("utf-8", "replace").replace("\r", " ").strip()


def _read_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    fields = []
    while (line := stream.readline(MAX_HEADER_LINE_BYTES)).rstrip(b"\r\n"):
        if line.startswith((b" ", b"\t")) and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {_decode_header_line(line)}"
        else:
            name, _, value = _decode_header_line(line).partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def _decode_chunked(body: bytes) -> bytes:
    """Decode a body that uses chunked transfer encoding.

    Some crawlers store the dechunked body but keep the header; such bodies are returned unchanged.
    """
    chunks, position = [], 0
    while (header := _CHUNK_SIZE.match(body, position)) and (
        size := int(header[1], 16)
    ):
        position = header.end() + size
        chunks.append(body[header.end() : position])
    return b"".join(chunks) if header or chunks else body


def _decompress(body: bytes, compression: str) -> bytes:
    if compression not in ("gzip", "x-gzip", "deflate"):
        raise MalformedRecord(f"unsupported content encoding {compression!r}")
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        if decompressor.unconsumed_tail:
            raise MalformedRecord("the payload expands beyond the limit")
        return decompressed
    raise MalformedRecord("the payload cannot be decompressed")
