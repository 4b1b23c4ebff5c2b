"""Parse WARC records (ISO 28500) from a byte stream and recompress each as its own gzip member."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import BinaryIO

GZIP_WBITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
BYTES_AT_ONCE = 1 << 20


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields by lowercase name, or None at EOF."""
    while (line := stream.readline(BYTES_AT_ONCE)) and not line.strip():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a record begins with {line[:40]!r}")
    lines, fields, name = [line], {}, ""
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise ValueError("the archive ends within a header")
        lines.append(line)
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return b"".join([*lines, line]), fields


def recompress_records(
    source: BinaryIO, target: BinaryIO, level: int
) -> Iterator[tuple[int, int, dict]]:
    """Write each record as a separate gzip member; yield its offset, length and header fields.

    Records are streamed in chunks, so they need not fit in memory.
    """
    offset = 0
    while header := read_header(source):
        raw_header, fields = header
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record does not state its length")
        compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
        length = target.write(compressor.compress(raw_header))
        remaining = int(fields["content-length"])
        while remaining:
            if not (chunk := source.read(min(remaining, BYTES_AT_ONCE))):
                raise ValueError("the archive ends within a record")
            length += target.write(compressor.compress(chunk))
            remaining -= len(chunk)
        length += target.write(compressor.compress(BLANK_LINE) + compressor.flush())
        yield offset, length, fields
        offset += length


def extract_payload(block: bytes, fields: dict[str, str]) -> bytes:
    """Strip the HTTP header, if any, from a record's block. Transfer encodings are not decoded."""
    if not fields.get("content-type", "").startswith("application/http"):
        return block
    header_ends = [
        block.find(sep) + len(sep) for sep in (b"\n\r\n", b"\n\n") if sep in block
    ]
    return block[min(header_ends, default=len(block)) :]
