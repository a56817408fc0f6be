"""WARC 1.1 record serialization and file layout, following the IIPC Zstandard proposal.

A file starts with a skippable frame that holds the dictionary. Each record is compressed as a
separate frame, so random access requires only the dictionary and the record's offset.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
# A skippable frame starts with a magic number and a length. DICTIONARY_MAGIC marks a dictionary.
SKIPPABLE_HEADER = "<II"
DICTIONARY_MAGIC = 0x184D2A5D
READ_BYTES = 2**16


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is ``None``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"{lines}Content-Length: {len(block)}".encode()
    return b"".join([VERSION_LINE, header, BLANK_LINE, block, BLANK_LINE])


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    parts = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    return {name.lower(): value.strip(" \t") for name, colon, value in parts if colon}


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build a file's leading dictionary frame, or return empty bytes if there is no dictionary."""
    if not dictionary:
        return b""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack(SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(content)) + content


def read_dictionary(file: BinaryIO) -> bytes:
    """Read the dictionary from a file at offset 0, leaving it positioned at the first record."""
    header = file.read(struct.calcsize(SKIPPABLE_HEADER))
    magic, length = struct.unpack(SKIPPABLE_HEADER, header)
    if magic != DICTIONARY_MAGIC:
        file.seek(0)
        return b""
    content = file.read(length)
    return (
        zstandard.decompress(content)
        if content.startswith(zstandard.FRAME_HEADER)
        else content
    )


def create_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level, _to_zstd_dictionary(dictionary), write_checksum=True
    )


def create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(_to_zstd_dictionary(dictionary))


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in a file."""
    buffer = b""
    for frame in _read_frames(file):
        # Other writers may split a record across multiple frames.
        buffer += frame
        header, separator, body = buffer.partition(BLANK_LINE)
        fields = parse_fields(header)
        if separator and len(body) >= int(fields["content-length"]) + len(BLANK_LINE):
            yield fields, body[: int(fields["content-length"])]
            buffer = b""
    if buffer:
        raise ValueError("the last record is cut short")


def _read_frames(file: BinaryIO) -> Iterator[bytes]:
    decompressor = create_decompressor(read_dictionary(file))
    chunk = b""
    while chunk := chunk or file.read(READ_BYTES):
        frame_decoder = decompressor.decompressobj()
        parts = [frame_decoder.decompress(chunk)]
        while not frame_decoder.eof:
            if not (chunk := file.read(READ_BYTES)):
                raise ValueError("the last frame is cut short")
            parts.append(frame_decoder.decompress(chunk))
        chunk = frame_decoder.unused_data
        yield b"".join(parts)


def _to_zstd_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None
