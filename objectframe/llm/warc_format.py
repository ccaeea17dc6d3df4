"""Read and write WARC 1.1 records in Zstandard files.

A file starts with a skippable frame containing the compression dictionary. Each record is then
compressed as a separate frame, which allows random access by offset. The dictionary recovers most
of the compression ratio that such small frames would otherwise lose.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Format constants: the version line and the magic number of the dictionary's skippable frame.
VERSION = b"WARC/1.1"
DICTIONARY_MAGIC = 0x184D2A5D

_CRLF = b"\r\n"
_BLANK_LINE = _CRLF * 2
_FRAME_HEADER_FORMAT = "<II"


class Record(NamedTuple):
    """A WARC record, consisting of header fields and a content block."""

    fields: dict[str, object]
    block: bytes

    def serialized(self) -> bytes:
        """Serialize the record to bytes, omitting fields that are None."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = "\r\n".join(
            f"{key}: {value}" for key, value in fields.items() if value is not None
        )
        return b"".join(
            (VERSION, _CRLF, lines.encode(), _BLANK_LINE, self.block, _BLANK_LINE)
        )

    def http_payload(self) -> bytes:
        """Return the content block without its HTTP headers."""
        return self.block.partition(_BLANK_LINE)[2]


def build_http_headers(content_length: int) -> bytes:
    """Build the HTTP 200 response headers for an HTML body of ``content_length`` bytes."""
    return (
        b"HTTP/1.1 200 OK\r\n"
        b"Content-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % content_length
    )


def train_dictionary(records: Sequence[bytes], size: int, level: int) -> bytes:
    """Train a dictionary of at most ``size`` bytes. It is empty if there is too little data."""
    try:
        return zstandard.train_dictionary(
            size, list(records), k=1024, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


class RecordWriter:
    """Writer for one WARC file. An empty dictionary's frame is omitted, as the format allows."""

    def __init__(self, file: BinaryIO, dictionary: bytes, level: int):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(
            level, _load_dictionary(dictionary), write_checksum=True
        )
        if dictionary:
            compressed = zstandard.ZstdCompressor(level, write_checksum=True).compress(
                dictionary
            )
            file.write(
                struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_MAGIC, len(compressed))
                + compressed
            )

    def write(self, record: Record) -> tuple[int, int]:
        """Append a record and return the offset and length of its frame."""
        offset = self._file.tell()
        frame = self._compressor.compress(record.serialized())
        self._file.write(frame)
        return offset, len(frame)


class RecordReader:
    """Reader for one WARC file, using its embedded dictionary. Raises on corrupt data."""

    def __init__(self, file: BinaryIO):
        self._file = file
        magic, size = struct.unpack(
            _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
        )
        dictionary = file.read(size) if magic == DICTIONARY_MAGIC else b""
        self._first = file.tell() if dictionary else 0
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = zstandard.decompress(dictionary)
        self._decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))

    def __iter__(self) -> Iterator[Record]:
        self._file.seek(self._first)
        reader = self._decompressor.stream_reader(
            self._file, read_across_frames=True, closefd=False
        )
        stream = io.BufferedReader(reader, 1 << 17)
        while record := _parse_record(stream):
            yield record

    def at(self, offset: int, length: int) -> Record:
        """Return the record at ``offset``, reading only its frame."""
        self._file.seek(offset)
        return _parse_record(
            io.BytesIO(self._decompressor.decompress(self._file.read(length)))
        )


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _parse_record(stream: BinaryIO) -> Record | None:
    if not (version := stream.readline()):
        return None
    if not version.startswith(b"WARC/1."):
        raise ValueError("A WARC record must open with its version")
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name] = value.strip()
    block = stream.read(int(fields.get("Content-Length", 0)))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise ValueError(f"WARC record {fields.get('WARC-Record-ID')} is cut short")
    return Record(fields, block)
