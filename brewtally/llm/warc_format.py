"""Read and write WARC 1.1 records in `.warc.zst` files.

A file starts with its Zstandard dictionary in a skippable frame. Each record is compressed as a
separate frame, so random access requires only the record's offset and the dictionary.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import zstandard

_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = struct.Struct("<II")
_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


@dataclass(frozen=True)
class Record:
    fields: dict[str, str]
    block: bytes

    @classmethod
    def of_page(
        cls,
        record_id: str,
        url: str,
        date: str,
        payload: bytes,
        refers_to: str | None = None,
    ) -> Record:
        """Build a response record, or a revisit record with no payload if `refers_to` is set."""
        fields = {
            "WARC-Type": "revisit" if refers_to else "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": quote(url, _URI_PUNCTUATION),
            "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
            "Content-Type": "application/http;msgtype=response",
        }
        http_headers = (
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n"
        ).encode()
        if refers_to:
            fields |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": refers_to}
        return cls(fields, http_headers if refers_to else http_headers + payload)

    @classmethod
    def of_file(cls, record_id: str, filename: str, date: str) -> Record:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        return cls(fields, b"software: brewtally\r\nformat: WARC File Format 1.1\r\n")

    @property
    def payload(self) -> bytes:
        return self.block.partition(_BLANK_LINE)[2]

    def to_bytes(self) -> bytes:
        fields = self.fields | {"Content-Length": len(self.block)}
        header = "\r\n".join(f"{name}: {value}" for name, value in fields.items())
        return b"".join(
            [_VERSION, header.encode(), _BLANK_LINE, self.block, _BLANK_LINE]
        )


def train_dictionary(records: list[bytes], max_bytes: int, level: int) -> bytes:
    """Train a dictionary of at most `max_bytes`. Return empty bytes if given too few records."""
    try:
        return zstandard.train_dictionary(
            max_bytes, records, k=1024, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _as_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


class ArchiveWriter:
    def __init__(self, file: BinaryIO, dictionary: bytes, level: int):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(
            level, _as_dictionary(dictionary), write_checksum=True
        )
        if dictionary:
            file.write(
                _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(dictionary)) + dictionary
            )

    def write(self, record: Record) -> tuple[int, int]:
        """Append a record and return the offset and length of its frame."""
        offset = self._file.tell()
        return offset, self._file.write(self._compressor.compress(record.to_bytes()))


def _read_dictionary(file: BinaryIO) -> bytes:
    magic, size = _SKIPPABLE_HEADER.unpack(
        file.read(_SKIPPABLE_HEADER.size).ljust(8, b"\0")
    )
    if magic != _DICTIONARY_MAGIC:
        file.seek(0)
        return b""
    content = file.read(size)
    return (
        zstandard.decompress(content)
        if content.startswith(zstandard.FRAME_HEADER)
        else content
    )


def read_records(file: BinaryIO, offset: int | None = None) -> Iterator[Record]:
    """Stream records from an archive, optionally starting at a record's byte offset."""
    decompressor = zstandard.ZstdDecompressor(_as_dictionary(_read_dictionary(file)))
    if offset is not None:
        file.seek(offset)
    reader = decompressor.stream_reader(file, read_across_frames=True, closefd=False)
    stream = io.BufferedReader(reader)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with a WARC version")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields.get("Content-Length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("a record is cut off")
        yield Record(fields, block)
