"""CSV decoding and parsing that runs in Python workers.

Spark's CSV reader takes one encoding per scan, binds columns by position and cannot number rows,
but the input files vary in encoding and column order. This module imports nothing from the
package and is serialized with the tasks, so workers do not need the package installed.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, zip_longest
from operator import methodcaller

import pyarrow as pa
import pyarrow.compute as pc

# Strings that represent null in the exports.
NULL_VALUES = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

RECORDS_PER_CHUNK = 250
CHUNKS_PER_BATCH = 80
_DECODE_CHUNK_BYTES = 1 << 20

# A carriage return with no line feed is data, but the csv module treats it as a line terminator.
# It is temporarily replaced with a lone surrogate, which decoded text cannot contain.
_BARE_CR_PATTERN = re.compile("\r(?!\n)")
_CR_PLACEHOLDER = "\ud800"


def _can_decode(content: bytes, encoding: str) -> bool:
    decoder = codecs.getincrementaldecoder(encoding)()
    try:
        for start in range(0, len(content), _DECODE_CHUNK_BYTES):
            decoder.decode(content[start : start + _DECODE_CHUNK_BYTES])
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return False
    return True


def detect_encoding(content: bytes, encodings: Sequence[str]) -> str | None:
    return next(
        (encoding for encoding in encodings if _can_decode(content, encoding)), None
    )


class CsvText:
    """A CSV reader that uses the first encoding able to decode the whole file.

    An undecodable file yields no records. Decoding is line by line, so only the raw bytes of a
    large file are held in memory.
    """

    def __init__(self, content: bytes, encodings: Sequence[str]):
        self.encoding = detect_encoding(content, encodings)
        self._content = content if self.encoding else b""
        self._lines = io.BytesIO(self._content)
        if self.encoding == "utf-8" and self._content.startswith(codecs.BOM_UTF8):
            self._lines.seek(len(codecs.BOM_UTF8))

    def records(self) -> Iterator[list[str]]:
        """Iterate over the unread records, header first, skipping empty lines."""
        csv.field_size_limit(2**31 - 1)
        lines = map(methodcaller("decode", self.encoding), self._lines)
        if self._content.count(b"\r") == self._content.count(b"\r\n"):
            return filter(None, csv.reader(lines))
        records = filter(
            None,
            csv.reader(_BARE_CR_PATTERN.sub(_CR_PLACEHOLDER, line) for line in lines),
        )
        return (
            [cell.replace(_CR_PLACEHOLDER, "\r") for cell in record]
            for record in records
        )

    def read_so_far(self, start: int = 0) -> bytes:
        return self._content[start : self._lines.tell()]

    def pieces(self, length: int) -> Iterator[bytes]:
        """Yield the raw bytes of the remaining records, up to `length` records at a time."""
        records = self.records()
        start = self._lines.tell()
        while sum(1 for _ in islice(records, length)):
            yield self.read_so_far(start)
            start = self._lines.tell()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """Lazily convert rows to Python values, so only one file is copied out of Arrow at a time."""
    return (
        [cell.as_py() for cell in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def describe_files(contents: pa.Array, encodings: pa.Array) -> pa.Array:
    """Return the encoding, header and record count of each file."""
    descriptions = []
    for content, candidates in zip(contents, encodings.to_pylist()):
        file = CsvText(content.as_py(), candidates or ())
        records = file.records()
        descriptions.append(
            (file.encoding, next(records, None), sum(1 for _ in records))
        )
    fields = {
        "encoding": pa.string(),
        "header": pa.list_(pa.string()),
        "record_count": pa.int64(),
    }
    return pa.array(descriptions, pa.struct(fields))


def fitting_encodings(contents: pa.Array, encodings: pa.Array) -> pa.Array:
    pairs = zip(contents, encodings.to_pylist())
    return pa.array(
        [detect_encoding(content.as_py(), candidates) for content, candidates in pairs],
        pa.string(),
    )


def _iter_column_chunks(
    path: str,
    file: CsvText,
    row_offset: int,
    headers: Sequence[str],
    piece_records: int,
) -> Iterator[list[Sequence]]:
    """Yield columnar chunks of (path, row number, encoding, piece, unknown cells, *headers).

    Row 0 holds file metadata, and data records are numbered from 1. Records after the first
    `piece_records` are emitted as pieces: raw CSV splits with the header prepended, each carrying
    the row number of the record that precedes it.
    """

    def make_marker_row(row_no: int, piece: bytes | None) -> list[Sequence]:
        return [
            [path],
            [row_no],
            [file.encoding],
            [piece],
            [None],
            *([None] for _ in headers),
        ]

    if row_offset == 0:
        yield make_marker_row(0, None)
    records = islice(file.records(), piece_records + 1)
    file_headers = next(records, [])
    header_bytes = file.read_so_far()
    while chunk := list(islice(records, RECORDS_PER_CHUNK)):
        columns = {}
        for header, cells in zip(file_headers, zip_longest(*chunk, fillvalue="")):
            columns.setdefault(header, cells)
        nulls = [None] * len(chunk)
        known = [columns.pop(header, nulls) for header in headers]
        unknown = [
            [
                (header, cell)
                for header, cell in zip(columns, row)
                if cell not in NULL_VALUES
            ]
            for row in zip(*columns.values())
        ]
        row_numbers = range(row_offset + 1, row_offset + len(chunk) + 1)
        yield [
            [path] * len(chunk),
            row_numbers,
            nulls,
            nulls,
            unknown or [[]] * len(chunk),
            *known,
        ]
        row_offset += len(chunk)
    for piece in file.pieces(piece_records):
        yield make_marker_row(row_offset, header_bytes + piece)
        row_offset += piece_records


def _to_string_array(cells: Sequence[str | None]) -> pa.Array:
    values = pa.array(cells, pa.string())
    return pc.if_else(pc.is_in(values, pa.array(NULL_VALUES)), None, values)


def _to_record_batch(
    chunks: list[list[Sequence]], names: Iterable[str]
) -> pa.RecordBatch:
    paths, row_numbers, encodings, pieces, unknown, *cells = (
        list(chain(*col)) for col in zip(*chunks)
    )
    columns = {
        "file_path": pa.array(paths, pa.string()),
        "row_no": pa.array(row_numbers, pa.int64()),
        "encoding": pa.array(encodings, pa.string()),
        "piece": pa.array(pieces, pa.binary()),
        "unknown_cells": pa.array(unknown, pa.map_(pa.string(), pa.string())),
        **dict(zip(names, map(_to_string_array, cells))),
    }
    return pa.RecordBatch.from_pydict(columns)


def decode_files(
    files: Iterable[pa.RecordBatch], headers: dict[str, str], piece_records: int
) -> Iterator[pa.RecordBatch]:
    """Decode (file_path, file_bytes, encodings, row_offset) rows into batches of bounded length."""
    expected_headers = [*headers.values()]
    chunks = (
        chunk
        for path, content, encodings, row_offset in _iter_rows(files)
        for chunk in _iter_column_chunks(
            path,
            CsvText(content, encodings),
            row_offset,
            expected_headers,
            piece_records,
        )
    )
    while batch_chunks := list(islice(chunks, CHUNKS_PER_BATCH)):
        yield _to_record_batch(batch_chunks, headers)
