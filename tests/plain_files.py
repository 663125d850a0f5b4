"""Unoptimised reference readers for source files, written independently to verify the library."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import pyarrow.parquet as pq

from brewtally.sources.csv_files import CsvFolder
from brewtally.sources.schemas import ID_COLUMNS

NULL_VALUES = {"", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None"}
_CELL = re.compile(r'(?:"((?:[^"]|"")*)(?:"|\Z))?(.*?)(,|\r?\n|\Z)', re.DOTALL)


def read_file_table(folder: str, table_name: str = "inbox_files") -> dict[str, bytes]:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(
        sorted(zip(table["file_path"].to_pylist(), table["file_bytes"].to_pylist()))
    )


def split_csv(text: str) -> list[list[str]]:
    records, fields, raw_record = [], [], ""
    for match in _CELL.finditer(text):
        fields.append((match[1] or "").replace('""', '"') + match[2])
        raw_record += match[0]
        if match[3] != ",":
            if raw_record != match[3]:
                records.append(fields)
            fields, raw_record = [], ""
    return records


def decode(
    content: bytes, encodings: Sequence[str]
) -> tuple[str | None, list[list[str]]]:
    for encoding in encodings:
        try:
            return encoding, split_csv(
                content.decode(encoding.replace("utf-8", "utf-8-sig"))
            )
        except UnicodeDecodeError:
            pass
    return None, []


def is_csv_in_folder(path: str, folder: CsvFolder) -> bool:
    return path.rpartition("/")[0] == folder.name and path.lower().endswith(".csv")


def parse_records(files: Mapping[str, bytes], folder: CsvFolder) -> list[dict]:
    """Parse the folder's CSV records in ingestion order.

    Mapped fields are keyed by column name. Unmapped fields go in `others`, keyed by header.
    """
    parsed_rows = []
    for path in sorted(path for path in files if is_csv_in_folder(path, folder)):
        header, *records = decode(files[path], folder.encodings)[1] or [[]]
        for row_no, record in enumerate(records, start=1):
            padded = record + [""] * len(header)
            fields = {name: padded[header.index(name)] for name in header}
            fields = {
                name: value
                for name, value in fields.items()
                if value not in NULL_VALUES
            }
            mapped_fields = {
                column: fields.pop(name, None)
                for column, name in folder.headers.items()
            }
            parsed_rows.append(
                {"file_path": path, "row_no": row_no, **mapped_fields, "others": fields}
            )
    return parsed_rows


def whole(value: str | None) -> int | None:
    match = re.fullmatch(r" *(-?[0-9０-９]{1,12})(\.[0-9０-９]+)? *", value or "")
    return int(match[1]) if match else None


def as_archive_rows(records: Sequence[dict], first_seq: int = 0) -> list[dict]:
    """Convert records to raw feed rows, numbering `seq` consecutively from `first_seq`."""
    return [
        {
            **row,
            "seq": seq,
            "origin": "archive",
            **{column: whole(row.get(column)) for column in ID_COLUMNS},
        }
        for seq, row in enumerate(records, start=first_seq)
    ]
