"""Read CSV files with mixed encodings and schema drift into one table, matching by header name."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, isnotnull, lit, size

from brewtally.functions.numbers import parse_whole
from brewtally.session import materialize
from brewtally.sources import csv_decoding, schemas
from brewtally.sources.files import is_csv_in, is_in_folder

cloudpickle.register_pickle_by_value(csv_decoding)

# Sort key that gives the arrival order of file records with no `seq` column.
FILE_ORDER = ("file_path", "row_no")

RECORDS_PER_PIECE = 20_000


@dataclass(frozen=True)
class CsvScan:
    """The result of a CSV scan: one metadata row per file and one data row per record."""

    rows: DataFrame
    columns: tuple[str, ...]

    @property
    def records(self) -> DataFrame:
        """(file_path, row_no) and the requested columns as strings; missing values are null."""
        return self.rows.filter("row_no > 0").drop("encoding", "unknown_cells")

    @property
    def filled_records(self) -> DataFrame:
        """The non-blank records of a sheet export, including the `unknown_cells` map."""
        has_data = isnotnull(coalesce(*self.columns, lit(None))) | (
            size("unknown_cells") > 0
        )
        return self.rows.filter(has_data).drop("encoding")

    @property
    def files(self) -> DataFrame:
        """(file_path, encoding) of every file; the encoding is null for undecodable files."""
        return self.rows.filter("row_no = 0").select("file_path", "encoding")

    @property
    def undecodable(self) -> DataFrame:
        undecodable_files = self.files.filter("encoding IS NULL")
        return undecodable_files.select("file_path", lit("undecodable").alias("reason"))


def scan_csv(
    files: DataFrame,
    headers: Mapping[str, str],
    encodings: Sequence[str],
    records_per_piece: int = RECORDS_PER_PIECE,
) -> CsvScan:
    """Decode each file with the first valid encoding and select its columns by header name.

    The bytes are scanned once and the result is materialized. The task that reads a file decodes
    its first piece and splits the remainder at record boundaries for other tasks to decode.
    """
    schema = ", ".join(
        [
            "file_path string, row_no bigint, encoding string, piece binary",
            "unknown_cells map<string, string>",
            *(f"{column} string" for column in headers),
        ]
    )
    decode = partial(
        csv_decoding.decode_files,
        headers=dict(headers),
        piece_records=records_per_piece,
    )
    candidates = lit(list(encodings)).cast("array<string>")
    inputs = files.select(
        "file_path", "file_bytes", candidates.alias("tried"), lit(0).alias("before")
    )
    first_pass = materialize(inputs.mapInArrow(decode, schema))
    rows = first_pass.filter("piece IS NULL")
    pieces = first_pass.filter("piece IS NOT NULL")
    if not pieces.isEmpty():
        piece_inputs = pieces.selectExpr(
            "file_path", "piece", "array(encoding) AS tried", "row_no"
        )
        piece_inputs = piece_inputs.repartition("file_path", "row_no")
        rows = rows.union(materialize(piece_inputs.mapInArrow(decode, schema)))
    return CsvScan(rows.drop("piece"), tuple(headers))


def detect_file_encoding(content: Column, encodings: Sequence[str]) -> Column:
    """Return the first encoding that decodes the file, or null, without parsing any records."""
    return arrow_udf(csv_decoding.fitting_encodings, "string")(
        content, lit(list(encodings))
    )


def describe_csv(content: Column, encodings: Column) -> Column:
    """Return a file's (encoding, header, record_count), given an array of candidate encodings."""
    return_type = (
        "struct<encoding: string, header: array<string>, record_count: bigint>"
    )
    return arrow_udf(csv_decoding.describe_files, return_type)(content, encodings)


def cast_id_columns(records: DataFrame) -> DataFrame:
    """Cast string ID columns to integers to match the raw feeds; unparseable IDs become null."""
    id_columns = [
        name for name in schemas.ID_COLUMNS if (name, "string") in records.dtypes
    ]
    return records.withColumns({name: parse_whole(name) for name in id_columns})


@dataclass(frozen=True)
class CsvFolder:
    """A CSV source: its folder, expected headers and candidate encodings in priority order."""

    name: str
    headers: Mapping[str, str]
    encodings: Sequence[str]

    def own_files(self, files: DataFrame) -> DataFrame:
        return files.filter(is_csv_in(self.name))

    def scan(self, files: DataFrame) -> CsvScan:
        return scan_csv(self.own_files(files), self.headers, self.encodings)


ORDER_FILES = CsvFolder("orders", schemas.ORDER_HEADERS, ("utf-8", "cp932"))
RESERVATION_FILES = CsvFolder("reservations", schemas.RESERVATION_HEADERS, ("cp932",))
SESSION_FILES = CsvFolder("sessions", schemas.SESSION_HEADERS, ("cp932",))
VIEW_FILES = CsvFolder("views", schemas.VIEW_HEADERS, ("utf-8",))
CSV_FOLDERS = (ORDER_FILES, RESERVATION_FILES, SESSION_FILES, VIEW_FILES)


def is_worksheet(workbook: str, tab: int | str) -> Column:
    """Match a tab's CSV files under `<position>_<title>/` by position or exact title."""
    folder_pattern = (
        rf"{tab}_[^/]*" if isinstance(tab, int) else rf"(?:0|[1-9]\d*)_{re.escape(tab)}"
    )
    return is_in_folder(workbook, rf"{folder_pattern}/[^/]*\.(?i:csv)")
