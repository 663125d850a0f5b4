"""Pre-ingestion audit of all incoming files."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    nullif,
    octet_length,
    sha2,
    sort_array,
    when,
)

from brewtally.operators.joins import skew_safe_join
from brewtally.session import materialize
from brewtally.sources import Source, open_feeds
from brewtally.sources.csv_files import CSV_FOLDERS, CsvFolder, describe_csv
from brewtally.sources.files import is_csv_in


def _lookup_by_folder(get_values: Callable[[CsvFolder], Iterable[str]]) -> Column:
    """Return the array of values for a file's folder; null unless it is a CSV in a known folder."""
    return coalesce(
        *(
            when(is_csv_in(folder.name), lit(list(get_values(folder))))
            for folder in CSV_FOLDERS
        )
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Audit files, detecting duplicates by SHA-256. Contents are read once and never shuffled."""
    encodings = _lookup_by_folder(lambda folder: folder.encodings)
    csv_bytes = when(isnotnull(encodings), col("file_bytes"))
    file_metadata = materialize(
        files.select(
            "file_path",
            octet_length("file_bytes").cast("long").alias("byte_count"),
            sha2("file_bytes", 256).alias("digest"),
            describe_csv(csv_bytes, encodings).alias("csv"),
            _lookup_by_folder(lambda folder: folder.headers.values()).alias("expected"),
        )
    )
    canonical_paths = file_metadata.groupBy("digest").agg(
        F.min("file_path").alias("original")
    )
    has_header = isnotnull("csv.header")
    status = (
        when(isnull("expected"), "other")
        .when(isnull("csv.encoding"), "undecodable")
        .when(has_header, "ok")
        .otherwise("empty")
    )
    return skew_safe_join(file_metadata, canonical_paths, ["digest"]).select(
        "file_path",
        "byte_count",
        status.alias("verdict"),
        when(has_header, col("csv.encoding")).alias("encoding"),
        when(has_header, col("csv.record_count")).alias("record_count"),
        sort_array(array_except("expected", "csv.header")).alias("absent_headers"),
        sort_array(array_except("csv.header", "expected")).alias("unknown_headers"),
        nullif("original", "file_path").alias("copy_of"),
    )


def inbox_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report each incoming file's encoding, record count, header drift and exact duplicates."""
    return audit_files(open_feeds(spark, source).read("inbox_files"))
