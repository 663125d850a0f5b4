"""Read input files as (file_path, file_bytes) rows, with paths relative to their root."""

from __future__ import annotations

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from brewtally import worker_files
from brewtally.filesystem import Folder, escape_glob
from brewtally.sources.feeds import empty_feed
from brewtally.sources.schemas import FILE_SCHEMA

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_HIDDEN_FROM_SPARK = re.compile(
    r"\..*|_(?!metadata|common_metadata)[^=]*|.*\._COPYING_", re.DOTALL
)


class NoFilesError(FileNotFoundError):
    """Raised when a folder contains none of the expected input files."""


def _with_relative_paths(files_df: DataFrame, root: str) -> DataFrame:
    path = substr("path", lit(len(root) + 2))
    return files_df.select(path.alias("file_path"), col("content").alias("file_bytes"))


def read_skipped_files(spark: SparkSession, root: str, subpath: str = "") -> DataFrame:
    """Read the files that Spark's reader skips: empty files and hidden ones such as `_late.csv`."""
    folder = Folder(spark, root)
    empty_paths = []
    hidden_paths = []
    for path, length in folder.walk(subpath) if folder.exists(subpath) else ():
        if length == 0:
            empty_paths.append(path)
        elif any(map(_HIDDEN_FROM_SPARK.fullmatch, path.split("/"))):
            hidden_paths.append(path)
    files_df = empty_feed(spark, "inbox_files")
    if empty_paths:
        paths_df = spark.createDataFrame(pa.table({"file_path": empty_paths}))
        files_df = files_df.union(paths_df.withColumn("file_bytes", lit(b"")))
    if hidden_paths:
        paths_df = spark.createDataFrame(pa.table({"file_path": hidden_paths}))
        read_contents = partial(worker_files.read_whole, root=folder.uri)
        files_df = files_df.union(paths_df.mapInArrow(read_contents, FILE_SCHEMA))
    return files_df


def read_files(spark: SparkSession, root: str, subpath: str = "") -> DataFrame:
    """Recursively read all files under `root`, or only the subfolder or file at `subpath`.

    A missing path returns no rows. File contents are read on the executors.
    """
    folder = Folder(spark, root)
    skipped_df = read_skipped_files(spark, root, subpath)
    if not folder.exists(subpath):
        return skipped_df
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return _with_relative_paths(
        reader.load(escape_glob(folder / subpath)), folder.uri
    ).union(skipped_df)


def stream_files(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each file under `root` once, except those returned by `read_skipped_files`."""
    root = Folder(spark, root).uri
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_relative_paths(
        reader.option("recursiveFileLookup", True).load(escape_glob(root)), root
    )


def is_in_folder(folder: str, name_pattern: str) -> Column:
    """Return a predicate for files directly in `folder` whose name fully matches a regex."""
    path = col("file_path")
    # The prefix filter can be pushed down to Parquet to skip other folders' row groups.
    return path.startswith(f"{folder}/") & path.rlike(
        rf"\A{re.escape(folder)}/{name_pattern}\z"
    )


def is_csv_in(folder: str) -> Column:
    return is_in_folder(folder, r"[^/]*\.(?i:csv)")


def require_files(files_df: DataFrame, description: str) -> DataFrame:
    if files_df.isEmpty():
        raise NoFilesError(f"found no {description}")
    return files_df
