"""Raw data sources: Parquet feeds or exported CSV and JSON files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from brewtally.filesystem import Folder
from brewtally.sources.exports import ExportedFeeds
from brewtally.sources.feeds import Feeds, ParquetFeeds

Source = str | Feeds


def open_feeds(spark: SparkSession, source: Source) -> Feeds:
    """Open a folder's Parquet feeds, or its exports if it has none besides `stores.parquet`."""
    if isinstance(source, Feeds):
        return source
    folder = Folder(spark, source)
    names = folder.names()
    if not names:
        raise FileNotFoundError(f"no feeds in {folder.uri}")
    has_parquet = any(
        name.endswith(".parquet") for name in set(names) - {"stores.parquet"}
    )
    return (ParquetFeeds if has_parquet else ExportedFeeds)(spark, folder.uri)


def open_exports(spark: SparkSession, source: Source) -> ExportedFeeds:
    """Open a folder's exported files as feeds, even if it also contains Parquet feeds."""
    if isinstance(source, ExportedFeeds):
        return source
    return ExportedFeeds(
        spark, source.folder.uri if isinstance(source, ParquetFeeds) else source
    )
