"""Read raw feeds by name, always applying their declared schemas."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brewtally.filesystem import Folder, escape_glob
from brewtally.operators.columns import quoted
from brewtally.session import empty_dataframe
from brewtally.sources.schemas import FEED_SCHEMAS


class FeedUnavailableError(RuntimeError):
    """Raised when a feed cannot currently be read."""


def empty_feed(spark: SparkSession, feed: str) -> DataFrame:
    return empty_dataframe(spark, StructType.fromDDL(FEED_SCHEMAS[feed]))


class Feeds(ABC):
    """Base reader for the raw feeds in `FEED_SCHEMAS`. Implement `read` to add a new source."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, feed: str) -> DataFrame:
        """Return all rows of a feed."""

    def has(self, feed: str) -> bool:
        """Return False if the feed is known to be missing. True does not guarantee it is valid."""
        return True

    def read_if_there(self, feed: str) -> DataFrame:
        return self.read(feed) if self.has(feed) else empty_feed(self.spark, feed)

    def read_with_added_columns(self, feed: str) -> DataFrame:
        """Like `read`, but include columns outside the declared schema if they can be detected."""
        return self.read(feed)

    def stream(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a feed as a streaming DataFrame."""
        raise FeedUnavailableError(f"{type(self).__name__} cannot stream {feed}")

    def unstreamed_files(self) -> DataFrame | None:
        """Return the files that the `inbox_files` stream skips, or None if not applicable."""
        return None

    def unreadable_files(self, feed: str) -> DataFrame | None:
        """Return (file_path, reason) for a feed's unreadable files, or None if not applicable."""
        return None

    def trace(self, feed: str, rejected_df: DataFrame) -> DataFrame:
        """Add source locations to rejected rows, and include rows the source itself rejected."""
        return rejected_df


class ParquetFeeds(Feeds):
    """Feeds stored as `<folder>/<feed>.parquet`, each a single file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = Folder(spark, folder)

    def _path(self, feed: str) -> str:
        return escape_glob(self.folder / f"{feed}.parquet")

    def has(self, feed: str) -> bool:
        return self.folder.exists(f"{feed}.parquet")

    def read(self, feed: str) -> DataFrame:
        return self.spark.read.schema(FEED_SCHEMAS[feed]).parquet(self._path(feed))

    def read_with_added_columns(self, feed: str) -> DataFrame:
        declared_columns = self.read(feed).columns
        extra_fields = [
            f"{quoted(field.name)} {field.dataType.simpleString()}"
            for field in self.spark.read.parquet(self._path(feed)).schema
            if field.name not in declared_columns
        ]
        schema = ", ".join([FEED_SCHEMAS[feed], *extra_fields])
        return self.spark.read.schema(schema).parquet(self._path(feed))

    def stream(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(FEED_SCHEMAS[feed])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # readStream rejects a single-file path, but accepts a glob matching a file or a folder.
        return reader.parquet(f"{escape_glob(self.folder.uri)}/{{{feed}.parquet}}")


class DelegatingFeeds(Feeds):
    """Wrapper that delegates to another `Feeds` instance unless a subclass overrides a method."""

    def __init__(self, feeds: Feeds):
        super().__init__(feeds.spark)
        self._feeds = feeds

    def _serving(self, feed: str) -> Feeds:
        return self._feeds

    def has(self, feed: str) -> bool:
        return self._feeds.has(feed)

    def read(self, feed: str) -> DataFrame:
        return self._serving(feed).read(feed)

    def read_with_added_columns(self, feed: str) -> DataFrame:
        return self._serving(feed).read_with_added_columns(feed)

    def stream(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        return self._serving(feed).stream(feed, files_per_batch)

    def unstreamed_files(self) -> DataFrame | None:
        return self._feeds.unstreamed_files()

    def unreadable_files(self, feed: str) -> DataFrame | None:
        return self._serving(feed).unreadable_files(feed)

    def trace(self, feed: str, rejected_df: DataFrame) -> DataFrame:
        return self._serving(feed).trace(feed, rejected_df)


class FeedsWithOutage(DelegatingFeeds):
    """Wrapper that disables feeds known to be down or currently unreliable."""

    def __init__(self, feeds: Feeds, unavailable_feeds: Iterable[str]):
        super().__init__(feeds)
        self._down = frozenset(unavailable_feeds)

    def _serving(self, feed: str) -> Feeds:
        if feed in self._down:
            raise FeedUnavailableError(f"the feed {feed} is down")
        return self._feeds

    def has(self, feed: str) -> bool:
        return feed not in self._down and super().has(feed)
