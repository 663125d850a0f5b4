"""Change detection for source rows that have not yet been loaded into a target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from brewtally.functions.aggregates import row_count
from brewtally.operators.joins import null_safe_filter_join, stack
from brewtally.operators.sequences import arrival_block
from brewtally.session import materialize
from brewtally.sinks.warehouse import Warehouse
from brewtally.sources import Feeds
from brewtally.sources.feeds import DelegatingFeeds
from brewtally.sources.schemas import is_live

ACTIVITY_FEEDS = ("drink_orders", "reservations")
_CHUNK_KEY = ("file_name", "block")


class ArchiveOnlyFeeds(DelegatingFeeds):
    """Feed wrapper that filters live rows out of the named feeds."""

    def __init__(self, feeds: Feeds, feed_names: Sequence[str] = ACTIVITY_FEEDS):
        super().__init__(feeds)
        self._narrowed = feed_names

    def read(self, feed: str) -> DataFrame:
        df = super().read(feed)
        return df.filter(~is_live()) if feed in self._narrowed else df


class IncrementalFeeds(DelegatingFeeds):
    """Feed wrapper that limits tracked feeds to live rows and archive rows new to `table_name`.

    Archive progress is checkpointed per chunk (a file's rows within one block of `seq`) as a row
    count and a checksum. A new or changed chunk is read in full, so downstream updates must be
    idempotent.
    """

    def __init__(
        self,
        feeds: Feeds,
        warehouse: Warehouse,
        table_name: str,
        tracked_feeds: Sequence[str] = ACTIVITY_FEEDS,
    ):
        super().__init__(feeds)
        self._warehouse = warehouse
        self._ledger = f"state/{table_name}_absorbed"
        self._tracked = tracked_feeds
        checksum = bit_xor(xxhash64("seq")).alias("checksum")
        archives = (
            self._archive(feed).select(lit(feed).alias("feed"), *_CHUNK_KEY, "seq")
            for feed in tracked_feeds
        )
        chunks = (
            stack(archives)
            .groupBy("feed", *_CHUNK_KEY)
            .agg(row_count("rows"), checksum)
        )
        self._portions = materialize(chunks)
        self._late = self._portions
        if warehouse.exists(self._ledger):
            self._late = materialize(
                self._portions.subtract(warehouse.read(self._ledger))
            )
        self._has_late = not self._late.isEmpty()

    def _archive(self, feed: str) -> DataFrame:
        return (
            self._feeds.read(feed)
            .filter(~is_live())
            .withColumn("block", arrival_block())
        )

    def read(self, feed: str) -> DataFrame:
        df = super().read(feed)
        if feed not in self._tracked:
            return df
        if not self._has_late:
            return df.filter(is_live())
        late_chunks = self._late.filter(col("feed") == feed)
        late_rows = null_safe_filter_join(
            self._archive(feed), late_chunks, _CHUNK_KEY, "left_semi"
        )
        return df.filter(is_live()).union(late_rows.drop("block"))

    def is_renumbered(self) -> bool:
        """Return whether a processed file's `seq` values have shifted, making stored ones stale.

        This happens to exported files when a late-arriving file sorts before them by name.
        """
        if not (self._has_late and self._warehouse.exists(self._ledger)):
            return False
        processed = self._warehouse.read(self._ledger)
        missing = null_safe_filter_join(
            processed, self._portions, ["feed", *_CHUNK_KEY], "left_anti"
        )
        return not null_safe_filter_join(
            missing, self._portions, ["feed", "file_name"], "left_semi"
        ).isEmpty()

    def mark_absorbed(self) -> None:
        """Checkpoint the archive chunks as processed.

        Call this only after the table reflects the archive as of this instance's creation.
        """
        if self._has_late:
            self._warehouse.overwrite(self._ledger, self._portions)
            self._has_late = False
