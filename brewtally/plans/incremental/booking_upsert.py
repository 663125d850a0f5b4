"""Upsert new booking versions to maintain one current row per booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, min_by, struct

from brewtally.functions.aggregates import row_count
from brewtally.functions.flags import STATUS_FLAGS
from brewtally.operators.joins import null_safe_filter_join
from brewtally.plans.incremental.arrivals import ArchiveOnlyFeeds, IncrementalFeeds
from brewtally.plans.tables.publishing import CleanFeed, write_quarantine
from brewtally.plans.tables.reservations import (
    BOOKING_KEY,
    RESERVATION_COLUMNS,
    read_countable_reservations,
    enrich_reservations,
    latest_versions,
    validate_reservations,
    with_clubs,
)
from brewtally.session import discarding_steps, materialize, run_concurrently
from brewtally.sinks.sliced import KeyedTable, key_slice_expr
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Feeds, Source, open_feeds

CURRENT_BOOKINGS = "current_bookings"
BOOKING_VERSIONS = "booking_versions"

BOOKING_COLUMNS = """
    event_id member_id seq connected_id start_at store_code company pickup_flag attendance
    planned_attendance cancell no_show versions status_changed
""".split()
_VERSION_LOG_COLUMNS = (*BOOKING_KEY, "seq", *STATUS_FLAGS)


def session_partition_expr(spark: SparkSession) -> str:
    """Return a partition expression that groups adjacent session IDs.

    This limits the number of partitions that a batch of recent sessions touches.
    """
    return key_slice_expr(spark, "event_id DIV 1024")


class BookingTable:
    """Table of current bookings, backed by a narrow log of every version seen.

    The log ensures that `versions` counts each row once, even if batches overlap or are replayed.
    """

    def __init__(self, warehouse: Warehouse):
        partition_expr = session_partition_expr(warehouse.spark)
        self.current = KeyedTable(
            warehouse, CURRENT_BOOKINGS, partition_expr, BOOKING_KEY
        )
        self._log = KeyedTable(
            warehouse, BOOKING_VERSIONS, partition_expr, [*BOOKING_KEY, "seq"]
        )

    def load(self, versions: DataFrame) -> None:
        """Overwrite the current bookings and the version log from typed reservation rows."""
        self._log.replace(versions.select(*_VERSION_LOG_COLUMNS))
        self.current.replace(_resolve_current_bookings(versions, versions))

    def upsert(self, versions: DataFrame) -> None:
        """Upsert typed reservation rows, keeping the highest `seq` regardless of arrival order.

        A row redelivered with the same `seq` overwrites the stored version, changed or not.
        """
        log_rows = versions.select(*_VERSION_LOG_COLUMNS)
        partitions = self._log.labels(versions)
        self._log.restate(log_rows.select(*self._log.keys), log_rows, partitions)
        existing, version_log = (
            null_safe_filter_join(
                table.read(partitions), versions, BOOKING_KEY, "left_semi"
            )
            for table in (self.current, self._log)
        )
        existing = materialize(existing)
        retained = null_safe_filter_join(
            existing, versions, self._log.keys, "left_anti"
        ).select(*versions.columns)
        self.current.exchange(
            existing, _resolve_current_bookings(versions.union(retained), version_log)
        )


def _resolve_current_bookings(versions: DataFrame, version_log: DataFrame) -> DataFrame:
    flags = struct(*STATUS_FLAGS)
    version_stats = version_log.groupBy(*BOOKING_KEY).agg(
        row_count("versions"),
        (min_by(flags, "seq") != max_by(flags, "seq")).alias("status_changed"),
    )
    return latest_versions(versions).join(version_stats, list(BOOKING_KEY))


def parse_booking_versions(feeds: Feeds) -> CleanFeed:
    """Validate and enrich raw reservation rows as booking versions, without deduplicating."""
    validation = validate_reservations(read_countable_reservations(feeds))
    reservations = enrich_reservations(validation.accepted, feeds.read("stores"))
    enriched = with_clubs(reservations, feeds.read_if_there("clubs"))
    return CleanFeed(enriched.select("seq", *RESERVATION_COLUMNS), validation)


@discarding_steps()
def reservation_status_upsert(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Upsert new rows into the stored bookings, so that a final status replaces a planned one.

    The first run at a destination bootstraps the table from the archive. Every run ingests the live
    tab and any newly archived rows. The stored table has all reservation columns.
    """
    feeds = open_feeds(spark, source)
    warehouse = Warehouse(spark, destination)
    bookings = BookingTable(warehouse)

    def upsert_bookings() -> None:
        incremental_feeds = IncrementalFeeds(
            feeds, warehouse, CURRENT_BOOKINGS, ["reservations"]
        )
        if not bookings.current.exists() or incremental_feeds.is_renumbered():
            full_load_feeds = (
                feeds if bookings.current.exists() else ArchiveOnlyFeeds(feeds)
            )
            bookings.load(materialize(parse_booking_versions(full_load_feeds).rows))
            incremental_feeds.mark_absorbed()
        bookings.upsert(materialize(parse_booking_versions(incremental_feeds).rows))
        incremental_feeds.mark_absorbed()

    run_concurrently(
        spark,
        [
            upsert_bookings,
            lambda: write_quarantine(
                warehouse, CURRENT_BOOKINGS, parse_booking_versions(feeds)
            ),
        ],
    )
    return bookings.current.read().select(*BOOKING_COLUMNS)
