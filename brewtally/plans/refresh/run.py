"""Refresh orchestration: rebuild every table from the raw feeds and publish those that succeed."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from brewtally.functions.aggregates import total
from brewtally.operators.joins import stack
from brewtally.plans.refresh.journal import (
    BUILT,
    FAILED,
    SKIPPED,
    WRITTEN,
    RunJournal,
    TableOutcome,
    summarize_outcomes,
)
from brewtally.plans.refresh.store_sheets import (
    STORE_EXPORT,
    export_store_sheets,
    sheets_folder,
)
from brewtally.plans.tables import kpis
from brewtally.plans.tables.brochures import BROCHURE_TABLE, build_brochures
from brewtally.plans.tables.goals import (
    DAILY_GOAL_TABLE,
    MONTHLY_GOAL_TABLE,
    build_daily_goals,
    build_monthly_goals,
)
from brewtally.plans.tables.kpis import DAILY_KPI_TABLE, MONTHLY_KPI_TABLE
from brewtally.plans.tables.orders import (
    ALL_STORE_ORDERS,
    ORDER_TABLE,
    build_orders,
    publish_orders,
)
from brewtally.plans.tables.profiles import PROFILE_TABLE, build_profiles
from brewtally.plans.tables.publishing import (
    CleanFeed,
    RejectedRowsError,
    file_quarantine_table_name,
    publish_feed,
    write_quarantine,
    quarantine_table_name,
    unmapped_stores_table_name,
)
from brewtally.plans.tables.reservations import RESERVATION_TABLE, build_reservations
from brewtally.plans.tables.sessions import SESSION_TABLE, build_sessions
from brewtally.plans.tables.shift_reports import (
    SHIFT_REPORT_COLUMNS,
    SHIFT_REPORT_TABLE,
    clean_shift_reports,
    read_common_fields,
)
from brewtally.plans.tables.views import VIEWING_TABLE, build_views
from brewtally.policy import KPI_STORES, RUN_DATE, fiscal_year_start
from brewtally.session import discarding_steps, materialize, run_concurrently
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Feeds, Source, open_exports, open_feeds
from brewtally.sources.feeds import FeedsWithOutage

logger = logging.getLogger(__name__)

# Table -> its source feeds. Rejected rows come from the first feed in the list.
FEEDS_BY_TABLE = {
    ORDER_TABLE: ["drink_orders"],
    RESERVATION_TABLE: ["reservations", "excluded_sessions", "clubs"],
    SESSION_TABLE: ["company_sessions"],
    SHIFT_REPORT_TABLE: ["form_responses"],
    VIEWING_TABLE: ["video_views"],
    BROCHURE_TABLE: ["brochure_actions"],
    DAILY_GOAL_TABLE: ["store_goals"],
    MONTHLY_GOAL_TABLE: ["store_goals"],
}
DERIVED_TABLES = (DAILY_KPI_TABLE, MONTHLY_KPI_TABLE, PROFILE_TABLE)
ALL_TABLES = (*FEEDS_BY_TABLE, *DERIVED_TABLES)
ALL_OUTPUTS = (*ALL_TABLES, STORE_EXPORT)


class RefreshFailedError(RuntimeError):
    """Raised when any table fails, after all tables that could be built have been published."""

    def __init__(self, outcomes: Sequence[TableOutcome]):
        failures = (
            f"{outcome.table_name}: {outcome.error}"
            for outcome in outcomes
            if outcome.status == FAILED
        )
        super().__init__("; ".join(failures))
        self.outcomes = outcomes


@dataclass(frozen=True)
class RefreshOptions:
    """Refresh configuration. Reusing a `run_id` resumes that run instead of starting a new one."""

    run_date: date = RUN_DATE
    run_id: str | None = None
    outputs: Collection[str] = ALL_OUTPUTS
    strict: bool = False
    publish_sessions: bool = False
    sheets_after: datetime | None = None

    def __post_init__(self):
        if unknown := sorted(set(self.outputs) - set(ALL_OUTPUTS)):
            raise ValueError(f"unknown outputs: {unknown}")


class _RefreshAttempt:
    """A single attempt to build the outputs that a run has not yet completed."""

    def __init__(self, feeds: Feeds, warehouse: Warehouse, options: RefreshOptions):
        self._feeds = feeds
        self._warehouse = warehouse
        self._options = options
        self._counting_visits = Lock()
        self._counted_visits: DataFrame | None = None
        self._builders: dict[str, Callable[[Feeds], CleanFeed]] = {
            ORDER_TABLE: build_orders,
            RESERVATION_TABLE: build_reservations,
            SESSION_TABLE: build_sessions,
            SHIFT_REPORT_TABLE: lambda _: replace(
                self._reports, rows=self._reports.rows.select(*SHIFT_REPORT_COLUMNS)
            ),
            VIEWING_TABLE: build_views,
            BROCHURE_TABLE: build_brochures,
            DAILY_GOAL_TABLE: build_daily_goals,
            MONTHLY_GOAL_TABLE: build_monthly_goals,
        }
        self._journal = (
            RunJournal(warehouse.root, options.run_id) if options.run_id else None
        )
        prior_outcomes = self._journal.outcomes() if self._journal else []
        self._number = (
            max((outcome.attempt for outcome in prior_outcomes), default=0) + 1
        )
        self._outcomes = {
            outcome.table_name: outcome
            for outcome in prior_outcomes
            if outcome.is_final
        }

    @discarding_steps()
    def run(self) -> list[TableOutcome]:
        """Run independent branches concurrently so unrelated tables do not block the derived tables."""
        branches = [self._figures, self._forms, partial(self._feed, SESSION_TABLE)]
        run_concurrently(self._warehouse.spark, branches)
        return [self._outcomes[name] for name in ALL_OUTPUTS if name in self._outcomes]

    def _figures(self) -> None:
        independent_tables = (
            ORDER_TABLE,
            RESERVATION_TABLE,
            VIEWING_TABLE,
            BROCHURE_TABLE,
        )
        spark = self._warehouse.spark
        run_concurrently(
            spark,
            [
                *(partial(self._feed, table) for table in independent_tables),
                self._goals,
            ],
        )
        run_concurrently(
            spark,
            [
                partial(
                    self._derive, DAILY_KPI_TABLE, self._daily, kpis.DAILY_KPI_COLUMNS
                ),
                partial(
                    self._derive,
                    MONTHLY_KPI_TABLE,
                    self._monthly,
                    kpis.MONTHLY_KPI_COLUMNS,
                ),
                partial(self._derive, PROFILE_TABLE, self._profiles),
            ],
        )

    @cached_property
    def _reports(self) -> CleanFeed:
        """Cleaned form responses, materialized once for the report table and the sheet export."""
        feed = clean_shift_reports(
            read_common_fields(self._feeds), self._feeds.read("stores")
        )
        return replace(
            feed, rows=materialize(feed.rows.select(*SHIFT_REPORT_COLUMNS, "answers"))
        )

    def _is_usable(self, table: str) -> bool:
        """Return whether a table succeeded or, if not part of this run, was previously published."""
        outcome = self._outcomes.get(table)
        return outcome.succeeded if outcome else self._warehouse.exists(table)

    def _settle(
        self, table: str, build: Callable[[], TableOutcome], needs: Sequence[str] = ()
    ) -> None:
        """Build a requested output and record its outcome, unless it has already been processed."""
        if table in self._outcomes or table not in self._options.outputs:
            return
        try:
            outcome = (
                build()
                if all(map(self._is_usable, needs))
                else TableOutcome(table, SKIPPED)
            )
        except RejectedRowsError as error:
            outcome = TableOutcome(
                table, FAILED, rejected_count=error.count, error=str(error)
            )
        except Exception as error:
            logger.debug("%s failed", table, exc_info=True)
            outcome = TableOutcome(
                table, FAILED, error=f"{type(error).__name__}: {error}"
            )
        if outcome.error:
            logger.warning("%s keeps its old contents: %s", table, outcome.error)
        self._outcomes[table] = replace(outcome, attempt=self._number)
        if self._journal:
            self._journal.record(self._outcomes[table])

    def _feed(self, table: str) -> None:
        self._settle(table, partial(self._build_feed, table))

    def _build_feed(self, table: str) -> TableOutcome:
        warehouse = self._warehouse
        strict = self._options.strict
        source_feeds = FEEDS_BY_TABLE[table]
        feed = self._builders[table](self._feeds)
        feed = replace(feed, trace=partial(self._feeds.trace, source_feeds[0]))
        unreadable_per_feed = map(self._feeds.unreadable_files, source_feeds)
        if unreadable := [files for files in unreadable_per_feed if files is not None]:
            warehouse.overwrite(file_quarantine_table_name(table), stack(unreadable))
        if table == SESSION_TABLE and not self._options.publish_sessions:
            write_quarantine(warehouse, table, feed, strict)
            outcome = TableOutcome(table, BUILT, feed.rows.count())
        elif table == ORDER_TABLE:
            outcome = TableOutcome(
                table, WRITTEN, publish_orders(warehouse, feed, strict).count()
            )
        else:
            outcome = TableOutcome(
                table, WRITTEN, publish_feed(warehouse, table, feed, strict).count()
            )
        if feed.screening:
            outcome = replace(
                outcome,
                rejected_count=warehouse.read(quarantine_table_name(table)).count(),
            )
        if feed.looks_up_stores:
            unmapped = warehouse.read(unmapped_stores_table_name(table)).agg(
                total("row_count")
            )
            outcome = replace(outcome, unmapped_rows=unmapped.first()[0])
        return outcome

    def _goals(self) -> None:
        """Build both goal tables. They share a workbook, so a daily failure also fails the monthly table."""
        self._feed(DAILY_GOAL_TABLE)
        daily_outcome = self._outcomes.get(DAILY_GOAL_TABLE)
        if daily_outcome and daily_outcome.status == FAILED:
            failure = TableOutcome(
                MONTHLY_GOAL_TABLE, FAILED, error=daily_outcome.error
            )
            self._settle(MONTHLY_GOAL_TABLE, lambda: failure)
        else:
            self._feed(MONTHLY_GOAL_TABLE)

    def _forms(self) -> None:
        self._feed(SHIFT_REPORT_TABLE)
        self._settle(STORE_EXPORT, self._export, needs=[SHIFT_REPORT_TABLE])

    def _export(self) -> TableOutcome:
        folder = sheets_folder(self._warehouse)
        after = self._options.sheets_after
        answers = export_store_sheets(self._feeds, folder, after, self._reports.rows)
        return TableOutcome(STORE_EXPORT, WRITTEN, answers.count())

    def _derive(
        self,
        table: str,
        build_df: Callable[[], DataFrame],
        expected_columns: Sequence[str] = (),
    ) -> None:
        def build_and_write() -> TableOutcome:
            written_df = self._warehouse.overwrite(table, build_df())
            omitted = sorted(set(expected_columns) - set(written_df.columns))
            return TableOutcome(
                table, WRITTEN, written_df.count(), omitted_columns=omitted
            )

        self._settle(table, build_and_write, needs=[ORDER_TABLE, RESERVATION_TABLE])

    def _activity(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        read = self._warehouse.read
        return (
            read(ALL_STORE_ORDERS),
            read(RESERVATION_TABLE),
            self._feeds.read("stores"),
        )

    def _fresh(self, *tables: str) -> list[DataFrame | None]:
        """Read optional inputs, returning None for unusable tables to keep stale data out of new KPIs."""
        return [
            self._warehouse.read(name) if self._is_usable(name) else None
            for name in tables
        ]

    def _visits(self) -> DataFrame:
        """Return daily visit counts, computed once and shared by both KPI tables."""
        with self._counting_visits:
            if self._counted_visits is None:
                orders = self._warehouse.read(ALL_STORE_ORDERS).filter(
                    KPI_STORES.covers()
                )
                self._counted_visits = materialize(kpis.visits_per_day(orders))
            return self._counted_visits

    def _daily(self) -> DataFrame:
        optional_inputs = self._fresh(VIEWING_TABLE, DAILY_GOAL_TABLE)
        return kpis.build_daily_kpis(
            *self._activity(), *optional_inputs, visits=self._visits()
        )

    def _monthly(self) -> DataFrame:
        optional_inputs = self._fresh(VIEWING_TABLE, BROCHURE_TABLE, MONTHLY_GOAL_TABLE)
        return kpis.build_monthly_kpis(
            *self._activity(), *optional_inputs, visits=self._visits()
        )

    def _profiles(self) -> DataFrame:
        return build_profiles(
            *self._activity(), fiscal_year_start(self._options.run_date)
        )


def refresh(
    feeds: Feeds, warehouse: Warehouse, options: RefreshOptions = RefreshOptions()
) -> list[TableOutcome]:
    """Publish every output that can be built, then raise `RefreshFailedError` if any failed.

    A failed table keeps its previous contents. Downstream outputs that require it are skipped, and
    those that use it as an optional input omit the columns derived from it.
    """
    outcomes = _RefreshAttempt(feeds, warehouse, options).run()
    if any(outcome.status == FAILED for outcome in outcomes):
        raise RefreshFailedError(outcomes)
    return outcomes


def refresh_summary(
    feeds: Feeds, warehouse: Warehouse, options: RefreshOptions
) -> DataFrame:
    """Like `refresh`, but report failures in the `status` and `run_ok` columns instead of raising."""
    outcomes = _RefreshAttempt(feeds, warehouse, options).run()
    run_ok = all(outcome.status != FAILED for outcome in outcomes)
    return summarize_outcomes(warehouse.spark, outcomes).withColumn(
        "run_ok", lit(run_ok)
    )


def full_refresh(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Rebuild all eleven tables, publish all but sessions, export store sheets and summarize the run."""
    feeds = open_feeds(spark, source)
    warehouse = Warehouse(spark, destination)
    outcomes = refresh(feeds, warehouse, RefreshOptions(run_date))
    return summarize_outcomes(spark, outcomes).select(
        "table_name", "status", "row_count"
    )


@discarding_steps()
def refresh_from_exports(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Refresh directly from archive files, sheet tabs and form JSON, and report data quality counts.

    Unreadable files are quarantined without failing the run. A table whose feed is unavailable has
    the status `failed`. Counts are null for failed and skipped tables.
    """
    feeds = open_exports(spark, source)
    warehouse = Warehouse(spark, destination)
    summary = refresh_summary(feeds, warehouse, RefreshOptions(run_date))
    is_built = col("status").isin(WRITTEN, BUILT)
    count_cols = ("row_count", "rejected_count", "unmapped_rows")
    count_exprs = (when(is_built, col(name)).alias(name) for name in count_cols)
    return summary.select("table_name", "status", *count_exprs)


def refresh_with_failed_feeds(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    run_date: date = RUN_DATE,
    unavailable_feeds: Sequence[str] = ("video_views", "store_goals"),
) -> DataFrame:
    """Refresh without the unavailable feeds and report the affected tables and omitted columns."""
    feeds = FeedsWithOutage(open_feeds(spark, source), unavailable_feeds)
    summary = refresh_summary(
        feeds, Warehouse(spark, destination), RefreshOptions(run_date)
    )
    return summary.select("table_name", "status", "row_count", "omitted_columns")


def refresh_strict(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Refresh in strict mode: any rejected row fails its table and skips the tables that require it."""
    feeds = open_feeds(spark, source)
    warehouse = Warehouse(spark, destination)
    summary = refresh_summary(feeds, warehouse, RefreshOptions(run_date, strict=True))
    return summary.select("table_name", "status", "rejected_count", "run_ok")


def refresh_resume(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    run_date: date = RUN_DATE,
    run_id: str | None = None,
) -> DataFrame:
    """Refresh in two attempts: build orders and reservations, then resume from the journal.

    `run_id` defaults to the run date. Rerunning a completed run writes nothing.
    """
    feeds = open_feeds(spark, source)
    warehouse = Warehouse(spark, destination)
    options = RefreshOptions(run_date, run_id or run_date.isoformat())
    refresh(
        feeds, warehouse, replace(options, outputs=(ORDER_TABLE, RESERVATION_TABLE))
    )
    summary = summarize_outcomes(spark, refresh(feeds, warehouse, options))
    return summary.select("table_name", "status", "row_count", "attempt")
