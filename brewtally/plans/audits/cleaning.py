"""Cleaning audits for each feed: rejected rows, unmapped stores and row count reconciliation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from brewtally.functions.aggregates import row_count, total
from brewtally.functions.flags import flag
from brewtally.functions.times import lacks_year, parse_month
from brewtally.operators.columns import where_present
from brewtally.operators.joins import skew_safe_join, stack
from brewtally.operators.stores import (
    lacks_store_code,
    with_fuzzy_store_code,
    with_store_code,
)
from brewtally.operators.validation import RowValidation
from brewtally.plans.tables import (
    brochures,
    goals,
    orders,
    reservations,
    sessions,
    shift_reports,
    views,
)
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.publishing import quarantine_table_name
from brewtally.policy import PUBLISHED_STORES
from brewtally.session import materialize
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Feeds, Source, open_feeds, schemas

ALL_REJECTED_ROWS = quarantine_table_name("all_tables")


def unmapped_stores(
    cleaned_feeds: Mapping[str, DataFrame], stores: DataFrame
) -> DataFrame:
    """Return each feed's unmapped store names with row counts and a suggested store code."""
    store_names = stack(
        where_present(df, "store").select(
            lit(feed).alias("feed"),
            when(lacks_store_code(), col("store")).alias("store"),
        )
        for feed, df in cleaned_feeds.items()
    )
    counts = materialize(
        store_names.groupBy("feed", "store").agg(row_count("row_count"))
    )
    feed_totals = counts.groupBy("feed").agg(total("row_count").alias("named_rows"))
    unmapped_counts = skew_safe_join(
        where_present(counts, "store"), feed_totals, ["feed"]
    )
    return with_fuzzy_store_code(unmapped_counts, stores, "suggested_code")


def unmapped_store_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report unmapped store names across five feeds, with row counts and suggested codes."""
    tables = CleanTables(spark, source)
    cleaned_feeds = {
        "order": tables.orders,
        "reservation": tables.reservations,
        "brochure": tables.brochures,
        "daily_goal": tables.daily_goals,
        "shift_report": tables.shift_reports,
    }
    return unmapped_stores(cleaned_feeds, tables.stores)


def _validate_tabular_feeds(feeds: Feeds) -> dict[str, RowValidation]:
    return {
        orders.ORDER_TABLE: orders.validate_orders(feeds.read("drink_orders")),
        reservations.RESERVATION_TABLE: reservations.validate_reservations(
            reservations.read_countable_reservations(feeds)
        ),
        sessions.SESSION_TABLE: sessions.validate_sessions(
            sessions.drop_live_drafts(feeds.read("company_sessions"))
        ),
        views.VIEWING_TABLE: RowValidation(feeds.read("video_views"), views.VIEW_RULES),
        goals.DAILY_GOAL_TABLE: RowValidation(
            goals.filter_daily_tabs(feeds.read("store_goals")), goals.DAILY_GOAL_RULES
        ),
    }


def _quarantine_entries(table: str, rejected: DataFrame, id_col: str) -> DataFrame:
    return rejected.select(
        lit(table).alias("table_name"),
        col(id_col).cast("string").alias("row_ref"),
        "bad_columns",
        to_json(struct("*").dropFields("bad_columns")).alias("cells"),
    )


def rejected_rows(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Write rejected rows from all feeds to one quarantine table, with raw values as JSON."""
    feeds = open_feeds(spark, source)
    entries = [
        _quarantine_entries(table, validation.rejected, "seq")
        for table, validation in _validate_tabular_feeds(feeds).items()
    ]
    responses = shift_reports.validate_responses(
        shift_reports.read_common_fields(feeds)
    ).rejected
    entries.append(
        _quarantine_entries(shift_reports.SHIFT_REPORT_TABLE, responses, "response_id")
    )
    return (
        Warehouse(spark, destination)
        .overwrite(ALL_REJECTED_ROWS, stack(entries))
        .drop("cells")
    )


def _count_copies(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    return df.groupBy(*keys).agg(row_count("copies"))


def _duplicate_groups_by_table(feeds: Feeds) -> dict[str, DataFrame]:
    """Return one row per group of duplicates for each table, excluding dropped source rows."""
    validated = {
        table: validation.marked
        for table, validation in _validate_tabular_feeds(feeds).items()
    }
    orders_with_store = with_store_code(
        validated[orders.ORDER_TABLE], feeds.read("stores")
    )
    raw_goals = feeds.read("store_goals")
    return {
        orders.ORDER_TABLE: orders_with_store.groupBy(
            "is_rejected", *orders.ORDER_KEY
        ).agg(
            row_count("copies"),
            min_by(flag(PUBLISHED_STORES.covers()), "seq").alias("in_scope"),
        ),
        reservations.RESERVATION_TABLE: _count_copies(
            validated[reservations.RESERVATION_TABLE],
            ["is_rejected", *schemas.RESERVATION_HEADERS],
        ),
        sessions.SESSION_TABLE: _count_copies(
            validated[sessions.SESSION_TABLE], ["is_rejected", *schemas.SESSION_HEADERS]
        ),
        views.VIEWING_TABLE: validated[views.VIEWING_TABLE],
        brochures.BROCHURE_TABLE: feeds.read("brochure_actions").filter(
            brochures.is_brochure_request()
        ),
        goals.DAILY_GOAL_TABLE: RowValidation(
            _count_copies(
                goals.filter_daily_tabs(raw_goals), schemas.DAILY_GOAL_HEADERS
            ),
            goals.DAILY_GOAL_RULES,
        ).marked,
        goals.MONTHLY_GOAL_TABLE: goals.filter_monthly_tab(raw_goals).filter(
            isnotnull(parse_month("target_month"))
        ),
    }


def _read_source_tables(feeds: Feeds) -> dict[str, DataFrame]:
    return {
        orders.ORDER_TABLE: feeds.read("drink_orders"),
        reservations.RESERVATION_TABLE: feeds.read("reservations"),
        sessions.SESSION_TABLE: feeds.read("company_sessions"),
        views.VIEWING_TABLE: feeds.read("video_views"),
        brochures.BROCHURE_TABLE: feeds.read("brochure_actions"),
        goals.DAILY_GOAL_TABLE: goals.filter_daily_tabs(feeds.read("store_goals")),
        goals.MONTHLY_GOAL_TABLE: goals.filter_monthly_tab(feeds.read("store_goals")),
    }


def feed_row_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile source row counts with dropped, rejected, duplicate, out-of-scope and kept rows."""
    feeds = open_feeds(spark, source)
    defaults = {"copies": 1, "is_rejected": False, "in_scope": 1}
    duplicate_groups = stack(
        df.select(lit(table).alias("table_name"), *(defaults.keys() & set(df.columns)))
        for table, df in _duplicate_groups_by_table(feeds).items()
    ).fillna(defaults)
    source_counts = stack(
        df.agg(lit(table).alias("table_name"), row_count("source_rows"))
        for table, df in _read_source_tables(feeds).items()
    )
    is_valid = ~col("is_rejected")
    return (
        stack([duplicate_groups, source_counts])
        .groupBy("table_name")
        .agg(
            total("source_rows").alias("source_rows"),
            (total("source_rows") - total("copies")).alias("dropped"),
            total("copies", where=~is_valid).alias("rejected"),
            total(col("copies") - 1, where=is_valid).alias("repeated"),
            total(1 - col("in_scope"), where=is_valid).alias("out_of_scope"),
            total("in_scope", where=is_valid).alias("kept"),
        )
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Assign an outcome to each distinct response, based on its common fields."""
    deduplicated = _count_copies(
        responses, ["response_id", "shift", *shift_reports.RESPONSE_RULES]
    )
    validated = shift_reports.validate_responses(deduplicated).marked
    parsed = materialize(shift_reports.with_shift_times(validated))
    is_eligible = ~col("is_rejected") & isnotnull("shift_in_at")
    latest_responses = shift_reports.latest_submissions(
        parsed.filter(is_eligible)
    ).select(*shift_reports.SHIFT_KEY, col("response_id").alias("winner"))
    is_superseded = is_eligible & (col("winner") != col("response_id"))
    outcome = (
        when(col("is_rejected"), "rejected")
        .when(isnull("shift_in_at"), "bad_shift")
        .when(is_superseded, "superseded")
        .when(shift_reports.is_plausible_shift(), "kept")
        .otherwise("future_shift")
    )
    return skew_safe_join(parsed, latest_responses, shift_reports.SHIFT_KEY).select(
        "response_id",
        outcome.alias("outcome"),
        when(is_superseded, col("winner")).alias("replaced_by"),
        "copies",
        (is_eligible & lacks_year("shift")).alias("year_inferred"),
    )


def shift_response_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each submitted shift form was kept, or why it was excluded."""
    return classify_responses(
        shift_reports.read_common_fields(open_feeds(spark, source))
    )
