"""Publish tables to the catalog under the names that dashboards and other tools query."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from brewtally.functions.aggregates import row_count
from brewtally.operators.joins import stack
from brewtally.plans.incremental.arrivals import ArchiveOnlyFeeds
from brewtally.plans.refresh.run import ALL_TABLES, full_refresh
from brewtally.plans.tables.orders import order_table
from brewtally.plans.tables.sessions import SESSION_TABLE
from brewtally.policy import CATALOG_NAMESPACE, PUBLISHED_NAMES, RUN_DATE
from brewtally.session import materialize
from brewtally.sinks.warehouse import (
    CatalogDestination,
    Destination,
    Warehouse,
    qualified_name,
)
from brewtally.sources import Source, open_feeds


def count_catalog_rows(
    spark: SparkSession, catalog: CatalogDestination, count_col: str
) -> DataFrame:
    """Return a snapshot of the current row count of each published catalog table."""

    def count_table_rows(table: str) -> DataFrame:
        published_name = catalog.name_of(table)
        label_cols = lit(table).alias("table_name"), lit(published_name).alias(
            "published_name"
        )
        return spark.table(qualified_name(catalog.namespace, published_name)).agg(
            *label_cols, row_count(count_col)
        )

    return materialize(
        stack(count_table_rows(table) for table in ALL_TABLES if table != SESSION_TABLE)
    )


def catalog_publish(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    run_date: date = RUN_DATE,
    namespace: str = CATALOG_NAMESPACE,
    names: Mapping[str, str] = PUBLISHED_NAMES,
) -> DataFrame:
    """Publish all tables to the catalog without live orders, then republish the order table with them.

    This is a nightly refresh followed by an intraday update. Returns row counts after each step.
    """
    feeds = open_feeds(spark, source)
    catalog = CatalogDestination(
        Warehouse(spark, destination).root.uri, namespace, names
    )
    full_refresh(spark, ArchiveOnlyFeeds(feeds, ["drink_orders"]), catalog, run_date)
    counts_before = count_catalog_rows(spark, catalog, "rows_before")
    order_table(spark, feeds, catalog)
    return counts_before.join(
        count_catalog_rows(spark, catalog, "rows_after"), counts_before.columns[:2]
    )
