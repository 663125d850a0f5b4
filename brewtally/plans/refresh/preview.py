"""Dry run that writes all tables to a preview folder and profiles them without publishing."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode, struct, to_json

from brewtally.operators.columns import quoted
from brewtally.operators.joins import stack
from brewtally.plans.refresh.run import (
    ALL_TABLES,
    RefreshFailedError,
    RefreshOptions,
    refresh,
)
from brewtally.policy import RUN_DATE
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Source, open_feeds

FIRST_ROWS_TABLE = "first_rows"
PREVIEW_ROW_COUNT = 5


def get_preview_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root / "preview")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and column counts, column types and null counts, using one pass per table."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_names, data_types = map(list, zip(*df.dtypes))
        non_null_counts_sql = ", ".join(
            f"count({quoted(column)})" for column in column_names
        )
        counts = df.selectExpr(
            "count(*) AS row_count", f"array({non_null_counts_sql}) AS filled"
        )
        column_index = col("place")
        return counts.select(
            "row_count", posexplode("filled").alias("place", "filled")
        ).select(
            lit(table_name).alias("table_name"),
            lit(column_names)[column_index].alias("column_name"),
            (column_index + 1).cast("long").alias("column_no"),
            lit(data_types)[column_index].alias("data_type"),
            "row_count",
            lit(len(column_names)).cast("long").alias("column_count"),
            expr("row_count - filled AS null_count"),
        )

    return stack(profile_table(table_name, df) for table_name, df in tables.items())


def first_rows(
    tables: Mapping[str, DataFrame], num_rows: int = PREVIEW_ROW_COUNT
) -> DataFrame:
    """Return the first `num_rows` rows of each table as JSON, ordered by all columns."""
    row_struct = struct("*")
    return stack(
        df.select(row_struct.alias("row"))
        .orderBy("row")
        .limit(num_rows)
        .select(lit(table_name).alias("table_name"), to_json("row").alias("row"))
        for table_name, df in tables.items()
    )


def preview_snapshot(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write all eleven tables to `<destination>/preview`, then read them back and profile them.

    The first five rows of each table are also written to the `first_rows` table. Tables that fail
    to build are logged and excluded, so a stale preview is not mistaken for current output.
    """
    preview = get_preview_warehouse(Warehouse(spark, destination))
    options = RefreshOptions(run_date, outputs=ALL_TABLES, publish_sessions=True)
    try:
        outcomes = refresh(open_feeds(spark, source), preview, options)
    except RefreshFailedError as error:
        outcomes = error.outcomes
        if not any(outcome.succeeded for outcome in outcomes):
            raise
    tables = {
        outcome.table_name: preview.read(outcome.table_name)
        for outcome in outcomes
        if outcome.succeeded
    }
    preview.overwrite(FIRST_ROWS_TABLE, first_rows(tables))
    return profile_columns(tables)
