"""Parse completed views of company videos and drop the sheet's helper columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewtally.functions.numbers import zero_if_null, parse_whole
from brewtally.functions.times import parse_day
from brewtally.operators.columns import move_columns_first
from brewtally.operators.validation import ColumnRule, RowValidation
from brewtally.plans.tables.publishing import CleanFeed, publish_feed
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Feeds, Source, open_feeds
from brewtally.sources.schemas import VIEW_HELPER_HEADERS

VIEWING_TABLE = "viewing_table"

VIEW_RULES = {"view_date": ColumnRule(parse_day), "viewing": ColumnRule(parse_whole)}
VIEW_COLUMNS = ("date", "viewing", "store", "store_code", "video")


def normalize_views(valid_df: DataFrame) -> DataFrame:
    """Fill null view counts and store codes with 0. Drop helper columns and keep all others."""
    filled_df = valid_df.withColumns(
        {name: zero_if_null(name) for name in ("viewing", "store_code")}
    )
    return filled_df.drop(*VIEW_HELPER_HEADERS).withColumnRenamed("view_date", "date")


def clean_views(raw_df: DataFrame) -> CleanFeed:
    """Return all valid rows, including duplicates, using the source store code without a lookup."""
    validation = RowValidation(raw_df, VIEW_RULES)
    views = move_columns_first(
        normalize_views(validation.accepted), ["seq", *VIEW_COLUMNS]
    )
    return CleanFeed(views, validation, dated_by="date")


def build_views(feeds: Feeds) -> CleanFeed:
    return clean_views(feeds.read_with_added_columns("video_views"))


def viewing_table(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Publish the typed table of completed video views."""
    feed = build_views(open_feeds(spark, source))
    return publish_feed(Warehouse(spark, destination), VIEWING_TABLE, feed)
