"""Daily and monthly goals per store, from the three tabs of the goal workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from brewtally.functions.numbers import zero_if_null, parse_number, parse_whole
from brewtally.functions.times import parse_day, parse_month
from brewtally.operators.columns import move_columns_first, quoted, where_present
from brewtally.operators.dedup import drop_duplicate_rows, keep_last
from brewtally.operators.stores import with_fuzzy_store_code
from brewtally.operators.validation import ColumnRule, RowValidation
from brewtally.plans.tables.publishing import CleanFeed, publish_feed
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Feeds, Source, open_feeds
from brewtally.sources.schemas import DAILY_GOAL_TABS, MONTHLY_GOAL_TAB

DAILY_GOAL_TABLE = "daily_goal_table"
MONTHLY_GOAL_TABLE = "monthly_goal_table"

# Maps goal column names in the workbook and daily table to their names in the monthly table.
DAILY_TO_MONTHLY_GOAL_NAMES = {
    "total_goal": "kpi_order",
    "du_goal": "kpi_du",
    "meetup_goal": "kpi_meetup",
    "brochure_goal": "kpi_brochure",
    "viewing_goal": "kpi_viewing",
}
DAILY_GOALS = tuple(DAILY_TO_MONTHLY_GOAL_NAMES)
DAILY_GOAL_RULES = {
    "target_day": ColumnRule(parse_day),
    "target_month": ColumnRule(parse_month),
    **dict.fromkeys(DAILY_GOALS, ColumnRule(parse_number)),
    "total_goal": ColumnRule(parse_whole),
}
DAILY_GOAL_COLUMNS = """
    seq store store_code target_month connection_key connection_number target_day day_name
    total_goal du_goal meetup_goal brochure_goal viewing_goal
""".split()


def filter_daily_tabs(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter(col("tab_no").isin(*DAILY_GOAL_TABS))


def filter_monthly_tab(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter(col("tab_no") == MONTHLY_GOAL_TAB)


def merge_daily_tabs(raw_df: DataFrame) -> DataFrame:
    """Merge the two overlapping daily tabs, deduplicating rows on their raw values."""
    dedup_columns = [
        quoted(name) for name in raw_df.columns if name not in ("seq", "tab_no")
    ]
    return drop_duplicate_rows(filter_daily_tabs(raw_df), dedup_columns)


def resolve_stores(goals: DataFrame, stores: DataFrame) -> DataFrame:
    """Fill missing store codes by fuzzy-matching the store name, defaulting to 0."""
    joined = with_fuzzy_store_code(goals, stores, "_likely")
    store_code = zero_if_null(coalesce("store_code", "_likely"))
    return joined.withColumn("store_code", store_code).drop("_likely")


def clean_daily_goals(raw_df: DataFrame, stores: DataFrame) -> CleanFeed:
    """Deduplicate and validate the daily goals, keeping every revision as a separate row."""
    valid_df = RowValidation(merge_daily_tabs(raw_df), DAILY_GOAL_RULES).accepted
    goals = (
        resolve_stores(valid_df, stores)
        .withColumn("total_goal", zero_if_null("total_goal"))
        .drop("public_holiday", "closed_day")
    )
    raw_validation = RowValidation(filter_daily_tabs(raw_df), DAILY_GOAL_RULES)
    return CleanFeed(
        move_columns_first(goals, DAILY_GOAL_COLUMNS),
        raw_validation,
        looks_up_stores=True,
    )


def clean_monthly_goals(raw_df: DataFrame) -> CleanFeed:
    """Parse monthly rows with a valid month, keeping duplicates. Unparseable goals become null."""
    goals = filter_monthly_tab(raw_df).select(
        "seq",
        parse_month("target_month").alias("target_month"),
        zero_if_null("store_code").alias("store_code"),
        "store",
        *(
            parse_number(goal).alias(name)
            for goal, name in DAILY_TO_MONTHLY_GOAL_NAMES.items()
        ),
    )
    return CleanFeed(where_present(goals, "target_month"))


def get_latest_daily_goals(goals: DataFrame) -> DataFrame:
    """Return the latest goal revision for each store and `date`."""
    dated_goals = where_present(goals, "target_day").withColumnRenamed(
        "target_day", "date"
    )
    return keep_last(dated_goals, ["date", "store_code"])


def get_latest_monthly_goals(goals: DataFrame) -> DataFrame:
    """Return the latest goal revision for each store and `month`."""
    return keep_last(
        goals.withColumnRenamed("target_month", "month"), ["month", "store_code"]
    )


def build_daily_goals(feeds: Feeds) -> CleanFeed:
    return clean_daily_goals(
        feeds.read_with_added_columns("store_goals"), feeds.read("stores")
    )


def build_monthly_goals(feeds: Feeds) -> CleanFeed:
    return clean_monthly_goals(feeds.read("store_goals"))


def daily_goal_table(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Publish the parsed daily goals, with missing store codes resolved by fuzzy name matching."""
    feed = build_daily_goals(open_feeds(spark, source))
    return publish_feed(Warehouse(spark, destination), DAILY_GOAL_TABLE, feed)


def monthly_goal_table(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Publish the parsed monthly goals."""
    feed = build_monthly_goals(open_feeds(spark, source))
    return publish_feed(Warehouse(spark, destination), MONTHLY_GOAL_TABLE, feed)
