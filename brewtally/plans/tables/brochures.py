"""Brochure requests, filtered from company card tap events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from brewtally.functions.numbers import zero_if_null
from brewtally.functions.times import parse_time
from brewtally.operators.stores import with_store_code
from brewtally.operators.validation import evaluate_once
from brewtally.plans.tables.publishing import CleanFeed, publish_feed
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Feeds, Source, open_feeds

BROCHURE_TABLE = "brochure_table"

# Label of the brochure request button.
BROCHURE_REQUEST = "パンフレットがほしい"

BROCHURE_COLUMNS = """
    seq member_id company store_code store university faculty grade gender requested_at study_field
""".split()


def is_brochure_request() -> Column:
    return col("action_type") == BROCHURE_REQUEST


def clean_brochures(actions: DataFrame, stores: DataFrame) -> CleanFeed:
    """Clean the brochure requests, keeping duplicates.

    Unparseable timestamps become null. Missing member ids and unmatched store codes become 0.
    """
    requests = evaluate_once(
        actions.filter(is_brochure_request()), {"requested_at": parse_time("acted_at")}
    )
    enriched = with_store_code(requests, stores).withColumns(
        {name: zero_if_null(name) for name in ("member_id", "store_code")}
    )
    return CleanFeed(enriched.select(*BROCHURE_COLUMNS), looks_up_stores=True)


def build_brochures(feeds: Feeds) -> CleanFeed:
    return clean_brochures(feeds.read("brochure_actions"), feeds.read("stores"))


def brochure_table(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Publish the brochure requests with their store codes and timestamps."""
    feed = build_brochures(open_feeds(spark, source))
    return publish_feed(Warehouse(spark, destination), BROCHURE_TABLE, feed)
