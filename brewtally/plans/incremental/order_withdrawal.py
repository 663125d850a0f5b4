"""Delete the rows of withdrawn archive files from the stored orders, without a full rebuild."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from brewtally.operators.dedup import keep_first
from brewtally.operators.joins import skew_safe_join, null_safe_filter_join
from brewtally.operators.sequences import (
    BlockSpec,
    arrival_block,
    is_hot_key,
    with_row_number,
)
from brewtally.plans.tables.orders import (
    ORDER_KEY,
    build_orders,
    enrich_orders,
    validate_orders,
)
from brewtally.session import keeps_only_result, materialize
from brewtally.sinks.sliced import KeyedTable, time_slice_expr
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Feeds, Source, open_feeds
from brewtally.sources.schemas import is_live

ACTIVE_ORDERS = "standing_orders"
WITHDRAWN_FILES = "withdrawn_order_files"
DISCARDED_PREFIXES = ("orders_202510_",)


def _record_withdrawn_files(warehouse: Warehouse, prefixes: Sequence[str]) -> Column:
    """Record the prefixes and return a non-null predicate matching rows from any withdrawn file.

    Without this state, a duplicate from a previously withdrawn file could replace a deleted order.
    """
    existing = (
        warehouse.read(WITHDRAWN_FILES).collect()
        if warehouse.exists(WITHDRAWN_FILES)
        else []
    )
    all_prefixes = lit(sorted({*prefixes, *(row.prefix for row in existing)})).cast(
        "array<string>"
    )
    one_row = warehouse.spark.range(1, numPartitions=1)
    warehouse.overwrite(
        WITHDRAWN_FILES, one_row.select(explode(all_prefixes).alias("prefix"))
    )
    matches_prefix = exists(
        all_prefixes, lambda prefix: col("file_name").startswith(prefix)
    )
    return ~is_live() & coalesce(matches_prefix, lit(False))


def _filter_by_seq(df: DataFrame, seq_df: DataFrame) -> DataFrame:
    """Return the rows whose `seq` is in `seq_df`, filtering by range first to reduce the shuffle."""
    min_seq, max_seq = seq_df.agg(F.min("seq"), F.max("seq")).first()
    in_range = df.filter(col("seq").between(lit(min_seq), lit(max_seq)))
    return in_range.join(seq_df.select("seq"), "seq", "left_semi")


def _find_replacement_orders(raw_orders: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Return the first duplicate in `raw_orders` of each withdrawn order.

    Duplicates are matched on the key columns before their full rows are read.
    """

    def get_first_matches(df: DataFrame) -> DataFrame:
        matches = null_safe_filter_join(
            validate_orders(df).accepted, withdrawn, ORDER_KEY, "left_semi"
        )
        return keep_first(matches, ORDER_KEY)

    order_keys = raw_orders.select("seq", *ORDER_KEY)
    candidates = skew_safe_join(
        order_keys, withdrawn.select("order_id"), ["order_id"], "left_semi"
    )
    return get_first_matches(
        _filter_by_seq(raw_orders, materialize(get_first_matches(candidates)))
    )


def _find_affected_orders(
    existing: DataFrame, withdrawn: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Return withdrawn orders and their customers' other orders from the first changed `seq` on."""
    (min_seq,) = (
        withdrawn.select("seq")
        .union(replacements.select("seq"))
        .agg(F.min("seq"))
        .first()
    )
    in_range = existing.filter(col("seq") >= lit(min_seq))
    customer_orders = skew_safe_join(
        in_range,
        withdrawn.select("connected_id").distinct(),
        ["connected_id"],
        "left_semi",
    )
    return customer_orders.unionByName(
        in_range.filter("connected_id IS NULL").join(withdrawn, "seq", "left_semi")
    )


def _renumber_orders(
    affected: DataFrame, withdrawn: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Apply withdrawals and replacements to `affected` and recompute `visit_count`.

    Numbering continues from each customer's unaffected orders.
    """
    unnumbered = affected.drop("visit_count")
    combined = unnumbered.unionByName(replacements.select(*unnumbered.columns))
    remaining = materialize(
        combined.select("seq", "connected_id").join(withdrawn, "seq", "left_anti")
    )
    block_spec = BlockSpec(arrival_block(), is_hot_key(remaining, "connected_id"))
    numbered = with_row_number(
        remaining, ["connected_id"], ["seq"], block_spec, "place"
    )
    offsets = affected.groupBy("connected_id").agg(
        (F.min("visit_count") - 1).alias("untouched")
    )
    with_offsets = skew_safe_join(numbered, offsets, ["connected_id"])
    return combined.join(
        with_offsets.selectExpr("seq", "untouched + place AS visit_count"), "seq"
    )


def withdraw_orders(table: KeyedTable, feeds: Feeds, is_withdrawn: Column) -> DataFrame:
    """Delete, replace and renumber the orders affected by a withdrawal, and return the changes."""
    raw_orders = feeds.read("drink_orders")
    existing = table.read()
    withdrawn = materialize(
        _filter_by_seq(
            existing.select("seq", *ORDER_KEY), raw_orders.filter(is_withdrawn)
        )
    )
    duplicates = _find_replacement_orders(raw_orders.filter(~is_withdrawn), withdrawn)
    replacements = materialize(enrich_orders(duplicates, feeds.read("stores")))
    affected = materialize(_find_affected_orders(existing, withdrawn, replacements))
    updated = materialize(_renumber_orders(affected, withdrawn, replacements))
    table.exchange(affected, updated)
    return _diff_orders(affected, updated)


def _diff_orders(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    order_key = struct(*ORDER_KEY).alias("order")
    before = old_df.withColumnsRenamed(
        {"seq": "old_seq", "visit_count": "old_visit_count"}
    )
    after = new_df.select(order_key, "seq", "store_code", "drink", "visit_count")
    change_type = (
        when(isnull("seq"), "deleted")
        .when(col("seq") != col("old_seq"), "replaced")
        .when(col("visit_count") != col("old_visit_count"), "renumbered")
    )
    joined = before.select(order_key, "old_seq", "old_visit_count").join(
        after, "order", "left"
    )
    return joined.filter(isnotnull(change_type)).select(
        *("old_seq", "order.connected_id", "order.order_id", "order.ordered_at"),
        *(
            change_type.alias("change"),
            "old_visit_count",
            "seq",
            "store_code",
            "drink",
            "visit_count",
        ),
    )


@keeps_only_result
def order_file_withdrawal(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    file_prefixes: Sequence[str] = DISCARDED_PREFIXES,
) -> DataFrame:
    """Withdraw the archive files matching `file_prefixes` and return the changed orders.

    A withdrawn order is replaced by a remaining duplicate, if any, and visit counts are renumbered
    to close gaps. The first run at a destination bootstraps the table from all stores' clean orders.
    """
    feeds = open_feeds(spark, source)
    warehouse = Warehouse(spark, destination)
    table = KeyedTable(
        warehouse, ACTIVE_ORDERS, time_slice_expr(spark, "ordered_at"), ORDER_KEY
    )
    if not table.exists():
        table.replace(build_orders(feeds).rows)
    return withdraw_orders(
        table, feeds, _record_withdrawn_files(warehouse, file_prefixes)
    )
