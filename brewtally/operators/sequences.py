"""Skew-safe window operators that avoid sorting a hot key in a single task.

A regular window sends all rows for a key to one task, and a shared card can account for a third
of all orders. These operators split a hot key's rows into consecutive blocks, process the blocks
in parallel, and use one summary row per block to adjust the results of subsequent blocks.

For every operator, `order` must uniquely order the rows within a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    shiftright,
    struct,
    when,
)

from brewtally.functions.aggregates import last_non_null, row_count
from brewtally.functions.flags import flag
from brewtally.functions.numbers import zero_if_null
from brewtally.operators.columns import all_not_null

BLOCK_BITS = 16
CROWDED_ROWS = 2**BLOCK_BITS

# Minimum number of times a key must appear in the sample to be considered hot.
_HOT_KEY_SAMPLE_HITS = 64

# Keys smaller than this fraction of an average shuffle partition do not cause straggler tasks.
_HOT_KEY_PARTITION_FRACTION = 1 / 4


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the values of `key` that have too many rows for a single task.

    Each hot key fills a sizeable fraction of a shuffle partition, so there are at most a few per
    partition. This triggers a small sampling job on the key column. The result only affects how
    work is distributed: the operators are exact regardless of which keys are detected.
    """
    sample_counts = (
        rows.select(key)
        .sample(_HOT_KEY_SAMPLE_HITS / CROWDED_ROWS, seed=0)
        .groupBy(key)
        .count()
    )
    candidates = sample_counts.filter(col("count") >= _HOT_KEY_SAMPLE_HITS)
    if candidates.isEmpty():
        return []
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = (
        _HOT_KEY_PARTITION_FRACTION
        * sample_counts.agg(F.sum("count")).scalar()
        / num_partitions
    )
    return [
        row[key] for row in candidates.filter(col("count") >= skew_threshold).collect()
    ]


def null_safe_isin(key: str, values: Sequence) -> Column:
    """Build an `isin` predicate that treats null as a regular value and never evaluates to null."""
    if not values:
        return lit(False)
    is_match = col(key).isin([value for value in values if value is not None])
    return isnull(key) | is_match if None in values else isnotnull(key) & is_match


def is_hot_key(rows: DataFrame, key: str) -> Column:
    return null_safe_isin(key, find_hot_keys(rows, key))


@dataclass(frozen=True)
class BlockSpec:
    """Specification for splitting keys that match `crowded` (all keys by default) into blocks.

    `number` is the block number. It must be non-null and non-decreasing in row order, e.g.
    `arrival_block()` for arrival order or `time_bucket(...)` for time order.
    """

    number: Column
    crowded: Column = field(default_factory=lambda: lit(True))

    def mark(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_block", when(self.crowded, self.number))


def arrival_block(column: str = "seq") -> Column:
    """Bucket a unique integer sequence column into blocks of at most `CROWDED_ROWS` rows."""
    return shiftright(column, BLOCK_BITS)


def rows_through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rows_before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _block_windows(
    keys: Sequence[str], order: Sequence[str]
) -> tuple[WindowSpec, WindowSpec]:
    """Return a window over each block's rows and a window over each key's block summaries."""
    return (
        Window.partitionBy(*keys, "_block").orderBy(*order),
        Window.partitionBy(*keys).orderBy("_block"),
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: BlockSpec,
    name: str,
) -> DataFrame:
    """Add a 1-based row number per key. Rows with a null key are kept and get a null number."""
    block_window, key_window = _block_windows(keys, order)
    rows = blocks.mark(rows)
    offsets = (
        rows.filter(blocks.crowded)
        .groupBy(*keys, "_block")
        .agg(row_count("_size"))
        .withColumn("_offset", F.sum("_size").over(rows_before_current(key_window)))
    )
    has_key = expr(all_not_null(keys))
    return (
        rows.withColumn(name, row_number().over(block_window))
        .join(offsets, [*keys, "_block"], "left")
        .withColumn(name, when(has_key, zero_if_null("_offset") + col(name)))
        .drop("_block", "_size", "_offset")
    )


def with_previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: BlockSpec,
    value: str,
    name: str,
) -> DataFrame:
    """Add the last non-null `value` from the key's preceding rows. Keys must not be null.

    This is equivalent to `lag` if `value` is never null. On a union of two tables, it acts as an
    as-of join.
    """
    block_window, key_window = _block_windows(keys, order)
    rows = blocks.mark(rows)
    block_summaries = (
        rows.filter(blocks.crowded)
        .groupBy(*keys, "_block")
        .agg(last_non_null(value, struct(*order)).alias("_closing"))
        .withColumn(
            "_carried",
            last("_closing", ignorenulls=True).over(rows_before_current(key_window)),
        )
    )
    return (
        rows.withColumn(
            name, last(value, ignorenulls=True).over(rows_before_current(block_window))
        )
        .join(block_summaries, [*keys, "_block"], "left")
        .withColumn(name, coalesce(name, "_carried"))
        .drop("_block", "_closing", "_carried")
    )


def collapse_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: BlockSpec,
    value: str,
) -> DataFrame:
    """Run-length encode `value` within each key. Keys and values must not be null.

    Return one row per run with the keys, a 1-based `run_no`, the value, `run_length`, `run_start`
    and `next_start`. The last two are the first `order` column at the start of this run and of
    the next run.
    """
    block_window, key_window = _block_windows(keys, order)
    block_keys = [*keys, "_block"]
    partial_runs = (
        blocks.mark(rows)
        .withColumns(
            {
                "_opens": ~lag(value).over(block_window).eqNullSafe(col(value)),
                "_row": row_number().over(block_window),
                "_end": count(lit(1)).over(unbounded_frame(block_window)) + 1,
            }
        )
        .filter("_opens")
        .withColumns(
            {
                "_piece": row_number().over(block_window),
                "_length": coalesce(lead("_row").over(block_window), "_end")
                - col("_row"),
                "_next": lead(order[0]).over(block_window),
            }
        )
    )
    continues_previous_run = flag(lag("_closing").over(key_window) == col("_opening"))
    block_summaries = (
        partial_runs.filter(blocks.crowded)
        .groupBy(*block_keys)
        .agg(
            min_by(value, "_piece").alias("_opening"),
            max_by(value, "_piece").alias("_closing"),
            F.min(order[0]).alias("_start"),
            row_count("_pieces"),
        )
        .withColumn("_new_runs", col("_pieces") - continues_previous_run)
        .select(
            *block_keys,
            (
                F.sum("_new_runs").over(rows_through_current(key_window))
                - col("_pieces")
            ).alias("_offset"),
            lead("_start").over(key_window).alias("_next_block"),
        )
    )
    return (
        partial_runs.join(block_summaries, block_keys, "left")
        .groupBy(
            *keys, (zero_if_null("_offset") + col("_piece")).alias("run_no"), value
        )
        .agg(
            F.sum("_length").alias("run_length"),
            F.min(order[0]).alias("run_start"),
            max_by(coalesce("_next", "_next_block"), zero_if_null("_block")).alias(
                "next_start"
            ),
        )
    )
