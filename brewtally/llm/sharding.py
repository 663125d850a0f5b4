"""Size-balanced sharding that never splits a group, using Karmarkar-Karp differencing.

A single task can only partition a limited number of groups. Above that limit, groups are hashed
into small cells, each cell is partitioned into a few bundles, and the bundles become the
indivisible items of the next level. A very large group gets a bundle of its own, so the final
level can still compensate for the skew.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, length, lit, pmod, xxhash64

from brewtally.llm.grouping import salted_join, with_exclusive_prefix_sum
from brewtally.llm.runtime import (
    settle,
    get_shuffle_partitions,
    ship_package_to_workers,
)
from brewtally.llm.words import empty_if_null
from brewtally.session import materialize_and_clean_up

ITEMS_PER_SHARD = 256
_ITEMS_PER_CELL, _FEWEST_BUNDLES = 512, 16
# One in N items skips bundling, leaving small items for byte-level balancing at the final level.
_UNBUNDLED_ONE_IN = 32


def largest_differencing(sizes: Sequence[int], num_parts: int) -> list[int]:
    """Return the part index of each item, where part 0 has the largest total size.

    Every item starts as its own partial partition. The two partitions with the largest spread
    between their largest and smallest part are merged, pairing largest with smallest, until one
    remains. A partial partition stores only its non-empty parts, as (total, items) tuples in
    descending order of total.
    """
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie_break, first = heapq.heappop(heap)
        _, _, second = heapq.heappop(heap)
        overlap = max(len(first) + len(second) - num_parts, 0)
        merged = first[: len(first) - overlap] + second[: len(second) - overlap]
        for (total_a, items_a), (total_b, items_b) in zip(
            first[len(first) - overlap :], reversed(second)
        ):
            longer, shorter = (
                (items_a, items_b)
                if len(items_a) >= len(items_b)
                else (items_b, items_a)
            )
            longer.extend(shorter)
            merged.append((total_a + total_b, longer))
        merged.sort(key=itemgetter(0), reverse=True)
        min_total = merged[-1][0] if len(merged) == num_parts else 0
        heapq.heappush(heap, (min_total - merged[0][0], tie_break, merged))
    assignments = [0] * len(sizes)
    for part, (_, items_a) in enumerate(heap[0][2] if heap else []):
        for item in items_a:
            assignments[item] = part
    return assignments


def _balance_cells(
    items: DataFrame, num_cells: int, num_parts: int, level: int
) -> DataFrame:
    """Partition each cell by size, returning `item`, `size` and a globally unique `part` index."""

    def partition_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("item")
        offset = cell["cell"][0].as_py() * num_parts
        part_ids = [
            offset + part
            for part in largest_differencing(cell["size"].to_pylist(), num_parts)
        ]
        return cell.select(["item", "size"]).append_column(
            "part", pa.array(part_ids, pa.int64())
        )

    bucketed = items.withColumn(
        "cell", pmod(xxhash64("item", lit(level)), lit(num_cells))
    )
    by_cell = bucketed.repartition(
        min(num_cells, get_shuffle_partitions(items)), "cell"
    ).groupBy("cell")
    return by_cell.applyInArrow(partition_cell, "item long, size long, part long")


def _assign_items_to_shards(
    items: DataFrame, shards: int, items_per_task: int, level: int = 0
) -> DataFrame:
    """Assign a `shard` to each `item`, bundling recursively until the items fit in one task."""
    num_items = items.count()
    if num_items <= max(items_per_task, 2 * _ITEMS_PER_CELL):
        assignments = _balance_cells(items, 1, shards, level)
        return assignments.select("item", col("part").cast("int").alias("shard"))
    skip_bundling = pmod(xxhash64(lit(level), "item"), lit(_UNBUNDLED_ONE_IN)) == 0
    num_cells = math.ceil(num_items / _ITEMS_PER_CELL)
    # Keep bundles as fine-grained as the next level allows.
    num_parts = max(_FEWEST_BUNDLES, items_per_task // (2 * num_cells))
    balanced = _balance_cells(items.filter(~skip_bundling), num_cells, num_parts, level)
    bundled = settle(
        balanced.select(
            "item", "size", xxhash64(lit(level), "part").alias("bundle")
        ).union(
            items.filter(skip_bundling).select(
                "item", "size", col("item").alias("bundle")
            )
        )
    )
    bundle_sizes = bundled.groupBy(col("bundle").alias("item")).agg(
        F.sum("size").alias("size")
    )
    assignments = _assign_items_to_shards(
        settle(bundle_sizes), shards, items_per_task, level + 1
    )
    bundle_shards = assignments.withColumnRenamed("item", "bundle")
    return bundled.join(bundle_shards, "bundle").select("item", "shard")


def _with_shard_and_slot(df: DataFrame, shards: int, items_per_task: int) -> DataFrame:
    """Add `shard` and `slot` to rows with `doc_id`, `size`, `text_crc32` and group hash `item`."""
    aggs = F.sum("size").alias("size"), count("*").alias("members")
    groups = settle(df.groupBy("item").agg(*aggs))
    assignments = _assign_items_to_shards(
        groups.drop("members"), shards, items_per_task
    )
    group_shards = settle(groups.drop("size").join(assignments, "item"))
    sharded = salted_join(df, group_shards, "item", col("doc_id"))
    with_sort_key = settle(sharded.withColumn("lot", xxhash64("doc_id", "item")))
    sort_columns = ["lot", "doc_id", "size", "text_crc32"]
    with_slot = with_exclusive_prefix_sum(
        with_sort_key, ["shard"], sort_columns, lit(1), "slot"
    )
    return with_slot.drop("item", "members", "lot")


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    group: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_text: bool = False,
    items_per_shard: int = ITEMS_PER_SHARD,
) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32`, `shard`, `slot` and optionally `text` for each row.

    A row's size is the UTF-8 byte length of its text plus one for a separator. Null text has zero
    bytes and checksum 0. Rows with the same `group` (the text by default) share a shard even if
    that makes it oversized, and null is treated as a regular group. Slots are zero-based positions
    in a deterministic pseudorandom order. Duplicate rows and null ids each get their own slot. If
    there are fewer groups than shards, the last shards stay empty. The final level partitions at
    most about `items_per_shard` items per shard.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    ship_package_to_workers(docs.sparkSession)
    text = col(text_column)
    group = text if group is None else group
    payload = empty_if_null(text).cast("binary")
    df = docs.select(
        col(id_column).alias("doc_id"),
        (length(payload).cast("long") + 1).alias("size"),
        crc32(payload).alias("text_crc32"),
        # Hash collisions are harmless: the colliding groups just share a shard.
        xxhash64(group).alias("item"),
        *([text.alias("text")] if with_text else []),
    )
    return materialize_and_clean_up(
        lambda: _with_shard_and_slot(settle(df), shards, shards * items_per_shard)
    )


def write_shards(sharded: DataFrame, destination: str) -> None:
    """Write rows to a new directory as Parquet, partitioned by `shard` and sorted by `slot`."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(destination)
