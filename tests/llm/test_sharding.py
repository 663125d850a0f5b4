"""Test the largest differencing method on known cases and check shard assignment invariants."""

import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from brewtally.llm import queries
from brewtally.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.comparing import assert_rows, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def part_totals(sizes, num_partitions):
    totals = [0] * num_partitions
    for size, partition in zip(sizes, largest_differencing(sizes, num_partitions)):
        totals[partition] += size
    return totals


def shard_bytes(assignments):
    """Assert that each shard's slots are contiguous from 0 and return the sorted byte totals."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for shard, slot, size in to_sorted_tuples(assignments, "shard", "slot", "size"):
        slots_by_shard[shard].append(slot)
        sizes[shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(sizes.values())


def test_largest_differencing_on_known_cases():
    assert part_totals([8, 7, 6, 5, 4], 2) == [16, 14]
    assert part_totals([8, 7, 6, 5, 4], 3) == [11, 11, 8]
    assert part_totals([3], 3) == [3, 0, 0] and part_totals([], 2) == [0, 0]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10**6), min_size=1))
def test_two_way_imbalance_equals_differencing_residual(sizes):
    remaining = sorted(sizes)
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    larger_total, smaller_total = part_totals(sizes, 2)
    assert larger_total - smaller_total == remaining[0]


def test_multilevel_assignment_balances_shards_with_skewed_group(spark):
    rng = random.Random(1)
    texts = [f"{i} {'x' * rng.randrange(400)}" for i in range(12_000)] + [
        "y" * 70
    ] * 6_000
    docs_df = documents(spark, enumerate(texts))
    assignments = assign_shards(
        docs_df, 6, with_text=True, items_per_shard=100
    ).toArrow()
    sizes = shard_bytes(assignments)
    assert len(sizes) == 6 and sizes[-1] - sizes[0] < 0.01 * sizes[0]
    assert len(set(to_sorted_tuples(assignments, "text", "shard"))) == len(set(texts))


def test_handles_edge_cases_and_duplicate_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS)] * 2 + [(None, "no id")]
    assignments = assign_shards(documents(spark, rows)).toArrow()
    payloads = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(payload) + 1, zlib.crc32(payload)) for doc_id, payload in payloads
    ]
    assert_rows(assignments, "doc_id size text_crc32", expected)
    assert len(shard_bytes(assignments)) == len(EDGE_CASE_TEXTS) + 1
    assert assign_shards(documents(spark, [])).isEmpty()


def test_custom_groups_are_colocated_and_written_in_slot_order(spark, tmp_path):
    docs_df = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(30)])
    write_shards(
        assign_shards(docs_df, 3, col("doc_id") % 3, with_text=True), f"{tmp_path}/out"
    )
    rows = spark.read.parquet(f"{tmp_path}/out/shard=1").collect()
    assert [row.slot for row in rows] == list(range(10))
    assert len({int(row.text.split()[1]) % 3 for row in rows}) == 1


def test_sample_shards_are_balanced_within_16_bytes(spark, sample):
    sizes = shard_bytes(queries.document_shards(spark, sample("sf0.1")))
    assert len(sizes) == 16 and sizes[-1] - sizes[0] <= 16
