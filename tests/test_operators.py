"""Tests comparing generic operators with plain Python implementations on skewed data."""

import itertools
import random
import statistics
from datetime import date

import pytest
from pyspark.sql.functions import col, floor, lit

from brewtally.functions.aggregates import row_count
from brewtally.operators import graphs, quantiles, sequences
from brewtally.operators.calendar import fill_missing_dates
from brewtally.operators.dedup import drop_duplicate_rows, keep_first, keep_last
from brewtally.operators.joins import (
    align_measures,
    null_safe_filter_join,
    full_join_coalesce,
)
from brewtally.operators.stores import with_store_code
from tests.building import make_dataframe, settings
from tests.comparing import assert_rows, to_sorted_tuples

BLOCK_WIDTHS = [1, 16, 10_000]


@pytest.fixture(scope="module")
def events():
    """Return (key, position, value) tuples sorted by position."""
    rng = random.Random(3)
    positions = sorted(rng.sample(range(-500, 500), 400))
    return [
        (rng.choice("aaabcd"), position, rng.choice([1, 1, 1, 2, None]))
        for position in positions
    ]


def make_events_df(spark, events):
    return make_dataframe(
        spark, "key string, position long, value long", events
    ).repartition(5)


def group_by_key(events):
    sorted_events = sorted(events, key=lambda event: event[:2])
    return [
        list(group)
        for _, group in itertools.groupby(sorted_events, lambda event: event[0])
    ]


def make_blocks(width):
    """Return a BlockSpec that splits only keys "a" and "b" into blocks."""
    return sequences.BlockSpec(
        floor(col("position") / width), col("key").isin("a", "b")
    )


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_row_numbers_are_independent_of_block_width(spark, events, width):
    df = make_events_df(spark, [*events, (None, 7, 1)])
    result_df = sequences.with_row_number(
        df, ["key"], ["position"], make_blocks(width), "number"
    )
    expected = [
        (*event, row_number)
        for group in group_by_key(events)
        for row_number, event in enumerate(group, 1)
    ]
    assert_rows(result_df, "key position value number", [*expected, (None, 7, 1, None)])


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_previous_value_is_forward_filled_across_empty_blocks(spark, events, width):
    df = make_events_df(spark, events)
    result_df = sequences.with_previous_value(
        df, ["key"], ["position"], make_blocks(width), "value", "last"
    )
    expected = [
        (
            *event,
            next(
                (
                    previous[2]
                    for previous in reversed(group[:i])
                    if previous[2] is not None
                ),
                None,
            ),
        )
        for group in group_by_key(events)
        for i, event in enumerate(group)
    ]
    assert_rows(result_df, "key position value last", expected)


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_runs_are_merged_across_blocks(spark, events, width):
    non_null_events = [event for event in events if event[2] is not None]
    result_df = sequences.collapse_runs(
        make_events_df(spark, non_null_events),
        ["key"],
        ["position"],
        make_blocks(width),
        "value",
    )
    expected = []
    for group in group_by_key(non_null_events):
        runs = [
            list(run) for _, run in itertools.groupby(group, lambda event: event[2])
        ]
        for run_no, (run, next_run) in enumerate(
            itertools.zip_longest(runs, runs[1:]), 1
        ):
            expected.append((*run[0], run_no, len(run), next_run and next_run[0][1]))
    assert_rows(result_df, "key run_start value run_no run_length next_start", expected)


def test_detects_hot_keys_including_null(spark):
    df = spark.range(900_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    keys_df = make_dataframe(spark, "key long", [(7,), (4,), (None,)])
    flagged_df = keys_df.withColumn("crowded", sequences.is_hot_key(df, "key"))
    assert_rows(flagged_df, "", [(7, True), (4, False), (None, True)])
    flagged_df = keys_df.withColumn("crowded", sequences.is_hot_key(df.dropna(), "key"))
    assert_rows(flagged_df, "", [(7, True), (4, False), (None, False)])


def test_find_hot_keys_does_not_truncate_results(spark, monkeypatch):
    monkeypatch.setattr(sequences, "CROWDED_ROWS", 64)
    df = spark.range(150_000, numPartitions=1).selectExpr("id % 1500 AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "400"}):
        assert sorted(sequences.find_hot_keys(df, "key")) == list(range(1500))


def test_dedup_keeps_whole_rows_and_treats_null_keys_as_equal(spark):
    df = make_dataframe(
        spark,
        "key string, seq long, value long",
        [(None, 2, 5), (None, 1, None), ("a", 3, 1)],
    )
    assert_rows(keep_first(df, ["key"]), "", [(None, 1, None), ("a", 3, 1)])
    assert_rows(keep_last(df, ["key"]), "", [(None, 2, 5), ("a", 3, 1)])


def test_dedup_keeps_first_row_by_composite_sort_key(spark):
    df = make_dataframe(
        spark, "cell string, file string, row long", [("x", "b", 1), ("x", "a", 9)]
    )
    assert_rows(drop_duplicate_rows(df, ["cell"], ["file", "row"]), "", [("x", "a", 9)])


def test_joins_handle_null_keys(spark):
    left = make_dataframe(spark, "key long, a long", [(1, None), (2, 5), (None, 1)])
    right = make_dataframe(spark, "key long, b long", [(1, 7), (3, 8), (None, 2)])
    expected = [(1, 0, 7), (2, 5, 0), (3, 0, 8), (None, 1, 2)]
    assert_rows(align_measures([left, right], ["key"]), "key a b", expected)
    assert_rows(null_safe_filter_join(left, right, ["key"], "left_anti"), "key", [(2,)])
    fallback = make_dataframe(spark, "key long, a long", [(1, 7), (2, 6), (3, 8)])
    assert_rows(
        full_join_coalesce(left, fallback, ["key"]),
        "",
        [(1, 7), (2, 5), (3, 8), (None, 1)],
    )


def test_duplicate_store_names_do_not_cause_join_fanout(spark):
    stores = make_dataframe(
        spark, "store_code long, store string", [(2, "北店"), (1, "北店")]
    )
    assert_rows(
        with_store_code(make_dataframe(spark, "store string", [("北店",)]), stores),
        "",
        [("北店", 1)],
    )


def test_medians_and_ranks_from_histograms(spark):
    groups = {"odd": [5, 1, 9], "even": [1, 2, 2, 7, 8, 9], "tied": [4, 4], "one": [3]}
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = make_dataframe(spark, "key string, value long", pairs)
    histogram = df.groupBy("key", "value").agg(row_count("weight"))
    cumulative_df = quantiles.with_running_counts(histogram, ["key"], "value", "weight")
    expected_medians = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_rows(
        cumulative_df.groupBy("key").agg(quantiles.median("value")),
        "",
        expected_medians,
    )
    expected_ranks = [
        (key, value, 1 + sum(other > value for other in groups[key]))
        for key, value in pairs
    ]
    assert_rows(
        quantiles.rank_descending(df, ["key"], "value", "rank"), "", expected_ranks
    )


def test_fills_missing_dates_with_zeros(spark):
    daily_df = make_dataframe(
        spark,
        "date date, key long, n long",
        [(date(2025, 1, day), 1, day) for day in (2, 4)],
    )
    filled_df = fill_missing_dates(
        daily_df, ["key"], ["n"], lit(date(2025, 1, 1)), lit(date(2025, 1, 5))
    )
    assert [n for _, n in to_sorted_tuples(filled_df, "date", "n")] == [0, 2, 0, 4, 0]


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    components_df = graphs.connected_components(
        make_dataframe(spark, "a long, b long", edges)
    )
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in range(1001, 1100)),
    ]
    assert_rows(components_df, "node root", [*expected, (2000, 1000)])


def test_nearest_seeds_prefers_fewer_hops_over_smaller_label(spark):
    chain = [(node, group) for node in range(7) for group in (node, node + 1)]
    memberships = make_dataframe(spark, "node long, group long", [*chain, (50, 50)])
    result_df = graphs.nearest_seeds(
        memberships,
        make_dataframe(spark, "node long, label string", [(0, "b"), (6, "a")]),
    )
    assert_rows(
        result_df,
        "node label hops",
        list(zip(range(7), "bbbaaaa", [0, 1, 2, 3, 2, 1, 0])),
    )


def test_nearest_seeds_fully_traverses_long_chain(spark):
    chain = [(node, group) for node in range(29) for group in (node, node + 1)]
    memberships = make_dataframe(
        spark, "node long, group long", [*chain, (14, 70), (70, 70), (50, 50)]
    )
    seeds = make_dataframe(spark, "node long, label string", [(0, "b"), (28, "a")])
    expected = [
        (node, "b" if node < 14 else "a", min(node, 28 - node)) for node in range(29)
    ]
    result_df = graphs.nearest_seeds(memberships, seeds)
    assert_rows(result_df, "node label hops", [*expected, (70, "a", 15)])


def test_page_rank_converges_with_dangling_node(spark):
    edges = make_dataframe(
        spark,
        "source long, target long, weight long",
        [(1, 2, 3), (1, 3, 1), (2, 3, 2)],
    )
    ranks = dict(to_sorted_tuples(graphs.page_rank(edges)))
    contributions = {1: 0, 2: ranks[1] * 3 / 4, 3: ranks[1] / 4 + ranks[2]}
    for node, contribution in contributions.items():
        assert ranks[node] == pytest.approx(
            0.15 / 3 + 0.85 * (contribution + ranks[3] / 3), abs=1e-9
        )
