"""Test approximate aggregations and ranks against exact values computed in pure Python."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from brewtally.plans.estimates.audiences import (
    approx_audience_overlap,
    find_similar_audiences,
)
from brewtally.plans.estimates.customers import (
    approx_frequent_customers,
    approx_unique_customers,
)
from brewtally.plans.networks.store_flow import store_flow_rank
from brewtally.policy import GUEST_CARD
from tests.building import make_dataframe
from tests.comparing import assert_rows, run_reference_sql, to_sorted_tuples


@pytest.fixture(params=["messy", "sf0.01"])
def source(request, messy, sample):
    return messy if request.param == "messy" else sample(request.param)


def non_null_reference_rows(table, source, *columns):
    return [
        row
        for row in to_sorted_tuples(run_reference_sql(table, source), *columns)
        if None not in row
    ]


def test_approx_unique_customers_is_within_tolerance(spark, source):
    customers = defaultdict(list)
    for ordered_at, store, customer in non_null_reference_rows(
        "order_table", source, "ordered_at", "store_code", "connected_id"
    ):
        for group_key in itertools.product(
            [ordered_at.date().replace(day=1), None], [store, None]
        ):
            customers[group_key].append(customer)
    estimates = approx_unique_customers(spark, source).toArrow()
    assert_rows(
        estimates,
        "month store_code order_count",
        [(*key, len(customer_ids)) for key, customer_ids in customers.items()],
    )
    for month, store, _, estimate in to_sorted_tuples(estimates):
        assert estimate == pytest.approx(
            len(set(customers[month, store])), rel=0.05, abs=2
        )


def test_approx_frequent_customers_is_within_tolerance(spark, source):
    orders = non_null_reference_rows(
        "order_table", source, "store_code", "connected_id"
    )
    counts = Counter(orders)
    totals = Counter(store for store, _ in orders)
    actual = {
        (store, customer): metrics
        for store, customer, *metrics in to_sorted_tuples(
            approx_frequent_customers(spark, source)
        )
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= actual.keys()
    for key, (estimate, total) in actual.items():
        assert total == totals[key[0]]
        assert abs(estimate - counts[key]) <= 0.005 * total <= counts[key]


def exact_similarities(contacts):
    audiences = defaultdict(set)
    for company, member in contacts:
        audiences[company].add(member)
    return {
        (a, b, len(audiences[a]), len(audiences[b])): len(audiences[a] & audiences[b])
        / len(audiences[a] | audiences[b])
        for a, b in itertools.combinations(sorted(audiences), 2)
    }


def test_audience_overlap_is_exact_within_sketch_capacity(spark, source):
    contacts = [
        (company, member)
        for table in ("current_bookings", "brochure_table")
        for company, member in non_null_reference_rows(
            table, source, "company", "member_id"
        )
        if member != 0
    ]
    expected = [
        (*pair, score)
        for pair, score in exact_similarities(contacts).items()
        if score >= 0.04
    ]
    assert_rows(approx_audience_overlap(spark, source), "", expected)


def test_similarity_is_within_tolerance_for_large_audiences_with_a_common_member(spark):
    rng = random.Random(4)
    sizes = [
        *(rng.randrange(1500, 16_000) for _ in range(20)),
        *(rng.randrange(1, 60) for _ in range(300)),
    ]
    contacts = [
        (f"c{i}", member)
        for i, size in enumerate(sizes)
        for member in [-1, *rng.sample(range(80_000), size)]
    ]
    exact = exact_similarities(contacts)
    pairs_df = find_similar_audiences(
        make_dataframe(spark, "company string, member_id long", contacts)
    )
    actual = {row[:4]: row[4] for row in to_sorted_tuples(pairs_df)}
    assert {pair for pair, score in exact.items() if score >= 0.06} <= actual.keys()
    for pair, estimate in actual.items():
        assert (
            exact[pair] >= 0.02
            and abs(estimate - exact[pair]) <= 0.02 + exact[pair] / 10
        )


def test_store_flow_rank_satisfies_pagerank_equation(spark, source):
    orders = sorted(
        non_null_reference_rows(
            "clean_orders", source, "connected_id", "ordered_at", "seq", "store_code"
        )
    )
    edges = [
        (a[3], b[3])
        for a, b in itertools.pairwise(orders)
        if a[0] == b[0] != GUEST_CARD and a[3] != b[3]
    ]
    out_degree = Counter(a for a, _ in edges)
    in_degree = Counter(b for _, b in edges)
    rank_table = store_flow_rank(spark, source).toArrow()
    assert_rows(
        rank_table,
        "store_code moves_in moves_out",
        [
            (store, in_degree[store], out_degree[store])
            for store in out_degree + in_degree
        ],
    )
    rank = dict(to_sorted_tuples(rank_table, "store_code", "flow_rank"))
    dangling_mass = sum(rank[store] for store in rank if not out_degree[store])
    for store in rank:
        inflow = sum(
            rank[a] / out_degree[a] for a, b in edges if b == store
        ) + dangling_mass / len(rank)
        assert rank[store] == pytest.approx(0.15 / len(rank) + 0.85 * inflow, abs=1e-10)
