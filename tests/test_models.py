"""Tests for model accuracy on holdout periods, data leakage and edge cases."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from brewtally.plans.models import (
    comment_topics,
    forecast,
    no_shows,
    recommendations,
    returns,
    segments,
)
from brewtally.plans.tables.clean import CleanTables
from brewtally.session import materialize
from tests.building import make_dataframe, response
from tests.comparing import assert_rows, run_reference_sql, to_sorted_tuples


@pytest.fixture(scope="module")
def large(sample):
    return sample("sf0.1")


@pytest.fixture(scope="module")
def messy_orders(spark, messy):
    return materialize(CleanTables(spark, messy).kpi_orders)


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_same_predictions(left, right, *columns):
    left, right = (
        {row[:-1]: row[-1] for row in to_sorted_tuples(df, *columns)}
        for df in (left, right)
    )
    assert left and left == pytest.approx(right, abs=1e-6)


def test_no_show_accuracy(spark, large):
    predictions = no_shows.no_show_prediction(spark, large).toPandas()
    assert (
        area_under_curve(predictions.no_show, predictions.no_show_probability) >= 0.65
    )
    assert predictions.no_show_probability.mean() == pytest.approx(
        predictions.no_show.mean(), abs=0.03
    )


def test_no_show_predictions_ignore_future_outcomes(spark, messy):
    bookings = materialize(CleanTables(spark, messy).bookings)
    is_holdout = col("start_at") >= no_shows.PREDICTION_START_DATE
    flipped_df = bookings.where(is_holdout).withColumns(
        {"no_show": col("attendance"), "attendance": col("no_show")}
    )
    predictions = [
        no_shows.predict_no_shows(df, no_shows.PREDICTION_START_DATE)
        for df in (bookings, flipped_df.union(bookings.where(~is_holdout)))
    ]
    assert_same_predictions(
        *predictions, "event_id", "member_id", "no_show_probability"
    )


def test_no_show_probability_is_constant_without_training_data(spark, messy):
    predictions = no_shows.no_show_prediction(
        spark, messy, predict_from=date(2000, 1, 1)
    )
    assert_rows(predictions.select("no_show_probability").distinct(), "", [(0.5,)])


def test_return_accuracy(spark, large):
    predictions = returns.customer_return_prediction(spark, large).toArrow()
    days_by_customer = defaultdict(set)
    for _, customer, day in to_sorted_tuples(run_reference_sql("customer_days", large)):
        days_by_customer[customer].add(day)
    expected = [
        (
            customer,
            len(prior_days),
            max(prior_days),
            int(any(day < date(2025, 11, 30) for day in visit_days - prior_days)),
        )
        for customer, visit_days in days_by_customer.items()
        if (prior_days := {day for day in visit_days if day < returns.CUTOFF_DATE})
    ]
    assert_rows(predictions, "connected_id visit_days last_visit returned", expected)
    predictions = predictions.to_pandas()
    assert (
        area_under_curve(predictions.returned, predictions.return_probability) >= 0.85
    )


def test_return_predictions_ignore_future_orders(messy_orders):
    past_orders = messy_orders.where(col("ordered_at") < returns.CUTOFF_DATE)
    predictions = [
        returns.predict_returns(df, returns.CUTOFF_DATE)
        for df in (messy_orders, past_orders)
    ]
    assert_same_predictions(*predictions, "connected_id", "return_probability")


def test_forecast_accuracy(spark, large):
    forecasts = forecast.store_visit_forecast(spark, large).toPandas()
    visitor_counts = Counter(
        to_sorted_tuples(
            run_reference_sql("customer_days", large), "store_code", "date"
        )
    )
    assert set(forecasts.groupby("store_code").date.nunique()) == {28}
    for row in forecasts.itertuples():
        assert row.visit_du == visitor_counts[row.store_code, row.date]
        prior_counts = [
            visitor_counts[row.store_code, date(2025, 10, day)] for day in range(4, 32)
        ]
        assert row.baseline_du == pytest.approx(np.mean(prior_counts))
    forecast_error, baseline_error = (
        (forecasts[column] - forecasts.visit_du).abs().sum()
        for column in ("forecast_du", "baseline_du")
    )
    assert forecasts.forecast_du.min() >= 0 and forecast_error <= 0.8 * baseline_error


@pytest.mark.parametrize(
    "start", [date(2024, 4, 2), date(2025, 9, 1), forecast.FORECAST_START_DATE]
)
def test_forecasts_ignore_future_orders(messy_orders, start):
    past_orders = messy_orders.where(col("ordered_at") < start)
    predictions = [
        forecast.forecast_visitors(df, start) for df in (messy_orders, past_orders)
    ]
    assert_same_predictions(*predictions, "date", "store_code", "forecast_du")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, sample, scale):
    customers = segments.customer_segments(spark, sample(scale)).toPandas()
    log_features = np.log1p(customers[list(segments.BEHAVIOUR_COLUMNS)].to_numpy())
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = customers.segment.to_numpy()
    assert set(labels) == set(range(5))
    distances = np.array(
        [((points - points[labels == label].mean(0)) ** 2).sum(1) for label in range(5)]
    )
    assert (distances.argmin(0) == labels).mean() >= 0.95
    assert distances[labels, np.arange(len(labels))].sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_segment_count_matches_distinct_profiles_up_to_limit(spark, kinds):
    visits = [0] * 500 + list(range(kinds))
    schema = "connected_id string, visit long, visit_since_april long, attendance long, cancel long"
    profiles = make_dataframe(
        spark, schema, [(f"U{i}", visit, None, 3, 0) for i, visit in enumerate(visits)]
    )
    assignments = set(
        to_sorted_tuples(segments.segment_customers(profiles), "visit", "segment")
    )
    assert len(assignments) == kinds and {label for _, label in assignments} == set(
        range(min(kinds, 5))
    )


def test_recommendations_outperform_popularity_baseline(spark, large):
    cutoff = datetime(2025, 9, 1)
    history = defaultdict(set)
    holdout = defaultdict(set)
    for table, time_col in [
        ("current_bookings", "start_at"),
        ("brochure_table", "requested_at"),
    ]:
        for member, company, timestamp in to_sorted_tuples(
            run_reference_sql(table, large), "member_id", "company", time_col
        ):
            if (
                member
                and company
                and timestamp
                and (timestamp < cutoff or table == "current_bookings")
            ):
                (history if timestamp < cutoff else holdout)[member].add(company)
    recommended = defaultdict(set)
    for member, _, company, _ in to_sorted_tuples(
        recommendations.company_recommendations(spark, large)
    ):
        recommended[member].add(company)
    assert all(len(recommended[member] - seen) == 5 for member, seen in history.items())

    member_counts = Counter(company for seen in history.values() for company in seen)
    ranked_companies = sorted(
        member_counts, key=lambda company: (-member_counts[company], company)
    )
    baseline = {
        member: set([name for name in ranked_companies if name not in seen][:5])
        for member, seen in history.items()
    }
    hits, baseline_hits = (
        sum(bool(top_k[member] & holdout[member]) for member in history)
        for top_k in (recommended, baseline)
    )
    assert hits > baseline_hits


def test_candidate_pruning_matches_exhaustive_scoring(spark):
    rng = random.Random(6)
    companies = [f"{group}{i}" for group in "abc" for i in range(15)]
    interactions = {
        (member, "abc"[member % 3] + str(int(15 * rng.random() ** 2)))
        for member in range(150)
        for _ in range(4)
    }
    interactions |= {
        *((-1, name) for name in companies),
        *((-2, name) for name in companies[2:]),
        (-3, "alone"),
    }
    history = make_dataframe(spark, "member_id long, company string", interactions)
    company_stats = {
        name: (member_count, cluster)
        for name, member_count, cluster in to_sorted_tuples(
            recommendations.cluster_companies(history)
        )
    }
    cluster_totals = Counter(company_stats[company][1] for _, company in interactions)
    member_cluster_counts = Counter(
        (member, company_stats[company][1]) for member, company in interactions
    )

    def score(member, company):
        member_count, cluster = company_stats[company]
        return member_cluster_counts[member, cluster] * (
            member_count / cluster_totals[cluster]
        ) + recommendations.PRIOR_CONTACTS * (member_count / len(interactions))

    expected = []
    for member in {member for member, _ in interactions}:
        top_k = sorted(
            (-score(member, name), name)
            for name in company_stats
            if (member, name) not in interactions
        )[:5]
        expected += [
            (member, rank, company, -neg_score)
            for rank, (neg_score, company) in enumerate(top_k, start=1)
        ]
    assert_rows(recommendations.recommend_companies(history), "", expected)


def test_topics_distinguish_stores_with_different_issues(spark, feeds):
    # The comments are synthetic test data.
    comments_by_store = {
        "北店": [
            "牛乳の在庫が足りないです。",
            "牛乳の納品が遅れました。",
            "在庫、納品",
        ],
        "南店": [
            "空調が故障しています。",
            "空調の修理をたのみました。",
            "故障した端末を修理しました。",
        ],
    }
    responses = [
        response(
            f"{store}{i}",
            "2025-09-02T09:00:00Z",
            f"09-01 {hour}:00",
            store=store,
            staff_number=str(i),
            own=comments[i % 3],
            ticked="客席",
        )
        for hour, (store, comments) in enumerate(comments_by_store.items())
        for i in range(60)
    ]
    weights = comment_topics.shift_comment_topics(
        spark, feeds(form_responses=responses), topics=2
    ).toPandas()
    assert weights.groupby("store_code").weight.sum().tolist() == pytest.approx([1, 1])
    dominant_topics = weights[weights.weight > 0.7].set_index("store_code")
    assert set(dominant_topics.comments) == {60}
    assert (
        "牛乳" in dominant_topics.top_terms[101]
        and "空調" in dominant_topics.top_terms[102]
    )
