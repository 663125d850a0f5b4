"""Test that the temperature exponent meets its target and sampling matches the source weights."""

import math
import random
from collections import Counter

import pytest

from brewtally.llm.mixing import (
    MixtureConfig,
    mix_sources,
    plan_mixture,
    solve_temperature,
)
from tests.building import make_dataframe, settings
from tests.comparing import assert_rows, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns, split_words

TOTALS = [9000, 700, 250, 50]


def corpus(spark, rows):
    return with_clashing_columns(
        make_dataframe(spark, "doc_id long, source string, text string", rows)
    )


def solve_mixture(spark, totals, **config):
    sources = make_dataframe(
        spark, "source_tokens long", [(total,) for total in totals]
    )
    exponent = solve_temperature(sources, MixtureConfig(**config)).exponent
    return exponent, [
        total**exponent / sum(n**exponent for n in totals) for total in totals
    ]


def test_exponent_achieves_target_entropy(spark):
    _, weights = solve_mixture(spark, TOTALS, target_entropy=0.8, max_epochs=1000)
    assert -sum(w * math.log(w, 4) for w in weights) == pytest.approx(0.8, abs=1e-6)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    _, weights = solve_mixture(
        spark, TOTALS, target_entropy=1, max_epochs=3, budget=0.5
    )
    assert 3 - 1e-4 < weights[-1] * 0.5 * sum(TOTALS) / TOTALS[-1] <= 3


@pytest.mark.parametrize("totals", [[], [5], [5, 5], [100, 101]])
def test_balanced_mixture_is_not_reweighted(spark, totals):
    assert solve_mixture(spark, totals)[0] == 1


def test_sampling_fills_each_quota_from_per_epoch_permutations(spark):
    rng = random.Random(1)
    sources = ["hot"] * 1500 + ["small"] * 100 + [None] * 60
    rows = [
        (doc_id, source, "w " * rng.randint(1, 20))
        for doc_id, source in enumerate(sources)
    ]
    config = MixtureConfig(target_entropy=0.7, block_tokens=100)
    plan = plan_mixture(corpus(spark, rows), config).toArrow()
    budget = sum(len(split_words(text)) for _, _, text in rows)
    for source, num_docs in Counter(sources).items():
        sampled = [row for row in plan.to_pylist() if row["source"] == source]
        sampled.sort(key=lambda row: row["token_offset"])
        end_offsets = [row["token_offset"] + row["n_tokens"] for row in sampled]
        assert [row["token_offset"] for row in sampled] == [0, *end_offsets[:-1]]
        assert abs(end_offsets[-1] - sampled[0]["weight"] * budget) <= 11
        epochs = [
            [row["doc_id"] for row in sampled if row["epoch"] == epoch]
            for epoch in range(4)
        ]
        *full_epochs, last_epoch = filter(None, epochs)
        assert all(
            len(set(ids)) == len(ids) == num_docs for ids in full_epochs
        ) and len(set(last_epoch)) == len(last_epoch)
        assert (
            len({tuple(ids[:20]) for ids in [*full_epochs, last_epoch]})
            == len(full_epochs) + 1
        )
        assert bool(full_epochs) == (source != "hot")
        positions = [row["position"] for row in sampled]
        assert positions == sorted(positions) and positions[-1] < 1
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert to_sorted_tuples(
            plan_mixture(corpus(spark, rows[::-1]), config)
        ) == to_sorted_tuples(plan)


def test_preserves_edge_case_and_duplicate_rows_with_words(spark):
    rows = [(doc_id, "a", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] * 2 + [
        (None, "a", "no id")
    ]
    expected = corpus(spark, [row for row in rows if split_words(row[2])])
    assert_rows(mix_sources(corpus(spark, rows)), "", to_sorted_tuples(expected))


def test_handles_empty_table_and_rejects_infeasible_config(spark):
    assert mix_sources(corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(budget=2, max_epochs=1)
