"""Helpers for running small jobs concurrently, since each spends most of its time waiting."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

JOBS_AT_ONCE = 6


def run_all(
    names: Iterable[str], run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Run the jobs concurrently and return their completed futures, keyed by name.

    Returning futures defers each exception to the test that requests that job's result.
    """
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the distinct `name` parameters of selected tests that use the requesting fixture."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    return list(dict.fromkeys(test.callspec.params["name"] for test in tests))
