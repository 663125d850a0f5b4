from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from brewtally.session import build_session
from tests.building import write_feeds
from tests.messy_feeds import generate_messy_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a Spark session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> Callable[[str], str]:
    """Return a function that maps a scale factor such as `sf0.01` to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def messy_rows() -> dict[str, list[dict]]:
    return generate_messy_feeds(seed=1)


@pytest.fixture(scope="session")
def messy(spark, messy_rows, tmp_path_factory) -> str:
    """Write small feeds with many data quality issues and return their directory."""
    return write_feeds(tmp_path_factory.mktemp("messy"), **messy_rows)


@pytest.fixture
def feeds(tmp_path_factory) -> Callable[..., str]:
    """Return a function that writes the given feed rows to a new temporary directory."""
    return lambda **rows: write_feeds(tmp_path_factory.mktemp("feeds"), **rows)


@pytest.fixture
def destination(tmp_path) -> str:
    return str(tmp_path / "published")
