"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from auditlens.session import build_session, setting
from tests import awkward_data


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # A half-hour offset with DST exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:

        def apply_settings(settings: dict) -> None:
            for key, value in settings.items():
                stack.enter_context(setting(spark, key, str(value)))

        yield apply_settings


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a realistic dataset of about 20,000 events."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a realistic dataset of about 200,000 events."""
    return _get_test_data_dir("sf0.1")


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the data folder {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset with ties, boundary values, skewed keys and malformed records, and return its path."""
    return awkward_data.write(
        tmp_path_factory.mktemp("awkward"), awkward_data.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset of empty tables and return its path."""
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {})
