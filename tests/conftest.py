"""Fixtures for a shared Spark session, a per-test lake and the test dataset directories."""

from __future__ import annotations

import os

import pytest

from tarnhouse.session import SHARED_DIR_CONFIG_KEY, build_session
from tarnhouse.tables import Lake
from tests.odd_datasets import write_edge_case_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("tests", cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_DIR_CONFIG_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def without_adaptive_help(configure):
    """Disable auto-broadcast and AQE so that joins shuffle as they would on large tables, with no skew handling."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def datasets_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the datasets in sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(datasets_dir):
    return os.path.join(datasets_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(datasets_dir):
    return os.path.join(datasets_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """Return a directory containing the small datasets with edge-case rows added to each."""
    return write_edge_case_datasets(small_dir, tmp_path_factory.mktemp("odd"))
