"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerwatch.folders import Folder
from ledgerwatch.operators.lookup import BROADCAST_BYTES_SETTING
from ledgerwatch.operators.skew import SAMPLE_RATE_SETTING
from ledgerwatch.session import build_session, preferring
from tests.odd_bank import write_empty_dataset, write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "ledgerwatch tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Limit JIT optimisation so that short jobs finish sooner.
            "spark.driver.extraJavaOptions": f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
            f"-Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # Use a zone with daylight saving time to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the bank dataset at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def bank(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_bank(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd_bank"))


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory) -> str:
    return write_empty_dataset(tmp_path_factory.mktemp("empty_bank"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force the large-data code paths: sample every row for hot keys and disable broadcast joins."""
    settings = {
        SAMPLE_RATE_SETTING: "1.0",
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with preferring(spark, settings):
        yield
