"""Fixtures for the Spark session and source data directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from careloom import build_session
from tests.hospitals import SMALL_HOSPITAL, generate_messy_hospital, write_source

# Small tables are coalesced into one partition and always broadcast. These settings force the
# execution paths used for large tables, in a time zone with daylight saving.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Europe/Paris",
}


@contextmanager
def configured(spark, settings):
    """Temporarily apply Spark settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield spark
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("careloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spread_out(spark):
    with configured(spark, MULTI_PARTITION_CONF):
        yield spark


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("small"), **SMALL_HOSPITAL)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("messy"), **generate_messy_hospital(seed=0)
    )
