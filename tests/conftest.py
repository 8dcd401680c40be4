"""Shared test fixtures."""

from __future__ import annotations

import pytest

from repovitals.model import boosting
from repovitals.session import get_session
from tests.samples import GOLDEN, EDGE_CASE_TABLES
from tests.support import configured, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone far from UTC to expose time zone dependencies."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic plans on large data."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, spark_conf):
        yield


@pytest.fixture
def as_if_on_seven_cores(spark, monkeypatch):
    """Simulate a seven-core cluster when sizing model training."""
    monkeypatch.setattr(boosting, "is_local", lambda spark: False)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 7)


@pytest.fixture(scope="session")
def golden_folder(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("golden"), GOLDEN)


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)
