"""Shared fixtures for the Spark session and test data snapshots."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from basketry.session import GROUP_LIMIT_SETTING, build_session
from basketry.sources.scratch import CHECKPOINT_SETTING
from basketry.sources.warehouse import Warehouse, create_scratch_warehouse
from tests.snapshots import generate_dirty_tables, write_snapshot

pytest.register_assert_rewrite("tests.comparing")

# Exercise large-scale code paths on small data: disable broadcast joins and trigger skew handling.
LARGE_SCALE_SETTINGS = {
    GROUP_LIMIT_SETTING: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        # Tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouses")),
        "spark.ui.enabled": "false",
        # Metrics are read from the job and stage history, so concurrent jobs must not evict it.
        "spark.ui.retainedJobs": "20000",
        "spark.ui.retainedStages": "100000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for one test and restore them on teardown."""
    original_settings = {}

    def set_conf(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(configure: Callable[[str, object], None]) -> None:
    for name, value in LARGE_SCALE_SETTINGS.items():
        configure(name, value)


@pytest.fixture(scope="session")
def huge_session(spark: SparkSession) -> SparkSession:
    """Return a separate session configured to use the large-scale code paths."""
    session = spark.newSession()
    for name, value in LARGE_SCALE_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return create_scratch_warehouse(spark)


def get_snapshot_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder with the snapshot {name}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return get_snapshot_path("sf0.001")


@pytest.fixture(scope="session")
def larger_shop() -> str:
    return get_snapshot_path("sf0.01")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("messy"), **generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))
