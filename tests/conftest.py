from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from firmtrace.operators.timeline import SLICE_ROWS_SETTING
from firmtrace.scratch import SHARED_FOLDER_SETTING
from firmtrace.session import build_session, temporarily
from firmtrace.sources.store import Store
from tests.odd_tables import EdgeCaseTableGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path_factory.mktemp("scratch")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), EdgeCaseTableGenerator(1).all())


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the timeline slice size so that even keys with few rows are treated as skewed."""
    with temporarily(spark, {SLICE_ROWS_SETTING: "3"}):
        yield
