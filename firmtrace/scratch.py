"""Checkpointing of intermediate results to shared storage, so that they survive executor loss.

A result that is read several times, or that would grow a plan without bound, is written as Parquet
under the shared folder set by ``spark.checkpoint.dir``. Reading it back truncates the lineage, enables
column pruning downstream, and gives the planner accurate size statistics for choosing join strategies.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from firmtrace.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# A result whose inputs are each smaller than this many bytes is compacted into a few files. Disabled by default.
SMALL_INPUT_SETTING = "spark.firmtrace.smallInputBytes"
_INPUT_BYTES_PER_FILE = 2**22

_workspaces: dict[tuple[str, str], str] = {}
_workspaces_lock = threading.Lock()
_block_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def new_scratch_location(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the enclosing ``workspace`` block's folder, or else in the application workspace."""
    return f"{_get_current_workspace(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit, so that they do not accumulate in a long-running job."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    try:
        with _use_workspace(folder):
            yield
    finally:
        folder.remove()


@contextmanager
def _use_workspace(folder: TemporaryFolder) -> Iterator[None]:
    token = _block_workspace.set(folder.location)
    try:
        yield
    finally:
        _block_workspace.reset(token)


def _get_current_workspace(spark: SparkSession) -> str:
    return _block_workspace.get() or _get_application_workspace(spark)


def _get_application_workspace(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    parent = get_shared_folder(spark)
    with _workspaces_lock:
        if (app_id, parent) not in _workspaces:
            _workspaces[app_id, parent] = TemporaryFolder(spark, parent).location
        return _workspaces[app_id, parent]


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to Parquet and return a DataFrame with truncated lineage."""
    return _write(_compact_partitions(rows))


def _compact_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a small result to avoid one tiny file per shuffle partition, at the cost of a small shuffle."""
    if threshold_bytes := int(rows.sparkSession.conf.get(SMALL_INPUT_SETTING, "0")):
        leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
        max_input_bytes = max(
            int(leaves.apply(index).stats().sizeInBytes())
            for index in range(leaves.size())
        )
        if max_input_bytes < threshold_bytes:
            return rows.repartition(1 + max_input_bytes // _INPUT_BYTES_PER_FILE)
    return rows


def _write(rows: DataFrame) -> DataFrame:
    location = new_scratch_location(rows.sparkSession, "rows")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = _write(
        _compact_partitions(rows).observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized_df, observation.get


def counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and compute the row count in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, rows_written=count("*"))
    return materialized_df, metrics["rows_written"]


class IterationState:
    """The state of an iterative algorithm, held in ``rows``. Each checkpoint is deleted once the next is written."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._folder: TemporaryFolder | None = None

    def revise(self, rows: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Materialize ``rows`` as the new state and return the metrics computed in the same pass."""
        spark = rows.sparkSession
        previous_folder = self._folder
        self._folder = TemporaryFolder(spark, _get_current_workspace(spark))
        with _use_workspace(self._folder):
            self.rows, observed_metrics = materialize_with_metrics(rows, **metrics)
        if previous_folder:
            previous_folder.remove()
        return observed_metrics
