"""Base class and helpers for checkpointed streaming jobs that read file streams and write to stored tables.

Jobs never drop late rows, so they cannot use a watermark to bound a state store. State is kept in
stored tables instead, where it can grow to any size and each micro-batch touches only its own keys.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from firmtrace.functions.attributes import is_true
from firmtrace.operators.keyed import prefilter_by_keys
from firmtrace.scratch import workspace
from firmtrace.sources.schemas import INPUT_SCHEMAS
from firmtrace.sources.store import Store, Table
from firmtrace.sources.tables import table_location


class StreamJob(ABC):
    """Base class for a streaming job over the input tables named in ``inputs``.

    Spark reprocesses a micro-batch if the job stopped before committing it, so ``apply`` must be
    idempotent, even after a partial write.
    """

    name: ClassVar[str]
    inputs: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, store: Store):
        self.store = store

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self,
        input_dir: str,
        interval: timedelta | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start streaming the Parquet files under ``<input_dir>/<input>.parquet/``, resuming from the checkpoint.

        With a trigger ``interval`` the job runs until it is stopped; otherwise it processes the available
        files and terminates. ``max_files`` limits the number of files per input in each micro-batch.
        """
        options = {"recursiveFileLookup": True} | (
            {"maxFilesPerTrigger": max_files} if max_files else {}
        )
        streams = [
            self.store.spark.readStream.schema(INPUT_SCHEMAS[name])
            .options(**options)
            .parquet(table_location(input_dir, name))
            for name in self.inputs
        ]
        trigger = (
            {"processingTime": f"{interval.total_seconds()} seconds"}
            if interval
            else {"availableNow": True}
        )
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.location}/progress/{self.name}")
            .trigger(**trigger)
            .foreachBatch(self._apply_in_own_workspace)
            .start()
        )

    def catch_up(self, input_dir: str, max_files: int | None = None) -> None:
        """Process all files that have not been processed yet, then stop."""
        query = self.start(input_dir, max_files=max_files)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _apply_in_own_workspace(self, batch_df: DataFrame, batch_id: int) -> None:
        with workspace(self.store.spark):
            self.apply(batch_df, batch_id)


def filter_stale_rows(
    table: Table, df: DataFrame, row_count: int, order_cols: Sequence[str]
) -> DataFrame:
    """Drop rows of ``df`` for which ``table`` already holds a newer version, as ordered by ``order_cols``.

    ``df`` must be unique on the table's key. Upserting only the remaining rows makes the table
    independent of arrival order. ``row_count`` is an upper bound on the number of rows in ``df``.
    """
    key_cols = list(table.spec.key)
    version = struct(*order_cols)
    stored_df = prefilter_by_keys(table.read(), df.select(*key_cols), row_count).select(
        *key_cols, version.alias("_stored")
    )
    return (
        df.join(stored_df, key_cols, "left")
        .filter(~is_true(col("_stored") > version))
        .drop("_stored")
    )
