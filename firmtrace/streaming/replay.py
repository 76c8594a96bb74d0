"""Replay stored tables through a streaming job in chunks, to backfill it or test checkpoint recovery."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when

from firmtrace.concurrency import run_concurrently
from firmtrace.scratch import new_scratch_location
from firmtrace.sources.files import Folder
from firmtrace.sources.tables import table_location
from firmtrace.streaming.job import StreamJob

# The column that defines arrival order for each table.
ARRIVAL_COLUMNS = {
    "change_feed": "received_at",
    "entity_responses": "response_id",
    "entity_loads": "load_id",
    "group_trees": "tree_id",
}

# A table sorted by arrival yields few files per chunk. Small row groups let many tasks read one file in parallel.
_ROW_GROUP_BYTES = 4 * 2**20


def replay(
    job: StreamJob,
    tables: Mapping[str, DataFrame],
    num_chunks: int = 3,
    arrival_col: Column | None = None,
) -> DataFrame:
    """Stream all rows of the input ``tables`` through ``job`` unmodified and return its result.

    Each table is split into chunks of roughly equal size by arrival order, or by the numeric ``arrival_col``
    if given. The job stops after each chunk and resumes from its checkpoint for the next.
    """
    spark = job.store.spark
    scratch_dir = Folder(spark, new_scratch_location(spark, "replay"))

    def write_chunks(name: str) -> None:
        sort_key = (
            col(ARRIVAL_COLUMNS[name]) if arrival_col is None else arrival_col
        ).cast("double")
        percentiles = [i / num_chunks for i in range(1, num_chunks + 1)]
        bounds = (
            tables[name]
            .select(percentile_approx(sort_key, percentiles, 100))
            .first()[0]
            or []
        )
        chunk_col = sum(
            (when(sort_key > bound, 1).otherwise(0) for bound in bounds[:-1]), lit(0)
        )
        writer = (
            tables[name]
            .withColumn("instalment", chunk_col)
            .write.partitionBy("instalment")
        )
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            f"{scratch_dir.location}/waiting/{name}"
        )
        Folder(spark, table_location(f"{scratch_dir.location}/inbox", name)).create()

    run_concurrently(spark, *[partial(write_chunks, name) for name in job.inputs])
    for chunk_id in range(num_chunks):
        for name in job.inputs:
            pending_path = f"waiting/{name}/instalment={chunk_id}"
            if scratch_dir.exists(pending_path):
                scratch_dir.move(
                    pending_path,
                    f"{table_location('inbox', name)}/instalment-{chunk_id}",
                )
        job.catch_up(f"{scratch_dir.location}/inbox")
    return job.result()
