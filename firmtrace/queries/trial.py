"""Scratch stores that let a query run a write job without modifying its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmtrace.scratch import new_scratch_location
from firmtrace.sources.schemas import (
    CORE_TABLE_INPUTS,
    TableSpec,
    get_column_types,
    layout,
)
from firmtrace.sources.store import Store
from firmtrace.sources.tables import table_location


def create_scratch_store(
    spark: SparkSession, data_dir: str = "", *seed_tables: TableSpec
) -> Store:
    """Create a store in scratch space, initializing the core tables in ``seed_tables`` from ``data_dir``."""
    store = Store(spark, new_scratch_location(spark, "store"))
    for spec in seed_tables:
        store.table(spec).adopt(table_location(data_dir, CORE_TABLE_INPUTS[spec.name]))
    return store


def round_trip_table(df: DataFrame, table_name: str, *key_columns: str) -> DataFrame:
    """Write ``df`` to a table in a scratch store and read it back."""
    table = create_scratch_store(df.sparkSession).table(
        TableSpec(table_name, layout(**get_column_types(df.schema)), key_columns)
    )
    table.replace(df)
    return table.read()
