"""Shared test helpers for building small tables and comparing results against DuckDB."""

from __future__ import annotations

import importlib
import importlib.util
import io
import math
import os
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmtrace.queries import catalog
from firmtrace.session import temporarily
from firmtrace.sources.schemas import INPUT_SCHEMAS
from firmtrace.sources.store import Table
from firmtrace.sources.tables import table_location


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def fail_before_write_to(table_name: str):
    """Return a context manager that makes commits to the named table raise ``Stopped`` before writing."""
    original_commit = Table._commit

    def commit_or_fail(table: Table, *args) -> None:
        if table.spec.name == table_name:
            raise Stopped
        original_commit(table, *args)

    return patch.object(Table, "_commit", commit_or_fail)


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def scans_of_writes(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that collects the FileScan lines from the physical plan of each Parquet write in the block."""
    scans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, location: str) -> None:
        plan = writer._df._jdf.queryExecution().sparkPlan().toString()
        scans.extend(line for line in plan.splitlines() if "FileScan" in line)
        original_write(writer, location)

    full_paths_conf = temporarily(spark, {"spark.sql.maxMetadataStringLength": "2000"})
    with full_paths_conf, patch.object(DataFrameWriter, "parquet", record_and_write):
        yield scans


def at(hours: float = 0, **later: float) -> datetime:
    """Return 2026-08-20 00:00 UTC offset by ``hours`` and any other ``timedelta`` arguments."""
    return datetime(2026, 8, 20, tzinfo=timezone.utc) + timedelta(hours=hours, **later)


def arrow_table(schema: StructType, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.fieldNames(), row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema_spec: str | StructType, rows: list
) -> DataFrame:
    """Build a small DataFrame. ``schema_spec`` is a StructType, a DDL string or an input table name."""
    schema = (
        schema_spec
        if isinstance(schema_spec, StructType)
        else INPUT_SCHEMAS.get(schema_spec) or StructType.fromDDL(schema_spec)
    )
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def collect_sorted(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first. Timestamps are timezone-aware."""
    if isinstance(table, DataFrame):
        table = table.select(*(columns or ["*"])).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [(value is not None, value) for value in row]

    return sorted(rows, key=sort_key)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        location = Path(table_location(data_dir, name))
        if location.exists():
            connection.read_parquet(
                str(location / "*.parquet" if location.is_dir() else location)
            ).create_view(name)
    return connection


def expected_sql() -> dict[str, str]:
    """Return the reference SQL by query name, for queries that have a SQL equivalent."""
    statements = {}
    for name, query in catalog().items():
        module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(module_name):
            statements[name] = getattr(
                importlib.import_module(module_name), name.upper(), None
            )
    return {name: sql for name, sql in statements.items() if sql}


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected)
    ):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(
        result_df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )
