"""Store setup: create tables, import existing data and migrate old schemas.

Every function here is idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from firmtrace.concurrency import run_concurrently
from firmtrace.operators.keyed import (
    check_constraints,
    conform_to_spec,
    default_value,
    union_all,
)
from firmtrace.sources.schemas import CORE_TABLES, TableSpec
from firmtrace.sources.store import Store, Table

log = logging.getLogger(__name__)


def create_tables(
    store: Store,
    load_time: datetime,
    imports: Mapping[str, DataFrame] | None = None,
    specs: Sequence[TableSpec] = CORE_TABLES,
) -> list[str]:
    """Create any missing tables, and return their names.

    A new table is seeded from the ``imports`` entry with its name, or else created empty. All imports are
    validated before the first write, so an invalid import leaves the store unchanged.
    """
    seed_data = imports or {}
    missing_tables = [table for table in map(store.table, specs) if not table.exists()]

    def prepare_initial_rows(table: Table) -> DataFrame:
        if table.spec.name not in seed_data:
            return table.read()
        df = conform_to_spec(seed_data[table.spec.name], table.spec, load_time)
        check_constraints(df, table.spec)
        return df

    initial_dfs = run_concurrently(
        store.spark, *[partial(prepare_initial_rows, table) for table in missing_tables]
    )
    run_concurrently(
        store.spark,
        *[partial(table.replace, df) for table, df in zip(missing_tables, initial_dfs)],
    )
    created = [table.spec.name for table in missing_tables]
    log.info("created tables: %s", ", ".join(created) or "none")
    return created


def add_missing_columns(table: Table, load_time: datetime) -> list[str]:
    """Migrate a table to its current schema, and return the columns that were added.

    Existing rows keep their values and get the declared default in each added column.
    """
    missing = table.missing_columns()
    if missing:
        table.add_columns(
            {column: default_value(table.spec, column, load_time) for column in missing}
        )
        log.info("added to table %s: %s", table.spec.name, ", ".join(missing))
    return missing


def describe_tables(
    store: Store, specs: Sequence[TableSpec] = CORE_TABLES
) -> DataFrame:
    """Return one row per stored table and column, with its data type, constraints and null count."""

    def profile_columns(spec: TableSpec) -> DataFrame:
        df = store.table(spec).read()
        column_stats = [
            struct(
                lit(spec.name).alias("table_name"),
                lit(column.name).alias("column_name"),
                lit(position).alias("position"),
                lit(column.dataType.simpleString()).alias("data_type"),
                count("*").alias("row_count"),
                (count("*") - count(column.name)).alias("null_count"),
                lit(column.name in spec.key).alias("is_key"),
                lit(column.name in spec.required).alias("required"),
            )
            for position, column in enumerate(df.schema, start=1)
        ]
        return df.agg(array(*column_stats).alias("facts")).select(inline("facts"))

    return union_all(map(profile_columns, specs))
