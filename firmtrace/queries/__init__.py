"""Built-in queries: each takes a session and a directory of input tables, and returns a DataFrame.

Queries never modify their input. A query that runs a write job uses a temporary store in the
application's scratch space, and returns what the job wrote. Each module has a companion ``*_sql`` module
with equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from firmtrace.queries import (
    entities,
    feed,
    groups,
    history,
    ingest,
    learning,
    ownership,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            feed,
            entities,
            history,
            groups,
            ownership,
            streams,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
