"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def pushdown_barrier(value: Column) -> Column:
    """Wrap a ``select`` or ``withColumn`` expression so that downstream filters do not re-evaluate it.

    Predicate pushdown moves a filter below a projection by inlining the projected expression. Spark cannot
    push it below a generator, and this generator yields exactly one row per input row.
    """
    return explode(array(value))
