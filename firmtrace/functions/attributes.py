"""Change detection and classification expressions for entity attributes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    struct,
    substring,
    when,
)
from pyspark.sql.types import BooleanType, DataType, StringType

TrackedColumns = Mapping[str, DataType]


def normalize_for_comparison(value: Column, data_type: DataType) -> Column:
    """Normalize a value for change detection: a null string becomes '' and a null boolean becomes false.

    The register alternates between these representations even when nothing has changed.
    """
    if isinstance(data_type, StringType):
        return coalesce(value, lit(""))
    if isinstance(data_type, BooleanType):
        return coalesce(value, lit(False))
    return value


def change_signature(tracked_columns: TrackedColumns) -> Column:
    """Return a struct that is equal for two rows if and only if their normalized tracked columns match."""
    return _cached_change_signature(*tracked_columns.items())


@cache
def _cached_change_signature(*columns: tuple[str, DataType]) -> Column:
    """Build the signature struct. Cached because it takes hundreds of JVM calls and is used several times per batch."""
    return struct(
        *[
            normalize_for_comparison(col(name), data_type).alias(name)
            for name, data_type in columns
        ]
    )


def field_change_flags(
    old: Column, new: Column, tracked_columns: TrackedColumns
) -> dict[str, Column]:
    """Map each tracked field to a flag that is true if the field differs between the two structs."""
    return {
        name: ~normalize_for_comparison(old[name], data_type).eqNullSafe(
            normalize_for_comparison(new[name], data_type)
        )
        for name, data_type in tracked_columns.items()
    }


def division(industry_code: Column | str = "industry_code") -> Column:
    """Return the industry division (the first two characters of a code like 68.200), or '' if unknown."""
    return coalesce(substring(industry_code, 1, 2), lit(""))


def is_true(flag: Column | str) -> Column:
    """Return the flag, treating null as false."""
    return coalesce(flag, lit(False))


def solvency_status() -> Column:
    """Return 'bankrupt', 'liquidating' or 'active'. Bankruptcy takes precedence over liquidation."""
    return (
        when(col("bankrupt"), "bankrupt")
        .when(col("in_liquidation"), "liquidating")
        .otherwise("active")
    )


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    return array_remove(
        array(
            *[
                when(condition, label).otherwise("")
                for label, condition in conditions.items()
            ]
        ),
        "",
    )
