"""Strict parsers and type checks for individual JSON values, such as booleans, dates and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    is_variant_null,
    lower,
    regexp_replace,
    schema_of_variant,
    substring_index,
    when,
)

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_MINUTE = r"T[0-9]{2}:[0-9]{2}"
_ISO_TIMESTAMP = (
    _ISO_DATE + _ISO_MINUTE + r"(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
)


def json_type(sql_type: Column) -> Column:
    """Map a variant's top-level SQL type to 'string', 'number', 'boolean', 'object', 'array' or 'null'."""
    return (
        when(sql_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), lower(sql_type))
        .when(sql_type.isNull() | (sql_type == "VOID"), "null")
        .otherwise("number")
    )


def top_level_type(value: Column) -> Column:
    """Return a variant's SQL type without nested types, such as 'ARRAY' or 'BIGINT'."""
    return substring_index(schema_of_variant(value), "<", 1)


def json_boolean(value: Column) -> Column:
    """Return a variant's value if it is a JSON boolean, otherwise null. "true" and 1 are not coerced."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def is_json_non_null(value: Column) -> Column:
    """Return whether a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if it is invalid."""
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset, returning null if it is invalid. Seconds are optional."""
    with_seconds = regexp_replace(text, f"{_ISO_MINUTE}(?!:)", "$0:00")
    return when(
        text.rlike(rf"\A{_ISO_TIMESTAMP}\z"), with_seconds.try_cast("timestamp")
    )
