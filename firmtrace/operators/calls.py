"""Parse landed API responses, classify failures and explode paginated lists."""

from __future__ import annotations

import json
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    isnull,
    lit,
    make_valid_utf8,
    map_keys,
    posexplode,
    when,
)
from pyspark.sql.types import MapType, StringType, StructType

from firmtrace.functions.evaluation import pushdown_barrier
from firmtrace.functions.json_text import conform_to_type, read_object
from firmtrace.functions.times import utc_day

OK = 200
FIRST_ERROR = 400
NOT_FOUND = 404
GONE = 410
TOO_MANY_REQUESTS = 429

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}


def is_successful() -> Column:
    return col("status") < FIRST_ERROR


def with_document(calls: DataFrame, schema: StructType | MapType) -> DataFrame:
    """Replace ``body`` with the parsed ``document``.

    ``document`` is null unless the call succeeded and the body is exactly one well-formed JSON object. Unknown
    fields are ignored. A field or array element that does not match the schema becomes null without affecting
    the rest of the document.
    """
    # Spark's parser ignores anything after the first value. To detect trailing content, wrap the body in a map
    # between two random keys. They parse as the only two keys if and only if the body is one complete value.
    start_key = uuid.uuid4().hex
    end_key = uuid.uuid4().hex
    wrapped_body = when(
        is_successful(),
        concat(
            lit(f'{{"sealed":{{"{start_key}":'), "body", lit(f',"{end_key}":null}}}}')
        ),
    )
    envelope_schema = (
        StructType()
        .add("sealed", MapType(StringType(), schema))
        .add("mismatch", StringType())
    )
    parsed_df = calls.withColumn(
        "parsed",
        pushdown_barrier(
            from_json(wrapped_body, envelope_schema, _STRICT_JSON_OPTIONS)
        ),
    )

    is_parsed = isnull("parsed.mismatch") & (
        map_keys("parsed.sealed") == lit([start_key, end_key])
    )
    unparsed_body = when(
        ~is_parsed.eqNullSafe(True) & is_successful(), make_valid_utf8("body")
    )
    unwrapped_df = parsed_df.withColumns(
        {
            "parsed": when(is_parsed, col("parsed.sealed")[start_key]),
            "body": unparsed_body,
        }
    )
    document = coalesce(
        "parsed", from_json(_conform_json_to_schema(schema, col("body")), schema)
    )
    return unwrapped_df.withColumn("document", pushdown_barrier(document)).drop(
        "body", "parsed"
    )


def _conform_json_to_schema(schema: StructType | MapType, body: Column) -> Column:
    """Rewrite a well-formed JSON object to match ``schema``, or return null for any other body.

    Spark's parser treats type mismatches, deep nesting and long numbers the same as syntax errors. Only
    the few bodies it rejects are passed to this fallback parser, which can distinguish these cases.
    """

    def conform_batch(bodies: pa.Array) -> pa.Array:
        encoded_bodies = bodies.dictionary_encode()
        documents = map(read_object, encoded_bodies.dictionary.to_pylist())
        json_strings = [
            None if document is None else json.dumps(conform_to_type(document, schema))
            for document in documents
        ]
        return pa.array(json_strings, pa.string()).take(encoded_bodies.indices)

    return arrow_udf(conform_batch, StringType())(body)


def parse_pages(pages: DataFrame, schema: StructType) -> DataFrame:
    """Replace each page's ``body`` with its ``items`` and a rejection ``reason`` if it cannot be parsed.

    ``schema`` defines an envelope containing a single array. The reason is 'http' or 'malformed'. A page whose
    envelope or array is missing, null or empty is valid and has no items.
    """
    (envelope_field,) = schema.fields
    (items_field,) = envelope_field.dataType.fields
    document = col("document")
    columns = {
        "items": document[envelope_field.name][items_field.name],
        "reason": when(~is_successful(), "http").when(document.isNull(), "malformed"),
    }
    return with_document(pages, schema).withColumns(columns).drop("document")


def explode_page_items(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per array element with ``page_id``, zero-based ``position`` and ``item``."""
    return parsed_pages.select("page_id", posexplode("items").alias("position", "item"))


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed pages, trees or responses that have a rejection ``reason``."""
    return parsed_df.filter(col("reason").isNotNull())


def count_daily_outcomes(calls: DataFrame) -> DataFrame:
    """Count calls by outcome for each UTC day. The five outcome counts sum to ``calls``."""
    status = col("status")
    placeholder_schema = StructType().add("unused", StringType())
    outcomes = {
        "readable": col("document").isNotNull(),
        "malformed": is_successful() & col("document").isNull(),
        "absent": status.isin(NOT_FOUND, GONE),
        "throttled": status == TOO_MANY_REQUESTS,
        "failed": ~is_successful() & ~status.isin(NOT_FOUND, GONE, TOO_MANY_REQUESTS),
    }
    return (
        with_document(calls, placeholder_schema)
        .groupBy(utc_day("fetched_at").alias("day"))
        .agg(
            count("*").alias("calls"),
            *[count_if(condition).alias(name) for name, condition in outcomes.items()],
        )
    )
