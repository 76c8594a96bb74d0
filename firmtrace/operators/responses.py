"""Validate the register's entity lookup responses and flatten them into staging rows."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    max_by,
    size,
    struct,
    when,
)
from pyspark.sql.types import MapType

from firmtrace.functions.documents import (
    is_json_non_null,
    parse_iso_date,
    json_boolean,
    json_string,
    json_type,
    top_level_type,
)
from firmtrace.functions.evaluation import pushdown_barrier
from firmtrace.operators.calls import GONE, NOT_FOUND, OK, is_successful, with_document
from firmtrace.operators.keyed import keep_last
from firmtrace.operators.timeline import LAST_NON_NULL, Timeline, earlier, lag_scan
from firmtrace.scratch import counted
from firmtrace.sources.schemas import (
    ANY_JSON,
    DELETED_CLASS,
    ENTITY_DOCUMENT_SCHEMA,
    STAGING,
    STRING,
    layout,
)

LOAD = "load"
TOMBSTONE = "tombstone"
SKIP = "skip"
FAIL = "fail"

# Sort columns that order an entity's responses from oldest to latest.
RESPONSE_ORDER = ("fetched_at", "response_id")


def is_answer() -> Column:
    """Return whether the response status is definitive: OK, Not Found or Gone."""
    return col("status").isin(OK, NOT_FOUND, GONE)


def yields_staging_row() -> Column:
    return col("route").isin(LOAD, TOMBSTONE)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's ``body`` with its ``route``, failure ``reason`` and staging columns.

    Status 410 is routed to 'tombstone' and produces a deleted row containing only the requested key.
    404 is routed to 'skip'. Any other response is routed to 'load', or to 'fail' if it has a failure reason:
    'no_response' (null status), 'http', 'malformed', 'no_key', 'bad_date' or 'bad_flag'. A loaded row
    takes its key from the body, not from the request. ``signal`` records how a deletion was reported.
    """
    columns, reason, route = _parsing_expressions()
    flattened = with_document(responses, ENTITY_DOCUMENT_SCHEMA).withColumns(columns)
    validated = flattened.withColumn("reason", pushdown_barrier(reason)).drop(
        "document"
    )
    return validated.withColumns({"route": route, "is_deleted": isnotnull("signal")})


@cache
def _parsing_expressions() -> tuple[dict[str, Column], Column, Column]:
    """Build the staging columns, failure reason and route for a ``document``. Cached for reuse across batches."""
    document = col("document")
    status = col("status")
    address = document["forretningsadresse"]
    industry = document["naeringskode1"]
    dates = {
        "registered_on": document["registreringsdatoEnhetsregisteret"],
        "deleted_on": document["slettedato"],
    }
    flags = {
        "bankrupt": document["konkurs"],
        "in_liquidation": document["underAvvikling"],
    }
    has_deleted_class = document["respons_klasse"] == DELETED_CLASS
    has_deletion_date = dates["deleted_on"].isNotNull()

    columns = {
        "entity_id": when(status == GONE, col("request_id")).otherwise(
            document["organisasjonsnummer"]
        ),
        "name": document["navn"],
        "legal_form": document["organisasjonsform"]["kode"],
        "industry_code": industry["kode"],
        "industry_desc": industry["beskrivelse"],
        "address": when(document.isNotNull(), concat_ws(", ", address["adresse"])),
        "postal_code": address["postnummer"],
        "city": address["poststed"],
        "municipality": address["kommunenummer"],
        **{name: json_boolean(value) for name, value in flags.items()},
        **{name: parse_iso_date(text) for name, text in dates.items()},
        "signal": when(status == GONE, "gone")
        .when(has_deleted_class & has_deletion_date, "both")
        .when(has_deleted_class, "class")
        .when(has_deletion_date, "date"),
    }

    has_invalid_date = greatest(
        *[text.isNotNull() & isnull(name) for name, text in dates.items()]
    )
    has_invalid_flag = greatest(
        *[is_json_non_null(value) & isnull(name) for name, value in flags.items()]
    )
    reason = (
        when(status.isNull(), "no_response")
        .when(status.isin(GONE, NOT_FOUND), None)
        .when(~is_successful(), "http")
        .when(document.isNull(), "malformed")
        .when(isnull("entity_id"), "no_key")
        .when(has_invalid_date, "bad_date")
        .when(has_invalid_flag, "bad_flag")
    )
    route = (
        when(isnotnull("reason"), FAIL)
        .when(status == GONE, TOMBSTONE)
        .when(status == NOT_FOUND, SKIP)
        .otherwise(LOAD)
    )
    return columns, reason, route


def staging_rows(parsed_responses: DataFrame) -> DataFrame:
    """Select ``response_id`` and the staging columns for loaded rows and tombstones."""
    return parsed_responses.filter(yields_staging_row()).select(
        "response_id", *STAGING.columns
    )


def find_deletions(responses: DataFrame) -> DataFrame:
    """Find entities whose latest row is deleted, with the deletion signal, start time and last active name."""
    rows = parse_responses(responses).filter(yields_staging_row())
    rows, row_count = counted(
        rows.select(
            "entity_id", *RESPONSE_ORDER, "name", "is_deleted", "deleted_on", "signal"
        )
    )
    scanned = Timeline(rows, "entity_id", RESPONSE_ORDER, row_count).scan(
        rows,
        was_deleted=lag_scan("is_deleted"),
        last_live=earlier(LAST_NON_NULL, when(~col("is_deleted"), struct("name"))),
    )
    is_newly_deleted = col("is_deleted") & ~col("was_deleted").eqNullSafe(True)
    latest = max_by(
        struct("signal", "deleted_on", "last_live"), struct(*RESPONSE_ORDER)
    )
    entities = scanned.groupBy("entity_id").agg(
        latest.alias("last"),
        F.max(when(is_newly_deleted, col("fetched_at"))).alias("deleted_since"),
    )
    return entities.filter(col("last.signal").isNotNull()).select(
        "entity_id",
        "last.signal",
        "last.deleted_on",
        "deleted_since",
        col("last.last_live.name").alias("last_live_name"),
    )


def find_tombstoned_entities(responses: DataFrame) -> DataFrame:
    """Find entities whose latest row is a tombstone, with its fetch time as ``gone_at``."""
    rows = (
        parse_responses(responses)
        .filter(yields_staging_row())
        .select("entity_id", *RESPONSE_ORDER, "route")
    )
    tombstones = keep_last(rows, ["entity_id"], RESPONSE_ORDER).filter(
        col("route") == TOMBSTONE
    )
    return tombstones.select("entity_id", col("fetched_at").alias("gone_at"))


def with_resolved_entity_id(responses: DataFrame) -> DataFrame:
    """Replace ``status`` and ``body`` with ``entity_id``: the body's key if it is a string, else ``request_id``."""
    documents = with_document(
        responses.withColumn("status", lit(OK)), layout(organisasjonsnummer=ANY_JSON)
    )
    entity_id = coalesce(json_string(col("document.organisasjonsnummer")), "request_id")
    return documents.withColumn("entity_id", entity_id).drop("status", "document")


def find_redirects(responses: DataFrame) -> DataFrame:
    """Find requested keys whose latest valid document describes another entity, with occurrence counts.

    Loading such a document updates the other entity, so the requested key's own row silently goes stale.
    """
    loads = parse_responses(responses).filter(col("route") == LOAD)
    pair_stats = loads.groupBy("request_id", "entity_id").agg(
        count("*").alias("responses"),
        F.min("fetched_at").alias("first_seen"),
        F.max(struct(*RESPONSE_ORDER)).alias("newest"),
    )
    redirects = keep_last(pair_stats, ["request_id"], ["newest"]).filter(
        col("request_id") != col("entity_id")
    )
    return redirects.withColumn("last_seen", col("newest.fetched_at")).drop("newest")


def profile_fields(responses: DataFrame) -> DataFrame:
    """Return the document count and first and last seen times for each top-level field and JSON type."""
    documents = with_document(
        responses.filter(col("status") == OK), MapType(STRING, ANY_JSON)
    )
    field_names = map_keys("document")
    # If a document has duplicate field names, keep the last value.
    deduplicated_entries = F.filter(
        map_entries("document"),
        lambda entry, index: ~array_contains(
            F.slice(field_names, index + 2, size(field_names)), entry["key"]
        ),
    )
    has_unique_names = size(array_distinct(field_names)) == size(field_names)
    fields = when(has_unique_names, col("document")).otherwise(
        map_from_entries(deduplicated_entries)
    )
    return (
        documents.select("fetched_at", explode(fields))
        .groupBy(
            col("key").alias("field"), top_level_type(col("value")).alias("sql_type")
        )
        .agg(
            count("*").alias("count"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
        .groupBy("field", json_type(col("sql_type")).alias("json_type"))
        .agg(
            F.sum("count").alias("documents"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
