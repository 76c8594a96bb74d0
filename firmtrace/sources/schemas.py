"""Schemas for the input tables, the register's JSON documents and the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
PERCENT = DecimalType(18, 2)
STRING = StringType()
TIMESTAMP = TimestampType()
ANY_JSON = VariantType()


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    return {column.name: column.dataType for column in schema}


ATTRIBUTES = {
    "name": STRING,
    "legal_form": STRING,
    "industry_code": STRING,
    "industry_desc": STRING,
    "address": STRING,
    "postal_code": STRING,
    "city": STRING,
    "municipality": STRING,
    "bankrupt": BOOLEAN,
    "in_liquidation": BOOLEAN,
    "registered_on": DATE,
}

# A change to any of these attributes creates a new SCD Type 2 version.
TRACKED_ATTRIBUTES = {
    name: data_type
    for name, data_type in ATTRIBUTES.items()
    if name not in ("industry_desc", "municipality", "registered_on")
}

DELETION_FIELDS = {"is_deleted": BOOLEAN, "deleted_on": DATE}
VALIDITY_FIELDS = {
    "valid_from": TIMESTAMP,
    "valid_to": TIMESTAMP,
    "is_current": BOOLEAN,
}
LANDED_CALL_FIELDS = {"fetched_at": TIMESTAMP, "status": INT, "body": STRING}

INPUT_SCHEMAS = {
    "change_feed": layout(
        change_id=BIGINT,
        source=STRING,
        entity_id=STRING,
        changed_at=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    "feed_pages": layout(page_id=BIGINT, **LANDED_CALL_FIELDS),
    "feed_cursors": layout(source=STRING, committed_at=TIMESTAMP, last_id=BIGINT),
    "entity_responses": layout(
        response_id=BIGINT, request_id=STRING, **LANDED_CALL_FIELDS
    ),
    "entity_loads": layout(
        load_id=BIGINT,
        batch_ts=TIMESTAMP,
        entity_id=STRING,
        **ATTRIBUTES,
        **DELETION_FIELDS,
    ),
    "entity_staging": layout(
        entity_id=STRING, **ATTRIBUTES, fetched_at=TIMESTAMP, **DELETION_FIELDS
    ),
    "legacy_staging": layout(entity_id=STRING, **ATTRIBUTES, fetched_at=TIMESTAMP),
    "entity_history": layout(
        version_id=BIGINT, entity_id=STRING, **TRACKED_ATTRIBUTES, **VALIDITY_FIELDS
    ),
    "search_pages": layout(page_id=BIGINT, **LANDED_CALL_FIELDS),
    "group_trees": layout(tree_id=BIGINT, request_id=STRING, **LANDED_CALL_FIELDS),
    "group_edges": layout(parent_id=STRING, child_id=STRING, basis=STRING),
}
LANDED_TABLES = [
    name for name, schema in INPUT_SCHEMAS.items() if "body" in schema.fieldNames()
]

# The JSON fields to parse, using the register's Norwegian field names. Flags are declared as
# ANY_JSON to distinguish the boolean true from the string "true".
FEED_NOTICE_SCHEMA = layout(
    oppdateringsid=STRING, organisasjonsnummer=STRING, dato=STRING
)
FEED_PAGE_SCHEMA = layout(
    _embedded=layout(oppdaterteEnheter=ArrayType(FEED_NOTICE_SCHEMA))
)
SEARCH_HIT_SCHEMA = layout(
    organisasjonsnummer=STRING,
    naeringskode1=layout(kode=STRING),
    konkurs=ANY_JSON,
    erIKonsern=ANY_JSON,
)
SEARCH_PAGE_SCHEMA = layout(_embedded=layout(enheter=ArrayType(SEARCH_HIT_SCHEMA)))
LISTING_HIT_SCHEMA = layout(
    organisasjonsnummer=ANY_JSON,
    navn=ANY_JSON,
    naeringskode1=layout(kode=ANY_JSON),
    konkurs=ANY_JSON,
)
LISTING_PAGE_SCHEMA = layout(_embedded=layout(enheter=ArrayType(LISTING_HIT_SCHEMA)))
ENTITY_DOCUMENT_SCHEMA = layout(
    organisasjonsnummer=STRING,
    navn=STRING,
    organisasjonsform=layout(kode=STRING),
    naeringskode1=layout(kode=STRING, beskrivelse=STRING),
    forretningsadresse=layout(
        adresse=ArrayType(STRING),
        postnummer=STRING,
        poststed=STRING,
        kommunenummer=STRING,
    ),
    konkurs=ANY_JSON,
    underAvvikling=ANY_JSON,
    registreringsdatoEnhetsregisteret=STRING,
    slettedato=STRING,
    respons_klasse=STRING,
)
TREE_NODE_FIELDS = {
    "parent_id": "parentOrganisasjonsnummer",
    "child_id": "organisasjonsnummer",
    "basis": "grunnlag",
}
TREE_CHILDREN_FIELD = "children"

# The value of respons_klasse in the document of a deleted entity.
DELETED_CLASS = "SlettetEnhet"

# Sentinel for a column that defaults to the load timestamp.
LOAD_TIME = object()


@dataclass(frozen=True)
class TableSpec:
    """A stored table's schema, its unique key, and the constraints and defaults that Parquet cannot enforce."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> tuple[str, ...]:
        return self.key + self.not_null


STAGING = TableSpec(
    "staging",
    INPUT_SCHEMAS["entity_staging"],
    key=("entity_id",),
    defaults={"fetched_at": LOAD_TIME, "is_deleted": False},
)
HISTORY = TableSpec(
    "history",
    INPUT_SCHEMAS["entity_history"],
    key=("version_id",),
    not_null=("entity_id", "valid_from", "is_current"),
    defaults={"is_current": True},
    partition_by=("is_current",),
)
EDGES = TableSpec("edges", INPUT_SCHEMAS["group_edges"], key=("parent_id", "child_id"))
CURSORS = TableSpec("cursors", INPUT_SCHEMAS["feed_cursors"], key=("source",))

CORE_TABLES = (STAGING, HISTORY, EDGES, CURSORS)

# Maps each core table to the input table that holds its initial data.
CORE_TABLE_INPUTS = {
    "staging": "entity_staging",
    "history": "entity_history",
    "edges": "group_edges",
    "cursors": "feed_cursors",
}
