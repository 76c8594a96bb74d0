"""Jobs that load landed pages and bulk extracts into the store and quarantine invalid records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from firmtrace.concurrency import run_concurrently
from firmtrace.operators.calls import parse_pages, filter_rejected
from firmtrace.operators.feed import page_notices
from firmtrace.operators.staging import (
    get_latest_loads,
    extract_listed_entities,
    detect_listing_drift,
)
from firmtrace.scratch import materialize_with_metrics
from firmtrace.sources.schemas import (
    BIGINT,
    FEED_PAGE_SCHEMA,
    INPUT_SCHEMAS,
    INT,
    LISTING_PAGE_SCHEMA,
    STRING,
    TIMESTAMP,
    TableSpec,
    layout,
)
from firmtrace.sources.store import Store, Table

log = logging.getLogger(__name__)

_UNREADABLE_PAGE_SCHEMA = layout(
    page_id=BIGINT, fetched_at=TIMESTAMP, status=INT, reason=STRING
)

UNREADABLE_FEED_PAGES = TableSpec(
    "unreadable_feed_pages", _UNREADABLE_PAGE_SCHEMA, key=("page_id",)
)
UNREADABLE_SEARCH_PAGES = TableSpec(
    "unreadable_search_pages", _UNREADABLE_PAGE_SCHEMA, key=("page_id",)
)
KEYLESS_LOADS = TableSpec(
    "keyless_loads", INPUT_SCHEMAS["entity_loads"], key=("load_id",)
)
PAGE_NOTICES = TableSpec(
    "page_notices",
    layout(
        page_id=BIGINT,
        position=INT,
        change_id=BIGINT,
        entity_id=STRING,
        changed_at=TIMESTAMP,
    ),
    key=("page_id", "position"),
)


def parse_and_quarantine_pages(
    pages: DataFrame, schema: StructType, quarantine_table: Table
) -> tuple[DataFrame, int]:
    """Parse pages once and quarantine the unreadable ones. Return the parsed pages and the unreadable count."""
    parsed, unreadable_count = _materialize_parsed_pages(pages, schema)
    _quarantine_unreadable_pages(parsed, unreadable_count, quarantine_table)
    return parsed, unreadable_count


def _materialize_parsed_pages(
    pages: DataFrame, schema: StructType
) -> tuple[DataFrame, int]:
    parsed, metrics = materialize_with_metrics(
        parse_pages(pages, schema), unreadable=count("reason")
    )
    return parsed, metrics["unreadable"]


def _quarantine_unreadable_pages(
    parsed: DataFrame, unreadable_count: int, table: Table
) -> None:
    if unreadable_count:
        table.upsert(filter_rejected(parsed))
        log.warning("%d pages went to %s", unreadable_count, table.spec.name)


class FeedPageLoad:
    """An uncommitted load of parsed feed pages. ``notices`` is the union of the stored and new notices.

    Pages whose notices are already stored are not parsed again.
    """

    def __init__(self, store: Store, pages: DataFrame):
        stored_notices = store.table(PAGE_NOTICES).read()
        new_pages = pages.join(
            stored_notices.filter(col("position") == 0), "page_id", "left_anti"
        )
        self._store = store
        self._parsed, self._unreadable_count = _materialize_parsed_pages(
            new_pages, FEED_PAGE_SCHEMA
        )
        self.notices = stored_notices.unionByName(page_notices(self._parsed))

    def commit(self) -> None:
        _quarantine_unreadable_pages(
            self._parsed,
            self._unreadable_count,
            self._store.table(UNREADABLE_FEED_PAGES),
        )
        self._store.table(PAGE_NOTICES).append(page_notices(self._parsed))


def load_feed_pages(store: Store, pages: DataFrame) -> DataFrame:
    """Append the notices from feed pages to the page notices table, and return that table."""
    FeedPageLoad(store, pages).commit()
    return store.table(PAGE_NOTICES).read()


def reconcile_with_listing(store: Store, search_pages: DataFrame) -> DataFrame:
    """Return the differences between staging and the register's listing.

    Entities on unreadable pages may be reported as unlisted.
    """
    pages, _ = parse_and_quarantine_pages(
        search_pages, LISTING_PAGE_SCHEMA, store.table(UNREADABLE_SEARCH_PAGES)
    )
    return detect_listing_drift(store.staging.read(), extract_listed_entities(pages))


def load_extract(store: Store, loads: DataFrame) -> None:
    """Upsert each entity's latest load into staging as a full row, and quarantine loads with a null key."""
    run_concurrently(
        store.spark,
        lambda: store.table(KEYLESS_LOADS).upsert(
            loads.filter(col("entity_id").isNull())
        ),
        lambda: store.staging.upsert(get_latest_loads(loads)),
    )
