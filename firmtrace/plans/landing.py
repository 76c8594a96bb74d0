"""Landing job: store raw responses from the register API so that downstream jobs have replayable input.

Responses, including failures, are appended to the tables ``feed_pages``, ``entity_responses``,
``search_pages`` and ``group_trees`` in a landing folder. That folder is the data folder for batch jobs
and the input directory for streaming jobs.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    struct,
    url_encode,
    when,
    zeroifnull,
)

from firmtrace.functions.documents import json_boolean
from firmtrace.operators.calls import parse_pages, with_document
from firmtrace.operators.feed import page_notices, pending_deliveries
from firmtrace.operators.keyed import union_all
from firmtrace.operators.seeds import filter_solvent_hits
from firmtrace.operators.timeline import (
    Timeline,
    lead_scan,
    position,
    with_global_row_number,
)
from firmtrace.scratch import counted, materialize, materialize_with_metrics
from firmtrace.sources import api as paths
from firmtrace.sources.api import RegisterApi
from firmtrace.sources.schemas import (
    ANY_JSON,
    FEED_PAGE_SCHEMA,
    INPUT_SCHEMAS,
    SEARCH_PAGE_SCHEMA,
    layout,
)
from firmtrace.sources.tables import has_table, read_table, table_location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingJob:
    """Fetches from ``api`` and appends the responses to the tables in ``folder``."""

    api: RegisterApi
    folder: str

    def catch_up(
        self,
        feed: DataFrame,
        cursors: DataFrame,
        source: str | None,
        start: datetime,
        page_size: int,
    ) -> DataFrame:
        """Land pending feed pages, the changed entities, and the trees of those that belong to a group.

        If ``source`` is None, every source in ``feed`` or ``cursors`` is landed. Returns the number of
        ``calls`` and their ``body_bytes`` per table and status.
        """
        pending = pending_deliveries(feed, cursors, start)
        if source is None:
            sources = feed.select("source").union(cursors.select("source")).distinct()
        else:
            sources = feed.sparkSession.range(1).select(lit(source).alias("source"))
            pending = pending.filter(col("source") == source)
        pages = self.feed_pages(
            pending, sources.join(cursors, "source", "left"), start, page_size
        )
        notices = page_notices(parse_pages(pages, FEED_PAGE_SCHEMA))
        entities = self.entities(
            pending.select("entity_id").union(notices.select("entity_id"))
        )
        documents = with_document(entities, layout(erIKonsern=ANY_JSON))
        group_members = documents.filter(json_boolean(col("document.erIKonsern")))
        trees = self.trees(group_members.select(col("request_id").alias("entity_id")))
        return _summarize_calls(
            feed_pages=pages, entity_responses=entities, group_trees=trees
        )

    def search_groups(
        self,
        spark: SparkSession,
        industry: str,
        page_size: int,
        limit: int | None = None,
    ) -> DataFrame:
        """Land the search pages for an industry's solvent entities and the trees of its group members.

        Pages are fetched in batches of doubling size until a page is not full, a whole batch is unreadable,
        or ``limit`` pages have been fetched. Returns the same counts as ``catch_up``.
        """
        url = self.api.url(
            paths.SEARCH_ENDPOINT, url_encode(lit(industry)), lit(page_size), col("id")
        )
        batches, group_members, page_count = [], [], 0
        while page_count != limit:
            first_page = page_count
            page_count = min(2 * page_count + 1, limit or math.inf)
            batches.append(
                self._land(
                    "search_pages",
                    spark.range(first_page, page_count).withColumn("url", url),
                    "id",
                )
            )
            hit_count = when(isnull("reason"), zeroifnull(array_size("items")))
            parsed, metrics = materialize_with_metrics(
                parse_pages(batches[-1], SEARCH_PAGE_SCHEMA),
                fewest_hits=F.min(hit_count),
            )
            group_members.append(
                filter_solvent_hits(parsed, industry).filter("in_group")
            )
            if metrics["fewest_hits"] is None:
                log.warning(
                    "the search ends at page %d, because no page of the last wave was readable",
                    page_count,
                )
            if (metrics["fewest_hits"] or 0) < page_size:
                break
        return _summarize_calls(
            search_pages=union_all(batches),
            group_trees=self.trees(union_all(group_members)),
        )

    def feed_pages(
        self, pending: DataFrame, cursors: DataFrame, start: datetime, page_size: int
    ) -> DataFrame:
        """Land all remaining feed pages for each ``source`` in ``cursors``, from ``last_id`` or else from ``start``.

        Cursor pagination alone would be sequential, so the first batch derives its page boundaries from the
        notices already delivered. Further batches are fetched while a source's last page is full.
        """
        change_ids, id_count = counted(pending.select("source", "change_id").distinct())
        numbered_ids = Timeline(change_ids, "source", ["change_id"], id_count).scan(
            change_ids, n=position(), next=lead_scan("change_id")
        )
        page_ends = numbered_ids.filter(
            (col("n") % page_size == 0) | isnull("next")
        ).select("source", "change_id")
        requests = cursors.select("source", col("last_id").alias("after_id")).union(
            page_ends
        )

        start_iso = (
            start.astimezone(timezone.utc)
            .isoformat(timespec="milliseconds")
            .replace("+00:00", "Z")
        )
        feed_name = url_encode("source")
        after_id = col("after_id")
        from_time_url = self.api.url(
            paths.FEED_FROM_TIME_ENDPOINT, feed_name, lit(page_size), lit(start_iso)
        )
        from_id_url = self.api.url(
            paths.FEED_FROM_ID_ENDPOINT, feed_name, lit(page_size), after_id + 1
        )
        url = when(after_id.isNull(), from_time_url).otherwise(from_id_url)

        last_page_id = self._last_id(pending.sparkSession, "feed_pages")
        has_more = True
        while has_more:
            pages = self._land(
                "feed_pages", requests.withColumn("url", url), "source", "after_id"
            )
            requests, has_more = counted(
                _plan_next_page_requests(
                    parse_pages(pages, FEED_PAGE_SCHEMA), page_size
                )
            )
        return read_table(pending.sparkSession, self.folder, "feed_pages").filter(
            col("page_id") > last_page_id
        )

    def entities(self, keys: DataFrame) -> DataFrame:
        """Land one lookup per distinct ``entity_id``."""
        return self._look_up("entity_responses", paths.ENTITY_ENDPOINT, keys)

    def trees(self, keys: DataFrame) -> DataFrame:
        """Land one group tree per distinct ``entity_id``."""
        return self._look_up("group_trees", paths.GROUP_TREE_ENDPOINT, keys)

    def _look_up(self, table_name: str, endpoint: str, keys: DataFrame) -> DataFrame:
        requests = keys.select(col("entity_id").alias("request_id")).dropna().distinct()
        url = self.api.url(endpoint, url_encode("request_id"))
        return self._land(table_name, requests.withColumn("url", url), "request_id")

    def _land(self, table_name: str, requests: DataFrame, *order_by: str) -> DataFrame:
        """Assign sequential ids after the table's last id, fetch each request once, and append the responses."""
        columns = INPUT_SCHEMAS[table_name].fieldNames()
        last_id = self._last_id(requests.sparkSession, table_name)
        planned_requests, call_count = counted(requests)
        responses = materialize(
            self.api.fetch(
                with_global_row_number(
                    planned_requests, call_count, order_by, columns[0], after=last_id
                )
            )
        )
        responses.select(*columns).write.mode("append").parquet(
            table_location(self.folder, table_name)
        )
        log.info("landed %d calls in %s", call_count, table_name)
        return responses

    def _last_id(self, spark: SparkSession, table_name: str) -> int:
        if not has_table(spark, self.folder, table_name):
            return 0
        landed = read_table(spark, self.folder, table_name)
        return landed.agg(zeroifnull(F.max(landed.columns[0]))).first()[0]


def _plan_next_page_requests(parsed_pages: DataFrame, page_size: int) -> DataFrame:
    """Return the ``source`` and ``after_id`` of the next pages to fetch, for sources whose last page was full.

    A full page spans at least ``page_size`` ids, so requests spaced that far apart miss none. Pages overlap where
    ids have gaps, so a batch is limited to twice the pages that the previous batch's distinct notices would fill.
    """
    parsed = materialize(parsed_pages)
    notices = page_notices(parsed).join(parsed.select("page_id", "source"), "page_id")
    progress = notices.groupBy("source").agg(
        F.max("change_id").alias("newest"), count_distinct("change_id").alias("n")
    )
    page = struct("after_id", array_size("items").alias("n"))
    last_pages = parsed.groupBy("source").agg(F.max(page).alias("last"))
    has_more = (col("last.n") >= page_size) & coalesce(
        col("newest") > col("last.after_id"), isnotnull("newest")
    )
    offsets = sequence(
        lit(0), greatest(2 * col("n") - page_size, lit(0)), lit(page_size)
    )
    requests = (
        progress.join(last_pages, "source")
        .filter(has_more)
        .withColumn("offset", explode(offsets))
    )
    return requests.select("source", (col("newest") + col("offset")).alias("after_id"))


def _summarize_calls(**tables: DataFrame) -> DataFrame:
    calls = union_all(
        df.select(lit(name).alias("table_name"), "status", "body")
        for name, df in tables.items()
    )
    return calls.groupBy("table_name", "status").agg(
        count("*").alias("calls"),
        zeroifnull(F.sum(octet_length("body"))).alias("body_bytes"),
    )
