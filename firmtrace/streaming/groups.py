"""Streaming jobs that maintain ownership edges and aggregate the change feed by corporate group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    isnull,
    lit,
    unix_date,
)

from firmtrace.concurrency import run_concurrently
from firmtrace.functions.times import utc_day
from firmtrace.operators.edges import OBSERVATION_ORDER
from firmtrace.operators.groups import memberships
from firmtrace.operators.keyed import keep_last, prefilter_by_keys
from firmtrace.operators.trees import extract_tree_edges
from firmtrace.scratch import counted, materialize_with_metrics
from firmtrace.sources.schemas import (
    BIGINT,
    DATE,
    EDGES,
    INT,
    STRING,
    TIMESTAMP,
    TableSpec,
    layout,
)
from firmtrace.sources.store import Store
from firmtrace.streaming.job import StreamJob, filter_stale_rows

EDGE_SOURCES = TableSpec(
    "edge_sources",
    layout(
        parent_id=STRING,
        child_id=STRING,
        fetched_at=TIMESTAMP,
        tree_id=BIGINT,
        position=INT,
    ),
    key=EDGES.key,
)
MEMBERSHIPS = TableSpec(
    "memberships",
    layout(root_id=STRING, entity_id=STRING),
    key=("root_id", "entity_id"),
)
ACTIVE_DAYS = TableSpec(
    "active_days", layout(entity_id=STRING, day=DATE), key=("entity_id", "day")
)
GROUP_ACTIVITY = TableSpec(
    "group_activity",
    layout(
        root_id=STRING,
        day=DATE,
        deliveries=BIGINT,
        entities=BIGINT,
        last_change_id=BIGINT,
    ),
    key=("root_id", "day"),
)


class EdgeUpsert(StreamJob):
    """Upserts edges from a stream of group trees into the store's edge table, skipping unparseable trees.

    A lineage table records the source tree of each ``basis``, so a late-arriving older tree never overwrites it.
    """

    name = "edge_upsert"
    inputs = ("group_trees",)

    def transform(self, trees: DataFrame) -> DataFrame:
        return extract_tree_edges(trees).select(*EDGES.columns, *OBSERVATION_ORDER)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lineage_table = self.store.table(EDGE_SOURCES)
        latest_edges, edge_count = counted(
            keep_last(batch_df, EDGES.key, OBSERVATION_ORDER)
        )
        if edge_count:
            updates = filter_stale_rows(
                lineage_table, latest_edges, edge_count, OBSERVATION_ORDER
            )
            run_concurrently(
                self.store.spark,
                lambda: self.store.edges.upsert(updates),
                lambda: lineage_table.upsert(updates),
            )

    def result(self) -> DataFrame:
        """Return the edges with their source tree's ``tree_id`` and ``fetched_at``, or nulls if they have no source tree."""
        lineage = self.store.table(EDGE_SOURCES).read()
        edges_with_lineage = self.store.edges.read().join(
            lineage, list(EDGES.key), "left"
        )
        return edges_with_lineage.select(*EDGES.columns, "tree_id", "fetched_at")


class GroupActivity(StreamJob):
    """Counts the feed's deliveries and distinct entities per corporate group and arrival date.

    Group memberships are computed from the store's edges when the job is first initialized. Each micro-batch
    is aggregated to one row per entity and day before the membership join, and an entity increments
    ``entities`` only once per day. Counts are cumulative, so a replayed micro-batch is detected by its id.
    """

    name = "group_activity"
    inputs = ("change_feed",)

    def __init__(self, store: Store):
        super().__init__(store)
        if not store.table(MEMBERSHIPS).exists():
            store.table(MEMBERSHIPS).replace(memberships(store.edges.read()))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        activity_table = self.store.table(GROUP_ACTIVITY)
        active_days_table = self.store.table(ACTIVE_DAYS)
        entity_days, metrics = materialize_with_metrics(
            batch_df.groupBy("entity_id", utc_day("received_at").alias("day")).agg(
                count("*").alias("deliveries"),
                F.max("change_id").alias("last_change_id"),
            ),
            count=count("*"),
            first_day=unix_date(F.min("day")),
        )
        if not metrics["count"]:
            return
        is_recent = col("day") >= date_from_unix_date(lit(metrics["first_day"]))
        seen_days = prefilter_by_keys(
            active_days_table.read().filter(is_recent),
            entity_days.select(*ACTIVE_DAYS.key),
            metrics["count"],
        )
        flagged_days = entity_days.join(
            seen_days.withColumn("seen", lit(True)), list(ACTIVE_DAYS.key), "left"
        )

        # Update the counts first: they must be computed before the batch's entities are marked as seen.
        if activity_table.last_batch_id() != batch_id:
            increments = flagged_days.join(
                self.store.table(MEMBERSHIPS).read(), "entity_id"
            ).withColumns({"entities": isnull("seen").cast(BIGINT), "added": lit(True)})
            totals = (
                increments.unionByName(
                    activity_table.read().filter(is_recent), allowMissingColumns=True
                )
                .groupBy(*GROUP_ACTIVITY.key)
                .agg(
                    F.sum("deliveries").alias("deliveries"),
                    F.sum("entities").alias("entities"),
                    F.max("last_change_id").alias("last_change_id"),
                    F.max("added").alias("added"),
                )
            )
            activity_table.upsert(totals.filter("added"), batch_id=batch_id)
        active_days_table.append(flagged_days.filter(isnull("seen")))

    def result(self) -> DataFrame:
        return self.store.table(GROUP_ACTIVITY).read()
