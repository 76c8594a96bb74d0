"""Streaming jobs that ingest the change feed exactly once and monitor its volume and timing."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from firmtrace.concurrency import run_concurrently
from firmtrace.functions.attributes import is_true
from firmtrace.functions.times import (
    HOUR,
    hour_start,
    timestamp_literal,
    to_micros,
    add_interval,
    interval_index,
)
from firmtrace.operators.keyed import keep_first, prefilter_by_keys, filter_by_keys
from firmtrace.operators.responses import is_answer
from firmtrace.operators.temporal import assign_spans
from firmtrace.operators.timeline import Timeline
from firmtrace.scratch import materialize, materialize_with_metrics
from firmtrace.session import temporarily
from firmtrace.sources.schemas import BIGINT, STRING, TIMESTAMP, TableSpec, layout
from firmtrace.sources.store import Store
from firmtrace.streaming.job import StreamJob

NOTICES = TableSpec(
    "notices",
    layout(
        source=STRING,
        change_id=BIGINT,
        entity_id=STRING,
        changed_at=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    key=("source", "change_id", "entity_id"),
)
HOURLY_CHANGES = TableSpec(
    "hourly_changes",
    layout(
        source=STRING,
        hour_start=TIMESTAMP,
        deliveries=BIGINT,
        late_deliveries=BIGINT,
        max_change_id=BIGINT,
    ),
    key=("source", "hour_start"),
)
CHANGE_BURSTS = TableSpec(
    "bursts",
    layout(
        entity_id=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        deliveries=BIGINT,
        last_change_id=BIGINT,
    ),
    key=("entity_id", "started_at"),
)
_ARRIVAL_SCHEMA = layout(change_id=BIGINT, entity_id=STRING, received_at=TIMESTAMP)
ARRIVALS = TableSpec("arrivals", _ARRIVAL_SCHEMA, key=("change_id", "entity_id"))
UNANSWERED_CHANGES = TableSpec(
    "unanswered", _ARRIVAL_SCHEMA, key=("change_id", "entity_id")
)
RESPONSE_TIMES = TableSpec(
    "answer_times",
    layout(entity_id=STRING, period=BIGINT, first_at=TIMESTAMP, last_at=TIMESTAMP),
    key=("entity_id", "period"),
)


class FeedDedup(StreamJob):
    """Deduplicates an at-least-once feed into one row per notice, however late a duplicate arrives."""

    name = "feed_dedup"
    inputs = ("change_feed",)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.store.table(NOTICES)
        notices, metrics = materialize_with_metrics(
            keep_first(batch_df, NOTICES.key, ["received_at", "changed_at"]),
            count=count("*"),
            least=F.min("change_id"),
            greatest=F.max("change_id"),
        )
        if metrics["count"]:
            # Change ids increase over time, so predicate pushdown on the range skips older Parquet data.
            recent_notices = table.read().filter(
                col("change_id").between(metrics["least"], metrics["greatest"])
            )
            stored_notices = prefilter_by_keys(
                recent_notices, notices.select("change_id"), metrics["count"]
            )
            table.append(notices.join(stored_notices, list(NOTICES.key), "left_anti"))

    def result(self) -> DataFrame:
        return self.store.table(NOTICES).read()


class HourlyChanges(StreamJob):
    """Counts total deliveries and those over an hour late, per source and event-time hour.

    The aggregation state is one small row per source and hour, so Spark can retain it without a watermark.
    """

    name = "hourly_changes"
    inputs = ("change_feed",)
    output_mode = "update"

    def start(
        self,
        input_dir: str,
        trigger_interval: timedelta | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        # The shuffle partition count is fixed when a stream first starts, and each partition commits a state
        # store in every micro-batch. This state is far too small for a typical cluster's partition count.
        with temporarily(self.store.spark, {"spark.sql.shuffle.partitions": "4"}):
            return super().start(input_dir, trigger_interval, max_files)

    def transform(self, feed: DataFrame) -> DataFrame:
        event_time = coalesce("changed_at", "received_at")
        return feed.groupBy("source", hour_start(event_time).alias("hour_start")).agg(
            count("*").alias("deliveries"),
            count_if(col("received_at") > add_interval(event_time, HOUR)).alias(
                "late_deliveries"
            ),
            F.max("change_id").alias("max_change_id"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.table(HOURLY_CHANGES).upsert(batch_df)

    def result(self) -> DataFrame:
        return self.store.table(HOURLY_CHANGES).read()


class ChangeBursts(StreamJob):
    """Sessionizes each entity's notices into bursts, split by inactivity longer than ``gap``.

    A late notice may merge two stored bursts. Counts are cumulative, so a replayed micro-batch is detected
    by its id and skipped.
    """

    name = "change_bursts"
    inputs = ("change_feed",)

    def __init__(self, store: Store, gap: timedelta = timedelta(minutes=30)):
        super().__init__(store)
        self.gap = gap

    def transform(self, feed: DataFrame) -> DataFrame:
        return feed.filter(col("changed_at").isNotNull()).select(
            "entity_id",
            col("changed_at").alias("started_at"),
            col("changed_at").alias("ended_at"),
            lit(1).alias("deliveries"),
            col("change_id").alias("last_change_id"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.store.table(CHANGE_BURSTS)
        if table.last_batch_id() == batch_id:
            return
        # Notices in the same gap-sized time bucket always belong to one burst. Pre-aggregating them reduces
        # even a hot key to one row per bucket.
        partial_bursts, metrics = materialize_with_metrics(
            _merge_bursts(
                batch_df.withColumn("span_no", interval_index("started_at", self.gap))
            ),
            count=count("*"),
            since=unix_micros(add_interval(F.min("started_at"), -self.gap)),
        )
        if not metrics["count"]:
            return
        recent_bursts = table.read().filter(
            col("ended_at") >= timestamp_micros(lit(metrics["since"]))
        )
        stored_bursts = materialize(
            filter_by_keys(
                recent_bursts, partial_bursts.select("entity_id"), metrics["count"]
            )
        )
        bursts = partial_bursts.withColumn("stored", lit(False)).unionByName(
            stored_bursts.withColumn("stored", lit(True))
        )
        timeline = Timeline(bursts, "entity_id", ["started_at", "stored"])
        table.exchange(
            stored_bursts,
            _merge_bursts(
                assign_spans(timeline, bursts, "started_at", "ended_at", self.gap)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.store.table(CHANGE_BURSTS).read()


def _merge_bursts(partial_bursts: DataFrame) -> DataFrame:
    merged = partial_bursts.groupBy("entity_id", "span_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("deliveries").alias("deliveries"),
        F.max("last_change_id").alias("last_change_id"),
    )
    return merged.drop("span_no")


class UnansweredChanges(StreamJob):
    """Tracks notices received from ``start`` onward that have no lookup response within ``deadline`` of arrival.

    A notice is inserted immediately and deleted when its response arrives, so either stream may lag the other
    by any amount. Only the first and last response times are stored per entity and period of length
    ``deadline``. A notice is answered if the last response in its period is at or after its arrival, or the
    first response in the next period is within the deadline. This takes two key lookups per notice,
    regardless of how many responses the entity has.
    """

    name = "unanswered_changes"
    inputs = ("change_feed", "entity_responses")

    def __init__(self, store: Store, start: datetime, deadline: timedelta = HOUR):
        super().__init__(store)
        self.watch_from = start
        self.deadline = deadline

    def transform(self, feed: DataFrame, responses: DataFrame) -> DataFrame:
        notices = feed.select("entity_id", "change_id", col("received_at").alias("at"))
        response_events = responses.filter(is_answer()).select(
            col("request_id").alias("entity_id"),
            interval_index("fetched_at", self.deadline).alias("period"),
            col("fetched_at").alias("at"),
        )
        return notices.unionByName(response_events, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch as is keeps notices and responses in separate files, so each step reads only one type.
        events, metrics = materialize_with_metrics(
            batch_df,
            least_id=F.min("change_id"),
            first_period=F.min(interval_index("at", self.deadline)),
        )
        if metrics["first_period"] is None:
            return
        arrivals, response_times = run_concurrently(
            self.store.spark,
            lambda: self._earliest_arrivals(events, metrics["least_id"]),
            lambda: self._answer_times(events, metrics["first_period"]),
        )
        run_concurrently(
            self.store.spark,
            lambda: self.store.table(ARRIVALS).upsert(arrivals),
            lambda: self.store.table(RESPONSE_TIMES).upsert(
                response_times.filter("is_new")
            ),
            lambda: self._update_list(
                arrivals, response_times, metrics["first_period"]
            ),
        )

    def result(self) -> DataFrame:
        return self.store.table(UNANSWERED_CHANGES).read()

    def _earliest_arrivals(
        self, events: DataFrame, min_change_id: int | None
    ) -> DataFrame:
        """Return the batch's notices that have no earlier stored arrival, with any stored time as ``stored_at``.

        ``is_due`` flags those that can affect the unanswered table: they are monitored or replace a stored arrival.
        """
        recent_arrivals = (
            self.store.table(ARRIVALS)
            .read()
            .filter(col("change_id") >= lit(min_change_id))
        )
        stored_arrivals = recent_arrivals.dropna(subset="entity_id").withColumnRenamed(
            "received_at", "stored_at"
        )
        new_arrivals = events.filter(isnotnull("change_id")).withColumn(
            "is_new", lit(True)
        )
        grouped_arrivals = new_arrivals.unionByName(
            stored_arrivals, allowMissingColumns=True
        ).groupBy(*ARRIVALS.key)
        arrival_times = grouped_arrivals.agg(
            F.min("at").alias("received_at"),
            F.min("stored_at").alias("stored_at"),
            F.max("is_new").alias("is_new"),
        )
        earliest = arrival_times.filter(
            col("is_new") & ~is_true(col("stored_at") < col("received_at"))
        ).drop("is_new")
        return materialize(
            earliest.withColumn("is_due", self._is_watched() | isnotnull("stored_at"))
        )

    def _answer_times(self, events: DataFrame, first_period: int) -> DataFrame:
        """Merge stored and new response times from ``first_period`` onward. ``is_new`` flags rows with new responses."""
        stored_times = (
            self.store.table(RESPONSE_TIMES)
            .read()
            .filter(col("period") >= first_period)
        )
        new_times = events.filter(isnotnull("period")).withColumns(
            {"first_at": col("at"), "last_at": col("at"), "is_new": lit(True)}
        )
        grouped_times = new_times.unionByName(
            stored_times, allowMissingColumns=True
        ).groupBy(*RESPONSE_TIMES.key)
        aggregations = {"first_at": F.min, "last_at": F.max, "is_new": F.max}
        return materialize(
            grouped_times.agg(
                *[
                    agg_fn(column).alias(column)
                    for column, agg_fn in aggregations.items()
                ]
            )
        )

    def _update_list(
        self, arrivals: DataFrame, response_times: DataFrame, first_period: int
    ) -> None:
        """Update the unanswered table from new and stored notices in one pass, deduplicating by earliest arrival."""
        table = self.store.table(UNANSWERED_CHANGES)
        min_received_at = timestamp_micros(
            lit((first_period - 1) * to_micros(self.deadline))
        )
        stored_notices = (
            table.read()
            .filter(col("received_at") >= min_received_at)
            .withColumn("is_listed", lit(True))
        )
        notices = arrivals.filter("is_due").unionByName(
            stored_notices, allowMissingColumns=True
        )

        is_open = col("is_open")
        is_answered = col("answered")
        notices_with_status = self._with_answered(notices, response_times).withColumn(
            "is_open", self._is_watched() & ~is_answered
        )
        needs_update = when(col("is_listed"), is_answered).otherwise(
            is_open | isnotnull("stored_at")
        )
        changes = materialize(
            notices_with_status.filter(needs_update).select(
                *UNANSWERED_CHANGES.columns, "is_open"
            )
        )
        deduped_changes = keep_first(changes, UNANSWERED_CHANGES.key, ["received_at"])
        table.upsert(
            deduped_changes.filter(is_open), removed=deduped_changes.filter(~is_open)
        )

    def _is_watched(self) -> Column:
        return col("received_at") >= timestamp_literal(self.watch_from)

    def _with_answered(
        self, notices: DataFrame, response_times: DataFrame
    ) -> DataFrame:
        same_period = response_times.select("entity_id", "period", "last_at")
        next_period = response_times.select(
            "entity_id", (col("period") - 1).alias("period"), "first_at"
        )
        received_at = col("received_at")
        is_answered = (col("last_at") >= received_at) | (
            col("first_at") <= add_interval(received_at, self.deadline)
        )
        return (
            notices.withColumn("period", interval_index(received_at, self.deadline))
            .join(same_period, list(RESPONSE_TIMES.key), "left")
            .join(next_period, list(RESPONSE_TIMES.key), "left")
            .withColumn("answered", is_true(is_answered))
        )
