"""Streaming jobs that update the staging, history and alert tables from entity lookups and loads."""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, struct, zeroifnull

from firmtrace.concurrency import run_concurrently
from firmtrace.functions.attributes import is_true, matching_labels
from firmtrace.operators import scd2
from firmtrace.operators.calls import filter_rejected
from firmtrace.operators.keyed import keep_last, aggregate_after_skewed_join
from firmtrace.operators.responses import RESPONSE_ORDER, parse_responses, staging_rows
from firmtrace.operators.timeline import lag_scan
from firmtrace.scratch import counted, materialize
from firmtrace.sources.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    STAGING,
    STRING,
    TIMESTAMP,
    TRACKED_ATTRIBUTES,
    VALIDITY_FIELDS,
    TableSpec,
    get_column_types,
    layout,
)
from firmtrace.sources.tables import repartition_for_parsing
from firmtrace.streaming.job import StreamJob, filter_stale_rows

LATEST_LOOKUPS = TableSpec(
    "latest_lookups",
    layout(**get_column_types(STAGING.schema), response_id=BIGINT),
    key=STAGING.key,
)
FAILED_RESPONSES = TableSpec(
    "failed_responses",
    layout(
        response_id=BIGINT,
        request_id=STRING,
        fetched_at=TIMESTAMP,
        status=INT,
        reason=STRING,
    ),
    key=("response_id",),
)

_STATE_KEY = {"entity_id": STRING, "batch_ts": TIMESTAMP}
DISTRESS_FLAGS = ("bankrupt", "in_liquidation")

ENTITY_STATES = TableSpec(
    "entity_states",
    layout(**_STATE_KEY, load_id=BIGINT, **TRACKED_ATTRIBUTES, is_deleted=BOOLEAN),
    key=tuple(_STATE_KEY),
)
VERSIONS = TableSpec(
    "versions",
    layout(
        entity_id=STRING, version_no=BIGINT, **TRACKED_ATTRIBUTES, **VALIDITY_FIELDS
    ),
    key=("entity_id", "version_no"),
)
DISTRESS_STATES = TableSpec(
    "distress_states",
    layout(
        **_STATE_KEY,
        load_id=BIGINT,
        name=STRING,
        **dict.fromkeys(DISTRESS_FLAGS, BOOLEAN),
    ),
    key=tuple(_STATE_KEY),
)
DISTRESS_ALERTS = TableSpec(
    "distress_alerts",
    layout(
        **_STATE_KEY, kind=STRING, load_id=BIGINT, name=STRING, previous_ts=TIMESTAMP
    ),
    key=(*_STATE_KEY, "kind"),
)


class StagingUpsert(StreamJob):
    """Upserts the latest record per entity from a stream of raw lookups, and quarantines failed responses."""

    name = "staging_upsert"
    inputs = ("entity_responses",)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.store.table(LATEST_LOOKUPS)
        responses, response_count = counted(
            parse_responses(repartition_for_parsing(batch_df))
        )
        latest_records = keep_last(
            staging_rows(responses), LATEST_LOOKUPS.key, RESPONSE_ORDER
        )
        run_concurrently(
            self.store.spark,
            lambda: self.store.table(FAILED_RESPONSES).upsert(
                filter_rejected(responses)
            ),
            lambda: table.upsert(
                filter_stale_rows(table, latest_records, response_count, RESPONSE_ORDER)
            ),
        )

    def result(self) -> DataFrame:
        return self.store.table(LATEST_LOOKUPS).read()


class _EntityStateStream(StreamJob):
    """Stores each entity's state per batch timestamp and recomputes its output from the earliest affected one.

    This handles late-arriving loads: later output is corrected, earlier output is not reprocessed,
    and only changed rows are written.
    """

    inputs = ("entity_loads",)
    states: ClassVar[TableSpec]
    output: ClassVar[TableSpec]

    @abstractmethod
    def repair(
        self, affected_entities: DataFrame, states: DataFrame, output: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored ``output`` rows invalidated by a micro-batch, and their replacements.

        ``affected_entities`` has one row per ``entity_id`` in the batch, with its earliest ``batch_ts`` as ``since``.
        """

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = self.store.table(self.states)
        output_table = self.store.table(self.output)
        incoming_states, state_count = counted(
            keep_last(
                batch_df.select(*self.states.columns), self.states.key, ["load_id"]
            )
        )
        if not state_count:
            return
        _, affected_entities = run_concurrently(
            self.store.spark,
            lambda: state_table.upsert(
                filter_stale_rows(
                    state_table, incoming_states, state_count, ["load_id"]
                )
            ),
            lambda: materialize(
                incoming_states.groupBy("entity_id").agg(
                    F.min("batch_ts").alias("since")
                )
            ),
        )
        output_table.exchange(
            *self.repair(affected_entities, state_table.read(), output_table.read())
        )

    def result(self) -> DataFrame:
        return self.store.table(self.output).read()


class HistoryStream(_EntityStateStream):
    """Maintains SCD Type 2 history from a stream of flat loads, using batch timestamps rather than arrival times."""

    name = "history"
    states = ENTITY_STATES
    output = VERSIONS

    def transform(self, loads: DataFrame) -> DataFrame:
        return loads.filter(col("entity_id").isNotNull())

    def repair(
        self, affected_entities: DataFrame, states: DataFrame, output: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Replay states from the start of the last version that began before the batch's earliest state."""
        replay_starts = materialize(
            _rewind_to_previous_row(
                affected_entities,
                output,
                "valid_from",
                F.max("version_no").alias("first_no"),
            )
        )
        states_to_replay, state_count = counted(
            _filter_rows_since(replay_starts, states, "batch_ts")
        )
        versions = scd2.replay(
            states_to_replay, scd2.batch_timeline(states_to_replay, state_count)
        )
        renumbered_versions = versions.join(replay_starts, "entity_id").withColumn(
            "version_no", col("version_no") + zeroifnull(col("first_no") - 1)
        )
        return (
            _filter_rows_since(replay_starts, output, "valid_from"),
            renumbered_versions,
        )


class DistressAlerts(_EntityStateStream):
    """Emits an alert when a non-deleted entity's bankruptcy or liquidation flag becomes true."""

    name = "distress_alerts"
    states = DISTRESS_STATES
    output = DISTRESS_ALERTS

    def transform(self, loads: DataFrame) -> DataFrame:
        return loads.filter(col("entity_id").isNotNull() & ~col("is_deleted"))

    def repair(
        self, affected_entities: DataFrame, states: DataFrame, output: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Recompute alerts by comparing consecutive states, starting one state before the batch's earliest."""
        recent_states, state_count = counted(
            _filter_rows_since(
                _rewind_to_previous_row(affected_entities, states, "batch_ts"),
                states,
                "batch_ts",
            )
        )
        timeline = scd2.batch_timeline(recent_states, state_count)
        prev_state = col("before")
        transitions = timeline.scan(
            recent_states, before=lag_scan(struct("batch_ts", *DISTRESS_FLAGS))
        ).filter(prev_state.isNotNull())
        alert_kinds = matching_labels(
            {flag: col(flag) & ~is_true(prev_state[flag]) for flag in DISTRESS_FLAGS}
        )
        alerts = transitions.select(
            "*",
            explode(alert_kinds).alias("kind"),
            prev_state["batch_ts"].alias("previous_ts"),
        )
        return _filter_rows_since(affected_entities, output, "batch_ts"), alerts


def _filter_rows_since(
    affected_entities: DataFrame, df: DataFrame, time_col: str
) -> DataFrame:
    """Return each affected entity's rows at or after its ``since`` timestamp."""
    return (
        df.join(affected_entities, "entity_id")
        .filter(col(time_col) >= col("since"))
        .select(*df.columns)
    )


def _rewind_to_previous_row(
    affected_entities: DataFrame, df: DataFrame, time_col: str, *aggregates: Column
) -> DataFrame:
    """Move each entity's ``since`` back to its preceding row, if any, and add ``aggregates`` over its earlier rows."""
    earlier_rows = df.join(affected_entities, "entity_id").filter(
        col(time_col) < col("since")
    )
    earlier_stats = aggregate_after_skewed_join(
        earlier_rows, ["entity_id"], F.max(time_col).alias("last_time"), *aggregates
    )
    return affected_entities.join(earlier_stats, "entity_id", "left").withColumn(
        "since", coalesce("last_time", "since")
    )
