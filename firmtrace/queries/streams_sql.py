"""Expected final tables of the streaming queries, written in DuckDB SQL over views named after the input tables."""

from firmtrace.queries.entities_sql import (
    ENTITY_FLATTEN,
    ROUTED_RESPONSES,
    STAGING_COLUMNS,
)
from firmtrace.queries.feed_sql import FEED_FETCH_LATENCY, PENDING_DELIVERIES, START
from firmtrace.queries.groups_sql import TREE_TO_EDGES
from firmtrace.queries.history_sql import SCD2_REPLAY
from firmtrace.queries.ownership_sql import MEMBERSHIPS

_LATEST_PER_ENTITY = "QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY fetched_at DESC, response_id DESC) = 1"

INGEST_STREAM = f"""
WITH chosen AS (
    SELECT last(response_id ORDER BY fetched_at, response_id) AS response_id
    FROM ({ROUTED_RESPONSES})
    WHERE route <> 'fail' AND request_id IN (SELECT entity_id FROM ({PENDING_DELIVERIES}))
    GROUP BY request_id
), loaded AS (
    SELECT {STAGING_COLUMNS} FROM ({ENTITY_FLATTEN}) JOIN chosen USING (response_id) {_LATEST_PER_ENTITY}
)
SELECT *, coalesce(NOT is_deleted, entity_id IN (SELECT entity_id FROM entity_history WHERE is_current)) AS has_current
FROM (FROM loaded UNION ALL SELECT {STAGING_COLUMNS} FROM entity_staging ANTI JOIN loaded USING (entity_id))"""

# Assumes that the feed is streamed in arrival order. Otherwise, deduplication may keep any of the duplicates.
STREAM_FEED_DEDUP = """
SELECT source, change_id, entity_id, changed_at, received_at FROM change_feed
QUALIFY row_number() OVER (
    PARTITION BY source, change_id, entity_id ORDER BY received_at, changed_at NULLS FIRST
) = 1"""

STREAM_HOURLY_CHANGES = """
SELECT source, date_trunc('hour', event_time) AS hour_start, count(*) AS deliveries,
       count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS late_deliveries, max(change_id) AS max_change_id
FROM (SELECT *, coalesce(changed_at, received_at) AS event_time FROM change_feed) GROUP BY ALL"""

STREAM_CHANGE_BURSTS = """
WITH instants AS (
    SELECT entity_id, changed_at, count(*) AS copies, max(change_id) AS change_id,
           changed_at > lag(changed_at) OVER (PARTITION BY entity_id ORDER BY changed_at) + INTERVAL 30 MINUTE AS begins
    FROM change_feed WHERE changed_at IS NOT NULL GROUP BY entity_id, changed_at
)
SELECT entity_id, min(changed_at) AS started_at, max(changed_at) AS ended_at, sum(copies)::BIGINT AS deliveries,
       max(change_id) AS last_change_id
FROM (SELECT *, sum(if(begins, 1, 0)) OVER (PARTITION BY entity_id ORDER BY changed_at) AS burst FROM instants)
GROUP BY entity_id, burst"""

STREAM_UNANSWERED_CHANGES = f"""
SELECT change_id, entity_id, received_at FROM ({FEED_FETCH_LATENCY})
WHERE received_at >= {START} AND (wait_us IS NULL OR wait_us > 3600000000)"""

STREAM_STAGING_UPSERT = f"SELECT {STAGING_COLUMNS}, response_id FROM ({ENTITY_FLATTEN}) {_LATEST_PER_ENTITY}"

STREAM_HISTORY = SCD2_REPLAY

STREAM_DISTRESS_ALERTS = " UNION ALL ".join(
    f"""
    SELECT entity_id, batch_ts, '{flag}' AS kind, load_id, name,
           lag(batch_ts) OVER (PARTITION BY entity_id ORDER BY batch_ts) AS previous_ts
    FROM (
        FROM entity_loads WHERE entity_id IS NOT NULL AND NOT is_deleted
        QUALIFY load_id = max(load_id) OVER (PARTITION BY entity_id, batch_ts)
    )
    QUALIFY {flag} AND lag({flag} IS NOT true) OVER (PARTITION BY entity_id ORDER BY batch_ts)"""
    for flag in ("bankrupt", "in_liquidation")
)

STREAM_EDGE_UPSERT = f"""
SELECT parent_id, child_id, basis, tree_id, fetched_at FROM (FROM ({TREE_TO_EDGES}) UNION ALL BY NAME FROM group_edges)
QUALIFY row_number() OVER (
    PARTITION BY parent_id, child_id ORDER BY fetched_at DESC NULLS LAST, tree_id DESC, position DESC
) = 1"""

STREAM_GROUP_ACTIVITY = f"""
SELECT root_id, received_at::DATE AS day, count(*) AS deliveries, count(DISTINCT entity_id) AS entities,
       max(change_id) AS last_change_id
FROM change_feed JOIN ({MEMBERSHIPS}) USING (entity_id) GROUP BY ALL"""
