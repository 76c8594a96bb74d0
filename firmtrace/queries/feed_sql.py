"""DuckDB reference SQL for the feed queries, run against views named after the input tables."""

from firmtrace import defaults
from firmtrace.queries.entities_sql import BODY_OBJECT, RESPONSE_ROUTING

START = f"TIMESTAMPTZ '{defaults.FEED_START}'"
RUN_TIME = f"TIMESTAMPTZ '{defaults.RUN_TIME}'"


def page_items_sql(table: str, array_field: str) -> str:
    """Return SQL that unnests the embedded array of each readable page."""
    return f"""
    SELECT page_id, generate_subscripts(items, 1) - 1 AS position, unnest(items) AS item
    FROM (SELECT page_id, ({BODY_OBJECT}) -> '$._embedded.{array_field}[*]' AS items FROM {table} WHERE status < 400)"""


FEED_UNNEST = f"""
SELECT page_id, position, try_cast(item ->> 'oppdateringsid' AS BIGINT) AS change_id,
       item ->> 'organisasjonsnummer' AS entity_id, try_cast(item ->> 'dato' AS TIMESTAMPTZ) AS changed_at
FROM ({page_items_sql("feed_pages", "oppdaterteEnheter")})"""

PENDING_DELIVERIES = f"""
SELECT f.*, c.last_id AS previous_id
FROM change_feed f LEFT JOIN feed_cursors c USING (source)
WHERE CASE WHEN c.last_id IS NULL THEN changed_at >= {START} ELSE change_id > c.last_id END"""

FEED_INCREMENTAL = f"""
SELECT source, change_id, entity_id, min(changed_at) AS changed_at, min(received_at) AS received_at,
       CASE WHEN previous_id IS NULL THEN 'bootstrap' ELSE 'cursor' END AS mode
FROM ({PENDING_DELIVERIES}) GROUP BY ALL"""

FEED_BOOTSTRAP = f"""
SELECT source, change_id, entity_id, min(changed_at) AS changed_at, min(received_at) AS received_at
FROM change_feed WHERE changed_at >= {START} GROUP BY ALL"""

FEED_NEXT_PAGE = f"""
SELECT source, position, change_id, entity_id, max(change_id) OVER by_source AS next_cursor,
       total - count(*) OVER by_source AS backlog
FROM (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY change_id, entity_id) AS position,
           count(*) OVER (PARTITION BY source) AS total
    FROM ({FEED_INCREMENTAL})
)
WHERE position <= {defaults.FEED_PAGE_SIZE}
WINDOW by_source AS (PARTITION BY source)"""

FEED_CHANGED_KEYS = f"""
SELECT entity_id, row_number() OVER (ORDER BY entity_id) AS position,
       count(DISTINCT change_id) AS changes, max(change_id) AS last_change_id
FROM ({PENDING_DELIVERIES}) GROUP BY entity_id"""

CURSOR_ADVANCE = f"""
SELECT source, previous_id, changes, new_id AS last_id,
       CASE WHEN new_id IS NULL THEN committed_at ELSE {RUN_TIME} END AS committed_at
FROM (
    SELECT source, last_id AS previous_id, coalesce(changes, 0) AS changes, committed_at,
           CASE WHEN newest IS NULL THEN last_id ELSE greatest(newest, coalesce(last_id, 0)) END AS new_id
    FROM feed_cursors FULL JOIN (
        SELECT source, count(DISTINCT change_id) AS changes, max(change_id) AS newest
        FROM ({PENDING_DELIVERIES}) GROUP BY source
    ) USING (source)
)"""

ARRIVALS = "SELECT change_id, entity_id, min(received_at) AS received_at FROM change_feed GROUP BY ALL"

FEED_SKIPPED_CHANGES = """
WITH notices AS (
    SELECT source, change_id, entity_id, min(received_at) AS arrival, date_trunc('hour', min(received_at)) AS hour
    FROM change_feed GROUP BY source, change_id, entity_id
), judged AS (
    SELECT *, max(change_id) OVER (
        PARTITION BY source ORDER BY hour RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING
    ) AS cursor_id
    FROM notices
)
SELECT source, change_id, entity_id, arrival AS received_at, cursor_id,
       (max(if(change_id <= cursor_id, NULL, hour)) OVER (PARTITION BY source, entity_id) >= hour) IS true AS covered
FROM judged QUALIFY change_id <= cursor_id"""

FEED_FETCH_LATENCY = f"""
SELECT change_id, entity_id, received_at, response_id, status, epoch_us(fetched_at) - epoch_us(received_at) AS wait_us
FROM ({ARRIVALS}) ASOF LEFT JOIN (
    SELECT request_id, fetched_at, min(response_id) AS response_id, arg_min(status, response_id) AS status
    FROM entity_responses WHERE status IN (200, 404, 410) GROUP BY request_id, fetched_at
) ON entity_id = request_id AND received_at <= fetched_at"""

INGEST_RUN_COUNTS = f"""
WITH runs AS (
    SELECT *, date_trunc('hour', received_at) + INTERVAL 1 HOUR AS run_at FROM change_feed
), routes AS (
    SELECT r.request_id, fetched_at, arg_max(route, response_id) AS route
    FROM ({RESPONSE_ROUTING}) r JOIN entity_responses USING (response_id) GROUP BY ALL
)
SELECT source, run_at, count(*) AS deliveries, count(DISTINCT change_id) AS changes,
       count(DISTINCT entity_id) AS changed_keys,
       count(DISTINCT entity_id) FILTER (route IN ('load', 'tombstone')) AS loaded,
       count(DISTINCT entity_id) FILTER (route = 'skip') AS skipped,
       count(DISTINCT entity_id) FILTER (route = 'fail') AS failed,
       count(DISTINCT entity_id) FILTER (route IS NULL) AS unanswered,
       max(max(change_id)) OVER (PARTITION BY source ORDER BY run_at) AS high_water
FROM runs ASOF LEFT JOIN routes ON entity_id = request_id AND run_at > fetched_at
GROUP BY source, run_at"""

STAGING_REFETCH_LIST = f"""
SELECT n.entity_id,
       CASE WHEN s.entity_id IS NULL THEN 'missing' WHEN fetched_at IS NULL THEN 'undated' ELSE 'stale' END AS reason,
       fetched_at, count(*) AS notices, min(received_at) AS waiting_since
FROM ({ARRIVALS}) n LEFT JOIN entity_staging s ON s.entity_id = n.entity_id
WHERE fetched_at IS NULL OR fetched_at < received_at
GROUP BY ALL"""
