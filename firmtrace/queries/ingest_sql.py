"""Expected results of the ingestion queries, written in DuckDB SQL over views named after the input tables."""

from firmtrace.defaults import MAIN_SOURCE
from firmtrace.queries.entities_sql import (
    ENTITY_FLATTEN,
    ROUTED_RESPONSES,
    STAGING_COLUMNS,
)
from firmtrace.queries.feed_sql import FEED_UNNEST, PENDING_DELIVERIES, RUN_TIME, START
from firmtrace.queries.groups_sql import GROUP_REFRESH
from firmtrace.queries.history_sql import (
    TRACKED_COLUMNS,
    apply_scd2_sql,
    replay_scd2_sql,
)
from firmtrace.sources.schemas import CORE_TABLE_INPUTS, CORE_TABLES

MAIN_PENDING = f"FROM ({PENDING_DELIVERIES}) WHERE source = '{MAIN_SOURCE}'"
MAIN_CURSOR = f"(SELECT last_id FROM feed_cursors WHERE source = '{MAIN_SOURCE}')"


def ingest_run_ctes(pending_sql: str, response_order: str = "DESC") -> str:
    """Build the CTEs for one ingestion run: its lookups, its validation result and staging after the upsert."""
    return f"""
    pending AS ({pending_sql}), lookups AS (
        SELECT k.entity_id AS request_id, response_id, coalesce(route, 'fail') AS route
        FROM (SELECT DISTINCT entity_id FROM pending) k LEFT JOIN ({ROUTED_RESPONSES}) r ON r.request_id = k.entity_id
        QUALIFY row_number() OVER (
            PARTITION BY k.entity_id ORDER BY fetched_at {response_order}, response_id {response_order}
        ) = 1
    ), verdict AS (
        SELECT count(*) AS changed_keys, count(*) FILTER (route = 'fail') AS bad_keys, bad_keys = 0 AS sound
        FROM lookups
    ), fetched AS (
        SELECT f.* EXCLUDE (response_id) REPLACE ({RUN_TIME} AS fetched_at)
        FROM lookups JOIN ({ENTITY_FLATTEN}) f USING (response_id)
        QUALIFY request_id = max(request_id) OVER (PARTITION BY entity_id)
    ), upserted AS (
        FROM fetched UNION ALL SELECT {STAGING_COLUMNS} FROM entity_staging ANTI JOIN fetched USING (entity_id)
    )"""


# Table state after a run, based on the CTEs above. A run that fails validation changes nothing.
_RUN_IS_VALID = "(SELECT sound FROM verdict)"
_HISTORY_AFTER = apply_scd2_sql(f"FROM upserted WHERE {_RUN_IS_VALID}")
_STAGING_AFTER = f"""
FROM upserted WHERE {_RUN_IS_VALID} UNION ALL SELECT {STAGING_COLUMNS} FROM entity_staging WHERE NOT {_RUN_IS_VALID}"""
_CURSOR_AFTER = f"""coalesce(
    (SELECT max(greatest(change_id, coalesce(previous_id, 0))) FROM pending WHERE {_RUN_IS_VALID}), {MAIN_CURSOR})"""

INGEST_RUN = f"WITH {ingest_run_ctes(MAIN_PENDING)} FROM ({_HISTORY_AFTER})"

_FIRST_NOTICES = f"FROM ({FEED_UNNEST}) WHERE change_id IS NOT NULL AND entity_id IS NOT NULL AND changed_at >= {START}"

INGEST_FIRST_RUN = f"""
WITH {ingest_run_ctes(_FIRST_NOTICES)}
SELECT *, if(is_deleted, 0, 1) AS versions, (SELECT max(change_id) FROM pending) AS cursor_id
FROM fetched WHERE {_RUN_IS_VALID}"""

INGEST_RESTART = f"""
WITH {ingest_run_ctes(MAIN_PENDING)}
SELECT s.*, count(version_no) AS versions, count(*) FILTER (is_current) AS current_versions,
       any_value({_CURSOR_AFTER}) AS cursor_id
FROM ({_STAGING_AFTER}) s LEFT JOIN ({_HISTORY_AFTER}) h ON h.entity_id = s.entity_id
GROUP BY ALL"""


def _ingest_attempt_sql(response_order: str) -> str:
    return f"""
    WITH {ingest_run_ctes(MAIN_PENDING, response_order=response_order)}, history AS ({_HISTORY_AFTER})
    SELECT changed_keys, bad_keys, sound AS committed, (SELECT count(*) FROM ({_STAGING_AFTER})) AS staged_rows,
           (SELECT count(*) FROM history) AS versions,
           (SELECT count(*) FROM history WHERE is_current) AS current_versions, {_CURSOR_AFTER} AS cursor_id
    FROM verdict"""


# A committed first attempt leaves nothing pending, provided that the source already had a cursor.
INGEST_ROLLBACK_RETRY = f"""
WITH first_attempt AS ({_ingest_attempt_sql("ASC")})
SELECT 1 AS attempt, * FROM first_attempt
UNION ALL
SELECT 2, * REPLACE (0 AS changed_keys) FROM first_attempt WHERE committed
UNION ALL
SELECT 2, * FROM ({_ingest_attempt_sql("DESC")}) WHERE NOT (SELECT committed FROM first_attempt)"""

INGEST_HOURLY_RUNS = replay_scd2_sql(f"""
    WITH taken AS (
        SELECT DISTINCT entity_id AS asked_id, date_trunc('hour', received_at) + INTERVAL 1 HOUR AS batch_ts
        FROM change_feed WHERE source = '{MAIN_SOURCE}' AND changed_at >= {START}
        QUALIFY coalesce(change_id > max(change_id) OVER (
            ORDER BY date_trunc('hour', received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING
        ), true)
    ), usable AS (
        SELECT request_id, fetched_at AS answered_at, max(response_id) AS response_id
        FROM ({ROUTED_RESPONSES}) WHERE route <> 'fail' GROUP BY ALL
    )
    FROM taken ASOF JOIN usable ON asked_id = request_id AND batch_ts > answered_at
    JOIN ({ENTITY_FLATTEN}) USING (response_id)
    QUALIFY request_id = max(request_id) OVER (PARTITION BY entity_id, batch_ts)""")

INGEST_ALL_SOURCES = f"""
WITH {ingest_run_ctes(PENDING_DELIVERIES)}, history AS ({apply_scd2_sql("FROM upserted")})
SELECT source, count(DISTINCT entity_id) FILTER (route IN ('load', 'tombstone')) AS loaded,
       count(DISTINCT entity_id) FILTER (route = 'skip') AS skipped,
       count(DISTINCT entity_id) FILTER (route = 'fail') AS quarantined, previous_id,
       coalesce(max(change_id) FILTER (held_at IS NULL OR change_id < held_at), previous_id) AS last_id,
       (SELECT count(*) FROM history) AS versions, (SELECT count(*) FROM history WHERE is_current) AS current_versions
FROM (
    SELECT *, min(change_id) FILTER (route = 'fail') OVER (PARTITION BY source) AS held_at
    FROM pending JOIN lookups ON entity_id = request_id
)
GROUP BY source, previous_id"""

COMPANY_OVERVIEW = f"""
WITH companies AS (
    SELECT entity_id, {TRACKED_COLUMNS}, valid_from FROM ({INGEST_RUN}) WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY valid_from DESC, version_no DESC) = 1
), main_paths AS (
    SELECT *, count(DISTINCT root_id) OVER (PARTITION BY node_id) AS roots FROM ({GROUP_REFRESH})
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY share_pct DESC NULLS LAST, depth, path) = 1
)
SELECT c.*, coalesce(roots, 0) AS roots, root_id, r.name AS root_name, path, share_pct
FROM companies c LEFT JOIN main_paths ON node_id = c.entity_id LEFT JOIN companies r ON r.entity_id = root_id"""

_MIGRATED_LEGACY = (
    "SELECT *, false AS is_deleted, NULL::DATE AS deleted_on FROM legacy_staging"
)
_IMPORT_SOURCES = CORE_TABLE_INPUTS | {"staging": f"({_MIGRATED_LEGACY})"}

STORE_SETUP = " UNION ALL ".join(
    f"""
    SELECT '{spec.name}' AS table_name, '{column.name}' AS column_name, {position} AS position,
           '{column.dataType.simpleString()}' AS data_type, count(*) AS row_count,
           count(*) FILTER ({column.name} IS NULL) AS null_count,
           {column.name in spec.key} AS is_key, {column.name in spec.required} AS required
    FROM {_IMPORT_SOURCES[spec.name]}"""
    for spec in CORE_TABLES
    for position, column in enumerate(spec.schema, start=1)
)

STAGING_MIGRATION = f"""
SELECT {STAGING_COLUMNS}, 'new' AS origin FROM entity_staging
UNION ALL
SELECT {STAGING_COLUMNS}, 'legacy' FROM ({_MIGRATED_LEGACY}) ANTI JOIN entity_staging USING (entity_id)"""

# Assumes that the target database starts empty.
PUBLISH_TO_DATABASE = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS upserted_rows, count(*) AS database_rows FROM {source}"
    for table, source in CORE_TABLE_INPUTS.items()
)
