"""DuckDB SQL equivalents of the history queries, run against views named after the input tables."""

from firmtrace.queries.feed_sql import RUN_TIME
from firmtrace.sources.schemas import BOOLEAN, TRACKED_ATTRIBUTES

TRACKED_COLUMNS = ", ".join(TRACKED_ATTRIBUTES)

# Each version with its chronological row number n within the entity.
ORDERED_VERSIONS = """
SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY valid_from, version_id) AS n FROM entity_history"""

# Each version v left-joined to the previous version p of the same entity.
WITH_PREDECESSOR = f"""
({ORDERED_VERSIONS}) v LEFT JOIN ({ORDERED_VERSIONS}) p ON p.entity_id = v.entity_id AND p.n = v.n - 1"""


def differs(left: str, right: str, columns=tuple(TRACKED_ATTRIBUTES)) -> str:
    """Return a SQL predicate for whether two rows differ in any of ``columns``, treating null as '' or false."""
    null_defaults = {
        column: "false" if TRACKED_ATTRIBUTES[column] == BOOLEAN else "''"
        for column in columns
    }
    predicates = [
        f"coalesce({left}.{name}, {default}) <> coalesce({right}.{name}, {default})"
        for name, default in null_defaults.items()
    ]
    return f"({' OR '.join(predicates)})"


def apply_scd2_sql(staging_sql: str) -> str:
    """Return SQL for the history, with version numbers, after merging in the rows of ``staging_sql``."""
    return f"""
    WITH staged AS ({staging_sql}), judged AS (
        SELECT h.*, (h.is_current AND (s.is_deleted OR (NOT s.is_deleted AND {differs("h", "s")}))) IS true AS ends
        FROM entity_history h LEFT JOIN staged s USING (entity_id)
    ), versions AS (
        SELECT version_id, entity_id, {TRACKED_COLUMNS}, valid_from,
               CASE WHEN ends THEN {RUN_TIME} ELSE valid_to END AS valid_to, is_current AND NOT ends AS is_current
        FROM judged
        UNION ALL
        SELECT NULL, entity_id, {TRACKED_COLUMNS}, {RUN_TIME}, NULL, true
        FROM staged
        WHERE NOT is_deleted AND entity_id NOT IN (SELECT entity_id FROM judged WHERE is_current AND NOT ends)
    )
    SELECT entity_id, row_number() OVER (PARTITION BY entity_id ORDER BY version_id NULLS LAST) AS version_no,
           * EXCLUDE (entity_id, version_id)
    FROM versions"""


def replay_scd2_sql(states_sql: str) -> str:
    """Return SQL that replays ``states_sql`` (one row per entity and batch timestamp) into numbered versions."""
    return f"""
    WITH states AS (
        SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY batch_ts) AS step
        FROM ({states_sql}) WHERE is_deleted IS NOT NULL
    ), turns AS (
        SELECT s.*, lead(s.batch_ts) OVER (PARTITION BY s.entity_id ORDER BY s.batch_ts) AS ended
        FROM states s LEFT JOIN states p ON p.entity_id = s.entity_id AND p.step = s.step - 1
        WHERE s.is_deleted OR p.is_deleted IS NOT false OR {differs("s", "p")}
    )
    SELECT entity_id, row_number() OVER (PARTITION BY entity_id ORDER BY batch_ts) AS version_no, {TRACKED_COLUMNS},
           batch_ts AS valid_from, ended AS valid_to, ended IS NULL AS is_current
    FROM turns WHERE NOT is_deleted"""


def versions_as_of_sql(timestamp_expr: str) -> str:
    """Return SQL that selects each entity's version as of the SQL expression ``timestamp_expr``."""
    return f"""
    SELECT entity_id, version_id, {TRACKED_COLUMNS}, valid_from, valid_to
    FROM entity_history WHERE valid_from <= {timestamp_expr}
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY valid_from DESC, version_id DESC) = 1
        AND (valid_to IS NULL OR valid_to > {timestamp_expr})"""


SCD2_APPLY = apply_scd2_sql("FROM entity_staging")

SCD2_CLASSIFY = f"""
SELECT entity_id, action,
       CASE action WHEN 'deleted' THEN open_rows WHEN 'changed' THEN differing ELSE 0 END AS closes,
       action IN ('new', 'revived') OR (action = 'changed' AND differing = open_rows) AS opens
FROM (
    SELECT coalesce(s.entity_id, h.entity_id) AS entity_id,
           count(*) FILTER (is_current) AS open_rows,
           count(*) FILTER (is_current AND {differs("s", "h")}) AS differing,
           CASE WHEN s.entity_id IS NULL THEN 'absent' WHEN is_deleted IS NULL THEN 'unknown'
                WHEN is_deleted AND open_rows > 0 THEN 'deleted' WHEN is_deleted THEN 'ignored'
                WHEN h.entity_id IS NULL THEN 'new' WHEN open_rows = 0 THEN 'revived'
                WHEN differing > 0 THEN 'changed' ELSE 'unchanged' END AS action
    FROM entity_staging s FULL JOIN entity_history h ON h.entity_id = s.entity_id
    GROUP BY s.entity_id, h.entity_id, is_deleted
)
WHERE action <> 'absent' OR open_rows > 0"""

SCD2_REPLAY = replay_scd2_sql("""
    FROM entity_loads WHERE entity_id IS NOT NULL
    QUALIFY load_id = max(load_id) OVER (PARTITION BY entity_id, batch_ts)""")

SCD2_LATE_MERGE = replay_scd2_sql(
    f"""
    WITH kept AS (
        SELECT *, lead(valid_from) OVER (PARTITION BY entity_id ORDER BY valid_from, version_id) AS next_from
        FROM entity_history WHERE valid_to IS NULL OR valid_to > valid_from
    )
    FROM (
        SELECT entity_id, batch_ts, 1 AS priority, load_id AS id, is_deleted, {TRACKED_COLUMNS}
        FROM entity_loads WHERE entity_id IS NOT NULL AND is_deleted IS NOT NULL
        UNION ALL
        SELECT entity_id, valid_from, 0, version_id, false, {TRACKED_COLUMNS} FROM kept
        UNION ALL
        SELECT entity_id, valid_to, 0, version_id, true, {TRACKED_COLUMNS}
        FROM kept WHERE valid_to IS NOT NULL AND (next_from IS NULL OR next_from > valid_to)
    )
    QUALIFY row_number() OVER (PARTITION BY entity_id, batch_ts ORDER BY priority DESC, id DESC) = 1"""
)

SCD2_CURRENT = f"""
SELECT entity_id, version_id, {TRACKED_COLUMNS}, valid_from, count(*) OVER (PARTITION BY entity_id) AS current_rows
FROM entity_history WHERE is_current
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY valid_from DESC, version_id DESC) = 1"""

SCD2_COUNTS = """
SELECT count(*) AS versions, count(*) FILTER (is_current) AS current_versions, count(DISTINCT entity_id) AS entities,
       entities - count(DISTINCT entity_id) FILTER (is_current) AS closed_entities,
       coalesce(max(own_versions), 0) AS max_versions
FROM (SELECT *, count(*) OVER (PARTITION BY entity_id) AS own_versions FROM entity_history)"""

SCD2_RETRACK = f"""
SELECT entity_id, version_no, first(legal_form ORDER BY n) AS legal_form,
       first(industry_code ORDER BY n) AS industry_code, min(valid_from) AS valid_from,
       last(valid_to ORDER BY n) AS valid_to, last(is_current ORDER BY n) AS is_current, count(*) AS merged
FROM (
    SELECT v.*, count(*) FILTER (
        p.valid_to IS DISTINCT FROM v.valid_from OR {differs("v", "p", ["legal_form", "industry_code"])}
    ) OVER (PARTITION BY v.entity_id ORDER BY v.n) AS version_no
    FROM {WITH_PREDECESSOR}
)
GROUP BY entity_id, version_no"""

# The maximum valid_to among the entity's earlier versions, treating null as infinity.
_MAX_PRIOR_VALID_TO = """max(coalesce(valid_to, 'infinity')) OVER (
    PARTITION BY entity_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

HISTORY_AUDIT = f"""
WITH ordered AS ({ORDERED_VERSIONS})
SELECT version_id, 'empty' AS issue, entity_id FROM ordered WHERE valid_to <= valid_from
UNION ALL
SELECT version_id, 'flag', entity_id FROM ordered WHERE is_current = (valid_to IS NOT NULL)
UNION ALL
SELECT version_id, 'overlap', entity_id FROM ordered QUALIFY {_MAX_PRIOR_VALID_TO} > valid_from
UNION ALL
SELECT version_id, 'extra_current', entity_id FROM ordered WHERE is_current
QUALIFY n < max(n) OVER (PARTITION BY entity_id)
UNION ALL
SELECT v.version_id, 'needless', v.entity_id FROM {WITH_PREDECESSOR}
WHERE p.valid_to = v.valid_from AND NOT {differs("v", "p")}"""

HISTORY_FIELD_CHANGES = " UNION ALL ".join(
    f"""
    SELECT v.version_id, '{field}' AS field, v.entity_id, v.valid_from AS changed_at,
           p.{field}::VARCHAR AS old_value, v.{field}::VARCHAR AS new_value
    FROM {WITH_PREDECESSOR} WHERE v.n > 1 AND {differs("v", "p", [field])}"""
    for field in TRACKED_ATTRIBUTES
)

HISTORY_LIFESPANS = f"""
WITH kept AS (
    FROM ({ORDERED_VERSIONS}) WHERE valid_to IS NULL OR valid_to > valid_from
), marked AS (
    SELECT *, if({_MAX_PRIOR_VALID_TO} >= valid_from, 0, 1) AS begins FROM kept
), spans AS (
    SELECT entity_id, span_no, min(valid_from) AS started_at,
           CASE WHEN bool_and(valid_to IS NOT NULL) THEN max(valid_to) END AS ended_at, count(*) AS versions
    FROM (SELECT *, (sum(begins) OVER (PARTITION BY entity_id ORDER BY n))::INT AS span_no FROM marked)
    GROUP BY entity_id, span_no
)
SELECT *, epoch_us(started_at) - epoch_us(lag(ended_at) OVER (PARTITION BY entity_id ORDER BY span_no)) AS gap_us
FROM spans"""

HISTORY_AS_OF = versions_as_of_sql("TIMESTAMPTZ '2025-01-01 00:00:00+00'")

# When an entity's versions share a valid_from, only the one with the highest version_id can take effect.
_DEDUPLICATED_VERSIONS = "FROM entity_history QUALIFY version_id = max(version_id) OVER (PARTITION BY entity_id, valid_from)"

CHANGES_POINT_IN_TIME = f"""
SELECT n.*, h.version_id, h.name, h.legal_form, h.industry_code, h.bankrupt
FROM (SELECT change_id, entity_id, min(changed_at) AS changed_at FROM change_feed GROUP BY ALL) n
ASOF LEFT JOIN ({_DEDUPLICATED_VERSIONS}) v ON v.entity_id = n.entity_id AND n.changed_at >= v.valid_from
LEFT JOIN entity_history h ON h.version_id = v.version_id AND coalesce(h.valid_to, 'infinity') > n.changed_at"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN {differs('a', 'b', [field])} THEN '{field}' END"
    for field in TRACKED_ATTRIBUTES
)

HISTORY_SNAPSHOT_DIFF = f"""
SELECT entity_id,
       CASE WHEN a.version_id IS NULL THEN 'added' WHEN b.version_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       a.version_id AS old_version_id, b.version_id AS new_version_id,
       CASE WHEN change = 'changed' THEN concat_ws(',', {_CHANGED_FIELDS}) END AS changed_fields
FROM ({HISTORY_AS_OF}) a FULL JOIN ({versions_as_of_sql("TIMESTAMPTZ '2026-01-01 00:00:00+00'")}) b USING (entity_id)
WHERE a.version_id IS NULL OR b.version_id IS NULL OR {differs("a", "b")}"""

HISTORY_MONTHLY_STOCK = f"""
SELECT moment::DATE AS month, coalesce(industry_code[:2], '') AS division, count(*) AS entities,
       count(*) FILTER (bankrupt) AS bankrupt_entities, count(*) FILTER (in_liquidation) AS liquidating_entities
FROM (
    SELECT entity_id, unnest(generate_series(
        TIMESTAMPTZ '2021-01-01 00:00:00+00', TIMESTAMPTZ '2026-09-01 00:00:00+00', INTERVAL 1 MONTH
    )) AS moment
    FROM (SELECT DISTINCT entity_id FROM entity_history)
) m ASOF JOIN ({_DEDUPLICATED_VERSIONS}) v ON v.entity_id = m.entity_id AND moment >= valid_from
WHERE valid_to IS NULL OR valid_to > moment
GROUP BY ALL"""

STATUS_TRANSITIONS = f"""
WITH versions AS (
    SELECT *, CASE WHEN bankrupt THEN 'bankrupt' WHEN in_liquidation THEN 'liquidating' ELSE 'active' END AS status,
           valid_to IS NOT NULL
               AND coalesce(lead(valid_from) OVER (PARTITION BY entity_id ORDER BY n) > valid_to, true) AS lapses
    FROM ({ORDERED_VERSIONS})
)
SELECT date_trunc('month', moment)::DATE AS month, from_status, to_status, count(*) AS transitions
FROM (
    SELECT valid_to AS moment, status AS from_status, 'none' AS to_status FROM versions WHERE lapses
    UNION ALL
    SELECT valid_from, lag(if(lapses, 'none', status), 1, 'none') OVER (PARTITION BY entity_id ORDER BY n), status
    FROM versions
)
WHERE from_status <> to_status
GROUP BY ALL"""

RELOCATION_FLOWS = f"""
WITH flows AS (
    SELECT year(valid_from) AS year, from_city, city AS to_city,
           count(*) AS moves, count(DISTINCT entity_id) AS entities
    FROM (
        SELECT *, lag(city) OVER (PARTITION BY entity_id ORDER BY n) AS from_city
        FROM ({ORDERED_VERSIONS}) WHERE city <> ''
    )
    WHERE from_city <> city GROUP BY ALL
)
SELECT f.*, f.moves - coalesce(back.moves, 0) AS net_moves
FROM flows f LEFT JOIN flows back ON back.year = f.year AND back.from_city = f.to_city AND back.to_city = f.from_city"""

COHORT_SURVIVAL = f"""
WITH lives AS (
    SELECT coalesce(first(legal_form ORDER BY n), '') AS form, min(valid_from) AS began,
           min(valid_from) FILTER (bankrupt) AS failed_at,
           coalesce(last(valid_to ORDER BY n), TIMESTAMPTZ '2026-08-13 00:00:00+00') AS left_at
    FROM ({ORDERED_VERSIONS}) GROUP BY entity_id HAVING first(bankrupt ORDER BY n) IS NOT true
), exits AS (
    SELECT form AS legal_form,
           greatest((epoch_us(coalesce(failed_at, left_at)) - epoch_us(began)) // (30 * 86400000000), 0) AS period,
           count(failed_at) AS failed, count(*) - count(failed_at) AS censored
    FROM lives GROUP BY ALL
), risks AS (
    SELECT legal_form, period,
           (SELECT sum(failed + censored) FROM exits o WHERE o.legal_form = e.legal_form AND o.period >= e.period)
               ::BIGINT AS at_risk,
           failed, censored
    FROM exits e
)
SELECT *, product(1 - failed / at_risk) OVER (PARTITION BY legal_form ORDER BY period) AS survival FROM risks"""
