"""Expected results of the ownership queries, written in DuckDB SQL over views named after the input tables."""

from firmtrace.defaults import REPORT_HEAD_ROWS
from firmtrace.queries.history_sql import SCD2_CURRENT


def edge_fractions_sql(edges_sql: str) -> str:
    return f"""
    SELECT parent_id, child_id, basis,
           if(basis IS NULL, 1, try_cast(array_to_string(regexp_extract_all(basis, '[0-9.]'), '') AS DOUBLE) / 100)
               AS fraction
    FROM ({edges_sql})"""


def root_paths_sql(edges_sql: str) -> str:
    """Build the SQL for every simple path from a root, with its node ``ids`` and the ``product`` of its fractions."""
    return f"""
    WITH RECURSIVE stakes AS ({edge_fractions_sql(edges_sql)}), chain(ids, product) AS (
        SELECT [parent_id], 1::DOUBLE FROM (SELECT parent_id FROM stakes EXCEPT SELECT child_id FROM stakes)
        UNION ALL
        SELECT list_append(ids, child_id), product * fraction
        FROM chain JOIN stakes ON parent_id = ids[-1] AND NOT list_contains(ids, child_id)
    )
    SELECT ids[1] AS root_id, ids[-1] AS node_id, len(ids) - 1 AS depth, array_to_string(ids, ' > ') AS path, *
    FROM chain"""


def ownership_report_sql(edges_sql: str) -> str:
    """Build the ownership report SQL. Doubles approximate the exact products, so an epsilon makes ties round up."""
    return f"""
    SELECT root_id, node_id, depth, path,
           try_cast(floor(product * 10000 * (1 + 1e-14) + 0.5) / 100 AS DECIMAL(18, 2)) AS share_pct
    FROM ({root_paths_sql(edges_sql)})"""


STORED_EDGES = "FROM group_edges"
ENTITIES = "SELECT parent_id AS entity_id FROM group_edges UNION SELECT child_id FROM group_edges"

HIERARCHY_PATHS = ownership_report_sql(STORED_EDGES)

HIERARCHY_HEAD = f"""
SELECT row_number() OVER (ORDER BY root_id, depth, node_id, path) AS position, *,
       greatest(count(*) OVER () - {REPORT_HEAD_ROWS}, 0) AS remaining
FROM ({HIERARCHY_PATHS}) QUALIFY position <= {REPORT_HEAD_ROWS}"""

HIERARCHY_ROOTS = """
SELECT parent_id AS root_id, count(*) AS children
FROM group_edges WHERE parent_id NOT IN (SELECT child_id FROM group_edges) GROUP BY ALL"""

HIERARCHY_NAMED = f"""
SELECT root_id, node_id, depth, path, string_agg(coalesce(nullif(name, ''), id), ' > ' ORDER BY place) AS named_path,
       bool_and(version_id IS NOT NULL) AS all_current
FROM (SELECT *, unnest(ids) AS id, generate_subscripts(ids, 1) AS place FROM ({root_paths_sql(STORED_EDGES)}))
LEFT JOIN ({SCD2_CURRENT}) ON entity_id = id
GROUP BY ALL"""

EFFECTIVE_OWNERSHIP = f"""
SELECT root_id, node_id, count(*) AS paths, count(*) - count(product) AS unknown_paths,
       min(depth) AS min_depth, max(depth) AS max_depth, 100 * sum(product) AS share_pct
FROM ({root_paths_sql(STORED_EDGES)}) WHERE depth > 0 GROUP BY ALL"""

ANCESTOR_CLOSURE = """
WITH RECURSIVE walk(ids) AS (
    SELECT DISTINCT [parent_id] FROM group_edges
    UNION ALL
    SELECT list_append(ids, child_id)
    FROM walk JOIN group_edges ON parent_id = ids[-1] AND NOT list_contains(ids, child_id)
)
SELECT ids[1] AS ancestor_id, ids[-1] AS descendant_id, min(len(ids)) - 1 AS distance
FROM walk WHERE len(ids) > 1 GROUP BY ALL"""

MEMBERSHIPS = f"""
SELECT root_id, root_id AS entity_id, 0 AS distance FROM ({HIERARCHY_ROOTS})
UNION ALL
SELECT root_id, descendant_id, distance FROM ({HIERARCHY_ROOTS}) JOIN ({ANCESTOR_CLOSURE}) ON ancestor_id = root_id"""

ULTIMATE_CONTROLLER = f"""
WITH RECURSIVE direct AS (
    SELECT entity_id, first(parent_id ORDER BY fraction DESC, parent_id) AS direct_id
    FROM ({ENTITIES})
    LEFT JOIN ({edge_fractions_sql(STORED_EDGES)}) ON child_id = entity_id AND parent_id <> child_id AND fraction > 0.5
    GROUP BY entity_id
), chain(entity_id, controller_id, distance) AS (
    SELECT entity_id, entity_id, 0 FROM direct WHERE direct_id IS NULL
    UNION ALL
    SELECT d.entity_id, controller_id, distance + 1 FROM chain c JOIN direct d ON d.direct_id = c.entity_id
)
SELECT *, controller_id IS NULL AS looped FROM direct LEFT JOIN chain USING (entity_id)"""

UNREACHABLE_ENTITIES = f"""
SELECT entity_id, (SELECT count(*) FROM group_edges WHERE child_id = entity_id) AS parents,
       (SELECT count(*) FROM group_edges WHERE parent_id = entity_id) AS children
FROM ({ENTITIES}) WHERE entity_id NOT IN (SELECT node_id FROM ({HIERARCHY_PATHS}))"""

OWNERSHIP_CYCLES = """
WITH RECURSIVE reaches(a, b) AS (
    SELECT parent_id, child_id FROM group_edges UNION SELECT a, child_id FROM reaches JOIN group_edges ON parent_id = b
), circles AS (
    SELECT x.a AS entity_id, min(x.b) AS circle_id, count(*) AS members
    FROM reaches x JOIN reaches y ON y.a = x.b AND y.b = x.a GROUP BY x.a
)
SELECT *, circle_id IN (
    SELECT inside.circle_id
    FROM group_edges JOIN circles inside ON inside.entity_id = child_id LEFT JOIN circles o ON o.entity_id = parent_id
    WHERE o.circle_id IS DISTINCT FROM inside.circle_id
) AS has_outside_owner
FROM circles"""

GROUP_COMPONENTS = f"""
WITH RECURSIVE links(a, b) AS (
    SELECT parent_id, child_id FROM group_edges UNION ALL SELECT child_id, parent_id FROM group_edges
), labels(entity_id, label) AS (
    SELECT entity_id, entity_id FROM ({ENTITIES})
    UNION
    SELECT b, label FROM labels JOIN links ON a = entity_id AND label < b
)
SELECT *, count(*) OVER network AS members,
       count(*) FILTER (entity_id NOT IN (SELECT child_id FROM group_edges)) OVER network AS roots
FROM (SELECT entity_id, min(label) AS network_id FROM labels GROUP BY ALL)
WINDOW network AS (PARTITION BY network_id)"""

GROUP_PROFILE = f"""
WITH staged AS (
    SELECT root_id, distance, s.* FROM ({MEMBERSHIPS}) m LEFT JOIN entity_staging s ON s.entity_id = m.entity_id
), divisions AS (
    SELECT root_id, industry_code[:2] AS division, count(*) AS size
    FROM staged WHERE NOT is_deleted AND industry_code <> '' GROUP BY ALL
)
SELECT root_id, any_value(name) FILTER (distance = 0) AS root_name, count(*) AS members, max(distance) AS max_depth,
       count(*) FILTER (NOT is_deleted) AS live_members,
       count(*) FILTER (NOT is_deleted AND bankrupt) AS bankrupt_members,
       count(*) FILTER (entity_id IS NULL) AS unstaged_members,
       (SELECT first(division ORDER BY size DESC, division) FROM divisions d WHERE d.root_id = g.root_id)
           AS main_division
FROM staged g GROUP BY root_id"""

GROUP_BANKRUPTCY_TIMELINE = f"""
SELECT root_id, year(failed_at) AS year, count(*) AS bankruptcies, min(failed_at) AS first_at,
       (sum(count(*)) OVER (PARTITION BY root_id ORDER BY year(failed_at)))::BIGINT AS cumulative, members
FROM (SELECT *, count(*) OVER (PARTITION BY root_id) AS members FROM ({MEMBERSHIPS}))
JOIN (SELECT entity_id, min(valid_from) AS failed_at FROM entity_history WHERE bankrupt GROUP BY ALL) USING (entity_id)
GROUP BY root_id, year(failed_at), members"""

DISTRESS_EXPOSURE = f"""
WITH live AS (
    SELECT entity_id, bankrupt IS true OR in_liquidation IS true AS distressed FROM entity_staging WHERE NOT is_deleted
)
SELECT descendant_id AS entity_id, count(*) AS distressed_owners,
       first(ancestor_id ORDER BY distance, ancestor_id) AS nearest_id, min(distance) AS distance
FROM ({ANCESTOR_CLOSURE})
WHERE ancestor_id IN (SELECT entity_id FROM live WHERE distressed)
  AND descendant_id IN (SELECT entity_id FROM live WHERE NOT distressed)
GROUP BY descendant_id"""
