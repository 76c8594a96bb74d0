"""DuckDB SQL equivalents of the edge table queries, run against views named after the input tables."""

from firmtrace.defaults import GROUP_INDUSTRY, REPORT_DAY, TRIAL_HITS, TRIAL_SEEDS
from firmtrace.queries.entities_sql import BODY_OBJECT
from firmtrace.queries.feed_sql import page_items_sql
from firmtrace.queries.ownership_sql import (
    HIERARCHY_PATHS,
    STORED_EDGES,
    ownership_report_sql,
    edge_fractions_sql,
)

SOLVENT_HITS = f"""
SELECT item ->> 'organisasjonsnummer' AS entity_id, page_id, position, item ->> '$.naeringskode1.kode' AS industry_code,
       (item -> 'erIKonsern')::VARCHAR = 'true' AS in_group
FROM ({page_items_sql("search_pages", "enheter")})
WHERE entity_id IS NOT NULL AND starts_with(industry_code, '{GROUP_INDUSTRY}')
  AND (item -> 'konkurs')::VARCHAR = 'false'"""


def latest_listings_sql(hits_sql: str) -> str:
    return f"""
    SELECT entity_id, page_id, position, industry_code FROM ({hits_sql}) WHERE in_group
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY page_id DESC, position DESC) = 1"""


GROUP_SEEDS = latest_listings_sql(SOLVENT_HITS)

FIRST_HITS = f"""
SELECT row_number() OVER (ORDER BY hit_no) AS seed_no, *
FROM (SELECT *, row_number() OVER (ORDER BY page_id, position) AS hit_no FROM ({SOLVENT_HITS}))
WHERE hit_no <= {TRIAL_HITS} AND in_group
QUALIFY seed_no <= {TRIAL_SEEDS}"""

GROUP_SEEDS_FIRST = f"SELECT seed_no, hit_no, entity_id FROM ({FIRST_HITS})"

TREE_TO_EDGES = f"""
WITH RECURSIVE nodes(tree_id, fetched_at, place, node) AS (
    SELECT tree_id, fetched_at, []::BIGINT[], {BODY_OBJECT} FROM group_trees WHERE status = 200
    UNION ALL
    SELECT tree_id, fetched_at, list_append(place, generate_subscripts(children, 1)), unnest(children)
    FROM (SELECT tree_id, fetched_at, place, node -> '$.children[*]' AS children FROM nodes)
)
FROM (
    SELECT tree_id, row_number() OVER (PARTITION BY tree_id ORDER BY place) AS position, len(place) AS depth,
           node ->> 'parentOrganisasjonsnummer' AS parent_id, node ->> 'organisasjonsnummer' AS child_id,
           node ->> 'grunnlag' AS basis, fetched_at
    FROM nodes WHERE len(place) > 0
)
WHERE parent_id <> '' AND child_id <> ''"""


def upsert_edges_sql(observations_sql: str, order_by: str) -> str:
    """Return SQL for the edge table after upserting each pair's last observation, ordered by ``order_by``."""
    return f"""
    SELECT parent_id, child_id, if(sightings IS NULL, old_basis, new_basis) AS basis,
           coalesce(sightings, 0) AS sightings,
           CASE WHEN sightings IS NULL THEN 'kept' WHEN was_stored IS NULL THEN 'inserted'
                WHEN old_basis IS DISTINCT FROM new_basis THEN 'changed' ELSE 'same' END AS action
    FROM (SELECT parent_id, child_id, basis AS old_basis, true AS was_stored FROM group_edges)
    FULL JOIN (
        SELECT parent_id, child_id, last(basis ORDER BY {order_by}) AS new_basis, count(*) AS sightings
        FROM ({observations_sql}) GROUP BY ALL
    ) USING (parent_id, child_id)"""


def seed_trees_sql(seeds_sql: str) -> str:
    """Return SQL that selects the latest tree lookup for each seed."""
    return f"""
    SELECT tree_id, page_id, position AS list_position, status = 200 AND ({BODY_OBJECT}) IS NOT NULL AS readable
    FROM ({seeds_sql}) JOIN group_trees ON request_id = entity_id
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY fetched_at DESC, tree_id DESC) = 1"""


def refresh_edges_sql(seeds_sql: str) -> str:
    observations_sql = (
        f"FROM ({seed_trees_sql(seeds_sql)}) JOIN ({TREE_TO_EDGES}) USING (tree_id)"
    )
    return upsert_edges_sql(observations_sql, "page_id, list_position, position")


EDGE_UPSERT = upsert_edges_sql(TREE_TO_EDGES, "fetched_at, tree_id, position")

EDGE_DEDUP = f"SELECT parent_id, child_id, basis, sightings FROM ({EDGE_UPSERT}) WHERE sightings > 0"

GROUP_REFRESH = ownership_report_sql(refresh_edges_sql(GROUP_SEEDS))

GROUP_REFRESH_RESTART = f"""
WITH counts AS (
    SELECT (SELECT count(*) FROM ({GROUP_SEEDS})) AS seeds,
           (SELECT count(*) FROM ({seed_trees_sql(GROUP_SEEDS)}) WHERE readable) AS trees,
           coalesce(sum(sightings), 0)::BIGINT AS raw_edges, count(*) FILTER (sightings > 0) AS unique_edges,
           count(*) FILTER (action = 'inserted') AS inserted, count(*) FILTER (action = 'changed') AS changed,
           count(*) AS stored_edges
    FROM ({refresh_edges_sql(GROUP_SEEDS)})
)
SELECT 1 AS run, *, NULL::BIGINT AS paths FROM counts
UNION ALL
SELECT 2, * REPLACE (0 AS inserted, 0 AS changed), (SELECT count(*) FROM ({GROUP_REFRESH})) FROM counts"""

GROUP_REFRESH_IMPACT = f"""
SELECT path, root_id, node_id,
       CASE WHEN a.depth IS NULL THEN 'added' WHEN b.depth IS NULL THEN 'removed' ELSE 'reshared' END AS change,
       a.share_pct AS old_share_pct, b.share_pct AS new_share_pct
FROM ({HIERARCHY_PATHS}) a FULL JOIN ({ownership_report_sql(EDGE_UPSERT)}) b USING (path, root_id, node_id)
WHERE a.depth IS NULL OR b.depth IS NULL OR a.share_pct IS DISTINCT FROM b.share_pct"""

EDGE_SHARES = rf"""
SELECT *, CASE WHEN basis IS NULL THEN 'default' WHEN fraction IS NULL THEN 'unreadable'
               WHEN regexp_full_match(basis, '[0-9]+(\.[0-9]+)? ?%?') THEN 'plain' ELSE 'suspect' END AS reading
FROM ({edge_fractions_sql(STORED_EDGES)})"""

EDGE_AUDIT = f"""
SELECT parent_id, child_id, unnest(list_filter([
    CASE WHEN parent_id = child_id THEN 'self_loop' END,
    CASE WHEN p.entity_id IS NULL THEN 'unknown_parent' WHEN p.is_deleted THEN 'deleted_parent' END,
    CASE WHEN c.entity_id IS NULL THEN 'unknown_child' WHEN c.is_deleted THEN 'deleted_child' END,
    CASE WHEN claimed > 1 THEN 'over_owned' END
], lambda issue: issue IS NOT NULL)) AS issue
FROM (
    SELECT *, sum(if(fraction > 2, 2, fraction)::DECIMAL(18, 14)) OVER (PARTITION BY child_id) AS claimed
    FROM ({edge_fractions_sql(STORED_EDGES)})
)
LEFT JOIN entity_staging p ON p.entity_id = parent_id
LEFT JOIN entity_staging c ON c.entity_id = child_id"""

STALE_EDGES = f"""
SELECT parent_id, child_id, basis, seen_on, len(parents) AS present_parents, list_min(parents) AS new_parent_id
FROM group_edges JOIN (
    SELECT child_id, fetched_at::DATE AS seen_on, list(DISTINCT parent_id) AS parents
    FROM ({TREE_TO_EDGES}) GROUP BY child_id, seen_on
    QUALIFY seen_on = max(seen_on) OVER (PARTITION BY child_id)
) USING (child_id)
WHERE NOT list_contains(parents, parent_id)"""

EDGE_PRUNE = f"""
WITH present AS (
    SELECT DISTINCT parent_id, child_id FROM ({TREE_TO_EDGES})
    QUALIFY fetched_at::DATE = max(fetched_at::DATE) OVER (PARTITION BY child_id)
)
SELECT parent_id, child_id, basis, action FROM ({EDGE_UPSERT})
WHERE (parent_id, child_id) IN (SELECT (parent_id, child_id) FROM present)
   OR child_id NOT IN (SELECT child_id FROM present)
UNION ALL
SELECT parent_id, child_id, basis, 'removed' FROM ({STALE_EDGES})"""

EDGE_HISTORY = f"""
WITH daily AS (
    SELECT parent_id, child_id, fetched_at::DATE AS day, [last(basis ORDER BY fetched_at, tree_id, position)] AS state
    FROM ({TREE_TO_EDGES}) GROUP BY parent_id, child_id, day
), turns AS (
    FROM (SELECT DISTINCT parent_id, child_id FROM daily)
    JOIN (SELECT DISTINCT child_id, day FROM daily) USING (child_id)
    LEFT JOIN daily USING (parent_id, child_id, day)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY parent_id, child_id ORDER BY day)
)
SELECT parent_id, child_id, day AS valid_from,
       lead(day) OVER (PARTITION BY parent_id, child_id ORDER BY day) AS valid_to,
       state[1] AS basis, valid_to IS NULL AS is_current
FROM turns QUALIFY state IS NOT NULL"""

HIERARCHY_AS_OF = ownership_report_sql(
    f"""
    FROM ({EDGE_HISTORY}) WHERE valid_from <= '{REPORT_DAY}' AND (valid_to IS NULL OR valid_to > '{REPORT_DAY}')"""
)
