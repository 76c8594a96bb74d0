"""DuckDB reference SQL for the entity queries, run against views named after the input tables."""

from firmtrace.sources.schemas import ATTRIBUTES, LANDED_TABLES, STAGING

ATTRIBUTE_COLUMNS = ", ".join(ATTRIBUTES)
STAGING_COLUMNS = ", ".join(STAGING.columns)

# The response body parsed as JSON, or null if it is not a well-formed object.
BODY_OBJECT = "CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END"


def _invalid_date_sql(field: str) -> str:
    text = f"(doc ->> '{field}')"
    return f"""{text} IS NOT NULL AND NOT (
        regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {text} NOT LIKE '0000%' AND try_cast({text} AS DATE) IS NOT NULL)"""


ROUTED_RESPONSES = f"""
SELECT *, CASE WHEN status = 410 THEN 'tombstone' WHEN status = 404 THEN 'skip'
               WHEN reason IS NULL THEN 'load' ELSE 'fail' END AS route
FROM (
    SELECT *, CASE
        WHEN status IN (404, 410) THEN NULL
        WHEN status >= 400 THEN 'http'
        WHEN doc IS NULL THEN 'malformed'
        WHEN (doc ->> 'organisasjonsnummer') IS NULL THEN 'no_key'
        WHEN ({_invalid_date_sql("registreringsdatoEnhetsregisteret")}) OR ({_invalid_date_sql("slettedato")}) THEN 'bad_date'
        WHEN json_type(doc, 'konkurs') NOT IN ('NULL', 'BOOLEAN')
          OR json_type(doc, 'underAvvikling') NOT IN ('NULL', 'BOOLEAN') THEN 'bad_flag'
    END AS reason
    FROM (SELECT *, CASE WHEN status <> 410 THEN {BODY_OBJECT} END AS doc FROM entity_responses)
)"""

RESPONSE_ROUTING = (
    f"SELECT response_id, request_id, status, route, reason FROM ({ROUTED_RESPONSES})"
)

ENTITY_FLATTEN = f"""
SELECT response_id,
       CASE WHEN status = 410 THEN request_id ELSE doc ->> 'organisasjonsnummer' END AS entity_id,
       doc ->> 'navn' AS name,
       doc ->> '$.organisasjonsform.kode' AS legal_form,
       doc ->> '$.naeringskode1.kode' AS industry_code,
       doc ->> '$.naeringskode1.beskrivelse' AS industry_desc,
       CASE WHEN status <> 410
            THEN coalesce(list_aggregate(doc ->> '$.forretningsadresse.adresse[*]', 'string_agg', ', '), '')
       END AS address,
       doc ->> '$.forretningsadresse.postnummer' AS postal_code,
       doc ->> '$.forretningsadresse.poststed' AS city,
       doc ->> '$.forretningsadresse.kommunenummer' AS municipality,
       (doc ->> 'konkurs') = 'true' AS bankrupt,
       (doc ->> 'underAvvikling') = 'true' AS in_liquidation,
       try_cast(doc ->> 'registreringsdatoEnhetsregisteret' AS DATE) AS registered_on,
       fetched_at,
       status = 410 OR (doc ->> 'respons_klasse') IS NOT DISTINCT FROM 'SlettetEnhet'
           OR (doc ->> 'slettedato') IS NOT NULL AS is_deleted,
       try_cast(doc ->> 'slettedato' AS DATE) AS deleted_on
FROM ({ROUTED_RESPONSES})
WHERE route IN ('load', 'tombstone')"""

ENTITY_DELETIONS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY fetched_at, response_id) AS n FROM ({ENTITY_FLATTEN})
), marks AS (
    SELECT entity_id, max(n) AS last_n, coalesce(max(n) FILTER (NOT is_deleted), 0) AS live_n FROM numbered GROUP BY ALL
)
SELECT m.entity_id,
       CASE WHEN r.status = 410 THEN 'gone'
            WHEN (r.doc ->> 'respons_klasse') IS DISTINCT FROM 'SlettetEnhet' THEN 'date'
            WHEN newest.deleted_on IS NULL THEN 'class' ELSE 'both' END AS signal,
       newest.deleted_on, turn.fetched_at AS deleted_since, live.name AS last_live_name
FROM marks m
JOIN numbered newest ON newest.entity_id = m.entity_id AND newest.n = m.last_n AND newest.is_deleted
JOIN ({ROUTED_RESPONSES}) r ON r.response_id = newest.response_id
JOIN numbered turn ON turn.entity_id = m.entity_id AND turn.n = m.live_n + 1
LEFT JOIN numbered live ON live.entity_id = m.entity_id AND live.n = m.live_n"""

RESPONSE_FIELD_PROFILE = f"""
SELECT f.key AS field,
       CASE WHEN f.type = 'VARCHAR' THEN 'string'
            WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(f.type) END AS json_type,
       count(*) AS documents, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT fetched_at, {BODY_OBJECT} AS doc FROM entity_responses WHERE status = 200) d, json_each(d.doc) f
GROUP BY ALL"""

REDIRECTED_KEYS = f"""
WITH loads AS (SELECT *, doc ->> 'organisasjonsnummer' AS entity_id FROM ({ROUTED_RESPONSES}) WHERE route = 'load')
SELECT request_id, entity_id, count(*) AS responses, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM loads JOIN (
    SELECT request_id, last(entity_id ORDER BY fetched_at, response_id) AS entity_id FROM loads GROUP BY request_id
) USING (request_id, entity_id)
WHERE request_id <> entity_id
GROUP BY ALL"""

API_CALL_HEALTH = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, fetched_at::DATE AS day, count(*) AS calls,
           count({BODY_OBJECT}) FILTER (status < 400) AS readable,
           count(*) FILTER (status < 400) - readable AS malformed, count(*) FILTER (status IN (404, 410)) AS absent,
           count(*) FILTER (status = 429) AS throttled, calls - readable - malformed - absent - throttled AS failed
    FROM {table} GROUP BY day""" for table in LANDED_TABLES)

STAGING_UPSERT = f"""
SELECT entity_id, {ATTRIBUTE_COLUMNS}, batch_ts AS fetched_at, is_deleted, deleted_on,
       CASE WHEN entity_id IN (SELECT entity_id FROM entity_staging) THEN 'updated' ELSE 'inserted' END AS action
FROM entity_loads
WHERE entity_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY batch_ts DESC, load_id DESC) = 1
UNION ALL
SELECT {STAGING_COLUMNS}, 'kept' FROM entity_staging ANTI JOIN entity_loads USING (entity_id)"""

CONSTRAINT_VIOLATIONS = """
SELECT 'entity_loads' AS table_name, 'null_key' AS rule, load_id::VARCHAR AS key_value, count(*) AS row_count
FROM entity_loads WHERE entity_id IS NULL GROUP BY load_id
UNION ALL
SELECT 'entity_loads', 'duplicate_key', entity_id, count(*)
FROM entity_loads WHERE entity_id IS NOT NULL GROUP BY entity_id HAVING count(*) > 1
UNION ALL
SELECT 'change_feed', 'duplicate_key', change_id::VARCHAR, count(*)
FROM change_feed GROUP BY change_id HAVING count(*) > 1
UNION ALL
SELECT 'entity_staging', 'null_flag', entity_id, count(*)
FROM entity_staging WHERE is_deleted IS NULL GROUP BY entity_id
UNION ALL
SELECT 'entity_history', 'duplicate_current', entity_id, count(*)
FROM entity_history WHERE is_current GROUP BY entity_id HAVING count(*) > 1"""

REGISTER_ROLLUP = """
SELECT 3 - grouping(division) - grouping(legal_form) - grouping(municipality) AS level,
       division, legal_form, municipality, count(*) AS entities,
       count(*) FILTER (bankrupt) AS bankrupt_entities, count(*) FILTER (in_liquidation) AS liquidating_entities
FROM (
    SELECT coalesce(industry_code[:2], '') AS division, coalesce(legal_form, '') AS legal_form,
           coalesce(municipality, '') AS municipality, bankrupt, in_liquidation
    FROM entity_staging WHERE NOT is_deleted
)
GROUP BY ROLLUP (division, legal_form, municipality)
HAVING count(*) > 0"""


def _json_string_sql(value: str, path: str) -> str:
    return f"CASE WHEN json_type({value}, '$.{path}') = 'VARCHAR' THEN ({value}) ->> '$.{path}' END"


ENTITY_ERASURE = f"""
WITH bodies AS (
    SELECT coalesce({_json_string_sql(BODY_OBJECT, "organisasjonsnummer")}, request_id) AS subject
    FROM entity_responses WHERE body IS NOT NULL
)
SELECT e.entity_id,
       (SELECT max(fetched_at) FROM entity_responses WHERE status = 410 AND request_id = e.entity_id) AS gone_at,
       e.entity_id IN (SELECT entity_id FROM entity_staging) AS staged,
       (SELECT count(*) FROM entity_history h WHERE h.entity_id = e.entity_id) AS versions,
       (SELECT count(*) FROM entity_history h WHERE h.entity_id = e.entity_id AND is_current) AS closed_versions,
       (SELECT count(*) FROM bodies WHERE subject = e.entity_id) AS bodies
FROM ({ENTITY_DELETIONS}) e WHERE signal = 'gone'"""

LISTING_RECONCILE = f"""
WITH hits AS (
    SELECT page_id, fetched_at, generate_subscripts(items, 1) AS position, unnest(items) AS hit
    FROM (SELECT *, ({BODY_OBJECT}) -> '$._embedded.enheter[*]' AS items FROM search_pages WHERE status < 400)
), listed AS (
    SELECT {_json_string_sql("hit", "organisasjonsnummer")} AS entity_id, {_json_string_sql("hit", "navn")} AS name,
           {_json_string_sql("hit", "naeringskode1.kode")} AS industry_code,
           (hit -> 'konkurs')::VARCHAR = 'true' AS bankrupt, fetched_at
    FROM hits WHERE entity_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY page_id DESC, position DESC) = 1
), compared AS (
    SELECT entity_id, concat_ws(',',
               CASE WHEN coalesce(s.name, '') <> coalesce(l.name, '') THEN 'name' END,
               CASE WHEN coalesce(s.industry_code, '') <> coalesce(l.industry_code, '') THEN 'industry_code' END,
               CASE WHEN (s.bankrupt IS true) <> (l.bankrupt IS true) THEN 'bankrupt' END
           ) AS fields,
           CASE WHEN s.entity_id IS NULL THEN 'missing'
                WHEN l.entity_id IS NULL THEN CASE WHEN NOT is_deleted THEN 'unlisted' END
                WHEN is_deleted IS NOT false THEN 'not_live' WHEN fields <> '' THEN 'differs' END AS issue,
           l.fetched_at AS listed_at, s.fetched_at AS staged_at
    FROM entity_staging s FULL JOIN listed l USING (entity_id)
)
SELECT entity_id, issue, if(issue = 'differs', fields, NULL) AS differing_fields, listed_at, staged_at
FROM compared WHERE issue IS NOT NULL"""
