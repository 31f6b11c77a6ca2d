"""DuckDB SQL for the expected results of the reporting jobs."""

from tenantsync.jobs.clinic_sql import (
    LATEST_FIRST_ORDER,
    clean_dob,
    select_latest_encounters,
)

_DEDUPLICATED_VERSIONS = f"""(
    SELECT * FROM encounter WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant, id, updated_at ORDER BY {LATEST_FIRST_ORDER}) = 1)"""

PHYSICIAN_FLATTEN = """
    SELECT ehr_id, npi, description AS facility_description, last_name, middle_name, code AS facility_code,
           first_name
    FROM physician p JOIN facility f ON f.tenant = p.tenant AND f.id = p.facility_id
"""

ENCOUNTER_FLATTEN = f"""
    SELECT e.tenant, e.id, e.status, e.amount, p.full_name AS patient_name, {clean_dob("p.dob")} AS dob,
           d.npi AS physician_npi, d.last_name AS physician_last_name, f.code AS facility_code,
           (SELECT count(DISTINCT o.id) FROM observation o
            WHERE o.tenant = e.tenant AND o.encounter_id = e.id) AS observation_count
    FROM {select_latest_encounters()} e
    LEFT JOIN patient p ON p.tenant = e.tenant AND p.id = e.patient_id
    LEFT JOIN physician d ON d.tenant = e.tenant AND d.id = e.physician_id
    LEFT JOIN facility f ON f.tenant = e.tenant AND f.id = d.facility_id
"""

ENCOUNTER_HISTORY = f"""
    WITH starts AS (
        SELECT * FROM (SELECT *, to_json((patient_id, physician_id, status, amount)) AS state FROM {_DEDUPLICATED_VERSIONS})
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY tenant, id ORDER BY updated_at))
    SELECT tenant, id, (row_number() OVER in_order)::INTEGER AS period_no, patient_id, physician_id, status, amount,
           updated_at AS valid_from, lead(updated_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
    FROM starts WINDOW in_order AS (PARTITION BY tenant, id ORDER BY updated_at)
"""

COLUMN_CHANGE_FEED = " UNION ALL ".join(f"""(
    SELECT tenant, id, change_id, updated_at, '{name}' AS column_name,
           (lag({name}) OVER in_order)::VARCHAR AS old_value, {name}::VARCHAR AS new_value
    FROM (SELECT DISTINCT * FROM encounter)
    WINDOW in_order AS (PARTITION BY tenant, id ORDER BY updated_at NULLS FIRST, committed_at, change_id)
    QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
    )""" for name in ("patient_id", "physician_id", "status", "amount"))

OBSERVATION_AS_OF = f"""
    WITH made AS (SELECT DISTINCT tenant, id, encounter_id, created_at FROM observation),
    periods AS (
        SELECT *, lead(updated_at) OVER (PARTITION BY tenant, id ORDER BY updated_at) AS replaced_at
        FROM {_DEDUPLICATED_VERSIONS})
    SELECT o.*, e.change_id, e.physician_id, e.status
    FROM made o LEFT JOIN periods e ON e.tenant = o.tenant AND e.id = o.encounter_id
         AND e.updated_at <= o.created_at AND o.created_at < coalesce(e.replaced_at, TIMESTAMP 'infinity')
"""

METRIC_DAILY_ROLLUP = """
    SELECT tenant, created_at::DATE AS created_day, reading.name AS metric_name, count(*) AS readings,
           sum(reading.value)::BIGINT AS value_sum, min(reading.value) AS value_min,
           max(reading.value) AS value_max, sum(reading.value)::DOUBLE / count(*) AS value_mean
    FROM (SELECT tenant, created_at, unnest(metrics) AS reading FROM (SELECT DISTINCT * FROM observation))
    WHERE created_at IS NOT NULL AND reading.name IS NOT NULL AND reading.value IS NOT NULL
    GROUP BY ALL
"""

RETYPE_LANDED = """
    SELECT tenant, id AS patient_id,
           CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dob >= '0001'
                THEN try_cast(dob AS DATE) END AS birth_date,
           amount AS balance,
           CASE WHEN regexp_full_match(visits, '-?[0-9]+') THEN try_cast(visits AS INTEGER) END AS visit_count,
           CASE active WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active,
           concat_ws(',', CASE WHEN dob IS NOT NULL AND birth_date IS NULL THEN 'dob' END,
                     CASE WHEN visits IS NOT NULL AND visit_count IS NULL THEN 'visits' END,
                     CASE WHEN active IS NOT NULL AND is_active IS NULL THEN 'active' END) AS failed_columns
    FROM landed_patient
"""

# DuckDB's JSON parser accepts trailing commas, so check for them separately, ignoring string literals.
METRICS_UNNEST = r"""
    WITH parsed AS (
        SELECT tenant, id, try_cast(metrics AS JSON) AS document FROM landed_patient
        WHERE NOT regexp_matches(regexp_replace(metrics, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]')),
    arrays AS (
        SELECT tenant, id, json_extract(document, '$[*]') AS items FROM parsed WHERE json_type(document) = 'ARRAY'),
    usable AS (
        SELECT * FROM arrays WHERE len(items) = len(list_filter(items, lambda item:
            json_type(item) IN ('NULL', 'OBJECT')
            AND coalesce(json_type(item, '$.name'), 'NULL') IN ('NULL', 'VARCHAR')
            AND (coalesce(json_type(item, '$.value'), 'NULL') = 'NULL'
                 OR json_type(item, '$.value') IN ('BIGINT', 'UBIGINT')
                    AND try_cast(json_extract_string(item, '$.value') AS INTEGER) IS NOT NULL))))
    SELECT tenant, id, element_no::INTEGER AS element_no, json_extract_string(item, '$.name') AS metric_name,
           try_cast(json_extract_string(item, '$.value') AS INTEGER) AS metric_value
    FROM (SELECT tenant, id, unnest(items) AS item, generate_subscripts(items, 1) AS element_no FROM usable)
"""

FACILITY_HIERARCHY = """
    WITH RECURSIVE below AS (
        SELECT tenant, id, id AS root_id, code AS root_code, 0 AS depth,
               if(parent_id IS NULL, 'rooted', 'detached') AS outcome
        FROM facility f
        WHERE NOT EXISTS (SELECT 1 FROM facility p WHERE p.tenant = f.tenant AND p.id = f.parent_id)
        UNION ALL
        SELECT f.tenant, f.id, b.root_id, b.root_code, b.depth + 1, b.outcome
        FROM below b JOIN facility f ON f.tenant = b.tenant AND f.parent_id = b.id)
    SELECT tenant, id, root_id, root_code, depth, coalesce(outcome, 'loop') AS outcome
    FROM facility LEFT JOIN below USING (tenant, id)
"""

PHYSICIAN_IDENTITY_GROUPS = """
    WITH RECURSIVE records AS (
        SELECT tenant, id, ehr_id, row_number() OVER (ORDER BY tenant, id) AS record_no,
               CASE WHEN regexp_full_match(npi, '[0-9]{10}') AND npi <> '0000000000' THEN npi END AS valid_npi
        FROM physician),
    links AS (
        SELECT a.record_no AS here, b.record_no AS there FROM records a JOIN records b USING (valid_npi)
        UNION
        SELECT a.record_no, b.record_no FROM records a JOIN records b USING (tenant, ehr_id) WHERE ehr_id <> ''),
    reached(origin, record_no) AS (
        SELECT record_no, record_no FROM records
        UNION
        SELECT r.origin, l.there FROM reached r JOIN links l ON l.here = r.record_no WHERE l.there > r.origin),
    members AS (SELECT record_no, min(origin) AS origin FROM reached GROUP BY record_no)
    SELECT r.tenant, r.id, g.tenant AS group_tenant, g.id AS group_id,
           count(*) OVER (PARTITION BY origin) AS group_size,
           count(DISTINCT r.tenant) OVER (PARTITION BY origin) AS group_tenants
    FROM members m JOIN records r ON r.record_no = m.record_no JOIN records g ON g.record_no = m.origin
"""

PATIENTS_WITH_FACILITY = """
    SELECT p.tenant, p.id, p.full_name, p.facility_id, f.code, f.beds
    FROM patient p LEFT JOIN facility f ON f.tenant = p.tenant AND f.id = p.facility_id
"""

PATIENT_ROSTER = """
    SELECT p.tenant, full_name AS patient_name, visits::VARCHAR AS visits, code AS facility_code,
           description AS facility_description
    FROM patient p JOIN facility f ON f.tenant = p.tenant AND f.id = p.facility_id
"""

PUBLISHED_FEE_SCHEDULE = "SELECT tenant, code, fee, valid_from FROM procedure_code"
