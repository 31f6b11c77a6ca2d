"""DuckDB reference queries for the audit jobs."""

from tenantsync.jobs.clinic_sql import (
    SOURCE_ROWS_WITH_WATERMARKS,
    LATEST_FIRST_ORDER,
    SOURCE_ROWS,
    EFFECTIVE_MAPPINGS,
    clean_dob,
    patients_as_landed,
    pending,
    is_uuid_or_null,
)

_PATIENT_VALUE_COLUMNS = "facility_id full_name dob amount visits active metrics created_at updated_at".split()
_DIFF_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM l.{name} THEN '{name}' END"
    for name in _PATIENT_VALUE_COLUMNS
)

RECONCILE_ROWS = f"""
    WITH landed AS (
        SELECT *, count(*) OVER (PARTITION BY tenant, id) AS copies FROM landed_patient WHERE id IS NOT NULL),
    compared AS (
        SELECT coalesce(s.tenant, l.tenant) AS tenant, coalesce(s.id, l.id) AS id,
               concat_ws(',', {_DIFF_COLUMN_EXPRS}) AS differing,
               CASE WHEN l.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'deleted'
                    WHEN l.copies > 1 THEN 'duplicated' WHEN differing <> '' THEN 'different' END AS finding
        FROM {patients_as_landed("patient")} s FULL JOIN landed l ON l.tenant = s.tenant AND l.id = s.id)
    SELECT DISTINCT tenant, id, finding, if(finding = 'different', differing, NULL) AS differing_columns,
           EXISTS (SELECT 1 FROM {pending("care", "patient", "updated_at")} p
                   WHERE p.tenant = c.tenant AND p.id = c.id) AS pending
    FROM compared c WHERE finding IS NOT NULL
"""

LATE_COMMIT_LOSSES = """
    WITH met AS (
        SELECT tenant, id, created_at, committed_at,
               max(created_at) OVER (PARTITION BY tenant ORDER BY committed_at::DATE
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mark
        FROM observation)
    SELECT DISTINCT * FROM met WHERE mark IS NOT NULL AND (created_at IS NULL OR created_at <= mark)
"""

REPLICATION_BACKLOG = f"""
    SELECT source_table, tenant, mark, count(*) FILTER (is_pending) AS pending_rows,
           count(DISTINCT id) FILTER (is_pending) AS pending_ids,
           min(cursor_value) FILTER (is_pending) AS oldest_pending,
           CASE WHEN oldest_pending IS NOT NULL THEN
               greatest(0, (epoch_us(TIMESTAMP '2024-04-01') - epoch_us(oldest_pending)) // 3600000000)
           END AS behind_hours
    FROM {SOURCE_ROWS_WITH_WATERMARKS} WHERE load_method <> 'full' GROUP BY source_table, tenant, mark
"""

CURSOR_HEALTH = f"""
    SELECT source_table, tenant, count(*) AS row_count, count(*) FILTER (cursor_value IS NULL) AS null_rows,
           count(*) FILTER (cursor_value >= TIMESTAMP '2024-04-01') AS future_rows,
           count(*) FILTER (cursor_value = mark) AS at_mark_rows,
           count(*) FILTER (cursor_value < created_at) AS backward_rows, max(tied) AS largest_tie
    FROM (SELECT *, count(cursor_value) OVER (PARTITION BY source_table, tenant, cursor_value) AS tied
          FROM {SOURCE_ROWS_WITH_WATERMARKS} WHERE load_method <> 'full')
    GROUP BY source_table, tenant
"""

MERGE_KEY_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, '{key}' AS candidate, coalesce(sum(copies), 0)::BIGINT AS row_count,
           coalesce(sum(copies) FILTER (NOT whole), 0)::BIGINT AS null_key_rows,
           count(*) FILTER (whole) AS distinct_keys, count(*) FILTER (whole AND copies > 1) AS repeated_keys,
           count(*) FILTER (whole AND variants > 1) AS conflicting_keys,
           null_key_rows = 0 AND repeated_keys = 0 AS usable
    FROM (SELECT count(*) AS copies, count(DISTINCT t) AS variants,
                 {key.replace(",", " IS NOT NULL AND ")} IS NOT NULL AS whole
          FROM {table} t GROUP BY {key})
    """
    for table, keys in (
        ("physician", ("id", "tenant,id", "tenant,ehr_id")),
        ("encounter", ("tenant,id", "tenant,id,updated_at", "change_id")),
        ("procedure_code", ("tenant,id", "tenant,code")),
    )
    for key in keys
)

MERGE_AUDIT = f"""
    WITH aged AS (
        SELECT tenant, id, committed_at::DATE AS batch_day,
               rank() OVER (PARTITION BY tenant, id ORDER BY {LATEST_FIRST_ORDER}) AS age
        FROM encounter),
    daily AS (SELECT tenant, id, batch_day, count(*) AS staged, min(age) AS age FROM aged GROUP BY ALL),
    judged AS (
        SELECT *, (SELECT min(e.age) FROM daily e
                   WHERE e.tenant = d.tenant AND e.id = d.id AND e.batch_day < d.batch_day) AS landed_age
        FROM daily d)
    SELECT tenant, batch_day, sum(staged)::BIGINT AS staged_rows,
           count(*) FILTER (landed_age IS NULL) AS inserted_keys, count(*) FILTER (age < landed_age) AS updated_keys,
           count(*) FILTER (age >= landed_age) AS stale_keys
    FROM judged GROUP BY tenant, batch_day
"""

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{child}.{foreign_key}' AS child_column, tenant, {foreign_key}::VARCHAR AS missing_id, count(*) AS child_rows
    FROM {child} c
    WHERE {foreign_key} IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.tenant = c.tenant AND p.id = c.{foreign_key})
    GROUP BY tenant, {foreign_key}
    """
    for child, foreign_key, parent in (
        ("facility", "parent_id", "facility"),
        ("physician", "facility_id", "facility"),
        ("patient", "facility_id", "facility"),
        ("encounter", "physician_id", "physician"),
        ("encounter", "patient_id", "patient"),
        ("observation", "patient_id", "patient"),
        ("observation", "encounter_id", "encounter"),
    )
)

SEQUENCE_GAPS = """
    SELECT tenant, below + 1 AS gap_start, id - 1 AS gap_end, created_before, created_at AS created_after
    FROM (SELECT tenant, id, created_at, lag(id) OVER by_id AS below, lag(created_at) OVER by_id AS created_before
          FROM observation WINDOW by_id AS (PARTITION BY tenant ORDER BY id))
    WHERE id::HUGEINT - below > 1
"""

UUID_AUDIT = f"""
    WITH cells AS (
        SELECT 'care' AS table_schema, 'patient' AS table_name, 'id' AS column_name, tenant, id AS value
        FROM landed_patient
        UNION ALL SELECT 'care', 'patient', 'facility_id', tenant, facility_id FROM landed_patient
        UNION ALL SELECT 'ref', 'procedure_code', 'id', tenant, id FROM landed_procedure_code),
    judged AS (
        SELECT *, {is_uuid_or_null("value")} AS usable,
               regexp_full_match(value, '[0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}') AS canonical
        FROM cells JOIN source_columns USING (table_schema, table_name, column_name) WHERE data_type = 'uuid')
    SELECT 'landed_' || table_name AS landed_table, column_name, tenant,
           count(*) FILTER (value IS NULL) AS null_rows, count(*) FILTER (canonical) AS canonical_rows,
           count(*) FILTER (usable AND NOT canonical) AS convertible_rows,
           count(*) FILTER (NOT usable) AS malformed_rows
    FROM judged GROUP BY ALL
"""

DOB_AUDIT = f"""
    SELECT tenant, id,
           CASE WHEN dob > DATE '2100-01-01' THEN 'replaced' WHEN dob > DATE '2024-04-01' THEN 'future'
                WHEN dob = DATE '1900-01-01' THEN 'sentinel' END AS finding,
           strftime(dob, '%Y-%m-%d') AS source_dob, strftime({clean_dob()}, '%Y-%m-%d') AS landed_dob
    FROM patient WHERE finding IS NOT NULL
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT tenant, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_rows,
           count(*) FILTER ({name} = '') AS empty_rows, count(DISTINCT {name}) AS distinct_values,
           max(length({name}))::INTEGER AS max_length,
           count(*) FILTER (regexp_full_match({name}, '-?[0-9]+')) AS integer_rows,
           count(*) FILTER (regexp_full_match({name}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')) AS date_rows,
           count(*) FILTER ({name} IN ('true', 'false')) AS boolean_rows
    FROM landed_patient GROUP BY tenant
    """
    for name in ("id", "facility_id", "full_name", "dob", "visits", "active", "metrics")
)

UNMAPPED_DATA = f"""
    SELECT source_schema, source_table, tenant,
           CASE WHEN landed IS NULL OR NOT list_contains(landed, tenant) THEN 'not_landed'
                WHEN target_name IS NULL OR NOT list_contains(consolidated, tenant) THEN 'not_consolidated'
           END AS gap, source_rows
    FROM (SELECT source_schema, source_table, tenant, count(*) AS source_rows FROM {SOURCE_ROWS} GROUP BY ALL)
    LEFT JOIN {EFFECTIVE_MAPPINGS} USING (source_schema, source_table)
    WHERE gap IS NOT NULL
"""

PHYSICIAN_FACILITY_CHECK = """
    SELECT p.tenant, p.id, p.npi, p.facility_id, f.code AS facility_code, f.description AS facility_description,
           concat_ws(',',
               CASE WHEN p.facility_id IS NULL THEN 'no_facility' WHEN f.id IS NULL THEN 'unknown_facility' END,
               CASE WHEN npi IS NULL OR npi = '0000000000' OR NOT regexp_full_match(npi, '[0-9]{10}')
                    THEN 'bad_npi' END,
               CASE WHEN '' IN (replace(coalesce(last_name, ''), ' ', ''), replace(coalesce(first_name, ''), ' ', ''))
                    THEN 'no_name' END,
               CASE WHEN ehr_id <> '' AND count(*) OVER (PARTITION BY p.tenant, ehr_id) > 1
                    THEN 'shared_ehr_id' END) AS problems
    FROM physician p LEFT JOIN facility f ON f.tenant = p.tenant AND f.id = p.facility_id
"""
