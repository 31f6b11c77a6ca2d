"""DuckDB SQL for the expected results of the replication jobs."""

from tenantsync.jobs.clinic_sql import (
    SOURCE_ROWS_WITH_WATERMARKS,
    SOURCE_ROWS,
    EFFECTIVE_MAPPINGS,
)

_MAPPED_LOADS = f"""(
    SELECT l.tenant, l.source_schema, l.source_table, methods.load_method, count(r.tenant) AS rows_extracted,
           count(DISTINCT r.id) AS ids, max(r.cursor_value) AS mark,
           CASE WHEN list_contains(l.consolidated, l.tenant) THEN l.target_name END AS target
    FROM (SELECT *, unnest(list_distinct(landed)) AS tenant FROM {EFFECTIVE_MAPPINGS}) l
    JOIN (SELECT table_schema, table_name,
                 CASE WHEN bool_or(column_name = 'updated_at') THEN 'merge'
                      WHEN bool_or(column_name = 'created_at') THEN 'incremental' ELSE 'full' END AS load_method
          FROM source_columns GROUP BY ALL) methods
      ON methods.table_schema = l.source_schema AND methods.table_name = l.source_table
    LEFT JOIN {SOURCE_ROWS} r ON r.source_table = l.source_table AND r.tenant = l.tenant
    GROUP BY ALL)"""

_RECURRING_LOADS = f"""(
    SELECT tenant, source_schema, source_table, load_method, mark AS old_mark,
           count(*) FILTER (is_pending) AS rows_extracted, greatest(mark, max(cursor_value)) AS new_mark
    FROM {SOURCE_ROWS_WITH_WATERMARKS} GROUP BY tenant, source_schema, source_table, load_method, mark)"""

REPLICATE_MAPPING = f"""
    SELECT tenant, source_schema, source_table, load_method,
           if(load_method = 'merge', ids, rows_extracted) AS rows_landed, mark, target
    FROM {_MAPPED_LOADS}
"""

REPLICATION_MANIFEST = f"""
    SELECT tenant, 'clinic' AS source_database, source_schema, source_table,
           source_schema || '_' || source_table || '_vw' AS source_view, load_method, rows_extracted, target
    FROM {_MAPPED_LOADS} ORDER BY ALL
"""

SYNC_SCHEMAS = (
    f"SELECT * FROM {_RECURRING_LOADS} WHERE source_schema IN ('org', 'care')"
)

SYNC_LOOKUP_SCHEMA = f"SELECT * FROM {_RECURRING_LOADS} WHERE source_schema = 'ref'"

_SNAPSHOT_TIMESTAMP = "TIMESTAMP '2024-04-01'"
_CHANGED_FLAG = f"coalesce(updated_at >= {_SNAPSHOT_TIMESTAMP}, false) AS changed"
_PATIENT_LANDED_CONDITION = "(patient_id IS NULL OR patient_id IN (SELECT id FROM patients p WHERE p.tenant = t.tenant AND lands))"

LIVE_SNAPSHOT_EXTRACT = f"""
    WITH patients AS (
        SELECT tenant, id, {_CHANGED_FLAG}, NOT changed AS lands FROM patient
        WHERE created_at IS NULL OR created_at < {_SNAPSHOT_TIMESTAMP}),
    encounters AS (
        SELECT tenant, id, {_CHANGED_FLAG}, NOT changed AND {_PATIENT_LANDED_CONDITION} AS lands
        FROM encounter t WHERE committed_at < {_SNAPSHOT_TIMESTAMP}),
    observations AS (
        SELECT tenant, {_PATIENT_LANDED_CONDITION} AND (encounter_id IS NULL
               OR encounter_id IN (SELECT id FROM encounters e WHERE e.tenant = t.tenant AND e.lands)) AS lands
        FROM observation t WHERE committed_at < {_SNAPSHOT_TIMESTAMP})
    SELECT source_table, tenant, {_SNAPSHOT_TIMESTAMP} AS snapshot_at, count(*) FILTER (lands) AS rows_landed,
           count(*) FILTER (NOT lands AND NOT changed) AS rows_held_back,
           count(*) FILTER (changed) AS rows_changed_since
    FROM (SELECT 'patient' AS source_table, tenant, lands, changed FROM patients
          UNION ALL SELECT 'encounter', tenant, lands, changed FROM encounters
          UNION ALL SELECT 'observation', tenant, lands, false FROM observations)
    GROUP BY source_table, tenant
"""
