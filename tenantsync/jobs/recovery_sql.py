"""DuckDB SQL for the expected results of the repair jobs and failure simulations."""

from tenantsync.jobs.clinic_sql import (
    SOURCE_ROWS_WITH_WATERMARKS,
    SOURCE_ROWS,
    select_watermarks,
    select_latest_encounters,
    patients_as_landed,
)

_IN_FEBRUARY = (
    "(created_at >= TIMESTAMP '2024-02-01' AND created_at < TIMESTAMP '2024-03-01')"
)
_ENCOUNTERS_BEFORE_MARCH = select_latest_encounters(
    "encounter WHERE committed_at < TIMESTAMP '2024-03-01'"
)

BACKFILL_RANGE = f"""
    SELECT * FROM {patients_as_landed("patient")} WHERE {_IN_FEBRUARY}
    UNION ALL BY NAME
    SELECT * FROM landed_patient WHERE {_IN_FEBRUARY} IS NOT TRUE OR tenant NOT IN (SELECT tenant FROM patient)
"""

FULL_REPAIR = f"""
    WITH added AS (SELECT tenant, id FROM patient EXCEPT SELECT tenant, id FROM landed_patient),
    removed AS (SELECT tenant, id FROM landed_patient EXCEPT SELECT tenant, id FROM patient),
    reloaded AS (SELECT tenant, count(*) AS rows_after, max(updated_at) AS reached FROM patient GROUP BY tenant)
    SELECT r.tenant, (SELECT count(*) FROM landed_patient l WHERE l.tenant = r.tenant) AS rows_before, rows_after,
           (SELECT count(id) FROM added a WHERE a.tenant = r.tenant) AS ids_added,
           (SELECT count(id) FROM removed x WHERE x.tenant = r.tenant) AS ids_removed,
           mark AS old_mark, greatest(mark, reached) AS new_mark
    FROM reloaded r LEFT JOIN {select_watermarks("care", "patient")} m ON m.tenant = r.tenant
"""

PROPAGATE_DELETES = """
    WITH spelled AS (
        SELECT *, translate(id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ-', 'abcdefghijklmnopqrstuvwxyz') AS loose
        FROM (SELECT true AS at_source, tenant, id, full_name, updated_at FROM patient
              UNION ALL SELECT false, tenant, id, full_name, updated_at FROM landed_patient))
    SELECT tenant, id, full_name, updated_at,
           id IS NOT NULL AND tenant IN (SELECT tenant FROM patient) AND NOT EXISTS (
               SELECT 1 FROM spelled s WHERE s.at_source AND s.tenant = l.tenant AND s.loose = l.loose) AS deleted
    FROM spelled l WHERE NOT at_source
"""

LANDING_ROLLBACK = f"""
    SELECT tenant, id::VARCHAR AS id, status, amount, updated_at, max(updated_at) OVER (PARTITION BY tenant) AS mark
    FROM {_ENCOUNTERS_BEFORE_MARCH}
"""

COMPACT_LANDING = """
    SELECT tenant, coalesce(strftime(created_at, '%Y-%m'), 'none') AS created_month, count(*) AS row_count,
           count(DISTINCT id) AS id_count, coalesce(sum(length(note)), 0)::BIGINT AS note_chars,
           max(committed_at) AS last_committed_at
    FROM observation GROUP BY ALL
"""

APPEND_RESTART = f"""
    SELECT tenant, count(*) FILTER (is_pending) AS rows_landed, count(DISTINCT id) FILTER (is_pending) AS ids_landed,
           greatest(max(mark), max(cursor_value)) AS mark
    FROM {SOURCE_ROWS_WITH_WATERMARKS} WHERE source_table = 'observation' GROUP BY tenant
"""

MERGE_RESTART = f"""
    SELECT phase, tenant, count(*) AS encounters, sum(amount)::DECIMAL(22, 2) AS amount_total,
           max(updated_at) AS last_updated_at
    FROM (SELECT 'stopped' AS phase, * FROM {_ENCOUNTERS_BEFORE_MARCH}
          UNION ALL SELECT 'restarted', * FROM {select_latest_encounters()})
    GROUP BY ALL
"""

REPLICATE_RESUME = f"""
    SELECT source_table, tenant, if(tenant = 'corvane', 2, 1) AS attempt, count(*) AS rows_landed,
           max(cursor_value) AS mark
    FROM {SOURCE_ROWS} WHERE source_table IN ('physician', 'observation', 'procedure_code') GROUP BY ALL
"""
