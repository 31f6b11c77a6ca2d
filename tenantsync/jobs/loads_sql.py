"""DuckDB SQL queries for the expected results of the load jobs."""

from tenantsync.jobs.clinic_sql import (
    CODES_AS_LANDED,
    SOURCE_ROWS,
    encounters_as_landed,
    select_watermarks,
    select_latest_encounters,
    observations_as_landed,
    patients_as_landed,
    select_merged_patients,
    pending,
)


def _select_monthly_runs(lookback_hours: int, watermark_filter: str) -> str:
    """Build a subquery of observations loaded by three monthly runs, tagged with the first ``run`` to load each."""
    ctes = ["taken0 AS (SELECT *, 0 AS run FROM observation WHERE false)"]
    for run, commit_cutoff in enumerate(
        ("2024-02-01", "2024-03-01", "infinity"), start=1
    ):
        previous_cte = f"taken{run - 1}"
        ctes.append(
            f"""taken{run} AS (
            SELECT * FROM {previous_cte}
            UNION ALL
            SELECT o.*, {run} FROM observation o
            LEFT JOIN (SELECT tenant, max(created_at) AS mark FROM {previous_cte} WHERE {watermark_filter} GROUP BY tenant) m
                   ON m.tenant = o.tenant
            WHERE o.committed_at < TIMESTAMP '{commit_cutoff}'
              AND (m.mark IS NULL OR o.created_at > m.mark - INTERVAL {lookback_hours} HOUR)
              AND NOT EXISTS (SELECT 1 FROM {previous_cte} e WHERE e.tenant = o.tenant AND e.id = o.id))"""
        )
    return f"(WITH {', '.join(ctes)} SELECT * FROM taken3)"


SYNC_FULL_TABLE = f"""
    SELECT * FROM {CODES_AS_LANDED} WHERE tenant <> 'brelwick'
    UNION ALL BY NAME
    SELECT * FROM landed_procedure_code WHERE tenant = 'brelwick'
"""

SYNC_INCREMENTAL_TABLE = (
    f"SELECT * FROM {observations_as_landed(_select_monthly_runs(0, 'true'))}"
)

SYNC_MERGE_TABLE = (
    f"SELECT * FROM {select_merged_patients(pending('care', 'patient', 'updated_at'))}"
)

MERGE_CHANGE_BATCHES = (
    f"SELECT * FROM {encounters_as_landed(select_latest_encounters())}"
)

ADVANCE_WATERMARKS = f"""
    SELECT tenant, schema_name, table_name, max(last_processed_timestamp) AS last_processed_timestamp
    FROM (SELECT tenant, schema_name, table_name, last_processed_timestamp FROM processing_status
          UNION ALL
          SELECT tenant, source_schema, source_table, cursor_value FROM {SOURCE_ROWS}
          WHERE cursor_value IS NOT NULL)
    GROUP BY ALL
"""

LOOKBACK_SYNC = f"""
    SELECT DISTINCT tenant, id::VARCHAR AS id, created_at, run
    FROM {_select_monthly_runs(72, "created_at <= committed_at")}
"""

CATCH_UP_ROUNDS = f"""
    WITH RECURSIVE ranked AS (
        SELECT DISTINCT tenant, created_at, count(*) OVER (PARTITION BY tenant) AS total,
               rank() OVER in_order AS first_rank, count(*) OVER in_order AS last_rank
        FROM {pending("care", "observation", "created_at")} WHERE created_at IS NOT NULL
        WINDOW in_order AS (PARTITION BY tenant ORDER BY created_at)),
    steps(tenant, round_no, from_mark, to_mark, rows_loaded, done) AS (
        SELECT DISTINCT tenant, 0, NULL::TIMESTAMP, mark, 0::BIGINT, 0::BIGINT
        FROM ranked LEFT JOIN {select_watermarks("care", "observation")} USING (tenant)
        UNION ALL
        SELECT s.tenant, s.round_no + 1, s.to_mark, r.created_at, r.last_rank - s.done, r.last_rank
        FROM steps s JOIN ranked r ON r.tenant = s.tenant
        WHERE s.done < r.total AND least(s.done + (r.total + 7) // 8, r.total) BETWEEN r.first_rank AND r.last_rank)
    SELECT tenant, round_no, from_mark, to_mark, rows_loaded FROM steps WHERE round_no > 0
"""

LANDED_PHYSICIANS = "SELECT tenant, * EXCLUDE (tenant) FROM physician"

_VERSION_COLUMNS = "tenant, change_id, * EXCLUDE (tenant, change_id)"

STAGED_ENCOUNTER_CHANGES = f"""
    SELECT {_VERSION_COLUMNS} FROM {encounters_as_landed(pending("care", "encounter", "updated_at"))}
"""

REPLACED_PATIENTS = f"""
    SELECT * FROM {patients_as_landed("patient")}
    UNION ALL BY NAME
    SELECT * FROM landed_patient WHERE tenant NOT IN (SELECT tenant FROM patient)
"""

APPENDED_ENCOUNTER_VERSIONS = (
    f"SELECT {_VERSION_COLUMNS} FROM {encounters_as_landed('encounter')}"
)

MERGED_PATIENTS = f"SELECT * FROM {select_merged_patients('patient')}"

SYNCED_ENCOUNTERS = f"""
    SELECT * FROM {encounters_as_landed(select_latest_encounters(pending("care", "encounter", "updated_at")))}
"""

MERGE_WITH_TOMBSTONES = f"""
    WITH newest AS (
        FROM patient_change
        QUALIFY row_number() OVER (PARTITION BY tenant, id ORDER BY committed_at DESC, change_id DESC) = 1)
    SELECT tenant, id, change_id::VARCHAR AS change_id, landed.* EXCLUDE (tenant, id), committed_at
    FROM {patients_as_landed("newest")} landed JOIN newest USING (tenant, id) WHERE NOT deleted
"""
