"""DuckDB SQL for the expected final states of the streaming jobs."""

from tenantsync.jobs.clinic_sql import (
    encounters_as_landed,
    select_latest_encounters,
    observations_as_landed,
    select_valid_codes,
)

STREAM_APPEND_LANDING = (
    f"SELECT DISTINCT * FROM {observations_as_landed('observation')}"
)

STREAM_MERGE_LANDING = (
    f"SELECT * FROM {encounters_as_landed(select_latest_encounters())}"
)

STREAM_CONSOLIDATE = f"SELECT DISTINCT * EXCLUDE (tenant) FROM {select_valid_codes()}"

STREAM_PHYSICIAN_FLATTEN = """
    SELECT p.tenant, p.id, ehr_id, npi, description AS facility_description, last_name, middle_name,
           code AS facility_code, first_name
    FROM physician p JOIN facility f ON f.tenant = p.tenant AND f.id = p.facility_id
"""

STREAM_LOAD_MONITOR = """
    SELECT tenant, date_trunc('hour', created_at) AS hour_start, count(*) AS delivered_rows,
           count(*) FILTER (committed_at > created_at + INTERVAL 1 HOUR) AS late_rows,
           max(committed_at) AS last_committed_at
    FROM observation WHERE created_at IS NOT NULL GROUP BY ALL
"""

STREAM_FEED_SPELLS = """
    WITH flagged AS (
        SELECT tenant, committed_at,
               committed_at > lag(committed_at) OVER (PARTITION BY tenant ORDER BY committed_at)
                              + INTERVAL 2 HOUR AS opens
        FROM observation),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tenant ORDER BY committed_at) AS spell FROM flagged)
    SELECT tenant, min(committed_at) AS first_committed_at, max(committed_at) AS last_committed_at,
           count(*) AS delivered_rows
    FROM numbered GROUP BY tenant, spell
"""

STREAM_PARENT_WAIT = """
    WITH parents AS (SELECT tenant, id AS encounter_id, min(committed_at) AS parent_at FROM encounter GROUP BY ALL)
    SELECT DISTINCT tenant, id, encounter_id,
           CASE WHEN parent_at <= committed_at THEN 'ready'
                WHEN parent_at <= committed_at + INTERVAL 24 HOUR THEN 'waited' ELSE 'orphan' END AS outcome,
           CASE WHEN outcome <> 'orphan' THEN greatest(parent_at, committed_at) END AS released_at
    FROM observation LEFT JOIN parents USING (tenant, encounter_id) WHERE encounter_id IS NOT NULL
"""
