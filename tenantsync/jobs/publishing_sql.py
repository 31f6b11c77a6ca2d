"""DuckDB SQL queries for the expected results of the publishing jobs."""

from tenantsync.jobs.clinic_sql import (
    select_latest_encounters,
    is_uuid_or_null,
    uuid_to_hex,
)

_FIRST_MERGE = select_latest_encounters(
    "(FROM encounter WHERE committed_at < TIMESTAMP '2024-03-01')"
)


def _select_consolidated(source: str, first_uuid_col: str, second_uuid_col: str) -> str:
    return f"""(SELECT DISTINCT * EXCLUDE (tenant) REPLACE ({uuid_to_hex(first_uuid_col)}, {uuid_to_hex(second_uuid_col)})
                FROM {source} WHERE {is_uuid_or_null(first_uuid_col)} AND {is_uuid_or_null(second_uuid_col)})"""


PUBLISH_BY_NAME = f"""
    WITH landed AS (
        SELECT unnest(['loaded', 'restored']) AS phase, * FROM {_FIRST_MERGE}
        UNION ALL SELECT 'merged', * FROM {select_latest_encounters()})
    SELECT phase, table_name, count(*) AS row_count, sum(amount) AS amount_total, max(updated_at) AS last_updated_at
    FROM (SELECT 'clinic_' || tenant || '_care.encounter' AS table_name, * FROM landed
          UNION ALL BY NAME
          SELECT 'insight.bedside.encounter' AS table_name, *
          FROM {_select_consolidated("landed", "patient_id", "physician_id")})
    GROUP BY ALL
"""

LOAD_THROUGH_VIEWS = """
    WITH source AS (
        SELECT 'patient' AS table_name, tenant, updated_at AS cursor FROM patient
        UNION ALL SELECT 'observation', tenant, created_at FROM observation),
    reached AS (
        SELECT table_name, tenant, last_processed_timestamp AS first_mark,
               greatest(first_mark, max(cursor) FILTER (cursor < TIMESTAMP '2024-03-28')) AS partly,
               greatest(first_mark, max(cursor)) AS fully
        FROM source LEFT JOIN (FROM processing_status WHERE schema_name = 'care') USING (table_name, tenant)
        GROUP BY table_name, tenant, first_mark),
    marks AS (
        SELECT table_name, tenant, unnest(['start', 'partial', 'drained', 'reset']) AS phase,
               unnest([first_mark, partly, fully, if(tenant = 'corvane', NULL, fully)]) AS mark
        FROM reached)
    SELECT phase, 'care_' || table_name || '_vw' AS view_name, tenant, mark,
           count(*) FILTER (mark IS NULL OR cursor > mark) AS offered_rows,
           min(cursor) FILTER (mark IS NULL OR cursor > mark) AS oldest_cursor
    FROM marks JOIN source USING (table_name, tenant) GROUP BY ALL
"""

REFRESH_DOWNSTREAM = f"""
    SELECT ehr_id, npi, description AS facility_description, last_name, middle_name, code AS facility_code, first_name
    FROM {_select_consolidated("physician", "id", "facility_id")} p
    JOIN (FROM {_select_consolidated("facility", "id", "parent_id")} QUALIFY count(*) OVER (PARTITION BY id) = 1) f
      ON f.id = p.facility_id
"""
