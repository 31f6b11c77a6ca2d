"""DuckDB SQL queries for the expected results of the consolidation jobs."""

from tenantsync.jobs.clinic_sql import (
    CODES_AS_LANDED,
    observations_as_landed,
    select_merged_patients,
    pending,
    select_valid_codes,
    is_uuid_or_null,
    uuid_to_hex,
)

_VALUE_COLUMNS = ("code", "description", "fee", "billable", "valid_from")
_ROW_COLUMNS = ", ".join(("id", *_VALUE_COLUMNS))
_DIFF_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in _VALUE_COLUMNS
)
_TIE_BREAK_ORDER = ", ".join(f"{name} NULLS LAST" for name in _VALUE_COLUMNS)


def _select_valid_patients(source: str) -> str:
    return f"""(SELECT {uuid_to_hex("id")}, {uuid_to_hex("facility_id")}, * EXCLUDE (tenant, id, facility_id)
                FROM {source} WHERE {is_uuid_or_null("id")} AND {is_uuid_or_null("facility_id")})"""


REFRESH_CONSOLIDATED = f"""
    WITH line AS (
        SELECT dynamic_table_clients FROM table_mapping
        WHERE source_database = 'clinic' AND source_schema = 'ref' AND source_table = 'procedure_code'
          AND generate_code = 'y'
        ORDER BY line_no DESC LIMIT 1),
    listed AS (SELECT unnest(string_split(dynamic_table_clients, '|')) AS tenant FROM line EXCEPT SELECT ''),
    taken AS (SELECT {_ROW_COLUMNS} FROM {select_valid_codes()} WHERE tenant IN (SELECT tenant FROM listed))
    SELECT * FROM taken WHERE (SELECT count(*) FROM listed) = 1
    UNION ALL
    SELECT DISTINCT * FROM taken WHERE (SELECT count(*) FROM listed) > 1
"""

SOURCE_TO_CONSOLIDATED = f"""
    SELECT DISTINCT * FROM {_select_valid_patients(select_merged_patients(pending("care", "patient", "updated_at")))}
"""

CONSOLIDATE_OBSERVATIONS = f"""
    SELECT DISTINCT * EXCLUDE (tenant) REPLACE ({uuid_to_hex("patient_id")})
    FROM {observations_as_landed("observation")} WHERE {is_uuid_or_null("patient_id")}
"""

CONSOLIDATE_SINGLE_TENANT = f"""
    WITH sole AS (SELECT * FROM landed_patient WHERE tenant = 'avenor') SELECT * FROM {_select_valid_patients("sole")}
"""

CONSOLIDATE_WITH_LINEAGE = f"""
    SELECT {_ROW_COLUMNS}, string_agg(DISTINCT tenant, '|' ORDER BY tenant) AS tenants,
           count(DISTINCT tenant) AS tenant_count, count(*) AS copies
    FROM {select_valid_codes()} GROUP BY ALL
"""

CONSOLIDATE_BY_MAJORITY = f"""
    WITH variants AS (SELECT {_ROW_COLUMNS}, count(DISTINCT tenant) AS votes FROM {select_valid_codes()} GROUP BY ALL),
    holders AS (SELECT id, count(DISTINCT tenant) AS tenant_count FROM {select_valid_codes()} GROUP BY id)
    SELECT * FROM variants JOIN holders USING (id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY votes DESC, {_TIE_BREAK_ORDER}) = 1
"""

CONSOLIDATED_KEY_CONFLICTS = f"""
    SELECT id, count(DISTINCT ({_ROW_COLUMNS})) AS variants, count(DISTINCT tenant) AS tenant_count,
           concat_ws(',', {_DIFF_COLUMN_EXPRS}) AS differing_columns
    FROM {select_valid_codes()} WHERE id IS NOT NULL GROUP BY id HAVING variants > 1
"""

CONSOLIDATED_REFRESH_DELTA = f"""
    WITH old_rows AS (SELECT {_ROW_COLUMNS} FROM {select_valid_codes()}),
    new_rows AS (SELECT {_ROW_COLUMNS} FROM {select_valid_codes(CODES_AS_LANDED)})
    SELECT 'insert' AS change, * FROM (SELECT * FROM new_rows EXCEPT SELECT * FROM old_rows)
    UNION ALL
    SELECT 'delete', * FROM (SELECT * FROM old_rows EXCEPT SELECT * FROM new_rows)
"""

ONBOARD_TENANT = f"""
    SELECT {_ROW_COLUMNS}, bool_and(tenant = 'hartoln') AS added
    FROM (SELECT * FROM {select_valid_codes()} WHERE tenant <> 'hartoln'
          UNION ALL SELECT * FROM {select_valid_codes(CODES_AS_LANDED)} WHERE tenant = 'hartoln')
    GROUP BY ALL
"""

OFFBOARD_TENANT = f"""
    SELECT {_ROW_COLUMNS}, count(DISTINCT tenant) FILTER (tenant <> 'rookvale') AS other_tenants,
           if(other_tenants = 0, 'removed', 'kept') AS outcome
    FROM {select_valid_codes()} GROUP BY {_ROW_COLUMNS} HAVING bool_or(tenant = 'rookvale')
"""

DISTINCT_LANDED_PATIENTS = (
    f"SELECT DISTINCT * FROM {_select_valid_patients('landed_patient')}"
)
