"""SQL fragments shared by the DuckDB reference queries."""

LATEST_FIRST_ORDER = "updated_at DESC NULLS LAST, committed_at DESC, change_id DESC"


def clean_dob(column: str = "dob") -> str:
    return f"CASE WHEN {column} > DATE '2100-01-01' THEN DATE '1900-01-01' ELSE {column} END"


def is_uuid_or_null(column: str) -> str:
    return f"({column} IS NULL OR regexp_full_match(replace({column}, '-', ''), '[0-9a-fA-F]{{32}}'))"


def uuid_to_hex(column: str) -> str:
    return f"upper(replace({column}, '-', '')) AS {column}"


def select_watermarks(schema: str, table: str) -> str:
    return f"""(SELECT tenant, last_processed_timestamp AS mark FROM processing_status
                WHERE schema_name = '{schema}' AND table_name = '{table}')"""


def pending(schema: str, table: str, cursor_column: str) -> str:
    return f"""(SELECT t.* FROM {table} t LEFT JOIN {select_watermarks(schema, table)} m ON m.tenant = t.tenant
                WHERE m.mark IS NULL OR t.{cursor_column} > m.mark)"""


def patients_as_landed(source: str) -> str:
    return f"""(SELECT tenant, id, facility_id, full_name, strftime({clean_dob()}, '%Y-%m-%d') AS dob, amount,
                       visits::VARCHAR AS visits, active::VARCHAR AS active, to_json(metrics)::VARCHAR AS metrics,
                       created_at, updated_at
                FROM {source})"""


def observations_as_landed(source: str) -> str:
    return f"""(SELECT tenant, id::VARCHAR AS id, patient_id, encounter_id::VARCHAR AS encounter_id,
                       to_json(metrics)::VARCHAR AS metrics, note, created_at, committed_at
                FROM {source})"""


def encounters_as_landed(source: str) -> str:
    return f"""(SELECT tenant, id::VARCHAR AS id, change_id::VARCHAR AS change_id, patient_id, physician_id,
                       status, amount, created_at, updated_at, committed_at
                FROM {source})"""


def select_latest_encounters(source: str = "encounter") -> str:
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY tenant, id ORDER BY {LATEST_FIRST_ORDER}) = 1)"


def select_merged_patients(source: str) -> str:
    return f"""(
        WITH winners AS (
            SELECT * FROM {patients_as_landed(source)} s
            WHERE NOT EXISTS (
                SELECT 1 FROM landed_patient l
                WHERE l.tenant = s.tenant AND l.id = s.id
                  AND l.updated_at IS NOT NULL AND (s.updated_at IS NULL OR l.updated_at > s.updated_at)))
        SELECT * FROM winners
        UNION ALL BY NAME
        SELECT * FROM landed_patient l
        WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.tenant = l.tenant AND w.id = l.id))"""


def select_valid_codes(source: str = "landed_procedure_code") -> str:
    return f"""(SELECT tenant, {uuid_to_hex("id")}, code, description, fee, billable, valid_from
                FROM {source} WHERE {is_uuid_or_null("id")})"""


CODES_AS_LANDED = """(SELECT tenant, id, code, description, fee, billable::VARCHAR AS billable,
                             strftime(valid_from, '%Y-%m-%d') AS valid_from
                      FROM procedure_code)"""

SOURCE_ROWS = """(
    SELECT 'org' AS source_schema, 'facility' AS source_table, 'full' AS load_method, tenant, id,
           NULL::TIMESTAMP AS cursor_value, NULL::TIMESTAMP AS created_at FROM facility
    UNION ALL SELECT 'org', 'physician', 'merge', tenant, id, updated_at, created_at FROM physician
    UNION ALL SELECT 'care', 'patient', 'merge', tenant, id, updated_at, created_at FROM patient
    UNION ALL SELECT 'care', 'encounter', 'merge', tenant, id::VARCHAR, updated_at, created_at FROM encounter
    UNION ALL SELECT 'care', 'observation', 'incremental', tenant, id::VARCHAR, created_at, created_at
              FROM observation
    UNION ALL SELECT 'ref', 'procedure_code', 'full', tenant, id, NULL, NULL FROM procedure_code)"""

SOURCE_ROWS_WITH_WATERMARKS = f"""(
    SELECT r.*, s.last_processed_timestamp AS mark, mark IS NULL OR cursor_value > mark AS is_pending
    FROM {SOURCE_ROWS} r
    LEFT JOIN processing_status s ON r.load_method <> 'full' AND s.tenant = r.tenant
         AND s.schema_name = r.source_schema AND s.table_name = r.source_table)"""

EFFECTIVE_MAPPINGS = """(
    SELECT t.table_schema AS source_schema, t.table_name AS source_table,
           list_filter(string_split(coalesce(load_source_data_clients, ''), '|'), lambda n: n <> '') AS landed,
           list_filter(string_split(coalesce(dynamic_table_clients, ''), '|'), lambda n: n <> '') AS consolidated,
           nullif(target_database, '') || '.' || nullif(target_schema, '') || '.' || t.table_name AS target_name
    FROM table_mapping m
    JOIN (SELECT DISTINCT table_schema, table_name FROM source_columns WHERE table_type = 'BASE TABLE') t
      ON m.source_schema = t.table_schema AND m.source_table IN ('*', t.table_name)
    WHERE m.source_database = 'clinic' AND m.generate_code = 'y'
    QUALIFY row_number() OVER (PARTITION BY t.table_schema, t.table_name
                               ORDER BY m.source_table = '*', m.line_no DESC) = 1)"""
