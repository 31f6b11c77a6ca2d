"""DuckDB SQL queries for the expected results of the extract jobs."""

from tenantsync.jobs.clinic_sql import clean_dob, pending, is_uuid_or_null, uuid_to_hex

_PATIENT_COLUMNS = f"""tenant, id, facility_id, full_name, {clean_dob()} AS dob, amount, visits, active,
                       to_json(metrics)::VARCHAR AS metrics, created_at, updated_at"""
_OBSERVATION_COLUMNS = """tenant, id, patient_id, encounter_id, to_json(metrics)::VARCHAR AS metrics, note,
                          created_at, committed_at"""

EXTRACT_FULL_VIEW = f"SELECT {_PATIENT_COLUMNS} FROM patient"

EXTRACT_CREATED_VIEW = (
    f"SELECT {_OBSERVATION_COLUMNS} FROM {pending('care', 'observation', 'created_at')}"
)

EXTRACT_UPDATED_VIEW = f"SELECT tenant, id, * EXCLUDE (tenant, id) FROM {pending('care', 'encounter', 'updated_at')}"

PROCEDURE_CODES_FROM_CATALOG = "SELECT * FROM procedure_code"

CLEANED_OBSERVATIONS = f"SELECT {_OBSERVATION_COLUMNS} FROM observation"

NEW_PATIENTS = (
    f"SELECT {_PATIENT_COLUMNS} FROM {pending('care', 'patient', 'created_at')}"
)

CHANGED_PATIENTS = (
    f"SELECT {_PATIENT_COLUMNS} FROM {pending('care', 'patient', 'updated_at')}"
)

PENDING_PHYSICIANS = f"SELECT * FROM {pending('org', 'physician', 'updated_at')}"

ENCOUNTERS_IN_LANDING_TYPES = "SELECT * REPLACE (change_id::VARCHAR AS change_id, id::VARCHAR AS id) FROM encounter"

FACILITY_SERVICES_AS_JSON = (
    "SELECT tenant, id, to_json(services)::VARCHAR AS services FROM facility"
)

CLEANED_BIRTH_DATES = f"SELECT tenant, id, {clean_dob()} AS dob FROM patient"

PHYSICIAN_BINARY_KEYS = f"""
    SELECT tenant, id AS source_id, {uuid_to_hex("id")}, {uuid_to_hex("facility_id")}
    FROM physician WHERE {is_uuid_or_null("id")} AND {is_uuid_or_null("facility_id")}
"""

ENCOUNTER_CHARGES = """
    SELECT tenant, id::VARCHAR AS encounter_no, change_id AS version_no, amount::DECIMAL(14, 4) AS charge,
           created_at::DATE AS service_day
    FROM encounter
"""
