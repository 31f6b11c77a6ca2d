import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tenantsync.cli import main
from tenantsync.jobs.clinic import ClinicDataset
from tenantsync.operators.physicians import FLAT_COLUMNS
from tenantsync.settings import Settings
from tenantsync.sources.tables import write_table
from tenantsync.sources.tenants import DatabaseSource
from tests.helpers import collect_multiset, create_df, run_sql, values


@pytest.fixture
def settings_file(tmp_path, awkward_dir):
    path = tmp_path / "settings.toml"
    path.write_text(f"""
        database = "clinic"
        warehouse = "{tmp_path}/warehouse"
        source_folder = "{awkward_dir}"
        catalog = "{awkward_dir}/source_columns.parquet"
        default_keys = ["id"]
        tables."care.encounter".tie_breakers = ["committed_at", "change_id"]
    """)
    return path


def test_warehouse_replication_repair_and_maintenance_commands(
    spark, settings_file, awkward_dir, tmp_path, capsys
):
    def run_cli(*args):
        assert main(["--settings", str(settings_file), *args]) == 0
        return capsys.readouterr().out

    mapping_path = str(tmp_path / "mapping.csv")
    pyarrow.csv.write_csv(
        pq.read_table(f"{awkward_dir}/table_mapping.parquet").drop_columns("line_no")[
            :2
        ],
        mapping_path,
    )
    assert "physician" not in run_cli("--database", "ledger", "replicate", mapping_path)
    assert "insight.staff.physician" in run_cli("replicate", mapping_path)
    settings = Settings.load(settings_file)
    landing = settings.open_warehouse(spark).landing(
        settings.read_tables(spark)["org.physician"]
    )
    initial_rows = collect_multiset(landing.read())

    assert "org_facility_vw" in run_cli("sync-schemas", "org")
    run_cli("backfill", "org.physician", "2024-02-01", "2024-03-01")
    assert f"Reloaded {initial_rows.total()} rows" in run_cli("repair", "org.physician")
    assert "none" in run_cli("reload-drifted", "org.physician")
    for command in ("compact", "flag-deletes", "roll-back"):
        run_cli(command, "org.physician")
    assert collect_multiset(landing.read()) == initial_rows

    assert "/tenant=avenor\n" in run_cli("offboard", "avenor", mapping_path)
    assert "avenor" not in landing.partitions()
    assert "/tenant=avenor\n" in run_cli("unused-files", "--keep-versions", "1")
    with pytest.raises(SystemExit, match="Unknown table"):
        run_cli("compact", "org.nurse")


def test_failed_run_exits_with_error_and_logs_resume_instructions(
    spark, settings_file, monkeypatch, caplog
):
    # The password is fake, and the database doesn't exist.
    monkeypatch.setenv("CLINIC_PASSWORD", "made-up")
    connection_config = 'connections.avenor = { url = "jdbc:derby:memory:absent", password = "$CLINIC_PASSWORD" }'
    settings_file.write_text(settings_file.read_text() + connection_config)
    settings = Settings.load(settings_file)
    assert settings.connections["avenor"].options == {"password": "made-up"}
    assert isinstance(settings.open_source(spark), DatabaseSource)
    assert (
        main(
            [
                "--settings",
                str(settings_file),
                "sync-schemas",
                "ref",
                "--run-id",
                "monday",
            ]
        )
        == 1
    )
    assert "--run-id monday" in caplog.text


def test_lists_and_runs_job(spark, awkward_dir, tmp_path, capsys):
    assert main(["list-jobs"]) == 0
    assert "\ndob_audit: The birth dates" in capsys.readouterr().out
    assert main(["run-job", "dob_audit", awkward_dir, str(tmp_path / "result")]) == 0
    assert "replaced" in values(spark.read.parquet(str(tmp_path / "result")), "finding")


def test_flattening_appends_by_column_name(spark, awkward_dir):
    database = ClinicDataset(spark, awkward_dir).new_database("physician", "facility")
    columns_ddl = ", ".join(f"{name} STRING" for name in sorted(FLAT_COLUMNS))
    spark.sql(f"CREATE TABLE {database}.flat ({columns_ddl}) USING orc")
    table_args = [
        f"--physicians={database}.physician",
        f"--facilities={database}.facility",
        f"--target={database}.flat",
    ]
    for _ in range(2):
        assert main(["flatten-physicians", "--job-name=nightly", *table_args]) == 0
    join_sql = "SELECT npi, code FROM physician p JOIN facility f ON (f.tenant, f.id) = (p.tenant, p.facility_id)"
    _, expected = run_sql(
        awkward_dir, f"SELECT (npi, code), 2 * count(*) FROM ({join_sql}) GROUP BY 1"
    )
    assert collect_multiset(
        spark.table(f"{database}.flat"), "npi", "facility_code"
    ) == dict(expected)


def test_write_table_supports_overwrite_and_rejects_mismatched_columns(
    spark, awkward_dir
):
    database = ClinicDataset(spark, awkward_dir).new_database()
    for i, mode in enumerate(("append", "overwrite", "append")):
        write_table(create_df(spark, "id int", (i,)), database, "numbers", mode)
    with pytest.raises(ValueError, match="has columns"):
        write_table(create_df(spark, "number int", (9,)), database, "numbers")
    assert values(spark.table(f"{database}.numbers"), "id") == [1, 2]
