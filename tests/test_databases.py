"""Tests for JDBC sources and sinks, using in-memory Derby databases embedded in the Spark JVM."""

import re
import uuid
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tenantsync.operators.marks import filter_after_watermarks
from tenantsync.plans.snapshot import (
    CHANGED_SINCE,
    HELD_BACK,
    LANDED,
    STATE,
    SnapshotTable,
    extract_snapshot,
)
from tenantsync.sources.catalog import ColumnSpec, TableSpec, read_catalog
from tenantsync.sources.jdbc import (
    Connection,
    Slicing,
    append_jdbc,
    discover_tables,
    execute,
    build_after_predicate,
    scan_catalog,
    scan_jdbc,
    shared_snapshot,
)
from tenantsync.sources.tenants import (
    DatabaseSource,
    build_select_list,
    resolve_slicing,
)
from tests.helpers import collect_multiset, day, create_df, values
from tests.shop import CLICKS


def create_database(**tables) -> Connection:
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    for name, df in tables.items():
        df.write.jdbc(url, f'"sales"."{name}"')
    return Connection(url)


def get_partition_sizes(df):
    return values(df.groupBy(F.spark_partition_id()).count(), "count")


def test_values_round_trip_through_append_by_name_and_partitioned_read(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    df = create_df(
        spark,
        "id bigint, note string, amount decimal(12,2), at timestamp_ntz",
        (2**63 - 1, "ünï 😀  ", Decimal("9999999999.99"), dst_gap_ts),
        (-(2**63), "x" * 40_000, Decimal("-0.50"), datetime.max),
        (0, "", None, datetime(1900, 1, 1)),
        (None, None, None, None),
    )
    connection = create_database(things=df.select(*reversed(df.columns)).limit(0))
    for _ in range(2):
        append_jdbc(df, connection, '"sales"."things"')
    for slicing in (Slicing("id"), Slicing("id", cuts=[5, 0, 5])):
        result_df = scan_jdbc(spark, connection, '"sales"."things"', slicing)
        assert collect_multiset(result_df, *df.columns) == collect_multiset(
            df
        ) + collect_multiset(df)
    with pytest.raises(ValueError, match="has columns"):
        append_jdbc(df.drop("note"), connection, '"sales"."things"')


def test_append_is_idempotent_on_task_retry_and_atomic_on_failure(spark, monkeypatch):
    df = spark.range(0, 4, 1, 2)
    connection = create_database(numbers=df.limit(0))
    original_jdbc = DataFrameWriter.jdbc
    attempt_counts = [2]

    def write_with_simulated_retry(writer, *args, mode=None, **kwargs):
        for _ in range(
            attempt_counts.pop() if mode == "append" and attempt_counts else 1
        ):
            original_jdbc(writer, *args, mode=mode, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_simulated_retry)
    append_jdbc(df, connection, '"sales"."numbers"')
    with pytest.raises(Exception, match="bad row"):
        append_jdbc(
            df.filter(F.assert_true(df.id < 3, "bad row").isNull()),
            connection,
            '"sales"."numbers"',
        )
    assert values(scan_jdbc(spark, connection, '"sales"."numbers"'), "id") == [
        0,
        1,
        2,
        3,
    ]
    assert values(
        scan_jdbc(spark, connection, "sys.systables", where="tabletype = 'T'"),
        "tablename",
    ) == ["numbers"]


def test_partitions_are_balanced_over_filtered_rows(spark):
    ids = [*(i**2 for i in range(599)), 2**62]
    schema = "id bigint, created_at timestamp_ntz"
    clicks_df = create_df(
        spark,
        schema,
        *((click_id, day(1 + i // 200)) for i, click_id in enumerate(ids)),
    )
    connection = create_database(clicks=clicks_df)
    result_df = scan_jdbc(
        spark,
        connection,
        '"sales"."clicks"',
        Slicing("id", 4),
        build_after_predicate("created_at", day(1)),
    )
    sizes = get_partition_sizes(result_df)
    assert (len(sizes), sum(sizes)) == (4, 400)
    assert max(sizes) <= 110
    source = DatabaseSource(
        spark, {"a": connection}, {"sales.clicks": Slicing("id", 4)}
    )
    watermarks = {"a": day(1)}
    assert (
        get_partition_sizes(
            filter_after_watermarks(
                source.read(CLICKS, marks=watermarks), "created_at", watermarks
            )
        )
        == sizes
    )
    assert scan_jdbc(
        spark,
        connection,
        '"sales"."clicks"',
        Slicing("id"),
        build_after_predicate("created_at", day(9)),
    ).isEmpty()


@pytest.mark.parametrize("column", ["id", "created_at"])
def test_uuid_and_timestamp_partitioning_is_balanced_and_reads_each_row_once(
    spark, column
):
    records = [
        (str(uuid.uuid5(uuid.NAMESPACE_OID, str(n))), day(1 + (n * 37 % 96) ** 2 / 7))
        for n in range(96)
    ]
    records += [(None, None), ("o'dd", None), ("", day(1)), ("", day(1))]
    connection = create_database(
        written=create_df(spark, "id string, created_at timestamp_ntz", *records)
    )
    execute(
        spark,
        connection,
        'CREATE TABLE "ads"."clicks" ("id" VARCHAR(40), "created_at" TIMESTAMP)',
    )
    cast_sql = 'SELECT CAST("id" AS VARCHAR(40)), "created_at" FROM "sales"."written"'
    execute(spark, connection, f'INSERT INTO "ads"."clicks" {cast_sql}')
    result_df = scan_jdbc(spark, connection, '"ads"."clicks"', Slicing(column, 4))
    assert collect_multiset(result_df) == Counter(records)
    assert (
        len(get_partition_sizes(result_df)) == 4
        and max(get_partition_sizes(result_df)) <= 27
    )
    [table] = discover_tables(spark, connection, ["ads"])
    assert (str(table), table.landing_types) == ("ads.clicks", CLICKS.landing_types)


def test_default_partition_count_scales_with_pending_rows(spark, monkeypatch):
    monkeypatch.setattr("tenantsync.sources.tenants.DEFAULT_SLICE_ROWS", 100)
    records = [(None, day(1)), *((i, day(1 + i // 300)) for i in range(359))]
    clicks_df = create_df(spark, "id int, created_at timestamp_ntz", *records)
    source = DatabaseSource(spark, {"a": create_database(clicks=clicks_df)})
    full_df = source.read(CLICKS)
    assert collect_multiset(full_df, "id", "created_at") == Counter(records)
    assert (
        len(get_partition_sizes(full_df)) == 4
        and max(get_partition_sizes(full_df)) <= 100
    )
    assert get_partition_sizes(source.read(CLICKS, marks={"a": day(1)})) == [59]
    assert source.read(CLICKS, marks={"a": day(9)}).isEmpty()


def test_default_partitioning_prefers_immutable_columns(spark):
    def get_partition_column(schema, *keys, slicings=None):
        slicing = resolve_slicing(
            TableSpec.of(create_df(spark, schema), "sales", "things").keyed_by(keys),
            slicings or {},
        )
        return slicing and slicing.column

    assert (
        get_partition_column("visits int, created_at timestamp_ntz, id bigint", "id")
        == "id"
    )
    assert (
        get_partition_column(
            "visits int, created_at timestamp_ntz, code string", "code"
        )
        == "created_at"
    )
    assert get_partition_column("visits int, code string", "code") == "code"
    assert get_partition_column("code string, visits int") == "visits"
    assert get_partition_column("note string") is None
    assert (
        get_partition_column(
            "id int, note string", "id", slicings={"sales.things": Slicing("note")}
        )
        == "note"
    )


def test_each_database_filters_by_own_watermark_with_many_tenants(spark):
    clicks_df = create_df(
        spark, "id int, created_at timestamp_ntz", (1, day(1)), (2, day(2)), (3, day(3))
    )
    source = DatabaseSource(
        spark, dict.fromkeys("ab", create_database(clicks=clicks_df))
    )
    watermarks = {"a": day(1), "b": day(2)} | {f"other{i}": day(0) for i in range(300)}
    assert set(
        collect_multiset(source.read(CLICKS, marks=watermarks), "tenant", "id")
    ) == {("a", 2), ("a", 3), ("b", 3)}


def test_snapshot_excludes_later_commits_and_holds_back_orphan_rows(spark, warehouse):
    schema = "id int, parent int, committed_at timestamp_ntz"
    dfs_by_table = {
        "customers": create_df(spark, schema, (1, None, None), (2, None, day(5))),
        "orders": create_df(
            spark,
            schema,
            (10, 1, day(1)),
            (11, 2, day(1)),
            (12, None, day(1)),
            (13, 1, day(5)),
        ),
        "items": create_df(
            spark,
            schema,
            (20, 10, day(2)),
            (21, 11, day(2)),
            (22, 13, day(2)),
            (23, 10, day(6)),
        ),
    }
    customers, orders, items = (
        TableSpec.of(df, "sales", name).keyed_by(["id"])
        for name, df in dfs_by_table.items()
    )
    snapshot_tables = [
        SnapshotTable(customers, "committed_at"),
        SnapshotTable(orders, "committed_at", {"parent": customers}),
        SnapshotTable(items, "committed_at", {"parent": orders}),
    ]
    source = DatabaseSource(
        spark, {"a": create_database(**dfs_by_table)}, {"sales.items": Slicing("id", 2)}
    )
    snapshot = extract_snapshot(source, warehouse, snapshot_tables, day(5))
    assert [values(table.read([LANDED]), "id") for table in snapshot.values()] == [
        ["1"],
        ["10", "12"],
        ["20"],
    ]
    assert [values(table.read([HELD_BACK]), "id") for table in snapshot.values()] == [
        [],
        ["11"],
        ["21", "22"],
    ]
    with pytest.raises(ValueError, match="must come before"):
        extract_snapshot(source, warehouse, snapshot_tables[::-1], day(5))


def test_snapshot_flags_rows_updated_since_snapshot_time(spark, warehouse):
    records = [(1, day(1), day(4)), (2, day(1), day(5)), (3, day(1), None)]
    df = create_df(
        spark, "id int, created_at timestamp_ntz, updated_at timestamp_ntz", *records
    )
    source = DatabaseSource(spark, {"a": create_database(customers=df)})
    table = TableSpec.of(df, "sales", "customers")
    stored_table = extract_snapshot(
        source, warehouse, [SnapshotTable(table, "created_at")], day(5)
    )[table]
    assert collect_multiset(stored_table.read(), "id", STATE) == {
        ("1", LANDED): 1,
        ("2", CHANGED_SINCE): 1,
        ("3", LANDED): 1,
    }


def test_session_init_statement_imports_exported_snapshot(spark):
    connection = create_database()
    # Derby doesn't support snapshots, so stub pg_export_snapshot() to return the current time as the snapshot ID.
    spark._jvm.java.sql.DriverManager.getConnection(
        connection.url
    ).createStatement().execute(
        """CREATE FUNCTION pg_export_snapshot() RETURNS BIGINT LANGUAGE JAVA PARAMETER STYLE JAVA
           EXTERNAL NAME 'java.lang.System.currentTimeMillis'"""
    )
    with shared_snapshot(spark, connection) as snapshot_connection:
        assert re.search(
            r"SET TRANSACTION SNAPSHOT '\d+'$",
            snapshot_connection.options["sessionInitStatement"],
        )


def test_reads_table_specs_from_information_schema(spark):
    connection = create_database()
    statement = spark._jvm.java.sql.DriverManager.getConnection(
        connection.url
    ).createStatement()
    common_columns_ddl = "table_schema VARCHAR(40), table_name VARCHAR(40)"
    for sql in (
        f"CREATE TABLE information_schema.tables ({common_columns_ddl}, table_type VARCHAR(40))",
        f"""CREATE TABLE information_schema.columns ({common_columns_ddl}, column_name VARCHAR(40), ordinal_position INT,
            data_type VARCHAR(40), numeric_precision INT, numeric_scale INT, udt_name VARCHAR(40))""",
        "INSERT INTO information_schema.tables VALUES ('sales', 'clicks', 'BASE TABLE'), ('sales', 'recent', 'VIEW')",
        """INSERT INTO information_schema.columns VALUES
            ('sales', 'clicks', 'created_at', 2, 'timestamp with time zone', NULL, NULL, 'timestamptz'),
            ('sales', 'clicks', 'id', 1, 'integer', 32, 0, 'int4'),
            ('sales', 'recent', 'id', 1, 'integer', 32, 0, 'int4')""",
    ):
        statement.execute(sql)
    assert [
        table.keyed_by(["id"])
        for table in read_catalog(scan_catalog(spark, connection))
    ] == [CLICKS]


def test_postgres_selects_metric_arrays_as_json_and_repr_hides_secrets():
    # The URL and password are fake; no connection is opened.
    connection = Connection(
        "jdbc:postgresql://db.invalid/shop", {"password": "made-up"}
    )
    table = TableSpec(
        "care", "vitals", (ColumnSpec("metrics", StringType(), is_metric_array=True),)
    )
    assert build_select_list(table, connection) == [
        'CAST(to_json("metrics") AS text) AS "metrics"'
    ]
    assert "made-up" not in repr(connection)
