from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tenantsync.warehouse import StoredTable
from tenantsync.warehouse.updates import delete_and_insert
from tests.helpers import as_if_large, collect_multiset, create_df, values

ROW_SCHEMA = "tenant string, id int"


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "a table"), "tenant")
    stored_table.append(create_df(spark, ROW_SCHEMA, ("a", 1), ("b", 2)))
    return stored_table


def test_readers_see_only_rows_published_before_read(spark, table):
    pre_publish_df = table.read()
    batch = table.write(create_df(spark, ROW_SCHEMA, ("a", 3)))
    assert values(table.read(), "id") == [1, 2]
    table.publish(batch, replacing=["a"])
    assert values(StoredTable(spark, table.path, "tenant").read(), "id") == [2, 3]
    assert values(pre_publish_df, "id") == values(table.read(version=1), "id") == [1, 2]
    assert values(table.read_added(2), "id") == [3]


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="disk on fire"):
        table.overwrite(
            table.read().filter(
                F.assert_true(F.col("id") == 1, "disk on fire").isNull()
            )
        )
    assert values(table.read(), "id") == [1, 2]


def test_table_can_be_overwritten_from_itself(table):
    table.overwrite(table.read(["a"]).withColumn("id", F.col("id") * 10))
    assert (table.partitions(), values(table.read(), "id")) == (["a"], [10])


def test_partitions_include_empty_and_exclude_dropped(spark, table):
    table.replace(create_df(spark, ROW_SCHEMA), ["a", "c"])
    table.drop("b")
    assert (table.partitions(), table.read().columns, table.read().count()) == (
        ["a", "c"],
        ["tenant", "id"],
        0,
    )


def test_partition_values_round_trip_as_strings(spark, table):
    df = create_df(spark, ROW_SCHEMA, ("007", 1), ("a/b=c d%20*", 2), ("1e3", 3))
    table.overwrite(df)
    assert collect_multiset(table.read()) == collect_multiset(df)
    assert values(table.read(["a/b=c d%20*"]), "id") == [2]
    with pytest.raises(ValueError, match="null or empty tenant"):
        table.append(create_df(spark, ROW_SCHEMA, (None, 1)))


def test_clustered_writes_produce_one_file_per_partition(spark, tmp_path):
    clustered_table = StoredTable(
        spark, str(tmp_path / "clustered"), "tenant", cluster_writes=True
    )
    clustered_table.append(
        spark.range(0, 100, 1, 5).selectExpr("string(id % 4) AS tenant", "id")
    )
    assert len(clustered_table.read().inputFiles()) == 4


def test_large_table_update_rewrites_only_affected_files(spark, table):
    table.overwrite(
        spark.range(0, 8, 1, 4).selectExpr("'a' AS tenant", "int(id) AS id")
    )
    original_files = set(table.read().inputFiles())
    with as_if_large():
        delete_and_insert(
            table,
            create_df(spark, "id int", (3,)),
            create_df(spark, ROW_SCHEMA, ("a", 30)),
        )
        delete_and_insert(table, create_df(spark, "id int", (7,)))
    assert values(table.read(), "id") == [0, 1, 2, 4, 5, 6, 30]
    assert len(original_files & set(table.read().inputFiles())) == 2


def test_publish_rejects_rewrite_after_concurrent_overwrite(spark, table):
    parts = table.parts()
    rewritten_batch = table.write(table.read())
    StoredTable(spark, table.path, "tenant").overwrite(
        create_df(spark, ROW_SCHEMA, ("a", 9))
    )
    with pytest.raises(RuntimeError, match="Another writer"):
        table.publish(rewritten_batch, retiring=parts)
    assert values(table.read(), "id") == [9]


def test_rollback_reverts_one_version_at_a_time(spark, table):
    table.append(create_df(spark, ROW_SCHEMA, ("a", 3)))
    for expected in ([1, 2], []):
        table.roll_back()
        assert values(table.read(), "id") == expected
    with pytest.raises(LookupError):
        table.roll_back()


def test_unused_paths_lists_only_paths_unreferenced_by_retained_versions(
    spark, warehouse
):
    table = warehouse.derived("things", "tenant")
    table.append(create_df(spark, ROW_SCHEMA, ("a", 1), ("b", 2)))
    table.drop("b")
    assert warehouse.unused_paths(keep_versions=2) == []
    assert [Path(path).name for path in warehouse.unused_paths(keep_versions=1)] == [
        "tenant=b"
    ]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(LookupError):
        StoredTable(spark, str(tmp_path / "missing")).read()
