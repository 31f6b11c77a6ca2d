import pytest
from pyspark.sql import functions as F

from tenantsync.operators.joins import join_by_key, join_dimension, filter_new_keys
from tests.helpers import collect_multiset, create_df, get_physical_plan, values


def test_join_dimension_prefixes_conflicting_columns_and_never_matches_null_keys(spark):
    df = create_df(spark, "id int, site int", (1, 7), (2, 8), (3, None))
    sites_df = create_df(spark, "id int, name string", (7, "north"), (None, "nowhere"))
    assert collect_multiset(
        join_dimension(df, sites_df, {"site": "id"}), "id", "dim_id", "name"
    ) == {(1, 7, "north"): 1}
    assert values(join_dimension(df, sites_df, {"site": "id"}, "left"), "name") == [
        "north",
        None,
        None,
    ]
    with pytest.raises(ValueError, match="taken"):
        join_dimension(df.withColumn("dim_id", df.id), sites_df, {"site": "id"})


def test_join_by_key_is_null_safe(spark):
    df = create_df(spark, "a int, b int", (1, None), (None, 1))
    assert collect_multiset(
        join_by_key(
            df, create_df(spark, "b int, a int, v int", (None, 1, 5)), ["a", "b"]
        )
    ) == {
        (1, None, 5): 1,
        (None, 1, None): 1,
    }


def test_join_by_key_splits_skewed_partition_when_joining_an_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(0, 40_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "md5(string(id)) AS payload"
    )
    joined_df = join_by_key(
        df, df.groupBy("key").agg(F.count("*").alias("copies")), ["key"]
    )
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_filter_new_keys_drops_existing_keys_and_duplicates(spark):
    df = create_df(spark, "note string, id int", ("x", 1), ("y", 2), ("y", 2))
    assert collect_multiset(
        filter_new_keys(df, create_df(spark, "id int", (1,), (1,), (3,)), ["id"])
    ) == {("y", 2): 1}
