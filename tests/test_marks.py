from contextlib import nullcontext
from datetime import UTC, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from tenantsync.operators import extract, marks
from tests.helpers import as_if_large, day, create_df, get_physical_plan, values
from tests.shop import CLICK_SCHEMA, CLICKS, STATUS_SCHEMA

JUST_AFTER_DAY_2 = day(2) + timedelta(microseconds=1)


@pytest.fixture
def clicks(spark):
    return create_df(
        spark,
        CLICK_SCHEMA,
        ("a", 1, day(1)),
        ("a", 2, day(2)),
        ("a", 3, JUST_AFTER_DAY_2),
        ("a", 4, None),
    )


@pytest.mark.parametrize(
    ("status_row", "pending", "mark_afterwards"),
    [
        (("a", "sales", "CLICKS", day(9)), [1, 2, 3, 4], JUST_AFTER_DAY_2),
        (("b", "sales", "clicks", day(9)), [1, 2, 3, 4], JUST_AFTER_DAY_2),
        (("a", "sales", "clicks", None), [1, 2, 3, 4], JUST_AFTER_DAY_2),
        (("a", "sales", "clicks", day(2)), [3], JUST_AFTER_DAY_2),
        (("a", "sales", "clicks", day(9)), [], day(9)),
    ],
)
def test_watermarks_are_exclusive_and_never_decrease(
    spark, clicks, status_row, pending, mark_afterwards
):
    status_df = create_df(spark, STATUS_SCHEMA, status_row)
    extract.register_extract_view(clicks, CLICKS, status_df)
    assert values(spark.table("sales_clicks_vw"), "id") == pending
    assert values(marks.join_watermarks(clicks, status_df, CLICKS), "id") == pending
    updated_status_df = marks.advance_watermarks(
        status_df, marks.compute_high_watermarks(clicks, CLICKS)
    )
    assert marks.read_watermarks(updated_status_df, CLICKS)["a"] == mark_afterwards


def test_duplicate_status_keys_are_rejected(spark, clicks):
    status_df = create_df(spark, STATUS_SCHEMA, *[("a", "sales", "clicks", day(1))] * 2)
    with pytest.raises(ValueError, match="Repeated status keys"):
        marks.read_watermarks(status_df, CLICKS)
    for lazy_df in (
        marks.join_watermarks(clicks, status_df, CLICKS),
        marks.advance_watermarks(status_df, status_df.limit(0)),
    ):
        with pytest.raises(SparkRuntimeException, match="Repeated status keys"):
            lazy_df.collect()


@pytest.mark.parametrize("size", [nullcontext, as_if_large])
@pytest.mark.parametrize("zone", [None, UTC])
def test_watermark_filters_are_complementary(spark, size, zone):
    timestamps = [None, *(day(n).replace(tzinfo=zone) for n in (1, 2, 3))]
    tenants = ("a", "o'hare\\", "unmarked")
    rows = [
        (tenant, 10 * t + n, timestamp)
        for t, tenant in enumerate(tenants)
        for n, timestamp in enumerate(timestamps)
    ]
    df = create_df(
        spark, CLICK_SCHEMA.replace("_ntz", "_ltz") if zone else CLICK_SCHEMA, *rows
    )
    watermarks = {"a": day(1), "o'hare\\": day(2)}
    with size():
        assert values(
            marks.filter_after_watermarks(df, "created_at", watermarks), "id"
        ) == [2, 3, 13, 20, 21, 22, 23]
        assert values(
            marks.filter_not_after_watermarks(df, "created_at", watermarks), "id"
        ) == [0, 1, 10, 11, 12]
        lookback_df = marks.filter_after_watermarks(
            df, "created_at", watermarks, timedelta(days=1)
        )
        assert values(lookback_df, "id") == [1, 2, 3, 12, 13, 20, 21, 22, 23]


@pytest.mark.parametrize("size", [nullcontext, as_if_large])
def test_watermark_predicate_is_pushed_down_to_scan(spark, clicks, tmp_path, size):
    clicks.write.parquet(str(tmp_path / "clicks"))
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    with size():
        pending_df = extract.extract(
            session.read.parquet(str(tmp_path / "clicks")),
            CLICKS,
            {"a": day(2), "b": day(3)},
        )
    assert (
        "GreaterThan(created_at,2024-01-02"
        in get_physical_plan(pending_df).partition("PushedFilters")[2]
    )


def test_extract_rejects_columns_that_differ_from_catalog(clicks):
    with pytest.raises(ValueError, match=r"missing \['id'\], unexpected \['number'\]"):
        extract.extract_full(clicks.withColumnRenamed("id", "number"), CLICKS)
