from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import DecimalType

from tenantsync.jobs.loads import rebuild_landing
from tenantsync.operators import columns
from tenantsync.sources.catalog import LoadMethod, TableSpec, read_catalog
from tests.helpers import collect_multiset, day, create_df, run_sql, values

UUID = "123e4567-e89b-12d3-a456-426614174000"


def test_nested_to_json_preserves_nulls_and_string_columns(spark):
    df = create_df(
        spark,
        "metrics array<struct<name: string, value: int>>, text string",
        ([{"name": "é", "value": None}, None], "[]"),
        ([], "x"),
        (None, None),
    )
    expected = {('[{"name":"é","value":null},null]', "[]"), ("[]", "x"), (None, None)}
    assert (
        set(collect_multiset(columns.nested_to_json(df, ["metrics", "text"])))
        == expected
    )


def test_replaces_only_dates_after_cutoff(spark):
    df = create_df(
        spark,
        "dob date",
        (date(2099, 12, 31),),
        (date(2100, 1, 1),),
        (date(2100, 1, 2),),
        (None,),
    )
    cleaned_dates = values(columns.replace_future_dates(df), "dob")
    assert cleaned_dates == [
        date(1900, 1, 1),
        date(2099, 12, 31),
        date(2100, 1, 1),
        None,
    ]


def test_conform_types_casts_to_timestamp_decimal_or_string(spark):
    dst_overlap_ts = datetime(2024, 11, 3, 6, 30, 0, 1)
    df = create_df(
        spark,
        "n int, b boolean, d date, m decimal(5,2), t timestamp_ntz, z timestamp, x binary, k map<string, int>",
        (
            7,
            True,
            date(2024, 1, 2),
            Decimal("1.50"),
            day(1),
            dst_overlap_ts.replace(tzinfo=UTC),
            b"\xab",
            {"a": 1},
        ),
    )
    expected = (
        "7",
        "true",
        "2024-01-02",
        Decimal("1.50"),
        day(1),
        dst_overlap_ts,
        "AB",
        '{"a":1}',
    )
    assert tuple(columns.conform_types(df).first()) == expected
    assert (
        dict(columns.conform_types(df, {"m": DecimalType(38, 18)}).dtypes)["m"]
        == "decimal(38,18)"
    )


def test_numeric_keeps_catalog_precision_and_scale_only_when_valid(spark):
    precision_scale_pairs = [(12, 2), (None, None), (12, None), (40, 30)]
    catalog_df = create_df(
        spark,
        """table_schema string, table_name string, table_type string, column_name string, ordinal_position int,
           data_type string, numeric_precision int, numeric_scale int, udt_name string""",
        *(
            ("sales", "prices", "BASE TABLE", f"c{n}", n, "numeric", *pair, "numeric")
            for n, pair in enumerate(precision_scale_pairs)
        ),
    )
    [table] = read_catalog(catalog_df)
    assert list(table.landing_types.values()) == [
        DecimalType(12, 2),
        *[DecimalType(38, 18)] * 2,
        DecimalType(38, 30),
    ]
    fraction = "0." + "1234567890" * 3
    conformed_df = columns.conform_types(
        create_df(spark, "c3 string", (fraction,)), table.landing_types
    )
    assert str(conformed_df.first().c3) == fraction
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        columns.conform_types(
            create_df(spark, "c3 string", ("123456789",)), table.landing_types
        ).collect()


def test_facility_landing_table_matches_source_values(spark, awkward_dir):
    landing_df = rebuild_landing(spark, awkward_dir)
    _, expected = run_sql(
        awkward_dir,
        """SELECT tenant, id, code, description, parent_id, beds::VARCHAR, accredited::VARCHAR, opened_on::VARCHAR,
                  floor_area, cost_ratio, to_json(services)::VARCHAR, hex(badge), make_timestamp(epoch_us(inspected_at))
           FROM facility""",
    )
    assert dict(landing_df.dtypes)["floor_area"] == "string"
    assert collect_multiset(
        landing_df.withColumn("floor_area", landing_df.floor_area.cast("double"))
    ) == dict.fromkeys(expected, 1)


def test_uuid_to_binary_ignores_case_and_hyphens(spark):
    df = create_df(
        spark, "id string", (UUID,), (UUID.upper().replace("-", ""),), (None,)
    )
    assert values(columns.uuid_to_binary(df, ["id"]), "id") == [
        bytes.fromhex(UUID.replace("-", ""))
    ] * 2 + [None]


@pytest.mark.parametrize("malformed", ["zz", "abc", "", UUID + "\n", "{" + UUID + "}"])
def test_malformed_uuid_raises_instead_of_returning_null(spark, malformed):
    with pytest.raises(SparkRuntimeException, match="malformed UUID"):
        columns.uuid_to_binary(
            create_df(spark, "id string", (malformed,)), ["id"]
        ).collect()


def test_apply_mapping_selects_renames_and_casts_in_mapping_order(spark):
    df = create_df(spark, "a int, b string, unlisted string", (1, "x", "y"))
    mapped_df = columns.apply_mapping(
        df, [("b", "string", "first", "string"), ("a", "int", "second", "string")]
    )
    assert mapped_df.first().asDict() == {"first": "x", "second": "1"}


def test_apply_mapping_rejects_missing_columns_and_type_mismatches(spark):
    df = create_df(spark, "a int")
    with pytest.raises(ValueError, match="b is missing"):
        columns.apply_mapping(df, [("b", "int", "b", "int")])
    with pytest.raises(TypeError, match="a is int, not string"):
        columns.apply_mapping(df, [("a", "string", "a", "string")])


@pytest.mark.parametrize(
    ("names", "method"),
    [
        (["id"], LoadMethod.FULL),
        (["Created_At"], LoadMethod.FULL),
        (["created_at"], LoadMethod.INCREMENTAL),
        (["updated_at"], LoadMethod.MERGE),
        (["created_at", "updated_at"], LoadMethod.MERGE),
    ],
)
def test_infers_load_method_from_case_sensitive_column_names(spark, names, method):
    df = create_df(spark, ", ".join(f"{name} timestamp_ntz" for name in names))
    assert TableSpec.of(df, "sales", "things").method is method
