"""Parse metric arrays from landed JSON and aggregate their readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.functions.text import identifier_sql, string_sql
from tenantsync.sources.catalog import CREATED_AT

SUMMARY_KEY = (TENANT, "created_day", "metric_name")

# Fast path: nearly all input is the compact JSON written at landing, with no escapes or numbers near the int limits.
_SIMPLE_READING_PATTERN = r'(?:null|\{"name":(?:null|"[^"\\\x00-\x1f]*+"),"value":(?:null|0|-?[1-9][0-9]{0,8})\})'
_SIMPLE_ARRAY_PATTERN = (
    rf"\A\[(?:{_SIMPLE_READING_PATTERN}(?:,{_SIMPLE_READING_PATTERN})*+)?\]\z"
)

# Other input gets full type validation. The strict parser rejects duplicate object keys, even in unused
# fields, so each key is first prefixed with a unique index: "name" becomes "7:name".
_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[^"]++|".*+'
_NUMBERED_KEYS_SQL = """
    array_join(transform(regexp_extract_all({text}, {tokens}, 0), (token, number) ->
        if(startswith(token, '"') AND endswith(token, ':'), concat('"', number, ':', substr(token, 2)), token)), '')
"""
_FIELD_VALUES_SQL = "map_values(map_filter(fields, (key, _) -> substr(key, instr(key, ':') + 1) = '{}'))"
# The parser stops after the first value. To detect trailing content, the input is wrapped in an array with its
# own hash as a final sentinel element.
_TYPE_CHECK_SQL = """
    exists(array(try_cast(try_parse_json(concat('[', {json}, ',', xxhash64({text}), ']')) AS ARRAY<VARIANT>)), pair ->
        array_size(pair) = 2 AND try_cast(pair[1] AS BIGINT) = xxhash64({text})
        AND forall(try_cast(pair[0] AS ARRAY<VARIANT>), element -> is_variant_null(element) OR
            exists(array(try_cast(element AS MAP<STRING, VARIANT>)), fields ->
                array_size({names}) <= 1 AND array_size({values}) <= 1
                AND forall({names}, name -> schema_of_variant(name) IN ('VOID', 'STRING'))
                AND forall({values}, value -> is_variant_null(value)
                    OR schema_of_variant(value) = 'BIGINT' AND try_cast(value AS INT) IS NOT NULL))))
"""


def unnest_readings(
    landed_df: DataFrame, keys: Sequence[str], json_col: str
) -> tuple[DataFrame, DataFrame]:
    """Explode landed JSON into one typed row per array element, and return invalid input rows separately.

    Valid input is exactly one JSON array whose elements are nulls or objects with an optional string ``name``
    and an optional 32-bit integer ``value``. Validation runs first because ``from_json`` would also accept a
    bare object, single quotes, trailing content or a numeric name.
    """
    raw_json = F.col(json_col)
    column_sql = identifier_sql(json_col)
    numbered_keys_sql = _NUMBERED_KEYS_SQL.format(
        text=column_sql, tokens=string_sql(_JSON_TOKEN_PATTERN)
    )
    field_exprs = {
        "names": _FIELD_VALUES_SQL.format("name"),
        "values": _FIELD_VALUES_SQL.format("value"),
    }
    is_valid = raw_json.rlike(_SIMPLE_ARRAY_PATTERN) | F.expr(
        f"({_TYPE_CHECK_SQL.format(text=column_sql, json=numbered_keys_sql, **field_exprs)}) IS TRUE"
    )
    # Wrap the array in an object because from_json allows null elements only in nested arrays.
    wrapped_json = F.concat(F.lit('{"readings":'), raw_json, F.lit("}"))
    parsed = F.from_json(
        wrapped_json, "readings array<struct<name: string, value: int>>"
    )
    exploded_df = landed_df.filter(is_valid).select(
        *keys, F.posexplode(parsed["readings"])
    )
    readings_df = exploded_df.selectExpr(
        *keys,
        "pos + 1 AS element_no",
        "col.name AS metric_name",
        "col.value AS metric_value",
    )
    return readings_df, landed_df.filter(~is_valid)


def summarize_readings(
    df: DataFrame, keys: Sequence[str], readings_col: str
) -> DataFrame:
    """Deduplicate rows, then compute the count, sum, min and max of readings per tenant, day and metric."""
    distinct_df = (
        df.filter(F.isnotnull(CREATED_AT))
        .select(*keys, CREATED_AT, readings_col)
        .distinct()
    )
    readings_df = distinct_df.select(
        TENANT,
        F.col(CREATED_AT).cast("date").alias("created_day"),
        F.inline(readings_col),
    )
    non_null_df = readings_df.dropna(subset=["name", "value"]).withColumnRenamed(
        "name", "metric_name"
    )
    return non_null_df.groupBy(*SUMMARY_KEY).agg(
        F.count("*").alias("readings"),
        F.sum("value").alias("value_sum"),
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"),
    )


def combine_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge partial summaries of disjoint row sets into one summary per tenant, day and metric."""
    return summaries_df.groupBy(*SUMMARY_KEY).agg(
        F.sum("readings").alias("readings"),
        F.sum("value_sum").alias("value_sum"),
        F.min("value_min").alias("value_min"),
        F.max("value_max").alias("value_max"),
    )
