"""Data quality reports: keys, referential integrity, UUIDs, birth dates and landed text columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.functions import text
from tenantsync.functions.cleaning import DOB_LIMIT, DOB_SENTINEL, replace_future_date
from tenantsync.functions.uuids import is_canonical_uuid, is_uuid
from tenantsync.operators.extract import tenant_in
from tenantsync.runtime import create_control_df
from tenantsync.sources.mapping import Assignment


def check_keys(df: DataFrame, candidate_keys: Sequence[Sequence[str]]) -> DataFrame:
    """Check candidate merge keys for nulls and duplicates in a single pass over the table.

    A key value is *repeated* if several rows have it and *conflicting* if those rows differ.
    """
    key_columns = list(
        dict.fromkeys(name for candidate in candidate_keys for name in candidate)
    )
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    candidate_structs = []
    for candidate in candidate_keys:
        not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in candidate)
        fields = ", ".join(
            f"if({name in candidate}, {name}, NULL) AS {name}" for name in key_columns
        )
        label = text.string_sql(",".join(candidate))
        candidate_structs.append(
            f"struct({label} AS candidate, if({not_null_sql}, struct({fields}), NULL) AS key)"
        )
    per_key = distinct_rows.selectExpr(
        f"inline(array({', '.join(candidate_structs)}))", "_copies"
    ).groupBy("candidate", "key")
    per_key = per_key.agg(
        F.sum("_copies").alias("copies"), F.count("*").alias("variants")
    )
    zero_counts = [(",".join(candidate), 0) for candidate in candidate_keys]
    zero_counts_df = create_control_df(
        df.sparkSession, zero_counts, "candidate string, copies bigint"
    )
    report = per_key.unionByName(zero_counts_df, allowMissingColumns=True).groupBy(
        "candidate"
    )
    report = report.agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(if(key IS NULL, copies, 0)) AS null_key_rows"),
        F.expr("count(key) AS distinct_keys"),
        F.expr("count(key) FILTER (WHERE copies > 1) AS repeated_keys"),
        F.expr("count(key) FILTER (WHERE variants > 1) AS conflicting_keys"),
    )
    return report.withColumn(
        "usable", F.expr("null_key_rows = 0 AND repeated_keys = 0")
    )


def orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str = "id"
) -> DataFrame:
    """Return foreign key values with no parent row in the same tenant, and the child row count for each."""
    child_keys = child_df.filter(F.isnotnull(foreign_key)).selectExpr(
        TENANT, f"{foreign_key} AS id", "true AS is_child"
    )
    all_keys = child_keys.unionByName(
        parent_df.selectExpr(TENANT, f"{parent_key} AS id", "false AS is_child")
    )
    key_counts = all_keys.groupBy(TENANT, "id").agg(
        F.count("*").alias("child_rows"), F.every("is_child").alias("alone")
    )
    return key_counts.filter("alone").selectExpr(
        TENANT, "CAST(id AS STRING) AS missing_id", "child_rows"
    )


def profile_uuid_formats(landed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, canonical, non-canonical but convertible, and malformed UUIDs per column and tenant."""
    value = F.col("value")
    uuid_format = F.when(value.isNull(), "null").when(
        is_canonical_uuid(value), "canonical"
    )
    uuid_format = uuid_format.when(is_uuid(value), "convertible").otherwise("malformed")
    classified_df = landed_df.unpivot(
        TENANT, list(columns), "column_name", "value"
    ).withColumn("form", uuid_format)
    format_names = ("null", "canonical", "convertible", "malformed")
    count_exprs = [
        F.expr(f"count_if(form = '{name}') AS {name}_rows") for name in format_names
    ]
    return classified_df.groupBy("column_name", TENANT).agg(*count_exprs)


def find_suspect_birth_dates(
    df: DataFrame, keys: Sequence[str], today: date, dob_column: str = "dob"
) -> DataFrame:
    """Return birth dates that are ``replaced`` during cleaning, are in the ``future``, or equal the ``sentinel``."""
    dob = F.col(dob_column)
    finding = (
        F.when(dob > DOB_LIMIT, "replaced")
        .when(dob > today, "future")
        .otherwise("sentinel")
    )
    return df.filter((dob > today) | (dob == DOB_SENTINEL)).select(
        *keys,
        finding.alias("finding"),
        dob.cast("string").alias("source_dob"),
        replace_future_date(dob).cast("string").alias("landed_dob"),
    )


def profile_text(landed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile text columns per tenant: row counts, exact distinct counts and matches for each data type pattern.

    Rows are grouped by value first, so each pattern is evaluated once per distinct value.
    """
    unpivoted_df = landed_df.unpivot(TENANT, list(columns), "column_name", "value")
    value_counts = unpivoted_df.groupBy(TENANT, "column_name", "value").agg(
        F.count("*").alias("copies")
    )
    type_patterns = {
        "integer": text.INTEGER_PATTERN,
        "date": text.DATE_PATTERN,
        "boolean": text.BOOLEAN_PATTERN,
    }
    return value_counts.groupBy(TENANT, "column_name").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(if(value IS NULL, copies, 0)) AS null_rows"),
        F.expr("sum(if(value = '', copies, 0)) AS empty_rows"),
        F.expr("count(value) AS distinct_values"),
        F.expr("max(length(value)) AS max_length"),
        *(
            F.expr(
                f"sum(if(value RLIKE {text.string_sql(pattern)}, copies, 0)) AS {name}_rows"
            )
            for name, pattern in type_patterns.items()
        ),
    )


def find_mapping_gaps(df: DataFrame, assignment: Assignment) -> DataFrame:
    """Return tenants that have source rows but are ``not_landed`` or ``not_consolidated`` under the assignment."""
    consolidated_tenants = assignment.consolidated_tenants if assignment.target else ()
    gap = F.when(~tenant_in(assignment.landed_tenants), "not_landed").when(
        ~tenant_in(consolidated_tenants), "not_consolidated"
    )
    tenant_counts = df.groupBy(TENANT).agg(F.count("*").alias("source_rows"))
    return tenant_counts.select(
        F.lit(assignment.table.schema).alias("source_schema"),
        F.lit(assignment.table.name).alias("source_table"),
        TENANT,
        gap.alias("gap"),
        "source_rows",
    ).filter("gap IS NOT NULL")
