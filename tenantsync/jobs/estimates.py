"""Estimation and prediction jobs. All results are approximate."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.functions.timestamps import whole_units_between
from tenantsync.jobs.clinic import SCHEMA_OF, ClinicDataset, union_reports
from tenantsync.operators import sketches
from tenantsync.operators.extract import between
from tenantsync.operators.forecast import compute_daily_volumes, forecast_volumes
from tenantsync.plans.match_model import MatchModel
from tenantsync.runtime import materialize

LAG_PER_MILLE = (500, 900, 990, 999)
READ_SLICES = 8
JOIN_COLUMNS = (
    ("observation", "patient_id"),
    ("observation", "encounter_id"),
    ("encounter", "id"),
)
HOT_KEY_SHARE = 0.002
LEARNING_PERIOD = (date(2024, 1, 1), date(2024, 3, 17))
FORECAST_DAYS = 14
KNOWN_BEFORE = datetime(2024, 1, 1)


def approx_consolidated_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's distinct row count across tenants, to size a consolidation before running it."""
    tables = zip(
        SCHEMA_OF, ClinicDataset(spark, data_dir).open(*SCHEMA_OF), strict=True
    )
    return union_reports(
        "source_table",
        {name: sketches.estimate_distinct_rows(df) for name, df in tables},
    )


def approx_tenant_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of procedure codes shared by each pair of tenants."""
    return sketches.estimate_tenant_overlap(
        ClinicDataset(spark, data_dir).rows("procedure_code")
    )


def approx_commit_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate commit lag quantiles for each tenant's observations, to help choose a lookback window."""
    lag = whole_units_between(F.col("created_at"), F.col("committed_at"))
    ranks = {per_mille: per_mille / 1000 for per_mille in LAG_PER_MILLE}
    quantiles_df = sketches.estimate_quantiles(
        ClinicDataset(spark, data_dir).rows("observation"), lag, ranks
    )
    return quantiles_df.selectExpr(
        TENANT, "label AS per_mille", "row_count", "quantile AS lag_micros"
    )


def approx_read_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ID bounds that split each tenant's observations into eight balanced partitions for parallel reads."""
    ranks = {
        bound_index: bound_index / READ_SLICES for bound_index in range(1, READ_SLICES)
    }
    quantiles_df = sketches.estimate_quantiles(
        ClinicDataset(spark, data_dir).rows("observation"), F.col("id"), ranks
    )
    return quantiles_df.selectExpr(
        TENANT, "label AS cut_no", "quantile AS cut_id", "row_count"
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key values frequent enough to cause data skew in merges and joins."""
    clinic = ClinicDataset(spark, data_dir)
    table_names = list(dict(JOIN_COLUMNS))
    row_counts = {
        name: df.count()
        for name, df in zip(table_names, clinic.open(*table_names), strict=True)
    }
    reports = {}
    for name, column in JOIN_COLUMNS:
        hot_keys_df = sketches.find_heavy_hitters(
            clinic.rows(name), [TENANT, column], HOT_KEY_SHARE, row_counts[name]
        )
        select_exprs = (
            f"CAST({column} AS STRING) AS key_value",
            "row_count AS estimated_rows",
        )
        reports[f"{name}.{column}"] = hot_keys_df.selectExpr(TENANT, *select_exprs)
    return union_reports("key_column", reports)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct observed patients per tenant and month, with totals, using only stored daily sketches."""
    clinic = ClinicDataset(spark, data_dir)
    sketch_table = clinic.new_warehouse().derived("daily_patient_sketches")
    sketch_table.overwrite(
        sketches.build_daily_distinct_sketches(
            clinic.rows("observation"), "patient_id", "created_at"
        )
    )
    return sketches.estimate_monthly_distinct_counts(sketch_table.read()).toDF(
        TENANT, "created_month", "row_count", "patients"
    )


def approx_delete_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed patients deleted at the source using a stored Bloom filter of source keys. May miss a few."""
    clinic = ClinicDataset(spark, data_dir)
    patients_df, landed_df = clinic.open("patient", "landed_patient")
    keys = [TENANT, "id"]
    bloom_table = clinic.new_warehouse().derived("patient_key_filter")
    bloom_table.overwrite(sketches.build_bloom_filter(patients_df, keys))
    return sketches.find_keys_not_in_bloom_filter(
        landed_df, keys, bloom_table.read()
    ).toDF(*keys, "landed_rows")


def load_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of daily observation volumes per tenant and return them alongside the actuals."""
    observations_df, (first_day, last_day) = (
        ClinicDataset(spark, data_dir).rows("observation"),
        LEARNING_PERIOD,
    )
    volumes_df = compute_daily_volumes(
        observations_df,
        ["id"],
        "created_at",
        first_day,
        last_day + timedelta(FORECAST_DAYS),
    )
    volumes_df = materialize(volumes_df, "volumes")
    joined_df = forecast_volumes(volumes_df, *LEARNING_PERIOD, FORECAST_DAYS).join(
        volumes_df, [TENANT, "day"], "left"
    )
    return joined_df.selectExpr(
        TENANT,
        "day AS forecast_day",
        "coalesce(volume, 0) AS actual_rows",
        "predicted_rows",
    )


def physician_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a match model on physicians created before 2024 and suggest provider numbers for later records."""
    clinic = ClinicDataset(spark, data_dir)
    physicians_df = clinic.rows("physician")
    model = MatchModel.stored_in(clinic.new_warehouse())
    model.train(
        physicians_df.filter(between(physicians_df, "created_at", None, KNOWN_BEFORE))
    )
    return model.suggest(
        physicians_df.filter(between(physicians_df, "created_at", KNOWN_BEFORE, None))
    )
