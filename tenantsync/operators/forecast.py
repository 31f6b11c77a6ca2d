"""Daily row volume forecasting per tenant."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.operators.extract import between

# Row count at which a tenant's own weekly seasonality has the same weight as the pooled seasonality.
_TENANT_SEASONALITY_ROWS = 4000
_MAX_TREND_FACTOR = 2.0


def compute_daily_volumes(
    df: DataFrame, keys: Sequence[str], time_col: str, first_day: date, last_day: date
) -> DataFrame:
    """Count distinct keys per tenant and ``day`` as ``volume``. The date range is pushed down to the scan."""
    start, last_day_start = (
        datetime.combine(day, datetime.min.time()) for day in (first_day, last_day)
    )
    in_range_df = df.filter(
        between(df, time_col, start, last_day_start + timedelta(days=1))
    )
    daily_groups = in_range_df.groupBy(
        TENANT, F.col(time_col).cast("date").alias("day")
    )
    return daily_groups.agg(F.count_distinct(*keys).alias("volume"))


def forecast_volumes(
    volumes_df: DataFrame, first_day: date, last_day: date, days_ahead: int
) -> DataFrame:
    """Forecast ``predicted_rows`` per tenant for the days after a training period of whole weeks.

    The forecast is the tenant's mean volume times a weekday factor times a trend factor. Weekday factors of
    low-volume tenants shrink toward the pooled factors. The trend is a linear fit to all tenants' weekly totals.
    """
    num_weeks, extra_days = divmod((last_day - first_day).days + 1, 7)
    if extra_days or num_weeks < 2:
        raise ValueError("The learning period must be two or more whole weeks")
    week_mean = (num_weeks - 1) / 2
    week_variance = (num_weeks**2 - 1) / 12

    day_offset = F.datediff("day", F.lit(first_day))
    centered_week = F.floor(day_offset / 7) - week_mean
    weekday_totals = F.array(
        *(
            F.sum(F.when(day_offset % 7 == n, F.col("volume")).otherwise(0))
            for n in range(7)
        )
    )
    tenant_stats_df = (
        volumes_df.filter(F.col("day").between(first_day, last_day))
        .groupBy(TENANT)
        .agg(
            F.sum("volume").alias("total"),
            weekday_totals.alias("by_weekday"),
            F.sum(F.col("volume") * centered_week).alias("tilt"),
        )
    )
    forecast_days = F.explode(
        F.sequence(
            F.date_add(F.lit(last_day), 1), F.date_add(F.lit(last_day), days_ahead)
        )
    )
    horizon_df = tenant_stats_df.withColumn("day", forecast_days).withColumn(
        "on_weekday", F.col("by_weekday")[day_offset % 7]
    )

    day_window = Window.partitionBy("day")
    pooled_total = F.sum("total").over(day_window)
    pooled_share = F.sum("on_weekday").over(day_window) / pooled_total
    weekday_share = (F.col("on_weekday") + pooled_share * _TENANT_SEASONALITY_ROWS) / (
        F.col("total") + _TENANT_SEASONALITY_ROWS
    )
    weekly_growth = F.sum("tilt").over(day_window) / pooled_total / week_variance
    trend = F.least(
        F.greatest(1 + weekly_growth * centered_week, F.lit(0.0)),
        F.lit(_MAX_TREND_FACTOR),
    )
    return horizon_df.select(
        TENANT,
        "day",
        (F.col("total") / num_weeks * weekday_share * trend).alias("predicted_rows"),
    )
