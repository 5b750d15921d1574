"""Dashboard queries for application health."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsgauge.dashboard.scope import (
    filter_current_snapshot,
    health_counts,
    filter_since,
)
from opsgauge.functions.numbers import mean, total
from opsgauge.operators.ordered import RANK, top_n
from opsgauge.operators.paging import where_equal
from opsgauge.settings import Settings

_APP_SORT_COLUMNS = ("experience_score", "app_name", "app_category")


def app_kpis(
    app_health: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate app counts by health status, unweighted mean score and response time, and users summed across apps."""
    return (
        filter_current_snapshot(app_health, settings)
        .groupBy(*by)
        .agg(
            F.count_distinct("app_name").alias("total_apps"),
            *health_counts(),
            mean("experience_score", 1).alias("avg_score"),
            mean("avg_response_time_ms", 0).alias("avg_response_ms"),
            total("active_user_count").alias("total_users"),
        )
    )


def top_degraded_apps(
    app_health: DataFrame, settings: Settings, limit: int = 5
) -> DataFrame:
    """Return the lowest-scoring degraded or critical applications, with severity and primary cause."""
    unhealthy = filter_current_snapshot(app_health, settings).filter(
        F.col("health_status").isin("DEGRADED", "CRITICAL")
    )
    return top_n(unhealthy, _APP_SORT_COLUMNS, limit).select(
        RANK,
        "app_name",
        "app_category",
        F.col("health_status").alias("severity"),
        "experience_score",
        "degradation_pct",
        "primary_cause",
        F.col("active_user_count").alias("affected_users"),
    )


def list_apps(app_health: DataFrame, settings: Settings, limit: int = 100) -> DataFrame:
    """Return the lowest-scoring applications with their health metrics."""
    metrics = filter_current_snapshot(app_health, settings).drop(
        "primary_cause", "degradation_pct", "snapshot_date", "last_updated"
    )
    return top_n(metrics, _APP_SORT_COLUMNS, limit)


def app_trend(
    hourly: DataFrame, settings: Settings, app_name: str | None = None, hours: int = 24
) -> DataFrame:
    """Return the recent hourly time series for one or all applications, ranked oldest first per application."""
    recent = filter_since(
        hourly, "hour_start", settings.as_of - timedelta(hours=hours)
    ).filter(F.isnotnull("app_name"))
    # Each application has one row per hour, so the time range bounds the window partition size.
    row_number = F.row_number().over(
        Window.partitionBy("app_name").orderBy("hour_start")
    )
    return where_equal(recent, app_name=app_name).select(
        "app_name",
        "hour_start",
        row_number.cast("long").alias(RANK),
        "experience_score",
        F.col("avg_response_time_ms").alias("response_time_ms"),
        "error_count",
    )
