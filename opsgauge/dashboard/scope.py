"""Snapshot and time-range filters for the gold tables used by the dashboard."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.times import EVENT_DATE
from opsgauge.settings import Settings


def filter_current_snapshot(
    df: DataFrame, settings: Settings, date_column: str = "snapshot_date"
) -> DataFrame:
    """Filter to today's snapshot."""
    return df.filter(F.col(date_column) == settings.today)


def filter_lookback(
    df: DataFrame, settings: Settings, timestamp_column: str = "snapshot_hour"
) -> DataFrame:
    """Filter to rows at or after the start of the lookback window. No upper bound is applied."""
    return filter_since(df, timestamp_column, settings.lookback_start)


def filter_since(df: DataFrame, timestamp_column: str, start: datetime) -> DataFrame:
    """Filter to rows at or after ``start`` (UTC), pruning earlier partitions if the table is partitioned by date."""
    recent_df = df.filter(F.col(timestamp_column) >= start)
    return (
        recent_df.filter(F.col(EVENT_DATE) >= start.date())
        if EVENT_DATE in df.columns
        else recent_df
    )


def health_counts() -> list[Column]:
    """Return aggregate expressions that count the rows in each health status."""
    statuses = ("HEALTHY", "DEGRADED", "CRITICAL")
    return [
        F.count_if(F.col("health_status") == status).alias(status.lower())
        for status in statuses
    ]
