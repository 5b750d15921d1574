"""Device state history and utilization forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.times import DAY, MICROS_PER_SECOND, utc_date
from opsgauge.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    with_running,
)
from opsgauge.settings import Settings
from opsgauge.silver.bookkeeping import record_number
from opsgauge.silver.validity import filter_valid_timestamps

FORECAST_DAYS = 30
MIN_POLLED_DAYS = 3


def state_sequence(snapshots: DataFrame) -> DataFrame:
    """Return each device's ``state`` (compliance and OS version) per timestamp from the full cleaned history.

    ``position`` is the zero-based row index per device, and ``is_new`` flags a state that differs from the previous.
    """
    versioned_state = F.struct(
        record_number(), F.struct("compliance_state", "os_version").alias("state")
    )
    grouped = filter_valid_timestamps(snapshots).groupBy("device_id", "event_timestamp")
    states = grouped.agg(F.max(versioned_state)["state"].alias("state"))
    running_aggs = {
        "previous": running_max(F.struct("event_timestamp", "state")),
        "position": running_sum(F.lit(1)),
    }
    return with_running(
        states, ["device_id"], ["event_timestamp"], running_aggs, include_current=False
    ).select(
        *states.columns,
        F.zeroifnull("position").alias("position"),
        (~F.col("state").eqNullSafe(F.col("previous.state"))).alias("is_new"),
    )


def endpoint_compliance_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each device's compliance and OS version, without gaps or overlaps.

    A period ends at the next boundary: either a state change or a sentinel row after the device's last snapshot.
    """
    states = state_sequence(snapshots)
    sentinels = states.groupBy("device_id").agg(F.count("*").alias("position"))
    boundaries = states.filter("is_new").unionByName(
        sentinels, allowMissingColumns=True
    )
    running_aggs = {"next": running_min(F.struct("position", "event_timestamp"))}
    periods = with_running(
        boundaries,
        ["device_id"],
        [F.desc("position")],
        running_aggs,
        include_current=False,
    )
    return periods.filter("is_new").select(
        "device_id",
        F.col("event_timestamp").alias("valid_from"),
        F.col("next.event_timestamp").alias("valid_to"),
        "state.compliance_state",
        "state.os_version",
        (F.col("next.position") - F.col("position")).alias("snapshot_count"),
        F.isnull("next.event_timestamp").alias("is_current"),
    )


def utilization_forecast(metrics: DataFrame, settings: Settings) -> DataFrame:
    """Forecast utilization by linear regression for each device and metric family with enough polled days."""
    polls = filter_valid_timestamps(metrics).dropna(
        subset=["device_name", "metric_family", "utilization"]
    )
    days_from_now = (
        F.unix_micros("event_timestamp") - F.unix_micros(F.lit(settings.as_of))
    ) / (DAY * MICROS_PER_SECOND)
    trends = polls.groupBy("device_name", "metric_family").agg(
        F.count("*").alias("poll_count"),
        F.regr_slope("utilization", days_from_now).alias("slope_per_day"),
        F.regr_intercept("utilization", days_from_now).alias("current_level"),
        F.count_distinct(utc_date("event_timestamp")).alias("polled_days"),
    )
    forecast = F.col("current_level") + FORECAST_DAYS * F.col("slope_per_day")
    eligible_trends = trends.filter(F.col("polled_days") >= MIN_POLLED_DAYS).drop(
        "polled_days"
    )
    return eligible_trends.withColumn(f"forecast_{FORECAST_DAYS}d", forecast)
