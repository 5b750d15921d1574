"""User session experience by network health and device state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsgauge.functions.numbers import exact_sum, mean, safe_divide
from opsgauge.functions.times import HOUR, time_bucket_index, utc_date
from opsgauge.operators.ordered import running_max, with_running
from opsgauge.settings import Settings
from opsgauge.silver.bookkeeping import record_number
from opsgauge.silver.validity import filter_valid_timestamps

# 2^14 registers give a standard error of 0.8%, so a 5% error is about six standard deviations.
_HLL_PRECISION_BITS = 14


def hourly_segment_loss(flows: DataFrame) -> DataFrame:
    """Return the mean packet ``loss`` per ``network_segment`` and UTC ``hour`` (hours since the epoch)."""
    hour = time_bucket_index("event_timestamp", HOUR).alias("hour")
    grouped = flows.groupBy(F.col("segment_id").alias("network_segment"), hour)
    return grouped.agg(mean("packet_loss_pct", 3).alias("loss"))


def app_impact_of_packet_loss(
    sessions: DataFrame, flows: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate each application's sessions by the health of their network segment during the session's hour.

    Both sides are pre-aggregated, so a busy segment contributes only one row per application and hour to the join.
    """
    hour = time_bucket_index("event_timestamp", HOUR).alias("hour")
    usage = sessions.groupBy("app_name", "network_segment", hour).agg(
        F.count("*").alias("sessions"),
        F.count_if("is_crash").alias("crashes"),
        F.count_if("has_error").alias("errors"),
        exact_sum("experience_score").alias("score_sum"),
        F.sum("response_time_ms").alias("response_sum"),
    )
    health = (
        F.when(F.isnull("loss"), "UNKNOWN")
        .otherwise(settings.loss_health("loss"))
        .alias("network_health")
    )
    usage_with_loss = usage.join(
        hourly_segment_loss(flows), ["network_segment", "hour"], "left"
    )
    return usage_with_loss.groupBy("app_name", health).agg(
        F.sum("sessions").alias("session_count"),
        F.sum("crashes").alias("crash_count"),
        F.sum("errors").alias("error_count"),
        safe_divide(F.sum("score_sum"), F.sum("sessions"), 1).alias("experience_score"),
        safe_divide(F.sum("response_sum"), F.sum("sessions"), 0).alias(
            "avg_response_time_ms"
        ),
    )


def sessions_by_device_state(sessions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate session quality by the device's latest OS and compliance state at or before each session.

    ``snapshots`` is the full cleaned history. The as-of join unions both inputs and forward-fills the state,
    so each session matches at most one snapshot.
    """
    state = F.struct(
        "event_timestamp", record_number(), "os_name", "os_version", "compliance_state"
    ).alias("state")
    states = filter_valid_timestamps(snapshots).select(
        "device_id", "event_timestamp", record_number(), state
    )
    session_events = sessions.select(
        "device_id", "event_timestamp", "record_no", "is_crash", "experience_score"
    )
    timeline = states.unionByName(session_events, allowMissingColumns=True).withColumn(
        "is_session", F.isnull("state")
    )
    order_by = ["event_timestamp", "is_session", "record_no"]
    matched = with_running(
        timeline, ["device_id"], order_by, {"state": running_max("state")}
    ).filter("is_session")
    flat = matched.select(
        "*", "state.os_name", "state.os_version", "state.compliance_state"
    )
    return flat.groupBy(
        F.isnotnull("state").alias("has_snapshot"),
        "os_name",
        "os_version",
        "compliance_state",
    ).agg(
        F.count("*").alias("session_count"),
        F.count_distinct("device_id").alias("device_count"),
        F.count_if("is_crash").alias("crash_count"),
        mean("experience_score", 1).alias("experience_score"),
    )


def active_users_rolling(
    sessions: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct users per application over trailing windows ending on each active day.

    Sessions are scanned once into daily HyperLogLog sketches, so each window merges only one small row per day.
    """
    valid_sessions = sessions.dropna(subset=["user_email", "event_timestamp"])
    # Hash the emails first because the sketch ignores empty strings.
    daily_sketches = valid_sessions.groupBy(
        "app_name", utc_date("event_timestamp").alias("activity_date")
    ).agg(
        F.count("*").alias("session_count"),
        F.hll_sketch_agg(F.xxhash64("user_email"), _HLL_PRECISION_BITS).alias("users"),
    )
    window = Window.partitionBy("app_name").orderBy(F.unix_date("activity_date"))

    def estimate_users(days: int) -> Column:
        merged = F.hll_union_agg("users").over(window.rangeBetween(1 - days, 0))
        return F.hll_sketch_estimate(merged).alias(f"users_{days}d")

    return daily_sketches.select(
        "app_name", "activity_date", "session_count", *map(estimate_users, window_days)
    )
