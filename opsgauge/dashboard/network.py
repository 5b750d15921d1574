"""Dashboard queries for network performance, packet loss and DNS."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgauge.dashboard.scope import health_counts, filter_lookback
from opsgauge.functions.numbers import mean, total
from opsgauge.functions.times import DAY, MINUTE, format_utc_time
from opsgauge.operators.ordered import RANK, with_row_number, top_n
from opsgauge.operators.paging import where_equal
from opsgauge.settings import Settings


def network_kpis(
    segments: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate segment counts by health status, anomalies, and unweighted mean loss, latency and availability."""
    return (
        filter_lookback(segments, settings)
        .groupBy(*by)
        .agg(
            F.count_distinct("segment_id").alias("total_segments"),
            *health_counts(),
            mean("packet_loss_rate", 3).alias("avg_packet_loss"),
            mean("avg_latency_ms", 1).alias("avg_latency"),
            mean("availability_rate", 2).alias("avg_availability"),
            total("anomaly_count").alias("total_anomalies"),
        )
    )


def network_time_of_day(hourly: DataFrame, settings: Settings) -> DataFrame:
    """Average packet loss, latency and utilization by UTC time of day, across all segments in the lookback period."""
    grouped = filter_lookback(hourly, settings).groupBy(
        format_utc_time("snapshot_hour").alias("time_label")
    )
    profile = grouped.agg(
        mean("packet_loss_rate", 3).alias("packet_loss_rate"),
        mean("avg_latency_ms", 1).alias("avg_latency_ms"),
        mean("bandwidth_utilization", 1).alias("bandwidth_utilization"),
    )
    # There is at most one label per minute of the day, so this limit ranks every row without dropping any.
    return top_n(profile, ["time_label"], DAY // MINUTE).select(*profile.columns, RANK)


def top_root_causes(
    causes: DataFrame, settings: Settings, min_loss: float = 0.1, limit: int = 10
) -> DataFrame:
    """Return the findings with the highest packet loss, including root cause, confidence and recommendation."""
    findings = filter_lookback(causes, settings, "analysis_timestamp").filter(
        F.col("packet_loss_rate") > min_loss
    )
    sort_order = [F.desc("packet_loss_rate"), F.desc("confidence_score")]
    return top_n(
        findings,
        [*sort_order, "segment_name", "segment_type", "location", "root_cause"],
        limit,
    ).select(
        RANK,
        "segment_name",
        "location",
        "root_cause",
        "packet_loss_rate",
        F.col("confidence_score").alias("confidence"),
        "affected_flows",
        "recommendation",
        "severity",
    )


def list_segments(
    segments: DataFrame,
    settings: Settings,
    segment_type: str | None = None,
    limit: int = 200,
) -> DataFrame:
    """Return performance metrics for the segments with the highest packet loss, optionally filtered by type."""
    filtered = where_equal(
        filter_lookback(segments, settings), segment_type=segment_type
    )
    detail_cols = filtered.drop("segment_id", "snapshot_hour", "last_updated").columns
    projected = filtered.select(
        "segment_id", F.col("segment_id").alias("segment_name"), *detail_cols
    )
    return top_n(
        projected,
        [F.desc("packet_loss_rate"), "segment_id", "segment_type", "location"],
        limit,
    )


def list_dns_servers(
    servers: DataFrame, settings: Settings, worst_by: str = "failure_rate"
) -> DataFrame:
    """Rank all DNS servers in descending order of failure rate or another column, such as ``avg_response_ms``."""
    return with_row_number(
        filter_lookback(servers, settings).drop("snapshot_hour"),
        [F.desc(worst_by), "server"],
    )
