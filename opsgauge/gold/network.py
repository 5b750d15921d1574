"""Network performance and packet loss root causes derived from segment samples, interface counters or flow records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.ladders import ThresholdClassifier
from opsgauge.functions.numbers import (
    exact_sum,
    huge_sum,
    mean,
    mean_of_sums,
    percent,
    percentiles,
    safe_divide,
    total,
)
from opsgauge.functions.times import HOUR, time_bucket_start
from opsgauge.gold.stamps import as_of_timestamp_column
from opsgauge.settings import Settings
from opsgauge.silver.validity import filter_valid_timestamps

SEGMENT_KEYS = ("segment_id", "segment_type", "location")

# Probes only report byte counters. These factors are used to estimate packet loss, p95 latency and jitter from them.
_LOSS_WHEN_ALWAYS_CONGESTED = 5
_P95_LATENCY_FACTOR = 2.5
_JITTER_FACTOR = 0.15


def segment_performance(flows: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate packet loss, latency, jitter, utilization and availability per segment."""
    metrics = _aggregate_flow_metrics(flows, *SEGMENT_KEYS)
    return metrics.select(
        "*",
        _health_status(settings),
        as_of_timestamp_column(settings, "snapshot_hour"),
        as_of_timestamp_column(settings),
    )


def network_hourly(flows: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate performance metrics per segment and UTC hour for the network trend."""
    bucketed = filter_valid_timestamps(flows).withColumn(
        "snapshot_hour", time_bucket_start("event_timestamp", HOUR)
    )
    metrics = _aggregate_flow_metrics(bucketed, *SEGMENT_KEYS, "snapshot_hour")
    return metrics.select(
        "*", _health_status(settings), as_of_timestamp_column(settings)
    )


def segment_root_causes(flows: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate anomalous flows by segment and probe-reported cause, with confidence, severity and a recommendation."""
    anomalies = flows.filter(F.col("anomaly_flag") & (F.col("root_cause") != "NONE"))
    findings = anomalies.groupBy(*SEGMENT_KEYS, "root_cause").agg(
        mean("packet_loss_pct", 3).alias("packet_loss_rate"),
        F.count("*").alias("affected_flows"),
        mean("bandwidth_util_pct", 1).alias("avg_bw_util"),
    )
    return _root_causes(findings, settings.segment_advice, settings)


def interface_performance(throughput: DataFrame, settings: Settings) -> DataFrame:
    """Compute performance metrics per probe interface. Packet loss, latency and jitter are estimated, not measured."""
    bytes_sent, bytes_received = (
        total(F.col(name).cast("decimal(20,0)")) for name in ("octets_out", "octets_in")
    )
    congested_count = F.count_if("is_congested")
    sample_count = F.count("*")
    metrics = throughput.groupBy("device_alias", "interface_alias").agg(
        *interface_estimates(
            congested_count, sample_count, F.max("peak_bytes_out"), settings
        ),
        percent(bytes_sent, F.greatest(bytes_sent + bytes_received, F.lit(1)), 1).alias(
            "bandwidth_utilization"
        ),
        sample_count.alias("total_flows"),
        congested_count.alias("anomaly_count"),
    )
    return metrics.select(
        F.col("device_alias").alias("segment_id"),
        F.lit("INTERFACE").alias("segment_type"),
        F.col("interface_alias").alias("location"),
        "packet_loss_rate",
        "avg_latency_ms",
        (F.col("avg_latency_ms") * _P95_LATENCY_FACTOR).alias("p95_latency_ms"),
        (F.col("avg_latency_ms") * _JITTER_FACTOR).alias("jitter_ms"),
        "bandwidth_utilization",
        "availability_rate",
        "total_flows",
        "anomaly_count",
        _health_status(settings),
        as_of_timestamp_column(settings, "snapshot_hour"),
        as_of_timestamp_column(settings),
    )


def interface_root_causes(throughput: DataFrame, settings: Settings) -> DataFrame:
    """Infer a likely root cause, confidence and recommendation for each interface that was congested at least once."""
    congested = interface_performance(throughput, settings).filter("anomaly_count > 0")
    findings = congested.withColumnsRenamed(
        {"anomaly_count": "affected_flows", "bandwidth_utilization": "avg_bw_util"}
    )
    root_cause = (
        F.when(F.col("avg_bw_util") > settings.saturated_utilization, "LINK_SATURATION")
        .when(F.col("affected_flows") > settings.congested_samples, "CONGESTION")
        .otherwise("HARDWARE_DEGRADATION")
    )
    return _root_causes(
        findings.withColumn("root_cause", root_cause),
        settings.interface_advice,
        settings,
    )


def host_flow_summary(ip_flows: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate bytes, packets, large flows and distinct source IPs per flow exporter and direction."""
    traffic = ip_flows.groupBy("host_name", "host_ip", "direction").agg(
        total("network_bytes").alias("total_bytes"),
        total("network_packets").alias("total_packets"),
        F.count("*").alias("total_flows"),
        F.count_if("is_large_flow").alias("large_flow_count"),
        F.count_distinct("src_ip").alias("unique_src_count"),
    )
    return traffic.select(
        "*",
        safe_divide("total_bytes", "total_flows", 0).alias("avg_bytes_per_flow"),
        F.col("host_name").alias("segment_id"),
        F.lit("WAN").alias("segment_type"),
        F.col("host_ip").alias("location"),
        as_of_timestamp_column(settings),
    )


def availability(loss_sum: Column, huge_loss_sum: Column, count: Column) -> Column:
    """Compute availability as 100 minus the mean packet loss percentage over ``count`` flows."""
    return mean_of_sums(
        count * 100 - F.zeroifnull(loss_sum), -huge_loss_sum, count, 2
    ).alias("availability_rate")


def interface_estimates(
    congested_count: Column,
    sample_count: Column,
    peak_bytes: Column,
    settings: Settings,
) -> list[Column]:
    """Estimate packet loss, latency and availability from interface counters."""
    loss_rate = safe_divide(
        congested_count * _LOSS_WHEN_ALWAYS_CONGESTED, sample_count, 3
    )
    latency = settings.peak_latency_ms(peak_bytes).alias("avg_latency_ms")
    return [
        loss_rate.alias("packet_loss_rate"),
        latency,
        F.round(100 - loss_rate, 3).alias("availability_rate"),
    ]


def _aggregate_flow_metrics(flows: DataFrame, *group_keys: str) -> DataFrame:
    flow_count = F.count("*")
    # Spark falls back to sort-based aggregation when there are many sketches, and a leading hash key is cheaper
    # to sort by than string keys.
    metrics = flows.groupBy(F.xxhash64(*group_keys).alias("_hash"), *group_keys).agg(
        mean("packet_loss_pct", 3).alias("packet_loss_rate"),
        mean("latency_ms", 1).alias("avg_latency_ms"),
        percentiles("latency_ms", 0.95)[0].alias("p95_latency_ms"),
        mean("jitter_ms", 2).alias("jitter_ms"),
        mean("bandwidth_util_pct", 1).alias("bandwidth_utilization"),
        availability(
            exact_sum("packet_loss_pct"), huge_sum("packet_loss_pct"), flow_count
        ),
        flow_count.alias("total_flows"),
        F.count_if("anomaly_flag").alias("anomaly_count"),
    )
    return metrics.drop("_hash")


def _health_status(settings: Settings) -> Column:
    return settings.loss_health("packet_loss_rate").alias("health_status")


def _root_causes(
    findings: DataFrame,
    recommendation_classifier: ThresholdClassifier,
    settings: Settings,
) -> DataFrame:
    return findings.select(
        F.col("segment_id").alias("segment_name"),
        "segment_type",
        "location",
        "root_cause",
        "packet_loss_rate",
        "affected_flows",
        "avg_bw_util",
        settings.loss_confidence("packet_loss_rate").alias("confidence_score"),
        recommendation_classifier("root_cause").alias("recommendation"),
        settings.loss_severity("packet_loss_rate").alias("severity"),
        as_of_timestamp_column(settings, "analysis_timestamp"),
    )
