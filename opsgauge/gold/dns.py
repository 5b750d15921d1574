"""Query volume and failure metrics per DNS server, with a fallback based on probe data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.numbers import mean, mean_of_ratios, percent
from opsgauge.gold.stamps import as_of_timestamp_column
from opsgauge.settings import Settings


def dns_server_metrics(queries: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate query counts, failures by type, suspicious queries and response time per DNS server."""
    response_code = F.col("response_code")
    server_metrics = queries.groupBy(F.col("dns_server").alias("server")).agg(
        F.count("*").alias("total_queries"),
        F.count_if("is_failure").alias("failed_queries"),
        mean("response_ms", 2).alias("avg_response_ms"),
        F.count_if(response_code == "NXDOMAIN").alias("nxdomain_count"),
        F.count_if(response_code == "TIMEOUT").alias("timeout_count"),
        F.count_if("is_suspicious").alias("suspicious_queries"),
    )
    return _with_failure_rate(server_metrics, settings)


def sensor_health(throughput: DataFrame, settings: Settings) -> DataFrame:
    """Build the DNS metrics table from probe throughput for a family without a DNS feed.

    Probes map to servers, congested samples to failures, and peak bytes per packet to response time.
    """
    congested_count = F.count_if("is_congested")
    zero = F.lit(0).cast("long")
    bytes_per_packet = F.col("peak_bytes_out").cast("decimal(20,0)") / F.greatest(
        "packets_out", F.lit(1)
    )
    probe_metrics = throughput.groupBy(F.col("device_alias").alias("server")).agg(
        F.count("*").alias("total_queries"),
        congested_count.alias("failed_queries"),
        mean_of_ratios(bytes_per_packet, 2).alias("avg_response_ms"),
        congested_count.alias("nxdomain_count"),
        zero.alias("timeout_count"),
        zero.alias("suspicious_queries"),
    )
    return _with_failure_rate(probe_metrics, settings)


def _with_failure_rate(server_metrics: DataFrame, settings: Settings) -> DataFrame:
    failure_rate = percent("failed_queries", "total_queries", 2).alias("failure_rate")
    return server_metrics.select(
        "*", failure_rate, as_of_timestamp_column(settings, "snapshot_hour")
    )
