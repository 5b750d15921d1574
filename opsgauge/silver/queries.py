"""Backfill each feed from an archive's daily files through bronze and return its stored silver table."""

from pyspark.sql import DataFrame, SparkSession

from opsgauge.plans.backfill import backfill_silver
from opsgauge.plans.families import ENDPOINT, NETWORK
from opsgauge.silver.bookkeeping import content


def load_app_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Load the latest valid record for each session, merged across batches."""
    return _endpoint_table(spark, archive, "app_sessions")


def load_segment_flows(spark: SparkSession, archive: str) -> DataFrame:
    """Load all valid segment samples, with health status and root cause."""
    return _endpoint_table(spark, archive, "segment_flows")


def load_endpoint_snapshots(spark: SparkSession, archive: str) -> DataFrame:
    """Load the latest snapshot for each managed device, merged across batches."""
    return _endpoint_table(spark, archive, "endpoint_snapshots")


def load_dns_queries(spark: SparkSession, archive: str) -> DataFrame:
    """Load all queries in the DNS syslog, flagged when failed, suspicious or slow."""
    return _endpoint_table(spark, archive, "dns_queries")


def load_tickets(spark: SparkSession, archive: str) -> DataFrame:
    """Load the latest exported record for each ticket, merged across batches."""
    return _endpoint_table(spark, archive, "tickets")


def load_infra_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Load the latest record for each infrastructure alert, merged across batches."""
    return _endpoint_table(spark, archive, "infra_alerts")


def load_network_events(spark: SparkSession, archive: str) -> DataFrame:
    """Load the latest update for each network alarm, merged across batches."""
    return _network_table(spark, archive, "network_events")


def load_device_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Load all polled device metrics, flattened, with utilization and health status."""
    return _network_table(spark, archive, "device_metrics")


def load_ip_flows(spark: SparkSession, archive: str) -> DataFrame:
    """Load all timestamped flow records, flagged when public or large."""
    return _network_table(spark, archive, "ip_flows")


def load_app_transactions(spark: SparkSession, archive: str) -> DataFrame:
    """Load all transaction counters, with error rates and an experience score."""
    return _network_table(spark, archive, "app_transactions")


def load_interface_throughput(spark: SparkSession, archive: str) -> DataFrame:
    """Load all interface counters, with totals and a congestion flag."""
    return _network_table(spark, archive, "interface_throughput")


def load_network_inventory(spark: SparkSession, archive: str) -> DataFrame:
    """Load all system, port and hardware records, with their age and a health score."""
    inventory_df = _network_table(spark, archive, "network_inventory")
    columns = inventory_df.drop("days_since_update").columns
    columns.insert(columns.index("last_update") + 1, "days_since_update")
    return inventory_df.select(*columns)


def _endpoint_table(spark: SparkSession, archive: str, feed: str) -> DataFrame:
    """Load an endpoint silver table without ``data_source``, which only identifies the collector in these feeds."""
    return content(backfill_silver(spark, archive, ENDPOINT, feed)).drop("data_source")


def _network_table(spark: SparkSession, archive: str, feed: str) -> DataFrame:
    return content(backfill_silver(spark, archive, NETWORK, feed))
