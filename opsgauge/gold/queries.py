"""Queries that build each gold table from the full source, write it with its as-of columns and read it back."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsgauge.dashboard.issues import TOP_PATTERNS, list_issue_patterns
from opsgauge.dashboard.network import list_dns_servers
from opsgauge.dashboard.versions import list_versions
from opsgauge.functions.times import EVENT_DATE
from opsgauge.operators.ordered import RANK
from opsgauge.plans import families
from opsgauge.plans.families import ENDPOINT, NETWORK, Family
from opsgauge.plans.layers import Source, resolve_layers
from opsgauge.settings import Settings


def app_health_from_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return health metrics per application, derived from user sessions."""
    return _read_stored_gold(spark, source, ENDPOINT, families.APP_HEALTH).drop(
        "snapshot_date", "last_updated"
    )


def app_health_from_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return health metrics per application and group, derived from probe counters."""
    return _read_stored_gold(spark, source, NETWORK, families.APP_HEALTH).drop(
        "snapshot_date", "last_updated"
    )


def app_health_hourly(spark: SparkSession, source: Source) -> DataFrame:
    """Return the experience score, response time and error count per application and hour."""
    return _read_stored_gold(spark, source, ENDPOINT, families.APP_TREND).drop(
        "last_updated", EVENT_DATE
    )


def segment_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return packet loss, latency, jitter, utilization and availability per segment."""
    return _read_stored_gold(
        spark, source, ENDPOINT, families.NETWORK_PERFORMANCE
    ).drop("snapshot_hour", "last_updated")


def interface_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return utilization per probe interface, with estimated packet loss and latency."""
    return _read_stored_gold(spark, source, NETWORK, families.NETWORK_PERFORMANCE).drop(
        "snapshot_hour", "last_updated"
    )


def network_hourly(spark: SparkSession, source: Source) -> DataFrame:
    """Return performance metrics per segment and hour."""
    return _read_stored_gold(spark, source, ENDPOINT, families.NETWORK_TREND).drop(
        "last_updated", EVENT_DATE
    )


def segment_root_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Return packet loss per segment and root cause, with confidence, severity and a recommendation."""
    return _read_stored_gold(spark, source, ENDPOINT, families.ROOT_CAUSES).drop(
        "analysis_timestamp"
    )


def interface_root_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the likely root cause of packet loss for each congested interface."""
    return _read_stored_gold(spark, source, NETWORK, families.ROOT_CAUSES).drop(
        "analysis_timestamp"
    )


def host_flow_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return traffic totals per flow exporter and direction."""
    return _read_stored_gold(spark, source, NETWORK, families.HOST_FLOWS).drop(
        "last_updated"
    )


def endpoint_health(spark: SparkSession, source: Source) -> DataFrame:
    """Return the compliance state, security settings and check-in risk per managed device."""
    return _read_stored_gold(spark, source, ENDPOINT, families.DEVICE_HEALTH)


def network_device_health(spark: SparkSession, source: Source) -> DataFrame:
    """Return the status, check-in age and polled utilization per network device."""
    return _read_stored_gold(spark, source, NETWORK, families.DEVICE_HEALTH).drop(
        "snapshot_date", "last_updated"
    )


def dns_server_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return query and failure counts per DNS server, ranked by descending failure rate."""
    return _listed(spark, source, ENDPOINT, families.DNS_METRICS, list_dns_servers)


def sensor_health(spark: SparkSession, source: Source) -> DataFrame:
    """Return sample and congestion counts per probe, ranked by descending congestion rate."""
    return _listed(spark, source, NETWORK, families.DNS_METRICS, list_dns_servers)


def issues_from_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Return one issue per service desk ticket."""
    return _read_stored_gold(spark, source, ENDPOINT, families.ISSUES).drop(
        "last_updated"
    )


def issues_from_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return one issue per current network alarm of minor or higher severity."""
    return _read_stored_gold(spark, source, NETWORK, families.ISSUES).drop(
        "snapshot_date", "last_updated"
    )


def issue_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Return recurring issue counts per family, root cause and component, flagging each family's most frequent."""

    def rank_patterns(family: Family) -> DataFrame:
        return _listed(
            spark, source, family, families.ISSUE_TRENDS, list_issue_patterns
        )

    return (
        resolve_layers(spark, source)
        .per_family(rank_patterns)
        .withColumn("is_top", F.col(RANK) <= TOP_PATTERNS)
    )


def os_version_sprawl(spark: SparkSession, source: Source) -> DataFrame:
    """Return managed device counts per operating system version, most common first."""
    return _listed(spark, source, ENDPOINT, families.VERSION_SPRAWL, list_versions)


def inventory_version_sprawl(spark: SparkSession, source: Source) -> DataFrame:
    """Return the firmware versions and hardware revisions in use, most common first."""
    return _listed(spark, source, NETWORK, families.VERSION_SPRAWL, list_versions)


def _read_stored_gold(
    spark: SparkSession, source: Source, family: Family, table: str
) -> DataFrame:
    return resolve_layers(spark, source).stored_gold(family, table)


def _listed(
    spark: SparkSession,
    source: Source,
    family: Family,
    table: str,
    list_fn: Callable[[DataFrame, Settings], DataFrame],
) -> DataFrame:
    layers = resolve_layers(spark, source)
    return list_fn(layers.stored_gold(family, table), layers.settings)
