"""The two feed families. Each builds the same gold tables using its own feeds and transformations."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from opsgauge.gold import applications, devices, dns, issues, network, versions
from opsgauge.settings import Settings
from opsgauge.silver.steps import SILVER_STEPS, SilverStep
from opsgauge.sources.feeds import ENDPOINT_FEEDS, NETWORK_FEEDS, Feed

APP_HEALTH = "app_health_summary"
NETWORK_PERFORMANCE = "network_performance_summary"
ROOT_CAUSES = "packet_loss_root_cause"
DEVICE_HEALTH = "device_health_summary"
DNS_METRICS = "dns_metrics"
ISSUES = "top_issues_summary"
VERSION_SPRAWL = "version_sprawl_summary"
INGESTION_STATUS = "data_source_ingestion_status"

# Gold tables written by every refresh.
CORE_TABLES = (
    APP_HEALTH,
    NETWORK_PERFORMANCE,
    ROOT_CAUSES,
    DEVICE_HEALTH,
    DNS_METRICS,
    ISSUES,
    VERSION_SPRAWL,
    INGESTION_STATUS,
)

# Optional gold tables, written on request by families that have the required feeds.
APP_TREND = "app_health_trend"
NETWORK_TREND = "network_trend"
ISSUE_TRENDS = "issue_trends"
HOST_FLOWS = "host_flow_summary"


@dataclass(frozen=True)
class GoldStep:
    """Builds a gold table from a feed's silver table, the settings and an optional enrichment table, if it exists.

    Time-series tables are partitioned by the date of their ``dated_by`` column so lookback queries can prune partitions.
    """

    build: Callable[..., DataFrame]
    feed: str
    enriched_by: str | None = None
    dated_by: str | None = None


@dataclass(frozen=True)
class Family:
    """Feeds that are refreshed together into one warehouse."""

    label: str
    feeds: Sequence[Feed]
    gold: Mapping[str, GoldStep]
    silver: Mapping[str, SilverStep] = field(default_factory=SILVER_STEPS.copy)


def _ticket_patterns(tickets: DataFrame, settings: Settings) -> DataFrame:
    return issues.issue_patterns(
        issues.issues_from_tickets(tickets, settings), settings
    )


def _alarm_patterns(alarms: DataFrame, settings: Settings) -> DataFrame:
    return issues.issue_patterns(issues.issues_from_events(alarms, settings), settings)


ENDPOINT = Family(
    "A",
    ENDPOINT_FEEDS,
    {
        APP_HEALTH: GoldStep(applications.app_health_from_sessions, "app_sessions"),
        NETWORK_PERFORMANCE: GoldStep(network.segment_performance, "segment_flows"),
        ROOT_CAUSES: GoldStep(network.segment_root_causes, "segment_flows"),
        DEVICE_HEALTH: GoldStep(devices.endpoint_health, "endpoint_snapshots"),
        DNS_METRICS: GoldStep(dns.dns_server_metrics, "dns_queries"),
        ISSUES: GoldStep(issues.issues_from_tickets, "tickets"),
        VERSION_SPRAWL: GoldStep(versions.os_version_sprawl, "endpoint_snapshots"),
        APP_TREND: GoldStep(
            applications.app_health_hourly, "app_sessions", dated_by="hour_start"
        ),
        NETWORK_TREND: GoldStep(
            network.network_hourly, "segment_flows", dated_by="snapshot_hour"
        ),
        ISSUE_TRENDS: GoldStep(_ticket_patterns, "tickets"),
    },
)

NETWORK = Family(
    "B",
    NETWORK_FEEDS,
    {
        APP_HEALTH: GoldStep(
            applications.app_health_from_transactions, "app_transactions"
        ),
        NETWORK_PERFORMANCE: GoldStep(
            network.interface_performance, "interface_throughput"
        ),
        ROOT_CAUSES: GoldStep(network.interface_root_causes, "interface_throughput"),
        DEVICE_HEALTH: GoldStep(
            devices.network_device_health,
            "network_inventory",
            enriched_by="device_metrics",
        ),
        DNS_METRICS: GoldStep(dns.sensor_health, "interface_throughput"),
        ISSUES: GoldStep(issues.issues_from_events, "network_events"),
        VERSION_SPRAWL: GoldStep(
            versions.inventory_version_sprawl, "network_inventory"
        ),
        ISSUE_TRENDS: GoldStep(_alarm_patterns, "network_events"),
        HOST_FLOWS: GoldStep(network.host_flow_summary, "ip_flows"),
    },
)

FAMILIES = {"endpoint": ENDPOINT, "network": NETWORK}
