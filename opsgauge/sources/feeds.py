"""File formats and schemas for the twelve feeds.

``record_no`` is the collector's sequence number. It is optional in every feed and only breaks ties in merges.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum


class Format(Enum):
    JSON_LINES = "JSON lines"
    CSV = "CSV"
    MULTILINE_CSV = "CSV with multi-line cells"
    SYSLOG = "syslog"

    @property
    def is_csv(self) -> bool:
        return self in (Format.CSV, Format.MULTILINE_CSV)


@dataclass(frozen=True)
class Feed:
    """A source of daily files.

    CSV columns and the capture groups of a syslog ``pattern`` map to ``schema`` by position. JSON keys map by
    name; ``file_keys`` gives the source key for fields that a collector names differently.
    """

    name: str
    source_type: str
    format: Format
    schema: str
    pattern: str | None = None
    file_keys: Mapping[str, str] = field(default_factory=dict)


APP_SESSIONS = Feed(
    "app_sessions",
    "APPLICATION_PERFORMANCE",
    Format.JSON_LINES,
    """record_no bigint, event_time string, app_name string, user_id string, user_email string, device_id string,
    device_name string, session_id string, response_time_ms int, page_load_ms int, experience_score double,
    crash_flag boolean, error_code string, client_os string, location string, network_segment string,
    data_source string""",
)

SEGMENT_FLOWS = Feed(
    "segment_flows",
    "NETWORK_PERFORMANCE",
    Format.CSV,
    """event_time string, segment_id string, segment_type string, location string, src_ip string, dst_ip string,
    protocol string, bytes_in bigint, bytes_out bigint, packet_loss_pct double, latency_ms double, jitter_ms double,
    bandwidth_util_pct double, anomaly_flag boolean, anomaly_type string, data_source string""",
)

ENDPOINT_SNAPSHOTS = Feed(
    "endpoint_snapshots",
    "DEVICE_MANAGEMENT",
    Format.JSON_LINES,
    """record_no bigint, event_time string, device_id string, device_name string, device_type string, os_name string,
    os_version string, compliance_state string, last_check_in string, assigned_user string, location string,
    encryption_enabled boolean, firewall_enabled boolean, antivirus_enabled boolean,
    antivirus_definition_date string, health_score double, management_agent string, enrollment_status string,
    patch_level string, jailbroken boolean, data_source string""",
)

DNS_QUERIES = Feed(
    "dns_queries",
    "DNS_DHCP_IPAM",
    Format.SYSLOG,
    """syslog_timestamp string, dns_server string, client_ip string, query_domain string, query_type string,
    response_code string, response_ms double""",
    pattern=(
        r"(?<!\w)(\w+ +\d+ \d+:\d+:\d+) (\S+) named\[\d+\]: "
        r"client (\S+)#\d+: query: (\S+) IN (\S+) response: (\S+) \((\S+)ms\)"
    ),
)

TICKETS = Feed(
    "tickets",
    "TICKETING_CRM",
    Format.MULTILINE_CSV,
    """case_number string, subject string, description string, priority string, status string, category string,
    opened_date string, closed_date string, assigned_team string, affected_devices string, affected_users string,
    root_cause string, sla_breached string, mttr_minutes string, is_recurring string, occurrence_count string,
    source_system string, data_source string, record_no bigint""",
)

INFRA_ALERTS = Feed(
    "infra_alerts",
    "INFRASTRUCTURE_MONITORING",
    Format.JSON_LINES,
    """alert_id string, timestamp string, device_name string, device_ip string, device_type string,
    alert_message string, severity string, component string, metric_name string, metric_value double,
    threshold_value double, acknowledged boolean, location string, assigned_team string, ticket_id string,
    data_source string""",
)

NETWORK_EVENTS = Feed(
    "network_events",
    "NETWORK_EVENT_MANAGEMENT",
    Format.JSON_LINES,
    """record_no bigint, event_time string, alert_key string, alert_group string, event_id string, summary string,
    severity bigint, tally bigint, acknowledged bigint, first_occurrence bigint, last_occurrence bigint,
    event_action string, node string, node_alias string, remote_node_alias string, location string, service string,
    theater string, ops_center string, quad_code string,
    host struct<hostname string, geo struct<lat double, lon double>,
                location struct<site struct<name string, theater string>>>""",
)

DEVICE_METRICS = Feed(
    "device_metrics",
    "DEVICE_PERFORMANCE",
    Format.JSON_LINES,
    """event_time string, cycle_time string, metric_family string, metric_family_display string,
    component_name string, equip_type string, dcm_id string, poll_rate_ms bigint,
    host struct<hostname string, ip string, quadcode string, geo_location struct<lat double, lon double>,
                location struct<site_name string, theater string, country string>>,
    metrics struct<utilization bigint, cpu_utilization_last_min bigint, memory_utilization_last_min bigint,
                   interface_utilization_last_min bigint>""",
)

IP_FLOWS = Feed(
    "ip_flows",
    "NETWORK_FLOW_ANALYSIS",
    Format.JSON_LINES,
    """`event.created` bigint, `event.reason` string, `host.name` string, `host.ip` string, `source.ip` string,
    `destination.ip` string, `source.port` bigint, `destination.port` bigint, `network.bytes` bigint,
    `network.packets` bigint, `network.transport` string, `network.type` string, `network.direction` string,
    `flow.locality` string, `flow.template.id` bigint, `flow.export.version.name` string,
    `observer.ingress.interface.id` bigint, `observer.egress.interface.id` bigint""",
)

APP_TRANSACTIONS = Feed(
    "app_transactions",
    "APPLICATION_PERFORMANCE",
    Format.JSON_LINES,
    """event_time string, device_alias string, interface_alias string, application_name string,
    application_group string, vlan_id bigint, client_ip string, server_ip string, server_port bigint,
    successful_transactions bigint, failed_transactions bigint, timeouts bigint, peak_response_time bigint,
    total_response_time bigint""",
)

INTERFACE_THROUGHPUT = Feed(
    "interface_throughput",
    "NETWORK_THROUGHPUT",
    Format.JSON_LINES,
    """event_time string, device_alias string, interface_alias string, application_name string,
    application_group string, vlan_id bigint, octets_in bigint, octets_out bigint, packets_in bigint,
    packets_out bigint, peak_bytes_out bigint""",
)

NETWORK_INVENTORY = Feed(
    "network_inventory",
    "NETWORK_INVENTORY",
    Format.JSON_LINES,
    """device_name string, element string, admin_status string, last_update string, data_source string,
    ip_address string, version string, node_type string, bandwidth string, op_status string, part_number string,
    serial_number string, fw_rev string, hw_rev string, description string""",
)

ENDPOINT_FEEDS = (
    APP_SESSIONS,
    SEGMENT_FLOWS,
    ENDPOINT_SNAPSHOTS,
    DNS_QUERIES,
    TICKETS,
    INFRA_ALERTS,
)
NETWORK_FEEDS = (
    NETWORK_EVENTS,
    DEVICE_METRICS,
    IP_FLOWS,
    APP_TRANSACTIONS,
    INTERFACE_THROUGHPUT,
    NETWORK_INVENTORY,
)
FEEDS = {feed.name: feed for feed in ENDPOINT_FEEDS + NETWORK_FEEDS}
