"""DuckDB SQL for the gold tables. Its percentiles are exact, as the sketch is for groups of a few thousand rows."""

from opsgauge.functions.sql import (
    AS_OF,
    TODAY,
    checkin_risk,
    count_where,
    loss_health,
    mean,
    mean_of_ratios,
    with_rank,
    ratio,
    score_health,
    percent_where,
    total,
    to_fixed_point,
    union,
)
from opsgauge.silver import sql as silver
from opsgauge.sources.feeds import ENDPOINT_FEEDS, NETWORK_FEEDS
from opsgauge.sources.sql import LANDED


def families(endpoint: str, network: str) -> str:
    """Two queries' rows, told apart by ``family``."""
    return union(
        f"SELECT 'A' AS family, * FROM ({endpoint})",
        f"SELECT 'B' AS family, * FROM ({network})",
    )


_APP_STATUS_COLUMNS = f"""{score_health("experience_score")} AS health_status, 'STABLE' AS trend,
    {ratio("greatest(700 - round(10 * experience_score), 0)", "7", 1)} AS degradation_pct"""

APP_HEALTH_FROM_SESSIONS = f"""
SELECT *, {_APP_STATUS_COLUMNS},
    CASE health_status WHEN 'CRITICAL' THEN 'High response time' WHEN 'DEGRADED' THEN 'Elevated error rate' END
        AS primary_cause,
    CASE app_name WHEN 'Quorvane' THEN 'PRODUCTIVITY' WHEN 'Brimlet' THEN 'COMMUNICATION' WHEN 'Ostrafel' THEN 'ITSM'
        WHEN 'Dellowick' THEN 'CRM' WHEN 'Ulmqua9' THEN 'ERP' WHEN 'Tavrelle' THEN 'FINANCE' ELSE 'OTHER' END
        AS app_category
FROM (
    SELECT app_name, {mean("experience_score", 1)} AS experience_score,
        {mean("response_time_ms", 0)} AS avg_response_time_ms,
        quantile_disc(response_time_ms, 0.95)::DOUBLE AS p95_response_time_ms,
        quantile_disc(response_time_ms, 0.99)::DOUBLE AS p99_response_time_ms,
        {percent_where("is_crash", 2)} AS crash_rate, {percent_where("has_error", 2)} AS error_rate,
        count(DISTINCT user_email) AS active_user_count, count(*) AS total_session_count
    FROM ({silver.LOAD_APP_SESSIONS}) GROUP BY app_name)"""

APP_HEALTH_FROM_TRANSACTIONS = f"""
SELECT *, {_APP_STATUS_COLUMNS},
    CASE WHEN crash_rate > 5 THEN 'High timeout rate' WHEN error_rate > 10 THEN 'Elevated transaction failures'
        WHEN avg_response_time_ms > 1500 THEN 'High response time' END AS primary_cause
FROM (
    SELECT application_name AS app_name, application_group AS app_category,
        {mean_of_ratios("experience_score", 1)} AS experience_score,
        {mean_of_ratios("avg_response_time_ms", 0)} AS avg_response_time_ms,
        round(quantile_disc(avg_response_time_ms, 0.95)) AS p95_response_time_ms,
        round(quantile_disc(avg_response_time_ms, 0.99)) AS p99_response_time_ms,
        {mean_of_ratios("timeout_rate", 2)} AS crash_rate, {mean_of_ratios("error_rate", 2)} AS error_rate,
        {total("successful_transactions")} AS active_user_count, count(*) AS total_session_count
    FROM ({silver.LOAD_APP_TRANSACTIONS}) GROUP BY 1, 2)"""

APP_HEALTH_HOURLY = f"""
SELECT app_name, date_trunc('hour', event_timestamp) AS hour_start, {mean("experience_score", 1)} AS experience_score,
    {mean("response_time_ms", 0)} AS avg_response_time_ms, {count_where("has_error")} AS error_count,
    count(*) AS session_count
FROM ({silver.LOAD_APP_SESSIONS}) WHERE event_timestamp IS NOT NULL GROUP BY 1, 2"""


def _flow_performance(keys: str, condition: str = "true") -> str:
    availability = ratio(
        f"sum({to_fixed_point('100 - packet_loss_pct')})", "count(*) * 1000000000000", 2
    )
    return f"""
    SELECT *, {loss_health("packet_loss_rate")} AS health_status FROM (
        SELECT {keys}, {mean("packet_loss_pct", 3)} AS packet_loss_rate, {mean("latency_ms", 1)} AS avg_latency_ms,
            quantile_disc(latency_ms, 0.95) AS p95_latency_ms, {mean("jitter_ms", 2)} AS jitter_ms,
            {mean("bandwidth_util_pct", 1)} AS bandwidth_utilization, {availability} AS availability_rate,
            count(*) AS total_flows, {count_where("anomaly_flag")} AS anomaly_count
        FROM ({silver.LOAD_SEGMENT_FLOWS}) WHERE {condition} GROUP BY ALL)"""


SEGMENT_PERFORMANCE = _flow_performance("segment_id, segment_type, location")

NETWORK_HOURLY = _flow_performance(
    "segment_id, segment_type, location, date_trunc('hour', event_timestamp) AS snapshot_hour",
    "event_timestamp IS NOT NULL",
)

_SENT = total("octets_out")
_RECEIVED = total("octets_in")

INTERFACE_PERFORMANCE = f"""
SELECT *, 2.5 * avg_latency_ms AS p95_latency_ms, 0.15 * avg_latency_ms AS jitter_ms,
    round(100 - packet_loss_rate, 3) AS availability_rate, {loss_health("packet_loss_rate")} AS health_status
FROM (
    SELECT device_alias AS segment_id, interface_alias AS location, 'INTERFACE' AS segment_type,
        {ratio("5 * " + count_where("is_congested"), "count(*)", 3)} AS packet_loss_rate,
        CASE WHEN max(peak_bytes_out) > 5000000 THEN 45 WHEN max(peak_bytes_out) > 1000000 THEN 20 ELSE 8 END::DOUBLE
            AS avg_latency_ms,
        {ratio(f"100 * {_SENT}", f"greatest({_SENT} + {_RECEIVED}, 1)", 1)} AS bandwidth_utilization,
        count(*) AS total_flows, {count_where("is_congested")} AS anomaly_count
    FROM ({silver.LOAD_INTERFACE_THROUGHPUT}) GROUP BY 1, 2)"""

_LOSS_ASSESSMENT_COLUMNS = """
    CASE WHEN packet_loss_rate > 3 THEN 91 WHEN packet_loss_rate > 2 THEN 84 WHEN packet_loss_rate > 1 THEN 76
        ELSE 68 END::DOUBLE AS confidence_score,
    CASE WHEN packet_loss_rate > 2 THEN 'CRITICAL' WHEN packet_loss_rate > 1 THEN 'HIGH' ELSE 'MEDIUM' END
        AS severity"""

SEGMENT_ROOT_CAUSES = f"""
SELECT *, {_LOSS_ASSESSMENT_COLUMNS},
    CASE root_cause
        WHEN 'CONGESTION' THEN 'Prioritise traffic or add bandwidth'
        WHEN 'HARDWARE_DEGRADATION' THEN 'Replace the failing hardware'
        WHEN 'LINK_SATURATION' THEN 'Move traffic to a backup circuit'
        WHEN 'DUPLEX_MISMATCH' THEN 'Force full duplex on the link'
        WHEN 'MTU_MISMATCH' THEN 'Lower the MTU along the path'
        WHEN 'BGP_INSTABILITY' THEN 'Call the provider about unstable routes'
        ELSE 'Capture packets to find the cause' END AS recommendation
FROM (
    SELECT segment_id AS segment_name, segment_type, location, root_cause,
        {mean("packet_loss_pct", 3)} AS packet_loss_rate, count(*) AS affected_flows,
        {mean("bandwidth_util_pct", 1)} AS avg_bw_util
    FROM ({silver.LOAD_SEGMENT_FLOWS}) WHERE anomaly_flag AND root_cause <> 'NONE' GROUP BY 1, 2, 3, 4)"""

INTERFACE_ROOT_CAUSES = f"""
SELECT segment_id AS segment_name, segment_type, location, packet_loss_rate, anomaly_count AS affected_flows,
    bandwidth_utilization AS avg_bw_util, {_LOSS_ASSESSMENT_COLUMNS},
    CASE WHEN avg_bw_util > 90 THEN 'LINK_SATURATION' WHEN affected_flows > 20 THEN 'CONGESTION'
        ELSE 'HARDWARE_DEGRADATION' END AS root_cause,
    CASE root_cause
        WHEN 'LINK_SATURATION' THEN 'Move traffic to a backup circuit'
        WHEN 'CONGESTION' THEN 'Prioritise traffic or add bandwidth'
        ELSE 'Run a hardware diagnostic on the interface' END AS recommendation
FROM ({INTERFACE_PERFORMANCE}) WHERE anomaly_count > 0"""

HOST_FLOW_SUMMARY = f"""
SELECT host_name, host_ip, direction, {total("network_bytes")} AS total_bytes,
    {total("network_packets")} AS total_packets, count(*) AS total_flows,
    {count_where("is_large_flow")} AS large_flow_count, count(DISTINCT src_ip) AS unique_src_count,
    {ratio(total("network_bytes"), "count(*)", 0)} AS avg_bytes_per_flow, host_name AS segment_id,
    'WAN' AS segment_type, host_ip AS location
FROM ({silver.LOAD_IP_FLOWS}) GROUP BY 1, 2, 3"""

ENDPOINT_HEALTH = f"""
SELECT * EXCLUDE (event_timestamp, last_check_in_ts, antivirus_definition_date, jailbroken),
    last_check_in_ts AS last_check_in, {TODAY} AS snapshot_date, {AS_OF} AS last_updated
FROM ({silver.LOAD_ENDPOINT_SNAPSHOTS})"""

NETWORK_DEVICE_HEALTH = f"""
SELECT *, device_name AS device_id, upper(node_type) AS device_type, 'NETWORK-OS' AS os_name,
    CASE WHEN admin_status = 'UP' THEN 'COMPLIANT' ELSE 'NON_COMPLIANT' END AS compliance_state,
    'NETWORK-OPS' AS assigned_user, true AS encryption_enabled, true AS firewall_enabled, false AS antivirus_enabled,
    'NETWORK_INVENTORY' AS management_agent, 'ENROLLED' AS enrollment_status, true AS is_os_supported,
    false AS is_os_latest, {checkin_risk("days_since_checkin")} AS checkin_risk, 'OS-' || os_version AS patch_level
FROM (
    SELECT device_name, version AS os_version, node_type, ip_address, max(admin_status) AS admin_status,
        max(health_score) AS health_score, max(last_update) AS last_check_in,
        max(days_since_update) AS days_since_checkin
    FROM ({silver.LOAD_NETWORK_INVENTORY}) WHERE data_source = 'SYSTEM' GROUP BY ALL)
LEFT JOIN (
    SELECT device_name, {mean("utilization", 1)} AS avg_cpu_util, max(site_name) AS location, max(theater) AS theater,
        max(quad_code) AS quad_code
    FROM ({silver.LOAD_DEVICE_METRICS}) GROUP BY device_name) USING (device_name)"""

DNS_SERVER_METRICS = with_rank(
    f"""
    SELECT dns_server AS server, count(*) AS total_queries, {count_where("is_failure")} AS failed_queries,
        {mean("response_ms", 2)} AS avg_response_ms, {count_where("response_code = 'NXDOMAIN'")} AS nxdomain_count,
        {count_where("response_code = 'TIMEOUT'")} AS timeout_count,
        {count_where("is_suspicious")} AS suspicious_queries, {percent_where("is_failure", 2)} AS failure_rate
    FROM ({silver.LOAD_DNS_QUERIES}) GROUP BY 1""",
    "failure_rate DESC, server",
)

SENSOR_HEALTH = with_rank(
    f"""
    SELECT device_alias AS server, count(*) AS total_queries, {count_where("is_congested")} AS failed_queries,
        {mean_of_ratios("peak_bytes_out / greatest(coalesce(packets_out, 1), 1)", 2)} AS avg_response_ms,
        {count_where("is_congested")} AS nxdomain_count, 0::BIGINT AS timeout_count, 0::BIGINT AS suspicious_queries,
        {percent_where("is_congested", 2)} AS failure_rate
    FROM ({silver.LOAD_INTERFACE_THROUGHPUT}) GROUP BY 1""",
    "failure_rate DESC, server",
)

ISSUES_FROM_TICKETS = f"""
SELECT case_number AS issue_id, subject AS title, category, priority AS severity, status, 'SERVICE_DESK' AS source,
    affected_devices::BIGINT AS affected_devices, affected_users::BIGINT AS affected_users, opened_ts AS opened_at,
    opened_ts AS last_updated_at, closed_ts AS resolved_at, mttr_minutes::BIGINT AS mttr_minutes, assigned_team,
    root_cause, is_recurring, occurrence_count::BIGINT AS occurrence_count, sla_breached, {TODAY} AS snapshot_date
FROM ({silver.LOAD_TICKETS})"""

ISSUES_FROM_EVENTS = f"""
SELECT alert_key AS issue_id, summary AS title,
    CASE WHEN alert_group LIKE '%SECURITY%' THEN 'SECURITY' ELSE 'NETWORK' END AS category,
    'P' || (6 - least(severity_num, 5)) AS severity,
    CASE WHEN acknowledged THEN 'IN_PROGRESS' ELSE 'OPEN' END AS status, 'NETWORK_ALARMS' AS source,
    1::BIGINT AS affected_devices, 0::BIGINT AS affected_users, first_occurrence AS opened_at,
    event_timestamp AS last_updated_at, NULL::TIMESTAMP AS resolved_at, NULL::BIGINT AS mttr_minutes,
    'Network Operations' AS assigned_team, event_id AS root_cause, tally > 1 AS is_recurring,
    tally AS occurrence_count, severity_num >= 5 AS sla_breached
FROM ({silver.LOAD_NETWORK_EVENTS}) WHERE severity_num >= 3"""

ALL_ISSUES = families(ISSUES_FROM_TICKETS, ISSUES_FROM_EVENTS)
RECENT_ISSUES = f"SELECT * FROM ({ALL_ISSUES}) WHERE opened_at >= {TODAY} - 30"
VOLUME_TREND = "CASE WHEN count(*) > 50 THEN 'INCREASING' WHEN count(*) > 20 THEN 'STABLE' ELSE 'DECREASING' END"

_PATTERNS = f"""
SELECT family, root_cause AS pattern, category AS affected_component, count(*) AS occurrence_count,
    {VOLUME_TREND} AS trend, {TODAY} AS analysis_date
FROM ({RECENT_ISSUES}) WHERE is_recurring GROUP BY 1, 2, 3"""

ISSUE_PATTERNS = f"""
SELECT *, rank_no <= 5 AS is_top
FROM ({with_rank(_PATTERNS, "occurrence_count DESC, pattern, affected_component", "family")})"""

OS_VERSION_SPRAWL = with_rank(
    f"""
    SELECT *, 'OS' AS software_type, count(version) OVER (PARTITION BY software_name) AS version_count,
        NOT is_supported AS has_vulnerabilities,
        CASE WHEN NOT is_supported THEN 'CRITICAL' WHEN NOT is_latest THEN 'HIGH' ELSE 'LOW' END AS update_urgency
    FROM (
        SELECT os_name AS software_name, os_version AS version, is_os_latest AS is_latest,
            is_os_supported AS is_supported, count(*) AS device_count
        FROM ({silver.LOAD_ENDPOINT_SNAPSHOTS}) GROUP BY ALL)""",
    "device_count DESC, software_name, version",
)

INVENTORY_VERSION_SPRAWL = with_rank(
    f"""
    SELECT *, count(*) OVER (PARTITION BY software_name) AS version_count, false AS is_latest, true AS is_supported,
        false AS has_vulnerabilities,
        CASE WHEN version_count > 5 THEN 'HIGH' WHEN version_count > 2 THEN 'MEDIUM' ELSE 'LOW' END AS update_urgency
    FROM (
        SELECT 'Network-OS' AS software_name, version, 'FIRMWARE' AS software_type, count(*) AS device_count
        FROM ({silver.LOAD_NETWORK_INVENTORY}) WHERE data_source = 'SYSTEM' GROUP BY version
        UNION ALL
        SELECT description, 'HW-' || coalesce(hw_rev, 'X0'), 'HARDWARE', count(*)
        FROM ({silver.LOAD_NETWORK_INVENTORY}) WHERE data_source = 'HARDWARE' AND description IS NOT NULL
        GROUP BY description, hw_rev)""",
    "device_count DESC, software_name, version, software_type",
)


def _feed_status(feed: str) -> str:
    quality, latency = (94.8, 380) if feed == "dns_queries" else (98.5, 120)
    return f"""
    SELECT '{feed}' AS source_name, if(count(*) > 0, 'ACTIVE', 'FAILED') AS status, {total("n")} AS total_records,
        max(batch_date) AS last_batch, coalesce(arg_max(n, batch_date), 0) AS records_last_batch,
        {total(f"if(batch_date = {TODAY}, n, 0)")} AS total_records_today,
        if(count(*) > 0, {quality}, 0)::DOUBLE AS data_quality_score,
        if(count(*) > 0, {latency}, 0)::BIGINT AS latency_ms
    FROM (SELECT batch_date, count(*) AS n FROM ({LANDED[feed]}) GROUP BY batch_date)"""


INGESTION_STATUS = families(
    *(
        union(*(_feed_status(f.name) for f in fs))
        for fs in (ENDPOINT_FEEDS, NETWORK_FEEDS)
    )
)
