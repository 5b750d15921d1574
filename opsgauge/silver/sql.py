"""DuckDB SQL for the silver tables. ``CLEANED`` maps each feed to a query for its valid rows before deduplication."""

from opsgauge.functions.sql import (
    TODAY,
    checkin_risk,
    parse_epoch_millis,
    finite_or_null,
    parse_iso_time,
    loss_health,
    place,
    parse_decimal,
    parse_plain_time,
    parse_probe_time,
    ratio,
    rounded,
    score_health,
    to_fixed_point,
    when_matching,
)
from opsgauge.sources.sql import LANDED


def _parse_int(column: str) -> str:
    return (
        when_matching(column, r"[+-]?\d+", f"try_cast({column} AS INTEGER)")
        + f" AS {column}"
    )


def _parse_boolean(column: str) -> str:
    return f"CASE lower({column}) WHEN 'true' THEN true WHEN 'false' THEN false END AS {column}"


CLEANED = {
    "app_sessions": f"""
    SELECT batch_date, record_no, session_id, {parse_iso_time("event_time")} AS event_timestamp,
        trim(app_name, ' ') AS app_name, user_id, lower(trim(user_email, ' ')) AS user_email, device_id, device_name,
        response_time_ms, page_load_ms, experience_score, error_code, client_os, trim(location, ' ') AS location,
        network_segment, {score_health("experience_score")} AS health_status, crash_flag AS is_crash,
        error_code <> 'NONE' AS has_error
    FROM app_sessions WHERE experience_score BETWEEN 0 AND 100 AND response_time_ms > 0""",
    "segment_flows": f"""
    SELECT *, {loss_health("packet_loss_pct")} AS health_status FROM (
        SELECT batch_date, {parse_iso_time("event_time")} AS event_timestamp, trim(segment_id, ' ') AS segment_id,
            segment_type, trim(location, ' ') AS location, src_ip, dst_ip, protocol, bytes_in, bytes_out,
            {rounded("packet_loss_pct", 3)} AS packet_loss_pct, {rounded("latency_ms", 1)} AS latency_ms,
            {finite_or_null("jitter_ms")} AS jitter_ms, {finite_or_null("bandwidth_util_pct")} AS bandwidth_util_pct, anomaly_flag,
            anomaly_type, CASE WHEN anomaly_flag THEN anomaly_type ELSE 'NONE' END AS root_cause
        FROM ({LANDED["segment_flows"]})
        WHERE isfinite(packet_loss_pct) AND isfinite(latency_ms) AND latency_ms > 0)""",
    "endpoint_snapshots": f"""
    SELECT *, os_version NOT IN ('7 SP1', '8.1', 'XP') AS is_os_supported,
        os_version IN ('11 23H2', '17.4', '14') AS is_os_latest,
        ({TODAY} - last_check_in_ts::DATE)::INTEGER AS days_since_checkin,
        {checkin_risk("days_since_checkin")} AS checkin_risk
    FROM (
        SELECT * EXCLUDE (event_time, last_check_in, data_source) REPLACE (
                trim(os_name, ' ') AS os_name, trim(os_version, ' ') AS os_version,
                upper(trim(compliance_state, ' ')) AS compliance_state, {finite_or_null("health_score")} AS health_score),
            {parse_iso_time("event_time")} AS event_timestamp, {parse_iso_time("last_check_in")} AS last_check_in_ts
        FROM endpoint_snapshots WHERE device_id IS NOT NULL)""",
    "dns_queries": f"""
    SELECT * EXCLUDE (duration), response_code IN ('NXDOMAIN', 'SERVFAIL', 'REFUSED', 'TIMEOUT') AS is_failure,
        regexp_matches(query_domain, 'badactor|suspicious|malware|c2|botnet|attacker') AS is_suspicious,
        CASE WHEN response_ms > 200 THEN 'DEGRADED' WHEN response_ms > 50 THEN 'SLOW' ELSE 'HEALTHY' END
            AS server_health
    FROM ({LANDED["dns_queries"]})""",
    "tickets": f"""
    SELECT *, status IN ('OPEN', 'IN_PROGRESS') AS is_open,
        CASE priority WHEN 'P1' THEN 60 WHEN 'P2' THEN 240 WHEN 'P3' THEN 480 ELSE 1440 END AS sla_threshold_minutes
    FROM (
        SELECT batch_date, record_no, case_number, subject, description, upper(trim(priority, ' ')) AS priority,
            upper(trim(status, ' ')) AS status, upper(trim(category, ' ')) AS category,
            {parse_plain_time("opened_date")} AS opened_ts, {parse_plain_time("closed_date")} AS closed_ts, assigned_team,
            {_parse_int("affected_devices")}, {_parse_int("affected_users")}, root_cause, {_parse_boolean("sla_breached")},
            {_parse_int("mttr_minutes")}, {_parse_boolean("is_recurring")}, {_parse_int("occurrence_count")}, source_system
        FROM ({LANDED["tickets"]}) WHERE case_number IS NOT NULL)""",
    "infra_alerts": f"""
    SELECT *, coalesce(list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], severity), 5) AS severity_rank,
        metric_value >= threshold_value AS is_above_threshold,
        CASE WHEN threshold_value > 0
            THEN {ratio("100 * " + to_fixed_point("metric_value"), to_fixed_point("threshold_value"), 1)}
            ELSE 0 END AS threshold_pct
    FROM (
        SELECT * EXCLUDE ("timestamp") REPLACE (upper(trim(severity, ' ')) AS severity),
            {parse_iso_time('"timestamp"')} AS event_timestamp
        FROM ({LANDED["infra_alerts"]}) WHERE alert_id IS NOT NULL)""",
    "network_events": f"""
    SELECT batch_date, record_no, alert_key, {parse_iso_time("event_time")} AS event_timestamp,
        coalesce(node, host.hostname) AS node, coalesce(location, host.location.site.name) AS location,
        coalesce(theater, host.location.site.theater) AS theater, ops_center, quad_code, alert_group, event_id,
        summary, severity AS severity_num,
        CASE least(severity, 5) WHEN 5 THEN 'CRITICAL' WHEN 4 THEN 'MAJOR' WHEN 3 THEN 'MINOR' WHEN 2 THEN 'WARNING'
            ELSE 'INFORMATIONAL' END AS severity_label,
        tally, acknowledged = 1 AS acknowledged, service, node_alias AS node_ip, remote_node_alias AS remote_ip,
        {finite_or_null("host.geo.lat")} AS geo_lat, {finite_or_null("host.geo.lon")} AS geo_lon,
        {parse_epoch_millis("first_occurrence")} AS first_occurrence, {parse_epoch_millis("last_occurrence")} AS last_occurrence,
        event_action IN ('insert', 'update') AS is_active
    FROM network_events WHERE severity IS NOT NULL AND event_time IS NOT NULL""",
    "device_metrics": f"""
    SELECT batch_date, {parse_iso_time("event_time")} AS event_timestamp, {parse_iso_time("cycle_time")} AS cycle_timestamp,
        host.hostname AS device_name, host.ip AS device_ip, host.quadcode AS quad_code,
        host.location.site_name AS site_name, host.location.theater AS theater, host.location.country AS country,
        {finite_or_null("host.geo_location.lat")} AS geo_lat, {finite_or_null("host.geo_location.lon")} AS geo_lon, metric_family,
        metric_family_display, component_name, equip_type, dcm_id, poll_rate_ms,
        coalesce(metrics.utilization, metrics.cpu_utilization_last_min)::DOUBLE AS utilization,
        CASE WHEN utilization >= 90 THEN 'CRITICAL' WHEN utilization >= 80 THEN 'DEGRADED' ELSE 'HEALTHY' END
            AS health_status
    FROM device_metrics WHERE event_time IS NOT NULL""",
    "ip_flows": f"""
    SELECT batch_date, {parse_epoch_millis('"event.created"')} AS event_timestamp, "host.name" AS host_name,
        "host.ip" AS host_ip, "source.ip" AS src_ip, "destination.ip" AS dst_ip,
        try_cast("source.port" AS INTEGER) AS src_port, try_cast("destination.port" AS INTEGER) AS dst_port,
        "network.bytes" AS network_bytes, "network.packets" AS network_packets, "network.transport" AS transport,
        "network.type" AS network_type, "network.direction" AS direction, "flow.locality" AS locality,
        try_cast("flow.template.id" AS INTEGER) AS template_id, "flow.export.version.name" AS flow_version,
        "event.reason" AS event_reason, try_cast("observer.ingress.interface.id" AS INTEGER) AS ingress_iface,
        try_cast("observer.egress.interface.id" AS INTEGER) AS egress_iface, locality = 'public' AS is_public,
        network_bytes > 1000000 AS is_large_flow
    FROM ({LANDED["ip_flows"]}) WHERE "event.created" IS NOT NULL""",
    "app_transactions": f"""
    SELECT batch_date, {parse_probe_time("event_time")} AS event_timestamp, trim(application_name, ' ') AS application_name,
        trim(application_group, ' ') AS application_group, device_alias, interface_alias, client_ip, server_ip,
        server_port, vlan_id, ok AS successful_transactions, failed AS failed_transactions, timed_out AS timeouts,
        coalesce(peak_response_time, 0) AS peak_response_time_ms,
        coalesce(total_response_time, 0) AS total_response_time_ms,
        CASE WHEN ok > 0 THEN total_response_time / ok ELSE 0 END AS avg_response_time_ms,
        CASE WHEN ok + failed > 0 THEN 100 * failed / (ok + failed) ELSE 0 END AS error_rate,
        CASE WHEN ok > 0 THEN 100 * timed_out / ok ELSE 0 END AS timeout_rate,
        greatest(0, least(100, 100 - 2 * error_rate - 3 * timeout_rate - CASE WHEN avg_response_time_ms > 2000 THEN 30
            WHEN avg_response_time_ms > 1000 THEN 15 WHEN avg_response_time_ms > 500 THEN 5 ELSE 0 END))
            AS experience_score,
        {score_health("round(experience_score, 9)")} AS health_status
    FROM (
        SELECT *, coalesce(successful_transactions, 0) AS ok, coalesce(failed_transactions, 0) AS failed,
            coalesce(timeouts, 0) AS timed_out
        FROM ({LANDED["app_transactions"]}) WHERE application_name IS NOT NULL AND event_time IS NOT NULL)""",
    "interface_throughput": f"""
    SELECT batch_date, {parse_probe_time("event_time")} AS event_timestamp, device_alias, interface_alias,
        application_name AS application, application_group, vlan_id, octets_in, octets_out, packets_in, packets_out,
        peak_bytes_out, octets_in + octets_out AS total_bytes, packets_in + packets_out AS total_packets,
        peak_bytes_out > 5000000 AS is_congested
    FROM ({LANDED["interface_throughput"]}) WHERE device_alias IS NOT NULL""",
    "network_inventory": f"""
    SELECT *, ({TODAY} - last_update)::INTEGER AS days_since_update, admin_status = 'UP' AS is_up,
        op_status = 'O' AS is_operational,
        CASE WHEN NOT is_up THEN 10 WHEN days_since_update > 180 THEN 60 WHEN days_since_update > 90 THEN 75
            ELSE 95 END::DOUBLE AS health_score
    FROM (
        SELECT * REPLACE (
            trim(device_name, ' ') AS device_name, trim(element, ' ') AS element,
            upper(trim(admin_status, ' ')) AS admin_status, coalesce(upper(trim(op_status, ' ')), 'N/A') AS op_status,
            {when_matching("last_update", "[0-9]{8}", "try_strptime(last_update, '%Y%m%d')::DATE")} AS last_update,
            coalesce(version, 'UNKNOWN') AS version, coalesce(node_type, 'N/A') AS node_type,
            coalesce({parse_decimal("bandwidth")}, 0) AS bandwidth)
        FROM network_inventory WHERE device_name IS NOT NULL)""",
}


def _all_rows(feed: str) -> str:
    return f"SELECT * EXCLUDE (batch_date) FROM ({CLEANED[feed]})"


def _newest(
    feed: str, partition_by: str, order_by: str, dropped: str = "batch_date, record_no"
) -> str:
    return f"SELECT * EXCLUDE ({dropped}) FROM ({CLEANED[feed]}) QUALIFY {place(order_by, partition_by)} = 1"


_LATEST_EVENT = "event_timestamp DESC, record_no DESC"
_SESSION = "session_id, CASE WHEN session_id IS NULL THEN record_no END"

LOAD_APP_SESSIONS = _newest(
    "app_sessions", _SESSION, _LATEST_EVENT, dropped="batch_date"
)
LOAD_SEGMENT_FLOWS = _all_rows("segment_flows")
LOAD_ENDPOINT_SNAPSHOTS = _newest("endpoint_snapshots", "device_id", _LATEST_EVENT)
LOAD_DNS_QUERIES = _all_rows("dns_queries")
LOAD_TICKETS = _newest("tickets", "case_number", "batch_date DESC, record_no DESC")
LOAD_INFRA_ALERTS = _newest(
    "infra_alerts", "alert_id", "event_timestamp DESC, batch_date DESC, record_no DESC"
)
LOAD_NETWORK_EVENTS = _newest("network_events", "alert_key", _LATEST_EVENT)
LOAD_DEVICE_METRICS = _all_rows("device_metrics")
LOAD_IP_FLOWS = _all_rows("ip_flows")
LOAD_APP_TRANSACTIONS = _all_rows("app_transactions")
LOAD_INTERFACE_THROUGHPUT = _all_rows("interface_throughput")
LOAD_NETWORK_INVENTORY = _all_rows("network_inventory")
