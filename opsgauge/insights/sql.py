"""DuckDB SQL for the cross-feed analyses, using direct range joins and recursive CTEs suited to small datasets."""

from opsgauge.functions.sql import (
    AS_OF,
    count_where,
    parse_iso_time,
    loss_health,
    mean,
    ratio,
    percent_where,
    total,
    union,
)
from opsgauge.silver import sql as silver
from opsgauge.sources.sql import LANDED


def _feed_quality_sql(feed: str) -> str:
    missing_timestamp_count = count_where("event_timestamp IS NULL")
    late_count = count_where("event_timestamp::DATE < batch_date")
    default_count = "0"
    if feed in ("dns_queries", "tickets", "network_inventory"):
        missing_timestamp_count = late_count = default_count = "NULL::BIGINT"
    return f"""
    SELECT '{feed}' AS feed, batch_date, landed_rows, coalesce(valid, 0) AS valid_rows,
        coalesce(untimed, {default_count}) AS untimed_rows, coalesce(late, {default_count}) AS late_rows,
        {ratio("100 * valid_rows", "landed_rows", 1)} AS data_quality_score
    FROM (SELECT batch_date, count(*) AS landed_rows FROM ({LANDED[feed]}) GROUP BY batch_date)
    LEFT JOIN (
        SELECT batch_date, count(*) AS valid, {missing_timestamp_count} AS untimed, {late_count} AS late
        FROM ({silver.CLEANED[feed]}) GROUP BY batch_date) USING (batch_date)"""


FEED_QUALITY_REPORT = union(*map(_feed_quality_sql, LANDED))

APP_IMPACT_OF_PACKET_LOSS = f"""
SELECT app_name, if(loss IS NULL, 'UNKNOWN', {loss_health("loss")}) AS network_health, count(*) AS session_count,
    {count_where("is_crash")} AS crash_count, {count_where("has_error")} AS error_count,
    {mean("experience_score", 1)} AS experience_score, {mean("response_time_ms", 0)} AS avg_response_time_ms
FROM ({silver.LOAD_APP_SESSIONS})
LEFT JOIN (
    SELECT segment_id, date_trunc('hour', event_timestamp) AS hour_start, {mean("packet_loss_pct", 3)} AS loss
    FROM ({silver.LOAD_SEGMENT_FLOWS}) GROUP BY 1, 2)
    ON segment_id = network_segment AND hour_start = date_trunc('hour', event_timestamp)
GROUP BY 1, 2"""

_DEVICE_INSTANTS = f"""
SELECT * FROM ({silver.CLEANED["endpoint_snapshots"]}) WHERE event_timestamp IS NOT NULL
QUALIFY record_no = max(record_no) OVER (PARTITION BY device_id, event_timestamp)"""

SESSIONS_BY_DEVICE_STATE = f"""
SELECT has_snapshot, os_name, os_version, compliance_state, count(*) AS session_count,
    count(DISTINCT device_id) AS device_count, {count_where("is_crash")} AS crash_count,
    {mean("experience_score", 1)} AS experience_score
FROM (
    SELECT s.*, d.device_id IS NOT NULL AS has_snapshot, os_name, os_version, compliance_state
    FROM ({silver.LOAD_APP_SESSIONS}) AS s
    LEFT JOIN ({_DEVICE_INSTANTS}) AS d ON d.device_id = s.device_id AND d.event_timestamp <= s.event_timestamp
    QUALIFY row_number() OVER (PARTITION BY s.record_no ORDER BY d.event_timestamp DESC) = 1)
GROUP BY 1, 2, 3, 4"""

EXACT_ACTIVE_USERS = f"""
WITH visits AS (
    SELECT app_name, event_timestamp::DATE AS activity_date, user_email, count(*) AS sessions
    FROM ({silver.LOAD_APP_SESSIONS}) WHERE user_email IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL)
SELECT d.app_name, d.activity_date, d.session_count,
    count(DISTINCT user_email) FILTER (v.activity_date = d.activity_date) AS users_1d,
    count(DISTINCT user_email) FILTER (v.activity_date > d.activity_date - 7) AS users_7d,
    count(DISTINCT user_email) AS users_30d
FROM (SELECT app_name, activity_date, {total("sessions")} AS session_count FROM visits GROUP BY 1, 2) AS d
JOIN visits AS v
    ON v.app_name IS NOT DISTINCT FROM d.app_name AND v.activity_date BETWEEN d.activity_date - 29 AND d.activity_date
GROUP BY 1, 2, 3"""

ENDPOINT_COMPLIANCE_HISTORY = f"""
SELECT device_id, min(event_timestamp) AS valid_from, compliance_state, os_version, count(*) AS snapshot_count,
    lead(min(event_timestamp)) OVER (PARTITION BY device_id ORDER BY min(event_timestamp)) AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_timestamp)
        - row_number() OVER (PARTITION BY device_id, compliance_state, os_version ORDER BY event_timestamp) AS run
    FROM ({_DEVICE_INSTANTS}))
GROUP BY device_id, compliance_state, os_version, run"""

UTILIZATION_FORECAST = f"""
SELECT device_name, metric_family, count(*) AS poll_count, regr_slope(utilization, age) AS slope_per_day,
    regr_intercept(utilization, age) AS current_level, current_level + 30 * slope_per_day AS forecast_30d
FROM (
    SELECT *, (epoch_us(event_timestamp) - epoch_us({AS_OF})) / 86400e6 AS age FROM ({silver.LOAD_DEVICE_METRICS}))
WHERE device_name IS NOT NULL AND metric_family IS NOT NULL AND age IS NOT NULL AND utilization IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT event_timestamp::DATE) >= 3"""

ISSUE_ALERT_ROLLUP = f"""
SELECT coalesce(case_number, ticket_id) AS issue_id, case_number IS NOT NULL AS ticket_known, priority, status,
    count(alert_id) AS alert_count, count(DISTINCT device_name) AS device_count,
    count(alert_id) FILTER (acknowledged IS NOT TRUE) AS unacknowledged_count,
    min(severity_rank) AS worst_severity_rank, min(event_timestamp) AS first_alert_at,
    max(event_timestamp) AS last_alert_at
FROM ({silver.LOAD_TICKETS}) FULL JOIN ({silver.LOAD_INFRA_ALERTS}) ON case_number = ticket_id
WHERE issue_id IS NOT NULL GROUP BY 1, 2, 3, 4"""

TICKET_SLA_AUDIT = f"""
SELECT assigned_team, priority, count(*) AS ticket_count, {count_where("is_over")} AS over_limit,
    {count_where("sla_breached")} AS flagged, {count_where("is_over AND sla_breached IS NOT TRUE")} AS missed_flags,
    {count_where("sla_breached AND NOT is_over")} AS false_flags, {percent_where("is_over", 1)} AS breach_rate
FROM (
    SELECT *, epoch(coalesce(closed_ts, if(is_open, {AS_OF}, NULL))) - epoch(opened_ts) > 60 * sla_threshold_minutes
        AS is_over
    FROM ({silver.LOAD_TICKETS}))
WHERE is_over IS NOT NULL GROUP BY 1, 2"""

SUSPICIOUS_DNS_FOLLOWUP_FLOWS = f"""
WITH lookups AS (
    SELECT client_ip, query_domain,
        list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'],
            split_part(syslog_timestamp, ' ', 1)) AS month_no,
        try_strptime((year(batch_date) - (month_no > month(batch_date))::INTEGER) || ' ' || syslog_timestamp,
            '%Y %b %d %H:%M:%S') AS asked_at
    FROM ({silver.CLEANED["dns_queries"]}) WHERE is_suspicious AND asked_at IS NOT NULL),
flows AS MATERIALIZED (SELECT *, row_number() OVER () AS flow_no FROM ({silver.LOAD_IP_FLOWS}) WHERE is_public),
followers AS (
    SELECT DISTINCT client_ip, query_domain, flow_no, network_bytes, dst_ip
    FROM lookups
    JOIN flows ON src_ip = client_ip AND event_timestamp BETWEEN asked_at AND asked_at + INTERVAL 300 SECONDS)
SELECT client_ip, query_domain, lookup_count, first_lookup, count(flow_no) AS flow_count,
    {total("network_bytes")} AS total_bytes, count(DISTINCT dst_ip) AS destination_count
FROM (SELECT client_ip, query_domain, count(*) AS lookup_count, min(asked_at) AS first_lookup FROM lookups GROUP BY ALL)
LEFT JOIN followers USING (client_ip, query_domain) GROUP BY 1, 2, 3, 4"""

SUSPICIOUS_HOST_REACH = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT DISTINCT src_ip, dst_ip FROM ({silver.LOAD_SEGMENT_FLOWS}) WHERE dst_ip IS NOT NULL),
reached(address, hops, nearest_origin) USING KEY (address) AS (
    SELECT DISTINCT client_ip, 0, client_ip FROM ({silver.LOAD_DNS_QUERIES}) WHERE is_suspicious
    UNION ALL
    SELECT dst_ip, min(hops) + 1, min(nearest_origin)
    FROM reached JOIN steps ON src_ip = address
    WHERE dst_ip NOT IN (SELECT address FROM recurring.reached) GROUP BY dst_ip)
SELECT * FROM reached"""

ALARM_UTILIZATION_CONTEXT = f"""
SELECT alert_key, node, event_id, a.event_timestamp, count(utilization) AS poll_count,
    {count_where("health_status = 'CRITICAL'")} AS critical_polls, max(utilization) AS max_utilization,
    first(utilization ORDER BY p.event_timestamp DESC, utilization DESC) AS last_utilization
FROM ({silver.LOAD_NETWORK_EVENTS}) AS a
LEFT JOIN (SELECT * FROM ({silver.LOAD_DEVICE_METRICS}) WHERE utilization IS NOT NULL) AS p
    ON upper(trim(device_name, ' ')) = upper(trim(node, ' '))
    AND p.event_timestamp BETWEEN a.event_timestamp - INTERVAL 24 HOURS AND a.event_timestamp
WHERE severity_num >= 3 GROUP BY 1, 2, 3, 4"""

ALARM_INCIDENT_GROUPS = f"""
WITH RECURSIVE serious AS MATERIALIZED (
    SELECT node_ip, remote_ip FROM ({silver.LOAD_NETWORK_EVENTS})
    WHERE is_active AND severity_num >= 4 AND node_ip IS NOT NULL),
links(near, far) AS MATERIALIZED (SELECT node_ip, remote_ip FROM serious UNION SELECT remote_ip, node_ip FROM serious),
connected(address, other) AS (
    SELECT near, near FROM links WHERE near IS NOT NULL
    UNION
    SELECT address, far FROM connected JOIN links ON near = other WHERE far IS NOT NULL),
raised AS (SELECT node_ip AS other, count(*) AS alarms FROM serious GROUP BY 1)
SELECT address, min(other) AS incident_id, count(*) AS incident_size,
    {total("if(other = address, alarms, 0)")} AS own_alarms, {total("alarms")} AS incident_alarms
FROM connected LEFT JOIN raised USING (other) GROUP BY address"""

ALARM_UPDATES = f"""
SELECT upper(coalesce(node, host.hostname)) AS device_name, {parse_iso_time("event_time")} AS happened, alert_key, event_id,
    severity
FROM network_events WHERE device_name IS NOT NULL AND happened IS NOT NULL"""

ALARM_COOCCURRENCE_PATTERNS = f"""
WITH seen AS (
    SELECT DISTINCT (device_name, happened::DATE) AS basket, event_id
    FROM ({ALARM_UPDATES}) WHERE event_id IS NOT NULL),
kinds AS MATERIALIZED (
    SELECT *, (SELECT count(DISTINCT basket) FROM seen) AS n, count(*) OVER (PARTITION BY event_id) AS own FROM seen),
together AS (
    SELECT a.event_id AS first_event, b.event_id AS second_event, NULL AS third_event, a.n,
        a.own * b.own / a.n ** 2 AS chance
    FROM kinds AS a JOIN kinds AS b ON a.basket = b.basket AND a.event_id < b.event_id
    UNION ALL
    SELECT a.event_id, b.event_id, c.event_id, a.n, a.own * b.own * c.own / a.n ** 3
    FROM kinds AS a JOIN kinds AS b ON a.basket = b.basket AND a.event_id < b.event_id
    JOIN kinds AS c ON b.basket = c.basket AND b.event_id < c.event_id)
SELECT first_event, second_event, third_event, count(*) AS device_days, count(*) / max(n) AS support,
    support / max(chance) AS lift
FROM together GROUP BY 1, 2, 3 HAVING 100 * count(*) >= max(n)"""

TOP_TALKERS = f"""
SELECT segment_type, src_ip, sum(bytes_out)::BIGINT AS estimated_bytes,
    (sum(sum(bytes_out)) OVER (PARTITION BY segment_type))::BIGINT AS total_bytes
FROM ({silver.LOAD_SEGMENT_FLOWS}) WHERE src_ip IS NOT NULL AND bytes_out > 0
GROUP BY 1, 2 QUALIFY 200 * estimated_bytes >= total_bytes"""

SORTED_DNS_RESPONSE_TIMES = f"""
SELECT CASE WHEN dns_server IS NULL THEN 'all' WHEN batch_date IS NULL THEN 'server' ELSE 'server_day' END AS level,
    dns_server, batch_date, count(*) AS query_count, list(response_ms ORDER BY response_ms) AS times
FROM ({silver.CLEANED["dns_queries"]}) WHERE response_ms IS NOT NULL
GROUP BY ROLLUP (dns_server, batch_date) HAVING count(*) > 0"""
