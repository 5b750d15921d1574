"""DuckDB reference queries for each streaming job's expected output after processing a full table."""

from opsgauge.functions.sql import (
    count_where,
    parse_iso_time,
    loss_health,
    mean,
    place,
    score_health,
)
from opsgauge.insights.sql import ALARM_UPDATES
from opsgauge.silver import sql as silver
from opsgauge.sources.sql import DNS_LINE, IS_BLANK, JSON_OBJECT
from opsgauge.workforce.sql import STAFF_SUMMARY_ENTRIES, replay

STREAM_LAND_FEED_LINES = f"""
SELECT feed, batch_date,
    CASE WHEN {IS_BLANK} THEN 'BLANK'
        WHEN if(feed = 'dns_queries', regexp_matches(line, '{DNS_LINE}'), {JSON_OBJECT} IS NOT NULL) THEN 'PARSED'
        ELSE 'MALFORMED' END AS outcome,
    count(*) AS line_count, min(record_no) AS first_record, max(record_no) AS last_record
FROM feed_lines GROUP BY 1, 2, 3"""

STREAM_APP_HEALTH_HOURLY = f"""
SELECT *, {score_health("experience_score")} AS health_status FROM (
    SELECT trim(app_name, ' ') AS app_name, date_trunc('hour', {parse_iso_time("event_time")}) AS hour_start,
        count(*) AS report_count, {count_where("crash_flag")} AS crash_count,
        {count_where("error_code <> 'NONE'")} AS error_count, {mean("experience_score", 1)} AS experience_score,
        {mean("response_time_ms", 0)} AS avg_response_time_ms
    FROM (SELECT DISTINCT * EXCLUDE (record_no, batch_date) FROM app_sessions)
    WHERE experience_score BETWEEN 0 AND 100 AND response_time_ms > 0 GROUP BY 1, 2)
WHERE hour_start IS NOT NULL"""

STREAM_SEGMENT_LOSS_ALERTS = f"""
SELECT *, window_start + INTERVAL 1 HOUR AS window_end, {loss_health("packet_loss_rate")} AS health_status FROM (
    SELECT segment_id, time_bucket(INTERVAL 15 MINUTES, event_timestamp) - to_minutes(back) AS window_start,
        {mean("packet_loss_pct", 3)} AS packet_loss_rate, count(*) AS total_flows,
        {count_where("anomaly_flag")} AS anomaly_count, max(latency_ms) AS max_latency_ms
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ({silver.LOAD_SEGMENT_FLOWS}))
    WHERE segment_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2)
WHERE packet_loss_rate > 1"""

STREAM_ENDPOINT_STATE = f"""
SELECT device_id, min(event_timestamp) OVER device AS first_seen, event_timestamp AS last_seen, compliance_state,
    os_version, health_score,
    max(if(compliance_state = 'COMPLIANT', event_timestamp, NULL)) OVER device AS last_compliant_at,
    count(*) OVER device AS snapshot_count
FROM ({silver.CLEANED["endpoint_snapshots"]})
WINDOW device AS (PARTITION BY device_id)
QUALIFY {place("event_timestamp DESC, record_no DESC", "device_id")} = 1"""

STREAM_ALARM_BURSTS = f"""
WITH gaps AS (
    SELECT *, happened > lag(happened) OVER (PARTITION BY device_name ORDER BY happened) + INTERVAL 30 MINUTES AS opens
    FROM ({ALARM_UPDATES}) WHERE severity IS NOT NULL)
SELECT device_name, min(happened) AS burst_start, max(happened) AS burst_end, count(*) AS event_count,
    count(DISTINCT alert_key) AS alarm_count, max(severity) AS max_severity
FROM (SELECT *, {count_where("opens")} OVER (PARTITION BY device_name ORDER BY happened) AS burst FROM gaps)
GROUP BY device_name, burst"""

STREAM_EMPLOYEE_REQUESTS = replay(
    "SELECT request_no, request_type, employee_id, outcome FROM answers"
)

STREAM_STAFF_SUMMARY = STAFF_SUMMARY_ENTRIES
