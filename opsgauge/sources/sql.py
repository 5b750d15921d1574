"""DuckDB queries that reproduce each feed's bronze rows."""

from opsgauge.functions.sql import parse_decimal

DNS_LINE = (
    r"(\w+ +\d+ \d+:\d+:\d+) (\S+) named\[\d+\]: "
    r"client (\S+)#\d+: query: (\S+) IN (\S+) response: (\S+) \((\S+)ms\)"
)
IS_BLANK = r"regexp_full_match(line, '[ \t\n\v\f\r]*')"
JSON_OBJECT = "CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END"

_JSON_KINDS = {
    "VARCHAR": "'VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "BOOLEAN": "'BOOLEAN'",
}


def _json_lines(feed: str, **keys_by_type: str) -> str:
    select_list = ", ".join(
        f"""CASE WHEN json_type(object, '/{key}') IN ({_JSON_KINDS[sql_type]})
            THEN try_cast(json_extract_string(object, '/{key}') AS {sql_type}) END AS "{key}" """
        for sql_type, keys in keys_by_type.items()
        for key in keys.split()
    )
    return f"""
    SELECT record_no, batch_date, {select_list}
    FROM (SELECT *, {JSON_OBJECT} AS object FROM feed_lines WHERE feed = '{feed}' AND NOT {IS_BLANK})"""


def _csv(table: str, typed_columns: str) -> str:
    return f"SELECT {typed_columns}, nullif(COLUMNS(* EXCLUDE ({typed_columns})), '') FROM {table}"


LANDED = {
    "app_sessions": "SELECT * FROM app_sessions",
    "segment_flows": _csv(
        "segment_flows",
        "bytes_in, bytes_out, packet_loss_pct, latency_ms, jitter_ms, bandwidth_util_pct, anomaly_flag, batch_date",
    ),
    "endpoint_snapshots": "SELECT * FROM endpoint_snapshots",
    "dns_queries": f"""
    SELECT batch_date, parts.*, {parse_decimal("parts.duration")} AS response_ms
    FROM (SELECT batch_date, regexp_extract(line, '{DNS_LINE}', ['syslog_timestamp', 'dns_server', 'client_ip',
              'query_domain', 'query_type', 'response_code', 'duration']) AS parts
          FROM feed_lines WHERE feed = 'dns_queries' AND regexp_matches(line, '{DNS_LINE}'))""",
    "tickets": _csv("tickets", "record_no, batch_date"),
    "infra_alerts": _json_lines(
        "infra_alerts",
        VARCHAR="""alert_id timestamp device_name device_ip device_type alert_message severity component metric_name
            location assigned_team ticket_id""",
        DOUBLE="metric_value threshold_value",
        BOOLEAN="acknowledged",
    ),
    "network_events": "SELECT * FROM network_events",
    "device_metrics": "SELECT * FROM device_metrics",
    "ip_flows": _json_lines(
        "ip_flows",
        VARCHAR="""event.reason host.name host.ip source.ip destination.ip network.transport network.type
            network.direction flow.locality flow.export.version.name""",
        BIGINT="""event.created source.port destination.port network.bytes network.packets flow.template.id
            observer.ingress.interface.id observer.egress.interface.id""",
    ),
    "app_transactions": "SELECT * FROM probe_counters WHERE feed = 'app_transactions'",
    "interface_throughput": "SELECT * FROM probe_counters WHERE feed = 'interface_throughput'",
    "network_inventory": "SELECT * FROM network_inventory",
}
