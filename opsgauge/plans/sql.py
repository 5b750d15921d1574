"""DuckDB reference queries for the expected output of the file-based jobs."""

from opsgauge.functions.sql import AS_OF, with_rank, union
from opsgauge.gold import sql as gold
from opsgauge.silver import sql as silver
from opsgauge.sources.sql import JSON_OBJECT, LANDED

ENDPOINT_SILVER = {
    "app_sessions": silver.LOAD_APP_SESSIONS,
    "segment_flows": silver.LOAD_SEGMENT_FLOWS,
    "endpoint_snapshots": silver.LOAD_ENDPOINT_SNAPSHOTS,
    "dns_queries": silver.LOAD_DNS_QUERIES,
    "tickets": silver.LOAD_TICKETS,
    "infra_alerts": silver.LOAD_INFRA_ALERTS,
}
ENDPOINT_GOLD = {
    "app_health_summary": gold.APP_HEALTH_FROM_SESSIONS,
    "network_performance_summary": gold.SEGMENT_PERFORMANCE,
    "packet_loss_root_cause": gold.SEGMENT_ROOT_CAUSES,
    "device_health_summary": gold.ENDPOINT_HEALTH,
    "dns_metrics": gold.DNS_SERVER_METRICS,
    "top_issues_summary": gold.ISSUES_FROM_TICKETS,
    "version_sprawl_summary": gold.OS_VERSION_SPRAWL,
    "data_source_ingestion_status": f"SELECT * FROM ({gold.INGESTION_STATUS}) WHERE family = 'A'",
}
NETWORK_SILVER = {
    "network_events": silver.LOAD_NETWORK_EVENTS,
    "device_metrics": silver.LOAD_DEVICE_METRICS,
    "ip_flows": silver.LOAD_IP_FLOWS,
    "app_transactions": silver.LOAD_APP_TRANSACTIONS,
    "interface_throughput": silver.LOAD_INTERFACE_THROUGHPUT,
    "network_inventory": silver.LOAD_NETWORK_INVENTORY,
}
NETWORK_GOLD = {
    "app_health_summary": gold.APP_HEALTH_FROM_TRANSACTIONS,
    "network_performance_summary": gold.INTERFACE_PERFORMANCE,
    "packet_loss_root_cause": gold.INTERFACE_ROOT_CAUSES,
    "device_health_summary": gold.NETWORK_DEVICE_HEALTH,
    "dns_metrics": gold.SENSOR_HEALTH,
    "top_issues_summary": gold.ISSUES_FROM_EVENTS,
    "version_sprawl_summary": gold.INVENTORY_VERSION_SPRAWL,
    "data_source_ingestion_status": f"SELECT * FROM ({gold.INGESTION_STATUS}) WHERE family = 'B'",
}


def _row_counts(silver_tables: dict[str, str], gold_tables: dict[str, str]) -> str:
    layers = {
        "bronze": {feed: LANDED[feed] for feed in silver_tables},
        "silver": silver_tables,
        "gold": gold_tables,
    }
    count_queries = (
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM ({query})"
        for layer, tables in layers.items()
        for name, query in tables.items()
    )
    return union(*count_queries)


def _daily_counts(count_col: str, **fields: str) -> str:
    count_queries = (
        f"""SELECT '{feed}' AS feed, strftime(batch_date, '%Y%m%d') AS batch, count(*) AS rows_landed,
            count({field}) AS {count_col}
        FROM ({LANDED[feed]}) GROUP BY batch_date"""
        for feed, field in fields.items()
    )
    return union(*count_queries)


REFRESH_ENDPOINT_TABLES = _row_counts(ENDPOINT_SILVER, ENDPOINT_GOLD)
REFRESH_NETWORK_TABLES = _row_counts(NETWORK_SILVER, NETWORK_GOLD)

LAND_ENDPOINT_FEEDS = _daily_counts(
    "rows_with_key",
    app_sessions="session_id",
    endpoint_snapshots="device_id",
    segment_flows="segment_id",
    tickets="case_number",
    infra_alerts="alert_id",
    dns_queries="dns_server",
)

LAND_NETWORK_FEEDS = _daily_counts(
    "rows_with_field",
    network_events="host.location.site.name",
    device_metrics="metrics.utilization",
    network_inventory="serial_number",
    app_transactions="application_name",
    interface_throughput="device_alias",
    ip_flows='"source.ip"',
)

LAND_WITH_SCHEMA_DRIFT = f"""
WITH objects AS (
    SELECT feed, batch_date, {JSON_OBJECT} AS object, count(*) OVER (PARTITION BY feed) AS lines
    FROM feed_lines WHERE feed IN ('ip_flows', 'infra_alerts') AND {JSON_OBJECT} IS NOT NULL),
cells AS (
    SELECT *, json_type(object, '/' || field) AS type FROM (SELECT *, unnest(json_keys(object)) AS field FROM objects))
SELECT feed, field,
    CASE WHEN bool_and(type IN ('BIGINT', 'UBIGINT')) THEN 'integer'
        WHEN bool_and(type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'decimal'
        WHEN min(type) = max(type) AND min(type) <> 'VARCHAR' THEN lower(min(type)) ELSE 'text' END AS kind,
    min(batch_date) AS first_batch, count(*) AS filled_rows, max(lines) - count(*) AS null_rows
FROM cells WHERE type <> 'NULL' GROUP BY feed, field"""


def _read_request_sql(
    request_no: int,
    kind: str,
    label: str,
    metric: str,
    source: str,
    order_by: str,
    rank_filter: str = "true",
) -> str:
    return f"""
    SELECT {request_no} AS request_no, '{kind}' AS kind, rank_no, {label} AS label, {metric}::DOUBLE AS figure,
        if('{kind}' = 'employee_pages', (SELECT count(*) FROM {source}), NULL) AS total_elements
    FROM ({with_rank(f"SELECT * FROM {source}", order_by)}) WHERE {rank_filter}"""


_ACTIVE = "employees WHERE status = 'ACTIVE'"
_TREND = f"({gold.APP_HEALTH_HOURLY}) WHERE app_name = 'Quorvane' AND hour_start >= {AS_OF} - INTERVAL 72 HOURS"
_COMPLIANT = f"({gold.ENDPOINT_HEALTH}) WHERE compliance_state = 'COMPLIANT'"
_WORST_HEALTH_ORDER = "health_score, device_id"
_LAN_SEGMENTS = f"({gold.SEGMENT_PERFORMANCE}) WHERE segment_type = 'LAN'"
_HIGHEST_LOSS_ORDER = "packet_loss_rate DESC, segment_id, location"
_ANALYSTS = f"{_ACTIVE} AND salary_band = 'BAND_2_MID' AND (full_name ILIKE '%analyst%' OR job_title ILIKE '%analyst%')"
_DEPARTMENT = f"{_ACTIVE} AND department = 'D01'"
_SALARY_COLUMNS = "employee_id", "salary"

ANSWER_STORED_READS = union(
    _read_request_sql(
        1, "app_trend", "hour_start::VARCHAR", "experience_score", _TREND, "hour_start"
    ),
    _read_request_sql(
        2,
        "device_pages",
        "device_id",
        "health_score",
        _COMPLIANT,
        _WORST_HEALTH_ORDER,
        "(rank_no - 1) // 10 = 1",
    ),
    _read_request_sql(
        3,
        "list_segments",
        "segment_id",
        "packet_loss_rate",
        _LAN_SEGMENTS,
        _HIGHEST_LOSS_ORDER,
        "rank_no <= 200",
    ),
    _read_request_sql(
        4,
        "lookup_employees",
        *_SALARY_COLUMNS,
        "employees WHERE employee_id = 'E000000007'",
        "employee_id",
    ),
    _read_request_sql(
        5,
        "employee_pages",
        *_SALARY_COLUMNS,
        _DEPARTMENT,
        "salary DESC, employee_id",
        "(rank_no - 1) // 5 = 2",
    ),
    _read_request_sql(
        6,
        "search_employees",
        *_SALARY_COLUMNS,
        _ANALYSTS,
        "full_name, employee_id",
        "rank_no <= 500",
    ),
)
