"""DuckDB reference SQL for the dashboard queries."""

from opsgauge.functions.sql import (
    AS_OF,
    TODAY,
    count_where,
    mean,
    with_rank,
    ratio,
    percent_where,
    total,
    union,
)
from opsgauge.gold import sql as gold

_APPS = gold.families(gold.APP_HEALTH_FROM_SESSIONS, gold.APP_HEALTH_FROM_TRANSACTIONS)
_DEVICES = gold.families(gold.ENDPOINT_HEALTH, gold.NETWORK_DEVICE_HEALTH)
_SEGMENTS = gold.families(gold.SEGMENT_PERFORMANCE, gold.INTERFACE_PERFORMANCE)
_CAUSES = gold.families(gold.SEGMENT_ROOT_CAUSES, gold.INTERFACE_ROOT_CAUSES)
_VERSIONS = gold.families(gold.OS_VERSION_SPRAWL, gold.INVENTORY_VERSION_SPRAWL)

_HEALTH_COUNTS = ", ".join(
    count_where(f"health_status = '{status.upper()}'") + f" AS {status}"
    for status in ("healthy", "degraded", "critical")
)
_COMPLIANT = "compliance_state = 'COMPLIANT'"
_NON_COMPLIANT = "compliance_state = 'NON_COMPLIANT'"
_OPEN = "status <> 'RESOLVED'"
_RESOLVED = "status = 'RESOLVED'"
_REPAIR_HOURS = ratio(
    f"sum(mttr_minutes) FILTER ({_RESOLVED})",
    f"60 * count(mttr_minutes) FILTER ({_RESOLVED})",
    1,
)


def _kpi_sql(aggregates: str, query: str) -> str:
    """Build an aggregate query that returns one row per family, even if the family has no input rows."""
    return gold.families(
        *(
            f"SELECT {aggregates} FROM ({query}) WHERE family = '{label}'"
            for label in "AB"
        )
    )


APP_KPIS = _kpi_sql(
    f"""count(DISTINCT app_name) AS total_apps, {_HEALTH_COUNTS}, {mean("experience_score", 1)} AS avg_score,
    {mean("avg_response_time_ms", 0)} AS avg_response_ms, {total("active_user_count")} AS total_users""",
    _APPS,
)

TOP_DEGRADED_APPS = with_rank(
    f"""
    SELECT family, app_name, app_category, health_status AS severity, experience_score, degradation_pct,
        primary_cause, active_user_count AS affected_users
    FROM ({_APPS}) WHERE health_status <> 'HEALTHY'""",
    "experience_score, app_name, app_category",
    "family",
    5,
)

LIST_APPS = with_rank(
    f"SELECT * EXCLUDE (primary_cause, degradation_pct) FROM ({_APPS})",
    "experience_score, app_name, app_category",
    "family",
    100,
)

APP_TREND = with_rank(
    f"""
    SELECT app_name, hour_start, experience_score, avg_response_time_ms AS response_time_ms, error_count
    FROM ({gold.APP_HEALTH_HOURLY}) WHERE app_name IS NOT NULL AND hour_start >= {AS_OF} - INTERVAL 24 HOURS""",
    "hour_start",
    "app_name",
)

DEVICE_KPIS = _kpi_sql(
    f"""count(*) AS total_devices, {count_where(_COMPLIANT)} AS compliant,
    {count_where(_NON_COMPLIANT)} AS non_compliant, {count_where("compliance_state = 'UNKNOWN'")} AS unknown_state,
    {mean("health_score", 1)} AS avg_health, {count_where("days_since_checkin > 7")} AS not_checked_in,
    {count_where("encryption_enabled")} AS encrypted, coalesce({percent_where(_COMPLIANT, 1)}, 0) AS compliance_rate""",
    _DEVICES,
)

COMPLIANCE_BY_TYPE = with_rank(
    f"""
    SELECT family, device_type, count(*) AS total, {count_where(_COMPLIANT)} AS compliant,
        {count_where(_NON_COMPLIANT)} AS non_compliant, {percent_where(_COMPLIANT, 1)} AS compliance_rate
    FROM ({_DEVICES}) GROUP BY 1, 2""",
    "total DESC, device_type",
    "family",
)

OS_DISTRIBUTION = with_rank(
    f"""
    SELECT family, os_name, os_version, is_os_supported AS is_supported, is_os_latest AS is_latest,
        count(*) AS device_count
    FROM ({_DEVICES}) GROUP BY ALL""",
    "device_count DESC, os_name, os_version",
    "family",
    20,
)

_DEVICE_LISTS = with_rank(
    f"""
    SELECT family, compliance_filter, device_id, device_name, device_type, os_name, os_version, compliance_state,
        health_score, enrollment_status, last_check_in, assigned_user, location, encryption_enabled,
        firewall_enabled, antivirus_enabled
    FROM (SELECT *, unnest(['ALL', 'NON_COMPLIANT']) AS compliance_filter FROM ({_DEVICES}))
    WHERE compliance_filter IN ('ALL', compliance_state)""",
    "health_score, device_id, os_version, device_type, compliance_state, last_check_in",
    "family, compliance_filter",
)

DEVICE_PAGES = f"SELECT *, (rank_no - 1) // 50 AS page_no FROM ({_DEVICE_LISTS})"

STALE_NONCOMPLIANT_DEVICES = with_rank(
    f"""
    SELECT family, device_id, device_name, os_name, os_version, assigned_user, location, days_since_checkin
    FROM ({_DEVICES}) WHERE {_NON_COMPLIANT}""",
    "days_since_checkin DESC, device_id, os_version",
    "family",
    10,
)

NETWORK_KPIS = _kpi_sql(
    f"""count(DISTINCT segment_id) AS total_segments, {_HEALTH_COUNTS},
    {mean("packet_loss_rate", 3)} AS avg_packet_loss, {mean("avg_latency_ms", 1)} AS avg_latency,
    {mean("availability_rate", 2)} AS avg_availability, {total("anomaly_count")} AS total_anomalies""",
    _SEGMENTS,
)

NETWORK_TIME_OF_DAY = with_rank(
    f"""
    SELECT strftime(snapshot_hour, '%H:%M') AS time_label, {mean("packet_loss_rate", 3)} AS packet_loss_rate,
        {mean("avg_latency_ms", 1)} AS avg_latency_ms, {mean("bandwidth_utilization", 1)} AS bandwidth_utilization
    FROM ({gold.NETWORK_HOURLY}) WHERE snapshot_hour >= {AS_OF} - INTERVAL 30 DAYS GROUP BY 1""",
    "time_label",
)

_WORST_FINDINGS = with_rank(
    f"SELECT * FROM ({_CAUSES}) WHERE packet_loss_rate > 0.1",
    "packet_loss_rate DESC, confidence_score DESC, segment_name, segment_type, location, root_cause",
    "family",
    10,
)

TOP_ROOT_CAUSES = f"""
SELECT * EXCLUDE (segment_type, avg_bw_util, confidence_score), confidence_score AS confidence
FROM ({_WORST_FINDINGS})"""

LIST_SEGMENTS = with_rank(
    f"""
    SELECT *, segment_id AS segment_name
    FROM (SELECT *, unnest(['ALL', 'WAN']) AS type_filter FROM ({_SEGMENTS}))
    WHERE type_filter IN ('ALL', segment_type)""",
    "packet_loss_rate DESC, segment_id, segment_type, location",
    "family, type_filter",
    200,
)

LIST_DNS_SERVERS = with_rank(
    f"SELECT * EXCLUDE (rank_no) FROM ({gold.families(gold.DNS_SERVER_METRICS, gold.SENSOR_HEALTH)})",
    "avg_response_ms DESC, server",
    "family",
)

_OPEN_BY_PRIORITY = ", ".join(
    count_where(f"{_OPEN} AND severity = 'P{n}'") + f" AS p{n}_open"
    for n in range(1, 5)
)

ISSUE_KPIS = _kpi_sql(
    f"""{_OPEN_BY_PRIORITY}, {count_where(_OPEN)} AS total_open,
    {count_where(f"{_RESOLVED} AND resolved_at::DATE = {TODAY}")} AS resolved_today,
    {_REPAIR_HOURS} AS avg_mttr_hours, {percent_where("sla_breached", 1)} AS sla_breach_rate""",
    gold.RECENT_ISSUES,
)

ISSUES_BY_CATEGORY = with_rank(
    f"""
    SELECT family, category, {count_where(_OPEN)} AS open_count, {count_where(_RESOLVED)} AS resolved_count,
        {_REPAIR_HOURS} AS avg_mttr
    FROM ({gold.RECENT_ISSUES}) GROUP BY 1, 2""",
    "open_count DESC, category",
    "family",
)

RECURRING_ISSUE_TRENDS = with_rank(
    f"""
    SELECT family, category AS pattern, category AS affected_component, count(*) AS occurrences,
        {gold.VOLUME_TREND} AS trend
    FROM ({gold.RECENT_ISSUES}) WHERE is_recurring GROUP BY family, category""",
    "occurrences DESC, pattern",
    "family",
    5,
)

TOP_ISSUE_PATTERNS = f"""
SELECT family, rank_no, pattern, occurrence_count AS occurrences, affected_component, trend
FROM ({gold.ISSUE_PATTERNS}) WHERE is_top"""

CRITICAL_OPEN_ISSUES = with_rank(
    f"""
    SELECT * EXCLUDE (source, assigned_team, sla_breached, snapshot_date)
    FROM ({gold.ALL_ISSUES}) WHERE severity IN ('P1', 'P2') AND {_OPEN}""",
    "severity, opened_at, issue_id",
    "family",
    10,
)

SPRAWL_KPIS = _kpi_sql(
    f"""count(DISTINCT software_name) AS total_products,
    count(DISTINCT software_name) FILTER (version_count > 3) AS with_sprawl,
    {mean("version_count", 1)} AS avg_versions,
    {total("if(is_latest AND software_type = 'OS', device_count, 0)")} AS on_latest_os,
    {total("if(NOT is_supported, device_count, 0)")} AS unsupported_os,
    count(DISTINCT software_name) FILTER (has_vulnerabilities) AS apps_with_cves""",
    _VERSIONS,
)

WORST_SPRAWL = with_rank(
    f"""
    SELECT family, software_name, max(version_count) AS version_count, {total("device_count")} AS device_count,
        max(version) FILTER (is_latest) AS latest_version,
        {ratio("100 * sum(if(is_latest, device_count, 0))", "sum(device_count)", 1)} AS pct_on_latest
    FROM ({_VERSIONS}) GROUP BY 1, 2""",
    "version_count DESC, software_name",
    "family",
    10,
)

OS_VERSION_SHARE = f"""
SELECT 'A' AS family, rank_no, software_name, version, device_count, is_supported,
    {ratio("100 * device_count", "sum(device_count) OVER ()", 1)} AS percentage
FROM ({gold.OS_VERSION_SPRAWL}) QUALIFY rank_no <= 15"""


def _domain_status_sql(domain: str, kpi_query: str, status: str, metric: str) -> str:
    return f"SELECT family, '{domain}' AS domain, {status} AS status, ({metric})::DOUBLE AS figure FROM ({kpi_query})"


_WORST_HEALTH = "CASE WHEN critical > 0 THEN 'CRITICAL' WHEN degraded > 0 THEN 'DEGRADED' ELSE 'HEALTHY' END"
_COMPLIANCE_HEALTH = "if(compliance_rate < 70, 'CRITICAL', if(compliance_rate < 90, 'DEGRADED', 'HEALTHY'))"

DOMAIN_SCORECARD = union(
    _domain_status_sql("apps", APP_KPIS, _WORST_HEALTH, "critical + degraded"),
    _domain_status_sql("devices", DEVICE_KPIS, _COMPLIANCE_HEALTH, "compliance_rate"),
    _domain_status_sql("network", NETWORK_KPIS, _WORST_HEALTH, "critical + degraded"),
    _domain_status_sql(
        "issues", ISSUE_KPIS, "if(p1_open > 0, 'P1 OPEN', 'NORMAL')", "p1_open"
    ),
    _domain_status_sql(
        "versions",
        SPRAWL_KPIS,
        "if(with_sprawl > 5, 'SPRAWL', 'CONTROLLED')",
        "with_sprawl",
    ),
)


def _section_outline_sql(
    section: str, query: str, metric: str, label: str | None = None
) -> str:
    return f"""
    SELECT family, '{section}' AS section, {"rank_no" if label else "1"}::BIGINT AS rank_no,
        {label or "NULL"}::VARCHAR AS label, {metric}::DOUBLE AS figure
    FROM ({query})"""


_ENDPOINT_TIME_OF_DAY = f"SELECT 'A' AS family, * FROM ({NETWORK_TIME_OF_DAY})"
_FEEDS_BY_NAME = with_rank(gold.INGESTION_STATUS, "source_name", "family")

DASHBOARD_SUMMARY = union(
    _section_outline_sql("app_kpis", APP_KPIS, "avg_score"),
    _section_outline_sql("device_kpis", DEVICE_KPIS, "compliance_rate"),
    _section_outline_sql("network_kpis", NETWORK_KPIS, "avg_packet_loss"),
    _section_outline_sql("issue_kpis", ISSUE_KPIS, "total_open"),
    _section_outline_sql("sprawl_kpis", SPRAWL_KPIS, "with_sprawl"),
    _section_outline_sql(
        "top_degraded_apps", TOP_DEGRADED_APPS, "experience_score", "app_name"
    ),
    _section_outline_sql(
        "compliance_by_type", COMPLIANCE_BY_TYPE, "compliance_rate", "device_type"
    ),
    _section_outline_sql(
        "os_distribution", OS_DISTRIBUTION, "device_count", "os_version"
    ),
    _section_outline_sql(
        "top_root_causes", TOP_ROOT_CAUSES, "packet_loss_rate", "segment_name"
    ),
    _section_outline_sql(
        "network_time_of_day", _ENDPOINT_TIME_OF_DAY, "packet_loss_rate", "time_label"
    ),
    _section_outline_sql(
        "issues_by_category", ISSUES_BY_CATEGORY, "open_count", "category"
    ),
    _section_outline_sql(
        "recurring_issue_trends", RECURRING_ISSUE_TRENDS, "occurrences", "pattern"
    ),
    _section_outline_sql(
        "critical_open_issues", CRITICAL_OPEN_ISSUES, "occurrence_count", "issue_id"
    ),
    _section_outline_sql(
        "worst_sprawl", WORST_SPRAWL, "version_count", "software_name"
    ),
    _section_outline_sql("os_version_share", OS_VERSION_SHARE, "percentage", "version"),
    _section_outline_sql(
        "feed_ingestion_status", _FEEDS_BY_NAME, "total_records", "source_name"
    ),
)
