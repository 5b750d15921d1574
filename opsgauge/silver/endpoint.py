"""Row-level cleaning of landed data for the six endpoint feeds. All transformations are narrow (no shuffle)."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.columns import ColumnOrName, code, trimmed
from opsgauge.functions.numbers import (
    finite,
    parse_boolean,
    parse_int,
    percent_of_doubles,
)
from opsgauge.functions.times import parse_iso_time, parse_plain_time, utc_date
from opsgauge.settings import Settings
from opsgauge.silver.bookkeeping import recency, audit_columns
from opsgauge.silver.validity import event_timestamp, is_valid
from opsgauge.sources.files import BATCH_DATE, IS_RESENT


def clean_app_sessions(
    landed: DataFrame, settings: Settings, *more_columns: str
) -> DataFrame:
    """Keep session records with a valid score and response time, and add a health status."""
    event_ts = event_timestamp("app_sessions")
    return landed.filter(is_valid("app_sessions")).select(
        "record_no",
        "session_id",
        event_ts,
        trimmed("app_name"),
        "user_id",
        F.lower(F.trim("user_email")).alias("user_email"),
        "device_id",
        "device_name",
        "response_time_ms",
        "page_load_ms",
        "experience_score",
        "error_code",
        "client_os",
        trimmed("location"),
        "network_segment",
        *more_columns,
        "data_source",
        settings.score_health("experience_score").alias("health_status"),
        F.col("crash_flag").alias("is_crash"),
        (F.col("error_code") != "NONE").alias("has_error"),
        recency(event_ts, "record_no", IS_RESENT, BATCH_DATE),
        *audit_columns(settings),
    )


def clean_segment_flows(landed: DataFrame, settings: Settings) -> DataFrame:
    """Keep flow samples with valid packet loss and latency, and add a health status and probe-reported root cause."""
    packet_loss = F.round("packet_loss_pct", 3)
    return landed.filter(is_valid("segment_flows")).select(
        event_timestamp("segment_flows"),
        trimmed("segment_id"),
        "segment_type",
        trimmed("location"),
        "src_ip",
        "dst_ip",
        "protocol",
        "bytes_in",
        "bytes_out",
        packet_loss.alias("packet_loss_pct"),
        F.round("latency_ms", 1).alias("latency_ms"),
        finite("jitter_ms").alias("jitter_ms"),
        finite("bandwidth_util_pct").alias("bandwidth_util_pct"),
        "anomaly_flag",
        "anomaly_type",
        "data_source",
        settings.loss_health(packet_loss).alias("health_status"),
        F.when(F.col("anomaly_flag"), F.col("anomaly_type"))
        .otherwise("NONE")
        .alias("root_cause"),
        *audit_columns(settings),
    )


def clean_endpoint_snapshots(landed: DataFrame, settings: Settings) -> DataFrame:
    """Keep snapshots with a device ID, and add OS support flags and a check-in risk level."""
    event_ts = event_timestamp("endpoint_snapshots")
    os_version = F.trim("os_version")
    check_in_ts = parse_iso_time("last_check_in")
    return landed.filter(is_valid("endpoint_snapshots")).select(
        "device_id",
        event_ts,
        "device_name",
        "device_type",
        trimmed("os_name"),
        os_version.alias("os_version"),
        code("compliance_state"),
        check_in_ts.alias("last_check_in_ts"),
        "assigned_user",
        "location",
        "encryption_enabled",
        "firewall_enabled",
        "antivirus_enabled",
        "antivirus_definition_date",
        finite("health_score").alias("health_score"),
        "management_agent",
        "enrollment_status",
        "patch_level",
        "jailbroken",
        "data_source",
        (~os_version.isin(*settings.unsupported_os_versions)).alias("is_os_supported"),
        os_version.isin(*settings.latest_os_versions).alias("is_os_latest"),
        *check_in_age(check_in_ts, settings),
        recency(event_ts, "record_no", IS_RESENT, BATCH_DATE),
        *audit_columns(settings),
    )


def check_in_age(check_in_ts: ColumnOrName, settings: Settings) -> list[Column]:
    """Return columns for the days since check-in and the corresponding risk level."""
    age_days = F.datediff(F.lit(settings.today), utc_date(check_in_ts))
    return [
        age_days.alias("days_since_checkin"),
        settings.checkin_risk(age_days).alias("checkin_risk"),
    ]


def snapshot_ages(settings: Settings) -> dict[str, Column]:
    """Return the cleaned snapshot columns that depend on the run date, keyed by name."""
    return dict(
        zip(
            ("days_since_checkin", "checkin_risk"),
            check_in_age("last_check_in_ts", settings),
            strict=True,
        )
    )


def clean_dns_queries(landed: DataFrame, settings: Settings) -> DataFrame:
    """Keep valid DNS queries and flag failures, slow responses and suspicious domains."""
    suspicious_pattern = "|".join(map(re.escape, settings.suspicious_words)) or "(?!)"
    return landed.filter(is_valid("dns_queries")).select(
        "syslog_timestamp",
        "dns_server",
        "client_ip",
        "query_domain",
        "query_type",
        "response_code",
        "response_ms",
        F.col("response_code").isin(*settings.dns_failure_codes).alias("is_failure"),
        F.col("query_domain").rlike(suspicious_pattern).alias("is_suspicious"),
        settings.dns_health("response_ms").alias("server_health"),
        *audit_columns(settings),
    )


def clean_tickets(landed: DataFrame, settings: Settings) -> DataFrame:
    """Parse ticket exports into typed columns and add the SLA threshold by priority. Malformed values become null."""
    priority = code("priority")
    status = code("status")
    return landed.filter(is_valid("tickets")).select(
        "case_number",
        "subject",
        "description",
        priority,
        status,
        code("category"),
        parse_plain_time("opened_date").alias("opened_ts"),
        parse_plain_time("closed_date").alias("closed_ts"),
        "assigned_team",
        parse_int("affected_devices").alias("affected_devices"),
        parse_int("affected_users").alias("affected_users"),
        "root_cause",
        parse_boolean("sla_breached").alias("sla_breached"),
        parse_int("mttr_minutes").alias("mttr_minutes"),
        parse_boolean("is_recurring").alias("is_recurring"),
        parse_int("occurrence_count").alias("occurrence_count"),
        "source_system",
        "data_source",
        status.isin(*settings.open_ticket_statuses).alias("is_open"),
        settings.sla_minutes(priority).alias("sla_threshold_minutes"),
        recency(BATCH_DATE, "record_no"),
        *audit_columns(settings),
    )


def clean_infra_alerts(landed: DataFrame, settings: Settings) -> DataFrame:
    """Keep alerts with an ID, add a severity rank and compare each metric value with its threshold."""
    event_ts = event_timestamp("infra_alerts")
    severity = code("severity")
    value = finite("metric_value")
    threshold = finite("threshold_value")
    return landed.filter(is_valid("infra_alerts")).select(
        "alert_id",
        event_ts,
        "device_name",
        "device_ip",
        "device_type",
        "alert_message",
        severity,
        "component",
        "metric_name",
        value.alias("metric_value"),
        threshold.alias("threshold_value"),
        "acknowledged",
        "location",
        "assigned_team",
        "ticket_id",
        "data_source",
        settings.alert_rank(severity).alias("severity_rank"),
        (value >= threshold).alias("is_above_threshold"),
        F.when(threshold > 0, percent_of_doubles(value, threshold, 1))
        .otherwise(0.0)
        .alias("threshold_pct"),
        recency(event_ts, BATCH_DATE),
        *audit_columns(settings),
    )
