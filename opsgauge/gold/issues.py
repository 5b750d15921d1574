"""Issues and recurring issue patterns derived from service desk tickets or network alarms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgauge.gold.stamps import as_of_date_column, as_of_timestamp_column
from opsgauge.settings import Settings


def issues_from_tickets(tickets: DataFrame, settings: Settings) -> DataFrame:
    """Map each ticket to an issue. MTTR and the SLA breach flag are passed through from the service desk."""
    return tickets.select(
        F.col("case_number").alias("issue_id"),
        F.col("subject").alias("title"),
        "category",
        F.col("priority").alias("severity"),
        "status",
        F.lit("SERVICE_DESK").alias("source"),
        F.col("affected_devices").cast("long"),
        F.col("affected_users").cast("long"),
        F.col("opened_ts").alias("opened_at"),
        F.col("opened_ts").alias("last_updated_at"),
        F.col("closed_ts").alias("resolved_at"),
        F.col("mttr_minutes").cast("long"),
        "assigned_team",
        "root_cause",
        "is_recurring",
        F.col("occurrence_count").cast("long"),
        "sla_breached",
        as_of_date_column(settings),
        as_of_timestamp_column(settings),
    )


def issues_from_events(alarms: DataFrame, settings: Settings) -> DataFrame:
    """Map each alarm whose latest severity is minor or higher to an issue. Critical alarms count as SLA breaches."""
    priority = settings.alarm_priority("severity_label")
    return alarms.filter(F.col("severity_num") >= settings.issue_severity).select(
        F.col("alert_key").alias("issue_id"),
        F.col("summary").alias("title"),
        F.when(F.col("alert_group").contains("SECURITY"), "SECURITY")
        .otherwise("NETWORK")
        .alias("category"),
        priority.alias("severity"),
        F.when(F.col("acknowledged"), "IN_PROGRESS").otherwise("OPEN").alias("status"),
        F.lit("NETWORK_ALARMS").alias("source"),
        F.lit(1).cast("long").alias("affected_devices"),
        F.lit(0).cast("long").alias("affected_users"),
        F.col("first_occurrence").alias("opened_at"),
        F.col("event_timestamp").alias("last_updated_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"),
        F.lit(None).cast("long").alias("mttr_minutes"),
        F.lit("Network Operations").alias("assigned_team"),
        F.col("event_id").alias("root_cause"),
        (F.col("tally") > 1).alias("is_recurring"),
        F.col("tally").alias("occurrence_count"),
        (priority == "P1").alias("sla_breached"),
        as_of_date_column(settings),
        as_of_timestamp_column(settings),
    )


def recent_issues(issues: DataFrame, settings: Settings) -> DataFrame:
    """Return issues opened on or after the first day of the lookback window."""
    return issues.filter(F.col("opened_at") >= settings.lookback_midnight)


def issue_patterns(issues: DataFrame, settings: Settings) -> DataFrame:
    """Count recent recurring issues by root cause and category. ``trend`` reflects volume, not change over time."""
    recurring = recent_issues(issues, settings).filter("is_recurring")
    patterns = recurring.groupBy(
        F.col("root_cause").alias("pattern"),
        F.col("category").alias("affected_component"),
    )
    return patterns.agg(F.count("*").alias("occurrence_count")).select(
        "*",
        settings.issue_trend("occurrence_count").alias("trend"),
        as_of_date_column(settings, "analysis_date"),
    )
