"""Alert rollups and SLA audits for tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.numbers import percent
from opsgauge.functions.times import MINUTE, add_seconds
from opsgauge.settings import Settings


def issue_alert_rollup(tickets: DataFrame, alerts: DataFrame) -> DataFrame:
    """Summarize infrastructure alerts per ticket, including ticket IDs that appear only in alerts."""
    alerts_by_ticket = alerts.dropna(subset="ticket_id").groupBy(
        F.col("ticket_id").alias("issue_id")
    )
    alert_summary = alerts_by_ticket.agg(
        F.count("*").alias("alert_count"),
        F.count_distinct("device_name").alias("device_count"),
        (F.count("*") - F.count_if("acknowledged")).alias("unacknowledged_count"),
        F.min("severity_rank").alias("worst_severity_rank"),
        F.min("event_timestamp").alias("first_alert_at"),
        F.max("event_timestamp").alias("last_alert_at"),
    )
    cases = tickets.select(
        F.col("case_number").alias("issue_id"), "case_number", "priority", "status"
    )
    return cases.join(alert_summary, "issue_id", "full").select(
        "issue_id",
        F.isnotnull("case_number").alias("ticket_known"),
        "priority",
        "status",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("alert_count", "device_count", "unacknowledged_count")
        ),
        "worst_severity_rank",
        "first_alert_at",
        "last_alert_at",
    )


def ticket_sla_audit(tickets: DataFrame, settings: Settings) -> DataFrame:
    """Compare computed SLA breaches with those flagged by the service desk, per team and priority.

    Open tickets use ``as_of`` as their end time. Tickets without a known start or end time are excluded.
    """
    end_time = F.coalesce("closed_ts", F.when(F.col("is_open"), settings.as_of))
    exceeds_sla = end_time > add_seconds(
        "opened_ts", F.col("sla_threshold_minutes") * MINUTE
    )
    is_flagged = F.col("sla_breached").eqNullSafe(True)
    return (
        tickets.filter(exceeds_sla.isNotNull())
        .groupBy("assigned_team", "priority")
        .agg(
            F.count("*").alias("ticket_count"),
            F.count_if(exceeds_sla).alias("over_limit"),
            F.count_if(is_flagged).alias("flagged"),
            F.count_if(exceeds_sla & ~is_flagged).alias("missed_flags"),
            F.count_if(is_flagged & ~exceeds_sla).alias("false_flags"),
            percent(F.count_if(exceeds_sla), F.count("*"), 1).alias("breach_rate"),
        )
    )
