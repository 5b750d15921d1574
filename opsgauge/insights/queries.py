"""Entry points for running the cross-feed analyses on an archive or stored layers."""

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from opsgauge.insights import (
    alarms,
    devices,
    experience,
    incident_causes,
    loss_model,
    security,
    ticket_patterns,
    tickets,
    traffic,
)
from opsgauge.insights.quality import feed_quality
from opsgauge.operators.documents import union_all
from opsgauge.operators.merge import latest_per_key
from opsgauge.plans.layers import Source, resolve_layers
from opsgauge.session import run_concurrently
from opsgauge.silver.bookkeeping import RECENCY
from opsgauge.silver.endpoint import clean_app_sessions
from opsgauge.sources.feeds import FEEDS

# The cause model scores the last week's anomalies and is trained on all earlier data.
SCORED_DAYS = 7


def feed_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count landed rows that are valid, lack a parseable timestamp or arrived late, per feed and day."""
    layers = resolve_layers(spark, source)
    return union_all(
        run_concurrently(
            spark, lambda feed: feed_quality(layers.landed(feed), feed), FEEDS
        )
    )


def app_impact_of_packet_loss(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each application's experience metrics by hourly packet loss on the user's segment."""
    layers = resolve_layers(spark, source)
    sessions = layers.silver("app_sessions")
    flows = layers.silver("segment_flows")
    return experience.app_impact_of_packet_loss(sessions, flows, layers.settings)


def sessions_by_device_state(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate session quality by the device's OS and compliance state at session time."""
    layers = resolve_layers(spark, source)
    return experience.sessions_by_device_state(
        layers.silver("app_sessions"), layers.history("endpoint_snapshots")
    )


def active_users_rolling(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily, weekly and monthly active users per application."""
    return experience.active_users_rolling(
        resolve_layers(spark, source).silver("app_sessions")
    )


def endpoint_compliance_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each device's compliance and OS version."""
    return devices.endpoint_compliance_history(
        resolve_layers(spark, source).history("endpoint_snapshots")
    )


def utilization_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return each device's utilization trend and 30-day forecast."""
    layers = resolve_layers(spark, source)
    return devices.utilization_forecast(
        layers.silver("device_metrics"), layers.settings
    )


def issue_alert_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up infrastructure alerts per ticket, including alerts that reference an unknown ticket."""
    layers = resolve_layers(spark, source)
    return tickets.issue_alert_rollup(
        layers.silver("tickets"), layers.silver("infra_alerts")
    )


def ticket_sla_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit the service desk's SLA flags against the SLA limits, per team and priority."""
    layers = resolve_layers(spark, source)
    return tickets.ticket_sla_audit(layers.silver("tickets"), layers.settings)


def issue_text_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster tickets by text similarity."""
    return ticket_patterns.issue_text_clusters(
        resolve_layers(spark, source).silver("tickets")
    )


def suspicious_dns_followup_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Find public traffic sent within five minutes after a suspicious DNS lookup."""
    layers = resolve_layers(spark, source)
    return security.suspicious_dns_followup_flows(
        layers.silver("dns_queries"), layers.silver("ip_flows")
    )


def suspicious_host_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Find all hosts reachable through flows from a client that looked up a suspicious domain."""
    layers = resolve_layers(spark, source)
    return security.suspicious_host_reach(
        layers.silver("dns_queries"), layers.silver("segment_flows")
    )


def alarm_utilization_context(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize device utilization in the 24 hours before each current alarm."""
    layers = resolve_layers(spark, source)
    current_alarms = layers.silver("network_events")
    metrics = layers.silver("device_metrics")
    return alarms.alarm_utilization_context(current_alarms, metrics, layers.settings)


def alarm_incident_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group devices connected by severe link alarms into incidents."""
    layers = resolve_layers(spark, source)
    return alarms.alarm_incident_groups(
        layers.silver("network_events"), layers.settings
    )


def alarm_cooccurrence_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Find alarm types that frequently co-occur on the same device and day."""
    return alarms.alarm_cooccurrence_patterns(
        resolve_layers(spark, source).landed("network_events")
    )


def top_talkers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the addresses that send at least 0.5% of a segment type's bytes."""
    return traffic.top_talkers(resolve_layers(spark, source).silver("segment_flows"))


def dns_latency_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute median and tail DNS latency per server and day, per server and overall."""
    return traffic.dns_latency_percentiles(
        resolve_layers(spark, source).silver("dns_queries")
    )


def packet_loss_cause_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict a cause, with a confidence score, for each anomalous flow in the last week."""
    layers = resolve_layers(spark, source)
    cutoff = datetime.combine(
        layers.settings.today - timedelta(days=SCORED_DAYS - 1), time.min, UTC
    )
    return loss_model.packet_loss_cause_model(layers.silver("segment_flows"), cutoff)


def incident_cause_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the likely causes of each drop in an application's experience score using signals from five feeds."""
    layers = resolve_layers(spark, source)
    flows = layers.silver("segment_flows")
    settings = layers.settings
    signals = (
        incident_causes.segment_loss_signals(flows, settings),
        incident_causes.dns_signals(layers.silver("dns_queries"), settings, flows),
        incident_causes.alarm_signals(layers.history("network_events"), settings),
        incident_causes.alert_signals(layers.history("infra_alerts")),
        incident_causes.device_change_signals(layers.history("endpoint_snapshots")),
    )
    return incident_causes.rank_incident_causes(
        layers.silver("app_sessions"), union_all(signals)
    )


def traced_incident_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank incident causes for traced sessions, joining DNS signals on client IP and alarms and alerts on gateway."""
    layers = resolve_layers(spark, source)
    settings = layers.settings
    client_key = incident_causes.CLIENT
    gateway_key = incident_causes.GATEWAY
    signals = (
        incident_causes.segment_loss_signals(layers.silver("segment_flows"), settings),
        incident_causes.dns_signals(layers.silver("dns_queries"), settings),
        incident_causes.alarm_signals(
            layers.history("network_events"), settings, gateway_key
        ),
        incident_causes.alert_signals(layers.history("infra_alerts"), gateway_key),
        incident_causes.device_change_signals(layers.history("endpoint_snapshots")),
    )
    sessions = clean_app_sessions(
        layers.traced_sessions(), settings, client_key, gateway_key
    )
    return incident_causes.rank_incident_causes(
        latest_per_key(sessions, "session_id", RECENCY), union_all(signals)
    )
