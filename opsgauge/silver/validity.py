"""Validation rules and event time parsing for bronze rows entering silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.columns import with_column_computed_once
from opsgauge.functions.times import from_epoch_millis, parse_iso_time, parse_probe_time

# Spark sorts NaN above infinity, so "< double('inf')" excludes both.
_VALIDATION_RULES = {
    "app_sessions": "experience_score BETWEEN 0 AND 100 AND response_time_ms > 0",
    "segment_flows": "abs(packet_loss_pct) < double('inf') AND latency_ms > 0 AND latency_ms < double('inf')",
    "endpoint_snapshots": "device_id IS NOT NULL",
    "dns_queries": "dns_server <> '' AND query_domain <> ''",
    "tickets": "case_number IS NOT NULL",
    "infra_alerts": "alert_id IS NOT NULL",
    "network_events": "severity IS NOT NULL AND event_time IS NOT NULL",
    "device_metrics": "event_time IS NOT NULL",
    "ip_flows": "`event.created` IS NOT NULL",
    "app_transactions": "application_name IS NOT NULL AND event_time IS NOT NULL",
    "interface_throughput": "device_alias IS NOT NULL",
    "network_inventory": "device_name IS NOT NULL",
}

_EVENT_TIMES = {
    "app_sessions": (parse_iso_time, "event_time"),
    "segment_flows": (parse_iso_time, "event_time"),
    "endpoint_snapshots": (parse_iso_time, "event_time"),
    "infra_alerts": (parse_iso_time, "timestamp"),
    "network_events": (parse_iso_time, "event_time"),
    "device_metrics": (parse_iso_time, "event_time"),
    "ip_flows": (from_epoch_millis, "`event.created`"),
    "app_transactions": (parse_probe_time, "event_time"),
    "interface_throughput": (parse_probe_time, "event_time"),
}


def is_valid(feed: str) -> Column:
    """Return the predicate that the feed's bronze rows must satisfy to enter silver."""
    return F.expr(_VALIDATION_RULES[feed])


def has_event_time(feed: str) -> bool:
    return feed in _EVENT_TIMES


def event_timestamp(feed: str) -> Column:
    """Parse the feed's event time column, returning null for unparseable values."""
    parser, source_column = _EVENT_TIMES[feed]
    return parser(source_column).alias("event_timestamp")


def filter_valid_timestamps(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``event_timestamp``, parsing it only once regardless of downstream filters."""
    return with_column_computed_once(
        df, "event_timestamp", F.col("event_timestamp")
    ).filter(F.isnotnull("event_timestamp"))
