"""Row-level cleaning of landed data for the six network feeds. All transformations are narrow (no shuffle)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.columns import ColumnOrName, code, column, trimmed
from opsgauge.functions.numbers import finite, parse_decimal
from opsgauge.functions.times import (
    from_epoch_millis,
    parse_compact_date,
    parse_iso_time,
)
from opsgauge.settings import Settings
from opsgauge.silver.bookkeeping import recency, audit_columns
from opsgauge.silver.validity import event_timestamp, is_valid, filter_valid_timestamps
from opsgauge.sources.files import BATCH_DATE, IS_RESENT


def clean_network_events(landed: DataFrame, settings: Settings) -> DataFrame:
    """Flatten alarm updates, falling back to the host record when the device, site or region is null."""
    event_ts = event_timestamp("network_events")
    return landed.filter(is_valid("network_events")).select(
        "alert_key",
        event_ts,
        F.coalesce("node", "host.hostname").alias("node"),
        F.coalesce("location", "host.location.site.name").alias("location"),
        F.coalesce("theater", "host.location.site.theater").alias("theater"),
        "ops_center",
        "quad_code",
        "alert_group",
        "event_id",
        "summary",
        F.col("severity").alias("severity_num"),
        settings.alarm_label("severity").alias("severity_label"),
        "tally",
        (F.col("acknowledged") == 1).alias("acknowledged"),
        "service",
        F.col("node_alias").alias("node_ip"),
        F.col("remote_node_alias").alias("remote_ip"),
        finite("host.geo.lat").alias("geo_lat"),
        finite("host.geo.lon").alias("geo_lon"),
        from_epoch_millis("first_occurrence").alias("first_occurrence"),
        from_epoch_millis("last_occurrence").alias("last_occurrence"),
        F.col("event_action").isin("insert", "update").alias("is_active"),
        recency(event_ts, "record_no", IS_RESENT, BATCH_DATE),
        *audit_columns(settings),
    )


def alarm_updates(landed: DataFrame) -> DataFrame:
    """Return all alarm updates with a valid timestamp and a device name, normalizing the name to uppercase."""
    device_name = F.upper(F.coalesce("node", "host.hostname")).alias("device_name")
    updates_df = landed.select(
        device_name,
        event_timestamp("network_events"),
        "alert_key",
        "event_id",
        "severity",
    )
    return filter_valid_timestamps(updates_df).dropna(subset="device_name")


def clean_device_metrics(landed: DataFrame, settings: Settings) -> DataFrame:
    """Flatten polled device metrics, falling back to CPU utilization when general utilization is null."""
    utilization = F.coalesce(
        "metrics.utilization", "metrics.cpu_utilization_last_min"
    ).cast("double")
    return landed.filter(is_valid("device_metrics")).select(
        event_timestamp("device_metrics"),
        parse_iso_time("cycle_time").alias("cycle_timestamp"),
        F.col("host.hostname").alias("device_name"),
        F.col("host.ip").alias("device_ip"),
        F.col("host.quadcode").alias("quad_code"),
        "host.location.site_name",
        "host.location.theater",
        "host.location.country",
        finite("host.geo_location.lat").alias("geo_lat"),
        finite("host.geo_location.lon").alias("geo_lon"),
        "metric_family",
        "metric_family_display",
        "component_name",
        "equip_type",
        "dcm_id",
        "poll_rate_ms",
        utilization.alias("utilization"),
        settings.utilization_health(utilization).alias("health_status"),
        *audit_columns(settings),
    )


def clean_ip_flows(landed: DataFrame, settings: Settings) -> DataFrame:
    """Rename dotted flow columns to snake_case and flag public and large flows."""
    return landed.filter(is_valid("ip_flows")).select(
        event_timestamp("ip_flows"),
        F.col("`host.name`").alias("host_name"),
        F.col("`host.ip`").alias("host_ip"),
        F.col("`source.ip`").alias("src_ip"),
        F.col("`destination.ip`").alias("dst_ip"),
        F.col("`source.port`").try_cast("int").alias("src_port"),
        F.col("`destination.port`").try_cast("int").alias("dst_port"),
        F.col("`network.bytes`").alias("network_bytes"),
        F.col("`network.packets`").alias("network_packets"),
        F.col("`network.transport`").alias("transport"),
        F.col("`network.type`").alias("network_type"),
        F.col("`network.direction`").alias("direction"),
        F.col("`flow.locality`").alias("locality"),
        F.col("`flow.template.id`").try_cast("int").alias("template_id"),
        F.col("`flow.export.version.name`").alias("flow_version"),
        F.col("`event.reason`").alias("event_reason"),
        F.col("`observer.ingress.interface.id`").try_cast("int").alias("ingress_iface"),
        F.col("`observer.egress.interface.id`").try_cast("int").alias("egress_iface"),
        (F.col("`flow.locality`") == "public").alias("is_public"),
        (F.col("`network.bytes`") > settings.large_flow_bytes).alias("is_large_flow"),
        *audit_columns(settings),
    )


def score_app_transactions(landed: DataFrame, settings: Settings) -> DataFrame:
    """Compute error rates and an experience score (0 to 100) from five-minute transaction counters.

    The timeout rate is relative to successful transactions, so a sample with only timeouts scores 100.
    """
    counter_columns = ("successful_transactions", "failed_transactions", "timeouts")
    succeeded, failed, timeouts = (
        F.zeroifnull(name).cast("double") for name in counter_columns
    )
    rates_df = landed.filter(is_valid("app_transactions")).select(
        event_timestamp("app_transactions"),
        trimmed("application_name"),
        trimmed("application_group"),
        "device_alias",
        "interface_alias",
        "client_ip",
        "server_ip",
        "server_port",
        "vlan_id",
        *(F.zeroifnull(name).alias(name) for name in counter_columns),
        F.zeroifnull("peak_response_time").alias("peak_response_time_ms"),
        F.zeroifnull("total_response_time").alias("total_response_time_ms"),
        _safe_divide(F.col("total_response_time"), succeeded).alias(
            "avg_response_time_ms"
        ),
        _safe_divide(failed * 100, succeeded + failed).alias("error_rate"),
        _safe_divide(timeouts * 100, succeeded).alias("timeout_rate"),
        *audit_columns(settings),
    )
    raw_score = (
        100
        - settings.error_rate_weight * F.col("error_rate")
        - settings.timeout_rate_weight * F.col("timeout_rate")
        - settings.response_penalty("avg_response_time_ms")
    )
    score = F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw_score))
    # Round to nine decimals so that floating-point error does not misclassify a score exactly on a threshold.
    return rates_df.withColumns(
        {
            "experience_score": score,
            "health_status": settings.score_health(F.round(score, 9)),
        }
    )


def clean_interface_throughput(landed: DataFrame, settings: Settings) -> DataFrame:
    """Keep valid five-minute interface counters, and add bidirectional totals and a congestion flag."""
    return landed.filter(is_valid("interface_throughput")).select(
        event_timestamp("interface_throughput"),
        "device_alias",
        "interface_alias",
        F.col("application_name").alias("application"),
        "application_group",
        "vlan_id",
        "octets_in",
        "octets_out",
        "packets_in",
        "packets_out",
        "peak_bytes_out",
        F.try_add("octets_in", "octets_out").alias("total_bytes"),
        F.try_add("packets_in", "packets_out").alias("total_packets"),
        (F.col("peak_bytes_out") > settings.congested_peak_bytes).alias("is_congested"),
        *audit_columns(settings),
    )


def clean_network_inventory(landed: DataFrame, settings: Settings) -> DataFrame:
    """Fill defaults in system, port and hardware records, and add their age and a health score from status and age."""
    admin_status = code("admin_status")
    op_status = F.coalesce(code("op_status"), F.lit("N/A"))
    last_update = parse_compact_date("last_update")
    age_days, score = inventory_ages(settings, admin_status, last_update).values()
    return landed.filter(is_valid("network_inventory")).select(
        trimmed("device_name"),
        trimmed("element"),
        admin_status,
        op_status.alias("op_status"),
        "data_source",
        last_update.alias("last_update"),
        age_days.alias("days_since_update"),
        (admin_status == "UP").alias("is_up"),
        (op_status == "O").alias("is_operational"),
        F.coalesce("version", F.lit("UNKNOWN")).alias("version"),
        "ip_address",
        F.coalesce("node_type", F.lit("N/A")).alias("node_type"),
        F.zeroifnull(parse_decimal("bandwidth")).alias("bandwidth"),
        "part_number",
        "description",
        "serial_number",
        "hw_rev",
        "fw_rev",
        score.alias("health_score"),
        *audit_columns(settings),
    )


def inventory_ages(
    settings: Settings,
    admin_status: ColumnOrName = "admin_status",
    updated: ColumnOrName = "last_update",
) -> dict[str, Column]:
    """Return the cleaned inventory columns that depend on the run date, keyed by name."""
    age_days = F.datediff(F.lit(settings.today), updated)
    is_down = column(admin_status) != "UP"
    score = F.when(is_down, settings.inventory_down_score).otherwise(
        settings.inventory_age_score(age_days)
    )
    return {"days_since_update": age_days, "health_score": score}


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator > 0, numerator / denominator).otherwise(0.0)
