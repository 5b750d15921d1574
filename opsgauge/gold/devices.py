"""Device health derived from managed-device snapshots or the network inventory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.numbers import mean
from opsgauge.gold.stamps import as_of_date_column, as_of_timestamp_column
from opsgauge.settings import Settings
from opsgauge.silver.endpoint import check_in_age


def endpoint_health(devices: DataFrame, settings: Settings) -> DataFrame:
    """Return the current compliance state, security settings and check-in risk for each managed device.

    The check-in age is recomputed because the silver row is not updated once a device stops reporting.
    """
    return devices.select(
        "device_id",
        "device_name",
        "device_type",
        "os_name",
        "os_version",
        "compliance_state",
        "health_score",
        "assigned_user",
        "location",
        "encryption_enabled",
        "firewall_enabled",
        "antivirus_enabled",
        "management_agent",
        "enrollment_status",
        "is_os_supported",
        "is_os_latest",
        *check_in_age("last_check_in_ts", settings),
        "patch_level",
        F.col("last_check_in_ts").alias("last_check_in"),
        as_of_date_column(settings),
        as_of_timestamp_column(settings),
    )


def network_device_health(
    inventory: DataFrame,
    metrics: DataFrame | None,
    settings: Settings,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the device health table for network devices, enriched with polled utilization and site.

    A device is compliant if it is administratively up. Security settings do not apply and are set to constants.
    The site is UNKNOWN when ``metrics`` is None, and null for a device that was never polled.
    """
    system_records = inventory.filter(
        F.col("data_source") == settings.system_record_kind
    )
    devices = system_records.groupBy(
        *by, "device_name", "version", "node_type", "ip_address"
    ).agg(
        F.max("admin_status").alias("admin_status"),
        F.max("health_score").alias("health_score"),
        F.max("last_update").alias("last_check_in"),
        F.max("days_since_update").alias("days_since_checkin"),
    )
    return _with_polled_metrics(devices, metrics).select(
        F.col("device_name").alias("device_id"),
        "device_name",
        F.upper("node_type").alias("device_type"),
        F.lit("NETWORK-OS").alias("os_name"),
        F.col("version").alias("os_version"),
        F.when(F.col("admin_status") == "UP", "COMPLIANT")
        .otherwise("NON_COMPLIANT")
        .alias("compliance_state"),
        "health_score",
        F.lit("NETWORK-OPS").alias("assigned_user"),
        "location",
        F.lit(True).alias("encryption_enabled"),
        F.lit(True).alias("firewall_enabled"),
        F.lit(False).alias("antivirus_enabled"),
        F.lit("NETWORK_INVENTORY").alias("management_agent"),
        F.lit("ENROLLED").alias("enrollment_status"),
        F.lit(True).alias("is_os_supported"),
        F.lit(False).alias("is_os_latest"),
        "days_since_checkin",
        settings.checkin_risk("days_since_checkin").alias("checkin_risk"),
        F.concat(F.lit("OS-"), "version").alias("patch_level"),
        "last_check_in",
        "node_type",
        "ip_address",
        "admin_status",
        "avg_cpu_util",
        "theater",
        "quad_code",
        as_of_date_column(settings),
        as_of_timestamp_column(settings),
    )


def _with_polled_metrics(devices: DataFrame, metrics: DataFrame | None) -> DataFrame:
    if metrics is None:
        site_defaults = dict.fromkeys(
            ("location", "theater", "quad_code"), F.lit("UNKNOWN")
        )
        return devices.withColumns(
            {"avg_cpu_util": F.lit(None).cast("double"), **site_defaults}
        )
    device_metrics = metrics.groupBy("device_name").agg(
        mean("utilization", 1).alias("avg_cpu_util"),
        F.max("site_name").alias("location"),
        F.max("theater").alias("theater"),
        F.max("quad_code").alias("quad_code"),
    )
    return devices.join(device_metrics, "device_name", "left")
