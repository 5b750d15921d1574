"""Version sprawl: how many versions of each product are in use, and on how many devices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgauge.gold.stamps import as_of_date_column, as_of_timestamp_column
from opsgauge.operators.groups import join_group_aggregates
from opsgauge.settings import Settings


def os_version_sprawl(
    devices: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Count managed devices per OS version. Unsupported versions are flagged as vulnerable."""
    supported = F.col("is_os_supported")
    latest = F.col("is_os_latest")
    renamed = devices.withColumnsRenamed(
        {"os_name": "software_name", "os_version": "version"}
    )
    versions = renamed.groupBy(*by, "software_name", "version", supported, latest).agg(
        F.count("*").alias("device_count")
    )
    return _with_version_count(versions, by).select(
        "software_name",
        "version",
        F.lit("OS").alias("software_type"),
        "device_count",
        "version_count",
        latest.alias("is_latest"),
        supported.alias("is_supported"),
        (~supported).alias("has_vulnerabilities"),
        F.when(~supported, "CRITICAL")
        .when(~latest, "HIGH")
        .otherwise("LOW")
        .alias("update_urgency"),
        as_of_date_column(settings),
        as_of_timestamp_column(settings),
    )


def inventory_versions(
    inventory: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Count inventory records per firmware version and per hardware model and revision in a single scan."""
    record_kind = F.col("data_source")
    is_system = record_kind == settings.system_record_kind
    is_hardware = (record_kind == settings.hardware_record_kind) & F.isnotnull(
        "description"
    )
    grouped = inventory.filter(is_system | is_hardware).groupBy(
        *by,
        F.when(is_system, "FIRMWARE").otherwise("HARDWARE").alias("software_type"),
        F.when(is_system, "Network-OS")
        .otherwise(F.col("description"))
        .alias("software_name"),
        F.when(is_system, F.col("version"))
        .otherwise(F.col("hw_rev"))
        .alias("revision"),
    )
    hardware_version = F.concat(F.lit("HW-"), F.coalesce("revision", F.lit("X0")))
    return grouped.agg(F.count("*").alias("device_count")).select(
        *by,
        "software_name",
        F.when(F.col("software_type") == "FIRMWARE", F.col("revision"))
        .otherwise(hardware_version)
        .alias("version"),
        "software_type",
        "device_count",
    )


def inventory_version_sprawl(
    inventory: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Build the network device version table. Vendor support is unknown, so urgency is based on the version count."""
    return _with_version_count(inventory_versions(inventory, settings, by), by).select(
        "*",
        F.lit(False).alias("is_latest"),
        F.lit(True).alias("is_supported"),
        F.lit(False).alias("has_vulnerabilities"),
        settings.version_urgency("version_count").alias("update_urgency"),
        as_of_date_column(settings),
        as_of_timestamp_column(settings),
    )


def _with_version_count(versions: DataFrame, by: Sequence[str]) -> DataFrame:
    versions = versions.withColumn("product", F.struct(*by, "software_name"))
    version_counts = versions.groupBy("product").agg(
        F.count("version").alias("version_count")
    )
    return join_group_aggregates(versions, version_counts, "product").drop("product")
