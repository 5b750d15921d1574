"""Dashboard reports on version sprawl."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.dashboard.scope import filter_current_snapshot
from opsgauge.functions.numbers import mean, percent, total
from opsgauge.operators.ordered import RANK, with_row_number, top_n
from opsgauge.operators.paging import where_equal
from opsgauge.settings import Settings


def sprawl_kpis(
    sprawl: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Count products with sprawl or vulnerabilities, and devices on latest or unsupported versions, per ``by`` group.

    ``avg_versions`` is averaged over version rows, so each product is weighted by its number of versions.
    """
    return (
        filter_current_snapshot(sprawl, settings)
        .groupBy(*by)
        .agg(
            F.count_distinct("software_name").alias("total_products"),
            _count_products(F.col("version_count") > settings.sprawl_versions).alias(
                "with_sprawl"
            ),
            mean("version_count", 1).alias("avg_versions"),
            _sum_devices(F.col("is_latest") & (F.col("software_type") == "OS")).alias(
                "on_latest_os"
            ),
            _sum_devices(~F.col("is_supported")).alias("unsupported_os"),
            _count_products(F.col("has_vulnerabilities")).alias("apps_with_cves"),
        )
    )


def worst_sprawl(sprawl: DataFrame, settings: Settings, limit: int = 10) -> DataFrame:
    """Return the products with the most versions in use, with the percentage of devices on the latest version."""
    is_latest = F.col("is_latest")
    aggregates = (
        total("device_count").alias("device_count"),
        F.max(F.when(is_latest, F.col("version"))).alias("latest_version"),
        percent(_sum_devices(is_latest), total("device_count"), 1).alias(
            "pct_on_latest"
        ),
    )
    products_df = (
        filter_current_snapshot(sprawl, settings)
        .groupBy("software_name", "version_count")
        .agg(*aggregates)
    )
    return top_n(products_df, [F.desc("version_count"), "software_name"], limit)


def os_version_share(
    sprawl: DataFrame, settings: Settings, software_type: str = "OS", limit: int = 15
) -> DataFrame:
    """Return the most common versions of a software type, with their share of that type's total device count."""
    versions_df = where_equal(
        filter_current_snapshot(sprawl, settings), software_type=software_type
    )
    total_devices = versions_df.agg(total("device_count")).scalar()
    top_versions_df = top_n(versions_df, _version_sort_order(), limit).withColumn(
        "fleet", total_devices
    )
    share = percent("device_count", "fleet", 1).alias("percentage")
    return top_versions_df.select(
        RANK, "software_name", "version", "device_count", share, "is_supported"
    )


def list_versions(sprawl: DataFrame, settings: Settings) -> DataFrame:
    """Return all versions in use, most common first."""
    return with_row_number(
        filter_current_snapshot(sprawl, settings).drop("snapshot_date", "last_updated"),
        _version_sort_order(),
    )


def _count_products(condition: Column) -> Column:
    return F.count_distinct(F.when(condition, F.col("software_name")))


def _sum_devices(condition: Column) -> Column:
    return total(F.when(condition, F.col("device_count")))


def _version_sort_order() -> list[Column]:
    return [
        F.desc("device_count"),
        F.col("software_name"),
        F.col("version"),
        F.col("software_type"),
    ]
