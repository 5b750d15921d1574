"""Dashboard queries for device health and compliance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from opsgauge.dashboard.scope import filter_current_snapshot
from opsgauge.functions.numbers import mean, percent
from opsgauge.functions.times import utc_midnight
from opsgauge.operators.ordered import RANK, with_row_number, top_n
from opsgauge.operators.paging import get_page, page_number, where_equal
from opsgauge.settings import Settings

PAGE_SIZE = 50

_DEVICE_SORT_COLUMNS = (
    "health_score",
    "device_id",
    "os_version",
    "device_type",
    "compliance_state",
    "last_check_in",
)


def device_kpis(
    devices: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate device counts by compliance state, mean health score, overdue check-ins and encrypted devices."""
    return (
        filter_current_snapshot(devices, settings)
        .groupBy(*by)
        .agg(
            F.count("*").alias("total_devices"),
            _count_in_state("COMPLIANT").alias("compliant"),
            _count_in_state("NON_COMPLIANT").alias("non_compliant"),
            _count_in_state("UNKNOWN").alias("unknown_state"),
            mean("health_score", 1).alias("avg_health"),
            F.count_if(
                F.col("days_since_checkin") > settings.overdue_checkin_days
            ).alias("not_checked_in"),
            F.count_if("encryption_enabled").alias("encrypted"),
            F.zeroifnull(_compliance_rate()).alias("compliance_rate"),
        )
    )


def compliance_by_type(devices: DataFrame, settings: Settings) -> DataFrame:
    """Return compliance metrics per device type, ranked by descending device count."""
    aggs = (
        F.count("*").alias("total"),
        _count_in_state("COMPLIANT").alias("compliant"),
        _count_in_state("NON_COMPLIANT").alias("non_compliant"),
        _compliance_rate().alias("compliance_rate"),
    )
    return with_row_number(
        filter_current_snapshot(devices, settings).groupBy("device_type").agg(*aggs),
        [F.desc("total"), "device_type"],
    )


def os_distribution(
    devices: DataFrame, settings: Settings, limit: int = 20
) -> DataFrame:
    """Return the most common operating system versions with their support flags."""
    aggs = (
        F.count("*").alias("device_count"),
        F.bool_and("is_os_supported").alias("is_supported"),
        F.bool_and("is_os_latest").alias("is_latest"),
    )
    versions = (
        filter_current_snapshot(devices, settings)
        .groupBy("os_name", "os_version")
        .agg(*aggs)
    )
    return top_n(versions, [F.desc("device_count"), "os_name", "os_version"], limit)


def list_devices(
    devices: DataFrame,
    settings: Settings,
    compliance: str | None = None,
    page: int = 0,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of devices by ascending health score, optionally filtered by compliance state."""
    return get_page(
        _listed(devices, settings, compliance), _DEVICE_SORT_COLUMNS, page, size
    )


def device_pages(
    devices: DataFrame,
    settings: Settings,
    compliance: str | None = None,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return all pages of ``list_devices`` in one DataFrame for export."""
    filtered = _listed(devices, settings, compliance)
    return with_row_number(filtered, _DEVICE_SORT_COLUMNS).select(
        RANK, page_number(size), *filtered.columns
    )


def stale_noncompliant_devices(
    devices: DataFrame, settings: Settings, limit: int = 10
) -> DataFrame:
    """Return the non-compliant devices with the most days since their last check-in."""
    noncompliant = where_equal(
        filter_current_snapshot(devices, settings), compliance_state="NON_COMPLIANT"
    ).select(
        "device_id",
        "device_name",
        "os_name",
        "os_version",
        "assigned_user",
        "location",
        "days_since_checkin",
    )
    return top_n(
        noncompliant, [F.desc("days_since_checkin"), "device_id", "os_version"], limit
    )


def _count_in_state(state: str) -> Column:
    return F.count_if(F.col("compliance_state") == state)


def _compliance_rate() -> Column:
    return percent(_count_in_state("COMPLIANT"), F.count("*"), 1)


def _listed(
    devices: DataFrame, settings: Settings, compliance: str | None
) -> DataFrame:
    # The network inventory stores check-ins as dates rather than timestamps.
    is_date_type = devices.schema["last_check_in"].dataType == DateType()
    return where_equal(
        filter_current_snapshot(devices, settings), compliance_state=compliance
    ).select(
        "device_id",
        "device_name",
        "device_type",
        "os_name",
        "os_version",
        "compliance_state",
        "health_score",
        "enrollment_status",
        (
            utc_midnight("last_check_in").alias("last_check_in")
            if is_date_type
            else "last_check_in"
        ),
        "assigned_user",
        "location",
        "encryption_enabled",
        "firewall_enabled",
        "antivirus_enabled",
    )
