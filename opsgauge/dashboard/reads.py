"""Parameterized, read-only queries against stored tables."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgauge.dashboard import applications, devices, network
from opsgauge.operators.paging import page_number
from opsgauge.plans import families
from opsgauge.settings import Settings
from opsgauge.sources.warehouse import GOLD, SILVER, Warehouse
from opsgauge.workforce import directory


def execute_read(
    warehouse: Warehouse, settings: Settings, kind: str, **arguments: Any
) -> DataFrame:
    """Run the query registered under ``kind`` in ``READS``. Omitted arguments use their defaults."""
    if kind not in READS:
        raise ValueError(f"There is no read {kind}; choose from {', '.join(READS)}")
    return READS[kind](warehouse, settings, **arguments)


def app_trend(
    warehouse: Warehouse,
    settings: Settings,
    app_name: str | None = None,
    hours: int = 24,
) -> DataFrame:
    """Return recent hourly metrics for one application, or for all if none is given."""
    return applications.app_trend(
        warehouse.read(GOLD, families.APP_TREND), settings, app_name, hours
    )


def device_pages(
    warehouse: Warehouse,
    settings: Settings,
    compliance: str | None = None,
    page: int = 0,
    size: int = devices.PAGE_SIZE,
) -> DataFrame:
    """Return one page of devices, lowest health score first."""
    page_df = devices.list_devices(
        warehouse.read(GOLD, families.DEVICE_HEALTH), settings, compliance, page, size
    )
    return _with_filter_labels(
        page_df.select(page_number(size), "*"),
        warehouse,
        "compliance_filter",
        compliance,
    )


def list_segments(
    warehouse: Warehouse, settings: Settings, segment_type: str | None = None
) -> DataFrame:
    """Return the segments with the highest packet loss."""
    segments_df = network.list_segments(
        warehouse.read(GOLD, families.NETWORK_PERFORMANCE), settings, segment_type
    )
    return _with_filter_labels(segments_df, warehouse, "type_filter", segment_type)


def lookup_employees(
    warehouse: Warehouse, _settings: Settings, employee_id: str
) -> DataFrame:
    """Look up an employee by ID."""
    return directory.lookup_employee(warehouse.read(SILVER, "employees"), employee_id)


def employee_pages(
    warehouse: Warehouse,
    _settings: Settings,
    department: str,
    page: int = 0,
    size: int = directory.PAGE_SIZE,
) -> DataFrame:
    """Return one page of a department's active employees, highest paid first, with pagination totals on each row."""
    page_df = directory.employee_page(
        warehouse.read(SILVER, "employees"), department, page, size
    )
    return page_df.select(
        F.inline("content"), "page_no", "total_elements", "total_pages", "is_last"
    )


def search_employees(
    warehouse: Warehouse, _settings: Settings, **tests: Any
) -> DataFrame:
    """Search active employees by ``keyword``, ``department``, ``location`` and ``salary_band``."""
    return directory.search_employees(warehouse.read(SILVER, "employees"), **tests)


READS: dict[str, Callable[..., DataFrame]] = {
    read_fn.__name__: read_fn
    for read_fn in (
        app_trend,
        device_pages,
        list_segments,
        lookup_employees,
        employee_pages,
        search_employees,
    )
}
# All other arguments are strings.
INTEGER_ARGUMENTS = ("hours", "page", "size", "limit")


def _with_filter_labels(
    df: DataFrame, warehouse: Warehouse, filter_column: str, value: str | None
) -> DataFrame:
    is_network = any(
        warehouse.table(SILVER, feed.name).exists() for feed in families.NETWORK.feeds
    )
    family = families.NETWORK if is_network else families.ENDPOINT
    return df.select(
        F.lit(family.label).alias("family"),
        F.lit(value or "ALL").alias(filter_column),
        "*",
    )
