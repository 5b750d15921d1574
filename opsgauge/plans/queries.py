"""Run the file-based jobs over a full archive. Each query replays the feeds, runs a job and reads back its output."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsgauge.dashboard.history import backfill_history
from opsgauge.dashboard.reads import execute_read
from opsgauge.functions.times import format_compact_date, format_utc_time, utc_date
from opsgauge.operators.documents import union_all
from opsgauge.operators.ordered import RANK
from opsgauge.plans.backfill import LOADS, backfill_family, replay_feeds, split_days
from opsgauge.plans.daily import run_daily
from opsgauge.plans.families import (
    APP_TREND,
    DEVICE_HEALTH,
    ENDPOINT,
    NETWORK,
    NETWORK_PERFORMANCE,
    Family,
)
from opsgauge.plans.layers import ArchiveLayers
from opsgauge.plans.refresh import refresh, row_counts, store_gold
from opsgauge.session import run_concurrently, scratch_folder
from opsgauge.silver.steps import Scope
from opsgauge.sources.archive import ARCHIVE_DAYS, ARCHIVE_SETTINGS
from opsgauge.sources.drift import field_profile, land_with_schema_evolution
from opsgauge.sources.feeds import INFRA_ALERTS, IP_FLOWS
from opsgauge.sources.files import BATCH_DATE, Deliveries
from opsgauge.sources.warehouse import BRONZE, Warehouse
from opsgauge.workforce.store import StaffStore

# One field per feed whose non-null count is a quick check that a day's files parsed correctly.
ENDPOINT_KEYS = {
    "app_sessions": "session_id",
    "endpoint_snapshots": "device_id",
    "segment_flows": "segment_id",
    "tickets": "case_number",
    "infra_alerts": "alert_id",
    "dns_queries": "dns_server",
}
NETWORK_FIELDS = {
    "network_events": "host.location.site.name",
    "device_metrics": "metrics.utilization",
    "network_inventory": "serial_number",
    "app_transactions": "application_name",
    "interface_throughput": "device_alias",
    "ip_flows": "`source.ip`",
}

# Typical read requests, as (kind, parameters, label column, metric column).
SAVED_READS = (
    (
        "app_trend",
        {"app_name": "Quorvane", "hours": 72},
        "hour_start",
        "experience_score",
    ),
    (
        "device_pages",
        {"compliance": "COMPLIANT", "page": 1, "size": 10},
        "device_id",
        "health_score",
    ),
    ("list_segments", {"segment_type": "LAN"}, "segment_id", "packet_loss_rate"),
    ("lookup_employees", {"employee_id": "E000000007"}, "employee_id", "salary"),
    (
        "employee_pages",
        {"department": "D01", "page": 2, "size": 5},
        "employee_id",
        "salary",
    ),
    (
        "search_employees",
        {"keyword": "ANALYST", "salary_band": "BAND_2_MID"},
        "employee_id",
        "salary",
    ),
)


def refresh_endpoint_tables(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run the endpoint pipeline from raw files to gold and return row counts for its twenty tables."""
    return row_counts(backfill_family(spark, archive_dir, ENDPOINT))


def refresh_network_tables(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run the network pipeline from raw files to gold and return row counts for its twenty tables."""
    return row_counts(backfill_family(spark, archive_dir, NETWORK))


def refresh_incrementally(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build each family's warehouse as of yesterday, load today's files and corrections, and report the rewrites."""
    layers = ArchiveLayers(spark, archive_dir)
    is_new = F.col(BATCH_DATE) >= ARCHIVE_SETTINGS.today
    yesterday_settings = replace(
        ARCHIVE_SETTINGS, as_of=ARCHIVE_SETTINGS.as_of - timedelta(days=1)
    )

    def refresh_family(family: Family) -> DataFrame:
        initial_root, new_root = (
            replay_feeds(spark, archive_dir, family.feeds, cond)
            for cond in (~is_new, is_new)
        )
        for feed in family.feeds:
            layers.archive.replay_corrections(feed, new_root, compressed=True)
        warehouse_root = scratch_folder(spark, "warehouse")
        warehouse = refresh(
            spark,
            family,
            initial_root,
            warehouse_root,
            yesterday_settings,
            scope=Scope.INCREMENTAL,
        )
        return run_daily(warehouse, family, new_root, ARCHIVE_SETTINGS)

    return layers.per_family(refresh_family)


def backfill_kpi_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Backfill all dashboard KPIs for every day in the archive and return the stored history."""
    end_date = ARCHIVE_SETTINGS.today
    start_date = end_date - timedelta(days=ARCHIVE_DAYS - 1)
    return backfill_history(
        ArchiveLayers(spark, archive_dir),
        Warehouse.scratch(spark),
        start_date,
        end_date,
    )


def answer_stored_reads(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run the saved read requests, numbered from 1, against three stored gold tables and the employee table."""
    layers = ArchiveLayers(spark, archive_dir)
    warehouse = Warehouse.scratch(spark)
    names = (APP_TREND, DEVICE_HEALTH, NETWORK_PERFORMANCE)
    run_concurrently(
        spark,
        lambda name: store_gold(warehouse, ENDPOINT, name, layers.gold(ENDPOINT, name)),
        names,
    )
    StaffStore(warehouse, layers.settings).start_from(layers.archive.table("employees"))

    def run_request(
        request_no: int, kind: str, params: Mapping, label_col: str, metric_col: str
    ) -> DataFrame:
        df = execute_read(warehouse, layers.settings, kind, **params)
        hour_label = F.concat_ws(
            "",
            utc_date(label_col),
            F.lit(" "),
            format_utc_time(label_col),
            F.lit(":00"),
        )
        return df.select(
            F.lit(request_no).alias("request_no"),
            F.lit(kind).alias("kind"),
            (F.col(RANK) if RANK in df.columns else F.lit(1).cast("long")).alias(RANK),
            (hour_label if label_col == "hour_start" else F.col(label_col)).alias(
                "label"
            ),
            F.col(metric_col).cast("double").alias("figure"),
            *{"total_elements"}.intersection(df.columns),
        )

    return union_all(
        (run_request(i, *request) for i, request in enumerate(SAVED_READS, 1)),
        allow_missing_columns=True,
    )


def land_endpoint_feeds(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Ingest the endpoint JSON, CSV and syslog files into bronze; count rows and non-null keys per feed and day."""
    return _build_ingestion_report(
        backfill_family(spark, archive_dir, ENDPOINT, [BRONZE]),
        ENDPOINT_KEYS,
        "rows_with_key",
    )


def land_network_feeds(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Ingest the network JSON files into bronze; count rows and non-null ``NETWORK_FIELDS`` values per feed and day."""
    return _build_ingestion_report(
        backfill_family(spark, archive_dir, NETWORK, [BRONZE]),
        NETWORK_FIELDS,
        "rows_with_field",
    )


def land_with_schema_drift(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Ingest flows and alerts in batches with schema inference and evolution, then profile the resulting fields."""
    feeds = (IP_FLOWS, INFRA_ALERTS)
    raw_root = replay_feeds(spark, archive_dir, feeds)
    warehouse = Warehouse.scratch(spark)

    def ingest_and_profile(feed: str) -> DataFrame:
        table = warehouse.table(BRONZE, feed)
        for batch in split_days(Deliveries.find(spark, raw_root, feed).days, LOADS):
            land_with_schema_evolution(
                Deliveries.find(spark, raw_root, feed, batch),
                table,
                ARCHIVE_SETTINGS.as_of,
            )
        return field_profile(table.read()).select(F.lit(feed).alias("feed"), "*")

    return union_all(
        run_concurrently(spark, ingest_and_profile, [feed.name for feed in feeds])
    )


def _build_ingestion_report(
    warehouse: Warehouse, fields: Mapping[str, str], count_col: str
) -> DataFrame:
    def count_by_day(feed: str) -> DataFrame:
        grouped = warehouse.read(BRONZE, feed).groupBy(BATCH_DATE)
        counts = grouped.agg(
            F.count("*").alias("rows_landed"), F.count(fields[feed]).alias(count_col)
        )
        return counts.select(
            F.lit(feed).alias("feed"),
            format_compact_date(BATCH_DATE).alias("batch"),
            "rows_landed",
            count_col,
        )

    return union_all(run_concurrently(warehouse.spark, count_by_day, fields))
