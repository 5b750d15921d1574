"""Dashboard summary for one family: a nested document and a per-domain status scorecard."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsgauge.dashboard import applications, devices, issues, network, versions
from opsgauge.dashboard.scope import filter_current_snapshot
from opsgauge.operators.documents import build_document, union_all
from opsgauge.operators.ordered import RANK
from opsgauge.plans import families
from opsgauge.session import create_local_dataframe, run_concurrently
from opsgauge.settings import Settings
from opsgauge.sources.warehouse import GOLD, Warehouse

SUMMARY_TABLE = "platform_summary"

_TREND_COLUMNS = "snapshot_hour timestamp, packet_loss_rate double, avg_latency_ms double, bandwidth_utilization double"


def list_source_status(status: DataFrame, settings: Settings) -> DataFrame:
    """Return today's status for each feed, ranked by name. The row count is bounded by the configured feeds."""
    row_number = F.row_number().over(Window.orderBy("source_name")).cast("long")
    return (
        filter_current_snapshot(status, settings)
        .drop("snapshot_date")
        .withColumn(RANK, row_number)
    )


@dataclass(frozen=True)
class Section:
    """A report on one gold table, with its key metric column (``figure``) and, for lists, its label column."""

    report: Callable[[DataFrame, Settings], DataFrame]
    table: str
    figure: str
    label: str | None = None


SECTIONS = {
    "app_kpis": Section(applications.app_kpis, families.APP_HEALTH, "avg_score"),
    "top_degraded_apps": Section(
        applications.top_degraded_apps,
        families.APP_HEALTH,
        "experience_score",
        "app_name",
    ),
    "device_kpis": Section(
        devices.device_kpis, families.DEVICE_HEALTH, "compliance_rate"
    ),
    "compliance_by_type": Section(
        devices.compliance_by_type,
        families.DEVICE_HEALTH,
        "compliance_rate",
        "device_type",
    ),
    "os_distribution": Section(
        devices.os_distribution, families.DEVICE_HEALTH, "device_count", "os_version"
    ),
    "network_kpis": Section(
        network.network_kpis, families.NETWORK_PERFORMANCE, "avg_packet_loss"
    ),
    "top_root_causes": Section(
        network.top_root_causes,
        families.ROOT_CAUSES,
        "packet_loss_rate",
        "segment_name",
    ),
    "network_time_of_day": Section(
        network.network_time_of_day,
        families.NETWORK_TREND,
        "packet_loss_rate",
        "time_label",
    ),
    "issue_kpis": Section(issues.issue_kpis, families.ISSUES, "total_open"),
    "issues_by_category": Section(
        issues.issues_by_category, families.ISSUES, "open_count", "category"
    ),
    "recurring_issue_trends": Section(
        issues.recurring_issue_trends, families.ISSUES, "occurrences", "pattern"
    ),
    "critical_open_issues": Section(
        issues.critical_open_issues, families.ISSUES, "occurrence_count", "issue_id"
    ),
    "sprawl_kpis": Section(
        versions.sprawl_kpis, families.VERSION_SPRAWL, "with_sprawl"
    ),
    "worst_sprawl": Section(
        versions.worst_sprawl, families.VERSION_SPRAWL, "version_count", "software_name"
    ),
    "os_version_share": Section(
        versions.os_version_share, families.VERSION_SPRAWL, "percentage", "version"
    ),
    "feed_ingestion_status": Section(
        list_source_status, families.INGESTION_STATUS, "total_records", "source_name"
    ),
}


def platform_summary(
    spark: SparkSession, gold_tables: Mapping[str, DataFrame], settings: Settings
) -> DataFrame:
    """Build a single-row document containing every section from a family's gold tables, keyed by name.

    The hourly network trend table is optional. If it is missing, its section is an empty array.
    """
    tables = {
        families.NETWORK_TREND: create_local_dataframe(spark, [], _TREND_COLUMNS),
        **gold_tables,
    }

    def run_report(section: Section) -> DataFrame:
        return section.report(tables[section.table], settings)

    reports = dict(
        zip(
            SECTIONS,
            run_concurrently(spark, run_report, SECTIONS.values()),
            strict=True,
        )
    )
    return build_document(reports).withColumn("as_of", F.lit(settings.as_of))


def publish_summary(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Publish the family's summary document as a gold table for a web tier to serve, and return it."""
    table_names = {
        *families.CORE_TABLES,
        *({families.NETWORK_TREND} & set(warehouse.names(GOLD))),
    }
    gold_tables = {name: warehouse.read(GOLD, name) for name in table_names}
    return warehouse.publish(
        SUMMARY_TABLE, platform_summary(warehouse.spark, gold_tables, settings)
    )


def flatten_summary(summary_df: DataFrame) -> DataFrame:
    """Flatten a summary document to one row per section entry, with its label and key metric."""

    def to_array(name: str, section: Section) -> Column:
        def to_struct(row: Column) -> Column:
            rank, label = (
                (row[RANK], row[section.label])
                if section.label
                else (F.lit(1), F.lit(None))
            )
            return F.struct(
                F.lit(name).alias("section"),
                rank.cast("long").alias(RANK),
                label.cast("string").alias("label"),
                row[section.figure].cast("double").alias("figure"),
            )

        return (
            F.transform(name, to_struct)
            if section.label
            else F.array(to_struct(F.col(name)))
        )

    return summary_df.select(
        F.inline(
            F.concat(*(to_array(name, section) for name, section in SECTIONS.items()))
        )
    )


def domain_scorecard(
    spark: SparkSession, gold_tables: Mapping[str, DataFrame], settings: Settings
) -> DataFrame:
    """Return each domain's status and key metric from gold tables keyed by name. A missing table yields UNKNOWN."""
    critical = F.col("critical")
    degraded = F.col("degraded")
    health_status = (
        F.when(critical > 0, "CRITICAL")
        .when(degraded > 0, "DEGRADED")
        .otherwise("HEALTHY")
    )
    status_rules = {
        "apps": ("app_kpis", health_status, critical + degraded),
        "devices": (
            "device_kpis",
            settings.compliance_status("compliance_rate"),
            F.col("compliance_rate"),
        ),
        "network": ("network_kpis", health_status, critical + degraded),
        "issues": (
            "issue_kpis",
            F.when(F.col("p1_open") > 0, "P1 OPEN").otherwise("NORMAL"),
            F.col("p1_open"),
        ),
        "versions": (
            "sprawl_kpis",
            settings.sprawl_status("with_sprawl"),
            F.col("with_sprawl"),
        ),
    }

    def build_status_row(
        domain: str, section_name: str, status: Column, metric: Column
    ) -> DataFrame:
        section = SECTIONS[section_name]
        if section.table in gold_tables:
            df = section.report(gold_tables[section.table], settings)
        else:
            df = spark.range(1)
            status = F.lit("UNKNOWN")
            metric = F.lit(None)
        return df.select(
            F.lit(domain).alias("domain"),
            status.alias("status"),
            metric.cast("double").alias("figure"),
        )

    return union_all(
        build_status_row(domain, *rule) for domain, rule in status_rules.items()
    )
