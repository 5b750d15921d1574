"""Dashboard queries over an archive or stored layers, covering both families where both have the data."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsgauge.dashboard import applications, devices, issues, network, summary, versions
from opsgauge.operators.documents import union_all
from opsgauge.plans import families
from opsgauge.plans.families import ENDPOINT, Family
from opsgauge.plans.layers import Source, resolve_layers
from opsgauge.session import materialize, run_concurrently
from opsgauge.settings import Settings
from opsgauge.sources.warehouse import Warehouse

Report = Callable[[DataFrame, Settings], DataFrame]


def dashboard_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Build and store each family's dashboard document from its gold tables, and return it flattened."""
    layers = resolve_layers(spark, source)
    section_tables = {section.table for section in summary.SECTIONS.values()}

    def build_flat_summary(family: Family) -> DataFrame:
        names = sorted(section_tables & {*family.gold, families.INGESTION_STATUS})
        tables = dict(
            zip(
                names,
                run_concurrently(spark, partial(layers.stored_gold, family), names),
                strict=True,
            )
        )
        summary_df = summary.platform_summary(spark, tables, layers.settings)
        return summary.flatten_summary(
            Warehouse.scratch(spark).publish(summary.SUMMARY_TABLE, summary_df)
        )

    return layers.per_family(build_flat_summary)


def domain_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return one status per domain: applications, devices, network, issues and versions."""
    layers = resolve_layers(spark, source)
    kpi_table_names = [
        section.table for section in summary.SECTIONS.values() if not section.label
    ]

    def build_scorecard(family: Family) -> DataFrame:
        tables = {name: layers.gold(family, name) for name in kpi_table_names}
        return summary.domain_scorecard(spark, tables, layers.settings)

    return layers.per_family(build_scorecard)


def app_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the application KPIs."""
    return _run_report_per_family(
        spark, source, families.APP_HEALTH, applications.app_kpis
    )


def top_degraded_apps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five most degraded applications, with severity and primary cause."""
    return _run_report_per_family(
        spark, source, families.APP_HEALTH, applications.top_degraded_apps
    )


def list_apps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 100 lowest-scoring applications."""
    return _run_report_per_family(
        spark, source, families.APP_HEALTH, applications.list_apps
    )


def app_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each application's hourly metrics for the last 24 hours."""
    return _run_endpoint_report(
        spark, source, families.APP_TREND, applications.app_trend
    )


def device_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the device KPIs."""
    return _run_report_per_family(
        spark, source, families.DEVICE_HEALTH, devices.device_kpis
    )


def compliance_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return compliance metrics by device type."""
    return _run_report_per_family(
        spark, source, families.DEVICE_HEALTH, devices.compliance_by_type
    )


def os_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 20 most common OS versions."""
    return _run_report_per_family(
        spark, source, families.DEVICE_HEALTH, devices.os_distribution
    )


def device_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Return every page of the device list, both unfiltered and filtered to non-compliant devices."""
    report = _unfiltered_and_filtered_report(
        devices.device_pages, "compliance_filter", "NON_COMPLIANT"
    )
    return _run_report_per_family(spark, source, families.DEVICE_HEALTH, report)


def stale_noncompliant_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten non-compliant devices with the longest time since check-in."""
    return _run_report_per_family(
        spark, source, families.DEVICE_HEALTH, devices.stale_noncompliant_devices
    )


def network_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the network KPIs."""
    return _run_report_per_family(
        spark, source, families.NETWORK_PERFORMANCE, network.network_kpis
    )


def network_time_of_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return packet loss, latency and utilization by hour of day."""
    return _run_endpoint_report(
        spark, source, families.NETWORK_TREND, network.network_time_of_day
    )


def top_root_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten root-cause findings with the highest packet loss."""
    return _run_report_per_family(
        spark, source, families.ROOT_CAUSES, network.top_root_causes
    )


def list_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 200 segments by packet loss, both overall and among WAN links."""
    report = _unfiltered_and_filtered_report(
        network.list_segments, "type_filter", "WAN"
    )
    return _run_report_per_family(spark, source, families.NETWORK_PERFORMANCE, report)


def list_dns_servers(spark: SparkSession, source: Source) -> DataFrame:
    """Return all DNS servers, or the probes used in their place, slowest first."""
    report = partial(network.list_dns_servers, worst_by="avg_response_ms")
    return _run_report_per_family(spark, source, families.DNS_METRICS, report)


def issue_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the issue KPIs for the last 30 days."""
    return _run_report_per_family(spark, source, families.ISSUES, issues.issue_kpis)


def issues_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return issue metrics by category for the last 30 days."""
    return _run_report_per_family(
        spark, source, families.ISSUES, issues.issues_by_category
    )


def recurring_issue_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five categories with the most recurring issues."""
    return _run_report_per_family(
        spark, source, families.ISSUES, issues.recurring_issue_trends
    )


def top_issue_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five most frequent (root cause, component) pairs among recurring issues."""
    return _run_report_per_family(
        spark, source, families.ISSUE_TRENDS, issues.top_issue_patterns
    )


def critical_open_issues(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten most urgent open issues."""
    return _run_report_per_family(
        spark, source, families.ISSUES, issues.critical_open_issues
    )


def sprawl_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the version sprawl KPIs."""
    return _run_report_per_family(
        spark, source, families.VERSION_SPRAWL, versions.sprawl_kpis
    )


def worst_sprawl(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten products with the most versions in use."""
    return _run_report_per_family(
        spark, source, families.VERSION_SPRAWL, versions.worst_sprawl
    )


def os_version_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fleet share of the 15 most common OS versions. Only managed devices report an OS version."""
    layers = resolve_layers(spark, source)
    sprawl_df = materialize(layers.gold(ENDPOINT, families.VERSION_SPRAWL))
    return versions.os_version_share(sprawl_df, layers.settings).select(
        F.lit(ENDPOINT.label).alias("family"), "*"
    )


def _run_report_per_family(
    spark: SparkSession, source: Source, table: str, report: Report
) -> DataFrame:
    layers = resolve_layers(spark, source)
    return layers.per_family(
        lambda family: report(layers.gold(family, table), layers.settings)
    )


def _run_endpoint_report(
    spark: SparkSession, source: Source, table: str, report: Report
) -> DataFrame:
    layers = resolve_layers(spark, source)
    return report(layers.gold(ENDPOINT, table), layers.settings)


def _unfiltered_and_filtered_report(
    list_fn: Callable[..., DataFrame], filter_column: str, value: str
) -> Report:
    """Build a report that unions the unfiltered (ALL) and filtered results, computing the gold table only once."""

    def run_report(gold_df: DataFrame, settings: Settings) -> DataFrame:
        df = materialize(gold_df)

        def run_with_filter(filter_value: str | None) -> DataFrame:
            return list_fn(df, settings, filter_value).select(
                F.lit(filter_value or "ALL").alias(filter_column), "*"
            )

        return union_all(
            run_concurrently(gold_df.sparkSession, run_with_filter, (None, value))
        )

    return run_report
