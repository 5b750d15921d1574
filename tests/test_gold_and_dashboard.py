"""Tests for gold-layer metrics and dashboard parameters against hand-calculated results."""

from dataclasses import replace
from datetime import timedelta

from opsgauge.dashboard import applications as app_reports
from opsgauge.dashboard import devices as device_reports
from opsgauge.dashboard import network as network_reports
from opsgauge.dashboard import versions as version_reports
from opsgauge.dashboard.summary import domain_scorecard
from opsgauge.gold import applications, devices, dns, network, versions
from opsgauge.plans.families import DEVICE_HEALTH
from tests.builders import SETTINGS, make_cleaned_df, iso_timestamp_at
from tests.support import collect_single_row, values

NEXT_WEEK_SETTINGS = replace(SETTINGS, as_of=SETTINGS.as_of + timedelta(days=8))


def get_row_values(df, *columns):
    row = collect_single_row(df)
    return tuple(row[column] for column in columns)


def test_app_health_status_uses_rounded_score(spark):
    scores = (("edge", 69.9), ("edge", 70.0), ("bad", 42))
    rows = [
        {"app_name": app, "experience_score": score, "response_time_ms": 10}
        for app, score in scores
    ]
    health_df = applications.app_health_from_sessions(
        make_cleaned_df(spark, "app_sessions", rows), SETTINGS
    )
    assert values(
        health_df,
        "app_name",
        "experience_score",
        "health_status",
        "degradation_pct",
        "active_user_count",
    ) == [
        ("bad", 42.0, "CRITICAL", 40.0, 0),
        ("edge", 70.0, "HEALTHY", 0.0, 0),
    ]


def test_response_time_percentiles_stay_within_rank_error_for_large_app(spark):
    row_count = 400_000
    sessions_df = spark.range(row_count, numPartitions=16).selectExpr(
        "'big' AS app_name",
        "80d AS experience_score",
        f"int(id * 7919 % {row_count}) + 1 AS response_time_ms",
        "string(id % 5000) AS user_email",
        "false AS is_crash",
        "false AS has_error",
    )
    health = collect_single_row(
        applications.app_health_from_sessions(sessions_df, SETTINGS)
    )
    assert (
        abs(health["p95_response_time_ms"] - 0.95 * row_count) <= 1 + row_count / 10_000
    )
    assert (
        abs(health["p99_response_time_ms"] - 0.99 * row_count) <= 1 + row_count / 10_000
    )
    assert health["active_user_count"] == 5000


def test_interface_performance_estimates_and_root_cause(spark):
    peaks = (6_000_000, 6_000_000, 10, 10)
    rows = [
        {
            "device_alias": "p",
            "octets_out": 225,
            "octets_in": 25,
            "peak_bytes_out": peak,
        }
        for peak in peaks
    ]
    samples_df = make_cleaned_df(spark, "interface_throughput", rows)
    metric_columns = (
        "bandwidth_utilization",
        "packet_loss_rate",
        "p95_latency_ms",
        "jitter_ms",
        "availability_rate",
    )
    assert get_row_values(
        network.interface_performance(samples_df, SETTINGS), *metric_columns
    ) == (90.0, 2.5, 112.5, 6.75, 97.5)
    diagnosis = get_row_values(
        network.interface_root_causes(samples_df, SETTINGS),
        "root_cause",
        "confidence_score",
        "severity",
    )
    assert diagnosis == ("HARDWARE_DEGRADATION", 84, "CRITICAL")


def test_device_health_distinguishes_unmatched_device_from_missing_metrics_table(spark):
    inventory_df = make_cleaned_df(
        spark, "network_inventory", [{"device_name": "RTR", "data_source": "SYSTEM"}]
    )
    other_device_metrics_df = make_cleaned_df(
        spark,
        "device_metrics",
        [{"event_time": iso_timestamp_at(0), "host": {"hostname": "rtr"}}],
    )
    unmatched_df = devices.network_device_health(
        inventory_df, other_device_metrics_df, SETTINGS
    )
    no_metrics_df = devices.network_device_health(inventory_df, None, SETTINGS)
    assert get_row_values(unmatched_df, "location", "avg_cpu_util", "patch_level") == (
        None,
        None,
        "OS-UNKNOWN",
    )
    assert (
        get_row_values(no_metrics_df, "location", "theater", "quad_code")
        == ("UNKNOWN",) * 3
    )
    assert unmatched_df.dtypes == no_metrics_df.dtypes


def test_checkin_risk_increases_without_new_snapshot(spark):
    silver_df = make_cleaned_df(
        spark,
        "endpoint_snapshots",
        [{"device_id": "d", "last_check_in": "2024-01-30T10:00:00Z"}],
    )
    assert get_row_values(
        devices.endpoint_health(silver_df, NEXT_WEEK_SETTINGS),
        "days_since_checkin",
        "checkin_risk",
    ) == (8, "MEDIUM")


def test_sprawl_kpis_weight_products_by_version_count(spark):
    hardware_rows = [
        {"data_source": "HARDWARE", "description": "Card", "hw_rev": rev}
        for rev in ("A", "B", "X0", None)
    ]
    records = [
        {"device_name": "d", **row}
        for row in (*hardware_rows, {"data_source": "SYSTEM"}, {"data_source": "PORT"})
    ]
    sprawl_df = versions.inventory_version_sprawl(
        make_cleaned_df(spark, "network_inventory", records), SETTINGS
    )
    assert values(sprawl_df, "version") == ["HW-A", "HW-B", "HW-X0", "HW-X0", "UNKNOWN"]
    kpis_df = version_reports.sprawl_kpis(sprawl_df, SETTINGS)
    assert get_row_values(kpis_df, "total_products", "with_sprawl", "avg_versions") == (
        2,
        1,
        3.4,
    )
    assert values(
        version_reports.os_version_share(sprawl_df, SETTINGS, "HARDWARE", limit=1),
        "percentage",
    ) == [25.0]


def test_device_list_paginates_and_kpis_exclude_stale_snapshots(spark):
    states = ("COMPLIANT", "NON_COMPLIANT") * 5
    rows = [
        {"device_id": f"d{n}", "health_score": n, "compliance_state": state}
        for n, state in enumerate(states)
    ]
    health_df = devices.endpoint_health(
        make_cleaned_df(spark, "endpoint_snapshots", rows), SETTINGS
    )
    page_df = device_reports.list_devices(
        health_df, SETTINGS, "NON_COMPLIANT", page=1, size=2
    )
    assert values(page_df, "rank_no", "device_id") == [(3, "d5"), (4, "d7")]

    assert get_row_values(
        device_reports.device_kpis(health_df, NEXT_WEEK_SETTINGS),
        "total_devices",
        "avg_health",
    ) == (0, None)
    status_by_domain = dict(
        values(
            domain_scorecard(spark, {DEVICE_HEALTH: health_df}, NEXT_WEEK_SETTINGS),
            "domain",
            "status",
        )
    )
    assert (status_by_domain["devices"], status_by_domain["apps"]) == (
        "CRITICAL",
        "UNKNOWN",
    )


def test_app_trend_filters_by_app_and_lookback_hours(spark):
    sessions = [
        {
            "app_name": app,
            "event_time": f"2024-01-30T{hour}:30:00Z",
            "experience_score": hour,
            "response_time_ms": 1,
        }
        for app in "ab"
        for hour in (20, 21, 22, 23)
    ]
    hourly_df = applications.app_health_hourly(
        make_cleaned_df(spark, "app_sessions", sessions), SETTINGS
    )
    trend_df = app_reports.app_trend(hourly_df, SETTINGS, "a", hours=2)
    assert values(trend_df, "app_name", "rank_no", "experience_score") == [
        ("a", 1, 22),
        ("a", 2, 23),
    ]


def test_dns_servers_are_ranked_by_response_time_within_lookback_window(spark):
    responses = (
        ("failing", "SERVFAIL", 1),
        ("slow", "NOERROR", 300),
        ("untimed", "NOERROR", None),
    )
    rows = [
        {
            "dns_server": server,
            "query_domain": "x",
            "response_code": code,
            "response_ms": response_ms,
        }
        for server, code, response_ms in responses
    ]
    servers_df = dns.dns_server_metrics(
        make_cleaned_df(spark, "dns_queries", rows), SETTINGS
    )
    ranked_df = network_reports.list_dns_servers(
        servers_df, SETTINGS, worst_by="avg_response_ms"
    )
    assert values(ranked_df, "rank_no", "server") == [
        (1, "slow"),
        (2, "failing"),
        (3, "untimed"),
    ]
    assert network_reports.list_dns_servers(
        servers_df, replace(NEXT_WEEK_SETTINGS, lookback_days=1)
    ).isEmpty()
