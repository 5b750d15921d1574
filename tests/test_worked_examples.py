"""Check gold tables, dashboard reports and insights against hand-computed results for ties, nulls and thresholds."""

from decimal import Decimal

import pytest

from opsgauge.dashboard import applications as app_reports
from opsgauge.dashboard import issues as issue_reports
from opsgauge.dashboard import network as network_reports
from opsgauge.dashboard import versions as version_reports
from opsgauge.gold import applications, dns, issues, network, versions
from opsgauge.insights import queries as insights
from opsgauge.workforce import queries as workforce
from tests.builders import (
    SETTINGS,
    make_cleaned_df,
    iso_timestamp_at,
    timestamp_at,
    write_archive,
)
from tests.support import values
from tests.test_workforce import TRANSFERRED_PERSON, make_employee, make_request

SECONDS_PER_DAY = 86_400
PROBE_TIME = "2024-01-30 08:15:00.000000 UTC"


def test_mean_of_repeating_decimals_rounds_half_up(spark):
    # (1/3 + 1/3 + 1/3 + 1/50) / 4 = 0.255
    samples = [
        {"device_alias": "p", "peak_bytes_out": 1, "packets_out": packets}
        for packets in (3, 3, 3, 50)
    ]
    samples += [
        {"device_alias": "p"},
        {"device_alias": "q", "peak_bytes_out": 5_000_001, "packets_out": 0},
    ]
    health_df = dns.sensor_health(
        make_cleaned_df(spark, "interface_throughput", samples), SETTINGS
    )
    assert values(health_df, "server", "avg_response_ms", "failure_rate") == [
        ("p", 0.26, 0.0),
        ("q", 5_000_001.0, 100.0),
    ]


def test_app_health_from_transactions_averages_per_sample_rates(spark):
    # The timeout rates are 1/3, 1/3, 1/3 and 1/50 percent, so the scores are 99, 99, 99 and 99.94.
    base_sample = {
        "event_time": PROBE_TIME,
        "application_name": " Mail ",
        "timeouts": 1,
    }
    samples = [
        base_sample | {"successful_transactions": count}
        for count in (300, 300, 300, 5000)
    ]
    samples.append(
        base_sample | {"application_group": "IDLE", "failed_transactions": 2}
    )
    health_df = applications.app_health_from_transactions(
        make_cleaned_df(spark, "app_transactions", samples), SETTINGS
    )
    assert values(
        health_df,
        "app_name",
        "app_category",
        "experience_score",
        "crash_rate",
        "error_rate",
    ) == [
        ("Mail", None, 99.2, 0.26, 0.0),
        ("Mail", "IDLE", 0.0, 0.0, 100.0),
    ]


def test_top_degraded_apps_is_limited_to_five_despite_ties(spark):
    scores = {"fine": 70, "f": 60, "e": 60, "d": 60, None: 60, "b": 49.94, "a": 49.95}
    rows = [
        {"app_name": name, "experience_score": score, "response_time_ms": 1}
        for name, score in scores.items()
    ]
    health_df = applications.app_health_from_sessions(
        make_cleaned_df(spark, "app_sessions", rows), SETTINGS
    )
    assert values(
        app_reports.top_degraded_apps(health_df, SETTINGS),
        "rank_no",
        "app_name",
        "severity",
    ) == [
        (1, "b", "CRITICAL"),
        (2, "a", "DEGRADED"),
        (3, None, "DEGRADED"),
        (4, "d", "DEGRADED"),
        (5, "e", "DEGRADED"),
    ]


def test_segment_performance_kpis_hourly_health_and_root_causes(spark):
    def make_flow(segment_id, loss_pct, latency_ms, event_time, anomaly_type=None):
        labels = {
            "anomaly_flag": anomaly_type is not None,
            "anomaly_type": anomaly_type,
        }
        return {
            "segment_id": segment_id,
            "packet_loss_pct": loss_pct,
            "latency_ms": latency_ms,
            "event_time": event_time,
            **labels,
        }

    rows = [
        make_flow("S", 1.0, 10, iso_timestamp_at(0), "CONGESTION"),
        make_flow(" S", 1.001, 10.1, iso_timestamp_at(3600), "NONE"),
    ]
    flows_df = make_cleaned_df(
        spark,
        "segment_flows",
        [
            *rows,
            make_flow(None, 3, 30, "unknown", "NORMAL"),
            make_flow("S", 9, 0, iso_timestamp_at(0)),
        ],
    )
    segments_df = network.segment_performance(flows_df, SETTINGS)
    assert values(
        segments_df, "segment_id", "packet_loss_rate", "avg_latency_ms", "health_status"
    ) == [
        (None, 3.0, 30.0, "CRITICAL"),
        ("S", 1.001, 10.1, "DEGRADED"),
    ]
    assert values(network_reports.network_kpis(segments_df, SETTINGS)) == [
        (1, 0, 1, 1, 2.001, 20.1, 98.0, 3)
    ]
    hourly_health = values(
        network.network_hourly(flows_df, SETTINGS), "snapshot_hour", "health_status"
    )
    assert hourly_health == [
        (timestamp_at(0), "HEALTHY"),
        (timestamp_at(3600), "DEGRADED"),
    ]
    root_causes = values(
        network.segment_root_causes(flows_df, SETTINGS),
        "root_cause",
        "confidence_score",
        "severity",
    )
    assert root_causes == [("CONGESTION", 68.0, "MEDIUM"), ("NORMAL", 84.0, "CRITICAL")]


def test_segment_loss_and_availability_include_extreme_outliers(spark):
    flows_df = make_cleaned_df(
        spark,
        "segment_flows",
        [{"packet_loss_pct": loss_pct, "latency_ms": 1} for loss_pct in (1e20, 2)],
    )
    assert values(
        network.segment_performance(flows_df, SETTINGS),
        "packet_loss_rate",
        "availability_rate",
    ) == [(5e19, -5e19)]


def test_ticket_issues_kpis_and_top_patterns(spark):
    def make_ticket(
        case_number, opened_date="2023-12-31 00:00:00", status="open", **fields
    ):
        return {
            "case_number": str(case_number),
            "opened_date": opened_date,
            "status": status,
            "is_recurring": "True",
            **fields,
        }

    resolved_fields = {
        "status": "RESOLVED",
        "closed_date": "2024-01-30 00:00:00",
        "mttr_minutes": "93",
        "root_cause": "z",
    }
    tickets = [
        make_ticket(1, priority=" p1 ", sla_breached="TRUE"),
        make_ticket(2, "2023-12-30 23:59:59", priority="P1"),
        make_ticket(3, **resolved_fields),
        make_ticket(4, status=None, root_cause="z"),
        *(make_ticket(cause, priority="P4", root_cause=cause) for cause in "dcba"),
    ]
    issues_df = issues.issues_from_tickets(
        make_cleaned_df(spark, "tickets", tickets), SETTINGS
    )
    assert values(
        issues_df.filter("issue_id = '1'"), "severity", "status", "source"
    ) == [("P1", "OPEN", "SERVICE_DESK")]
    assert values(issue_reports.issue_kpis(issues_df, SETTINGS)) == [
        (1, 0, 0, 4, 5, 1, 1.6, 14.3)
    ]
    top_patterns_df = issue_reports.top_issue_patterns(
        issues.issue_patterns(issues_df, SETTINGS), SETTINGS
    )
    assert values(top_patterns_df, "rank_no", "pattern", "occurrences") == [
        (1, "z", 2),
        (2, None, 1),
        (3, "a", 1),
        (4, "b", 1),
        (5, "c", 1),
    ]


def test_issues_from_events_requires_minor_severity_or_higher(spark):
    alarms = [
        {"alert_key": "warning", "severity": 2},
        {"alert_key": "minor", "severity": 3, "acknowledged": 1, "tally": 1},
        {"alert_key": None, "severity": 9, "alert_group": "NET_SECURITY", "tally": 2},
    ]
    events_df = make_cleaned_df(
        spark,
        "network_events",
        [alarm | {"event_time": iso_timestamp_at(0)} for alarm in alarms],
    )
    columns = (
        "issue_id",
        "severity",
        "category",
        "status",
        "is_recurring",
        "sla_breached",
    )
    assert values(issues.issues_from_events(events_df, SETTINGS), *columns) == [
        (None, "P1", "SECURITY", "OPEN", True, True),
        ("minor", "P3", "NETWORK", "IN_PROGRESS", False, False),
    ]


def test_versions_are_counted_per_product_and_compared_as_strings(spark):
    os_versions = [
        ("Desk", "14"),
        ("Desk", "17.4"),
        ("Desk", " XP"),
        ("Desk", None),
        ("Desk", None),
        ("Desk", None),
    ]
    rows = [
        {"device_id": "d", "os_name": name, "os_version": version}
        for name, version in [*os_versions, (None, "9")]
    ]
    sprawl_df = versions.os_version_sprawl(
        make_cleaned_df(spark, "endpoint_snapshots", rows), SETTINGS
    )
    assert values(sprawl_df, "version", "device_count", "update_urgency") == [
        (None, 3, "LOW"),
        ("14", 1, "LOW"),
        ("17.4", 1, "LOW"),
        ("9", 1, "HIGH"),
        ("XP", 1, "CRITICAL"),
    ]
    columns = (
        "rank_no",
        "software_name",
        "version_count",
        "latest_version",
        "pct_on_latest",
    )
    assert values(version_reports.worst_sprawl(sprawl_df, SETTINGS), *columns) == [
        (1, "Desk", 3, "17.4", 33.3),
        (2, None, 1, None, 0.0),
    ]


def test_sla_audit_detects_one_second_breach(spark, tmp_path):
    closures = [
        ("11:00:00", "True"),
        ("11:00:01", "junk"),
        ("09:00:00", "False"),
        (None, "True"),
    ]
    base_ticket = {
        "priority": "P1",
        "status": "OPEN",
        "opened_date": "2024-01-30 10:00:00",
    }
    tickets = [
        base_ticket
        | {
            "case_number": str(case_number),
            "closed_date": closed_time and f"2024-01-30 {closed_time}",
            "sla_breached": flag,
        }
        for case_number, (closed_time, flag) in enumerate(closures)
    ]
    archive = write_archive(
        tmp_path,
        tickets=[*tickets, base_ticket | {"case_number": "held", "status": "ON_HOLD"}],
    )
    assert values(insights.ticket_sla_audit(spark, archive)) == [
        (None, "P1", 4, 2, 2, 1, 1, 50.0)
    ]


def test_utilization_forecast_requires_three_dates_and_is_not_capped(spark, tmp_path):
    def make_sample(hostname, day, utilization):
        fields = {
            "host": {"hostname": hostname},
            "metric_family": "cpu",
            "metrics": {"utilization": utilization},
        }
        return {
            "event_time": iso_timestamp_at((day - 9) * SECONDS_PER_DAY - 1),
            **fields,
        }

    samples = [
        make_sample("A", 28, 50),
        make_sample("A", 29, 52),
        make_sample("A", 30, 54),
        make_sample("A", 27, None),
    ]
    archive = write_archive(
        tmp_path,
        device_metrics=[
            *samples,
            make_sample("B", 29, 1),
            make_sample("B", 30, 2),
            make_sample("B", 30, 3),
        ],
    )
    assert values(insights.utilization_forecast(spark, archive)) == [
        pytest.approx(("A", "cpu", 3, 2, 54, 114))
    ]


def test_top_talkers_half_percent_threshold_is_inclusive(spark, tmp_path):
    traffic = [
        ("big", 992),
        ("edge", 2),
        ("edge", 3),
        ("small", 3),
        ("small", -9),
        (None, 500),
    ]
    flows = [
        {
            "src_ip": src_ip,
            "bytes_out": bytes_out,
            "packet_loss_pct": 0,
            "latency_ms": 1,
        }
        for src_ip, bytes_out in traffic
    ]
    top_talkers_df = insights.top_talkers(
        spark, write_archive(tmp_path, segment_flows=flows)
    )
    assert values(top_talkers_df) == [(None, "big", 992, 1000), (None, "edge", 5, 1000)]


def test_merge_inserts_unmatched_ids_and_upload_report_counts_row_outcomes(
    spark, tmp_path
):
    upload_fields = {"first_name": "Ada", "salary": Decimal(1), "batch_reference": "U"}
    uploads = [
        make_request("BATCH", "new", **upload_fields),
        make_request("BATCH", "new", **upload_fields),
        make_request("BATCH", "known"),
    ]
    updates = [
        make_request("UPDATE", "known", **TRANSFERRED_PERSON),
        make_request("UPDATE", "unknown", **TRANSFERRED_PERSON),
    ]
    archive = write_archive(
        tmp_path,
        employees=[make_employee("known")],
        employee_requests=uploads + updates,
    )
    merged_rows = values(
        workforce.merge_employees(spark, archive),
        "employee_id",
        "department",
        "location",
        "last_request",
    )
    assert merged_rows == [("known", "D1", "South", 4), ("unknown", "D2", "South", 5)]
    assert values(workforce.batch_upload_report(spark, archive)) == [
        (None, 1, 0, 0, 1),
        ("U", 2, 1, 1, 0),
    ]
