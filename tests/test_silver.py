"""Test each silver cleaning rule with values below, at and above its thresholds."""

import math
from datetime import timedelta

from tests.builders import TODAY, make_cleaned_df, iso_timestamp_at
from tests.support import collect_column, collect_single_row


def test_sessions_require_score_in_range_and_positive_response_time(spark):
    rows = [
        {"experience_score": score, "response_time_ms": 1}
        for score in (-1, 0, 50, 70, 100, 101, None, math.nan)
    ]
    rows += [
        {"experience_score": 80, "response_time_ms": response_ms}
        for response_ms in (0, None)
    ]
    assert (
        collect_column(make_cleaned_df(spark, "app_sessions", rows), "health_status")
        == ["CRITICAL", "DEGRADED"] + ["HEALTHY"] * 2
    )


def test_trimming_removes_spaces_only(spark):
    record = {
        "experience_score": 1,
        "response_time_ms": 1,
        "app_name": " \tMail\xa0 ",
        "user_email": " ÉVA@X.example",
    }
    row = collect_single_row(make_cleaned_df(spark, "app_sessions", [record]))
    assert (row["app_name"], row["user_email"], row["has_error"]) == (
        "\tMail\xa0",
        "éva@x.example",
        None,
    )


def test_packet_loss_is_rounded_before_classification(spark):
    loss_pcts = (1.0, 1.0004, 1.0005, 2.0, 2.001, None, math.nan, math.inf)
    flows_df = make_cleaned_df(
        spark,
        "segment_flows",
        [{"packet_loss_pct": loss, "latency_ms": 0.04} for loss in loss_pcts],
    )
    assert collect_column(flows_df, "health_status") == [
        "HEALTHY",
        "HEALTHY",
        "DEGRADED",
        "DEGRADED",
        "CRITICAL",
    ]
    assert set(collect_column(flows_df, "latency_ms")) == {0.0}


def test_only_anomalous_flows_have_a_root_cause(spark):
    labels = (
        (True, "CONGESTION"),
        (True, ""),
        (False, "CONGESTION"),
        (None, "CONGESTION"),
    )
    rows = [
        {"packet_loss_pct": 1, "latency_ms": 1, "anomaly_flag": f, "anomaly_type": t}
        for f, t in labels
    ]
    assert collect_column(
        make_cleaned_df(spark, "segment_flows", rows), "root_cause"
    ) == ["CONGESTION", None, "NONE", "NONE"]


def test_check_in_risk_and_version_support(spark):
    check_ins = [
        f"{TODAY - timedelta(days=age_days)}T23:59:59Z" for age_days in (7, 8, 30, 31)
    ] + ["never"]
    versions = (" XP ", "xp", "14", "10", None)
    rows = [
        {"device_id": "d", "last_check_in": c, "os_version": v}
        for c, v in zip(check_ins, versions, strict=True)
    ]
    snapshots_df = make_cleaned_df(
        spark, "endpoint_snapshots", [*rows, {"os_version": "no device"}]
    )
    assert collect_column(snapshots_df, "checkin_risk") == [
        "LOW",
        "MEDIUM",
        "MEDIUM",
        "HIGH",
        "LOW",
    ]
    assert collect_column(snapshots_df, "is_os_supported") == [
        False,
        True,
        True,
        True,
        None,
    ]
    assert collect_column(snapshots_df, "is_os_latest") == [
        False,
        False,
        True,
        False,
        None,
    ]


def test_suspicious_keywords_match_as_case_sensitive_substrings(spark):
    lookups = (
        ("sync2.example", 50),
        ("MALWARE.example", 200),
        ("my-botnet.example", 201),
        ("shop.example", None),
    )
    rows = [
        {"dns_server": "s", "query_domain": domain, "response_ms": response_ms}
        for domain, response_ms in lookups
    ]
    queries_df = make_cleaned_df(spark, "dns_queries", rows)
    assert collect_column(queries_df, "is_suspicious") == [True, False, True, False]
    assert collect_column(queries_df, "server_health") == [
        "HEALTHY",
        "SLOW",
        "DEGRADED",
        "HEALTHY",
    ]


def test_ticket_codes_are_normalised_before_use(spark):
    codes = ((" p1", "in_progress "), ("P3", "ON_HOLD"), ("", ""))
    tickets_df = make_cleaned_df(
        spark,
        "tickets",
        [{"case_number": "c", "priority": p, "status": s} for p, s in codes],
    )
    assert collect_column(tickets_df, "sla_threshold_minutes") == [60, 480, 1440]
    assert collect_column(tickets_df, "is_open") == [True, False, None]


def test_alert_threshold_pct_requires_positive_threshold(spark):
    readings = ((5, 0), (5, None), (None, 8), (28.7, 200), (-28.7, 200), (1e20, 1))
    rows = [
        {"alert_id": "a", "metric_value": value, "threshold_value": threshold}
        for value, threshold in readings
    ]
    alerts_df = make_cleaned_df(spark, "infra_alerts", rows)
    assert collect_column(alerts_df, "threshold_pct") == [0, 0, None, 14.4, -14.4, 1e22]
    assert collect_column(alerts_df, "is_above_threshold") == [
        True,
        None,
        None,
        False,
        False,
        True,
    ]


def test_alarms_fall_back_to_nested_host_fields(spark):
    host = {"hostname": "RTR-1", "location": {"site": {"name": "North"}}}
    rows = [
        {"event_time": "junk", "severity": 6, "host": host},
        {"event_time": iso_timestamp_at(0), "severity": 1, "node": "rtr-2"},
    ]
    alarms_df = make_cleaned_df(
        spark,
        "network_events",
        [*rows, {"severity": 5}, {"event_time": iso_timestamp_at(0)}],
    )
    assert collect_column(alarms_df, "node") == ["RTR-1", "rtr-2"]
    assert collect_column(alarms_df, "location") == ["North", None]
    assert collect_column(alarms_df, "severity_label") == ["CRITICAL", "INFORMATIONAL"]


def test_utilization_falls_back_to_cpu_only(spark):
    metrics = (
        {"utilization": 90},
        {"cpu_utilization_last_min": 80},
        {"memory_utilization_last_min": 99},
        None,
    )
    metrics_df = make_cleaned_df(
        spark,
        "device_metrics",
        [{"event_time": iso_timestamp_at(0), "metrics": m} for m in metrics],
    )
    assert collect_column(metrics_df, "health_status") == [
        "CRITICAL",
        "DEGRADED",
        "HEALTHY",
        "HEALTHY",
    ]


def test_flow_integer_overflow_yields_null(spark):
    row = collect_single_row(
        make_cleaned_df(
            spark,
            "ip_flows",
            [{"event.created": 0, "source.port": 2**31, "network.bytes": 10**6}, {}],
        )
    )
    assert (row["src_port"], row["is_large_flow"], row["is_public"]) == (
        None,
        False,
        None,
    )


def test_transaction_scores(spark):
    columns = (
        "successful_transactions",
        "failed_transactions",
        "timeouts",
        "total_response_time",
    )
    counters = (
        (100, 25, 5, 150_000),
        (0, 0, 9, 70),
        (10, 0, 1, None),
        (1, 9, 9, 0),
        (None, None, None, None),
    )
    rows = [
        {
            "application_name": "a",
            "event_time": "",
            **dict(zip(columns, c, strict=True)),
        }
        for c in counters
    ]
    scored_df = make_cleaned_df(spark, "app_transactions", rows)
    assert collect_column(scored_df, "avg_response_time_ms") == [1500, 0, None, 0, 0]
    assert collect_column(scored_df, "experience_score") == [30, 100, 70, 0, 100]
    assert collect_column(scored_df, "health_status") == [
        "CRITICAL",
        "HEALTHY",
        "HEALTHY",
        "CRITICAL",
        "HEALTHY",
    ]


def test_congestion_is_flagged_only_above_threshold(spark):
    rows = [
        {"device_alias": "p", "peak_bytes_out": peak, "octets_in": 1}
        for peak in (5_000_000, 5_000_001, None)
    ]
    throughput_df = make_cleaned_df(spark, "interface_throughput", rows)
    assert collect_column(throughput_df, "is_congested") == [False, True, None]
    assert collect_column(throughput_df, "total_bytes") == [None] * 3


def test_inventory_is_scored_by_admin_status_then_age(spark):
    cases = (("UP", 90), (" up", 91), ("UP", 181), ("DOWN", 0), (None, 0), (None, 181))
    rows = [
        {
            "device_name": "d",
            "admin_status": status,
            "last_update": f"{TODAY - timedelta(days=age_days):%Y%m%d}",
        }
        for status, age_days in cases
    ]
    inventory_df = make_cleaned_df(spark, "network_inventory", rows)
    assert collect_column(inventory_df, "health_score") == [95, 75, 60, 10, 95, 60]
    assert set(collect_column(inventory_df, "is_operational")) == {False}
