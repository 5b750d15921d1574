"""Test insight queries on skewed data and against exact results. All log lines here are synthetic."""

import json
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC

import pytest
from pyspark.sql import functions as F

from opsgauge.insights import loss_model, queries, sql
from opsgauge.insights.experience import active_users_rolling
from opsgauge.insights.ticket_patterns import issue_text_clusters
from opsgauge.plans.layers import ArchiveLayers
from tests.builders import (
    make_cleaned_df,
    make_dns_line,
    iso_timestamp_at,
    timestamp_at,
    write_archive,
)
from tests.support import assert_matches_sql, run_sql, values

SECONDS_PER_HOUR = 3600


def session(seconds, score=80, **fields):
    return {
        "event_time": iso_timestamp_at(seconds),
        "experience_score": score,
        "response_time_ms": 1,
        **fields,
    }


def make_flow_line(seconds, source, **fields):
    created_ms = int(timestamp_at(seconds).replace(tzinfo=UTC).timestamp() * 1000)
    record = {
        "event.created": created_ms,
        "source.ip": source,
        "flow.locality": "public",
        **fields,
    }
    return {"feed": "ip_flows", "line": json.dumps(record)}


@pytest.fixture(scope="module")
def crowded_archive(spark, tmp_path_factory):
    """Build an archive skewed to one device and one client, with grid-aligned times for ties and boundary cases."""
    rng = random.Random(2)

    def random_device():
        return rng.choice(["hot"] * 5 + [" HOT ", "cold", None])

    def random_grid_time():
        return (
            iso_timestamp_at(
                rng.randrange(12) * 6 * SECONDS_PER_HOUR
                + rng.choice([0, 0, 1e-6, -1e-6, 7])
            )
            if rng.random() < 0.95
            else ""
        )

    def random_boundary_seconds():
        return rng.randrange(30) * 150 + rng.choice([-1, 0, 0, 1])

    def random_dns_lookup(num_domains):
        # A few domains are queried repeatedly, while many appear only once or twice.
        timestamp = f"{timestamp_at(random_boundary_seconds()):%b %d %H:%M:%S}"
        domain = f"c2-{rng.randrange(num_domains)}.example"
        return {
            "feed": "dns_queries",
            "line": make_dns_line(
                timestamp, rng.choice(["hot", "hot", "cold"]), domain
            ),
        }

    def random_flow():
        extra_fields = {
            "destination.ip": rng.choice([None, *"abcdefghijkl"]),
            "network.bytes": rng.choice([None, 1, 1000]),
        }
        return make_flow_line(
            random_boundary_seconds(), random_device(), **extra_fields
        )

    def random_state():
        return {
            "os_version": rng.choice(["1", "1", "1 ", None]),
            "compliance_state": rng.choice(["ok", "OK", None]),
        }

    def random_alarm():
        return {"severity": 3, "node": random_device()}

    def random_metrics():
        return {
            "host": {"hostname": random_device()},
            "metrics": {"utilization": rng.choice([None, *range(60, 100)])},
        }

    return write_archive(
        tmp_path_factory.mktemp("crowded"),
        app_sessions=[
            session(0, rng.randrange(100), device_id=random_device())
            | {"event_time": random_grid_time()}
            for _ in range(300)
        ],
        endpoint_snapshots=[
            {
                "device_id": random_device(),
                "event_time": random_grid_time(),
                **random_state(),
            }
            for _ in range(120)
        ],
        device_metrics=[
            {"event_time": random_grid_time(), **random_metrics()} for _ in range(200)
        ],
        network_events=[
            {"alert_key": str(n), "event_time": random_grid_time(), **random_alarm()}
            for n in range(150)
        ],
        feed_lines=[
            random_dns_lookup(num_domains) for num_domains in [9] * 60 + [200] * 500
        ]
        + [random_flow() for _ in range(200)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "sessions_by_device_state",
        "endpoint_compliance_history",
        "alarm_utilization_context",
        "suspicious_dns_followup_flows",
    ],
)
def test_temporal_joins_match_brute_force_sql(
    spark, crowded_archive, many_slices, configure, name
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    assert_matches_sql(
        getattr(queries, name)(spark, crowded_archive),
        getattr(sql, name.upper()),
        crowded_archive,
    )


def test_active_user_estimates_are_close_to_exact_counts(spark, sample_archive):
    exact = {
        row[:2]: row[2:] for row in run_sql(sql.EXACT_ACTIVE_USERS, sample_archive)[1]
    }
    estimated = {
        row[:2]: row[2:]
        for row in queries.active_users_rolling(spark, sample_archive).collect()
    }
    assert estimated.keys() == exact.keys()
    for group_key, (session_count, *user_counts) in exact.items():
        assert estimated[group_key][0] == session_count
        assert estimated[group_key][1:] == pytest.approx(user_counts, rel=0.05, abs=2)


def test_active_user_estimates_stay_within_five_percent_at_high_cardinality(spark):
    sessions_df = spark.range(600_000).selectExpr(
        "'app' AS app_name",
        "string(id % 200000 + id DIV 200000 * 100000) AS user_email",
        "timestamp_seconds(id DIV 200000 * 5 * 86400) AS event_timestamp",
    )
    latest_row = values(active_users_rolling(sessions_df))[-1]
    assert latest_row[3:] == pytest.approx((200_000, 300_000, 400_000), rel=0.05)


def test_dns_percentiles_stay_within_rank_error(spark, sample_archive):
    exact = {
        row[:4]: row[4]
        for row in run_sql(sql.SORTED_DNS_RESPONSE_TIMES, sample_archive)[1]
    }
    estimated = {
        row[:4]: row[4:]
        for row in queries.dns_latency_percentiles(spark, sample_archive).collect()
    }
    assert estimated.keys() == exact.keys()
    for group_key, latencies in exact.items():
        *percentiles, max_latency = estimated[group_key]
        tolerance = 1 + len(latencies) / 1000
        assert max_latency == latencies[-1]
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            min_rank = bisect_left(latencies, value) + 1
            max_rank = bisect_right(latencies, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= math.ceil(quantile * len(latencies))
                <= max_rank + tolerance
            )


def test_cause_model_is_accurate_on_holdout_week(spark, sample_archive):
    scored = queries.packet_loss_cause_model(spark, sample_archive).collect()
    labelled = [row for row in scored if row.root_cause in loss_model.KNOWN_CAUSES]
    assert len(scored) > len(labelled) >= 200
    assert (
        sum(row.predicted_cause == row.root_cause for row in labelled) / len(labelled)
        >= 0.85
    )
    assert all(
        row.predicted_cause in loss_model.KNOWN_CAUSES and 0 < row.confidence <= 1
        for row in scored
    )


def test_holdout_labels_do_not_leak_into_cause_model(spark, tiny_archive):
    flows_df = ArchiveLayers(spark, tiny_archive).silver("segment_flows")
    cutoff = timestamp_at(0).replace(tzinfo=UTC)
    corrupted_label = F.when(
        F.col("event_timestamp") >= cutoff, "CONGESTION"
    ).otherwise(F.col("root_cause"))
    baseline_predictions, relabelled_predictions = (
        values(
            loss_model.packet_loss_cause_model(df, cutoff),
            "event_timestamp",
            "predicted_cause",
        )
        for df in (flows_df, flows_df.withColumn("root_cause", corrupted_label))
    )
    assert baseline_predictions == relabelled_predictions


def test_cause_model_handles_zero_or_one_training_example(spark):
    anomaly = {
        "packet_loss_pct": 3,
        "latency_ms": 9,
        "anomaly_flag": True,
        "anomaly_type": "MTU_MISMATCH",
    }
    flows_df = make_cleaned_df(
        spark,
        "segment_flows",
        [
            anomaly | {"event_time": iso_timestamp_at(t), "bytes_in": t * 10**15}
            for t in (0, 9)
        ],
    )

    def predict(cutoff_seconds):
        scored_df = loss_model.packet_loss_cause_model(
            flows_df, timestamp_at(cutoff_seconds).replace(tzinfo=UTC)
        )
        return values(scored_df, "predicted_cause", "confidence")

    assert predict(5) == [("MTU_MISMATCH", 1.0)]
    assert predict(0) == [(None, None)] * 2


def test_text_clusters_recover_root_causes_without_labels(spark, sample_archive):
    clusters = defaultdict(list)
    for row in queries.issue_text_clusters(spark, sample_archive).collect():
        clusters[row.pattern_no].append(row)
    cause_counts = [
        Counter(row.root_cause for row in rows if row.root_cause)
        for rows in clusters.values()
    ]
    assert (
        sum(max(c.values(), default=0) for c in cause_counts)
        / sum(c.total() for c in cause_counts)
        >= 0.85
    )
    assert clusters.keys() <= set(range(32))
    for rows in clusters.values():
        ((size, terms),) = {(row.pattern_size, row.pattern_terms) for row in rows}
        assert (
            size == len(rows)
            and 1 <= len(terms.split()) <= 5
            and terms == terms.lower()
        )


def test_equivalent_texts_share_a_cluster_even_when_empty(spark):
    subjects = ("Disk FULL", "disk full", None, "!!", "Mail stuck", "mail stuck")
    tickets_df = make_cleaned_df(
        spark,
        "tickets",
        [{"case_number": str(n), "subject": text} for n, text in enumerate(subjects)],
    )
    clustered_rows = values(
        issue_text_clusters(tickets_df), "case_number", "pattern_size", "pattern_terms"
    )
    assert [row[1:] for row in clustered_rows] == [(2, "disk full")] * 2 + [
        (2, "")
    ] * 2 + [(2, "mail stuck")] * 2


def test_injected_outage_is_attributed_to_segment_loss_over_background_alarms(
    spark, tmp_path
):
    loss_hour, unexplained_hour = 10, 20
    dimensions = {"app_name": "Mail", "network_segment": "S1", "location": "North"}
    hours = range(40)
    archive = write_archive(
        tmp_path,
        app_sessions=[
            session(
                hour * SECONDS_PER_HOUR,
                (40 if hour in (loss_hour, unexplained_hour) else 90) + n,
                **dimensions,
            )
            for hour in hours
            for n in range(5)
        ],
        segment_flows=[
            {
                "event_time": iso_timestamp_at(hour * SECONDS_PER_HOUR),
                "segment_id": "S1",
                "latency_ms": 1,
                "packet_loss_pct": loss,
            }
            for hour, loss in (dict.fromkeys(hours, 0) | {loss_hour: 4}).items()
        ],
        network_events=[
            {
                "event_time": iso_timestamp_at(hour * SECONDS_PER_HOUR),
                "severity": 5,
                "event_action": "update",
                "location": "North",
            }
            for hour in hours
            if hour != unexplained_hour
        ],
    )
    assert values(
        queries.incident_cause_ranking(spark, archive), "hour_start", "rank_no", "cause"
    ) == [
        (timestamp_at(loss_hour * SECONDS_PER_HOUR), 1, "SEGMENT_LOSS"),
        (timestamp_at(loss_hour * SECONDS_PER_HOUR), 2, "UNEXPLAINED"),
        (timestamp_at(loss_hour * SECONDS_PER_HOUR), 3, "NETWORK_ALARM"),
        (timestamp_at(unexplained_hour * SECONDS_PER_HOUR), 1, "UNEXPLAINED"),
    ]


def test_dns_alert_and_device_change_causes_are_detected_in_dirty_data(spark, tmp_path):
    dns_hour, alert_hour, change_hour = 5, 12, 39
    dimensions = {
        "app_name": "Mail",
        "network_segment": "S1",
        "location": " North ",
        "device_id": "d",
    }
    sessions = [
        session(
            hour * SECONDS_PER_HOUR,
            (40 if hour in (dns_hour, alert_hour, change_hour) else 90) + n,
            **dimensions,
        )
        for hour in range(40)
        for n in range(5)
    ]
    dirty_sessions = [
        session(0),
        session(0, None, **dimensions),
        session(0, **dimensions) | {"event_time": "unknown"},
    ]
    slow_lookup = {
        "feed": "dns_queries",
        "line": make_dns_line(f"Jan 10 {dns_hour:02d}:10:00", "client", ms="900"),
    }
    alert = {
        "alert_id": "a",
        "timestamp": iso_timestamp_at(alert_hour * SECONDS_PER_HOUR),
        "severity": "high",
        "location": "North",
    }
    flow = {
        "segment_id": "S1",
        "src_ip": "client",
        "latency_ms": 1,
        "packet_loss_pct": 9,
    }
    archive = write_archive(
        tmp_path,
        app_sessions=sessions + dirty_sessions,
        segment_flows=[flow, flow, {}],
        feed_lines=[
            slow_lookup,
            slow_lookup,
            {"feed": "infra_alerts", "line": json.dumps(alert)},
        ],
        endpoint_snapshots=[
            {
                "device_id": "d",
                "event_time": iso_timestamp_at(hour * SECONDS_PER_HOUR),
                "os_version": version,
            }
            for hour, version in (
                (0, "1"),
                (2, "1 "),
                (change_hour, "2"),
                (change_hour, "2"),
            )
        ],
    )
    causes_df = queries.incident_cause_ranking(spark, archive).filter(
        "rank_no = 1 OR cause <> 'UNEXPLAINED'"
    )
    assert values(causes_df, "hour_start", "cause", "exposed_sessions") == [
        (timestamp_at(dns_hour * SECONDS_PER_HOUR), "DNS", 5),
        (timestamp_at(alert_hour * SECONDS_PER_HOUR), "INFRA_ALERT", 5),
        (timestamp_at(change_hour * SECONDS_PER_HOUR), "DEVICE_CHANGE", 5),
    ]


def test_competing_causes_are_ranked_by_score_impact(spark, tmp_path):
    # In hour 3, packet loss costs 40 points and an alarm costs 20. Each independently affects half of the sessions.
    def make_traced_session(hour, has_loss, has_alarm):
        score = 90 - (40 * has_loss + 20 * has_alarm) * (hour == 3)
        return session(
            hour * SECONDS_PER_HOUR,
            score,
            app_name="Mail",
            network_segment=f"S{has_loss}",
            gateway_ip=f"G{has_alarm}",
        )

    alarm = {
        "event_time": iso_timestamp_at(3 * SECONDS_PER_HOUR),
        "severity": 5,
        "event_action": "insert",
        "node_alias": "G1",
    }
    archive = write_archive(
        tmp_path,
        traced_sessions=[
            make_traced_session(hour, n % 2, n // 2 % 2)
            for hour in range(20)
            for n in range(8)
        ],
        segment_flows=[
            {
                "event_time": iso_timestamp_at(3 * SECONDS_PER_HOUR),
                "segment_id": "S1",
                "latency_ms": 1,
                "packet_loss_pct": 4,
            }
        ],
        network_events=[alarm | {"event_id": "DOWN"}],
    )
    ranking_df = queries.traced_incident_causes(spark, archive)
    assert values(
        ranking_df, "rank_no", "cause", "suspect", "usual_cost", "explained_points"
    ) == [
        (1, "SEGMENT_LOSS", "S1: 4.0% loss", 40.0, 19.0),
        (2, "NETWORK_ALARM", "G1: DOWN", 20.0, 9.5),
        (3, "UNEXPLAINED", None, None, 0.0),
    ]


def test_followup_flows_handle_high_cardinality_client_in_one_time_bucket(
    spark, tmp_path
):
    def get_lookup_times(domain_index):
        return domain_index % 50, 305 + domain_index // 50

    def format_syslog_time(seconds):
        return f"Jan 10 00:{seconds // 60:02d}:{seconds % 60:02d}"

    lookups = [
        make_dns_line(format_syslog_time(t), "c", f"malware{n}.example")
        for n in range(1500)
        for t in get_lookup_times(n)
    ]
    flows = [
        make_flow_line(t, "c", **{"destination.ip": f"d{n}"})
        for n in range(1500)
        for t in (n % 50, 600 + n % 31)
    ]
    archive = write_archive(
        tmp_path,
        feed_lines=[{"feed": "dns_queries", "line": line} for line in lookups] + flows,
    )
    destination_counts = dict(
        values(
            queries.suspicious_dns_followup_flows(spark, archive),
            "query_domain",
            "destination_count",
        )
    )
    assert destination_counts == {
        f"malware{n}.example": sum(
            d % 50 >= get_lookup_times(n)[0] or 300 + d % 31 <= get_lookup_times(n)[1]
            for d in range(1500)
        )
        for n in range(1500)
    }
