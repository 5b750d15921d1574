"""Streaming tests for late data, duplicate delivery and restarts. All feed and employee data is synthetic."""

from dataclasses import replace
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from opsgauge.plans.families import ENDPOINT
from opsgauge.plans.refresh import Refresh
from opsgauge.session import shared_folder
from opsgauge.sources.tables import Table
from opsgauge.sources.warehouse import BRONZE, GOLD, SILVER
from opsgauge.streaming.alarm_bursts import BURSTS_TABLE, keep_alarm_bursts
from opsgauge.streaming.app_health import HOURLY_TABLE, keep_app_health_hourly
from opsgauge.streaming.employee_requests import start_employee_request_stream
from opsgauge.streaming.endpoint_state import STATE_TABLE, keep_endpoint_state
from opsgauge.streaming.feed_lines import (
    QUARANTINE,
    land_feed_lines,
    landed_line_counts,
)
from opsgauge.streaming.runner import FileStream
from opsgauge.streaming.segment_loss import ALERTS_TABLE, keep_segment_loss_alerts
from opsgauge.workforce.reports import (
    DEPARTMENTS,
    SUMMARY_DOCUMENT,
    flatten_summary_entries,
)
from tests.builders import (
    SETTINGS,
    make_dns_line,
    iso_timestamp_at,
    timestamp_at,
    table,
    write_table,
)
from tests.support import values

MINUTE, DAY = 60, 86_400


@pytest.fixture
def stream(tmp_path, warehouse):
    return FileStream(str(tmp_path / "inbox"), warehouse, SETTINGS)


@pytest.fixture
def deliver(stream, monkeypatch):
    """Write a file to the inbox and run a job. With ``stop_after``, fail after committing that table, then restart."""
    file_numbers = count()
    original_commit = Table._commit

    def write_and_run(job, table_name, rows, stop_after=None):
        def commit_then_fail(self, *args):
            original_commit(self, *args)
            if self.path.endswith(f"/{stop_after}"):
                raise OSError("the job died")

        write_table(
            Path(stream.inbox) / f"{next(file_numbers)}.parquet", table_name, rows
        )
        if stop_after:
            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException, match="the job died"
            ):
                patched.setattr(Table, "_commit", commit_then_fail)
                job(stream).awaitTermination()
        job(stream).awaitTermination()

    return write_and_run


def test_feed_lines_are_ingested_exactly_once_and_load_into_silver(deliver, warehouse):
    lines = [
        ("dns_queries", make_dns_line()),
        ("dns_queries", make_dns_line()),
        ("dns_queries", "{}"),
        ("ip_flows", " \t"),
        ("ip_flows", '{"cut":'),
        ("infra_alerts", '{"alert_id": "a", "metric_value": "n/a"}'),
        ("../new", "{}"),
        ("../new", "[]"),
    ]
    deliver(
        land_feed_lines,
        "feed_lines",
        [{"feed": feed, "line": line} for feed, line in lines],
        stop_after="dns_queries",
    )
    assert values(
        landed_line_counts(warehouse), "feed", "outcome", "line_count", "last_record"
    ) == [
        ("../new", "MALFORMED", 1, 8),
        ("../new", "PARSED", 1, 7),
        ("dns_queries", "MALFORMED", 1, 3),
        ("dns_queries", "PARSED", 2, 2),
        ("infra_alerts", "PARSED", 1, 6),
        ("ip_flows", "BLANK", 1, 4),
        ("ip_flows", "MALFORMED", 1, 5),
    ]
    assert values(warehouse.read(BRONZE, QUARANTINE), "line") == [
        " \t",
        "[]",
        '{"cut":',
        "{}",
    ]
    Refresh(ENDPOINT, warehouse, SETTINGS, ["infra_alerts"]).clean()
    assert values(warehouse.read(SILVER, "infra_alerts"), "alert_id") == ["a"]


@pytest.mark.parametrize("stop_after", ["session_reports", HOURLY_TABLE])
def test_app_health_deduplicates_only_identical_reports(deliver, warehouse, stop_after):
    report = {
        "session_id": "s",
        "event_time": iso_timestamp_at(5),
        "experience_score": 40,
        "response_time_ms": 9,
    }
    deliver(keep_app_health_hourly, "app_sessions", [report, report])
    second_batch = [
        report | {"record_no": 77},
        report | {"experience_score": 80},
        report | {"event_time": "unknown"},
    ]
    deliver(keep_app_health_hourly, "app_sessions", second_batch, stop_after)
    hourly_df = warehouse.read(GOLD, HOURLY_TABLE)
    assert values(hourly_df, "report_count", "experience_score", "health_status") == [
        (2, 60.0, "DEGRADED")
    ]


def test_late_sample_retracts_alerts_in_affected_windows(deliver, warehouse):
    def make_sample_batch(minutes, loss_pct):
        return [
            {
                "segment_id": "S",
                "event_time": iso_timestamp_at(minutes * MINUTE),
                "packet_loss_pct": loss_pct,
                "latency_ms": 1,
            }
        ]

    deliver(keep_segment_loss_alerts, "segment_flows", make_sample_batch(0, 2))
    assert warehouse.read(GOLD, ALERTS_TABLE).count() == 4
    deliver(
        keep_segment_loss_alerts,
        "segment_flows",
        make_sample_batch(-15, 0),
        stop_after="segment_loss_sums",
    )
    assert values(
        warehouse.read(GOLD, ALERTS_TABLE), "window_start", "total_flows"
    ) == [(timestamp_at(0), 1)]


def test_out_of_order_snapshot_does_not_overwrite_latest_state(deliver, warehouse):
    def make_snapshot(seconds, state):
        return {
            "device_id": "d",
            "event_time": iso_timestamp_at(seconds),
            "compliance_state": state,
        }

    deliver(
        keep_endpoint_state,
        "endpoint_snapshots",
        [make_snapshot(50, None), {"device_id": "untimed"}],
    )
    deliver(
        keep_endpoint_state,
        "endpoint_snapshots",
        [make_snapshot(10, " compliant")],
        stop_after=STATE_TABLE,
    )
    deliver(keep_endpoint_state, "endpoint_snapshots", [make_snapshot(20, "UNKNOWN")])
    columns = (
        "device_id",
        "first_seen",
        "last_seen",
        "compliance_state",
        "last_compliant_at",
        "snapshot_count",
    )
    assert values(warehouse.read(GOLD, STATE_TABLE), *columns) == [
        ("d", timestamp_at(10), timestamp_at(50), None, timestamp_at(10), 3),
        ("untimed", None, None, None, None, 1),
    ]
    assert warehouse.table(GOLD, STATE_TABLE).read().count() == 2 + 1 + 1


def test_stream_applies_field_mapping_and_cleans_up_temp_files(
    spark, stream, warehouse
):
    Path(stream.inbox).mkdir()
    (Path(stream.inbox) / "snapshots.jsonl").write_text(
        '{"ID": "d", "os_version": "14"}'
    )
    temp_paths_before = set(Path(shared_folder(spark)).iterdir())
    raw_stream = replace(
        stream, raw_files=True, file_keys={"endpoint_snapshots": {"device_id": "ID"}}
    )
    keep_endpoint_state(raw_stream).awaitTermination()
    assert values(warehouse.read(GOLD, STATE_TABLE), "device_id", "os_version") == [
        ("d", "14")
    ]
    assert set(Path(shared_folder(spark)).iterdir()) == temp_paths_before


def test_late_event_merges_bursts_spanning_multiple_days(deliver, warehouse):
    def make_events(*offsets):
        return [
            {
                "node": "rtr",
                "event_time": iso_timestamp_at(t),
                "severity": 3,
                "alert_key": str(t // DAY),
            }
            for t in offsets
        ]

    def read_bursts():
        return values(
            warehouse.read(GOLD, BURSTS_TABLE),
            "burst_start",
            "burst_end",
            "event_count",
            "alarm_count",
        )

    gap, end = 30 * MINUTE, 4 * DAY
    deliver(
        keep_alarm_bursts,
        "network_events",
        make_events(-gap - 1, *range(0, end + 1, gap), end + 2 * gap),
    )
    assert len(read_bursts()) == 3
    deliver(
        keep_alarm_bursts,
        "network_events",
        make_events(end + gap),
        stop_after="alarm_cells",
    )
    assert read_bursts() == [
        (timestamp_at(-gap - 1), timestamp_at(-gap - 1), 1, 1),
        (timestamp_at(0), timestamp_at(end + 2 * gap), 195, 5),
    ]

    files_before = set(warehouse.read(GOLD, BURSTS_TABLE).inputFiles())
    deliver(keep_alarm_bursts, "network_events", make_events(-900 * DAY))
    assert len(read_bursts()) == 3 and files_before < set(
        warehouse.read(GOLD, BURSTS_TABLE).inputFiles()
    )


def test_employee_requests_apply_incrementally_and_refresh_reports(
    spark, deliver, warehouse
):
    def start_job(stream):
        return start_employee_request_stream(
            stream, table(spark, "employees", []), table(spark, "departments", [])
        )

    upload = {
        "request_type": "BATCH",
        "employee_id": "e",
        "first_name": "Ada",
        "department": "D1",
    }
    upload["salary"] = Decimal(1)
    transfer = {
        "request_type": "TRANSFER",
        "employee_id": "e",
        "from_dept": "D1",
        "to_dept": "D2",
    }
    deliver(start_job, "employee_requests", [upload])
    deliver(start_job, "employee_requests", [upload, transfer], stop_after="employees")
    assert values(warehouse.read(SILVER, "request_outcomes"), "outcome") == [
        "INSERTED",
        "TRANSFERRED",
    ]
    assert values(warehouse.read(GOLD, DEPARTMENTS), "department", "headcount") == [
        ("D2", 1)
    ]
    summary_df = flatten_summary_entries(warehouse.read(GOLD, SUMMARY_DOCUMENT))
    entries = values(summary_df, "section", "label", "requests_seen", "last_request")
    assert entries == [
        ("band", "BAND_1_ENTRY", 2, 2),
        ("department", "D2", 2, 2),
        ("location", None, 2, 2),
    ]
