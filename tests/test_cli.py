import json
from pathlib import Path

import pytest

from opsgauge.cli import main
from opsgauge.plans.backfill import replay_feeds
from opsgauge.sources.feeds import ENDPOINT_SNAPSHOTS, SEGMENT_FLOWS
from opsgauge.sources.warehouse import GOLD, Warehouse
from opsgauge.streaming.sql import STREAM_ENDPOINT_STATE, STREAM_SEGMENT_LOSS_ALERTS
from tests.support import assert_matches_sql, collect_single_row, values


def run(*args):
    return main(["--as-of", "2024-01-30T23:59:59", *map(str, args)])


def test_end_to_end_from_archive_to_dashboard(spark, tiny_archive, tmp_path, capsys):
    warehouse = Warehouse(spark, str(tmp_path / "network"))
    raw_args = ("--raw", tmp_path / "raw")
    warehouse_args = ("--warehouse", warehouse.root)
    assert run("check", *warehouse_args, "--prefix", "unfilled_") == 1
    assert run("query", "app_kpis", "--root", tmp_path) == 1
    assert run("replay", "network", "--archive", tiny_archive, *raw_args) == 0
    assert (
        run(
            "refresh",
            "network",
            *raw_args,
            *warehouse_args,
            "--dates",
            "2024-01-29",
            "2024-01-30",
        )
        == 0
    )
    assert run("check", *warehouse_args) == 0
    assert run("dashboard", *warehouse_args) == 0

    summary = collect_single_row(warehouse.read(GOLD, "platform_summary"))
    assert summary["network_time_of_day"] == summary["os_version_share"] == []
    assert [feed.rank_no for feed in summary["feed_ingestion_status"]] == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]

    capsys.readouterr()
    assert (
        run("sql", *warehouse_args, "SELECT min(batch_date) FROM bronze_ip_flows") == 0
    )
    assert "2024-01-29" in capsys.readouterr().out

    assert run("query", "app_kpis", "--root", tmp_path) == 0
    assert "|B " in capsys.readouterr().out
    assert (
        run(
            "query",
            "host_flow_summary",
            "--root",
            tmp_path,
            "--out",
            tmp_path / "traffic",
        )
        == 0
    )
    traffic_df = spark.read.parquet(str(tmp_path / "traffic"))
    assert (
        sum(values(traffic_df, "total_flows"))
        == warehouse.read("silver", "ip_flows").count()
        > 0
    )


def test_config_file_maps_collector_specific_field_names(warehouse, tmp_path, capsys):
    (tmp_path / "network_inventory").mkdir()
    record = {"NAME": "RTR-1", "SOFTWARE-VERSION": "7.1", "data_source": "CHASSIS"}
    (tmp_path / "network_inventory" / "export_20240129.jsonl").write_text(
        json.dumps(record)
    )
    config = {
        "settings": {"system_record_kind": "CHASSIS"},
        "file_keys": {
            "network_inventory": {"device_name": "NAME", "version": "SOFTWARE-VERSION"}
        },
    }
    (tmp_path / "config.json").write_text(json.dumps(config))
    args = (
        "refresh",
        "network",
        "--raw",
        tmp_path,
        "--warehouse",
        warehouse.root,
        "--feeds",
        "network_inventory",
    )
    assert run("--config", tmp_path / "config.json", *args) == 0
    assert values(
        warehouse.read(GOLD, "device_health_summary"), "device_id", "os_version"
    ) == [("RTR-1", "7.1")]

    assert run("--config", tmp_path / "config.json", *args, "--stages", "bronze") == 0
    capsys.readouterr()
    assert run("superseded", "--warehouse", warehouse.root) == 0
    (superseded_dir,) = capsys.readouterr().out.split()
    assert (
        "bronze/network_inventory" in superseded_dir and Path(superseded_dir).is_dir()
    )


def test_schemaless_feed_is_ingested_and_queried_with_widened_types(
    warehouse, tmp_path, capsys
):
    (tmp_path / "fans").mkdir()
    (tmp_path / "fans" / "fans_20240129.jsonl").write_text(
        '{"speed": 2}\n{"speed": 0.5}'
    )
    assert run("explore", "fans", "--raw", tmp_path, "--warehouse", warehouse.root) == 0
    assert "speed DOUBLE" in capsys.readouterr().out
    assert (
        run("sql", "--warehouse", warehouse.root, "SELECT sum(speed) FROM bronze_fans")
        == 0
    )
    assert "2.5" in capsys.readouterr().out


def test_staff_requests_are_applied_and_reported(tiny_archive, warehouse, capsys):
    table_by_option = {
        "--employees": "employees",
        "--departments": "departments",
        "--requests": "employee_requests",
    }
    input_args = [
        arg
        for option, name in table_by_option.items()
        for arg in (option, f"{tiny_archive}/{name}.parquet")
    ]
    assert run("staff", "--warehouse", warehouse.root, *input_args) == 0
    assert "INSERTED" in capsys.readouterr().out
    assert (
        collect_single_row(warehouse.read(GOLD, "workforce_summary"))[
            "totals"
        ].headcount
        > 0
    )


@pytest.mark.parametrize(
    ("job", "feed", "table", "statement"),
    [
        (
            "segment-loss",
            SEGMENT_FLOWS,
            "segment_loss_alerts",
            STREAM_SEGMENT_LOSS_ALERTS,
        ),
        ("endpoint-state", ENDPOINT_SNAPSHOTS, "endpoint_state", STREAM_ENDPOINT_STATE),
    ],
    ids=["csv", "json"],
)
def test_stream_reads_raw_feed_files_in_micro_batches(
    spark, tiny_archive, warehouse, job, feed, table, statement
):
    inbox = f"{replay_feeds(spark, tiny_archive, [feed])}/{feed.name}"
    assert (
        run(
            "stream",
            job,
            "--inbox",
            inbox,
            "--raw-files",
            "--max-files",
            20,
            "--warehouse",
            warehouse.root,
        )
        == 0
    )
    assert warehouse.table(GOLD, table).version().number == 2
    assert_matches_sql(
        warehouse.read(GOLD, table).drop("event_date"), statement, tiny_archive
    )
