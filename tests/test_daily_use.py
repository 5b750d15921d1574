"""Multi-day warehouse tests: new and corrected files, an advancing as-of time, parameterized reads and KPI history."""

import json
from collections import Counter
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from opsgauge.cli import main
from opsgauge.dashboard import queries as dashboard
from opsgauge.dashboard import sql as dashboard_sql
from opsgauge.dashboard.history import HISTORY_TABLE
from opsgauge.dashboard.reads import execute_read
from opsgauge.gold import queries as gold
from opsgauge.plans import queries as plans
from opsgauge.plans import sql as plans_sql
from opsgauge.plans.daily import run_daily
from opsgauge.plans.families import APP_TREND, ENDPOINT
from opsgauge.plans.layers import ArchiveLayers, StoredLayers
from opsgauge.plans.refresh import store_gold
from opsgauge.silver.bookkeeping import content
from opsgauge.sources.warehouse import BRONZE, GOLD, Warehouse
from opsgauge.workforce.store import StaffStore
from tests.builders import SETTINGS, january, table
from tests.support import assert_matches_sql, get_physical_plan, run_sql, values

LATER_SETTINGS = replace(SETTINGS, as_of=datetime(2024, 2, 19, 12))
SECTIONS = ("app_kpis", "device_kpis", "network_kpis", "issue_kpis", "sprawl_kpis")


def write_feed_file(root, feed_name, file_name, *records):
    (root / feed_name).mkdir(parents=True, exist_ok=True)
    (root / feed_name / file_name).write_text("\n".join(map(json.dumps, records)))


def make_snapshot(device_id, day, state):
    timestamps = {
        "event_time": f"2024-01-{day}T00:00:00Z",
        "last_check_in": "2024-01-30T00:00:00Z",
    }
    return {
        "device_id": device_id,
        "compliance_state": state,
        "os_name": "Desk",
        "os_version": "1",
        **timestamps,
    }


@pytest.fixture(scope="module")
def second_run(spark, tmp_path_factory):
    """Return the layers, warehouse and report after a second daily run.

    The second run is twenty days after the first and loads one new batch date and one corrected batch date.
    """
    root = tmp_path_factory.mktemp("daily")
    feed_name = "endpoint_snapshots"
    warehouse = Warehouse(spark, str(root / "endpoint"))
    raw_root = root / "raw"
    write_feed_file(
        raw_root, feed_name, "20240126.jsonl", make_snapshot("silent", 26, "COMPLIANT")
    )
    write_feed_file(
        raw_root,
        feed_name,
        "20240127.jsonl",
        make_snapshot("withdrawn", 27, "COMPLIANT"),
    )
    write_feed_file(
        raw_root,
        feed_name,
        "20240128.jsonl",
        *(
            make_snapshot(device_id, 28, "UNKNOWN")
            for device_id in ("withdrawn", "gone", "corrected")
        ),
    )
    assert (
        main(
            [
                "--as-of",
                "2024-01-30",
                "daily",
                "endpoint",
                "--raw",
                str(raw_root),
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )

    write_feed_file(
        raw_root,
        feed_name,
        "20240128-resent.jsonl",
        make_snapshot("corrected", 28, "NON_COMPLIANT"),
    )
    write_feed_file(
        raw_root,
        feed_name,
        "20240131.jsonl",
        make_snapshot("new", 31, "COMPLIANT"),
        make_snapshot("silent", 11, "UNKNOWN"),
    )
    base_session = {"app_name": "Mail", "experience_score": 80, "response_time_ms": 1}
    sessions = [
        base_session | {"event_time": f"2024-02-{day}T08:00:00Z"} for day in (17, 19)
    ]
    write_feed_file(raw_root, "app_sessions", "20240131.jsonl", *sessions)
    report_df = run_daily(
        warehouse, ENDPOINT, str(raw_root), LATER_SETTINGS, [january(28), january(31)]
    )
    return StoredLayers(spark, str(root), LATER_SETTINGS), warehouse, report_df


def test_daily_run_matches_full_rebuild_and_rewrites_only_changed_partitions(
    second_run,
):
    layers, warehouse, report_df = second_run
    silver_df = layers.silver("endpoint_snapshots")
    assert values(
        silver_df, "device_id", "compliance_state", "days_since_checkin", "checkin_risk"
    ) == [
        ("corrected", "NON_COMPLIANT", 20, "MEDIUM"),
        *(
            (device_id, "COMPLIANT", 20, "MEDIUM")
            for device_id in ("new", "silent", "withdrawn")
        ),
    ]
    rebuilt_df = ENDPOINT.silver["endpoint_snapshots"].rows(
        warehouse.read(BRONZE, "endpoint_snapshots"), LATER_SETTINGS
    )
    assert values(content(silver_df)) == values(content(rebuilt_df))
    assert values(
        report_df.filter("table_name = 'endpoint_snapshots'").drop(
            "layer", "table_name"
        )
    ) == [
        (january(26), 1, 1, False, 0, 20),
        (january(27), 0, 1, True, 0, 20),
        (january(28), 3, 1, True, 1, 20),
        (january(31), 0, 1, True, 0, 20),
    ]


def test_queries_use_caller_as_of_time_and_read_stored_gold_tables(spark, second_run):
    layers, warehouse, _ = second_run
    assert values(gold.os_version_sprawl(spark, layers), "device_count") == [4]
    assert values(
        dashboard.device_kpis(spark, layers), "total_devices", "compliance_rate"
    ) == [(4, 75.0)]
    assert all(
        warehouse.root in file
        for file in gold.endpoint_health(spark, layers).inputFiles()
    )


@pytest.mark.parametrize(
    "query", [gold.inventory_version_sprawl, gold.issue_patterns, gold.sensor_health]
)
def test_list_queries_return_rows_for_earlier_as_of_date(spark, tiny_archive, query):
    settings = replace(SETTINGS, as_of=datetime(2023, 12, 30))
    assert not query(spark, ArchiveLayers(spark, tiny_archive, settings)).isEmpty()


def test_reads_accept_query_specific_parameters(spark, second_run, capsys):
    layers, warehouse, _ = second_run
    store_gold(warehouse, ENDPOINT, APP_TREND, layers.gold(ENDPOINT, APP_TREND))
    trend_df = execute_read(warehouse, LATER_SETTINGS, "app_trend", app_name="Mail")
    assert (
        "(event_date#"
        in get_physical_plan(trend_df).split("PartitionFilters")[1].splitlines()[0]
    )
    assert (
        trend_df.count(),
        execute_read(warehouse, LATER_SETTINGS, "app_trend", hours=72).count(),
    ) == (1, 2)
    page_df = execute_read(
        warehouse,
        LATER_SETTINGS,
        "device_pages",
        compliance="COMPLIANT",
        page=1,
        size=2,
    )
    assert values(page_df, "family", "page_no", "rank_no", "device_id") == [
        ("A", 1, 3, "withdrawn")
    ]

    employees = [
        {
            "employee_id": f"E{n}",
            "department": "7",
            "status": "ACTIVE",
            "salary": Decimal(n),
        }
        for n in range(3)
    ]
    StaffStore(warehouse, LATER_SETTINGS).start_from(
        table(spark, "employees", employees)
    )
    assert (
        main(
            [
                "read",
                "--warehouse",
                warehouse.root,
                "employee_pages",
                "department=7",
                "page=1",
                "size=2",
            ]
        )
        == 0
    )
    output = capsys.readouterr().out
    assert "E0" in output and "E1" not in output


def copy_archive_with_edit(archive_dir, folder, transform):
    for file in Path(archive_dir).glob("*.parquet"):
        arrow_table = pq.read_table(file)
        if "batch_date" in arrow_table.column_names:
            pq.write_table(transform(file.stem, arrow_table), folder / file.name)
    return str(folder)


def test_history_matches_point_in_time_kpis(spark, tiny_archive, warehouse, tmp_path):
    stale_df = spark.sql(
        "SELECT explode(array(DATE '2024-01-01', DATE '2024-01-20')) AS snapshot_date, 'old' AS family"
    )
    warehouse.table(GOLD, HISTORY_TABLE).overwrite(stale_df, "snapshot_date")
    assert (
        main(
            [
                "history",
                "--archive",
                tiny_archive,
                "--warehouse",
                warehouse.root,
                "2024-01-12",
                "2024-01-30",
            ]
        )
        == 0
    )
    history_df = warehouse.read(GOLD, HISTORY_TABLE)
    assert values(history_df.filter("family = 'old'"), "snapshot_date") == [january(1)]
    for day in (january(12), january(20), january(30)):
        as_of_archive = copy_archive_with_edit(
            tiny_archive,
            tmp_path,
            lambda _, arrow_table: arrow_table.filter(pc.field("batch_date") <= day),
        )
        statement = " UNION ALL ".join(
            f"""SELECT '{section}' AS section, * FROM (
                SELECT family, COLUMNS(* EXCLUDE family)::DOUBLE FROM ({getattr(dashboard_sql, section.upper())})
            ) UNPIVOT INCLUDE NULLS (figure FOR indicator IN (COLUMNS(* EXCLUDE family)))"""
            for section in SECTIONS
        )
        snapshot_df = history_df.filter(history_df.snapshot_date == day).drop(
            "snapshot_date"
        )
        assert_matches_sql(
            snapshot_df, statement.replace("2024-01-30", day.isoformat()), as_of_archive
        )


def test_incremental_refresh_row_counts_match_full_rebuild(
    spark, tiny_archive, tmp_path
):
    resent_snapshots = pq.read_table(f"{tiny_archive}/resent_snapshots.parquet")

    def apply_corrections(table_name, arrow_table):
        if table_name != "endpoint_snapshots":
            return arrow_table
        return pa.concat_tables(
            [
                arrow_table.filter(
                    ~pc.field("batch_date").isin(resent_snapshots["batch_date"])
                ),
                resent_snapshots,
            ]
        )

    row_counts = Counter()
    for row in plans.refresh_incrementally(spark, tiny_archive).collect():
        row_counts[row.family, row.layer, row.table_name] += row.rows_after
        assert row.rewritten or row.rows_before == row.rows_after
        assert row.table_name != "segment_flows" or row.rewritten == (
            row.batch_date == january(30)
        )
    corrected_archive = copy_archive_with_edit(
        tiny_archive, tmp_path, apply_corrections
    )
    for family, statement in (
        ("A", plans_sql.REFRESH_ENDPOINT_TABLES),
        ("B", plans_sql.REFRESH_NETWORK_TABLES),
    ):
        for layer, table_name, expected_count in run_sql(statement, corrected_archive)[
            1
        ]:
            assert (
                layer == BRONZE
                or row_counts[family, layer, table_name] == expected_count
            ), table_name
