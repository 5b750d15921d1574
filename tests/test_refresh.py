from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from opsgauge.gold.status import table_readiness
from opsgauge.plans import families
from opsgauge.plans.backfill import replay_feeds
from opsgauge.plans.families import ENDPOINT, NETWORK, GoldStep
from opsgauge.plans.refresh import StepFailed, refresh
from opsgauge.silver.bookkeeping import content
from opsgauge.silver.steps import Scope, SilverStep
from opsgauge.sources.feeds import APP_SESSIONS, NETWORK_INVENTORY, SEGMENT_FLOWS
from opsgauge.sources.tables import SchemaChanged
from opsgauge.sources.warehouse import BRONZE, GOLD, SILVER
from tests.builders import SETTINGS, iso_timestamp_at, january, write_archive
from tests.support import values

FEEDS = ["app_sessions", "segment_flows"]
DAYS = [january(28), january(29), january(30)]


@pytest.fixture(scope="module")
def raw_root(spark, tmp_path_factory):
    # A later batch delivers an older record for session "late" and a newer record for session "renewed".
    session_events = [
        ("late", 9, 28),
        ("renewed", 1, 28),
        (None, 1, 28),
        (None, 1, 29),
        ("late", 2, 30),
        ("renewed", 5, 30),
    ]
    sessions = [
        {
            "session_id": s,
            "event_time": iso_timestamp_at(t),
            "batch_date": january(d),
            "experience_score": t,
            "response_time_ms": 1,
        }
        for s, t, d in session_events
    ]
    flows = [
        {
            "segment_id": "S",
            "packet_loss_pct": 1,
            "latency_ms": day.day,
            "batch_date": day,
        }
        for day in DAYS * 2
    ]
    inventory = [{"device_name": "RTR", "data_source": "SYSTEM"}]
    archive_dir = tmp_path_factory.mktemp("refresh")
    archive = write_archive(
        archive_dir,
        app_sessions=sessions,
        segment_flows=flows,
        network_inventory=inventory,
    )
    return replay_feeds(
        spark, archive, [APP_SESSIONS, SEGMENT_FLOWS, NETWORK_INVENTORY]
    )


@pytest.fixture
def run(spark, raw_root, warehouse):
    def run_refresh(days=None, family=ENDPOINT, feeds=FEEDS, **options):
        refresh(
            spark, family, raw_root, warehouse.root, SETTINGS, days, feeds, **options
        )

    return run_refresh


def assert_all_days_loaded_once(warehouse):
    sessions = values(
        content(warehouse.read(SILVER, "app_sessions")),
        "session_id",
        "experience_score",
    )
    assert sessions == [(None, 1), (None, 1), ("late", 9), ("renewed", 5)]
    assert values(warehouse.read(SILVER, "segment_flows"), "latency_ms") == [
        28,
        28,
        29,
        29,
        30,
        30,
    ]
    assert [warehouse.read(BRONZE, feed).count() for feed in FEEDS] == [6, 6]


@pytest.mark.parametrize(
    ("loads", "scope"),
    [
        ([DAYS, DAYS], Scope.STANDARD),
        ([[day] for day in reversed(DAYS)], Scope.STANDARD),
        ([DAYS[:2], DAYS[1:]], Scope.INCREMENTAL),
    ],
    ids=["twice", "backwards", "overlapping-incremental"],
)
def test_loads_are_idempotent_regardless_of_batching_and_order(
    run, warehouse, loads, scope
):
    for days in loads:
        run(days, stages=[BRONZE, SILVER], scope=scope)
    assert_all_days_loaded_once(warehouse)


def test_incremental_run_does_not_rewrite_earlier_partitions(run, warehouse):
    run(DAYS[:1], stages=[BRONZE, SILVER], scope=Scope.INCREMENTAL)
    first_day_files = set(warehouse.read(SILVER, "segment_flows").inputFiles())
    run(DAYS[1:], stages=[BRONZE, SILVER], scope=Scope.INCREMENTAL)
    assert first_day_files < set(warehouse.read(SILVER, "segment_flows").inputFiles())


def test_rebuild_removes_records_missing_from_redelivered_batch(
    spark, run, warehouse, tmp_path
):
    run(stages=[BRONZE, SILVER])
    (tmp_path / "app_sessions").mkdir()
    (tmp_path / "app_sessions" / "corrected_20240130.jsonl").write_text("\n")
    refresh(
        spark,
        ENDPOINT,
        str(tmp_path),
        warehouse.root,
        SETTINGS,
        feeds=["app_sessions"],
        scope=Scope.REBUILD,
    )
    assert values(
        warehouse.read(SILVER, "app_sessions").filter("session_id = 'renewed'"),
        "experience_score",
    ) == [1]


def test_failed_run_keeps_completed_tables_and_resumes_without_dates(run, warehouse):
    def failing_transform(bronze_df, _settings):
        return bronze_df.withColumn(
            "segment_id", F.raise_error("segment_id").cast("string")
        )

    run(DAYS[:1])
    with pytest.raises(StepFailed, match=r"silver\.segment_flows"):
        run(
            DAYS[1:],
            replace(
                ENDPOINT,
                silver={
                    **ENDPOINT.silver,
                    "segment_flows": SilverStep(failing_transform),
                },
            ),
        )
    assert [warehouse.read(SILVER, feed).count() for feed in FEEDS] == [4, 2]
    assert values(
        warehouse.read(GOLD, families.NETWORK_PERFORMANCE), "total_flows"
    ) == [2]

    run(stages=[SILVER])
    run(stages=[GOLD], extra_tables=True)
    assert_all_days_loaded_once(warehouse)
    assert values(
        warehouse.read(GOLD, families.NETWORK_PERFORMANCE), "total_flows"
    ) == [6]
    assert values(warehouse.read(GOLD, families.APP_TREND), "session_count") == [4]


def test_gold_rejects_schema_change(run):
    run(feeds=["app_sessions"])
    single_column_step = GoldStep(
        lambda sessions_df, _settings: sessions_df.select("app_name"), "app_sessions"
    )
    with pytest.raises(StepFailed) as exc_info:
        run(
            family=replace(ENDPOINT, gold={families.APP_HEALTH: single_column_step}),
            stages=[GOLD],
        )
    assert isinstance(exc_info.value.__cause__, SchemaChanged)


def test_single_feed_refresh_reports_other_feeds_as_missing(spark, run, warehouse):
    run(family=NETWORK, feeds=["network_inventory"])
    assert values(warehouse.read(GOLD, families.DEVICE_HEALTH), "location") == [
        "UNKNOWN"
    ]

    status_df = warehouse.read(GOLD, families.INGESTION_STATUS)
    assert values(
        status_df.filter("status = 'ACTIVE'"), "source_name", "total_records_today"
    ) == [("network_inventory", 1)]
    assert (
        status_df.filter(
            "status = 'FAILED' AND total_records = 0 AND error_message <> ''"
        ).count()
        == 5
    )

    warehouse.register(GOLD, "partial_")
    readiness_df = table_readiness(spark, families.CORE_TABLES, "partial_")
    assert set(values(readiness_df, "ready_tables", "all_ready")) == {(3, False)}
    assert (
        readiness_df.filter(
            "NOT readable AND row_count IS NULL AND error_message <> ''"
        ).count()
        == 5
    )


def test_unknown_feeds_and_stages_are_rejected(run):
    with pytest.raises(ValueError, match="ip_flows"):
        run(feeds=["ip_flows"])
    with pytest.raises(ValueError, match="platinum"):
        run(stages=["platinum"])
