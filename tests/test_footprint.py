"""Tests for the shuffles, sorts and disk usage of file-based jobs, using synthetic records."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from opsgauge.gold.status import table_readiness
from opsgauge.plans.backfill import replay_feeds
from opsgauge.plans.families import DEVICE_HEALTH, ENDPOINT
from opsgauge.plans.refresh import refresh
from opsgauge.session import MAX_OPEN_FILES, unsorted_writes
from opsgauge.silver.steps import SILVER_STEPS
from opsgauge.sources import archive as archives
from opsgauge.sources.feeds import (
    APP_SESSIONS,
    ENDPOINT_SNAPSHOTS,
    SEGMENT_FLOWS,
    TICKETS,
)
from opsgauge.sources.files import Deliveries
from tests.builders import SETTINGS, iso_timestamp_at, january, write_archive
from tests.support import get_physical_plan, values

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def list_part_files(folder):
    return list(Path(folder.removeprefix("file:")).rglob("part-*"))


@pytest.mark.parametrize(
    "feed", [APP_SESSIONS, SEGMENT_FLOWS, TICKETS], ids=lambda feed: feed.name
)
def test_backfill_stages_compressed_files_within_record_limit(
    spark, tmp_path, monkeypatch, feed
):
    monkeypatch.setattr(archives, "RECORDS_PER_FILE", 100)
    rows = [
        {"data_source": f"collector {n:04}", "batch_date": january(1 + n % 2)}
        for n in range(600)
    ]
    archive_dir = write_archive(tmp_path, **{feed.name: rows})
    uncompressed_root = str(tmp_path / "plain")
    raw_root = replay_feeds(spark, archive_dir, [feed])
    archives.Archive(spark, archive_dir).replay(feed, uncompressed_root)

    staged_sizes, uncompressed_sizes = (
        [file.stat().st_size for file in list_part_files(root)]
        for root in (raw_root, uncompressed_root)
    )
    assert len(staged_sizes) == len(uncompressed_sizes) == 6 and 3 * max(
        staged_sizes
    ) < min(uncompressed_sizes)
    ingested_df = Deliveries.find(spark, raw_root, feed.name).records(
        feed, SETTINGS.as_of
    )
    assert values(ingested_df, "data_source", "batch_date") == [
        tuple(row.values()) for row in rows
    ]


def test_replay_does_not_shuffle(spark, tmp_path):
    archive = archives.Archive(spark, write_archive(tmp_path, app_sessions=[{}]))
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        archive.replay(APP_SESSIONS, str(tmp_path / "raw"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    assert {
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(tmp_path.name)
    } == {1}


def test_write_preserves_rows_when_partitions_exceed_max_open_files(spark, warehouse):
    num_days = MAX_OPEN_FILES + 3
    df = spark.range(2 * num_days, numPartitions=1).selectExpr(
        "id", f"date_from_unix_date(int(id % {num_days})) AS day"
    )
    table = warehouse.table("bronze", "things")
    table.overwrite(df, "day")
    assert values(table.read()) == values(df)


def test_unsorted_writes_restores_session_config(spark):
    session = spark.newSession()
    with pytest.raises(OSError), unsorted_writes(session):
        with unsorted_writes(session):
            pass
        assert session.conf.get(MAX_FILE_WRITERS_KEY) == str(MAX_OPEN_FILES)
        raise OSError
    assert session.conf.get(MAX_FILE_WRITERS_KEY, None) is None

    session.conf.set(MAX_FILE_WRITERS_KEY, "2")
    with unsorted_writes(session):
        assert session.conf.get(MAX_FILE_WRITERS_KEY) == "2"
    assert session.conf.get(MAX_FILE_WRITERS_KEY) == "2"


@pytest.mark.parametrize("day_column", [None, "day"])
def test_tables_use_zstd_compression(spark, warehouse, day_column):
    table = warehouse.table("bronze", "things")
    table.overwrite(
        spark.range(3, numPartitions=1).selectExpr("id", "date'2024-01-01' AS day"),
        day_column,
    )
    (file,) = list_part_files(table.path)
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
    assert values(table.read(), "id") == [0, 1, 2]


def test_only_low_cardinality_columns_are_dictionary_encoded(spark, warehouse):
    table = warehouse.table("bronze", "things")
    df = spark.range(40_000, numPartitions=1)
    table.overwrite(
        df.selectExpr(
            "'label ' || id % 20 AS label", "'device ' || id % 5000 AS device"
        )
    )
    (file,) = list_part_files(table.path)
    row_group = pq.read_metadata(file).row_group(0)
    assert [row_group.column(index).has_dictionary_page for index in (0, 1)] == [
        True,
        False,
    ]


def test_staged_files_and_all_layers_combined_are_smaller_than_uncompressed_feed(
    spark, tmp_path, warehouse
):
    feed = ENDPOINT_SNAPSHOTS
    uncompressed_root = str(tmp_path / "plain")
    base_snapshot = {
        "event_time": iso_timestamp_at(0),
        "last_check_in": iso_timestamp_at(0),
        "compliance_state": "COMPLIANT",
        "device_type": "LAPTOP",
    }
    archive_dir = write_archive(
        tmp_path,
        endpoint_snapshots=[
            {"device_id": f"D{n}", **base_snapshot} for n in range(5000)
        ],
    )
    archives.Archive(spark, archive_dir).replay(feed, uncompressed_root)
    raw_root = replay_feeds(spark, archive_dir, [feed])
    refresh(
        spark, ENDPOINT, raw_root, warehouse.root, SETTINGS, feeds=[feed.name]
    ).register("gold", "compact_")

    roots = (raw_root, warehouse.root, uncompressed_root)
    staged_bytes, warehouse_bytes, uncompressed_bytes = (
        sum(file.stat().st_size for file in list_part_files(root)) for root in roots
    )
    assert staged_bytes + warehouse_bytes < uncompressed_bytes
    assert values(table_readiness(spark, [DEVICE_HEALTH], "compact_"), "row_count") == [
        5000
    ]


def test_initial_load_shuffles_only_rows_with_duplicate_keys(
    spark, tmp_path, warehouse, monkeypatch
):
    base_session = {
        "event_time": iso_timestamp_at(0),
        "experience_score": 90.0,
        "response_time_ms": 80,
        "device_name": "d" * 2000,
    }
    sessions = [{"session_id": f"S{n % 980}", **base_session} for n in range(1000)]
    archive = archives.Archive(spark, write_archive(tmp_path, app_sessions=sessions))
    bronze_table, silver_table = (
        warehouse.table(layer, APP_SESSIONS.name) for layer in ("bronze", "silver")
    )
    bronze_table.overwrite(archive.landed(APP_SESSIONS), "batch_date")
    written_dfs = []
    monkeypatch.setattr(
        silver_table, "overwrite", lambda df, *_: written_dfs.append(df)
    )
    SILVER_STEPS[APP_SESSIONS.name].update(bronze_table, silver_table, SETTINGS)

    (df,) = written_dfs
    assert sorted(row.record_no for row in df.collect()) == list(range(21, 1001))
    shuffle_sizes = re.findall(
        r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+)", get_physical_plan(df)
    )
    shuffle_bytes = sum(
        float(size) * {"B": 1, "KiB": 2**10, "MiB": 2**20}[unit]
        for size, unit in shuffle_sizes
    )
    assert 0 < shuffle_bytes < len(sessions) * len(base_session["device_name"]) / 5
