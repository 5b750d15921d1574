"""Test the physical plan properties that determine how jobs perform at scale."""

import re

import pytest
from pyspark.sql import functions as F

from opsgauge.dashboard import queries as dashboard
from opsgauge.operators.groups import tiled_join, join_group_aggregates
from opsgauge.plans.families import ENDPOINT, FAMILIES, NETWORK, ROOT_CAUSES
from opsgauge.plans.layers import ArchiveLayers
from tests.support import get_physical_plan, values


@pytest.fixture(scope="module")
def layers(spark, tiny_archive):
    return ArchiveLayers(spark, tiny_archive)


@pytest.mark.parametrize(
    ("family", "name"),
    [(key, name) for key, family in FAMILIES.items() for name in family.gold],
)
def test_gold_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    layers, family, name
):
    plan = get_physical_plan(layers.gold(FAMILIES[family], name))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_partial_deduplication_runs_before_shuffle(layers):
    assert re.search(
        r"row_number\(\), 1, Partial", get_physical_plan(layers.silver("app_sessions"))
    )


def test_distinct_users_are_aggregated_separately_from_percentile_sketch(layers):
    assert "merge_percentile_approx" not in get_physical_plan(
        layers.gold(ENDPOINT, "app_health_summary")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(layers):
    plan = get_physical_plan(layers.gold(ENDPOINT, ROOT_CAUSES))
    assert re.search(r"PushedFilters: .*GreaterThan\(latency_ms,0\.0\)", plan)
    assert not re.search("ReadSchema: .*(src_ip|event_time|bytes_in)", plan)


def test_unused_nested_fields_are_pruned(layers):
    plan = get_physical_plan(layers.gold(NETWORK, "device_health_summary"))
    assert not re.search("ReadSchema: .*(geo_location|memory_utilization)", plan)


def test_top_n_avoids_global_sort_and_prunes_description(spark, tiny_archive):
    plan = get_physical_plan(dashboard.critical_open_issues(spark, tiny_archive))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert not re.search("ReadSchema: .*description", plan)


def test_log_line_is_parsed_once_across_filters_and_fields(layers):
    assert (
        get_physical_plan(layers.silver("dns_queries").where("is_suspicious")).count(
            "regexp_replace("
        )
        == 1
    )


def test_timestamp_is_parsed_once_across_filters(spark, tiny_archive):
    assert (
        get_physical_plan(dashboard.network_time_of_day(spark, tiny_archive)).count(
            "RLIKE("
        )
        == 1
    )


def test_skew_join_splits_hot_key_when_aggregates_cannot_be_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(50_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 10 = 0, id, 1)")
    )
    joined_df = join_group_aggregates(
        skewed_df, skewed_df.groupBy("key").count(), "key"
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_tiled_join_spreads_high_fanout_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(1000).selectExpr("'hot' AS key", f"id AS {side}") for side in "ab"
    )
    pair_counts_df = (
        tiled_join(left_df, right_df, ["key"], tile_rows=100)
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = values(pair_counts_df, "count")
    assert sum(partition_sizes) == 1000**2 and max(partition_sizes) < 1000**2 / 4
