"""Network alarm analyses: preceding utilization, incident grouping and co-occurrence patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.numbers import total
from opsgauge.functions.times import DAY, MICROS_PER_SECOND, time_bucket_index, utc_date
from opsgauge.operators.graph import connected_components
from opsgauge.operators.groups import join_group_aggregates
from opsgauge.operators.itemsets import frequent_itemsets
from opsgauge.operators.ordered import running_max, running_sum, with_running
from opsgauge.session import materialize
from opsgauge.settings import Settings
from opsgauge.silver.network import alarm_updates
from opsgauge.silver.validity import filter_valid_timestamps

_ALARM_COLUMNS = ("alert_key", "node", "event_id", "event_timestamp")


def alarm_utilization_context(
    alarms: DataFrame, metrics: DataFrame, settings: Settings, lookback: int = DAY
) -> DataFrame:
    """Aggregate device polls over the ``lookback`` seconds up to each current alarm of minor or higher severity.

    A direct join would pair every alarm of a busy device with all of its polls. Instead, time is bucketed into
    blocks of ``lookback`` seconds. An alarm's window is the head of its own block plus the tail of the previous
    one, so running aggregates from both ends of each block need only two lookups per alarm.
    """
    severe_alarms = alarms.filter(F.col("severity_num") >= settings.issue_severity)
    severe_alarms = materialize(
        severe_alarms.select(*_ALARM_COLUMNS, _normalize_device_name("node"))
    )
    readings = metrics.dropna(subset="utilization").select(
        "*", _normalize_device_name("device_name")
    )
    readings = filter_valid_timestamps(
        readings.join(severe_alarms.select("device").distinct(), "device", "left_semi")
    )
    polls = readings.groupBy("device", "event_timestamp").agg(
        F.count("*").alias("polls"),
        F.count_if(F.col("health_status") == "CRITICAL").alias("critical"),
        F.max("utilization").alias("peak"),
    )
    polls = polls.select(
        "*",
        F.struct("event_timestamp", "peak").alias("latest"),
        _explode_block_offsets(lookback, blocks_back=0),
    )
    lookups = severe_alarms.select("*", _explode_block_offsets(lookback, blocks_back=1))

    timeline = polls.unionByName(lookups, allowMissingColumns=True).withColumn(
        "is_alarm", F.isnull("polls")
    )
    sum_cols = ("polls", "critical")
    max_cols = ("peak", "latest")
    running_aggs = {name: running_sum(name) for name in sum_cols} | {
        name: running_max(name) for name in max_cols
    }
    cumulative = with_running(
        timeline,
        ["device", "block", "end"],
        ["depth", "is_alarm", "alert_key"],
        running_aggs,
    )
    return (
        cumulative.filter("is_alarm")
        .groupBy(*_ALARM_COLUMNS)
        .agg(
            total("polls").alias("poll_count"),
            total("critical").alias("critical_polls"),
            F.max("peak").alias("max_utilization"),
            F.max("latest")["peak"].alias("last_utilization"),
        )
    )


def alarm_incident_groups(alarms: DataFrame, settings: Settings) -> DataFrame:
    """Group addresses connected by severe, active link alarms into incidents, identified by their minimum address."""
    severe_alarms = alarms.filter(
        F.col("is_active") & (F.col("severity_num") >= settings.incident_severity)
    )
    edge_cols = F.col("node_ip").alias("source"), F.col("remote_ip").alias("target")
    edges = materialize(
        severe_alarms.dropna(subset="node_ip")
        .groupBy(*edge_cols)
        .agg(F.count("*").alias("alarms"))
    )

    source_nodes = edges.select(F.col("source").alias("node"), "alarms")
    target_nodes = edges.dropna(subset="target").select("target", F.lit(0))
    nodes = (
        source_nodes.union(target_nodes)
        .groupBy("node")
        .agg(F.sum("alarms").alias("own_alarms"))
    )
    node_components = nodes.join(connected_components(edges), "node", "left")
    members = materialize(
        node_components.withColumn("component", F.coalesce("component", "node"))
    )

    incidents = members.groupBy("component").agg(
        F.min("node").alias("incident_id"),
        F.count("*").alias("incident_size"),
        F.sum("own_alarms").alias("incident_alarms"),
    )
    return join_group_aggregates(members, incidents, "component").select(
        F.col("node").alias("address"),
        "incident_id",
        "incident_size",
        "own_alarms",
        "incident_alarms",
    )


def alarm_cooccurrence_patterns(
    landed_events: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Find pairs and triples of alarm types that frequently co-occur per device and UTC day in all landed updates."""
    occurrences = (
        alarm_updates(landed_events)
        .withColumn("day", utc_date("event_timestamp"))
        .dropna(subset="event_id")
    )
    patterns = frequent_itemsets(
        occurrences, ["device_name", "day"], "event_id", min_support, max_size=3
    )
    event_cols = [
        F.get("items", i).alias(f"{name}_event")
        for i, name in enumerate(("first", "second", "third"))
    ]
    return patterns.select(
        *event_cols, F.col("baskets").alias("device_days"), "support", "lift"
    )


def _normalize_device_name(col_name: str) -> Column:
    """Trim and uppercase a device name for use as a join key, since alarms and polls format it differently."""
    return F.upper(F.trim(col_name)).alias("device")


def _explode_block_offsets(block_seconds: int, blocks_back: int) -> Column:
    """Explode a row into two: a head offset in its own block and a tail offset ``blocks_back`` blocks earlier."""
    block = time_bucket_index("event_timestamp", block_seconds)
    offset = F.pmod(F.unix_micros("event_timestamp"), block_seconds * MICROS_PER_SECOND)
    ends = (("head", block, offset), ("tail", block - blocks_back, -offset))
    structs = (
        F.struct(F.lit(end).alias("end"), idx.alias("block"), depth.alias("depth"))
        for end, idx, depth in ends
    )
    return F.inline(F.array(*structs))
