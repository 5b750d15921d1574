"""Sessionize alarm updates into bursts per device, so that an alarm storm is reported as a single episode."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsgauge.functions.times import (
    EVENT_DATE,
    MINUTE,
    event_date,
    time_bucket_index,
    add_seconds,
)
from opsgauge.operators.merge import clustered_by_day, days_in
from opsgauge.session import materialize
from opsgauge.silver.network import alarm_updates
from opsgauge.sources.feeds import NETWORK_EVENTS
from opsgauge.sources.increments import REVISION, with_revision
from opsgauge.sources.tables import Table
from opsgauge.sources.warehouse import GOLD, SILVER
from opsgauge.streaming.runner import FileStream, merge_partial_aggregates

BURSTS_TABLE = "alarm_bursts"

# Session gap: a longer period of inactivity ends a burst.
MAX_GAP = 30 * MINUTE

_CELL_KEYS = ["device_name", "cell"]
_BURST_KEYS = ["device_name", "burst_start"]
_MERGE_AGGREGATES = {
    "first_at": F.min,
    "last_at": F.max,
    "events": F.sum,
    "severity": F.max,
    REVISION: F.max,
}


def keep_alarm_bursts(stream: FileStream) -> StreamingQuery:
    """Maintain one row per device and burst. A late update can extend a burst or merge two bursts.

    Updates are pre-aggregated per alarm into cells: time buckets of ``MAX_GAP`` seconds, which never span two bursts.
    """
    cells = stream.warehouse.table(SILVER, "alarm_cells")
    bursts = stream.warehouse.table(GOLD, BURSTS_TABLE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_partial_aggregates(
            cells,
            with_revision(alarm_cells(batch_df), cells),
            [*_CELL_KEYS, "alert_key"],
            _MERGE_AGGREGATES,
            batch_id,
        )
        _rebuild_changed_bursts(cells, bursts)

    updates = alarm_updates(stream.read_feed(NETWORK_EVENTS)).dropna(subset="severity")
    return stream.start("alarm_bursts", updates, process_batch)


def alarm_cells(updates: DataFrame) -> DataFrame:
    """Aggregate updates by device, cell (time bucket) and alarm."""
    cell = time_bucket_index("event_timestamp", MAX_GAP).alias("cell")
    return updates.groupBy(
        "device_name", cell, "alert_key", event_date("event_timestamp")
    ).agg(
        F.min("event_timestamp").alias("first_at"),
        F.max("event_timestamp").alias("last_at"),
        F.count("*").alias("events"),
        F.max("severity").alias("severity"),
    )


def build_bursts(cells: DataFrame) -> DataFrame:
    """Sessionize cells into bursts, using each burst's end date as its event date."""
    cell_bounds = cells.groupBy(*_CELL_KEYS).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    # Each device has one row per cell, so window partition size is bounded by the time range, not by event volume.
    device_window = Window.partitionBy("device_name").orderBy("cell")
    is_within_gap = F.col("first_at") <= add_seconds(
        F.lag("last_at").over(device_window), MAX_GAP
    )
    flagged_cells = cell_bounds.withColumn(
        "opened_at", F.when(is_within_gap, None).otherwise(F.col("first_at"))
    )
    burst_starts = flagged_cells.select(
        *_CELL_KEYS, F.max("opened_at").over(device_window).alias("burst_start")
    )
    return (
        cells.join(burst_starts, _CELL_KEYS)
        .groupBy("device_name", "burst_start")
        .agg(
            F.max("last_at").alias("burst_end"),
            F.sum("events").alias("event_count"),
            F.count_distinct("alert_key").alias("alarm_count"),
            F.max("severity").alias("max_severity"),
            event_date(F.max("last_at")),
        )
    )


def _rebuild_changed_bursts(cells: Table, bursts: Table) -> None:
    """Recompute bursts affected by changed cells, rewriting only the partitions for their old and new end dates."""
    cells_version = cells.version()
    bursts_version = bursts.version()
    changed_days = cells_version.days_after(bursts_version.progress)
    if not bursts_version.number:
        bursts.overwrite(
            clustered_by_day(build_bursts(cells.read()), EVENT_DATE),
            EVENT_DATE,
            cells_version.number,
        )
    elif changed_days:
        changed_cells = cells.read(changed_days).filter(
            F.col(REVISION) > bursts_version.progress
        )
        recent_bursts = bursts.read().filter(
            F.col(EVENT_DATE) >= changed_days[0] - timedelta(days=1)
        )
        candidates = _explode_to_cells(
            recent_bursts.join(
                changed_cells.select("device_name").distinct(),
                "device_name",
                "left_semi",
            ),
            margin=1,
        )
        padded_bounds = add_seconds("burst_start", -MAX_GAP), add_seconds(
            "burst_end", MAX_GAP
        )
        overlaps = candidates.join(changed_cells.drop(EVENT_DATE), _CELL_KEYS)
        overlaps = overlaps.filter(
            (F.col("last_at") >= padded_bounds[0])
            & (F.col("first_at") <= padded_bounds[1])
        )
        stale_bursts = materialize(
            overlaps.select(*_BURST_KEYS, "burst_end", EVENT_DATE).distinct()
        )

        affected_keys = (
            _explode_to_cells(stale_bursts, margin=0)
            .select(*_CELL_KEYS)
            .union(changed_cells.select(*_CELL_KEYS))
            .distinct()
        )
        cell_days = days_in(
            affected_keys, event_date(F.timestamp_seconds(F.col("cell") * MAX_GAP))
        )
        rebuilt_bursts = materialize(
            build_bursts(
                cells.read(cell_days).join(affected_keys, _CELL_KEYS, "left_semi")
            )
        )
        burst_days = days_in(
            stale_bursts.select(EVENT_DATE).union(rebuilt_bursts.select(EVENT_DATE)),
            EVENT_DATE,
        )
        merged_bursts = (
            bursts.read(burst_days)
            .join(stale_bursts, _BURST_KEYS, "left_anti")
            .unionByName(rebuilt_bursts)
        )
        bursts.replace_days(
            clustered_by_day(merged_bursts, EVENT_DATE),
            EVENT_DATE,
            burst_days,
            cells_version.number,
        )


def _explode_to_cells(bursts: DataFrame, margin: int) -> DataFrame:
    """Explode each burst into one row per cell it spans, plus ``margin`` cells on either side."""
    first_cell = time_bucket_index("burst_start", MAX_GAP)
    last_cell = time_bucket_index("burst_end", MAX_GAP)
    return bursts.withColumn(
        "cell", F.explode(F.sequence(first_cell - margin, last_cell + margin))
    )
