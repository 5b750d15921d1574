"""Monitor packet loss per segment over one-hour windows that slide every 15 minutes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsgauge.functions.numbers import exact_sum, huge_sum, mean_of_sums
from opsgauge.functions.times import (
    EVENT_DATE,
    HOUR,
    MINUTE,
    event_date,
    time_bucket_start,
    add_seconds,
)
from opsgauge.settings import Settings
from opsgauge.silver.endpoint import clean_segment_flows
from opsgauge.silver.validity import filter_valid_timestamps
from opsgauge.sources.feeds import SEGMENT_FLOWS
from opsgauge.sources.warehouse import GOLD, SILVER
from opsgauge.streaming.runner import (
    FileStream,
    merge_partial_aggregates,
    recompute_changed_days,
)

ALERTS_TABLE = "segment_loss_alerts"

WINDOW, SLIDE = HOUR, 15 * MINUTE

_MERGE_AGGREGATES = {
    "loss_sum": F.sum,
    "huge_loss_sum": F.sum,
    "flows": F.sum,
    "anomalies": F.sum,
    "latency": F.max,
}


def keep_segment_loss_alerts(stream: FileStream) -> StreamingQuery:
    """Maintain alerts for windows with unhealthy mean packet loss. Late samples can raise or retract an alert.

    State is one partial aggregate per segment and slide. Only these, not the raw samples, are expanded into windows.
    """
    slides = stream.warehouse.table(SILVER, "segment_loss_sums")
    alerts = stream.warehouse.table(GOLD, ALERTS_TABLE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_partial_aggregates(
            slides,
            _aggregate_by_slide(batch_df),
            ["segment_id", "slide"],
            _MERGE_AGGREGATES,
            batch_id,
        )
        recompute_changed_days(
            slides, alerts, lambda df: _find_unhealthy_windows(df, stream.settings)
        )

    flows = clean_segment_flows(stream.read_feed(SEGMENT_FLOWS), stream.settings)
    samples = flows.select(
        "segment_id", "event_timestamp", "packet_loss_pct", "anomaly_flag", "latency_ms"
    )
    return stream.start(
        "segment_loss_alerts",
        filter_valid_timestamps(samples).dropna(subset="segment_id"),
        process_batch,
    )


def _aggregate_by_slide(samples: DataFrame) -> DataFrame:
    """Aggregate by segment and slide, with a row per window start date so each partition can be evaluated alone."""
    aggregates = samples.groupBy(
        "segment_id", time_bucket_start("event_timestamp", SLIDE).alias("slide")
    ).agg(
        exact_sum("packet_loss_pct").alias("loss_sum"),
        huge_sum("packet_loss_pct").alias("huge_loss_sum"),
        F.count("*").alias("flows"),
        F.count_if("anomaly_flag").alias("anomalies"),
        F.max("latency_ms").alias("latency"),
    )
    window_start_dates = F.array(
        event_date(add_seconds("slide", SLIDE - WINDOW)), event_date("slide")
    )
    return aggregates.withColumn(
        EVENT_DATE, F.explode(F.array_distinct(window_start_dates))
    )


def _find_unhealthy_windows(aggregates: DataFrame, settings: Settings) -> DataFrame:
    windowed_df = aggregates.withColumn(
        "window", F.window("slide", f"{WINDOW} seconds", f"{SLIDE} seconds")
    )
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    avg_loss = mean_of_sums(
        F.sum("loss_sum"), F.sum("huge_loss_sum"), F.sum("flows"), 3
    )
    return (
        windowed_df.filter(event_date("window.start") == F.col(EVENT_DATE))
        .groupBy("segment_id", *bounds, EVENT_DATE)
        .agg(
            avg_loss.alias("packet_loss_rate"),
            settings.loss_health(avg_loss).alias("health_status"),
            F.sum("flows").alias("total_flows"),
            F.sum("anomalies").alias("anomaly_count"),
            F.max("latency").alias("max_latency_ms"),
        )
        .filter(F.col("health_status") != settings.loss_health.otherwise)
    )
