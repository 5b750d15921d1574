"""Incrementally update hourly application health from streaming session reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsgauge.functions.columns import trimmed
from opsgauge.functions.numbers import exact_sum, safe_divide
from opsgauge.functions.times import EVENT_DATE, HOUR, event_date, time_bucket_start
from opsgauge.operators.merge import clustered_by_day, days_in
from opsgauge.session import materialize
from opsgauge.settings import Settings
from opsgauge.silver.validity import event_timestamp, is_valid, filter_valid_timestamps
from opsgauge.sources.feeds import APP_SESSIONS
from opsgauge.sources.files import ARRIVAL, BATCH_DATE, IS_RESENT
from opsgauge.sources.increments import REVISION, append_by_day, with_revision
from opsgauge.sources.tables import Table
from opsgauge.sources.warehouse import GOLD, SILVER
from opsgauge.streaming.runner import FileStream, merge_partial_aggregates

HOURLY_TABLE = "live_app_health"

_HOURLY_KEYS = ("app_name", "hour_start")
_SUM_COLUMNS = (
    "report_count",
    "crash_count",
    "error_count",
    "score_sum",
    "response_sum",
)


def keep_app_health_hourly(stream: FileStream) -> StreamingQuery:
    """Maintain one row per application and UTC hour, deduplicating redelivered reports however late they arrive."""
    reports = stream.warehouse.table(SILVER, "session_reports")
    hourly = stream.warehouse.table(GOLD, HOURLY_TABLE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not reports.has_reached(batch_id):
            _append_deduplicated(reports, batch_df, batch_id)
        last_processed = hourly.version().progress
        new_reports = reports.read(reports.version().days_after(last_processed)).filter(
            F.col(REVISION) > last_processed
        )
        merge_partial_aggregates(
            hourly,
            _aggregate_hourly(new_reports),
            _HOURLY_KEYS,
            dict.fromkeys(_SUM_COLUMNS, F.sum),
            reports.version().number,
            finish=lambda aggregates: _with_health(aggregates, stream.settings),
        )

    return stream.start(
        "app_health_hourly",
        _prepare_reports(stream.read_feed(APP_SESSIONS)),
        process_batch,
    )


def _prepare_reports(bronze_df: DataFrame) -> DataFrame:
    """Filter to valid, timestamped reports and select their keys, metrics and a hash of the full payload."""
    payload_columns = bronze_df.drop(
        "record_no", BATCH_DATE, ARRIVAL, IS_RESENT
    ).columns
    valid_df = bronze_df.filter(is_valid(APP_SESSIONS.name)).select(
        "*", event_timestamp(APP_SESSIONS.name)
    )
    return filter_valid_timestamps(valid_df).select(
        F.unhex(F.sha2(F.to_json(F.struct(*payload_columns)), 256)).alias("digest"),
        trimmed("app_name"),
        time_bucket_start("event_timestamp", HOUR).alias("hour_start"),
        "experience_score",
        "response_time_ms",
        "crash_flag",
        "error_code",
        event_date("event_timestamp"),
    )


def _append_deduplicated(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Append new, distinct reports. Duplicates share an event time, so only the batch's date partitions are scanned."""
    reports = materialize(batch_df.distinct(), table.spark)
    if table.exists():
        reports = reports.join(
            table.read(days_in(reports, EVENT_DATE)).select("digest"),
            "digest",
            "left_anti",
        )
    append_by_day(
        table,
        clustered_by_day(with_revision(reports, table), EVENT_DATE),
        EVENT_DATE,
        batch_id,
    )


def _aggregate_hourly(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*_HOURLY_KEYS, EVENT_DATE).agg(
        F.count("*").alias("report_count"),
        F.count_if("crash_flag").alias("crash_count"),
        F.count_if(F.col("error_code") != "NONE").alias("error_count"),
        exact_sum("experience_score").alias("score_sum"),
        F.sum("response_time_ms").alias("response_sum"),
    )


def _with_health(aggregates: DataFrame, settings: Settings) -> DataFrame:
    avg_score = safe_divide("score_sum", "report_count", 1)
    return aggregates.withColumns(
        {
            "experience_score": avg_score,
            "avg_response_time_ms": safe_divide("response_sum", "report_count", 0),
            "health_status": settings.score_health(avg_score),
        }
    )
