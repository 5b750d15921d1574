"""Replay a full archived table through each streaming job and return the job's final output.

The table is written to the job's input folder in chunks. The job stops after each chunk and resumes for the next.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsgauge.functions.times import EVENT_DATE
from opsgauge.session import scratch_folder
from opsgauge.sources.archive import ARCHIVE_SETTINGS, UNPARSED_LINES, Archive
from opsgauge.sources.files import BATCH_DATE
from opsgauge.sources.warehouse import GOLD, Warehouse
from opsgauge.streaming.alarm_bursts import BURSTS_TABLE, keep_alarm_bursts
from opsgauge.streaming.app_health import HOURLY_TABLE, keep_app_health_hourly
from opsgauge.streaming.employee_requests import start_employee_request_stream
from opsgauge.streaming.endpoint_state import STATE_TABLE, keep_endpoint_state
from opsgauge.streaming.feed_lines import land_feed_lines, landed_line_counts
from opsgauge.streaming.runner import FileStream
from opsgauge.streaming.segment_loss import ALERTS_TABLE, keep_segment_loss_alerts
from opsgauge.workforce.reports import SUMMARY_DOCUMENT, flatten_summary_entries
from opsgauge.workforce.store import StaffStore

DELIVERIES = 3


def stream_land_feed_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Return counts of ingested and quarantined lines per feed, batch date and outcome."""
    return landed_line_counts(
        _replay_as_stream(
            Archive(spark, archive).table(UNPARSED_LINES), land_feed_lines
        )
    )


def stream_app_health_hourly(spark: SparkSession, archive: str) -> DataFrame:
    """Return hourly health per application, computed from deduplicated reports."""
    warehouse = _replay_as_stream(
        Archive(spark, archive).table("app_sessions"), keep_app_health_hourly
    )
    return warehouse.read(GOLD, HOURLY_TABLE).drop(
        "score_sum", "response_sum", EVENT_DATE
    )


def stream_segment_loss_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Return the one-hour sliding windows in which a segment's packet loss was unhealthy."""
    warehouse = _replay_as_stream(
        Archive(spark, archive).table("segment_flows"), keep_segment_loss_alerts
    )
    return warehouse.read(GOLD, ALERTS_TABLE).drop(EVENT_DATE)


def stream_endpoint_state(spark: SparkSession, archive: str) -> DataFrame:
    """Return each device's latest state and the time it was last compliant."""
    warehouse = _replay_as_stream(
        Archive(spark, archive).table("endpoint_snapshots"), keep_endpoint_state
    )
    return warehouse.read(GOLD, STATE_TABLE)


def stream_alarm_bursts(spark: SparkSession, archive: str) -> DataFrame:
    """Return the alarm bursts for each device."""
    warehouse = _replay_as_stream(
        Archive(spark, archive).table("network_events"), keep_alarm_bursts
    )
    return warehouse.read(GOLD, BURSTS_TABLE).drop(EVENT_DATE)


def stream_employee_requests(spark: SparkSession, archive: str) -> DataFrame:
    """Return the outcome of every employee request."""
    outcomes = StaffStore(
        _run_request_stream(spark, archive), ARCHIVE_SETTINGS
    ).outcomes.read()
    return outcomes.select("request_no", "request_type", "employee_id", "outcome")


def stream_staff_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Return the flattened entries of the final staff summary document and the number of requests it reflects."""
    return flatten_summary_entries(
        _run_request_stream(spark, archive).read(GOLD, SUMMARY_DOCUMENT)
    )


def _run_request_stream(spark: SparkSession, archive: str) -> Warehouse:
    tables = Archive(spark, archive)
    employees = tables.table("employees")
    departments = tables.table("departments")
    return _replay_as_stream(
        tables.table("employee_requests"),
        lambda stream: start_employee_request_stream(stream, employees, departments),
        sequence="request_no",
    )


def _replay_as_stream(
    df: DataFrame,
    job: Callable[[FileStream], StreamingQuery],
    sequence: str = BATCH_DATE,
) -> Warehouse:
    """Write ``df`` in ascending ranges of the date or numeric ``sequence`` column, running the job after each chunk."""
    spark = df.sparkSession
    stream = FileStream(
        scratch_folder(spark, "inbox"), Warehouse.scratch(spark), ARCHIVE_SETTINGS
    )
    for chunk in _split_into_ranges(df, sequence):
        chunk.write.mode("append").parquet(stream.inbox)
        job(stream).awaitTermination()
    return stream.warehouse


def _split_into_ranges(df: DataFrame, sequence: str) -> list[DataFrame]:
    lower, upper = df.agg(F.min(sequence), F.max(sequence)).first()
    if lower == upper:
        return [df]
    column = F.col(sequence)
    bounds = sorted(
        {lower + (upper - lower) * n // DELIVERIES for n in range(1, DELIVERIES)}
    )
    inner_predicates = [
        (column > start) & (column <= end) for start, end in pairwise(bounds)
    ]
    return [
        df.filter(predicate)
        for predicate in (column <= bounds[0], *inner_predicates, column > bounds[-1])
    ]
