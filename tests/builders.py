"""Build small test tables from dictionaries that specify only the fields relevant to a test."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opsgauge.session import create_local_dataframe
from opsgauge.silver.steps import SILVER_STEPS
from opsgauge.sources.archive import (
    ARCHIVE_SETTINGS,
    SHARED_TABLES,
    normalize_as_landed,
)
from opsgauge.sources.feeds import APP_TRANSACTIONS, FEEDS
from opsgauge.streaming.feed_lines import LINE_SCHEMA
from opsgauge.workforce.model import REQUEST_SCHEMA

Rows = Sequence[Mapping[str, Any]]

SETTINGS = ARCHIVE_SETTINGS
TODAY = SETTINGS.today

SCHEMAS = {
    **{name: f"{feed.schema}, batch_date date" for name, feed in FEEDS.items()},
    "resent_snapshots": f"{FEEDS['endpoint_snapshots'].schema}, batch_date date",
    "traced_sessions": f"{FEEDS['app_sessions'].schema}, client_ip string, gateway_ip string, batch_date date",
    "feed_lines": LINE_SCHEMA,
    "probe_counters": f"""feed string, {APP_TRANSACTIONS.schema}, octets_in bigint, octets_out bigint,
        packets_in bigint, packets_out bigint, peak_bytes_out bigint, batch_date date""",
    "employees": """employee_id string, first_name string, last_name string, full_name string, department string,
        job_title string, salary decimal(18,2), salary_band string, hire_date date, location string, status string,
        processed_at timestamp_ntz""",
    "employee_requests": REQUEST_SCHEMA,
    "departments": "department string, dept_name string, division string",
}


def january(day: int) -> date:
    return date(2024, 1, day)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after the start of 10 January 2024."""
    return datetime(2024, 1, 10) + timedelta(seconds=seconds)


def iso_timestamp_at(seconds: float) -> str:
    return timestamp_at(seconds).isoformat() + "Z"


def make_dns_line(
    timestamp: str = "Jan 10 00:00:00",
    client: str = "192.0.2.7",
    domain: str = "www.shop.example",
    ms: str = "3.25",
) -> str:
    """Build a synthetic DNS resolver log line."""
    return f"{timestamp} ns1.example named[77]: client {client}#53: query: {domain} IN A response: NOERROR ({ms}ms)"


def table(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return create_local_dataframe(spark, _fill_defaults(rows), SCHEMAS[name])


def make_cleaned_df(spark: SparkSession, feed: str, rows: Rows) -> DataFrame:
    """Apply the feed's silver cleaning step to rows numbered in input order."""
    return SILVER_STEPS[feed].clean(
        normalize_as_landed(table(spark, feed, rows), FEEDS[feed]), SETTINGS
    )


def write_table(path: Path, name: str, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            _fill_defaults(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        ),
        path,
    )


def write_archive(folder: Path, **tables: Rows) -> str:
    """Write a Parquet archive and return its path. Unspecified tables are written empty."""
    for name in SCHEMAS.keys() - SHARED_TABLES.keys():
        write_table(folder / "archive" / f"{name}.parquet", name, tables.get(name, []))
    return str(folder / "archive")


def _fill_defaults(rows: Rows) -> list[dict[str, Any]]:
    return [
        {
            "record_no": row_no,
            "request_no": row_no,
            "batch_date": TODAY,
            "received_at": timestamp_at(row_no),
            **row,
        }
        for row_no, row in enumerate(rows, start=1)
    ]
