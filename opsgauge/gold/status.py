"""Pipeline status: ingestion statistics per feed and readiness checks for the gold tables."""

from collections.abc import Callable, Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsgauge.functions.numbers import total
from opsgauge.gold.stamps import as_of_date_column, as_of_timestamp_column
from opsgauge.session import create_local_dataframe, run_concurrently
from opsgauge.settings import Settings
from opsgauge.sources.feeds import Feed
from opsgauge.sources.files import BATCH_DATE
from opsgauge.sources.tables import TableNotFound
from opsgauge.sources.warehouse import BRONZE, SILVER

_READ_ERRORS = (TableNotFound, PySparkException, Py4JJavaError)

_FEED_STATS_SCHEMA = """source_name string, source_type string, total_records bigint, last_batch date,
    records_last_batch bigint, total_records_today bigint, error_message string"""
_TABLE_STATS_SCHEMA = (
    "table_name string, readable boolean, row_count bigint, error_message string"
)


def ingestion_status(
    spark: SparkSession,
    feeds: Sequence[Feed],
    read_bronze: Callable[[Feed], DataFrame],
    settings: Settings,
) -> DataFrame:
    """Return record counts per feed. Unreadable or empty feeds are marked FAILED with an error message.

    Each table is counted in a separate Spark job so that one failure does not affect the others.
    """

    def collect_feed_stats(feed: Feed) -> dict[str, Any]:
        metadata = {"source_name": feed.name, "source_type": feed.source_type}
        try:
            counts = _count_bronze_records(read_bronze(feed), settings).first().asDict()
        except _READ_ERRORS as error:
            return metadata | {"error_message": _format_error(error)}
        return metadata | (
            counts
            if counts["total_records"]
            else {"error_message": "No record has landed yet"}
        )

    is_active = F.isnull("error_message")
    return create_local_dataframe(
        spark, run_concurrently(spark, collect_feed_stats, feeds), _FEED_STATS_SCHEMA
    ).select(
        "source_name",
        "source_type",
        F.when(is_active, "ACTIVE").otherwise("FAILED").alias("status"),
        F.zeroifnull("total_records").alias("total_records"),
        "last_batch",
        F.zeroifnull("records_last_batch").alias("records_last_batch"),
        F.zeroifnull("total_records_today").alias("total_records_today"),
        F.when(is_active, settings.nominal_quality("source_name"))
        .otherwise(0.0)
        .alias("data_quality_score"),
        F.when(is_active, settings.nominal_latency_ms("source_name"))
        .otherwise(0)
        .cast("long")
        .alias("latency_ms"),
        F.concat(F.lit(f"{BRONZE}."), "source_name").alias("bronze_table"),
        F.concat(F.lit(f"{SILVER}."), "source_name").alias("silver_table"),
        "error_message",
        as_of_timestamp_column(settings, "last_ingestion_at"),
        F.date_add(F.lit(settings.today), 1).alias("next_scheduled_at"),
        as_of_date_column(settings),
    )


def table_readiness(
    spark: SparkSession, table_names: Sequence[str], prefix: str
) -> DataFrame:
    """Return the row count of each table, read as ``<prefix><name>``, and the number of readable tables."""

    def collect_table_stats(name: str) -> dict[str, Any]:
        try:
            return {
                "table_name": name,
                "readable": True,
                "row_count": spark.table(prefix + name).count(),
            }
        except _READ_ERRORS as error:
            return {
                "table_name": name,
                "readable": False,
                "error_message": _format_error(error),
            }

    table_stats = run_concurrently(spark, collect_table_stats, table_names)
    ready_count = sum(stats["readable"] for stats in table_stats)
    summary = {
        "ready_tables": F.lit(ready_count).cast("long"),
        "all_ready": F.lit(ready_count == len(table_names)),
    }
    return create_local_dataframe(spark, table_stats, _TABLE_STATS_SCHEMA).withColumns(
        summary
    )


def _count_bronze_records(bronze: DataFrame, settings: Settings) -> DataFrame:
    daily_counts = bronze.groupBy(BATCH_DATE).agg(F.count("*").alias("records"))
    return daily_counts.agg(
        total("records").alias("total_records"),
        F.max(BATCH_DATE).alias("last_batch"),
        F.max_by("records", BATCH_DATE).alias("records_last_batch"),
        total(F.when(F.col(BATCH_DATE) == settings.today, F.col("records"))).alias(
            "total_records_today"
        ),
    )


def _format_error(error: Exception) -> str:
    first_line = str(error).partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"
