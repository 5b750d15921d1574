"""Stream raw syslog and JSON lines into bronze tables, quarantining lines that cannot be parsed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsgauge.functions.columns import (
    ColumnOrName,
    with_column_computed_once,
    is_blank_line,
)
from opsgauge.operators.documents import union_all
from opsgauge.operators.merge import clustered_by_day
from opsgauge.session import materialize, run_concurrently
from opsgauge.sources.feeds import DNS_QUERIES, INFRA_ALERTS, IP_FLOWS
from opsgauge.sources.files import ARRIVAL, BATCH_DATE, arrival_order
from opsgauge.sources.increments import append_by_day
from opsgauge.sources.lines import parse_feed_record, is_json_object
from opsgauge.sources.warehouse import BRONZE, Warehouse
from opsgauge.streaming.runner import FileStream

LINE_SCHEMA = f"record_no bigint, feed string, line string, {BATCH_DATE} date"
LINE_FEEDS = (DNS_QUERIES, INFRA_ALERTS, IP_FLOWS)

QUARANTINE = "quarantined_lines"
# Valid JSON from any other feed is stored as raw text until that feed has a schema.
OTHER_FEEDS = "other_feed_lines"

PARSED = "PARSED"
BLANK = "BLANK"
MALFORMED = "MALFORMED"


def land_feed_lines(stream: FileStream) -> StreamingQuery:
    """Append each line to exactly one table: its feed's bronze table, or the quarantine table with a reason."""
    lines = stream.read(LINE_SCHEMA).withColumns(
        {
            "_ingested_at": F.current_timestamp(),
            "_source_file": F.col("_metadata.file_path"),
            ARRIVAL: arrival_order(F.lit(""), F.lit(0), F.col("record_no")),
        }
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dfs_by_table = _route_lines(batch_df, stream)

        def append_to_table(table_name: str) -> None:
            table = stream.warehouse.table(BRONZE, table_name)
            if not table.has_reached(batch_id):
                append_by_day(table, dfs_by_table[table_name], BATCH_DATE, batch_id)

        run_concurrently(stream.warehouse.spark, append_to_table, dfs_by_table)

    return stream.start("land_feed_lines", lines, process_batch)


def landed_line_counts(warehouse: Warehouse) -> DataFrame:
    """Return the ingested line count and record number range per feed, batch date and outcome."""
    parsed_dfs = [
        warehouse.read(BRONZE, feed.name).withColumn("feed", F.lit(feed.name))
        for feed in LINE_FEEDS
    ]
    parsed_dfs.append(warehouse.read(BRONZE, OTHER_FEEDS))
    all_dfs = [df.withColumn("outcome", F.lit(PARSED)) for df in parsed_dfs] + [
        warehouse.read(BRONZE, QUARANTINE)
    ]
    lines = union_all(
        df.select("feed", BATCH_DATE, "outcome", "record_no") for df in all_dfs
    )
    return lines.groupBy("feed", BATCH_DATE, "outcome").agg(
        F.count("*").alias("line_count"),
        F.min("record_no").alias("first_record"),
        F.max("record_no").alias("last_record"),
    )


def _route_lines(lines: DataFrame, stream: FileStream) -> dict[str, DataFrame]:
    """Split a batch into one DataFrame per target table, clustered by day. Lines are read and parsed only once."""
    feed_col, parsed_df = F.col("feed"), lines
    for feed in LINE_FEEDS:
        parsed_df = with_column_computed_once(
            parsed_df,
            feed.name,
            F.when(feed_col == feed.name, parse_feed_record(stream.configured(feed))),
        )
    feed_names = [feed.name for feed in LINE_FEEDS]
    is_other_feed = (feed_col.isNull() | ~feed_col.isin(feed_names)) & is_json_object(
        "line"
    )
    target = F.coalesce(
        *(F.when(F.isnotnull(name), name) for name in feed_names),
        F.when(is_other_feed, OTHER_FEEDS),
    )
    parsed_df = with_column_computed_once(
        parsed_df, "table", F.coalesce(target, F.lit(QUARANTINE))
    )
    parsed_df = parsed_df.withColumn(
        "line", F.when(~F.col("table").isin(feed_names), F.col("line"))
    )
    materialized_df = materialize(parsed_df, stream.warehouse.spark)

    def select_for_table(table_name: str, *columns: ColumnOrName) -> DataFrame:
        return clustered_by_day(
            materialized_df.filter(F.col("table") == table_name).select(*columns),
            BATCH_DATE,
        )

    outcome = F.when(is_blank_line("line"), BLANK).otherwise(MALFORMED).alias("outcome")
    return {
        **{
            name: select_for_table(
                name, f"{name}.*", *lines.drop("feed", "line").columns
            )
            for name in feed_names
        },
        OTHER_FEEDS: select_for_table(OTHER_FEEDS, *lines.columns),
        QUARANTINE: select_for_table(QUARANTINE, *lines.columns, outcome),
    }
