"""Parquet archive of all feeds and the staff tables, with raw values preserved as delivered.

It can be queried in place, or replayed as daily files to backfill a warehouse through the regular jobs.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsgauge.functions.times import format_compact_date
from opsgauge.session import unsorted_writes
from opsgauge.settings import Settings
from opsgauge.sources.feeds import Feed, Format
from opsgauge.sources.files import ARRIVAL, BATCH_DATE, CSV_DIALECT, IS_RESENT, RESENT
from opsgauge.sources.filesystem import Folder
from opsgauge.sources.lines import parse_feed_lines

# Defaults for queries given only an archive folder. ``as_of`` is the end of the sample archives' last day.
ARCHIVE_SETTINGS = Settings(as_of=datetime(2024, 1, 30, 23, 59, 59, tzinfo=UTC))
ARCHIVE_DAYS = 35

UNPARSED_LINES = "feed_lines"
TRACED_SESSIONS = "traced_sessions"

# Feeds that share a table, with ``feed`` as the discriminator column. Every other feed has a table of the same name.
SHARED_TABLES = {
    "dns_queries": UNPARSED_LINES,
    "infra_alerts": UNPARSED_LINES,
    "ip_flows": UNPARSED_LINES,
    "app_transactions": "probe_counters",
    "interface_throughput": "probe_counters",
}

# Maps a feed to the table containing its corrected daily batches.
CORRECTION_TABLES = {"endpoint_snapshots": "resent_snapshots"}

# Raw lines do not include their record number, so file order must be preserved where a merge uses it as a tiebreaker.
_REPLAYED_IN_ORDER = ("infra_alerts",)

# Compressed and multi-line files are not splittable (one task reads the whole file), so cap the records per file.
RECORDS_PER_FILE = 250_000

_CELLS_AS_GIVEN = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Archive:
    """A folder with one ``<table>.parquet`` file or folder per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def landed(self, feed: Feed) -> DataFrame:
        """Return the bronze rows that ingesting the feed's files would produce, without intermediate files."""
        df = self._delivered(feed)
        if _is_unparsed(feed):
            return parse_feed_lines(df.withColumnRenamed("record_no", ARRIVAL), feed)
        return normalize_as_landed(df, feed)

    def replay(
        self,
        feed: Feed,
        raw_root: str,
        days: Column | None = None,
        compressed: bool = False,
    ) -> None:
        """Write the feed's rows, unchanged, to a new ``<raw_root>/<feed>/batch=<yyyyMMdd>/`` in its source format.

        ``days`` is an optional filter on ``batch_date``. ``compressed`` writes LZ4 files for Spark to read back.
        """
        if Folder(self.spark, raw_root).holds(feed.name):
            raise FileExistsError(f"{raw_root} already holds {feed.name}")
        df = self._delivered(feed)
        _write_files(
            df if days is None else df.filter(days), feed, raw_root, compressed
        )

    def replay_corrections(
        self, feed: Feed, raw_root: str, compressed: bool = False
    ) -> None:
        """Append the feed's corrected daily batches, if any, as ``batch=<yyyyMMdd>-resent/`` partitions."""
        if feed.name in CORRECTION_TABLES:
            _write_files(
                self.table(CORRECTION_TABLES[feed.name]),
                feed,
                raw_root,
                compressed,
                f"-{RESENT}",
            )

    def _delivered(self, feed: Feed) -> DataFrame:
        df = self.table(SHARED_TABLES.get(feed.name, feed.name))
        if feed.name in SHARED_TABLES:
            df = df.filter(F.col("feed") == feed.name)
        columns = (
            ["record_no", "line"]
            if _is_unparsed(feed)
            else StructType.fromDDL(feed.schema).names
        )
        return df.select(*columns, BATCH_DATE)


def normalize_as_landed(records: DataFrame, feed: Feed) -> DataFrame:
    """Normalize typed records to match those read from the feed's files: CSV reads empty strings as null."""
    if feed.format.is_csv:
        records = records.replace("", None)
    return records.withColumns({ARRIVAL: F.lit(0), IS_RESENT: F.lit(False)})


def _write_files(
    df: DataFrame, feed: Feed, raw_root: str, compressed: bool, suffix: str = ""
) -> None:
    """Write rows partitioned by batch date, avoiding a shuffle unless the feed requires ordering."""
    df = df.withColumn(
        "batch", F.concat(format_compact_date(BATCH_DATE), F.lit(suffix))
    ).drop(BATCH_DATE)
    if feed.name in _REPLAYED_IN_ORDER:
        df = df.orderBy("batch", "record_no")
    folder = f"{raw_root.rstrip('/')}/{feed.name}"
    writer = (
        (df.select("batch", "line") if _is_unparsed(feed) else df)
        .write.mode("append")
        .partitionBy("batch")
    )
    writer = writer.options(
        maxRecordsPerFile=RECORDS_PER_FILE, compression="lz4" if compressed else "none"
    )
    with unsorted_writes(df.sparkSession):
        if _is_unparsed(feed):
            writer.text(folder)
        elif feed.format is Format.JSON_LINES:
            writer.json(folder)
        else:
            writer.csv(folder, **_CELLS_AS_GIVEN, **CSV_DIALECT)


def _is_unparsed(feed: Feed) -> bool:
    return SHARED_TABLES.get(feed.name) == UNPARSED_LINES
