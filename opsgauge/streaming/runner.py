"""Shared file source, warehouse and trigger handling for streaming jobs.

Late data is never dropped, so no job sets a watermark. Unbounded state is therefore kept in date-partitioned
tables rather than in Spark's state store, and each micro-batch rewrites only the affected partitions. Each table
commits its progress atomically with its data, so replaying a batch after a restart is idempotent.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from opsgauge.functions.times import EVENT_DATE, utc_date
from opsgauge.operators.merge import clustered_by_day, days_in
from opsgauge.session import materialize, temporary_scratch
from opsgauge.settings import Settings
from opsgauge.sources.archive import normalize_as_landed
from opsgauge.sources.feeds import Feed
from opsgauge.sources.files import BATCH_DATE, configure_feed_reader
from opsgauge.sources.lines import parse_feed_lines
from opsgauge.sources.tables import Table
from opsgauge.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FileStream:
    """A streaming job's source, sink and trigger. Without an ``interval``, the job processes available files and stops.

    Input files are Parquet with the archive table schemas. With ``raw_files``, a single-feed job reads the feed's raw
    JSON or CSV files instead. ``file_keys`` holds per-feed overrides for JSON keys that a collector names differently.
    """

    inbox: str
    warehouse: Warehouse
    settings: Settings
    interval: str | None = None
    max_files_per_batch: int | None = None
    raw_files: bool = False
    file_keys: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def configured(self, feed: Feed) -> Feed:
        return replace(feed, file_keys=self.file_keys.get(feed.name, feed.file_keys))

    def batch_settings(self) -> Settings:
        """Return the settings for one micro-batch. Long-running jobs use wall-clock time for ``as_of``."""
        return (
            replace(self.settings, as_of=datetime.now(UTC))
            if self.interval
            else self.settings
        )

    def read(self, schema: str) -> DataFrame:
        return self._reader().schema(schema).parquet(self.inbox)

    def read_feed(self, feed: Feed) -> DataFrame:
        """Read a feed as a stream with its bronze schema, so the batch cleaning transformations can be reused."""
        if not self.raw_files:
            return normalize_as_landed(
                self.read(f"{feed.schema}, {BATCH_DATE} date"), feed
            )
        df = configure_feed_reader(self._reader(), feed).load(
            self.inbox, recursiveFileLookup=True
        )
        df = df.withColumn(BATCH_DATE, utc_date("_metadata.file_modification_time"))
        return normalize_as_landed(
            df if feed.format.is_csv else parse_feed_lines(df, self.configured(feed)),
            feed,
        )

    def start(
        self,
        name: str,
        df: DataFrame,
        on_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume a job. Its checkpoint is stored in the warehouse, with the tables whose progress it matches."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_scratch(self.warehouse.spark):
                on_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", f"{self.warehouse.root}/checkpoints/{name}"
        ).start()

    def _reader(self) -> DataStreamReader:
        reader = self.warehouse.spark.readStream
        return (
            reader.option("maxFilesPerTrigger", self.max_files_per_batch)
            if self.max_files_per_batch
            else reader
        )


def merge_partial_aggregates(
    table: Table,
    partials: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
    progress: int,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Idempotently merge partial aggregates into the table by ``keys`` and ``event_date``.

    ``finish`` can add columns derived from the merged aggregates.
    """
    if table.has_reached(progress):
        return
    partials = materialize(partials, table.spark)
    days = days_in(partials, EVENT_DATE)
    if table.exists():
        partials = table.read(days).select(*partials.columns).unionByName(partials)
    merged_df = partials.groupBy(*keys, EVENT_DATE).agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )
    table.replace_days(
        clustered_by_day(finish(merged_df), EVENT_DATE), EVENT_DATE, days, progress
    )


def recompute_changed_days(
    source: Table, target: Table, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Recompute the target's date partitions whose source data has changed since the target was last written."""
    source_version = source.version()
    last_processed = target.version().progress
    if last_processed < source_version.number:
        days = source_version.days_after(last_processed)
        target.replace_days(
            clustered_by_day(transform(source.read(days)), EVENT_DATE),
            EVENT_DATE,
            days,
            source_version.number,
        )
