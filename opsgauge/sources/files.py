"""Read a feed's daily files with a declared schema and add lineage columns.

A feed's deliveries are stored in ``<raw_root>/<feed>/``. Each is a file, or a folder of part files, with its batch
date in its name, such as ``tickets_20240130.csv`` or ``batch=20240130/``. Deliveries with the word ``resent`` in
their name are corrections: they supersede the original deliveries for that batch date.
"""

import logging
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import TypeVar

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from opsgauge.sources.feeds import Feed, Format
from opsgauge.sources.filesystem import Folder
from opsgauge.sources.lines import parse_feed_lines

log = logging.getLogger(__name__)

Reader = TypeVar("Reader", DataFrameReader, DataStreamReader)

BATCH_DATE = "batch_date"
# Sort key that orders a day's records by arrival.
ARRIVAL = "_arrival"
# The column that flags correction records, and the filename marker that identifies a correction.
IS_RESENT, RESENT = "_is_resent", "resent"

# Quotes inside a quoted field are escaped by doubling, and backslashes are literal.
CSV_DIALECT = {"header": "true", "escape": '"'}

_DATE_IN_NAME = r"^.*?(?<![0-9])([0-9]{4})([0-9]{2})([0-9]{2})(?![0-9]).*"
_RESENT_IN_NAME = rf"(?<![A-Za-z]){RESENT}(?![A-Za-z])"


@dataclass(frozen=True)
class Deliveries:
    """A feed's input files or folders for a set of batch dates."""

    spark: SparkSession
    feed_name: str
    paths: Sequence[str]
    days: Sequence[date]

    @classmethod
    def find(
        cls,
        spark: SparkSession,
        raw_root: str,
        feed_name: str,
        batch_dates: Collection[date] | None = None,
    ) -> "Deliveries":
        """Find deliveries for the given dates (all by default). Not every feed is daily, so a date may have none."""
        feed_path = f"{raw_root.rstrip('/')}/{feed_name}"
        date_by_name = {
            name: _parse_filename_date(name)
            for name in Folder(spark, feed_path).names()
        }
        selected = {
            name: day
            for name, day in date_by_name.items()
            if day and (batch_dates is None or day in batch_dates)
        }
        corrections = {
            name: day
            for name, day in selected.items()
            if re.search(_RESENT_IN_NAME, name)
        }
        corrected_days = set(corrections.values())
        paths = [
            f"{feed_path}/{name}"
            for name, day in selected.items()
            if name in corrections or day not in corrected_days
        ]
        return cls(spark, feed_name, paths, sorted(set(selected.values())))

    def records(self, feed: Feed, ingested_at: datetime) -> DataFrame:
        """Read typed records and add lineage columns."""

        def read_files(feed_config: Feed, file_filter: Column) -> DataFrame:
            df = configure_feed_reader(self._reader(), feed_config).load(
                list(self.paths)
            )
            return self._with_lineage(df.filter(file_filter), ingested_at)

        if feed.format is Format.CSV and (
            multiline_files := self._files_with_multiline_cells()
        ):
            is_multiline = F.col("_metadata.file_path").isin(multiline_files)
            return read_files(feed, ~is_multiline).union(
                read_files(replace(feed, format=Format.MULTILINE_CSV), is_multiline)
            )
        df = read_files(feed, F.lit(True))
        return df if feed.format.is_csv else parse_feed_lines(df, feed)

    def lines(self, ingested_at: datetime) -> DataFrame:
        """Read raw lines into the ``line`` column and add lineage columns."""
        return self._with_lineage(
            _configure_line_reader(self._reader()).load(list(self.paths)), ingested_at
        )

    def inferred_records(self, ingested_at: datetime) -> DataFrame:
        """Read JSON lines with schema inference to explore a new feed. Inference costs an extra pass."""
        return self._with_lineage(self._reader().json(list(self.paths)), ingested_at)

    def _files_with_multiline_cells(self) -> list[str]:
        """Find CSV files with multi-line quoted fields, which are not splittable. Warn about any unbalanced quotes.

        Files with an unclosed quote are excluded, because reading them line by line loses only the malformed line.
        """
        lines_df = _configure_line_reader(self._reader()).load(list(self.paths))
        unbalanced_df = lines_df.filter(
            F.col("line").contains('"') & (F.regexp_count("line", F.lit('"')) % 2 == 1)
        )
        counts = unbalanced_df.groupBy("_metadata.file_path").count().collect()
        for file_path, count in counts:
            log.warning("%s has %d lines with an unbalanced quote", file_path, count)
        return [file_path for file_path, count in counts if count % 2 == 0]

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", "true")

    def _with_lineage(self, df: DataFrame, ingested_at: datetime) -> DataFrame:
        file_path = F.col("_metadata.file_path")
        relative_path = F.substring_index(file_path, f"/{self.feed_name}/", -1)
        delivery_name = F.url_decode(F.substring_index(relative_path, "/", 1))
        delivery_date = F.regexp_replace(delivery_name, _DATE_IN_NAME, "$1-$2-$3").cast(
            "date"
        )
        any_resent = any(RESENT in path for path in self.paths)
        return df.withColumns(
            {
                "_ingested_at": F.lit(ingested_at),
                "_source_file": file_path,
                IS_RESENT: F.lit(any_resent)
                & F.substring_index(relative_path, "/", 1).rlike(_RESENT_IN_NAME),
                # A retried task reads the same block in the same order, so the row ID is stable.
                ARRIVAL: arrival_order(
                    relative_path,
                    F.col("_metadata.file_block_start"),
                    F.monotonically_increasing_id(),
                ),
                BATCH_DATE: (
                    F.lit(self.days[0]) if len(self.days) == 1 else delivery_date
                ),
            }
        )


def configure_feed_reader(reader: Reader, feed: Feed) -> Reader:
    """Configure a batch or streaming reader to return typed columns for CSV feeds and raw lines for all others."""
    if not feed.format.is_csv:
        return _configure_line_reader(reader)
    # Files read in multiLine mode are not splittable, so enable it only for feeds that need it.
    is_multiline = feed.format is Format.MULTILINE_CSV
    return (
        reader.format("csv")
        .schema(feed.schema)
        .options(**CSV_DIALECT, multiLine=is_multiline)
    )


def arrival_order(file_path: Column, block_offset: Column, row_id: Column) -> Column:
    """Build the sort key that orders records by arrival within a batch date."""
    return F.struct(
        file_path.alias("file"),
        block_offset.cast("long").alias("block"),
        row_id.alias("row"),
    )


def _configure_line_reader(reader: Reader) -> Reader:
    return reader.format("text").schema("line string").option("lineSep", "\n")


def _parse_filename_date(filename: str) -> date | None:
    match = re.search(_DATE_IN_NAME, filename)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None
