"""The daily refresh pipeline: raw files to bronze, bronze to silver, and silver to gold."""

import logging
import time
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsgauge.functions.times import EVENT_DATE, event_date
from opsgauge.gold.status import ingestion_status
from opsgauge.operators.documents import union_all
from opsgauge.operators.merge import clustered_by_day
from opsgauge.plans.families import CORE_TABLES, INGESTION_STATUS, Family
from opsgauge.session import run_concurrently
from opsgauge.settings import Settings
from opsgauge.silver.steps import Scope
from opsgauge.sources.feeds import Feed
from opsgauge.sources.files import BATCH_DATE, Deliveries
from opsgauge.sources.warehouse import BRONZE, GOLD, LAYERS, SILVER, Warehouse

log = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """Raised when a table write fails. The table keeps its previous data, and downstream stages do not run."""

    def __init__(self, layer: str, table: str):
        super().__init__(f"The refresh stopped at {layer}.{table}")
        self.layer, self.table = layer, table


def refresh(
    spark: SparkSession,
    family: Family,
    raw_root: str,
    warehouse_root: str,
    settings: Settings,
    batch_dates: Collection[date] | None = None,
    feeds: Collection[str] | None = None,
    stages: Collection[str] = LAYERS,
    scope: Scope = Scope.STANDARD,
    extra_tables: bool = False,
) -> Warehouse:
    """Run a family's pipeline from daily files to gold tables and return the warehouse.

    ``batch_dates`` and ``feeds`` default to all. Each of the ``stages`` can run independently on the stored output of
    the previous stage. ``scope`` controls how much of bronze the silver stage reads, and ``extra_tables`` adds the
    trend and traffic tables to the eight core tables.

    Raises ``StepFailed`` on the first write error. Completed writes are kept, and the job is always safe to rerun.
    """
    unknown = set(stages) - set(LAYERS)
    if unknown:
        raise ValueError(f"Unknown stages: {', '.join(sorted(unknown))}")
    job = Refresh(family, Warehouse(spark, warehouse_root), settings, feeds)
    if BRONZE in stages:
        job.land(raw_root, batch_dates)
    if SILVER in stages:
        job.clean(scope)
    if GOLD in stages:
        job.aggregate(extra_tables)
    return job.warehouse


@dataclass(frozen=True)
class Refresh:
    """Runs the three stages for some or all of a family's feeds. Tables within a stage are written concurrently."""

    family: Family
    warehouse: Warehouse
    settings: Settings
    only_feeds: Collection[str] | None = None

    def __post_init__(self) -> None:
        unknown = set(self.only_feeds or ()) - {feed.name for feed in self.family.feeds}
        if unknown:
            raise ValueError(
                f"Family {self.family.label} has no feed {', '.join(sorted(unknown))}"
            )

    @property
    def feeds(self) -> dict[str, Feed]:
        return {
            f.name: f
            for f in self.family.feeds
            if self.only_feeds is None or f.name in self.only_feeds
        }

    def land(self, raw_root: str, batch_dates: Collection[date] | None = None) -> None:
        """Ingest raw files into bronze, overwriting the partition for each batch date."""

        def ingest_feed(name: str) -> None:
            deliveries = Deliveries.find(
                self.warehouse.spark, raw_root, name, batch_dates
            )
            df = deliveries.records(self.feeds[name], self.settings.as_of)
            self.warehouse.table(BRONZE, name).replace_days(
                df, BATCH_DATE, deliveries.days
            )

        self._write_tables(BRONZE, ingest_feed, self.feeds)

    def clean(self, scope: Scope = Scope.STANDARD) -> None:
        """Update the silver tables from bronze."""

        def clean_feed(name: str) -> None:
            bronze = self.warehouse.table(BRONZE, name)
            silver = self.warehouse.table(SILVER, name)
            self.family.silver[name].update(bronze, silver, self.settings, scope)

        self._write_tables(SILVER, clean_feed, self.feeds)

    def aggregate(self, extra_tables: bool = False) -> None:
        """Overwrite the gold tables built from these feeds. Schemas cannot change because dashboards depend on them."""
        names = [
            name
            for name, step in self.family.gold.items()
            if (extra_tables or name in CORE_TABLES)
            and (
                step.feed in self.feeds
                or (step.enriched_by in self.feeds and self._has_silver(step.feed))
            )
        ]

        def publish(name: str) -> None:
            store_gold(self.warehouse, self.family, name, self._gold_rows(name))

        self._write_tables(GOLD, publish, [*names, INGESTION_STATUS])

    def silver(self, feed: str) -> DataFrame:
        """Read a feed's silver table, with age columns computed as of the run date."""
        return self.family.silver[feed].read(
            self.warehouse.table(SILVER, feed), self.settings
        )

    def _gold_rows(self, name: str) -> DataFrame:
        if name == INGESTION_STATUS:
            return stored_ingestion_status(self.warehouse, self.family, self.settings)
        step = self.family.gold[name]
        inputs = [self.silver(step.feed)]
        if step.enriched_by:
            inputs.append(
                self.silver(step.enriched_by)
                if self._has_silver(step.enriched_by)
                else None
            )
        return step.build(*inputs, self.settings)

    def _has_silver(self, feed: str) -> bool:
        return self.warehouse.table(SILVER, feed).exists()

    def _write_tables(
        self, layer: str, write: Callable[[str], None], names: Iterable[str]
    ) -> None:
        def write_and_log(name: str) -> None:
            start_time = time.monotonic()
            try:
                write(name)
            except Exception as error:
                raise StepFailed(layer, name) from error
            log.info(
                "Wrote %s.%s in %.1f s", layer, name, time.monotonic() - start_time
            )

        run_concurrently(self.warehouse.spark, write_and_log, names)


def store_gold(warehouse: Warehouse, family: Family, name: str, df: DataFrame) -> None:
    """Overwrite one of a family's gold tables, partitioning by date if it is a time-series table."""
    timestamp_col = family.gold[name].dated_by if name in family.gold else None
    if timestamp_col:
        df = clustered_by_day(df.select("*", event_date(timestamp_col)), EVENT_DATE)
    warehouse.table(GOLD, name).overwrite(
        df, EVENT_DATE if timestamp_col else None, replace_schema=False
    )


def stored_ingestion_status(
    warehouse: Warehouse, family: Family, settings: Settings
) -> DataFrame:
    """Compute the ingestion status of a family's feeds from its stored bronze tables."""
    return ingestion_status(
        warehouse.spark,
        family.feeds,
        lambda feed: warehouse.read(BRONZE, feed.name),
        settings,
    )


def row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every table in the warehouse."""

    def count_rows(table_id: tuple[str, str]) -> DataFrame:
        layer, name = table_id
        label_cols = F.lit(layer).alias("layer"), F.lit(name).alias("table_name")
        return warehouse.read(layer, name).agg(
            *label_cols, F.count("*").alias("row_count")
        )

    table_ids = [(layer, name) for layer in LAYERS for name in warehouse.names(layer)]
    return union_all(run_concurrently(warehouse.spark, count_rows, table_ids))
