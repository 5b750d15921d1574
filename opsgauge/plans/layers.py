"""Access bronze, silver and gold tables by name, read from warehouses or computed lazily from an archive."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsgauge.gold.status import ingestion_status
from opsgauge.operators.documents import union_all
from opsgauge.plans.families import FAMILIES, INGESTION_STATUS, Family
from opsgauge.session import run_concurrently
from opsgauge.settings import Settings
from opsgauge.silver.steps import SILVER_STEPS
from opsgauge.sources.archive import (
    ARCHIVE_SETTINGS,
    TRACED_SESSIONS,
    Archive,
    normalize_as_landed,
)
from opsgauge.sources.feeds import APP_SESSIONS, FEEDS
from opsgauge.sources.tables import TableNotFound
from opsgauge.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse


class Layers(ABC):
    """Source-independent read interface for dashboards and analyses."""

    def __init__(
        self, spark: SparkSession, settings: Settings, families: Iterable[Family]
    ):
        self.spark = spark
        self.settings = settings
        self.families = tuple(families)

    @abstractmethod
    def landed(self, feed: str) -> DataFrame:
        """Return a feed's bronze rows."""

    @abstractmethod
    def traced_sessions(self) -> DataFrame:
        """Return traced session records in the bronze schema, plus ``client_ip`` and ``gateway_ip``."""

    def history(self, feed: str) -> DataFrame:
        """Return all of a feed's cleaned rows, before any deduplication by key."""
        return SILVER_STEPS[feed].clean(self.landed(feed), self.settings)

    def silver(self, feed: str) -> DataFrame:
        return SILVER_STEPS[feed].rows(self.landed(feed), self.settings)

    def gold(self, family: Family, name: str) -> DataFrame:
        if name == INGESTION_STATUS:
            return ingestion_status(
                self.spark,
                family.feeds,
                lambda feed: self.landed(feed.name),
                self.settings,
            )
        step = family.gold[name]
        return step.build(
            *(self.silver(feed) for feed in (step.feed, step.enriched_by) if feed),
            self.settings,
        )

    def stored_gold(self, family: Family, name: str) -> DataFrame:
        """Read a gold table from storage. By default, it is first written to a new scratch warehouse."""
        return Warehouse.scratch(self.spark).publish(name, self.gold(family, name))

    def per_family(self, query: Callable[[Family], DataFrame]) -> DataFrame:
        """Run ``query`` for each family and union the results, with a leading ``family`` column."""

        def query_family(family: Family) -> DataFrame:
            return query(family).select(F.lit(family.label).alias("family"), "*")

        return union_all(run_concurrently(self.spark, query_family, self.families))


class ArchiveLayers(Layers):
    """Computes a full refresh's tables lazily from an archive, so Catalyst can optimize each query end to end."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = ARCHIVE_SETTINGS
    ):
        super().__init__(spark, settings, FAMILIES.values())
        self.archive = Archive(spark, folder)

    def landed(self, feed: str) -> DataFrame:
        return self.archive.landed(FEEDS[feed])

    def traced_sessions(self) -> DataFrame:
        return normalize_as_landed(self.archive.table(TRACED_SESSIONS), APP_SESSIONS)


class StoredLayers(Layers):
    """Reads the ``<root>/endpoint`` and/or ``<root>/network`` warehouses. Missing gold tables are computed on demand."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings):
        self._root = root
        self._by_family = {
            family.label: Warehouse(spark, f"{root}/{name}")
            for name, family in FAMILIES.items()
        }
        self._by_feed = {
            feed.name: self._by_family[f.label]
            for f in FAMILIES.values()
            for feed in f.feeds
        }
        loaded_families = [
            family
            for family in FAMILIES.values()
            if self._by_family[family.label].names(SILVER)
        ]
        if not loaded_families:
            raise TableNotFound(
                f"{root} holds no warehouse named {' or '.join(FAMILIES)}"
            )
        super().__init__(spark, settings, loaded_families)

    def landed(self, feed: str) -> DataFrame:
        return self._by_feed[feed].read(BRONZE, feed)

    def traced_sessions(self) -> DataFrame:
        """Read ``<root>/traced_sessions.parquet``, stored outside the warehouses because it belongs to no feed."""
        return normalize_as_landed(
            Archive(self.spark, self._root).table(TRACED_SESSIONS), APP_SESSIONS
        )

    def silver(self, feed: str) -> DataFrame:
        return SILVER_STEPS[feed].read(
            self._by_feed[feed].table(SILVER, feed), self.settings
        )

    def gold(self, family: Family, name: str) -> DataFrame:
        table = self._by_family[family.label].table(GOLD, name)
        return table.read() if table.exists() else super().gold(family, name)

    def stored_gold(self, family: Family, name: str) -> DataFrame:
        table = self._by_family[family.label].table(GOLD, name)
        return table.read() if table.exists() else super().stored_gold(family, name)


# An archive directory path or a Layers instance.
Source = str | Layers


def resolve_layers(spark: SparkSession, source: Source) -> Layers:
    return source if isinstance(source, Layers) else ArchiveLayers(spark, source)
