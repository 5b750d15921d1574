"""Access warehouse tables by medallion layer and name."""

from pyspark.sql import DataFrame, SparkSession

from opsgauge.session import scratch_folder
from opsgauge.sources.filesystem import Folder
from opsgauge.sources.increments import KeyedTable
from opsgauge.sources.tables import Table

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")


class Warehouse:
    """A collection of tables stored at ``<root>/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[tuple[str, str], Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(self, layer: str, name: str) -> Table:
        if (layer, name) not in self._tables:
            self._tables[layer, name] = Table(self.spark, f"{self.root}/{layer}/{name}")
        return self._tables[layer, name]

    def read(self, layer: str, name: str) -> DataFrame:
        return self._current(layer, name).read()

    def names(self, layer: str) -> list[str]:
        """List the tables in a layer that have at least one committed version."""
        folder_names = Folder(self.spark, f"{self.root}/{layer}").names()
        return [name for name in folder_names if self.table(layer, name).exists()]

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a gold table and read it back."""
        table = self.table(GOLD, name)
        table.overwrite(df)
        return table.read()

    def register(self, layer: str, prefix: str | None = None) -> list[str]:
        """Register the current snapshot of each table in a layer as view ``<prefix><name>`` and return the view names.

        A prefix with a dot, such as ``gold.``, names a database and creates catalog views visible to other sessions.
        Any other prefix creates temporary views. The default is ``<layer>_``.
        """
        prefix = f"{layer}_" if prefix is None else prefix
        database = prefix.rpartition(".")[0]
        table_names = self.names(layer)
        if database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name in table_names:
            if database:
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {prefix}{name} AS {self._current(layer, name).as_sql()}"
                )
            else:
                self.read(layer, name).createOrReplaceTempView(prefix + name)
        return [prefix + name for name in table_names]

    def _current(self, layer: str, name: str) -> Table | KeyedTable:
        table = self.table(layer, name)
        return KeyedTable.of(table) or table
