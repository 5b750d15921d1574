"""Versioned Parquet tables with atomic writes.

Spark's built-in overwrite deletes the old files before writing the new ones, so a failed job loses the table and
a merge cannot read the data it replaces. Here each write goes to a new folder and is then committed by a small
version file that lists the table's active folders. A table supports a single writer and any number of readers.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from opsgauge.functions.columns import quoted
from opsgauge.session import unsorted_writes
from opsgauge.sources.filesystem import Folder

_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Sized for low-cardinality columns. Dictionaries of IDs and metrics exceed the CPU cache and slow down writes.
    "parquet.dictionary.page.size": "16384",
}


class TableNotFound(LookupError):
    """Raised when reading a table that has never been written."""


class SchemaChanged(ValueError):
    """Raised when a write is incompatible with the table's schema or partitioning."""


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot. Version 0 is the state before the first write."""

    number: int = 0
    schema: dict | None = None
    day_column: str | None = None
    # Map each active folder, and each partition date ever written, to the version that last wrote it.
    folders: dict[str, int] = field(default_factory=dict)
    days: dict[str, int] = field(default_factory=dict)
    # The writer's input offset. It is committed atomically with the data, so it is reliable after a restart.
    progress: int = -1

    def days_after(self, version_number: int) -> list[date]:
        """Return the partition dates modified after the given version."""
        return sorted(
            date.fromisoformat(day)
            for day, modified_in in self.days.items()
            if modified_in > version_number
        )


class Table:
    """A versioned Parquet table, optionally partitioned by one date column."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._versions = Folder(spark, f"{self.path}/_versions")
        self._known = Version()
        self._listed: dict[int, DataFrame] = {}

    def version(self) -> Version:
        """Return the current version. Version numbers are contiguous, so an exponential search finds it quickly."""

        def is_missing(number: int) -> bool:
            return not self._versions.holds(_version_file(number))

        cached, step = self._known, 1
        while not is_missing(cached.number + step):
            step *= 2
        if step > 1:
            latest = cached.number + bisect_left(
                range(cached.number + 1, cached.number + step), True, key=is_missing
            )
            cached = self._known = Version(
                **json.loads(self._versions.read_text(_version_file(latest)))
            )
        return cached

    def exists(self) -> bool:
        return self.version().number > 0

    def has_reached(self, progress: int) -> bool:
        """Return whether a write at or beyond ``progress`` has been committed."""
        return self.version().progress >= progress

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given date partitions."""
        version = self.version()
        if not version.number:
            raise TableNotFound(f"No table has been written to {self.path}")
        folders = [
            folder
            for folder in version.folders
            if days is None or parse_partition_date(folder) in days
        ]
        if len(folders) < len(version.folders):
            return self._scan(version, folders)
        # Versions are immutable, so reuse the scan to avoid listing the files again.
        scan_cache = self._listed
        if version.number not in scan_cache:
            scan_cache = self._listed = {version.number: self._scan(version, folders)}
        return scan_cache[version.number]

    def as_sql(self) -> str:
        """Return a SQL query over the current snapshot, for defining a catalog view that works without this library."""
        version = self.version()
        schema = self.read(days=()).schema
        if not version.folders:
            return f"SELECT inline(CAST(array() AS array<struct<{schema.toDDL()}>>))"
        root = Folder(self.spark, self.path).uri()
        folders = ",".join(version.folders)
        path_glob = quoted(
            f"{root}/{folders}"
            if len(version.folders) == 1
            else f"{root}/{{{folders}}}"
        )
        options = f"basePath = {root!r}, mergeSchema = 'true'"
        return f"SELECT {', '.join(map(quoted, schema.names))} FROM parquet.{path_glob} WITH ({options})"

    def overwrite(
        self,
        df: DataFrame,
        day_column: str | None = None,
        progress: int | None = None,
        replace_schema: bool = True,
    ) -> None:
        """Replace all rows. Schema changes are rejected unless ``replace_schema`` is set."""
        current = self.version()
        if current.number and not replace_schema:
            existing = StructType.fromJson(current.schema).simpleString()
            incoming = df.schema.simpleString()
            if existing != incoming:
                raise SchemaChanged(f"{self.path} holds {existing}, not {incoming}")
        self._commit(current, df, df.schema, day_column, {}, current.days, progress)

    def append(
        self, df: DataFrame, day_column: str | None = None, progress: int | None = None
    ) -> None:
        """Append rows. New columns are merged into the schema and read as null for existing rows."""
        self.replace_days(df, day_column, (), progress)

    def replace_days(
        self,
        df: DataFrame,
        day_column: str | None,
        days: Collection[date],
        progress: int | None = None,
    ) -> None:
        """Drop the given date partitions and append ``df``, leaving all other files untouched."""
        current = self.version()
        if current.number and current.day_column != day_column:
            raise SchemaChanged(
                f"{self.path} is partitioned by {current.day_column}, not {day_column}"
            )
        schema = (
            _merge_types(StructType.fromJson(current.schema), df.schema)
            if current.number
            else df.schema
        )
        retained_folders = {
            folder: number
            for folder, number in current.folders.items()
            if parse_partition_date(folder) not in days
        }
        self._commit(
            current,
            df,
            schema,
            day_column,
            retained_folders,
            [day.isoformat() for day in days],
            progress,
        )

    def superseded_folders(self) -> list[str]:
        """List write and partition folders the current version does not reference, for a retention job to delete."""
        version, unreferenced = self.version(), []
        active_writes = {folder.split("/")[0] for folder in version.folders}
        for name in Folder(self.spark, self.path).names():
            if name in active_writes and version.day_column:
                partitions = (
                    f"{name}/{partition}"
                    for partition in Folder(self.spark, f"{self.path}/{name}").names()
                )
                unreferenced += [
                    folder for folder in partitions if folder not in version.folders
                ]
            # Skip writes with a higher version number, which may still be in progress.
            elif name not in active_writes and _write_prefix(1) <= name < _write_prefix(
                version.number + 1
            ):
                unreferenced.append(name)
        return [f"{self.path}/{folder}" for folder in unreferenced]

    def _scan(self, version: Version, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            null_columns = [
                F.lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata)
                for f in schema
            ]
            return self.spark.range(0).select(null_columns)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        ).selectExpr(*map(quoted, schema.names))

    def _commit(
        self,
        current: Version,
        df: DataFrame,
        schema: StructType,
        day_column: str | None,
        retained_folders: dict[str, int],
        dropped_days: Collection[str],
        progress: int | None,
    ) -> None:
        version_number = current.number + 1
        write_folder = _write_prefix(version_number) + uuid.uuid4().hex[:12]
        path = f"{self.path}/{write_folder}"
        writer = df.write.options(**_PARQUET_OPTIONS)
        if day_column:
            with unsorted_writes(df.sparkSession):
                writer.partitionBy(day_column).parquet(path)
            new_folders = [
                f"{write_folder}/{partition}"
                for partition in Folder(self.spark, path).names()
            ]
            changed_days = [
                *dropped_days,
                *(parse_partition_date(folder).isoformat() for folder in new_folders),
            ]
        else:
            writer.parquet(path)
            new_folders, changed_days = [write_folder], []
        version = Version(
            version_number,
            schema.jsonValue(),
            day_column,
            retained_folders | dict.fromkeys(new_folders, version_number),
            current.days | dict.fromkeys(changed_days, version_number),
            current.progress if progress is None else progress,
        )
        self._versions.publish_text(
            _version_file(version_number), json.dumps(asdict(version))
        )
        self._known = version


def _version_file(version_number: int) -> str:
    return f"{version_number:012d}.json"


def _write_prefix(version_number: int) -> str:
    return f"write_id=v{version_number:012d}-"


def parse_partition_date(folder: str) -> date | None:
    return date.fromisoformat(folder.rpartition("=")[2]) if "/" in folder else None


def _merge_types(existing: DataType, incoming: DataType) -> DataType:
    """Recursively add new fields from the incoming type to the existing type, rejecting type changes."""
    if isinstance(existing, StructType) and isinstance(incoming, StructType):
        merged_fields = [
            (
                StructField(
                    f.name,
                    _merge_types(f.dataType, incoming[f.name].dataType),
                    True,
                    f.metadata,
                )
                if f.name in incoming.names
                else f
            )
            for f in existing
        ]
        return StructType(
            merged_fields + [f for f in incoming if f.name not in existing.names]
        )
    if existing.simpleString() != incoming.simpleString():
        raise SchemaChanged(
            f"A column stored as {existing.simpleString()} cannot take {incoming.simpleString()}"
        )
    return existing
