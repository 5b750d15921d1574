"""Incremental writes to large tables. Write cost scales with batch size, and compaction limits the folder count."""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.columns import quoted
from opsgauge.operators.merge import clustered_by_day, latest_per_key, upsert
from opsgauge.sources.tables import Table, parse_partition_date

# The table version in which a row was written.
REVISION = "_revision"

# Compact a date partition or keyed table into one folder once it reaches this many folders.
MAX_FOLDERS = 32
# A date partition is considered inactive after this many table writes that do not touch it.
QUIET_WRITES = 8


def append_by_day(
    table: Table, df: DataFrame, day_column: str, progress: int | None = None
) -> None:
    """Append rows, then compact date partitions that are inactive or have too many folders."""
    table.append(df, day_column, progress)
    version = table.version()
    versions_by_day = defaultdict(list)
    for folder, write_version in version.folders.items():
        versions_by_day[parse_partition_date(folder)].append(write_version)
    inactive_days = {
        day
        for day, versions in versions_by_day.items()
        if max(versions) <= version.number - QUIET_WRITES
    }
    days_to_compact = [
        day
        for day, versions in versions_by_day.items()
        if len(versions) >= (2 if day in inactive_days else MAX_FOLDERS)
    ]
    if days_to_compact:
        table.replace_days(
            clustered_by_day(table.read(days_to_compact), day_column),
            day_column,
            days_to_compact,
        )


def with_revision(df: DataFrame, table: Table, key: str | None = None) -> DataFrame:
    """Tag rows with the table's next version number so that readers can identify new rows."""
    revision = F.lit(table.version().number + 1).cast("long")
    return df.select(
        "*", revision.alias(REVISION, metadata={"key": key} if key else {})
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key. Updates are appended and periodically compacted."""

    table: Table
    key: str

    @classmethod
    def of(cls, table: Table) -> "KeyedTable | None":
        """Wrap the table as a ``KeyedTable``, or return None if its schema metadata has no key."""
        fields = (table.version().schema or {}).get("fields", ())
        key = next(
            (
                field["metadata"].get("key")
                for field in fields
                if field["name"] == REVISION
            ),
            None,
        )
        return cls(table, key) if key else None

    def read(self) -> DataFrame:
        df = self.table.read()
        write_versions = self.table.version().folders.values()
        if len(write_versions) > 1:
            is_update = F.col(REVISION) > min(write_versions)
            df = upsert(
                df.filter(~is_update),
                latest_per_key(df.filter(is_update), self.key, REVISION),
                self.key,
            )
        return df.drop(REVISION)

    def as_sql(self) -> str:
        row_number_sql = f"row_number() OVER (PARTITION BY {quoted(self.key)} ORDER BY {REVISION} DESC)"
        ranked_sql = (
            f"SELECT *, {row_number_sql} AS _place FROM ({self.table.as_sql()})"
        )
        return (
            f"SELECT * EXCEPT ({REVISION}, _place) FROM ({ranked_sql}) WHERE _place = 1"
        )

    def upsert(self, updates_df: DataFrame, progress: int | None = None) -> None:
        """Upsert rows by key. Keys must be unique within ``updates_df``."""
        folder_count = len(self.table.version().folders)
        if 0 < folder_count < MAX_FOLDERS:
            self.table.append(
                with_revision(updates_df, self.table, self.key), progress=progress
            )
        else:
            merged_df = upsert(
                self.read() if folder_count else None, updates_df, self.key
            )
            self.table.overwrite(
                with_revision(merged_df, self.table, self.key), progress=progress
            )
