"""Audit and merge metadata columns for silver tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.columns import ColumnOrName
from opsgauge.settings import Settings
from opsgauge.sources.files import ARRIVAL, BATCH_DATE

RECENCY = "_recency"
PROCESSED_AT = "_processed_at"


def audit_columns(settings: Settings) -> list[Column]:
    """Return the batch date and processing timestamp columns."""
    return [F.col(BATCH_DATE), F.lit(settings.as_of).alias(PROCESSED_AT)]


def recency(*order_by: ColumnOrName) -> Column:
    """Build the ordering struct that selects the latest row per key in a merge. Arrival order breaks ties."""
    return F.struct(*order_by, ARRIVAL).alias(RECENCY)


def record_number() -> Column:
    """Extract the collector's sequence number from the recency struct, for merged feeds that include it."""
    return F.col(f"{RECENCY}.record_no").alias("record_no")


def content(silver_df: DataFrame) -> DataFrame:
    """Drop the metadata columns from a silver table."""
    return silver_df.drop(BATCH_DATE, PROCESSED_AT, RECENCY)
