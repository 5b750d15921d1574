"""As-of date and timestamp columns for gold tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsgauge.settings import Settings


def as_of_date_column(settings: Settings, name: str = "snapshot_date") -> Column:
    return F.lit(settings.today).alias(name)


def as_of_timestamp_column(settings: Settings, name: str = "last_updated") -> Column:
    return F.lit(settings.as_of).alias(name)
