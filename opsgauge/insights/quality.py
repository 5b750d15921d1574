"""Data quality metrics for the feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.numbers import percent
from opsgauge.functions.times import utc_date
from opsgauge.silver.validity import event_timestamp, has_event_time, is_valid
from opsgauge.sources.files import BATCH_DATE


def feed_quality(bronze: DataFrame, feed: str) -> DataFrame:
    """Count a feed's valid bronze rows per batch date, and how many of those lack a timestamp or arrived late."""
    valid = F.col("valid")
    if has_event_time(feed):
        df = bronze.withColumn("happened_on", utc_date(event_timestamp(feed)))
        missing_timestamp_count = F.count_if(valid & F.isnull("happened_on"))
        late_count = F.count_if(valid & (F.col("happened_on") < F.col(BATCH_DATE)))
    else:
        df = bronze
        missing_timestamp_count = late_count = F.lit(None).cast("long")
    grouped = df.withColumn("valid", is_valid(feed)).groupBy(
        F.lit(feed).alias("feed"), BATCH_DATE
    )
    return grouped.agg(
        F.count("*").alias("landed_rows"),
        F.count_if(valid).alias("valid_rows"),
        missing_timestamp_count.alias("untimed_rows"),
        late_count.alias("late_rows"),
        percent(F.count_if(valid), F.count("*"), 1).alias("data_quality_score"),
    )
