"""Exact medians for groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgauge.operators.groups import join_group_aggregates
from opsgauge.operators.ordered import running_sum, with_running


def exact_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the exact ``median`` per key with non-null values, averaging the two middle values for even counts.

    Spark's built-in median collects all of a group's values in one task. This instead counts each distinct value
    and locates the median from cumulative counts over sorted partitions.
    """
    value_counts = (
        df.dropna(subset=value_col)
        .groupBy(key, value_col)
        .agg(F.count("*").alias("copies"))
    )
    cumulative_counts = with_running(
        value_counts, [key], [value_col], {"up_to": running_sum("copies")}
    )
    counts_with_totals = join_group_aggregates(
        cumulative_counts,
        cumulative_counts.groupBy(key).agg(F.sum("copies").alias("size")),
        key,
    )
    middle_values = counts_with_totals.filter(
        "size BETWEEN 2 * (up_to - copies) AND 2 * up_to"
    )
    return middle_values.groupBy(key).agg(F.avg(value_col).alias("median"))
