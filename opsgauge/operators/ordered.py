"""Distributed row numbering and running aggregates.

A window function sends each key, or the whole table if unpartitioned, to a single task. These operators use range
partitioning instead, which splits even a single key into equally sized partitions. Each partition is processed
independently, and a lookup table with one row per partition carries totals across partition boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsgauge.functions.columns import ColumnOrName, column
from opsgauge.operators.groups import join_group_aggregates
from opsgauge.session import materialize

RANK = "rank_no"

_SLICE, _PLACE, _KEY = "_slice", "_place", "_key"


@dataclass(frozen=True)
class RunningAggregate:
    """A column and an aggregate that can be computed per partition and then combined. Nulls are ignored."""

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[str, str], Column]


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a running maximum. For a struct that starts with the sort columns, this gives the latest value."""
    return RunningAggregate(column(value), F.max, F.greatest)


def running_min(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(column(value), F.min, F.least)


def running_sum(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(
        column(value).cast("long"),
        F.sum,
        lambda a, b: F.coalesce(F.col(a) + F.col(b), a, b),
    )


def top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int, offset: int = 0
) -> DataFrame:
    """Return the first ``limit`` rows after ``offset``, with their row numbers in ``rank_no``.

    Each task keeps only its first ``offset + limit`` rows, and the window processes at most ``limit`` rows.
    """
    sorted_df = df.orderBy(*order_by)
    top_df = (sorted_df.offset(offset) if offset else sorted_df).limit(limit)
    return top_df.select(
        (F.row_number().over(Window.orderBy(*order_by)).cast("long") + offset).alias(
            RANK
        ),
        "*",
    )


def with_row_number(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a global, 1-based row number as ``rank_no``."""
    sorted_df = _range_partition(df, order_by)
    if not _has_multiple_partitions(sorted_df):
        return sorted_df.select(*df.columns, F.col(_PLACE).alias(RANK))
    sizes = sorted_df.groupBy(_SLICE).agg(F.count("*").alias("_size")).coalesce(1)
    offsets = sizes.select(
        _SLICE,
        (F.sum("_size").over(Window.orderBy(_SLICE)) - F.col("_size")).alias("_before"),
    )
    joined_df = sorted_df.join(F.broadcast(offsets), _SLICE)
    return joined_df.select(*df.columns, (F.col("_before") + F.col(_PLACE)).alias(RANK))


def with_row_number_per_key(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName], count_col: str
) -> DataFrame:
    """Add the row number within each key as ``rank_no`` and the key's row count as ``count_col``."""
    numbered_df = with_row_number(df, [key, *order_by])
    group_stats_df = numbered_df.groupBy(key).agg(
        F.min(RANK).alias("_first"), F.count("*").alias(count_col)
    )
    joined_df = join_group_aggregates(numbered_df, group_stats_df, key)
    return joined_df.select(
        *df.columns, (F.col(RANK) - F.col("_first") + 1).alias(RANK), count_col
    )


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
    include_current: bool = True,
) -> DataFrame:
    """Add a column for each running aggregate, computed per key. It is null until the first non-null value.

    ``keys`` and ``order_by`` together should uniquely identify rows, since ties cannot be split across partitions.
    """
    df = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    # Rows with the same key only need to be adjacent, and sorting by hash first is much cheaper than by string.
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
    keys = ["_hash", *keys]
    sorted_df = _range_partition(hashed_df, [*keys, *order_by])
    window = Window.partitionBy(*keys, _SLICE).orderBy(_PLACE)
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    result = sorted_df.withColumns(
        {name: agg.aggregate(name).over(window) for name, agg in aggregates.items()}
    )
    if _has_multiple_partitions(sorted_df):
        carry_df = _compute_partition_carry(
            sorted_df.withColumn(_KEY, F.struct(*keys)), aggregates
        )
        result = result.withColumn(_KEY, F.struct(*keys)).join(
            F.broadcast(carry_df), [_SLICE, _KEY], "left"
        )
        result = result.withColumns(
            {
                name: agg.combine(name, f"_carried_{name}")
                for name, agg in aggregates.items()
            }
        )
    return result.select(*df.columns)


def _range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort, add partition IDs and local row numbers, and materialize, since re-sorting may change the boundaries."""
    # The lower 33 bits of this ID hold the row index within the partition.
    row_number = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1
    return materialize(
        df.orderBy(*order_by).withColumns(
            {_SLICE: F.spark_partition_id(), _PLACE: row_number}
        )
    )


def _has_multiple_partitions(sorted_df: DataFrame) -> bool:
    """Check whether the materialized data spans multiple partitions. A single partition needs no carry-over."""
    return len(sorted_df.inputFiles()) > 1


def _compute_partition_carry(
    sorted_df: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return one row per partition with the previous partition's last key and its aggregates up to that boundary."""
    last_keys_df = sorted_df.groupBy(_SLICE).agg(F.max(_KEY).alias(_KEY)).coalesce(1)
    last_key_groups = sorted_df.join(F.broadcast(last_keys_df), [_SLICE, _KEY]).groupBy(
        _SLICE, _KEY
    )
    partial_df = last_key_groups.agg(
        *(agg.aggregate(name).alias(name) for name, agg in aggregates.items())
    ).coalesce(1)
    running_window = Window.partitionBy(_KEY).orderBy(_SLICE)
    return partial_df.select(
        F.lead(_SLICE).over(Window.orderBy(_SLICE)).alias("_next"),
        _KEY,
        *(
            agg.aggregate(name).over(running_window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    ).withColumnRenamed("_next", _SLICE)
