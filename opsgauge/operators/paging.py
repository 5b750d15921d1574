"""Pagination and filtering helpers for DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.columns import ColumnOrName
from opsgauge.operators.ordered import RANK, with_row_number, top_n

# Top-k holds every row up to the requested page in one task. Pages past this limit use distributed row numbering.
MAX_TOP_ROWS = 100_000


def get_page(
    df: DataFrame, order_by: Sequence[ColumnOrName], page: int, size: int
) -> DataFrame:
    """Return one page of rows, with their global row numbers in ``rank_no``. Pages are 0-based."""
    if page < 0 or size < 1:
        raise ValueError(f"There is no page {page} of size {size}")
    offset = page * size
    if offset + size <= MAX_TOP_ROWS:
        return top_n(df, order_by, size, offset)
    return (
        with_row_number(df, order_by)
        .filter(F.col(RANK).between(offset + 1, offset + size))
        .select(RANK, *df.columns)
    )


def page_number(size: int) -> Column:
    """Compute the 0-based page number from ``rank_no``."""
    return F.floor((F.col(RANK) - 1) / size).alias("page_no")


def where_equal(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter for each given column, skipping filters whose value is None."""
    for name, value in filters.items():
        if value is not None:
            df = df.filter(F.col(name) == value)
    return df
