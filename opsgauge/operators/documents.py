"""Union DataFrames, and nest small results into a single document row."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgauge.operators.ordered import RANK


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allow_missing_columns), dfs
    )


def build_document(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Build a single row with one column per section. Sections are final reports, small enough to display on a page.

    A section with ``rank_no`` becomes an array sorted by that column, empty if it has no rows. Any other section
    must have a single row and becomes a struct.
    """
    section_dfs, aggregates = [], []
    for name, df in sections.items():
        is_list = RANK in df.columns
        fields = [RANK, *df.drop(RANK).columns] if is_list else df.columns
        section_dfs.append(df.select(F.struct(*fields).alias(name)))
        aggregates.append(
            (
                F.sort_array(F.collect_list(name)) if is_list else F.first(name, True)
            ).alias(name)
        )
    return union_all(section_dfs, allow_missing_columns=True).agg(*aggregates)
