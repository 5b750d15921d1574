"""Frequent itemset mining with a bounded itemset size."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgauge.operators.documents import union_all
from opsgauge.session import materialize


def frequent_itemsets(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    support: float,
    max_size: int,
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` items that occur in at least a ``support`` fraction of the baskets.

    Returns each itemset's sorted ``items``, basket count (``baskets``), ``support`` and ``lift``.

    Itemsets grow one item at a time, and only frequent ones are extended. Infrequent items are pruned before baskets
    are collected, which limits each to (mean basket size / support) items, and identical baskets are deduplicated.
    Unlike FP-growth, this stops at ``max_size``, so baskets containing every item do not generate every subset.
    """
    basket_items = materialize(
        df.select(*basket_cols, F.col(item_col).alias("item")).distinct()
    )
    basket_count = basket_items.select(*basket_cols).distinct().count()
    is_frequent = F.col("baskets") >= math.ceil(Fraction(str(support)) * basket_count)

    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(is_frequent)
    )
    item_with_support = F.struct(
        "item", (F.col("baskets") / basket_count).alias("share")
    )
    baskets = (
        basket_items.join(frequent_items, "item")
        .groupBy(*basket_cols)
        .agg(F.sort_array(F.collect_list(item_with_support)).alias("rest"))
    )
    distinct_baskets = (
        baskets.filter(F.size("rest") > 1)
        .groupBy("rest")
        .agg(F.count("*").alias("baskets"))
    )
    prefixes = _extend_itemsets(
        distinct_baskets.withColumn("chosen", F.slice("rest", 1, 0))
    )

    itemsets_by_size = []
    for size in range(2, max_size + 1):
        candidates = materialize(_extend_itemsets(prefixes, is_final=size == max_size))
        itemsets_by_size.append(
            candidates.groupBy("chosen")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(is_frequent)
        )
        prefixes = candidates.join(itemsets_by_size[-1], "chosen", "left_semi")

    observed_support = F.col("baskets") / basket_count
    expected_support = F.aggregate(
        "chosen.share", F.lit(1.0), lambda product, factor: product * factor
    )
    return union_all(itemsets_by_size).select(
        F.col("chosen.item").alias("items"),
        "baskets",
        observed_support.alias("support"),
        (observed_support / expected_support).alias("lift"),
    )


def _extend_itemsets(itemsets: DataFrame, is_final: bool = False) -> DataFrame:
    """Extend each itemset by each remaining item in its basket, and sum the basket counts of identical results.

    At the final size, ``rest`` is emptied so that partial aggregation emits only one row per itemset from each task.
    """
    exploded = itemsets.select("*", F.posexplode("rest").alias("position", "next"))
    extended_itemset = F.array_append("chosen", F.col("next")).alias("chosen")
    remaining_items = F.slice(
        "rest", F.col("position") + 2, 0 if is_final else F.size("rest")
    ).alias("rest")
    return exploded.groupBy(extended_itemset, remaining_items).agg(
        F.sum("baskets").alias("baskets")
    )
