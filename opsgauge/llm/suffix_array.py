"""Build a distributed suffix array and longest common prefix (LCP) array using only DataFrame operations.

The input has one row per suffix: its ``position``, its ``leading_symbols``, and the number of symbols ``remaining``
in its sequence, including the current one. Positions are consecutive within a sequence.

Prefix doubling (Manber and Myers, 1993) sorts suffixes by their leading symbols, doubling the prefix length on each
pass. A suffix's rank is the number of smaller suffixes, so it is final once its ties are resolved, and sequences with
no unresolved ties are excluded from later passes. Identical prefixes are aggregated before sorting, so large groups
of duplicates do not cause skew.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from opsgauge.operators.ordered import running_sum, with_running
from opsgauge.session import materialize

# Prefix length, in symbols, for the first sorting pass. Must be a power of two.
INITIAL_SPAN = 16


def leading_symbols(window: WindowSpec, width: int = INITIAL_SPAN) -> Column:
    """Return each suffix's ``prefix``: up to ``width`` values of ``symbol``, starting at the current row."""
    return (
        F.collect_list("symbol").over(window.rowsBetween(0, width - 1)).alias("prefix")
    )


def suffix_array(
    prefixes: DataFrame, width: int = INITIAL_SPAN
) -> tuple[DataFrame, DataFrame]:
    """Return the ``rank`` of the suffix at each ``position``, and the suffix array with one row per distinct suffix.

    Each suffix array row has the suffix's ``rank``, occurrence count (``copies``), ``first`` position and ``length``,
    and its LCP length with the previous row (``lcp``) and the next row (``next_lcp``).
    """
    levels = _rank_by_prefix_doubling(
        prefixes.selectExpr("position", "remaining", "0L AS rank", "prefix AS next"),
        width,
    )
    ranks = reduce(
        DataFrame.union, (level.filter("NOT open") for level in levels.values())
    )
    aggregates = (
        F.count("*").alias("copies"),
        F.min("position").alias("first"),
        F.max("remaining").alias("length"),
    )
    suffixes = materialize(ranks.groupBy("rank").agg(*aggregates))

    # Compute the LCP from coarse to fine: compare the longest spans first and single symbols last.
    predecessors = suffixes.selectExpr(
        "rank + copies AS rank",
        "rank AS rank_before",
        "first AS first_before",
        "0L AS lcp",
    )
    pairs = suffixes.select("rank", "first").join(predecessors, "rank")
    for span in reversed(list(levels)[:: width.bit_length() - 1]):
        pairs = _extend_lcp(
            pairs, _build_rank_prefixes(levels[span], span, width), span
        )
    pairs = materialize(_extend_lcp(pairs, prefixes.select("position", "prefix"), 1))

    suffixes_with_lcp = suffixes.join(pairs.select("rank", "lcp"), "rank", "left")
    suffixes_with_lcp = suffixes_with_lcp.join(
        pairs.selectExpr("rank_before AS rank", "lcp AS next_lcp"), "rank", "left"
    )
    return ranks.select("position", "rank"), suffixes_with_lcp.fillna(
        0, ["lcp", "next_lcp"]
    )


def sequence_window() -> WindowSpec:
    return Window.partitionBy(F.col("position") + F.col("remaining")).orderBy(
        "position"
    )


def _rank_by_prefix_doubling(suffixes: DataFrame, span: int) -> dict[int, DataFrame]:
    """Return the ranks from each pass, keyed by prefix length. ``open`` flags sequences that need another pass."""
    full_window = sequence_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    levels: dict[int, DataFrame] = {}
    while not levels or not suffixes.isEmpty():
        next_pass_columns = {
            "next": F.lead("rank", span, -1).over(sequence_window()),
            "open": F.max("tied").over(full_window),
        }
        levels[span] = materialize(
            _refine_ranks(suffixes, span).withColumns(next_pass_columns).drop("tied")
        )
        suffixes = levels[span].filter("open")
        span = 2 * span
    return levels


def _refine_ranks(suffixes: DataFrame, span: int) -> DataFrame:
    """Break ties by adding to each ``rank`` the number of rows with the same rank and a smaller ``next``."""
    pair_counts = suffixes.groupBy("rank", "next").agg(
        F.count("*").alias("size"), F.max("remaining").alias("longest")
    )
    pair_counts = with_running(
        pair_counts, ["rank"], ["next"], {"up_to": running_sum("size")}
    )
    rank_offsets = pair_counts.selectExpr(
        "rank",
        "next",
        "up_to - size AS smaller",
        f"size > 1 AND longest > {span} AS tied",
    )
    return suffixes.join(rank_offsets, ["rank", "next"]).selectExpr(
        "position", "remaining", "rank + smaller AS rank", "tied"
    )


def _build_rank_prefixes(level: DataFrame, span: int, width: int) -> DataFrame:
    """Build each suffix's prefix with every complete block of ``span`` symbols encoded as its rank."""
    strided_window = Window.partitionBy(
        F.col("position") + F.col("remaining"), F.col("position") % span
    ).orderBy("position")
    full_blocks = level.filter(F.col("remaining") >= span).withColumnRenamed(
        "rank", "symbol"
    )
    return full_blocks.select("position", leading_symbols(strided_window, width))


def _extend_lcp(pairs: DataFrame, prefixes: DataFrame, span: int) -> DataFrame:
    """Extend the ``lcp`` of the distinct suffixes at ``first`` and ``first_before`` by ``span`` per matching block."""
    for side in ("first", "first_before"):
        pairs = pairs.withColumn("position", F.col(side) + F.col("lcp"))
        pairs = pairs.join(
            prefixes.withColumnRenamed("prefix", f"at_{side}"), "position", "left"
        )
    matches = F.zip_with(
        "at_first", "at_first_before", lambda a, b: F.coalesce(a == b, F.lit(False))
    )
    match_length = F.coalesce(
        F.array_position(F.array_append(matches, False), False) - 1, F.lit(0)
    )
    return pairs.withColumn("lcp", F.col("lcp") + match_length * span).drop(
        "position", "at_first", "at_first_before"
    )
