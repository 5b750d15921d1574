"""Remove duplicate runs of lines using only DataFrame operations.

Each document is encoded as a sequence of line ids, and a suffix array is built over all sequences. Suffixes that
start with the same run form a contiguous interval, delimited by the longest-common-prefix (LCP) array. The earliest
occurrence is kept and the rest are duplicates. A line that is unique in the corpus cannot be part of a repeated run,
so it only terminates a sequence and is excluded from the suffix array.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsgauge.functions.columns import with_column_computed_once, let
from opsgauge.llm.documents import WORD_PATTERN, document_key, join_document_results
from opsgauge.llm.suffix_array import sequence_window, leading_symbols, suffix_array
from opsgauge.operators.groups import join_group_aggregates
from opsgauge.operators.ordered import running_max, with_running
from opsgauge.session import materialize


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 30, report: bool = True
) -> DataFrame:
    """Deduplicate runs of lines in ``text``, keeping the first occurrence of each.

    Occurrences are ordered by ``doc_id`` (nulls first), then by line number. Lines are split on ``\\n`` and must
    match exactly. Lines with no words are kept, and neither count towards a run nor break it. If ``report`` is true,
    also add ``n_removed_lines`` and ``longest_repeat`` (the line count of the longest run that occurs elsewhere),
    overwriting any existing columns with those names.

    By default, even a single duplicate line of any length is removed. Increase ``min_lines`` to keep short repeats
    such as "Yes.". ``min_chars`` only applies then: a shorter run is kept unless it has that many characters.

    All input rows and other columns are preserved. Null and empty texts are unchanged. Rows with the same id and
    text count as one document and get the same result; different texts with the same id are ordered by hash.
    """
    lines = _repeated_lines(docs)
    ranks, suffixes = suffix_array(lines)
    ranked = join_group_aggregates(
        lines.join(ranks, "position"), _with_earlier_match(suffixes, min_lines), "rank"
    )

    # A longer run is fully covered by its sub-runs of length min_lines, so deeper LCP intervals are not needed.
    match_len = F.when(F.col("position") > F.col("first"), F.col("length")).otherwise(
        F.col("earlier_match")
    )
    n_chars = sum(
        F.when(match_len > n, F.lead("chars", n).over(sequence_window())).otherwise(0)
        for n in range(min_lines)
    )
    run_end = F.when(
        (match_len >= min_lines) | (n_chars >= min_chars), F.col("position") + match_len
    )
    is_duplicate = F.max("run_end").over(sequence_window()) > F.col("position")
    flagged = ranked.withColumn("run_end", run_end).withColumn(
        "removed", F.when(is_duplicate, F.col("line_no"))
    )
    results = flagged.groupBy("doc").agg(
        F.collect_list("removed").alias("removed"),
        F.max(_longest_repeat_length()).alias("longest"),
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        n_removed = F.coalesce(F.array_size(result["removed"]), F.lit(0)).cast("long")
        text = F.when(n_removed > 0, _remove_lines(result["removed"])).otherwise(
            F.col("text")
        )
        metrics = {
            "n_removed_lines": n_removed,
            "longest_repeat": F.coalesce(result["longest"], F.lit(0)),
        }
        return {"text": text} | (metrics if report else {})

    return join_document_results(
        docs, document_key(), materialize(results), build_output_columns
    )


def repeated_line_runs(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``line_no`` (zero-based) and ``n_lines`` for each maximal repeated run of lines.

    First occurrences are included. Lines and documents are identified as in ``drop_repeated_lines``.
    """
    lines = _repeated_lines(docs)
    ranks, suffixes = suffix_array(lines)
    runs = join_group_aggregates(
        lines.join(ranks, "position"), suffixes, "rank"
    ).withColumn("n_lines", _longest_repeat_length())
    runs = runs.withColumn(
        "inside", F.lag("n_lines", 1, 0).over(sequence_window()) > F.col("n_lines")
    )
    return runs.filter("n_lines > 0 AND NOT inside").select(
        F.col("doc.id").alias("doc_id"), "line_no", "n_lines"
    )


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """Return non-unique lines as input sequences for the suffix array, with positions in corpus order."""
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.struct(i.alias("line_no"), line.alias("line")),
    )
    lines_with_words = F.filter(
        numbered_lines, lambda item: item["line"].rlike(WORD_PATTERN)
    )
    keyed_docs = with_column_computed_once(
        docs.select("doc_id", "text"), "doc", document_key()
    )
    lines = keyed_docs.select(
        "doc", F.posexplode(lines_with_words).alias("nth", "item")
    )
    digest = F.unhex(F.md5("item.line")).alias("digest")
    n_chars = F.length("item.line").alias("chars")
    lines = materialize(lines.select("doc", "nth", "item.line_no", digest, n_chars))
    repeated_digests = lines.groupBy("digest").count().filter("count > 1")
    symbol_ids = materialize(
        repeated_digests.select(
            "digest", F.monotonically_increasing_id().alias("symbol")
        )
    )

    partitioned = (
        lines.join(symbol_ids, "digest")
        .drop("digest")
        .repartitionByRange("doc")
        .distinct()
    )
    gap_count = F.col("nth") - F.row_number().over(
        Window.partitionBy("doc").orderBy("nth")
    )
    window = Window.partitionBy("doc", "gaps")
    remaining = (F.max("nth").over(window) - F.col("nth") + 1).alias("remaining")
    suffixes = partitioned.withColumn("gaps", gap_count).select(
        "*", remaining, leading_symbols(window.orderBy("nth"))
    )
    indexed = suffixes.sortWithinPartitions("doc", "nth").withColumn(
        "position", F.monotonically_increasing_id()
    )
    return materialize(indexed.drop("gaps", "nth", "symbol"))


def _with_earlier_match(suffixes: DataFrame, max_depth: int) -> DataFrame:
    """Add ``earlier_match``: the longest prefix that a suffix's first occurrence shares with an earlier suffix.

    The length is measured in lines and capped at ``max_depth``.
    """
    depths = range(1, max_depth + 1)
    interval_starts = {
        f"opening_{depth}": running_max(F.when(F.col("lcp") < depth, F.col("rank")))
        for depth in depths
    }
    suffixes = materialize(
        with_running(
            suffixes.withColumn("all", F.lit(0)), ["all"], ["rank"], interval_starts
        )
    )
    intervals = (
        F.struct(
            F.lit(depth).alias("depth"), F.col(f"opening_{depth}").alias("opening")
        )
        for depth in depths
    )
    members = suffixes.select(
        "rank", "first", F.explode(F.array(*intervals)).alias("interval")
    )
    first_occurrences = members.groupBy("interval").agg(
        F.min("first").alias("original")
    )
    duplicates = join_group_aggregates(members, first_occurrences, "interval").filter(
        "first > original"
    )
    matches = duplicates.groupBy("rank").agg(
        F.max("interval.depth").alias("earlier_match")
    )
    return suffixes.join(matches, "rank", "left").fillna(0, ["earlier_match"])


def _longest_repeat_length() -> Column:
    """Return the length, in lines, of the longest prefix that a suffix shares with any other suffix."""
    return F.when(F.col("copies") > 1, F.col("length")).otherwise(
        F.greatest("lcp", "next_lcp")
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(F.split("text", "\n"), join_remaining_lines)
