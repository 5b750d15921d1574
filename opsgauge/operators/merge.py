"""Deduplication and upserts that keep the latest row per key, in a DataFrame or a stored table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsgauge.functions.columns import ColumnOrName, column
from opsgauge.session import materialize
from opsgauge.sources.tables import Table

# Size of the duplicate-key Bloom filter in 64-bit words. False positives enlarge the shuffle but never drop rows.
FILTER_WORDS = 2**18


def latest_per_key(
    df: DataFrame, key: str, order_col: ColumnOrName, null_is_key: bool = False
) -> DataFrame:
    """Return the row with the highest ``order_col`` per key. Null-key rows are all kept unless ``null_is_key`` is set.

    Spark runs this window as a partial group limit: each task emits only its latest row per key, so even a heavily
    skewed key shuffles one row per task. Null-key rows that are all kept are distributed by ``order_col``.
    """
    group_cols = (
        [F.col(key)]
        if null_is_key
        else [F.col(key), F.when(F.isnull(key), column(order_col))]
    )
    # IDs often share a prefix, so sorting by hash first avoids most full-key comparisons.
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64(key), *group_cols).orderBy(F.desc(order_col))
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_by_day(
    df: DataFrame, key: str, order_col: str, date_col: str, null_is_key: bool = False
) -> DataFrame:
    """Apply ``latest_per_key`` to date-partitioned input and cluster the result for a date-partitioned write.

    Scans the input three times. Rows with a unique key are already clustered by date, so they skip the sort and shuffle.
    """
    flagged_df = _flag_repeated(df, key)
    unique_df, duplicate_df = (
        flagged_df.filter(F.col("_repeated") == flag).drop("_repeated")
        for flag in (False, True)
    )
    return unique_df.unionByName(
        clustered_by_day(
            latest_per_key(duplicate_df, key, order_col, null_is_key), date_col
        )
    )


def upsert(
    target: DataFrame | None, source: DataFrame, key: str, null_is_key: bool = False
) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``key``, keeping unmatched target rows."""
    if target is None:
        return source
    return _join_on_key(target, source, key, null_is_key, "left_anti").unionByName(
        source
    )


def merge_latest(
    table: Table,
    history_df: DataFrame,
    key: str,
    order_col: str,
    date_col: str,
    days: Collection[date],
    null_is_key: bool = False,
    progress: int | None = None,
) -> None:
    """Merge the new or replaced ``days`` of ``history_df`` into a table that holds the latest row per key.

    Rows are partitioned by load date. Only ``days`` and the partitions that gain or lose a row are rewritten. The rest
    of the history is scanned only if a replaced partition held a key's latest row, in order to find its replacement.
    """
    in_batch = F.col(date_col).isin(list(days))
    source_df = history_df.filter(in_batch)
    if not table.exists():
        table.replace_days(
            latest_by_day(source_df, key, order_col, date_col, null_is_key),
            date_col,
            days,
            progress,
        )
        return
    replaced_df = table.read(days)
    if replaced_df.inputFiles():
        source_df = source_df.unionByName(
            _join_on_key(history_df.filter(~in_batch), replaced_df, key, null_is_key)
        )

    target_df = (
        table.read()
        .filter(~in_batch)
        .select(key, order_col, date_col)
        .toDF("_key", "_rival", "_rival_day")
    )
    latest_df = latest_per_key(source_df, key, order_col, null_is_key)
    joined_df = latest_df.join(target_df, _same_key(key, "_key", null_is_key), "left")
    updates_df = materialize(
        joined_df.filter(F.isnull("_rival_day") | (F.col(order_col) > F.col("_rival")))
    )
    affected_days = {
        *days,
        *days_in(updates_df, F.explode(F.array(date_col, "_rival_day"))),
    }
    merged_df = upsert(
        table.read(affected_days - set(days)),
        updates_df.select(*history_df.columns),
        key,
        null_is_key,
    )
    table.replace_days(
        clustered_by_day(merged_df, date_col), date_col, affected_days, progress
    )


def days_in(df: DataFrame, date_col: ColumnOrName) -> list[date]:
    """Collect a column's distinct non-null dates. Dates have low cardinality, so this is safe at any row count."""
    return [row[0] for row in df.select(date_col).distinct().dropna().collect()]


def clustered_by_day(df: DataFrame, date_col: str) -> DataFrame:
    """Rebalance by date to avoid writing small files. Spark splits a skewed date across tasks."""
    return df.hint("rebalance", date_col)


def _flag_repeated(df: DataFrame, key: str) -> DataFrame:
    """Add a ``_repeated`` flag that is true for every duplicate key, including null, and for a few false positives.

    Only key hashes are shuffled. Duplicate hashes populate a Bloom filter, which has a fixed maximum size.
    """
    key_hash = F.col("_hash")
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(FILTER_WORDS))
    bit_mask = F.expr(
        "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(shiftright(_hash, 6) & 63))"
    )
    df = df.withColumn("_hash", F.xxhash64(key))
    duplicate_hashes_df = df.groupBy("_hash").count().filter("count > 1")
    bloom_df = duplicate_hashes_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    maybe_duplicate = F.zeroifnull("_bits").bitwiseAND(bit_mask) == bit_mask
    return joined_df.withColumn("_repeated", maybe_duplicate).drop(
        "_hash", "_word", "_bits"
    )


def _join_on_key(
    df: DataFrame,
    other_df: DataFrame,
    key: str,
    null_is_key: bool,
    how: str = "left_semi",
) -> DataFrame:
    return df.join(
        other_df.select(F.col(key).alias("_key")),
        _same_key(key, "_key", null_is_key),
        how,
    )


def _same_key(left: str, right: str, null_is_key: bool) -> Column:
    return (
        F.col(left).eqNullSafe(F.col(right))
        if null_is_key
        else F.col(left) == F.col(right)
    )
