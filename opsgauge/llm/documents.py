"""Shared helpers for document DataFrames with ``doc_id`` and ``text`` columns."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsgauge.session import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def document_key(id_col: str = "doc_id", content: Iterable[str] = ("text",)) -> Column:
    """Build a non-null key that sorts by ID and uses a content hash to disambiguate duplicate or null IDs."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(*content).alias("digest"))


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_spare"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct_col: Column, fields: Iterable[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing any columns with the same names."""
    temp_col = unused_column_name(df)
    return (
        df.withColumn(temp_col, struct_col)
        .withColumns({field: F.col(temp_col)[field] for field in fields})
        .drop(temp_col)
    )


def join_document_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` on ``key == results.doc`` and set the columns returned by ``build_columns``.

    ``build_columns`` receives the matching result row as a struct, or null if there is no match. Results are small
    relative to the texts, so they form the build side of a shuffle hash join, which avoids sorting the texts.
    """
    result_col = unused_column_name(df)
    result_structs = results.select(F.struct("*").alias(result_col)).hint(
        "shuffle_hash"
    )
    return (
        df.join(result_structs, key == F.col(result_col)["doc"], "left")
        .withColumns(dict(build_columns(F.col(result_col))))
        .drop(result_col)
    )


def replicate_rows(df: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Keep one row for each ``doc`` key in ``copy_counts`` and repeat it ``copies`` times. Other rows are dropped.

    ``ambiguous`` must be true for keys shared by multiple rows. The texts are sorted for deduplication only if such
    a key exists. Each task then emits just one row per key, so heavily duplicated rows do not cause skew.
    """
    # Identical key types avoid an implicit cast in the join, which lets it reuse the window's shuffle.
    key_col = unused_column_name(df)
    key_type = copy_counts.schema["doc"].dataType.simpleString()
    keyed = df.withColumn(key_col, key.cast(key_type))
    copy_counts = materialize(copy_counts.filter("copies > 0"))
    copies_col = unused_column_name(keyed)
    if not copy_counts.filter("ambiguous").isEmpty():
        row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        keyed = (
            keyed.withColumn(copies_col, row_number)
            .filter(F.col(copies_col) == 1)
            .drop(copies_col)
        )
    copy_counts = copy_counts.select(
        F.col("doc").cast(key_type).alias(key_col),
        F.col("copies").cast("int").alias(copies_col),
    )
    matched = keyed.join(copy_counts.hint("shuffle_hash"), key_col)
    return matched.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
    ).drop(key_col, copies_col)
