"""Skew-tolerant joins that spread hot keys across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_group_aggregates(df: DataFrame, aggregates: DataFrame, key: str) -> DataFrame:
    """Left join ``df`` to ``aggregates``, which has at most one row per key, using null-safe equality.

    A window would send a whole group to one task, and so would a regular join that reuses the partitioning of an
    aggregate. A null-safe join gives each side its own shuffle, so adaptive query execution (AQE) can broadcast
    ``aggregates`` if it is small, and otherwise split a hot key across tasks.
    """
    renamed = aggregates.withColumnRenamed(key, "_group")
    return df.join(renamed, F.col(key).eqNullSafe(F.col("_group")), "left").drop(
        "_group"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int = 256
) -> DataFrame:
    """Run a salted inner join for keys that may be skewed on both sides. Non-key column names must not overlap.

    AQE detects skew from input size, so it misses keys with few input rows but many output pairs. This salts each
    side's rows for a key into buckets of about ``tile_rows``, and joins each pair of buckets in one task.
    """

    def count_buckets(df: DataFrame, salt_col: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.ceil(F.count("*") / tile_rows).alias(f"{salt_col}s")
        )

    bucket_counts = count_buckets(left, "_row").join(
        count_buckets(right, "_column"), keys
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salted = df.join(bucket_counts, keys).withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), F.col(f"{salt_col}s"))
        )
        replicated = salted.select(
            *df.columns,
            salt_col,
            F.explode(F.sequence(F.lit(0), F.col(f"{other_salt_col}s") - 1)).alias(
                other_salt_col
            ),
        )
        return replicated.repartition(num_partitions, *keys, "_row", "_column")

    joined = salt_and_replicate(left, "_row", "_column").join(
        salt_and_replicate(right, "_column", "_row"), [*keys, "_row", "_column"]
    )
    return joined.drop("_row", "_column")
