"""Find recurring issues by clustering ticket text, regardless of the category assigned by the service desk."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsgauge.session import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_NUM_HASH_FEATURES = 2**14


def issue_text_clusters(
    tickets: DataFrame,
    num_clusters: int = 32,
    num_terms: int = 5,
    seed: int = 7,
    max_iterations: int = 10,
) -> DataFrame:
    """Assign each ticket to one of at most ``num_clusters`` clusters and label each cluster with its top terms.

    Runs k-means for at most ``max_iterations`` over all tickets. Features are L2-normalized TF-IDF vectors of the
    subject and full description, with binary term frequencies.
    """
    text = F.lower(F.concat_ws(" ", "subject", "description"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)).alias(
        "words"
    )
    tokenized = materialize(tickets.select("case_number", "root_cause", words))
    clustered = materialize(
        _assign_clusters(tokenized, num_clusters, seed, max_iterations).select(
            *tokenized.columns, "pattern_no"
        )
    )

    cluster_sizes = clustered.groupBy("pattern_no").agg(
        F.count("*").alias("pattern_size")
    )
    cluster_summary = cluster_sizes.join(
        _top_cluster_terms(clustered, num_terms), "pattern_no", "left"
    ).fillna("")
    # ``cluster_summary`` has one row per cluster, so it is small enough to broadcast.
    return clustered.join(F.broadcast(cluster_summary), "pattern_no").select(
        "case_number", "root_cause", "pattern_no", "pattern_size", "pattern_terms"
    )


def _assign_clusters(
    tokenized: DataFrame, num_clusters: int, seed: int, max_iterations: int
) -> DataFrame:
    if tokenized.isEmpty():
        return tokenized.withColumn("pattern_no", F.lit(0))
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="present",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        IDF(inputCol="present", outputCol="weighted", minDocFreq=2),
        Normalizer(inputCol="weighted", outputCol="features"),
        # The row solver suits sparse vectors and, unlike the block solver, handles fewer documents than clusters.
        KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=max_iterations,
            solver="row",
            predictionCol="pattern_no",
        ),
    ]
    return Pipeline(stages=stages).fit(tokenized).transform(tokenized)


def _top_cluster_terms(clustered: DataFrame, num_terms: int) -> DataFrame:
    """Return each cluster's top terms: those that are frequent in the cluster and rare in the others."""
    term_counts = (
        clustered.select("pattern_no", F.explode("words").alias("word"))
        .groupBy("pattern_no", "word")
        .count()
    )
    # A word has at most one row per cluster, and the ranking below runs as a partial top-k.
    cluster_share = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    scored = term_counts.withColumn("score", F.col("count") * cluster_share)
    rank = F.row_number().over(
        Window.partitionBy("pattern_no").orderBy(F.desc("score"), "word")
    )
    top_terms = scored.withColumn("place", rank).filter(F.col("place") <= num_terms)
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_terms.groupBy("pattern_no").agg(
        F.array_join(sorted_terms, " ").alias("pattern_terms")
    )
